"""DataFrame -> DataFrame building blocks of the pipelines."""
