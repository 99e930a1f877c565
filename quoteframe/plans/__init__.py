"""End-to-end jobs that read, combine and write tables."""
