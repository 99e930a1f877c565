"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe.session import work_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The corpus table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps then start from stored files: nothing is computed twice, values
    that depend on the row order stay as they are, and a lost executor costs
    only the tasks that it ran.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each row that tells repeated and null ids apart.

    The number follows the row's place in its input split, and another read can
    split the same files differently. So steps that meet on the number must start
    from one stored result; see :func:`numbered_rows` and :func:`numbered_texts`.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, and the name of the number's column."""
    name = "_row_number"
    while name in docs.columns:
        name += "_"
    return saved(with_row_ids(docs, name), "numbered-rows"), name


def numbered_texts(docs: DataFrame, id_col: str, text_col: str, row_col: str | None = None) -> DataFrame:
    """``doc_id, text, row`` of every document.

    ``row_col`` names the stored row number of ``docs``. Without it, rows are
    numbered here and stored together with their texts.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")]
    if row_col is not None:
        return docs.select(*columns, F.col(row_col).alias("row"))
    return saved(with_row_ids(docs.select(*columns), "row"), "numbered-texts")


def keep_rows(rows: DataFrame, row_col: str, kept: DataFrame) -> DataFrame:
    """The rows of :func:`numbered_rows` whose number occurs in ``kept.row``, without the number."""
    return rows.join(kept.select(F.col("row").alias(row_col)), row_col, "left_semi").drop(row_col)
