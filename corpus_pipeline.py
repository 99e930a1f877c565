"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a table that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``. Null texts and ids, repeated rows and empty
tables pass through every stage as its operator defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteframe.llm.exact_dedup import drop_exact_copies
from quoteframe.llm.minhash_dedup import drop_near_duplicates
from quoteframe.llm.packing import pack_documents
from quoteframe.llm.personal_data import redact_personal_data
from quoteframe.llm.quality import drop_low_quality
from quoteframe.llm.tables import corpus_table, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, corpus_table(spark, base_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``base_dir``, each from its predecessor's stored result."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
