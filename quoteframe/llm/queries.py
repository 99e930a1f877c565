"""Named corpus queries: each is ``(spark, base_dir) -> DataFrame`` over the tables in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe.llm.exact_dedup import exact_groups
from quoteframe.llm.minhash_dedup import near_duplicates
from quoteframe.llm.mixing import mix_sources
from quoteframe.llm.packing import pack_documents
from quoteframe.llm.personal_data import KINDS, find_personal_data, span_text
from quoteframe.llm.quality import score_documents
from quoteframe.llm.repeated_passages import remove_repeats
from quoteframe.llm.sampled_pieces import decode_pieces, encode_sampled
from quoteframe.llm.sharding import assign_shards
from quoteframe.llm.tables import corpus_table
from quoteframe.llm.token_alignment import align_documents
from quoteframe.llm.url_filter import Rule, judge_urls
from quoteframe.llm.vector_dedup import near_vectors

SHARDS = 40
GOOD_SCORE = 0.7
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are only for testing."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the group of equal texts it is in and whether it stays."""
    return exact_groups(corpus_table(spark, base_dir, "documents")).drop("row")


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard out of 40 and its slot there; shards have nearly equal bytes."""
    placed = assign_shards(corpus_table(spark, base_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"), with_ids=False)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its group of documents that share 85 % of their three-word shingles."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), width=3, percent=85).drop("row")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    labels = corpus_table(spark, base_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = score_documents(corpus_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every embedding, how many others of its label have a cosine of 0.98 or more, and its group."""
    return near_vectors(corpus_table(spark, base_dir, "embeddings"), threshold=0.98)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's verdict by the url rules or, where none fits, by its host's place in the link graph."""
    return judge_urls(corpus_table(spark, base_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds mail addresses, IP addresses, card and phone numbers, and learned identifiers."""
    found = find_personal_data(corpus_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array(*map(F.lit, KINDS))
    place = lambda s: F.array_position(order, s["kind"])
    both = F.array_sort(F.concat("base", "learned"), lambda a, b: F.when(place(a) != place(b), place(a) - place(b)).otherwise(F.signum(a["start"] - b["start"])).cast("int"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), span_text(both).alias("spans"), F.size("learned").cast("long").alias("n_learned"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again anywhere.

    A cut inside a character leaves a replacement character in ``text``.
    """
    left = remove_repeats(corpus_table(spark, base_dir, "documents"), window=400)
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as sampled sentence pieces, and whether decoding gives back its text."""
    encoded = encode_sampled(corpus_table(spark, base_dir, "documents"))
    same = decode_pieces(F.col("pieces")).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("lossless"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 3, 1, 2 in turn and has 1.5 times all words."""
    return mix_sources(corpus_table(spark, base_dir, "documents"), weights=[3, 1, 2], share=1.5, most_repeats=2)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how the tokens of a byte-level and a sentence-piece tokenizer overlap."""
    return align_documents(corpus_table(spark, base_dir, "documents"))
