"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed pseudo-random place from 0 to 2**60 - 1, the hash of
its id and text. A source that is to give, say, 1.3 times its words gives every
document once and those below a threshold once more. The threshold is found
without sorting documents:

1. sum the words of each source per bucket of places (Spark adds them up before
   the shuffle, so a source with most of the rows sends one row per bucket and task),
2. find the bucket in which the running sum meets the budget,
3. repeat this inside that bucket only, until it holds a single place.

The document at the threshold is cut, so each source meets its target to the
word. The mix is then one pass over the documents with one threshold per source,
and the same documents give the same mix however they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteframe.llm.tables import saved

# White space that parts words, as SQL text and as a regular expression.
_SPACES = " \t\n\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
# Places have 60 bits; every round fixes 15 more of them.
_ROUNDS = (45, 30, 15, 0)
_BUCKET_BITS = 15


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; null counts as no text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.char_length(F.regexp_replace(trimmed, _WORD, "x")).cast("long")


def ranked(values: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``values`` with their rank from 0 in ``order``, numbered per sorted partition and then offset."""
    spread = values.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id() % F.lit(1 << 33))
    numbered = saved(spread, "ranked")
    # One row per partition, however many values there are.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(offsets, "_part").withColumn(name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def capped_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, split by ``weight``, but at most ``most_repeats`` times a source's own.

    What a capped source leaves goes to the others by weight. So a target is
    ``least(cap, level * weight)`` for one common level, which rises from round to
    round, while more sources reach their caps. ``sources`` has one row per source
    with ``source_size`` and ``weight``; only sums reach the driver.
    """
    cap = F.lit(float(most_repeats)) * F.col("source_size")
    level, n_capped = 0.0, -1
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        left = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if left[0] == n_capped or not left[2]:
            break
        n_capped, level = left[0], (share * total - (left[1] or 0.0)) / left[2]
    # When every source is at its cap, the share asks for more than there is.
    reached = cap if not left[2] else F.least(cap, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", reached.cast("double"))


def _thresholds(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the place at which the words below it meet ``budget``, and what is left for that place.

    Gives ``source, threshold, left, held, rows``: documents below the threshold are
    taken whole, and those at it (``rows`` of them with ``held`` words) give ``left``
    words. Sources without a budget have no row.
    """
    wanted = budgets.where("budget > 0").select("source", "budget")
    inside = places
    for shift in _ROUNDS:
        bucket = F.shiftrightunsigned("place", shift)
        counts = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
        # At most 2**15 buckets per source, however many documents it has.
        below = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        running = counts.join(wanted, counts["source"].eqNullSafe(wanted["source"])).select(
            counts["source"], "bucket", "held", "rows", "budget", F.coalesce(F.sum("held").over(below.partitionBy(counts["source"])), F.lit(0)).alias("before")
        )
        met = running.where("before < budget AND before + held >= budget")
        met = saved(met.select("source", "bucket", "held", "rows", (F.col("budget") - F.col("before")).alias("budget")), "boundary-buckets")
        wanted = met.select("source", "budget")
        if shift:
            edge = met.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
            inside = saved(inside.join(edge, inside["source"].eqNullSafe(edge["_source"]) & (bucket == F.col("_bucket"))).select("source", "place", "size"), "boundary-documents")
    return met.select("source", F.col("bucket").alias("threshold"), F.col("budget").alias("left"), "held", "rows")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Sources are taken in code-point order, null last, and have the ``weights`` in
    turn. Together they give ``share`` times all words; none gives more than
    ``most_repeats`` times its own, and others make up for it by weight.

    Returns one row per document: doc_id, source, size (words), source_size,
    target (its source's) and taken. A null text has no words, and a null source
    is a source of its own. Rows that repeat id and text can't be told apart: at a
    threshold, each gives an equal part, rounded down. An empty table gives no rows.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    text = F.col(text_col).cast("string")
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 4)
    places = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"), place.alias("place")), "document-places")

    totals = places.groupBy("source").agg(F.sum("size").alias("source_size"))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    listed = ranked(totals, [F.col("source").asc_nulls_last()], "rank").withColumn("weight", F.get(turns, F.col("rank") % len(weights)))
    sources = capped_targets(saved(listed, "sources"), share, most_repeats)
    # Whole passes over the source, and the words that a last, partial pass adds.
    words = F.round("target").cast("long")
    sources = sources.withColumn("passes", F.coalesce(F.try_divide(words, "source_size").cast("long"), F.lit(0)))
    sources = saved(sources.withColumn("budget", words - F.col("passes") * F.col("source_size")), "source-targets")

    cut = _thresholds(places, sources)
    laws = sources.join(cut.withColumnRenamed("source", "_source"), sources["source"].eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "passes", "threshold", "left", "rows"
    )
    # Stored, so that Spark knows its size and only sends it to every task if it is small.
    laws = saved(laws, "source-thresholds")
    again = F.when(F.col("place") < F.col("threshold"), F.col("size")).when(F.col("place") == F.col("threshold"), F.floor(F.col("left") / F.col("rows"))).otherwise(F.lit(0))
    return places.join(laws, places["source"].eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.coalesce(again, F.lit(0))).cast("long").alias("taken")
    )
