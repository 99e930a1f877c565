"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed size. Equal blocks get the same
integer name and different blocks different ones: the distinct blocks are
sorted, and the place in that order is the name. Then the names of
neighbouring blocks are paired and the pairs are named the same way, until one
name is left for each document. Two documents have the same final name on the
same level exactly if their texts are equal, so no hash decides.

Blocks travel once: they meet under a 64-bit hash, and only where two
different blocks share a hash is the content compared again. All later steps
move integers. Copies are combined before every shuffle, and names are joined
from stored tables, so adaptive execution can split a name that a large share
of the rows has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteframe.llm.tables import keep_rows, numbered_rows, numbered_texts, saved, with_row_ids

BLOCK_BYTES = 4096


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space written as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _blocks(rows: DataFrame, block_bytes: int, hash_bits: int) -> DataFrame:
    """One row per block: row, pos, n (blocks of the text), hash, block; with doc_id and the digest at position 0."""
    texts = rows.select("row", "doc_id", F.encode(single_spaced(F.col("text")), "UTF-8").alias("body"))
    cut = F.expr(
        f"transform(sequence(0, greatest(cast(ceil(length(body) / {block_bytes}) as int) - 1, 0)), "
        f"i -> substring(body, i * {block_bytes} + 1, {block_bytes}))"
    )
    blocks = texts.select("row", "doc_id", F.unhex(F.sha2("body", 256)).alias("digest"), cut.alias("cut")).select(
        "row", "doc_id", "digest", F.size("cut").alias("n"), F.posexplode("cut").alias("pos", "block")
    )
    first = F.col("pos") == 0
    hashed = F.xxhash64("block") if hash_bits == 64 else F.pmod(F.xxhash64("block"), F.lit(2**hash_bits))
    return blocks.select(
        "row", "pos", "n", F.when(first, F.col("doc_id")).alias("doc_id"), F.when(first, F.col("digest")).alias("digest"),
        hashed.alias("hash"), "block",
    )


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``name`` in place of hash and content."""
    same_hash = blocks.groupBy("hash").agg(F.collect_set("block").alias("blocks"))
    ranked = same_hash.select("hash", F.size("blocks").alias("sharing"), F.posexplode(F.array_sort("blocks")).alias("rank", "block"))
    names = saved(
        _numbered(ranked, "hash", "rank").select("hash", "name", F.when(F.col("sharing") > 1, F.col("block")).alias("block")),
        "block-names",
    )
    out = ["row", "pos", "n", "doc_id", "digest", "name"]
    shared = names.where(F.col("block").isNotNull())
    if shared.isEmpty():
        return blocks.drop("block").join(names.drop("block"), "hash").select(*out)
    alone = blocks.drop("block").join(names.where(F.col("block").isNull()).drop("block"), "hash").select(*out)
    return alone.unionByName(blocks.join(shared, ["hash", "block"]).select(*out))


def text_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, hash_bits: int = 64, row_col: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, digest (SHA-256 of the text) and its identity (level, name).

    ``hash_bits`` below 64 makes different blocks share hashes; the identities stay exact.
    ``row_col`` names the stored row number of ``docs``, if it has one.
    """
    if row_col is None:
        # Stored as blocks, so texts are normalised and hashed once.
        texts = with_row_ids(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "row")
        blocks = saved(_blocks(texts, block_bytes, hash_bits), "text-blocks")
    else:
        blocks = _blocks(numbered_texts(docs, id_col, text_col, row_col), block_bytes, hash_bits)
    found = saved(_name_blocks(blocks), "named-blocks")
    heads = found.where("pos = 0").select("row", "doc_id", "digest")
    done = found.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    rest, level = found.where("n > 1").select("row", "pos", "n", "name"), 0
    if rest.isEmpty():
        return found.where("pos = 0").select("row", "doc_id", "digest", F.lit(0).alias("level"), "name")
    while not rest.isEmpty():
        level += 1
        even = F.col("pos") % 2 == 0
        pairs = rest.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"), F.ceil(F.col("n") / 2).cast("int").alias("n")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")
        )
        pairs = saved(pairs, "block-pairs")
        names = saved(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        named = saved(pairs.join(names, ["left", "right"]).select("row", "pos", "n", "name"), "named-pairs")
        done = done.unionByName(named.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = named.where("n > 1")
    return heads.join(done, "row").select("row", "doc_id", "digest", "level", "name")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal if they are identical after writing each run of white space
    as one space; null counts as an empty text, and empty texts are one group.
    The row with the smallest id stays (null ids come last; of repeated ids, one
    row stays). Other columns of ``docs`` are not read.

    Returns row, doc_id, keep_id, group_size, kept, text_sha256. ``options``: see :func:`text_names`.
    """
    named = saved(text_names(docs, id_col, text_col, **options), "text-names")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = saved(named.groupBy("level", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    rows, row_col = numbered_rows(docs)
    return keep_rows(rows, row_col, exact_groups(rows, id_col, text_col, row_col=row_col).where("kept"))
