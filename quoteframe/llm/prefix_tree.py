"""The tree of conversation prefixes, and what sharing them would save.

Conversations that start with the same turns share these turns' nodes. A model
that keeps its state for a shared prefix reads it once, so a node with n
conversations saves its last turn n - 1 times.

1. Each turn becomes a fixed-width digest, each conversation the chain of its
   digests. Equal conversations are counted together before they meet.
2. The distinct chains are sorted and cut into shards of a bounded number of turns.
3. A shard writes its chains as balanced parentheses (:mod:`parentheses`). Where a
   node closes delimits its subtree: the difference of running sums between its two
   bits gives conversations, leaves and savings.
4. Nodes on the path between two shards occur in both. Each shard also sees its
   neighbours' nearest chains, so it knows these shared spines; Spark adds up their
   parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.parentheses import Parentheses
from quoteframe.llm.tables import saved

# Characters of a turn's digest (MD5 in hexadecimal).
_WIDTH = 32
SHARD_TURNS = 500_000
# Ids that differ only in so many bits are joined to one text before the digest of a long list of ids.
_PART_BITS = 10
_NONE = np.iinfo(np.int64).max

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, spine string, parent_spine string"
)


def _chains(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, chain, lengths, chain_key`` per conversation: its turns' digests in order, and their lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    # Nulls sort first in an array of structs.
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.char_length(text).alias("length"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    chain = F.array_join("t.digest", "")
    return ordered.select("conv_id", chain.alias("chain"), F.col("t.length").alias("lengths"), F.md5(chain.cast("binary")).alias("chain_key"))


def _ends(chains: DataFrame) -> DataFrame:
    """Per distinct chain: how many conversations it has, the smallest id, and the digest of all ids in order.

    Ids are first joined in parts, all over the cluster. Then the parts of a chain
    pass through one digest in turn, so a chain that most conversations share is
    never held as a whole.
    """
    part = F.shiftright("conv_id", _PART_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = chains.groupBy("chain_key", part.alias("part")).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first_id"))
    ordered = parts.repartition("chain_key").sortWithinPartitions("chain_key", "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chain_key", "n", "first_id", "ends"]
        key, so_far, n, first = None, None, 0, 0
        for batch in batches:
            done = []
            for k, ids, count, first_id in zip(*(batch.column(c).to_pylist() for c in ("chain_key", "ids", "n", "first_id"))):
                if k != key:
                    if key is not None:
                        done.append((key, n, first, so_far.hexdigest()))
                    key, so_far, n, first = k, hashlib.sha256(ids.encode()), count, first_id
                else:
                    so_far.update(b"," + ids.encode())
                    n += count
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (key, n, first, so_far.hexdigest())], names)

    return ordered.mapInArrow(digest, "chain_key string, n long, first_id long, ends string")


def _sharded(chains: DataFrame, shard_turns: int) -> DataFrame:
    """The distinct chains with their shard, and for each shard the nearest chain of either neighbour (``n`` is 0)."""
    distinct = chains.groupBy("chain_key").agg(F.any_value("chain").alias("chain"), F.any_value("lengths").alias("lengths"))
    distinct = saved(distinct.join(_ends(chains), "chain_key").drop("chain_key"), "distinct-chains")
    turns = distinct.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    ranged = distinct.repartitionByRange(int(turns // shard_turns) + 1, "chain").withColumn("shard", F.spark_partition_id())
    ranged = saved(ranged, "chain-shards")
    edges = ranged.groupBy("shard").agg(F.min("chain").alias("low"), F.max("chain").alias("high"))
    # One row per shard; shards without chains have none.
    listed = [r["shard"] for r in edges.select("shard").orderBy("shard").collect()]
    steps = [(a, b, True) for a, b in zip(listed, listed[1:])] + [(b, a, False) for a, b in zip(listed, listed[1:])]
    moves = chains.sparkSession.createDataFrame(steps, "shard int, to_shard int, last boolean")
    neighbours = edges.join(moves, "shard").select(F.when(F.col("last"), F.col("high")).otherwise(F.col("low")).alias("chain"), F.col("to_shard").alias("shard"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("first_id"))
    return ranged.unionByName(neighbours, allowMissingColumns=True)


def _common(chains: list[str]) -> np.ndarray:
    """How many turns each chain shares with the one before it (the first: 0)."""
    sizes = np.array([len(c) // _WIDTH for c in chains], np.int64)
    digests = np.frombuffer("".join(chains).encode(), f"S{_WIDTH}")
    starts = np.concatenate([[0], np.cumsum(sizes)])
    both = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(both)), both)
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero(digests[starts[1:-1][pair] + step] != digests[starts[:-2][pair] + step])
    shared = both.copy()
    np.minimum.at(shared, pair[differ], step[differ])
    return np.concatenate([[0], shared])


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's chains, with the columns of the result and the keys of shared spines.

    Sums of a node on a spine are this shard's part. A spine that an earlier shard
    also holds counts as no new node here: it adds no child and no turn of its own.
    """
    shard = shard.sort_values("chain", ignore_index=True)
    common = _common(shard["chain"].tolist())
    own = np.flatnonzero(shard["n"].to_numpy())
    before, after = own[0] > 0, own[-1] + 1 < len(shard)
    size = shard["chain"].str.len().to_numpy() // _WIDTH
    from_before, into_after = (int(common[own[0]]) if before else -1), (int(common[own[-1] + 1]) if after else -1)
    rows = shard.iloc[own]
    size, common = size[own], common[own].copy()
    common[0] = 0

    # Bits: the root, then for each chain the nodes that close and the nodes that open.
    opened, closed = size - common, np.append(0, size[:-1] - common[1:])
    runs = np.concatenate([[1], np.stack([closed, opened], axis=1).ravel(), [size[-1] + 1]])
    bits = np.repeat(np.concatenate([[True], np.tile([False, True], len(own)), [False]]), runs)
    tree = Parentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    depth = tree.excess[opens] - 1
    chain = np.concatenate([[0], np.repeat(np.arange(len(own)), opened)])

    # A chain ends at the last node it opens; only the empty chain ends at the root.
    last = np.cumsum(opened)
    at_end = opens[last]
    weight, leaf, length = (np.zeros(len(bits) + 1, np.int64) for _ in range(3))
    weight[at_end + 1] = rows["n"].to_numpy(np.int64)
    leaf[1:-1] = bits[:-1] & ~bits[1:]
    if into_after == size[-1]:  # goes on in the next shard
        leaf[at_end[-1] + 1] = 0
    totals = lambda sums: sums[closes + 1] - sums[opens]
    n_convs = totals(np.cumsum(weight))
    new = np.ones(len(opens), bool)
    on_first = (chain == 0) & (depth <= from_before)
    new[on_first] = False
    lengths = np.concatenate([np.asarray(x, np.int64)[c:] for x, c in zip(rows["lengths"], common)]) if size.any() else np.zeros(0, np.int64)
    own_length = np.concatenate([[0], lengths])
    length[opens + 1] = (n_convs - new) * own_length

    # The conversations below a node are neighbours among the chains.
    first = np.searchsorted(at_end, opens)
    behind = np.searchsorted(at_end, closes)
    ids = np.append(rows["first_id"].to_numpy(np.int64), _NONE)
    smallest = np.minimum.reduceat(ids, np.stack([first, behind], axis=1).ravel())[::2]

    # A node's parent is the last one before it that is one level up.
    by_depth = np.lexsort((np.arange(len(opens)), depth))
    span = len(opens) + 1
    keys = depth[by_depth] * span + by_depth
    parent = by_depth[np.searchsorted(keys, (depth - 1) * span + np.arange(len(opens))) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:], weights=new[1:], minlength=len(opens)).astype(np.int64)

    ends = np.full(len(opens), None, object)
    ends[last] = rows["ends"].to_numpy()
    # Spines: the start of the first chain that the shard before also holds, and of the last chain that goes on in the next one.
    spine = np.full(len(opens), None, object)
    for edge, shared in ((0, from_before), (len(own) - 1, into_after)):
        node = last[edge]
        text = rows["chain"].iloc[edge]
        while True:
            if depth[node] <= shared:
                spine[node] = hashlib.md5(text[: depth[node] * _WIDTH].encode()).hexdigest()
            if node == 0:
                break
            node = parent[node]
    up = spine[parent]
    up[0] = None
    parent_id = pd.array(smallest[parent], "Int64")
    parent_id[0] = pd.NA
    return pd.DataFrame({
        "conv_id": smallest, "depth": depth, "parent_conv_id": parent_id, "n_convs": n_convs, "n_children": children,
        "n_leaves": totals(np.cumsum(leaf)), "saved_tokens": totals(np.cumsum(length)), "ends": ends, "spine": spine, "parent_spine": up,
    })


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All prefixes of the conversations in ``turns`` (conv_id, turn, role, text), one row each.

    Turns follow their number, null first; turns with the same number follow in a
    fixed order that depends on their content. Null roles and texts count as empty.
    Rows without a conv_id belong to no conversation. ``conversations`` may name
    further ones that have no turns; they end at the root. Without any
    conversation there is no row. A task holds the digests of one conversation or of
    one shard, never their texts.

    Returns conv_id (the smallest with this prefix), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves and saved_tokens (over the subtree; in
    characters), and ends_sha256: the digest of the ids of the conversations that
    end here, in ascending order with commas between.
    """
    ship_package(turns.sparkSession)
    sharded = _sharded(saved(_chains(turns, conversations), "conversation-chains"), shard_turns)
    nodes = saved(sharded.groupBy("shard").applyInPandas(shard_nodes, _NODE), "shard-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Parts of one spine; a spine is as long as a chain, and two meet at each border of shards.
    spines = nodes.where("spine IS NOT NULL").groupBy("spine").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends"), F.max("parent_spine").alias("parent_spine")
    )
    spines = saved(spines, "spines")
    below = nodes.where("spine IS NULL").drop("spine")
    apart = below.where("parent_spine IS NULL").drop("parent_spine")
    joined = below.where("parent_spine IS NOT NULL").drop("parent_conv_id").unionByName(spines.drop("spine"))
    parents = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent_conv_id"))
    whole = apart.unionByName(joined.join(parents, "parent_spine", "left").drop("parent_spine"))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return whole.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends", nobody).alias("ends_sha256"))
