"""Connected components by repeated contraction.

In each step every node joins the neighbour (or itself) that comes first in a
random order drawn anew for the step, and the joined nodes become one. A fixed
share of the nodes disappears per step on average, whatever the shape of the
graph, so long chains take logarithmically many steps. Links of a node are
combined before the shuffle, and the joins read stored tables, so adaptive
execution can split a node that has a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns a, b).

    The component is the smallest node that is reachable. Links may repeat and
    may have either direction; links of a node with itself count as a node.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    members = saved(both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")), "members")
    step = 0
    both = both.where("a <> b")
    while not both.isEmpty():
        step += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c), F.col(c).alias("to"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("next")).select(
            F.col("a").alias("from"), F.least(F.col("next"), F.struct(F.xxhash64(F.lit(step), "a"), F.col("a").alias("to")))["to"].alias("to")
        )
        moves = saved(first, "moves")
        start = moves.select(F.col("from").alias("a"), F.col("to").alias("new_a"))
        end = moves.select(F.col("from").alias("b"), F.col("to").alias("new_b"))
        half = saved(both.join(start, "a").select(F.col("new_a").alias("a"), "b"), "half-moved")
        both = saved(half.join(end, "b").select("a", F.col("new_b").alias("b")).where("a <> b").distinct(), "links")
        members = saved(
            members.join(moves, members["root"] == moves["from"], "left").select("node", F.coalesce("to", "root").alias("root")), "members"
        )
    names = saved(members.groupBy("root").agg(F.min("node").alias("component")), "component-names")
    return members.join(names, "root").select("node", "component")
