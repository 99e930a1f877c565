"""URL filtering by rules and by trust that spreads over the link graph.

A rule names a host and the start of a path and holds for the host and its
subdomains; the longest fitting rule decides. Where no rule fits, the page's
host is judged by its links: hosts with allowed pages hand trust to the hosts
that they link to (personalised PageRank), and hosts with blocked pages hand
distrust back to the hosts that link to them. A host with more distrust than
trust is blocked.

Links are counted per pair of hosts before anything is shuffled, so the graph
has a row per linked pair of hosts, however many pages a host has.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteframe.llm.tables import saved

DAMPING = 0.85
#: Scores are final when a round changes them by less than this in total.
TOLERANCE = 1e-6
_LINK = r"(?i)\bhref\s{0,9}=\s{0,9}[\"']?([^\"'\s>]++)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty without a ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` between different hosts, from pages with columns host and html."""
    links = pages.where("host <> ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
    links = links.select(F.col("host").alias("source"), F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")).alias("url"))
    target, _ = url_parts(F.col("url"))
    return links.select("source", target.alias("target")).where("target <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_scores(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` after spreading ``seeds`` (the same columns) over ``links``.

    Trust follows the links in proportion to a host's outgoing links, distrust
    runs against them in proportion to its incoming ones. Rounds go on until the
    scores change by less than ``tolerance`` in total and reach no further host.
    """
    share = lambda end: F.col("links") / F.col(f"{end}_links")
    out = links.groupBy("source").agg(F.sum("links").alias("source_links"))
    into = links.groupBy("target").agg(F.sum("links").alias("target_links"))
    ways = saved(
        links.join(out, "source").select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"), share("source").alias("share"))
        .unionByName(links.join(into, "target").select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"), share("target").alias("share"))),
        "host-ways",
    )
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0")
    start = saved(start, "host-seeds")
    scores = start
    if not ways.isEmpty() and not start.isEmpty():
        moving = True
        while moving:
            given = ways.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"]).select("host", "kind", (F.col("share") * F.col("score") * DAMPING).alias("score"))
            kept = start.withColumn("score", F.col("score") * (1 - DAMPING))
            last = scores.select("host", "kind", F.lit(0.0).alias("score"), F.col("score").alias("before"))
            both = given.unionByName(kept).withColumn("before", F.lit(None).cast("double")).unionByName(last)
            stored = saved(both.groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host-scores")
            change = stored.agg(F.sum(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))).alias("total"), F.count_if(F.col("before").isNull()).alias("reached")).first()
            moving = change["total"] >= tolerance or change["reached"] > 0
            scores = stored.drop("before")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, trust, distrust.

    Null urls and urls without ``://`` have an empty host and path, which no
    rule fits and no link reaches, so they are allowed. Hosts without trust or
    distrust are allowed. Null html has no links. Repeated rows and ids are
    judged one by one; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = pages.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    part = lambda verdict: (F.count_if(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False))) / F.count("*"))
    seeds = judged.groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"))
    scores = saved(spread_scores(saved(host_links(pages), "host-links"), seeds), "host-verdicts")
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
