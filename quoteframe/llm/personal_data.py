"""Personal data in texts: fixed patterns, and contexts learned from what they find.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
form. These finds are seeds: the words around them are patterns, a pattern's
confidence is the share of its instances that are known to be of one kind, and
an unknown instance inherits the confidence of the patterns it occurs in. The
graph of patterns and instances is scored for a few rounds, and identifier-like
instances that end with a high score are personal data wherever they occur. They
then count as known and lend support to further patterns, which are scored the
same way, until nothing new is found.

Only built-in functions run. Texts are scanned once for all patterns and are
never shuffled; what moves are the finds, counted per pattern and instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteframe.llm.tables import numbered_rows, numbered_texts, saved

KINDS = ["email", "ip", "card", "phone"]
#: Where a match of an earlier part cannot begin later in the same run of characters, the lookbehind says so, and
#: possessive quantifiers never step back: long runs then take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Neighbouring words that hold a digit or an at sign are one identifier-like instance.
_WORD = r"[^\s0-9@]*+[0-9@]\S*+"
INSTANCE = rf"(?<!\S){_WORD}(?:\x20{_WORD})*+"
LEAST_SEEDS = 5
LEAST_SCORE = 0.9
ROUNDS = 3


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern passes its check."""
    digits = F.regexp_replace(found, r"[^0-9]", "")
    count = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255),
        "card": count.between(16, 19) & F.call_function("luhn_check", digits),
        "phone": count.between(8, 15),
    }[kind]


def _scan(kind: str, pattern: str) -> Column:
    """The matches of a pattern and the texts around them, one more than there are matches."""
    return F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(pattern), 0).alias("found"), F.split("text", pattern, -1).alias("between"))


def _finds(docs: DataFrame) -> DataFrame:
    """One row per match: row, kind (``instance`` for identifier-like ones), found, start and end in code points, the words around."""
    scans = F.array(*(_scan(kind, PATTERNS[kind]) for kind in KINDS), _scan("instance", INSTANCE))
    rows = docs.where(F.col("text").rlike("[0-9@]")).select("row", F.explode(scans).alias("scan")).where(F.size("scan.found") > 0)
    hits = rows.select(
        "row", "scan.kind",
        F.posexplode(F.transform("scan.found", lambda v, i: F.struct(
            v.alias("found"), F.length(F.col("scan.between")[i]).alias("gap"), F.right(F.col("scan.between")[i], F.lit(80)).alias("before"),
            F.left(F.col("scan.between")[i + 1], F.lit(40)).alias("after")))).alias("at", "hit"),
    ).select("row", "kind", "at", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.length("found") + F.col("gap")).over(so_far)
    return hits.repartition("row").select("row", "kind", "found", "before", "after", (end - F.length("found")).alias("start"), end.alias("end"))


def _seed_kind(found: Column) -> Column:
    """The first kind with a valid match inside an identifier-like instance."""
    tries = [F.when((value := F.regexp_extract(found, PATTERNS[k], 0)).eqNullSafe("") | ~is_valid(k, value), None).otherwise(F.lit(k)) for k in KINDS]
    return F.coalesce(*tries)


def learn_identifiers(instances: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``value, kind`` of instances that no fixed pattern finds but whose contexts give them away.

    ``instances`` has value, before and after (the texts around). Contexts are
    the two words before, and the word before with the word after. Contexts need
    a few different known instances to count at all: seeds, or identifiers that
    were learned from other contexts.
    """
    words = lambda text, pattern: F.lower(F.regexp_extract(text, pattern, 1))
    last_two, last, following = words(F.col("before"), r"(\S{1,30}\s+\S{1,30})\s*$"), words(F.col("before"), r"(\S{1,30})\s*$"), words(F.col("after"), r"^\s*(\S{1,30})")
    contexts = F.array(F.when(last_two != "", F.concat(last_two, F.lit(" _"))), F.when((last != "") & (following != ""), F.concat(last, F.lit(" _ "), following)))
    edges = instances.select("value", F.explode(contexts).alias("context")).where("context IS NOT NULL").distinct().withColumn("seed", _seed_kind(F.col("value")))
    edges = saved(edges, "context-instances")
    # A smaller context never has enough known instances and an unknown one besides.
    sizes = saved(edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") > LEAST_SEEDS), "context-sizes")
    edges = saved(edges.join(sizes, "context"), "shared-contexts")
    known = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"), F.lit(False).alias("learned")).distinct()
    known = saved(known, "known-instances")
    while True:
        support = edges.join(known, "value").groupBy("context").agg(F.count("*").alias("known"), F.first("n").alias("n"))
        trusted = saved(support.where((F.col("known") >= LEAST_SEEDS) & (F.col("known") < F.col("n"))).select("context"), "trusted-contexts")
        found = saved(_confident(saved(edges.join(trusted, "context", "left_semi"), "trusted-instances"), known, rounds), "new-identifiers")
        if found.isEmpty():
            return known.where("learned").select("value", "kind")
        known = saved(known.unionByName(found.withColumn("learned", F.lit(True))), "known-instances")


def _confident(edges: DataFrame, known: DataFrame, rounds: int) -> DataFrame:
    """``value, kind, score`` of the instances in ``edges`` that are not known yet and end with a high score."""
    unknown = saved(edges.join(known, "value", "left_anti").select("value", "context"), "unknown-instances")
    scores = seeds = known.select("value", "kind", "score")
    doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6)))))
    learned = seeds.limit(0)
    for _ in range(rounds if not unknown.isEmpty() else 0):
        trust = saved(edges.join(scores, "value").groupBy("context", "kind").agg((F.sum("score") / F.first("n")).alias("confidence")), "context-scores")
        learned = saved(unknown.join(trust, "context").groupBy("value", "kind").agg((1 - doubt).alias("score")), "instance-scores")
        scores = learned.unionByName(seeds)
    best = learned.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where((F.col("best.score") >= LEAST_SCORE) & (F.length(F.regexp_replace("value", "[^0-9@]", "")) >= 5)).select("value", "best.kind", "best.score")


def _learned(finds: DataFrame) -> DataFrame:
    """Spans of learned identifiers: row, kind, start, end, value."""
    core = r"^[^\p{L}\p{N}+(]*+(.*?)[^\p{L}\p{N})]*$"
    instances = finds.where("kind = 'instance'").withColumn("value", F.regexp_extract("found", core, 1)).where("value <> ''")
    values = saved(learn_identifiers(instances), "learned-identifiers")
    start = F.col("start") + F.instr("found", F.col("value")) - 1
    return instances.drop("kind").join(values, "value").select("row", "kind", start.alias("start"), (start + F.length("value")).alias("end"), "value")


def _text_rows(docs: DataFrame, id_col: str, text_col: str, row_col: str | None = None) -> DataFrame:
    return numbered_texts(docs, id_col, text_col, row_col).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, base and learned (arrays of kind, start, end).

    Positions count code points, the end is exclusive, and both arrays are
    ordered by kind and start. Null texts are empty, texts without finds have
    empty arrays, and repeated rows and ids are searched one by one. Other
    columns are not read.
    """
    rows = _text_rows(docs, id_col, text_col)
    finds = saved(_finds(rows), "finds")
    valid = F.coalesce(*(F.when(F.col("kind") == kind, is_valid(kind, F.col("found"))) for kind in KINDS))
    base = finds.where(valid).select("row", "kind", "start", "end", F.lit(True).alias("fixed"))
    spans = base.unionByName(_learned(finds).select("row", "kind", "start", "end", F.lit(False).alias("fixed")))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = lambda chosen: F.transform(
        F.array_sort(F.collect_list(F.when(chosen, F.struct(place.alias("place"), "start", "end", "kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    found = saved(spans.groupBy("row").agg(listed(F.col("fixed")).alias("base"), listed(~F.col("fixed")).alias("learned")), "document-spans")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("learned", none).alias("learned"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(pattern: str, mark, text: str = "text") -> Column:
    """The text with ``mark(match)`` in place of each match."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0), lambda gap, found: F.concat(gap, F.when(found.isNull(), "").otherwise(mark(found))))
    return F.when(F.col(text).rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(F.col(text))


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every find replaced by its kind in angle brackets; all rows and columns stay.

    Null texts stay null, and texts without finds stay as they are.
    """
    rows, row = numbered_rows(docs)
    finds = saved(_finds(_text_rows(rows, id_col, text_col, row)), "finds")
    known = saved(_learned(finds).groupBy("row").agg(F.map_from_entries(F.array_distinct(F.collect_list(F.struct("value", "kind")))).alias("known")), "learned-in-rows")
    text, values = "_redacted_text", "_redacted_values"
    out = rows.withColumn(text, F.col(text_col))
    out = out.join(known.select(F.col("row").alias(row), F.col("known").alias(values)), row, "left")
    tag = lambda kind: F.concat(F.lit("<"), kind, F.lit(">"))
    value = lambda found: F.regexp_extract(found, r"^[^\p{L}\p{N}+(]*+(.*?)[^\p{L}\p{N})]*$", 1)
    known_kind = lambda found: F.element_at(F.col(values), value(found))
    out = out.withColumn(text, F.when(F.col(values).isNull(), F.col(text)).otherwise(
        _replaced(INSTANCE, lambda found: F.coalesce(F.replace(found, value(found), tag(known_kind(found))), found), text)))
    for kind in KINDS:
        out = out.withColumn(text, _replaced(PATTERNS[kind], lambda found, k=kind: F.when(is_valid(k, found), tag(F.lit(k))).otherwise(found), text))
    return out.select(*[F.col(text).alias(c) if c == text_col else rows[c] for c in docs.columns])
