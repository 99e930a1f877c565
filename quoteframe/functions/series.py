"""Column expressions that decode one quote payload inside its own row.

A payload is a JSON object whose ``"Time Series (Daily)"`` member maps
``yyyy-MM-dd`` keys to objects of five numbered string fields. Everything a
loader needs from one fetch (its status, its entries in document order, the
first valid entries and their typed values) is computed here with built-in
JSON and higher-order array functions, so a payload is parsed on the
executor that reads it and is never shuffled.

Decoding rules:

* The series is read as ``map<string,string>``: each value is the JSON text
  of the entry (a string entry gives its content). Spark keeps the map in
  document order and keeps repeated keys, so repeated keys are collapsed
  here: the first position wins, with the last value.
* An entry is an object when its text parses as a JSON object; its members
  become ``fields`` (member name -> text, a repeated member keeping its last
  value). ``from_json`` rewrites bare numbers in canonical form (51.8630
  becomes 51.863), so they are put in quotes first and keep their text.
* An entry is valid when its key is non-empty and its value is an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEY = "Time Series (Daily)"

# The five numbered members of a daily bar in the feed, with the price-table
# column each one loads into.
BAR_FIELDS = [
    ("open", "1. open"),
    ("high", "2. high"),
    ("low", "3. low"),
    ("close", "4. close"),
    ("volume", "5. volume"),
]
CLOSE_FIELD = "4. close"

# Longest symbol the price and forecast tables accept (VARCHAR(20) keys).
MAX_SYMBOL_LENGTH = 20

# Entries a loader keeps per fetch, in document order.
DEFAULT_ENTRY_CAP = 90

# A present price field: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# A present volume: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\\z"
# A date key: exactly yyyy-MM-dd (the calendar check is done by try_to_date).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


# A member whose value is a string that starts with a brace.
_OBJECT_IN_STRING = r':\s*"\s*\{'

# A member whose value is a bare (unquoted) number, or any other string. Every string is
# matched as a whole, so text inside one never looks like a member.
_STRING_REST = r'(?:[^"\\]|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_MEMBER = rf'(?s)(")({_STRING_REST}\s*+:\s*+)({_JSON_NUMBER})(?=\s*+[,}}])|("{_STRING_REST})'

# Only double quotes delimit JSON text.
JSON_RULES = {"allowSingleQuotes": "false"}


def series_map(payload: Column) -> Column:
    """The daily series as ``map<string,string>``; null when missing, null or not an object.

    A string and an object with the same text would look alike there. So a string that
    starts like an object first gets a mark, and no longer parses as one. Bare numbers
    become strings with the same text, in one pass over the payload.
    """
    marked = F.when(payload.rlike(_OBJECT_IN_STRING), F.regexp_replace(payload, _OBJECT_IN_STRING, ':"!{')).otherwise(payload)
    quoted = F.when(payload.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(marked, _NUMBER_MEMBER, "$1$2$1$3$1$4")).otherwise(marked)
    return _whole_text(quoted, f"struct<`{SERIES_KEY}`: map<string,string>>")[SERIES_KEY]


def is_json_object(text: Column) -> Column:
    return _whole_text(text, "map<string,string>").isNotNull()


def _whole_text(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``; null if anything follows the object.

    ``from_json`` stops reading after the first value. So the text becomes a
    member of an object, and the member after it must be reached. Further members
    in the text would pass there, but not as the only element of a list. The array
    keeps the parsed value in one place: the text is parsed once.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.from_json(F.concat(F.lit('{"text":'), text, F.lit(',"end":true}')), f"struct<text: {kind}, end: boolean>", JSON_RULES)
    return F.get(F.filter(F.array(wrapped), lambda parsed: parsed["end"] & alone), F.lit(0))["text"]


def fetch_status(http_status: Column, payload: Column, series: Column, n_valid: Column) -> Column:
    """Why a fetch can or cannot be loaded; the first rule that applies wins."""
    return (
        F.when(http_status.isNull() | payload.isNull(), F.lit("no_response"))
        .when(~http_status.between(200, 399), F.lit("http_error"))
        .when(series.isNull() & ~is_json_object(payload), F.lit("bad_json"))
        .when(series.isNull(), F.lit("no_series"))
        .when(n_valid == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


# Collapses repeated keys of the series map: first position, last value.
# The quadratic branch only runs for the rare series that repeat a key.
_DEDUP_ENTRIES = """
CASE
  WHEN {m} IS NULL THEN NULL
  WHEN size(array_distinct(map_keys({m}))) = size({m}) THEN map_entries({m})
  ELSE transform(
         filter(sequence(1, size({m})),
                i -> array_position(map_keys({m}), map_keys({m})[i - 1]) = i),
         i -> named_struct(
                'key', map_keys({m})[i - 1],
                'value', map_values({m})[size({m}) - array_position(reverse(map_keys({m})), map_keys({m})[i - 1])]))
END
"""

# Collapses repeated members of one entry: a member keeps its last value.
_DEDUP_FIELDS = """
CASE
  WHEN {f} IS NULL THEN NULL
  WHEN size(array_distinct(map_keys({f}))) = size({f}) THEN {f}
  ELSE map_from_entries(filter(map_entries({f}),
         (x, j) -> NOT array_contains(slice(map_keys({f}), j + 2, size({f})), x.key)))
END
"""


def entries_sql(series_col: str) -> str:
    """SQL for all entries of a series map column, in document order.

    Gives ``array<struct<date_str, fields>>``; ``fields`` is null when the
    entry's value is not a JSON object.
    """
    parsed = (
        "transform(" + _DEDUP_ENTRIES.format(m=series_col) + ", "
        "e -> named_struct('date_str', e.key, 'raw', from_json(e.value, 'map<string,string>', map('allowSingleQuotes', 'false'))))"
    )
    return f"transform({parsed}, e -> named_struct('date_str', e.date_str, 'fields', " + _DEDUP_FIELDS.format(f="e.raw") + "))"


def valid_entries_sql(entries_col: str) -> str:
    """SQL keeping the valid entries (non-empty key, object value) in document order."""
    return f"filter({entries_col}, e -> e.date_str != '' AND e.fields IS NOT NULL)"


def _texts_sql(kept: str) -> str:
    """Stage 1: per entry, the date key and each bar member's text and presence."""
    parts = [f"'date_str', e.date_str"]
    for column, name in BAR_FIELDS:
        parts.append(f"'{column}_t', try_element_at(e.fields, '{name}')")
        parts.append(f"'{column}_p', map_contains_key(e.fields, '{name}')")
    return f"transform({kept}, e -> named_struct({', '.join(parts)}))"


def _parsed_sql(texts: str) -> str:
    """Stage 2: parse each text once (null unless it matches its pattern)."""
    parts = [
        "'date_str', t.date_str",
        f"'date', CASE WHEN t.date_str RLIKE '{DATE_PATTERN}' THEN try_to_date(t.date_str, 'yyyy-MM-dd') END",
    ]
    for column, _ in BAR_FIELDS:
        if column == "volume":
            parsed = f"CASE WHEN t.{column}_t RLIKE '{INTEGER_PATTERN}' THEN try_cast(t.{column}_t AS BIGINT) END"
        else:
            parsed = f"CASE WHEN t.{column}_t RLIKE '{DECIMAL_PATTERN}' THEN try_cast(t.{column}_t AS DOUBLE) END"
        parts.append(f"'{column}_v', {parsed}")
        parts.append(f"'{column}_p', t.{column}_p")
    return f"transform({texts}, t -> named_struct({', '.join(parts)}))"


def _checked_sql(parsed: str, symbol: str) -> str:
    """Stage 3: final values (missing -> 0, bad -> null) and one flag per rule."""
    parts = ["'date_str', v.date_str", "'date', v.date", "'bad_date', v.date IS NULL"]
    for column, _ in BAR_FIELDS:
        if column == "volume":
            good = f"v.{column}_v"
            zero = "CAST(0 AS BIGINT)"
        else:
            good = f"CASE WHEN abs(v.{column}_v) <= 1.7976931348623157E308 THEN v.{column}_v END"
            zero = "CAST(0 AS DOUBLE)"
        parts.append(f"'{column}', CASE WHEN NOT v.{column}_p THEN {zero} ELSE {good} END")
    parts.append(f"'bad_symbol', char_length({symbol}) > {MAX_SYMBOL_LENGTH}")
    return f"transform({parsed}, v -> named_struct({', '.join(parts)}))"


def typed_entries_sql(kept_col: str, symbol_col: str) -> str:
    """SQL typing every kept entry: ``array<struct<rank, date_str, date, open..volume, is_bad, bad_reason>>``.

    A missing member loads as 0. A present member must match its pattern
    (and a price must be finite); otherwise the value is null and the row is
    bad. A date key that is not a real ``yyyy-MM-dd`` date, or a symbol over
    the key length, also makes the row bad. The work is staged so that each
    lookup, pattern match and cast runs once per member.
    """
    checked = _checked_sql(_parsed_sql(_texts_sql(kept_col)), symbol_col)
    flags = [("c.bad_date", "'bad date'")]
    flags += [(f"(c.{column} IS NULL)", f"'bad {name}'") for column, name in BAR_FIELDS]
    flags.append(("c.bad_symbol", "'symbol too long'"))
    is_bad = "(" + " OR ".join(f for f, _ in flags) + ")"
    reason = "concat_ws('; ', " + ", ".join(f"CASE WHEN {f} THEN {r} END" for f, r in flags) + ")"
    parts = ["'rank', i + 1", "'date_str', c.date_str", "'date', c.date"]
    parts += [f"'{column}', c.{column}" for column, _ in BAR_FIELDS]
    parts += [f"'is_bad', {is_bad}", f"'bad_reason', CASE WHEN {is_bad} THEN {reason} END"]
    return f"transform({checked}, (c, i) -> named_struct({', '.join(parts)}))"
