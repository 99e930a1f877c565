"""A plain-Python statement of the loading rules, used to check the Spark jobs.

It decodes each payload with the ``json`` module, keeping members in
document order with repeats, and applies the rules one fetch at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

SERIES_KEY = "Time Series (Daily)"
FIELDS = [("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"), ("volume", "5. volume")]
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class Obj(list):
    """A JSON object as its (name, value) pairs in document order."""


def _decode(text):
    return json.loads(
        text,
        object_pairs_hook=Obj,
        parse_float=lambda s: ("num", s),
        parse_int=lambda s: ("num", s),
        parse_constant=lambda s: ("num", s),
    )


def _text(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode(status, payload):
    """(status, entries) where entries are (date_str, fields or None) after collapsing repeats."""
    if status is None or payload is None:
        return "no_response", None
    if not 200 <= status <= 399:
        return "http_error", None
    try:
        obj = _decode(payload)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, Obj):
        return "bad_json", None
    series = dict(obj).get(SERIES_KEY)
    if not isinstance(series, Obj):
        return "no_series", None
    order, last = [], {}
    for k, v in series:
        if k not in last:
            order.append(k)
        last[k] = v
    entries = []
    for k in order:
        v = last[k]
        fields = {name: _text(x) for name, x in v} if isinstance(v, Obj) else None
        entries.append((k, fields))
    valid = [e for e in entries if e[0] != "" and e[1] is not None]
    return ("ok" if valid else "empty"), entries


def valid_entries(entries):
    return [e for e in entries if e[0] != "" and e[1] is not None]


def strict_date(s):
    if not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def type_entry(date_str, fields, symbol):
    row = {"date": strict_date(date_str)}
    bad = row["date"] is None or len(symbol) > 20
    for column, name in FIELDS:
        if name not in fields:
            row[column] = 0 if column == "volume" else 0.0
            continue
        v = fields[name]
        value = None
        if v is not None:
            if column == "volume":
                if INTEGER.fullmatch(v) and -(2**63) <= int(v) < 2**63:
                    value = int(v)
            elif DECIMAL.fullmatch(v) and math.isfinite(float(v)):
                value = float(v)
        row[column] = value
        bad = bad or value is None
    row["is_bad"] = bad
    return row


def kept(entries, cap=90, order="document"):
    valid = valid_entries(entries)
    if cap is None:
        return valid
    if order == "document":
        return valid[:cap]
    dated = [e for e in valid if strict_date(e[0]) is not None]
    dated.sort(key=lambda e: strict_date(e[0]), reverse=True)
    return dated[:cap] + [e for e in valid if strict_date(e[0]) is None]


def load(payload_rows, target_rows, cap=90, order="document"):
    """The price table after loading ``payload_rows`` (dict rows) into ``target_rows``."""
    seen = {}
    for r in payload_rows:
        seen[r["fetch_id"]] = r
    best = {}
    for r in seen.values():
        status, entries = decode(r["http_status"], r["payload"])
        if status != "ok":
            continue
        typed = [type_entry(k, f, r["symbol"]) for k, f in kept(entries, cap, order)]
        if not typed or any(t["is_bad"] for t in typed):
            continue
        for t in typed:
            key = (t["date"], r["symbol"])
            rank = (r["fetched_at"], r["fetch_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, t)
    table = {(row[5], row[6]): row for row in set(target_rows)}
    for (d, s), (_, t) in best.items():
        table[(d, s)] = (t["open"], t["high"], t["low"], t["close"], t["volume"], d, s)
    return list(table.values())
