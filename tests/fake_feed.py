"""A made-up quote feed for tests: no network, deterministic bodies."""

import json


def fetch(symbol: str):
    if symbol == "DOWN":
        raise ConnectionError("made-up outage")
    if symbol == "RATE":
        return 200, json.dumps({"Note": "made-up rate limit"})
    body = {"Time Series (Daily)": {"2024-01-03": {"4. close": "11.0"}, "2024-01-02": {"4. close": "10.0"}}}
    return 200, json.dumps(body)
