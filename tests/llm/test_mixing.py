"""Mixing sources. All documents are made up for the tests."""

import re

import pytest

from quoteframe.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def _targets(sizes: dict, weights: list[float], share: float, most: int) -> dict:
    """Targets by raising one source after the other to its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, budget = {}, share * sum(sizes.values())
    while True:
        left = {s: w for s, w in weight.items() if s not in capped}
        level = (budget - sum(capped.values())) / sum(left.values()) if left else 0
        over = [s for s in left if level * weight[s] >= most * sizes[s]]
        if not over:
            return capped | {s: level * w for s, w in left.items()}
        capped |= {s: most * sizes[s] for s in over}


def test_sources_meet_their_targets_to_the_word(spark):
    texts = [" ".join(["w"] * (i % 37)) + "\t\n" for i in range(400)] + [None, "", " \x0b ", "long " * 20_000, " one word"]
    rows = [(i, t, ("hot", "b", None, "é")[0 if i % 2 else i % 4], "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, [3, 1, 2], share=1.5).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == words and len(got) == len(rows)
    sizes = {s: sum(words[r[0]] for r in rows if r[2] == s) for s in {r[2] for r in rows}}
    for source, target in _targets(sizes, [3, 1, 2], 1.5, 2).items():
        mine = [r for r in got if r.source == source]
        assert {round(r.target, 6) for r in mine} == {round(target, 6)} and {r.source_size for r in mine} == {sizes[source]}
        assert sum(r.taken for r in mine) == round(target)
    assert all(r.taken <= 2 * r["size"] for r in got)
    # A source gives all of its documents before one of them twice, and cuts one at most.
    partial = [r for r in got if r["size"] and r.taken % r["size"]]
    assert len({r.source for r in partial}) == len(partial)
    assert sorted(map(str, mix_sources(docs.repartition(7), [3, 1, 2], share=1.5).collect())) == sorted(map(str, got))


def test_repeated_rows_share_what_is_left_and_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d", "s", "")] * 10, SCHEMA)
    assert [r.taken for r in mix_sources(docs, [1], share=0.5).collect()] == [2] * 10
    assert mix_sources(docs.limit(0), [1]).collect() == []
    assert all(r.taken == 0 for r in mix_sources(spark.createDataFrame([(1, None, None, "")], SCHEMA), [1]).collect())
    with pytest.raises(ValueError):
        mix_sources(docs, [1, 0])
