"""Deduplication operators against brute force over small, odd tables. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quoteframe.llm import minhash_dedup, repeated_passages
from quoteframe.llm.exact_dedup import drop_exact_copies, exact_groups
from quoteframe.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from quoteframe.llm.personal_data import redact_personal_data
from quoteframe.llm.repeated_passages import remove_repeats
from quoteframe.llm.tables import saved
from quoteframe.llm.vector_dedup import bucket_keys, hash_shape, near_vectors

SCHEMA = "doc_id long, text string, row long, hash string"


def _stored(spark, rows, schema=SCHEMA):
    return saved(spark.createDataFrame(rows, schema), "test-documents")


def _documents(spark):
    rng = random.Random(1)
    words = ["ant", "bee", "cat", "dog", "elk", "fox"]
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 5, 40, 300, 300)]
    near = texts[4].split()
    near[7] = "owl"
    texts += [" ".join(near), texts[3], texts[3].replace(" ", "\n\t"), texts[5] + " ", None, "", " ", "é" * 50, texts[5]]
    ids = [*range(len(texts) - 2), None, 3]
    return [(i, t, 7, "x") for i, t in zip(ids, texts)]


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_exact_groups_are_equal_texts(spark, hash_bits):
    rows = _documents(spark)
    plain = [" ".join(f" {t or ''} ".replace("\n", " ").replace("\t", " ").split(" ")) for _, t, *_ in rows]
    plain = ["".join(c for i, c in enumerate(p[1:-1]) if not (c == " " and i and p[i] == " ")) for p in plain]
    got = exact_groups(_stored(spark, rows), block_bytes=16, hash_bits=hash_bits).collect()
    sizes = Counter(hashlib.sha256(p.encode()).hexdigest() for p in plain)
    assert Counter(r.text_sha256 for r in got) == sizes
    assert all(r.group_size == sizes[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(sizes)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = _stored(spark, [(1, "a  b", 1, "p"), (1, "a b", 1, "p"), (None, "a b", 2, "q"), (2, "c", 3, "r")])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[0] for r in kept.collect()) == [1, 2]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = [" ".join(base)]
    for i in range(60):
        words = base.copy()
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"n{rng.randrange(900)}"
        texts.append(" ".join(words).upper() if i % 7 == 0 else " ".join(words))
    texts += [None, "", "  ", "one", "one", "one two"]
    _assert_near_groups(spark, texts)


def test_short_texts_that_share_most_words_match_brute_force(spark):
    rng = random.Random(8)
    usual = [f"w{i}" for i in range(24)]
    texts = [" ".join([*usual[: rng.randrange(6, 24)], *(f"own{rng.randrange(300)}" for _ in range(rng.randrange(3)))]) for _ in range(250)]
    _assert_near_groups(spark, texts)


def test_near_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(1500):
        words = base.copy()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"own{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    usual, compared = minhash_dedup._confirmed, []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return usual(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "_confirmed", counted)
    got = near_duplicates(_stored(spark, [(i, t, 0, "") for i, t in enumerate(texts)]), width=3, percent=85).collect()
    # At most four changed words leave a text linked with the one that all come from.
    close = [i for i, t in enumerate(texts) if t.count("own") <= 4]
    assert {r.component_id for r in got if r.doc_id in close} == {min(r.component_id for r in got if r.doc_id in close)}
    assert sum(compared) < 4 * len(texts), compared


def _assert_near_groups(spark, texts):
    """Groups of texts that share 85 % of their three-word shingles, against all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates(_stored(spark, [(i, t, 0, "") for i, t in enumerate(texts)]), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("window", [5, 12])
def test_repeated_passages_match_brute_force(spark, window):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=k)) for k in (0, 3, 10, 60, 200, 90, 20, 31)] + ["a" * 50, "ab" * 40, None, "a" * 50, "éxyzw"]
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + window] for b in bodies for i in range(len(b) - window + 1))
    expected = {}
    for n, b in enumerate(bodies):
        gone = {j for i in range(len(b) - window + 1) if counts[b[i : i + window]] > 1 for j in range(i, i + window)}
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        expected[n] = (len(b), len(gone), sum(i - 1 not in gone for i in gone), kept)
    got = remove_repeats(_stored(spark, [(i, t, 0, "") for i, t in enumerate(texts)]), window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_a_passage_with_many_surroundings_is_not_ordered_in_one_task(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda k: "".join(rng.choices("abcdefghijklmnop", k=k))
    passage, usual = text(70), repeated_passages._repeats
    texts = [text(rng.randrange(20, 60)) + passage + text(rng.randrange(40)) for _ in range(6000)]

    def watched(window, gram):
        order = usual(window, gram)

        def run(collection):
            assert collection["anchor"].value_counts().max() <= 5000
            return order(collection)

        return run

    monkeypatch.setattr(repeated_passages, "_repeats", watched)
    counts = Counter(t[i : i + 50] for t in texts for i in range(len(t) - 49))
    gone = [len({j for i in range(len(t) - 49) if counts[t[i : i + 50]] > 1 for j in range(i, i + 50)}) for t in texts]
    got = remove_repeats(_stored(spark, [(i, t, 0, "") for i, t in enumerate(texts)]), 50, with_text=False).collect()
    assert {r.doc_id: r.n_removed for r in got} == dict(enumerate(gone))


@pytest.mark.parametrize("operator", [drop_exact_copies, drop_near_duplicates, redact_personal_data, remove_repeats])
def test_results_stay_with_their_rows_when_files_are_split_anew(spark, operator):
    texts = [f"Reach us by telephone number: {'+1 555 010' if i % 8 else '555-010'} {i // 2:04d} today" for i in range(64)]
    passage = "".join(random.Random(6).choices("abcdefgh", k=450))
    texts += [f"{i} {passage}" if i % 5 == 0 else f"text {i // 2} alone" for i in range(64)]
    docs = saved(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(16, "doc_id"), "test-documents")
    expected = sorted(map(str, operator(docs).collect()))
    result, setting = operator(docs), "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "4m")
    try:
        assert sorted(map(str, result.collect())) == expected
    finally:
        spark.conf.set(setting, usual)


def test_near_vectors_count_links_of_usable_vectors(spark):
    rng = np.random.default_rng(5)
    one = rng.normal(size=16)
    vectors = [one, one, one + 0.02 * rng.normal(size=16), one * 3, -one, np.zeros(16), np.full(16, np.nan)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)] + [(7, [float(x) for x in one], 2), (8, [float(x) for x in one], None), (9, None, 1), (10, [], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(_stored(spark, rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got == {i: (3, 0, i == 0) for i in range(4)} | {i: (0, i, True) for i in range(4, 11)}


@pytest.mark.parametrize("bucket_rows", [2048, 1])
def test_near_vectors_match_brute_force(spark, bucket_rows):
    """Families of vectors around the threshold; small buckets take the most rotations."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(150, 16))
    x = np.concatenate([centres + spread * rng.normal(size=centres.shape) for spread in (0, 0.1, 0.14, 0.18, 0.22)]).astype(np.float32)
    labels = np.arange(len(x)) % 150 % 3
    unit = x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    assert 300 < linked.sum() / 2 < 1000
    reached = np.arange(len(x))
    for _ in x:
        reached = np.minimum(reached, np.where(linked, reached, len(x)).min(axis=1))
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, labels))]
    got = near_vectors(_stored(spark, rows, "vec_id long, embedding array<float>, label int"), bucket_rows=bucket_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (n, c) for i, (n, c) in enumerate(zip(linked.sum(axis=1).tolist(), reached.tolist()))}


def test_buckets_grow_far_slower_than_the_table():
    """In 16 dimensions rotations overlap somewhat, so buckets still grow: 2.7 times for 16 times the vectors."""
    x = np.random.default_rng(9).normal(size=(64_000, 16))
    partners = {}
    for n in (4_000, 64_000):
        counts = np.unique(bucket_keys(x[:n], *hash_shape(16, 0.98, n, bucket_rows=16)), return_counts=True)[1]
        partners[n] = (counts**2).sum() / counts.sum()
    assert hash_shape(16, 0.98, 4_000, 16)[0] == 2 and hash_shape(16, 0.98, 64_000, 16)[0] == 3
    assert partners[64_000] < 4 * partners[4_000]
    assert hash_shape(64, 0.98, 100_000) == (2, 5)


def test_empty_tables(spark):
    empty = _stored(spark, [])
    assert exact_groups(empty).count() == near_duplicates(empty).count() == remove_repeats(empty).count() == 0
    assert near_vectors(_stored(spark, [], "vec_id long, embedding array<float>, label int")).count() == 0
