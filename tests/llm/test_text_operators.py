"""Encoding, packing, sharding, quality, url and personal-data operators. All texts and addresses are made up for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteframe.llm import quality
from quoteframe.llm.packing import pack_documents
from quoteframe.llm.personal_data import find_personal_data, learn_identifiers, redact_personal_data, span_text
from quoteframe.llm.quality import score_documents
from quoteframe.llm.sampled_pieces import decode_pieces, encode_sampled
from quoteframe.llm.sharding import assign_shards
from quoteframe.llm.tables import saved
from quoteframe.llm.url_filter import Rule, judge_urls, spread_scores

TEXTS = ["A  small text, isn't it?", "", None, "▁x ▁ 日本語\n🎉", "x" * 5000, "word " * 3000, "<|endoftext|> ΑΣ 1234", "same", "same", "a\x00b", "İstanbul' İ!"]


def _documents(spark, texts=TEXTS):
    rows = [(i if i != 1 else None, t, "clash") for i, t in enumerate(texts)]
    return saved(spark.createDataFrame(rows, "doc_id long, text string, row string"), "test-documents")


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    encoded = encode_sampled(_documents(spark))
    assert encoded.where(~decode_pieces(F.col("pieces")).eqNullSafe(F.col("text"))).count() == 0
    again = encode_sampled(_documents(spark).repartition(5))
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))


def test_packing_keeps_every_token_once_within_all_limits(spark):
    pieces = pack_documents(_documents(spark), max_tokens=128, max_segments=3, max_loss_tokens=100).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.start)):
        ids.setdefault(p.doc_id, []).extend(p.input_ids)
    for i in (0, 3, 4, 5, 6, 9, 10):
        assert ids[i] == tokenizer.encode(TEXTS[i], add_special_tokens=False).ids + [1]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        sequences.setdefault(p.sequence_id, []).append(p)
    for held in sequences.values():
        assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held[:-1])]).tolist()
        assert len(held) <= 3 and sum(p.length for p in held) <= 100


def test_shards_are_balanced_and_gapless(spark):
    texts = ["t" * (i % 50) for i in range(900)] + ["copy of one text"] * 600
    rows = assign_shards(_documents(spark, texts), 6).toPandas()
    assert len(rows) == 1500
    by = rows.groupby("shard")
    assert (by["slot"].max() + 1 == by.size()).all() and (by["slot"].nunique() == by.size()).all()
    assert by["size"].sum().max() < 1.05 * by["size"].sum().mean()


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    texts = [f"text {i % 700}" + " word" * (i % 700 % 9) for i in range(1400)] + ["medium group"] * 150 + ["large group"] * 900
    placed = assign_shards(_documents(spark, texts), 8, bundles_per_shard=64).toPandas()
    shards = placed.groupby("text_crc32")["shard"].agg(["nunique", "size"])
    assert shards[shards["size"] <= 150]["nunique"].max() == 1 and shards[shards["size"] == 900]["nunique"].item() > 2
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean()
    assert assign_shards(_documents(spark, []), 8).count() == 0


def test_quality_is_learned_from_labels(spark):
    rng = np.random.default_rng(0)
    text = lambda bad: " ".join(f"w{x}" + "$$" * bad for x in rng.integers(0, 500, 60))
    rows = [(i, text(i % 3 == 0)) for i in range(300)] + [(None, None), (900, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(None, 1), (5000, 1), (7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i % 3 != 0) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302


def test_training_takes_one_document_for_each_label(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 2, f"text {i % 2}") for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "_train", len)
    assert quality.train_quality(docs, labels) == 2


def test_urls_follow_the_longest_rule_then_links(spark):
    link = '<a href="http://shop.test/x">x</a>'
    rows = [(1, "http://A.org/en/1", link), (2, "http://a.org/es/1", None), (3, "http://shop.test/x", ""), (4, "http://bad.test/?q", ""), (5, "http://fan.test/y#z", '<a href=//bad.test/>'), (6, None, link), (7, "no scheme", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("block", "bad.test", "/"), Rule("block", "bad.test", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[1] == ("a.org", "/en/1", "org/", "allow") and got[2] == ("a.org", "/es/1", "a.org/es/", "block")
    assert got[3][2:] == (None, "allow") and got[4] == ("bad.test", "/", "bad.test/", "block")
    assert got[5] == ("fan.test", "/y", None, "block") and got[6] == got[7] == ("", "", None, "allow")


def test_distrust_reaches_hosts_many_links_away(spark):
    links = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1) for i in range(11)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", 0.0, 1.0)], "host string, trust double, distrust double")
    scores = {r.host: r.distrust for r in spread_scores(links, seeds).collect()}
    assert len(scores) == 12 and all(abs(scores[f"h{i}"] - 0.15 * 0.85**i) < 1e-6 for i in range(12))


def test_learned_identifiers_open_further_contexts(spark):
    number, caller = ("by telephone number: ", " today"), ("The caller id was ", " again")
    rows = [(f"+1 555 010 {i:04d}", *number) for i in range(40)]
    rows += [(f"555-010-70{i:02d}", *context) for i in range(8) for context in (number, caller)]
    rows += [("555-010-9999", *caller)] + [(f"1{i:04d}", "in the year ", " or so") for i in range(20)]
    found = learn_identifiers(spark.createDataFrame(rows, "value string, before string, after string")).collect()
    assert {tuple(r) for r in found} == {(v, "phone") for v in ["555-010-9999", *(f"555-010-70{i:02d}" for i in range(8))]}


def test_personal_data_is_found_learned_and_hidden(spark):
    seeds = [f"Reach us by telephone number: +1 555 010 {i:04d} today" for i in range(40)]
    texts = [*seeds, "Reach us by telephone number: 555-010-7777 today", "é a@b.test, 10.0.0.300 and 10.0.0.3", None, "clean text 42"]
    docs = _documents(spark, texts)
    found = {r.doc_id: (r.base, r.learned) for r in find_personal_data(docs).select("doc_id", span_text(F.col("base")).alias("base"), span_text(F.col("learned")).alias("learned")).collect()}
    assert found[40] == ("", "phone:30:42") and found[41] == ("email:2:10,ip:27:35", "") and found[43] == found[42] == ("", "")
    hidden = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert hidden[40] == "Reach us by telephone number: <phone> today" and hidden[41] == "é <email>, 10.0.0.300 and <ip>"
    assert hidden[42] is None and hidden[43] == "clean text 42"
