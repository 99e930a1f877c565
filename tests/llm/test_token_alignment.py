"""Alignment of two tokenizers. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteframe.llm.token_alignment import align_documents, linked_pairs
from quoteframe.llm.word_encoder import byte_letters

TEXTS = [
    "A small text, isn't it?", "", None, "x  double \n spaces\t\n", "\n line breaks \r\n here ", "日本語のテキスト 🎉🎉", "▁kept▁", "a\x00b \x1c c\x85d",
    "<|endoftext|> <s> </s>", "same words here", "same words here", "l" * 3000, "many words " * 30_000, " ", "tail ", "don't can't 12345 !!??",
]


def _tokens(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[list[tuple]]:
    """Per tokenizer: id, first byte and end of every token; none where bytes are not kept."""
    if not text:
        return [[], []]
    letters = {letter: byte for byte, letter in byte_letters().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    sides = [
        [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [(i, piece(i)) for i in b.encode(text)],
    ]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [[], []]
    out = []
    for side in sides:
        end, placed = 0, []
        for i, token in side:
            placed.append((i, end, end := end + len(token)))
        out.append(placed)
    return out


def _expected(texts):
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts, found = Counter(), []
    for text in texts:
        left, right = _tokens(text, a, b)
        links, at = [], 0
        for i, start, end in left:
            while right[at][2] <= start:
                at += 1
            k = at
            while k < len(right) and right[k][1] < end:
                links.append((i, right[k][0]))
                k += 1
        limits = {e for *_, e in left} & {e for *_, e in right}
        sides = []
        for side in (left, right):
            groups = [[]]
            for i, _, end in side:
                groups[-1].append(str(i))
                if end in limits:
                    groups.append([])
            sides.append([",".join(g) for g in groups[:-1]])
        groups = ";".join("|".join(g) for g in zip(*sides))
        counts.update(set(links))
        found.append((len(left), len(right), len(limits), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(n, top.get(i, 0))
    rows = [(*sizes, len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links), sha) for *sizes, links, sha in found]
    return rows, counts, top


def test_alignment_equals_a_token_by_token_walk(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, block string").repartition(3)
    rows, counts, top = _expected(TEXTS)
    assert [tuple(r)[1:] for r in sorted(align_documents(docs).collect())] == rows
    assert {(r.a, r.b): (r["count"], r.best) for r in linked_pairs(docs).collect()} == {p: (n, n == top[p[0]]) for p, n in counts.items()}


def test_empty_tables_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string")
    assert list(map(tuple, align_documents(docs).collect())) == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
    assert align_documents(docs.limit(0)).collect() == []
