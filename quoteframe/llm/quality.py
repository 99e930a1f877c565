"""A quality classifier: logistic regression on hashed word n-grams.

Spark turns each text into two sequences of hashes: its words, and their shapes
(letters reduced to a mark, so that punctuation, capitals and symbols stay).
Features are single words, pairs of neighbouring words and pairs of
neighbouring shapes, hashed into a fixed number of weights; a pair of equal
words has one feature of its own, whatever the word. A text's score is the
sparse dot product of its feature frequencies with the weights.

The weights come from follow-the-regularised-leader updates over a bounded
sample of labelled rows; everything is scored on whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package

WEIGHTS = 1 << 18
TRAINING_ROWS = 4000
_REPEAT = 1


def _hashes(text: Column) -> Column:
    return F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.hash(w))


def word_and_shape_hashes(text: Column) -> tuple[Column, Column]:
    """Hashes of the words of a text and of their shapes; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}{2,}", "A"), r"[\p{L}\p{M}]{2,}", "a")
    return _hashes(text), _hashes(shape)


def _pairs(x: np.ndarray) -> np.ndarray:
    return (x[:-1] * np.uint32(0x9E3779B1) + (x[1:] ^ (x[1:] >> np.uint32(15))) * np.uint32(0x85EBCA77)) ^ np.uint32(0x5BD1E995)


def _features(words: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight positions for a run of texts: one per word, and two for each word and the next."""
    words, shapes = words.view(np.uint32), shapes.view(np.uint32)
    spread = lambda x: ((x ^ (x >> np.uint32(16))) * np.uint32(0xC2B2AE35)) >> np.uint32(14)
    neighbours = np.where(words[:-1] == words[1:], np.uint32(_REPEAT), _pairs(words))
    return spread(words), np.stack([spread(neighbours), spread(_pairs(shapes) + np.uint32(7))])


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Follow-the-regularised-leader updates for logistic loss, one labelled text at a time."""
    z, n, w = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            words, shapes, label = rows[i]
            one, two = _features(words, shapes)
            at, count = np.unique(np.concatenate([one, two.ravel()]), return_counts=True)
            x = SCALE * count / count.sum()
            zi, ni = z[at], n[at]
            wi = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(wi @ x, -35, 35))) - label) * x
            n[at] = ni + g * g
            z[at] = zi + g - (np.sqrt(n[at]) - np.sqrt(ni)) / alpha * wi
    shrunk = np.abs(z) > l1
    w[shrunk] = -(z[shrunk] - np.sign(z[shrunk]) * l1) / ((beta + np.sqrt(n[shrunk])) / alpha + l2)
    return w


SCALE = 10.0


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (columns ``id_col`` and ``quality``, 1 for good text).

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id. Of
    documents with one id, the text that sorts first is used.
    Null ids, other labels than 0 and 1, and labels without a document are left
    out; without any labelled row all weights are 0 and every score is 0.5.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words, shapes = word_and_shape_hashes(F.col("text"))
    # The chosen labels are at most max_rows small rows.
    chosen = chosen.groupBy("id").agg(F.collect_list("label").alias("labels"))
    found = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("labels").alias("labels"))
    found = found.select("id", "text", F.explode("labels").alias("label")).select("id", "label", words.alias("words"), shapes.alias("shapes"))
    table = found.toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    rows = [(w.values.to_numpy(), s.values.to_numpy(), y) for w, s, y in zip(table["words"], table["shapes"], table["label"].to_pylist())]
    return _train(rows)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The score of a text between 0 and 1; higher is better. Empty and null texts have a score too."""
    weights = weights.astype(np.float64)

    @F.arrow_udf("double")
    def score(words: pa.Array, shapes: pa.Array) -> pa.Array:
        offsets = words.offsets.to_numpy()
        first, last = offsets[0], offsets[-1]
        if first == last:
            return pa.array(np.zeros(0))
        one, two = _features(words.values.to_numpy()[first:last], shapes.values.to_numpy()[first:last])
        starts, ends = offsets[:-1] - first, offsets[1:] - first
        total = np.concatenate([[0.0], np.cumsum(weights[one])])
        pairs = np.concatenate([[0.0], np.cumsum(weights[two].sum(axis=0))])
        n = ends - starts
        dot = total[ends] - total[starts] + pairs[ends - 1] - pairs[starts]
        return pa.array(1 / (1 + np.exp(-np.clip(SCALE * dot / (3 * n - 2), -35, 35))))

    return score(*word_and_shape_hashes(text))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; repeated rows have equal scores. Other columns are not read."""
    ship_package(docs.sparkSession)
    weights = train_quality(docs, labels, id_col, text_col, max_rows)
    return docs.select(F.col(id_col).alias("doc_id"), quality_score(F.col(text_col), weights).alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, all columns kept."""
    ship_package(docs.sparkSession)
    weights = train_quality(docs, labels, id_col, text_col, max_rows)
    return docs.where(quality_score(F.col(text_col), weights) >= least)
