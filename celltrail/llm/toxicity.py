"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average of the vectors of its words' character n-grams, and a
linear softmax over that average gives the score.  Vectors and softmax are
trained together.  A misspelt or inflected word that no training text has
still shares most of its n-grams with the word that the model knows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrail.llm.columns import packed, unpacked

TRAINING_DOCS = 5_000  # labelled documents that a model learns from at most
GRAM_SIZES = (3, 4, 5, 6)  # characters, a space at either end of a word included
BUCKETS = 1 << 17  # n-grams share vectors by hash
HALF_TRUSTED = 200  # different n-grams with which a text's average counts half
DIMENSIONS = 6
EPOCHS = 8
BATCH = 128
LEARNING_RATE = 0.3
BLOCK = 1 << 18  # characters handled at once, also within one text

_U = np.uint64


@dataclass
class ToxicityModel:
    """``gains``: how far each n-gram bucket moves a text's log odds; ``bias``: the log odds without n-grams.

    The softmax is linear in the average, so a trained bucket vector counts
    only by its product with the softmax weights.
    """

    gains: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets the probability of the bias alone."""
        odds = np.full(len(texts), self.bias)
        for begin, end in _slices(texts):
            total, count = np.zeros((2, end - begin))
            short = np.zeros(0, np.int64)
            for size, text, bucket in subwords(texts[begin:end]):
                total += np.bincount(text, self.gains[bucket], end - begin)
                count += np.bincount(text, minlength=end - begin)
                if size == GRAM_SIZES[0]:
                    short = np.unique(np.concatenate((short, text * BUCKETS + bucket)))
            different = np.bincount(short // BUCKETS, minlength=end - begin)
            odds[begin:end] += total / np.maximum(count, 1) * trust(different)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def trust(different: np.ndarray) -> np.ndarray:
    """How far a text's average counts, by its number of different n-grams of the least size.

    A few words, or one that is repeated, have an extreme average by chance.
    """
    return different / (different + HALF_TRUSTED)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about BLOCK characters; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text or "") > BLOCK:
            yield begin, i
            begin, size = i, 0
        size += len(text or "")
    if texts:
        yield begin, len(texts)


@cache
def _in_words() -> np.ndarray:
    """For each character, whether it is a letter or digit."""
    return np.array([chr(i).isalnum() for i in range(sys.maxunicode + 1)])


def subwords(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n-gram size, text number, bucket) of every n-gram of every word, block by block.

    Words are runs of letters and digits, lower-cased; n-grams don't cross words.
    """
    padded = [f" {(text or '').lower()} " for text in texts]
    ends = np.cumsum([len(text) for text in padded])
    joined = "".join(padded)
    reach = max(GRAM_SIZES) - 1
    for begin in range(0, len(joined), BLOCK):
        block = joined[begin : begin + BLOCK + reach]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        in_word = _in_words()[codes]
        codes = np.where(in_word, codes, 32).astype(np.uint64)
        gaps = np.concatenate(([0], np.cumsum(~in_word)))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends - begin, 0, BLOCK), prepend=0))
        for size in GRAM_SIZES:
            n = min(len(block) - size + 1, BLOCK)
            if n <= 0:
                continue
            hashed = np.full(n, _U(size))
            for i in range(size):
                hashed = hashed * _U(0x9E3779B97F4A7C15) + codes[i : i + n]
            hashed = (hashed ^ (hashed >> _U(29))) * _U(0xBF58476D1CE4E5B9)
            whole = np.flatnonzero(gaps[size - 1 : size - 1 + n] == gaps[1 : n + 1])  # no gap but at the ends
            yield size, owner[whole], ((hashed[whole] ^ (hashed[whole] >> _U(32))) % _U(BUCKETS)).astype(np.int64)


def _shares(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket, share of the text's n-grams) for every bucket that a text has, in small types."""
    texts_of, buckets, shares = [], [], []
    for begin, end in _slices(texts):
        found = [(size, text * BUCKETS + bucket) for size, text, bucket in subwords(texts[begin:end])]
        different = np.unique(np.concatenate([key for size, key in found if size == GRAM_SIZES[0]])) // BUCKETS
        key, count = np.unique(np.concatenate([key for _, key in found]), return_counts=True)
        text = key // BUCKETS
        weight = trust(np.bincount(different, minlength=end - begin)) / np.maximum(np.bincount(text, count, end - begin), 1)
        texts_of.append((text + begin).astype(np.int32))
        buckets.append((key % BUCKETS).astype(np.int32))
        shares.append((count * weight[text]).astype(np.float32))
    return np.concatenate(texts_of), np.concatenate(buckets), np.concatenate(shares)


def fit(texts: list[str | None], toxic: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """Train vectors and softmax together by AdaGrad on the cross-entropy, both classes with equal weight.

    ``toxic`` holds 0 and 1.  Without both classes there is nothing to tell
    apart, and every text gets the share of toxic ones.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(BUCKETS), 500.0 if share else -500.0)
    batches = [_shares(texts[begin : begin + BATCH]) for begin in range(0, len(texts), BATCH)]
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 1 / DIMENSIONS, (DIMENSIONS, BUCKETS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    seen_vectors, seen_softmax, seen_bias = np.full(BUCKETS, 1e-8, np.float32), np.full(softmax.shape, 1e-8), np.full(2, 1e-8)
    target = np.eye(2)[toxic]
    importance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))[:, None]
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            (row, column, value), docs = batches[i], slice(i * BATCH, (i + 1) * BATCH)
            n = len(target[docs])
            average = np.stack([np.bincount(row, v[column] * value, n) for v in vectors], 1)
            odds = average @ softmax + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - target[docs]) * importance[docs] / n
            back = error @ softmax.T
            slope = np.stack([np.bincount(column, b[row] * value, BUCKETS) for b in back.T]).astype(np.float32)
            seen_vectors += (slope**2).mean(0)
            vectors -= LEARNING_RATE * slope / np.sqrt(seen_vectors)
            for parameter, seen, step in ((softmax, seen_softmax, average.T @ error), (bias, seen_bias, error.sum(0))):
                seen += step**2
                parameter -= LEARNING_RATE * step / np.sqrt(seen)
    return ToxicityModel((softmax[:, 1] - softmax[:, 0]) @ vectors, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (id, text) that ``labels`` (id, toxic) marks with 1 or 0.

    ``max_docs`` labelled documents, chosen by a hash of their ids, are
    enough.  Null ids and labels are left out.
    """
    known = labels.where("toxic IS NOT NULL").join(docs.select("id"), "id", "left_semi")
    chosen = known.select("id", "toxic").distinct().orderBy(F.xxhash64("id"), "id", "toxic").limit(max_docs)
    sample = docs.select("id", "text").join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "toxic", F.xxhash64("text")).toArrow()
    return fit(sample["text"].to_pylist(), np.array(sample["toxic"].to_pylist(), np.int64))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``score``, the probability (0 to 1) that the text is toxic.

    Null texts count as empty.  A text without words gets the model's score
    for no evidence at all.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shipped.value.scores(batch.column(0).field(text_col).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())], names=["row", "score"])

    rows = docs.select(packed(docs))
    return rows.mapInArrow(predict, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``."""
    return score(docs, model, text_col).where(F.col("score") < threshold).select(*unpacked(docs))
