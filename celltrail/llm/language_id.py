"""Language identification by words first, then ever shorter character n-grams.

A known word votes with its log frequency in each language.  A word that the
model hasn't seen votes with its known 4-grams, or failing those its 3-grams,
and so on down to single characters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrail.llm.columns import packed, unpacked

TRAINING_DOCS = 10_000  # labelled documents that a model learns from at most
GRAM_SIZES = (4, 3, 2, 1)
UNKNOWN = "und"
SMOOTHING = 0.5
MEMORY = 200_000  # unseen words whose votes a task remembers

WORDS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> Counter[str]:
    """The words of a text and their numbers; signs such as ``½`` that only count as numbers split words."""
    counts = Counter(WORDS.findall(text.lower()))
    for word in [w for w in counts if not w.isalpha()]:
        n = counts.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            counts[part] += n
    return counts


@dataclass
class Frequencies:
    """Log frequencies of words or n-grams: a row for each, and a number for each language."""

    places: dict[str, int]
    rows: np.ndarray

    def get(self, key: str) -> np.ndarray | None:
        place = self.places.get(key)
        return None if place is None else self.rows[place]


@dataclass
class LanguageModel:
    """Log frequencies, one number for each language, of words and n-grams."""

    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]
    prior: np.ndarray
    seen: dict[str, np.ndarray] = field(default_factory=dict)

    def votes(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is None:
            known = self.seen.get(word)
        if known is None:
            if len(self.seen) >= MEMORY:
                self.seen.clear()
            known = self.seen[word] = self._back_off(word)
        return known

    def _back_off(self, word: str) -> np.ndarray:
        for size in GRAM_SIZES:
            table = self.grams[size]
            found = [table.places[g] for g in grams(word, size) if g in table.places]
            if found:
                return table.rows[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its share of the probability."""
        counts = letter_runs(text or "")
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        total = self.prior + np.array(list(counts.values()), float) @ np.stack([self.votes(w) for w in counts])
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word with a space on either side."""
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> Frequencies:
    places = {k: i for i, k in enumerate(dict.fromkeys(k for c in counts.values() for k in c))}
    rows = np.full((len(places), len(languages)), SMOOTHING)
    for i, language in enumerate(languages):
        rows[[places[k] for k in counts[language]], i] += list(counts[language].values())
    return Frequencies(places, np.log(rows / rows.sum(axis=0)))


def train(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the rows of ``labelled`` (id, text, lang) whose text and lang aren't null.

    ``max_docs`` documents, chosen by a hash of their ids, are enough; the
    model knows all of their words.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = usable.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_docs)
    sample = usable.join(F.broadcast(chosen.withColumnRenamed("id", "chosen")), F.col("id").eqNullSafe(F.col("chosen")))
    docs = dict(sample.groupBy("lang").count().collect())
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = sample.select("lang", words.alias("word")).groupBy("lang", "word").count().toArrow()
    languages = sorted(docs)
    by_word = {x: Counter() for x in languages}
    # In the order of the words, so that a model doesn't depend on partitions.
    for batch in counted.sort_by([("lang", "ascending"), ("word", "ascending")]).to_batches():
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            by_word[lang][word] = n
    by_gram = {}
    for size in GRAM_SIZES:
        counts = {x: Counter() for x in languages}
        for lang, known in by_word.items():
            for word, n in known.items():
                for g in grams(word, size):
                    counts[lang][g] += n
        by_gram[size] = _log_frequencies(counts, languages)
    everything = sum(docs.values())
    prior = np.array([math.log(docs[x] / everything) for x in languages])
    return LanguageModel(languages, _log_frequencies(by_word, languages), by_gram, prior)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model has learned no language.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.predict(text.as_py()) for text in batch.column(0).field(text_col)]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["row", "lang_pred", "score"])

    rows = docs.select(packed(docs))
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)


def drop_without_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, learned from their own labels."""
    model = train(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    return identify(docs, model, text_col).where(F.col("lang_pred") != UNKNOWN).select(*unpacked(docs))
