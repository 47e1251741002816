"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of a few consecutive words, and each
window into shingles.  Shingles are ordered by how rarely they occur in the
documents.  A text that contains a whole window contains its rarest shingle,
so only that one, the window's prefix for full containment, is joined.  Each
meeting gives the place where the window would have to start; windows that
don't fit into the document there are left out, and the others are compared
word by word.

The benchmark is a stated query set.  It is shipped to the tasks in blocks of
bounded size, and the documents stream past it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrail.llm import byte_words
from celltrail.llm.columns import packed, unpacked

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 8 << 20  # benchmark text shipped at once

FOUND = "n_words long, hits array<long>, items array<string>"


@dataclass
class Windows:
    """Distinct windows of one length, with the items they come from."""

    words: np.ndarray  # a row of word fingerprints for each window
    items: list[list[str]]
    prefix: np.ndarray | None = None  # each window's rarest shingle
    offset: np.ndarray | None = None  # its place in the window

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.words.shape[1])

    def shingles(self) -> np.ndarray:
        width = self.words.shape[1] - self.shingle + 1
        return np.stack([byte_words.run_fingerprints(w, self.shingle) for w in self.words]).reshape(-1, width)


def cut_windows(rows: list, window: int) -> list[Windows]:
    """The windows of benchmark rows (item, text), by length; a shorter item is one window."""
    found: dict[int, dict[bytes, tuple[np.ndarray, set[str]]]] = {}
    for item, text in rows:
        for _, data, offsets in byte_words.text_slices(pa.array([text], pa.string())):
            starts, ends, _ = byte_words.word_spans(data, offsets, byte_words.NOT_WORD)
            words = byte_words.word_fingerprints(data, starts, ends)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                part = words[i : i + length]
                found.setdefault(length, {}).setdefault(part.tobytes(), (part, set()))[1].update([item] if item is not None else [])
    return [Windows(np.stack([w for w, _ in x.values()]), [sorted(i) for _, i in x.values()]) for _, x in sorted(found.items())]


def _doc_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in byte_words.text_slices(column):
        starts, ends, first = byte_words.word_spans(data, offsets, byte_words.NOT_WORD)
        yield byte_words.word_fingerprints(data, starts, ends), first


def _look_up(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``values`` that hold one of the sorted ``known``, and which one."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    places = np.flatnonzero(known[at] == values)
    return places, at[places]


def order_by_rarity(docs: DataFrame, blocks: list[Windows]) -> None:
    """Choose each window's prefix from counts of its shingles over all of ``docs`` (text)."""
    known = {}
    for w in blocks:
        known[w.shingle] = np.union1d(known.get(w.shingle, np.zeros(0, np.uint64)), w.shingles().ravel())
    shipped = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(v), np.int64) for k, v in shipped.value.items()}
        for batch in batches:
            for words, _ in _doc_words(batch.column(0)):
                for k, v in shipped.value.items():
                    totals[k] += np.bincount(_look_up(byte_words.run_fingerprints(words, k), v)[1], minlength=len(v))
        for k, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(n[seen])], names=["k", "place", "n"])

    counts = {k: np.zeros(len(v), np.int64) for k, v in known.items()}
    for k, place, n in docs.select("text").mapInArrow(count, "k long, place long, n long").groupBy("k", "place").agg(F.sum("n")).collect():
        counts[k][place] = n
    shipped.unpersist()
    for w in blocks:
        shingles = w.shingles()
        rarity = counts[w.shingle][np.searchsorted(known[w.shingle], shingles)]
        w.offset = rarity.argmin(axis=1)
        w.prefix = shingles[np.arange(len(shingles)), w.offset]
        order = np.argsort(w.prefix, kind="stable")
        w.words, w.prefix, w.offset, w.items = w.words[order], w.prefix[order], w.offset[order], [w.items[i] for i in order]


def occurrences(words: np.ndarray, first: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) for every place where a window's words stand in one document."""
    length = w.words.shape[1]
    prefixes, begin = np.unique(w.prefix, return_index=True)
    places, which = _look_up(byte_words.run_fingerprints(words, w.shingle), prefixes)
    n = np.diff(np.append(begin, len(w.prefix)))[which]
    window = np.repeat(begin[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
    start = np.repeat(places, n) - w.offset[window]
    fits = (start >= 0) & (start + length <= len(words))
    start, window = start[fits], window[fits]
    doc = np.searchsorted(first, start, "right") - 1
    fits = start + length <= first[doc + 1]
    start, window = start[fits], window[fits]
    for i in range(length):
        same = words[start + i] == w.words[window, i]
        start, window = start[same], window[same]
    return start, window


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) rows joined into one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack((spans[new, 0], np.maximum.reduceat(reach, np.flatnonzero(new))), axis=1)


def mark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``n_words``, ``hits`` and ``items``.

    ``hits`` lists starts and ends of the word ranges that benchmark windows
    cover, in turn; ``items`` names the items found, as text.  Words are runs
    of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z lower-cased.  Null and empty texts have no words and hit nothing; an
    item without an id is found but not named; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    n_blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found = docs.select(packed(docs), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        windows = cut_windows(rows, window)
        if windows:
            order_by_rarity(docs.select(F.col(text_col).alias("text")), windows)
        shipped = spark.sparkContext.broadcast(windows)

        def match(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, hits, named = [], batch.column(2).to_pylist(), batch.column(3).to_pylist()
                for words, first in _doc_words(batch.column(0).field(text_col)):
                    base = len(n_words)
                    n_words += np.diff(first).tolist()
                    for w in shipped.value:
                        start, which = occurrences(words, first, w)
                        doc = np.searchsorted(first, start, "right") - 1
                        for d in np.unique(doc).tolist():
                            own = start[doc == d] - first[d]
                            spans = np.concatenate((np.array(hits[base + d], np.int64).reshape(-1, 2), np.stack((own, own + w.words.shape[1]), axis=1)))
                            hits[base + d] = _merged(spans).ravel().tolist()
                            named[base + d] = sorted({*named[base + d], *(i for x in np.unique(which[doc == d]) for i in w.items[x])})
                yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(named, pa.list_(pa.string()))], names=batch.schema.names)

        found = found.mapInArrow(match, T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
    return found


def count_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each row of ``docs``."""
    marked = mark_passages(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, "text", **options)
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: x - total)  # ends minus starts
    return marked.select(
        F.col("row.id").alias("doc_id"),
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    return mark_passages(docs, benchmark, text_col, **options).where(F.size("hits") == 0).select(*unpacked(docs))
