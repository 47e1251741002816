"""Removing repeated passages by content-defined chunking.

A chunk ends where a rolling hash over the last bytes is the least of its
neighbourhood, so equal passages fall into equal chunks whatever was inserted
before them.  Every neighbourhood has such a place, also in text that repeats
a few words, so no passage is without chunk ends.  Chunks are compared by
digest over all documents; the document with the smallest id keeps each one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.llm import byte_words
from celltrail.llm.columns import packed, unpacked
from celltrail.llm.spans import join_spans, kept_bytes
from celltrail.sources.shared import materialize

HASHED = 16  # bytes before a chunk's end that decide on it
REACH = 31  # neighbouring places of which one or more end a chunk; chunks have half as many bytes on average
MIN_REPEAT = 64  # bytes; shorter repeats are ordinary phrases

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted ends of all chunks; every text that isn't empty ends with one.

    Of a passage of n bytes that two texts share, all but HASHED + 2 * REACH
    bytes at its edges fall into the same chunks in both.
    """
    ends = offsets[1:][np.diff(offsets) > 0]
    if len(data) < REACH:
        return ends
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):  # sums of 2, 4, ... HASHED neighbours, each shifted by its distance
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint32(shift))
    gear = (gear ^ (gear >> np.uint32(15))) * np.uint32(0x2C1B3C6D) | np.uint32(1)
    never = np.append(data[1:] & 0xC0 == 0x80, False)  # inside a character
    begins = offsets[:-1][np.diff(offsets) > 0]
    for i in range(HASHED - 1):  # the hashed bytes lie in one text
        never[np.minimum(begins + i, len(data) - 1)] = True
    gear[never] = 0xFFFFFFFF
    least = byte_words.sliding(gear, REACH, np.minimum)
    crossing = np.zeros(len(data) + 1, np.int64)  # neighbourhoods that would leave their text
    np.add.at(crossing, np.maximum(offsets[1:] - REACH + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    least[np.cumsum(crossing)[: len(least)] > 0] = 0
    edge = np.zeros(REACH - 1, np.uint32)
    chosen = byte_words.sliding(np.concatenate((edge, least, edge)), REACH, np.maximum) == gear
    return np.union1d(np.flatnonzero(chosen & ~never) + 1, ends)


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, start, end, digest) of the chunks of each slice of a batch (id, text)."""
    for row, data, offsets in byte_words.text_slices(batch.column(1)):
        ends = chunk_ends(data, offsets)
        starts = np.append(0, ends[:-1])[: len(ends)]
        text = np.searchsorted(offsets, starts, "right") - 1
        digests = byte_words.span_digests(data, starts, ends)
        # Equal chunks in a row, as in a line of dashes, need only one.
        first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]) | (text[1:] != text[:-1]))[: len(ends)])
        starts, text, digests = starts[first], text[first], digests[first]
        ends = ends[np.append(first[1:], len(ends))[: len(first)] - 1]
        yield row + text, (starts - offsets[text]).astype(np.int32), (ends - offsets[text]).astype(np.int32), digests.view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, starts, ends, digests in _cut(batch):
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(starts), pa.array(ends - starts), pa.array(digests)], names=["id", "start", "length", "digest"]
            )


def chunks(docs: DataFrame) -> DataFrame:
    """(id, start, length, digest) of every chunk of ``docs`` (id, text), in UTF-8 bytes.

    Equal chunks that follow each other are one row with the length of all.
    """
    return docs.select("id", "text").mapInArrow(_chunks, "id long, start int, length int, digest long")


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks (id, start, end, digest), without a digest where the batch itself shows them to be repeats.

    Such chunks need not meet others of their digest any more, so however
    often a chunk occurs, each batch sends only those of one document.
    Neighbouring repeats are joined.
    """
    for batch in batches:
        slices = list(_cut(batch))
        if not slices:
            continue
        row, start, end, digest = (np.concatenate(column) for column in zip(*slices, strict=True))
        ids = batch.column(0).to_numpy(zero_copy_only=False)[row]
        order = np.lexsort((ids, digest))
        begins = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
        repeated = np.empty(len(order), bool)
        repeated[order] = ids[order] > ids[order][np.flatnonzero(begins)][np.cumsum(begins) - 1]
        joined = repeated[1:] & repeated[:-1] & (row[1:] == row[:-1])
        first = np.flatnonzero(np.append(True, ~joined)[: len(order)])
        end = end[np.append(first[1:], len(order))[: len(first)] - 1]
        yield pa.record_batch(
            [pa.array(ids[first]), pa.array(start[first]), pa.array(end), pa.array(digest[first], mask=repeated[first])], names=["id", "start", "end", "digest"]
        )


def repeated_spans(docs: DataFrame, min_repeat: int = MIN_REPEAT) -> DataFrame:
    """(id, spans) for each document of ``docs`` (id, text) that repeats a passage of a smaller id.

    ``spans`` is a sorted array of (start, end) in UTF-8 bytes.  Neighbouring
    repeated chunks form one span; spans under ``min_repeat`` bytes are left
    alone.
    """
    judged = docs.where("id IS NOT NULL").select("id", "text").mapInArrow(_judged, "id long, start int, end int, digest long")
    # Repeats that are known already are spread over all tasks.
    meeting = Window.partitionBy(F.coalesce("digest", F.xxhash64("id", "start")), F.col("digest").isNull())
    repeated = judged.withColumn("owner", F.min("id").over(meeting)).where("digest IS NULL OR id > owner")
    return join_spans(repeated.select("id", "start", "end"), min_repeat)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeat: int = MIN_REPEAT) -> DataFrame:
    """The rows of ``docs`` with ``kept_text`` and ``spans``, what was cut out of the text.

    Passages that also stand in a document with a smaller id are removed;
    ``spans`` is null where nothing was.  Repeats inside one document stay.
    Rows that repeat an id count as one document, and each loses what any of
    them repeats.  Null texts stay null, and rows without an id are left as
    they are.  Input columns of the two names are replaced.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = materialize(repeated_spans(texts, min_repeat)).withColumnRenamed("id", "cut_id")
    rows = docs.select(packed(docs), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.join(spans, F.col("id") == F.col("cut_id"), "left").select(
        *unpacked(docs, "kept_text", "spans"), F.when(F.col("text").isNotNull(), F.decode(kept_bytes(F.col("text"), F.col("spans")), "UTF-8")).alias("kept_text"), "spans"
    )
