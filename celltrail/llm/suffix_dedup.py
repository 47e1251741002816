"""Exact removal of repeated byte strings by a distributed merge of sorted suffixes.

A string of ``length`` bytes that occurs in two documents has the same least
``GRAM``-byte piece in both.  It is therefore enough to sort the suffixes
that start at such pieces, the anchors, about one in thirteen.

1. Anchors are counted by hash.  Those of one document alone can't lie in a
   repeat and need no further work.
2. Each part of the documents sorts the suffixes at its remaining anchors, as
   far as a repeat around the anchor can reach, and sends them as front-coded
   runs: each suffix without the prefix that it shares with the one before.
3. The runs that share an anchor's hash range meet in one task.  A loser tree
   merges them; it knows how much each candidate shares with the last suffix
   it gave out and never compares these bytes again.
4. Equal suffixes are repeats as a whole.  The different ones are compared by
   the windows of ``length`` bytes around their anchor.

An anchor with very many suffixes would be too much for one task.  The windows
around such anchors are rows of their own, which Spark groups by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.llm import byte_words
from celltrail.llm.columns import packed, unpacked
from celltrail.llm.spans import join_spans
from celltrail.sources.shared import materialize

LENGTH = 50
GRAM = 26
PART_BYTES = 16 << 20  # text that one task sorts, and anchors' share that one task merges
CROWD = 100_000  # suffixes at one anchor from which their windows are grouped by Spark
_CROWDED = -1  # stands for the part where an anchor has more suffixes than that
_U = np.uint64


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the least pieces of all strings of ``length`` bytes in each text."""
    width = length - gram + 1
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    starts = np.arange(len(data) - gram + 1)
    hashes = byte_words.span_digests(data, starts, starts + gram) | _U(1)
    least = byte_words.sliding(hashes, width, np.minimum)
    crossing = np.zeros(len(data) + 1, np.int64)  # strings that would leave their text
    np.add.at(crossing, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    least[np.cumsum(crossing)[:n] > 0] = 0
    edge = np.zeros(width - 1, _U)
    best = byte_words.sliding(np.concatenate((edge, least, edge)), width, np.maximum)
    places = np.flatnonzero(best == hashes)
    return places, hashes[places]


def _short(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that a hash belongs to, and 32 more bits of it."""
    return (hashes % _U(parts)).astype(np.int64), (hashes >> _U(32)).astype(np.uint32)


def _count_anchors(batches: Iterator[pa.RecordBatch], parts: int, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """For each range of hashes, which anchors occur in which part's documents."""
    for batch in batches:
        part = batch.column(2).to_numpy(zero_copy_only=False)
        found = []
        for row, data, offsets in byte_words.text_slices(batch.column(1)):
            places, hashes = anchors(data, offsets, length, gram)
            text = row + np.searchsorted(offsets, places, "right") - 1
            group, short = _short(hashes, parts)
            if len(text):
                found.append(np.unique(np.rec.fromarrays((group, part[text], short, text), names="group,part,short,text"), return_counts=True))
        if not found:
            continue
        rows, uses = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((rows["short"], rows["part"], rows["group"]))
        group, of, short = (rows[k][order] for k in ("group", "part", "short"))
        new = np.append(True, (group[1:] != group[:-1]) | (of[1:] != of[:-1]) | (short[1:] != short[:-1]))
        first = np.flatnonzero(new)
        several = np.diff(np.append(first, len(new))) > 1
        uses = np.minimum(np.add.reduceat(uses[order], first), 0xFFFF).astype(np.uint16)
        group, of, short = group[first], of[first], short[first]
        cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        ends = np.append(cuts[1:], len(group))
        packed_rows = [(of[a:b].astype(np.int32).tobytes(), short[a:b].tobytes(), np.packbits(several[a:b]).tobytes(), uses[a:b].tobytes()) for a, b in zip(cuts, ends, strict=True)]
        yield pa.record_batch([pa.array(group[cuts]), *(pa.array(x, pa.binary()) for x in zip(*packed_rows, strict=True))], names=["range", "part", "short", "several", "uses"])


def _shared_anchors(table: pa.Table, crowd: int) -> pa.Table:
    """The anchors of one range that two documents have, for each part that needs them.

    Those with more than ``crowd`` suffixes are listed once, for the part _CROWDED.
    """
    part = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table["part"]])
    short = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["short"]])
    several = np.concatenate([np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(x.as_py()) // 4).astype(bool) for s, x in zip(table["several"], table["short"], strict=True)])
    uses = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["uses"]])
    order = np.argsort(short, kind="stable")
    part, short, several, uses = part[order], short[order], several[order], uses[order]
    new = np.append(True, short[1:] != short[:-1])
    group = np.cumsum(new) - 1
    shared = (np.bincount(group) > 1) | (np.bincount(group, several) > 0)
    crowded = shared & (np.bincount(group, uses) > crowd)
    use = (shared & ~crowded)[group]
    once = new & crowded[group]
    part = np.append(part[use], np.full(once.sum(), _CROWDED, part.dtype))
    short = np.append(short[use], short[once])
    order = np.lexsort((short, part))
    part, short = part[order], short[order]
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(part))
    which = table["range"][0].as_py()
    return pa.table(
        {
            "part": pa.array(part[cuts], pa.int64()),
            "range": pa.array([which] * len(cuts), pa.int64()),
            "short": pa.array([short[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
        }
    )


def surroundings(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, length: int, gram: int) -> np.ndarray:
    """A row of bytes for each anchor: the suffix, what stands before it in reverse, and the lengths of both.

    Both end where a repeat around the anchor or the text itself ends; zeros fill the rest.
    """
    before = length - gram
    text = np.searchsorted(offsets, places, "right") - 1
    right = np.minimum(length, offsets[text + 1] - places)
    left = np.minimum(before, places - offsets[text])
    out = np.zeros((len(places), length + before + 2), np.uint8)
    padded = np.concatenate((np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)))
    for i in range(length):
        out[:, i] = padded[places + before + i] * (i < right)
    for i in range(before):
        out[:, length + i] = padded[places + before - 1 - i] * (i < left)
    out[:, -2], out[:, -1] = right, left
    return out


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as the lengths of their shared prefixes and the bytes that follow these."""
    shared = np.zeros(len(rows), np.uint8)
    differs = rows[1:] != rows[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return shared.tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def _sorted_runs(docs: pa.Table, shared: pa.Table, parts: int, length: int, gram: int) -> pa.Table:
    """One part's front-coded runs, one for each range of anchors' hashes."""
    wanted = [np.frombuffer(s.as_py(), np.uint32).astype(np.int64) + (r.as_py() << 32) for r, s in zip(shared["range"], shared["short"], strict=True)]
    wanted = np.sort(np.concatenate(wanted)) if wanted else np.zeros(0, np.int64)
    ids = docs["id"].to_numpy()
    found = []
    for chunk, first in zip(docs["text"].chunks, np.cumsum([0, *map(len, docs["text"].chunks)]), strict=False):
        for row, data, offsets in byte_words.text_slices(chunk) if len(wanted) else ():
            places, hashes = anchors(data, offsets, length, gram)
            group, short = _short(hashes, parts)
            key = short.astype(np.int64) + (group << 32)
            at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
            use = wanted[at] == key
            places, group = places[use], group[use]
            text = np.searchsorted(offsets, places, "right") - 1
            found.append((group, surroundings(data, offsets, places, length, gram), ids[first + row + text], (places - offsets[text]).astype(np.int32)))
    out: dict[str, list] = {"range": [], "shared": [], "rest": [], "ids": [], "places": []}
    if found:
        group, rows, id_, place = (np.concatenate(x) for x in zip(*found, strict=True))
        by_group = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[by_group], np.arange(parts + 1))
        for r in np.flatnonzero(np.diff(cuts)):
            own = by_group[cuts[r] : cuts[r + 1]]
            width = rows.shape[1]
            # Big-endian words compare like the bytes they hold.
            words = np.pad(rows[own], ((0, 0), (0, -width % 8))).view(">u8")
            own = own[np.lexsort((id_[own], *words.T[::-1]))]
            prefixes, rest = front_code(rows[own])
            for k, v in zip(out, (int(r), prefixes, rest, id_[own].tobytes(), place[own].tobytes()), strict=True):
                out[k].append(v)
    return pa.table({k: pa.array(v, pa.int64() if k == "range" else pa.binary()) for k, v in out.items()})


class LoserTree:
    """Merges front-coded sorted runs of rows of one width.

    Every waiting row comes with the number of bytes that it shares with the
    last row given out.  Of two rows the one that shares more is smaller; only
    rows that share equally much are compared, from that byte on.
    """

    def __init__(self, runs: list[tuple[bytes, bytes]], width: int):
        self.runs, self.width = runs, width
        self.at = [0] * len(runs)  # next row
        self.rest_at = [0] * len(runs)  # its first byte in the run's rest
        self.row: list[bytes | None] = [b""] * len(runs)
        self.shared = [0] * len(runs)
        for run in range(len(runs)):
            self._advance(run)
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.losers = [-1] * self.size
        self.winner = self._fill(1)

    def _advance(self, run: int) -> None:
        prefixes, rest = self.runs[run]
        i = self.at[run]
        if i == len(prefixes):
            self.row[run] = None
            return
        shared, start = prefixes[i], self.rest_at[run]
        end = start + self.width - shared
        self.row[run] = self.row[run][:shared] + rest[start:end]
        self.shared[run], self.rest_at[run], self.at[run] = shared, end, i + 1

    def _fill(self, node: int) -> int:
        if node >= self.size:
            return node - self.size if node - self.size < len(self.runs) else -1
        a, b = self._fill(2 * node), self._fill(2 * node + 1)
        winner, self.losers[node] = self._play(a, b)
        return winner

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """The run with the smaller row first; the loser then knows what it shares with the winner."""
        if b < 0 or self.row[b] is None:
            return a, b
        if a < 0 or self.row[a] is None:
            return b, a
        shared = self.shared
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, i = self.row[a], self.row[b], shared[a]
        if x == y:
            shared[b] = self.width
            return a, b
        while x[i] == y[i]:
            i += 1
        if x[i] < y[i]:
            shared[b] = i
            return a, b
        shared[a] = i
        return b, a

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        """(run, row, bytes shared with the row before) in order."""
        while self.winner >= 0 and self.row[self.winner] is not None:
            run = self.winner
            yield run, self.row[run], self.shared[run]
            self._advance(run)
            node = (run + self.size) >> 1
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node >>= 1
            self.winner = run


def _repeats(table: pa.Table, length: int, gram: int) -> pa.Table:
    """(id, start, end) of what the suffixes of one range repeat of documents with smaller ids."""
    before = length - gram
    width = length + before + 2
    tree = LoserTree([(a.as_py(), b.as_py()) for a, b in zip(table["shared"], table["rest"], strict=True)], width)
    order, kinds, distinct = [], [], []
    for run, row, shared in tree:
        if shared < width or not distinct:
            distinct.append(row)
        order.append(run)
        kinds.append(len(distinct) - 1)
    sizes = [len(x.as_py()) for x in table["shared"]]
    # The merge takes each run's rows in their order.
    merged = np.argsort(np.argsort(np.array(order), kind="stable"), kind="stable") if order else np.zeros(0, np.int64)
    ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ids"]])[merged]
    places = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table["places"]])[merged]
    assert sum(sizes) == len(order)
    kinds = np.array(kinds)
    rows = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, width)
    owner = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(owner, kinds, ids)

    right, left = rows[:, -2].astype(np.int64), rows[:, -1].astype(np.int64)
    digest = lambda part: np.cumsum(byte_words._BYTE_VALUE[part] * byte_words.powers(part.shape[1])[0], axis=1, dtype=_U)
    suffixes, prefixes = digest(rows[:, :length]), digest(rows[:, length : length + before])
    furthest, nearest = np.full(len(rows), -1), np.full(len(rows), before + 1)  # bytes before the anchor
    for back in range(before + 1):
        fits = np.flatnonzero((back <= left) & (length - back <= right))
        key = byte_words.mix(suffixes[fits, length - back - 1]) + (prefixes[fits, back - 1] if back else _U(0))
        _, same = np.unique(key, return_inverse=True)
        first = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, same, owner[fits])
        hit = fits[first[same] < owner[fits]]
        furthest[hit], nearest[hit] = back, np.minimum(nearest[hit], back)
    copied = ids > owner[kinds]  # all around the anchor stands in the owner too
    back = np.where(copied, left[kinds], furthest[kinds])
    ahead = np.where(copied, right[kinds], length - nearest[kinds])
    use = back >= 0
    return pa.table({"id": ids[use], "start": (places - back)[use].astype(np.int64), "end": (places + ahead)[use].astype(np.int64)})


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, parts: int, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """(id, start, digest) of all strings of ``length`` bytes around the ``wanted`` anchors."""
    for batch in batches:
        ids = batch.column(0)
        for row, data, offsets in byte_words.text_slices(batch.column(1)):
            places, hashes = anchors(data, offsets, length, gram)
            group, short = _short(hashes, parts)
            places = places[np.isin(short.astype(np.int64) + (group << 32), wanted)]
            text = np.searchsorted(offsets, places, "right") - 1
            starts = places[:, None] - np.arange(length - gram + 1)
            starts = np.unique(starts[(starts >= offsets[text][:, None]) & (starts + length <= offsets[text + 1][:, None])])
            text = np.searchsorted(offsets, starts, "right") - 1
            digests = byte_words.span_digests(data, starts, starts + length)
            yield pa.record_batch(
                [ids.take(pa.array(row + text)), pa.array((starts - offsets[text]).astype(np.int64)), pa.array(digests.view(np.int64))],
                names=["id", "start", "digest"],
            )


def _crowded_repeats(texts: DataFrame, wanted: np.ndarray, parts: int, length: int, gram: int) -> DataFrame:
    """(id, start, end) of the strings around the ``wanted`` anchors that a document with a smaller id has too."""
    found = texts.select("id", "text").mapInArrow(lambda batches: _windows(batches, wanted, parts, length, gram), "id long, start long, digest long")
    found = materialize(found)
    owners = found.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    return found.join(owners, "digest").where("id > owner").select("id", "start", (F.col("start") + length).alias("end"))


def repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """(id, spans) for each document of ``docs`` (id, text) that repeats ``length`` bytes of a smaller id.

    Anchors with more than ``crowd`` suffixes are handled apart, with the same result.
    """
    texts = docs.where("id IS NOT NULL").select("id", "text").where(F.octet_length("text") >= length)
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(-(-total // PART_BYTES)) or 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    counted = texts.mapInArrow(
        lambda batches: _count_anchors(batches, parts, length, gram), "range long, part binary, short binary, several binary, uses binary"
    )
    shared = materialize(counted.groupBy("range").applyInArrow(lambda table: _shared_anchors(table, crowd), "part long, range long, short binary"))
    runs = texts.groupBy("part").cogroup(shared.where(F.col("part") != _CROWDED).groupBy("part")).applyInArrow(
        lambda left, right: _sorted_runs(left, right, parts, length, gram),
        "range long, shared binary, rest binary, ids binary, places binary",
    )
    found = runs.groupBy("range").applyInArrow(lambda table: _repeats(table, length, gram), "id long, start long, end long")
    crowded = shared.where(F.col("part") == _CROWDED).select("range", "short").collect()
    if crowded:
        wanted = np.concatenate([np.frombuffer(short, np.uint32).astype(np.int64) + (group << 32) for group, short in crowded])
        found = found.unionByName(_crowded_repeats(texts, wanted, parts, length, gram))
    return join_spans(found)


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The rows of ``docs`` with ``spans``: the UTF-8 bytes that also stand in a document with a smaller id.

    A byte counts if any string of ``length`` bytes around it starts in such a
    document.  ``spans`` is a sorted array of (start, end), null where nothing
    repeats.  Null, empty and shorter texts repeat nothing; rows without an id
    are neither searched nor changed; rows that repeat an id are one document
    and share their spans, so their texts should be equal.  An input column
    named ``spans`` is replaced.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = materialize(repeated_strings(texts, length, gram)).withColumnRenamed("id", "cut_id")
    rows = docs.select(packed(docs), F.col(id_col).cast("long").alias("id"))
    return rows.join(spans, F.col("id") == F.col("cut_id"), "left").select(*unpacked(docs, "spans"), "spans")
