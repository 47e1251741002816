"""Near-duplicate detection by MinHash, banding and exact confirmation.

1. Each text becomes its set of word shingles, a signature of universal hash
   minima, and one key for each band of the signature.
2. Texts with equal sets are merged first, so a group of copies costs one row.
3. Texts that share a band are candidates.  A few rounds compare each text
   with the closest of its bands' hubs, which settles nearly all groups at a
   cost in proportion to the number of texts.  The last round tests what is
   left: all pairs that share a band but are still in different components.
   Pairs of small bands are joined; the texts of a large band meet in blocks,
   which give out links alone.
4. A candidate pair must agree in its signatures' bits and is then confirmed
   on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm import byte_words
from celltrail.llm.columns import packed, unpacked
from celltrail.llm.components import connected_components
from celltrail.sources.shared import materialize

SHINGLE = 5
SIMILARITY_PCT = 85
MINIMA = 150  # in each signature
MISSED = 1e-5  # chance that a pair just similar enough shares no band
SKETCH_WORDS = 5  # two bits of each minimum, in 64-bit words
HUB_ROUNDS = 2
LABEL_JUMPS = 2  # a label follows up to four moves in a row
SMALL_BAND = 32  # texts whose pairs are joined; more meet in blocks
BLOCK = 400  # texts on each side of a block
SLICE_MEMBERS = 500  # candidates that one task compares with the same text

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_SALT = _rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(percent: int) -> int:
    """Minima in each band: as many as still find nearly all pairs that are this similar."""
    fitting = (n for n in range(MINIMA, 1, -1) if MINIMA % n == 0 and (1 - (percent / 100) ** n) ** (MINIMA // n) <= MISSED)
    return next(fitting, 1)


def sketch_slack(percent: int) -> int:
    """Bits in which the sketches of two texts this similar may differ: the mean and five deviations."""
    apart = 1 - percent / 100
    n = MINIMA
    return int(n * apart + 5 * (n * (1.5 * apart - apart**2)) ** 0.5) + 1


SIGNATURES = "id long, n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """For each universal hash function, the smallest value over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(low, (x[i : i + 512, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    return low


def _sign(batches: Iterator[pa.RecordBatch], shingle: int, band: int) -> Iterator[pa.RecordBatch]:
    n_bands = MINIMA // band
    for batch in batches:
        sizes, sets, sketches, bands = [], [], [], []
        for _, data, offsets in byte_words.text_slices(batch.column(1)):
            starts, ends, first = byte_words.word_spans(data, offsets, byte_words.WHITE_SPACE)
            words = byte_words.word_fingerprints(data, starts, ends)
            for a, b in zip(first[:-1], first[1:], strict=True):
                found = byte_words.shingle_set(words[a:b], shingle)
                low = minima(found)
                sizes.append(len(found))
                sets.append((found.sum(dtype=np.uint64), byte_words.mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                bits = np.stack((low >> np.uint32(7), low >> np.uint32(19))).astype(np.uint8) & 1
                sketches.append(np.packbits(bits.ravel(), bitorder="little"))
                keys = (low.astype(np.uint64) * _SALT).reshape(n_bands, band).sum(axis=1, dtype=np.uint64)
                bands.append(byte_words.mix(keys + np.arange(n_bands, dtype=np.uint64)))
        sets = np.array(sets, np.uint64).reshape(-1, 2).view(np.int64)
        sketch = np.zeros((len(sizes), SKETCH_WORDS * 8), np.uint8)
        if sizes:
            sketch[:, : len(sketches[0])] = np.stack(sketches)
        as_lists = lambda flat, width: pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * width, pa.array(flat))
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.ascontiguousarray(sets[:, 0])),
                pa.array(np.ascontiguousarray(sets[:, 1])),
                as_lists(sketch.view(np.int64).ravel(), SKETCH_WORDS),
                as_lists(np.array(bands, np.uint64).view(np.int64).ravel(), n_bands),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
        )


def signatures(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PCT) -> DataFrame:
    """(id, n_shingles, set_a, set_b, sketch, bands) for each row of ``docs`` (id, text); the bands suit pairs from ``percent`` on."""
    band = band_rows(percent)
    return docs.select("id", "text").mapInArrow(lambda batches: _sign(batches, shingle, band), SIGNATURES)


def _compare(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted: a hub's own texts first, then those to compare with it."""
    hub, sets = None, []
    for batch in batches:
        hubs, parts, members = (batch.column(i).to_pylist() for i in range(3))
        a, b = [], []
        for row, data, offsets in byte_words.text_slices(batch.column(3)):
            starts, ends, first = byte_words.word_spans(data, offsets, byte_words.WHITE_SPACE)
            words = byte_words.word_fingerprints(data, starts, ends)
            for i in range(len(offsets) - 1):
                found, at = byte_words.shingle_set(words[first[i] : first[i + 1]], shingle), row + i
                if (hubs[at], parts[at]) != hub:
                    hub, sets = (hubs[at], parts[at]), []
                if members[at] is None:
                    sets.append(found)
                    continue
                for other in sets:
                    shared = len(np.intersect1d(found, other, assume_unique=True))
                    if shared and 100 * shared >= percent * (len(found) + len(other) - shared):
                        a.append(hubs[at])
                        b.append(members[at])
                        break
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def confirm_pairs(pairs: DataFrame, docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PCT) -> DataFrame:
    """The rows of ``pairs`` (hub, member) whose full shingle sets are similar enough, as (a, b).

    A hub's candidates are split into slices of bounded size, and each slice
    gets its own copy of the hub's text.
    """
    pairs = materialize(pairs)
    sizes = pairs.groupBy("hub").agg(F.floor((F.count(F.lit(1)) - 1) / SLICE_MEMBERS).cast("int").alias("last"))
    parts = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("part"), F.lit(None).cast("long").alias("member"))
    members = pairs.join(sizes, "hub").select("hub", F.pmod(F.xxhash64("member"), F.col("last") + 1).cast("int").alias("part"), "member")
    wanted = materialize(parts.unionByName(members).withColumn("id", F.coalesce("member", "hub")))
    texts = docs.select("id", "text").join(wanted, "id").select("hub", "part", "member", "text")
    ordered = texts.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("member").asc_nulls_first())
    return ordered.mapInArrow(lambda batches: _compare(batches, shingle, percent), "a long, b long")


def _plausible(percent: int) -> Column:
    """Whether the signatures and sizes of rows x and y allow them to be linked."""
    larger, smaller = F.greatest("x.n_shingles", "y.n_shingles"), F.least("x.n_shingles", "y.n_shingles")
    return (100 * smaller >= percent * larger) & (_distance() <= sketch_slack(percent))


def _distance() -> Column:
    return sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _lowered(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after ``links`` (a, b) have joined some of their components.

    Each component moves to the smallest one that it is linked with, and on to
    where that one has moved.  Two texts with one label are connected, but
    connected texts may still differ; the final search settles those.
    """
    a, b = labels.toDF("a", "x"), labels.toDF("b", "y")
    ends = links.join(a, "a").join(b, "b").where("x <> y")
    moves = materialize(ends.groupBy(F.greatest("x", "y").alias("component")).agg(F.min(F.least("x", "y")).alias("to")))
    for _ in range(LABEL_JUMPS):
        onward = moves.toDF("to", "next")
        moves = moves.join(onward, "to", "left").select("component", F.coalesce("next", "to").alias("to"))
    return materialize(labels.join(moves, "component", "left").select("id", F.coalesce("to", "component").alias("component")))


def _open_rows(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(band, id, component, low, high) of the bands in which several labels still meet.

    ``low`` and ``high`` are (component, id) of the band's first and last row.
    """
    placed = members.join(labels, "id")
    row = F.struct("component", "id")
    ends = placed.groupBy("band").agg(F.min(row).alias("low"), F.max(row).alias("high")).where("low.component < high.component")
    return materialize(placed.join(ends, "band"))


def _closest_hubs(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(hub, member): for each text the most similar of its bands' hubs in another component."""
    hub = F.when(F.col("component") != F.col("low.component"), F.col("low.id")).otherwise(F.col("high.id"))
    pairs = rows.select("id", hub.alias("hub")).distinct()
    x, y = nodes.select("id", "n_shingles", "sketch").alias("x"), nodes.select("id", "n_shingles", "sketch").alias("y")
    near = pairs.alias("p").join(x, F.col("p.id") == F.col("x.id")).join(y, F.col("p.hub") == F.col("y.id")).where(_plausible(percent))
    return near.groupBy(F.col("p.id").alias("member")).agg(F.min(F.struct(_distance().alias("bits"), F.col("p.hub").alias("hub")))["hub"].alias("hub")).select("hub", "member")


def _compare_block(table: pa.Table, shingle: int, percent: int) -> pa.Table:
    """Links between two slices of a band, or inside one, that join different components."""
    column = lambda name: table[name].combine_chunks()
    band, first, second = (table[k][0].as_py() for k in ("band", "first", "second"))
    ids, component, size, part = (column(k).to_numpy(zero_copy_only=False) for k in ("id", "component", "n_shingles", "part"))
    sketch = column("sketch").flatten().to_numpy().reshape(len(ids), -1)
    bands = column("bands").flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    bits = sum(np.bitwise_count(sketch[left, None, i] ^ sketch[None, right, i]).astype(np.int32) for i in range(sketch.shape[1]))
    small, large = np.minimum(size[left, None], size[right]), np.maximum(size[left, None], size[right])
    open_pairs = (bits <= sketch_slack(percent)) & (100 * small >= percent * large) & (component[left, None] != component[right])
    if first == second:
        open_pairs &= ids[left, None] < ids[right]
    a, b = np.nonzero(open_pairs)
    a, b = left[a], right[b]
    shared = bands[a] == bands[b]
    here = bands[a, shared.argmax(axis=1)] == band  # other bands of a pair leave it to the first
    texts, sets = column("text"), {}

    def found(i: int) -> np.ndarray:
        if i not in sets:
            _, data, offsets = next(byte_words.text_slices(texts[i : i + 1]))
            starts, ends, _ = byte_words.word_spans(data, offsets, byte_words.WHITE_SPACE)
            sets[i] = byte_words.shingle_set(byte_words.word_fingerprints(data, starts, ends), shingle)
        return sets[i]

    links = []
    label = {c: c for c in component.tolist()}  # components joined so far

    def root(c: int) -> int:
        while label[c] != c:
            label[c] = c = label[label[c]]
        return c

    for i, j in zip(a[here].tolist(), b[here].tolist(), strict=True):
        x, y = root(component[i]), root(component[j])
        if x != y:
            both = len(np.intersect1d(found(i), found(j), assume_unique=True))
            if 100 * both >= percent * (len(found(i)) + len(found(j)) - both):
                label[x] = y
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _links_in_blocks(rows: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b) found by comparing the texts of each band slice by slice."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    sliced = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    sliced = sliced.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    return (
        sliced.drop("n", "other")
        .join(texts, "id")
        .groupBy("band", "first", "second")
        .applyInArrow(lambda table: _compare_block(table, shingle, percent), "a long, b long")
    )


def near_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PCT) -> DataFrame:
    """(id, n_shingles, component) for each row of ``docs`` (id, text); component is null where id is."""
    signed = materialize(signatures(docs, shingle, percent))
    usable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    row = F.struct("id", "n_shingles", "sketch", "bands")
    nodes = materialize(usable.groupBy("set_a", "set_b").agg(F.min_by(row, "id").alias("node")).select("set_a", "set_b", "node.*"))
    equal = nodes.select("set_a", "set_b", F.col("id").alias("node"))
    copies = usable.join(equal, ["set_a", "set_b"]).where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = materialize(banded.join(shared.select("band"), "band"))
    # Only texts that share a band are read again; a merge join costs the same share of any input.
    labels = materialize(members.select("id", F.col("id").alias("component")).distinct())
    texts = materialize(docs.select("id", "text").join(labels.hint("merge"), "id", "left_semi"))

    links = copies
    rows = _open_rows(members, labels)
    for _ in range(HUB_ROUNDS):
        found = materialize(confirm_pairs(_closest_hubs(rows, nodes, percent), texts, shingle, percent))
        links, labels = links.unionByName(found), _lowered(labels, found)
        rows = _open_rows(members, labels)
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    rows = materialize(rows.join(sizes, "band").join(nodes, "id").select("band", "n", "id", "component", "n_shingles", "sketch", "bands"))
    x, y = (rows.where(F.col("n") <= SMALL_BAND).drop("bands").alias(side) for side in "xy")
    rest = x.join(
        y,
        (F.col("x.band") == F.col("y.band"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & _plausible(percent),
    ).select(F.col("x.id").alias("hub"), F.col("y.id").alias("member")).distinct()
    last = confirm_pairs(rest, texts, shingle, percent).unionByName(
        _links_in_blocks(rows.where(F.col("n") > SMALL_BAND), texts, shingle, percent)
    )

    components = materialize(connected_components(links.unionByName(last)))
    return signed.join(components, signed["id"] == components["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = SIMILARITY_PCT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked when they share at least ``percent`` of all
    their distinct shingles of ``shingle`` words; A-Z are lower-cased and a
    shorter text is one shingle.  ``component_id`` is the smallest id reachable over links.  A text
    without words is linked with nothing.  Rows that repeat an id are one
    document and share its component; a row without an id gets none and is
    kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kept = F.col("component").isNull() | (F.col("component") == F.col("id"))
    return near_groups(rows, shingle, percent).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept.alias("kept")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = SIMILARITY_PCT) -> DataFrame:
    """The rows of ``docs`` without those that :func:`mark_near_copies` doesn't keep."""
    dropped = mark_near_copies(docs, id_col, text_col, shingle, percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id"))
    dropped = materialize(dropped.distinct())
    rows = docs.select(packed(docs), F.col(id_col).cast("long").alias("id"))
    return rows.join(dropped, F.col("id") == F.col("dropped_id"), "left_anti").select(*unpacked(docs))
