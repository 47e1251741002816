"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled but repeatable order.  A
document's virtual finish time is the number of words its source has sent by
then, divided by the source's target.  Taking documents in the order of
their finish times therefore serves all sources in proportion to their
targets, and cutting that order at the total budget gives each source close
to its own target.

Nothing is ordered in one task: running sums are taken inside ranges of the
shuffle key and inside ranges of the finish time, and only the ranges' totals
are summed across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.llm.columns import packed, unpacked
from celltrail.sources.shared import materialize

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 12  # ranges of the shuffle key in each source: 2 ** KEY_BITS
TIME_RANGES = 4096  # ranges of the finish time for each pass over the sources


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key(row_id: Column, text: Column) -> Column:
    """A document's place in its source's order, the same in every run."""
    return F.xxhash64(row_id, text, F.lit("mix"))


def share_budget(sources: DataFrame, budget_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): the words that each source should give.

    The sources share ``budget_share`` times all words by weight.  No target
    exceeds ``max_repeats`` times its source's size; what a full source can't
    take goes to the others, again by weight.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Sources fill up in the order of cap / weight.  The first one that the
    # remaining budget can't fill sets the level for itself and all after it.
    return (
        sources.withColumn("cap", cap)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", (F.col("budget") - before) / open_weight)
        .withColumn("place", F.row_number().over(order))
        .withColumn("level", F.min_by(F.col("level"), F.when(F.col("fill") > F.col("level"), F.col("place"))).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def _cuts(sized: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """For each source the last (pass, key) that the total budget admits, and one document more where it fits."""
    ranged = sized.withColumn("key_range", F.shiftright("key", 64 - KEY_BITS))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    totals = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        totals.select("source", "key_range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("source", "key_range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    sent = ranged.withColumn("sent", F.sum("size").over(within))
    sent = sent.join(starts, same(sent, starts) & (sent["key_range"] == starts["key_range"])).select(
        sent["source"], "key", "size", (F.col("sent") + F.col("start")).alias("sent")
    )
    finish = F.coalesce((F.col("sent") + F.col("pass") * F.col("source_size")) / F.nullif("target", F.lit(0.0)), F.lit(0.0))
    queue = materialize(
        sent.join(targets, same(sent, targets))
        .select(sent["source"], "key", "size", "sent", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("pass"))
        .select("source", "key", "size", "pass", finish.alias("finish"))
        .withColumn("time_range", F.floor(F.col("finish") * TIME_RANGES))
    )
    sums = queue.groupBy("time_range").agg(F.sum("size").alias("words"))
    sooner = Window.orderBy("time_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sums.select("time_range", F.coalesce(F.sum("words").over(sooner), F.lit(0)).alias("offset")))
    by_time = Window.partitionBy("time_range").orderBy("finish", "source", "pass", "key").rowsBetween(Window.unboundedPreceding, 0)
    budget = targets.agg(F.sum("target").alias("budget"))
    cuts = materialize(
        queue.withColumn("taken", F.sum("size").over(by_time))
        .join(offsets, "time_range")
        .join(F.broadcast(budget), F.col("taken") + F.col("offset") <= F.col("budget") + 0.5)
        .groupBy(F.col("source").alias("name"))
        .agg(F.max(F.struct("pass", "key")).alias("cut"))
    )
    return _topped_up(queue, targets, cuts)


def _topped_up(queue: DataFrame, targets: DataFrame, cuts: DataFrame) -> DataFrame:
    """(name, cut, extra): ``extra`` is the key of the document that best fills what a cut leaves of the target.

    A long document at the cut would otherwise leave a small source far from its target.
    """
    nothing = F.struct(F.lit(0).alias("pass"), F.lit(-(1 << 63)).cast("long").alias("key"))
    cuts = targets.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("name"), "target", F.coalesce("cut", nothing).alias("cut")
    )
    cuts = materialize(cuts)
    place = F.struct("pass", "key")
    copies = queue.join(cuts, F.col("source").eqNullSafe(F.col("name")))
    taken = copies.where(place <= F.col("cut")).groupBy("name").agg(F.sum("size").alias("taken"))
    gaps = cuts.join(taken.withColumnRenamed("name", "n"), F.col("name").eqNullSafe(F.col("n")), "left")
    gaps = materialize(gaps.select("name", "cut", (F.col("target") - F.coalesce("taken", F.lit(0))).alias("gap")))
    following = F.col("pass") == F.col("cut.pass") + (F.col("key") <= F.col("cut.key")).cast("int")
    extra = (
        queue.join(gaps, F.col("source").eqNullSafe(F.col("name")))
        .where(following & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        .groupBy(F.col("name").alias("n"))
        .agg(F.max(F.struct("size", "key"))["key"].alias("extra"))
    )
    return gaps.join(extra, F.col("name").eqNullSafe(F.col("n")), "left").select("name", "cut", "extra")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | list[float],
    budget_share: float = 1.5,
    max_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``weights`` is a table (source, weight) or a list of weights that is dealt
    out, again and again, to the sources in code point order, null last.  The
    result has the rows and columns of ``docs`` and ``size`` (words),
    ``source_size``, ``target`` (words), ``copies`` (0 to ``max_repeats``) and
    ``taken`` (``copies`` times ``size``); input columns of these names are
    replaced.

    Null and empty texts have no words, and rows without a source form a
    source of their own.  Identical rows are taken equally often.  A source
    that a weights table leaves out gives nothing.  An empty table gives an
    empty result.
    """
    keyed = docs.select(
        packed(docs),
        F.col(source_col).alias("source"),
        shuffle_key(F.col(id_col), F.col(text_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"),
    )
    sized = materialize(keyed.select("source", "key", "size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("name"))).where("weight > 0").drop("name")
    else:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        dealt = F.array(*[F.lit(float(w)) for w in weights])
        sources = sources.withColumn("weight", F.get(dealt, place % len(weights)))
    targets = materialize(share_budget(sources, budget_share, max_repeats))
    cuts = _cuts(sized, targets, max_repeats)
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("name")))
    plan = materialize(plan.select("name", "source_size", "target", "cut", "extra"))
    copies = F.when(F.col("cut").isNull(), 0).otherwise(
        F.col("cut.pass") + (F.col("key") <= F.col("cut.key")).cast("int") + F.coalesce(F.col("key") == F.col("extra"), F.lit(False)).cast("int")
    )
    return (
        keyed.join(plan, F.col("source").eqNullSafe(F.col("name")), "left")
        .withColumn("copies", copies)
        .select(
            *unpacked(docs, "size", "source_size", "target", "copies", "taken"),
            "size",
            F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
