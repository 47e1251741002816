"""Finding secrets in texts: fixed patterns and a comparison of two character models.

The patterns find assignments to names like ``password``, cloud access keys
and long hexadecimal strings.  Everything else that looks like a token is
scored by two first-order Markov models of its characters, one of random
strings and one of ordinary identifiers.  A token whose log-likelihood ratio
favours the random model clearly enough is reported as well.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm.columns import packed, unpacked

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group that must have the least length, and that length.
PATTERNS = [
    ("assign", ASSIGNMENT, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
BASE_KINDS = [kind for kind, *_ in PATTERNS]
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_]{8,}"
CODES = 128  # tokens are ASCII
SMOOTHING = 0.5
LEAST_RATIO = 12.0  # nats in favour of a random string


def _running_sum(values: Column) -> Column:
    """Each element plus all before it: neighbours are added at distance 1, 2, 4 and so on."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    add = lambda sums, step: F.transform(sums, lambda x, i: x + F.when(i >= step, F.get(sums, i - step)).otherwise(0))
    return F.aggregate(steps, values, add)


def pattern_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, kind, end, found) for the leftmost non-overlapping matches, in code points.

    Matches whose ``group`` is shorter than ``least`` are dropped.
    """
    expression = F.lit(pattern)
    size = lambda parts: F.transform(parts, F.char_length)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    value = F.regexp_extract_all(text, expression, F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    ends = _running_sum(F.zip_with(size(found), F.slice(size(between), F.lit(1), F.size(found)), lambda a, b: a + b))
    spans = F.zip_with(
        F.zip_with(found, value, lambda m, v: F.struct(m.alias("found"), v.alias("value"))),
        ends,
        lambda m, end: F.struct(
            (end - F.char_length(m["found"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value")
        ),
    )
    kept = F.filter(spans, lambda s: F.char_length(s["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>"))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """(token, random) from the texts of ``docs``: what the patterns find against ordinary identifiers.

    All documents count, so rare secrets teach the model too.
    """

    def tokens(pattern: str, group: int, least: int, random: bool) -> Column:
        found = F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), lambda token: F.char_length(token) >= least)
        return F.transform(found, lambda token: F.struct(token.alias("token"), F.lit(random).alias("random")))

    found = [tokens(pattern, group, least, True) for _, pattern, group, least in PATTERNS] + [tokens(IDENTIFIER, 0, 1, False)]
    return docs.where("text IS NOT NULL").select(F.explode(F.concat(*found)).alias("found")).select("found.*")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from ``samples`` (token, random).

    Pairs without any sample count for neither side, so an empty table gives
    a model that finds nothing.
    """
    codes = F.transform(F.split("token", ""), F.ascii)
    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * CODES + b)
    tokens = samples.where("token IS NOT NULL").groupBy("random", "token").agg(F.count(F.lit(1)).alias("n"))
    counted = tokens.select("random", "n", F.explode(pairs).alias("pair")).where(f"pair BETWEEN 0 AND {CODES**2 - 1}")
    counts = {True: {}, False: {}}
    for random, pair, n in counted.groupBy("random", "pair").agg(F.sum("n")).collect():
        counts[random][pair] = n

    def chance(random: bool) -> list[float]:
        # Of the characters that can follow in a token, of which there are about 64.
        before = [0] * CODES
        for pair, n in counts[random].items():
            before[pair // CODES] += n
        return [math.log((counts[random].get(i, 0) + SMOOTHING) / (before[i // CODES] + 64 * SMOOTHING)) for i in range(CODES**2)]

    return [a - b for a, b in zip(chance(True), chance(False), strict=True)] if all(counts.values()) else [0.0] * CODES**2


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much more likely the token is as a random string than as an identifier, in nats."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), F.ascii)
    steps = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.coalesce(F.get(table, a * CODES + b), F.lit(0.0)))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The rows of ``docs`` with ``secrets``: (start, end, kind, value) in code points, by start.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; a string can be
    found under more than one.  A null text counts as empty.  An input column
    named ``secrets`` is replaced.
    """
    text = F.col("text")
    tokens = F.filter(pattern_spans(text, TOKEN, "random"), lambda s: s["value"].rlike("[0-9]") & (log_ratio(s["value"], model) >= least_ratio))
    rows = docs.select(packed(docs), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = lambda kind: reduce(lambda other, i: F.when(kind == BASE_KINDS[i], i).otherwise(other), range(len(BASE_KINDS)), F.lit(len(BASE_KINDS)))
    found = F.concat(*[pattern_spans(text, p, kind, group, least) for kind, p, group, least in PATTERNS], tokens)
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), place(s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    secrets = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    return rows.select(*unpacked(docs, "secrets"), secrets.alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
