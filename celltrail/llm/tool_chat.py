"""Tool calls of chats: linked to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.sources.shared import materialize

#: For each JSON type of a schema, the types that Spark reports for such values.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) for ``calls`` (conv_id, call_id, after): how many calls must come before.

    ``after`` names the call whose result a call builds on.  Each round
    doubles the distance that a call looks back, so a chain of n calls takes
    log2(n) rounds.  Calls that wait for each other in a circle, and those
    behind them, get null; an unknown ``after`` counts as none.
    """
    known = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"))
    back = materialize(
        calls.join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("after") == F.col("k")), "left").select(
            "conv_id", "call_id", F.col("k").alias("up"), F.col("k").isNotNull().cast("long").alias("level")
        )
    )
    rounds = math.ceil(math.log2(max(2, back.count()))) + 1
    while rounds and not back.where("up IS NOT NULL").isEmpty():
        far = back.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"), F.col("up").alias("far"), F.col("level").alias("more"))
        back = materialize(
            back.join(far, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("up") == F.col("k")), "left").select(
                "conv_id", "call_id", F.col("far").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
            )
        )
        rounds -= 1
    return back.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (JSON text), given an array of (name, type, required); null parameters: no such tool."""
    value = F.try_parse_json(arguments)
    given = F.map_entries(F.from_json(arguments, "map<string,variant>"))
    names = F.transform(given, lambda e: e["key"])
    expected = F.transform(parameters, lambda p: p["name"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["name"])), lambda p: F.concat(F.lit("missing:"), p["name"]))
    extra = F.transform(F.array_except(names, expected), lambda n: F.concat(F.lit("unexpected:"), n))

    def fits(kind: Column, found: Column) -> Column:
        checks = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            checks = checks | ((kind == name) & found.rlike(f"^(?:{pattern})$"))
        return checks

    wrong = F.flatten(
        F.transform(
            parameters,
            lambda p: F.transform(
                F.filter(given, lambda e: (e["key"] == p["name"]) & ~fits(p["type"], F.schema_of_variant(e["value"]))),
                lambda e: F.concat(F.lit("type:"), e["key"]),
            ),
        )
    )
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))
    return (
        F.when(~is_object, F.array(F.lit("not_an_object")))
        .when(parameters.isNull(), F.array(F.lit("unknown_tool")))
        .otherwise(F.array_sort(F.concat(missing, extra, wrong)))
    )


def canonical(json: Column) -> Column:
    """The same JSON value with sorted keys and no white space; text that isn't JSON becomes a JSON string."""
    as_text = F.regexp_extract(F.to_json(F.struct(json.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    return F.coalesce(F.to_json(F.try_parse_json(json)), F.when(json.isNotNull(), as_text), F.lit("null"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call or unmatched result, with its place in the chat and its canonical JSON.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), after (a
    call_id or null).  ``results``: conv_id, call_id, turn, content.
    ``schemas``: tool, name, type, required.  Other columns are ignored.

    The result has conv_id, call_id, level, turn, errors and message.  Sorting
    a conversation by level, turn and call_id puts every call after the one
    it builds on.  ``errors`` lists what is wrong: no_result, no_call, circular,
    repeated_id, unknown_after, unknown_tool, not_an_object, missing:x,
    unexpected:x, type:x.  Of rows that repeat an identifier the one with the
    smallest turn counts.  Rows without call_id can't be linked and are left
    out.
    """
    same = ["conv_id", "call_id"]
    first_call = F.min(F.struct("turn", "tool", "arguments", "after"))
    first_result = F.min(F.struct("turn", "content"))
    called = materialize(
        calls.where("call_id IS NOT NULL")
        .groupBy(*same)
        .agg(first_call.alias("call"), (F.count_distinct(F.struct("turn", "tool", "arguments", "after")) > 1).alias("repeated"))
        .select(*same, "call.*", "repeated")
    )
    answered = results.where("call_id IS NOT NULL").groupBy(*same).agg(first_result.alias("result"))
    tools = materialize(
        schemas.select(F.col("tool").alias("tool_name"), F.struct("name", "type", F.coalesce("required", F.lit(False)).alias("required")).alias("p"))
        .groupBy("tool_name")
        .agg(F.sort_array(F.collect_set("p")).alias("parameters"))
    )
    levels = call_levels(called).toDF("level_conv", "level_call", "level")
    known = called.select(F.col("conv_id").alias("after_conv"), F.col("call_id").alias("after_call"))
    checked = (
        called.join(tools, F.col("tool") == F.col("tool_name"), "left")
        .join(levels, F.col("conv_id").eqNullSafe(F.col("level_conv")) & (F.col("call_id") == F.col("level_call")))
        .join(known, F.col("conv_id").eqNullSafe(F.col("after_conv")) & (F.col("after") == F.col("after_call")), "left")
        .select(*same, "turn", "tool", "arguments", "after", "level", "repeated", "after_call", argument_errors(F.col("arguments"), F.col("parameters")).alias("wrong"))
    )
    answered = answered.select(F.col("conv_id").alias("result_conv"), F.col("call_id").alias("result_call"), "result")
    linked = checked.hint("shuffle_hash").join(
        answered, F.col("conv_id").eqNullSafe(F.col("result_conv")) & (F.col("call_id") == F.col("result_call")), "full"
    )
    called_once = F.col("call_id").isNotNull()
    flags = F.array(
        F.when(~called_once, "no_call"),
        F.when(called_once & F.col("result").isNull(), "no_result"),
        F.when(called_once & F.col("level").isNull(), "circular"),
        F.when(F.col("repeated"), "repeated_id"),
        F.when(F.col("after").isNotNull() & F.col("after_call").isNull(), "unknown_after"),
    )
    errors = F.concat(F.array_compact(flags), F.coalesce("wrong", F.array().cast("array<string>")))
    quoted = lambda c: canonical(F.to_json(F.struct(c.alias("v")))).substr(F.lit(6), F.lit(1 << 30))
    text = lambda c: F.when(c.isNull(), F.lit("null")).otherwise(F.regexp_replace(quoted(c), r"\}$", ""))
    call_id = F.coalesce("call_id", "result_call")
    fields = {"after": text(F.col("after")), "arguments": canonical(F.col("arguments")), "id": text(call_id), "name": text(F.col("tool")), "result": canonical(F.col("result.content"))}
    message = F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{k}":'), v) for k, v in fields.items()]), F.lit("}"))
    return linked.select(
        F.when(called_once, F.col("conv_id")).otherwise(F.col("result_conv")).alias("conv_id"),
        call_id.alias("call_id"),
        "level",
        F.coalesce("turn", "result.turn").alias("turn"),
        errors.alias("errors"),
        message.alias("message"),
    )
