"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call may use the results of
others; its ``level`` is one more than the greatest level among those, so ordering a conversation
by level is a topological order. Only the ids of calls that wait for others are ordered, all those
of a conversation at once; conversations with very many of them are settled level by level, spread
over all machines. Arguments are checked against the tool's JSON schema. The message
has sorted keys, no blanks and plain numbers, so equal calls give equal bytes.

Ids may be used again within a conversation. An id then means the last call that has it up to the
turn where it is mentioned, or the first one if there is none before.

Defined results: only calls or results that are equal in all columns become one, and ``copies``
counts them; different ones of one id and turn are paired in order; a call without result, a
result without call, and calls that wait for each other are kept and marked in ``status``; a
needed id that no call has doesn't hold a call back; half of a surrogate pair, as cut off output
leaves it, is written as its escape. Rows with a null in their id link to nothing.
Empty tables give no row.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import stored

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
         "integer": int, "number": (int, float)}
KEY = ["conv_id", "call_id"]
#: Waiting calls of a conversation up to which they are ordered in one task.
LARGE = 100_000


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """What of ``value`` breaks ``schema``; knows the keywords that tool schemas use."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[kind]) and not (
            isinstance(value, bool) and kind in ("integer", "number")) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", [])
                   if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def _plain(value: object) -> object:
    """Whole numbers without a fraction, at every depth."""
    if isinstance(value, float) and value.is_integer() and abs(value) < 1 << 53:
        return int(value)
    if isinstance(value, dict):
        return {name: _plain(item) for name, item in value.items()}
    return [_plain(item) for item in value] if isinstance(value, list) else value


def _escaped(text: str) -> str:
    """Halves of surrogate pairs as JSON escapes, as they can't be encoded."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_json(value: object) -> str:
    return _escaped(json.dumps(_plain(value), sort_keys=True, separators=(",", ":"),
                               ensure_ascii=False, allow_nan=False))


def checked_message(call_id: str | None, name: str | None, arguments: str | None,
                    result: str | None, tools: dict[str, dict]) -> tuple[list[str], str]:
    """(errors, canonical message) of one call; arguments that aren't JSON stay as text.

    Without a name and arguments there is no call to check, only a result.
    """
    if name is None and arguments is None:
        return [], canonical_json({"id": call_id, "result": result})
    try:
        value = _plain(json.loads(arguments or "", parse_constant=int))
        errors = schema_errors(value, tools[name]) if name in tools else [f"$: no tool {name}"]
        message = canonical_json({"arguments": value, "id": call_id, "name": name,
                                  "result": result})
    except (ValueError, RecursionError):
        errors = ["$: not JSON"]
        message = canonical_json({"arguments": arguments, "id": call_id, "name": name,
                                  "result": result})
    return list(map(_escaped, errors)), message


def _different(rows: DataFrame, columns: list[str], copies: str) -> DataFrame:
    """Every different row once, and how many equal ones there are.

    ``apart`` keeps rows with a null in their id from gathering in one task.
    """
    no_id = F.isnull("conv_id") | F.isnull("call_id")
    return (rows.groupBy(*KEY, *columns).agg(F.count("*").alias(copies))
            .withColumn("apart", F.when(no_id, F.xxhash64(*columns))))


def _meant(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``rows`` with ``asked``, the turn of the call that their id means; null without a call.

    Within a turn, rows of ``order`` 0 come before the calls and those of ``order`` 2 after them.
    """
    turns = (calls.where("apart is null").select(*KEY, "turn").distinct()
             .withColumn("order", F.lit(1)))
    # A struct isn't null where the turn is.
    called = F.when(F.col("order") == 1, F.struct("turn"))
    same_id = Window.partitionBy(*KEY, "apart")
    return (rows.unionByName(turns, allowMissingColumns=True)
            .withColumn("asked", F.coalesce(F.max(called).over(same_id.orderBy("turn", "order")),
                                            F.min(called).over(same_id)))
            .where("order <> 1").drop("order"))


def _numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number by ``columns`` among those of one id and ``asked``."""
    group = Window.partitionBy(*KEY, "apart", "asked")
    return rows.withColumn("place", F.row_number().over(group.orderBy(*columns))).drop("apart")


def call_levels(calls: DataFrame) -> DataFrame:
    """(row, level) of calls that wait for others; a null level marks a circle.

    ``calls`` has a unique ``row`` and ``needs``, the ids whose results each one uses. The others
    have level 0.
    """
    uses = (calls.withColumn("own", F.struct(*KEY, "turn"))
            .withColumn("needed", F.explode(F.array_distinct("needs")))
            .where("conv_id is not null and needed is not null")
            .select("row", "own", "conv_id", F.col("needed").alias("call_id"), "turn",
                    F.lit(None).cast("bigint").alias("apart"),
                    F.when(F.col("needed").eqNullSafe(F.col("call_id")), 0).otherwise(2)
                    .alias("order")))
    waits = stored(_meant(uses, calls).where("asked is not null").select(
        "row", "own", F.struct(*KEY, F.col("asked.turn").alias("turn")).alias("needed")), "waits")
    large = stored(waits.groupBy("own.conv_id").count().where(F.col("count") > LARGE), "large")
    settled = (waits.withColumn("conv_id", F.col("own.conv_id")).join(large, "conv_id", "left_anti")
               .select("conv_id", "row", *[F.to_json(F.struct(f"{x}.*"), {"ignoreNullFields": "false"})
                                           .alias(x) for x in ("own", "needed")])
               .groupBy("conv_id").applyInPandas(_settled, "row bigint, level int"))
    if large.isEmpty():
        return settled
    return settled.union(_levels_in_rounds(waits.join(
        large.select("conv_id"), F.col("own.conv_id") == F.col("conv_id"), "left_semi")))


def _settled(waits: pd.DataFrame) -> pd.DataFrame:
    """(row, level) for one conversation, whose rows' ids are ``own`` and wait for ``needed``."""
    rows_of, users, open_needs = defaultdict(set), defaultdict(set), defaultdict(int)
    for row, own in zip(waits["row"], waits["own"]):
        rows_of[own].add(row)
    own_of = dict(zip(waits["row"], waits["own"]))
    for row, needed in set(zip(waits["row"], waits["needed"])):
        if needed in rows_of:
            users[needed].add(row)
            open_needs[row] += 1
    levels = {row: None for row in own_of}
    ready, level = [row for row in own_of if not open_needs[row]], 0
    while ready:
        level += 1
        freed = []
        for row in ready:
            levels[row] = level
            rows_of[own_of[row]].discard(row)
            if not rows_of[own_of[row]]:
                for user in users[own_of[row]]:
                    open_needs[user] -= 1
                    if not open_needs[user]:
                        freed.append(user)
        ready = freed
    return pd.DataFrame({"row": list(levels), "level": pd.array(list(levels.values()), "Int32")})


def _levels_in_rounds(waits: DataFrame) -> DataFrame:
    """The same for conversations of any size: every round settles one level of all of them."""
    levels = waits.select("row").limit(0).withColumn("level", F.lit(0))
    level, left = 0, waits.count()
    while left:
        level += 1
        waiting = waits.select(F.col("own").alias("needed")).distinct()
        still = stored(waits.join(waiting, "needed", "left_semi"), "waits")
        before, left = left, still.count()
        if left == before:
            return levels.union(waits.select("row").distinct()
                                .withColumn("level", F.lit(None).cast("int")))
        ready = stored(waits.select("row").distinct()
                       .join(still.select("row").distinct(), "row", "left_anti"), "ready")
        levels, waits = levels.union(ready.withColumn("level", F.lit(level))), still
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """(conv_id, call_id, turn, level, status, copies, errors, message), one row per call.

    ``calls`` holds (conv_id, call_id, turn, name, arguments, needs), ``results`` (conv_id,
    call_id, turn, content); ``tools`` maps each tool's name to the schema of its arguments.
    """
    asked = stored(_different(calls, ["turn", "name", "arguments", "needs"], "copies")
                   .withColumn("row", F.monotonically_increasing_id()), "calls")
    given = _meant(_different(results, ["turn", "content"], "given")
                   .withColumn("order", F.lit(2)), asked)
    given = (_numbered(given, ["turn", "content"]).withColumnRenamed("turn", "result_turn")
             .hint("shuffle_hash"))
    levels = call_levels(asked).withColumn("waited", F.lit(True))
    asked = _numbered(asked.withColumn("asked", F.struct("turn")), ["name", "arguments", "needs"])
    joined = (asked.join(levels, "row", "left").join(given, [*KEY, "asked", "place"], "full")
              .withColumn("status", F.when(F.col("copies").isNull(), "no call")
                          .when(F.col("waited") & F.col("level").isNull(), "circular")
                          .when(F.col("given").isNull(), "no result").otherwise("linked"))
              .withColumn("level", F.when(F.col("waited"), F.col("level")).otherwise(0)))

    @F.pandas_udf("errors array<string>, message string")
    def checked(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = [checked_message(*row, tools) for row in zip(*columns, strict=True)]
            yield pd.DataFrame(rows, columns=["errors", "message"])

    return (joined.withColumn("checked", checked("call_id", "name", "arguments", "content"))
            .select(*KEY, F.coalesce("turn", "result_turn").alias("turn"), "level", "status",
                    (F.coalesce("copies", F.lit(0)) + F.coalesce("given", F.lit(0)))
                    .alias("copies"), "checked.errors", "checked.message"))
