"""Formats conversations with tool calls: links calls to results, orders them, checks arguments, writes JSON.

Input tables: messages (``conv_id``, ``turn``, ``role``, ``text``), calls
(``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` as JSON text,
``after_id``: the call whose result this one uses, or null), results (``conv_id``,
``call_id``, ``content`` and, where call IDs repeat within a conversation, ``turn``) and tools (``name``, ``parameters``: a map from parameter
to JSON type, ``required``: an array of parameter names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.session import broadcast_if_small, materialize

#: The JSON type of a value by the first word of its variant type.
JSON_TYPES = {"BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "STRING": "string", "BOOLEAN": "boolean",
              "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
CALL, RESULT, MESSAGE = 0, 1, 2


def _call_key(call_id: Column, turn: Column, n: Column) -> Column:
    """Tells the calls of a conversation apart: the n-th one with this ID in this turn."""
    return F.to_json(F.struct(call_id.alias("id"), turn.alias("turn"), n.alias("n")))


def number_calls(calls: DataFrame) -> DataFrame:
    """Adds ``call_key``, which is unique within a conversation even where call IDs repeat or are missing."""
    same = Window.partitionBy("conv_id", "call_id", "turn").orderBy("name", "arguments", "after_id")
    return calls.withColumn("turn", F.col("turn").cast("long")).withColumn(
        "call_key", _call_key(F.col("call_id"), F.col("turn"), F.row_number().over(same)))


def find_calls(calls: DataFrame, mentions: DataFrame) -> DataFrame:
    """Adds ``met`` to mentions of calls (``conv_id``, ``call_id``, ``turn``, ``about``): the turn of the call meant.

    Of calls that share the ID it is the latest up to the mention's turn, or else the first. ``met`` is a
    struct with ``turn``, null if there is no such call.
    """
    events = calls.where("call_id is not null").select(
        "conv_id", "call_id", "turn", F.struct("turn").alias("call")).unionByName(mentions, allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("call").isNull())
    before = F.last("call", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("call", ignorenulls=True).over(same.rowsBetween(0, Window.unboundedFollowing))
    return events.withColumn("met", F.coalesce(before, after)).where("about is not null").drop("call")


def order_calls(calls: DataFrame) -> DataFrame:
    """Adds where each numbered call stands after all calls it builds on: ``order_turn``, ``depth`` and ``circular``.

    Every round doubles how far back each call looks, so a chain of n calls takes
    log2(n) rounds, and no conversation is gathered in one place. An ``after_id``
    without a call ends the chain. What still looks further back after enough
    rounds for all calls together hangs on a circle.
    """
    earlier_turn = F.when(F.col("after_id") == F.col("call_id"), F.col("turn") - 1).otherwise(F.col("turn"))
    uses = find_calls(calls, calls.where("after_id is not null").select(
        "conv_id", F.col("after_id").alias("call_id"), earlier_turn.alias("turn"), F.struct("call_key").alias("about")))
    uses = uses.where("met is not null").select(
        "conv_id", "about.call_key", _call_key(F.col("call_id"), F.col("met.turn"), F.lit(1)).alias("before"))
    state = materialize(calls.join(uses, ["conv_id", "call_key"], "left").select(
        "conv_id", "call_key", "before", F.col("before").isNotNull().cast("long").alias("depth"),
        F.col("turn").alias("order_turn")), "call-order")
    waiting, rounds = state.where("before is not null").count(), 0
    longest = waiting.bit_length() + 1
    while waiting and rounds < longest:
        earlier = state.select("conv_id", F.col("call_key").alias("before"), F.col("before").alias("further"),
                               F.col("depth").alias("more"), F.col("order_turn").alias("earlier_turn"))
        state = materialize(state.join(earlier, ["conv_id", "before"], "left").select(
            "conv_id", "call_key", F.col("further").alias("before"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.greatest("order_turn", "earlier_turn").alias("order_turn")), "call-order")
        waiting, rounds = state.where("before is not null").count(), rounds + 1
    circular = F.col("before").isNotNull()
    placed = calls.join(state.select("conv_id", "call_key", "order_turn", F.when(circular, 0).otherwise(F.col("depth")).alias(
        "depth"), circular.alias("circular")), ["conv_id", "call_key"], "left")
    return placed.withColumns({"order_turn": F.coalesce("order_turn", "turn"), "depth": F.coalesce("depth", F.lit(0)),
                               "circular": F.coalesce("circular", F.lit(False))})


def _problems(arguments: Column) -> Column:
    """What is wrong with a call's arguments, as a sorted array of short texts; empty if they fit the tool."""
    given = F.try_parse_json(arguments)
    values = given.cast("map<string,variant>")
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def fits(entry: Column) -> Column:
        declared = F.try_element_at("parameters", entry["key"])
        found = F.try_element_at(names, F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0))
        return F.coalesce((declared == found) | ((declared == "number") & (found == "integer")), F.lit(False))

    wrong = F.filter(F.map_entries(values), lambda entry: ~fits(entry))
    missing = F.array_except(F.coalesce("required", F.array().cast("array<string>")), F.map_keys(values))
    return (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull() | ~F.schema_of_variant(given).startswith("OBJECT"), F.array(F.lit("no JSON object")))
            .otherwise(F.array_sort(F.concat(
                F.transform(wrong, lambda e: F.concat(F.lit("wrong: "), e["key"])),
                F.transform(missing, lambda name: F.concat(F.lit("missing: "), name))))))


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds ``problems`` and ``canonical``: the arguments with sorted keys and no spare space, as given if not JSON."""
    tools = broadcast_if_small(materialize(tools.dropDuplicates(["name"]), "tools"))
    canonical = F.coalesce(F.to_json(F.try_parse_json("arguments")), "arguments")
    return calls.join(tools, "name", "left").withColumn("problems", _problems(F.col("arguments"))).withColumn(
        "canonical", canonical).drop("parameters", "required")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result, each as one line of canonical JSON.

    Sorting a conversation by ``turn``, ``depth`` (nulls last), ``call_id`` and ``part`` gives
    calls after the results they use, each result after its call, and both
    before the message of their turn. ``status`` is ``ok``, or for calls ``invalid``
    (see ``problems``), ``circular`` or ``unanswered``, for results ``unasked`` (no such
    call) or ``repeated`` (the call has another result), and for both ``unnamed`` (no call ID).
    Where calls share an ID, a result belongs to the latest one up to its turn; within
    a turn, calls and results are paired in order. Null texts are written as empty ones.
    """
    calls = materialize(number_calls(calls), "calls")
    turn = F.col("turn").cast("long") if "turn" in results.columns else F.lit(None).cast("long")
    answers = find_calls(calls, results.select(
        "conv_id", "call_id", turn.alias("turn"), F.struct(F.coalesce("content", F.lit("")).alias("content")).alias("about")))
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "met").orderBy("turn", "about.content"))
    answers = answers.select(
        "conv_id", F.when(F.col("met").isNotNull(), _call_key(F.col("call_id"), F.col("met.turn"), nth)).alias("call_key"),
        F.col("call_id").alias("answered_id"), F.col("turn").alias("answer_turn"), "about.content",
        F.col("met").isNotNull().alias("known"), F.lit(True).alias("answered"))
    linked = materialize(check_arguments(order_calls(calls), tools).withColumn("asked", F.lit(True))
                         .join(answers, ["conv_id", "call_key"], "full"), "linked-calls")
    asked = F.col("asked").isNotNull()

    function = F.struct(F.col("canonical").alias("arguments"), "name")
    call = F.struct(F.lit("assistant").alias("role"), F.array(F.struct(
        function.alias("function"), F.col("call_id").alias("id"), F.lit("function").alias("type"))).alias("tool_calls"))
    result = F.struct("content", F.lit("tool").alias("role"), F.col("answered_id").alias("tool_call_id"))
    message = F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")
    status = (F.when(F.col("call_id").isNull(), "unnamed").when(F.col("circular"), "circular").when(F.size("problems") > 0, "invalid")
              .when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    result_status = (F.when(F.col("answered_id").isNull(), "unnamed").when(asked, "ok")
                     .when(F.col("known"), "repeated").otherwise("unasked"))
    none = F.array().cast("array<string>")

    def rows(of: DataFrame, turn: str, depth: Column, call_id: Column, part: int, status: Column, problems: Column,
             line: Column) -> DataFrame:
        return of.select("conv_id", F.col(turn).cast("long").alias("turn"), depth.cast("long").alias("depth"),
                         call_id.cast("string").alias("call_id"), F.lit(part).alias("part"), status.alias("status"),
                         problems.alias("problems"), F.to_json(line).alias("json"))

    return (rows(linked.where(asked), "order_turn", F.col("depth"), F.col("call_id"), CALL, status, F.col("problems"), call)
            .union(rows(linked.where("answered").withColumn("order_turn", F.coalesce("order_turn", "answer_turn")), "order_turn",
                        F.col("depth"), F.col("answered_id"), RESULT, result_status, none, result))
            .union(rows(messages, "turn", F.lit(None), F.lit(None), MESSAGE, F.lit("ok"), none, message)))
