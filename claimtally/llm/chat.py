"""Convert conversations with tool calls into canonical JSON transcripts, using only built-in Spark functions.

A turn has a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. For two roles, the text contains JSON:

``tool_call``
    One call, or an array of batched calls: ``{"id", "name", "arguments", "depends_on"}``. The arguments are an object
    or a JSON-encoded string. The optional ``depends_on`` lists the ids of calls that must come first.
``tool``
    A result, which may have been logged at any later turn: ``{"tool_call_id", "content"}``.

Batched calls are sorted topologically, and a message logged before a call it depends on is moved after that call.
Results are joined to their calls on the call id and placed after them in the same order. Arguments are validated
against the tool's schema. Invalid data is never dropped: errors are reported, even when reordering fixes them.

The text of a regular turn is shuffled only once, to build its transcript. The same aggregation deduplicates rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.llm.tool_schemas import find_schema_violations
from claimtally.operators.ordered import SlicedWindow, max_before, sum_before
from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize

_TOOL_CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: variant, depends_on: array<string>>"
)
_MESSAGES_PER_CROWDED_TURN = 64
_SORT_COLUMNS = ("place", "message", "logged_at")


def format_chats(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 512
) -> DataFrame:
    """Return one row per ``conv_id``, ``part`` and ``piece``, with ``transcript``, ``n_messages``, ``n_calls``,
    ``problems`` and ``valid``. ``tools`` maps each tool name to the JSON Schema of its arguments.

    A transcript is ``{"messages": [...]}`` with sorted keys and no optional whitespace, so identical conversations
    serialise to identical bytes. Texts are never truncated, but a transcript spans at most ``turns_per_part`` turn
    numbers; longer conversations continue in the next ``part``. ``piece`` is 0 unless a single turn has dozens of
    messages, in which case it is split into consecutive chunks. Ordering by ``part`` and ``piece`` reconstructs the
    conversation. A split never falls before a call's only result, so a valid row contains each of its calls together
    with the result. An error involving a call id is reported on every row that contains that call or a result for it.

    Duplicate rows count once. Distinct rows with the same turn number are ordered by a hash of role and text. Turns
    with a null number go in a null part, and those with a null ``conv_id`` form one conversation. A null text becomes
    empty, and a null role becomes ``unknown``. A call or result that cannot be parsed is kept as a plain message. Other
    columns are ignored, and empty input produces empty output.
    """
    parsed = materialize(
        _parse_turns(turns.select("conv_id", "turn", "role", "text"), tools)
    )
    call_index = materialize(_with_call_faults(_build_call_index(parsed)))

    # The build side has one row per call id. Adaptive execution handles skew from ids with very many results.
    join_keys = ["conversation", "call_id"]
    call_lookup = call_index.select(
        *join_keys, "made_at", "answered_again", "faults"
    ).hint("shuffle_hash")
    results = parsed.filter("call_id IS NOT NULL").join(call_lookup, join_keys)
    positioned_results = results.select(
        "conversation",
        F.coalesce("made_at", "place").alias("place"),
        "logged_at",
        "message",
        F.concat("problems", "faults").alias("problems"),
        (F.col("made_at").isNotNull() & ~F.col("answered_again")).alias("attached"),
    )
    non_results = (
        parsed.filter("call_id IS NULL")
        .drop("call_id")
        .withColumn("attached", F.lit(False))
    )
    ordered = _reorder_by_dependencies(
        non_results.unionByName(positioned_results, allowMissingColumns=True),
        call_index,
    )
    messages = _split_into_chunks(ordered, turns_per_part)
    return _build_transcripts(
        messages.unionByName(
            _collect_call_problems(messages, call_index), allowMissingColumns=True
        )
    )


def _build_transcripts(entries: DataFrame) -> DataFrame:
    entry = F.struct(
        *_SORT_COLUMNS, F.coalesce(F.array_size("calls"), F.lit(0)).alias("n_calls")
    )
    grouped = entries.groupBy(
        F.col("conversation.conv_id").alias("conv_id"), "part", "piece"
    ).agg(
        F.sort_array(F.collect_set(F.when(F.col("message").isNotNull(), entry))).alias(
            "entries"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    return grouped.select(
        "conv_id",
        "part",
        "piece",
        F.concat(
            F.lit('{"messages":['), F.array_join("entries.message", ","), F.lit("]}")
        ).alias("transcript"),
        F.size("entries").cast("long").alias("n_messages"),
        F.aggregate(
            "entries.n_calls", F.lit(0).cast("long"), lambda acc, n_calls: acc + n_calls
        ).alias("n_calls"),
        "problems",
        (F.size("problems") == 0).alias("valid"),
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise the fields as a JSON object with sorted keys, omitting nulls. Variant keys are already sorted."""
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )


def _collect_flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _parse_turns(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse each turn into a serialised ``message`` with its sort position (``place``), its ``calls`` or the
    ``call_id`` it responds to, and any row-level ``problems``."""
    role = F.col("role")
    value = F.col("value")
    calls = F.col("calls")
    call_id = F.col("call_id")
    raw_calls = F.coalesce(
        F.try_variant_get(value, "$", f"array<{_TOOL_CALL_SCHEMA}>"),
        F.array(F.try_variant_get(value, "$", _TOOL_CALL_SCHEMA)),
    )
    is_well_formed = F.forall(
        calls, lambda call: call["id"].isNotNull() & call["name"].isNotNull()
    ) & (F.size(calls) > 0)
    parsed = (
        turns.withColumn(
            "value", F.when(role.isin("tool_call", "tool"), F.try_parse_json("text"))
        )
        .withColumn(
            "call_id",
            F.when(
                role == "tool", F.try_variant_get(value, "$.tool_call_id", "string")
            ),
        )
        .withColumn("calls", F.when(role == "tool_call", raw_calls))
        .withColumn(
            "calls", F.when(is_well_formed, F.transform(calls, _normalise_call))
        )
        .withColumn("sorted", F.when(calls.isNotNull(), _topological_sort(calls)))
        .withColumn("calls", F.concat("sorted.done", "sorted.waiting.call"))
    )
    message = (
        F.when(
            calls.isNotNull(),
            _to_canonical_json(role=F.lit("assistant"), tool_calls=calls),
        )
        .when(
            call_id.isNotNull(),
            _to_canonical_json(
                role=role, tool_call_id=call_id, content=_extract_content(value)
            ),
        )
        .otherwise(
            _to_canonical_json(
                role=F.coalesce(role, F.lit("unknown")),
                content=F.coalesce("text", F.lit("")),
            )
        )
    )
    turn_problems = _collect_flags(
        missing_turn=F.col("turn").isNull(),
        missing_role=role.isNull(),
        malformed_call=(role == "tool_call") & calls.isNull(),
        malformed_result=(role == "tool") & call_id.isNull(),
        dependency_cycle=F.size("sorted.waiting") > 0,
    )
    argument_problems = F.flatten(
        F.transform(calls, lambda call: _validate_arguments(call, tools))
    )
    place = F.struct(
        "turn",
        F.xxhash64(role, "text").alias("tie"),
        F.lit(0).alias("delay"),
        F.lit(0).alias("step"),
    )
    return parsed.select(
        F.struct("conv_id").alias("conversation"),
        place.alias("place"),
        place.alias("logged_at"),
        message.alias("message"),
        F.transform(calls, lambda call: call.dropFields("arguments", "name")).alias(
            "calls"
        ),
        "call_id",
        F.concat(turn_problems, F.coalesce(argument_problems, F.array())).alias(
            "problems"
        ),
    )


def _extract_content(result: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(result, "$.content", "variant"), F.parse_json(F.lit("null"))
    )


def _normalise_call(call: Column) -> Column:
    """Sort the call's fields and dependencies, and decode its arguments if they are a JSON-encoded string."""
    raw_args = call["arguments"]
    decoded_args = F.when(
        F.schema_of_variant(raw_args) == "STRING",
        F.try_parse_json(raw_args.cast("string")),
    )
    deps = F.sort_array(F.array_distinct(F.array_compact(call["depends_on"])))
    return F.struct(
        F.coalesce(decoded_args, raw_args, F.parse_json(F.lit("{}"))).alias(
            "arguments"
        ),
        F.when(F.size(deps) > 0, deps).alias("depends_on"),
        call["id"].alias("id"),
        call["name"].alias("name"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, preserving input order within each level.

    Returns a struct of the sorted calls (``done``) and those blocked by a cycle (``waiting``). Each waiting ``call``
    carries its unresolved dependency ids in ``needs``, and each iteration removes the ids it has resolved.
    """

    def make_entry(call: Column, deps: Column) -> Column:
        return F.struct(call.alias("call"), deps.alias("needs"))

    def is_blocked(entry: Column) -> Column:
        return (F.array_size(entry["needs"]) > 0).eqNullSafe(True)

    def process_level(state: Column, _: Column) -> Column:
        blocked = F.filter(state["waiting"], is_blocked)
        ready = F.filter(state["waiting"], lambda entry: ~is_blocked(entry))["call"]

        def drop_resolved(ids: Column) -> Column:
            return F.transform(
                blocked,
                lambda entry: make_entry(
                    entry["call"], F.array_except(entry["needs"], ids)
                ),
            )

        # Wrap the resolved ids in a single-element array so they are evaluated only once.
        remaining = F.transform(
            F.array(F.array_except(ready["id"], blocked["call"]["id"])), drop_resolved
        )[0]
        return F.struct(
            F.concat(state["done"], ready).alias("done"), remaining.alias("waiting")
        )

    pending = F.transform(
        calls,
        lambda call: make_entry(
            call, F.array_intersect(calls["id"], call["depends_on"])
        ),
    )
    return F.aggregate(
        calls,
        F.struct(F.slice(calls, 1, 0).alias("done"), pending.alias("waiting")),
        process_level,
    )


def _validate_arguments(call: Column, tools: Mapping[str, Mapping]) -> Column:
    checks = (
        F.when(
            call["name"] == name,
            find_schema_violations(call["arguments"], tools[name], name),
        )
        for name in tools
    )
    return F.coalesce(*checks, F.array(F.lit("unknown_tool")))


def _get_external_dependencies() -> Column:
    """Return the call ids a message depends on, excluding calls in the message itself."""
    return F.array_except(F.flatten(F.array_compact("calls.depends_on")), "calls.id")


def _build_call_index(parsed: DataFrame) -> DataFrame:
    """Return one row per conversation and ``call_id``, with the position of its first call, result and dependent
    message, and whether the call or result is repeated at another position."""

    def make_ref(kind: str, call_id: Column, place: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), call_id.alias("call_id"), place.alias("place")
        )

    place, kind = F.col("place"), F.col("kind")
    call_refs = F.transform(
        "calls",
        lambda call, i: make_ref("made", call["id"], place.withField("step", i + 1)),
    )
    dep_refs = F.transform(
        _get_external_dependencies(), lambda call_id: make_ref("needed", call_id, place)
    )
    result_refs = F.when(
        F.col("call_id").isNotNull(),
        F.array(make_ref("answered", F.col("call_id"), place)),
    )
    refs = parsed.select(
        "conversation", F.inline(F.coalesce(F.concat(call_refs, dep_refs), result_refs))
    )
    positions = {
        name: F.when(kind == name, place) for name in ("made", "answered", "needed")
    }
    return refs.groupBy("conversation", "call_id").agg(
        *(F.min(position).alias(f"{name}_at") for name, position in positions.items()),
        *(
            (F.min(positions[name]) < F.max(positions[name])).alias(f"{name}_again")
            for name in ("made", "answered")
        ),
    )


def _with_call_faults(call_index: DataFrame) -> DataFrame:
    """Add ``faults`` for each call id. When several calls share an id, their results cannot be distinguished."""
    made_at = F.col("made_at")
    answered_at = F.col("answered_at")
    faults = _collect_flags(
        missing_result=made_at.isNotNull() & answered_at.isNull(),
        orphan_result=made_at.isNull() & answered_at.isNotNull(),
        repeated_call_id=F.col("made_again"),
        repeated_result=F.col("answered_again") & ~F.col("made_again").eqNullSafe(True),
        result_before_call=answered_at["turn"] < made_at["turn"],
    )
    return call_index.withColumn("faults", faults)


def _reorder_by_dependencies(messages: DataFrame, call_index: DataFrame) -> DataFrame:
    """Move each message and its results after the calls it depends on, and report cycles across messages."""
    out_of_order = call_index.filter("made_at > needed_at").select("conversation")
    if out_of_order.isEmpty():
        return messages

    dependents = messages.filter(
        F.col("calls").isNotNull() & (F.size(_get_external_dependencies()) > 0)
    )
    dependents = join_summary(
        out_of_order.distinct(), dependents, ["conversation"], ["logged_at"]
    )
    moves = _compute_message_moves(
        _with_independent_segments(
            materialize(_build_dependency_graph(dependents, call_index))
        )
    )
    keyed = messages.withColumn("origin", _get_message_position(F.col("place")))
    place = F.coalesce(F.col("target").withField("step", F.col("place.step")), "place")
    problems = F.concat("problems", _collect_flags(dependency_cycle=F.col("cyclic")))
    joined = join_summary(
        moves, keyed, ["conversation", "origin"], ["logged_at"], "right"
    )
    return joined.withColumns({"place": place, "problems": problems}).select(
        messages.columns
    )


def _get_message_position(place: Column) -> Column:
    return place.withField("step", F.lit(0))


def _build_dependency_graph(messages: DataFrame, call_index: DataFrame) -> DataFrame:
    """Build a node (``id``, ``depends_on``) for each message and each of its ``calls``, using positions as node ids."""
    place = F.col("place")
    calls = messages.select(
        "conversation", place, F.col("calls.id").alias("ids"), F.posexplode("calls")
    )
    edges = calls.withColumn("call_id", F.explode("col.depends_on")).select(
        "conversation",
        place,
        "pos",
        "call_id",
        F.array_position("ids", F.col("call_id")).cast("int").alias("own_step"),
    )
    call_lookup = call_index.filter(
        "made_at IS NOT NULL AND needed_at IS NOT NULL"
    ).select("conversation", "call_id", "made_at")
    dep_position = F.when(
        F.col("own_step") > 0, place.withField("step", F.col("own_step"))
    ).otherwise(F.col("made_at"))
    call_node = F.struct(
        place.withField("step", F.col("pos") + 1).alias("id"), "depends_on"
    )
    message_deps = F.transform(F.flatten("calls.depends_on"), _get_message_position)
    return (
        join_summary(
            call_lookup, edges, ["conversation", "call_id"], ["place", "pos"], "right"
        )
        .groupBy("conversation", "place", "pos")
        .agg(F.collect_set(dep_position).alias("depends_on"))
        .groupBy("conversation", place.alias("id"))
        .agg(F.collect_list(call_node).alias("calls"))
        .withColumn("depends_on", F.array_except(message_deps, F.array("id")))
    )


def _with_independent_segments(graph: DataFrame) -> DataFrame:
    """Add the segment id ``stretch``, which increments wherever no earlier message depends on this or a later one.

    Moves and cycles cannot cross a segment boundary, so each segment of a conversation is sorted independently.
    """
    window = SlicedWindow(graph, ["conversation"], ["id"])
    annotated = materialize(
        window.annotate(graph, reach=max_before(F.array_max("depends_on")))
    )
    is_start = F.coalesce(F.col("reach") < F.col("id"), F.lit(True)).cast("int")
    return window.annotate(annotated, before=sum_before(is_start)).withColumn(
        "stretch", F.col("before") + is_start
    )


def _compute_message_moves(graph: DataFrame) -> DataFrame:
    """Return the ``origin`` of each message that must move to a ``target`` or is blocked by a cycle (``cyclic``).

    A message is placed after its last direct or transitive dependency. Mutually dependent messages keep their order,
    because batched calls are never separated, but they are flagged only if the calls themselves form a cycle.
    """

    def make_entry(message: Column, anchor: Column) -> Column:
        return F.struct(message["id"].alias("origin"), anchor.alias("anchor"))

    def append_anchor(acc: Column, message: Column) -> Column:
        dep_anchors = F.filter(
            acc, lambda entry: F.array_contains(message["depends_on"], entry["origin"])
        )["anchor"]
        external_deps = F.array_except(message["depends_on"], "messages.id")
        latest_position = F.array_max(
            F.concat(F.array(message["id"]), external_deps, dep_anchors)
        )
        return F.concat(acc, F.array(make_entry(message, latest_position)))

    segments = graph.groupBy("conversation", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("id", "depends_on"))).alias("messages"),
        F.flatten(F.collect_list("calls")).alias("calls"),
    )
    empty_anchors = F.transform(
        F.slice("messages", 1, 0), lambda message: make_entry(message, message["id"])
    )
    anchors = F.aggregate(
        F.concat("sorted.done", "sorted.waiting.call"), empty_anchors, append_anchor
    )
    blocked = F.transform(
        _topological_sort(F.col("calls"))["waiting"],
        lambda entry: _get_message_position(entry["call"]["id"]),
    )
    origin = F.col("col.origin")
    anchor = F.col("col.anchor")
    target = F.when(anchor != origin, anchor.withField("delay", F.col("pos") + 1))
    return (
        segments.withColumns(
            {"sorted": _topological_sort(F.col("messages")), "stuck": blocked}
        )
        .select("conversation", "stuck", F.posexplode_outer(anchors))
        .select(
            "conversation",
            origin,
            target.alias("target"),
            F.array_contains("stuck", origin).alias("cyclic"),
        )
        .filter("target IS NOT NULL OR cyclic")
    )


def _collect_call_problems(messages: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return the ``problems`` of each ``part`` and ``piece`` caused by the calls it contains or depends on."""

    def is_unmet(position_col: str) -> Column:
        return F.col(position_col).isNotNull() & ~(
            F.col("made_at") < F.col(position_col)
        ).eqNullSafe(True)

    def make_refs(ids: Column, is_caller: bool) -> Column:
        return F.transform(
            ids,
            lambda call_id: F.struct(
                call_id.alias("call_id"), F.lit(is_caller).alias("makes")
            ),
        )

    join_keys = ["conversation", "call_id"]
    invalid_calls = call_index.filter(
        (F.size("faults") > 0) | is_unmet("needed_at")
    ).select(*join_keys, "made_at", "faults")
    ref_columns = F.inline(
        F.concat(
            make_refs(F.col("calls.id"), True),
            make_refs(_get_external_dependencies(), False),
        )
    )
    refs = messages.filter("calls IS NOT NULL").select(
        "conversation", "part", "piece", "logged_at", ref_columns
    )
    problems = F.when(F.col("makes"), F.col("faults")).otherwise(
        _collect_flags(unmet_dependency=is_unmet("logged_at"))
    )
    joined = join_summary(invalid_calls, refs, join_keys, ["logged_at"])
    return joined.select("conversation", "part", "piece", problems.alias("problems"))


def _split_into_chunks(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``piece``, the zero-based index of the message's chunk within its part.

    An oversized turn is split into fixed-size chunks. An ``attached`` result does not count towards the size and stays
    with the preceding message.
    """
    turn = F.col("place.turn")
    increment = (~F.col("attached")).cast("int")

    def count_splits(n_messages: Column) -> Column:
        return F.floor((n_messages - 1) / _MESSAGES_PER_CROWDED_TURN)

    keyed = messages.withColumn("part", F.floor(turn / turns_per_part)).withColumns(
        {
            "part_key": F.struct("conversation", "part"),
            "turn_key": F.struct("conversation", turn),
        }
    )
    columns = [*messages.columns, "part"]
    turn_sizes = (
        keyed.filter("NOT attached")
        .groupBy("turn_key")
        .agg(F.count_distinct("logged_at").alias("size"))
    )
    part_key = F.struct(
        "turn_key.conversation",
        F.floor(F.col("turn_key.turn") / turns_per_part).alias("part"),
    )
    oversized = turn_sizes.filter(count_splits(F.col("size")) > 0).select(
        part_key.alias("part_key"), F.lit(True).alias("cut")
    )
    oversized = materialize(oversized.distinct())
    if oversized.isEmpty():
        return keyed.select(*columns, F.lit(0).cast("long").alias("piece"))

    flagged = join_summary(oversized, keyed, ["part_key"], ["logged_at"], "right")
    unsplit = flagged.filter("cut IS NULL").select(*columns, F.lit(0).alias("piece"))
    to_split = materialize(flagged.filter("cut").distinct())
    window = SlicedWindow(
        to_split, ["turn_key"], _SORT_COLUMNS, ["conversation", "logged_at"]
    )
    ranked = window.annotate(to_split, before=sum_before(increment))
    chunked = materialize(
        ranked.withColumn("run", count_splits(F.col("before") + increment))
    )

    preceding_turns = (
        Window.partitionBy("part_key")
        .orderBy("turn_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_counts = chunked.groupBy("part_key", "turn_key").agg(
        F.max("run").alias("cuts")
    )
    offsets = split_counts.select(
        "turn_key",
        F.coalesce(F.sum("cuts").over(preceding_turns), F.lit(0)).alias("start"),
    )
    with_offsets = join_summary(offsets, chunked, ["turn_key"], ["logged_at"])
    return unsplit.unionByName(
        with_offsets.select(*columns, (F.col("start") + F.col("run")).alias("piece"))
    )
