"""Tests for chat formatting. All chat turns are synthetic."""

import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from claimtally.llm import chat
from claimtally.llm.chat import format_chats
from claimtally.llm.tool_schemas import find_schema_violations
from tests.llm.corpus import with_extra_columns
from tests.support import rows

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    },
    "any": {},
}


def _tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "arguments": arguments or {},
        "depends_on": list(depends_on),
    }


def _tool_call_turn(*calls):
    return "tool_call", json.dumps(calls, indent=1)


def _tool_result_turn(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def _table(spark, data):
    return spark.createDataFrame(
        data, "conv_id long, turn long, role string, text string"
    )


def _format_conversations(spark, *conversations):
    data = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return format_chats(_table(spark, data[::-1]), TOOLS).orderBy("conv_id").collect()


def _canonical_json(messages):
    return json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def test_sorts_calls_and_results_and_emits_canonical_json(spark):
    first_call = _tool_call(
        "a", name="add", arguments='{"z": {"b": 1, "a": [true, null]}, "x": 1.50}'
    )
    turns = [
        ("user", 'Say "é"\n'),
        _tool_call_turn(_tool_call("c", "b", "a"), _tool_call("b", "a"), first_call),
        _tool_result_turn("c"),
    ]
    turns += [
        ("assistant", "Wait."),
        _tool_result_turn("a", {"y": 2, "x": 1}),
        _tool_result_turn("b"),
    ]
    [formatted] = _format_conversations(spark, turns)
    expected_calls = [
        {
            "id": "a",
            "name": "add",
            "arguments": {"x": 1.5, "z": {"a": [True, None], "b": 1}},
        },
        _tool_call("b", "a"),
        _tool_call("c", "a", "b"),
    ]
    assert formatted.transcript == _canonical_json(
        [
            {"role": "user", "content": 'Say "é"\n'},
            {"role": "assistant", "tool_calls": expected_calls},
            {"role": "tool", "tool_call_id": "a", "content": {"x": 1, "y": 2}},
            {"role": "tool", "tool_call_id": "b", "content": "done"},
            {"role": "tool", "tool_call_id": "c", "content": "done"},
            {"role": "assistant", "content": "Wait."},
        ]
    )
    assert (formatted.n_messages, formatted.n_calls, formatted.valid) == (6, 3, True)


def _topological_sort(calls):
    ready = [
        call
        for call in calls
        if not any(other["id"] in call["depends_on"] for other in calls)
    ]
    return (
        ready + _topological_sort([call for call in calls if call not in ready])
        if ready
        else calls
    )


def test_call_order_matches_reference_topological_sort(spark):
    rng = random.Random(0)

    def make_random_call(number):
        return _tool_call(
            rng.choice("abcdefgh"),
            *rng.sample("abcdefgh", number % 3),
            arguments={"number": number},
        )

    graphs = [
        [make_random_call(number) for number in rng.sample(range(9), rng.randint(1, 9))]
        for _ in range(200)
    ]
    for calls, formatted in zip(
        graphs,
        _format_conversations(spark, *([_tool_call_turn(*calls)] for calls in graphs)),
        strict=True,
    ):
        actual_calls = json.loads(formatted.transcript)["messages"][0]["tool_calls"]
        assert [call["arguments"] for call in actual_calls] == [
            call["arguments"] for call in _topological_sort(calls)
        ]


def test_sorts_long_dependency_chain(spark):
    [formatted] = _format_conversations(
        spark,
        [_tool_call_turn(*(_tool_call(str(n), str(n + 1)) for n in range(2_000)))],
    )
    actual_calls = json.loads(formatted.transcript)["messages"][0]["tool_calls"]
    assert [int(call["id"]) for call in actual_calls] == list(range(2_000))[::-1]


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            [],
            [
                ("tool_call", json.dumps(_tool_call("a"))),
                _tool_result_turn("a"),
                _tool_call_turn(_tool_call("b", "a")),
                _tool_result_turn("b"),
            ],
        ),
        (["missing_result"], [_tool_call_turn(_tool_call("a"))]),
        (["orphan_result"], [_tool_result_turn("a")]),
        (
            ["result_before_call"],
            [_tool_result_turn("a"), _tool_call_turn(_tool_call("a"))],
        ),
        (
            ["repeated_result"],
            [
                _tool_call_turn(_tool_call("a")),
                _tool_result_turn("a"),
                _tool_result_turn("a"),
            ],
        ),
        (
            ["repeated_call_id"],
            [
                _tool_call_turn(_tool_call("a")),
                _tool_result_turn("a"),
                _tool_call_turn(_tool_call("a")),
                _tool_result_turn("a"),
            ],
        ),
        (
            ["dependency_cycle"],
            [
                _tool_call_turn(_tool_call("a", "b"), _tool_call("b", "a")),
                _tool_result_turn("a"),
                _tool_result_turn("b"),
            ],
        ),
        (
            ["unmet_dependency"],
            [
                _tool_call_turn(_tool_call("a", "b")),
                _tool_result_turn("a"),
                _tool_call_turn(_tool_call("b")),
                _tool_result_turn("b"),
            ],
        ),
        (
            ["unmet_dependency"],
            [_tool_call_turn(_tool_call("a", "nothing")), _tool_result_turn("a")],
        ),
        (
            ["unknown_tool"],
            [_tool_call_turn(_tool_call("a", name="other")), _tool_result_turn("a")],
        ),
        (
            ["add.x: type"],
            [
                _tool_call_turn(_tool_call("a", name="add", arguments={"x": "1"})),
                _tool_result_turn("a"),
            ],
        ),
        (
            ["add: type"],
            [
                _tool_call_turn(_tool_call("a", name="add", arguments='{"x": ')),
                _tool_result_turn("a"),
            ],
        ),
        (
            ["malformed_call"],
            [
                ("tool_call", text)
                for text in ("{", "[]", "7", '[{"id": "a"}]', "[null]", None)
            ],
        ),
        (["malformed_result"], [("tool", "plain"), ("tool", None)]),
    ]
    formatted = _format_conversations(spark, *(turns for _, turns in cases))
    assert [row.problems for row in formatted] == [problems for problems, _ in cases]
    assert [len(json.loads(row.transcript)["messages"]) for row in formatted] == [
        len(turns) for _, turns in cases
    ]


def test_validates_nested_arguments_against_schema(spark):
    item_schema = {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 1, "maximum": 9}},
        "required": ["n"],
    }
    properties = {
        "mode": {"enum": ["fast", 2, None]},
        "code": {"type": ["string", "null"], "pattern": "^[A-Z]+$", "maxLength": 3},
        "a.b": {"type": "array", "items": item_schema, "minItems": 1},
    }
    cases = {
        '{"mode": null, "code": null, "a.b": [{"n": 1}, {"n": 9.0}]}': [],
        '{"mode": "2", "code": true}': ["t.mode: enum", "t.code: type"],
        '{"code": "abcd", "a.b": []}': [
            "t.code: pattern",
            "t.code: maxLength",
            "t.a.b: minItems",
        ],
        '{"a.b": [{"n": 1.5}, {"n": 10}, {}]}': [
            "t.a.b[].n: type",
            "t.a.b[].n: maximum",
            "t.a.b[]: required n",
        ],
        '{"Mode": "fast"}': ["t: additionalProperties"],
        "[]": ["t: type"],
    }
    schema = {"type": "object", "properties": properties, "additionalProperties": False}
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            arguments_df.select(
                "text", find_schema_violations(F.parse_json("text"), schema, "t")
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"oneOf": []}, "t")


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    data = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (2, 0, None, None),
        (3, None, "user", ""),
    ]
    data += [
        (None, 0, *_tool_call_turn(_tool_call("a"))),
        (None, 1, *_tool_result_turn("a")),
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
    ]
    turns_df = with_extra_columns(
        _table(spark, data), "calls", "place", "piece", "value"
    )
    formatted = rows(
        format_chats(turns_df, TOOLS),
        "conv_id",
        "part",
        "n_messages",
        "problems",
        "transcript",
    )
    expected = [
        (None, 0, 2, []),
        (1, 0, 1, []),
        (2, 0, 1, ["missing_role"]),
        (3, None, 1, ["missing_turn"]),
    ]
    assert [row[:4] for row in formatted] == [*expected, (4, 0, 2, [])]
    assert formatted[1][4] == _canonical_json([{"role": "user", "content": long_text}])
    assert formatted[2][4] == _canonical_json([{"role": "unknown", "content": ""}])
    assert rows(format_chats(_table(spark, data[:-3:-1]), {}), "transcript") == [
        formatted[4][4:]
    ]
    assert rows(format_chats(turns_df.limit(0), TOOLS)) == []


def test_deduplicates_rows_across_partitions(spark):
    turns = [
        ("user", "Add."),
        _tool_call_turn(_tool_call("b", "a"), _tool_call("a")),
        _tool_result_turn("b"),
        _tool_result_turn("a"),
        ("assistant", "Done."),
    ]
    unique_df = _table(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    duplicated_df = unique_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(500)))
    ).repartition(5, "copy")
    [formatted] = format_chats(duplicated_df, TOOLS).collect()
    assert [formatted] == format_chats(unique_df, TOOLS).collect()
    assert (
        formatted.piece,
        formatted.n_messages,
        formatted.n_calls,
        formatted.valid,
    ) == (0, 5, 2, True)


@pytest.mark.parametrize("turn", ["id", "0L", "CAST(NULL AS long)"])
def test_splits_large_conversation_without_dropping_messages(spark, turn):
    turns_df = spark.range(20_000).selectExpr(
        "1L AS conv_id", f"{turn} AS turn", "'user' AS role", "string(id) AS text"
    )
    sizes = [size for (size,) in rows(format_chats(turns_df, {}), "n_messages")]
    assert sum(sizes) == 20_000 and max(sizes) <= 512


def _pieces(spark, data):
    return (
        format_chats(_table(spark, data), TOOLS)
        .orderBy("conv_id", "part", "piece")
        .collect()
    )


def _parse_messages(*pieces):
    return [
        message
        for piece in pieces
        for message in json.loads(piece.transcript)["messages"]
    ]


def test_keeps_large_call_batch_with_its_results(spark):
    ids = [str(n) for n in range(200)]
    chain = [_tool_call(call_id, *ids[n + 1 : n + 2]) for n, call_id in enumerate(ids)]
    turns = [
        ("user", "Go."),
        _tool_call_turn(*chain),
        *map(_tool_result_turn, ids),
        ("assistant", "Done."),
    ]
    [formatted] = _format_conversations(spark, turns)
    assert [message.get("tool_call_id") for message in _parse_messages(formatted)] == [
        None,
        None,
        *ids[::-1],
        None,
    ]
    assert formatted.valid


def test_splitting_oversized_turns_preserves_messages_and_reports_errors_per_piece(
    spark, monkeypatch
):
    data = [
        (1, 0, "user", "Apart."),
        *((None, turn, "user", "Between.") for turn in (0, 3, 6, 9, 600)),
    ]
    for n in range(150):
        data += [
            (None, 1, *_tool_call_turn(_tool_call(f"own{n}"))),
            (None, 2, *_tool_result_turn(f"own{n}")),
        ]
        data += [(None, 4, *_tool_call_turn(_tool_call("same", arguments={"n": n})))]
        data += [
            (None, 7, *_tool_call_turn(_tool_call(f"needy{n}", "nothing"))),
            (None, 8, *_tool_result_turn(f"needy{n}")),
        ]
    data += [(None, 5, *_tool_result_turn("same", n)) for n in range(3_000)]
    pieces = _pieces(spark, data * 2)
    monkeypatch.setattr(chat, "_MESSAGES_PER_CROWDED_TURN", len(data))
    unsplit = _pieces(spark, data)
    assert len(unsplit) == 3 and max(piece.n_messages for piece in pieces) < 200
    assert _parse_messages(*pieces) == _parse_messages(*unsplit)

    error_by_prefix = {"same": "repeated_call_id", "needy": "unmet_dependency"}
    for piece in pieces:
        call_ids = [
            call["id"]
            for message in _parse_messages(piece)
            for call in message.get("tool_calls", ())
        ]
        result_ids = [
            message["tool_call_id"]
            for message in _parse_messages(piece)
            if message["role"] == "tool"
        ]
        assert piece.problems == [
            error_by_prefix[prefix]
            for prefix in error_by_prefix
            if prefix in " ".join(call_ids + result_ids)
        ]
        assert call_ids == result_ids or not piece.valid
    assert any(piece.valid and piece.n_calls for piece in pieces)


def _turns_with_results(*messages):
    return [
        turn
        for calls in messages
        for turn in (
            _tool_call_turn(*calls),
            *(_tool_result_turn(call["id"]) for call in calls),
        )
    ]


def _tool_call_ids(*pieces):
    return [
        call["id"]
        for message in _parse_messages(*pieces)
        for call in message.get("tool_calls", ())
    ]


def test_sorts_calls_and_detects_cycles_across_messages(spark):
    forward_ref = [
        *_turns_with_results(
            [_tool_call("a", "b")],
            [_tool_call("c", "a")],
            [_tool_call("x")],
            [_tool_call("b")],
        ),
        ("assistant", "Done."),
    ]
    cycle = _turns_with_results(
        [_tool_call("a", "b")], [_tool_call("b", "c")], [_tool_call("c", "a")]
    )
    interdependent = _turns_with_results(
        [_tool_call("a"), _tool_call("c", "b")], [_tool_call("b", "a")]
    )
    chain = _turns_with_results(
        *([_tool_call(str(n), str(n + 1))] for n in range(300)), [_tool_call("300")]
    )
    rng, ids = random.Random(0), "abcdefgh"
    graphs = [
        {ids[n]: rng.sample(ids[:n], min(n, rng.randint(0, 2))) for n in range(8)}
        for _ in range(100)
    ]
    shuffled = [
        _turns_with_results(
            *([_tool_call(call_id, *graph[call_id])] for call_id in rng.sample(ids, 8))
        )
        for graph in graphs
    ]
    conversations = [forward_ref, cycle, interdependent, chain, *shuffled]
    pieces = _pieces(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id, turns in enumerate(conversations)
            for n, turn in enumerate(turns)
        ]
        * 2,
    )
    [forward_ref], [cycle], [interdependent], chain, *shuffled = (
        list(group) for _, group in groupby(pieces, lambda row: row.conv_id)
    )

    assert (_tool_call_ids(forward_ref), forward_ref.problems) == (
        list("xbac"),
        ["unmet_dependency"],
    )
    assert _parse_messages(forward_ref)[-1]["content"] == "Done."
    assert (_tool_call_ids(cycle), cycle.problems) == (
        list("abc"),
        ["dependency_cycle", "unmet_dependency"],
    )
    assert (_tool_call_ids(interdependent), interdependent.problems) == (
        list("acb"),
        ["unmet_dependency"],
    )
    assert _tool_call_ids(*chain) == [str(n) for n in range(300, -1, -1)]
    for graph, [piece] in zip(graphs, shuffled, strict=True):
        call_order = _tool_call_ids(piece)
        assert (
            sorted(call_order) == list(ids) and "dependency_cycle" not in piece.problems
        )
        assert all(
            call_order.index(dependency) < call_order.index(call_id)
            for call_id in graph
            for dependency in graph[call_id]
        )
    for piece in pieces:
        assert _tool_call_ids(piece) == [
            message["tool_call_id"]
            for message in _parse_messages(piece)
            if message["role"] == "tool"
        ]


def test_sample_data_round_trips_without_python_udfs(spark, samples):
    turns_df = spark.read.parquet(str(samples / "sf0.01" / "conversations.parquet"))
    formatted_df = format_chats(turns_df, TOOLS)
    parts = rows(formatted_df, "conv_id", "part", "transcript")
    messages = [
        (conv_id, message["role"], message["content"])
        for conv_id, _, text in parts
        for message in json.loads(text)["messages"]
    ]
    assert messages == [
        (conv_id, role, text) for conv_id, _, role, text in rows(turns_df)
    ]
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()
