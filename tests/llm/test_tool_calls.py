"""Test tool call linking, ordering, validation and serialization. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from shelfcast.llm import tool_calls
from shelfcast.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    iter_schema_violations,
)
from shelfcast.llm.tool_calls import MESSAGE_COLUMNS, ORDER, format_tool_chats
from shelfcast.session import create_summary_df
from tests.llm.corpus import get_physical_plan

TURN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_COLUMNS.items())
TOOL_SCHEMAS = {
    "now": {"type": "object"},
    "add": {
        "properties": {"a": {"type": "integer"}, "b": {"type": "number"}},
        "required": ["a"],
    },
}


def make_tool_call(call_id, *depends_on, name="now", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_turn(conv_id, turn, *calls, text=None) -> tuple:
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_formatted_chats(spark, rows: list) -> list:
    turns_df = create_summary_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 id", "2 key", "3 message_id"
    )
    return (
        format_tool_chats(turns_df, TOOL_SCHEMAS)
        .orderBy(*map(asc_nulls_last, ORDER))
        .collect()
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    dependent_call = make_tool_call(
        "y", "x", name="add", arguments='{ "b": 1.50, "a": 2.0 }'
    )
    rows = [
        make_tool_turn(1, 2, "y", "3.5"),
        make_tool_turn(1, 5, "x", "noon"),
        make_assistant_turn(
            1, 1, dependent_call, make_tool_call("x"), text="One moment."
        ),
        (1, 0, "user", 'Say "é"\n', None, None),
        (1, 0, "user", 'Say "é"\n', None, None),
        (1, 4, "assistant", "", [], None),
    ]
    result = collect_formatted_chats(spark, rows)
    assert not any(row.problems for row in result)
    assert [row.json for row in result] == [
        r'{"content":"Say \"é\"\n","role":"user"}',
        '{"content":"One moment.","role":"assistant",'
        '"tool_calls":[{"arguments":{},"id":"x","name":"now"}]}',
        '{"content":"noon","role":"tool","tool_call_id":"x"}',
        '{"content":null,"role":"assistant",'
        '"tool_calls":[{"arguments":{"a":2,"b":1.5},"id":"y","name":"add"}]}',
        '{"content":"3.5","role":"tool","tool_call_id":"y"}',
        '{"content":"","role":"assistant"}',
    ]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = {
        1: ([make_assistant_turn(1, 0, make_tool_call("x"))], ["x: missing_result"]),
        2: (
            [make_tool_turn(2, 0, "x"), make_tool_turn(2, 1, None)],
            ["x: orphan_result", ": orphan_result"],
        ),
        3: (
            [
                make_assistant_turn(3, 0, make_tool_call("x")),
                make_tool_turn(3, 1, "x"),
                make_tool_turn(3, 2, "x"),
            ],
            ["x: repeated_result"],
        ),
        4: (
            [
                make_assistant_turn(4, 0, make_tool_call("x"), make_tool_call("x")),
                make_assistant_turn(4, 2, make_tool_call("x")),
            ],
            ["x: repeated_id"] * 2,
        ),
        5: (
            [make_assistant_turn(5, 0, make_tool_call("x", "x"))],
            ["x: dependency_cycle"],
        ),
        6: (
            [
                make_assistant_turn(6, 0, make_tool_call("x", "y")),
                make_assistant_turn(6, 2, make_tool_call("y")),
            ],
            ["x: unknown_dependency", "y: missing_result"],
        ),
        7: (
            [make_assistant_turn(7, 0, make_tool_call("x", name=None))],
            ["x: unknown_tool"],
        ),
        8: (
            [make_assistant_turn(8, 0, make_tool_call("x", arguments="{oops"))],
            ["x: unreadable_arguments"],
        ),
        9: (
            [
                make_assistant_turn(
                    9, 0, make_tool_call("x", name="add", arguments='{"a": true}')
                )
            ],
            ["x: invalid_arguments $.a type"],
        ),
        10: (
            [make_assistant_turn(10, 0, None, make_tool_call(None))],
            [": missing_id"],
        ),
        11: (
            [(11, 0, "user", "long " * 100_000, [make_tool_call("x")], None)],
            ["misplaced_calls"],
        ),
        None: (
            [
                (None,) * 6,
                make_assistant_turn(None, None, make_tool_call("x")),
                make_tool_turn(None, None, "x", None),
            ],
            ["unknown_role"],
        ),
    }
    rows = [row for turns, _ in cases.values() for row in turns]
    rows += [make_tool_turn(conv_id, 1, "x") for conv_id in range(4, 10)]
    result = collect_formatted_chats(spark, rows)
    assert len(result) == len(rows)
    for conv_id, (_, expected_problems) in cases.items():
        assert (
            sum((row.problems for row in result if row.conv_id == conv_id), [])
            == expected_problems
        )


def test_sorts_long_shuffled_conversation_in_dependency_order(spark):
    rng, rows, dependencies = random.Random(5), [], {}
    for turn in range(150):
        calls = []
        for call_id in (f"{turn}.{i}" for i in range(rng.randint(1, 6))):
            dependencies[call_id] = rng.sample(
                list(dependencies)[-8:], min(len(dependencies), 2)
            )
            calls.append(make_tool_call(call_id, *dependencies[call_id]))
            rows.append(
                make_tool_turn(1, rng.randrange(150), call_id, f"result {call_id}")
            )
        rows.append(make_assistant_turn(1, turn, *rng.sample(calls, len(calls))))
    called_ids, completed_ids = set(), set()
    for row in collect_formatted_chats(spark, rows):
        message = json.loads(row.json)
        assert not row.problems
        for call in message.get("tool_calls", []):
            assert completed_ids >= set(dependencies[call["id"]])
            called_ids.add(call["id"])
        if call_id := message.get("tool_call_id"):
            assert (
                call_id in called_ids - completed_ids
                and message["content"] == f"result {call_id}"
            )
            completed_ids.add(call_id)
    assert completed_ids == set(dependencies)


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = create_summary_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id long, turn int, role string, text string",
    )
    assert (
        format_tool_chats(text_only_df, {}).first().json
        == '{"content":"hi","role":"user"}'
    )
    assert collect_formatted_chats(spark, []) == []


def test_links_calls_to_results_with_hash_join_excluding_message_text(
    spark, monkeypatch
):
    stored_dfs = []
    monkeypatch.setattr(tool_calls, "store", lambda df, _: stored_dfs.append(df) or df)
    rows = [
        make_assistant_turn(1, 0, make_tool_call("x"), text="asked"),
        make_tool_turn(1, 1, "x", "replied"),
    ]
    format_tool_chats(create_summary_df(spark, rows, TURN_SCHEMA), TOOL_SCHEMAS)
    (links_df,) = stored_dfs
    assert "ShuffledHashJoin" in get_physical_plan(links_df)
    (link_repr,) = map(repr, links_df.collect())
    assert "asked" not in link_repr and "replied" not in link_repr


def test_skewed_call_id_is_linked_once_and_duplicates_are_reported(spark):
    rows = [
        row
        for turn in range(200)
        for row in (
            make_assistant_turn(1, turn, make_tool_call("x")),
            make_tool_turn(1, turn, "x"),
        )
    ]
    result = collect_formatted_chats(
        spark,
        [
            *rows,
            *[rows[-1]] * 500,
            make_assistant_turn(1, 200, make_tool_call("y", "x")),
        ],
    )
    assert [row.role for row in result if not row.problems] == ["assistant", "tool"]
    assert Counter(problem for row in result for problem in row.problems) == {
        "x: repeated_id": 199,
        "x: repeated_result": 199,
        "y: missing_result": 1,
    }


def test_canonical_json_sorts_keys_and_normalizes_numbers():
    numbers = [-0.0, 100.0, 1e21, 1e20, 1e-6, 1.5e-7, 333333333.33333329, 2**70]
    expected = (
        f"[0,100,1e+21,100000000000000000000,0.000001,1.5e-7,333333333.3333333,{2**70}]"
    )
    assert canonical(numbers) == expected
    assert (
        canonical({"\ufb33": 1, "😀": 2, "\x0f": 3})
        == '{"\\u000f":3,"😀":2,"\ufb33":1}'
    )


@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.text() | st.floats(-1e15, 1e15),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=8,
    )
)
def test_canonical_json_round_trips(value):
    assert parse_json(canonical(value)) == value


@pytest.mark.parametrize(
    "text",
    ["", "NaN", "1e999", '{"a":1,"a":2}', r'"\ud800"', "[" * 900 + "]" * 900],
    ids=len,
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (2.0, {"type": "integer", "minimum": 2, "minLength": 5}, []),
        (
            2.5,
            {"type": ["integer", "null"], "exclusiveMaximum": 2.5},
            ["$ type", "$ exclusiveMaximum"],
        ),
        (True, {"enum": [1, "true"], "const": True}, ["$ enum"]),
        (
            ["ab", 1],
            {"items": {"pattern": "^b"}, "maxItems": 1},
            ["$ maxItems", "$[0] pattern"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$ required", "$.b unexpected"],
        ),
        (None, {"anyOf": [{"type": "string"}, {"type": "number"}]}, ["$ anyOf"]),
    ],
)
def test_schema_violations_include_json_path(value, schema, expected):
    check_schema(schema)
    assert list(iter_schema_violations(value, schema)) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
