"""Tests for tool call formatting and validation. All chats, tools and results are synthetic."""

import json

import pytest

from embergrid.llm.json_values import (
    canonical,
    parse,
    check_schema_supported,
    iter_violations,
)
from embergrid.llm.tool_calls import format_chats
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import create_df

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FORECAST_TOOL_SCHEMA = {
    "type": "object",
    "required": ["place"],
    "additionalProperties": False,
    "properties": {
        "place": {"type": "string", "minLength": 1},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "figures": {
            "type": "array",
            "maxItems": 2,
            "items": {"enum": ["wind", "heat", 1]},
        },
    },
}
TOOLS = {"forecast": FORECAST_TOOL_SCHEMA}


def call(call_id: str, *depends_on: str, **overrides) -> dict:
    return {
        "id": call_id,
        "name": "forecast",
        "arguments": {"place": "x"},
        "depends_on": depends_on,
        **overrides,
    }


def make_tool_call_message(*calls) -> tuple:
    return "assistant", json.dumps({"tool_calls": calls})


def result(call_id: str, content="ok") -> tuple:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_conversation_rows(*chats: list[tuple]) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]


def test_formatted_chat_matches_expected_json(spark):
    assistant_message = {
        "content": "Let me see.",
        "tool_calls": [call("a", arguments='{"place": "\\u00c9vora", "days": 2.0}')],
    }
    out_of_order_result = result("a", {"z": 1, "heat": 41.5})
    rows = make_conversation_rows(
        [
            ("user", 'Is it "hot"?'),
            out_of_order_result,
            ("assistant", json.dumps(assistant_message)),
        ]
    )
    [record] = format_chats(
        create_df_with_conflicting_columns(spark, rows + rows, MESSAGE_SCHEMA), TOOLS
    ).collect()
    assert record.chat == (
        '{"messages":[{"content":"Is it \\"hot\\"?","role":"user"},{"content":"Let me see.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"days":2,"place":"Évora"},"id":"a","name":"forecast"}},'
        '{"content":{"heat":41.5,"z":1},"role":"tool","tool_call_id":"a"}]}'
    )
    assert (record.n_entries, record.n_calls, record.valid) == (4, 1, True)


def test_calls_are_topologically_sorted_and_followed_by_results(spark):
    chat = [
        make_tool_call_message(call("z")),
        make_tool_call_message(
            call("d", "b", "c"),
            call("c", "a"),
            call("b", "a", "z"),
            call("a"),
            call("e"),
        ),
    ]
    [record] = format_chats(
        create_df(
            spark,
            make_conversation_rows(chat + list(map(result, "edcbaz"))),
            MESSAGE_SCHEMA,
        ),
        TOOLS,
    ).collect()
    entries = json.loads(record.chat)["messages"]
    assert [entry["tool_call"]["id"] for entry in entries[::2]] == list("zacbde")
    assert [entry["tool_call_id"] for entry in entries[1::2]] == list(
        "zacbde"
    ) and record.valid


def test_reports_validation_errors_without_dropping_entries(spark):
    cases = [
        ([make_tool_call_message(call("a"))], ["missing_result"], 1),
        ([result("a")], ["orphan_result"], 1),
        (
            [make_tool_call_message(call("a")), result("a"), result("a", "again")],
            ["duplicate_result"],
            3,
        ),
        (
            [make_tool_call_message(call("a"), call("a")), result("a")],
            ["duplicate_call"],
            3,
        ),
        (
            [make_tool_call_message(call("a", name="other")), result("a")],
            ["unknown_tool"],
            2,
        ),
        (
            [make_tool_call_message(call("a", arguments="{")), result("a")],
            ["invalid_arguments $: type"],
            2,
        ),
        (
            [
                make_tool_call_message(call("a", "b"), call("b", "a")),
                result("a"),
                result("b"),
            ],
            ["dependency_cycle"] * 2,
            4,
        ),
        (
            [
                make_tool_call_message(call("a", "b", "c")),
                make_tool_call_message(call("b")),
                result("a"),
                result("b"),
            ],
            ["unmet_dependency"],
            4,
        ),
        ([make_tool_call_message(7, call(None))], ["malformed_call"] * 2, 2),
        ([("tool", "[" * 100_000), ("tool", None)], ["malformed_result"] * 2, 2),
        (
            [
                make_tool_call_message(),
                ("user", make_tool_call_message(call("a"))[1]),
                ("assistant", "{"),
                ("user", "x" * 10**6),
                ("user", ""),
            ],
            [],
            5,
        ),
    ]
    chats_df = format_chats(
        create_df(
            spark, make_conversation_rows(*(case[0] for case in cases)), MESSAGE_SCHEMA
        ),
        TOOLS,
    )
    for record, (_, problems, n_entries) in zip(
        chats_df.orderBy("conv_id").collect(), cases, strict=True
    ):
        assert (record.problems, record.n_entries, record.valid) == (
            problems,
            n_entries,
            not problems,
        )
        assert record.chat == canonical(parse(record.chat))


def test_handles_null_columns_and_empty_input(spark):
    rows = [
        (None, None, None, None),
        (None, 1, *make_tool_call_message(call("a"))),
        (None, None, *result("a")),
    ]
    records = (
        format_chats(create_df(spark, rows, MESSAGE_SCHEMA), TOOLS)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_entries) for row in records] == [
        (None, None, 1),
        (None, 0, 2),
    ]
    assert all(row.valid for row in records)
    assert records[0].chat == '{"messages":[{"content":null,"role":null}]}'
    assert format_chats(create_df(spark, [], MESSAGE_SCHEMA), TOOLS).collect() == []


def test_splits_large_conversation_into_bounded_records(spark):
    rows = [
        (conv_id, turn * conv_id, "user", str(turn))
        for conv_id in (0, 1)
        for turn in range(1000)
    ]
    records = (
        format_chats(create_df(spark, rows, MESSAGE_SCHEMA), TOOLS, 50, 50)
        .orderBy("conv_id", "part")
        .collect()
    )
    contents = [
        int(entry["content"])
        for record in records
        for entry in json.loads(record.chat)["messages"]
    ]
    assert max(record.n_entries for record in records) < 100
    assert sorted(contents[:1000]) == contents[1000:] == list(range(1000))


@pytest.mark.parametrize(
    "arguments, faults",
    [
        ('{"place": "x", "days": 7e0, "figures": ["wind", 1.0]}', []),
        ('{"days": null, "hour": 1}', ["$.place: required", "$.hour: unexpected"]),
        ('{"place": "", "days": true}', ["$.days: type", "$.place: minLength"]),
        ('{"place": "x", "days": 8}', ["$.days: maximum"]),
        (
            '{"place": "x", "figures": [1, 1, true]}',
            ["$.figures: maxItems", "$.figures[2]: enum"],
        ),
    ],
)
def test_schema_violations(arguments, faults):
    assert list(iter_violations(parse(arguments), FORECAST_TOOL_SCHEMA)) == faults


@pytest.mark.parametrize(
    "text", [None, "", "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200]
)
def test_parse_rejects_values_that_cannot_round_trip(text):
    with pytest.raises(ValueError):
        parse(text)


def test_rejects_schema_with_unsupported_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})
