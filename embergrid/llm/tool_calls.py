"""Format tool-use chats: link calls to their results, then order, validate and serialize them as JSON.

A message has a `conv_id`, `turn`, `role` and `text`. For two roles, the text can be a JSON object:

    assistant   {"content": ..., "tool_calls": [{"id": ..., "name": ..., "arguments": ..., "depends_on": [ids]}]}
    tool        {"tool_call_id": ..., "content": ...}

The output is in topological order: turns ascend, calls within a message follow their dependencies, and each result
immediately follows its call, regardless of where it was logged. No step collects an entire conversation.
"""

import heapq
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm.batches import map_slices
from embergrid.llm.json_values import (
    canonical,
    parse,
    check_schema_supported,
    iter_violations,
)
from embergrid.llm.steps import materialize
from embergrid.runtime import broadcast_if_small

_STRING_LIST_TYPE = pa.list_(pa.string())
_EVENT_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "call_id": pa.string(),
        "needs": _STRING_LIST_TYPE,
        "problems": _STRING_LIST_TYPE,
        "json": pa.string(),
    }
)
_EVENTS_SCHEMA = "array<struct<kind: string, call_id: string, needs: array<string>, problems: array<string>, json: string>>"


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return each message, call and result with `conv_id`, `kind`, sort key `place`, canonical `json` and `problems`.

    `schemas` maps each tool to the JSON Schema of its arguments, which may be an object or a JSON-encoded object.
    Invalid entries are flagged rather than dropped. The problem codes are `malformed_call`, `unknown_tool`,
    `invalid_arguments` (with the violation), `duplicate_call`, `dependency_cycle`, `unmet_dependency`,
    `missing_result`, `malformed_result`, `orphan_result` and `duplicate_result`. If an ID is reused, its first call
    is linked to its first result.

    Duplicate rows are removed. Distinct messages in the same turn are ordered by hash, and null turns sort first.
    Null roles and texts are preserved, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    events, _ = materialize(_extract_events(messages, schemas))
    keyed_events = events.filter("call_id IS NOT NULL").withColumn(
        "key", F.struct("conv_id", "call_id")
    )
    first_positions = [
        F.expr(f"min(place) FILTER (WHERE kind = '{kind}') AS first_{kind}")
        for kind in ("call", "result")
    ]
    links = materialize(keyed_events.groupBy("key").agg(*first_positions))[0].hint(
        "shuffle_hash"
    )

    dependencies = keyed_events.select(
        F.col("key").alias("asking"),
        "conv_id",
        "place",
        F.explode("needs").alias("call_id"),
    )
    dependency_links = dependencies.withColumn(
        "key", F.struct("conv_id", "call_id")
    ).join(links, "key", "left")
    unmet = dependency_links.filter("first_call IS NULL OR first_call > place")
    unmet = unmet.selectExpr(
        "asking AS key", "place", "'unmet_dependency' AS unmet"
    ).distinct()

    link_problem = """CASE
        WHEN kind = 'call' AND place <> first_call THEN 'duplicate_call'
        WHEN kind = 'call' THEN if(first_result IS NULL, 'missing_result', NULL)
        WHEN first_call IS NULL THEN 'orphan_result'
        WHEN place <> first_result THEN 'duplicate_result'
    END"""
    position_after_call = F.col("first_call").withField(
        "step", F.col("first_call.step") + 1
    )
    is_matched_result = F.expr(
        "kind = 'result' AND place = first_result AND first_call IS NOT NULL"
    )
    linked = keyed_events.join(links, "key", "left").join(
        unmet, ["key", "place"], "left"
    )
    linked = linked.withColumns(
        {
            "place": F.when(is_matched_result, position_after_call).otherwise(
                F.col("place")
            ),
            "problems": F.expr(
                f"concat(problems, array_compact(array({link_problem}, unmet)))"
            ),
        }
    )
    columns = ["conv_id", "place", "kind", "json", "problems"]
    return linked.select(columns).unionByName(
        events.filter("call_id IS NULL").select(columns)
    )


def format_chats(
    messages: DataFrame,
    schemas: Mapping[str, Mapping],
    turns_per_record: int = 256,
    entries_per_record: int = 4096,
) -> DataFrame:
    """Build training records with the canonical JSON `chat`, `n_entries`, `n_calls`, `problems` and a `valid` flag.

    A conversation produces one record per `part` of `turns_per_record` turns. If tied turns put more than
    `entries_per_record` entries in a part, its messages are split across several records, identified by `shard`.
    A result always stays with its call. See `link_tool_calls` for edge cases. Empty input produces empty output.
    """
    part = F.floor(F.col("place.turn") / turns_per_record).alias("part")
    entries, _ = materialize(
        link_tool_calls(messages, schemas).withColumn(
            "record", F.struct("conv_id", part)
        )
    )
    shard_counts = entries.groupBy("record").agg(
        F.ceil(F.count("*") / entries_per_record).alias("shards")
    )
    oversized, metrics = materialize(shard_counts.filter("shards > 1"))
    shard = F.expr("pmod(place.origin, coalesce(shards, 1)) AS shard")
    records = entries.join(
        broadcast_if_small(oversized, metrics["rows"]), "record", "left"
    )
    records = records.groupBy("conv_id", "record.part", shard).agg(
        F.sort_array(F.collect_list(F.struct("place", "json", "problems"))).alias(
            "entries"
        ),
        F.count("*").alias("n_entries"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
    )
    chat = F.concat(
        F.lit('{"messages":['), F.array_join("entries.json", ","), F.lit("]}")
    )
    formatted = records.withColumns(
        {"problems": F.flatten("entries.problems"), "chat": chat}
    ).drop("entries")
    return formatted.withColumn("valid", F.size("problems") == 0)


def _extract_events(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Explode messages into events. Step numbers are even so that a result can be inserted after each call."""
    for schema in schemas.values():
        check_schema_supported(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            events = pa.array(
                [list(_parse_message(*pair, schemas)) for pair in pairs],
                pa.list_(_EVENT_ARROW_TYPE),
            )
            yield batch.select(["conv_id", "turn", "origin"]).append_column(
                "events", events
            )

    typed = messages.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "make_valid_utf8(role)",
        "make_valid_utf8(text)",
    )
    deduplicated = typed.toDF("conv_id", "turn", "role", "text").distinct()
    hashed = deduplicated.withColumn(
        "origin", F.xxhash64(F.isnull("role"), "role", "text")
    )
    parsed = map_slices(
        hashed,
        parse_batches,
        f"conv_id bigint, turn bigint, origin bigint, events {_EVENTS_SCHEMA}",
    )
    events = parsed.select(
        "conv_id", "turn", "origin", F.posexplode("events").alias("position", "event")
    )
    return events.selectExpr(
        "conv_id", "struct(turn, origin, 2 * position AS step) AS place", "event.*"
    )


def _parse_message(
    role: str | None, text: str | None, schemas: Mapping[str, Mapping]
) -> Iterator[dict]:
    body = (_parse_json_object(text) if role in ("assistant", "tool") else None) or {}
    if role == "tool":
        call_id = body.get("tool_call_id")
        if type(call_id) is str:
            yield _make_event(
                "result",
                {"role": role, "tool_call_id": call_id, "content": body.get("content")},
                call_id,
            )
        else:
            yield _make_event(
                "result", {"role": role, "content": text}, problems=["malformed_result"]
            )
    elif type(body.get("tool_calls")) is list:
        if body.get("content") is not None or not body["tool_calls"]:
            yield _make_event("message", {"role": role, "content": body.get("content")})
        yield from _sort_calls_topologically(
            [_parse_call(call, schemas) for call in body["tool_calls"]]
        )
    else:
        yield _make_event("message", {"role": role, "content": text})


def _parse_call(call: Any, schemas: Mapping[str, Mapping]) -> dict:
    fields = call if type(call) is dict else {}
    call_id = fields.get("id")
    name = fields.get("name")
    dependencies = fields.get("depends_on") or []
    if type(dependencies) is not list or any(
        type(value) is not str for value in (call_id, name, *dependencies)
    ):
        return _make_event(
            "call",
            {"role": "assistant", "tool_call": call},
            problems=["malformed_call"],
        )
    arguments = fields.get("arguments", {})
    if (
        type(arguments) is str
        and (parsed_arguments := _parse_json_object(arguments)) is not None
    ):
        arguments = parsed_arguments
    problems = ["unknown_tool"]
    if name in schemas:
        problems = [
            f"invalid_arguments {violation}"
            for violation in iter_violations(arguments, schemas[name])
        ]
    entry = {
        "role": "assistant",
        "tool_call": {"id": call_id, "name": name, "arguments": arguments},
    }
    return _make_event("call", entry, call_id, dependencies, problems)


def _sort_calls_topologically(calls: list[dict]) -> Iterator[dict]:
    """Yield a message's calls in dependency order, breaking ties by input order.

    Only dependencies outside the message remain in `needs`. Calls that are in or depend on a cycle come last.
    """
    index_by_id = {call["call_id"]: i for i, call in reversed(list(enumerate(calls)))}
    graph = TopologicalSorter()
    for i, call in enumerate(calls):
        graph.add(
            i,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
    with suppress(CycleError):
        graph.prepare()
    pending = dict(enumerate(calls))
    ready = sorted(graph.get_ready())
    while ready:
        graph.done(next_index := heapq.heappop(ready))
        yield pending.pop(next_index)
        for ready_index in graph.get_ready():
            heapq.heappush(ready, ready_index)
    yield from (
        call | {"problems": [*call["problems"], "dependency_cycle"]}
        for call in pending.values()
    )


def _make_event(
    kind: str,
    entry: dict,
    call_id: str | None = None,
    dependencies: list = (),
    problems: list = (),
) -> dict:
    return {
        "kind": kind,
        "call_id": call_id,
        "needs": dependencies,
        "problems": problems,
        "json": canonical(entry),
    }


def _parse_json_object(text: str | None) -> dict | None:
    with suppress(ValueError):
        if type(value := parse(text)) is dict:
            return value
    return None
