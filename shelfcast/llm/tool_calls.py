"""Convert chat logs with tool calls into ordered, validated messages in canonical JSON.

A call can depend only on calls in the same message or in earlier turns, so each message is
topologically sorted on its own, reserving a step for each call's result. Calls and results are
then hash-joined on conversation and call id, and each result moves to its reserved step. Both
sides are first deduplicated on the join key, so reused ids cause no fan-out.

The join carries only ids and positions, and each text is shuffled once. No stage collects a whole
conversation, so conversations can be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.frames import salted_join, store
from shelfcast.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    iter_schema_violations,
)

ROLES = ("system", "user", "assistant", "tool")
MESSAGE_COLUMNS = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": (
        "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
    ),
    "tool_call_id": "string",
}
ORDER = ("conv_id", "turn", "message_id", "step")
_FORMATTED = (
    "conv_id long, turn long, message_id string, step int, role string, json string,"
    " problems array<string>"
)
_ROWS_AT_ONCE = 1000

# An output row: overrides for the source message's position, the payload, and validation problems.
Step = tuple[dict, dict, list[str]]


def _prepare_messages(turns: DataFrame) -> DataFrame:
    """Cast to the message schema and add a ``message_id`` content hash and the turn's ``rank``."""
    messages = turns.select(
        *(
            (col(name) if name in turns.columns else lit(None)).cast(dtype).alias(name)
            for name, dtype in MESSAGE_COLUMNS.items()
        )
    ).withColumn("message_id", unhex(md5(to_json(struct("*")))))
    return messages.withColumns(
        {
            "rank": coalesce("turn", lit(2**63 - 1)),
            "tool_calls": array_compact("tool_calls"),
        }
    )


def _index_calls_by_id(calls: list[dict]) -> dict[str, int]:
    """Map each call id to the index of its first occurrence."""
    reversed_calls = reversed(list(enumerate(calls)))
    return {call["id"]: idx for idx, call in reversed_calls if call["id"] is not None}


def _iter_parallel_call_groups(
    calls: list[dict], index_by_id: dict[str, int]
) -> Iterator[tuple[int, list[int], bool]]:
    """Yield (step, call indices, blocked by a cycle) per parallel group, in topological order.

    The steps following each group are reserved for its results, one per call.
    """
    sorter, groups = TopologicalSorter(), []
    for idx, call in enumerate(calls):
        sorter.add(
            idx,
            *(
                index_by_id[dep]
                for dep in call["depends_on"] or ()
                if dep in index_by_id
            ),
        )
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        groups.append(ready)
        sorter.done(*ready)
    blocked = sorted(set(range(len(calls))).difference(*groups))
    step = 0
    for group in filter(None, [*groups, blocked]):
        yield step, group, group is blocked
        step += 1 + len(group)


def _map_result_steps(tool_calls: str) -> Column:
    """Build a map column from each call id in a message to the step reserved for its result."""

    def assign_result_steps(calls: list[dict]) -> list[tuple[str, int]]:
        index_by_id, steps = _index_calls_by_id(calls), {}
        for step, group, _ in _iter_parallel_call_groups(calls, index_by_id):
            steps.update(
                (idx, result_step) for result_step, idx in enumerate(group, step + 1)
            )
        return [(call_id, steps[idx]) for call_id, idx in index_by_id.items()]

    def assign_batch_steps(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(assign_result_steps, batch.to_pylist()),
            pa.map_(pa.string(), pa.int32()),
        )

    calls = coalesce(tool_calls, array().cast(MESSAGE_COLUMNS["tool_calls"]))
    dependencies = transform(calls, lambda call: call.dropFields("name", "arguments"))
    return arrow_udf(assign_batch_steps, "map<string, int>")(dependencies)


def _link_calls_to_results(messages: DataFrame) -> DataFrame:
    """Join the first call to the first result for each ``key`` of conversation and call id."""

    def get_first_per_id(df: DataFrame, alias: str, *fields: str) -> DataFrame:
        grouped = df.dropna(subset="id").groupBy(struct("conv_id", "id").alias("key"))
        return grouped.agg(F.min(struct("rank", "message_id", *fields)).alias(alias))

    calls = messages.where("role = 'assistant'").select(
        "*", explode(_map_result_steps("tool_calls")).alias("id", "step")
    )
    results = messages.where("role = 'tool'").withColumnRenamed("tool_call_id", "id")
    callers = get_first_per_id(calls, "caller", "turn", "step").hint("shuffle_hash")
    joined = callers.join(get_first_per_id(results, "answer"), "key", "left")
    return joined.select("key", "caller", col("answer.message_id").alias("answered_by"))


def _attach_call_links(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and attach links for the ids each first calls, depends on or answers."""
    links = store(_link_calls_to_results(messages), "links")
    external_deps = array_except(
        flatten(array_compact("tool_calls.depends_on")), "tool_calls.id"
    )
    ids = when(col("role") == "tool", array("tool_call_id")).otherwise(external_deps)
    references = messages.withColumn("id", explode(ids)).select(
        "message_id", struct("conv_id", "id").alias("key")
    )
    message_links = links.withColumn(
        "message_id", col("caller.message_id")
    ).unionByName(salted_join(references.distinct(), links, ["key"], ["message_id"]))
    links_by_message = message_links.groupBy("message_id").agg(
        collect_list(struct("key.id", "caller", "answered_by")).alias("links")
    )
    return messages.dropDuplicates(["message_id"]).join(
        links_by_message, "message_id", "left"
    )


def _validate_call(call: dict, schemas: Mapping[str, dict]) -> tuple[dict, list[str]]:
    """Return the formatted call and its problems. Unparseable arguments are kept as a string."""
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = parse_json("{}" if call["arguments"] is None else call["arguments"])
    except ValueError:
        arguments = call["arguments"]
        problems.append("unreadable_arguments")
    else:
        violations = iter_schema_violations(arguments, schemas.get(call["name"], True))
        problems += [f"invalid_arguments {violation}" for violation in violations]
    return {"id": call["id"], "name": call["name"], "arguments": arguments}, problems


def _expand_assistant_message(
    message: dict,
    calls: list[dict],
    links: dict[str, dict],
    schemas: Mapping[str, dict],
) -> Iterator[Step]:
    """Yield one step per parallel call group. Only the first carries the message text."""
    index_by_id = _index_calls_by_id(calls)
    prior_ids = (
        call_id
        for call_id, link in links.items()
        if link["caller"]["rank"] < message["rank"]
    )
    known_ids = {*index_by_id, *prior_ids}
    for step, group, is_blocked in _iter_parallel_call_groups(calls, index_by_id):
        tool_calls, group_problems = [], []
        for idx in group:
            call_id, (formatted_call, problems) = calls[idx]["id"], _validate_call(
                calls[idx], schemas
            )
            if call_id is None:
                problems.append("missing_id")
            elif call_id not in links or index_by_id[call_id] != idx:
                problems.append("repeated_id")
            elif links[call_id]["answered_by"] is None:
                problems.append("missing_result")
            if not known_ids.issuperset(calls[idx]["depends_on"] or ()):
                problems.append("unknown_dependency")
            if is_blocked:
                problems.append("dependency_cycle")
            tool_calls.append(formatted_call)
            group_problems += [f"{call_id or ''}: {problem}" for problem in problems]
        payload = {"role": "assistant", "content": None if step else message["text"]}
        yield {"step": step}, payload | {"tool_calls": tool_calls}, group_problems


def _message_to_steps(message: dict, schemas: Mapping[str, dict]) -> Iterator[Step]:
    """Yield a message's output steps. A matched result moves to the position its call reserved."""
    links = {link["id"]: link for link in message["links"] or ()}
    role = message["role"]
    calls = message["tool_calls"]
    payload = {"role": role, "content": message["text"]}
    if role == "assistant" and calls:
        yield from _expand_assistant_message(message, calls, links, schemas)
    elif role == "tool":
        call_id = message["tool_call_id"]
        result = payload | {"tool_call_id": call_id}
        link = links.get(call_id)
        if link and link["answered_by"] == message["message_id"]:
            yield link["caller"], result, []
        else:
            yield {}, result, [
                f"{call_id or ''}: {'repeated_result' if link else 'orphan_result'}"
            ]
    else:
        checks = {"unknown_role": role not in ROLES, "misplaced_calls": bool(calls)}
        yield {}, payload, [problem for problem, failed in checks.items() if failed]


def format_tool_chats(turns: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Return one row per training message with its ``role``, canonical ``json`` and ``problems``.

    ``turns`` has the ``MESSAGE_COLUMNS``; missing columns are null and extra ones are ignored.
    ``schemas`` maps each tool to the JSON Schema of its arguments. When the output is sorted by
    ``ORDER`` with nulls last, each call comes after the results it depends on and is followed by
    its own result, regardless of where that result was logged.

    Problems are reported without dropping messages. For each id, the first call is matched to the
    first result; later occurrences and orphan results keep their positions. A dependency resolves
    to the call with that id in the same message, falling back to earlier turns. Calls blocked by a
    cycle come last in their message, and a call without a result leaves a gap in ``step``.

    Only assistant calls are processed, and null arguments default to an empty object. Input rows
    are deduplicated. Null text becomes null content, null turns sort last, ties between turns are
    broken by ``message_id``, and rows with a null ``conv_id`` form a single conversation.
    """
    for schema in schemas.values():
        check_schema(schema)
    schemas, arrow_schema = dict(schemas), to_arrow_schema(
        StructType.fromDDL(_FORMATTED)
    )

    def format_message(message: dict) -> Iterator[dict]:
        source_position = {name: message[name] for name in ORDER[:-1]} | {"step": 0}
        for overrides, payload, problems in _message_to_steps(message, schemas):
            position = source_position | overrides
            fields = {
                "role": payload["role"],
                "json": canonical(payload),
                "problems": problems,
            }
            yield position | {"message_id": position["message_id"].hex()} | fields

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                messages = batch[start : start + _ROWS_AT_ONCE].to_pylist()
                rows = [row for message in messages for row in format_message(message)]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _attach_call_links(_prepare_messages(turns)).mapInArrow(
        format_batches, _FORMATTED
    )
