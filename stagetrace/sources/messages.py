"""Decode JSON messages into typed records and encode typed rows as messages.

A message has `topic`, `partition_no`, `msg_offset`, `arrived_at` and `payload`. A record combines the typed
columns of all three topics in one wide schema, so a single pass or stream can process them all. Its
`problem` column holds the rejection reason and is null for valid messages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stagetrace.functions.clock import event_time, wire_time
from stagetrace.model import PROCESS_EVENTS, STAGES, TOPICS, Topic, wire_name
from stagetrace.operators.frames import union_all
from stagetrace.operators.json_objects import with_json_object
from stagetrace.sources.readings import to_events, to_readings


class InvalidMessageError(ValueError):
    """Raised in strict mode when a message does not match its topic's schema."""


def decode_messages(messages: DataFrame, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Add the typed columns of `topics` and a `problem` column to each message. Supports streaming DataFrames."""
    column_types = {
        column: topic.column_type(column)
        for topic in topics
        for column in topic.columns
    }
    measures = {
        wire_name(column): topic.name
        for topic in topics
        for column in topic.measure_columns
    }
    parsed_df = with_json_object(
        messages, "_fields", "payload", _string_schema(map(wire_name, column_types))
    )
    if measures:
        parsed_df = _mark_quoted_numbers(parsed_df, list(measures))
    bad_measure_clauses = " ".join(
        f"WHEN topic = '{topic}' AND {_is_non_numeric(field)} THEN 'bad_measure'"
        for field, topic in measures.items()
    )
    return parsed_df.selectExpr(
        *messages.columns,
        *(
            f"try_cast(_fields.{wire_name(column)} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        ),
        f"""CASE
            WHEN topic NOT IN ({", ".join(repr(topic.name) for topic in topics)}) THEN 'unknown_topic'
            WHEN payload IS NULL OR payload = '' THEN 'empty'
            WHEN _fields IS NULL THEN 'not_an_object'
            {bad_measure_clauses}
        END AS problem""",
    )


def _string_schema(fields: Iterable[str]) -> str:
    return ", ".join(f"{field} string" for field in fields)


def _mark_quoted_numbers(parsed_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a `_marked` struct of the measures, with quoted numbers prefixed by `~`.

    Parsed as strings, 1.5 and "1.5" are indistinguishable. Only the few payloads that contain a measure's value
    in quotes, or an escape sequence that could hide one, are parsed again; `_marked` is null for the rest.
    """
    substrings = [
        r"'\\'",
        *(f"""concat('"', _fields.{field}, '"')""" for field in measures),
    ]
    needs_reparse = " OR ".join(
        f"contains(payload, {substring})" for substring in substrings
    )
    marked_expr = r"""regexp_replace(payload, r':\s*"(?=[-0-9\\])', ':"~')"""
    marked_df = parsed_df.selectExpr(
        "*", f"IF({needs_reparse}, {marked_expr}, NULL) AS _marked_payload"
    )
    return with_json_object(
        marked_df, "_marked", "_marked_payload", _string_schema(measures)
    )


def _is_non_numeric(field: str) -> str:
    return f"coalesce(_marked.{field}, _fields.{field}) NOT RLIKE '^[-0-9]'"


def drop_valid_payloads(records: DataFrame) -> DataFrame:
    """Set `payload` to null on valid records to save space. Only rejected messages still need it."""
    return records.withColumn("payload", expr("IF(problem IS NULL, NULL, payload)"))


def valid_rows(records: DataFrame, topic: Topic, *leading_cols: str) -> DataFrame:
    """Return a topic's valid records, selecting `leading_cols` followed by the topic's columns."""
    return records.where(f"topic = '{topic.name}' AND problem IS NULL").selectExpr(
        *leading_cols, *topic.columns
    )


def decode_valid(messages: DataFrame, topic: Topic, *leading_cols: str) -> DataFrame:
    """Decode a topic's messages and apply `valid_rows`. Messages from other topics are not parsed."""
    return valid_rows(
        decode_messages(messages.where(f"topic = '{topic.name}'"), [topic]),
        topic,
        *leading_cols,
    )


def rejected_messages(records: DataFrame) -> DataFrame:
    """Return the invalid messages in their original form, with the `problem` column."""
    return records.where("problem IS NOT NULL").drop(
        *(column for topic in TOPICS for column in topic.columns)
    )


def fail_on_rejected(rejected_df: DataFrame) -> None:
    """Enforce strict mode: raise `InvalidMessageError` with the position of a rejected message, if any."""
    message = rejected_df.drop("payload").first()
    if message is not None:
        metadata = {
            name: value for name, value in message.asDict().items() if value is not None
        }
        reason = metadata.pop("problem")
        position = ", ".join(f"{name}={value}" for name, value in metadata.items())
        raise InvalidMessageError(f"Invalid message ({reason}) at {position}")


def union_as_records(dfs_by_topic: dict[Topic, DataFrame]) -> DataFrame:
    """Union already typed DataFrames into records so that jobs can process them like decoded messages."""
    return union_all(
        df.selectExpr(f"'{topic.name}' AS topic", "*", "string(NULL) AS problem")
        for topic, df in dfs_by_topic.items()
    )


def encode_messages(df: DataFrame, topic: Topic) -> DataFrame:
    """Replace the topic's columns with `wire_time` and a single-line JSON `payload` that preserves null fields."""
    timestamped_df = df.selectExpr(
        "*", f"{wire_time(event_time(topic.time_column))} AS wire_time"
    )
    fields = ", ".join(
        f"{'wire_time' if column == topic.time_column else column} AS {wire_name(column)}"
        for column in topic.columns
    )
    return timestamped_df.selectExpr(
        f"'{topic.name}' AS topic",
        f"* EXCEPT ({', '.join(topic.columns)})",
        f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS payload",
    )


@dataclass(frozen=True)
class Load:
    """A batch of events and readings that arrived together, in the canonical schemas."""

    events: DataFrame
    readings: DataFrame

    @classmethod
    def of(cls, records: DataFrame) -> Self:
        readings = union_all(
            to_readings(valid_rows(records, stage.topic), stage) for stage in STAGES
        )
        return cls(to_events(valid_rows(records, PROCESS_EVENTS)), readings)

    def where(self, condition: str) -> Self:
        return type(self)(self.events.where(condition), self.readings.where(condition))


def decode_load(messages: DataFrame) -> Load:
    """Decode the valid events and readings in `messages`, using each reading's offset as its `msg_id`."""
    readings = (
        to_readings(decode_valid(messages, stage.topic, "msg_offset AS msg_id"), stage)
        for stage in STAGES
    )
    return Load(to_events(decode_valid(messages, PROCESS_EVENTS)), union_all(readings))
