"""Test message decoding, encoding and transports. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest

from stagetrace.crosscheck import build_duckdb_sql
from stagetrace.model import SENSOR_A, TOPICS, wire_name
from stagetrace.operators.frames import create_literal_df
from stagetrace.plans.topics import (
    decode_topic,
    encode_tables,
    publish_wire_messages,
    quarantine,
)
from stagetrace.sources.messages import InvalidMessageError, decode_messages
from stagetrace.sources.tables import MESSAGE_SCHEMA, PlantTables
from stagetrace.sources.transports import (
    JsonLineTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from stagetrace.streaming.delivery import (
    broker_topic_transport,
    summarize_via_transport,
)
from tests.awkward_plant import build_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_clock import parse_timestamp

EXPECTED_PROBLEMS = {
    None: "empty",
    "": "empty",
    " \n": "not_an_object",
    '{"unit": "m1"': "not_an_object",
    '{"unit": "m1"} x': "not_an_object",
    '{"unit": "m1"},{}': "not_an_object",
    '{"unit": "m1"},{"_seal": 1}]': "not_an_object",
    '{"unit": "m1",}': "not_an_object",
    '[{"unit": "m1"}]': "not_an_object",
    '"text"': "not_an_object",
    '""': "not_an_object",
    '{"value_temp": NaN}': "not_an_object",
    '{"value_temp": 01}': "not_an_object",
    '{"unit": "a\nb"}': "not_an_object",
    '{"value_temp": "1.5"}': "bad_measure",
    '{"value_temp" :\n"-2"}': "bad_measure",
    '{"value_temp": "NaN"}': "bad_measure",
    '{"value_temp": ""}': "bad_measure",
    r'{"value_temp": "1\n"}': "bad_measure",
    r'{"value_temp": "\u0031"}': "bad_measure",
    r'{"value\u005ftemp": "1"}': "bad_measure",
    r'{"\u0076alue_temp": "1"}': "bad_measure",
    r'{"\u0076alue_temp": 1, "status": "a:\"1"}': None,
    '{"value_vibration": [1]}': "bad_measure",
    '{"value_vibration": false}': "bad_measure",
    '{"value_temp": 3, "value_temp": "3"}': "bad_measure",
    '{"value_temp": "ERR", "value_temp": 3}': None,
    '{"value_temp": null, "Value_Temp": "x", "pressure": "x", "nested": {"value_temp": "1"}}': None,
    '{"value_temp": 7, "unit": "7"}': None,
    "{}": None,
}


def sensor_a_messages(spark, payloads):
    rows = [
        (SENSOR_A.name, 2, offset, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    return create_literal_df(spark, rows, MESSAGE_SCHEMA)


def test_decode_classifies_invalid_payloads(spark):
    decoded_df = decode_messages(sensor_a_messages(spark, EXPECTED_PROBLEMS))
    assert dict(decoded_df.select("payload", "problem").collect()) == EXPECTED_PROBLEMS


def test_decode_preserves_field_values(spark):
    payloads = [
        r'{"unit": "old", "unit": "1 \"é\"\n", "value_temp": -1e2, "status": "", "nested": {"value_temp": "1"}}',
        '{"unit": 12, "value_temp": 12345678901234567890, "status": { "b": [true, null], "a": "x" }}',
        '{"unit": "m1", "unit": null, "value_temp": 0.1234567890123456789}',
    ]
    assert_same_rows(
        decode_topic(sensor_a_messages(spark, payloads), SENSOR_A).select(
            "unit", "value_temp", "status"
        ),
        [
            ('1 "é"\n', -100.0, ""),
            ("12", 1.2345678901234567e19, '{"b":[true,null],"a":"x"}'),
            (None, 0.12345678901234568, None),
        ],
    )


def test_strict_mode_error_identifies_invalid_message(spark, tmp_path):
    decoded_df = decode_messages(sensor_a_messages(spark, ["{}", "{"]))
    with pytest.raises(
        InvalidMessageError,
        match="not_an_object.*topic=sensor-a, partition_no=2, msg_offset=1",
    ):
        quarantine(decoded_df, str(tmp_path / "quarantine"), strict=True)


def test_published_payloads_contain_all_fields_in_order(spark, awkward_dir):
    published = {
        (row.topic, row.msg_id): row
        for row in publish_wire_messages(spark, awkward_dir).collect()
    }
    tables = build_tables()
    assert len(published) == sum(len(tables[topic.table]) for topic in TOPICS)
    for topic in TOPICS:
        for msg_id, *values, _ in tables[topic.table]:
            fields = dict(zip(map(wire_name, topic.columns), values))
            timestamp = parse_timestamp(fields[topic.time_column])
            fields[topic.time_column] = timestamp and timestamp.isoformat(
                timespec="microseconds"
            )
            message = published[topic.name, msg_id]
            assert list(json.loads(message.payload).items()) == list(fields.items())
            assert message.wire_time == fields[topic.time_column]


def test_summary_job_consumes_published_json_lines(spark, awkward_dir, tmp_path):
    messages_df = encode_tables(PlantTables(spark, awkward_dir))
    transport = JsonLineTopics.under(spark, str(tmp_path))
    summary_df = summarize_via_transport(messages_df, transport, str(tmp_path / "home"))
    assert_matches_sql(summary_df, build_duckdb_sql("product_summary"), awkward_dir)


def test_kafka_subscription_starts_at_the_earliest_offsets():
    session = MagicMock()
    KafkaTopics(
        session, "broker.example:9092", {"kafka.security.protocol": "SSL"}
    ).subscribe()
    session.readStream.format.assert_called_once_with("kafka")
    assert (
        session.readStream.format().options.call_args.kwargs.items()
        >= {
            "kafka.bootstrap.servers": "broker.example:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "sensor-a,sensor-b,process-events",
            "startingOffsets": "earliest",
        }.items()
    )


def test_kafka_records_round_trip(spark):
    values = ['{"status": "点検中"}'.encode(), None]
    rows = [
        ("x.sensor-a", 3, offset, datetime(2025, 1, 1, tzinfo=UTC), value)
        for offset, value in enumerate(values)
    ]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages_df = from_kafka_records(
        create_literal_df(spark, rows, schema), prefix="x."
    )
    assert (
        ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
        and messages_df.first().topic == "sensor-a"
    )
    assert_same_rows(
        to_kafka_records(messages_df, prefix="x."),
        [("x.sensor-a", value) for value in values],
    )
