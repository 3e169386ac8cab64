"""Jobs on the raw topics: decoding, quarantine, publishing and lateness metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import SECOND_MS, date_of, event_time, millis_between
from stagetrace.model import PROCESS_EVENTS, SENSOR_A, SENSOR_B, TOPICS, Topic
from stagetrace.operators.frames import union_all
from stagetrace.operators.ordered import OrderedGroups, preceding_max
from stagetrace.reports import report
from stagetrace.sources.messages import (
    decode_messages,
    decode_valid,
    encode_messages,
    fail_on_rejected,
    rejected_messages,
)
from stagetrace.sources.tables import PlantTables
from stagetrace.sources.transports import JsonLineTopics
from stagetrace.storage.scratch import work_folder


def decode_topic(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode a topic's valid messages into typed rows with partition, offset and `event_time`."""
    decoded_df = decode_valid(messages, topic, "partition_no", "msg_offset")
    return decoded_df.selectExpr("*", f"{event_time(topic.time_column)} AS event_time")


def quarantine(records: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write rejected messages to a new `output_dir` and read them back. If `strict`, raise if there are any."""
    rejected_df = rejected_messages(records)
    if strict:
        fail_on_rejected(rejected_df)
    rejected_df.hint("rebalance").write.parquet(output_dir)
    return records.sparkSession.read.schema(rejected_df.schema).parquet(output_dir)


def get_earliest_messages(messages: DataFrame, limit: int = 5) -> DataFrame:
    """Return each topic's earliest `limit` messages and its size. Each task applies the limit before the shuffle."""
    ranked_df = messages.selectExpr(
        "topic",
        "row_number() OVER (PARTITION BY topic ORDER BY arrived_at, partition_no, msg_offset) AS row_no",
        "* EXCEPT (topic)",
    )
    topic_sizes = messages.groupBy("topic").agg(*named(topic_size="count(*)"))
    return ranked_df.where(f"row_no <= {limit}").join(topic_sizes, "topic")


def check_partition_offsets(messages: DataFrame) -> DataFrame:
    """Compute each partition's offset range, missing offset count and share of the topic's messages."""
    partition_stats = messages.groupBy("topic", "partition_no").agg(
        *named(
            messages="count(*)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
        )
    )
    return partition_stats.selectExpr(
        "*",
        "last_offset - first_offset + 1 - messages AS missing_offsets",
        "messages / sum(messages) OVER (PARTITION BY topic) AS topic_share",
    )


def encode_tables(tables: PlantTables) -> DataFrame:
    """Serialize every row of the three typed tables as a message in its topic's wire format."""
    return union_all(
        encode_messages(tables.read(topic.table), topic) for topic in TOPICS
    )


def measure_lateness(
    dfs_by_topic: Mapping[Topic, DataFrame], delay_ms: int = SECOND_MS
) -> DataFrame:
    """Count the messages per source and day that a watermark delay of `delay_ms` would drop as late."""
    arrivals = union_all(
        df.selectExpr(
            f"'{topic.table}' AS source_table",
            "arrived_at",
            "msg_id",
            f"{event_time(topic.time_column)} AS event_time",
        )
        for topic, df in dfs_by_topic.items()
    )
    running_max = OrderedGroups.of(
        arrivals, ["source_table"], ["arrived_at", "msg_id"]
    ).scan(newest=preceding_max("event_time"))
    lateness_df = running_max.rows.where("event_time IS NOT NULL").selectExpr(
        "source_table",
        f"{date_of('arrived_at')} AS arrival_date",
        f"{millis_between('event_time', 'newest')} - {delay_ms} AS behind_ms",
    )
    return lateness_df.groupBy("source_table", "arrival_date").agg(
        *named(
            messages="count(*)",
            late_messages="count_if(behind_ms >= 0)",
            max_behind_ms="max(behind_ms) FILTER (WHERE behind_ms >= 0)",
        )
    )


@report
def decode_sensor_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sensor A topic into typed temperature and vibration readings."""
    return decode_topic(PlantTables(spark, data_dir).messages(), SENSOR_A)


@report
def decode_sensor_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sensor B topic into typed pressure and current readings."""
    return decode_topic(PlantTables(spark, data_dir).messages(), SENSOR_B)


@report
def decode_process_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the process topic into typed stage start and end events."""
    return decode_topic(PlantTables(spark, data_dir).messages(), PROCESS_EVENTS)


@report
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail schema validation, with the rejection reason, for repair and replay."""
    return quarantine(
        decode_messages(PlantTables(spark, data_dir).messages()),
        work_folder(spark, "quarantine"),
    )


@report
def topic_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's message count and first five messages."""
    return get_earliest_messages(PlantTables(spark, data_dir).messages())


@report
def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and partition skew for each topic."""
    return check_partition_offsets(PlantTables(spark, data_dir).messages())


@report
def publish_wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed tables to one JSON Lines directory per topic and return the published messages."""
    messages = encode_tables(PlantTables(spark, data_dir))
    JsonLineTopics.under(spark, work_folder(spark, "topics")).publish(messages)
    return messages.select("topic", "msg_id", "wire_time", "payload")


@report
def watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's late message count and maximum lateness under a one-second watermark."""
    tables = PlantTables(spark, data_dir)
    return measure_lateness({topic: tables.read(topic.table) for topic in TOPICS})
