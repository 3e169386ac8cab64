"""Land raw messages in `<folder>/output` with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stagetrace.functions import named
from stagetrace.functions.clock import date_of
from stagetrace.sources.transports import ParquetLog
from stagetrace.streaming.runtime import COMMIT_INTERVAL, Job, keep_current, start

# Split a high-volume topic's daily writes by partition and offset ranges of this size (by input split if no offsets).
_OFFSETS_PER_FILE = 500_000
_MAX_FOLDER_LABEL_LENGTH = 200


def start_archive(
    messages: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Archive every message unchanged, partitioned by topic and arrival date, for any job to replay.

    Spark's file sink records each batch's files in a metadata log that readers use, so a replayed
    batch does not create duplicates.
    """
    spark = messages.sparkSession
    # Partition by a sanitized name and keep `topic` as a data column, since not every topic is a valid directory name.
    sanitized_topic = f"left(regexp_replace(topic, '[^A-Za-z0-9._-]', '_'), {_MAX_FOLDER_LABEL_LENGTH})"
    offset_bucket = expr(
        f"coalesce(msg_offset div {_OFFSETS_PER_FILE}, spark_partition_id())"
    )
    writer = (
        messages.select(
            "*",
            *named(topic_folder=sanitized_topic, arrival_date=date_of("arrived_at")),
        )
        .repartition("topic_folder", "arrival_date", "partition_no", offset_bucket)
        .writeStream.format("parquet")
        .partitionBy("topic_folder", "arrival_date")
        .option("path", f"{folder}/output")
    )
    return Job(
        start(spark, writer, folder, every), ParquetLog(spark, f"{folder}/output").scan
    )


def describe_archive(messages: DataFrame) -> DataFrame:
    """Return message counts, payload bytes and first and last arrival times per topic and arrival date."""
    return messages.groupBy("topic", *named(arrival_date=date_of("arrived_at"))).agg(
        *named(
            messages="count(*)",
            null_payloads="count_if(payload IS NULL)",
            payload_bytes="coalesce(sum(octet_length(payload)), 0)",
            first_arrival="min(arrived_at)",
            last_arrival="max(arrived_at)",
        )
    )


def start_resend_filter(
    messages: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Write messages deduplicated by topic and payload. The checkpointed state is never evicted.

    `dropDuplicates` would shuffle a producer's entire retry storm to one task, whereas partial aggregation combines
    duplicates before the shuffle. In a stream, `current_timestamp` is the batch timestamp, even on replay,
    so a message is new if its earliest and latest batch timestamps are equal.
    """
    df = messages.where("payload IS NOT NULL").selectExpr(
        "topic", "payload", "current_timestamp() AS batch_time"
    )
    deduplicated_df = df.groupBy("topic", "payload").agg(
        *named(is_new="min(batch_time) = max(batch_time)")
    )
    return keep_current(
        deduplicated_df.where("is_new").drop("is_new"),
        keys=(),
        folder=folder,
        every=every,
    )
