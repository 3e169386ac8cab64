"""Track event-time progress for the three sources to show which one is holding back a job's watermark."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import epoch_millis, event_time, from_epoch_millis
from stagetrace.model import TOPIC_NAMES, TOPICS
from stagetrace.operators.frames import create_literal_df, union_all
from stagetrace.reports import report
from stagetrace.sources.messages import decode_valid
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.files import Files
from stagetrace.storage.scratch import work_folder
from stagetrace.streaming.runtime import (
    COMMIT_INTERVAL,
    UNTIL_DRAINED,
    WATERMARK_DELAY_MS,
    Job,
    as_json_lines,
    for_each_batch,
    with_watermark,
)

log = logging.getLogger(__name__)


class SourceProgress:
    """Track each source's message count, count of messages without an event time, and maximum event time.

    The metrics are persisted under `folder` for each batch. They never decrease, and no job uses them to drop rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = Files(spark)
        self._folder = f"{folder}/progress"
        self._batch = 0
        self._sources = {topic: (0, 0, None) for topic in TOPIC_NAMES}
        for latest_file in self._files.names(self._folder)[-1:]:
            self._batch, self._sources = self._files.read_json(
                f"{self._folder}/{latest_file}"
            )

    def advance(self, batch_id: int, batch_df: DataFrame) -> None:
        """Update the metrics from a batch's `topic` and `event_time`, unless it is a replay, and log the progress."""
        aggregations = named(
            messages="count(*)",
            timed="count(event_time)",
            newest=epoch_millis("max(event_time)"),
        )
        # Consume replayed batches too, since Spark's own watermarks only advance when the rows are read.
        batch_metrics = batch_df.groupBy("topic").agg(*aggregations).collect()
        if batch_id > self._batch:
            source_metrics = dict(self._sources)
            for topic, message_count, timed_count, batch_max_ms in batch_metrics:
                total_count, untimed_count, previous_max_ms = source_metrics[topic]
                non_null_times = [
                    time for time in (previous_max_ms, batch_max_ms) if time is not None
                ]
                source_metrics[topic] = (
                    total_count + message_count,
                    untimed_count + message_count - timed_count,
                    max(non_null_times, default=None),
                )
            self._files.create_json(
                f"{self._folder}/{batch_id:012d}.json", (batch_id, source_metrics)
            )
            self._batch, self._sources = batch_id, source_metrics
        if log.isEnabledFor(logging.INFO):
            for (line,) in as_json_lines(self.read()).collect():
                log.info("Progress after batch %d: %s", batch_id, line)

    def read(self) -> DataFrame:
        """Return one row of metrics per source.

        The job watermark is the minimum source watermark, so it stays null until every source has an event time.
        """
        max_times_ms = [max_time_ms for *_, max_time_ms in self._sources.values()]
        slowest_ms = None if None in max_times_ms else min(max_times_ms)
        rows = [
            (topic, *metrics, slowest_ms) for topic, metrics in self._sources.items()
        ]
        schema = "topic string, messages bigint, untimed_messages bigint, newest bigint, slowest bigint"
        return create_literal_df(self._spark, rows, schema).selectExpr(
            "* EXCEPT (newest, slowest)",
            f"{from_epoch_millis('newest')} AS max_event_time",
            f"{from_epoch_millis(f'newest - {WATERMARK_DELAY_MS}')} AS watermark",
            f"{from_epoch_millis(f'slowest - {WATERMARK_DELAY_MS}')} AS job_watermark",
            "newest - slowest AS lead_ms",
        )


def record_times(records: DataFrame) -> DataFrame:
    """Return the `topic` and `event_time` of each valid record."""
    when_clauses = " ".join(
        f"WHEN '{topic.name}' THEN {topic.time_column}" for topic in TOPICS
    )
    valid_records = records.where("problem IS NULL").selectExpr(
        "topic", f"CASE topic {when_clauses} END AS time_text"
    )
    return valid_records.selectExpr("topic", f"{event_time('time_text')} AS event_time")


def start_source_progress(
    messages: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Consume the three topics, each with its own watermark, and report their progress after every batch."""
    sources = (
        decode_valid(messages, topic, "topic").selectExpr(
            "topic", f"{event_time(topic.time_column)} AS event_time"
        )
        for topic in TOPICS
    )
    event_times = union_all(with_watermark(source, "event_time") for source in sources)
    progress = SourceProgress(messages.sparkSession, folder)
    return Job(
        for_each_batch(event_times, progress.advance, folder, every), progress.read
    )


@report
def stream_source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages and return each source's message count, watermark and lead over the slowest."""
    messages = PlantTables(spark, data_dir, streaming=True).messages()
    return start_source_progress(
        messages, work_folder(spark, "progress"), UNTIL_DRAINED
    ).result()
