"""Run the summary job end to end through a broker, using isolated topics instead of the plant's production topics."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stagetrace.model import TOPIC_NAMES
from stagetrace.plans.stored import unique_namespace
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.sources.transports import (
    BROKERS_SETTING,
    KafkaTopics,
    ParquetLog,
    Transport,
)
from stagetrace.storage.scratch import work_folder
from stagetrace.streaming.attribution import JobRunner
from stagetrace.streaming.runtime import UNTIL_DRAINED


def create_isolated_topics(spark: SparkSession) -> Transport:
    """Return a transport with three isolated topics: Kafka if `spark.stagetrace.brokers` is set, else a Parquet log.

    The broker must have topic auto-creation enabled.
    """
    if brokers := spark.conf.get(BROKERS_SETTING, None):
        return KafkaTopics(spark, brokers, prefix=f"rehearsal-{uuid.uuid4().hex}.")
    return ParquetLog(spark, work_folder(spark, "topics"))


def summarize_via_transport(
    messages: DataFrame, transport: Transport, base_dir: str
) -> DataFrame:
    """Publish `messages`, run the table job from the topics' earliest offsets, and return the summary table."""
    transport.publish(messages.where(f"topic IN {TOPIC_NAMES}"))
    runner = JobRunner(
        messages.sparkSession,
        base_dir,
        namespace=unique_namespace(),
        every=UNTIL_DRAINED,
    )
    return runner.submit("table", transport.subscribe()).result()


@report
def broker_topic_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the message log to isolated topics, consume them with the table job, and return the summary table."""
    return summarize_via_transport(
        PlantTables(spark, data_dir).messages(),
        create_isolated_topics(spark),
        work_folder(spark, "jobs"),
    )
