"""Transports for reading and publishing topics. They share a message schema, so any job can use any of them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from stagetrace.functions.text import quote_text
from stagetrace.model import TOPIC_NAMES
from stagetrace.operators.frames import union_all
from stagetrace.sources.tables import BYTES_PER_BATCH, MESSAGE_SCHEMA

_OFFSETS_PER_BATCH = 200_000_000

BROKERS_SETTING = "spark.stagetrace.brokers"


class Transport(Protocol):
    def scan(self) -> DataFrame:
        """Read all available messages as a batch."""

    def subscribe(self) -> DataFrame:
        """Stream messages starting from the earliest, or resume from the query's checkpoint."""

    def publish(self, messages: DataFrame) -> None:
        """Append each `payload` to its `topic`."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka transport. Requires the `spark-sql-kafka-0-10` package.

    `options` are passed through to the connector, for example `kafka.security.protocol` or `minPartitions`.
    `prefix` is prepended to topic names on the broker to isolate different plants or test runs.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    prefix: str = ""

    def scan(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._reading).load(), self.prefix
        )

    def subscribe(self) -> DataFrame:
        options = {"maxOffsetsPerTrigger": str(_OFFSETS_PER_BATCH), **self._reading}
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load(), self.prefix
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages, self.prefix).write.format("kafka").options(
            **self._connection
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    @property
    def _reading(self) -> dict[str, str]:
        return {
            "subscribe": ",".join(self.prefix + topic for topic in TOPIC_NAMES),
            "startingOffsets": "earliest",
            # Split offset ranges so that topics with few or skewed partitions still use every core.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection,
        }


def from_kafka_records(records: DataFrame, prefix: str = "") -> DataFrame:
    """Convert Kafka records to messages. The broker timestamp is converted to the session time zone."""
    return records.selectExpr(
        f"substring(topic, {len(prefix) + 1}) AS topic",
        "bigint(partition) AS partition_no",
        "offset AS msg_offset",
        "CAST(timestamp AS timestamp_ntz) AS arrived_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages: DataFrame, prefix: str = "") -> DataFrame:
    """Convert messages to Kafka records. No key is set, so a busy machine does not create a hot partition."""
    return messages.selectExpr(
        f"concat({quote_text(prefix)}, topic) AS topic", "binary(payload) AS value"
    )


@dataclass(frozen=True)
class JsonLineTopics:
    """Transport with one UTF-8 JSON Lines directory per topic. Lines have a `source_file` instead of an offset."""

    spark: SparkSession
    folders: Mapping[str, str]

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Create a transport that stores each topic in `<root>/<topic>`."""
        return cls(spark, {topic: f"{root}/{topic}" for topic in TOPIC_NAMES})

    def scan(self) -> DataFrame:
        return self._read(self.spark.read)

    def subscribe(self) -> DataFrame:
        return self._read(
            self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        )

    def publish(self, messages: DataFrame) -> None:
        for topic, topic_dir in self.folders.items():
            messages.where(col("topic") == topic).select("payload").write.mode(
                "append"
            ).text(topic_dir)

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return union_all(
            reader.text(topic_dir).selectExpr(
                f"'{topic}' AS topic",
                "bigint(NULL) AS partition_no",
                "bigint(NULL) AS msg_offset",
                "CAST(_metadata.file_modification_time AS timestamp_ntz) AS arrived_at",
                "value AS payload",
                "_metadata.file_path AS source_file",
            )
            for topic, topic_dir in self.folders.items()
        )


@dataclass(frozen=True)
class ParquetLog:
    """Transport backed by a Parquet directory of complete messages, such as a broker log export or the archive."""

    spark: SparkSession
    folder: str

    def scan(self) -> DataFrame:
        return self._read(self.spark.read)

    def subscribe(self) -> DataFrame:
        return self._read(
            self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        )

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.folder)

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages = reader.schema(MESSAGE_SCHEMA).parquet(self.folder)
        return messages.select(
            "topic", "partition_no", "msg_offset", "arrived_at", "payload"
        )
