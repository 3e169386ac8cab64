"""Batch and streaming readers for the plant's Parquet tables, with explicit schemas."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions.clock import timestamp_literal
from stagetrace.model import PROCESS_EVENTS, STAGES, TOPICS, Stage, Topic
from stagetrace.operators.frames import union_all
from stagetrace.sources.messages import Load, union_as_records
from stagetrace.sources.readings import to_events, to_readings

MESSAGE_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp_ntz, payload string"

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def _typed_schema(topic: Topic) -> str:
    fields = ", ".join(
        f"{column} {topic.column_type(column)}" for column in topic.columns
    )
    return f"msg_id bigint, {fields}, arrived_at timestamp_ntz"


SCHEMAS = {
    **{topic.table: _typed_schema(topic) for topic in TOPICS},
    "topic_messages": MESSAGE_SCHEMA,
    "quality_inspections": (
        "inspection_id bigint, serial_no string, equipment_id string, inspected_at timestamp_ntz, "
        "is_defective boolean, defect_code string"
    ),
    "shift_calendar": (
        "plan_id bigint, equipment_id string, shift_start timestamp_ntz, planned_start timestamp_ntz, "
        "planned_end timestamp_ntz, ideal_cycle_ms bigint"
    ),
    "catalog_entries": (
        "catalog_name string, table_namespace string, table_name string, metadata_location string, "
        "previous_metadata_location string, iceberg_type string"
    ),
    "metadata_files": "metadata_location string, body string",
    "warehouse_objects": "object_path string, size_bytes bigint, modified_at timestamp_ntz",
}


def arrived_before(cutoff: date) -> str:
    return f"(arrived_at < {timestamp_literal(cutoff)})"


@dataclass(frozen=True)
class PlantTables:
    """Reader for a data directory in which each table is a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    data_dir: str
    streaming: bool = False

    def read(self, table: str) -> DataFrame:
        if not self.streaming:
            return self.spark.read.schema(SCHEMAS[table]).parquet(
                f"{self.data_dir}/{table}.parquet"
            )
        # The streaming file source requires a directory or a glob. This glob also matches single-file tables.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return reader.parquet(f"{self.data_dir}/{{{table}.parquet}}")

    def events(self) -> DataFrame:
        return to_events(self.read(PROCESS_EVENTS.table))

    def readings(self, *stages: Stage) -> DataFrame:
        """Return the sensor readings for `stages` (all by default) in the canonical schema."""
        return union_all(
            to_readings(self.read(stage.topic.table), stage)
            for stage in stages or STAGES
        )

    def records(self) -> DataFrame:
        """Union the three typed tables into a single DataFrame of records."""
        return union_as_records({topic: self.read(topic.table) for topic in TOPICS})

    def loads(self, *cutoffs: date) -> list[Load]:
        """Split all events and readings by arrival time into one load before each cutoff and one after the last."""
        full_load = Load(self.events(), self.readings())
        predicates = [arrived_before(cutoff) for cutoff in sorted(cutoffs)]
        return [
            full_load.where(f"NOT {prev} AND {curr}")
            for prev, curr in pairwise(["false", *predicates, "true"])
        ]

    def messages(self) -> DataFrame:
        return self.read("topic_messages")

    def inspections(self) -> DataFrame:
        return self.read("quality_inspections")
