"""Attribute readings to products and build the intervals, reading-level detail and product summary.

Readings have no serial number. A product's start and end events define an interval on a machine, and
a range join attributes every reading from that stage's sensor on that machine within the interval to the product.
"""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import millis_between, seconds_between
from stagetrace.model import (
    INTERVAL_KEY,
    PROCESSES,
    PRODUCT_KEY,
    RUNNING,
    STAGE_1,
    STAGE_2,
    Stage,
)
from stagetrace.operators.ranges import POINT_COUNT, RangeJoin, RangeAggregate
from stagetrace.reports import report
from stagetrace.sources.readings import stage_constant_expr
from stagetrace.sources.tables import PlantTables

READINGS_IN_INTERVAL = RangeJoin(
    ("process", "equipment_id"), "process_start", "process_end", at="sensor_time"
)
READING_COLUMNS = (
    "process",
    "equipment_id",
    "sensor_time",
    "value_1",
    "value_2",
    "status",
)

IS_KNOWN_STAGE = f"process IN {PROCESSES}"
IS_COMPLETE = "process_start IS NOT NULL AND process_end IS NOT NULL"
BELONGS_TO_PRODUCT = f"process = '{STAGE_1.process}' OR (serial_no IS NOT NULL AND equipment_id IS NOT NULL)"
LENGTH_MS = millis_between("process_start", "process_end")

# Per-stage reading aggregates. Partial aggregates over disjoint sets of readings can be merged.
READING_TOTALS = {
    "reading_count": POINT_COUNT,
    "sum_1": RangeAggregate("sum", "value_1"),
    "count_1": RangeAggregate("sum", "bigint(value_1 IS NOT NULL)"),
    "max_1": RangeAggregate("max", "value_1"),
    "sum_2": RangeAggregate("sum", "value_2"),
    "count_2": RangeAggregate("sum", "bigint(value_2 IS NOT NULL)"),
    "non_running": RangeAggregate("max", "non_running"),
}

DETAIL_SCHEMA = (
    "serial_no string, process string, sensor_type string, equipment_id string, "
    "process_start timestamp_ntz, process_end timestamp_ntz, sensor_time timestamp_ntz, "
    "temp double, vibration double, pressure double, current_value double, sensor_status string"
)
SUMMARY_SCHEMA = (
    "serial_no string, equipment_id string, "
    "process_1_start timestamp_ntz, process_1_end timestamp_ntz, process_1_duration_sec bigint, "
    "avg_temp_a double, max_temp_a double, avg_vibration_a double, cnt_sensor_a bigint, "
    "process_2_start timestamp_ntz, process_2_end timestamp_ntz, process_2_duration_sec bigint, "
    "avg_pressure_b double, max_pressure_b double, avg_current_b double, cnt_sensor_b bigint, "
    "has_disturbance boolean"
)


def pair_events(events: DataFrame, *extra_keys: str, **aggregates: str) -> DataFrame:
    """Build one interval per serial number, process and machine, from the earliest start to the latest end.

    Repeated events widen the interval. A bound is null if its event is missing. Supports streaming DataFrames.
    """
    return events.groupBy(*INTERVAL_KEY, *extra_keys).agg(
        *named(
            process_start="min(IF(event_type = 'start', event_time, NULL))",
            process_end="max(IF(event_type = 'end', event_time, NULL))",
            has_reason_flag="max(int(reason IS NOT NULL))",
            **aggregates,
        )
    )


def filter_completed(intervals: DataFrame) -> DataFrame:
    """Keep intervals of known stages that have both a start and an end, even if the end precedes the start."""
    return intervals.where(f"{IS_KNOWN_STAGE} AND {IS_COMPLETE}")


def filter_well_formed(intervals: DataFrame) -> DataFrame:
    """Keep completed intervals whose end is at or after their start."""
    return intervals.where(f"{IS_KNOWN_STAGE} AND process_start <= process_end")


def when_stage(stage: Stage, expr: str) -> str:
    """Return SQL that evaluates to `expr` for rows of `stage` and null otherwise."""
    return f"IF(process = '{stage.process}', {expr}, NULL)"


def attribute_readings(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one detail row per interval and matching reading, without deduplication."""
    completed_intervals = filter_completed(intervals).selectExpr(
        *INTERVAL_KEY, "process_start", "process_end"
    )
    return READINGS_IN_INTERVAL.pairs(
        completed_intervals, readings.selectExpr(*READING_COLUMNS)
    ).selectExpr(
        "serial_no",
        "process",
        f"{stage_constant_expr(lambda stage: stage.sensor_type)} AS sensor_type",
        "equipment_id",
        "process_start",
        "process_end",
        "sensor_time",
        f"{when_stage(STAGE_1, 'value_1')} AS temp",
        f"{when_stage(STAGE_1, 'value_2')} AS vibration",
        f"{when_stage(STAGE_2, 'value_1')} AS pressure",
        f"{when_stage(STAGE_2, 'value_2')} AS current_value",
        "status AS sensor_status",
    )


def select_reading_points(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the columns `READING_TOTALS` needs, plus `extra_columns`, to reduce shuffle size."""
    non_running = f"status <> '{RUNNING}' AS non_running"
    return readings.selectExpr(
        "process",
        "equipment_id",
        "sensor_time",
        "value_1",
        "value_2",
        non_running,
        *extra_columns,
    )


def aggregate_readings(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the `READING_TOTALS` aggregates to each interval."""
    return READINGS_IN_INTERVAL.totals(
        intervals, select_reading_points(readings), READING_TOTALS
    )


def count_readings(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `reading_count` to each interval."""
    points = readings.selectExpr("process", "equipment_id", "sensor_time")
    return READINGS_IN_INTERVAL.totals(
        intervals, points, {"reading_count": POINT_COUNT}
    ).fillna({"reading_count": 0})


def _measure_statistics(stage: Stage) -> dict[str, str]:
    measure_1, measure_2 = stage.measures
    return {
        f"avg_{measure_1}": "try_divide(sum_1, count_1)",
        f"max_{measure_1}": "max_1",
        f"avg_{measure_2}": "try_divide(sum_2, count_2)",
    }


def summarize_stages(
    intervals: DataFrame, readings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute the duration, sensor statistics and both disturbance flags for each completed stage."""
    return aggregate_readings(filter_completed(intervals), readings).selectExpr(
        *INTERVAL_KEY,
        "process_start",
        "process_end",
        f"{seconds_between('process_start', 'process_end')} AS duration_sec",
        "coalesce(reading_count, 0) AS reading_count",
        *(
            f"{when_stage(stage, expr)} AS {name}"
            for stage in (STAGE_1, STAGE_2)
            for name, expr in _measure_statistics(stage).items()
        ),
        "coalesce(non_running, false) AS has_non_running_status",
        "has_reason_flag = 1 AS has_reason",
        *extra_columns,
    )


def _summary_columns(stage: Stage) -> dict[str, str]:
    sensor = stage.sensor_type.lower()
    columns = {
        f"{stage.process}_start": "process_start",
        f"{stage.process}_end": "process_end",
        f"{stage.process}_duration_sec": seconds_between(
            "process_start", "process_end"
        ),
        **{
            f"{name}_{sensor}": expr
            for name, expr in _measure_statistics(stage).items()
        },
        f"cnt_sensor_{sensor}": "coalesce(reading_count, 0)",
    }
    return {name: f"max({when_stage(stage, expr)})" for name, expr in columns.items()}


def combine_stages(
    stage_totals: DataFrame, *extra_keys: str, **aggregates: str
) -> DataFrame:
    """Pivot completed intervals and their reading aggregates into one row per product.

    Stage 1 is required. Stage 2 is included only if its serial number and machine are non-null and match stage 1.
    """
    columns = named(
        **_summary_columns(STAGE_1),
        **_summary_columns(STAGE_2),
        has_disturbance="max(has_reason_flag = 1 OR coalesce(non_running, false))",
        **aggregates,
    )
    products = (
        filter_completed(stage_totals)
        .where(BELONGS_TO_PRODUCT)
        .groupBy(*PRODUCT_KEY, *extra_keys)
        .agg(*columns)
    )
    return products.where("process_1_start IS NOT NULL")


def summarize_products(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one summary row per serial number and machine with a completed first stage."""
    return combine_stages(aggregate_readings(filter_completed(intervals), readings))


def list_product_keys(intervals: DataFrame) -> DataFrame:
    """The key and `process_1_start` of the summary's rows, which the events alone decide."""
    first_stages = intervals.where(f"process = '{STAGE_1.process}' AND {IS_COMPLETE}")
    return first_stages.selectExpr(*PRODUCT_KEY, "process_start AS process_1_start")


@report
def process_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one interval per product, stage and machine, including incomplete intervals."""
    return pair_events(PlantTables(spark, data_dir).events())


@report
def product_sensor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the product and stage its machine was processing."""
    return attribute_readings(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


@report
def stage_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensor statistics per completed stage, including second stages with no matching product."""
    return summarize_stages(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


def first_stage_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage 1 only, which avoids reading sensor B."""
    intervals = process_intervals(spark, data_dir).where(
        f"process = '{STAGE_1.process}'"
    )
    return summarize_stages(intervals, PlantTables(spark, data_dir).readings(STAGE_1))


@report
def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with both stages' times, sensor statistics and a disturbance flag."""
    return summarize_products(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )
