"""Data quality checks for source errors that silently alter the summary: misspelt machines, clock skew, duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import DAY_MS, MINUTE_MS, millis_between
from stagetrace.model import INTERVAL_KEY, STAGES, Stage
from stagetrace.operators.frames import block_filter_pushdown, union_all
from stagetrace.operators.ranges import POINT_COUNT, RangeAggregate
from stagetrace.plans.products import (
    READINGS_IN_INTERVAL,
    process_intervals,
    filter_well_formed,
)
from stagetrace.reports import report
from stagetrace.sources.readings import measure_name_expr, to_readings
from stagetrace.sources.tables import PlantTables

# A reading that appears older than this on arrival is attributed to a sensor clock reset.
CLOCK_RESET_THRESHOLD_MS = 365 * DAY_MS


def find_misspelt_machines(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Find machine names that differ from a more frequent one only in case or padding, and so fail to join to it."""
    machine_ids = events.selectExpr("equipment_id", "true AS is_event").union(
        readings.selectExpr("equipment_id", "false")
    )
    name_counts = (
        machine_ids.where("equipment_id IS NOT NULL")
        .groupBy("equipment_id")
        .agg(*named(events="count_if(is_event)", readings="count_if(NOT is_event)"))
    )
    normalized = block_filter_pushdown(name_counts).selectExpr(
        "*", "lower(trim(equipment_id)) AS plain_name"
    )
    canonical_names = normalized.groupBy("plain_name").agg(
        *named(
            usual_name="min_by(equipment_id, struct(-(events + readings), equipment_id))"
        )
    )
    misspelt = normalized.join(canonical_names, "plain_name").where(
        "equipment_id <> usual_name"
    )
    return misspelt.select("equipment_id", "usual_name", "events", "readings")


def check_clock_skew(
    readings: DataFrame, late_threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Compare reading timestamps with arrival times, per sensor and machine."""
    with_age = readings.selectExpr(
        "*", f"{millis_between('sensor_time', 'arrived_at')} AS age_ms"
    )
    return with_age.groupBy("sensor_type", "equipment_id").agg(
        *named(
            readings="count(*)",
            unreadable="count_if(age_ms IS NULL)",
            from_future="count_if(age_ms < 0)",
            late=f"count_if(age_ms > {late_threshold_ms} AND age_ms <= {CLOCK_RESET_THRESHOLD_MS})",
            after_reset=f"count_if(age_ms > {CLOCK_RESET_THRESHOLD_MS})",
            usual_delay_ms=f"avg(age_ms) FILTER (WHERE age_ms >= 0 AND age_ms <= {late_threshold_ms})",
        )
    )


def measure_duplicate_bias(
    intervals: DataFrame, readings_by_stage: Mapping[Stage, DataFrame]
) -> DataFrame:
    """Compare each measure's reported and deduplicated mean for every interval with duplicate readings."""
    deduplicated = union_all(
        to_readings(
            df.groupBy(*stage.topic.columns).agg(*named(copies="count(*)")), stage
        )
        for stage, df in readings_by_stage.items()
    )
    aggregates = {
        "originals": POINT_COUNT,
        "resends": RangeAggregate("sum", "copies - 1"),
    }
    mean_exprs = []
    for n in (1, 2):
        aggregates[f"sum_{n}"] = RangeAggregate("sum", f"value_{n}")
        aggregates[f"count_{n}"] = RangeAggregate(
            "sum", f"bigint(value_{n} IS NOT NULL)"
        )
        aggregates[f"sent_sum_{n}"] = RangeAggregate("sum", f"value_{n} * copies")
        aggregates[f"sent_count_{n}"] = RangeAggregate(
            "sum", f"IF(value_{n} IS NULL, 0, copies)"
        )
        mean_exprs.append(
            f"{measure_name_expr(n)}, try_divide(sent_sum_{n}, sent_count_{n}), try_divide(sum_{n}, count_{n})"
        )
    stages = READINGS_IN_INTERVAL.totals(
        filter_well_formed(intervals), deduplicated, aggregates
    ).where("resends > 0")
    return stages.selectExpr(
        *INTERVAL_KEY,
        "originals",
        "resends",
        f"stack(2, {', '.join(mean_exprs)}) AS (measure, reported_mean, true_mean)",
    )


@report
def machine_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt machine names, whose readings match no product, with the likely canonical spelling."""
    tables = PlantTables(spark, data_dir)
    return find_misspelt_machines(tables.events(), tables.readings())


@report
def sensor_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor counts of late readings and of unparseable, future or post-reset timestamps."""
    return check_clock_skew(PlantTables(spark, data_dir).readings())


@report
def resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of duplicate readings on the averages of each stage interval that contains them."""
    readings_by_stage = {
        stage: PlantTables(spark, data_dir).read(stage.topic.table) for stage in STAGES
    }
    return measure_duplicate_bias(process_intervals(spark, data_dir), readings_by_stage)
