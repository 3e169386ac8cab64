"""Data quality checks for attribution: suspect intervals, missing products and unattributed readings."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import HOUR_MS, date_of, millis_between
from stagetrace.model import IDLE, INTERVAL_KEY, PRODUCT_KEY, STAGE_1, STAGE_2
from stagetrace.operators.frames import block_filter_pushdown
from stagetrace.operators.spans import merge_spans
from stagetrace.plans.products import (
    IS_COMPLETE,
    IS_KNOWN_STAGE,
    LENGTH_MS,
    READINGS_IN_INTERVAL,
    count_readings,
    when_stage,
    pair_events,
    process_intervals,
    filter_well_formed,
)
from stagetrace.reports import report
from stagetrace.sources.readings import stage_constant_expr
from stagetrace.sources.tables import PlantTables, arrived_before
from stagetrace.storage.scratch import checkpoint

# Reports treat data that arrived before this date as published, and the rest as a new load.
PUBLISHED_UNTIL = date(2025, 7, 1)


def audit_intervals(events: DataFrame, max_duration_ms: int = HOUR_MS) -> DataFrame:
    """Return the intervals that fail a quality check, each labelled with its most severe problem."""
    intervals = pair_events(
        events,
        start_events="count_if(event_type = 'start')",
        end_events="count_if(event_type = 'end')",
    )
    return intervals.selectExpr(
        "* EXCEPT (has_reason_flag)",
        f"""CASE
            WHEN serial_no IS NULL OR process IS NULL OR equipment_id IS NULL THEN 'null_key'
            WHEN NOT {IS_KNOWN_STAGE} THEN 'unknown_stage'
            WHEN process_start IS NULL THEN 'no_start'
            WHEN process_end IS NULL THEN 'no_end'
            WHEN process_end < process_start THEN 'inverted'
            WHEN {LENGTH_MS} > {max_duration_ms} THEN 'stretched'
            WHEN start_events > 1 OR end_events > 1 THEN 'repeated'
        END AS problem""",
    ).where("problem IS NOT NULL")


def explain_missing_products(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the product keys that have events but no summary row, with the cause and reading count.

    These products have no completed stage 1, so only stage 2 can have readings.
    """
    intervals = pair_events(events, event_count="count(*)")
    products = intervals.groupBy(*PRODUCT_KEY).agg(
        *named(
            event_count="sum(event_count)",
            stage_1_complete=f"max({when_stage(STAGE_1, IS_COMPLETE)})",
            process_start=f"max({when_stage(STAGE_2, 'process_start')})",
            process_end=f"max({when_stage(STAGE_2, 'process_end')})",
        )
    )
    products = block_filter_pushdown(products)
    missing = products.where("stage_1_complete IS NOT TRUE").selectExpr(
        "*", f"'{STAGE_2.process}' AS process"
    )
    summary_serials = (
        products.where("stage_1_complete")
        .selectExpr("serial_no", "true AS listed_elsewhere")
        .distinct()
    )
    return (
        count_readings(missing, readings)
        .join(summary_serials, "serial_no", "left")
        .selectExpr(
            *PRODUCT_KEY,
            """CASE
                WHEN NOT stage_1_complete THEN 'stage_1_incomplete'
                WHEN listed_elsewhere THEN 'stage_1_elsewhere'
                ELSE 'no_stage_1'
            END AS cause""",
            "event_count",
            "reading_count AS detail_rows",
        )
    )


def measure_coverage(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare received readings with the count expected from the sampling period, per machine, stage and day."""
    interval_counts = count_readings(
        filter_well_formed(intervals).where("equipment_id IS NOT NULL"), readings
    )
    period_ms = stage_constant_expr(lambda stage: stage.sampling_ms)
    return interval_counts.groupBy(
        "equipment_id", "process", *named(start_date=date_of("process_start"))
    ).agg(
        *named(
            intervals="count(*)",
            empty_intervals="count_if(reading_count = 0)",
            short_intervals=f"count_if(reading_count * 2 * {period_ms} < {LENGTH_MS})",
            received="sum(reading_count)",
            expected=f"sum({LENGTH_MS}) / {period_ms}",
            coverage=f"try_divide(sum(reading_count), sum({LENGTH_MS}) / {period_ms})",
        )
    )


def count_unattributed_readings(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the readings that match no interval, per sensor, machine and cause.

    Overlapping intervals are merged first to avoid comparing a reading with each of them.
    """
    range_join = READINGS_IN_INTERVAL
    spans = checkpoint(
        filter_well_formed(intervals).selectExpr(
            *range_join.keys, range_join.start, range_join.end
        )
    )
    merged_spans = checkpoint(
        merge_spans(spans, range_join.keys, range_join.start, range_join.end)
    )
    points = readings.selectExpr(
        *range_join.keys, "sensor_time", f"status <=> '{IDLE}' AS idle"
    )
    cause_expr = """CASE
        WHEN equipment_id IS NULL THEN 'no_machine'
        WHEN sensor_time IS NULL THEN 'no_time'
        WHEN idle THEN 'idle'
        ELSE 'no_product'
    END"""
    return (
        range_join.outside(merged_spans, points)
        .groupBy(
            *named(sensor_type=stage_constant_expr(lambda stage: stage.sensor_type)),
            "equipment_id",
            *named(cause=cause_expr),
        )
        .agg(
            *named(
                readings="count(*)",
                first_time="min(sensor_time)",
                last_time="max(sensor_time)",
            )
        )
    )


def find_overlaps(intervals: DataFrame) -> DataFrame:
    """Return pairs of overlapping intervals on the same machine and stage.

    Two intervals overlap if one starts inside the other, so start times are range-joined as points.
    This avoids generating non-overlapping pairs.
    """
    range_join = replace(READINGS_IN_INTERVAL, at="overlap_start")
    spans = filter_well_formed(intervals).selectExpr(
        *INTERVAL_KEY, "process_start", "process_end"
    )
    starts = block_filter_pushdown(spans).selectExpr(
        *range_join.keys,
        "serial_no AS later_serial",
        "process_start AS overlap_start",
        "process_end AS later_end",
    )
    # Wrapping the serials in arrays makes a null compare as less than any other value.
    sorts_first = "array(serial_no) < array(later_serial)"
    pairs = range_join.pairs(spans, starts)
    return pairs.where(f"process_start < overlap_start OR {sorts_first}").selectExpr(
        "process",
        "equipment_id",
        f"IF({sorts_first}, serial_no, later_serial) AS serial_a",
        f"IF({sorts_first}, later_serial, serial_no) AS serial_b",
        "overlap_start",
        "least(process_end, later_end) AS overlap_end",
        f"{millis_between('overlap_start', 'overlap_end')} AS overlap_ms",
    )


def find_revised_products(
    events: DataFrame, readings: DataFrame, published_until: date
) -> DataFrame:
    """Return already published products that are affected by late-arriving events or readings."""
    is_published = arrived_before(published_until)
    intervals = pair_events(
        events.where(IS_KNOWN_STAGE),
        old_start=f"min(event_time) FILTER (WHERE event_type = 'start' AND {is_published})",
        old_end=f"max(event_time) FILTER (WHERE event_type = 'end' AND {is_published})",
        new_events=f"count_if(NOT {is_published})",
    )
    interval_counts = count_readings(intervals, readings.where(f"NOT {is_published}"))
    products = interval_counts.groupBy(*PRODUCT_KEY).agg(
        *named(
            published_start=f"max({when_stage(STAGE_1, 'old_start')}) FILTER (WHERE old_end IS NOT NULL)",
            new_events="sum(new_events)",
            new_readings="sum(reading_count)",
        )
    )
    return products.where(
        "published_start IS NOT NULL AND (new_events > 0 OR new_readings > 0)"
    )


@report
def interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List intervals that are incomplete, inverted, too long due to a reused serial or otherwise suspect."""
    return audit_intervals(PlantTables(spark, data_dir).events())


@report
def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that have events but are missing from the summary, with the cause."""
    tables = PlantTables(spark, data_dir)
    return explain_missing_products(tables.events(), tables.readings(STAGE_2))


@report
def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensor data loss per machine, stage and day."""
    return measure_coverage(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


@report
def unattributed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that match no product, to reveal activity outside any known interval."""
    return count_unattributed_readings(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


@report
def overlapping_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose intervals overlap on the same machine and stage, and therefore share readings."""
    return find_overlaps(process_intervals(spark, data_dir))


@report
def late_revised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products of any age that were published by the end of June 2025 and are affected by late data."""
    tables = PlantTables(spark, data_dir)
    return find_revised_products(tables.events(), tables.readings(), PUBLISHED_UNTIL)
