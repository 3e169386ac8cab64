"""Measure how long late-arriving data keeps updating a product's summary row after the product finishes."""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import SECOND_MS, add_millis, millis_between
from stagetrace.model import INTERVAL_KEY, PRODUCT_KEY, STAGE_1
from stagetrace.operators.frames import block_filter_pushdown, join_null_safe, union_all
from stagetrace.operators.ranges import RangeAggregate
from stagetrace.plans.products import (
    BELONGS_TO_PRODUCT,
    IS_COMPLETE,
    IS_KNOWN_STAGE,
    READINGS_IN_INTERVAL,
    pair_events,
)
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

# A message is late if it misses the first commit after its product finishes.
GRACE_MS = 10 * SECOND_MS


def measure_settling_time(
    events: DataFrame, readings: DataFrame, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return each summary row's earliest visibility time, last message arrival time and late message counts."""
    events = events.where(IS_KNOWN_STAGE)
    stages = checkpoint(_get_product_stages(events))
    is_late = f"arrived_at > {add_millis('finished_at', grace_ms)}"
    products = stages.where(f"process = '{STAGE_1.process}'").select(
        *PRODUCT_KEY, "finished_at"
    )
    late_events = join_null_safe(
        events.select(*PRODUCT_KEY, "arrived_at"), products, PRODUCT_KEY
    ).where(is_late)

    intervals = stages.where("is_counted").select(
        *INTERVAL_KEY, "process_start", "process_end", "finished_at"
    )
    points = readings.select(*READINGS_IN_INTERVAL.keys, "sensor_time", "arrived_at")
    last_arrivals = READINGS_IN_INTERVAL.partial_totals(
        intervals, points, {"last_arrival": RangeAggregate("max", "arrived_at")}
    )
    # Since sensor_time <= finished_at, only readings delayed beyond the grace period can be late. Join just those.
    delayed_readings = block_filter_pushdown(points, "sensor_time").where(
        f"arrived_at > {add_millis('sensor_time', grace_ms)}"
    )
    late_readings = READINGS_IN_INTERVAL.pairs(intervals, delayed_readings).where(
        is_late
    )

    partial_results = [
        stages,
        last_arrivals,
        late_events.selectExpr(*PRODUCT_KEY, "true AS late_event"),
        late_readings.selectExpr(*PRODUCT_KEY, "true AS late_reading"),
    ]
    aggregates = named(
        finished_at="max(finished_at)",
        visible_at="max(visible_at)",
        settled_at="max(last_arrival)",
        settling_ms=millis_between("max(finished_at)", "max(last_arrival)"),
        late_events="count(late_event)",
        late_readings="count(late_reading)",
    )
    return union_all(partial_results).groupBy(*PRODUCT_KEY).agg(*aggregates)


def _get_product_stages(events: DataFrame) -> DataFrame:
    first_arrivals = {
        f"{event_type}_known_at": f"min(arrived_at) FILTER (WHERE event_type = '{event_type}' AND event_time IS NOT NULL)"
        for event_type in ("start", "end")
    }
    stages = pair_events(events, last_arrival="max(arrived_at)", **first_arrivals)
    product_window = f"OVER (PARTITION BY {', '.join(PRODUCT_KEY)})"
    is_completed_first_stage = f"is_counted AND process = '{STAGE_1.process}'"
    return (
        stages.selectExpr(
            "*", f"{IS_COMPLETE} AND ({BELONGS_TO_PRODUCT}) AS is_counted"
        )
        .selectExpr(
            "*",
            f"max(IF(is_counted, process_end, NULL)) {product_window} AS finished_at",
            f"max(IF({is_completed_first_stage}, greatest(start_known_at, end_known_at), NULL)) {product_window} AS visible_at",
        )
        .where("visible_at IS NOT NULL")
    )


@report
def summary_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each summary row's earliest visibility and last message arrival, so consumers know how long to wait."""
    tables = PlantTables(spark, data_dir)
    return measure_settling_time(tables.events(), tables.readings())
