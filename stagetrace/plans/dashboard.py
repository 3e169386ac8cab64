"""Dashboard and ad hoc queries over a computed or stored product summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, desc, expr, row_number

from stagetrace.functions import named
from stagetrace.functions.clock import (
    HOUR_MS,
    event_time,
    floor_time,
    truncate_to_grain,
    timestamp_literal,
)
from stagetrace.model import PRODUCT_KEY, STAGE_1, TOPICS
from stagetrace.operators.frames import block_filter_pushdown, join_null_safe
from stagetrace.plans.products import (
    READING_TOTALS,
    READINGS_IN_INTERVAL,
    attribute_readings,
    combine_stages,
    filter_completed,
    list_product_keys,
    when_stage,
    pair_events,
    process_intervals,
    product_summary,
    select_reading_points,
    summarize_products,
    summarize_stages,
)
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

PREVIEW_ROWS = 20
LATEST_ROWS = 25

_STAGE_METRIC_COLUMNS = (
    "process_1_duration_sec",
    "process_2_duration_sec",
    "cnt_sensor_a",
    "cnt_sensor_b",
)
FILTER_COLUMNS = ("equipment_id", "has_disturbance", *_STAGE_METRIC_COLUMNS)

DISTURBED_PRODUCT_STATUSES_SQL = """
    SELECT equipment_id, process, sensor_status, count(*) AS readings, count(DISTINCT serial_no) AS products
    FROM product_sensor_detail JOIN product_summary USING (serial_no, equipment_id)
    WHERE has_disturbance
    GROUP BY equipment_id, process, sensor_status
"""


def count_products(
    summary: DataFrame,
    dimensions: Sequence[str] = (),
    where: Column | str | None = None,
    since: date | None = None,
    until: date | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Count products grouped by `dimensions`, optionally filtered by `where`.

    `since` (inclusive) and `until` (exclusive) filter on the stage 1 start time. A `grain` such as "week"
    adds the truncated start time as a dimension, here `week_start`.
    """
    if where is not None:
        summary = summary.where(where)
    if since is not None:
        summary = summary.where(f"process_1_start >= {timestamp_literal(since)}")
    if until is not None:
        summary = summary.where(f"process_1_start < {timestamp_literal(until)}")
    period_columns = (
        named(**{f"{grain}_start": truncate_to_grain("process_1_start", grain)})
        if grain
        else []
    )
    return summary.groupBy(*period_columns, *dimensions).agg(
        *named(products="count(*)")
    )


def filter_by_product_start(
    intervals: DataFrame, since: date, until: date
) -> DataFrame:
    """Apply the time filter of `count_products` to intervals, so excluded products are never joined to readings."""
    start_expr = f"max({when_stage(STAGE_1, 'process_start')}) OVER (PARTITION BY {', '.join(PRODUCT_KEY)}) AS _start"
    is_in_range = (
        f"_start >= {timestamp_literal(since)} AND _start < {timestamp_literal(until)}"
    )
    return (
        filter_completed(intervals)
        .selectExpr("*", start_expr)
        .where(is_in_range)
        .drop("_start")
    )


def distinct_values(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each of `columns` as strings, in a single scan."""
    pairs = ", ".join(f"'{column}', string({column})" for column in columns)
    return summary.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, filter_value)"
    ).distinct()


def _latest_first_order() -> list[Column | str]:
    return [desc("process_1_start"), *PRODUCT_KEY]


def preview(summary: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    return summary.orderBy(*PRODUCT_KEY).limit(limit)


def latest_products(summary: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the `limit` most recently started products, numbered latest first."""
    latest = summary.orderBy(*_latest_first_order()).limit(limit)
    row_no = row_number().over(Window.orderBy(*_latest_first_order())).alias("row_no")
    return latest.select(
        row_no, *PRODUCT_KEY, "has_disturbance", *_STAGE_METRIC_COLUMNS
    )


def summarize_top_n(
    intervals: DataFrame,
    readings: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """The first `count` summary rows in an `order` of key and `process_1_start`, without computing the others.

    The events decide that order. The chosen products have two intervals each at most, so these are
    broadcast and no reading is shuffled.
    """
    stages = block_filter_pushdown(filter_completed(intervals))
    top_keys = list_product_keys(stages).orderBy(*order_by).limit(limit)
    top_intervals = checkpoint(
        join_null_safe(stages, broadcast(top_keys), PRODUCT_KEY, "left_semi")
    )
    return combine_stages(
        READINGS_IN_INTERVAL.totals_of_few(
            top_intervals, select_reading_points(readings), READING_TOTALS
        )
    )


def overview(summary: DataFrame) -> DataFrame:
    """Return the overview page data: the latest products, with total and disturbance counts on every row."""
    totals = summary.selectExpr("""struct(
            count(*) AS total_products,
            count_if(has_disturbance) AS disturbed_products,
            count_if(NOT has_disturbance) AS undisturbed_products
        )""")
    return (
        latest_products(summary)
        .withColumn("totals", totals.scalar())
        .selectExpr("* EXCEPT (totals)", "totals.*")
    )


def compute_hourly_metrics(summary: DataFrame) -> DataFrame:
    """Aggregate output, disturbances, durations and sensor levels per machine and hour, weighting products equally."""
    return summary.groupBy(
        "equipment_id", *named(hour_start=floor_time("process_1_start", HOUR_MS))
    ).agg(
        *named(
            products="count(*)",
            finished_products="count(process_2_start)",
            disturbed_products="count_if(has_disturbance)",
            disturbance_rate="count_if(has_disturbance) / count(*)",
            avg_stage_1_sec="avg(process_1_duration_sec)",
            avg_stage_2_sec="avg(process_2_duration_sec)",
            avg_temp="avg(avg_temp_a)",
            avg_pressure="avg(avg_pressure_b)",
            max_temp="max(max_temp_a)",
        )
    )


def register_views(tables: PlantTables) -> list[str]:
    """Create or replace temporary views for the source and derived tables, and return their names."""
    intervals = pair_events(tables.events())
    readings = tables.readings()
    views = {
        topic.name.replace("-", "_"): tables.read(topic.table).withColumn(
            "event_time", expr(event_time(topic.time_column))
        )
        for topic in TOPICS
    }
    views["process_intervals"] = intervals
    views["product_sensor_detail"] = attribute_readings(intervals, readings)
    views["stage_summaries"] = summarize_stages(intervals, readings)
    views["product_summary"] = summarize_products(intervals, readings)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql_query(tables: PlantTables, query: str) -> DataFrame:
    """Run a Spark SQL query against the views created by `register_views`."""
    register_views(tables)
    return tables.spark.sql(query)


@report
def total_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in the summary."""
    return count_products(list_product_keys(process_intervals(spark, data_dir)))


@report
def disturbance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with and without a disturbance."""
    return count_products(product_summary(spark, data_dir), ["has_disturbance"])


@report
def products_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per machine."""
    return count_products(
        list_product_keys(process_intervals(spark, data_dir)), ["equipment_id"]
    )


@report
def summary_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with stage 2 readings per week, machine and disturbance flag, from March to October 2025."""
    intervals = filter_by_product_start(
        process_intervals(spark, data_dir), date(2025, 3, 1), date(2025, 11, 1)
    )
    summary = summarize_products(intervals, PlantTables(spark, data_dir).readings())
    return count_products(
        summary,
        ["equipment_id", "has_disturbance"],
        where="cnt_sensor_b >= 1",
        grain="week",
    )


@report
def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values for each dashboard filter."""
    return distinct_values(product_summary(spark, data_dir), FILTER_COLUMNS)


@report
def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 summary rows, ordered by serial and machine."""
    intervals = process_intervals(spark, data_dir)
    readings = PlantTables(spark, data_dir).readings()
    return preview(summarize_top_n(intervals, readings, PRODUCT_KEY, PREVIEW_ROWS))


@report
def recent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest products with their durations, reading counts and disturbance flag."""
    intervals = process_intervals(spark, data_dir)
    readings = PlantTables(spark, data_dir).readings()
    return latest_products(
        summarize_top_n(intervals, readings, _latest_first_order(), LATEST_ROWS)
    )


@report
def machine_hourly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating metrics per machine and hour."""
    return compute_hourly_metrics(product_summary(spark, data_dir))


@report
def adhoc_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings of disturbed products by status, using ad hoc SQL over the registered views."""
    return run_sql_query(PlantTables(spark, data_dir), DISTURBED_PRODUCT_STATUSES_SQL)
