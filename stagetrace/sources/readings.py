"""Canonical event and reading schemas shared by all jobs.

An event has the process topic's six fields and `event_time`. A reading from either sensor has
`sensor_type`, the `process` that the sensor monitors, `equipment_id`, `sensor_time`, the sensor's two
measures as `value_1` and `value_2`, and `status`. Other columns, such as `msg_id`, pass through.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stagetrace.functions.clock import event_time
from stagetrace.model import PROCESS_EVENTS, RUNNING, STAGES, Stage
from stagetrace.operators.frames import block_filter_pushdown

TIME_ORDER = ("sensor_time", "msg_id")


def to_events(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{event_time(PROCESS_EVENTS.time_column)} AS event_time")


def to_readings(df: DataFrame, stage: Stage) -> DataFrame:
    topic = stage.topic
    first_measure, second_measure = topic.measure_columns
    return df.selectExpr(
        f"'{stage.sensor_type}' AS sensor_type",
        f"'{stage.process}' AS process",
        f"{topic.machine_column} AS equipment_id",
        f"{event_time(topic.time_column)} AS sensor_time",
        f"{first_measure} AS value_1",
        f"{second_measure} AS value_2",
        "status",
        f"* EXCEPT ({', '.join(topic.columns)})",
    )


def filter_attributable(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `equipment_id` and a parseable timestamp."""
    return block_filter_pushdown(readings, "sensor_time").where(
        "equipment_id IS NOT NULL AND sensor_time IS NOT NULL"
    )


def filter_running(readings: DataFrame) -> DataFrame:
    """Keep attributable readings from machines in normal operation."""
    return filter_attributable(readings.where(f"status = '{RUNNING}'"))


def stage_constant_expr(get_value: Callable[[Stage], str | int]) -> str:
    """Build a SQL CASE expression that maps the row's `process` to the literal `get_value(stage)`."""
    return f"CASE process {' '.join(f'WHEN {stage.process!r} THEN {get_value(stage)!r}' for stage in STAGES)} END"


def measure_name_expr(position: int) -> str:
    """Build a SQL expression for the name of the first (1) or second (2) measure of the row's `process`."""
    return stage_constant_expr(lambda stage: stage.measures[position - 1])


def measure_values(readings: DataFrame) -> DataFrame:
    """Unpivot readings into `measure` and `value` columns, with one row per non-null measure."""
    stack_expr = f"stack(2, {measure_name_expr(1)}, value_1, {measure_name_expr(2)}, value_2) AS (measure, value)"
    return readings.selectExpr("* EXCEPT (value_1, value_2)", stack_expr).where(
        "value IS NOT NULL"
    )
