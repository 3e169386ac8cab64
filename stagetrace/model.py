"""Data model of the production line: topics, stages, statuses and keys."""

from dataclasses import dataclass

PRODUCT_KEY = ("serial_no", "equipment_id")
INTERVAL_KEY = ("serial_no", "process", "equipment_id")

# Known sensor statuses. The data may also contain arbitrary other values.
IDLE = "IDLE"
RUNNING = "RUNNING"
DISTURBED = "RUNNING_WITH_DISTURBANCE"


@dataclass(frozen=True)
class Topic:
    """A stream of JSON messages and the typed table that holds the same fields."""

    name: str
    table: str
    columns: tuple[str, ...]
    time_column: str
    machine_column: str
    measure_columns: tuple[str, ...] = ()

    def column_type(self, column: str) -> str:
        return "double" if column in self.measure_columns else "string"


# The three message schemas, with fields in serialization order.
SENSOR_A = Topic(
    name="sensor-a",
    table="sensor_a_raw",
    columns=(
        "sensor_id",
        "event_time_str",
        "value_temp",
        "value_vibration",
        "unit",
        "status",
    ),
    time_column="event_time_str",
    machine_column="unit",
    measure_columns=("value_temp", "value_vibration"),
)
SENSOR_B = Topic(
    name="sensor-b",
    table="sensor_b_raw",
    columns=("sensor_code", "ts_str", "pressure", "current_value", "line", "status"),
    time_column="ts_str",
    machine_column="line",
    measure_columns=("pressure", "current_value"),
)
PROCESS_EVENTS = Topic(
    name="process-events",
    table="process_events_raw",
    columns=(
        "serial_no",
        "process",
        "event_type",
        "event_time_str",
        "equipment_id",
        "reason",
    ),
    time_column="event_time_str",
    machine_column="equipment_id",
)
TOPICS = (SENSOR_A, SENSOR_B, PROCESS_EVENTS)
TOPIC_NAMES = tuple(topic.name for topic in TOPICS)


def wire_name(column: str) -> str:
    """Return the JSON field name for a table column."""
    return "current" if column == "current_value" else column


@dataclass(frozen=True)
class Stage:
    """A production stage and the sensor that monitors it."""

    number: int
    process: str
    sensor_type: str
    topic: Topic
    measures: tuple[str, str]
    sampling_ms: int


STAGE_1 = Stage(1, "process_1", "A", SENSOR_A, ("temp", "vibration"), sampling_ms=800)
STAGE_2 = Stage(
    2, "process_2", "B", SENSOR_B, ("pressure", "current"), sampling_ms=1200
)
STAGES = (STAGE_1, STAGE_2)
PROCESSES = tuple(stage.process for stage in STAGES)
