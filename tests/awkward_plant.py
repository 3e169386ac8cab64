"""A small synthetic plant dataset covering the edge cases that the jobs must handle.

All timestamps are multiples of half a second near midnight, a daylight-saving gap or the epoch, so ties and
boundary values are common. The malformed payloads and metadata files are intentional.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from stagetrace.model import TOPICS, wire_name
from stagetrace.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_BASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 20),
    datetime(2025, 3, 9, 1, 59, 20),
    datetime(2025, 6, 30, 23, 59, 20),
    datetime(2025, 8, 31, 23, 59, 20),
    datetime(2025, 11, 2, 0, 59, 20),
]
_MACHINES = ["m1"] * 12 + ["m2"] * 5 + ["M1", "", None]
_STATUSES = ["RUNNING"] * 14 + [
    "IDLE",
    "IDLE",
    "RUNNING_WITH_DISTURBANCE",
    "running",
    "",
    None,
]
_REASONS = [None] * 30 + [
    "JAM",
    " jam ",
    "",
    " ",
    "DÜSE",
    "düse",
    'line\n"break"\\',
    "材料待ち",
    "\tJAM",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:00Z",
    "2025-3-1T1:2:3",
]


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    tables = {
        "process_events_raw": _add_duplicates_and_ids(random, _events(random)),
        "sensor_a_raw": _add_duplicates_and_ids(
            random, _readings(random, level=32.0, second_level=0.5)
        ),
        "sensor_b_raw": _add_duplicates_and_ids(
            random, _readings(random, level=100.0, second_level=8.0)
        ),
    }
    return {
        **tables,
        "topic_messages": _messages(random, tables),
        "quality_inspections": _inspections(random, tables["process_events_raw"]),
        "shift_calendar": _calendar(random),
        **_lakehouse(),
    }


def _random_timestamp_string(random: Random, time: datetime) -> str | None:
    if random.random() < 0.03:
        return random.choice(_INVALID_TIMESTAMPS)
    iso_ms = time.isoformat(timespec="milliseconds")
    return random.choice(
        [
            time.isoformat(),
            f"{iso_ms}999",
            f"{iso_ms}000+09:00",
            iso_ms.replace("T", " "),
            iso_ms[:-2],
        ]
    )


def _random_arrival_time(random: Random, time: datetime) -> datetime:
    return time + timedelta(
        seconds=random.choice([0, 0, 0, 1, 2]), days=random.choice([0] * 12 + [70, 200])
    )


def _add_duplicates_and_ids(random: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows to simulate redelivery, then prepend a unique random message ID to each row."""
    rows = rows + random.sample(rows, len(rows) // 20)
    return [
        (msg_id, *row)
        for msg_id, row in zip(random.sample(range(10 * len(rows)), len(rows)), rows)
    ]


def _events(random: Random) -> list[tuple]:
    events = []
    for index in range(130):
        serial = random.choice([f"SN{index}"] * 12 + ["SN0", "sn0", "", None])
        machine = random.choice(_MACHINES)
        # Only unique serial numbers may use the 1969 base time, so that no interval spans decades.
        base_time = random.choice(
            _BASE_TIMES if serial == f"SN{index}" and index else _BASE_TIMES[1:]
        )
        time = base_time + timedelta(seconds=5 * random.randrange(16))
        for process in ("process_1", "process_2"):
            process = random.choice([process] * 25 + ["process_3", None])
            machine = random.choice([machine] * 15 + ["m2"])
            for event_type in ("start", "end"):
                event_type = random.choice([event_type] * 30 + ["Start", None])
                raw_timestamp = _random_timestamp_string(random, time)
                reason = random.choice(_REASONS)
                events.append(
                    (
                        serial,
                        process,
                        event_type,
                        raw_timestamp,
                        machine,
                        reason,
                        _random_arrival_time(random, time),
                    )
                )
                time += timedelta(
                    seconds=random.choice(
                        [5] * 12 + [2.5] * 5 + [0, -1.5, 30, 30.5, 3600]
                    )
                )
    return events


def _readings(random: Random, level: float, second_level: float) -> list[tuple]:
    readings = []
    for base_time in _BASE_TIMES:
        for step in [*range(-20, 200), 320, 440, 561]:
            time = base_time + timedelta(
                seconds=step / 2 if step >= 200 else (step + random.randrange(3)) / 2
            )
            machine = "m1" if step >= 200 else random.choice(_MACHINES)
            is_stuck = 100 <= step < 125
            value_1 = (
                level
                if is_stuck
                else level
                + random.choice([random.randrange(-12, 13) / 4] * 30 + [90.0])
            )
            value_2 = (
                second_level
                if machine == "m2"
                else second_level + random.randrange(-4, 5) / 32
            )
            value_1, value_2 = (
                None if random.random() < 0.05 else value
                for value in (value_1, value_2)
            )
            status = random.choice(_STATUSES)
            readings.append(
                (
                    "probe",
                    _random_timestamp_string(random, time),
                    value_1,
                    value_2,
                    machine,
                    status,
                    _random_arrival_time(random, time),
                )
            )
    return readings


def _messages(random: Random, tables: Mapping[str, list[tuple]]) -> list[tuple]:
    messages = []
    for topic in TOPICS:
        for _, *values, arrived_at in tables[topic.table]:
            fields = [
                *zip(map(wire_name, topic.columns), values),
                ("extra", {"status": "OK", "current": "1"}),
            ]
            payload_fields = [
                field
                for field in fields
                if field[1] is not None or random.random() < 0.5
            ]
            payload = json.dumps(
                dict(random.sample(payload_fields, len(payload_fields))),
                ensure_ascii=random.random() < 0.5,
            )
            messages.append(
                (
                    topic.name,
                    arrived_at,
                    random.choice([payload] * 40 + [f" {payload}\n", payload[:-9]]),
                )
            )
    edge_case_payloads = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        "7",
        "{}",
        "{} {}",
        "{}]",
        "{'unit': 'm1'}",
    ]
    edge_case_payloads += [
        '{"value_temp": "1.5", "current": true}',
        '{"status": 7, "reason": {"a": [1, null]}}',
    ]
    for topic in [*(topic.name for topic in TOPICS), "Sensor-A", "", "ü/x=1"]:
        messages += [
            (topic, random.choice(_BASE_TIMES[2:4]), payload)
            for payload in edge_case_payloads * 2
        ]
    random.shuffle(messages)
    return [
        (topic, index % 3, index // 3, *rest)
        for index, (topic, *rest) in enumerate(messages)
    ]


def _inspections(random: Random, events: list[tuple]) -> list[tuple]:
    times = [None, *_BASE_TIMES[3:]]
    outcomes = [True, False, False, None]
    inspections = [
        (
            inspection_id,
            event[1],
            event[5],
            random.choice(times),
            random.choice(outcomes),
            None,
        )
        for inspection_id, event in enumerate(random.sample(events, 220))
    ]
    return inspections + inspections[:10]


def _calendar(random: Random) -> list[tuple]:
    windows = []
    for window_id in range(90):
        base_time = random.choice(_BASE_TIMES)
        machine = random.choice(_MACHINES)
        start = base_time + timedelta(seconds=5 * random.randrange(-4, 24))
        end = start + timedelta(seconds=random.choice([5, 10, 10, 30, 0, -5, 8 * 3600]))
        start, end = (
            None if random.random() < 0.05 else bound for bound in (start, end)
        )
        shift_start = base_time + timedelta(hours=random.choice([0, 0, 8]))
        windows.append(
            (
                window_id,
                machine,
                shift_start,
                start,
                end,
                random.choice([9000, 11_000, 0, -1, None]),
            )
        )
    return windows


def _lakehouse() -> dict[str, list[tuple]]:
    base_id = 2**63 - 10

    def build_snapshot(offset: int, parent_offset: int | None, **summary: str) -> dict:
        return {
            "snapshot-id": base_id + offset,
            "parent-snapshot-id": (
                None if parent_offset is None else base_id + parent_offset
            ),
            "timestamp-ms": 1741485600000 + offset,
            "manifest-list": f"list-{offset}",
            "summary": {key.replace("_", "-"): value for key, value in summary.items()}
            or None,
        }

    rollback_metadata = {
        "format-version": 2,
        "properties": {"write.format.default": "orc"},
        "current-snapshot-id": base_id + 4,
        "snapshots": [
            build_snapshot(
                4,
                2,
                operation="append",
                total_records="12",
                total_data_files="1.5",
                added_records="x",
            ),
            build_snapshot(1, 0),
            build_snapshot(3, 2, operation="delete"),
            build_snapshot(
                2,
                1,
                total_records="007",
                **{"flink.job_id": "j", "flink.max_committed_checkpoint_id": "3"},
            ),
        ],
        "snapshot-log": [
            *(
                {"timestamp-ms": n, "snapshot-id": base_id + n}
                for n in (0, 1, 2, 3, 2, 4)
            ),
            {},
        ],
    }
    contents = [
        json.dumps(rollback_metadata, indent=1),
        json.dumps(rollback_metadata)[:-1],
        "",
        "[]",
        "{}",
        "{} trailing",
    ]
    contents += [
        json.dumps({**rollback_metadata, "current-snapshot-id": current_id})
        for current_id in (-1, None, base_id + 2)
    ]
    contents.append(
        json.dumps(
            {
                "properties": None,
                "snapshots": None,
                "snapshot-log": rollback_metadata["snapshot-log"],
            }
        )
    )
    files = [
        (f"s3://warehouse/meta/{index}.json", content)
        for index, content in enumerate(contents)
    ]
    files.append(("file:/elsewhere.json", contents[0]))

    locations = [
        *(location for location, _ in files),
        None,
        "s3://warehouse/lost.json",
    ] * 3
    identifiers = product(
        ("lake", "Lake"), ("n", "N", "é"), ("t", "t_old", "T", "𝒯", "ｔ", "it's")
    )
    entry_types = {"t_old": "VIEW", "T": None}
    entries = [
        (*identifier, location, None, entry_types.get(identifier[2], "TABLE"))
        for identifier, location in zip(identifiers, locations)
    ]

    paths = [
        "n/t/data/a",
        "n/t/data/b/c",
        "n/t/metadata/m",
        "n/t/data",
        "n/t/",
        "n/t",
        "n//x",
        "/t/x",
        "n/t/Data/a",
    ]
    paths += ["n/t_gone/data/a", "é/𝒯/data/", "n/t/x\ny"]
    paths = [*(f"s3://warehouse/{path}" for path in paths), "s3://other/n/t/data/a", ""]
    objects = [
        (path, 1048575 + index % 2, _BASE_TIMES[index % 5])
        for index, path in enumerate(paths)
    ]
    return {
        "catalog_entries": entries,
        "metadata_files": files,
        "warehouse_objects": objects,
    }
