import re
from datetime import date, datetime
from random import Random

import pytest

from stagetrace.functions import clock
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows


def parse_timestamp(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,3})?", text[:23], re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text[:23])
    except ValueError:
        return None


def build_fuzzed_timestamps() -> set[str | None]:
    """Generate test strings by applying a few random edits to valid timestamps."""
    rng = Random(0)
    valid_texts = [
        "2025-03-09T02:30:00.123456",
        "2024-02-29 23:59:59",
        "0001-01-01T00:00:00.5",
        "2025-11-02T01:00:00.12",
    ]
    texts = {
        None,
        "",
        "0000-01-01T00:00:00.000",
        "02025-1-01T00:00:00.000",
        "2025-01-01T00:00:00.UTC",
        *valid_texts,
    }
    suffixes = (".", ".1+1", ".+09", ".12Z", ".1 ", ".12\n", "\n", "+09:00", ".123Z")
    texts |= {f"2025-01-01T10:00:00{suffix}" for suffix in suffixes}
    while len(texts) < 20_000:
        chars = list(rng.choice(valid_texts))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"0123456789-:.TZ+ \n３"]
            )
        texts.add("".join(chars))
    return texts


def test_event_time_parses_only_valid_timestamps_and_truncates_to_milliseconds(spark):
    texts = build_fuzzed_timestamps()
    parsed_df = create_literal_df(spark, zip(texts), "text string").selectExpr(
        "text", clock.event_time("text")
    )
    assert {
        row["text"]: row["time"]
        for row in parsed_df.toDF("text", "time").toArrow().to_pylist()
    } == {text: parse_timestamp(text) for text in texts}


def test_durations_truncate_toward_zero_and_ignore_daylight_saving(spark):
    rows = [
        (
            datetime(2025, 1, 1, 0, 0, 0, 900_000),
            datetime(2025, 1, 1, 0, 0, 5, 100_000),
        ),
        (
            datetime(2025, 1, 1, 0, 0, 5, 100_000),
            datetime(2025, 1, 1, 0, 0, 0, 900_000),
        ),
        (datetime(2025, 3, 9, 1, 59, 59), datetime(2025, 3, 9, 2, 0, 1)),
    ]
    intervals_df = create_literal_df(spark, rows, "a timestamp_ntz, b timestamp_ntz")
    durations_df = intervals_df.selectExpr(
        clock.seconds_between("a", "b"), clock.millis_between("a", "b")
    )
    assert_same_rows(durations_df, [(4, 4200), (-4, -4200), (2, 2000)])


def test_wire_time_always_has_six_fractional_digits(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 2, 3, 7, 5, 9, 120_000),
        datetime(987, 1, 1),
        None,
    ]
    formatted_df = create_literal_df(
        spark, zip(timestamps), "time timestamp_ntz"
    ).selectExpr(clock.wire_time("time"))
    assert_same_rows(
        formatted_df,
        [(ts and ts.isoformat(timespec="microseconds"),) for ts in timestamps],
    )


def test_truncate_to_grain_returns_period_start(spark):
    timestamp = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 58, 500_000))
    period_starts = (
        spark.range(1)
        .selectExpr(
            *(clock.truncate_to_grain(timestamp, grain) for grain in clock.GRAINS)
        )
        .first()
    )
    assert dict(zip(clock.GRAINS, period_starts)) == {
        "second": datetime(1969, 12, 31, 23, 59, 58),
        "minute": datetime(1969, 12, 31, 23, 59),
        "hour": datetime(1969, 12, 31, 23),
        "day": date(1969, 12, 31),
        "week": date(1969, 12, 29),
        "month": date(1969, 12, 1),
        "quarter": date(1969, 10, 1),
        "year": date(1969, 1, 1),
    }
    with pytest.raises(ValueError, match="fortnight"):
        clock.truncate_to_grain(timestamp, "fortnight")
