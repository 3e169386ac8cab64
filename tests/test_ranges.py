from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import pytest

from stagetrace.functions.clock import from_epoch_millis
from stagetrace.operators.frames import create_literal_df
from stagetrace.operators.ranges import POINT_COUNT, RangeJoin, RangeAggregate
from tests.compare import assert_same_rows, executed_plan

MATCH = RangeJoin(("key",), "first", "last", at="time")
TOTALS = {
    "points": POINT_COUNT,
    "total": RangeAggregate("sum", "point_no"),
    "peak": RangeAggregate("max", "point_no"),
}


def build_rows() -> tuple[list[tuple], list[tuple]]:
    """Generate spans from zero length to millennia, and points on or near span and cell boundaries."""
    rng = Random(0)

    def generate_timestamp() -> datetime | None:
        boundary_ms = rng.choice([-1, 1]) * rng.randrange(3) * 2 ** rng.randrange(45)
        timestamp = datetime(1970, 1, 1) + timedelta(
            milliseconds=boundary_ms + rng.randint(-1, 1)
        )
        return None if rng.random() < 0.02 else timestamp

    keys = ["busy"] * 6 + ["quiet", None]
    spans = [
        (span_no, rng.choice(keys), generate_timestamp(), generate_timestamp())
        for span_no in range(150)
    ]
    spans.append((150, "quiet", datetime(1, 1, 2), datetime(9999, 12, 30)))
    return spans, [
        (point_no, rng.choice(keys), generate_timestamp()) for point_no in range(700)
    ]


SPANS, POINTS = build_rows()
EXPECTED_POINTS_BY_SPAN = {
    span_no: [
        point_no
        for point_no, point_key, time in POINTS
        if None not in (key, start, end, time)
        and key == point_key
        and start <= time <= end
    ]
    for span_no, key, start, end in SPANS
}


@pytest.fixture
def frames(spark):
    return (
        create_literal_df(
            spark,
            SPANS,
            "span_no int, key string, first timestamp_ntz, last timestamp_ntz",
        ),
        create_literal_df(
            spark, POINTS, "point_no int, key string, time timestamp_ntz"
        ),
    )


@pytest.mark.parametrize("cell_bits", [1, 14])
def test_pairs_match_naive_range_join(frames, cell_bits):
    pairs_df = (
        replace(MATCH, cell_bits=cell_bits).pairs(*frames).select("span_no", "point_no")
    )
    assert_same_rows(
        pairs_df,
        [
            (span, point)
            for span, points in EXPECTED_POINTS_BY_SPAN.items()
            for point in points
        ],
    )


@pytest.mark.parametrize(("cell_bits", "crowd"), [(14, 1000), (14, 30), (5, 0)])
def test_totals_match_with_and_without_preaggregation(frames, cell_bits, crowd):
    totals_df = (
        replace(MATCH, cell_bits=cell_bits, crowd=crowd)
        .totals(*frames, TOTALS)
        .select("span_no", *TOTALS)
    )
    expected = [
        (span, *((len(ids), sum(ids), max(ids)) if ids else [None] * 3))
        for span, ids in EXPECTED_POINTS_BY_SPAN.items()
    ]
    assert_same_rows(totals_df, expected)


def test_outside_returns_unmatched_points(frames):
    spans_df, points_df = frames
    matched = {point for span in range(6) for point in EXPECTED_POINTS_BY_SPAN[span]}
    expected = [(point_no,) for point_no, *_ in POINTS if point_no not in matched]
    assert 0 < len(matched) < 500
    assert_same_rows(
        MATCH.outside(spans_df.where("span_no < 6"), points_df).select("point_no"),
        expected,
    )


def test_totals_avoid_join_explosion_on_hot_key(spark):
    """Joining these spans and points would produce two billion pairs, far too many to process in a test."""
    count = 40_000
    spans_df = spark.range(count).selectExpr(
        "'busy' AS key",
        f"{from_epoch_millis('id')} AS first",
        f"{from_epoch_millis('id + 49999')} AS last",
    )
    points_df = spark.range(100_000).selectExpr(
        "'busy' AS key", f"{from_epoch_millis('id')} AS time"
    )
    assert_same_rows(
        MATCH.totals(spans_df, points_df, {"points": POINT_COUNT})
        .groupBy("points")
        .count(),
        [(50_000, count)],
    )


def test_direct_and_preaggregated_totals_share_one_scan_of_points(spark):
    spans_df = spark.range(2).selectExpr(
        "'busy' AS key",
        f"{from_epoch_millis('id')} AS first",
        f"{from_epoch_millis('5000 + id * 995000')} AS last",
    )
    points_df = spark.range(2000).selectExpr(
        "'busy' AS key", f"{from_epoch_millis('id * 1000')} AS time"
    )
    totals_df = MATCH.totals(spans_df, points_df, {"points": POINT_COUNT}).select(
        "points"
    )
    assert executed_plan(totals_df).count("Range (0, 2000") == 1
    assert_same_rows(totals_df, [(6,), (1000,)])


def test_skew_join_splits_cell_with_many_duplicate_timestamps(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    spans_df = session.range(0, 10_000_000, 10_000).selectExpr(
        "'busy' AS key",
        f"{from_epoch_millis('id')} AS first",
        f"{from_epoch_millis('id + 99')} AS last",
    )
    points_df = session.range(100_000).selectExpr(
        "'busy' AS key",
        f"{from_epoch_millis('IF(id < 1000, id * 10000, 0)')} AS time",
        "id AS point_no",
    )
    totals_df = MATCH.totals(spans_df, points_df, TOTALS)
    assert max(row.points for row in totals_df.collect()) == 99_001
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out
