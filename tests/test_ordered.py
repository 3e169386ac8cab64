from datetime import datetime, timedelta
from random import Random
from statistics import median as true_median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lag, lead, sort_array, struct

from stagetrace.functions import named
from stagetrace.operators import ordered
from stagetrace.operators.frames import broadcast_if_small, create_literal_df
from stagetrace.operators.ordered import OrderedGroups
from stagetrace.operators.probes import sample_rows
from stagetrace.operators.quantiles import median, percentile, rank_values
from stagetrace.operators.spans import merge_spans
from tests.compare import assert_same_rows, executed_plan

ORDER = ["label", "time", "level", "id"]


@pytest.fixture
def rows(spark):
    """Return skewed rows (50% hot key, 25% null key) whose sort columns have nulls, ties and special characters."""
    return spark.range(12_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 300) END AS key",
        r"""array(NULL, '', 'a"\\', 'ｔ', '𝒯')[pmod(hash(id, 1), 5)] AS label""",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' + INTERVAL '0.000001' SECOND * pmod(hash(id, 2), 3) AS time",
        "pmod(hash(id, 3), 4) / 3 AS level",
        "nullif(hash(id, 4) % 50, 7) AS value",
    )


@pytest.mark.parametrize(
    ("keys", "chunks"), [(["key"], 1), (["key"], 13), (["key"], 600), ([], 9)]
)
def test_scans_match_window_functions_regardless_of_chunk_boundaries(
    rows, keys, chunks
):
    groups = OrderedGroups.of(rows, keys, ORDER, chunks).with_previous()
    scanned = groups.scan(
        so_far=ordered.running_sum("value"),
        before=ordered.preceding_sum("value"),
        total=ordered.group_sum("value"),
        highest=ordered.preceding_max("value + id"),
    ).scan(lowest=ordered.running_min("so_far"))

    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        lag(struct(*ORDER)).over(window),
        F.sum("value").over(window).alias("so_far"),
        F.sum("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy(*keys)),
        expr("max(value + id)").over(preceding_window),
    ).withColumn("lowest", F.min("so_far").over(window))
    assert_same_rows(scanned.rows, expected_df)


def test_sliding_window_includes_rows_across_block_boundaries(rows):
    def build_columns(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-9, 0)),
            "later": lead("id", 2).over(window),
        }

    actual_df = OrderedGroups.of(rows, ["key"], ORDER).slide(
        before=9, after=2, columns=build_columns
    )
    assert_same_rows(
        actual_df,
        rows.withColumns(build_columns(Window.partitionBy("key").orderBy(*ORDER))),
    )


def test_rows_with_same_key_and_time_are_split_evenly(spark):
    skewed_df = spark.range(50_000).selectExpr("'hot' AS key", "0 AS time", "id")
    chunk_sizes_df = (
        OrderedGroups.of(skewed_df, ["key"], ["time", "id"], chunks=20)
        ._chunked.groupBy("_chunk")
        .count()
    )
    assert max(size for _, size in chunk_sizes_df.collect()) < 50_000 / 10


def test_chained_scans_read_source_once_despite_filter_and_projection(rows):
    groups = OrderedGroups.of(rows, ["key"], ORDER, chunks=13).with_previous()
    scanned = groups.scan(steps=ordered.running_sum("id - previous.id")).scan(
        lowest=ordered.running_min("steps")
    )
    assert (
        executed_plan(scanned.rows.where("key = 'hot'").select("lowest")).count(
            "Range (0, 12000"
        )
        == 1
    )


def test_sampling_is_uniform_within_and_across_skewed_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=1).union(
        spark.range(90_000, 100_000, numPartitions=20)
    )
    decile_counts = (
        sample_rows(skewed_df, 1000).groupBy(expr("id div 10000")).count().collect()
    )
    assert len(decile_counts) == 10 and all(
        60 < size < 140 for _, size in decile_counts
    )
    assert sample_rows(spark.range(7), 1000).count() == 7
    assert sample_rows(spark.range(0), 1000).isEmpty()


def test_exact_quantiles(rows):
    non_null_df = rows.where("value IS NOT NULL")
    ranked_df = rank_values(
        non_null_df.groupBy("key", "value").count(), ["key"], "value", weight="count"
    )
    actual_df = ranked_df.groupBy("key").agg(
        *named(middle=median("value"), p90=percentile("value", 90))
    )
    groups = non_null_df.groupBy("key").agg(sort_array(collect_list("value"))).collect()
    assert_same_rows(
        actual_df,
        [
            (k, float(true_median(vals)), vals[-(-9 * len(vals) // 10) - 1])
            for k, vals in groups
        ],
    )


def test_merge_spans(spark):
    rng = Random(0)
    starts = sorted(
        datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(4000))
        for _ in range(500)
    )
    spans = [
        (start, start + timedelta(seconds=rng.choice([0, 1, 2, 3, 40])))
        for start in starts
    ]
    expected = []
    for start, end in spans:
        if expected and start - expected[-1][1] <= timedelta(seconds=2):
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    spans_df = create_literal_df(
        spark, spans, "first timestamp_ntz, last timestamp_ntz"
    )
    assert_same_rows(
        merge_spans(spans_df, [], "first", "last", gap_ms=2000, parts="count(*)"),
        expected,
    )


def test_broadcasts_only_when_measured_size_is_within_limit(rows):
    assert broadcast_if_small(rows) is not rows
    assert broadcast_if_small(rows, limit_bytes=100_000) is rows
