"""Test approximations and ML jobs against brute-force results or on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from stagetrace.crosscheck import build_duckdb_sql
from stagetrace.functions.statistics import correlation, deviation
from stagetrace.learning.conditions import (
    CONDITION_FEATURES,
    find_similar,
    score_anomalies,
)
from stagetrace.learning.modes import find_modes
from stagetrace.learning.patterns import pre_stop_pattern_discovery
from stagetrace.learning.risk import TRAINING_CUTOFF, predict_defects, predict_stops
from stagetrace.learning.status import KNOWN_STATUSES, infer_statuses
from stagetrace.model import PRODUCT_KEY
from stagetrace.operators import neighbours
from stagetrace.operators.frames import create_literal_df
from stagetrace.operators.neighbours import find_nearest_neighbours
from stagetrace.plans.drift import cusum_control_chart
from stagetrace.plans.flow import approx_distinct_products
from stagetrace.plans.products import first_stage_summaries, product_summary
from stagetrace.plans.quality import with_verdicts
from stagetrace.plans.signals import approx_sensor_quantiles
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint
from tests.awkward_plant import write_tables
from tests.compare import assert_same_rows, connect_duckdb

IS_HELD_OUT = f"TIMESTAMP_NTZ '{TRAINING_CUTOFF}' <="

on_both_plants = pytest.mark.parametrize("plant", ["large", "awkward"], indirect=True)


@pytest.fixture
def plant(request, spark, data_root, awkward_dir):
    """Return a dataset large enough for training. Tests marked `on_both_plants` also run on the edge-case dataset."""
    use_edge_cases = getattr(request, "param", None) == "awkward"
    return PlantTables(spark, awkward_dir if use_edge_cases else f"{data_root}/sf0.1")


@cache
def summary_of(plant: PlantTables):
    return checkpoint(product_summary(plant.spark, plant.data_dir))


@pytest.fixture
def summary(plant):
    return summary_of(plant)


def area_under_curve(scores, labels) -> float:
    labels = np.asarray(labels, bool)
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_defect_risk_auc_and_calibration_on_holdout(plant, summary):
    risks_df = predict_defects(summary, plant.inspections(), TRAINING_CUTOFF)
    holdout_df = summary.where(f"{IS_HELD_OUT} process_1_start")
    assert risks_df.where("defect_risk BETWEEN 0 AND 1").count() == holdout_df.count()
    scores, labels = zip(
        *with_verdicts(risks_df, plant.inspections())
        .select("defect_risk", "defective")
        .collect()
    )
    assert area_under_curve(scores, labels) >= 0.74
    assert abs(mean(scores) - mean(labels)) <= 0.03

    training_inspections_df = plant.inspections().join(
        holdout_df, list(PRODUCT_KEY), "left_anti"
    )
    assert_same_rows(
        predict_defects(summary, training_inspections_df, TRAINING_CUTOFF), risks_df
    )


def test_defect_risk_is_constant_with_single_class_labels(plant, summary):
    risks_df = predict_defects(
        summary, plant.inspections().where("NOT is_defective"), TRAINING_CUTOFF
    )
    ((risk,),) = risks_df.select("defect_risk").distinct().collect()
    assert 0 < risk < 0.01


def test_stop_risk_auc_on_holdout_without_data_leakage(spark, plant):
    stages_df = checkpoint(first_stage_summaries(spark, plant.data_dir))
    predictions = predict_stops(stages_df, TRAINING_CUTOFF).collect()
    labels = dict(
        stages_df.selectExpr(
            "struct(serial_no, equipment_id)",
            "lead(has_reason) OVER (PARTITION BY equipment_id ORDER BY process_start, serial_no)",
        ).collect()
    )
    labelled_scores = [
        (row.stop_risk, labels[row[:2]])
        for row in predictions
        if labels[row[:2]] is not None
    ]
    assert area_under_curve(*zip(*labelled_scores)) >= 0.72

    truncated_df = predict_stops(
        stages_df.where("process_start < TIMESTAMP_NTZ '2025-10-01'"), TRAINING_CUTOFF
    )
    assert_same_rows(
        truncated_df, [row for row in predictions if row.process_start.month < 10]
    )


def test_status_is_inferred_from_measures_alone(plant):
    inferred_df = infer_statuses(plant.readings(), TRAINING_CUTOFF)
    known_df = inferred_df.where(f"reported_status IN {KNOWN_STATUSES}")
    accuracy = dict(
        known_df.groupBy("sensor_type")
        .agg(expr("avg(int(reported_status = inferred_status))"))
        .collect()
    )
    assert accuracy["A"] >= 0.93 and accuracy["B"] >= 0.89

    masked_df = plant.readings().withColumn(
        "status", expr(f"IF({IS_HELD_OUT} sensor_time, 'IDLE', status)")
    )
    masked_inferred_df = infer_statuses(masked_df, TRAINING_CUTOFF)
    assert (
        masked_inferred_df.drop("reported_status")
        .exceptAll(inferred_df.drop("reported_status"))
        .isEmpty()
    )

    untrained_df = infer_statuses(
        plant.readings().where(f"{IS_HELD_OUT} sensor_time"), TRAINING_CUTOFF
    )
    assert_same_rows(untrained_df.select("inferred_status").distinct(), [("RUNNING",)])


@pytest.mark.parametrize("plant", ["awkward"], indirect=True)
def test_models_score_every_eligible_edge_case_row(spark, plant, summary):
    holdout_df = summary.where(f"{IS_HELD_OUT} process_1_start").select(*PRODUCT_KEY)
    defects_df = predict_defects(summary, plant.inspections(), TRAINING_CUTOFF).where(
        "defect_risk BETWEEN 0 AND 1"
    )
    assert_same_rows(defects_df.select(*PRODUCT_KEY), holdout_df)

    stops_df = predict_stops(
        first_stage_summaries(spark, plant.data_dir), TRAINING_CUTOFF
    ).where("stop_risk BETWEEN 0 AND 1")
    assert_same_rows(
        stops_df.select(*PRODUCT_KEY), holdout_df.where("equipment_id IS NOT NULL")
    )

    statuses_df = infer_statuses(plant.readings(), TRAINING_CUTOFF).where(
        f"inferred_status IN {KNOWN_STATUSES}"
    )
    expected = [
        (row.sensor_type, row.msg_id, row.status)
        for row in plant.readings()
        .dropna(subset=["sensor_time", "value_1", "value_2"])
        .collect()
        if row.status not in KNOWN_STATUSES or row.sensor_time.date() >= TRAINING_CUTOFF
    ]
    assert_same_rows(statuses_df.drop("inferred_status"), expected)


def assert_centroids_converged(modes: list, points: np.ndarray) -> float:
    """Assert that one sensor's centroids have converged, and return the mean squared standardized distance."""
    centroids = np.array([(mode.center_1, mode.center_2) for mode in sorted(modes)])
    scales = np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    squared_distances = (((points[:, None] - centroids) / scales) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert centroids.tolist() == sorted(centroids.tolist()) and len(centroids) == 3
    assert [mode.readings for mode in sorted(modes)] == np.bincount(
        assignments
    ).tolist()
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(
                (points[assignments == cluster_id].mean(axis=0) - centroid) / scales
            )
            <= 0.02
        )
    return squared_distances.min(axis=1).mean()


@on_both_plants
def test_operating_modes(plant):
    modes = find_modes(plant.readings()).collect()
    readings = (
        plant.readings()
        .select("sensor_type", "value_1", "value_2")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    for sensor, sensor_readings in readings.groupby("sensor_type"):
        sensor_modes = [mode for mode in modes if mode.sensor_type == sensor]
        assert (
            assert_centroids_converged(
                sensor_modes, sensor_readings[["value_1", "value_2"]].to_numpy()
            )
            < 1
        )


def test_operating_modes_with_few_distinct_points(spark):
    points = [(0.0, 5.0)] * 5 + [(0.001, 5.0), (1000.0, 5.0)]
    rows = [
        *(("A", *point) for point in points),
        ("B", 0.1, 0.7),
        ("B", 1.0, None),
        *[("B", 0.3, 0.1)] * 7,
    ]
    modes = find_modes(
        create_literal_df(
            spark, rows, "sensor_type string, value_1 double, value_2 double"
        )
    ).collect()
    assert_centroids_converged(modes, np.array(points))


def test_operating_modes_when_two_outliers_dominate_variance(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(5000, 2)), [[1e7, 0], [0, -1e7]]]
    )
    rows = [("A", *point) for point in points]
    modes = find_modes(
        create_literal_df(
            spark, rows, "sensor_type string, value_1 double, value_2 double"
        )
    ).collect()
    assert assert_centroids_converged(modes, points) < 1


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    constant_df = spark.range(0, 98, numPartitions=2).selectExpr("id", "1.0D AS level")
    assert_same_rows(
        constant_df.selectExpr(deviation("level") + " = 0", correlation("level", "id")),
        [(True, None)],
    )


@on_both_plants
def test_anomaly_scores_match_squared_mahalanobis_distance(summary):
    products = summary.dropna(subset=CONDITION_FEATURES).toArrow().to_pandas()
    vectors = products[list(CONDITION_FEATURES)].to_numpy()
    baseline = vectors[~products.has_disturbance]
    scores = [None] * len(products)
    if len(baseline) >= 5:
        centred = vectors - baseline.mean(axis=0)
        scores = (
            (centred @ np.linalg.inv(np.cov(baseline.T)) * centred).sum(axis=1).tolist()
        )
    expected = zip(
        products.serial_no, products.equipment_id, products.has_disturbance, scores
    )
    assert_same_rows(score_anomalies(summary), expected)


@pytest.mark.parametrize("current", ["0.1D", "2 * avg_temp_a - avg_pressure_b"])
def test_anomaly_scores_are_null_for_singular_covariance(summary, current):
    scores_df = score_anomalies(summary.withColumn("avg_current_b", expr(current)))
    assert_same_rows(scores_df.select("anomaly_score").distinct(), [(None,)])


def assert_exact_neighbours(
    actual: dict, vectors: dict, query_ids: set, count: int
) -> None:
    """Compare with a brute-force search. `actual` maps each query ID to (neighbour, distance) pairs, nearest first."""
    assert set(actual) == query_ids
    matrix = np.array(list(vectors.values()))
    for query_id, nearest in actual.items():
        neighbour_ids, distances = zip(*nearest)
        assert query_id not in neighbour_ids and len(set(neighbour_ids)) == len(
            neighbour_ids
        )
        assert distances == pytest.approx(
            np.sort(np.linalg.norm(matrix - vectors[query_id], axis=1))[1 : count + 1]
        )
        assert distances == pytest.approx(
            [np.linalg.norm(vectors[key] - vectors[query_id]) for key in neighbour_ids]
        )


@pytest.mark.parametrize("size", [3, 3000])
def test_nearest_neighbours_are_exact_with_duplicates_clusters_and_outliers(
    spark, size
):
    rng = np.random.default_rng(0)
    scales = rng.choice(
        [0, 1e-6, 1, 1, 300], size=(size, 1), p=[0.33, 0.2, 0.2, 0.26, 0.01]
    )
    vectors = dict(enumerate(rng.normal(size=(size, 3)) * scales))
    df = create_literal_df(
        spark,
        [(n, *vec) for n, vec in vectors.items()],
        "n int, x double, y double, z double",
    )
    actual = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(
            df, ["n"], ["x", "y", "z"], "n % 4 = 0", count=5
        ).collect()
    ):
        actual[row.n].append((row.neighbour.n, row.distance))
    assert_exact_neighbours(actual, vectors, set(range(0, size, 4)), count=5)


def test_candidate_pairs_are_pruned_for_distant_outlier(spark):
    vectors = np.vstack(
        [[500.0, -300.0], np.random.default_rng(0).normal(size=(20_000, 2))]
    )
    df = create_literal_df(
        spark, [(n, *vec) for n, vec in enumerate(vectors)], "n int, x double, y double"
    )
    points_df = df.selectExpr("struct(n) AS id", "struct(x, y) AS at", "n = 0 AS asks")
    radius_df = checkpoint(neighbours._with_search_radius(points_df, ["x", "y"], 5))
    distances = sorted(
        row.distance
        for row in neighbours._generate_candidate_pairs(
            radius_df, ["x", "y"], 5
        ).collect()
    )
    assert distances[:6] == pytest.approx(
        np.sort(np.linalg.norm(vectors - vectors[0], axis=1))[:6]
    )
    assert len(distances) < 3000


@on_both_plants
def test_similar_products(plant, summary):
    products = with_verdicts(
        summary.dropna(subset=CONDITION_FEATURES), plant.inspections(), "left"
    ).collect()
    matrix = np.array(
        [[product[feature] for feature in CONDITION_FEATURES] for product in products]
    )
    vectors = dict(
        zip((product[:2] for product in products), matrix / matrix.std(axis=0))
    )
    actual = defaultdict(list)
    for row in find_similar(summary, plant.inspections()).orderBy("row_no").collect():
        actual[row[:2]].append((row[3:5], row.distance))
    assert_exact_neighbours(
        actual,
        vectors,
        {product[:2] for product in products if product.defective},
        count=5,
    )


def test_discovers_injected_pre_stop_pattern(spark, tmp_path):
    """Every fifth stage has a stop, and the temperature rises only before those stages."""
    events, readings = [], []
    for i in range(50):
        start = pd.Timestamp("2025-01-01") + timedelta(minutes=i)
        reason = "OVERHEAT" if i % 5 == 0 else None
        for event_type in ("start", "end"):
            events.append(
                (
                    0,
                    f"SN{i}",
                    "process_1",
                    event_type,
                    start.isoformat(),
                    "m1",
                    reason,
                    None,
                )
            )
        for seconds, temp in zip(
            (40, 24, 8), (25.0, 30.0, 35.0) if reason else (30.0, 30.0, 30.0)
        ):
            time = start - timedelta(seconds=seconds)
            readings.append(
                (0, "A", time.isoformat(), temp, None, "m1", "RUNNING", None)
            )
    data_dir = write_tables(
        tmp_path, {"process_events_raw": events, "sensor_a_raw": readings}
    )
    assert_same_rows(
        pre_stop_pattern_discovery(spark, data_dir).drop("z_score"),
        [
            (1, "low normal high", None, 10, 10, 1.0, 5.0),
            (2, "low normal high", "silent silent silent", 10, 10, 1.0, 5.0),
        ],
    )


@on_both_plants
def test_approx_quantiles_are_within_rank_tolerance(spark, plant):
    values_sql = build_duckdb_sql("measure_values")
    sorted_values_sql = f"SELECT equipment_id, measure, status, list(v ORDER BY v) FROM ({values_sql}) GROUP BY ALL"
    groups = {
        row[:3]: row[3]
        for row in connect_duckdb(plant.data_dir).sql(sorted_values_sql).fetchall()
    }
    estimates = approx_sensor_quantiles(spark, plant.data_dir).collect()
    assert {row[:3]: row.value_count for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:3]]
        tolerance = 0.002 * len(values) + 1
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            first_rank = bisect_left(values, estimate) + 1
            last_rank = bisect_right(values, estimate)
            assert (
                first_rank <= last_rank
                and first_rank - tolerance
                <= quantile * len(values)
                <= last_rank + tolerance
            )


@on_both_plants
def test_approx_distinct_counts_are_within_tolerance(spark, plant):
    serials_per_day = connect_duckdb(plant.data_dir).sql(
        f"SELECT event_time::DATE, list(serial_no) FROM ({build_duckdb_sql('plant_events')}) "
        "WHERE serial_no IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"
    )
    days = dict(serials_per_day.fetchall())
    estimates = approx_distinct_products(spark, plant.data_dir).collect()
    assert {row.event_date: row.event_count for row in estimates} == {
        day: len(days[day]) for day in days
    }
    for row in estimates:
        for estimate, lookback in (
            (row.serials_day, 1),
            (row.serials_30_days, 30),
            (row.serials_to_date, 10**6),
        ):
            exact = len(
                {
                    serial
                    for day in days
                    if 0 <= (row.event_date - day).days < lookback
                    for serial in days[day]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
