"""Detect each sensor's operating modes with k-means clustering on its two measures only.

Each k-means iteration scans all readings, so the goal is to minimize iterations. Spark first aggregates
the readings into a fixed-size grid, where good initial centroids are cheap to compute. Exact iterations
then run over all readings, for both sensors at once, until convergence. This usually takes one or two.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from stagetrace.functions import named
from stagetrace.functions.statistics import deviation
from stagetrace.operators.frames import block_filter_pushdown, create_literal_df
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables

MODES_SCHEMA = (
    "sensor_type string, mode_no int, center_1 double, center_2 double, readings bigint"
)

# The grid has at most (2 * 48 + 1) ** 2 cells per sensor. Out-of-range values are clamped to the edge cells.
_CELLS_PER_STDDEV = 8
_MAX_CELL_INDEX = 48
_NUM_RESTARTS = 12
_GRID_ITERATIONS = 50
# Maximum distance between a centroid and its cluster mean at convergence, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


class _Centroids(NamedTuple):
    """A sensor's centroids (unscaled, in ascending order) and the per-measure scale used to compute distances."""

    points: list[tuple[float, float]]
    units: tuple[float, float]


def find_modes(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return `k` centroids per sensor with the number of readings assigned to each.

    Sensors with fewer than `k` distinct points are omitted.
    """
    points = readings.select("sensor_type", "value_1", "value_2").where(
        "value_1 IS NOT NULL AND value_2 IS NOT NULL"
    )
    unconverged = _init_centroids(points, k)
    results = []
    for _ in range(_MAX_ITERATIONS):
        if not unconverged:
            return create_literal_df(readings.sparkSession, results, MODES_SCHEMA)
        assignments = _assign_clusters(points, unconverged)
        aggregates = named(
            readings="count(*)", mean="array(avg(value_1), avg(value_2))"
        )
        clusters = sorted(
            assignments.groupBy("sensor_type", "mode_no").agg(*aggregates).collect()
        )
        for sensor in list(unconverged):
            centroids = unconverged.pop(sensor)
            sensor_clusters = [
                cluster for cluster in clusters if cluster.sensor_type == sensor
            ]
            means = [tuple(cluster.mean) for cluster in sensor_clusters]
            if len(sensor_clusters) < k:
                # Reseed an empty cluster with the point farthest from its centroid, unless all distances are zero.
                if farthest_point := _find_farthest_point(assignments, sensor):
                    nonempty_centroids = [
                        centroids.points[cluster.mode_no - 1]
                        for cluster in sensor_clusters
                    ]
                    unconverged[sensor] = centroids._replace(
                        points=sorted([*nonempty_centroids, tuple(farthest_point)])
                    )
            elif (
                np.linalg.norm(
                    np.subtract(means, centroids.points) / centroids.units, axis=1
                ).max()
                > _CONVERGENCE_TOLERANCE
            ):
                unconverged[sensor] = centroids._replace(points=sorted(means))
            else:
                results += [
                    (
                        sensor,
                        row.mode_no,
                        *centroids.points[row.mode_no - 1],
                        row.readings,
                    )
                    for row in sensor_clusters
                ]
    raise RuntimeError(
        f"The operating modes did not settle in {_MAX_ITERATIONS} steps."
    )


def _case_by_sensor(values: Mapping[str, str]) -> str:
    return f"CASE sensor_type {' '.join(f'WHEN {sensor!r} THEN {value}' for sensor, value in values.items())} END"


def _assign_clusters(
    points: DataFrame, centroids_by_sensor: Mapping[str, _Centroids]
) -> DataFrame:
    """Add each point's nearest centroid as `mode_no` and its squared `distance`. Ties go to the lowest `mode_no`."""

    def distances_sql(centroids: _Centroids) -> str:
        scale_x, scale_y = centroids.units
        squared_distances = (
            f"pow((value_1 - {x}D) / {scale_x}D, 2) + pow((value_2 - {y}D) / {scale_y}D, 2)"
            for x, y in centroids.points
        )
        return f"array({', '.join(squared_distances)})"

    with_distances = points.where(
        points.sensor_type.isin(*centroids_by_sensor)
    ).selectExpr(
        "*",
        f"{_case_by_sensor({sensor: distances_sql(centroids) for sensor, centroids in centroids_by_sensor.items()})} AS distances",
    )
    return block_filter_pushdown(with_distances, "distances").selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) AS mode_no",
    )


def _find_farthest_point(assignments: DataFrame, sensor: str) -> Row | None:
    candidates = assignments.where(f"sensor_type = '{sensor}' AND distance > 0")
    return (
        candidates.orderBy("distance", ascending=False)
        .select("value_1", "value_2")
        .first()
    )


def _init_centroids(points: DataFrame, k: int) -> dict[str, _Centroids]:
    stddevs_expr = f"array({deviation('value_1', 'stddev_pop')}, {deviation('value_2', 'stddev_pop')})"
    moments = points.groupBy("sensor_type").agg(
        *named(means="array(avg(value_1), avg(value_2))", spreads=stddevs_expr)
    )
    sensor_stats = {
        row.sensor_type: (row.means, tuple(stddev or 1.0 for stddev in row.spreads))
        for row in moments.collect()
    }
    if not sensor_stats:
        return {}

    def cell_index_sql(axis: int) -> str:
        z_scores = {
            sensor: f"(value_{axis + 1} - {means[axis]}D) / {scales[axis]}D"
            for sensor, (means, scales) in sensor_stats.items()
        }
        return f"least(greatest(floor({_case_by_sensor(z_scores)} * {_CELLS_PER_STDDEV}), -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX})"

    grid = (
        points.groupBy(
            "sensor_type", *named(cell_1=cell_index_sql(0), cell_2=cell_index_sql(1))
        )
        .agg(*named(mean_1="avg(value_1)", mean_2="avg(value_2)", weight="count(*)"))
        .collect()
    )
    initial_centroids = {}
    for sensor, (_, scales) in sensor_stats.items():
        cells = np.array(
            [
                (row.mean_1, row.mean_2, row.weight)
                for row in sorted(grid)
                if row.sensor_type == sensor
            ]
        )
        centroids = _cluster_cells(cells[:, :2] / scales, cells[:, 2], k) * scales
        initial_centroids[sensor] = _Centroids(
            sorted(map(tuple, centroids.tolist())), scales
        )
    return initial_centroids


def _cluster_cells(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means on the grid with seeded restarts and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(0)
    solutions = []
    for _ in range(_NUM_RESTARTS):
        centroids = _init_kmeans_plus_plus(cells, weights, k, rng)
        for _ in range(_GRID_ITERATIONS):
            squared_distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    cells[labels == label], axis=0, weights=weights[labels == label]
                )
        solutions.append((squared_distances.min(axis=1) @ weights, centroids))
    return min(solutions, key=lambda solution: solution[0])[1]


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` initial centroids with k-means++, favouring cells far from those already selected."""
    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * ((cells[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    return np.array(centroids)


@report
def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sensor's readings into three operating modes, ignoring the reported status."""
    return find_modes(PlantTables(spark, data_dir).readings())
