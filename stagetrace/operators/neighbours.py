"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

Points are first sorted along a Z-order curve. Nearby points on the curve give an upper bound on the
distance to a query point's true neighbours. Only grid cells within that radius are searched, on a grid
whose cell width is about the radius: fine in dense regions and coarse in sparse ones. Dense cells,
such as those within an outlier's large radius, are subdivided instead of being searched directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
)

from stagetrace.functions import named
from stagetrace.operators.frames import union_all
from stagetrace.operators.ordered import OrderedGroups
from stagetrace.storage.scratch import checkpoint

_Z_ORDER_BITS = 48
_Z_ORDER_CANDIDATE_FACTOR = 3
_FINEST_LEVEL = -30
_MAX_POINTS_PER_CELL = 256
_LEVELS_PER_STEP = 2
_MAX_SKIPPED_CELLS = 100_000
_ROUNDING_SAFETY_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    df: DataFrame,
    id_columns: Sequence[str],
    axes: Sequence[str],
    query_filter: str,
    count: int,
) -> DataFrame:
    """Find the `count` nearest other points, by Euclidean distance, for each point matching `query_filter`.

    `id_columns` uniquely identify a point. `axes` must be non-null and should have roughly unit scale. The result
    has `id_columns`, `row_no` (1 for the nearest), a `neighbour` struct with the neighbour's IDs, and `distance`.
    """
    ids_sql = ", ".join(id_columns)
    points = df.selectExpr(
        f"struct({ids_sql}) AS id",
        f"struct({', '.join(axes)}) AS at",
        f"{query_filter} AS asks",
    )
    return (
        _generate_candidate_pairs(
            checkpoint(_with_search_radius(points, axes, count)), axes, count
        )
        .where("distance <= radius AND id <> neighbour")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS row_no",
        )
        .where(f"row_no <= {count}")
        .select("id.*", "row_no", "neighbour", "distance")
    )


def _generate_candidate_pairs(
    points: DataFrame, axes: Sequence[str], count: int
) -> DataFrame:
    """Pair each query point with the points in the cells its radius intersects, subdividing dense cells first."""
    cell_key = ["level", *(f"cell_{axis}" for axis in axes)]
    reference_points = points.where("NOT is_spare").selectExpr(
        "id AS neighbour", "at AS other"
    )
    query_cells = _explode_cells_in_radius(points.where("asks"), axes)
    bbox_aggs = {
        f"{agg}_{axis}": f"{agg}(other.{axis})"
        for agg in ("min", "max")
        for axis in axes
    }
    is_dense = f"points > {_MAX_POINTS_PER_CELL + count} AND level > {_FINEST_LEVEL}"
    search_dfs = [query_cells.limit(0)]
    skipped_dfs = []
    all_levels = set()
    # Levels are base-2 exponents, so there are few enough to collect.
    while levels := [
        row.level for row in query_cells.select("level").distinct().collect()
    ]:
        cell_stats = (
            _assign_grid_cells(reference_points, axes, levels)
            .groupBy(cell_key)
            .agg(*named(points="count(*)", **bbox_aggs))
        )
        dense_cells = checkpoint(cell_stats.where(is_dense))
        joined_df = checkpoint(query_cells.join(dense_cells, cell_key, "left"))
        search_dfs.append(joined_df.where("points IS NULL").select(query_cells.columns))
        skipped_dfs.append(dense_cells)
        all_levels.update(levels)
        query_cells = _refine_dense_cells(joined_df.where("points IS NOT NULL"), axes)

    candidates = _assign_grid_cells(reference_points, axes, sorted(all_levels) or [0])
    if skipped_dfs:
        # Dense cells are never searched. Drop the densest before the shuffle to avoid skewed partitions.
        densest_cells = (
            union_all(skipped_dfs)
            .select("points", *cell_key)
            .distinct()
            .orderBy(desc("points"))
        )
        candidates = candidates.join(
            broadcast(densest_cells.limit(_MAX_SKIPPED_CELLS)), cell_key, "left_anti"
        )
    pairs = union_all(search_dfs).join(candidates, cell_key)
    return pairs.selectExpr(
        "id",
        "neighbour",
        "radius",
        f"{_euclidean_distance_sql('at', 'other', axes)} AS distance",
    )


def _assign_grid_cells(
    reference_points: DataFrame, axes: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    exploded_df = reference_points.withColumn("level", explode(lit(levels)))
    return exploded_df.selectExpr(
        "*", *(f"floor(other.{axis} / pow(2, level)) AS cell_{axis}" for axis in axes)
    )


def _refine_dense_cells(dense_cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replace each dense cell with finer cells that intersect both the query radius and its points' bounding box.

    A dense cell contains enough neighbours, so the radius is first capped at the smallest distance to a box's
    farthest corner.
    """
    max_distance_sq = " + ".join(
        f"pow(greatest(max_{axis} - at.{axis}, at.{axis} - min_{axis}), 2)"
        for axis in axes
    )
    bbox_widths = ", ".join(f"max_{axis} - min_{axis}" for axis in axes)
    bbox_level = f"least(level, int(ceil(log2(greatest({bbox_widths}, pow(2, {_FINEST_LEVEL}))))))"
    updates = {
        "radius": f"least(radius, min(sqrt({max_distance_sq})) OVER (PARTITION BY id) * {_ROUNDING_SAFETY_FACTOR}D)",
        "level": f"greatest({bbox_level} - {_LEVELS_PER_STEP}, {_FINEST_LEVEL})",
    }
    return _explode_cells_in_radius(
        dense_cells.withColumns({name: expr(sql) for name, sql in updates.items()}),
        axes,
        boxed=True,
    )


def _euclidean_distance_sql(left: str, right: str, axes: Sequence[str]) -> str:
    squared_diffs = (
        f"({left}.{axis} - {right}.{axis}) * ({left}.{axis} - {right}.{axis})"
        for axis in axes
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _with_z_order(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add the Z-order value `curve`, scaling each axis to give its interquartile range the highest resolution."""
    bits_per_axis = _Z_ORDER_BITS // len(axes)
    quartiles_df = points.selectExpr(
        *(f"percentile_approx(at.{axis}, array(0.25, 0.5, 0.75), 100)" for axis in axes)
    )
    quantized_exprs = []
    for axis, quartiles in zip(axes, quartiles_df.first()):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        normalized = (
            f"atan((at.{axis} - {median}D) / {2 * (q3 - q1) or 1.0}D) / pi() + 0.5"
        )
        quantized_exprs.append(
            f"bigint(({normalized}) * {2**bits_per_axis - 1}) AS step_{axis}"
        )
    interleaved = " + ".join(
        f"shiftleft(step_{axis} & {2**bit}, {bit * (len(axes) - 1) + axis_index})"
        for axis_index, axis in enumerate(axes)
        for bit in range(bits_per_axis)
    )
    return points.selectExpr("*", *quantized_exprs).selectExpr(
        *points.columns, f"{interleaved} AS curve"
    )


def _with_search_radius(
    points: DataFrame, axes: Sequence[str], count: int
) -> DataFrame:
    """Add a `radius` guaranteed to contain each query point's neighbours, and the matching grid `level`.

    Among points with identical coordinates, `count` + 1 suffice for any query. The rest are flagged `is_spare`.
    """
    half_window = _Z_ORDER_CANDIDATE_FACTOR * count

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": collect_list("at").over(
                window.rowsBetween(-half_window, half_window)
            ),
            "is_spare": lag("at", count + 1).over(window).eqNullSafe(col("at")),
        }

    z_ordered = OrderedGroups.of(_with_z_order(points, axes), [], ["curve", "at", "id"])
    # Index 0 of the sorted distances is the point's distance to itself.
    distances = f"sort_array(transform(around, other -> {_euclidean_distance_sql('at', 'other', axes)}))"
    return z_ordered.slide(half_window, half_window, build_window_columns).selectExpr(
        *points.columns,
        "is_spare",
        f"IF(asks, get({distances}, least({count}, size(around) - 1)) * {_ROUNDING_SAFETY_FACTOR}D, NULL) AS radius",
        f"int(ceil(log2(greatest(radius, pow(2, {_FINEST_LEVEL}))))) AS level",
    )


def _explode_cells_in_radius(
    query_points: DataFrame, axes: Sequence[str], boxed: bool = False
) -> DataFrame:
    """Return one row per query point and grid cell, at the point's level, that its search radius intersects.

    If `boxed` is set, only cells that overlap the row's bounding box are included.
    """
    cells = query_points.selectExpr("*", "pow(2, level) AS width").drop(
        *(f"cell_{axis}" for axis in axes)
    )
    squared_gaps = []
    for axis in axes:
        low = f"(at.{axis} - radius)"
        high = f"(at.{axis} + radius)"
        if boxed:
            low = f"greatest({low}, min_{axis})"
            high = f"least({high}, max_{axis})"
        cell_range = f"IF({low} <= {high}, sequence(floor({low} / width), floor({high} / width)), NULL)"
        cells = cells.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
        squared_gaps.append(
            f"pow(greatest(0, cell_{axis} * width - at.{axis}, at.{axis} - (cell_{axis} + 1) * width), 2)"
        )
    cells_in_radius = cells.where(f"sqrt({' + '.join(squared_gaps)}) <= radius")
    return cells_in_radius.select(
        "id", "at", "radius", "level", *(f"cell_{axis}" for axis in axes)
    )
