"""Range join between timestamped points and closed time spans.

A naive range join compares every span with every point that shares its key. This module bins time into
cells of about 16 seconds and adds the cell to the equi-join key, so a hot key is spread across partitions
and each point is compared only with the spans that overlap its cell.

Span length is unbounded, so long spans are not exploded into cells. Their interior is covered by tiles of
1, 16, 256, ... cells, with at most 30 tiles of each size regardless of span length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from stagetrace.functions import named
from stagetrace.functions.clock import epoch_millis
from stagetrace.operators.frames import block_filter_pushdown, join_null_safe, union_all

# Any two timestamps with four-digit years are less than 2**49 milliseconds apart.
_MAX_TILE_BITS = 48
_TILE_STEP_BITS = 4
_MAX_ENUMERATED_CELLS = 8

# Keys that need tiles are hashed into slots to bound the broadcast size. A hash collision
# only causes extra work.
_SLOTS = 2**20


class RangeAggregate(NamedTuple):
    """An aggregate function over a span's points, and the SQL expression evaluated for each point."""

    aggregate: Literal["sum", "min", "max"]
    value: str


POINT_COUNT = RangeAggregate("sum", "1L")


def merge_partial_aggregates(aggregates: Mapping[str, RangeAggregate]) -> list[Column]:
    """Return expressions that merge partial aggregates stored in columns of the same names."""
    return named(
        **{name: f"{spec.aggregate}({name})" for name, spec in aggregates.items()}
    )


def _point_values(aggregates: Mapping[str, RangeAggregate]) -> list[str]:
    return [f"{spec.value} AS {name}" for name, spec in aggregates.items()]


@dataclass(frozen=True)
class RangeJoin:
    """A join on equal, non-null `keys` and `start` <= `at` <= `end`, for millisecond-precision timestamps.

    Spans have `keys`, `start` and `end` columns; points have `keys` and `at`. They must share no other column.
    A cell is 2**`cell_bits` milliseconds wide, ideally slightly longer than a typical span. A key is hot
    if more than `crowd` of its spans enumerate the same cell. Both settings affect performance only.
    """

    keys: tuple[str, ...]
    start: str
    end: str
    at: str
    cell_bits: int = 14
    crowd: int = 64

    def pairs(self, spans: DataFrame, points: DataFrame) -> DataFrame:
        """Return one row per matching span and point, with the columns of both."""
        cells = self._span_cells(spans, points)
        return (
            cells.join(self._locate(points), self._cell_key)
            .where(self._holds)
            .drop("_cell")
        )

    def outside(self, spans: DataFrame, points: DataFrame) -> DataFrame:
        """Return the points that match no span, including those with a null key or timestamp."""
        cells = self._span_cells(
            spans.select(*self.keys, self.start, self.end).dropna(), points
        )
        return join_null_safe(
            self._with_cell(points), cells, self._cell_key, "left_anti", self._holds
        ).drop("_cell")

    def totals(
        self,
        spans: DataFrame,
        points: DataFrame,
        aggregates: Mapping[str, RangeAggregate],
    ) -> DataFrame:
        """Return each span with `aggregates` over its points (null if it has none). Span rows must be unique."""
        partials = self.partial_totals(spans, points, aggregates)
        return (
            union_all([partials, block_filter_pushdown(spans)])
            .groupBy(spans.columns)
            .agg(*merge_partial_aggregates(aggregates))
        )

    def totals_of_few(
        self,
        spans: DataFrame,
        points: DataFrame,
        aggregates: Mapping[str, RangeAggregate],
    ) -> DataFrame:
        """Compute `totals` with a broadcast join. The caller must limit `spans` to a few dozen rows."""
        broadcast_spans = broadcast(spans)
        keys = list(self.keys)
        pairs = (
            block_filter_pushdown(
                points.join(broadcast_spans, keys, "left_semi"), self.at
            )
            .join(broadcast_spans, keys)
            .where(self._holds)
        )
        partials = pairs.selectExpr(*spans.columns, *_point_values(aggregates))
        return (
            union_all([partials, spans])
            .groupBy(spans.columns)
            .agg(*merge_partial_aggregates(aggregates))
        )

    def partial_totals(
        self,
        spans: DataFrame,
        points: DataFrame,
        aggregates: Mapping[str, RangeAggregate],
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Return partial `aggregates` for each span, optionally split by the points' `per` columns.

        Cost scales with the number of spans plus points, not the number of matching pairs. The interior of a
        long span uses per-tile aggregates, as do all spans of a hot key, whose tiles go down to one millisecond.
        Points are scanned once: a single aggregation covers both the enumerated cells and the leaf tiles.
        """
        group_columns = [*spans.columns, *per]
        value_exprs = _point_values(aggregates)
        merge_exprs = merge_partial_aggregates(aggregates)

        bounded = self._bounded(block_filter_pushdown(spans))
        tiled_slots = broadcast(self._finest_tiles(bounded))

        span_cells = self._listed_cells(
            bounded.join(tiled_slots.where("_finest = 0"), "_slot", "left_anti")
        )
        # A placeholder row per enumerated cell makes the outer join also emit each point exactly once without a span.
        placeholders = (
            span_cells.join(tiled_slots, "_slot", "left_semi")
            .select(self._cell_key)
            .distinct()
        )
        cell_entries = union_all(
            [
                span_cells.selectExpr(*spans.columns, "_cell", "true AS _is_span"),
                placeholders,
            ]
        )
        joined = (
            self._locate(points)
            .join(cell_entries, self._cell_key, "left")
            .where(f"_is_span IS NULL OR ({self._holds})")
        )
        joined = (
            joined.selectExpr("*", self._slot)
            .join(tiled_slots, "_slot", "left")
            .where("_is_span OR _finest >= 0")
        )

        leaf_expr = (
            f"IF(_is_span, NULL, shiftright({epoch_millis(self.at)}, _finest)) AS _leaf"
        )
        partials = joined.selectExpr(*group_columns, "_finest", leaf_expr, *value_exprs)
        partials = block_filter_pushdown(
            partials.groupBy("_leaf", "_finest", *group_columns).agg(*merge_exprs)
        )
        tiles = (
            _enclosing_tiles(partials.where("_leaf IS NOT NULL"))
            .groupBy(*self._tile_key, *per)
            .agg(*merge_exprs)
        )
        tiled_spans = bounded.join(tiled_slots, "_slot").where("_finest = 0 OR _long")
        tile_partials = _covering_tiles(tiled_spans).join(tiles, self._tile_key)

        return union_all(
            df.selectExpr(*group_columns, *aggregates)
            for df in (partials.where("_leaf IS NULL"), tile_partials)
        )

    @property
    def _cell_key(self) -> list[str]:
        return ["_cell", *self.keys]

    @property
    def _tile_key(self) -> list[str]:
        return ["_tile", "_bits", *self.keys]

    @property
    def _holds(self) -> str:
        return f"{self.start} <= {self.at} AND {self.at} <= {self.end}"

    @property
    def _slot(self) -> str:
        return f"pmod(hash({', '.join(self.keys)}), {_SLOTS}) AS _slot"

    def _with_cell(self, points: DataFrame) -> DataFrame:
        return block_filter_pushdown(
            points.selectExpr(
                "*", f"{epoch_millis(self.at)} >> {self.cell_bits} AS _cell"
            ),
            self.at,
            "_cell",
        )

    def _locate(self, points: DataFrame) -> DataFrame:
        """Assign each point to a cell, dropping points with a null key or timestamp."""
        return self._with_cell(points).where(
            " AND ".join(f"{key} IS NOT NULL" for key in self._cell_key)
        )

    def _in_slots(self, points: DataFrame, slots: DataFrame) -> DataFrame:
        """Filter points to `slots`. Spark runs this semi-join right after the scan, before parsing timestamps."""
        return points.selectExpr("*", self._slot).join(slots, "_slot", "left_semi")

    def _bounded(self, spans: DataFrame) -> DataFrame:
        """Keep spans with valid bounds and add their first and last millisecond and cell."""
        return spans.where(f"{self.start} <= {self.end}").selectExpr(
            "*",
            f"{epoch_millis(self.start)} AS _first_ms",
            f"{epoch_millis(self.end)} AS _last_ms",
            f"_first_ms >> {self.cell_bits} AS _first_cell",
            f"_last_ms >> {self.cell_bits} AS _last_cell",
            f"_last_cell - _first_cell >= {_MAX_ENUMERATED_CELLS} AS _long",
            self._slot,
        )

    @staticmethod
    def _listed_cells(bounded: DataFrame) -> DataFrame:
        """Explode short spans into all their cells, and long spans into their first and last cell."""
        cells_expr = "IF(_long, array(_first_cell, _last_cell), sequence(_first_cell, _last_cell))"
        return bounded.selectExpr("*", f"explode({cells_expr}) AS _cell")

    def _finest_tiles(self, bounded: DataFrame) -> DataFrame:
        """Return the slots whose keys need tiles, each with its leaf tile size of 2**`_finest` milliseconds."""
        cells = self._listed_cells(bounded).groupBy("_slot", "_cell")
        cells_to_tile = cells.agg(
            *named(_crowded=f"count(*) > {self.crowd}", _long="max(_long)")
        ).where("_crowded OR _long")
        return block_filter_pushdown(
            cells_to_tile.groupBy("_slot").agg(
                *named(_finest=f"min(IF(_crowded, 0, {self.cell_bits}))")
            )
        )

    def _span_cells(self, spans: DataFrame, points: DataFrame) -> DataFrame:
        """Pair each span with its enumerated cells and any interior cells that contain a point."""
        bounded = self._bounded(block_filter_pushdown(spans))
        finest_expr = f"{self.cell_bits} AS _finest"
        long_spans = bounded.where("_long").selectExpr("*", finest_expr)
        candidate_points = self._in_slots(
            points, broadcast(long_spans.select("_slot").distinct())
        )
        occupied_cells = (
            self._locate(candidate_points)
            .select(self._cell_key)
            .distinct()
            .selectExpr("*", "_cell AS _leaf", finest_expr)
        )
        interior_cells = _covering_tiles(long_spans).join(
            _enclosing_tiles(occupied_cells), self._tile_key
        )
        return union_all(
            cells.selectExpr(*spans.columns, "_cell")
            for cells in (self._listed_cells(bounded), interior_cells)
        )


def _explode_tile_sizes(df: DataFrame) -> DataFrame:
    """Repeat each row once per tile size (2**`_bits` milliseconds)."""
    return df.selectExpr(
        "*", f"explode(sequence(_finest, {_MAX_TILE_BITS}, {_TILE_STEP_BITS})) AS _bits"
    )


def _enclosing_tiles(leaves: DataFrame) -> DataFrame:
    """Return one row per tile size with the tile that contains the leaf tile `_leaf`."""
    return _explode_tile_sizes(leaves).selectExpr(
        "*", "shiftright(_leaf, _bits - _finest) AS _tile"
    )


def _covering_tiles(spans: DataFrame) -> DataFrame:
    """Split each span's interior (the whole span, with 1 ms leaf tiles) into the largest disjoint tiles.

    At each size, tiles in [`_low`, `_high`) fit inside the span. Those in [`_skip_from`, `_skip_until`)
    are skipped because they form complete tiles of the next size.
    """
    fan_out = 2**_TILE_STEP_BITS
    tile_ranges = _explode_tile_sizes(spans).selectExpr(
        "*",
        "-shiftright(-IF(_finest = 0, _first_ms, _first_cell + 1), _bits - _finest) AS _low",
        "shiftright(IF(_finest = 0, _last_ms + 1, _last_cell), _bits - _finest) AS _high",
        f"least(_high, _low + pmod(-_low, {fan_out})) AS _skip_from",
        f"greatest(_skip_from, _high - pmod(_high, {fan_out})) AS _skip_until",
    )
    head = "IF(_low < _skip_from, sequence(_low, _skip_from - 1), array())"
    tail = "IF(_skip_until < _high, sequence(_skip_until, _high - 1), array())"
    return tile_ranges.selectExpr("*", f"explode(concat({head}, {tail})) AS _tile")
