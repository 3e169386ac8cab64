"""Window functions over groups that may be too large for one task.

`Window.partitionBy(machine)` sorts a machine's whole history in a single task. `OrderedGroups` instead
range-partitions each oversized group into chunks, evaluates the window within each chunk, and then
merges in the aggregates of the preceding chunks. Chunk boundaries use the full sort key, so even a
burst of rows with the same timestamp is split across tasks. Boundary placement never affects results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from stagetrace.functions import named
from stagetrace.operators.frames import block_filter_pushdown, join_null_safe
from stagetrace.operators.probes import sample_rows
from stagetrace.session import parallelism

# Limits the boundaries collected to the driver, and therefore the carry-over rows that are broadcast.
_MAX_BOUNDARIES = 5000
_MAX_CHUNKS = 4096
_CHUNKS_PER_TASK = 2
_SAMPLES_PER_CHUNK = 24
_BLOCK_ROWS = 4096
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_SUM_MERGE_SQL = "coalesce({carried} + {local}, {carried}, {local})"


class WindowAggregate(NamedTuple):
    """An `aggregate` of the SQL expression `value` over a window frame.

    `merge` is a SQL template that combines the result from other chunks (`{carried}`) with this chunk's (`{local}`).
    """

    aggregate: str
    value: str
    merge: str
    frame: tuple[int, int] = _RUNNING_FRAME


def running_sum(value: str) -> WindowAggregate:
    return WindowAggregate("sum", value, _SUM_MERGE_SQL)


def preceding_sum(value: str) -> WindowAggregate:
    return WindowAggregate("sum", value, _SUM_MERGE_SQL, _PRECEDING_FRAME)


def group_sum(value: str) -> WindowAggregate:
    return WindowAggregate(
        "sum", value, "coalesce({carried}, {local})", _UNBOUNDED_FRAME
    )


def running_min(value: str) -> WindowAggregate:
    return WindowAggregate("min", value, "least({carried}, {local})")


def running_max(value: str) -> WindowAggregate:
    return WindowAggregate("max", value, "greatest({carried}, {local})")


def preceding_max(value: str) -> WindowAggregate:
    return running_max(value)._replace(frame=_PRECEDING_FRAME)


ROW_NUMBER = running_sum("1")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (including null keys) and sorted by `order`, ascending with nulls first."""

    _chunked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _cuts: Column | None = None
    _cut_group_hashes: frozenset[int] = frozenset()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chunks: int | None = None,
    ) -> Self:
        """Group `df` by `keys`, splitting any group with more than about 1 / `chunks` of the rows.

        `df` is read twice: its key and order columns to choose boundaries, then in full for one shuffle that
        every scan reuses. Pass only the required columns, and checkpoint inputs that are expensive to compute.
        """
        chunks = min(
            chunks or _CHUNKS_PER_TASK * parallelism(df.sparkSession), _MAX_CHUNKS
        )
        sort_keys_df = df.selectExpr(*keys, *order)
        boundaries = _choose_chunk_boundaries(sort_keys_df, keys, order, chunks)
        group_hash = f"{_hash_keys(keys)} AS _group_hash"
        if not boundaries:
            return cls(
                df.selectExpr("*", group_hash, "0 AS _chunk"), tuple(keys), tuple(order)
            )

        # A row's chunk index is the number of boundaries before it, found by binary search, one bit per step.
        chunked_df = df.selectExpr(
            "*",
            f"struct({', '.join(sort_keys_df.columns)}) AS _position",
            "0 AS _chunk",
        )
        for bit in reversed(range(len(boundaries).bit_length())):
            step = 2**bit
            midpoint = get(
                _boundaries_to_literal(boundaries[step - 1 :: 2 * step], sort_keys_df),
                expr(f"_chunk >> {bit + 1}"),
            )
            increment = when(midpoint < col("_position"), step).otherwise(0)
            chunked_df = chunked_df.withColumn("_chunk", col("_chunk") + increment)
        chunked_df = block_filter_pushdown(chunked_df, "_chunk").selectExpr(
            "* EXCEPT (_position)", group_hash
        )
        # The window and carry-over branches reuse this shuffle only if they read the same rows and columns from it.
        non_key_columns = (column for column in df.columns if column not in keys)
        chunked_df = block_filter_pushdown(
            chunked_df.repartition("_group_hash", "_chunk", *keys), *non_key_columns
        ).select(chunked_df.columns)
        split_group_hashes = frozenset(boundary.group_hash for boundary in boundaries)
        return cls(
            chunked_df,
            tuple(keys),
            tuple(order),
            _boundaries_to_literal(boundaries, sort_keys_df),
            split_group_hashes,
        )

    @property
    def rows(self) -> DataFrame:
        df = self._chunked.drop("_group_hash", "_chunk")
        return (
            df
            if self._cuts is None
            else block_filter_pushdown(df, *self.keys).select(df.columns)
        )

    def with_previous(self) -> Self:
        """Add the struct `previous` with the preceding row's `order` columns; null for a group's first row."""
        chunked_df = self._chunked.withColumn(
            "previous", lag(struct(*self.order)).over(self._in_chunk)
        )
        if self._cuts is not None:
            # A boundary is the last row of its chunk, so it directly precedes the next chunk's first row.
            is_same_group = " AND ".join(
                ["_cut IS NOT NULL", *(f"_cut.{key} <=> {key}" for key in self.keys)]
            )
            boundary_struct = f"struct({', '.join(f'_cut.{column} AS {column}' for column in self.order)})"
            chunked_df = (
                chunked_df.withColumn("_cut", get(self._cuts, expr("_chunk - 1")))
                .withColumn(
                    "previous",
                    expr(
                        f"coalesce(previous, IF({is_same_group}, {boundary_struct}, NULL))"
                    ),
                )
                .drop("_cut")
            )
        return replace(self, _chunked=chunked_df)

    def scan(self, **aggs: WindowAggregate) -> Self:
        """Add one column per window aggregate, as if it were evaluated over the unsplit group."""
        chunk_window = self._in_chunk
        chunked_df = self._chunked.withColumns(
            {
                name: expr(f"{agg.aggregate}({agg.value})").over(
                    chunk_window.rowsBetween(*agg.frame)
                )
                for name, agg in aggs.items()
            }
        )
        if self._cuts is not None:
            joined_df = join_null_safe(
                chunked_df,
                broadcast(self._carries(aggs)),
                ["_chunk", *self.keys],
                "left",
            )
            merged_columns = {
                name: expr(agg.merge.format(carried=f"_carried_{name}", local=name))
                for name, agg in aggs.items()
            }
            chunked_df = joined_df.withColumns(merged_columns).drop(
                *(f"_carried_{name}" for name in aggs)
            )
        return replace(self, _chunked=chunked_df)

    def slide(
        self,
        before: int,
        after: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add sliding-window `columns` that read at most `before` preceding and `after` following rows.

        Rows are numbered and partitioned into overlapping blocks, so each row's frame fits within its block.
        """
        if self._cuts is None:
            return replace(
                self, _chunked=self._chunked.withColumns(dict(columns(self._in_chunk)))
            ).rows
        block_ids = f"sequence((_row - {after}) div {_BLOCK_ROWS}, (_row + {before}) div {_BLOCK_ROWS})"
        exploded_df = self.scan(_row=ROW_NUMBER).rows.selectExpr(
            "*", f"explode({block_ids}) AS _block"
        )
        windowed_df = exploded_df.withColumns(
            dict(columns(Window.partitionBy("_block", *self.keys).orderBy("_row")))
        )
        return windowed_df.where(f"_block = _row div {_BLOCK_ROWS}").drop(
            "_row", "_block"
        )

    @property
    def _in_chunk(self) -> WindowSpec:
        """The per-chunk window. The hash comes first because Spark sorts fastest on a selective numeric prefix."""
        return Window.partitionBy("_group_hash", "_chunk", *self.keys).orderBy(
            *self.order
        )

    def _carries(self, aggs: Mapping[str, WindowAggregate]) -> DataFrame:
        """Compute the aggregates carried over to each chunk of a split group; at most two rows per boundary."""
        hashes = ", ".join(map(str, sorted(self._cut_group_hashes)))
        split_groups = block_filter_pushdown(
            self._chunked, "_group_hash", "_chunk", *self.keys
        ).where(f"_group_hash IN ({hashes})")
        chunk_totals = split_groups.groupBy("_chunk", *self.keys).agg(
            *named(
                **{name: f"{agg.aggregate}({agg.value})" for name, agg in aggs.items()}
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_chunk")
        carry_columns = {}
        for name, agg in aggs.items():
            carry_window = group_window.rowsBetween(
                *(
                    _UNBOUNDED_FRAME
                    if agg.frame == _UNBOUNDED_FRAME
                    else _PRECEDING_FRAME
                )
            )
            carry_columns[f"_carried_{name}"] = expr(f"{agg.aggregate}({name})").over(
                carry_window
            )
        return chunk_totals.withColumns(carry_columns).drop(*aggs)


def _hash_keys(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0"


def _choose_chunk_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int
) -> list[Row]:
    """Return up to about `chunks` evenly spaced, sorted boundaries as JSON. Groups smaller than a chunk get none."""
    sample_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    sample_df = sample_rows(sort_keys_df, chunks * _SAMPLES_PER_CHUNK).select(
        *named(position="struct(*)", group_hash=_hash_keys(keys)),
        sample_no.alias("probe_no"),
    )
    boundaries = (
        sample_df.where(f"pmod(probe_no, {_SAMPLES_PER_CHUNK}) = 0")
        .orderBy("position")
        .limit(_MAX_BOUNDARIES)
    )
    return boundaries.select(
        to_json("position", _LOSSLESS_JSON_OPTIONS).alias("json"), "group_hash"
    ).collect()


def _boundaries_to_literal(
    boundaries: Sequence[Row], sort_keys_df: DataFrame
) -> Column:
    """Convert `boundaries` to a constant array of structs with the schema of `sort_keys_df`."""
    return from_json(
        lit(f"[{','.join(row.json for row in boundaries)}]"),
        ArrayType(sort_keys_df.schema),
        _LOSSLESS_JSON_OPTIONS,
    )
