"""Versioned merge-on-read tables on plain Parquet, for clusters without a table format.

A commit writes its rows, plus delete markers for the keys they replace, to a new directory (a segment), and then
writes a small metadata file. Readers find segments through this metadata, so commits are atomic. Nothing is
rewritten or deleted unless `compact` or `expire` is called. Each table supports one writer process at a time.

A segment has one directory per partition, unless it is packed. In a packed segment, partitions share files (one per
write task) and the metadata maps each file to its partitions. This avoids the small files problem when a commit
spans thousands of partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagetrace.functions.text import quote_text
from stagetrace.operators.frames import union_all
from stagetrace.storage.files import Files, new_folder

# Suffix for partitions that hold delete markers (replaced keys) instead of data rows.
DELETES_SUFFIX = ".deletes"
_SINGLE_PARTITION_EXPR = "'all'"

PartitionFilter = Callable[[str], bool] | None


class UnknownVersionError(LookupError):
    """Raised when a version was never committed or has expired."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. Rows are upserted on `keys` (null-safe); a table without keys is append-only.

    `partition` is the SQL expression used to partition each segment.
    """

    schema: str
    keys: Sequence[str] = ()
    partition: str = _SINGLE_PARTITION_EXPR
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Commit:
    """Commit metadata for one segment. A compaction increments `number` but keeps the same `version`.

    `packs` maps each file of a packed segment to the partitions it contains.
    """

    number: int
    version: int
    parent: int | None
    committed_at: str
    is_compaction: bool
    segment: str
    partitions: list[str]
    summary: Mapping[str, Any]
    packs: Mapping[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table at `location`. It is empty and at version 0 until the first commit."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.location = location
        self.spec = spec
        self.columns = StructType.fromDDL(spec.schema).names
        self._files = files = Files(spark)
        expiries = files.names(f"{location}/expiries")
        self._oldest, first_commit_no = (
            files.read_json(f"{location}/expiries/{expiries[-1]}")
            if expiries
            else (0, 0)
        )
        commit_files = [
            name
            for name in files.names(f"{location}/commits")
            if name >= _file_name(first_commit_no)
        ]
        self.commits = [
            Commit(**files.read_json(f"{location}/commits/{name}"))
            for name in commit_files
        ]

    @property
    def version(self) -> int:
        return self.commits[-1].version if self.commits else 0

    def commit(
        self,
        version: int,
        rows: DataFrame,
        replaced: DataFrame | None = None,
        packed: bool = False,
    ) -> None:
        """Commit `rows` as `version`, replacing earlier rows whose keys appear in `replaced` (default: `rows`).

        Versions must increase. A version at or below the current one is treated as a replay and is a no-op.
        """
        if version <= self.version:
            return
        part_expr = self.spec.partition
        keys = self.spec.keys
        changes = rows.selectExpr(*self.columns, f"string({part_expr}) AS part")
        if self.commits and replaced is not None:
            changes = union_all(
                [
                    changes,
                    replaced.selectExpr(
                        *keys, f"concat({part_expr}, '{DELETES_SUFFIX}') AS part"
                    ),
                ]
            )
        elif self.commits and keys:
            column_exprs = [
                name if name in keys else f"IF(kind = '', {name}, NULL) AS {name}"
                for name in self.columns
            ]
            rows_and_deletes = changes.selectExpr(
                "*", f"explode(array('', '{DELETES_SUFFIX}')) AS kind"
            )
            changes = rows_and_deletes.selectExpr(
                *column_exprs, "concat(part, kind) AS part"
            )
        self._add_segment(
            changes.selectExpr("*", f"{version}L AS _version"),
            version,
            self.version or None,
            packed,
        )

    def read(
        self, version: int | None = None, wanted: PartitionFilter = None
    ) -> DataFrame:
        """Read the table as of `version` (default: current), pruning partitions that the `wanted` filter rejects."""
        return self.stored_rows(version, wanted).drop("_version")

    def stored_rows(
        self, version: int | None = None, wanted: PartitionFilter = None
    ) -> DataFrame:
        """Like `read`, but include the `_version` in which each row was written."""
        commits = self.lineage(version)
        rows = self._scan(commits, wanted)
        if not _partitions(commits, wanted, DELETES_SUFFIX):
            return rows
        deletes = self._scan(commits, wanted, DELETES_SUFFIX)
        return self.spark.sql(
            self._unreplaced("{rows}", "{deletes}"), rows=rows, deletes=deletes
        )

    def written_by(self, version: int, wanted: PartitionFilter = None) -> DataFrame:
        """Return only the rows written in `version`."""
        return (
            self._scan(self.lineage(version)[-1:], wanted)
            .where(f"_version = {version}")
            .drop("_version")
        )

    def written_after(self, version: int) -> DataFrame:
        """Return all rows written after `version`, including superseded ones, with their `_version`."""
        return self._scan(
            [
                commit
                for commit in self.commits
                if commit.version > version and not commit.is_compaction
            ]
        )

    def versions(self) -> list[int]:
        """Return the unexpired versions in ascending order."""
        return sorted(
            {
                commit.version
                for commit in self.commits
                if commit.version >= self._oldest
            }
        )

    def lineage(self, version: int | None = None) -> list[Commit]:
        """Return the commits needed to read `version`, starting from its most recent compaction, if any."""
        if version not in (None, self.version) and version not in (
            available := self.versions()
        ):
            raise UnknownVersionError(
                f"The table at {self.location} has no version {version}, only {available}."
            )
        commits = [
            commit
            for commit in self.commits
            if version is None or commit.version <= version
        ]
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.is_compaction),
                default=0,
            ) :
        ]

    def compact(self) -> None:
        """Rewrite the current rows into fewer, well-sized files. Readers see them only once the rewrite is committed."""
        if len(self.lineage()) > 1:
            df = (
                self.stored_rows()
                .selectExpr("*", f"string({self.spec.partition}) AS part")
                .hint("rebalance")
            )
            self._add_segment(
                df,
                self.version,
                self.commits[-1].parent,
                any(commit.packs for commit in self.lineage()),
            )

    def expire(self, keep: int = 1) -> list[str]:
        """Expire all but the latest `keep` versions and delete files that are no longer referenced.

        Only files written by this process are deleted. Unreferenced paths from earlier runs are returned
        for external cleanup.
        """
        if keep < 1:
            raise ValueError("The current version cannot be expired.")
        if self.commits:
            self._oldest = self.versions()[-keep:][0]
            self.commits = self.commits[
                self.commits.index(self.lineage(self._oldest)[0]) :
            ]
            expiry = self._oldest, self.commits[0].number
            if _file_name(*expiry) not in self._files.names(
                f"{self.location}/expiries"
            ):
                self._files.create_json(
                    f"{self.location}/expiries/{_file_name(*expiry)}", expiry
                )
        in_use = {
            name
            for commit in self.commits
            for name in (commit.segment, _file_name(commit.number))
        }
        folders = f"{self.location}/commits", f"{self.location}/data"
        orphans = [
            f"{folder}/{name}"
            for folder in folders
            for name in self._files.names(folder)
            if name not in in_use
        ]
        return [path for path in orphans if not self._files.remove_if_own(path)]

    def _unreplaced(self, rows_table: str, deletes_table: str) -> str:
        """Build an anti-join query that excludes rows whose key has a delete marker in a later version."""
        keys = ", ".join(self.spec.keys)
        join_condition = " AND ".join(
            f"stored.{key} <=> gone.{key}" for key in self.spec.keys
        )
        return f"""
            SELECT * FROM {rows_table} stored
            LEFT ANTI JOIN (SELECT {keys}, max(_version) AS _version FROM {deletes_table} GROUP BY {keys}) gone
            ON {join_condition} AND stored._version < gone._version
        """

    def _add_segment(
        self, df: DataFrame, version: int, parent: int | None, packed: bool
    ) -> None:
        segment_dir = new_folder(f"{self.location}/data/segment")
        if self.spec.partition != _SINGLE_PARTITION_EXPR:
            df = df.hint("rebalance", "part").sortWithinPartitions(
                "part", *self.spec.sort_by
            )
        if packed:
            packs = self._write_packs(df, segment_dir)
            partitions = sorted({name for names in packs.values() for name in names})
        else:
            df.write.parquet(segment_dir, partitionBy="part")
            packs, partitions = {}, [
                name.removeprefix("part=") for name in self._files.names(segment_dir)
            ]
        commit_no = self.commits[-1].number + 1 if self.commits else 1
        committed_at = max(
            [
                datetime.now(UTC).isoformat(),
                *(previous.committed_at for previous in self.commits[-1:]),
            ]
        )
        segment = segment_dir.rpartition("/")[2]
        summary = self._summarize(segment_dir, partitions)
        commit = Commit(
            commit_no,
            version,
            parent,
            committed_at,
            version == self.version,
            segment,
            partitions,
            summary,
            packs,
        )
        self._files.create_json(
            f"{self.location}/commits/{_file_name(commit_no)}", asdict(commit)
        )
        self.commits.append(commit)

    def _write_packs(self, df: DataFrame, segment_dir: str) -> dict[str, list[str]]:
        """Write `df` with the partition as a regular column, and return the partitions contained in each file."""
        df.write.parquet(segment_dir)
        written_df = self.spark.read.schema("part string").parquet(segment_dir)
        partitions_by_file: dict[str, list[str]] = {}
        for file_name, partition in sorted(
            written_df.select("_metadata.file_name", "part").distinct().collect()
        ):
            partitions_by_file.setdefault(file_name, []).append(partition)
        return partitions_by_file

    def _summarize(self, folder: str, partitions: list[str]) -> dict[str, Any]:
        """Return extra segment metadata for the commit summary. It is not needed to read the segment."""
        return {}

    def _paths(self, commit: Commit, partitions: set[str]) -> list[str]:
        """Return the directories or files in the commit's segment that contain any of `partitions`."""
        partitions_by_path = commit.packs or {
            f"part={name}": [name] for name in commit.partitions
        }
        segment_dir = f"{self.location}/data/{commit.segment}"
        return [
            f"{segment_dir}/{path}"
            for path, names in partitions_by_path.items()
            if not partitions.isdisjoint(names)
        ]

    def _scan(
        self,
        commits: Sequence[Commit],
        wanted: PartitionFilter = None,
        suffix: str = "",
    ) -> DataFrame:
        partitions = _partitions(commits, wanted, suffix)
        paths = [path for commit in commits for path in self._paths(commit, partitions)]
        reader = self.spark.read.schema(
            f"{self.spec.schema}, _version bigint, part string"
        )
        df = reader.option("recursiveFileLookup", True).parquet(*paths)
        packed = {
            name for commit in commits if commit.packs for name in commit.partitions
        }
        if packed & partitions and packed - partitions:
            # Only packed files store `part`. They are sorted by it, so Parquet statistics skip the other partitions.
            df = df.where(
                f"part IS NULL OR part IN ({', '.join(map(quote_text, sorted(packed & partitions)))})"
            )
        return df.drop("part")


def _partitions(
    commits: Sequence[Commit], wanted: PartitionFilter, suffix: str
) -> set[str]:
    return {
        name
        for name in {name for commit in commits for name in commit.partitions}
        if name.endswith(DELETES_SUFFIX) == bool(suffix)
        and (wanted is None or wanted(name.removesuffix(DELETES_SUFFIX)))
    }


def _file_name(*numbers: int) -> str:
    return "".join(f"{number:012d}." for number in numbers) + "json"
