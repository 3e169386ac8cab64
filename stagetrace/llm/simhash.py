"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Text is scanned once; matching then uses 8 bytes per distinct fingerprint, however many documents share it.
The bits are split into blocks, and two matching fingerprints can differ in at most `max_distance` of them.
A fingerprint is assigned to one shard per combination of equal blocks, so every matching pair shares a shard.
Each shard is indexed by one BK-tree. A large shard uses several, which are broadcast and probed with each other's
members. Heavily skewed shards, such as those from a very large near-duplicate group, are first resharded on new
blocks, which also preserves every match.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from stagetrace.llm.bk_tree import BKTree
from stagetrace.llm.components import connected_components
from stagetrace.llm.joins import lookup_join, materialized_lookup_join
from stagetrace.llm.workers import prepare_workers
from stagetrace.operators.frames import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    join_null_safe,
    spread,
    union_all,
)
from stagetrace.session import parallelism
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 1024

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_MAX_MATCHING_BLOCKS = 3
# Resharding replicates a shard's members once per block, so it only pays off above about this many trees per block.
_TREES_PER_BLOCK = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with `doc_id`, `fingerprint` (a signed long), `component_id` (the smallest id in
    the group) and `is_first` (whether the row has the group's smallest id, with ties broken by fingerprint).

    Null and blank texts have a zero fingerprint and are grouped together. Long texts are not truncated, and
    duplicate rows are preserved. Rows with a null id are matched normally and sort last; a group with only null ids
    has a null `component_id`. Other columns are ignored, and empty input returns an empty result. `tree_size` and
    `broadcast_bytes` affect only the execution plan.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"Shingles need at least one word, and the distance must be from 0 to {_BITS - 1}."
        )
    hashes = checkpoint_to_parquet(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    distinct_hashes = hashes.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    distinct_hashes = checkpoint_to_parquet(distinct_hashes, "distinct-fingerprints")
    edges = link_fingerprints(
        distinct_hashes.select("fingerprint"), max_distance, tree_size, broadcast_bytes
    )

    components = connected_components(edges, broadcast_bytes).toDF(
        "fingerprint", "leader"
    )
    members = distinct_hashes.join(components, "fingerprint", "left").where(
        "copies > 1 OR leader IS NOT NULL"
    )
    members = checkpoint(
        members.withColumn("leader", coalesce("leader", "fingerprint"))
    )
    canonical = members.groupBy("leader").agg(
        expr("min(struct(isnull(doc_id), doc_id, fingerprint)) AS first")
    )
    canonical = canonical.selectExpr(
        "leader", "first.doc_id AS first_id", "first.fingerprint AS first_print"
    )
    groups = lookup_join(
        members.select("fingerprint", "leader"),
        canonical,
        "leader",
        "fingerprint",
        broadcast_bytes,
    )
    return lookup_join(
        hashes, groups.drop("leader"), "fingerprint", "doc_id", broadcast_bytes
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "first_print IS NULL OR (first_print = fingerprint AND first_id <=> doc_id) AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping only the first row of each `find_near_duplicates` group with all columns unchanged.

    Ties on id and fingerprint are broken by keeping one row with the lexicographically smallest text.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("uses"), bool_or("is_first").alias("leads")
    )
    duplicates = checkpoint(id_stats.where("uses > 1 OR NOT leads"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = join_null_safe(
        rows, broadcast_if_small(duplicates.select("doc_id")), ["doc_id"], "left_anti"
    ).select("row")

    ambiguous_ids = duplicates.where("leads").select("doc_id")
    if not ambiguous_ids.isEmpty():
        # A non-unique id does not identify which row to keep, so recompute the fingerprints of those rows.
        keys = ["doc_id", "fingerprint"]
        ties = join_null_safe(
            rows, broadcast_if_small(ambiguous_ids), ["doc_id"], "left_semi"
        )
        ties = with_fingerprint(ties.withColumn("text", col("row.text")), shingle_words)
        ties = ties.groupBy(*keys).agg(min_by("row", struct("text")).alias("row"))
        deduped = deduped.union(
            join_null_safe(
                ties, groups.where("is_first").select(*keys), keys, "left_semi"
            ).select("row")
        )
    return deduped.select("row.*")


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `fingerprint` column containing the SimHash of `text`."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return spread(docs).withColumn(
        "fingerprint", fingerprint_udf(col("text").cast("binary"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text`: a bitwise strict majority of its word shingles' XXH64 hashes, including repeats.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    `shingle_words` words is treated as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the near duplicates among distinct `fingerprints`.

    The edges preserve the connected components without enumerating every pair in a dense group.
    """
    prepare_workers(fingerprints.sparkSession)
    trees = checkpoint_to_parquet(
        _build_shard_trees(fingerprints, max_distance, tree_size, broadcast_bytes),
        "trees",
    )
    self_probes = trees.selectExpr("nodes", "edges", "nodes AS probes")
    probe_side = trees.where("tree_no > 0").selectExpr(
        "shard", "explode(sequence(0, tree_no - 1)) AS tree_no", "nodes AS probes"
    )
    target_trees = broadcast_if_small(
        trees.where("tree_no < trees - 1"), broadcast_bytes
    )
    cross_probes = probe_side.join(target_trees, ["shard", "tree_no"]).select(
        *self_probes.columns
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row in batch.to_pylist():
                tree = BKTree(
                    np.frombuffer(row["nodes"], np.uint64),
                    np.frombuffer(row["edges"], np.int32),
                )
                pairs.append(
                    _spanning_pairs(
                        *tree.search(
                            np.frombuffer(row["probes"], np.uint64), max_distance
                        )
                    )
                )
            yield pa.record_batch(list(np.hstack(pairs).view(np.int64)), ["a", "b"])

    return self_probes.union(cross_probes.hint("rebalance")).mapInArrow(
        search_trees, "a long, b long"
    )


def build_block_masks(
    num_fingerprints: int, max_distance: int, tree_size: int, seed: int = 0
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    Larger inputs use more and wider masks so that random collisions under a mask still fit in one tree.
    `seed` determines the assignment of bits to blocks.
    """
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if num_fingerprints >> (_BITS * num_matching // num_blocks) <= tree_size // 4:
            break
    bit_to_block = np.random.default_rng(seed).permutation(_BITS) % num_blocks
    masks = (
        np.isin(bit_to_block, block_ids)
        for block_ids in combinations(range(num_blocks), num_matching)
    )
    return [int.from_bytes(np.packbits(bits).tobytes(), signed=True) for bits in masks]


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int, broadcast_bytes: int
) -> DataFrame:
    """Shard distinct `fingerprints`, returning one row per (`fingerprint`, `shard`) with the shard's number of `trees`.

    Any two fingerprints within `max_distance` share a shard. The trees in a shard are compared pairwise, so
    skewed shards are split repeatedly for as long as that reduces their number of comparisons.
    """
    num_fingerprints = fingerprints.count()
    masks = build_block_masks(num_fingerprints, max_distance, tree_size)
    is_skewed = col("trees") > _TREES_PER_BLOCK * (max_distance + 1)
    pending = fingerprints.withColumns(
        {"shard": lit(0), "trees": lit(num_fingerprints / tree_size)}
    )
    completed, prev_comparisons = [], math.inf
    while True:
        entries = _split_shards(pending, masks)
        shard_sizes = entries.groupBy("shard").agg(
            ceil(count("*") / tree_size).alias("trees")
        )
        large_shards = checkpoint(shard_sizes.where("trees > 1"))
        entries = materialized_lookup_join(
            entries, large_shards, "shard", "fingerprint", broadcast_bytes
        ).fillna({"trees": 1})
        comparisons = (
            large_shards.where(is_skewed).agg(F.sum(F.pow("trees", 2))).first()[0]
        )
        if comparisons is None or comparisons >= prev_comparisons:
            return union_all([*completed, entries])
        entries = checkpoint_to_parquet(entries, "shards")
        completed.append(entries.where(~is_skewed))
        pending = entries.where(is_skewed)
        prev_comparisons = comparisons
        masks = build_block_masks(0, max_distance, tree_size, seed=len(completed))


def _split_shards(entries: DataFrame, masks: list[int]) -> DataFrame:
    """Assign each fingerprint to one sub-shard per mask. Sub-shards average a third of a tree's capacity."""
    num_subshards = ceil(3 * len(masks) * col("trees"))
    keys = (xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    shards = array(*(xxhash64("shard", pmod(key, num_subshards)) for key in keys))
    return entries.select("fingerprint", explode(array_distinct(shards)).alias("shard"))


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, tree_size: int, broadcast_bytes: int
) -> DataFrame:
    entries = shard_fingerprints(fingerprints, max_distance, tree_size, broadcast_bytes)
    entries = entries.withColumn("tree_no", pmod(xxhash64("fingerprint"), "trees"))
    entries = entries.repartition(
        parallelism(fingerprints.sparkSession), "shard", "tree_no"
    )
    members = entries.groupBy("shard", "tree_no", "trees").agg(
        collect_set("fingerprint").alias("members")
    )
    return members.mapInArrow(
        _build_trees, "shard long, tree_no long, trees long, nodes binary, edges binary"
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(np.sort(members.values.to_numpy()).view(np.uint64))
            for members in batch["members"]
        ]
        nodes = [tree.nodes.tobytes() for tree in trees]
        edges = [tree.edges.tobytes() for tree in trees]
        yield batch.drop_columns("members").append_column("nodes", nodes).append_column(
            "edges", edges
        )


def _spanning_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce one tree's matches to a spanning forest that pairs each fingerprint with the smallest in its component."""
    vertices, edges = np.unique(
        np.stack([left, right])[:, left != right], return_inverse=True
    )
    root = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([vertices, vertices[root]])[:, vertices != vertices[root]]
