import re
from random import Random

import numpy as np
import pytest
import xxhash

from stagetrace.llm.bk_tree import BKTree
from stagetrace.llm.queries import near_duplicate_groups
from stagetrace.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    shard_fingerprints,
)
from stagetrace.llm.tables import read_table
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    return label_components(np.bitwise_count(values[:, None] ^ values) <= radius)


def label_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def clustered_fingerprints(rng: Random, count: int) -> list[int]:
    fingerprints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))}
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.add(rng.choice([0, rng.choice(sorted(fingerprints))]) ^ flip_mask)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 3, 10, 64])
def test_bk_tree_search_matches_brute_force(radius):
    values = clustered_fingerprints(Random(radius), 400)
    tree = BKTree.build(np.array(values[::2], np.uint64))
    for child, edge in enumerate(tree.edges.tolist(), 1):
        assert int(tree.nodes[child] ^ tree.nodes[edge // 65]).bit_count() == edge % 65
    actual = sorted(
        zip(
            *(
                side.tolist()
                for side in tree.search(np.array(values, np.uint64), radius)
            )
        )
    )
    assert actual == [
        (a, b) for a in values for b in values[::2] if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(10**5, 4), (10**9, 10), (10**11, 20)])
def test_fingerprints_within_radius_match_on_at_least_one_mask(count, tables):
    masks = build_block_masks(count, 3, 1024)
    rng = Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_oversized_shards_preserve_connected_components(spark, broadcast_bytes):
    values = clustered_fingerprints(Random(1), 900)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_literal_df(spark, zip(signed_values), "fingerprint long")
    adjacency = np.eye(len(values), dtype=bool)
    indices = {value: i for i, value in enumerate(signed_values)}
    for a, b in link_fingerprints(
        fingerprints_df, 3, tree_size=32, broadcast_bytes=broadcast_bytes
    ).collect():
        adjacency[indices[a], indices[b]] = adjacency[indices[b], indices[a]] = True
    assert label_components(adjacency) == brute_force_components(values)


def test_skewed_shard_is_split_without_losing_near_duplicate_pairs(spark):
    """All fingerprints share one block, so they are initially assigned to a single shard of 125 trees."""
    rng = Random(3)
    shared_mask = build_block_masks(0, 3, 1024)[0] % 2**64
    unmasked_bits = [bit for bit in range(64) if not shared_mask >> bit & 1]
    fingerprints = set()
    while len(fingerprints) < 4000:
        fingerprints.add(
            sum(1 << bit for bit in rng.sample(unmasked_bits, rng.randint(3, 9)))
        )
    values = np.array(sorted(fingerprints), np.uint64)
    fingerprints_df = create_literal_df(
        spark, zip(values.view(np.int64).tolist()), "fingerprint long"
    )
    shards_by_fingerprint = {value: set() for value in fingerprints}
    for row in shard_fingerprints(
        fingerprints_df, 3, tree_size=32, broadcast_bytes=2**25
    ).collect():
        assert row.trees <= 16
        shards_by_fingerprint[row.fingerprint % 2**64].add(row.shard)
    pairs = values[
        np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    ].tolist()
    assert len(pairs) > 4000 and all(
        shards_by_fingerprint[a] & shards_by_fingerprint[b] for a, b in pairs
    )


def test_find_near_duplicates_handles_edge_cases_duplicates_and_incremental_edits(
    spark,
):
    rng = Random(2)
    words = prose(rng, 900).split()
    texts = [*EDGE_CASE_TEXTS, "One two", "ONE\n\ttwo", prose(rng, 70_000)]
    for _ in range(40):
        words[rng.randrange(900)] = "changed"
        texts += [" ".join(words), "the same text over and over"]
    fingerprints = list(map(plain_fingerprint, texts))
    docs_df = with_extra_columns(
        documents(spark, texts), "fingerprint", "component_id", "leader"
    )
    actual = find_near_duplicates(docs_df, tree_size=8, broadcast_bytes=0).collect()
    expected = zip(
        range(len(texts)), fingerprints, brute_force_components(fingerprints)
    )
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (2, "other words here"),
        (None, "a b c"),
        (None, "no id at all"),
    ]
    rows += [
        (None, "no id at all"),
        (5, None),
        (4, ""),
        (7, "x y z"),
        (7, "X Y Z"),
        (8, "all alone"),
    ]
    docs_df = with_extra_columns(
        create_literal_df(spark, rows, DOCS_SCHEMA), "fingerprint", "uses"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (1, "a b c"),
        (2, "other words here"),
        (None, "no id at all"),
        (4, ""),
        (7, "X Y Z"),
        (8, "all alone"),
    ]
    assert_same_rows(
        deduped_df,
        with_extra_columns(
            create_literal_df(spark, expected, DOCS_SCHEMA), "fingerprint", "uses"
        ),
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_brute_force_on_corpus(spark, corpus_dir):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, corpus_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        (doc_ids[i] for i in brute_force_components(fingerprints)),
    )
    assert_same_rows(near_duplicate_groups(spark, corpus_dir), expected)
