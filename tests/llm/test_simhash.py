"""Tests for SimHash fingerprints, edges and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from cohortloom.llm.components import connected_components
from cohortloom.llm.hamming import choose_segments, find_spanning_edges
from cohortloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import plain
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

ROWS = [
    *[(seed, generate_text(40, seed)) for seed in range(20)],
    *[(100 + copy, generate_text(600, 99) + f" edit{copy}") for copy in range(25)],
    *[(300 - copy, "Many COPIES of the same short text") for copy in range(60)],
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, fingerprint, minimum doc_id in the group, group) for each row."""
    fingerprints = [plain.simhash(text) for _, text in ROWS]
    groups = {
        member: group
        for group in plain.components(plain.close_pairs(fingerprints, 4))
        for member in group
    }
    assert groups
    assignments = [
        (doc_id, value, groups.get(value, value))
        for (doc_id, _), value in zip(ROWS, fingerprints, strict=True)
    ]
    ids = {
        group: [
            doc_id
            for doc_id, _, doc_group in assignments
            if doc_group == group and doc_id is not None
        ]
        for *_, group in assignments
    }
    return [
        (doc_id, value, min(ids[group], default=None), group)
        for doc_id, value, group in assignments
    ]


def clustered_fingerprints():
    """Generate unrelated fingerprints, chains with Hamming distances near the threshold, and one dense cluster."""
    rng = random.Random(0)
    values = {0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(300)]}
    for value in list(values)[:120]:
        for _ in range(3):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            values.add(value)
    values |= {0xABCDEF << 30 ^ rng.getrandbits(14) for _ in range(200)}
    return [plain.to_signed_int64(value) for value in values]


def test_near_duplicate_groups_match_brute_force(spark, expected, as_if_large):
    assert_rows(
        near_duplicate_groups(with_colliding_columns(table(spark, ROWS))),
        [row[:3] for row in expected],
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = with_colliding_columns(table(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(min_id,) for min_id, _ in {row[2:] for row in expected}],
    )


@pytest.mark.parametrize(
    ("distance", "n_segments", "tile_rows"),
    [(4, 2, 64), (4, 3, 64), (4, 5, 4096), (6, None, 99)],
)
def test_spanning_edges_preserve_components_across_segment_and_tile_sizes(
    spark, distance, n_segments, tile_rows
):
    values = clustered_fingerprints()
    fingerprints_df = table(spark, zip(values), pa.schema({"fingerprint": pa.int64()}))
    edges = find_spanning_edges(
        fingerprints_df, distance, n_segments, tile_rows
    ).collect()
    assert plain.components(edges) == plain.components(
        plain.close_pairs(values, distance)
    )


def test_chooses_longer_segments_for_more_fingerprints():
    assert [
        len(choose_segments(4, count)) for count in (10**3, 10**7, 10**11)
    ] == [3, 3, 2]


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    edges = [
        *[(i, i + 1) for i in range(150)],
        *[(-1, -i) for i in range(2, 80)],
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    edges_df = table(spark, edges, pa.schema({"left": pa.int64(), "right": pa.int64()}))
    groups = defaultdict(set)
    for node, label in connected_components(edges_df, links_per_task=40).collect():
        groups[label].add(node)
    assert set(map(frozenset, groups.values())) == plain.components(edges)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
