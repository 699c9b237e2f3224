"""Tests for the HNSW nearest-neighbour index against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from cohortloom.llm import neighbours
from cohortloom.llm.frames import group_round_robin
from cohortloom.llm.neighbours import (
    SearchParams,
    NeighbourIndex,
    build_neighbour_index,
    tune_search_params,
    recall,
)
from cohortloom.llm.shared import map_arrays
from cohortloom.llm.small_world import SmallWorld
from tests.llm.support import table, with_colliding_columns
from tests.support.compare import assert_rows
from tests.support.faults import stopping_at, get_file_mtimes

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def reference_nearest_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        top_k = sorted(
            (-float(query @ vector), vec_id) for vec_id, vector in candidates.items()
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def generate_vectors(kind, count):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 32))
    if kind == "uneven lengths":
        return (vectors * rng.lognormal(0, 0.7, (count, 1))).astype(np.float32)
    if kind == "tight clusters":
        vectors = (
            0.03 * vectors + rng.normal(size=(12, 32))[rng.integers(12, size=count)]
        )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@pytest.mark.parametrize("kind", ["scattered", "uneven lengths", "tight clusters"])
def test_graph_search_meets_recall_target(kind):
    vectors, queries = np.split(generate_vectors(kind, 2600), [2500])
    graph = SmallWorld.build(vectors, degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(9, 33), (156, 33), (2500, 33)]
    actual = graph.search(queries, beam=128)[:, :20]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len({*actual_ids} & {*expected_ids})
                for actual_ids, expected_ids in zip(actual, expected, strict=True)
            ]
        )
        >= 0.95 * 20
    )


def test_sharded_search_meets_recall_target_and_exact_search_matches_reference(
    spark, tmp_path
):
    vectors = dict(enumerate(generate_vectors("scattered", 2400)))
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    build_neighbour_index(embeddings_df, tmp_path, shard_vectors=800, min_shards=1)
    index = NeighbourIndex.load(str(tmp_path))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    exact_df = index.search(queries_df, 10, beam=None)
    assert_rows(exact_df, reference_nearest_neighbours(vectors, range(0, 2400, 50), 10))
    assert recall(index.search(queries_df, 10), exact_df) >= 0.95
    shard_sizes = [
        len(map_arrays(str(path))["nodes"]) for path in (tmp_path / "graphs").iterdir()
    ]
    assert sum(shard_sizes) == 2400 and max(shard_sizes) <= 800


def test_search_widens_beam_to_meet_recall_target(spark):
    # Random high-dimensional vectors are the worst case for graph search. A single cluster splits into two full shards.
    vectors = np.random.default_rng(0).normal(size=(8000, 128)).astype(np.float32)
    embeddings_df = table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    index = build_neighbour_index(
        embeddings_df, shard_vectors=4000, min_shards=1, max_examples=16
    )
    queries_df = embeddings_df.filter("vec_id % 16 = 0")
    exact_df = index.search(queries_df, 20, beam=None)
    assert (
        index.n_shards == 2
        and recall(index.search(queries_df, 20, beam=21), exact_df) < 0.9
    )
    assert recall(index.search(queries_df, 20), exact_df) >= 0.95


def test_queries_probe_few_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=12_000)
    ] + 0.4 * rng.normal(size=(12_000, 32))
    embeddings_df = table(
        spark, enumerate(vectors.astype(np.float32)), EMBEDDING_SCHEMA
    )
    index = build_neighbour_index(embeddings_df, shard_vectors=400)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    params = index.calibrate(queries_df, 10)
    assert index.n_shards >= 60 and params.reach <= len(vectors) / 10
    assert (
        recall(
            index.search(queries_df, 10, params.beam, params.reach),
            index.search(queries_df, 10, beam=None),
        )
        >= 0.95
    )


def test_tuning_selects_cheapest_params_that_meet_recall_target():
    required_params = [
        *[SearchParams(10, 32)] * 7,
        SearchParams(10, 128),
        SearchParams(30, 32),
        SearchParams(900, 512),
    ]
    assert [
        tune_search_params(required_params, target) for target in (0.7, 0.8, 0.9)
    ] == [(10, 32), (30, 32), (30, 128)]


def test_interrupted_build_resumes_from_completed_stages(spark, tmp_path, monkeypatch):
    vectors = dict(enumerate(generate_vectors("scattered", 200)))
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    with stopping_at("placed"):
        build_neighbour_index(embeddings_df, tmp_path)
    with pytest.raises(FileExistsError, match="other inputs"):
        build_neighbour_index(embeddings_df.filter("vec_id > 0"), tmp_path)
    checkpoint_mtimes = get_file_mtimes(tmp_path / "nodes") | get_file_mtimes(
        tmp_path / "centroids"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(neighbours, "write_manifest", lambda *_: 1 / 0)
        build_neighbour_index(embeddings_df, tmp_path)
    checkpoint_mtimes |= get_file_mtimes(tmp_path / "graphs")
    assert_rows(
        build_neighbour_index(embeddings_df, tmp_path).search(embeddings_df, 3),
        reference_nearest_neighbours(vectors, vectors, 3),
    )
    assert checkpoint_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_task_merges_results_across_assigned_shards(spark):
    # Small integers produce many tied scores, and there are more shards than vectors, so some shards are empty.
    vectors = dict(enumerate(np.random.default_rng(0).integers(1, 4, (40, 4)).tolist()))
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    assert_rows(
        build_neighbour_index(embeddings_df, min_shards=50).search(embeddings_df, 2),
        reference_nearest_neighbours(vectors, vectors, 2),
    )


def test_round_robin_distributes_groups_evenly_across_partitions(spark):
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = group_round_robin(spark.range(2 * n_partitions), col("id"), "id")
    tasks_df = grouped.applyInArrow(
        lambda _: pa.table({"task": [TaskContext.get().partitionId()]}), "task long"
    )
    assert sorted(row.task for row in tasks_df.collect()) == sorted(
        2 * [*range(n_partitions)]
    )


def test_handles_ties_duplicates_and_invalid_rows(spark, as_if_large):
    valid_vectors = {
        **dict.fromkeys(range(100, 300), [1, 1]),
        1: [2, 0],
        2: [0, 2],
        3: [-1, -3],
        4: [2.0**120, 0],
    }
    valid_vectors |= {5: [1, 2, 3], 6: [3, 2, 1], 7: [5]}
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [2, 0]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 20),
    ]
    embeddings_df = with_colliding_columns(table(spark, rows, EMBEDDING_SCHEMA))
    assert_rows(
        build_neighbour_index(embeddings_df).search(embeddings_df, 6),
        reference_nearest_neighbours(valid_vectors, valid_vectors, 6),
    )


def test_deduplicates_ids_with_multiple_vectors(spark):
    embeddings_df = table(
        spark, [(1, [1, 0]), (1, [0, 1]), (2, [1, 1])], EMBEDDING_SCHEMA
    )
    assert_rows(
        build_neighbour_index(embeddings_df).search(embeddings_df, 5),
        [(1, 1, 2, 1.0), (2, 1, 1, 1.0)],
    )


def test_empty_index_returns_no_results(spark):
    index = build_neighbour_index(table(spark, [], EMBEDDING_SCHEMA))
    assert index.search(table(spark, [(1, [1.0])], EMBEDDING_SCHEMA), 5).collect() == []
