"""Tests for shard assignment, with minimax boundaries checked against a dynamic programming reference."""

import random
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, md5

from cohortloom.llm.sharding import assign_shards, minimax_cuts, write_shards
from tests.llm import plain
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)


def shard_by_length(docs, n_shards):
    return assign_shards(
        docs, n_shards, size=length("text"), group=md5("text"), order="doc_id"
    )


@pytest.mark.parametrize(
    ("seed", "n_groups", "n_shards"), [(0, 200, 8), (1, 120, 30), (2, 3, 8), (3, 50, 1)]
)
def test_cuts_minimise_largest_shard_size(spark, seed, n_groups, n_shards):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(n_groups)]
    end_offsets = list(accumulate(sizes))
    cuts = minimax_cuts(
        table(spark, zip(end_offsets), pa.schema({"end": pa.int64()})),
        n_shards,
        resolution_bits=3,
    )
    assert (
        len(cuts) == n_shards
        and set(cuts) <= set(end_offsets)
        and cuts[-1] == end_offsets[-1]
    )
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == plain.min_shard_capacity(sizes, n_shards)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([1400, *[10] * 280], [1400, *[400] * 7]),
        ([*[10] * 120, 1400, *[10] * 160], [*[400] * 3, 1400, *[400] * 4]),
        ([*[10] * 240, 5000, 1400], [*[400] * 6, 5000, 1400]),
        ([3, 900, 2], [3, 900, 2, *[0] * 5]),
    ],
)
def test_isolates_oversized_groups_and_balances_remaining_shards(
    spark, sizes, expected
):
    end_offsets_df = table(
        spark, zip(accumulate(sizes)), pa.schema({"end": pa.int64()})
    )
    assert minimax_cuts(end_offsets_df, 8, resolution_bits=3) == list(
        accumulate(expected)
    )


@pytest.mark.parametrize(
    ("n_groups", "counts"), [(17, [3, *[2] * 7]), (11, [*[2] * 3, *[1] * 5])]
)
def test_few_equal_sized_groups_leave_no_empty_shards(spark, n_groups, counts):
    end_offsets_df = table(
        spark, zip(accumulate([700] * n_groups)), pa.schema({"end": pa.int64()})
    )
    assert minimax_cuts(end_offsets_df, 8, resolution_bits=3) == [
        700 * total for total in accumulate(counts)
    ]


def test_preserves_groups_and_order_with_contiguous_slots(spark, tmp_path, as_if_large):
    rows = [
        *[
            (i, "hot" if i % 3 == 1 else generate_text(900, i % 110))
            for i in range(180)
        ],
        *edge_case_rows(),
        *[(5, "x")] * 40,
    ]
    sharded_df = shard_by_length(with_colliding_columns(table(spark, rows)), 6).select(
        "doc_id", "text", "shard", "slot"
    )
    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert len(result) == len(rows)

    groups = [list(members) for _, members in groupby(result, lambda row: row.text)]
    assert len(groups) == len({text for _, text in rows}) and all(
        group[0].shard == group[-1].shard for group in groups
    )
    first_ids = [group[0].doc_id for group in groups]
    assert first_ids == [*sorted(first_ids[:-1]), None]

    def get_total_size(members):
        return sum(max(len(row.text or ""), 1) for row in members)

    shards = [list(members) for _, members in groupby(result, lambda row: row.shard)]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert max(map(get_total_size, shards)) == plain.min_shard_capacity(
        list(map(get_total_size, groups)), 6
    )

    write_shards(sharded_df, f"{tmp_path}/out")
    assert pq.read_table(tmp_path / "out" / "shard=1")["slot"].to_pylist() == list(
        range(len(shards[1]))
    )


def test_handles_empty_input(spark):
    assert shard_by_length(table(spark, []), 8).collect() == []
