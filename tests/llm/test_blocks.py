"""Tests for partitioning partial aggregates into blocks and routing them to shards."""

import numpy as np
import pytest

from cohortloom.llm import blocks
from cohortloom.llm.shard_files import ShardFiles
from cohortloom.llm.tallies import Tally


def random_tally(seed):
    keys = np.random.default_rng(seed).integers(300, size=(2, 20_000), dtype=np.uint64)
    return Tally.of(list(keys), [np.ones(20_000, np.uint8)])


def merge(arrived):
    return Tally.of_blocks(2, 1, arrived)


def sum_batches(batches):
    merged = merge(
        [
            blocks.Block(columns)
            for batch in batches
            for columns in batch["columns"].to_pylist()
        ]
    )
    return np.stack([*merged.keys, *merged.counts]).tolist()


@pytest.mark.parametrize(
    ("n_shards", "n_blocks"), [(32, 32), (65_536, 256), (6_000_000, 256)]
)
def test_partitions_aggregate_into_bounded_number_of_blocks(n_shards, n_blocks):
    batch = blocks.cut(random_tally(0), ShardFiles("unused", n_shards), sender=5)
    assert (
        len(batch) == n_blocks
        and sum_batches([batch])
        == np.stack([*random_tally(0).keys, *random_tally(0).counts]).tolist()
    )


def test_relay_merges_oversized_input_in_batches_without_data_loss(monkeypatch):
    monkeypatch.setattr(blocks, "RELAY_BYTES", 10_000)
    files = ShardFiles("unused", 16, fan_out=4)
    input_batches = [
        blocks.cut(random_tally(seed), files, sender=4 * seed + 1).slice(2, 1)
        for seed in range(9)
    ]
    output_batches = list(blocks._merge_and_forward(files, 1, merge, input_batches))
    assert len(output_batches) > 1 and all(
        batch["address"].to_pylist() == [8, 9, 10, 11] for batch in output_batches
    )
    assert sum_batches(output_batches) == sum_batches(input_batches)
