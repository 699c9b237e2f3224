"""Tests for the Kneser-Ney model (against a reference implementation) and its on-disk hash arrays."""

import numpy as np
import pytest

from cohortloom.llm.hash_arrays import HashArrays
from cohortloom.llm.kernels import group_hashes, mix64
from cohortloom.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    train_kneser_ney,
)
from tests.llm import plain
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

TRAINING_ROWS = [
    *[(seed, generate_text(120, seed, vocabulary=900)) for seed in range(80)],
    *edge_case_rows(),
]
HELD_OUT_ROWS = [
    (seed, generate_text(60, seed, vocabulary=1500)) for seed in range(100, 110)
]
SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score", "score"


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (3, 3), (4, 256)])
def test_scores_match_reference_model(spark, tmp_path, order, fan_out):
    train_kneser_ney(
        with_colliding_columns(table(spark, TRAINING_ROWS)),
        order,
        tmp_path,
        shard_text_bytes=20_000,
        fan_out=fan_out,
    )
    model = KneserNeyModel.load(str(tmp_path))
    reference_model = plain.KneserNey([text for _, text in TRAINING_ROWS], order)
    rows = [*TRAINING_ROWS[-30:], *HELD_OUT_ROWS]
    scored_df = model.score(with_colliding_columns(table(spark, rows)))
    assert_rows(
        scored_df.select(*SCORE_COLUMNS),
        [(doc_id, *reference_model.measure(text)) for doc_id, text in rows],
    )
    assert any(discounts != FALLBACK_DISCOUNTS for discounts in model.discounts)
    with pytest.raises(FileExistsError):
        train_kneser_ney(table(spark, HELD_OUT_ROWS), order, tmp_path)


def test_reference_model_probabilities_sum_to_one():
    reference_model = plain.KneserNey([text for _, text in TRAINING_ROWS[:20]], 3)
    for context in [
        (plain.START, plain.START),
        ("an", "en"),
        ("unseen", "an"),
        ("unseen", "unseen"),
    ]:
        total = sum(
            reference_model.probability((*context, token))
            for token in [*reference_model.unigrams, "unseen"]
        )
        assert total == pytest.approx(1)


def test_handles_empty_tables(spark):
    model = train_kneser_ney(table(spark, []))
    assert (model.n_tokens, model.n_types) == (0, 0)
    assert_rows(
        model.score(table(spark, [(1, "two words")])).select(*SCORE_COLUMNS),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(table(spark, [])).collect() == []


def test_degenerate_counts_of_counts_use_fallback_discounts():
    assert estimate_discounts({1: 100, 2: 25, 3: 10, 4: 5}) == pytest.approx(
        [2 / 3, 1.2, 5 / 3]
    )
    assert estimate_discounts({1: 100, 2: 25, 3: 10}) == FALLBACK_DISCOUNTS
    assert estimate_discounts({1: 100, 2: 1, 3: 90, 4: 5}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(("n_shards", "n_files"), [(3, 3), (20_000, 254)])
def test_hash_arrays_round_trip_with_bounded_file_count(tmp_path, n_shards, n_files):
    hashes = np.sort(mix64(np.arange(5000)))
    counts = np.stack([hashes % 7 + 1, hashes >> 24 + hashes % 40])
    store = HashArrays(str(tmp_path), n_shards, width=2, tail_bytes=4)
    offsets = np.searchsorted(store.shards_of(hashes), np.arange(n_shards + 1))
    for file_index in range(store.n_files):
        with store.writing(file_index) as write:
            for shard_slice in (
                slice(*offsets[shard : shard + 2])
                for shard in store.shards_in(file_index)
            ):
                write(
                    store.shard_arrays(
                        hashes[shard_slice], list(counts[:, shard_slice])
                    )
                )
    assert len(list(tmp_path.iterdir())) == n_files
    lookup_indices = np.random.default_rng(0).integers(5000, size=9000)
    assert (store.find(hashes[lookup_indices]) == counts[:, lookup_indices]).all()
    assert not store.find(mix64(np.arange(5000, 9000))).any()


def test_hashes_differing_only_in_low_bits_form_separate_groups():
    hashes = np.array([3, 1, 3, 2, 1], np.uint64)
    distinct, order, group_starts = group_hashes(hashes)
    assert (distinct.tolist(), hashes[order].tolist(), group_starts.tolist()) == (
        [1, 2, 3],
        [1, 1, 2, 3, 3],
        [0, 2, 3],
    )
