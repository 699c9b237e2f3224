"""Tests for source mixing: per-source targets, dependent rounding and the sampled output."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, length

from cohortloom.llm import mixing
from cohortloom.llm.frames import document_key
from cohortloom.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm import plain
from tests.llm.support import edge_case_rows, table, with_colliding_columns
from tests.support.compare import as_dicts, as_tuples, assert_rows


def make_sized_documents(sizes_by_source):
    sizes = [
        (source, size)
        for source, source_sizes in sizes_by_source.items()
        for size in source_sizes
    ]
    return [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    rows = make_sized_documents(
        {
            None: [100] * 4,
            "é": [100] * 3,
            "a": [40, 50],
            "B": [10],
            "😀": [0],
            "～": [200],
        }
    )
    plan_df = plan_mix(
        table(spark, rows), Mixture((5, 2, 1), total_ratio=1.5, max_copies=2)
    )
    # Weights are B 5, a 2, é 1, U+FF5E 5, the emoji 2 and null 1. Four sources hit max_copies, leaving 900 words.
    expected = {"B": 20.0, "a": 180.0, "é": 450.0, "～": 400.0, "😀": 0.0, None: 450.0}
    assert_rows(plan_df.select("source", "target").distinct(), list(expected.items()))


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    rows = make_sized_documents(
        {
            "hot": [1 + i % 37 for i in range(900)],
            "b": range(60),
            None: [5] * 200,
            "unlisted": [9, 9],
        }
    )
    mixture = Mixture(
        {"hot": 3, "b": 1, None: 0.2}, total_ratio=0.7, max_copies=2, fan_in=8
    )
    plan = plan_mix(table(spark, rows), mixture).toArrow()
    assert sorted(plan["doc_id"].to_pylist()) == list(range(len(rows)))
    for source in ("hot", "b", None, "unlisted"):
        source_rows = [row for row in as_dicts(plan) if row["source"] == source]
        target, sampling_rate = (
            source_rows[0]["target"],
            source_rows[0]["target"] / source_rows[0]["source_size"],
        )
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) < max(row["size"] for row in source_rows)
        assert all(abs(row["copies"] - sampling_rate) < 1 for row in source_rows)
    assert as_tuples(
        plan_mix(table(spark, rows[::-1], partitions=5), mixture)
    ) == as_tuples(plan)


def test_rounding_matches_reference_pivotal_sampling_with_same_draws(spark):
    docs_df = table(
        spark, make_sized_documents({"a": [1 + i * i % 41 for i in range(120)]})
    )
    keyed_df = docs_df.select(
        document_key("source").alias("key"), "doc_id", length("text") / 2
    )
    rows_with_draws = sorted(
        keyed_df.select(
            "*", mixing._seeded_uniform(0, 0), mixing._seeded_uniform(0, 1)
        ).collect()
    )
    plan = plan_mix(docs_df, Mixture([1], total_ratio=1.375)).collect()
    candidates = [
        [doc_id, size, 0.375 * size, uniform_draw]
        for _, doc_id, size, uniform_draw, _ in rows_with_draws
    ]
    selected_ids = plain.pivotal_winners(
        candidates, {row[1]: row[-1] for row in rows_with_draws}
    )
    assert {row.doc_id: row.copies for row in plan} == {
        doc_id: 1 + (doc_id in selected_ids) for doc_id in range(120)
    }


def test_inclusion_probability_is_independent_of_document_length(spark):
    docs_df = table(spark, make_sized_documents({"a": [0, 1, 40] * 2000}))
    inclusion_rates_df = (
        plan_mix(docs_df, Mixture([1], total_ratio=0.3))
        .groupBy("size")
        .agg(avg("copies"))
    )
    assert dict(inclusion_rates_df.collect()) == pytest.approx(
        {0: 0.3, 1: 0.3, 40: 0.3}, abs=0.04
    )


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (doc_id, text, None if text else "") for doc_id, text in edge_case_rows()
    ] + make_sized_documents({"a": [3000] * 20})
    docs_df = with_colliding_columns(table(spark, rows))
    mixture = Mixture((5, 2, 1), total_ratio=1.5, max_copies=2)
    plan = plan_mix(docs_df, mixture).collect()
    assert_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(plain.words(row[1]))) for row in rows],
    )
    mixed_df = mix_sources(docs_df, mixture)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(plain.words(row.text))) for row in mixed_df.collect())
        == expected_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    assert [
        row.copies for row in plan_mix(table(spark, rows), Mixture([1])).collect()
    ] == [0] * len(rows)


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": {"a": -1}}, {"weights": [1], "fan_in": 1}]
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError, match="mixture"):
        Mixture(**settings)
