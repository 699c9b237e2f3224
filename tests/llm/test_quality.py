"""Tests for word vectors, the neural network and the quality classifier built on them."""

import re
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm.kernels import mix64
from cohortloom.llm.network import fit_temperature, fit_network
from cohortloom.llm.quality import QualityClassifier, train_quality_classifier
from cohortloom.llm.word_vectors import WORDS_AND_SYMBOLS, learn_word_vectors
from cohortloom.llm.words import Words
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def make_document(seed):
    """Generate synthetic prose, or one of three low-quality variants of it for every fourth seed."""
    words = generate_text(80, seed).split()
    low_quality_variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * 80),
    ]
    return " ".join(words) if seed % 4 else low_quality_variants[seed % 3]


@pytest.fixture(scope="module")
def docs(spark):
    return with_colliding_columns(
        table(
            spark,
            [*[(seed, make_document(seed)) for seed in range(600)], *edge_case_rows()],
        )
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    edge_case_labels = [
        (None, 1),
        (500, None),
        (501, 7),
        (502, 0),
        (502, 1),
        (1, 1),
        (10**9, 0),
    ]
    labels = table(
        spark,
        [*[(seed, int(seed % 4 > 0)) for seed in range(400)], *edge_case_labels],
        LABEL_SCHEMA,
    )
    return train_quality_classifier(
        docs, with_colliding_columns(labels), max_examples=350
    )


def test_classifies_unlabelled_documents(docs, classifier):
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns
    retained_ids = {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 400 AND 599").collect()
    }
    assert len(retained_ids ^ {seed for seed in range(400, 600) if seed % 4}) <= 2


def test_scores_are_probabilities_that_depend_only_on_text(docs, classifier, tmp_path):
    classifier.save(f"{tmp_path}/model.npz")
    loaded = QualityClassifier.load(f"{tmp_path}/model.npz")
    rows = [
        *classifier.score(docs).collect(),
        *loaded.score(docs.repartition(5)).collect(),
    ]
    assert len(rows) == 2 * docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(
    spark, docs, classifier, labels, score
):
    prior = train_quality_classifier(
        docs, table(spark, labels, LABEL_SCHEMA), vectors=classifier.vectors
    )
    assert [
        row.score for row in prior.score(docs).select("score").distinct().collect()
    ] == [pytest.approx(score)]


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        train_quality_classifier(empty_df, table(spark, [], LABEL_SCHEMA))
        .score(empty_df)
        .collect()
        == []
    )


def test_words_with_identical_context_get_identical_vectors(spark):
    rows = list(
        enumerate(["the old cat sat down", "the old dog sat down", "1 2 three 4 5"] * 5)
    )
    vectors = learn_word_vectors(table(spark, rows))
    cat, dog, three, unseen = vectors.pool([b"cat", b"dog", b"three", b"unseen"])
    assert (
        (cat @ dog, cat @ cat) == pytest.approx((1, 1))
        and abs(cat @ three) < 0.5
        and not unseen.any()
    )
    assert (
        learn_word_vectors(table(spark, rows, partitions=1)).table == vectors.table
    ).all()


def test_large_vocabulary_has_no_vector_collisions(spark):
    # Synthetic vocabulary: 100,000 rare tokens interleaved with a few frequent ones.
    texts = [
        " ".join(f"r{doc_id}x{pos} f{pos % 7}" for pos in range(1000))
        for doc_id in range(100)
    ]
    vectors = learn_word_vectors(table(spark, enumerate(texts)))
    assert not vectors.pool([f"unseen{i}".encode() for i in range(1000)]).any()

    sums = {token: np.zeros(64) for token in texts[0].split()}
    for text in texts:
        columns = (
            mix64(np.pad(Words([text.encode()], WORDS_AND_SYMBOLS).hashes(), 2)).view(
                np.uint16
            )
            >> 10
        )
        for pos, token in enumerate(text.split()):
            if token in sums:
                neighbours = columns.reshape(-1, 4)[[pos, pos + 1, pos + 3, pos + 4]]
                sums[token] += np.bincount(neighbours.ravel(), [1, -1] * 8, 64)
    expected = [total / np.linalg.norm(total) for total in sums.values()]
    assert np.allclose(
        vectors.pool([token.encode() for token in sums])[:, :64], expected, atol=1e-6
    )


def test_vectors_are_independent_of_sharding_and_fan_out(docs, classifier):
    sharded = learn_word_vectors(docs, shard_text_bytes=20_000, fan_out=3)
    assert (
        sharded.n_shards > 9
        and sharded.n_files == 3
        and (sharded.table == classifier.vectors.table).all()
    )


def test_scores_match_reference_indexing_pooling_and_forward_pass(docs, classifier):
    def tokenize(text):
        return re.findall(
            rb"[0-9A-Za-z\x80-\xFF]+|[\r\n]+|[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]+",
            (text or "").encode(),
        )

    @cache
    def get_index_vector(token):
        hashes = (
            Words([token], WORDS_AND_SYMBOLS).hashes()
            if token
            else np.zeros(1, np.uint64)
        )
        return np.bincount(mix64(hashes).view(np.uint16) >> 10, [1, -1, 1, -1], 64)

    rows = classifier.score(docs).collect()
    sums = defaultdict(lambda: np.zeros(64))
    for padded in ([None, None, *tokenize(row.text), None, None] for row in rows):
        for pos in range(2, len(padded) - 2):
            sums[padded[pos]] += sum(
                get_index_vector(padded[pos + offset]) for offset in (-2, -1, 1, 2)
            )

    network = classifier.network
    for row in rows:
        vectors = np.array(
            [sums[t] / max(np.linalg.norm(sums[t]), 1) for t in tokenize(row.text)]
            or [np.zeros(64)]
        )
        mean_sq_diff = (np.diff(vectors, axis=0) ** 2).sum(axis=0) / len(vectors)
        variance = vectors.var(axis=0)
        pooled = np.concatenate(
            [
                vectors.mean(axis=0),
                variance**0.5,
                (variance - mean_sq_diff / 2) / (variance + 1e-6),
            ]
        )
        inputs = (pooled - network.centre) / network.spread
        hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
        (logit,) = (
            hidden @ network.output_weights + network.output_bias
        ) / network.temperature
        # For a single repeated token, the variance is just rounding noise because the library uses single precision.
        tolerance = 1e-4 if len(set(tokenize(row.text))) != 1 else 0.05
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=tolerance)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) >= 0.5) == labels[2000:]) > 0.97
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
