"""A quality classifier: pooled random-indexing word vectors, a two-layer network and calibrated probabilities.

Scores depend only on the text. Word vectors are trained on all texts; labels are used only to train the network.
"""

import os
import posixpath
import uuid
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from cohortloom.llm.frames import pack_rows, text_or_empty, unpack_rows
from cohortloom.llm.network import Network, fit_network
from cohortloom.llm.shared import WorkerLocal, publishing, seekable
from cohortloom.llm.word_vectors import WordVectors, learn_word_vectors
from cohortloom.llm.words import make_text_udf

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier. Its word vectors grow with the vocabulary and live on storage shared by all executors."""

    vectors: WordVectors
    network: Network

    @classmethod
    def load(cls, path: str) -> "QualityClassifier":
        """Load the classifier saved at `path`. Its parent folder must be accessible to all executors."""
        parent = posixpath.dirname(
            path if "://" in path else os.path.abspath(path.removeprefix("file:"))
        )
        with seekable(path) as file, np.load(file) as arrays:
            fan_out, *shape = arrays["shape"].tolist()
            vectors = WordVectors(
                posixpath.join(parent, arrays["folder"].item()), *shape, fan_out=fan_out
            )
            return cls(
                vectors, Network(*[arrays[field.name] for field in fields(Network)])
            )

    def save(self, path: str) -> None:
        """Save the classifier as a NumPy archive and copy its word vectors to a new sibling folder."""
        name = f"word-vectors-{uuid.uuid4().hex}"
        copy = self.vectors.copy_to(posixpath.join(posixpath.dirname(path), name))
        with publishing(path) as stream:
            np.savez(
                stream,
                folder=name,
                shape=[copy.fan_out, copy.n_shards, copy.dimensions],
                **vars(self.network),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each row's full `text` has label 1.

        Null, empty or blank text is scored as the zero vector. Identical texts get identical scores,
        and empty input gives empty output.
        """
        return unpack_rows(
            pack_rows(docs, score=self._probability(docs.sparkSession)), "score"
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows with a score of at least `threshold`."""
        return docs.filter(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        classifier = WorkerLocal(spark, lambda: self)
        return make_text_udf(
            lambda texts: classifier.get()._score_texts(texts), "double"
        )(text_or_empty())

    def _score_texts(self, texts: list[bytes]) -> pa.Array:
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    vectors: WordVectors | None = None,
    seed: int = 0,
) -> QualityClassifier:
    """Train word vectors on all of `docs`, unless `vectors` is given, and fit the network on labelled documents.

    `labels` has `doc_id` and a 0/1 column named by `label_col`. Other values, null ids, unmatched ids and ids
    with conflicting labels are ignored, and rows are deduplicated. At most `max_examples` examples, sampled
    by id hash, are collected to the driver for training. With no examples, every text scores 0.5.
    """
    vectors = vectors or learn_word_vectors(docs)
    shared = WorkerLocal(docs.sparkSession, lambda: vectors)
    pool_udf = make_text_udf(
        lambda texts: pa.array([row.tobytes() for row in shared.get().pool(texts)]),
        "binary",
    )

    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", pool_udf("text").alias("features"))
        .distinct()
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_examples)
        .toArrow()
    )
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float32
    ).reshape(-1, vectors.n_features)
    return QualityClassifier(
        vectors, fit_network(features, examples["label"].to_numpy(), seed=seed)
    )
