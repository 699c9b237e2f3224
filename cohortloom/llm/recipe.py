"""Shared configuration for the corpus jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cohortloom.llm.encoding import Vocabulary
from cohortloom.llm.merkle import TreeShape
from cohortloom.llm.mixing import Mixture
from cohortloom.llm.periodic_runs import RunFinder
from cohortloom.llm.sentence_pieces import SentencePieces

NGRAM_ORDER = 3
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3
QUALITY_THRESHOLD = 0.5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW = 10
MIXTURE = Mixture(weights=(5, 2, 1), total_ratio=1.5, max_copies=2)
PIPELINE_SETTINGS = (
    QUALITY_FOLDS,
    QUALITY_THRESHOLD,
    SHINGLE_WORDS,
    MAX_BIT_DISTANCE,
    BENCHMARK_WINDOW,
    MIXTURE,
)
N_SHARDS = 8
N_NEIGHBOURS = 20
QUERY_ID_STEP = 20
MANIFEST_SHAPE = TreeShape(
    ("doc_id", "source", "lang", "n_chars", "text"),
    key="doc_id",
    group="lang",
    fan_out=8,
)
RUN_FINDER = RunFinder(min_words=24, min_repeats=3)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or folder `<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout fold."""
    return read_table(spark, folder, "labels").filter(~is_held_out(QUALITY_FOLDS))


def vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary(
        _tokenizer_file(folder, "word_bpe_49k.json"), end_id=1, drops_spaces=True
    )


def load_sentence_pieces(folder: str | None = None) -> SentencePieces:
    """Load the SentencePiece vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return SentencePieces(_tokenizer_file(folder, "piece_bpe_32k.model"))


def _tokenizer_file(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
