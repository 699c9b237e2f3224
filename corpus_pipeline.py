"""Convert raw documents into token files for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages process text without truncation, treat null text as empty and return no rows for empty input. All but
the last pass extra columns through, regardless of their names.

Token files are written to the directory set by `spark.cohortloom.tokenDir`, defaulting to a new directory
under `spark.checkpoint.dir`. If a work directory is given, an interrupted run resumes from it.

    spark-submit --conf spark.cohortloom.tokenDir=tokens corpus_pipeline.py tables --work-dir stages
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm import recipe
from cohortloom.llm.decontamination import BenchmarkIndex
from cohortloom.llm.mixing import mix_sources
from cohortloom.llm.quality import train_quality_classifier
from cohortloom.llm.resuming import StagedFolder, checksum
from cohortloom.llm.shared import is_finished
from cohortloom.llm.simhash import drop_near_duplicates
from cohortloom.llm.token_files import TokenFiles, write_token_files
from cohortloom.scratch import output_folder
from cohortloom.session import build_session
from cohortloom.sources.files import qualify_path

TOKEN_FOLDER_SETTING = "spark.cohortloom.tokenDir"
INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Identical texts get the same result, and the threshold is inclusive. Without labels, all documents are kept.
    """
    classifier = train_quality_classifier(docs, recipe.training_labels(spark, sf_dir))
    return classifier.keep_good(docs, recipe.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster.

    Null IDs sort last, and ties are broken by hash. Identical rows count as duplicates, as do all texts without words.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Duplicate rows get the same result, and empty texts are kept."""
    benchmark = BenchmarkIndex(
        recipe.read_table(spark, sf_dir, "benchmark"), window=recipe.BENCHMARK_WINDOW
    )
    return benchmark.keep_clean(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep the original document ID.

    Null is treated as a separate source, and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, recipe.MIXTURE)


def encode_as_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write one token record per row, then read the records back and return an audit listing.

    Empty text encodes to just the end token ID. Null document IDs sort last, and ties are broken by text hash.
    """
    token_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None)
    return write_token_files(docs, recipe.vocabulary(), token_dir).audit(spark)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_records", encode_as_token_records),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Stages already completed in `work_dir` are skipped. The work directory is rejected if the input files or
    settings have changed, and the token directory is rejected if it holds completed output from a different run.
    """
    token_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None)
    checksums = [
        _file_checksum(recipe.read_table(spark, sf_dir, table))
        for table in INPUT_TABLES
    ]
    stage_store = StagedFolder(
        spark,
        output_folder(spark, work_dir),
        (checksums, recipe.PIPELINE_SETTINGS, token_dir),
    )
    *selection_stages, (last_name, last_stage) = STAGES
    tokens_written = bool(token_dir) and is_finished(spark, token_dir)
    if tokens_written and not all(
        stage_store.has(name) for name, _ in selection_stages
    ):
        raise FileExistsError(f"{token_dir} already holds a finished output.")

    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in selection_stages:
        docs = stage_store.table(name, partial(stage, spark, docs, sf_dir))
    if tokens_written:
        return stage_store.table(
            last_name,
            partial(TokenFiles.load(qualify_path(spark, token_dir)).audit, spark),
        )
    return stage_store.table(last_name, partial(last_stage, spark, docs, sf_dir))


def _file_checksum(df: DataFrame) -> tuple[int, int]:
    """Compute a checksum of a table's file names, sizes and modification times without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    return checksum(
        df.select(
            metadata["file_name"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).distinct()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "input_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "--work-dir",
        help="folder for the stages' results, from which a stopped run resumes",
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input_dir, options.work_dir).show()
