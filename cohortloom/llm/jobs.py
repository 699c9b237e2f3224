"""Jobs that run each corpus operator on a directory of tables and return a compact, auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from cohortloom.llm import recipe
from cohortloom.llm.chat import format_conversations
from cohortloom.llm.decontamination import BenchmarkIndex
from cohortloom.llm.frames import digest, text_or_empty
from cohortloom.llm.identifiers import PII_DETECTORS
from cohortloom.llm.language_model import train_kneser_ney
from cohortloom.llm.merkle import MerkleManifest, build_manifest
from cohortloom.llm.mixing import plan_mix
from cohortloom.llm.neighbours import build_neighbour_index
from cohortloom.llm.periodic_runs import WORD, most_repeated
from cohortloom.llm.quality import train_quality_classifier
from cohortloom.llm.recipe import is_held_out, read_table
from cohortloom.llm.sanitising import TERM, sanitise
from cohortloom.llm.sharding import assign_shards
from cohortloom.llm.simhash import near_duplicate_groups
from cohortloom.llm.token_files import write_token_files


def kneser_ney_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram language model on four fifths of the documents, and score all of them."""
    docs = _read_documents(spark, input_dir).withColumn(
        "held_out", is_held_out(recipe.LANGUAGE_MODEL_FOLDS)
    )
    model = train_kneser_ney(
        docs.filter("NOT held_out"), recipe.NGRAM_ORDER, output_dir
    )
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def pivotal_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that every source reaches its target share of words."""
    plan = plan_mix(read_table(spark, input_dir, "documents"), recipe.MIXTURE)
    sampled_size = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def framed_token_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token records, read them back, and return each record's location, length and checksum."""
    return write_token_files(
        _read_documents(spark, input_dir), recipe.vocabulary(), output_dir
    ).audit(spark)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels, and score every document."""
    docs = _read_documents(spark, input_dir)
    scored = train_quality_classifier(
        docs, recipe.training_labels(spark, input_dir)
    ).score(docs)
    held_out = is_held_out(recipe.QUALITY_FOLDS)
    predicted = (col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure benchmark contamination by counting each document's overlapping words and matched benchmark items."""
    benchmark = BenchmarkIndex(
        read_table(spark, input_dir, "benchmark"), window=recipe.BENCHMARK_WINDOW
    )
    return benchmark.find(_read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, input_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's PII and the terms that reveal it, and return their spans with the sanitised text."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitise(_read_documents(spark, input_dir)).select(
        "doc_id",
        *map(count_spans, PII_DETECTORS),
        sha2(_format_spans(identifiers, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
        "sanitised",
    )


def minimax_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partition the documents in id order into shards of similar byte size, co-locating duplicate texts."""
    text = text_or_empty()
    doc_stats = _read_documents(spark, input_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        digest(text).alias("text_key"),
    )
    sharded = assign_shards(
        doc_stats, recipe.N_SHARDS, size="size", group="text_key", order="doc_id"
    )
    # Adding a shard rebalances the boundaries, so there is no stable assignment to report as `grown_shard`.
    sharded = sharded.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def maximal_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop conversations that are prefixes or duplicates of others, and render the rest for training."""
    chats = format_conversations(read_table(spark, input_dir, "conversations"))
    return chats.withColumn(
        "loss_spans", _format_spans(col("loss_spans"), "start", "end")
    )


def hnsw_neighbours(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings, and find the nearest neighbours (excluding self) of those whose id is a multiple of 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % recipe.QUERY_ID_STEP == 0)
    return build_neighbour_index(vectors, output_dir).search(
        queries, recipe.N_NEIGHBOURS
    )


def merkle_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents, grouped by language, and verify each document against the root."""
    docs = read_table(spark, input_dir, "documents")
    return audit_copy(build_manifest(docs, recipe.MANIFEST_SHAPE, output_dir), docs)


def audit_copy(manifest: MerkleManifest, copy: DataFrame) -> DataFrame:
    """Run `MerkleManifest.verify` on a copy of the documents, replacing each proof with its digest."""
    return manifest.verify(copy).select(
        col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        sha2(array_join("proof.siblings", ""), 256).alias("proof_sha256"),
        "folded_root",
        (col("status") == "intact").alias("verified"),
    )


def periodic_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the periodic runs (repeating word sequences) in each document and report the most repeated one."""
    return summarise_runs(_read_documents(spark, input_dir))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of all runs and of the collapsed text's words."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed_words = regexp_extract_all("collapsed", lit(WORD), 0)
    docs_with_runs = recipe.RUN_FINDER.find(docs.select("doc_id", "text")).withColumn(
        "best", most_repeated("runs")
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(array_join(collapsed_words, " "), 256).alias("collapsed_sha256"),
    )


def sentence_piece_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with an EOS id, decode them, and return digests of the ids and text."""
    return (
        recipe.load_sentence_pieces()
        .round_trip(_read_documents(spark, input_dir), add_end=True)
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's `fields` with colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
