"""Tests for the corpus jobs and pipeline on the provided datasets."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortloom.llm import jobs, recipe, statements
from cohortloom.sources.files import write_table
from tests.llm import plain
from tests.llm.support import edge_case_rows, table, with_colliding_columns
from tests.support.compare import assert_rows, assert_same_table, run_sql
from tests.support.faults import stopping_at, get_file_mtimes
from tests.support.settings import settings


def column_by_id(input_dir, table_name, column):
    arrow_table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(
        zip(
            arrow_table.column(0).to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )


def run_all_stages(spark, docs_df, input_dir, output_dir):
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], input_dir), str(output_dir), name)
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (jobs.maximal_chats, statements.MAXIMAL_CHATS_SQL),
    ],
    ids=["overlap", "chats"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same_table(job(spark, medium_dir), run_sql(sql, medium_dir))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scores = jobs.kneser_ney_scores(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert set(held_out.doc_id) == {
        doc_id for doc_id in scores.doc_id if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert (
        set(scores.train_tokens) == {training.n_tokens.sum()}
        and (training.n_known == training.n_tokens).all()
    )
    assert held_out.score.sum() > held_out.base_score.sum()


def test_quality_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = column_by_id(medium_dir, "labels", "quality")
    held_out = jobs.quality_scores(spark, medium_dir).where("held_out").collect()
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in held_out
                if row.doc_id in labels
            ]
        )
        >= 0.97
    )


def test_reports_pii_spans_and_leaves_clean_documents_unchanged(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    for row in jobs.personal_data_spans(spark, small_dir).collect():
        expected_spans = plain.find_pii_spans(text := texts.pop(row.doc_id))
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert bool(expected_spans) == bool(row.spans) == (row.sanitised != text)
    assert not texts


def test_hnsw_neighbours_meet_recall_target(spark, medium_dir):
    embeddings_by_id = column_by_id(medium_dir, "embeddings", "embedding")
    ids = np.array(list(embeddings_by_id))
    vectors = np.array(list(embeddings_by_id.values()))
    scores = {
        query_id: np.where(
            ids == query_id, -np.inf, vectors @ embeddings_by_id[query_id]
        )
        for query_id in ids[ids % 20 == 0]
    }
    expected = {
        (query_id, vec_id)
        for query_id in scores
        for vec_id in ids[np.argsort(-scores[query_id])[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.hnsw_neighbours(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_each_pipeline_stage_transforms_its_input(spark, medium_dir, tmp_path):
    docs_df = recipe.read_table(spark, medium_dir, "documents")
    raw, filtered, deduplicated, decontaminated, mixed, records = run_all_stages(
        spark, docs_df, medium_dir, tmp_path
    )
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) >= set(mixed)
    )

    fingerprints = {row.doc_id: plain.simhash(row.text) for row in filtered}
    groups = {
        member: group
        for group in plain.components(plain.close_pairs(fingerprints.values(), 4))
        for member in group
    }
    canonical_ids = {
        groups.get(fingerprint, fingerprint): doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(canonical_ids.values())

    overlap = run_sql(statements.BENCHMARK_OVERLAP_SQL, medium_dir).to_pylist()
    contaminated_ids = {row["doc_id"] for row in overlap if row["contaminated"]}
    assert Counter(decontaminated) == Counter(
        row for row in deduplicated if row.doc_id not in contaminated_ids
    )
    words_before, words_after = (
        sum(len(plain.words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and max(Counter(mixed).values()) == 2
    )
    assert_rows(
        records, list(plain.token_digests((row.doc_id, row.text) for row in mixed))
    )


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, small_dir, tmp_path):
    # Without labels the classifier rejects nothing, so the edge-case rows reach every stage.
    recipe.read_table(spark, small_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    recipe.read_table(spark, small_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_colliding_columns(table(spark, edge_case_rows()))
    raw, filtered, *_, mixed, records = run_all_stages(
        spark, docs_df, tmp_path, tmp_path
    )
    assert len(filtered) == len(raw) and mixed
    assert Counter(row.doc_id for row in records) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        recipe.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_pipeline_resumes_from_completed_stages(
    spark, small_dir, medium_dir, tmp_path
):
    work_dir = tmp_path / "work"
    token_dir = tmp_path / "tokens"
    with settings(spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: str(token_dir)}):
        with stopping_at("benchmark_decontamination"):
            corpus_pipeline.run(spark, small_dir, work_dir)
        checkpoint_mtimes = get_file_mtimes(
            work_dir / "quality_classifier"
        ) | get_file_mtimes(work_dir / "simhash_near_dedup")
        with stopping_at("token_records"):
            corpus_pipeline.run(spark, small_dir, work_dir)
        checkpoint_mtimes |= get_file_mtimes(
            work_dir / "source_mixing"
        ) | get_file_mtimes(token_dir)
        resumed_df = corpus_pipeline.run(spark, small_dir, work_dir)
        assert checkpoint_mtimes.items() <= get_file_mtimes(tmp_path).items()
        with pytest.raises(FileExistsError, match="other inputs"):
            corpus_pipeline.run(spark, medium_dir, work_dir)
        with pytest.raises(FileExistsError, match="finished output"):
            corpus_pipeline.run(spark, small_dir)
    assert_rows(resumed_df, corpus_pipeline.run(spark, small_dir))
