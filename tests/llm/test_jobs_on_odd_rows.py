"""Tests comparing document jobs column by column with reference implementations on synthetic edge-case data."""

import os
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortloom.llm import jobs
from tests.llm import plain
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.background import running_ahead
from tests.support.compare import assert_rows

PROSE = [generate_text(60, seed) for seed in range(60)]
JUNK = ["!! ".join(text.split()).upper() for text in PROSE[:20]]
TEXTS = [
    *PROSE,
    *JUNK,
    *EDGE_CASE_TEXTS[:-1],
    "again " * 900,
    *PROSE[:3],
    f"{PROSE[4]} mail a@example.org from 10.0.0.1",
]
DOCS = {
    doc_id: (text, ["web", None, "Books"][doc_id % 3])
    for doc_id, text in enumerate(TEXTS, -2)
}
BENCHMARK_ITEMS = [
    (10, PROSE[5][:90]),
    (9, PROSE[5][40:]),
    (3, "ÄRGER ärger"),
    (4, None),
]


def fold(doc_id, n_folds):
    return zlib.crc32(b"%d" % doc_id) % n_folds


def language_scores():
    model = plain.KneserNey(
        [text for doc_id, (text, _) in DOCS.items() if fold(doc_id, 5) != 1], 3
    )
    for doc_id, (text, _) in DOCS.items():
        n_tokens, n_known, *scores = model.measure(text)
        counts = n_tokens, n_known, model.unigrams.total()
        yield doc_id, fold(doc_id, 5) == 1, *counts, *scores, 10 ** (
            -scores[1] / n_tokens
        )


def token_records():
    return plain.token_digests((doc_id, text) for doc_id, (text, _) in DOCS.items())


def overlaps():
    for doc_id, (text, _) in DOCS.items():
        n_words, n_matched, item_ids, *_ = plain.overlap(text, BENCHMARK_ITEMS, 10)
        yield doc_id, n_words, n_matched, len(item_ids), plain.sha256(
            ",".join(item_ids)
        ), n_matched > 0


def duplicate_groups():
    fingerprints = {doc_id: plain.simhash(text) for doc_id, (text, _) in DOCS.items()}
    groups = {
        member: group
        for group in plain.components(plain.close_pairs(fingerprints.values(), 4))
        for member in group
    }
    for doc_id, fingerprint in fingerprints.items():
        yield doc_id, f"{fingerprint % 2**64:016x}", min(
            other_id
            for other_id in DOCS
            if fingerprints[other_id] in groups.get(fingerprint, [fingerprint])
        )


def proofs():
    leaves = [
        (source, key, plain.leaf([key, source, source, 7, text]))
        for key, (text, source) in DOCS.items()
    ]
    for *fields, path in plain.merkle_proofs(leaves, 8):
        yield *fields, plain.sha256(
            "".join("".join(siblings) for _, siblings in path)
        ), fields[-1], True


def run_summaries():
    return (
        (doc_id, *plain.run_summary(plain.cased_words(text)))
        for doc_id, (text, _) in DOCS.items()
    )


def piece_digests():
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    for doc_id, (text, _) in DOCS.items():
        ids = tokenizer.encode(text or "", add_eos=True)
        yield doc_id, len(ids), plain.sha256(" ".join(map(str, ids))), plain.sha256(
            tokenizer.decode(ids)
        )


REFERENCE_IMPLEMENTATIONS = {
    jobs.kneser_ney_scores: language_scores,
    jobs.framed_token_records: token_records,
    jobs.benchmark_overlap: overlaps,
    jobs.simhash_groups: duplicate_groups,
    jobs.merkle_manifest: proofs,
    jobs.periodic_runs: run_summaries,
    jobs.sentence_piece_round_trip: piece_digests,
}
OTHER_JOBS = (
    jobs.pivotal_source_mix,
    jobs.minimax_shards,
    jobs.personal_data_spans,
    jobs.quality_scores,
)


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    texts, sources = zip(*DOCS.values(), strict=True)
    tables = {
        "documents": {
            "doc_id": [*DOCS],
            "text": texts,
            "lang": sources,
            "source": sources,
            "n_chars": [7] * len(DOCS),
        },
        "labels": {
            "doc_id": [*DOCS],
            "quality": [int(text not in JUNK) for text in texts],
        },
        "benchmark": dict(
            zip(("item_id", "text"), zip(*BENCHMARK_ITEMS, strict=True), strict=True)
        ),
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")
    with running_ahead(
        spark,
        [
            (job, str(input_dir))
            for job in (corpus_pipeline.run, *REFERENCE_IMPLEMENTATIONS, *OTHER_JOBS)
        ],
    ) as run:
        yield lambda job: run(job, str(input_dir))


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(result_of, job):
    assert_rows(result_of(job), list(REFERENCE_IMPLEMENTATIONS[job]()))


def test_sampled_size_per_source_is_close_to_target(result_of):
    sizes = {doc_id: len(plain.words(text)) for doc_id, (text, _) in DOCS.items()}
    totals = Counter()
    sampled_sizes = Counter()
    mix = result_of(jobs.pivotal_source_mix)
    for row in mix.to_pylist():
        totals[row["source"]] += sizes[row["doc_id"]]
        sampled_sizes[row["source"]] += row["taken"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    targets = plain.mix_targets(totals, (5, 2, 1), 1.5, 2)
    expected = [
        (doc_id, sizes[doc_id], totals[source], targets[source])
        for doc_id, (_, source) in DOCS.items()
    ]
    assert_rows(mix.select(range(4)), expected)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            sizes[doc_id] for doc_id in DOCS if DOCS[doc_id][1] == source
        )


def test_sharding_reports_metadata_and_colocates_identical_texts(result_of):
    shards = result_of(jobs.minimax_shards)
    contents = {doc_id: (text or "").encode() for doc_id, (text, _) in DOCS.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    ]
    assert_rows(shards.drop_columns(["shard", "slot"]), expected)
    rows = shards.to_pylist()
    assert len({(contents[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(contents.values())
    )
    counts = Counter(row["shard"] for row in rows)
    assert_rows(
        shards.select(["shard", "slot"]),
        [(shard, slot) for shard in counts for slot in range(counts[shard])],
    )
    assert sorted(counts) == list(range(8))


def test_pii_counts_and_spans_match_reference(result_of):
    expected = []
    for doc_id, (text, _) in DOCS.items():
        spans = plain.find_pii_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                plain.sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows(result_of(jobs.personal_data_spans).select(range(6)), expected)


def test_classifier_scores_edge_case_rows_and_pipeline_filters_on_predictions(
    result_of,
):
    scores = result_of(jobs.quality_scores).to_pylist()
    assert sorted((row["doc_id"], row["held_out"]) for row in scores) == [
        (doc_id, fold(doc_id, 3) == 1) for doc_id in DOCS
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scores
    )
    accepted_ids = {row["doc_id"] for row in scores if row["predicted"]}
    assert not any(DOCS[doc_id][0] in JUNK for doc_id in accepted_ids)

    output_ids = set(result_of(corpus_pipeline.run)["doc_id"].to_pylist())
    assert output_ids <= accepted_ids and any(
        DOCS[doc_id][0] in EDGE_CASE_TEXTS for doc_id in output_ids
    )
