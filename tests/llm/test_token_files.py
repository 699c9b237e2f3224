"""Tests for token record round trips, ordered and shuffled reads, and corruption detection."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import recipe
from cohortloom.llm.encoding import TextEncoder, Vocabulary, WordEncoder
from cohortloom.llm.records import CorruptRecordError, encode_record, decode_record
from cohortloom.llm.token_files import TokenFiles, write_token_files
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import as_tuples

ROWS = [
    *[(seed * 7 % 40, generate_text(50, seed)) for seed in range(40)],
    *edge_case_rows(),
    (77, "it's <|endoftext|> 12.5, 'll"),
]


def byte_level(**options):
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=70_000,
        **options,
    )


@pytest.fixture(scope="module")
def encoders():
    definition = recipe.vocabulary().definition
    return WordEncoder(definition, "<u2", cache_bytes=5000), TextEncoder(
        definition, "<u2"
    )


@pytest.mark.parametrize(
    ("make_vocabulary", "id_type"), [(recipe.vocabulary, "<u2"), (byte_level, "<u4")]
)
def test_round_trip(spark, tmp_path, make_vocabulary, id_type):
    vocabulary = make_vocabulary()
    write_token_files(
        with_colliding_columns(table(spark, ROWS)), vocabulary, tmp_path, n_files=4
    )
    corpus = TokenFiles.load(str(tmp_path))
    assert (corpus.id_type, len(corpus.files)) == (id_type, 4)

    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    expected = as_tuples(
        [(doc_id, [*ids, vocabulary.end_id]) for doc_id, ids in encoded]
    )
    records = sorted(corpus.read(spark).collect(), key=lambda row: row.start)
    assert (
        as_tuples(
            [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records]
        )
        == expected
    )
    assert [row.doc_id for row in records] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in records] == [
        0,
        *np.cumsum([row.n_tokens for row in records[:-1]]),
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in records)

    reader_splits = [
        list(corpus.shuffled(seed=1, reader=reader, n_readers=2)) for reader in range(2)
    ]
    assert (
        as_tuples(
            [(doc_id, ids.tolist()) for split in reader_splits for doc_id, ids in split]
        )
        == expected
    )
    orders = [[doc_id for doc_id, _ in corpus.shuffled(seed)] for seed in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2]


def test_duplicate_rows_are_distributed_across_files(spark):
    corpus = write_token_files(
        table(spark, [(1, "same")] * 400, partitions=8), recipe.vocabulary(), n_files=4
    )
    counts = [n_records for _, n_records, _ in corpus.files]
    assert sum(counts) == 400 and max(counts) <= 150


def test_empty_input_writes_no_token_files(spark):
    corpus = write_token_files(table(spark, []), recipe.vocabulary())
    assert (
        corpus.files == corpus.audit(spark).collect() == list(corpus.shuffled(0)) == []
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\x0b\x1c\x85'sAΣ́.1") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_word, by_text = [
        encoder.encode([text.encode() for text in texts]) for encoder in encoders
    ]
    assert by_word == by_text


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(byte_level().definition, "<u2")


def test_detects_corrupted_or_truncated_records():
    record = encode_record(-3, b"\x01\x00\x02\x00")
    assert decode_record(record) == (-3, b"\x01\x00\x02\x00")
    for offset in range(len(record)):
        # Deliberately truncate the record or flip a bit at this offset.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)
