"""Tests for BPE merging and decoding against the sentencepiece library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortloom.llm.agenda import MERGED_AWAY, BpeMerger
from cohortloom.llm.sentence_pieces import (
    PieceCodec,
    PieceMismatchError,
    SentencePieces,
)
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

FRAGMENTS = [
    *" \t\n\r▁�\x00é😀漢-=.0",
    " " * 7,
    " " * 17,
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(model_file.read_bytes())


def merge_into_pieces(text, scores, max_scan_length):
    pieces = [*"abcd", *scores]
    merger = BpeMerger(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        [0, 0, 0, 0, *scores.values()],
    )
    ids = merger.merge(
        np.array([*map(pieces.index, text)]), np.array([len(text)]), max_scan_length
    )
    return [pieces[piece_id] for piece_id in ids if piece_id != MERGED_AWAY]


@pytest.mark.parametrize("longest_searched", [0, 64])
def test_merges_highest_scoring_pair_first_with_leftmost_tie_break(longest_searched):
    assert merge_into_pieces(
        "abcd", {"ab": -2, "bc": -1, "cd": -2, "bcd": -3}, longest_searched
    ) == ["a", "bcd"]
    assert merge_into_pieces("aaaaa", {"aa": -1}, longest_searched) == ["aa", "aa", "a"]
    assert merge_into_pieces("aaaaa", {"aa": -1, "aaa": -1}, longest_searched) == [
        "aaa",
        "aa",
    ]


@settings(deadline=None)
@given(
    st.text("ab", min_size=1),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-3, 0)),
)
def test_heap_and_scan_merge_in_same_order(text, scores):
    assert merge_into_pieces(text, scores, 0) == merge_into_pieces(
        text, scores, len(text)
    )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library):
    # Synthetic ids: control and unknown pieces, spaces, and valid and malformed UTF-8 byte sequences.
    rng = random.Random(0)
    choices = [
        0,
        1,
        2,
        *[3 + byte for byte in " é▁😀퟿".encode() + b"\xff\xa0"],
        *library.encode("  the   x "),
    ]
    rows = [rng.choices(choices, k=rng.randint(1, 7)) for _ in range(20_000)] + [
        [n] for n in range(32_000)
    ]
    assert codec.decode(
        pa.array(rows, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(rows)


@pytest.mark.parametrize("check_whole_texts", [False, True])
def test_edge_case_rows_round_trip(spark, model_file, library, check_whole_texts):
    rows = [
        *[(seed, generate_text(200, seed)) for seed in range(20)],
        *edge_case_rows(),
    ]
    tokenizer = SentencePieces(model_file, check_whole_texts)
    docs = with_colliding_columns(table(spark, rows)).withColumnsRenamed(
        {"size": "ids", "key": "decoded"}
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True), text or "")
        for doc_id, text in rows
    ]
    for actual_df in (
        tokenizer.decode(tokenizer.encode(docs, True, True)),
        tokenizer.round_trip(docs, True, True),
    ):
        assert_rows(actual_df.select("doc_id", "ids", "decoded"), expected)


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(
    spark, model_file, codec, library
):
    (token_id,) = library.encode("one")
    df = table(
        spark,
        [(None,), ([],), ([None, token_id, None, token_id],)],
        pa.schema({"ids": pa.list_(pa.int64())}),
        1,
    )
    assert_rows(
        SentencePieces(model_file).decode(df).select("decoded"),
        [("",), ("",), ("one one",)],
    )
    for invalid_id in (-1, 32_000):
        with pytest.raises(ValueError, match="from 0 to 31999"):
            codec.decode(pa.array([[invalid_id]], pa.list_(pa.int32())))


def test_encode_raises_on_sentencepiece_mismatch(model_file):
    faulty_codec = PieceCodec(model_file.read_bytes())
    faulty_codec._character_ids[ord("t")] = faulty_codec._character_ids[ord("s")]
    with pytest.raises(PieceMismatchError):
        faulty_codec.encode([b"in the end"])


def test_rejects_model_with_unsupported_whitespace_normalisation(model_file, tmp_path):
    # Append a second, synthetic normaliser entry that enables removal of extra whitespace.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(PieceMismatchError):
        SentencePieces(tmp_path / "other.model")


def test_handles_empty_input(spark, model_file):
    tokenizer = SentencePieces(model_file)
    assert tokenizer.decode(tokenizer.encode(table(spark, []))).collect() == []
