"""Tests for grammar-based run detection against a brute-force search over periods. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from cohortloom.llm.grammar import re_pair
from cohortloom.llm.kernels import lengths_to_offsets
from cohortloom.llm.periodic_runs import RunFinder, most_repeated
from tests.llm import plain
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)


def generate_nested_repeats(rng, depth=3):
    """Generate a list of letters with nested repeats, many of which end in a partial period."""
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    unit = generate_nested_repeats(rng, depth - 1)
    return [
        *generate_nested_repeats(rng, depth - 1),
        *unit * rng.randint(1, 4),
        *unit[: rng.randint(0, len(unit))],
    ]


def fibonacci_word(min_length):
    previous, current = "a", "ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return list(current)


def encode_texts(texts):
    return np.array(
        [ord(letter) for text in texts for letter in text], np.uint64
    ), lengths_to_offsets(list(map(len, texts)))


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (1, 2), (6, 4)])
def test_runs_match_brute_force_reference(min_words, min_repeats):
    rng = random.Random(min_words)
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(4096)]
    texts = [
        *[generate_nested_repeats(rng) for _ in range(300)],
        [],
        fibonacci_word(900),
        thue_morse,
        ["a"] * 23,
        ["a"] * 24,
        [],
    ]
    ids, offsets = encode_texts(texts)
    expected = [
        [offset + start, offset + start + length, period]
        for text, offset in zip(texts, offsets, strict=False)
        for start, length, period in plain.runs(text, min_words, min_repeats)
    ]
    assert (
        RunFinder(min_words, min_repeats).runs_of(ids, offsets).T.tolist() == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_re_pair_always_replaces_a_most_frequent_pair(seed):
    text = generate_nested_repeats(random.Random(seed))
    spans_by_rule = defaultdict(set)
    for rule, *span in np.array(re_pair(*encode_texts([text]))).T.tolist():
        spans_by_rule[rule].add(tuple(span))
    assert sorted(
        middle for spans in spans_by_rule.values() for _, middle, _ in spans
    ) == list(range(1, len(text)))

    symbols = dict(enumerate(text))
    while spans_by_rule:
        symbol_runs = [
            (symbol, len(list(group))) for symbol, group in groupby(symbols.values())
        ]
        pair_counts = Counter(
            (left[0], right[0])
            for left, right in zip(symbol_runs, symbol_runs[1:], strict=False)
        )
        for symbol, length in symbol_runs:
            pair_counts[symbol, symbol] += length // 2
        boundaries = [*symbols, len(text)]
        pair_spans = set(zip(boundaries, boundaries[1:], boundaries[2:], strict=False))
        rule = max(
            (rule for rule in spans_by_rule if spans_by_rule[rule] <= pair_spans),
            key=lambda rule: len(spans_by_rule[rule]),
        )
        assert (
            len(
                {
                    (symbols[start], symbols[middle])
                    for start, middle, _ in spans_by_rule[rule]
                }
            )
            == 1
        )
        assert len(spans_by_rule[rule]) == max(pair_counts.values())
        for start, middle, _ in spans_by_rule.pop(rule):
            symbols[start] = rule
            del symbols[middle]


def test_run_offsets_match_text_and_collapsing_keeps_one_period(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(
            f"é{letter}{rng.choice([' ', '\t', ' \r\n'])}"
            for letter in generate_nested_repeats(rng)
        )
        for _ in range(60)
    ]
    rows = [
        *enumerate(
            [
                *repetitive_texts,
                generate_text(500, 1),
                f"{generate_text(400, 2)} " * 3,
                "Ha ha " * 12,
            ]
        ),
        *edge_case_rows(),
    ]
    actual = (
        RunFinder()
        .find(
            with_colliding_columns(table(spark, rows)).withColumnRenamed("size", "runs")
        )
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        words = plain.cased_words(row.text)
        assert row.n_words == len(words) and [run[:3] for run in row.runs] == (
            expected := plain.runs(words)
        )
        assert plain.cased_words(row.collapsed) == plain.without_runs(words, expected)
        assert bool(expected) == (row.collapsed != (row.text or ""))
        for start, length, _, char_start, char_end in row.runs:
            assert (
                plain.cased_words(row.text[char_start:char_end])
                == words[start : start + length]
            )


def test_most_repeated_breaks_ties_by_earliest_run(spark):
    texts = [
        "no loop",
        f"Start:\n{'a b ' * 15}\n\n{'c d e ' * 15}end ",
        f"{'a b ' * 15}{'c d e ' * 15}c",
    ]
    runs_df = (
        RunFinder()
        .find(table(spark, enumerate(texts)))
        .withColumn("best", most_repeated("runs"))
    )
    rows = runs_df.orderBy("doc_id").collect()
    assert [row.best and row.best[:3] for row in rows] == [
        None,
        (1, 30, 2),
        (30, 46, 3),
    ]
    assert rows[1].collapsed == "Start:\na b \n\nc d e end "


def test_detects_and_collapses_million_word_run(spark):
    (row,) = (
        RunFinder().find(table(spark, [(1, "go on " * 500_000)])).drop("text").collect()
    )
    assert [run[:3] for run in row.runs] == [
        (0, 1_000_000, 2)
    ] and row.collapsed == "go on "


def test_handles_empty_table_and_null_text(spark):
    assert RunFinder().find(table(spark, [])).collect() == []
    assert RunFinder().find(table(spark, [(1, None)])).first()[3:] == (0, [], "")
