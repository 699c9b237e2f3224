"""Tests for PII detection and quasi-identifier redaction. All personal data here is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cohortloom.llm import disclosure
from cohortloom.llm.identifiers import PII_DETECTORS, Detector, may_mention
from cohortloom.llm.sanitising import RedactionPolicy, sanitise, term_class, word_stem
from tests.llm import plain
from tests.llm.support import edge_case_rows, table, with_colliding_columns
from tests.support.compare import assert_rows

FRAGMENTS = [
    *"a@.-+ _()0😀é",
    "x.y",
    "b@c.de",
    "255",
    "256",
    ".1.2.3",
    "0001.",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]
STEM_POLICY = RedactionPolicy(generalise=word_stem)


def sanitised(spark, texts, policy=None):
    rows = sanitise(table(spark, enumerate(texts)), policy).collect()
    return [row.sanitised for row in sorted(rows, key=lambda row: row.doc_id)]


def test_pii_spans_match_reference_patterns(spark, as_if_large):
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(1500)]
    rows = [
        *enumerate(
            [*fuzzed, *["a@b.c_d@e.f, +4111111111111 1.2.3.4.5.6.7.8"] * 60], 2000
        ),
        *edge_case_rows(),
    ]
    result = sanitise(with_colliding_columns(table(spark, rows))).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in result
    ]
    assert_rows(actual, [(doc_id, plain.find_pii_spans(text)) for doc_id, text in rows])
    assert {span[0] for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }

    for row in result:
        text, pieces, last_end = row.text or "", [], 0
        for span in row.spans:
            if span.end > last_end:
                pieces += [text[last_end : span.start], span.replacement]
                last_end = span.end
        assert row.sanitised == "".join(pieces) + text[last_end:]


def test_pii_prefilter_ignores_ordinary_numbers(spark):
    docs = table(
        spark,
        enumerate(
            [
                "In 2019, 3.5% of 1,200,000 paid 12.50 on 1.2.2020",
                "v10.4.1 of 2021-06-30",
            ]
        ),
    )
    assert docs.filter(may_mention(col("text"), PII_DETECTORS)).isEmpty()


def test_generalises_or_redacts_quasi_identifiers_and_keeps_common_terms(spark):
    background_texts = ["please write to the manager at the market or the marina"] * 50
    padding = " to the" * 10
    texts = [
        f"Please write to Marlowby Zyx at mz@example.org{padding} ZYX Faraway",
        "Qwertz at the market",
        *background_texts,
    ]
    expected = [
        f"Please write to mar* [TERM] at [EMAIL]{padding} [TERM] [TERM]",
        *texts[1:],
    ]
    assert sanitised(spark, texts, STEM_POLICY) == expected


def test_default_policy_fully_masks_quasi_identifiers(spark):
    # Words and numbers are common. Codes are rare, so even the class label would disclose the address.
    texts = [
        "Marlowby at 4711 market X9Z mz@example.org",
        *["the manager at 12 market"] * 50,
    ]
    assert sanitised(spark, texts) == [
        "[WORD] at [NUMBER] market [TERM] [EMAIL]",
        *texts[1:],
    ]


def test_redacts_quasi_identifiers_at_any_distance(spark):
    # The names, email address and card number are synthetic.
    padding = " to the" * 10_000
    texts = [
        f"Quorra{padding} j.s@mail.example.org{padding} Vexley",
        " ".join("4111111111111111") + " Zyx",
    ]
    expected = [f"[TERM]{padding} [EMAIL]{padding} [TERM]", "[CARD] [TERM]"]
    assert sanitised(spark, [*texts, *["to the"] * 20], STEM_POLICY) == [
        *expected,
        *["to the"] * 20,
    ]


def plain_stem(term):
    return term[:3] + "*" if len(term) > 3 else term


def plain_class(term):
    return "[NUMBER]" if term.isdigit() else "[WORD]" if term.isalpha() else "[CODE]"


def brute_force_sanitise(texts, policy):
    """Sanitise texts by counting all entity-term pairs. Supports only comma-separated words and IP addresses."""
    threshold = policy.threshold
    generalise = {word_stem: plain_stem, term_class: plain_class}[policy.generalise]
    entities = [
        {text[start:end] for _, start, end in plain.find_pii_spans(text)}
        for text in texts
    ]
    forms = [
        {form for term in re.findall(r"\w+", text) for form in (term, generalise(term))}
        for text in texts
    ]
    doc_freq = Counter(item for items in [*entities, *forms] for item in items)
    doc_freq.update(
        (entity, form)
        for doc_entities, doc_forms in zip(entities, forms, strict=True)
        for entity in doc_entities
        for form in doc_forms
    )

    def discloses(form, entity):
        information = math.log(len(texts) / doc_freq[entity])
        return (
            information + math.log(doc_freq[entity, form] / doc_freq[form])
            >= threshold * information
        )

    def redact_word(word, doc_entities):
        if word in doc_entities:
            return "[IP]"
        safe_forms = [
            form
            for form in (word, generalise(word))
            if not any(discloses(form, entity) for entity in doc_entities)
        ]
        return safe_forms[0] if safe_forms else "[TERM]"

    return [
        ", ".join(redact_word(word, doc_entities) for word in text.split(", "))
        for text, doc_entities in zip(texts, entities, strict=True)
    ]


@pytest.mark.parametrize(
    ("threshold", "generalise"),
    [(0.55, word_stem), (0.9, word_stem), (1.0, word_stem), (0.9, term_class)],
)
def test_redacted_terms_match_brute_force(spark, as_if_large, threshold, generalise):
    # Synthetic texts, some duplicated, in which words co-occur with addresses to varying degrees.
    rng, texts = random.Random(1), []
    for _ in range(150):
        hosts = rng.sample(range(40), rng.choice([0, 0, 1, 1, 2]))
        words = [f"w{rng.randrange(10 ** rng.randint(1, 3))}x" for _ in range(25)]
        words += [f"h{host}name" for host in hosts if rng.random() < 0.8]
        words += [f"10.0.{net}.{host}" for host in hosts for net in range(1 + host % 2)]
        texts += [", ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 3])

    policy = RedactionPolicy(threshold=threshold, generalise=generalise)
    assert sanitised(spark, texts, policy) == brute_force_sanitise(texts, policy)


@pytest.mark.parametrize("threshold", [0.7, 0.9])
def test_overlapping_directories_match_brute_force(spark, as_if_large, threshold):
    # Synthetic address directories of varying length, short notes on their entries, and standalone name mentions.
    rng = random.Random(2)
    entries = [(f"n{i}x", f"10.0.0.{i}") for i in range(60)]
    directories = [
        [part for entry in rng.sample(entries, size) for part in entry]
        for size in (50, 40, 30, 3, 2)
    ]
    notes = [
        [rng.choice(entries)[0], rng.choice([name, "note"]), address]
        for name, address in entries
    ]
    name_mentions = [[name] for name, _ in entries for _ in range(rng.randrange(6))]
    texts = [
        ", ".join(words)
        for words in [*directories, *notes]
        for _ in range(rng.choice([1, 1, 2]))
    ]
    texts += map(", ".join, name_mentions)
    policy = RedactionPolicy(threshold=threshold, generalise=word_stem)
    assert sanitised(spark, texts, policy) == brute_force_sanitise(texts, policy)


def test_directory_adds_no_join_pairs_when_all_entries_occur_elsewhere(
    spark, monkeypatch
):
    # Synthetic directory. Each name also appears in a note with its address; every other name is in two more texts.
    entries = [f"n{i}x u{i}@example.org" for i in range(20_000)]
    texts = [" ".join(entries), *entries, *[f"n{i}x" for i in range(0, 20_000, 2)] * 2]
    join_results = []
    original_join = disclosure.tiled_join
    monkeypatch.setattr(
        disclosure,
        "tiled_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    policy = RedactionPolicy(generalise=lambda term: lit(None).cast("string"))
    redacted = ["[TERM] [EMAIL]"] * len(entries)
    assert sanitised(spark, texts, policy) == [
        " ".join(redacted),
        *redacted,
        *texts[1 + len(entries) :],
    ]
    assert [pairs_df.count() for pairs_df in join_results] == [10_000]


def test_handles_long_lists_of_distinct_identifiers_and_names(spark):
    # Two versions of a synthetic directory, each with 100 million address-name pairs.
    names = " ".join(f"n{i}" for i in range(10_000))
    addresses = " ".join(f"u{i}@example.org" for i in range(10_000))
    redacted = " ".join(["[TERM]"] * 10_000 + ["[EMAIL]"] * 10_000)
    texts = [f"{names} {addresses}", f"{names} {addresses} end", *["end"] * 20]
    assert sanitised(spark, texts) == [redacted, f"{redacted} end", *texts[2:]]


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The disease appears in 4 of 64 documents (4 bits): half of those containing "tremor" (3 bits disclosed)
    # and a quarter of those containing "ache".
    texts = [
        *["Fumblitis tremor ache"] * 4,
        *["tremor ache"] * 4,
        *["ache"] * 8,
        *["well"] * 48,
    ]
    detectors = {"disease": Detector.of_phrases(["fumblitis", "c++ (acute)"])}
    for threshold, expected in [
        (0.76, "tremor ache"),
        (0.74, "[TERM] ache"),
        (0.49, "[TERM] [TERM]"),
    ]:
        policy = RedactionPolicy(
            detectors, threshold, generalise=lambda term: lit(None).cast("string")
        )
        assert sanitised(spark, texts, policy) == [
            *[f"[DISEASE] {expected}"] * 4,
            *texts[4:],
        ]


def test_entity_in_every_document_causes_no_term_redaction(spark):
    assert sanitised(spark, ["Alpha 10.0.0.1", "Beta 10.0.0.1"]) == [
        "Alpha [IP]",
        "Beta [IP]",
    ]


def test_handles_long_character_runs_and_many_mentions(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1 " * 10_000,
        "é",
    ]
    assert sanitised(spark, texts) == [*texts[:3], "[EMAIL]", "é [IP] " * 10_000, "é"]


def test_handles_empty_input(spark):
    assert sanitised(spark, []) == []
