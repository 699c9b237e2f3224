"""Information-theoretic sanitisation (Sanchez and Batet, 2016), using only DataFrame functions.

Masking an address is of little use if another word re-identifies its owner. Every detected identifier is therefore
a protected entity, and corpus statistics measure how much each term in the same document discloses about it (see
`disclosure`). A term that reaches the threshold is replaced by its generalisation, or redacted if that also reaches
the threshold. Documents without a protected entity are never changed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    explode_outer,
    first,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from cohortloom.llm.arrays import let, find_match_spans, prefix_scan, sorted_contains
from cohortloom.llm.disclosure import DisclosureCriterion
from cohortloom.llm.frames import (
    join_lookup,
    digest,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from cohortloom.llm.identifiers import (
    PII_DETECTORS,
    WORD_CHARACTERS,
    Detector,
    find_mentions,
    to_mention,
    may_mention,
)
from cohortloom.scratch import checkpoint

TERM = "term"
_WORD = f"[{WORD_CHARACTERS}]+"
_SPANS_TYPE = "array<struct<kind:string, start:int, end:int, replacement:string>>"
# Sentinel term added to every document, so its document frequency is the corpus size N.
_WILDCARD = "*"


def term_class(term: Column) -> Column:
    """Generalise a term to a word, number or alphanumeric code placeholder that exposes none of its characters."""
    return (
        when(~term.rlike(r"\p{N}"), "[WORD]")
        .when(term.rlike(r"\P{N}"), "[CODE]")
        .otherwise("[NUMBER]")
    )


def word_stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, or null if it has three or fewer.

    This preserves more meaning than `term_class`, but a reader could use the prefix to confirm a guessed name.
    """
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifier detectors, disclosure threshold and generalisation function used for redaction.

    Terms are lower-cased runs of letters and digits. `generalise` maps a term to a broader one, for example
    through a taxonomy, or to null if there is none.
    """

    detectors: Mapping[str, Detector] = field(default_factory=PII_DETECTORS.copy)
    threshold: float = 0.9
    generalise: Callable[[Column], Column] = term_class

    def __post_init__(self):
        if not self.detectors or TERM in self.detectors or self.threshold <= 0:
            raise ValueError(
                f"A policy needs detectors, none named {TERM!r}, and a positive threshold."
            )


def sanitise(docs: DataFrame, policy: RedactionPolicy | None = None) -> DataFrame:
    """Add the `spans` to redact in each row's full `text`, and the resulting `sanitised` text.

    A span has a `kind` (its detector's name, or "term"), a `start` and an exclusive `end` in code points,
    and a `replacement`. Spans are sorted by start, then detector, with terms last. A disclosing term is
    redacted throughout each document that mentions the entity. Null text is treated as empty, and every
    row counts as a document, including duplicates. An entity mentioned in all documents has zero
    information content, so only its own spans are redacted. Empty input gives empty output.
    """
    policy = policy or RedactionPolicy()
    text = col("text")
    packed = pack_rows(docs, text=text_or_empty())
    is_candidate = may_mention(text, policy.detectors)
    candidates = packed.filter(is_candidate).withColumn("text_key", digest(text))

    entities = array_distinct(
        transform(find_mentions(text, policy.detectors), _entity_key)
    )
    entity_docs = checkpoint(
        candidates.select(
            "text_key", "text", explode(array(entities)).alias("entities")
        )
        .filter(size("entities") > 0)
        .groupBy("text_key")
        .agg(
            count("*").alias("copies"),
            first("entities").alias("entities"),
            first("text").alias("text"),
        )
        .select(
            "text_key",
            "copies",
            "entities",
            _extract_forms(text, policy).alias("forms"),
        )
    )
    disclosures = checkpoint(
        _find_disclosures(packed, entity_docs, policy)
        .groupBy("text_key")
        .agg(sort_array(collect_set("form")).alias("revealing"))
    )
    redacted = (
        join_lookup(candidates, disclosures, ["text_key"])
        .withColumn("spans", _redaction_spans(text, col("revealing"), policy))
        .select("row", "spans", _replace_spans(text, col("spans")).alias("sanitised"))
    )
    unchanged = packed.filter(~is_candidate).select(
        "row", array().cast(_SPANS_TYPE), text
    )
    return unpack_rows(redacted.union(unchanged), "spans", "sanitised")


def _entity_key(mention: Column) -> Column:
    return F.hex(digest(concat_ws(":", mention["kind"], lower(mention["value"]))))


def _extract_forms(text: Column, policy: RedactionPolicy) -> Column:
    """Return a text's distinct forms: its terms, their generalisations and the wildcard sentinel."""

    def add_generalisations(terms: Column) -> Column:
        generalised = transform(
            terms, lambda term: coalesce(policy.generalise(term), lit(_WILDCARD))
        )
        return array_union(terms, concat(generalised, array(lit(_WILDCARD))))

    words = array_distinct(regexp_extract_all(text, lit(_WORD), 0))
    return let(
        array_distinct(transform(words, lambda word: lower(word))), add_generalisations
    )


def _find_term_spans(text: Column, policy: RedactionPolicy) -> Column:
    words = find_match_spans(text, _WORD)
    return transform(
        words,
        lambda word: to_mention(
            word, len(policy.detectors), TERM, lower(word["value"])
        ),
    )


def _find_disclosures(
    docs: DataFrame, entity_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each `text_key` with every `form` that discloses one of its entities, based on corpus-wide counts."""
    candidate_forms = entity_docs.select(explode("forms").alias("form")).distinct()
    form_counts = checkpoint(
        docs.select(explode_outer(_extract_forms(col("text"), policy)).alias("form"))
        .groupBy("form")
        .agg(count("*").alias("n_form"))
        .join(candidate_forms.hint("merge"), "form")
    )
    is_wildcard = col("form") == _WILDCARD
    n_documents = form_counts.filter(is_wildcard).agg(F.max("n_form")).first()[0] or 1
    return DisclosureCriterion(n_documents, policy.threshold).find(
        entity_docs, form_counts.filter(~is_wildcard)
    )


def _redaction_spans(
    text: Column, disclosing_forms: Column, policy: RedactionPolicy
) -> Column:
    """Return spans for all entity mentions and for any disclosing terms not contained in a mention."""

    def to_redaction_span(match: Column) -> Column:
        generalised = policy.generalise(match["value"])
        can_generalise = (match["kind"] == TERM) & ~sorted_contains(
            disclosing_forms, generalised
        )
        mask = concat(lit("["), upper(match["kind"]), lit("]"))
        replacement = coalesce(when(can_generalise, generalised), mask).alias(
            "replacement"
        )
        return struct(
            *[match[name].alias(name) for name in ("kind", "start", "end")], replacement
        )

    def drop_nested_terms(matches: Column) -> Column:
        return let(
            _running_max_end(matches),
            lambda max_ends: F.filter(
                matches,
                lambda match, i: (match["kind"] != TERM) | (match["end"] > max_ends[i]),
            ),
        )

    terms = F.filter(
        _find_term_spans(text, policy),
        lambda term: sorted_contains(disclosing_forms, term["value"]),
    )
    terms = when(disclosing_forms.isNotNull(), terms).otherwise(array())
    return transform(
        let(
            sort_array(concat(find_mentions(text, policy.detectors), terms)),
            drop_nested_terms,
        ),
        to_redaction_span,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in `text`. It is split into characters once, because `substring` scans from the start."""

    def rewrite(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def render_segment(span: Column, i: Column) -> Column:
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    redacted = let(
        split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: rewrite(chars, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
