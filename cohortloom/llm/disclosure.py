"""Find terms that disclose the entities they co-occur with, using exact counts and only DataFrame functions.

Given N documents, of which n(c) mention entity c, n(t) contain term t, and n(c, t) contain both, the fraction of
c's information content that t discloses is

    PMI(c; t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

which is 1 for a term that only occurs with c. A document such as a directory has thousands of entities and terms,
so generating all pairs would be quadratic. These optimisations prune most pairs without changing the result:

- Since n(c, t) <= n(c), a term with n(t) > n(c) (N / n(c)) ** (1 - threshold) cannot reach the threshold.
- Since n(c, t) is at least the copy count of any text containing both, a term may be decided from that text alone,
  using its rarest entity. This leaves only the pairs that co-occur in multiple distinct texts.
- Entities that occur in the same set of texts are merged, as are equally frequent terms that do so.
- No pairs are generated for an entity's longest text. Pairs from its other texts are looked up there instead.

Texts that still produce many pairs are spread across tasks with a tiled join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from cohortloom.llm.frames import join_lookup
from cohortloom.operators.fan_out import tiled_join
from cohortloom.scratch import checkpoint

# Relaxes the bound on n(t) so that rounding error cannot exclude a pair exactly at the threshold.
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class DisclosureCriterion:
    """A `threshold` on the disclosed fraction of an entity's information content, in a corpus of `n_documents`."""

    n_documents: int
    threshold: float

    def find(self, texts: DataFrame, form_counts: DataFrame) -> DataFrame:
        """Return the (`text_key`, `form`) pairs where the form discloses an entity in that text.

        `texts` has one row per distinct text that mentions an entity, with its `copies`, `entities` and `forms`.
        `form_counts` has the corpus-wide document frequency `n_form` of each `form`.
        """
        mentions = checkpoint(
            _merge_equivalent_entities(texts).filter(col("n_entity") < self.n_documents)
        )
        candidates = checkpoint(self._candidates(texts, mentions, form_counts))
        certain = candidates.filter("is_certain").select("text_key", "form")
        # A co-occurrence count can only exceed this text's copy count if the entity also occurs in other texts.
        cross_text = candidates.filter("commonest > copies")
        undecided = _find_undecided_terms(cross_text)
        if undecided.isEmpty():
            return certain
        terms = checkpoint(
            join_lookup(
                cross_text.select("text_key", "form"), undecided, ["form"], "inner"
            )
        )
        disclosing = self._count_pairs(
            mentions, checkpoint(terms.drop("form").distinct())
        )
        return certain.union(
            join_lookup(terms, disclosing, ["text_key", "term"], "left_semi").select(
                "text_key", "form"
            )
        )

    def _candidates(
        self, texts: DataFrame, mentions: DataFrame, form_counts: DataFrame
    ) -> DataFrame:
        """Return each text's forms that are rare enough to disclose an entity, flagging those the text alone confirms."""
        min_max_aggs = F.min("n_entity").alias("rarest"), F.max("n_entity").alias(
            "commonest"
        )
        text_stats = checkpoint(mentions.groupBy("text_key").agg(*min_max_aggs))
        max_n_entity = col("commonest")
        n_form = col("n_form")
        upper_bound = (
            max_n_entity
            * exp((1 - self.threshold) * self._information(max_n_entity))
            * _ROUNDING_MARGIN
        )
        rare_forms = form_counts.filter(
            n_form <= (text_stats.agg(F.max(upper_bound)).first()[0] or 0)
        )
        text_forms = (
            texts.drop("entities")
            .join(text_stats, "text_key")
            .withColumn("form", explode("forms"))
            .drop("forms")
        )
        return (
            join_lookup(
                text_forms,
                rare_forms,
                ["form"],
                "inner",
                census=texts.select(explode("forms").alias("form")),
            )
            .filter(n_form <= upper_bound)
            .withColumn(
                "is_certain", self._discloses(col("copies"), col("rarest"), n_form)
            )
        )

    def _count_pairs(self, mentions: DataFrame, terms: DataFrame) -> DataFrame:
        """Return the rows of `terms` that disclose an entity in their text, counting co-occurrences across all texts."""
        other_mentions = mentions.filter("text_key != longest.text_key")
        pairs = tiled_join(
            other_mentions, terms, ["text_key"], "inner", "entity", "term"
        )
        n_outside_longest = col("n_away")
        n_entity = col("n_entity")
        n_form = col("term.n_form")
        candidate_pairs = checkpoint(
            pairs.groupBy("entity", "n_entity", "longest", "term")
            .agg(F.sum("copies").alias("n_away"))
            .filter(
                self._discloses(
                    n_outside_longest + col("longest.copies"), n_entity, n_form
                )
            )
            .withColumn("text_key", col("longest.text_key"))
        )
        n_cooccurrences = n_outside_longest + when(
            col("in_longest"), col("longest.copies")
        ).otherwise(0)
        disclosing = checkpoint(
            join_lookup(
                candidate_pairs,
                terms.withColumn("in_longest", lit(True)),
                ["text_key", "term"],
            )
            .filter(self._discloses(n_cooccurrences, n_entity, n_form))
            .select("entity", "term", "text_key", "in_longest")
        )
        other_matches = join_lookup(
            pairs, disclosing.select("entity", "term"), ["entity", "term"], "left_semi"
        )
        occurrences = [
            df.select("text_key", "term")
            for df in (disclosing.filter("in_longest"), other_matches)
        ]
        return checkpoint(DataFrame.union(*occurrences).distinct())

    def _information(self, n_entity: Column) -> Column:
        return log(float(self.n_documents) / n_entity)

    def _discloses(
        self, n_cooccurrences: Column, n_entity: Column, n_form: Column
    ) -> Column:
        information = self._information(n_entity)
        return (
            information + log(n_cooccurrences / n_form) >= self.threshold * information
        )


def _merge_equivalent_entities(texts: DataFrame) -> DataFrame:
    """Merge entities that occur in the same texts, returning mentions with `entity`, `n_entity` and `longest` text."""
    mentions = texts.select(
        size("forms").alias("size"),
        "text_key",
        "copies",
        explode("entities").alias("entity"),
    )
    longest = F.max(struct("size", "text_key", "copies")).dropFields("size")
    representatives = checkpoint(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            longest.alias("longest"),
            struct(*_texts_digest()).alias("texts"),
        )
        .groupBy("texts", "n_entity", "longest")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return join_lookup(mentions.drop("size"), representatives, ["entity"], "inner")


def _find_undecided_terms(candidates: DataFrame) -> DataFrame:
    """Return forms that occur in multiple texts and are undecided in at least one. Equivalent forms share a `term`."""
    return checkpoint(
        candidates.groupBy("form", "n_form")
        .agg(
            struct("n_form", *_texts_digest()).alias("term"),
            ((count("*") > 1) & ~bool_and("is_certain")).alias("is_open"),
        )
        .filter("is_open")
        .select("form", "term")
    )


def _texts_digest() -> list[Column]:
    """Return two aggregate expressions that form a 128-bit fingerprint of a group's set of texts."""
    return [
        bit_xor(xxhash64(lit(half), "text_key")).alias(f"texts_{half}")
        for half in range(2)
    ]
