"""Mix sources to target weights by pivotal dependent rounding (Deville and Tille, 1998; Srinivasan, 2001).

A source's sampling rate (target / size) is the expected number of copies of each of its documents. The integer
part is guaranteed. To round the fractional part, probability is transferred between pairs of documents, preserving
the pair's expected word count, until one reaches 0 or 1. The other moves up a reduction tree. This preserves each
document's expected number of copies, and each source deviates from its target by less than one document's size.

Only DataFrame functions are used and all randomness comes from hashes, so results are deterministic regardless
of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cohortloom.llm.frames import (
    join_lookup,
    salted_join_lookup,
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_prefix_sums,
)
from cohortloom.scratch import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Size assigned to empty documents so that they are sampled at the same rate as the rest of their source.
_MIN_SIZE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration. A budget of `total_ratio` times the total word count is split across sources by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed by weight. `fan_in` is the reduction tree's branching factor.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_copies: int = 4
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_ratio, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "A mixture needs weights, no negative numbers and a fan-in of at least 2."
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, per-source `source_size` and `target`, and `copies`.

    Null is treated as its own source, and null text counts as zero words. Rows with the same id, source and text
    are rounded as a single document of their combined size. A source with no words gets a target of 0.
    Empty input produces an empty result.
    """
    doc_metadata, plan = _plan_copies(docs, mixture)
    planned = salted_join_lookup(doc_metadata.select("key", "doc_id"), plan, ["key"])
    return planned.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample `docs`, emitting each row the number of times given by `plan_mix`."""
    doc_metadata, plan = _plan_copies(docs, mixture)
    counts = plan.filter("copies > 0").select("key", "copies")
    sampled = salted_join_lookup(
        pack_rows(docs, key=document_key("source")),
        counts,
        ["key"],
        "inner",
        census=doc_metadata,
    )
    return unpack_rows(sampled.select("row", explode(sequence(lit(1), "copies"))))


def _plan_copies(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, DataFrame]:
    """Return per-row metadata (without the text) and the sampling plan for each distinct `key`."""
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source"))
    key = document_key("source")
    doc_metadata = checkpoint(
        docs.select(
            key.alias("key"), "doc_id", source_key.alias("origin"), size.alias("size")
        )
    )
    sources = _compute_source_targets(doc_metadata, mixture)
    unique_docs = doc_metadata.groupBy("key", "origin", "size").agg(
        F.sum("size").alias("joint_size")
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    unique_docs = checkpoint(
        join_lookup(unique_docs, sources, ["origin"], census=doc_metadata).withColumn(
            "rate", rate
        )
    )

    max_leaves = sources.agg(F.max("n_leaves")).first()[0] or 1
    rounded_up = _select_rounded_up_keys(unique_docs, max_leaves, mixture).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + zeroifnull("extra")).cast("int")
    plan = unique_docs.join(rounded_up.hint("merge"), "key", "left").withColumn(
        "copies", copies
    )
    return doc_metadata, checkpoint(
        plan.select("key", "origin", "size", "source_size", "target", "copies")
    )


def _compute_source_targets(doc_metadata: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's size, target and leaf count, allocating the word budget by weighted water-filling."""
    n_leaves = ceil(count("*") / mixture.fan_in)
    sizes = doc_metadata.groupBy("origin").agg(
        F.sum("size").alias("source_size"), n_leaves.alias("n_leaves")
    )
    sources = checkpoint(_with_weights(sizes, mixture.weights))
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_copies)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * mixture.total_ratio - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "origin",
                "source_size",
                "n_leaves",
                least(cap, weight * scale).alias("target"),
            )
        scale = next_scale


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = with_prefix_sums(sources, [source.asc_nulls_last()], place=lit(1))
    weight_index = (col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _select_rounded_up_keys(
    unique_docs: DataFrame, max_leaves: int, mixture: Mixture
) -> DataFrame:
    """Return the keys of the documents whose sampling rate is rounded up, giving them one extra copy.

    A candidate's `mass` is the expected number of extra words it contributes, between 0 and its capacity (`room`).
    """
    capacity = greatest(col("joint_size").cast("double"), lit(_MIN_SIZE))
    candidates = unique_docs.filter(col("rate") % 1 > 0).select(
        "origin",
        pmod(xxhash64(lit(mixture.seed), "key"), "n_leaves").alias("node"),
        "key",
        capacity.alias("room"),
        (capacity * (col("rate") % 1)).alias("mass"),
    )
    n_levels = 1
    while mixture.fan_in ** (n_levels - 1) < max_leaves:
        n_levels += 1

    selected_dfs = []
    for level in range(n_levels):
        entry = struct(
            "key", "room", "mass", _seeded_uniform(mixture.seed, level).alias("chance")
        )
        nodes = candidates.groupBy("origin", "node").agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        nodes = checkpoint(
            nodes.select(
                "origin", "node", _pivotal_sample(col("entries")).alias("outcome")
            )
        )
        selected_dfs.append(nodes.select(explode("outcome.winners").alias("key")))
        candidates = nodes.select(
            "origin",
            floor(col("node") / mixture.fan_in).alias("node"),
            "outcome.open.*",
        )
    is_last_selected = _seeded_uniform(mixture.seed, n_levels) * col("room") < col(
        "mass"
    )
    return reduce(
        DataFrame.union, selected_dfs, candidates.filter(is_last_selected).select("key")
    )


def _seeded_uniform(seed: int, level: int) -> Column:
    """Return a uniform value in [0, 1) determined by the seed, tree level and document key."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(level), "key"), 11) / 2.0**53


def _pivotal_sample(entries: Column) -> Column:
    """Round all but one of a node's entries. Return the selected keys (`winners`) and the undecided entry (`open`)."""
    initial_state = struct(
        entries[0].alias("open"), array().cast("array<binary>").alias("winners")
    )
    return aggregate(F.slice(entries, 2, F.size(entries)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between two entries until one reaches zero or its capacity, preserving both expected values."""
    pivot = state["open"]
    selected_keys = state["winners"]
    total_mass = pivot["mass"] + challenger["mass"]

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        round_up = donor.withField("mass", total_mass - receiver["room"]), array_append(
            selected_keys, receiver["key"]
        )
        round_down = receiver.withField("mass", total_mass), selected_keys
        outcomes = [
            struct(entry.alias("open"), keys.alias("winners"))
            for entry, keys in (round_up, round_down)
        ]
        return when(total_mass >= receiver["room"], outcomes[0]).otherwise(outcomes[1])

    max_mass = least(pivot["room"], total_mass)
    min_mass = greatest(total_mass - challenger["room"], lit(0.0))
    pivot_receives = (
        challenger["chance"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )
    return when(pivot_receives, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )
