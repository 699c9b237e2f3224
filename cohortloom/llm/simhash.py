"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words
joined by spaces; a shorter text is one shingle. A fingerprint bit is set if it is set in more than half of
the shingles' XXH64 hashes, including duplicates. Text that is null or has no words gets fingerprint zero and is
matched like any other. Duplicate groups are the connected components of fingerprints close in Hamming distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortloom.functions.columns import ColumnLike, nulls_last
from cohortloom.llm.components import connected_components
from cohortloom.llm.frames import (
    join_lookup,
    salted_join_lookup,
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from cohortloom.llm.hamming import find_spanning_edges
from cohortloom.llm.kernels import expand_lengths
from cohortloom.llm.words import NON_WHITESPACE, Words, make_text_udf
from cohortloom.scratch import checkpoint

# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: ColumnLike, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of the full text as a signed long."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in its group).

    Rows with a null id are matched like any other; a group with only null ids has a null `component_id`.
    Null text is treated as empty, and duplicate rows share a group. Empty input produces empty output.
    """
    hashed = checkpoint(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    grouped = join_lookup(
        hashed,
        _find_group_representatives(hashed, col("doc_id"), max_distance),
        ["fingerprint"],
    )
    return grouped.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the smallest `doc_id`, nulls last, with ties broken by hash."""
    fingerprint = simhash(text_or_empty(), shingle_words)
    hashed = checkpoint(
        docs.select(
            document_key().alias("key"), "doc_id", fingerprint.alias("fingerprint")
        )
    )
    representatives = _find_group_representatives(
        hashed, struct(*nulls_last("doc_id"), "key"), max_distance
    )
    duplicate_keys = checkpoint(
        join_lookup(hashed, representatives, ["fingerprint"], "inner")
        .groupBy("key", (col("key") == col("leader.key")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_docs = pack_rows(docs, key=document_key())
    unique_docs = salted_join_lookup(
        keyed_docs, duplicate_keys.select("key"), ["key"], "left_anti", census=hashed
    )
    tied_representative_keys = duplicate_keys.filter("leads").select("key")
    if tied_representative_keys.isEmpty():
        return unpack_rows(unique_docs)
    tied_docs = join_lookup(
        keyed_docs, tied_representative_keys, ["key"], "left_semi", census=hashed
    )
    deduplicated = tied_docs.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unpack_rows(unique_docs.unionByName(deduplicated))


def _find_group_representatives(
    df: DataFrame, rank_key: Column, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to its `leader`, the minimum `rank_key` in that group.

    Fingerprints are deduplicated first, so the number of exact copies does not affect the search.
    """
    distinct = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min(rank_key).alias("own"), count("*").alias("n_rows")
        )
    )
    labels = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    members = checkpoint(
        join_lookup(
            distinct, labels.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
        )
        .filter("n_rows > 1 OR label IS NOT NULL")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = checkpoint(
        members.groupBy("label").agg(F.min("own").alias("leader"))
    )
    return checkpoint(
        join_lookup(members, representatives, ["label"]).select("fingerprint", "leader")
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    words = Words(texts, NON_WHITESPACE)
    joined, offsets = words.spaced()
    n_shingles = np.maximum(words.counts - shingle_words + 1, np.sign(words.counts))
    text_indices, shingle_indices = expand_lengths(n_shingles)
    starts = words.bounds[text_indices] + shingle_indices
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    data = joined.tobytes()
    byte_ranges = zip(
        offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )

    # A per-text histogram of each byte's values takes an eighth of the work of counting individual bits.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
