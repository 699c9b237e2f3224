"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each iteration, every task runs union-find on its partition of the edges, each node takes the lowest-ranked
root that any task found for it, and the edges are rewritten to connect those roots. Ranks are re-randomised every
iteration, so the node count shrinks by a constant factor even on a path graph. Each task holds only its own
partition of the edges.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from cohortloom.llm.frames import join_lookup
from cohortloom.llm.kernels import mix64
from cohortloom.scratch import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the `left` and `right` columns (non-null longs) with a `label` unique to its component."""
    contractions = []
    edges = checkpoint(edges.select("left", "right"))
    while n_edges := edges.count():
        partitioned = edges.repartition(
            math.ceil(n_edges / links_per_task), "left", "right"
        )
        local_roots = partitioned.mapInArrow(
            partial(_find_local_roots, len(contractions)),
            "node long, root long, rank long",
        )
        roots = checkpoint(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("label"))
        )
        contractions.append(roots)
        contracted = _relabel(
            _relabel(edges, "left", roots, edges), "right", roots, edges
        )
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = checkpoint(
            contracted.filter(col("left") != col("right")).select(*endpoints).distinct()
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = checkpoint(_relabel(contraction, "label", labels, contraction))
    return labels.select("node", "label")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each `left`/`right` pair in place. `roots` maps each element to the smallest in its set."""
    while len(left):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]


def _find_local_roots(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""
    pairs = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()], axis=1)
        for batch in batches
    ]
    if not pairs:
        return
    endpoints = np.concatenate(pairs).ravel()
    random_ranks = mix64(mix64(endpoints) + step).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        random_ranks, return_index=True, return_inverse=True
    )
    roots = np.arange(len(ranks))
    union_sets(roots, node_indices[0::2], node_indices[1::2])
    yield pa.record_batch(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices[roots]],
            "rank": ranks[roots],
        }
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new"))
    return (
        join_lookup(df, lookup, [column], census=skew_reference)
        .withColumn(column, coalesce("new", column))
        .drop("new")
    )
