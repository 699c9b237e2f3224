"""Approximate nearest neighbour search by inner product, merging results from one small-world graph per shard.

Input tables have `vec_id` and `embedding` columns; other columns are ignored. A row is excluded from both indexing
and querying if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite component.
Only vectors of the same length are compared. Rows are deduplicated by id, and if an id has several vectors, one is
chosen by hash. Searching an empty index returns no results.

Identical vectors share one node, identified by their smallest id, so any number of duplicates costs one insertion.
Nodes are clustered into cells around centroids (see `routing`), and oversized cells are split into several shards,
each built and written by one task. A query probes only its most promising cells. The number of cells and the beam
width needed depend on the data, so both are calibrated against an exact search on a bounded sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortloom.llm.frames import join_lookup, group_round_robin
from cohortloom.llm.graph_shards import GraphShard
from cohortloom.llm.kernels import (
    expand_lengths,
    lengths_to_offsets,
    mix64,
    iter_run_spans,
    is_run_start,
)
from cohortloom.llm.resuming import StagedFolder, checksum
from cohortloom.llm.routing import Router, fit_centroids, nearest_cells
from cohortloom.llm.shared import (
    is_published,
    map_arrays,
    resolve_output_folder,
    read_manifest,
    write_arrays,
    write_manifest,
)
from cohortloom.llm.small_world import SEARCH_BATCH_SIZE
from cohortloom.operators.picks import first_per_key
from cohortloom.scratch import checkpoint

SHARD_VECTORS = 16_384
MAX_EXAMPLES = 131_072
# Minimum and maximum number of training examples per centroid.
EXAMPLES_PER_CELL = (16, 512)
TARGET_RECALL = 0.97
TRIAL_QUERIES = 256
# Below this many candidates per query, pruning cells saves too little to justify the loss of recall.
MIN_CANDIDATES = 1_024
# Shards per search group (the `tour` column). A query is shuffled once per group, regardless of how many of
# the group's shards it probes, and produces one list of hits.
SHARDS_PER_SEARCH_GROUP = 32
_HITS_SCHEMA = "query_id long, node long, score double, shard long"


class SearchParams(NamedTuple):
    """Search settings: probe cells until they cover `reach` vectors, and search their graphs with beam width `beam`.

    If `beam` is None, the probed cells are searched by brute force.
    """

    reach: float
    beam: int | None


EXACT = SearchParams(math.inf, None)


@dataclass(frozen=True)
class NeighbourIndex:
    """A stored index with one router per vector length, `n_shards` graphs and a `members` table of each node's ids."""

    folder: str
    degree: int
    n_shards: int = 0

    @classmethod
    def load(cls, folder: str) -> "NeighbourIndex":
        """Load the index stored in `folder`."""
        return cls(**read_manifest(folder) | {"folder": folder})

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | Literal["calibrated"] | None = "calibrated",
        reach: float = math.inf,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Scores are exact, computed in double precision on the original vectors, with ties broken by smallest id.
        See `SearchParams` for `beam` and `reach`; unless `beam` is given, both are calibrated on these queries.
        Pass `beam=None` for a brute-force search, which provides the ground truth for `recall`.
        """
        queries = _deduplicate_queries(queries)
        if beam == "calibrated":
            reach, beam = self.calibrate(queries, k)
        # Fetch one extra result in case the query matches itself.
        limit = k + 1
        top_nodes = checkpoint(
            self._best_nodes(
                queries, limit, SearchParams(max(reach, limit), beam)
            ).drop("shard")
        )

        # Among duplicate vectors, only the smallest ids can appear in the results.
        members = _top_k_per_key(
            queries.sparkSession.read.parquet(f"{self.folder}/members"),
            "content",
            ["vec_id"],
            limit,
        )
        ids = members.groupBy("content").agg(
            F.min("vec_id").alias("node"), collect_list("vec_id").alias("ids")
        )
        duplicates = checkpoint(ids.filter(size("ids") > 1).drop("content"))
        hits = join_lookup(top_nodes, duplicates, ["node"]).withColumn(
            "vec_id", explode(coalesce("ids", array("node")))
        )
        if exclude_self:
            hits = hits.filter("vec_id != query_id")
        return _top_k_per_key(hits, "query_id", [desc("score"), "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = TRIAL_QUERIES,
    ) -> SearchParams:
        """Find the cheapest search parameters that achieve `target_recall` on `sample_size` hash-sampled queries."""
        sample = _deduplicate_queries(
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
        )
        ground_truth = self._best_nodes(sample, k + 1, EXACT).filter("node != query_id")
        pairs = ground_truth.join(broadcast(sample), col("query_id") == col("vec_id"))

        def compute_required_params(group: pa.Table) -> pa.Table:
            length = group["length"][0].as_py()
            shard = group["shard"][0].as_py()
            vectors = _to_embedding_matrix(group)
            router = self._router(length)
            beams = self._graph(length, shard).least_beams(
                vectors, group["node"].to_numpy(), k + 1
            )
            return pa.table(
                {
                    "reach": router.vectors_before(vectors)[:, router.cell_of(shard)]
                    + 1,
                    "beam": beams,
                }
            )

        by_shard = group_round_robin(pairs, expr("length + shard"), "length", "shard")
        required = by_shard.applyInArrow(
            compute_required_params, "reach long, beam long"
        ).collect()
        return tune_search_params(
            [
                SearchParams(max(reach, MIN_CANDIDATES), beam)
                for reach, beam in required
            ],
            target_recall,
        )

    def _best_nodes(
        self, queries: DataFrame, limit: int, params: SearchParams
    ) -> DataFrame:
        """Return each query's top `limit` nodes. Probes are range-partitioned so hot search groups span tasks."""
        schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, length int, tour long, shards array<long>"
        probes = queries.mapInArrow(partial(self._route, params.reach), schema)
        max_batches = math.ceil(queries.count() / SEARCH_BATCH_SIZE) * math.ceil(
            self.n_shards / SHARDS_PER_SEARCH_GROUP
        )
        n_tasks = max(
            min(
                max_batches,
                int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
            1,
        )
        partitioned = probes.repartitionByRange(
            n_tasks, "length", "tour", "vec_id"
        ).sortWithinPartitions("length", "tour")
        hits = partitioned.mapInArrow(
            partial(self._search_tours, limit, params.beam), _HITS_SCHEMA
        )
        return _top_k_per_key(hits, "query_id", [desc("score"), "node"], limit).drop(
            "rank"
        )

    def _route(
        self, reach: float, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for length, queries in _split_by_length(batches):
            if not is_published(self._path("cell_sizes", length)):
                continue
            router = self._router(length)
            for start in range(0, len(queries), SEARCH_BATCH_SIZE):
                batch = queries.slice(start, SEARCH_BATCH_SIZE)
                rows, shards = router.visits(_to_embedding_matrix(batch), reach)
                search_groups = shards // SHARDS_PER_SEARCH_GROUP
                run_starts = np.flatnonzero(
                    is_run_start(rows) | is_run_start(search_groups)
                )
                probes = batch.take(rows[run_starts]).append_column(
                    "tour", pa.array(search_groups[run_starts])
                )
                yield probes.append_column(
                    "shards",
                    pa.ListArray.from_arrays(np.append(run_starts, len(rows)), shards),
                )

    def _search_tours(
        self, limit: int, beam: int | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for length, probes in _split_by_length(batches):
            ids = probes["vec_id"].to_numpy()
            queries = _to_embedding_matrix(probes)
            shards = probes["shards"].flatten().to_numpy()
            order, (rows, _) = np.argsort(shards), expand_lengths(
                probes["shards"].value_lengths().to_numpy()
            )
            hits = []
            for shard, start, end in iter_run_spans(shards[order]):
                query_rows = rows[order[start:end]]
                query_indices, nodes, scores = self._graph(length, shard).search(
                    queries[query_rows], limit, beam
                )
                columns = {
                    "query_id": ids[query_rows[query_indices]],
                    "node": nodes,
                    "score": scores,
                }
                hits.append(pa.table(columns | {"shard": np.full(len(nodes), shard)}))
                if sum(map(len, hits)) > 4 * limit * len(ids):
                    hits = [_top_k_hits(pa.concat_tables(hits), limit)]
            yield from _top_k_hits(pa.concat_tables(hits), limit).to_batches()

    def _path(self, kind: str, length: int, shard: int | None = None) -> str:
        return f"{self.folder}/{kind}/{length}{'' if shard is None else f'-{shard:06d}'}.arrow"

    def _centroids(self, length: int) -> np.ndarray:
        return map_arrays(self._path("centroids", length))["centroids"].reshape(
            -1, length
        )

    def _router(self, length: int) -> Router:
        return Router(
            self._centroids(length), **map_arrays(self._path("cell_sizes", length))
        )

    def _graph(self, length: int, shard: int) -> GraphShard:
        return GraphShard(self._path("graphs", length, shard), length, self.degree)


def build_neighbour_index(
    vectors: DataFrame,
    folder: str | None = None,
    degree: int = 16,
    beam: int = 64,
    shard_vectors: int = SHARD_VECTORS,
    min_shards: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> NeighbourIndex:
    """Build an index of all valid vectors in `folder`, which must be accessible to every executor.

    Each inserted node is linked to `degree` of `beam` candidates. Shards hold up to roughly `shard_vectors` vectors.
    Centroids for each vector length are fitted on up to roughly `max_examples` nodes, which also caps their number.
    Given the same input and settings, an interrupted build resumes from its completed tables and graphs.
    """
    if not 2 <= degree <= beam:
        raise ValueError("The degree must be at least 2, and no more than the beam.")
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    index = NeighbourIndex(resolve_output_folder(spark, folder), degree)
    fingerprint = (
        checksum(valid_df.select("vec_id", "content")),
        degree,
        beam,
        shard_vectors,
        min_shards,
        max_examples,
    )
    stages = StagedFolder(spark, index.folder, fingerprint)

    members = stages.table(
        "members",
        lambda: valid_df.groupBy("vec_id").agg(F.min("content").alias("content")),
    )
    node_ids = (
        members.groupBy("content").agg(F.min("vec_id").alias("node")).hint("merge")
    )
    unique_vectors = valid_df.drop("vec_id").dropDuplicates(["content"])
    nodes = stages.table(
        "nodes", lambda: unique_vectors.join(node_ids, "content").drop("content")
    )
    # Cell sizes are skewed, so target half a shard per cell.
    n_cells = greatest(ceil(2 * col("n_nodes") / shard_vectors), lit(min_shards))
    stages.table(
        "lengths", partial(_fit_cell_centroids, index, nodes, n_cells, max_examples)
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _split_by_length(batches):
            yield batch.append_column(
                "cell",
                pa.array(
                    nearest_cells(index._centroids(length), _to_embedding_matrix(batch))
                ),
            )

    placed = stages.table(
        "placed",
        lambda: nodes.mapInArrow(assign_cells, f"{nodes.schema.toDDL()}, cell long"),
    )
    cells = stages.table(
        "cells", partial(_allocate_cell_shards, index, placed, shard_vectors)
    )
    index = replace(index, n_shards=_build_graphs(index, placed, cells, beam).count())
    write_manifest(index.folder, asdict(index))
    return index


def tune_search_params(
    required_params: list[SearchParams], target_recall: float
) -> SearchParams:
    """Minimise reach * beam while satisfying a `target_recall` fraction of `required_params`; `EXACT` if empty."""
    n_required = max(math.ceil(target_recall * len(required_params)), 1)
    candidates = []
    for beam in sorted({params.beam for params in required_params}):
        reaches = sorted(
            params.reach for params in required_params if params.beam <= beam
        )
        candidates += [
            SearchParams(reach, beam) for reach in reaches[n_required - 1 : n_required]
        ]
    return min(candidates, key=math.prod, default=EXACT)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of query-neighbour pairs in `exact` that are also in `found`, or 1 if `exact` is empty."""
    joined = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("is_found")),
        ["query_id", "vec_id"],
        "left",
    )
    hit_rate = joined.agg(avg(zeroifnull("is_found"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _fit_cell_centroids(
    index: NeighbourIndex, nodes: DataFrame, n_cells: Column, max_examples: int
) -> DataFrame:
    """Fit and write centroids per vector length. The first node is always sampled, so no training set is empty."""
    min_per_cell, max_per_cell = EXAMPLES_PER_CELL
    lengths = nodes.groupBy("length").agg(
        count("*").alias("n_nodes"), F.min("node").alias("first")
    )
    lengths = checkpoint(
        lengths.withColumn(
            "n_cells", least(n_cells, lit(math.ceil(max_examples / min_per_cell)))
        )
    )
    is_sampled = pmod(xxhash64("node"), "n_nodes") < least(
        max_per_cell * col("n_cells"), lit(max_examples)
    )

    def fit(examples: pa.Table) -> pa.Table:
        centroids = fit_centroids(
            _to_embedding_matrix(_shuffle_deterministically(examples)),
            examples["n_cells"][0].as_py(),
        )
        write_arrays(
            index._path("centroids", examples["length"][0].as_py()),
            {"centroids": centroids},
        )
        return examples.select(["length"]).slice(0, 1)

    sample = join_lookup(nodes, lengths, ["length"]).filter(
        is_sampled | (col("node") == col("first"))
    )
    return sample.groupBy("length").applyInArrow(fit, "length int")


def _allocate_cell_shards(
    index: NeighbourIndex, placed: DataFrame, shard_vectors: int
) -> DataFrame:
    """Write the cell sizes and return each cell's `first_shard` and `n_shards`."""

    def allocate_shards(counts: pa.Table) -> pa.Table:
        length = counts["length"][0].as_py()
        cells = counts["cell"].to_numpy()
        sizes = np.zeros(len(index._centroids(length)), np.int64)
        sizes[cells] = counts["count"].to_numpy()
        n_shards = -(-sizes // shard_vectors)
        write_arrays(
            index._path("cell_sizes", length), {"sizes": sizes, "n_shards": n_shards}
        )
        shards = {
            "first_shard": lengths_to_offsets(n_shards)[cells],
            "n_shards": n_shards[cells],
        }
        return pa.table({"length": counts["length"], "cell": cells, **shards})

    by_length = placed.groupBy("length", "cell").count().groupBy("length")
    return by_length.applyInArrow(
        allocate_shards, "length int, cell long, first_shard long, n_shards long"
    )


def _build_graphs(
    index: NeighbourIndex, placed: DataFrame, cells: DataFrame, beam: int
) -> DataFrame:
    """Build and write any missing shard graphs, and return one row per shard."""

    def build_shard(rows: pa.Table) -> pa.Table:
        graph = index._graph(rows["length"][0].as_py(), rows["shard"][0].as_py())
        if not is_published(graph.path):
            nodes = _shuffle_deterministically(rows.drop_null())
            graph.build(
                nodes["node"].to_numpy(),
                _to_embedding_matrix(nodes, graph.length),
                beam,
            )
        return rows.select(["length"]).slice(0, 1)

    shard = col("first_shard") + pmod(xxhash64("cell", "node"), "n_shards")
    sharded = join_lookup(placed, cells, ["length", "cell"]).select(
        "length", shard.alias("shard"), "node", "embedding"
    )
    all_shards = cells.selectExpr(
        "length", "explode(sequence(first_shard, first_shard + n_shards - 1)) AS shard"
    )
    shards = sharded.unionByName(all_shards, allowMissingColumns=True)
    return group_round_robin(
        shards, expr("length + shard"), "length", "shard"
    ).applyInArrow(build_shard, "length int")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows, with each vector's `length` and a 96-bit `content` hash."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        size("embedding").alias("length"),
        struct(xxhash64("embedding"), F.hash("embedding")).alias("content"),
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return checkpoint(
        first_per_key(_filter_valid_vectors(queries), ["vec_id"], ["content"]).drop(
            "content"
        )
    )


def _top_k_per_key(rows: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def _split_by_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, batch.filter(pa.array(lengths == length))


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits per query, breaking ties by smallest node id."""
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("node", "ascending")]
    )
    _, ranks = expand_lengths(np.unique_counts(hits["query_id"].to_numpy()).counts)
    return hits.filter(pa.array(ranks < k))


def _shuffle_deterministically(nodes: pa.Table) -> pa.Table:
    """Sort nodes by the hash of their id, giving a pseudorandom order that is independent of input order."""
    return nodes.take(np.argsort(mix64(nodes["node"].to_numpy())))


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, length: int | None = None
) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"])).reshape(
        len(rows), length or -1
    )
