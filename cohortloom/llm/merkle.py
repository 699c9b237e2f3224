"""Merkle manifests: a single root hash for a dataset, with a compact inclusion proof for each row.

A leaf is the SHA-256 of a row's columns, each encoded as `-` if null and as `<bytes>:<value>` otherwise. Within a
group, leaves are sorted by key, and the hex digests of every `fan_out` consecutive nodes are hashed together until
only the group's subroot remains. The subroots, sorted by group, are combined into the root in the same way.

Only digests are shuffled. Each group is split into tiles, which are subtrees of bounded height. A single task
builds a tile and verifies its rows (see `midstates`). The few nodes above the tiles are aggregated level by level.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    overlay,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cohortloom.functions.columns import (
    ColumnLike,
    as_column,
    nulls_last,
    quote_identifier,
    sort_key,
)
from cohortloom.llm.frames import join_lookup, with_prefix_sums
from cohortloom.llm.midstates import DIGEST_LENGTH, PROOF_TYPE, Tile
from cohortloom.llm.shared import resolve_output_folder, read_manifest, write_manifest
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.scratch import checkpoint
from cohortloom.sources.files import write_table

EMPTY_ROOT = sha256().hexdigest()
_TILE_ROOTS_SCHEMA = "tree long, position long, width long, digest string"


@dataclass(frozen=True)
class TreeShape:
    """The tree layout and the `columns` hashed into each leaf. `tile_height` does not affect any digest."""

    columns: Sequence[str]
    key: str
    group: str
    fan_out: int = 8
    tile_height: int = 4

    def __post_init__(self):
        if not self.columns or self.fan_out < 2 or self.tile_height < 1:
            raise ValueError(
                "A tree needs columns, a fan-out of at least 2 and tiles of at least one level."
            )
        # Normalise to a tuple so that a shape compares equal after a round trip through a manifest.
        object.__setattr__(self, "columns", tuple(self.columns))

    @property
    def tile_leaves(self) -> int:
        """The number of leaves in a full tile, which bounds memory use per task."""
        return self.fan_out**self.tile_height

    def leaf(self) -> Column:
        """Return an expression that computes a row's leaf hash."""
        values = [col(quote_identifier(name)).cast("string") for name in self.columns]
        fields = [
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        ]
        return sha2(concat(*[coalesce(field, lit("-")) for field in fields]), 256)


@dataclass(frozen=True)
class MerkleManifest:
    """A Merkle tree stored in four tables: `groups`, `leaves`, `tops` (tile roots) and `tiles` (paths to the root)."""

    folder: str
    shape: TreeShape
    root: str

    @classmethod
    def load(cls, folder: str) -> "MerkleManifest":
        """Load the manifest stored in `folder`."""
        metadata = read_manifest(folder)
        return cls(folder, TreeShape(**metadata["shape"]), metadata["root"])

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest, row by row.

        Returns one row per leaf with its `key`, the stored `leaf`, `subroot`, `root` and `proof`, and the
        `folded_root` recomputed from the proof and the matching row of `df`. The `status` is 'intact' if the
        roots match, 'changed' if they differ, and 'missing' if `df` has no matching row. Rows of `df` without
        a leaf are returned as 'unlisted', with nulls for the fields that the manifest cannot supply.

        Keys are matched null-safely. Rows with duplicate keys are paired with leaves in digest order, so
        changing one may flag the others too. Extra columns are ignored. If both sides are empty, so is the result.
        """
        spark, shape = df.sparkSession, self.shape
        leaves, tiles = self._tables(spark, "leaves", "tiles")
        row_hashes = _hash_leaves(df, shape).select(
            "key", "occurrence", col("leaf").alias("claimed")
        )
        joined = checkpoint(
            leaves.join(row_hashes.hint("merge"), ["key", "occurrence"], "full")
        )
        key = col("key.k1").alias("key")
        listed = joined.filter("leaf IS NOT NULL").select(
            key, "tree", "tile", "position", "width", "leaf", "claimed"
        )

        def verify_tile(tile_leaves: pa.Table, tile_path: pa.Table) -> pa.Table:
            return _build_tile_proofs(shape, tile_leaves.sort_by("position"), tile_path)

        fields = f"leaf string, subroot string, proof {PROOF_TYPE}, folded_root string"
        proofs = (
            listed.groupBy("tree", "tile")
            .cogroup(tiles.groupBy("tree", "tile"))
            .applyInArrow(verify_tile, f"key {dict(listed.dtypes)['key']}, {fields}")
            .unionByName(
                joined.filter("leaf IS NULL").select(key), allowMissingColumns=True
            )
            .withColumn("root", lit(self.root))
        )
        status = when(isnull("leaf"), "unlisted").when(isnull("folded_root"), "missing")
        status = status.when(col("folded_root") == col("root"), "intact").otherwise(
            "changed"
        )
        return proofs.select(
            "key",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            status.alias("status"),
        )

    def amend(
        self, updates_df: DataFrame, folder: str | None = None
    ) -> "MerkleManifest":
        """Write a new manifest to `folder` in which the rows of `updates_df` replace those with the same keys.

        The result matches a full rebuild, but no other source rows are read and only affected tiles are rehashed.
        This manifest is not modified. Each updated key must occur exactly once in both `updates_df` and the
        manifest, and must stay in the same group. Anything else could shift leaf positions, so it raises
        ValueError before any data is written.

        Keys are matched null-safely, extra columns are ignored, and an empty update leaves the root unchanged.
        """
        spark, shape = updates_df.sparkSession, self.shape
        groups, leaves, tile_roots = self._tables(spark, "groups", "leaves", "tops")
        folder = resolve_output_folder(spark, folder)
        updates = _hash_leaves(updates_df, shape).selectExpr(
            "key", "group", "occurrence AS n_rows", "leaf AS replacement"
        )
        updates = checkpoint(updates.filter("n_rows <= 2"))
        # Two occurrences are enough to detect a duplicate key. Dropping the rest avoids skew in the join.
        positions = leaves.filter("occurrence <= 2").select(
            "key", "occurrence", "tree", "tile", "position"
        )
        updates_with_tree = join_lookup(
            updates, groups.selectExpr("group", "tree AS wanted_tree"), ["group"]
        )
        joined = checkpoint(updates_with_tree.join(positions, "key", "left"))
        if invalid_row := joined.filter(
            "(n_rows = 1 AND occurrence = 1 AND tree = wanted_tree) IS NOT TRUE"
        ).first():
            raise ValueError(
                f"The key {invalid_row.key.k1!r} is unlisted, repeated or in another group."
            )

        amended = leaves.join(
            joined.select("tree", "position", "replacement"),
            ["tree", "position"],
            "left",
        )
        amended = amended.withColumn("leaf", coalesce("replacement", "leaf")).select(
            *leaves.columns
        )
        amended = write_table(amended, folder, "leaves")
        affected_tiles = joined.select("tree", "tile").distinct()
        unchanged = tile_roots.join(
            affected_tiles.toDF("tree", "position"), ["tree", "position"], "left_anti"
        )
        rehashed = _compute_tile_roots(
            shape, amended.join(affected_tiles, ["tree", "tile"], "left_semi")
        )
        return _finalise_manifest(
            folder,
            shape,
            write_table(groups, folder, "groups"),
            unchanged.unionByName(rehashed),
        )

    def changes_since(
        self, spark: SparkSession, previous: "MerkleManifest"
    ) -> DataFrame:
        """Diff two versions of a dataset using only their manifests.

        Returns each `key` whose rows differ, with the row counts `n_removed` and `n_added` and a `status` of
        'added', 'removed' or, if both, 'changed'. Duplicate rows are counted individually. Tiles with the same
        position and digest in both versions are skipped. Both manifests must have the same shape, and its hashed
        columns must include the key.
        """
        if previous.shape != self.shape or self.shape.key not in self.shape.columns:
            raise ValueError(
                "Both manifests must have one shape, with the key among its columns."
            )
        old_leaves, old_roots = previous._tables(spark, "leaves", "tops")
        new_leaves, new_roots = self._tables(spark, "leaves", "tops")

        def get_leaf_deltas(
            leaves: DataFrame, roots: DataFrame, other_roots: DataFrame, sign: int
        ) -> DataFrame:
            tiles = roots.join(
                other_roots, ["tree", "position", "digest"], "left_anti"
            ).selectExpr("tree", "position AS tile")
            return leaves.join(tiles, ["tree", "tile"], "left_semi").select(
                "key", "leaf", lit(sign).alias("gain")
            )

        status = expr(
            "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
        )
        return (
            get_leaf_deltas(old_leaves, old_roots, new_roots, -1)
            .union(get_leaf_deltas(new_leaves, new_roots, old_roots, 1))
            .groupBy("key", "leaf")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
            .groupBy(col("key.k1").alias("key"))
            .agg(
                expr("sum(greatest(-gain, 0)) AS n_removed"),
                expr("sum(greatest(gain, 0)) AS n_added"),
            )
            .withColumn("status", status)
        )

    def _tables(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        return [spark.read.parquet(f"{self.folder}/{name}") for name in names]


def build_manifest(
    df: DataFrame, shape: TreeShape, folder: str | None = None
) -> MerkleManifest:
    """Build a Merkle tree over all rows of `df` and write it to `folder`.

    The null group sorts first, and null keys sort last within their group. Rows with the same key are ordered
    by digest, and each duplicate row gets its own leaf. The root of an empty dataset is `EMPTY_ROOT`.
    """
    folder = resolve_output_folder(df.sparkSession, folder)
    digests = checkpoint(_hash_leaves(df, shape))
    sizes = digests.groupBy("group").agg(count("*").alias("width"))
    groups = write_table(
        with_prefix_sums(sizes, ["group"], tree=lit(1), first=col("width")),
        folder,
        "groups",
    )
    numbered = with_prefix_sums(digests, ["group", "key", "occurrence"], number=lit(1))
    indexed = join_lookup(numbered, groups, ["group"], census=digests).withColumn(
        "position", expr("number - first")
    )
    tile = expr(f"position div {shape.tile_leaves}").alias("tile")
    leaves = indexed.select(
        "key", "occurrence", "tree", tile, "position", "width", "leaf"
    )
    return _finalise_manifest(
        folder,
        shape,
        groups,
        _compute_tile_roots(shape, write_table(leaves, folder, "leaves")),
    )


def root_from_proof(leaf: ColumnLike, proof: ColumnLike) -> Column:
    """Recompute the root from a leaf and its proof, so individual rows can be verified without the manifest."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(
            overlay(step["siblings"], digest, DIGEST_LENGTH * step["slot"] + 1, 0), 256
        )

    return aggregate(proof, as_column(leaf), hash_parent)


def _hash_leaves(df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each row's `leaf` hash, its `group` and `key` as non-null structs, and its `occurrence` within the key."""
    digests = checkpoint(
        df.select(
            sort_key([quote_identifier(shape.group)]).alias("group"),
            sort_key(nulls_last(quote_identifier(shape.key))).alias("key"),
            shape.leaf().alias("leaf"),
            # Break ties by input partition so that exact duplicates need not all be numbered by one task.
            spark_partition_id().alias("origin"),
        )
    ).withColumn("rows", lit(1))
    numbered = OrderedGroups(digests, ["key"], ["leaf", "origin"]).running_totals(
        digests, ["rows"]
    )
    return numbered.select(
        "group", "key", "leaf", col("rows_so_far").alias("occurrence")
    )


def _compute_tile_roots(shape: TreeShape, leaves: DataFrame) -> DataFrame:
    """Return each tile's root `digest` and its `position` among the `width` tiles of its `tree`."""

    def hash_tile(tile_leaves: pa.Table) -> pa.Table:
        tree, tile_id, width = (
            tile_leaves[name][0].as_py() for name in ("tree", "tile", "width")
        )
        n_tiles = -(-width // shape.tile_leaves)
        root = _tile(shape, tile_leaves.sort_by("position")).top
        return pa.Table.from_pylist(
            [
                {
                    "tree": tree,
                    "position": tile_id,
                    "width": n_tiles,
                    "digest": root.decode(),
                }
            ]
        )

    return (
        leaves.drop("key", "occurrence")
        .groupBy("tree", "tile")
        .applyInArrow(hash_tile, _TILE_ROOTS_SCHEMA)
    )


def _finalise_manifest(
    folder: str, shape: TreeShape, groups: DataFrame, tile_roots: DataFrame
) -> MerkleManifest:
    """Write the tile roots, then their paths to the overall root, and finally the manifest itself."""
    group_paths = checkpoint(
        _compute_root_paths(write_table(tile_roots, folder, "tops"), shape.fan_out)
    )
    subroots = group_paths.filter("position = 0").select(
        lit(0), "tree", lit(groups.count()), "top"
    )
    root_paths = _compute_root_paths(subroots.toDF(*tile_roots.columns), shape.fan_out)
    root_paths = checkpoint(
        root_paths.selectExpr("position AS tree", "top AS root", "path AS onward")
    )
    tiles = join_lookup(group_paths, root_paths, ["tree"]).selectExpr(
        "tree", "position AS tile", "top AS subroot", "concat(path, onward) AS path"
    )
    write_table(tiles, folder, "tiles")
    manifest = MerkleManifest(
        folder, shape, root_paths.agg(F.max("root")).first()[0] or EMPTY_ROOT
    )
    write_manifest(folder, asdict(manifest))
    return manifest


def _tile(shape: TreeShape, leaves: pa.Table) -> Tile:
    """Build a tile from its leaves. In a multi-tile group, even a partial last tile is built to full height."""
    is_only_tile = leaves["width"][0].as_py() <= shape.tile_leaves
    return Tile(
        leaves["leaf"].cast(pa.binary()).to_pylist(),
        shape.fan_out,
        0 if is_only_tile else shape.tile_height,
    )


def _build_tile_proofs(
    shape: TreeShape, leaves: pa.Table, tile_path: pa.Table
) -> pa.Table:
    tile = _tile(shape, leaves)
    tile.climb(
        (step["slot"], step["siblings"].encode())
        for step in tile_path["path"][0].as_py()
    )
    row_hashes = leaves["claimed"].cast(pa.binary()).to_pylist()
    roots = pa.array(
        [row_hash and tile.fold(i, row_hash) for i, row_hash in enumerate(row_hashes)],
        pa.string(),
    )
    subroots = pa.repeat(tile_path["subroot"][0], len(leaves))
    columns = {"key": leaves["key"], "leaf": leaves["leaf"], "subroot": subroots}
    return pa.table(columns | {"proof": tile.proofs(), "folded_root": roots})


def _compute_root_paths(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Return each node's tree root (`top`) and proof `path`, given its `position` in a `tree` of `width` nodes."""
    roots = nodes.filter("width = 1").select(
        "tree", "position", "digest", array().cast(PROOF_TYPE)
    )
    roots = roots.toDF("tree", "position", "top", "path")
    non_roots = nodes.filter("width > 1")
    if non_roots.isEmpty():
        return roots
    parents = checkpoint(
        non_roots.withColumn("child", struct("position", "digest"))
        .groupBy(
            "tree",
            expr(f"position div {fan_out} AS position"),
            expr(f"ceil(width / {fan_out}) AS width"),
        )
        .agg(sort_array(collect_list("child"))["digest"].alias("children"))
        .withColumn("digest", sha2(array_join("children", ""), 256))
    )
    siblings = array_join(
        F.filter("children", lambda _, i: i != col("slot")), ""
    ).alias("siblings")
    path = array_prepend("path", struct("slot", siblings))
    return roots.union(
        parents.join(_compute_root_paths(parents, fan_out), ["tree", "position"])
        .select("*", posexplode("children").alias("slot", "child"))
        .select("tree", col("position") * fan_out + col("slot"), "top", path)
    )
