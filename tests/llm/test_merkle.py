"""Tests for the tiled Merkle tree against an in-memory reference implementation."""

import pyarrow as pa
import pytest

from cohortloom.llm import midstates
from cohortloom.llm.merkle import (
    EMPTY_ROOT,
    MerkleManifest,
    TreeShape,
    build_manifest,
    root_from_proof,
)
from tests.llm import plain
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

SHAPE = TreeShape(DOCUMENT_SCHEMA.names, key="doc_id", group="source")
SMALL_TILES = TreeShape(
    DOCUMENT_SCHEMA.names, key="doc_id", group="source", fan_out=3, tile_height=2
)


def expected_proofs(rows, fan_out):
    for *fields, path in plain.merkle_proofs(
        [(row[2], row[0], plain.leaf(row)) for row in rows], fan_out
    ):
        yield *fields, [
            {"slot": slot, "siblings": "".join(siblings)} for slot, siblings in path
        ], fields[-1], "intact"


@pytest.mark.parametrize(("fan_out", "tile_height"), [(8, 4), (3, 2)])
def test_proofs_match_reference_tree_regardless_of_tiling(
    spark, as_if_large, tmp_path, fan_out, tile_height
):
    # With nine leaves per tile, these groups end before, on and just after a single-tile or multi-tile boundary.
    group_sizes = {
        "": 1,
        "B": 2,
        "a": 8,
        "b": 9,
        "c": 10,
        "～": 27,
        "😀": 28,
        "hot": 250,
    }
    rows = [
        (7 * i - 50, f"text {i}", group)
        for group, size in group_sizes.items()
        for i in range(size)
    ]
    rows += [(*row, None) for row in [*edge_case_rows(), *[(None, "copy")] * 60]]
    docs_df = with_colliding_columns(table(spark, rows))
    build_manifest(
        docs_df,
        TreeShape(DOCUMENT_SCHEMA.names, "doc_id", "source", fan_out, tile_height),
        tmp_path,
    )
    verified_df = MerkleManifest.load(str(tmp_path)).verify(docs_df.repartition(5))
    assert_rows(verified_df, list(expected_proofs(rows, fan_out)))
    assert verified_df.filter(
        root_from_proof("leaf", "proof") == verified_df.root
    ).count() == len(rows)


def test_verify_distinguishes_changed_missing_and_unlisted_rows(spark):
    rows = [(i, f"Text {i}", "web") for i in range(20)]
    changed_rows = [(3, "text 3", "web"), (4, "Text 4", "books"), (5, None, "web")]
    manifest = build_manifest(table(spark, rows), SHAPE)
    verified_df = manifest.verify(
        table(spark, [*rows[:2], *changed_rows, *rows[6:], rows[7], (99, "new", "web")])
    )
    expected_mismatches = [
        (2, "missing"),
        (3, "changed"),
        (4, "changed"),
        (5, "changed"),
        (7, "unlisted"),
        (99, "unlisted"),
    ]
    assert_rows(
        verified_df.filter("status != 'intact'").select("key", "status"),
        expected_mismatches,
    )

    _, paths = plain.merkle_tree([plain.leaf(row) for row in rows], 8)
    expected_roots = [
        (row[0], plain.folded(plain.leaf(row), paths[row[0]])) for row in changed_rows
    ]
    assert_rows(
        verified_df.filter("status = 'changed'").select("key", "folded_root"),
        expected_roots,
    )


@pytest.fixture(scope="module")
def release(spark):
    """Return (rows, manifest) spanning several tiles and groups, with a null key, a null group and duplicate rows."""
    rows = [(i, f"text {i}", "web" if i % 4 else None) for i in range(40)]
    rows += [(None, "no key", "books"), *[(50, "copy", "web")] * 3]
    return rows, build_manifest(table(spark, rows), SMALL_TILES)


def test_amended_manifest_matches_reference_tree_of_updated_rows(spark, release):
    rows, manifest = release
    updates = {
        0: (0, None, None),
        5: (5, "", "web"),
        6: rows[6],
        None: (None, "x" * 50_000, "books"),
    }
    amended = manifest.amend(with_colliding_columns(table(spark, updates.values())))
    new_rows = [updates.get(row[0], row) for row in rows]
    assert_rows(
        amended.verify(table(spark, new_rows)),
        list(expected_proofs(new_rows, SMALL_TILES.fan_out)),
    )
    changes_df = amended.changes_since(spark, MerkleManifest.load(manifest.folder))
    assert_rows(changes_df, [(key, 1, 1, "changed") for key in (0, 5, None)])


def test_empty_amendment_is_noop(spark, release):
    _, manifest = release
    amended = manifest.amend(table(spark, []))
    assert (
        amended.root == manifest.root
        and amended.changes_since(spark, manifest).collect() == []
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(99, "new", "web")],
        [(5, "a", "web"), (5, "b", "web")],
        [(50, "which", "web")],
        [(5, "moved", "books")],
    ],
    ids=["unlisted", "given twice", "listed twice", "another group"],
)
def test_rejects_amendment_that_could_move_leaves(spark, release, tmp_path, rows):
    with pytest.raises(ValueError, match=f"key {rows[0][0]} "):
        release[1].amend(table(spark, rows), tmp_path)
    assert not any(tmp_path.iterdir())


def test_detects_changes_between_releases_when_leaves_shift(spark, release):
    rows, manifest = release
    new_rows = [
        *rows[:21],
        (21, "edited", "web"),
        *rows[23:-1],
        (7, "second text", "web"),
        (60, "new", "a new group"),
    ]
    changes_df = build_manifest(table(spark, new_rows), SMALL_TILES).changes_since(
        spark, manifest
    )
    added = [(key, 0, 1, "added") for key in (7, 60)]
    removed = [(key, 1, 0, "removed") for key in (22, 50)]
    assert_rows(changes_df, [(21, 1, 1, "changed"), *added, *removed])
    with pytest.raises(ValueError, match="one shape"):
        MerkleManifest(manifest.folder, SHAPE, manifest.root).changes_since(
            spark, manifest
        )


def test_single_row_root_equals_leaf_hash_regardless_of_column_names(spark):
    df = table(spark, [("k", "")], pa.schema({"a.b": pa.string(), "leaf": pa.string()}))
    manifest = build_manifest(df, TreeShape(["a.b", "leaf"], key="a.b", group="leaf"))
    assert manifest.root == plain.sha256("1:k0:")
    assert_rows(
        manifest.verify(df), [("k", *[manifest.root] * 3, [], manifest.root, "intact")]
    )


def test_handles_empty_tables(spark):
    manifest = build_manifest(table(spark, []), SHAPE)
    assert (
        manifest.root == EMPTY_ROOT
        and manifest.verify(table(spark, [])).collect() == []
    )
    assert_rows(
        manifest.verify(table(spark, [(1, "new")])).select("key", "status"),
        [(1, "unlisted")],
    )


def test_parent_digest_reuses_midstate_instead_of_rehashing_left_siblings():
    children = [plain.sha256(str(slot)) for slot in range(8)]
    parent = midstates.ParentNode("".join(children).encode())
    parent._children = (
        b"?" * 5 * midstates.DIGEST_LENGTH + "".join(children[5:]).encode()
    )
    expected = plain.sha256("".join([*children[:5], children[0], *children[6:]]))
    assert [parent.digest_with(5, children[0].encode()).decode() for _ in range(2)] == [
        expected
    ] * 2
