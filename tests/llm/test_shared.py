"""Tests for reading and writing files shared between tasks."""

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from cohortloom.llm import shared


def test_failed_write_does_not_publish_partial_file(tmp_path):
    with pytest.raises(RuntimeError), shared.publishing(f"{tmp_path}/part") as stream:
        stream.write(b"half")
        raise RuntimeError("stopped by the test")
    assert not (tmp_path / "part").exists()


def test_remote_arrays_are_memory_mapped_from_local_copy(spark, tmp_path, monkeypatch):
    original_locate = shared._locate
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())

    def locate_in_store(path):
        return (
            (store, path.removeprefix("store://"))
            if path.startswith("store://")
            else original_locate(path)
        )

    monkeypatch.setattr(shared, "_locate", locate_in_store)
    shared.write_arrays(
        "store://model/0.arrow", {"counts": np.arange(5), "none": np.zeros(0)}
    )
    arrays = shared.map_arrays("store://model/0.arrow")
    assert {name: values.tolist() for name, values in arrays.items()} == {
        "counts": [0, 1, 2, 3, 4],
        "none": [],
    }
