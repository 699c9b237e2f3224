"""Resources shared between tasks: files on shared storage and values cached once per worker."""

import hashlib
import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from cohortloom.scratch import output_folder
from cohortloom.sources.files import exists, qualify_path

MANIFEST = "manifest.json"

T = TypeVar("T")


class WorkerLocal(Generic[T]):
    """A value that is lazily initialised once per Python worker and reused across tasks.

    `build` is broadcast along with everything it references, so the caller must ensure its size is bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's value, building it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a manifest, which marks a complete model or dataset."""
    return exists(spark, f"{folder}/{MANIFEST}")


def resolve_output_folder(spark: SparkSession, given: str | None) -> str:
    """Return the fully qualified output path: `given`, or by default an unused path under the shared folder."""
    folder = qualify_path(spark, output_folder(spark, given))
    if is_finished(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished output.")
    return folder


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to `path` on success.

    Partial output never appears at `path`, so a task can safely fail or run twice.
    """
    file_system, fs_path = _locate(path)
    parent = posixpath.dirname(fs_path)
    file_system.create_dir(parent)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def is_published(path: str) -> bool:
    """Return whether `publishing` has committed a file at `path`."""
    file_system, fs_path = _locate(path)
    return file_system.get_file_info(fs_path).is_file


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file. Remote files are first cached in the executor's SparkFiles directory."""
    file_system, fs_path = _locate(path)
    if not isinstance(file_system, LocalFileSystem):
        cache_path = SparkFiles.get(hashlib.sha256(path.encode()).hexdigest())
        if not os.path.exists(cache_path):
            with file_system.open_input_stream(
                fs_path, compression=None
            ) as source, publishing(cache_path) as sink:
                shutil.copyfileobj(source, sink)
        fs_path = cache_path
    with pa.memory_map(fs_path) as file:
        return file.read_buffer()


def seekable(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_file(fs_path)


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Flatten named arrays and write them to a single uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, a.size], a.ravel())
            for name, a in arrays.items()
        }
    )
    with publishing(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Return the flat arrays written by `write_arrays` as read-only views of the memory-mapped file."""
    batch = pa.ipc.open_file(memory_map_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def write_manifest(folder: str, content: Mapping) -> None:
    """Write the manifest describing a folder's files. Call this last, as it marks the output as complete."""
    with publishing(f"{folder}/{MANIFEST}") as stream:
        stream.write(json.dumps(content).encode())


def read_manifest(folder: str) -> dict:
    """Read the manifest of a completed output folder."""
    with seekable(f"{folder}/{MANIFEST}") as file:
        return json.loads(file.read())


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
