"""Storage for a tokenized corpus as length-delimited, checksummed records, with indexes for shuffled reads.

`<n>.records` holds the records for one range of document ids (see `records`). `<n>.index` holds the byte
offset of each record followed by the file length, as little-endian 64-bit integers. The manifest lists the
files in order. Each task writes its own pair of files, and only their sizes are collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    spark_partition_id,
    xxhash64,
)

from cohortloom.llm.encoding import TextEncoder, Vocabulary, WordEncoder
from cohortloom.llm.frames import text_or_empty
from cohortloom.llm.kernels import lengths_to_offsets, is_run_start
from cohortloom.llm.records import (
    OVERHEAD_BYTES,
    CorruptRecordError,
    encode_record,
    decode_record,
)
from cohortloom.llm.shared import (
    WorkerLocal,
    resolve_output_folder,
    publishing,
    read_manifest,
    seekable,
    write_manifest,
)
from cohortloom.llm.words import text_chunks

ENCODING_CHUNK_BYTES = 4 * 2**20
READING_CHUNK_BYTES = 2 * 2**20
MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class TokenFiles:
    """A stored tokenized corpus. Each entry of `files` is [file id, record count, token count]."""

    folder: str
    id_type: str
    files: list[list[int]]

    @classmethod
    def load(cls, folder: str) -> "TokenFiles":
        """Load the corpus metadata from the manifest in `folder`."""
        return cls(**read_manifest(folder) | {"folder": folder})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and verify every record, returning `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        `ids` is binary and holds little-endian unsigned 32-bit integers, regardless of the stored type.
        """
        offsets = lengths_to_offsets([n_tokens for _, _, n_tokens in self.files])
        metadata = WorkerLocal(spark, lambda: (self, offsets))

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            corpus, token_offsets = metadata.get()
            for file_idx in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from corpus._read_file(file_idx, token_offsets[file_idx])

        file_indices = spark.range(
            len(self.files), numPartitions=max(len(self.files), 1)
        )
        return file_indices.mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def audit(self, spark: SparkSession) -> DataFrame:
        """Return the output of `read` with `ids` replaced by its CRC-32 checksum, `ids_crc32`."""
        return self.read(spark).withColumn("ids_crc32", crc32("ids")).drop("ids")

    def shuffled(
        self, seed: int, reader: int = 0, n_readers: int = 1
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield (doc_id, ids) in random order for a training data loader. Files are split across `n_readers`."""
        file_indices = range(reader, len(self.files), n_readers)
        byte_offsets = [self._index(file_idx) for file_idx in file_indices]
        record_starts = lengths_to_offsets(
            [len(offsets) - 1 for offsets in byte_offsets]
        )
        open_cached = lru_cache(MAX_OPEN_FILES)(seekable)
        for record_idx in np.random.default_rng([seed, reader]).permutation(
            record_starts[-1]
        ):
            local_file_idx = (
                np.searchsorted(record_starts, record_idx, side="right") - 1
            )
            start, end = byte_offsets[local_file_idx][
                record_idx - record_starts[local_file_idx] :
            ][:2]
            file = open_cached(
                _path(
                    self.folder, self.files[file_indices[local_file_idx]][0], "records"
                )
            )
            doc_id, ids = decode_record(file.read_at(end - start, start))
            yield doc_id, np.frombuffer(ids, self.id_type)

    def _index(self, file_idx: int) -> np.ndarray:
        file_id, n_records, _ = self.files[file_idx]
        with seekable(_path(self.folder, file_id, "index")) as file:
            content = file.read()
        if len(content) != 8 * (n_records + 1):
            raise CorruptRecordError(
                f"The index of file {file_id} does not have the length that was written."
            )
        return np.frombuffer(content, "<i8")

    def _read_file(
        self, file_idx: int, base_token_offset: int
    ) -> Iterator[pa.RecordBatch]:
        offsets = self._index(file_idx)
        token_counts = (np.diff(offsets) - OVERHEAD_BYTES) // np.dtype(
            self.id_type
        ).itemsize
        token_offsets = base_token_offset + lengths_to_offsets(token_counts)
        chunk_bounds = [
            *np.flatnonzero(is_run_start(offsets[:-1] // READING_CHUNK_BYTES)),
            len(token_counts),
        ]
        with seekable(_path(self.folder, self.files[file_idx][0], "records")) as file:
            for chunk_start, chunk_end in pairwise(chunk_bounds):
                data = file.read_at(
                    offsets[chunk_end] - offsets[chunk_start], offsets[chunk_start]
                )
                record_bounds = (
                    offsets[chunk_start : chunk_end + 1] - offsets[chunk_start]
                ).tolist()
                records = [
                    decode_record(data[start:end])
                    for start, end in pairwise(record_bounds)
                ]
                columns = {
                    "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
                    "start": token_offsets[chunk_start:chunk_end],
                    "n_tokens": token_counts[chunk_start:chunk_end],
                    "ids": [
                        np.frombuffer(ids, self.id_type).astype("<u4").tobytes()
                        for _, ids in records
                    ],
                }
                yield pa.record_batch(columns)


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    n_files: int | None = None,
) -> TokenFiles:
    """Tokenize each `text` in full, append the EOS token, and write one record per row in ascending `doc_id` order.

    Null or empty text produces only the EOS token. Null ids sort last. Rows with the same id each get a record,
    ordered by a hash of their text. Empty input produces a manifest with no files. At most `n_files` files are
    written; the default is one per shuffle partition. `folder` must be accessible from all executors.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    encoder_cls = WordEncoder if vocabulary.drops_spaces else TextEncoder
    encoder = WorkerLocal(
        spark, partial(encoder_cls, vocabulary.definition, vocabulary.id_type)
    )
    eos_bytes = np.array([vocabulary.end_id], vocabulary.id_type).tobytes()

    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    # Break ties by input partition id so that even identical rows can be split across files, avoiding skew on one id.
    df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_cols = [asc_nulls_last("doc_id"), "tie", "origin"]
    partitioned = (
        df.repartitionByRange(n_files, *sort_cols)
        if n_files
        else df.repartitionByRange(*sort_cols)
    )
    file_stats = (
        partitioned.sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
        .mapInArrow(
            partial(_write_file, folder, encoder, eos_bytes),
            "number long, n_records long, n_ids long",
        )
    )
    corpus = TokenFiles(
        folder, vocabulary.id_type, sorted(map(list, file_stats.collect()))
    )
    write_manifest(folder, asdict(corpus))
    return corpus


def _write_file(
    folder: str,
    encoder: WorkerLocal[TextEncoder],
    ending: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_id = TaskContext.get().partitionId()
    record_sizes = []
    with publishing(_path(folder, file_id, "records")) as stream:
        for batch in chain([first_batch], batches):
            encoded = chain.from_iterable(
                map(
                    encoder.get().encode,
                    text_chunks([batch["text"]], ENCODING_CHUNK_BYTES),
                )
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                record_sizes.append(stream.write(encode_record(doc_id, ids + ending)))
    with publishing(_path(folder, file_id, "index")) as stream:
        stream.write(lengths_to_offsets(record_sizes).astype("<i8").tobytes())
    n_tokens = (sum(record_sizes) - OVERHEAD_BYTES * len(record_sizes)) // len(ending)
    yield pa.record_batch(
        {"number": [file_id], "n_records": [len(record_sizes)], "n_ids": [n_tokens]}
    )


def _path(folder: str, file_id: int, extension: str) -> str:
    return f"{folder}/{file_id:06d}.{extension}"
