"""Compute statistics for multiple models in a single Spark pass over a DataFrame of doubles."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

# Above this partition count, partial sums are aggregated with a shuffle before being collected to the driver.
DIRECT_COLLECT_PARTITIONS = 32

Job = TypeVar("Job")


def sum_over_rows(
    table: DataFrame,
    statistic: Callable[[np.ndarray, Job], np.ndarray],
    jobs: Sequence[Job],
) -> list[np.ndarray]:
    """Return the sum of `statistic(batch, job)` over all batches of the table, for each job.

    Each batch is an array of shape (n_columns, n_rows), with nulls represented as NaN.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(total_size)
        for batch in _as_arrays(batches):
            totals += np.concatenate([statistic(batch, job).ravel() for job in jobs])
        yield pa.record_batch({"totals": [totals]})

    templates = [statistic(np.empty((len(table.columns), 0)), job) for job in jobs]
    *offsets, total_size = np.cumsum([template.size for template in templates])
    partial_sums_df = table.mapInArrow(sum_partition, "totals array<double>")
    if table.rdd.getNumPartitions() > DIRECT_COLLECT_PARTITIONS:
        totals_df = (
            partial_sums_df.select(posexplode("totals"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
        )
        flat = totals_df.toArrow().sort_by("pos")["total"].to_numpy()
    else:
        flat = sum(
            (
                totals.values.to_numpy()
                for totals in partial_sums_df.toArrow()["totals"]
            ),
            np.zeros(total_size),
        )
    return [
        part.reshape(template.shape)
        for part, template in zip(np.split(flat, offsets), templates, strict=True)
    ]


def scan_partitions(
    table: DataFrame, scan: Callable[[int, Iterator[np.ndarray]], Sequence[np.ndarray]]
) -> list[list[np.ndarray]]:
    """Run `scan(partition_id, batches)` on each partition and collect the resulting vectors in partition order.

    Each scan should return only a few vectors. The caller must limit the partition count to bound
    the amount of data collected to the driver.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch(
            {
                "partition": [partition_id],
                "vectors": [list(scan(partition_id, _as_arrays(batches)))],
            }
        )

    collected = table.mapInArrow(
        scan_partition, "partition bigint, vectors array<array<double>>"
    ).toArrow()
    return [
        [vector.values.to_numpy() for vector in vectors]
        for vectors in collected.sort_by("partition")["vectors"]
    ]


def _as_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield np.vstack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
