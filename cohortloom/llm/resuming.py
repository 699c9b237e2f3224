"""Stage-level checkpointing, so that a multi-stage job can be stopped and resumed."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from cohortloom.sources import files


class StagedFolder:
    """Stores each stage's output table in `folder`. `repr(job_signature)` identifies the job's inputs and settings.

    A folder initialised with a different signature is rejected, so that stale and new results are never mixed.
    """

    def __init__(self, spark: SparkSession, folder: str, job_signature: object):
        self._spark, self._folder = spark, folder
        digest = hashlib.sha256(repr(job_signature).encode()).hexdigest()
        existing_digests = files.list_complete_subfolders(spark, f"{folder}/begun_for")
        if not existing_digests:
            files.mark_complete(spark, f"{folder}/begun_for/{digest}")
        elif existing_digests != [digest]:
            raise FileExistsError(f"{folder} was begun with other inputs or settings.")

    def has(self, stage: str) -> bool:
        """Return whether this or an earlier run has completed the stage."""
        return files.is_complete(self._spark, f"{self._folder}/{stage}")

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's stored table, computing and writing it first if the stage is incomplete."""
        if self.has(stage):
            return self._spark.read.parquet(f"{self._folder}/{stage}")
        return files.write_table(compute(), self._folder, stage)


def checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of row hashes, both independent of row order."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38,0)"))
    ).first()
    return row_count, int(hash_sum or 0)
