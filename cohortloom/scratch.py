"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to `_scratch` in the warehouse directory.

    On a cluster, a warehouse on the local file system is rejected because the executors would not share it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a unique path in the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def columnar_copy(frame: DataFrame) -> DataFrame:
    """Materialize `frame` like `checkpoint`, but as Parquet so repeated scans of a wide table can prune columns."""
    folder = output_folder(frame.sparkSession, None)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
