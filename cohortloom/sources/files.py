"""Hadoop file system helpers and table writes with completion markers."""

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a completion marker to record that `folder` is fully written."""
    fs, marker_path = _locate(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has a completion marker, which partial output from an interrupted job lacks."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `folder` that are marked complete."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    subdirs = [
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return sorted(
        subdir.getName()
        for subdir in subdirs
        if fs.exists(subdir.suffix(f"/{COMPLETE_MARKER}"))
    )


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `scan`, including empty files, for which Spark produces no rows.

    Reuses the scan's file listing, which Spark builds in parallel when there are many directories. The listing
    is parallelized within the JVM, so storage is not listed again and no file names pass through Python.
    """
    spark = scan.sparkSession
    sc = scan.sparkSession.sparkContext
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris_rdd = sc._jsc.sc().parallelize(
        uris, sc.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    ).toDF("uri")


def write_table(df: DataFrame, parent_dir: str, name: str) -> DataFrame:
    """Write `df` as the Parquet table `name` in `parent_dir`, mark it complete and read it back.

    Overwrites any existing table with that name. The rest of `parent_dir` is unchanged.
    """
    folder = f"{parent_dir}/{name}"
    df.write.parquet(folder, mode="overwrite")
    mark_complete(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
