"""Date-partitioned snapshots for passing tables between jobs."""

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.concurrency import run_concurrently
from cohortloom.scratch import output_folder
from cohortloom.sources import files
from cohortloom.sources.schemas import require_columns

DATE_COLUMN = "snapshot_date"


class MissingSnapshotError(LookupError):
    """Raised when a table has no complete snapshot for the requested date."""


class Snapshots:
    """Tables stored as `<folder>/<table>/snapshot_date=<date>/`, preserving types, level orders and labels.

    Saving a date again overwrites only that partition of that table. `folder` defaults to a new
    directory under the session's shared directory, and `run_date` defaults to today.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_date: dt.date | None = None,
    ):
        self.spark = spark
        self.folder = output_folder(spark, folder)
        self.run_date = run_date or dt.date.today()

    def path(self, table: str, date: dt.date | None = None) -> str:
        """Return the snapshot path for `date`, which defaults to the run date."""
        return f"{self.folder}/{table}/{DATE_COLUMN}={date or self.run_date}"

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` as the snapshot for the run date and read it back."""
        return files.write_table(
            df, f"{self.folder}/{table}", f"{DATE_COLUMN}={self.run_date}"
        )

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back."""
        return run_concurrently(
            self.spark,
            {table: partial(self.save, table, df) for table, df in tables.items()},
        )

    def save_by_date(self, table: str, df: DataFrame, date_column: str) -> None:
        """Save one snapshot per distinct value of `date_column` in a single partitioned write."""
        dates = [row[0] for row in df.select(date_column).distinct().collect()]
        if None in dates:
            raise ValueError(f"Rows without a {date_column} belong to no snapshot.")
        writer = df.withColumnRenamed(date_column, DATE_COLUMN).write.partitionBy(
            DATE_COLUMN
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/{table}", mode="overwrite"
        )
        for date in dates:
            files.mark_complete(self.spark, self.path(table, date))

    def dates(self, table: str) -> list[dt.date]:
        """Return the dates of a table's complete snapshots, oldest first."""
        partition_names = files.list_complete_subfolders(
            self.spark, f"{self.folder}/{table}"
        )
        return [
            dt.date.fromisoformat(name.removeprefix(f"{DATE_COLUMN}="))
            for name in partition_names
        ]

    def has(self, table: str, date: dt.date | None = None) -> bool:
        """Return whether a complete snapshot exists for `date`, which defaults to the run date."""
        return files.is_complete(self.spark, self.path(table, date))

    def load(
        self, table: str, date: dt.date | None = None, required: Iterable[str] = ()
    ) -> DataFrame:
        """Read the snapshot for `date`, which defaults to the run date, without scanning other partitions."""
        if not self.has(table, date):
            available_dates = ", ".join(map(str, self.dates(table))) or "none"
            raise MissingSnapshotError(
                f"{table} has no snapshot of {date or self.run_date} in {self.folder} (available: {available_dates})"
            )
        df = self.spark.read.parquet(self.path(table, date))
        require_columns(df, required, self.path(table, date))
        return df
