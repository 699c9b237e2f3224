"""A versioned table that supports upserts by key, backed by plain Parquet directories."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from cohortloom.operators.joins import null_safe_lookup
from cohortloom.sources import files

FULL_COPY_EVERY = 16


class Version(NamedTuple):
    """A committed write with a caller-supplied label: either a 'full' copy of the table or only its 'changes'."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The version's directory name. Names sort in write order."""
        return f"version={self.number:08d}_{self.kind}_{self.label}"


class KeyedTable:
    """A table where each upsert writes the changed keys as a new version and reads return each key's latest version.

    A version is visible only once it is marked complete, so an interrupted upsert leaves the last committed
    state readable. A full copy is written periodically, which bounds the number of versions a read scans.
    Data files older than the latest full copy are never read again and may be expired, but their completion
    markers record which upserts have been applied. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        full_every: int = FULL_COPY_EVERY,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.full_every = full_every

    def labels(self) -> list[str]:
        """Return the labels of the applied upserts, oldest first."""
        return [version.label for version in self._versions()]

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"{self.folder} has no complete version.")
        active_versions = versions[
            max(version.number for version in versions if version.kind == "full") :
        ]
        paths = [f"{self.folder}/{version.name}" for version in active_versions]
        df = self.spark.read.option("basePath", self.folder).parquet(*paths)
        if len(active_versions) > 1:
            changes_df = df.filter(
                col("version") > active_versions[0].name.removeprefix("version=")
            )
            latest_versions_df = changes_df.groupBy(*self.keys).agg(
                F.max("version").alias("_newest")
            )
            df = self._look_up(df, latest_versions_df, "left")
            df = df.filter(col("version") == coalesce("_newest", "version"))
        return df.drop("version", "_newest")

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if no version exists."""
        return self.read() if self._versions() else template_df.limit(0)

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Insert or replace all rows for the keys in `updates_df`. A no-op if `label` was already applied."""
        applied_labels = self.labels()
        if label in applied_labels:
            return
        version = Version(
            len(applied_labels),
            "changes" if len(applied_labels) % self.full_every else "full",
            label,
        )
        if applied_labels and version.kind == "full":
            unchanged_df = self._look_up(
                self.read(), updates_df.select(*self.keys).distinct(), "left_anti"
            )
            updates_df = unchanged_df.unionByName(updates_df)
        files.write_table(updates_df, self.folder, version.name)

    def _look_up(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return null_safe_lookup(df, lookup_df, self.keys, how, spread_by=struct("*"))

    def _versions(self) -> list[Version]:
        names = files.list_complete_subfolders(self.spark, self.folder)
        parts = (name.removeprefix("version=").split("_", 2) for name in names)
        return [Version(int(number), kind, label) for number, kind, label in parts]
