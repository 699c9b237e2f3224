"""Snapshot each lab release of variant calls and merge the releases into a current-state store."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from cohortloom.functions.levels import (
    with_column_metadata,
    get_label,
    level_position,
    get_levels,
)
from cohortloom.operators.skew import lookup_join
from cohortloom.plans.codebook import LABELS, LEVELS
from cohortloom.scratch import output_folder
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.snapshots import Snapshots


class CallStore:
    """Store of each sample's calls from its latest release, with a quarantine for calls with a null sample id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/current_calls", ["source_sample_id"])
        self.quarantine = KeyedTable(
            spark, f"{folder}/call_quarantine", ["release_date"]
        )

    def releases(self) -> list[dt.date]:
        """Return the dates of the applied releases, oldest first."""
        return [dt.date.fromisoformat(label) for label in self.table.labels()]

    def catch_up(self, ch_calls: DataFrame) -> None:
        """Apply all pending releases in `ch_calls`, oldest first."""
        release_dates = {
            row.release_date
            for row in ch_calls.select("release_date").distinct().collect()
        }
        for release_date in sorted(release_dates - set(self.releases())):
            self.apply(ch_calls, release_date)

    def apply(self, ch_calls: DataFrame, release_date: dt.date) -> None:
        """Upsert one release, replacing all calls for the samples it covers. Reapplying a release is a no-op."""
        applied = self.releases()
        if release_date not in applied and applied and release_date < applied[-1]:
            raise ValueError(
                f"The release of {release_date} is older than the one of {applied[-1]}, which is applied."
            )
        calls = ch_calls.filter(col("release_date") == lit(release_date))
        self.quarantine.upsert(
            calls.filter("source_sample_id IS NULL"), str(release_date)
        )

        changes = _init_release_history(calls.filter("source_sample_id IS NOT NULL"))
        if applied:
            history = (
                self.table.read()
                .groupBy("source_sample_id")
                .agg(
                    F.min("first_release_date").alias("first_seen"),
                    F.max("n_releases").alias("times_seen"),
                )
            )
            history_cols = {
                "first_release_date": coalesce("first_seen", "release_date"),
                "n_releases": zeroifnull("times_seen") + 1,
            }
            with_history = lookup_join(changes, history, ["source_sample_id"], "left")
            changes = with_history.withColumns(history_cols).select(*changes.columns)
        self.table.upsert(changes, str(release_date))


def call_store_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending lab releases into the call store one at a time and return the current calls."""
    ch_calls = read_extract(spark, input_dir, "ch_calls")
    store = CallStore(spark, output_folder(spark, output_dir))
    store.catch_up(ch_calls)
    return store.table.read_or_empty(_init_release_history(ch_calls))


def dated_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """Save each release as a snapshot and reload one, by default the second most recent.

    The CH status order and label in the result come from the snapshot's column metadata.
    """
    calls = with_column_metadata(
        read_extract(spark, input_dir, "ch_calls"), LEVELS, LABELS
    )
    snapshots = Snapshots(spark, output_dir)
    snapshots.save_by_date("ch_calls", calls, "release_date")
    date = snapshot_date or min(snapshots.dates("ch_calls")[-2:], default=None)
    snapshot = snapshots.load("ch_calls", date) if date else calls
    return snapshot.select(
        "rid",
        lit(date).cast("date").alias("snapshot_date"),
        "source_sample_id",
        "ch_status",
        level_position("ch_status", get_levels(snapshot, "ch_status")).alias(
            "status_order"
        ),
        lit(get_label(snapshot, "ch_status")).alias("status_label"),
        "gene",
        "variant_p",
        "l_ch",
    )


def _init_release_history(calls: DataFrame) -> DataFrame:
    leading_cols = ("rid", "source_sample_id")
    return calls.selectExpr(
        *leading_cols,
        *calls.drop(*leading_cols).columns,
        "release_date AS first_release_date",
        "1 AS n_releases",
    )
