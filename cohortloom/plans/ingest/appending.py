"""Merge incremental deliveries into the base extracts.

Delivered rows get a `rid` above all existing ones, ordered by delivery date, file name and row number. Any
tie-break on `rid` is therefore independent of load order and of how many times a file was loaded.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, isnull, lit, zeroifnull

from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.skew import lookup_join
from cohortloom.plans.ingest.landing import ingest_new_workbooks
from cohortloom.plans.ingest.loads import read_landed
from cohortloom.scratch import checkpoint, output_folder

# Exceeds the row count of any file, since row numbers are 32-bit integers.
_RIDS_PER_FILE = 2**31


class LandedWorkbooks:
    """Workbooks decoded once into a new landing folder so their rows can be merged into any extract."""

    def __init__(self, workbooks: DataFrame):
        self._folder = output_folder(workbooks.sparkSession, None)
        self._files = number_deliveries(workbooks)
        report = ingest_new_workbooks(workbooks, self._folder)
        self.problems = report.filter("status != 'loaded'").select(
            "file_name", "target", "status"
        )

    def extend(
        self, extracts: dict[str, DataFrame], tables: Iterable[str]
    ) -> dict[str, DataFrame]:
        """Return the extracts with the landed rows merged into those named in `tables`.

        A landed tumour record replaces all earlier rows with the same MRN and tumour id. Vital status is
        deduplicated to each patient's latest contact. A sample that appears in a workbook keeps only its calls
        from the latest such file. All other tables are append-only.
        """
        dedup_rules = {
            "registry": _latest_tumours,
            "vital_status": _latest_statuses,
            "ch_calls": _latest_calls,
        }
        extended = dict(extracts)
        for table in tables:
            landed = read_landed(self._files.sparkSession, self._folder, table)
            df = append_delivered(extracts[table], landed, self._files)
            df = dedup_rules[table](df) if table in dedup_rules else df
            extended[table] = df.select(extracts[table].columns)
        return extended


def number_deliveries(deliveries: DataFrame) -> DataFrame:
    """Assign each `file_name` a 1-based `file_no`, ordered by `delivered_on` and then by name."""
    files = deliveries.select(
        "file_name",
        "delivered_on",
        lit(1).alias("files"),
        lit(True).alias("is_delivery"),
    )
    numbered = OrderedGroups(
        files, ["is_delivery"], ["delivered_on", "file_name"]
    ).running_totals(files, ["files"])
    return checkpoint(
        numbered.select("file_name", col("files_so_far").alias("file_no"))
    )


def append_delivered(
    extract: DataFrame, delivered: DataFrame, files: DataFrame
) -> DataFrame:
    """Append the delivered rows to the extract and add `file_no`, which is null for the original rows."""
    max_rid = extract.agg(zeroifnull(F.max("rid"))).scalar()
    rid = max_rid + col("file_no") * _RIDS_PER_FILE + col("row_no")
    new_rows = lookup_join(
        delivered, files, ["file_name"], spread_by="row_no"
    ).withColumn("rid", rid)
    return extract.unionByName(
        new_rows.select(*extract.columns, "file_no"), allowMissingColumns=True
    )


def _latest_tumours(rows: DataFrame) -> DataFrame:
    return _keep_last_delivered(rows, ["mrn", "tumor_id"], "rid")


def _latest_calls(rows: DataFrame) -> DataFrame:
    return _keep_last_delivered(rows, ["source_sample_id"], "file_no")


def _latest_statuses(rows: DataFrame) -> DataFrame:
    latest_first = [desc_nulls_last("date_of_last_contact"), desc("rid")]
    return first_per_key(rows.filter("mrn IS NOT NULL"), ["mrn"], latest_first)


def _keep_last_delivered(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep the delivered rows with the highest `order_col` per key, and all rows for keys with no delivery."""
    max_per_key = (
        rows.filter("file_no IS NOT NULL")
        .groupBy(*keys)
        .agg(F.max(order_col).alias("last"))
    )
    return lookup_join(rows, max_per_key, keys, "left").filter(
        isnull("last") | (col(order_col) == col("last"))
    )
