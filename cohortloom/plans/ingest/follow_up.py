"""Maintain each patient's current vital status by upserting the follow-up sheets from new deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct, when

from cohortloom.operators.picks import first_per_key
from cohortloom.plans.ingest.workbooks import WORKBOOK_KINDS, read_target
from cohortloom.scratch import checkpoint, output_folder
from cohortloom.sources.deliveries import filter_new_deliveries, read_workbooks
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.schemas import data_columns

STATUS_COLUMNS = tuple(data_columns("vital_status"))
# The highest value takes precedence, and nulls sort lowest. This is a total order, so merges are commutative
# and idempotent. Extract rows have no delivery metadata, so delivered rows take precedence on ties.
PRECEDENCE = ("date_of_last_contact", "delivered_on", "file_name", "row_no")


class FollowUpStore:
    """Vital status store with one row per patient, a quarantine for null MRNs, and a log of merged files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/follow_up", ["mrn"])
        self.quarantine = KeyedTable(
            spark, f"{folder}/follow_up_quarantine", ["file_name", "row_no"]
        )
        self.merged_files = KeyedTable(
            spark, f"{folder}/follow_up_files", ["file_name"]
        )

    def create(self, vital_status: DataFrame) -> None:
        """Initialise the store from the extract. This is a no-op if it is already initialised."""
        df = vital_status.selectExpr(
            *STATUS_COLUMNS,
            "date(NULL) AS delivered_on",
            "string(NULL) AS file_name",
            "rid AS row_no",
        )
        self.quarantine.upsert(df.filter("mrn IS NULL"), "extract")
        self.table.upsert(
            _latest_per_patient(df).withColumn("action", lit("kept")), "extract"
        )

    def merge(self, workbooks: DataFrame) -> None:
        """Upsert records from unmerged workbooks that add a patient or supersede the stored record."""
        if self.merged_files.labels():
            workbooks = filter_new_deliveries(workbooks, self.merged_files.read())
            if workbooks is None:
                return
        delivered = read_target(
            workbooks, "vital_status", keep=("file_name", "delivered_on")
        )
        lineage_cols = ("delivered_on", "file_name", "bigint(row_no) AS row_no")
        incoming = checkpoint(delivered.selectExpr(*STATUS_COLUMNS, *lineage_cols))
        # The quarantine is written first, so its version count gives the retry of an interrupted merge a new label.
        label = f"merge-{len(self.quarantine.labels())}"
        self.quarantine.upsert(incoming.filter("mrn IS NULL"), label)

        existing = self.table.read().select(
            "mrn", struct(*PRECEDENCE).alias("stored"), "action"
        )
        changes = (
            _latest_per_patient(incoming)
            .join(existing, "mrn", "left")
            .filter(isnull("stored") | (struct(*PRECEDENCE) > col("stored")))
            .withColumn(
                "action",
                when(col("action") != "inserted", "updated").otherwise("inserted"),
            )
        )
        self.table.upsert(changes.drop("stored"), label)
        self.merged_files.upsert(workbooks.select("file_name"), label)

    def read(self) -> DataFrame:
        """Return each patient's current status, source file and merge action (kept, updated or inserted)."""
        return self.table.read().select(*STATUS_COLUMNS, "file_name", "action")


def follow_up_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the follow-up sheets from all deliveries into the current vital status table."""
    store = FollowUpStore(spark, output_folder(spark, output_dir))
    store.create(read_extract(spark, input_dir, "vital_status"))
    store.merge(read_workbooks(spark, input_dir, WORKBOOK_KINDS))
    return store.read()


def _latest_per_patient(df: DataFrame) -> DataFrame:
    return first_per_key(
        df.filter("mrn IS NOT NULL"),
        ["mrn"],
        [desc_nulls_last(name) for name in PRECEDENCE],
    )
