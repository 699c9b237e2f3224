"""Streams end in the same result whatever the arrival order, batch boundaries and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortloom.streaming.accrual import (
    stream_gene_carriers,
    stream_monthly_scan_counts,
)
from cohortloom.streaming.pretreatment import (
    stream_pretreatment_scans,
    stream_pretreatment_weight,
)
from tests.support.compare import assert_same_table, run_named_statement
from tests.support.faults import stopping_at


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_pretreatment_weight, "ht_wt"),
        (stream_pretreatment_scans, "scans"),
        (stream_monthly_scan_counts, "scans"),
        (stream_gene_carriers, "ch_calls"),
    ],
)
def test_shuffled_arrivals_with_stops_before_and_after_a_commit(
    spark, awkward_dir, tmp_path, job, table
):
    inputs = str(tmp_path / "inputs")
    output = str(tmp_path / "output")
    shutil.copytree(
        awkward_dir, inputs, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (tmp_path / "inputs" / f"{table}.parquet").mkdir()
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    arrivals = np.array_split(np.random.default_rng(1).permutation(rows.num_rows), 3)

    def deliver(number):
        pq.write_table(
            rows.take(arrivals[number]), f"{inputs}/{table}.parquet/{number}.parquet"
        )

    deliver(0)
    assert_same_table(
        job(spark, inputs, output), run_named_statement(job.__name__, inputs)
    )
    deliver(1)
    with stopping_at("batch-1"):
        job(spark, inputs, output)
    with stopping_at("batch-1", after_marking=True):
        job(spark, inputs, output)
    deliver(2)
    assert_same_table(
        job(spark, inputs, output), run_named_statement(job.__name__, awkward_dir)
    )
