"""Builders for small test extracts. All patients, samples and values are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.schemas import EXTRACT_SCHEMAS, data_columns, declared_schema

BASE_DATE = dt.datetime(2020, 3, 8)
ELIGIBLE_DIAGNOSIS = {
    "primary_site_region_desc": "LYMPHOMA",
    "histology_desc": "MALIGNANT LYMPHOMA LARGE B-CELL DIFFUSE NOS",
}
RELEASE_DATES = (dt.date(2024, 1, 5), dt.date(2024, 6, 5), dt.date(2025, 1, 5))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> dt.datetime:
    """Return the timestamp `offset` days after `BASE_DATE`."""
    return BASE_DATE + dt.timedelta(days=offset)


def build_arrow_extract(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow extract from partial rows. `rid` defaults to the 1-based row number and other columns to null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in EXTRACT_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [{"rid": rid} | row for rid, row in enumerate(rows, 1)], schema
    )


def extract(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Return the result of `build_arrow_extract` as a DataFrame."""
    return spark.createDataFrame(
        build_arrow_extract(table, rows), declared_schema(table)
    )


def write_extracts(folder: Path, **rows: list[dict]) -> str:
    """Write every extract as Parquet and return the folder path. Unspecified extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in EXTRACT_SCHEMAS:
        pq.write_table(
            build_arrow_extract(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def generate_edge_case_extracts(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows from small sets of boundary values, so nearly every rule is tested with ties or nulls."""
    rng = random.Random(seed)
    choice = rng.choice
    mrns = [str(number) for number in range(1200, 1260)]
    scan_types = ["CT", "CT", "PET", "PET", "BOTH", "TWICE", "MR", "ct", "CT ", None]

    def random_mrn(hot_key_fraction: float = 1 / 3) -> str | None:
        return (
            "1200"
            if rng.random() < hot_key_fraction
            else choice([*mrns, None, None, "", "01201", "1202 ", "912039"])
        )

    def random_timestamp(max_days: int = 9) -> dt.datetime | None:
        day_fraction = choice([0, 0, 0, 0.5, 2.5 / 24, 1e-6 / 86400])
        return (
            None
            if rng.random() < 0.06
            else day(rng.randint(-max_days, max_days)) + dt.timedelta(days=day_fraction)
        )

    def random_number(low: float, high: float, *boundaries: float) -> float | None:
        edge_value = choice([None, None, math.nan, math.inf, 0.0, -1.0, *boundaries])
        return (
            edge_value
            if rng.random() < 0.2
            else float(rng.randint(int(low), int(high)))
        )

    def random_sample_id(mrn: str | None) -> str | None:
        return None if rng.random() < 0.04 else f"S{mrn}-{choice('aab')}"

    def generate_rows(
        count: int, make_row, hot_key_fraction: float = 1 / 3
    ) -> list[dict]:
        rows = [make_row(random_mrn(hot_key_fraction)) for _ in range(count)]
        rows += rng.choices(rows, k=count // 8)
        return [
            row | {"rid": rid}
            for row, rid in zip(
                rows, rng.sample(range(-50, 10**6), len(rows)), strict=True
            )
        ]

    def make_registry_row(mrn):
        string_columns = [
            name
            for name, dtype in EXTRACT_SCHEMAS["registry"].items()
            if dtype == "string"
        ]
        return {
            name: choice(
                ["NA", "na", "NOT APPL", "", " x", 'É, "a"\\\r\nb', None, "II"]
            )
            for name in string_columns
        } | {
            "mrn": mrn,
            "tumor_id": (
                choice([1, 1, 1, 2, None]) if mrn != "1200" else rng.randint(1, 40)
            ),
            "first_treatment_dt": random_timestamp(),
            "age_at_diagnosis_num": random_number(30, 90),
            "survival_time_in_months": random_number(1, 5),
            "primary_site_region_desc": choice(
                ["LYMPHOMA"] * 6 + ["lymphoma", "LYMPHOMA ", "SKIN", None]
            ),
            "histology_desc": choice(
                [ELIGIBLE_DIAGNOSIS["histology_desc"]] * 9 + ["OTHER", None]
            ),
            "gender_src_desc": choice(
                ["MALE", "male", "FEMALE", "Female"] * 3 + ["UNKNOWN", "", None]
            ),
            "race_cr_src_desc_1": choice(
                ["WHITE", "White", "BLACK"] * 3 + [" WHITE", None]
            ),
            "ethnicity_src_desc": choice(
                ["HISPANIC", "NON-HISPANIC", "UNKNOWN", "Unknown", None]
            ),
        }

    def make_vital_status_row(mrn):
        status = choice(["ALIVE", "DEAD"] * 5 + ["Dead", None])
        last_contact = choice(
            [random_timestamp(), day(365.25), day(choice([200, 400, 900, 2000]))]
        )
        cause = choice(["Yes", "NO"])
        return {
            "mrn": mrn,
            "date_of_last_contact": last_contact,
            "vital_status": status,
            "cause_of_death_cd": cause,
        }

    def make_scan_row(mrn):
        service_dt = choice(
            [random_timestamp(), random_timestamp(), random_timestamp(300)]
        )
        return {
            "mrn": mrn,
            "service_dt": service_dt,
            "charge_service_desc": choice(scan_types),
        }

    def make_biobank_row(mrn):
        return {
            "mrn": mrn,
            "tissue_type": choice(["Blood", "BLOOD", "Tumor", None]),
            "sample_family_id": choice(["F1", "F10", "F2", "f1", "É"] * 3 + [None]),
            "specimen_collection_dt": choice(
                [random_timestamp(), day(7), day(10), day(16)]
            ),
            "sample_id": random_sample_id(mrn),
            "sample_type": choice(["MNC", "buffy coat", "Plasma", "MNC "] * 4 + [None]),
        }

    def make_vitals_row(mrn):
        return {
            "mrn": mrn,
            "treatment_start_dt": choice([day(0)] * 12 + [day(0.5), day(3), None]),
            "vitals_dtm": choice(
                [random_timestamp(), random_timestamp(60), day(20), day(-40), day(400)]
            ),
            "vitals_value_height": choice([None, random_number(58, 76)]),
            "vitals_units_in": choice(["in", "cm", None]),
            "vitals_value_weight": random_number(100, 260),
            "vitals_units_lbs": choice(["lbs", None]),
        }

    def make_body_comp_row(mrn):
        valid_dates = ["3.7.2020", "03.07.2020", "12.31.2019", "2.29.2020"]
        date = choice([*valid_dates, "2.30.2020", "3.7.20", "3.7.20201", "13.1.2020"])
        name = choice(
            [f"{mrn}.{date}{choice(['', '.dcm', '.2.dcm', chr(10)])}"] * 9
            + [f"copy {mrn}.{date}", None]
        )
        areas = {
            "muscle_cm2": random_number(90, 190),
            "imat_cm2": random_number(2, 9),
            "vat_cm2": random_number(30, 60, 40.0),
        }
        return {
            "slice_name": name,
            **areas,
            "sat_cm2": random_number(98, 102),
            "muscle_hu": random_number(30, 44, 33.0, 41.0),
        }

    def make_sample_request_row(mrn):
        separators = ["; ", "; ", " or ", " or ", ";", "; ; ", " OR "]
        delimited_ids = "".join(
            f"{random_sample_id(mrn)}{choice(separators)}"
            for _ in range(rng.randint(0, 3))
        )
        ids = choice(
            [f"{delimited_ids}{random_sample_id(mrn)}"] * 8 + [delimited_ids, None]
        )
        tumor_id = choice([1] * 8 + [2, None])
        return {
            "mrn": mrn,
            "tumor_id": tumor_id,
            "collection_dt_germline": random_timestamp(),
            "sample_id_germline": ids,
        }

    def make_manifest_row(mrn):
        study_id = choice(
            ["Lymphoma_1"] * 9 + ["xLymphoma_", "lymphoma_2", "LymphomaX", None]
        )
        return {
            "mrn": mrn,
            "study_id": study_id,
            "source_sample_id": choice([random_sample_id(mrn)] * 20 + ["", "S1201-a"]),
        }

    def make_ch_call_row(mrn):
        gene = choice(
            [
                "TET2",
                "TET2",
                "Tet2",
                "DNMT3A",
                "PPM1D",
                "a.b`c",
                "",
                None,
                None,
                None,
                None,
                None,
            ]
        )
        default_status = "CH" if sum(map(ord, mrn or "")) % 2 else "No CH"
        return {
            "release_date": choice([*RELEASE_DATES, RELEASE_DATES[-1]]),
            "source_sample_id": random_sample_id(mrn),
            "ch_status": choice([default_status] * 12 + ["CH", "ch", None]),
            "gene": gene,
            "variant_p": choice([f"p.R{rng.randint(1, 30)}", "p.r1", "NA", None]),
            "l_ch": choice([True, False, False, None, None]),
        }

    imaging_flags = [
        ("CT", 1, 0),
        ("CT", 1, 0),
        ("PET", None, 1),
        ("BOTH", 1, 1),
        ("TWICE", 1, 0),
        ("TWICE", 0, 1),
    ]
    imaging_flags += [("MR", 2, 0), (None, 1, 1)]
    return {
        "registry": generate_rows(150, make_registry_row),
        "vital_status": generate_rows(90, make_vital_status_row, hot_key_fraction=0.02),
        "scans": generate_rows(600, make_scan_row),
        "imaging_types": [
            dict(zip(data_columns("imaging_types"), row, strict=True))
            for row in imaging_flags
        ],
        "biobank": generate_rows(500, make_biobank_row),
        "ht_wt": generate_rows(1200, make_vitals_row),
        "body_comp": generate_rows(250, make_body_comp_row),
        "samples_selected": generate_rows(
            110, make_sample_request_row, hot_key_fraction=0.02
        ),
        "manifest": generate_rows(130, make_manifest_row, hot_key_fraction=0.03),
        "ch_calls": generate_rows(600, make_ch_call_row),
    }
