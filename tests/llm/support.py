"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import accumulate

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "\x00 a\x00 a \x1c\x85\xa0  b",
    "ÄRGER ärger İstanbul ΟΔΟΣ 😀😀 漢字 é ́x",
    "abcdefgh abcdefghi abcdefghijklmnop abcdefghijklmnopq ijklmnopabcdefgh",
    "x" * 50_000,
    "again " * 20_000,
]
# Names that collide with the operators' internal or output columns, plus some that require quoting.
COLLIDING_COLUMN_NAMES = (
    "row key size Score scores spans hits copies count label fingerprint shard slot place origin start number "
    "group length node content chat part rank text_key n_words _salt _range a.b `c`"
).split()


def generate_text(n_words, seed, vocabulary=300):
    """Generate text with Zipf-distributed word frequencies."""
    cum_weights = list(accumulate(1 / rank for rank in range(1, vocabulary + 1)))
    ranks = random.Random(seed).choices(
        range(vocabulary), cum_weights=cum_weights, k=n_words
    )
    return " ".join(
        "".join("aeioubdfgk"[int(digit)] for digit in str(rank)) + "n" for rank in ranks
    )


def edge_case_rows(first_id=1000):
    """Return (doc_id, text) rows with edge-case texts, null IDs, a duplicate row and an ID with conflicting texts."""
    duplicate = (first_id - 1, "a row that is repeated")
    extra_rows = [
        (None, "a text without an id"),
        (None, None),
        duplicate,
        duplicate,
        (-5, "first"),
        (-5, "second"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra_rows]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame with the given number of partitions, padding short rows with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_colliding_columns(df):
    """Add columns that exercise name collisions and identifier quoting."""
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name.replace('`', '``')}`" for name in COLLIDING_COLUMN_NAMES],
    )
