"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only above a byte threshold, and not at all when the next
step relies on the join's partitioning. Salting has neither limitation.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortloom.functions.columns import ColumnLike

SEGMENT_ROWS_SETTING = "spark.cohortloom.segmentRows"
DEFAULT_SEGMENT_ROWS = 100_000
# Skip hot key detection for tables of at most this many bytes per segment row: detection
# would take longer than processing the largest possible group.
SMALL_TABLE_BYTES_PER_ROW = 64
# Any key outside the top 1,000 holds less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 16_384
DRAWS_PER_SEGMENT = 16


def get_segment_rows(spark: SparkSession) -> int:
    """Return the session's segment size: the target number of rows from one group per task."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def is_small(rows: DataFrame, segment_size: int | None = None) -> bool:
    """Return whether the estimated size is too small to need skew handling. Spark overestimates it after joins."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= SMALL_TABLE_BYTES_PER_ROW * (
        segment_size or get_segment_rows(rows.sparkSession)
    )


class HotKeys:
    """Keys in `rows` whose row count exceeds the segment size, estimated by sampling the key columns.

    The estimate only affects load balancing. Join results do not depend on which keys are treated as hot.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], segment_size: int | None = None
    ):
        self._keys = list(keys)
        self._draws = {}
        keys_df = rows.select(*keys)
        if not is_small(keys_df, segment_size):
            sample_fraction = min(
                1.0,
                DRAWS_PER_SEGMENT
                / (segment_size or get_segment_rows(rows.sparkSession)),
            )
            counts = (
                keys_df.sample(sample_fraction, seed=0).groupBy(xxhash64(*keys)).count()
            )
            hot_counts = (
                counts.filter(col("count") > DRAWS_PER_SEGMENT)
                .orderBy(desc("count"))
                .limit(MAX_HOT_KEYS)
            )
            self._draws = dict(hot_counts.collect())

    @classmethod
    def of_sizes(
        cls, keys: Sequence[str], row_counts: Mapping[int, int], segment_size: int
    ) -> "HotKeys":
        """Create an instance from the row counts of known hot keys, indexed by each key's `xxhash64`."""
        instance = cls.__new__(cls)
        instance._keys = list(keys)
        instance._draws = {
            key_hash: DRAWS_PER_SEGMENT * count / segment_size
            for key_hash, count in row_counts.items()
        }
        return instance

    @property
    def exist(self) -> bool:
        """Whether any key is hot."""
        return bool(self._draws)

    @property
    def is_hot(self) -> Column:
        """A predicate matching rows with a hot key. There are at most `MAX_HOT_KEYS` such keys."""
        return xxhash64(*self._keys).isin(*self._draws)

    def deal(
        self,
        rows: DataFrame,
        other_df: DataFrame,
        spread_by: ColumnLike,
        salt_col: str = "_salt",
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt hot keys in `rows` by the hash of `spread_by`, and replicate their `other_df` rows for each salt.

        Returns both DataFrames and the added salt columns, which must be included in the join keys.
        """
        if not self.exist:
            return rows, other_df, []
        if rows.select(*self._keys).dtypes != other_df.select(*self._keys).dtypes:
            raise ValueError("The keys must have the same types on both sides.")
        n_salts = min(
            math.ceil(max(self._draws.values()) / DRAWS_PER_SEGMENT), MAX_SALTS
        )
        n_buckets = when(self.is_hot, n_salts).otherwise(1)
        salted_df = rows.withColumn(salt_col, pmod(F.hash(spread_by), n_buckets))
        return (
            salted_df,
            other_df.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1))),
            [salt_col],
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: ColumnLike = "rid",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the key columns, salting the hot keys.

        `lookup` should have few rows per key. If both sides may have many, use `fan_out.tiled_join`.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join cannot be salted.")
        rows, lookup, salt_cols = self.deal(rows, lookup, spread_by)
        return rows.join(lookup, [*self._keys, *salt_cols], how).drop(*salt_cols)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "rid",
) -> DataFrame:
    """Detect hot keys in `rows` and apply `HotKeys.join`. Use when an extra scan of `rows` is cheap."""
    return HotKeys(rows, keys).join(rows, lookup, how, spread_by)
