"""Temporary Spark session configuration overrides for tests."""

from contextlib import contextmanager

from cohortloom.operators.skew import SEGMENT_ROWS_SETTING

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SEGMENTS_CONF = {SEGMENT_ROWS_SETTING: "16"}


@contextmanager
def settings(spark, values):
    """Override Spark configuration within the block and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
