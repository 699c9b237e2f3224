"""Spark configuration for exercising large-table code paths with small test data."""

import pytest

from tests.support.settings import NO_BROADCAST_CONF, SMALL_SEGMENTS_CONF, settings


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, and lower the hot key threshold."""
    with settings(
        spark,
        NO_BROADCAST_CONF
        | SMALL_SEGMENTS_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
