from __future__ import annotations

import pytest
from hypothesis import settings

from tallydock.session import changed_settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def no_automatic_broadcast(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that groups span batch boundaries."""
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        yield
