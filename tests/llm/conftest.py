import pytest

from tests.plan_rules import LARGE_DATA_SETTINGS


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session that uses large-table plans and splits small inputs across Arrow batches."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    for key, value in (LARGE_DATA_SETTINGS | settings).items():
        session.conf.set(key, value)
    return session
