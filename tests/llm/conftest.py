import pytest

from tests.helpers import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark, monkeypatch):
    """Run a test with both join strategies: broadcast joins (small tables) and salted shuffle joins (large tables)."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr("reelwright.operators.joins.is_small", lambda table: False)
    monkeypatch.setattr("reelwright.operators.joins._MIN_ROWS_PER_SALT", 3)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield
