import os

import pytest

from reelwright.schemas import TABLE_SCHEMAS
from reelwright.session import build_session
from tests import odd_catalogue
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A catalogue of 4,000 films, enough to exceed the vocabulary size limit."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A few hand-written rows per table that cover the edge cases of every rule."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_catalogue.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A dataset with no films, where only the lexicon, searches and dashboard filters are populated."""
    populated_tables = {
        name: odd_catalogue.TABLES[name]
        for name in ("lexicon", "searches", "dashboard_filters")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: populated_tables.get(name, []) for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
