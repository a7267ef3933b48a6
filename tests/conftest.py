import pytest

from reelwise import build_session
from reelwise.operators import skew
from tests.made_up import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "reelwise tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder of small tables containing nulls, duplicates, ties and edge-case values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(monkeypatch, set_conf):
    """Disable automatic broadcast joins and use tiny shards to test the large-table shuffle path."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 7)
