import os

import pytest

from formcast.plans.features import build_features
from formcast.queries.inputs import load_feature_sources
from formcast.session import start_session
from formcast.sources.scratch import materialise
from formcast.sources.store import Store
from tests.league import make_edge_case_league, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On data this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def season_tables():
    """Return the path to the supplied dataset of about 500 players."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates and malformed responses."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_league())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def features(spark, awkward_tables):
    """Return the materialized feature table built from the edge-case tables."""
    return materialise(build_features(*load_feature_sources(spark, awkward_tables)))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
