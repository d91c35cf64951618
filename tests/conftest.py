import os
import tempfile

import pytest

from tillwise.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (set by the environment)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillwise-test-")
    session = build_session(
        "tillwise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = tables_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def shop_dir(spark):
    from tests.shop_fixture import write_shop
    return write_shop(spark, tempfile.mkdtemp(prefix="tillwise-shop-"))
