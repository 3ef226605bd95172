import pytest

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import sample_dir, write_raw_tables
from tillwatch.plans.medallion.silver import ensure_silver
from tillwatch.session import local_session
from tillwatch.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    # Use eight threads and retry failed tasks once to mimic cluster behavior.
    session = local_session("8,2", memory="4g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Return a directory of the smallest sample tables, each with edge-case rows appended."""
    return write_raw_tables(
        tmp_path_factory.mktemp("shop"), sample_dir("sf0.001"), **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def shop_lake(spark, shop, tmp_path_factory):
    """Return a lake with the `shop` silver tables. Tests may add tables but not modify these."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("shop-lake")))
    ensure_silver(lake, shop)
    return lake
