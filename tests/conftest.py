import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from collabgraph import session_builder
from collabgraph.sources.tables import Tables
from tests import samples
from tests.brute_force import ReferenceData


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="handmade,empty,sf0.001",
        help="data sets for the query tests: handmade, empty, or folders under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set", metafunc.config.getoption("data").split(","), scope="session"
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("collabgraph-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    generated_folders = {
        "handmade": samples.write_tables(
            tmp_path_factory.mktemp("handmade"), samples.TABLES
        ),
        "empty": samples.write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(samples.TABLES, ())
        ),
    }
    return lambda name: generated_folders.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], name
    )


@pytest.fixture(scope="session")
def handmade(spark, folder_of):
    return Tables(spark, folder_of("handmade"))


@pytest.fixture(scope="session")
def data(folder_of, data_set):
    return ReferenceData(folder_of(data_set))


@pytest.fixture(scope="session")
def query_results(request, spark, folder_of):
    """Return a future for each selected (query, data set) pair. The jobs are small, so they run concurrently."""

    def run_query(query, data_set):
        return query(spark, folder_of(data_set)).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    unique_cases = dict.fromkeys(
        (params["query"], params["data_set"]) for params in test_params
    )
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def result(query_results, query, data_set):
    """Return the query result as an Arrow table."""
    return query_results[query, data_set].result()
