import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.support.tables import settings
from wardflow import build_session
from wardflow.session import ROWS_PER_TASK_KEY

MAX_CONCURRENT_TESTS = 7
COMMON_FIXTURES = {
    "spark",
    "tmp_path",
    "output",
    "data_dir",
    "small",
    "medium",
    "crowded",
    "folders",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def thin_slabs(spark):
    """Lower the rows-per-task limit so that groups of a few dozen rows exceed it."""
    with settings(spark, {ROWS_PER_TASK_KEY: 12}):
        yield


@pytest.fixture(scope="session")
def tests_of_the_session(request, spark, tmp_path_factory):
    """Run the selected ``side_by_side`` tests first, in a thread pool, since small Spark jobs are mostly idle."""
    yield from _run_concurrently(
        filter(_uses_session_runner, request.session.items),
        request,
        spark,
        tmp_path_factory,
    )


@pytest.fixture(scope="module")
def tests_of_the_module(request, spark, tmp_path_factory):
    """Run ``side_by_side`` tests that need module- or package-specific fixtures once pytest reaches their module."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    concurrent_tests = (
        item
        for item in module_tests
        if _get_runner_fixture(item) == "tests_of_the_module"
    )
    yield from _run_concurrently(concurrent_tests, request, spark, tmp_path_factory)


def _run_concurrently(tests, request, spark, tmp_path_factory):
    def build_kwargs(test):
        tmp_dir = tmp_path_factory.mktemp("test")
        overrides = {
            "spark": spark.newSession(),
            "tmp_path": tmp_dir,
            "output": str(tmp_dir / "output"),
        } | _get_params(test)
        arg_names = inspect.signature(test.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in arg_names
        }

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    yield {test: pool.submit(test.function, **build_kwargs(test)) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    items.sort(key=_uses_session_runner, reverse=True)
    for item in filter(_get_runner_fixture, items):
        if _get_runner_fixture(item) not in item.fixturenames:
            item.fixturenames.append(_get_runner_fixture(item))


def pytest_pyfunc_call(pyfuncitem):
    if runner_fixture := _get_runner_fixture(pyfuncitem):
        pyfuncitem.funcargs[runner_fixture][pyfuncitem].result()
        return True
    return None


def _get_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_runner_fixture(item):
    if not item.get_closest_marker("side_by_side"):
        return None
    required_fixtures = set(inspect.signature(item.function).parameters).difference(
        _get_params(item)
    )
    return (
        "tests_of_the_session"
        if required_fixtures <= COMMON_FIXTURES
        else "tests_of_the_module"
    )


def _uses_session_runner(item):
    return _get_runner_fixture(item) == "tests_of_the_session"
