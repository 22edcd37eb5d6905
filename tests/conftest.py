"""Shared fixtures and a hook that runs independent tests concurrently.

A small Spark job leaves most cores idle, so tests that need only `SHARED_FIXTURES` and
`PER_TEST_FIXTURES` run concurrently with the first test of their group and are then reported
individually. A test that modifies the Spark session must be marked `alone`.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from chatbazaar.files import Folder
from chatbazaar.session import build_session, overridden
from tests.messy_data import generate_messy_tables
from tests.support import CLUSTER_LIKE_CONF, write_tables

# Thousands of distinct queries overflow the JVM's default code cache.
JAVA_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
MAX_CONCURRENT_TESTS = 6
SHARED_FIXTURES = {
    "spark",
    "cluster_like",
    "planned_crashes",
    *(
        f"{dataset}_dir"
        for dataset in ("tiny", "small", "large", "messy", "empty", "example")
    ),
}
# Tests can run concurrently only if they are in the same directory and use the same subset of
# these fixtures, which provide session config and module-specific data.
GROUPING_FIXTURES = {"cluster_like", "example_dir"}
PER_TEST_FIXTURES = {
    "tmp_path": lambda base_dir: base_dir,
    "store": lambda base_dir: str(base_dir / "store"),
    "work_dir": lambda base_dir: base_dir / "work",
}

_test_futures: dict[str, Future] = {}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    group = _get_concurrency_group(pyfuncitem)
    if group is None:
        return None
    if pyfuncitem.nodeid not in _test_futures:
        request = pyfuncitem.funcargs["request"]
        with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
            # Submit in reverse order so the slowest tests, which are near the end, start early.
            for test in reversed(pyfuncitem.session.items):
                if _get_concurrency_group(test) == group:
                    _test_futures[test.nodeid] = pool.submit(
                        test.obj, **_resolve_test_args(test, request)
                    )
    _test_futures.pop(pyfuncitem.nodeid).result()
    return True


def _get_concurrency_group(test) -> set[str] | None:
    """Return the key shared by tests that can run concurrently, or None if the test must run serially."""
    fixtures = set(inspect.signature(test.obj).parameters) - set(_get_test_params(test))
    if (
        "spark" not in fixtures
        or fixtures - SHARED_FIXTURES - set(PER_TEST_FIXTURES)
        or test.get_closest_marker("alone")
    ):
        return None
    return fixtures & GROUPING_FIXTURES | {test.path.parent.name}


def _get_test_params(test) -> dict:
    argnames = (mark.args[0] for mark in test.iter_markers("parametrize"))
    param_names = (
        name
        for entry in argnames
        for name in ([entry] if isinstance(entry, str) else entry)
    )
    return {name: test.callspec.params[name] for name in param_names}


def _resolve_test_args(test, request) -> dict:
    base_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    resolved_args = {
        **{name: factory(base_dir) for name, factory in PER_TEST_FIXTURES.items()},
        **_get_test_params(test),
    }
    return {
        name: (
            resolved_args[name]
            if name in resolved_args
            else request.getfixturevalue(name)
        )
        for name in inspect.signature(test.obj).parameters
    }


@pytest.fixture
def store(tmp_path):
    return PER_TEST_FIXTURES["store"](tmp_path)


@pytest.fixture
def work_dir(tmp_path):
    return PER_TEST_FIXTURES["work_dir"](tmp_path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("chatbazaar-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark):
    with overridden(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["small", "cluster_like"])
def either_plan(request, spark):
    """Run a test once with broadcasts and single partitions, and once without."""
    with overridden(
        spark, CLUSTER_LIKE_CONF if request.param == "cluster_like" else {}
    ):
        yield


@pytest.fixture(scope="session")
def planned_crashes():
    """Inject a one-time failure before or after a store's next journaled commit.

    Yields a dict in which tests map a store path to 'before' or 'after'. A commit is journaled
    if it records a streaming batch or request outcomes.
    """
    crash_points = {}
    original_create_text = Folder.create_text

    def create_text_with_failure(folder, name, text):
        is_journaled = "batch:" in text or "request_outcomes" in text
        crash_point = is_journaled and crash_points.pop(
            folder.path.removesuffix("/_versions"), None
        )
        created = crash_point != "before" and original_create_text(folder, name, text)
        if crash_point:
            raise OSError("power cut")
        return created

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_with_failure)
        yield crash_points


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
