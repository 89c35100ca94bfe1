import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortlens.runtime import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.planted_tables import make_synthetic_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Dataset with about 200 enrolments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Dataset with about 2,000 enrolments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Dataset with a few hand-written rows per table, mostly edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def planted_data(tmp_path_factory) -> str:
    """Edge-case rows plus a few hundred synthetic rows whose outcomes correlate with activity."""
    return write_tables(tmp_path_factory.mktemp("planted"), make_synthetic_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_TABLES, [])
    )


@pytest.fixture(scope="module")
def start_all(request):
    """Provide a function that submits Spark jobs for a test's selected cases and returns futures.

    Scheduling overhead dominates on small tables, so running the jobs concurrently is faster.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_fn, run_case):
        cases = (item for item in request.session.items if item.function is test_fn)
        return {case: pool.submit(run_case, **case.callspec.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
