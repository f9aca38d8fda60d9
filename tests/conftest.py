import os
from pathlib import Path

import pytest

from assaylake.jobs import all_jobs
from assaylake.session import build_session
from assaylake.sources.warehouse import Warehouse
from tests.awkward_lab import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_lab() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def lab() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lab(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward_lab"))


@pytest.fixture(scope="session", params=["lab", "awkward_lab"])
def any_lab(request) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def selected_jobs(request) -> dict:
    """Return the jobs referenced by the `name` parameter of the requesting module's selected tests."""
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return {name: job for name, job in all_jobs().items() if name in job_names}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
