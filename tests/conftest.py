import os
from pathlib import Path

import pytest

from tests.awkward_chain import generate_edge_case_tables
from tests.support import write_tables
from tillwright.operators.selection import Scope
from tillwright.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        **{
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample retail chain datasets for every scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_chain(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_chain(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_chain(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def scoped_days(monkeypatch) -> list[set[str]]:
    """Record the business dates of each ``Scope`` created during the test. Jobs scan only these dates."""
    recorded_dates, original_init = [], Scope.__init__

    def spy_init(scope, keys):
        original_init(scope, keys)
        recorded_dates.append({str(row.dt) for row in scope.keys.collect()})

    monkeypatch.setattr(Scope, "__init__", spy_init)
    return recorded_dates
