import pytest

from kindred.operators.clustering import blocks
from kindred.operators.graph import paths, tiles
from kindred.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Report task completions to the status tracker immediately, as the recovery tests require.
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folders(tmp_path):
    """Return the input and working directories for a streaming job."""
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox", f"{tmp_path}/job"
