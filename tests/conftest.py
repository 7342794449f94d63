import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from afterclick.operators import salting
from afterclick.session import build_session, changed_settings
from tests.comparing import wrap_with_plan_recording
from tests.datasets import LARGE_DATA_CONF, make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    df_class = type(session.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", wrap_with_plan_recording(df_class.checkpoint)
        )
        patch.setattr(
            df_class, "write", property(wrap_with_plan_recording(df_class.write.fget))
        )
        yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="class")
def crowded() -> Iterator[None]:
    """Lower the salting thresholds so that keys with only a few rows are treated as skewed."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(salting, "ROWS_PER_LANE", 3)
        patch.setattr(salting, "SAMPLED_ROWS_PER_LANE", 3)
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables in reverse row order, split into three files each."""
    tables = {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    return write_data_folder(tmp_path_factory.mktemp("reordered"), tables, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
