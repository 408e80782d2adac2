import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from recordnest.operators.groups import SLICE_ROWS_CONFIG_KEY
from tests.odd_tables import generate_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark session config values for one test and unset them on teardown."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def thin_slices(configure) -> None:
    """Lower the slice size so that groups of a few dozen rows are treated as hot keys."""
    configure(SLICE_ROWS_CONFIG_KEY, 2)


@pytest.fixture(params=["whole", "sliced"])
def any_slices(request: pytest.FixtureRequest) -> None:
    """Run a test with and without hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("thin_slices")


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables in {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_data_folder(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_data", "odd_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Write lines to ``inbox/FOLDER/NAME`` with optional modification time ``at``, and return the file's directory."""

    def write_input_file(name: str, *lines: str, at=None) -> str:
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="utf-8")
        if at is not None:
            os.utime(path, (at.timestamp(), at.timestamp()))
        return str(path.parent)

    return write_input_file


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
