import os
from pathlib import Path

import pytest

from epipanel.session import build_session
from tests.datasets import edge_case_tables, valid_tables, write_inputs

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    if not (data_root / "odd").is_dir():
        pytest.skip(
            "TEST_DATA_DIR has no folder of tables with nulls and repeated rows"
        )
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def sound(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("sound"), valid_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
