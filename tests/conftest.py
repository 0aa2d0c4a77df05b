import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countinghouse.sources.inputs import create_local_dataframe
from countinghouse.sources.schemas import InputTable
from countinghouse.sources.scratch import CHECKPOINT_DIR_SETTING
from tests.odd_tables import generate_edge_case_tables, with_hot_keys
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries and a DST time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def nothing_is_small(spark):
    """Apply Spark settings that force the code paths for large inputs."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from an InputTable or DDL schema and row tuples."""

    def create_df(table_or_ddl: InputTable | str, *rows: tuple):
        return create_local_dataframe(
            spark,
            rows,
            table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema,
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sf0.01 tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def hot_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        with_hot_keys(generate_edge_case_tables(seed=2)),
        files=6,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=0), []),
    )


@pytest.fixture(params=["sample", "odd", "hot", "empty"])
def data_dir(request):
    """Parametrize over the input datasets. The hot-key dataset uses the large-data settings."""
    if request.param == "hot":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(f"{request.param}_dir")
