import os
import shutil
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from buspulse.schemas import TABLE_SCHEMAS
from buspulse.sources.folders import Location
from buspulse.streaming.job import Workspace
from tests.awkward import write_edge_case_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("work")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as cleanup_stack:

        def set_conf(key: str, value: object) -> None:
            previous = spark.conf.get(key, None)
            cleanup_stack.callback(
                lambda: (
                    spark.conf.unset(key)
                    if previous is None
                    else spark.conf.set(key, previous)
                )
            )
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples, tmp_path_factory) -> str:
    """Return a tables directory that combines the smallest sample with the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(tables_dir)
    for name in TABLE_SCHEMAS:
        (tables_dir / f"{name}.parquet").mkdir(exist_ok=True)
        shutil.copyfile(
            samples / "sf0.001" / f"{name}.parquet",
            tables_dir / f"{name}.parquet" / "sample.parquet",
        )
    return str(tables_dir)


@pytest.fixture(params=["awkward", "sample"])
def awkward_and_sample(request, tables, samples) -> str:
    """Parametrize a test over ``tables`` and the medium-sized sample, which contains many buses."""
    return tables if request.param == "awkward" else str(samples / "sf0.01")


@pytest.fixture(scope="session")
def punctual_tables(tmp_path_factory) -> str:
    """Return edge-case tables with no rows late enough to be dropped, regardless of micro-batch boundaries."""
    tables_dir = tmp_path_factory.mktemp("punctual")
    write_edge_case_tables(tables_dir, seed=2, punctual=True)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(tables_dir, name, [])
    return str(tables_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(
        Location(spark, tmp_path / "output"), Location(spark, tmp_path / "checkpoint")
    )
