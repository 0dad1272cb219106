import os

import pytest
from pyspark.sql import DataFrameWriter

from headpond.session import build_session
from tests import world
from tests.brute_force import BruteForce
from tests.compare import explain_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.memory": "6g",
        # Test datasets are small, so JIT compilation time matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stages(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet during a test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(explain_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return plans


@pytest.fixture(scope="session")
def world_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("world")
    world.write_tables(output_dir, **world.build())
    return str(output_dir)


@pytest.fixture(scope="session")
def brute_force(world_dir):
    return BruteForce(world_dir)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
