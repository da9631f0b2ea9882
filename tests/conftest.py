import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridgeline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ridgeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_warehouse(spark):
    """A new, empty warehouse root for a test that writes tables."""
    root = tempfile.mkdtemp(prefix="ridgeline-wh-")
    old = spark.conf.get("ridgeline.warehouse.dir", None)
    spark.conf.set("ridgeline.warehouse.dir", root)
    yield root
    if old is None:
        spark.conf.unset("ridgeline.warehouse.dir")
    else:
        spark.conf.set("ridgeline.warehouse.dir", old)
