import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from answerwise.session import DEFAULT_CONF


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("answerwise.workspace", os.path.join(work, "workspace")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or os.path.join(work, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_workspace(spark):
    """Point stored tables at a new folder for one test."""
    old = spark.conf.get("answerwise.workspace")
    spark.conf.set("answerwise.workspace", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield spark.conf.get("answerwise.workspace")
    spark.conf.set("answerwise.workspace", old)
