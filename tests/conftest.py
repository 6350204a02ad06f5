import os

import pytest

from tests.support.awkward import EdgeCaseDataGenerator
from tests.support.tables import append_to_table
from tillstream import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Skip detailed UI query plans and checkpoint checksums, which the tests never read.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # On a local disk, the default manager spawns a process for each checkpoint file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        # Results must not depend on the time zone, so test with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tillstream-tests", "local[8]", spark_conf)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return EdgeCaseDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_rows.items():
        append_to_table(data_dir, table, rows[::2])
        append_to_table(data_dir, table, rows[1::2])
    return str(data_dir)
