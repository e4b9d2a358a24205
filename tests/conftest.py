import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starmart.session import get_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    return get_session(
        "local[4]",
        app_name="starmart-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.codegen.logging.maxLines": "0"},
        checkpoint_dir=f"{scratch}/checkpoints",
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"
