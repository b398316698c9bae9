import os
from pathlib import Path
from uuid import uuid4

import pytest

from gridlake import Lake, LakeConfig
from gridlake.scratch import CHECKPOINT_SETTING
from gridlake.session import JVM_OPTIONS, get_local_session
from tests.archives import write_empty_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(folder / "checkpoints"),
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Xms2g -XX:TieredStopAtLevel=1",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
    }
    session = get_local_session(settings=settings)
    # Rejected loads abort their write, and Spark would log a stack trace for each.
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    """Return the folder containing the sample archives ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archives(spark, data_folder, tmp_path_factory):
    """Return the paths of the smallest sample, edge-case and empty archives, keyed by name."""
    edge_case_folder = tmp_path_factory.mktemp("odd")
    empty_folder = tmp_path_factory.mktemp("empty")
    write_edge_case_archive(edge_case_folder)
    write_empty_archive(empty_folder)
    return {
        "sample": data_folder / "sf0.001",
        "odd": edge_case_folder,
        "empty": empty_folder,
    }


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def lake(spark, tmp_path, landing):
    """Return an uninitialized lake."""
    return Lake(
        spark, LakeConfig(f"test_{uuid4().hex}", str(tmp_path / "lake"), str(landing))
    )
