import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linewatch.session import session_builder, settings
from linewatch.sources import scratch
from linewatch.sources.scratch import SHARED_FOLDER_CONF, scratch_scope
from tests.samples import (
    EAGER_SLICING_CONF,
    at,
    format_iso,
    write_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("linewatch tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        # The inputs are too small for the JVM's optimizing compiler to pay off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        # Hadoop spawns a process for each local file it writes, so use a fast launch mechanism.
        .config(
            "spark.driver.defaultJavaOptions",
            "-XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK",
        )
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_CONF, None) is None:
        shared_dir = str(tmp_path_factory.mktemp("shared"))
        session.conf.set(SHARED_FOLDER_CONF, shared_dir)
        session.sparkContext.setCheckpointDir(shared_dir)
    return session


@pytest.fixture(autouse=True)
def own_scratch_space() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def shared(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect the shared scratch folder to an isolated per-test directory."""
    folder = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(folder))
    return folder


@pytest.fixture
def eager_slicing(spark: SparkSession) -> Iterator[None]:
    with settings(spark, EAGER_SLICING_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folders(tmp_path: Path) -> tuple[str, str]:
    """Create monitoring and provisioning folders with a sample CSV each; one line is malformed."""
    contents = {
        "monitoring": f"time,service_id,status\n{format_iso(at(10))},s1,DOWN\nbroken\n",
        "provisioning": f"time,service_id,customer_id,segment\n{format_iso(at(0))},s1,acme,BUSINESS\n",
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(content)
    return str(tmp_path / "monitoring"), str(tmp_path / "provisioning")
