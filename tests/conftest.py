import os
from pathlib import Path

import pytest

from saldora.session import build_session
from saldora.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_dataset
from tests.support.running import run_queries_concurrently

pytest.register_assert_rewrite("tests.support.compare")

SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic banking dataset covering one quarter."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small edge-case dataset with many nulls, duplicates, overlaps and invalid files."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir, seed=1)
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def query_results(request, spark, data_dir):
    """Run all queries named in the selected tests' ``query`` markers and return their results."""
    markers = (item.get_closest_marker("query") for item in request.session.items)
    return run_queries_concurrently(
        spark, data_dir, sorted({marker.args[0] for marker in markers if marker})
    )


@pytest.fixture
def result(request, query_results):
    """Return the result of the test's query on ``data_dir`` as an Arrow table."""
    return query_results[request.node.get_closest_marker("query").args[0]].result()
