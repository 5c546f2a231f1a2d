import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from firmograph.session import SETTINGS
from tests.comparing import SqlTables
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries, using a non-UTC time zone to expose time zone bugs."""
    settings = SETTINGS | {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Return the path to a copy of the sample tables with edge-case rows added."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return copy_with_edge_case_rows(sample_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sql(tables) -> SqlTables:
    return SqlTables(tables)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    """Run the selected tests' queries in background threads, since each one mostly waits."""
    query_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    queries = [item.callspec.params["result"] for item in query_tests]
    if not queries:
        yield {}
        return
    session = request.getfixturevalue("spark").newSession()
    folder = request.getfixturevalue("tables")
    with ThreadPoolExecutor(2) as pool:
        yield {
            query: pool.submit(lambda q: q(session, folder).toArrow(), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> pa.Table:
    """Return the output of the query selected by ``parametrize_queries``, run on ``tables``."""
    return running_queries[request.param].result()
