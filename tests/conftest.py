from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.hostile import make_extreme_tables, make_adversarial_tables, write_tables
from tests.support import sample_dir
from tickloom.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Spark session in a time zone far from UTC that observes DST, to expose time zone bugs."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Tests run many short-lived code paths, so the JVM's optimizing JIT would only waste CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map each dataset name to its data directory."""
    datasets = {
        "hostile": make_adversarial_tables(),
        "extreme": make_extreme_tables(),
        "empty": {},
    }
    return {scale: sample_dir(scale) for scale in ("sf0.01", "sf0.1")} | {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, folders):
    """Submit all selected tests' queries up front, since small tables leave most cores idle."""

    def run_query(query, data):
        return query(spark.newSession(), folders[data]).toArrow()

    callspecs = (
        test.callspec for test in request.session.items if "result" in test.fixturenames
    )
    cases = dict.fromkeys(
        (spec.params["query"], spec.params["data"]) for spec in callspecs
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_runs, query, data):
    """Return the query result as an Arrow table, for tests that use `parametrize_queries`."""
    return query_runs[query, data].result()


@pytest.fixture
def data_dir(folders, data):
    return folders[data]


@pytest.fixture
def hostile_dir(folders):
    return folders["hostile"]
