import pytest
from pyspark.sql import SparkSession

from backglance.operators.skew import BAND_ROWS, MAX_ROWS
from backglance.session import SESSION_DEFAULTS

pytest.register_assert_rewrite("tests.support")

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with the JVM tuned for many small jobs.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def all_heavy(configure):
    """Treat every key as skewed and split its values into several bands."""
    configure(MAX_ROWS, 0)
    configure(BAND_ROWS, 400)


@pytest.fixture(params=["light", "heavy"])
def either_plan(request):
    if request.param == "heavy":
        request.getfixturevalue("all_heavy")


@pytest.fixture
def many_partitions(configure):
    """Prevent AQE from coalescing small shuffles into a single partition."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
