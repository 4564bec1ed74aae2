import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from schoolmark.jobs.ingest import load_star
from schoolmark.session import build_session
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import Warehouse
from tests.hostile import write_adversarial_inputs

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Thousands of tiny jobs benefit more from a preallocated heap and fast JIT compilation than from optimized code.
JVM_OPTIONS = [
    "-Xms2g",
    "-Xmn1g",
    "-XX:+AlwaysPreTouch",
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return write_adversarial_inputs(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def loaded(spark, hostile, tmp_path_factory):
    """Return a shared warehouse after one default load of the adversarial inputs. Tests must not modify its tables."""
    target = Warehouse(spark, str(tmp_path_factory.mktemp("loaded") / "it's 100% full"))
    load_star(InputFolder(spark, hostile), target)
    return target


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
