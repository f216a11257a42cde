"""Shared fixtures for the Spark session and input tables."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stowage.commands import COMMANDS
from stowage.session import RECOMMENDED_SETTINGS, build_session
from tests.awkward import write_edge_case_tables
from tests.checking import (
    MANY_TASKS_SETTINGS,
    get_sample_data_folder,
    get_executed_plan,
    collect_sorted,
)
from tests.tables import write_tables


@pytest.fixture(scope="package")
def spark(tmp_path_factory):
    """Provide a shared SparkSession. Teardown stops it and clears its settings so they cannot leak into later sessions."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    jvm_system = session._jvm.System
    session.stop()
    for name in {*RECOMMENDED_SETTINGS, *settings}:
        jvm_system.clearProperty(name)


@pytest.fixture(scope="module", autouse=True)
def scalable_plans():
    """Fail any test that checkpoints or collects a plan with a cross join or a row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(df):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        yield


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    configure(MANY_TASKS_SETTINGS)


@pytest.fixture(scope="session")
def sample_root():
    return get_sample_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_root():
    return get_sample_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def root(request):
    """Parametrize over the sample, edge-case and empty tables; the edge-case tables run with ``many_tasks``."""
    if request.param == "awkward":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(f"{request.param}_root")


@pytest.fixture
def result(spark, tmp_path_factory):
    """Run a command on tables containing only the given rows and collect the given columns (all by default)."""

    def run_command(name, rows, *columns, **options):
        root = write_tables(tmp_path_factory.mktemp("tables"), *rows)
        return collect_sorted(COMMANDS[name](spark, root, **options), *columns)

    return run_command
