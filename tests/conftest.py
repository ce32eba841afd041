"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST, to catch results that depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shops(tmp_path_factory) -> dict[str, str]:
    """Return the source directories of the realistic sample, edge-case and empty datasets."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator:
    """Yield a helper that runs a parametrised test's selected cases concurrently to use all cores.

    The helper calls a function for each case and returns futures keyed by parameter values.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_name: str, run_case) -> dict:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.module is request.module and item.originalname == test_name
        ]
        return {tuple(case.values()): pool.submit(run_case, **case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
