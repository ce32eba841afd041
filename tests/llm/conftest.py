"""Fixtures for the corpus tests, including a Spark session tuned for small inputs."""

import os

import pytest


@pytest.fixture(scope="package")
def session(spark):
    corpus_session = spark.newSession()
    corpus_session.conf.set("spark.sql.shuffle.partitions", "3")
    # Force multiple Arrow batches per task to exercise state carried across batches.
    corpus_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return corpus_session


@pytest.fixture(scope="package")
def sample() -> str:
    """Return the source directory of a realistic sample corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
