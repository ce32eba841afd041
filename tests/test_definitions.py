"""Check that reports and batch jobs with an SQL definition match its result exactly."""

import inspect
import uuid

import pytest

from shoptrail.cli import COMMANDS
from shoptrail.sinks.databases import CatalogDatabase
from shoptrail.workspace import new_folder
from tests.comparing import DEFINITIONS, FUNCTIONS, assert_matches_definition

BATCH_NAMES = [
    name for name in DEFINITIONS if FUNCTIONS[name] not in COMMANDS["stream"]
]


@pytest.fixture(scope="module")
def results(spark, shops, side_by_side):
    def run_job(name, shop):
        job = FUNCTIONS[name]
        arg_factories = {
            "results": lambda: CatalogDatabase(spark, f"test_{uuid.uuid4().hex}"),
            "database": lambda: CatalogDatabase(spark, f"test_{uuid.uuid4().hex}"),
            "output": lambda: new_folder(spark, name),
            "load_name": lambda: "everything",
        }
        arg_names = arg_factories.keys() & inspect.signature(job).parameters.keys()
        return job(
            spark, shops[shop], **{key: arg_factories[key]() for key in arg_names}
        ).toArrow()

    return side_by_side("test_result_matches_its_definition", run_job)


@pytest.mark.parametrize(
    ("name", "shop"),
    [(name, shop) for shop in ("odd", "sample", "empty") for name in BATCH_NAMES],
)
def test_result_matches_its_definition(results, shops, name, shop):
    assert_matches_definition(results[name, shop].result(), name, shops[shop])
