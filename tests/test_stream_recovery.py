"""Test that streaming jobs match their reference results across batching, restarts and replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.cli import COMMANDS
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.launch import Launch
from tests.comparing import assert_matches_definition
from tests.tables import append_table_file

STREAMS = {command.__name__: command for command in COMMANDS["stream"]}
STREAMED_TABLES = ("user_visit_action", "ad_click_log")


@pytest.fixture(scope="module")
def crashing():
    """Yield a set of job folders whose jobs fail once, between storing and committing batch 1."""
    crash_folders = set()
    original_start = StreamJob.start

    def start_with_fault(job, *streams, **options):
        original_store = job.store

        def store_then_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if batch_id == 1 and job.folder in crash_folders:
                crash_folders.remove(job.folder)
                raise RuntimeError("planned crash")

        job.store = store_then_crash
        return original_start(job, *streams, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "start", start_with_fault)
        yield crash_folders


@pytest.fixture(scope="module")
def recovered(spark, shops, side_by_side, crashing, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run(name):
        source = root / name
        source.mkdir()
        for table in SCHEMAS.keys() - set(STREAMED_TABLES):
            shutil.copy(Path(shops["odd"], f"{table}.parquet"), source)
        rows_by_table = {
            table: pq.read_table(f"{shops['odd']}/{table}.parquet").to_pylist()
            for table in STREAMED_TABLES
        }
        if name == "stream_unblocked_clicks":
            rows_by_table["ad_click_log"].sort(key=lambda row: row["arrival_ms"])
        config = Launch(output=str(source / "job"))

        def append_chunk_and_run(index):
            for table, all_rows in rows_by_table.items():
                size = len(all_rows) // 3 + 1
                append_table_file(
                    source, table, all_rows[index * size : (index + 1) * size]
                )
            return STREAMS[name](session, str(source), config)

        append_chunk_and_run(0)
        crashing.add(config.output)
        with pytest.raises(Exception, match="planned crash"):
            append_chunk_and_run(1)
        return append_chunk_and_run(2).toArrow()

    return side_by_side("test_cuts_stops_and_a_replay_do_not_change_the_result", run)


@pytest.fixture(scope="module")
def caught_up(spark, shops, side_by_side):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run(name, shop):
        return STREAMS[name](session, shops[shop]).toArrow()

    return side_by_side("test_catching_up_gives_the_defined_result", run)


@pytest.mark.parametrize("name", STREAMS)
def test_cuts_stops_and_a_replay_do_not_change_the_result(recovered, shops, name):
    assert_matches_definition(recovered[name,].result(), name, shops["odd"])


@pytest.mark.parametrize(
    ("name", "shop"), [(name, shop) for shop in ("sample", "empty") for name in STREAMS]
)
def test_catching_up_gives_the_defined_result(caught_up, shops, name, shop):
    assert_matches_definition(caught_up[name, shop].result(), name, shops[shop])
