"""Test streaming sink tables: merges, idempotent replays, failure recovery and compaction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from shoptrail.sinks import tables
from shoptrail.sinks.tables import (
    AppendTable,
    KeyedTable,
    RetractableCountTable,
    SetTable,
    newest,
)

SCHEMA = "key string, total bigint"


def make_totals_df(spark, **totals):
    pairs = [struct(lit(key), lit(total)) for key, total in totals.items()]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*pairs)))
        .toDF("key", "total")
    )


def content(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def counters(spark, tmp_path):
    """Return a factory that reopens the counter table, simulating a restart or another reader."""
    return lambda: KeyedTable(spark, str(tmp_path / "counters"), SCHEMA, total=F.sum)


def test_batches_accumulate_and_replays_are_idempotent(spark, counters):
    counters().seed(make_totals_df(spark, a=5, zero=0))
    counters().write(make_totals_df(spark, a=1, b=2), 0)
    counters().seed(make_totals_df(spark, a=500))
    counters().write(make_totals_df(spark, a=1, b=2), 0)
    assert content(counters().read()) == {"a": 6, "b": 2, "zero": 0}
    assert content(counters().read(before=0)) == {"a": 5, "zero": 0}
    assert content(counters().rows_of(0)) == {"a": 1, "b": 2}
    assert content(
        counters().lookup(make_totals_df(spark, a=0, c=0).select("key"))
    ) == {"a": 6}


def test_failed_write_leaves_table_readable_and_can_be_retried(spark, counters):
    table = counters()
    table.write(make_totals_df(spark, a=1), 0)
    with pytest.raises(Exception, match="disk gone"):
        table.write(
            make_totals_df(spark, a=1).withColumn(
                "total", raise_error(lit("disk gone"))
            ),
            1,
        )
    assert content(counters().read()) == {"a": 1}
    table.write(make_totals_df(spark, a=2), 1)
    assert content(counters().read()) == {"a": 3}


def test_write_rejects_reset_batch_id(spark, counters):
    for batch_id in (0, 1):
        counters().write(make_totals_df(spark, a=1), batch_id)
    with pytest.raises(ValueError, match="checkpoint lost"):
        counters().write(make_totals_df(spark, a=1), 0)


def test_batch_folders_are_compacted_automatically(spark, counters, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    table = counters()
    for batch_id in range(11):
        table.write(
            make_totals_df(spark, a=1, **{f"only_{batch_id}": batch_id}), batch_id
        )
    expected = {"a": 11} | {f"only_{batch_id}": batch_id for batch_id in range(11)}
    assert content(counters().read()) == expected
    assert content(counters().read(before=10))["a"] == 10

    active_folders = {
        path.rpartition("/")[0] for path in counters().read().inputFiles()
    }
    assert len(active_folders) == 3
    assert not active_folders & {
        f"file://{path}" for path in counters().superseded_folders()
    }
    table.compact()
    assert content(counters().read()) == expected


def test_lists_directories_only_when_manifest_is_corrupt(
    spark, counters, tmp_path, monkeypatch
):
    for batch_id in (0, 1):
        counters().write(make_totals_df(spark, a=1), batch_id)
    with monkeypatch.context() as patch:
        patch.delattr(tables, "finished_subfolders")
        counters().write(make_totals_df(spark, a=1), 2)
        assert content(counters().read()) == {"a": 3}
    (tmp_path / "counters" / "_manifest").write_bytes(b"\x00\x40batches_0")
    assert content(counters().read()) == {"a": 3}


def test_small_lookup_pushes_down_key_filter(spark, tmp_path, capsys):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        table.write(make_totals_df(spark, a=batch_id), batch_id)
    actual_df = table.lookup(make_totals_df(spark, a=2).select("total"))
    assert actual_df.select("key", "total").collect() == [("a", 2)]
    actual_df.explain("formatted")
    assert "EqualTo(total,2)" in capsys.readouterr().out


def test_upsert_keeps_latest_value(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, total=newest)
    table.write(make_totals_df(spark, a=9, b=1), 0)
    table.write(make_totals_df(spark, a=2), 1)
    table.compact()
    table.write(make_totals_df(spark, b=0), 2)
    assert content(table.read()) == {"a": 2, "b": 0}


def test_append_table_keeps_duplicate_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().dtypes == [("key", "string"), ("total", "bigint")]
    for batch_id in (0, 1, 1):
        table.write(make_totals_df(spark, a=1), batch_id)
    assert table.read().collect() == [("a", 1), ("a", 1)]


def test_retractable_count_table_applies_retractions(spark, tmp_path):
    table = RetractableCountTable(spark, str(tmp_path), SCHEMA, "total")
    table.write(make_totals_df(spark, a=1, b=2, c=3), 0)
    table.exchange(make_totals_df(spark, a=1, b=2), make_totals_df(spark, b=1, d=4), 1)
    assert content(table.read()) == {"b": 1, "c": 3, "d": 4}


def test_set_table_deduplicates_and_writes_only_new_members(spark, tmp_path):
    members = SetTable(spark, str(tmp_path / "set"), SCHEMA)
    members.add(make_totals_df(spark, a=1).union(make_totals_df(spark, a=1)))
    members.add(make_totals_df(spark, a=2, b=2))
    files = members.read().inputFiles()
    members.add(make_totals_df(spark, b=3))
    assert content(members.read()) == {"a": 1, "b": 2}
    assert sorted(members.read().inputFiles()) == sorted(files) and len(files) == 2
