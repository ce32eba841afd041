"""Test the persisted output of batch jobs and their behaviour on reruns."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs import ad_tables, category_tables, loads, rankings
from shoptrail.parameters import DateRange, JobParameters
from shoptrail.sinks.databases import CatalogDatabase, FolderDatabase
from shoptrail.sinks.tables import KeyedTable
from shoptrail.sources.actions import read_actions
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.tables import make_action, make_actions_df, line, log, write_tables

DAY_S = 86_400


@pytest.fixture
def database_name() -> str:
    return f"test_{uuid.uuid4().hex}"


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_ranking_runs_append_with_unique_task_ids(
    spark, tmp_path, database_name, in_catalog
):
    rows = [
        make_action(0, click_category_id=1),
        make_action(DAY_S, click_category_id=2),
    ]
    source = write_tables(tmp_path, user_visit_action=rows)
    folder_database = FolderDatabase(spark, str(tmp_path / "results"))
    database = CatalogDatabase(spark, database_name) if in_catalog else folder_database
    first_run = rankings.hot_categories_top10(spark, source, results=database).collect()
    parameters = JobParameters(DateRange(start="2024-03-11"))
    second_run = rankings.hot_categories_top10(
        spark, source, parameters, database
    ).collect()

    assert [row.category_id for row in first_run + second_run] == ["1", "2", "2"]
    assert first_run[0].task_id == first_run[1].task_id != second_run[0].task_id
    assert_same_rows(database.read("category_top10").collect(), first_run + second_run)


def test_warehouse_tables_are_overwritten_and_readable_as_source(
    spark, shops, database_name
):
    database = CatalogDatabase(spark, database_name)
    database.replace("city_info", spark.range(3))
    database.replace("user_visit_action", read_actions(spark, shops["odd"]))
    summary_df = loads.warehouse_tables_replace(spark, shops["odd"], database)

    assert_matches_definition(summary_df, "warehouse_tables_replace", shops["odd"])
    stored_df = read_actions(spark, f"catalog:{database_name}")
    assert_same_rows(stored_df.collect(), read_actions(spark, shops["odd"]).collect())


def test_table_data_survives_dropped_catalog_entries(spark, database_name):
    database = CatalogDatabase(spark, database_name)
    for _ in range(2):
        for table in ("replaced", "appended"):
            spark.sql(f"DROP TABLE IF EXISTS {database_name}.{table}")
        database.replace("replaced", spark.range(3))
        database.append("appended", spark.range(3))
    assert (database.read("replaced").count(), database.read("appended").count()) == (
        3,
        6,
    )


def test_reloading_day_removes_stale_clean_and_quarantine_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    for pages, counts in [
        ((1, None), (1, 1)),
        ((1, 2), (2, 0)),
        ((None, None), (0, 2)),
    ]:
        rows = [make_action(page=page) for page in pages]
        source = write_tables(tmp_path / uuid.uuid4().hex, user_visit_action=rows)
        clean_df = loads.action_clean_load(spark, source, output)
        assert (
            clean_df.count(),
            spark.read.parquet(f"{output}/quarantine").count(),
        ) == counts


def test_clean_load_accounts_for_all_rows_and_overwrites_only_loaded_partitions(
    spark, tmp_path
):
    rows = [
        make_action(0),
        make_action(0, click_product_id=-1),
        make_action(DAY_S),
        make_action(page=None),
    ]
    rows.append(make_action(action_time="2024-02-30 00:00:00", date=""))
    source = write_tables(tmp_path / "all", user_visit_action=rows)
    output = tmp_path / "out"
    for _ in range(2):
        clean_df = loads.action_clean_load(spark, source, str(output)).select(
            "date", "copies"
        )
        assert_same_rows(clean_df.collect(), [("2024-03-10", 2), ("2024-03-11", 1)])
    rejected_df = spark.read.parquet(str(output / "quarantine")).select(
        "date", "reject_reason"
    )
    assert_same_rows(
        rejected_df.collect(), [("2024-03-10", "missing_key"), ("", "bad_time")]
    )

    day2_source = write_tables(
        tmp_path / "second", user_visit_action=[make_action(DAY_S)] * 3
    )
    clean_df = loads.action_clean_load(spark, day2_source, str(output)).select(
        "date", "copies"
    )
    assert_same_rows(clean_df.collect(), [("2024-03-10", 2), ("2024-03-11", 3)])
    assert list_parquet_files(output / "clean" / "date=2024-03-10")


def test_click_archive_is_idempotent_and_partitions_late_clicks_by_event_date(
    spark, tmp_path
):
    on_time = write_tables(
        tmp_path / "first", ad_click_log=log([line(), line(), "short"])
    )
    late = write_tables(
        tmp_path / "late", ad_click_log=log([line(5)], 3, arrival=DAY_S * 1_000)
    )
    for source in (on_time, on_time, late):
        archive_df = loads.ad_click_lines_parse(spark, source, str(tmp_path / "out"))
    assert sorted(row.log_offset for row in archive_df.collect()) == [0, 1, 2, 3]
    assert (
        len(list_parquet_files(tmp_path / "out" / "archive" / "click_date=2024-03-10"))
        == 2
    )


def test_overlapping_and_backfilled_offsets_are_counted_once(spark, tmp_path):
    records = log([line(), line(), "short", line(), "short"])
    for offsets in ([0, 2, 3], [4], [0, 1, 2, 3]):
        rows = [records[offset] for offset in offsets]
        source = write_tables(tmp_path / uuid.uuid4().hex, ad_click_log=rows)
        archive_df = loads.ad_click_lines_parse(
            spark, source, str(tmp_path / "archive")
        )
        counts_df = ad_tables.ad_user_counts_merge(
            spark, source, str(tmp_path / "counters")
        )
    assert sorted(row.log_offset for row in archive_df.collect()) == [0, 1, 2, 3, 4]
    assert [row.added for row in counts_df.collect()] == [3]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.ad_click_lines_parse, "ad_click_log"),
        (ad_tables.ad_user_counts_merge, "ad_click_log"),
        (category_tables.approx_category_weekly_visitors, "user_visit_action"),
    ],
)
def test_incremental_loads_with_replay_match_full_load(
    spark, shops, tmp_path, job, table
):
    rows = pq.read_table(f"{shops['sample']}/{table}.parquet").to_pylist()
    batches = [[], []]
    for index, row in enumerate(rows):
        # Seed by offset so duplicate deliveries of a log record land in the same batch.
        random.Random(row.get("log_offset", index)).choice(batches).append(row)
    for batch in (*batches, batches[0]):
        source = write_tables(tmp_path / uuid.uuid4().hex, **{table: batch})
        incremental_df = job(spark, source, str(tmp_path / "out"))
    full_load_df = job(spark, write_tables(tmp_path / "all", **{table: rows}))
    assert_same_rows(incremental_df.collect(), full_load_df.collect())


def test_export_filters_by_date_range_and_fails_if_output_exists(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", user_visit_action=[make_action(0), make_action(DAY_S)]
    )
    parameters = JobParameters(DateRange("2024-03-11", " "))
    output = str(tmp_path / "out")
    assert (
        loads.actions_date_range_export(spark, source, parameters, output).count() == 1
    )
    with pytest.raises(Exception, match="already exists"):
        loads.actions_date_range_export(spark, source, parameters, output)


def test_daily_metrics_merge_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    def load(name, *rows):
        return category_tables.merge_daily_metrics(
            make_actions_df(spark, rows), name, str(tmp_path)
        )

    load(
        "01",
        make_action(0, click_category_id=1),
        make_action(DAY_S, click_category_id=1),
    )
    day2_files = list_parquet_files(tmp_path / "daily" / "day=2024-03-11")
    for _ in range(2):
        metrics_df = load(
            "1",
            make_action(0, pay_category_ids="1"),
            make_action(date="", order_category_ids="1"),
        )
    expected = [
        ("2024-03-10", "1", 1, 0, 1),
        ("2024-03-11", "1", 1, 0, 0),
        ("", "1", 0, 1, 0),
    ]
    assert_same_rows(metrics_df.collect(), expected)
    assert (
        day2_files
        and list_parquet_files(tmp_path / "daily" / "day=2024-03-11") == day2_files
    )


def test_weekly_visitors_include_sketches_from_previous_runs(spark, tmp_path):
    for day, users in enumerate([(1, 2), (2, 3)]):
        rows = [
            make_action(day * DAY_S, user_id=user, click_category_id=4)
            for user in users
        ]
        source = write_tables(tmp_path / f"day{day}", user_visit_action=rows)
        output = str(tmp_path / "out")
        result = category_tables.approx_category_weekly_visitors(spark, source, output)
    assert_same_rows(
        result.collect(), [(4, "2024-03-10", 2, 2, 2), (4, "2024-03-11", 2, 2, 3)]
    )


def test_late_click_is_merged_into_stored_daily_visitors(spark, tmp_path):
    on_time = [
        make_action(user_id=user, click_category_id=4 + user % 2) for user in range(100)
    ]
    for name, rows in (
        ("on_time", on_time),
        ("late", [make_action(user_id=100, click_category_id=4)]),
    ):
        source = write_tables(tmp_path / name, user_visit_action=rows)
        output = str(tmp_path / "out")
        result = category_tables.approx_category_weekly_visitors(
            spark, source, output, name
        )
    assert_same_rows(
        result.drop("activity_date").collect(), [(4, 51, 51, 51), (5, 50, 50, 50)]
    )


def test_counter_merge_counts_records_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    stored_counts = [("2024-03-10", "1", "u", 10), ("2024-03-01", "1", "u", 1)]

    def merge(num_records):
        tables = {
            "ad_click_log": log([line()] * num_records),
            "stored_user_counts": stored_counts,
        }
        source = write_tables(tmp_path / uuid.uuid4().hex, **tables)
        merged_df = ad_tables.ad_user_counts_merge(spark, source, str(tmp_path / "out"))
        return sorted(merged_df.select("added", "total", "merge_action").collect())

    assert merge(2) == merge(2) == [(0, 1, "kept"), (2, 12, "updated")]

    original_write = KeyedTable.write

    def fail_on_counts_write(table, df, batch_id):
        if "added" in df.columns:
            raise OSError("planned failure")
        original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "write", fail_on_counts_write)
        merge(3)
    assert merge(5) == [(0, 1, "kept"), (5, 15, "updated")]


def test_backfill_overwrites_rankings_per_day_and_area(spark, tmp_path):
    initial_lines = [line(ad="1"), line(ad="2"), line(ad="3", area="South")]
    for name, lines in (("first", initial_lines), ("second", [line(ad="9")])):
        source = write_tables(tmp_path / name, ad_click_log=log(lines))
        ranked_df = ad_tables.area_top_ads_backfill(
            spark, source, str(tmp_path / "out")
        )
    actual = ranked_df.select("area", "rank", "adid").collect()
    assert_same_rows(actual, [("North", 1, "9"), ("South", 1, "3")])
