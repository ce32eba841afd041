"""Test streaming job behavior across micro-batches."""

import json
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import encode, lit

from shoptrail.functions.times import DAY_MS, HOUR_MS
from shoptrail.sinks.databases import CatalogDatabase
from shoptrail.sources.streams import as_click_log, stream_table
from shoptrail.streaming import ad_events, ad_totals, blacklists, page_conversion, shop
from shoptrail.streaming.job import AVAILABLE_NOW, make_console_publisher
from tests.comparing import assert_same_rows
from tests.tables import (
    START_MS,
    make_action,
    timestamp_at,
    append_table_file,
    make_df,
    line,
    log,
)

IMMEDIATE_TRIGGER = {"processingTime": "0 seconds"}


@pytest.fixture(scope="module")
def session(spark):
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", "2")
    return stream_session


@pytest.fixture
def feed(session, tmp_path):
    """Return a helper that appends source rows, runs a job on them and collects its result."""

    def append_and_run(job, rows, table="ad_click_log"):
        append_table_file(tmp_path, table, rows)
        return job.run(stream_table(session, str(tmp_path), table)).collect()

    return append_and_run


def test_running_blacklist_drops_automatically_and_manually_blacklisted_users(
    session, tmp_path
):
    job = blacklists.Blacklist(session, str(tmp_path / "job"), limit=2)
    append_table_file(tmp_path, "ad_click_log", log([line(user="cheat")] * 2))
    stream_df = stream_table(session, str(tmp_path), "ad_click_log")
    count_query, quarantine_query = job.start(stream_df, trigger=IMMEDIATE_TRIGGER)
    try:
        count_query.processAllAvailable()
        manual_entry = pa.table({"userid": ["by_hand"], "preexisting": [True]})
        pq.write_table(manual_entry, tmp_path / "job" / "blacklist" / "by_hand.parquet")
        next_batch = [
            line(user=user, ad="2") for user in ("cheat", "by_hand", "honest")
        ]
        append_table_file(tmp_path, "ad_click_log", log(next_batch))
        count_query.processAllAvailable()
    finally:
        count_query.stop()
        quarantine_query.stop()
    counters = job.counters.read().drop("click_date").collect()
    assert_same_rows(counters, [("1", "cheat", 2), ("2", "honest", 1)])
    assert_same_rows(job.result().collect(), [("cheat", False), ("by_hand", True)])


def test_blacklist_without_broadcast_aggregates_clicks_before_shuffle(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    append_table_file(tmp_path, "ad_click_log", log([line()]))
    queries = blacklists.Blacklist(session).start(
        stream_table(session, str(tmp_path), "ad_click_log"),
        trigger={"availableNow": True},
    )
    for query in queries:
        query.awaitTermination()
    queries[0].explain()
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 1 and "partial_count" in shuffle_inputs[0]


def test_stored_counters_stop_updating_once_user_is_blacklisted(session, feed):
    job = blacklists.StoredCounterBlacklist(session, limit=3)
    job.counters.seed(
        make_df(session, "stored_user_counts", [("2024-03-10", "1", "u", 2)])
    )
    assert feed(job, log([line()])) == [("u", True, None, None)]
    feed(job, log([line(), line(ad="2")]))
    assert job.counters.read().collect() == [("2024-03-10", "1", "u", 3)]


def test_blacklist_batch_does_not_scan_earlier_counters(session, tmp_path):
    for offset in range(5):
        append_table_file(tmp_path, "ad_click_log", log([line()], offset))
    job = blacklists.Blacklist(session, limit=5)
    original_scan = job.counters._scan
    scanned_batches = []

    def scan_spy(folders):
        scanned_batches.append([folder.first for folder in folders])
        return original_scan(folders)

    job.counters._scan = scan_spy
    blacklist_df = job.run(
        stream_table(session, str(tmp_path), "ad_click_log", files_per_batch=1)
    )
    assert blacklist_df.collect() == [("u", False)] and scanned_batches == [
        [0],
        [1],
        [2],
        [3],
        [4],
    ]


def test_malformed_lines_are_quarantined(session, feed):
    job = ad_totals.TrafficTotals(session)
    feed(job, log([line(), "made up", None]))
    assert job.result().collect() == [("2024-03-10", "North", "Aby", "1", 1)]
    rejected = job.quarantine().select("value", "reject_reason").collect()
    assert_same_rows(rejected, [("made up", "too_few_fields"), (None, "empty")])


def test_stateful_job_quarantines_malformed_lines(session, feed):
    job = ad_events.DistinctClicks(session)
    assert len(feed(job, log([line(), "made up"]))) == 1
    assert job.quarantine().select("value").collect() == [("made up",)]


def test_stateless_job_reads_each_line_once(session, tmp_path):
    append_table_file(tmp_path, "ad_click_log", log([line(), line(), "made up"]))
    stream_df = stream_table(session, str(tmp_path), "ad_click_log")
    (query,) = ad_totals.HourlyClose(session).start(stream_df, trigger=AVAILABLE_NOW)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_replayed_batch_quarantines_malformed_lines_once(session, feed):
    def fail_publish(changes_df, batch_id):
        raise RuntimeError("planned crash")

    job = ad_totals.TrafficTotals(session, publish=fail_publish)
    with pytest.raises(Exception, match="planned crash"):
        feed(job, log([line(), "made up"]))
    resumed_job = ad_totals.TrafficTotals(session, job.folder)
    assert [
        row.total for row in feed(resumed_job, log([line(), None], first_offset=2))
    ] == [2]
    assert_same_rows(
        resumed_job.quarantine().select("log_offset").collect(), [(1,), (3,)]
    )


def test_out_of_order_backlog_is_processed_in_steps_and_resumes_after_failure(
    session, tmp_path
):
    for minute in (3, 0, 2, 1):
        clicks = [line(user="cheat"), line(user=f"honest{minute}")]
        append_table_file(
            tmp_path, "ad_click_log", log(clicks, 2 * minute, arrival=60_000 * minute)
        )
    stream_df = stream_table(session, str(tmp_path), "ad_click_log", files_per_batch=2)
    job = blacklists.UnblockedClicks(session, limit=2, step_rows=3)
    original_write = job.passed.write
    attempted_steps = []

    def write_or_fail(df, step):
        attempted_steps.append(step)
        if attempted_steps == [0, 1]:
            raise OSError("planned failure")
        original_write(df, step)

    job.passed.write = write_or_fail
    with pytest.raises(OSError):
        job.run(stream_df)
    assert sorted(row.log_offset for row in job.run(stream_df).collect()) == [
        0,
        1,
        2,
        3,
        5,
        7,
    ]
    assert attempted_steps == [0, 1, 1, 2]


def test_click_trend_publishes_all_rows_of_updated_and_closed_windows_in_order(
    session, feed
):
    published = []
    job = ad_totals.ClickTrend(
        session, publish=lambda df, _: published.append(df.collect())
    )
    feed(job, log([line(0)]))
    feed(job, log([line(30_000), line(-10_000)], arrival=40_000))
    assert published[1] == sorted(published[1])
    open_window = [
        row.bucket for row in published[1] if row.window_start_ms == START_MS
    ]
    assert open_window == [timestamp_at(-10), timestamp_at(0), timestamp_at(30)]
    closed_windows = [
        [row.window_start_ms for row in rows if row.finished] for rows in published
    ]
    assert closed_windows == [[], [START_MS - 40_000, START_MS - 20_000]]


@pytest.mark.parametrize(("rows", "printed"), [(None, 210), (10, 10)])
def test_console_publisher_prints_all_rows_unless_limited(
    session, feed, capsys, rows, printed
):
    seventy_buckets = log(map(line, range(0, -700_000, -10_000)))
    feed(
        ad_totals.ClickTrend(session, publish=make_console_publisher(rows)),
        seventy_buckets,
    )
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == printed and json.loads(lines[0])["bucket"] == timestamp_at(
        -690
    )


@pytest.mark.parametrize(
    ("kind", "changed"),
    [
        (ad_totals.TrafficTotals, ("North", "Aby", "1", 3)),
        (ad_totals.AreaTopAds, ("North", "top3_ads_per_day:2024-03-10", '{"1":3}')),
        (blacklists.Blacklist, ("1", "u", 3, False)),
        (blacklists.StoredCounterBlacklist, ("1", "u", 3, False)),
    ],
)
def test_changes_are_published_as_running_totals_including_on_replay(
    session, feed, kind, changed
):
    published = []

    def publish(df, batch_id):
        published.append((batch_id, df.collect()))
        if len(published) == 2:
            raise OSError("planned failure")

    job = kind(session, publish=publish)
    feed(job, log([line(), line(), line(user="other", area="South")]))
    with pytest.raises(Exception, match="planned failure"):
        feed(job, log([line()]))
    feed(job, [])
    assert published[1] == published[2] == (1, [("2024-03-10", *changed)])


def test_clicks_and_orders_are_deduplicated_and_matched_in_any_arrival_order(
    session, tmp_path
):
    job = ad_events.AssistedOrders(session)
    order = make_action(60, user_id=7, order_category_ids="1")
    for clicks in ([line(user="7")] * 3, [line(user="7"), line(-1, user="7")]):
        append_table_file(tmp_path, "ad_click_log", log(clicks))
        append_table_file(tmp_path, "user_visit_action", [order] * 2)
        tables = "ad_click_log", "user_visit_action"
        matches = job.run(
            *[stream_table(session, str(tmp_path), table) for table in tables]
        )
    assert sorted(row.lag_ms for row in matches.collect()) == [60_000, 60_001]
    assert job.events.read().count() == 3


def test_batch_writes_only_changed_rates(session, feed):
    job = page_conversion.DailyPageConversion(session, flow=[1, 2])
    feed(job, [make_action(0, 1), make_action(1, 2)], "user_visit_action")
    assert len(feed(job, [make_action(86_400, 1)], "user_visit_action")) == 2
    assert job.rates.rows_of(1).collect() == [("2024-03-11", 1, 2, 1, 0, 0.0)]


def test_clicks_after_window_close_go_to_side_output(session, feed):
    job = ad_totals.HourlyClose(session)
    rows = log([line()], 0, arrival=4_199_999) + log([line()], 1, arrival=4_200_000)
    assert feed(job, rows) == [(START_MS, "1", 1, 1)]
    assert [row.log_offset for row in job.late.read().collect()] == [1]


def test_late_clicks_merge_bursts_and_extend_them_across_midnight(session, feed):
    job = ad_events.ClickBursts(session, pause_ms=10, min_clicks=2)
    two_runs = log([line(0), line(1), line(19, ad="2")])
    assert feed(job, two_runs) == [("u", START_MS, START_MS + 1, 2, 1)]
    assert feed(job, log([line(10)])) == [("u", START_MS, START_MS + 19, 4, 2)]
    assert feed(job, log([line(-9), line(28)])) == [
        ("u", START_MS - 9, START_MS + 28, 6, 2)
    ]


def test_late_arriving_payment_retracts_unpaid_order(session, feed):
    job = shop.UnpaidOrders(session)
    assert (
        len(feed(job, [make_action(5, order_product_ids="1,2")], "user_visit_action"))
        == 2
    )
    payments = [
        make_action(1_805, pay_product_ids="01"),
        make_action(1_806, pay_product_ids="2"),
    ]
    assert feed(job, payments, "user_visit_action") == [("s", timestamp_at(5), 2)]


def test_late_view_retracts_hop_from_earlier_day(session, feed):
    job = page_conversion.DailyPageConversion(session, flow=[1, 2])
    views = [make_action(0, 1), make_action(5 * 86_400, 2)]
    assert feed(job, views, "user_visit_action") == [("2024-03-10", 1, 2, 1, 1, 1.0)]
    assert feed(job, [make_action(86_400, 9)], "user_visit_action") == [
        ("2024-03-10", 1, 2, 1, 0, 0.0)
    ]


def test_allowed_lateness_drops_only_expired_and_future_events(session, feed):
    job = ad_totals.AreaTopAds(session, lateness_ms=DAY_MS)
    feed(job, log([line(0), line(400 * DAY_MS)], arrival=HOUR_MS))
    documents = feed(job, log([line(-DAY_MS - 1), line(-3 * DAY_MS)], arrival=HOUR_MS))
    assert sorted(row.click_date for row in documents) == ["2024-03-08", "2024-03-10"]


def test_catalog_table_can_be_streamed(session):
    table = "ad_click_log"
    CatalogDatabase(session, "streamed").replace(
        table, make_df(session, table, log([line()]))
    )
    totals = ad_totals.TrafficTotals(session).run(
        stream_table(session, "catalog:streamed", table)
    )
    assert totals.collect() == [("2024-03-10", "North", "Aby", "1", 1)]


def test_kafka_records_are_mapped_to_click_log_schema(spark):
    records = spark.range(1).select(
        lit(3).alias("partition"),
        lit(2**40).alias("offset"),
        lit(datetime.fromtimestamp(1.5, UTC)).alias("timestamp"),
        encode(lit(line(area="岚")), "utf-8").alias("value"),
    )
    assert as_click_log(records).dtypes == make_df(spark, "ad_click_log", []).dtypes
    assert as_click_log(records).collect() == [(3, 2**40, 1_500, line(area="岚"))]
