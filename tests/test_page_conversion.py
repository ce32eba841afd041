"""Test that daily conversion limits reads and matches a plain window query on edge cases."""

import random
from collections import Counter

import pytest

from shoptrail.parameters import flow_hops
from shoptrail.sources.streams import stream_table
from shoptrail.streaming.page_conversion import DailyPageConversion
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.measuring import work_done
from tests.tables import make_action, append_table_file, write_tables

# Synthetic malformed rows.
INVALID_VIEWS = [
    make_action(session=None),
    make_action(page=None),
    make_action(action_time="2024-02-30 00:00:00"),
    {},
]


def append_and_run(job, source_dir, rows):
    append_table_file(source_dir, "user_visit_action", rows)
    return job.run(stream_table(job.spark, str(source_dir), "user_visit_action"))


def test_first_batch_reads_stored_views_once(spark, tmp_path):
    rows = [make_action(second, second % 8) for second in range(1_000)]
    with work_done(spark) as metrics:
        append_and_run(DailyPageConversion(spark), tmp_path, rows)
    assert metrics["rows_read"] // len(rows) == 2


@pytest.mark.parametrize("cuts", [(0, 300), (0, 0, 300), (0, 150, 295, 300)], ids=str)
def test_rates_and_day_ends_handle_ties_duplicates_and_late_views(
    spark, tmp_path, cuts
):
    rng, flow = random.Random(5), [1, 1, 2, 1, 3]
    seconds = [0, 1, 3_599, 3_600, 86_399, 86_400, 200_000, 500_000]
    sessions = ["", "long", "long", "long", *"abcdefgh"]
    rows = [
        make_action(rng.choice(seconds), rng.randrange(1, 5), rng.choice(sessions))
        for _ in range(cuts[-1])
    ]
    job = DailyPageConversion(spark, flow=flow)
    for start, end in zip(cuts, cuts[1:]):
        rates = append_and_run(
            job, tmp_path / "stream", rows[start:end] + INVALID_VIEWS
        )

    steps = brute_force.select(
        write_tables(tmp_path / "whole", user_visit_action=rows),
        "SELECT session_id, sec, page_id, next_page, action_time[:10] FROM page_views",
    )
    views = Counter()
    hops = Counter()
    session_days = {}
    for session, second, page, next_page, date in steps:
        session_days.setdefault((second // 86_400, session), []).append((second, page))
        for pair in flow_hops(flow):
            views[date, *pair] += page == pair[0]
            hops[date, *pair] += (page, next_page) == pair
    expected = [
        (*key, count, hops[key], hops[key] / count)
        for key, count in views.items()
        if count
    ]
    assert_same_rows(rates.collect(), expected)
    expected_day_ends = [
        (*key, min(events), max(events)) for key, events in session_days.items()
    ]
    assert sorted(job.day_ends.read().collect()) == sorted(expected_day_ends)
