"""Test text, timestamp and log line parsing against hand-computed values."""

from contextlib import suppress
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, explode, lit

from shoptrail.functions import text, times
from shoptrail.parameters import (
    CHECKOUT_FLOW,
    DateRange,
    JobParameters,
    flow_hops,
    parse_flow,
)
from shoptrail.sources.clicks import parse_clicks, get_rejected_lines
from tests.odd_shop import BAD_TIMES
from tests.tables import make_df, log


def apply_column_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.range(1).select(
        explode(array(*[lit(v).cast(data_type) for v in values]))
    )
    return [row[0] for row in df.select(function("col")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.not_blank,
            {None: False, "": False, " \t\n\0": False, " x": True, " ": True},
        ),
        (
            text.normalised,
            {None: None, " \t": None, "\t A  b\n": "a  b", "ΟΔΟΣ İ": "οδος i̇"},
        ),
        (
            text.list_items,
            {None: None, ",,": [], "1,,2,": ["1", "2"], "1, 1,1": ["1", " 1", "1"]},
        ),
        (
            text.list_ids,
            {"07,7": [7, 7], " 1,2\n,x,-3,": [], "9" * 19: [], "9" * 18: [10**18 - 1]},
        ),
        (
            text.has_bad_item,
            {None: False, "\t": False, "1,02": False, "1,": True, "1\n": True},
        ),
        (
            text.exact_id,
            {"7": 7, "-7": -7, "0": 0, "07": None, "+7": None, "9" * 19: None},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    assert set(apply_column_function(spark, times.epoch_seconds, BAD_TIMES)) == {None}


def test_mutated_timestamps_match_strict_python_parsing(spark):
    def mutate(value):
        tokens = ["", "00", *"069-+:. TZ\n\0é"]
        return {
            value[:i] + token + value[i + 1 :]
            for i in range(len(value))
            for token in tokens
        }

    def parse_strict(value):
        with suppress(ValueError):
            parsed = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            if parsed.isoformat(" ") == value:
                return int(parsed.replace(tzinfo=UTC).timestamp())

    inputs = sorted(
        {value for mutant in mutate("2000-02-29 23:59:10") for value in mutate(mutant)}
    )
    df = spark.createDataFrame(pa.table({"text": inputs})).select(
        times.epoch_seconds("text")
    )
    assert [seconds for (seconds,) in df.collect()] == [
        parse_strict(value) for value in inputs
    ]


def test_timestamps_use_utc_during_session_timezone_dst_gap(spark):
    seconds = {"2024-03-10 02:30:00": 1_710_037_800, "1969-12-31 23:59:59": -1}
    assert apply_column_function(spark, times.epoch_seconds, seconds) == list(
        seconds.values()
    )
    assert apply_column_function(
        spark, times.time_text, seconds.values(), "bigint"
    ) == list(seconds)


def test_weeks_start_on_monday(spark):
    days = map(times.day_number, ["2024-03-10", "2024-03-11", "1969-12-31"])
    mondays = apply_column_function(
        spark, lambda day: times.format_epoch_day(times.week_start(day)), days, "bigint"
    )
    assert mondays == ["2024-03-04", "2024-03-11", "1969-12-29"]


def test_click_lines_are_parsed_or_rejected_with_reason(spark):
    # The malformed lines are synthetic test data.
    reasons = {
        None: "empty",
        "": "empty",
        "1 a b c": "too_few_fields",
        " 1 a b c": "bad_timestamp",
    }
    raw_df = make_df(spark, "ad_click_log", log([*reasons, "086400000 a  c d\r e f"]))
    assert {
        row.value: row.reject_reason for row in get_rejected_lines(raw_df).collect()
    } == reasons
    parsed_df = parse_clicks(raw_df).drop(*raw_df.columns)
    assert parsed_df.collect() == [(86_400_000, 1, "a", "", "c", "d\r", 2)]


def test_json_parameters_treat_blank_missing_and_non_string_values_as_unset():
    parameters = JobParameters.from_json(
        '{"startDate": " ", "endData": "2024-03-01", "x": 1}'
    )
    assert parameters == JobParameters(DateRange(None, "2024-03-01"), CHECKOUT_FLOW)
    assert JobParameters.from_json(
        '{"startDate": 5, "targetPageFlow": "3,4"}'
    ).flow == (3, 4)
    with pytest.raises(ValueError, match="JSON object"):
        JobParameters.from_json("[]")


def test_flow_skips_transitions_with_malformed_page_ids():
    assert flow_hops(parse_flow("1,2,1,2, 3,4,05,6,7,")) == [(1, 2), (2, 1), (6, 7)]
