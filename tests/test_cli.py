"""End-to-end tests of jobs run through the CLI."""

import uuid
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import cli, workspace
from shoptrail.session import build_session
from shoptrail.sources.streams import stream_click_topic
from shoptrail.streaming.job import StreamJob
from tests.tables import make_action, line, log, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on a small dataset in an isolated SparkSession."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        "pyspark.sql.SparkSession.Builder.getOrCreate", lambda _: session
    )
    views = [(0, 8), (3, 9), (86_400, 8)]
    actions = [make_action(second, page, click_category_id=4) for second, page in views]
    clicks = log([line()] * 100)
    source = write_tables(
        tmp_path / "in", user_visit_action=actions, ad_click_log=clicks
    )
    return lambda *args: cli.main([*map(str, args), "--source", source])


def test_report_applies_parameters_and_saves_result(spark, run, tmp_path):
    params_json = '{"endData": "2024-03-10", "targetPageFlow": "8,9"}'
    run(
        "report",
        "page_flow_conversion",
        "--parameters",
        params_json,
        "--save",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        ("8-9", 8, 9, 1, 1, 1.0)
    ]


def test_report_prints_result_by_default(run, capsys):
    run("report", "page_average_dwell")
    assert "|3000 " in capsys.readouterr().out


def test_ranking_appends_to_jdbc_table_with_target_schema(spark, run, tmp_path):
    # Derby runs embedded in the Spark JVM, so no port is opened.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for _ in range(2):
        run(
            "job",
            "hot_category_top_sessions",
            "--results",
            url,
            "--jdbc-option",
            "batchsize=10",
        )
    stored_df = spark.read.jdbc(url, "category_top10_session_count")
    assert stored_df.columns == ["taskId", "categoryId", "sessionId", "clickCount"]
    first, second = stored_df.collect()
    assert first[1:] == second[1:] == ("4", "s", 3) and first.taskId != second.taskId


def test_stream_catches_up_and_resumes_from_checkpoint(spark, run, tmp_path):
    for _ in range(2):
        run("stream", "stream_ad_blacklist", "--output", tmp_path / "job", "--catch-up")
    assert spark.read.parquet(str(tmp_path / "job" / "blacklist")).collect() == [
        ("u", False)
    ]


@pytest.mark.parametrize(
    ("name", "queries"), [("stream_ad_traffic_totals", 1), ("stream_area_top_ads", 2)]
)
def test_live_stream_uses_five_second_trigger(
    run, tmp_path, monkeypatch, name, queries
):
    mock_trigger = MagicMock()
    monkeypatch.setattr(DataStreamWriter, "trigger", mock_trigger)
    monkeypatch.setattr(
        StreamJob, "run", lambda job, log, trigger: job.start(log, trigger=trigger)
    )
    run("stream", name, "--output", tmp_path / "job", "--show", 0)
    triggers = [call.kwargs for call in mock_trigger.call_args_list]
    assert triggers == [{"processingTime": "5 seconds"}] * queries


def test_kafka_source_starts_at_latest_offsets_unless_overridden(spark):
    mock_spark = MagicMock()
    stream_click_topic(mock_spark, "broker:9092", "clicks")
    stream_click_topic(
        mock_spark, "broker:9092", "clicks", {"startingOffsets": "earliest"}
    )
    mock_spark.readStream.format.assert_called_with("kafka")
    assert [
        call.kwargs for call in mock_spark.readStream.format().options.call_args_list
    ] == [
        {
            "kafka.bootstrap.servers": "broker:9092",
            "subscribe": "clicks",
            "startingOffsets": start,
        }
        for start in ("latest", "earliest")
    ]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("stream_ad_traffic_totals", "--lateness-hours 1"),
        ("stream_ad_click_bursts", "--print-rows 5"),
        ("stream_user_profile_upsert", "--kafka broker:9092 clicks"),
        ("stream_area_top_ads", "--kafka broker:9092 clicks --files-per-batch 5"),
        ("stream_area_top_ads", "--kafka-option startingOffsets=earliest"),
    ],
)
def test_stream_rejects_unsupported_options(run, tmp_path, monkeypatch, name, options):
    monkeypatch.setattr(cli, "stream_click_topic", MagicMock())
    with pytest.raises(ValueError):
        run(
            "stream", name, "--output", tmp_path / "job", "--catch-up", *options.split()
        )


def test_action_stream_filters_by_date_range(spark, run, tmp_path):
    params_json = '{"startDate": "2024-03-11", "targetPageFlow": "8,9"}'
    options = "--output", tmp_path / "job", "--catch-up", "--save", tmp_path / "out"
    run("stream", "stream_daily_page_conversion", "--parameters", params_json, *options)
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        ("2024-03-11", 8, 9, 1, 0, 0.0)
    ]


def test_hive_flag_selects_catalog_implementation(spark, monkeypatch):
    catalogs = []

    def get_or_create(builder):
        catalogs.append(builder._options.get("spark.sql.catalogImplementation"))
        return spark.newSession()

    monkeypatch.setattr("pyspark.sql.SparkSession.Builder.getOrCreate", get_or_create)
    for enable_hive in (False, True):
        build_session("test", enable_hive)
    assert catalogs == [None, "hive"]


def test_job_with_file_sink_requires_output_path(run):
    with pytest.raises(SystemExit):
        run("job", "action_clean_load")


def test_deployment_config_overrides_session_defaults(run):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert build_session("test").conf.get(config_key) == "true"
    assert (
        build_session("test").conf.get("spark.sql.session.timeZone")
        == "America/New_York"
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
