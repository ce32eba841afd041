"""ETL jobs that prepare the raw tables for downstream queries.

If ``output`` is omitted, a job writes to a new folder under the cluster's shared folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from shoptrail.functions.times import DAY_MS, format_epoch_day, period_index
from shoptrail.operators.profiling import describe_columns
from shoptrail.parameters import DateRange, JobParameters
from shoptrail.plans.quality import (
    clean_actions,
    cast_action_types,
    get_rejected_actions,
)
from shoptrail.sinks.databases import CatalogDatabase
from shoptrail.sinks.folders import (
    append_missing,
    day_partition_value,
    collect_distinct_days,
    exists,
    overwrite_day_partitions,
)
from shoptrail.sources.actions import read_actions
from shoptrail.sources.clicks import TEXT_FIELDS, parse_clicks, get_rejected_lines
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialise_observed, new_folder

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
DEFAULT_DATABASE = "shoptrail"
# Default four-week date range for exports.
DEFAULT_EXPORT = JobParameters(DateRange("2024-02-12", "2024-03-10"))


def warehouse_tables_replace(
    spark: SparkSession, source: str, database: CatalogDatabase | None = None
) -> DataFrame:
    """Overwrite the warehouse's action table and three dimensions, and return column profiles."""
    database = database or CatalogDatabase(
        spark, DEFAULT_DATABASE, new_folder(spark, "warehouse")
    )
    profiles = []
    for table in WAREHOUSE_TABLES:
        database.replace(table, read_table(spark, source, table))
        profile = describe_columns(database.read(table))
        profiles.append(profile.select(lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def action_clean_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load valid actions, deduplicated and partitioned by event date, and quarantine the rest.

    Each day in the input is overwritten in both ``output/clean`` and ``output/quarantine``, even if
    one receives no rows, so the source must contain complete days. Returns the clean table.
    """
    output = output or new_folder(spark, "actions")
    actions = read_actions(spark, source)
    rejected, valid_stats = materialise_observed(
        get_rejected_actions(actions, "usable"), "usable"
    )
    rejected = rejected.withColumn("logged_day", day_partition_value("date"))
    # A partition only needs clearing if an earlier load wrote to it and this one does not.
    days = (
        collect_distinct_days(actions, day_partition_value("date"))
        if exists(spark, output)
        else set()
    )
    overwrite_day_partitions(rejected, f"{output}/quarantine", "logged_day", days)
    cleaned = clean_actions(actions, valid_stats["census"])
    return overwrite_day_partitions(
        cleaned, f"{output}/clean", "date", days - set(valid_stats["days"])
    )


def actions_date_range_export(
    spark: SparkSession,
    source: str,
    parameters: JobParameters = DEFAULT_EXPORT,
    output: str | None = None,
) -> DataFrame:
    """Export a date range of actions to a new folder, with native timestamps, arrays and nulls."""
    output = output or new_folder(spark, "export")
    typed_actions = cast_action_types(read_actions(spark, source, parameters.dates))
    typed_actions.write.parquet(output)
    return spark.read.schema(typed_actions.schema).parquet(output)


def ad_click_lines_parse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the click lines as typed rows by day, and quarantine malformed ones with a reason.

    Only new records are appended, so the log can arrive in arbitrary batches and reruns are
    idempotent. Returns the union of the archive and quarantine tables.
    """
    output = output or new_folder(spark, "clicks")
    arrival_date = format_epoch_day(period_index("arrival_ms", DAY_MS))
    log = read_table(spark, source, "ad_click_log").withColumn(
        "arrival_date", arrival_date
    )
    accepted = (
        parse_clicks(log)
        .withColumns(
            {
                "click_time": timestamp_millis("ms"),
                "click_date": format_epoch_day("day"),
            }
        )
        .drop("ms", "day")
    )
    rejected = get_rejected_lines(log).withColumnRenamed("value", "raw_line")
    archive = append_missing(
        accepted, f"{output}/archive", "click_date", "arrival_date"
    )
    quarantine = append_missing(rejected, f"{output}/quarantine", "arrival_date")
    return archive.unionByName(quarantine, allowMissingColumns=True).select(
        "log_shard",
        "log_offset",
        "reject_reason",
        "click_time",
        "click_date",
        *TEXT_FIELDS,
        "extra_fields",
        "raw_line",
    )
