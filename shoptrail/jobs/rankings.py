"""Category rankings, appended to result tables with a run id to preserve history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.parameters import DEFAULT_PARAMETERS, JobParameters
from shoptrail.plans.categories import rank_hot_categories, rank_top_sessions
from shoptrail.sinks.databases import Database, FolderDatabase
from shoptrail.sources.actions import read_actions
from shoptrail.workspace import materialise

CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "category_top10_session_count"

# Per-table mapping from DataFrame column names to those in the existing JDBC schemas.
JDBC_COLUMN_MAPPINGS = {
    CATEGORY_TABLE: {
        "task_id": "taskId",
        "category_id": "category_id",
        "click_count": "click_count",
        "order_count": "order_count",
        "pay_count": "pay_count",
    },
    SESSION_TABLE: {
        "task_id": "taskId",
        "category_id": "categoryId",
        "session_id": "sessionId",
        "click_count": "clickCount",
    },
}


def hot_categories_top10(
    spark: SparkSession,
    source: str,
    parameters: JobParameters = DEFAULT_PARAMETERS,
    results: Database | None = None,
) -> DataFrame:
    """Rank the top ten categories by clicks, orders and payments, and save the results."""
    ranking = rank_hot_categories(read_actions(spark, source, parameters.dates))
    return record_run(ranking, CATEGORY_TABLE, results or FolderDatabase(spark))


def hot_category_top_sessions(
    spark: SparkSession,
    source: str,
    parameters: JobParameters = DEFAULT_PARAMETERS,
    results: Database | None = None,
) -> DataFrame:
    """Rank the ten most active sessions in each of the top ten categories, and save the results."""
    ranking = rank_top_sessions(read_actions(spark, source, parameters.dates))
    return record_run(ranking, SESSION_TABLE, results or FolderDatabase(spark))


def record_run(df: DataFrame, table: str, database: Database) -> DataFrame:
    """Add a new ``task_id`` to the rows, append them to the table, and return them."""
    run_df = materialise(df).select(lit(str(uuid.uuid4())).alias("task_id"), "*")
    database.append(table, run_df)
    return run_df
