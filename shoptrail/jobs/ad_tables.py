"""Incremental batch loads and backfills of the ad tables from the stored click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from shoptrail.plans.ad_delivery import offset_bitmask, offset_word_start
from shoptrail.plans.ad_traffic import (
    AREA_DAY_KEY,
    rank_top_ads_across_cities,
    compute_traffic_totals,
    compute_user_totals,
)
from shoptrail.sinks.tables import AppendTable, KeyedTable, newest
from shoptrail.sources.clicks import parse_clicks, read_clicks
from shoptrail.sources.tables import read_table
from shoptrail.workspace import new_folder


def ad_user_counts_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge new log records into the stored per-user click counters and return the result.

    Processed offsets are tracked, so the log can arrive in arbitrary batches and in any order
    without double counting. ``added`` is the cumulative count from the log across all runs.
    """
    output = output or new_folder(spark, "user-counts")
    counters = KeyedTable(
        spark,
        f"{output}/counters",
        "click_date string, adid string, userid string, added bigint, total bigint, stored boolean",
        added=F.sum,
        total=F.sum,
        stored=bool_or,
    )
    stored_counts = read_table(spark, source, "stored_user_counts")
    counters.seed(stored_counts.withColumns({"added": lit(0), "stored": lit(True)}))

    log = read_table(spark, source, "ad_click_log")
    run_id, new_records = _claim_new_records(
        log, f"{output}/offsets", counters.next_batch_id()
    )
    deltas = compute_user_totals(parse_clicks(new_records))
    counters.write(
        deltas.withColumns({"added": col("total"), "stored": lit(False)}), run_id
    )
    counters.compact()

    action = when(~col("stored"), "inserted").when(col("added") > 0, "updated")
    return (
        counters.read()
        .withColumn("merge_action", action.otherwise("kept"))
        .drop("stored")
    )


def area_top_ads_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the daily top three ads per area from the stored city counters and the log.

    Rankings are upserted by day and area, fully replacing the previous ranking for that key.
    Returns all stored rankings, with one row per ranked ad.
    """
    rankings = KeyedTable(
        spark,
        output or new_folder(spark, "top-ads"),
        """
        click_date string, area string,
        ranking array<struct<rank: int, adid: string, total: bigint, cities: bigint>>
        """,
        ranking=newest,
    )
    stored_counts = read_table(spark, source, "stored_traffic_counts")
    top_ads = rank_top_ads_across_cities(
        stored_counts.unionByName(compute_traffic_totals(read_clicks(spark, source)))
    )
    ranking_agg = sort_array(collect_list(struct("rank", "adid", "total", "cities")))
    updates = top_ads.groupBy(*AREA_DAY_KEY).agg(ranking_agg.alias("ranking"))
    rankings.write(updates, rankings.next_batch_id())
    return rankings.read().select(*AREA_DAY_KEY, inline("ranking"))


def _claim_new_records(
    log: DataFrame, path: str, first_uncommitted_run: int
) -> tuple[int, DataFrame]:
    """Claim all uncommitted offsets for a new run, and return the run id and their records.

    Claims form an XOR bitmap with one bit per offset. Runs from ``first_uncommitted_run`` onwards
    failed before writing their counts, so their claims are rolled back by toggling the bits again.
    """
    schema = "run bigint, log_shard bigint, word bigint, bits bigint"
    claims = AppendTable(log.sparkSession, path, schema)
    run_id = claims.next_batch_id()
    keys = ["log_shard", "word"]
    is_committed = col("run") < first_uncommitted_run
    committed = (
        claims.read()
        .filter(is_committed)
        .groupBy(*keys)
        .agg(bit_xor("bits").alias("bits"))
    )
    is_new = coalesce("bits", lit(0)).bitwiseAND(offset_bitmask()) == 0
    new_records = (
        log.select("*", offset_word_start())
        .join(committed, keys, "left")
        .filter(is_new)
    )

    bit_flips = new_records.groupBy(*keys).agg(bit_or(offset_bitmask()).alias("bits"))
    bit_flips = bit_flips.unionByName(claims.read().filter(~is_committed).drop("run"))
    claims.write(bit_flips.withColumn("run", lit(run_id)), run_id)
    return run_id, new_records
