"""Delivery quality checks for the ad click topic: missing, redelivered and late records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    transform,
)

from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    format_epoch_day,
)
from shoptrail.operators.sequences import with_window_measures, lag_value

LATENESS_THRESHOLDS_MS = {
    "over_5s": 5 * SECOND_MS,
    "over_1m": MINUTE_MS,
    "over_1h": HOUR_MS,
    "over_1d": DAY_MS,
}

_WORD_BITS = 64
# Each bucket of a shard covers 2^20 offsets, or at most 16,384 bitmap words.
_OFFSET_BUCKET_SHIFT = 20


def offset_word_start() -> Column:
    """Return the start offset of the 64-bit bitmap ``word`` containing the record's offset."""
    return (col("log_offset") - pmod("log_offset", lit(_WORD_BITS))).alias("word")


def offset_bitmask() -> Column:
    """Return the bitmask for the record's offset within its bitmap word."""
    bit_index = pmod("log_offset", lit(_WORD_BITS))
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def audit_delivery(log: DataFrame) -> DataFrame:
    """Report redelivered records and offset gaps for each shard.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is either a run of zeros
    within a word or the range between one word's last offset and the next word's first.
    """
    bitmap_words = log.groupBy("log_shard", offset_word_start()).agg(
        bit_or(offset_bitmask()).alias("bits"),
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
        count("*").alias("deliveries"),
    )
    offset_bucket = shiftright("word", _OFFSET_BUCKET_SHIFT)
    bitmap_words = with_window_measures(
        bitmap_words,
        ["log_shard"],
        ["word"],
        offset_bucket,
        last_before=lag_value("last"),
    )

    gaps_within_word = transform(
        regexp_extract_all(F.bin("bits"), lit("(0++)1")), length
    )
    gap_before_word = coalesce(col("first") - col("last_before") - 1, lit(0))
    record_count = F.sum(bit_count("bits"))
    return (
        bitmap_words.withColumn(
            "gaps", array_remove(concat(gaps_within_word, array(gap_before_word)), 0)
        )
        .groupBy("log_shard")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("deliveries").alias("deliveries"),
            record_count.alias("records"),
            (F.sum("deliveries") - record_count).alias("redelivered"),
            F.sum(size("gaps")).alias("gaps"),
            (F.max("last") - F.min("first") - record_count + 1).alias(
                "missing_offsets"
            ),
            coalesce(F.max(array_max("gaps")), lit(0)).alias("longest_gap"),
        )
    )


def compute_lateness_profile(clicks: DataFrame) -> DataFrame:
    """Count clicks that arrive early or exceed each lateness threshold, per day and area."""
    delay_ms = col("arrival_ms") - col("ms")
    profile = clicks.groupBy("day", "area").agg(
        count("*").alias("click_count"),
        count_if(delay_ms < 0).alias("early"),
        *[
            count_if(delay_ms > threshold).alias(name)
            for name, threshold in LATENESS_THRESHOLDS_MS.items()
        ],
        F.max(delay_ms).alias("max_delay_ms"),
    )
    return profile.withColumn("day", format_epoch_day("day")).withColumnRenamed(
        "day", "click_date"
    )
