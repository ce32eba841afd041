"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a distributed sort assigns each distinct block its dense
rank as an id (the ``name`` column). Adjacent ids are then paired and ranked the same way, level by
level, until each text has a single content id. Blocks are compared byte by byte, so two texts get
the same id if and only if they are equal.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import (
    KEY_TYPE,
    document_key,
    filter_documents_by_key,
    key_order,
    sanitised_text,
)
from shoptrail.llm.staging import setting, staging
from shoptrail.workspace import Store, materialise_sized

_WHITE_SPACE = "\t\n\v\f\r "
_RANGE_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_SAMPLE_BYTES = 128 << 20


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: its ``key`` and ``doc_id``, the group's content id (``identity``)
    and ``group_size``, the id of the retained row (``keep_id``), whether this row is ``kept``, and
    the ``text_sha256`` of the text without whitespace.

    The row with the most characters is kept, with ties broken by smallest id, nulls last. Null and
    blank texts form one group. Identical rows are all counted, and at most one of them is kept.
    """
    spark = docs_df.sparkSession
    sample_size = _sample_size_per_partition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), block_bytes
    )
    with staging(spark) as store, setting(
        spark, _RANGE_SAMPLE_SIZE_CONF, str(sample_size)
    ):
        metadata_df = store(
            docs_df.select(
                document_key(),
                monotonically_increasing_id().alias("row"),
                length(sanitised_text()).alias("characters"),
                sha2(_text_without_whitespace(), 256).alias("text_sha256"),
            )
        )
        metadata_df = store(
            metadata_df.join(
                _compute_content_ids(_split_into_blocks(docs_df, block_bytes), store),
                "key",
            )
        )
        precedence = struct(-col("characters"), key_order(), "row", "key.doc_id")
        groups_df = metadata_df.groupBy("identity").agg(
            count("*").alias("group_size"), F.min(precedence).alias("winner")
        )
        return materialise_sized(
            metadata_df.join(store(groups_df), "identity").select(
                "key",
                "key.doc_id",
                col("winner.doc_id").alias("keep_id"),
                "group_size",
                (col("row") == col("winner.row")).alias("kept"),
                "text_sha256",
                "identity",
            )
        )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_documents_by_key(
        docs_df, find_exact_duplicates(docs_df).filter("kept")
    )


def _sample_size_per_partition(num_partitions: int, block_bytes: int) -> int:
    """Return how many blocks per partition Spark may sample to choose range boundaries.

    Spark collects three times this many on the driver, and blocks are much larger than typical sort
    keys. The boundaries only affect load balancing, not the assigned ids.
    """
    return max(1, min(10, _SAMPLE_BYTES // (3 * num_partitions * block_bytes)))


def _text_without_whitespace() -> Column:
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), _WHITE_SPACE, sanitised_text()
    )
    return stripped.cast("binary")


def _split_into_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into blocks (``symbol``) with a ``position`` from 0 to ``last``.

    An empty text produces one block.
    """
    texts_df = docs_df.select(document_key(), _text_without_whitespace().alias("data"))
    last_position = expr(f"(length(data) - 1) div {block_bytes}").cast("int")
    positions = explode(sequence(lit(0), last_position)).alias("position")
    block = substring("data", col("position") * block_bytes + 1, block_bytes)
    return texts_df.select("*", positions).select(
        "key", "position", last_position.alias("last"), block.alias("symbol")
    )


def _compute_content_ids(symbols_df: DataFrame, store: Store) -> DataFrame:
    """Compute the content id (``identity``) of each ``key``. Ids are never reused across levels."""
    finished_dfs, next_id = [], 0
    while True:
        ids_df, next_id = _rank_symbols(symbols_df, next_id, store)
        finished_dfs.append(
            ids_df.filter("last = 0").select("key", col("name").alias("identity"))
        )
        pending_df = ids_df.filter("last > 0")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, finished_dfs).distinct()
        symbols_df = _pair_adjacent_symbols(pending_df)


def _pair_adjacent_symbols(ids_df: DataFrame) -> DataFrame:
    parent_cols = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    pair = concat_ws(",", left, right).cast("binary")
    return ids_df.groupBy("key", *parent_cols).agg(pair.alias("symbol"))


def _rank_symbols(
    symbols_df: DataFrame, start_id: int, store: Store
) -> tuple[DataFrame, int]:
    """Assign dense-rank ids starting at ``start_id``, and return them with the next unused id.

    Salting avoids skew by letting a frequent symbol span many range partitions. Each partition
    ranks its symbols locally and reports its minimum and maximum, which is enough to compute the
    global offsets.
    """
    salt = xxhash64("key", "position", spark_partition_id())
    ranked_df = store(
        symbols_df.withColumn("salt", salt)
        .repartitionByRange("symbol", "salt")
        .drop("salt")
        .sortWithinPartitions("symbol")
        .mapInArrow(
            _rank_partition,
            f"key {KEY_TYPE}, position int, last int, rank long, edge binary",
        )
        .withColumn("range", spark_partition_id())
    )
    bounds_df = (
        ranked_df.filter(col("edge").isNotNull())
        .groupBy("range")
        .agg(F.min("edge"), F.max("edge"), F.max("rank"))
    )
    offsets = {}
    next_id = start_id
    prev_max_symbol = None
    for partition_id, min_symbol, max_symbol, max_rank in sorted(bounds_df.collect()):
        offsets[partition_id] = (
            next_id - 1 if min_symbol == prev_max_symbol else next_id
        )
        next_id = offsets[partition_id] + max_rank + 1
        prev_max_symbol = max_symbol

    columns = [pa.array(offsets, pa.int32()), pa.array(offsets.values(), pa.int64())]
    offsets_df = symbols_df.sparkSession.createDataFrame(
        pa.table(columns, names=["range", "base"])
    )
    ids_df = ranked_df.join(broadcast(offsets_df), "range").select(
        "key", "position", "last", (col("base") + col("rank")).alias("name")
    )
    return ids_df, next_id


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace sorted symbols with dense ranks, keeping each batch's first and last as ``edge``."""
    prev_rank, prev_symbol = -1, None
    for batch in batches:
        symbols = batch["symbol"]
        is_new = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(zero_copy_only=False)
        ranks = prev_rank + np.cumsum(
            np.append(symbols[0].as_py() != prev_symbol, is_new)
        )
        prev_rank = ranks[-1]
        prev_symbol = symbols[-1].as_py()
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[[0, -1]] = True
        ranked_batch = batch.drop_columns("symbol").append_column(
            "rank", pa.array(ranks)
        )
        yield ranked_batch.append_column("edge", pc.if_else(is_boundary, symbols, None))
