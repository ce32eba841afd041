"""Best-fit packing of tokenised documents into training sequences (Ding et al., 2024).

Documents are split into chunks only if they exceed the sequence length. Only chunk lengths, not
tokens, are hash-partitioned into shards of bounded size, and each shard is packed independently.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm import bins
from shoptrail.llm.batches import (
    arrow_schema,
    map_groups,
    sizes_to_offsets,
    with_batch_udf_columns,
)
from shoptrail.llm.corpus import sanitised_text
from shoptrail.llm.token_ids import TextEncoder
from shoptrail.workspace import materialise_sized

_PIECES_SCHEMA = (
    "pieces array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"
)
# Encode large batches, since the fraction of distinct words drops as the batch size grows.
_SLICE_BYTES = 12 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of at most ``capacity`` ids.

    ``tokenizer`` is the content of a ``tokenizers`` file. Returns ``doc_id``, the chunk index
    ``piece``, its ``start`` in the document, its ``length``, its ``ids`` and ``ids_crc32``, the
    checksum of the ids as little-endian 32-bit integers. A null or empty text yields one chunk
    containing only ``end_id``. Duplicate rows each produce their own chunks.
    """
    encoder = TextEncoder(tokenizer)
    result_type = pa.struct(arrow_schema(_PIECES_SCHEMA))

    def split_into_chunks(encoded: pa.ListScalar) -> tuple:
        ids = np.append(encoded.values, end_id).astype("<i4")
        chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        return (
            [(start, len(chunk), zlib.crc32(chunk), chunk) for start, chunk in chunks],
        )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            list(map(split_into_chunks, encoder.encode(texts))), result_type
        )

    return (
        with_batch_udf_columns(
            docs,
            encode_batch,
            _PIECES_SCHEMA,
            sanitised_text(),
            slice_bytes=_SLICE_BYTES,
        )
        .select("doc_id", posexplode("pieces").alias("piece", "content"))
        .select("doc_id", "piece", "content.*")
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_rows: int = 1 << 15
) -> DataFrame:
    """Bin-pack chunks, adding each row's ``sequence_id`` and its ``offset`` in that sequence.

    Rows need a ``length`` from 1 to ``capacity``; all other rows get nulls. Sequences have no gaps,
    and sharding adds at most about one extra sequence per ``shard_rows`` rows. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    indexed_chunks = materialise_sized(
        chunks.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    num_shards = indexed_chunks.count() // shard_rows + 1
    lengths = indexed_chunks.select(
        "row", "piece.length", pmod(xxhash64("row"), lit(num_shards)).alias("shard")
    )
    assignments = map_groups(
        lengths.filter(col("length").between(1, capacity)).groupBy("shard"),
        partial(_pack_shard, capacity=capacity),
        "row long, sequence_id long, offset long",
    )
    chunk = col("piece")
    for col_name in ("sequence_id", "offset"):
        chunk = chunk.withField(col_name, col(col_name))
    return (
        indexed_chunks.join(assignments, "row", "left")
        .select(chunk.alias("piece"))
        .select("piece.*")
    )


def build_packed_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> dict:
    """Bin-pack a shard's chunk lengths, then assign each slot to a row of the same length."""
    shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
    sequences = bins.pack_bins(shard["length"].to_pylist(), capacity)
    lengths = np.concatenate(sequences)
    chunk_counts = np.array([len(sequence) for sequence in sequences])
    sequence_indices = np.repeat(np.arange(len(sequences)), chunk_counts)
    starts = sizes_to_offsets(lengths)
    offsets = starts[:-1] - starts[sizes_to_offsets(chunk_counts)[sequence_indices]]
    length_order = np.argsort(lengths, kind="stable")
    return {
        "row": shard["row"],
        "sequence_id": shard["shard"][0].as_py() << 32 | sequence_indices[length_order],
        "offset": offsets[length_order],
    }
