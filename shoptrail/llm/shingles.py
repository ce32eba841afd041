"""Word n-gram (shingle) sets, sorted in a global order that puts rare n-grams first.

Texts are hash-partitioned into blocks of bounded size. Each block sends its distinct n-grams and
their counts, packed as binary, to the tasks that own their hash ranges, and receives their
corpus-wide frequencies. A frequent n-gram therefore costs one entry per block, not one per document.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shoptrail.llm.batches import (
    arrow_schema,
    build_list_array,
    map_groups,
    sizes_to_offsets,
)
from shoptrail.llm.hashing import window_hashes

SIGNATURE_WORDS = 4

# A rank packs the n-gram's log frequency into the high bits, above this many bits of its hash.
_HASH_BITS = 57
_SHINGLE_SETS_SCHEMA = (
    "node binary, size long, shared array<long>, signature array<long>"
)


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, num_blocks: int
) -> DataFrame:
    """Return one row per ``node`` (the ID of a ``text``) with the ``size`` of its shingle set.

    ``shared`` lists the ranks of the n-grams that also occur in other texts, in ascending order. It
    is empty if there are too few to reach ``threshold`` with any other set. Each listed n-gram flips
    one bit of ``signature``, so the Hamming distance between two signatures is a lower bound on the
    size of their lists' symmetric difference.
    """
    partitioned = (
        texts.mapInArrow(_deduplicate_within_batches, texts.schema)
        .withColumn("block", pmod(xxhash64("node"), lit(num_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "node"])
    )
    counts = map_groups(
        partitioned.groupBy("block"),
        partial(_count_block_ngrams, width=width, parts=num_blocks),
        "block long, part long, grams binary, counts binary",
    )
    log_freqs = map_groups(
        counts.groupBy("part"),
        _aggregate_ngram_counts,
        "block long, part long, levels binary",
    )
    schema = arrow_schema(_SHINGLE_SETS_SCHEMA)

    def sort_shingles(block: pa.Table, freq_table: pa.Table) -> pa.Table:
        return pa.table(
            _sort_block_shingles(block, freq_table, width, threshold), schema=schema
        )

    return (
        partitioned.groupBy("block")
        .cogroup(log_freqs.groupBy("block"))
        .applyInArrow(sort_shingles, _SHINGLE_SETS_SCHEMA)
    )


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words yields a single n-gram, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_digests = b"".join(
        map(xxhash.xxh3_64_digest, words.dictionary.to_numpy(False))
    )
    word_hashes = np.frombuffer(vocab_digests, np.uint64)[words.indices.to_numpy()]
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ngram_hashes = window_hashes(word_hashes, width)

    def get_distinct_hashes(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return window_hashes(word_hashes[start:end], end - start)
        sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(map(get_distinct_hashes, offsets, offsets[1:]))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch to avoid shuffling large numbers of duplicates."""
    for batch in batches:
        nodes = batch["node"]
        yield batch.take(pc.index_in(nodes.unique(), nodes))


def _count_block_ngrams(block: pa.Table, width: int, parts: int) -> dict:
    """Count a block's n-grams and partition the counts by hash range.

    Only 32 bits of each hash are shuffled. N-grams that collide within a range are counted together.
    This moves them later in the sort order for every text equally, so results are unaffected.
    """
    shingle_sets = hash_shingles(block["text"].combine_chunks(), width)
    ngrams, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    partition_ids = ((ngrams >> 32) * np.uint64(parts) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    return {
        "block": np.full(len(starts), block["block"][0].as_py()),
        "part": partition_ids[starts],
        "grams": _pack_binary(ngrams.astype(np.uint32), starts),
        "counts": _pack_binary(counts.astype(np.uint32), starts),
    }


def _aggregate_ngram_counts(part: pa.Table) -> dict:
    """Return the corpus-wide log2 frequencies of each block's n-grams; 0 marks a unique n-gram."""
    _, ngram_indices = np.unique(
        _unpack_binary(part["grams"], np.uint32), return_inverse=True
    )
    totals = np.bincount(ngram_indices, _unpack_binary(part["counts"], np.uint32))
    starts = sizes_to_offsets(pc.binary_length(part["grams"]).to_numpy() // 4)[:-1]
    log_freqs = np.log2(totals).astype(np.uint8)[ngram_indices]
    return {
        "block": part["block"],
        "part": part["part"],
        "levels": _pack_binary(log_freqs, starts),
    }


def _sort_block_shingles(
    block: pa.Table, freq_table: pa.Table, width: int, threshold: Fraction
) -> dict:
    shingle_sets = hash_shingles(block["text"].combine_chunks(), width)
    sizes = np.array([len(ngrams) for ngrams in shingle_sets])
    ngrams = np.concatenate(shingle_sets)
    text_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    _, ngram_indices = np.unique(ngrams, return_inverse=True)
    log_freqs = _unpack_binary(freq_table.sort_by("part")["levels"], np.uint8)[
        ngram_indices
    ]

    shared_counts = np.bincount(
        text_indices[log_freqs > 0], minlength=len(shingle_sets)
    )
    can_reach_threshold = (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    keep_mask = (log_freqs > 0) & can_reach_threshold[text_indices]
    hashes = (ngrams[keep_mask] >> 64 - _HASH_BITS).astype(np.int64)
    text_indices = text_indices[keep_mask]
    ranks = log_freqs[keep_mask].astype(np.int64) << _HASH_BITS | hashes

    signatures = np.zeros((len(shingle_sets), SIGNATURE_WORDS), np.int64)
    np.bitwise_xor.at(
        signatures, (text_indices, (hashes >> 6) % SIGNATURE_WORDS), 1 << (hashes & 63)
    )
    return {
        "node": block["node"],
        "size": sizes,
        "shared": build_list_array(
            ranks[np.lexsort([ranks, text_indices])],
            shared_counts * can_reach_threshold,
        ),
        "signature": build_list_array(
            signatures.ravel(), np.full(len(shingle_sets), SIGNATURE_WORDS)
        ),
    }


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
