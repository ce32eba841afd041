"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

A *window* is the first ``length`` bytes of a suffix, and it repeats if another suffix starts with
the same bytes. Suffixes are partitioned so that equal windows always land in the same shard:

1. A window's *anchor* (minimizer) is the smallest hash among its substrings of a fixed shorter
   length. Consecutive windows with the same anchor are grouped into a *segment*.
2. Anchors that occur only once cannot produce a repeat and are filtered out. Identical segments are
   shuffled once, with a count, so even a passage in a third of all documents is not a hot key.
3. Each shard of anchors sorts its suffixes with the difference-cover algorithm and compares
   adjacent ones. The results apply to every occurrence of the segment.

A skewed anchor with too many distinct segments for one shard is repartitioned by longer substrings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    map_groups,
    sizes_to_offsets,
    concat_ranges,
    with_row_udf_columns,
)
from shoptrail.llm.corpus import document_key, sanitised_text
from shoptrail.llm.hashing import substring_hashes, window_minima
from shoptrail.llm.staging import staging
from shoptrail.llm.suffix_array import build_suffix_array
from shoptrail.workspace import Store, materialise_sized

MAX_LENGTH = 4096
_WINDOWS_PER_CHUNK = 1 << 16


def find_repeated_spans(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Add each text's repeated ``spans`` and the ``kept_bytes`` outside them.

    A byte of the UTF-8 text is in a span if it is covered by a substring of ``length`` bytes that
    also occurs elsewhere, in the same row or another. Every occurrence counts, including the first,
    so duplicate rows are fully covered. Spans are maximal, sorted, and given as ``start`` and
    exclusive ``end``. Null text is treated as empty, and texts under ``length`` bytes have no spans.
    ``shard_bytes`` controls the suffix array size and does not affect the result. Existing ``spans``
    and ``kept_bytes`` columns are overwritten.
    """
    return with_row_udf_columns(
        _with_spans(docs, length, shard_bytes),
        lambda data, spans: (b"".join(_iter_bytes_outside_spans(data, spans)),),
        "kept_bytes binary",
        sanitised_text().cast("binary"),
        col("spans"),
    )


def drop_repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated spans (see ``find_repeated_spans``) from ``text`` without adding columns.

    A multi-byte character split by a span boundary is also removed. Documents left blank by the
    removal are dropped; those without spans are returned unchanged, even if null or blank.
    """
    texts = _with_spans(
        docs.select("doc_id", "text", struct("*").alias("document")), length
    )
    has_spans = size("spans") > 0
    deduplicated = with_row_udf_columns(
        texts,
        lambda data, spans: (
            "".join(
                str(chunk, errors="ignore")
                for chunk in _iter_bytes_outside_spans(data, spans)
            ),
        ),
        "rest string",
        when(has_spans, sanitised_text()).otherwise("").cast("binary"),
        col("spans"),
    )
    text = when(has_spans, col("rest")).otherwise(col("text"))
    return (
        deduplicated.filter(~has_spans | col("rest").rlike(r"\S"))
        .select(col("document").withField("text", text).alias("document"))
        .select("document.*")
    )


def _iter_bytes_outside_spans(data: bytes, spans: list[dict]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield data[position : span["start"]]
        position = span["end"]
    yield data[position:]


def _with_spans(docs: DataFrame, length: int, shard_bytes: int = 1 << 17) -> DataFrame:
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between 1 and {MAX_LENGTH}")
    texts = docs.select(
        document_key(),
        sanitised_text().cast("binary").alias("data"),
        lit(1).alias("copies"),
    )
    with staging(docs.sparkSession) as store:
        runs = _find_repeated_windows(
            texts, length, (length + 1) // 2, shard_bytes, store
        )
        spans = materialise_sized(_merge_spans(runs, length))
    keyed_docs = docs.select(document_key(), struct("*").alias("document"))
    document = col("document").withField("spans", coalesce("spans", array()))
    return (
        keyed_docs.join(spans, "key", "left")
        .select(document.alias("document"))
        .select("document.*")
    )


def _merge_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge each text's runs of windows into maximal byte ranges."""

    def merge_intervals(starts: list[int], ends: list[int]) -> tuple:
        starts, ends = np.sort(starts), np.sort(ends)
        gaps = starts[1:] > ends[:-1]
        return (list(zip(starts[np.append(True, gaps)], ends[np.append(gaps, True)])),)

    endpoints = runs.groupBy("key").agg(
        collect_set("start").alias("starts"),
        collect_set(col("start") + col("windows") + (length - 1)).alias("ends"),
    )
    schema = "spans array<struct<start: int, end: int>>"
    merged = with_row_udf_columns(
        endpoints, merge_intervals, schema, col("starts"), col("ends")
    )
    return merged.select("key", "spans")


def _find_repeated_windows(
    texts: DataFrame, length: int, reach: int, shard_bytes: int, store: Store
) -> DataFrame:
    """Return runs of repeated windows as ``key``, ``start`` offset and number of ``windows``.

    ``texts`` has ``key``, ``data`` and the number of ``copies`` that each row represents. Each anchor
    is chosen from ``reach`` substrings, and a segment contains at most ``reach`` windows.
    """
    occurrences = _find_candidate_occurrences(texts, length, reach, store)
    segments = store(_deduplicate_segments(occurrences, texts, length))
    anchor_sizes = segments.groupBy("key.anchor").agg(
        F.sum(F.length("data")).alias("load")
    )
    total_bytes, max_anchor_bytes = (
        anchor_sizes.agg(F.sum("load"), F.max("load")).fillna(0).first()
    )

    # When reach is 1, the anchor hashes the entire window, so it cannot be split any further.
    if max_anchor_bytes <= shard_bytes or reach == 1:
        runs = _find_repeats_by_suffix_array(
            segments, length, total_bytes // shard_bytes + 1
        )
    else:
        skewed_anchors = store(anchor_sizes.filter(col("load") > shard_bytes))
        regular_segments, skewed_segments = (
            segments.join(skewed_anchors, col("key.anchor") == col("anchor"), join_type)
            for join_type in ("left_anti", "left_semi")
        )
        runs = _find_repeats_by_suffix_array(
            regular_segments, length, total_bytes // shard_bytes + 1
        ).union(
            _find_repeated_windows(
                store(skewed_segments), length, max(1, reach // 5), shard_bytes, store
            )
        )

    runs = store(runs).toDF("segment", "offset", "windows")
    return (
        occurrences.drop("windows")
        .join(runs, "segment")
        .select("key", (col("start") + col("offset")).alias("start"), "windows")
    )


def _find_candidate_occurrences(
    texts: DataFrame, length: int, reach: int, store: Store
) -> DataFrame:
    """Return the occurrences of each ``segment`` whose anchor appears more than once."""
    segmented = with_row_udf_columns(
        texts,
        partial(_split_into_segments, length=length, reach=reach),
        "start array<int>, windows array<int>, anchor array<long>, digest array<long>",
        col("data"),
    )
    exploded_segments = inline(arrays_zip("start", "windows", "anchor", "digest"))
    with staging(texts.sparkSession) as temp_store:
        occurrences = temp_store(segmented.select("key", "copies", exploded_segments))
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum("copies").alias("count")
        )
        repeated_anchors = temp_store(
            anchor_counts.filter("count > 1").select("anchor")
        )
        return store(
            occurrences.join(repeated_anchors, "anchor", "left_semi").select(
                struct("anchor", "digest").alias("segment"),
                "key",
                "start",
                "windows",
                "copies",
            )
        )


def _split_into_segments(data: bytes, length: int, reach: int) -> tuple:
    """Return the start offset, window count, anchor and digest of each segment in a text."""
    chunk_results = []
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + length - 1]
        hashes = substring_hashes(chunk, length - reach + 1).view(np.int64)
        anchors = window_minima(hashes, reach)
        # A segment also ends when its anchor's substring leaves the window. In periodic text the
        # next segment has the same anchor, so a nearby repeat still counts the anchor twice.
        is_segment_end = (anchors[:-1] != anchors[1:]) | (
            anchors[:-1] == hashes[: len(anchors) - 1]
        )
        bounds = np.flatnonzero(np.concatenate([[True], is_segment_end, [True]]))
        bounds_list = bounds.tolist()
        digests = b"".join(
            [
                xxhash.xxh3_64_digest(chunk[start : end + length - 1])
                for start, end in zip(bounds_list, bounds_list[1:])
            ]
        )
        starts = bounds[:-1].astype(np.int32)
        window_counts = np.diff(bounds).astype(np.int32)
        chunk_results.append(
            (
                starts + offset,
                window_counts,
                anchors[starts],
                np.frombuffer(digests, np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*chunk_results))) or ([], [], [], [])


def _deduplicate_segments(
    occurrences: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return one text row per distinct segment, using the bytes of its first occurrence."""
    first_occurrences = occurrences.groupBy("segment").agg(
        F.min(struct("key", "start", "windows")).alias("first"),
        F.sum("copies").alias("copies"),
    )
    segments_by_text = first_occurrences.groupBy("first.key").agg(
        collect_list(struct("segment", "first.start", "first.windows", "copies")).alias(
            "parts"
        )
    )
    segment_data = substring("data", col("start") + 1, col("windows") + (length - 1))
    return (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
        .select("data", inline("parts"))
        .select(col("segment").alias("key"), segment_data.alias("data"), "copies")
    )


def _find_repeats_by_suffix_array(
    segments: DataFrame, length: int, num_shards: int
) -> DataFrame:
    sharded = segments.withColumn(
        "shard", pmod(xxhash64("key.anchor"), lit(num_shards))
    )
    return map_groups(
        sharded.groupBy("shard"),
        partial(_find_repeats_in_shard, length=length),
        "key struct<anchor: long, digest: long>, start int, windows int",
    )


def _find_repeats_in_shard(segments: pa.Table, length: int) -> dict:
    """Return runs of windows that match a neighbour in suffix order or lie in a duplicated segment."""
    texts = segments["data"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    offsets = sizes_to_offsets(sizes + 1)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    symbols = data.astype(np.int64) + 1
    # A unique sentinel after each segment stops comparisons at the segment boundary.
    symbols[offsets[1:] - 1] = 257 + np.arange(len(texts))

    window_counts = sizes - length + 1
    copies = np.zeros(len(data), np.int64)
    copies[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        segments["copies"].to_numpy(), window_counts
    )
    order = build_suffix_array(symbols)
    order = order[copies[order] > 0]
    prefixes = sliding_window_view(data, length)[order]
    matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)

    is_repeated = np.zeros(len(data), bool)
    is_repeated[order] = (
        np.append(matches_next, False)
        | np.append(False, matches_next)
        | (copies[order] > 1)
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    return {
        "key": segments["key"].take(segment_indices),
        "start": run_starts - offsets[segment_indices],
        "windows": run_ends - run_starts,
    }
