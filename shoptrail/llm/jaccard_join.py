"""Exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

The global n-gram order is range-partitioned into roughly balanced fragments, and every set is split
at the same boundaries. Partial overlaps are computed per fragment and summed per pair.

Prefix, positional and signature filters prune pairs that cannot reach the threshold: a candidate
pair must share one of its rarest n-grams, early enough in both sets, and have similar signatures.
None of these filters produces false negatives. N-grams are compared by 57-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.batches import build_list_array, with_batch_udf_columns
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.corpus import (
    document_key,
    filter_documents_by_key,
    key_order,
    sanitised_text,
)
from shoptrail.llm.shingles import SIGNATURE_WORDS, build_ordered_shingle_sets
from shoptrail.llm.staging import staging
from shoptrail.workspace import Store, materialise_sized


@dataclass(frozen=True)
class JoinPartitioning:
    """Partitioning settings for the join. They affect performance only, never the result."""

    fragments: int = 8
    block_bytes: int = 4 << 20
    tile_rows: int = 1024
    first_wave: int = 8
    wave_growth: int = 64


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    partitioning: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Two documents match if their sets of ``width``-word n-grams have a Jaccard similarity of at
    least ``threshold`` (inclusive). Returns one row per input row: ``key``, ``doc_id``,
    ``n_shingles``, the cluster's smallest id as ``component_id``, and an ``is_first`` flag marking
    the cluster's first document.

    Null texts and texts without words match nothing. Duplicate rows get identical results. Null ids
    sort last, so ``component_id`` is null only if the cluster has no other id.
    """
    with staging(docs.sparkSession) as store:
        join = _PrefixFilterJoin(docs, width, threshold, partitioning, store)
        members = join.members.join(join.components(), "node", "left")
        is_empty = col("size") == 0
        cluster_key = struct(coalesce("component", "node"), when(is_empty, col("key")))
        members = store(members.select("key", "size", cluster_key.alias("group")))
        first_keys = members.groupBy("group").agg(
            min_by("key", key_order()).alias("first")
        )
        return materialise_sized(
            members.join(store(first_keys), "group").select(
                "key",
                "key.doc_id",
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                (col("key") == col("first")).alias("is_first"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    partitioning: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Return the edges of the similarity graph as ``doc_id``, ``other_id`` and ``jaccard``.

    Exact duplicates are not expanded into all pairs: the first is paired with each of the others
    and represents them in pairs with different texts. Every such pair is listed once, so a large
    cluster produces a large result; ``cluster_near_duplicates`` avoids enumerating the pairs.
    """
    with staging(docs.sparkSession) as store:
        join = _PrefixFilterJoin(docs, width, threshold, partitioning, store)
        members = join.members.filter("size > 0").distinct()
        first_keys = store(
            members.groupBy("node").agg(min_by("key", key_order()).alias("first"))
        )
        exact_duplicates = members.join(first_keys, "node").filter("key != first")
        edges = (
            join.links()
            .join(first_keys.toDF("a", "one"), "a")
            .join(first_keys.toDF("b", "two"), "b")
        )
        pair_ids = array_sort(array("one.doc_id", "two.doc_id"))
        return materialise_sized(
            edges.select(
                pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id"), "jaccard"
            ).union(exact_duplicates.select("first.doc_id", "key.doc_id", lit(1.0)))
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate cluster: its first document, with all columns."""
    return filter_documents_by_key(
        docs, cluster_near_duplicates(docs, width, threshold).filter("is_first")
    )


class _PrefixFilterJoin:
    """Prefix-filtered self-join over ordered n-gram sets, with one ``node`` per distinct text.

    An n-gram's *bucket* consists of the nodes that have it in their prefix (their rarest n-grams).
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        partitioning: JoinPartitioning,
        store: Store,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        self._layout, self._store = partitioning, store

        node = substring(unhex(sha2(sanitised_text(), 256)), 1, 16).alias("node")
        doc_nodes = store(
            docs.select(document_key(), node, octet_length("text").alias("bytes"))
        )
        total_bytes = doc_nodes.agg(F.sum("bytes")).first()[0] or 0
        texts = docs.select(node, sanitised_text().alias("text"))
        num_blocks = total_bytes // partitioning.block_bytes + 1
        shingle_sets = store(
            build_ordered_shingle_sets(texts, width, self._threshold, num_blocks)
        )
        self.members = doc_nodes.join(shingle_sets, "node").select(
            "key", "node", "size"
        )
        self._sets = shingle_sets.filter(size("shared") > 0)
        self._segments = self._cut_into_fragments()

    def links(self) -> DataFrame:
        """Return every matching pair of nodes ``a`` and ``b``, with its ``jaccard`` similarity."""
        entries = self._open_buckets(self._prefixes())
        return self._verified(self._candidates(entries, col("members")))

    def components(self) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one edge.

        Bucket members are compared with a sample of the bucket's nodes that grows each iteration
        until it covers the bucket. Already connected nodes are not compared again, so the first
        iteration resolves a cluster of near duplicates at a cost linear in its size.
        """
        entries = self._prefixes()
        sample_size = self._layout.first_wave
        components = entries.select("node", "component").limit(0)
        while not (entries := self._open_buckets(entries)).isEmpty():
            edges = self._store(
                self._verified(self._candidates(entries, lit(sample_size)))
            )
            if not edges.isEmpty():
                components = find_connected_components(
                    edges.select("a", "b").union(components), self._store
                )
            entries = (
                entries.filter(col("members") > sample_size)
                .drop("component", "members", "largest")
                .join(components, "node", "left")
                .withColumn("component", coalesce("component", "node"))
            )
            sample_size *= self._layout.wave_growth
        return components

    def _prefixes(self) -> DataFrame:
        """Return one row per set and prefix ``gram``, which could be the first shared with a match.

        ``rest`` counts the set's n-grams from this one on, an upper bound on such a pair's overlap.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        entries = self._sets.select(
            "node",
            col("node").alias("component"),
            "size",
            "signature",
            size("shared").alias("listed"),
            posexplode(prefix).alias("position", "gram"),
        )
        return entries.withColumn("rest", col("listed") - col("position")).drop(
            "position"
        )

    def _open_buckets(self, entries: DataFrame) -> DataFrame:
        """Keep multi-component buckets, adding the ``members`` count and ``largest`` component."""
        largest_component = F.max(struct("count", "component")).alias("top")
        buckets = (
            entries.groupBy("gram", "component")
            .count()
            .groupBy("gram")
            .agg(F.sum("count").alias("members"), largest_component)
            .filter("top.count < members")
            .select("gram", "members", col("top.component").alias("largest"))
        )
        return self._store(entries.join(self._store(buckets), "gram"))

    def _candidates(self, entries: DataFrame, sample_size: Column) -> DataFrame:
        """Pair nodes outside a bucket's largest component with about ``sample_size`` bucket nodes.

        To limit skew, large buckets are split into bounded-size tiles, each with its own join key.
        """
        sample_size = least(sample_size, "members")
        row_tiles, column_tiles = (
            ceil(n / self._layout.tile_rows) for n in (col("members"), sample_size)
        )

        def hash_to_tile(num_tiles: Column) -> Column:
            return pmod(F.hash("node"), num_tiles)

        def explode_tiles(num_tiles: Column) -> Column:
            return explode(sequence(lit(0), num_tiles - 1))

        entry = struct("node", "component", "size", "listed", "rest", "signature")
        uniform_hash = shiftrightunsigned(xxhash64("node"), 32) / 2.0**32
        probe_entries = entries.filter("component != largest").select(
            "gram",
            hash_to_tile(row_tiles).alias("row"),
            explode_tiles(column_tiles).alias("column"),
            entry.alias("x"),
        )
        sampled_entries = entries.filter(
            uniform_hash * col("members") < sample_size
        ).select(
            "gram",
            explode_tiles(row_tiles).alias("row"),
            hash_to_tile(column_tiles).alias("column"),
            entry.alias("y"),
        )

        hamming_distance = sum(
            bit_count(col("x.signature")[word].bitwiseXOR(col("y.signature")[word]))
            for word in range(SIGNATURE_WORDS)
        )
        total_size, total_shared = (
            col("x")[name] + col("y")[name] for name in ("size", "listed")
        )
        return (
            probe_entries.join(sampled_entries, ["gram", "row", "column"])
            .filter(self._is_enough(least("x.rest", "y.rest"), total_size))
            .filter(self._is_enough((total_shared - hamming_distance) / 2, total_size))
            .filter("x.component != y.component")
            .select(
                least("x.node", "y.node").alias("a"),
                greatest("x.node", "y.node").alias("b"),
                total_size.alias("sizes"),
            )
            .distinct()
        )

    def _cut_into_fragments(self) -> DataFrame:
        """Split each set into ``grams`` per ``fragment``, at quantiles of the ranks in use."""
        sampled_gram = get("shared", pmod(F.hash("node"), size("shared"))).alias("gram")
        probabilities = [
            i / self._layout.fragments for i in range(1, self._layout.fragments)
        ]
        quantiles = self._sets.select(sampled_gram).approxQuantile(
            "gram", probabilities, 0.01
        )
        pivots = np.array(quantiles, np.int64)
        num_fragments = len(quantiles) + 1

        def split_sets(sets: pa.ListArray) -> pa.StructArray:
            grams = sets.flatten().to_numpy()
            segment_ids = (
                sets.value_parent_indices().to_numpy() * num_fragments
                + pivots.searchsorted(grams)
            )
            segments = build_list_array(
                grams, np.bincount(segment_ids, minlength=len(sets) * num_fragments)
            )
            segments_per_set = build_list_array(
                segments, np.full(len(sets), num_fragments)
            )
            return pa.StructArray.from_arrays([segments_per_set], ["segments"])

        sets = with_batch_udf_columns(
            self._sets, split_sets, "segments array<array<long>>", col("shared")
        )
        segments = sets.select(
            "node", posexplode("segments").alias("fragment", "grams")
        )
        return self._store(segments.filter(size("grams") > 0))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep pairs meeting the threshold."""

        def get_segments(side: str) -> DataFrame:
            return self._segments.toDF(side, "fragment", f"grams_{side}")

        overlap = col("overlap")
        total_size = col("sizes")
        return (
            pairs.join(get_segments("a"), "a")
            .join(get_segments("b"), ["b", "fragment"])
            .groupBy("a", "b", "sizes")
            .agg(F.sum(size(array_intersect("grams_a", "grams_b"))).alias("overlap"))
            .filter(self._is_enough(overlap, total_size))
            .select("a", "b", (overlap / (total_size - overlap)).alias("jaccard"))
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed size."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )
