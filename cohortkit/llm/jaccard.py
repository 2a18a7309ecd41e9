"""An exact Jaccard self-join on word shingles, based on Xiao et al., "Efficient Similarity Joins" (PPJoin+, 2008).

When every set is sorted by ascending shingle frequency, two similar sets must share a shingle in their *prefixes*, so
prefix shingles serve as the join key. The length and positional filters run in the join, and the suffix filter runs
just before verification, which happens once per pair. No step drops a true match or caps the number of candidates.

Duplicate clusters would still make the join quadratic, so it skips pairs that cannot change the connected components:

* Identical sets are deduplicated before the join, so exact duplicates generate no pairs.
* Documents that share a prefix shingle are first paired with one pivot. This links most near duplicates in linear time.
* The full join then pairs only documents that are still in different groups.

Texts are compared by their ASCII-lowercased words, and shingles by a 52-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortkit.functions.columns import ColumnOrName, as_column, explode_records
from cohortkit.llm.components import find_connected_components
from cohortkit.llm.ragged import Ragged
from cohortkit.llm.shingle_sets import build_shingle_sets
from cohortkit.llm.tasks import (
    Batches,
    map_batches,
    materialize_and_clean_up,
    store_step,
)
from cohortkit.operators.joins import join_entities

_SUFFIX_FILTER_DEPTH = 2


class JaccardJoin:
    """Links the rows whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A text with fewer words forms a single shingle, and long texts are never truncated. A null text, or one without
    words, has an empty set and matches nothing. Every row is treated as a document, including rows with a null or
    duplicate ``key``. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
        shingle_words: int = 5,
        threshold: float = 0.8,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "expected shingle_words of at least 1 and a threshold in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        self._rows = build_shingle_sets(
            documents, as_column(key), text, shingle_words, self._threshold
        )
        member_aggs = (
            F.min("node").alias("node"),
            F.min("key").alias("key"),
            count("*").alias("n_rows"),
        )
        set_aggs = first("size").alias("size"), first("shared").alias("shared")
        self._sets = store_step(
            self._rows.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(*member_aggs, *set_aggs)
        )

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``component``, the smallest key in its connected component.

        ``component`` is null only if every key in the component is null.
        """
        prefixes = self._prefixes(self._sets)
        pivot_pairs = store_step(self._verify(self._pairs_with_pivots(prefixes)))
        initial_components = find_connected_components(pivot_pairs.where("linked"))

        grouped_sets = self._sets.join(initial_components, "node", "left").withColumn(
            "group", coalesce("root", "node")
        )
        cross_group_pairs = self._pairs_across_groups(
            self._prefixes(grouped_sets, "group")
        ).join(pivot_pairs, ["a", "b"], "left_anti")
        new_edges = store_step(
            self._verify(cross_group_pairs).where("linked").select("a", "b")
        )
        roots = (
            initial_components
            if new_edges.isEmpty()
            else find_connected_components(new_edges.union(initial_components))
        )

        root = coalesce("root", "node").alias("root")
        sets_with_root = store_step(
            self._sets.join(roots, "node", "left").select("digest", "key", root)
        )
        component_ids = store_step(
            sets_with_root.groupBy("root").agg(F.min("key").alias("component"))
        )
        components_by_digest = store_step(
            sets_with_root.join(component_ids, "root").select("digest", "component")
        )
        return self._for_each_row(components_by_digest, "component", alone=col("key"))

    def links(self) -> DataFrame:
        """Return one row per linked pair of distinct sets: their representatives ``key_a`` and ``key_b``, and their
        ``similarity``. Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        edges = self._all_links
        for side in "ab":
            edges = edges.join(
                self._sets.select(
                    col("node").alias(side), col("key").alias(f"key_{side}")
                ),
                side,
            )
        return edges.select("key_a", "key_b", "similarity")

    def members(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``representative``, the smallest key with an identical set."""
        representatives = self._sets.select(
            "digest", col("key").alias("representative")
        )
        return self._for_each_row(representatives, "representative", alone=col("key"))

    def link_counts(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``n_links``, the number of other rows it is linked to.

        Exact duplicates are counted without being paired, so this costs the same as ``links`` and shares its cache.
        """
        a, b = col("a"), col("b")
        symmetric_edges = self._all_links.select(
            explode_records([{"node": a, "other": b}, {"node": b, "other": a}])
        )
        weighted_edges = symmetric_edges.join(
            self._sets.select(col("node").alias("other"), "n_rows"), "other"
        )
        neighbour_counts = weighted_edges.groupBy("node").agg(
            F.sum("n_rows").alias("n_others")
        )
        n_links = (col("n_rows") - 1 + zeroifnull("n_others")).alias("n_links")
        counts_by_digest = store_step(
            self._sets.join(neighbour_counts, "node", "left").select("digest", n_links)
        )
        return self._for_each_row(counts_by_digest, "n_links", alone=lit(0))

    @cached_property
    def _all_links(self) -> DataFrame:
        prefixes = self._prefixes(self._sets.withColumn("group", col("node")), "group")
        return store_step(
            self._verify(self._pairs_across_groups(prefixes)).where("linked")
        )

    def _for_each_row(
        self, by_digest: DataFrame, col_name: str, alone: Column
    ) -> DataFrame:
        """Join ``col_name`` onto each row by digest. Rows with too few shared shingles to link default to ``alone``."""
        rows = self._rows.select("key", col("size").alias("n_shingles"), "digest")
        unlinked = rows.where(col("digest").isNull()).withColumn(col_name, alone)
        return (
            join_entities(rows.where(col("digest").isNotNull()), by_digest, "digest")
            .unionByName(unlinked)
            .drop("digest")
        )

    def _prefixes(self, sets: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode each prefix to one row per ``token``. ``rest`` counts the set's tokens from that one to the end."""
        n_shared, (p, q) = F.size("shared"), self._threshold.as_integer_ratio()
        prefix = F.slice(
            "shared", 1, (n_shared - _ceil_div(p * col("size"), q) + 1).cast("int")
        )
        tokens = sets.select(
            "node",
            "size",
            *passthrough_cols,
            n_shared.alias("n"),
            prefix.alias("prefix"),
        )
        tokens = tokens.select("*", posexplode("prefix").alias("place", "token"))
        return tokens.select(
            "token",
            "node",
            "size",
            *passthrough_cols,
            (col("n") - col("place")).alias("rest"),
        )

    def _needed(self, size: ColumnOrName, other_size: ColumnOrName) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
        p, q = self._threshold.as_integer_ratio()
        return _ceil_div(p * (as_column(size) + as_column(other_size)), p + q)

    def _short(self, prefixes: DataFrame) -> DataFrame:
        """Filter to the shorter indexing prefix, which is sufficient for the smaller set of a pair."""
        return prefixes.where(col("rest") >= self._needed("size", "size"))

    def _passes_filters(self) -> Column:
        """Build the length and positional filters. Both sets need enough tokens from their first common token on."""
        p, q = self._threshold.as_integer_ratio()
        passes_length_filter = q * least("size", "other_size") >= p * greatest(
            "size", "other_size"
        )
        return passes_length_filter & (
            least("rest", "other_rest") >= self._needed("size", "other_size")
        )

    def _pairs_with_pivots(self, prefixes: DataFrame) -> DataFrame:
        """Pair each token's sets with a pivot: the set with the token at the earliest relative position.

        Among near duplicates, that set has the fewest edits.
        """
        relative_position = (col("size") - col("rest")) / col("size")
        other_cols = (
            col(name).alias(f"other_{name}") for name in ("node", "size", "rest")
        )
        pivot_agg = F.min(
            struct(relative_position.alias("lateness"), *other_cols)
        ).alias("pivot")
        pivots = (
            self._short(prefixes)
            .groupBy("token")
            .agg(pivot_agg)
            .select("token", "pivot.*")
            .drop("lateness")
        )
        return self._distinct_pairs(prefixes.join(store_step(pivots), "token"))

    def _pairs_across_groups(self, prefixes: DataFrame) -> DataFrame:
        """Generate all cross-group candidate pairs. Sets are first joined to one row per token, group and size, so no
        task enumerates the pairs within a group, or the members of a group that the filters have pruned.
        """
        short_prefixes = self._short(prefixes)
        other_prefixes = short_prefixes.select(
            "token",
            *(
                col(name).alias(f"other_{name}")
                for name in short_prefixes.drop("token").columns
            ),
        )
        bucket_keys = ["token", "other_group", "other_size"]
        buckets = store_step(
            other_prefixes.groupBy(*bucket_keys).agg(
                F.max("other_rest").alias("other_rest")
            )
        )
        is_cross_group = col("group") != col("other_group")
        is_larger = struct("size", "group") > struct("other_size", "other_group")
        candidates = prefixes.join(buckets, "token").where(
            is_cross_group & is_larger & self._passes_filters()
        )
        return self._distinct_pairs(
            store_step(candidates.drop("other_rest")).join(other_prefixes, bucket_keys)
        )

    def _distinct_pairs(self, candidates: DataFrame) -> DataFrame:
        """Filter and deduplicate candidate pairs, keeping the smallest ``token`` on which each pair passed."""
        filtered = candidates.where(
            (col("node") != col("other_node")) & self._passes_filters()
        )
        pair_keys = least("node", "other_node").alias("a"), greatest(
            "node", "other_node"
        ).alias("b")
        return filtered.groupBy(*pair_keys).agg(F.min("token").alias("token"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify each candidate pair, returning a ``linked`` flag and the ``similarity`` (null if not linked)."""
        for side in "ab":
            sets = self._sets.select("node", "size", "shared").toDF(
                side, f"size_{side}", f"shared_{side}"
            )
            pairs = pairs.join(sets, side)
        min_overlap = self._needed("size_a", "size_b")
        total_size = col("size_a") + col("size_b")
        inputs = pairs.select(
            "a",
            "b",
            total_size.alias("total"),
            min_overlap.alias("needed"),
            "token",
            "shared_a",
            "shared_b",
        )
        return map_batches(
            inputs,
            _verify_candidate_pairs,
            "a bigint, b bigint, linked boolean, similarity double",
        )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep one row per ``JaccardJoin`` component, with all columns unchanged.

    The row with the smallest key is kept. Null keys sort last, and ties are broken by a hash of the text. Texts without
    words are all kept, except that rows with the same key and text are deduplicated.
    """
    composite_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    )

    def find_keys_to_keep() -> DataFrame:
        components = JaccardJoin(
            documents, composite_key, text, shingle_words, threshold
        ).components()
        return components.where(col("key") == col("component")).select("key").distinct()

    keys_to_keep = materialize_and_clean_up(documents.sparkSession, find_keys_to_keep)
    rows = documents.select(
        composite_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def overlap_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return the suffix filter's upper bound on the overlap of two ascending arrays, using a few binary searches.

    Both arrays are split at the same value. On each side, the overlap cannot exceed the length of the shorter part.
    """
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    found = int(split < len(left) and left[split] == right[middle])
    head_bound = overlap_bound(left[:split], right[:middle], depth - 1)
    return (
        head_bound
        + found
        + overlap_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )


def _verify_candidate_pairs(batches: Batches) -> Batches:
    for pairs in batches:
        overlaps = np.fromiter(_compute_overlaps(pairs), np.int64)
        is_linked = overlaps >= pairs["needed"].to_numpy()
        similarity = pa.array(
            overlaps / (pairs["total"].to_numpy() - overlaps), mask=~is_linked
        )
        yield pa.record_batch(
            {
                "a": pairs["a"],
                "b": pairs["b"],
                "linked": is_linked,
                "similarity": similarity,
            }
        )


def _compute_overlaps(pairs: pa.RecordBatch) -> Iterator[int]:
    """Yield each pair's intersection size, or 0 if the suffix filter prunes the pair."""
    list_columns = pairs["shared_a"], pairs["shared_b"]
    left_sets, right_sets = (
        Ragged(column.values.to_numpy(), column.offsets.to_numpy())
        for column in list_columns
    )
    for row, (token, min_overlap) in enumerate(
        zip(pairs["token"].to_pylist(), pairs["needed"].to_pylist())
    ):
        left, right = left_sets[row], right_sets[row]
        i = left.searchsorted(token)
        j = right.searchsorted(token)
        passes_suffix_filter = (
            min(i, j) + overlap_bound(left[i:], right[j:]) >= min_overlap
        )
        yield (
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
            if passes_suffix_filter
            else 0
        )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))
