"""Exact, size-aware Jaccard similarity self-join over word shingles.

Applies the algorithm from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(SIGMOD 2018) to set prefixes:

1. Deduplicate identical sets and prune those with too many unique shingles to match any other set.
2. Sort each remaining set by rarity and truncate it to the prefix in which a similar set must share two shingles.
3. Join small sets on the two-element subsets of their prefixes, regardless of shingle frequency. Large sets have
   too many subsets, so scan their shingles' inverted lists instead. A cost model chooses the size boundary.
4. Verify candidate pairs against the full sets.

Shingles are compared by 64-bit hashes and full sets by 128-bit fingerprints.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from playmart.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64
from playmart.llm.blocks import (
    Columns,
    add_computed_columns,
    document_join_condition,
    materialize_and_cleanup,
    compute_and_materialize,
    text_checksum,
)
from playmart.llm.words import TextBuffer, flag_duplicates_within_texts
from playmart.operators.components import connected_components
from playmart.operators.skew import prepare_for_skew_join

# Shuffling one subset costs about as much as scanning this many inverted list entries.
SUBSET_COST = 50
# Cap the size boundary to limit the number of subsets per set.
_MAX_BOUNDARY = 16
# Longer inverted lists are scanned in slices of about this many entries.
_SLICE_ENTRIES = 500

_FINGERPRINT_COLUMNS = ["print_a", "print_b", "size"]


def _build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with per-text offsets."""
    texts = TextBuffer(pc.ascii_lower(column))
    window_starts, hashes = texts.windows(width, keep_short=True)
    is_first = ~flag_duplicates_within_texts(hashes, texts.text_of_word[window_starts])
    return hashes[is_first], np.searchsorted(window_starts[is_first], texts.word_bounds)


def choose_boundary(prefixes: DataFrame) -> int:
    """Return the prefix length up to which enumerating subsets instead of scanning minimizes total cost."""
    length = size("prefix").alias("length")
    saving = col("scan_cost") - SUBSET_COST * length * (length - 1) / 2
    savings_by_length = dict(
        prefixes.filter(length <= _MAX_BOUNDARY)
        .groupBy(length)
        .agg(F.sum(saving))
        .collect()
    )
    cumulative_savings = list(
        accumulate(
            savings_by_length.get(boundary, 0) for boundary in range(_MAX_BOUNDARY + 1)
        )
    )
    return cumulative_savings.index(max(cumulative_savings))


def _with_component(
    rows: DataFrame, components: DataFrame, node_column: str, name: str
) -> DataFrame:
    return rows.join(
        components.toDF(node_column, name), node_column, "left"
    ).withColumn(name, coalesce(name, node_column))


class JaccardJoin:
    """Match documents whose `width`-word shingle sets have a Jaccard similarity of at least `percent` / 100.

    Only ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle; a null text or
    one without words matches nothing. Ids may be null or duplicated, extra columns are ignored, and empty input
    produces empty results. `boundary` overrides the cost model without affecting the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        boundary: int | None = None,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be between 1 and 100 percent"
            )
        self.docs = docs.select("doc_id", "text")
        self.width = width
        self.percent = percent
        self.sketches = materialize_and_cleanup(self._sketches(), "sketches")
        self.classes = materialize_and_cleanup(self._classes(), "classes")
        self.sets = materialize_and_cleanup(
            self._whole_sets(materialize_and_cleanup(self._contenders(), "contenders")),
            "sets",
        )
        prefixes = materialize_and_cleanup(self._prefixes(), "prefixes")
        self.boundary = choose_boundary(prefixes) if boundary is None else boundary
        self.entries = materialize_and_cleanup(self._list_entries(prefixes), "entries")

    def _sketches(self) -> DataFrame:
        """Compute each row's set size, fingerprint and `probes`, the shingles sampled from a fixed hash range.

        The sampling rate is 5/3 of the allowed mismatch fraction, enough to prune most sets that have no match.
        """
        width = self.width
        probe_threshold = min(2**64 - 1, 2**64 * (100 - self.percent) // 60)

        def compute_sketches(column: pa.Array) -> Columns:
            shingles, offsets = _build_shingle_sets(column, width)
            cumulative_sums = [
                np.insert(np.cumsum(hashes), 0, 0)[offsets]
                for hashes in (shingles, mix64(shingles + GOLDEN_RATIO_64))
            ]
            probe_indices = np.flatnonzero(shingles < probe_threshold)
            return {
                "print_a": np.diff(cumulative_sums[0]).view(np.int64),
                "print_b": np.diff(cumulative_sums[1]).view(np.int64),
                "size": np.diff(offsets),
                "probes": to_list_array(
                    shingles[probe_indices].view(np.int64),
                    np.searchsorted(probe_indices, offsets),
                ),
            }

        schema = "print_a long, print_b long, size long, probes array<long>"
        sketches = add_computed_columns(
            self.docs.select("*", text_checksum(self.docs)),
            compute_sketches,
            schema,
            keep_input=False,
        )
        return sketches.withColumn("set_id", monotonically_increasing_id())

    def _classes(self) -> DataFrame:
        """Deduplicate non-empty sets by fingerprint, keeping the row with the smallest id."""
        representative = F.min(
            struct(isnull("doc_id").alias("nameless"), "doc_id", "text_check", "set_id")
        ).alias("first")
        return (
            self.sketches.filter("size > 0")
            .groupBy(_FINGERPRINT_COLUMNS)
            .agg(representative)
            .select(*_FINGERPRINT_COLUMNS, "first.*")
        )

    def _contenders(self) -> DataFrame:
        """Return the distinct sets that can still meet the threshold after excluding probes unique to them."""
        probes = self.sketches.join(self.classes, "set_id", "semi").select(
            "set_id", explode("probes").alias("probe")
        )
        probe_frequencies = probes.groupBy("probe").agg(
            count("*").alias("holders"), F.min("set_id").alias("set_id")
        )
        unique_counts = (
            probe_frequencies.filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        can_match = f"100 * (size - coalesce(own, 0)) >= {self.percent} * size"
        return (
            self.classes.join(unique_counts, "set_id", "left")
            .filter(can_match)
            .select("doc_id", "text_check", "set_id")
        )

    def _whole_sets(self, candidates: DataFrame) -> DataFrame:
        width = self.width

        def compute_full_sets(column: pa.Array) -> Columns:
            shingles, offsets = _build_shingle_sets(column, width)
            return {
                "size": np.diff(offsets),
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }

        # The candidates grow with the corpus, so force a sort-merge join instead of a broadcast.
        matched = self.docs.join(
            candidates.hint("merge"), document_join_condition(self.docs, candidates)
        )
        texts = matched.select("set_id", "text").dropDuplicates(["set_id"])
        return add_computed_columns(
            texts,
            compute_full_sets,
            "size long, shingles array<long>",
            keep_input=False,
        )

    def _prefixes(self) -> DataFrame:
        """Compute each set's prefix of rarest shared shingles and its `rarity` (mean inverse shingle frequency)."""
        postings = self.sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shingle_frequencies = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        shingles_by_rarity = sort_array(
            collect_list(struct("holders", "shingle"))
        ).alias("shared")
        return (
            postings.join(prepare_for_skew_join(shingle_frequencies), "shingle")
            .groupBy("set_id", "size")
            .agg(shingles_by_rarity)
            .selectExpr(
                "*",
                "size(shared) AS n_shared",
                f"(size * {self.percent} + 99) div 100 AS least_overlap",
            )
            .filter("n_shared >= least_overlap")
            .selectExpr(
                "*", "slice(shared, 1, int(n_shared - least_overlap + 2)) AS rarest"
            )
            .selectExpr(
                "* EXCEPT (shared, rarest)",
                "rarest.shingle AS prefix",
                "aggregate(rarest, 0D, (cost, entry) -> cost + entry.holders) AS scan_cost",
                "aggregate(shared, double(size - n_shared), (sum, entry) -> sum + 1 / entry.holders) / size AS rarity",
            )
        )

    def _list_entries(self, prefixes: DataFrame) -> DataFrame:
        """Build the subset and shingle inverted lists, keeping only those that can produce a candidate pair.

        A pair needs at least one `active` entry; small sets appear in the shingle lists only so that large sets can
        find them. `rest` is the set's suffix length from the key's first shingle. `hub` is the list's lowest-rarity set.
        """
        is_small = f"(size(prefix) <= {self.boundary} AND least_overlap >= 2)"
        exploded = prefixes.selectExpr(
            "*", f"{is_small} AS small", "posexplode(prefix) AS (place, shingle)"
        )
        later_shingles = "IF(small, slice(prefix, place + 2, size(prefix)), array())"
        join_keys = f"array_prepend(transform({later_shingles}, other -> xxhash64(shingle, other)), shingle)"
        entries = (
            exploded.selectExpr("*", "n_shared - place AS rest")
            .filter("rest >= least_overlap")
            .selectExpr("*", f"posexplode({join_keys}) AS (subset, key)")
            .selectExpr(
                "key",
                "set_id",
                "size",
                "rarity",
                "rest",
                "subset > 0 OR NOT small AS active",
            )
        )
        list_stats = entries.groupBy("key").agg(
            count("*").alias("members"),
            bool_or("active").alias("scanned"),
            F.min("size").alias("smallest"),
            F.min(struct("rarity", "set_id", "size", "rest")).alias("hub"),
        )
        return entries.join(
            prepare_for_skew_join(list_stats.filter("members > 1 AND scanned")), "key"
        ).drop("rarity", "scanned")

    def _suffices(self, overlap: str, size_a: str, size_b: str) -> Column:
        return expr(
            f"{100 + self.percent} * bigint({overlap}) >= {self.percent} * ({size_a} + {size_b})"
        )

    def _scan(
        self, query_entries: DataFrame, entries: DataFrame, pair_filter: str
    ) -> DataFrame:
        """Join `query_entries` (`a`) to `entries` (`b`) by key and return candidate pairs that pass `pair_filter`."""
        n_slices = f"(members div {_SLICE_ENTRIES} + 1)"
        eligible_entries = query_entries.filter(
            self._suffices("rest", "size", "smallest")
        )
        a = eligible_entries.selectExpr(
            "*", f"explode(sequence(0, {n_slices} - 1)) AS slice"
        ).alias("a")
        b = entries.selectExpr("*", f"pmod(hash(set_id), {n_slices}) AS slice").alias(
            "b"
        )
        can_match = self._suffices("least(a.rest, b.rest)", "a.size", "b.size")
        candidate_pairs = a.join(b, ["key", "slice"]).filter(
            expr(f"(a.active OR b.active) AND {pair_filter}") & can_match
        )
        return candidate_pairs.selectExpr(
            "least(a.set_id, b.set_id)", "greatest(a.set_id, b.set_id)"
        )

    def _verify(self, candidate_pairs: DataFrame) -> DataFrame:
        pairs = candidate_pairs.toDF("a", "b").distinct()
        for side in "ab":
            pairs = pairs.join(
                self.sets.toDF(side, f"size_{side}", f"shingles_{side}"), side
            )
        with_overlap = pairs.selectExpr(
            "*", "size(array_intersect(shingles_a, shingles_b)) AS overlap"
        )
        return with_overlap.filter(self._suffices("overlap", "size_a", "size_b"))

    def links(self) -> DataFrame:
        """Return `doc_a`, `doc_b` and `jaccard` for all similar pairs of distinct sets; see `members` for duplicates."""
        links = self._verify(
            self._scan(self.entries, self.entries, "a.set_id < b.set_id")
        )
        for side in "ab":
            links = links.join(
                self.classes.selectExpr(f"set_id AS {side}", f"doc_id AS id_{side}"),
                side,
            )
        return links.selectExpr(
            "least(id_a, id_b) AS doc_a",
            "greatest(id_a, id_b) AS doc_b",
            "overlap / (size_a + size_b - overlap) AS jaccard",
        )

    def members(self) -> DataFrame:
        """Map each `doc_id` with shingles to the `class_id` that represents its set in `links`."""
        class_ids = self.classes.select(
            *_FINGERPRINT_COLUMNS, col("doc_id").alias("class_id")
        )
        return self.sketches.join(class_ids, _FINGERPRINT_COLUMNS).select(
            "doc_id", "class_id"
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest connected id), `is_first` and `text_check`.

        Each entry is first compared with its list's hub, which connects a cluster of near-duplicates with one edge
        per set. Only entries left outside their hub's component then scan the list, and only for sets in other
        components. This finds every edge between components without generating pairs within a component.
        """
        hub_candidates = self.entries.filter(
            self._suffices("least(rest, hub.rest)", "size", "hub.size")
        )
        hub_edges = self._verify(
            hub_candidates.filter("set_id <> hub.set_id").select("set_id", "hub.set_id")
        )
        clusters = connected_components(
            materialize_and_cleanup(hub_edges.select("a", "b"), "spokes")
        )
        entries = _with_component(
            self.entries.withColumn("hub", col("hub.set_id")),
            clusters,
            "set_id",
            "crowd",
        )
        unmatched_entries = materialize_and_cleanup(
            _with_component(entries, clusters, "hub", "hub_crowd").filter(
                "crowd <> hub_crowd"
            ),
            "strays",
        )
        cross_cluster_edges = self._verify(
            self._scan(unmatched_entries, entries, "a.crowd <> b.crowd")
        )
        components = connected_components(
            clusters.union(
                materialize_and_cleanup(cross_cluster_edges.select("a", "b"), "bridges")
            )
        )

        classes = _with_component(self.classes, components, "set_id", "component")
        representative = F.min(
            struct("nameless", "doc_id", "text_check", "set_id")
        ).alias("first")
        labeled_classes = classes.join(
            prepare_for_skew_join(classes.groupBy("component").agg(representative)),
            "component",
        )
        return self.sketches.join(
            labeled_classes.select(*_FINGERPRINT_COLUMNS, "first"),
            _FINGERPRINT_COLUMNS,
            "left",
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "size = 0 OR set_id = first.set_id AS is_first",
            "text_check",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the smallest id in each `JaccardJoin` component, preserving all columns."""

    def get_representative_keys() -> DataFrame:
        components = JaccardJoin(docs, width, percent).components()
        return components.filter("is_first").select(
            struct("doc_id", "text_check").alias("key")
        )

    representative_keys = compute_and_materialize(
        docs.sparkSession, get_representative_keys, "firsts"
    )
    keyed_docs = docs.select(
        struct("doc_id", text_checksum(docs)).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(representative_keys.hint("merge"), "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
