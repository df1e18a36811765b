"""Exact Jaccard self-join on word shingles using the grouped prefix join (Bouros et al., 2012).

1. Documents with the same set size that differ only in shingles unique to them form an equivalence
   class. They are equally similar to any other document, so only one representative member is
   compared. This covers all exact duplicates.
2. Classes with the same prefix and size are merged into a group.
3. Each prefix shingle selects one of its groups as leader, and all groups containing it go into
   that leader's bucket. A cluster of near-duplicates is therefore compared in a few buckets, not
   once per shingle or per pair. Large buckets are split into tiles of bounded size.
4. Each tile applies size and positional filters to group pairs, expands the remaining pairs to
   their members, and verifies those against their shingle sets. It emits link counts and a spanning
   forest, so its output never has more rows than its input, even if every pair matches.
5. Connected components do not need links between already connected members. A large bucket is first
   compared with a few pivots, then only members outside its largest component are compared with
   all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from numbers import Rational

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.functions.names import make_unique_name
from pricehouse.llm.buffers import unpack_binary_column
from pricehouse.llm.components import find_component_roots
from pricehouse.llm.shingles import build_ordered_shingle_sets
from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize

# Per-member overhead, measured in shingles, which also bounds the number of members in a tile.
_MEMBER_WEIGHT = 256
_SHINGLE_BYTES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``.

    The other settings affect only performance. Shingles are counted in blocks of ``block_bytes`` of
    text, a tile compares about twice ``tile_shingles`` shingles, and a bucket that needs multiple
    tiles gets about ``pivots`` pivots.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_bytes: int = 4 << 20
    tile_shingles: int = 1 << 19
    pivots: int = 64

    def __post_init__(self) -> None:
        if self.width < 1 or not (
            isinstance(self.threshold, Rational) and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width must be positive, and threshold a Fraction above 0, at most 1"
            )

    def is_reached(self, overlap, size_sum):
        """Check if two sets meet the threshold, using integer arithmetic on columns or arrays."""
        union_size = size_sum - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest doc_id in the connected component. ``count_links`` adds
    ``n_links``, the number of other documents each one is linked to. This requires verifying every
    link, which is quadratic in the size of a cluster of distinct near-duplicates.

    Null and empty texts have no shingles or links, and long texts are not truncated. The threshold
    is inclusive. Rows with the same id are treated as one document with the maximum text value, and
    rows with a null id are dropped. Empty input returns no rows. Other columns are ignored.
    """
    size = F.col("n_shingles")
    shingle_sets = build_ordered_shingle_sets(
        docs, similarity.width, similarity.threshold, similarity.block_bytes
    )
    shingle_sets, _ = materialize(_with_shingle_digests(shingle_sets), "shingles")
    linkable = shingle_sets.filter(F.isnotnull("class"))
    classes = linkable.groupBy("class", "group", "n_shingles", "n_shared").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies")
    )
    classes, _ = materialize(classes, "classes")
    members = _build_bucket_members(
        _assign_candidate_buckets(linkable), classes, similarity
    )
    compare = partial(_compare_candidates, linkable, similarity)
    verified = (
        compare(members, F.lit(True))
        if count_links
        else _link_candidates(members, compare)
    )

    class_results = (
        classes.select("class", "member", "copies")
        .join(
            verified.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        .join(_find_roots(verified), "member", "left")
    )
    intra_class_links = F.when(
        similarity.is_reached(F.col("n_shared"), 2 * size), F.col("copies") - 1
    )
    n_links = intra_class_links.otherwise(0) + F.coalesce("links", F.lit(0))
    component_id = F.when(n_links > 0, F.coalesce("root", "member")).otherwise(
        F.col("doc_id")
    )
    clustered = join_null_safe(linkable, class_results, ["class"]).select(
        "doc_id", size, component_id.alias("component_id"), n_links.alias("n_links")
    )
    singletons = shingle_sets.filter(F.isnull("class")).select(
        "doc_id", size, "doc_id", F.lit(0)
    )
    return (
        clustered.union(singletons)
        if count_links
        else clustered.union(singletons).drop("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_documents`` component.

    All columns are preserved. Rows with the same id are deduplicated to one with the maximum text
    value. All rows with a null id are kept.
    """
    duplicates = (
        cluster_documents(docs, similarity)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    duplicates, _ = materialize(duplicates, "duplicates")
    row_number_col = make_unique_name("turn", docs.columns)
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    unique_docs = (
        docs.filter(F.isnotnull("doc_id"))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    deduplicated = unique_docs.join(
        duplicates, unique_docs.doc_id == duplicates.doc_id, "left_anti"
    )
    return deduplicated.union(docs.filter(F.isnull("doc_id")))


def _with_shingle_digests(shingle_sets: DataFrame) -> DataFrame:
    """Add digests of the set size with all shared shingles (class) and with the prefix (group)."""

    def digest(shingles: Column) -> Column:
        return F.unhex(
            F.md5(F.concat(F.concat("n_shingles", F.lit(":")).cast("binary"), shingles))
        )

    shared = F.col("shared")
    n_prefix = F.size("prefix")
    columns = {
        "n_shared": (F.octet_length(shared) / _SHINGLE_BYTES).cast("long"),
        "n_prefix": n_prefix,
        "class": digest(shared),
        "group": digest(F.substring(shared, 1, n_prefix * _SHINGLE_BYTES)),
    }
    return shingle_sets.withColumns(columns)


def _assign_candidate_buckets(linkable: DataFrame) -> DataFrame:
    """Assign groups to candidate buckets, returning (leader, group, led) rows.

    ``leader`` is the bucket key, and ``led`` lists the group's prefix positions assigned to it.
    """
    has_multiple_classes = F.min(F.xxhash64("class")) < F.max(F.xxhash64("class"))
    groups = linkable.groupBy("group", "prefix").agg(
        has_multiple_classes.alias("has_several")
    )
    # Choose the group with the longest prefix as leader, since it can cover the most shingles.
    tiebreaker = F.shiftrightunsigned(F.xxhash64("group"), 24)
    priority = F.shiftleft(F.size("prefix").cast("long"), 40) + tiebreaker
    postings = groups.withColumn("standing", priority).select(
        "group",
        "has_several",
        "standing",
        F.posexplode("prefix").alias("position", "shingle"),
    )
    # Members of the same group are compared in the bucket of its first shingle.
    has_candidates = (F.count("*") > 1) | F.bool_or(
        F.col("has_several") & (F.col("position") == 0)
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(F.max("standing").alias("leader"), has_candidates.alias("is_needed"))
        .filter("is_needed")
    )
    return (
        join_null_safe(postings, leaders, ["shingle"])
        .groupBy("leader", "group")
        .agg(F.collect_list("position").alias("led"))
    )


def _member_weight() -> Column:
    return F.col("n_shared") + _MEMBER_WEIGHT


def _build_bucket_members(
    assignments: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each bucket's members. If a bucket fits in one tile, all are flagged ``is_pivot``.

    A member is pruned if its shingles, counted from the first one assigned to the bucket, are too
    few to meet the threshold even against the bucket's smallest set.
    """
    members, _ = materialize(
        join_null_safe(classes.drop("class"), assignments, ["group"]), "seats"
    )
    stride = F.ceil(F.count("*") / similarity.pivots)
    bucket_stats = members.groupBy("leader").agg(
        F.min("n_shingles").alias("smallest"),
        F.when(F.sum(_member_weight()) > similarity.tile_shingles, stride)
        .otherwise(1)
        .alias("stride"),
    )
    max_overlap = F.col("n_shared") - F.array_min("led")
    candidates = (
        join_null_safe(members, bucket_stats, ["leader"])
        .filter(
            similarity.is_reached(max_overlap, F.col("n_shingles") + F.col("smallest"))
        )
        .withColumn("is_pivot", F.pmod(F.xxhash64("leader", "member"), "stride") == 0)
    )
    return materialize(candidates.drop("n_shingles", "smallest", "stride"), "meetings")[
        0
    ]


def _compare_candidates(
    linkable: DataFrame,
    similarity: SimilarityConfig,
    members: DataFrame,
    is_probe: Column,
) -> DataFrame:
    """Compare each bucket's probes with all its members; return (member, root, links) per tile."""

    def count_parts(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _member_weight()).otherwise(0))
            / similarity.tile_shingles
        )

    probe_parts = F.col("probe_parts")
    other_parts = F.col("other_parts")
    member_hash = F.xxhash64("member")
    bucket_stats = members.groupBy("leader").agg(
        count_parts(is_probe).alias("probe_parts"),
        count_parts(~is_probe).alias("other_parts"),
        F.count("*").alias("n_members"),
    )
    part = F.when(is_probe, F.pmod(member_hash, probe_parts)).otherwise(
        probe_parts + F.pmod(member_hash, other_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), probe_parts + F.when(is_probe, other_parts).otherwise(0) - 1
    )
    shingle_sets = linkable.select(
        F.col("doc_id").alias("member"), "n_shingles", "n_prefix", "shared"
    )
    tiles = (
        join_null_safe(
            members,
            bucket_stats.filter("probe_parts > 0 AND n_members > 1"),
            ["leader"],
        )
        .join(shingle_sets, "member")
        .withColumn("part", part)
        .withColumn("met", F.explode(paired_parts))
        .withColumns(
            {"row": F.least("part", "met"), "column": F.greatest("part", "met")}
        )
        .groupBy("leader", "row", "column")
    )
    verified = tiles.applyInArrow(
        lambda tile: _Tile(tile, similarity).summary(),
        "member long, root long, links long",
    )
    return materialize(verified, "links")[0]


def _link_candidates(
    members: DataFrame, compare: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Compare pairs within each bucket, skipping those already connected through pivots."""
    verified = compare(members, F.col("is_pivot"))
    non_pivots = members.filter(~F.col("is_pivot"))
    if not non_pivots.count():
        return verified
    non_pivots = non_pivots.join(_find_roots(verified), "member", "left")
    non_pivots, _ = materialize(
        non_pivots.withColumn("root", F.coalesce("root", "member")), "unsettled"
    )
    largest_component = F.max(F.struct("count", "root")).root.alias("largest")
    largest_per_bucket = (
        non_pivots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(largest_component)
    )
    is_outside_largest = F.col("root") != F.col("largest")
    return verified.union(
        compare(
            join_null_safe(non_pivots, largest_per_bucket, ["leader"]),
            is_outside_largest,
        )
    )


def _find_roots(verified: DataFrame) -> DataFrame:
    """Return (member, root) for linked non-root members. A component's root is its smallest id."""
    forest = verified.filter("root < member").selectExpr(
        "member AS node", "root AS parent"
    )
    return find_component_roots(forest).toDF("member", "root")


class _Tile:
    """A comparison of two parts of a bucket, or one part with itself. Members are sorted by id."""

    def __init__(self, members: pa.Table, similarity: SimilarityConfig) -> None:
        members = members.sort_by("member")
        self.similarity = similarity
        self.led = members["led"]
        (
            self.ids,
            self.copies,
            self.sizes,
            self.n_shared,
            self.n_prefix,
            part,
            row,
            column,
        ) = (
            members[name].to_numpy()
            for name in "member copies n_shingles n_shared n_prefix part row column".split()
        )
        self.is_left = part == row
        self.is_right = part == column
        self.groups = (
            members["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        shingles, bounds = unpack_binary_column(members["shared"], np.uint64)
        distinct, codes = np.unique(shingles, return_inverse=True)
        self.n_codes = len(distinct)
        self.sets = np.split(codes, bounds[1:-1])

    def summary(self) -> pa.Table:
        """Return each linked member's count of matching documents and smallest reachable id."""
        link_counts = np.zeros(len(self.ids), np.int64)
        roots = np.arange(len(self.ids))
        for member, candidates in self._expanded_pairs():
            matches = self._verify(member, candidates)
            link_counts[member] += self.copies[matches].sum()
            link_counts[matches] += self.copies[member]
            if (roots[matches] != roots[member]).any():
                merged_roots = np.append(roots[matches], roots[member])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        columns = {"member": self.ids, "root": self.ids[roots], "links": link_counts}
        return pa.table(
            {name: values[link_counts > 0] for name, values in columns.items()}
        )

    def _group_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left-side group with a mask of its candidate groups.

        A pair passes only in the bucket of its first common shingle, so it is verified only once.
        The shingles from there on must be enough for the required overlap, which also acts as a
        size filter.
        """
        representatives = np.unique(self.groups, return_index=True)[1]
        sizes = self.sizes[representatives]
        n_shared = self.n_shared[representatives]
        lengths = self.n_prefix[representatives]
        prefixes = [
            self.sets[member][:length]
            for member, length in zip(representatives, lengths)
        ]
        shingles = np.concatenate(prefixes)
        starts = lengths.cumsum() - lengths
        positions = np.arange(len(shingles)) - np.repeat(starts, lengths)
        sentinel = lengths.max()
        position_by_code = np.full(self.n_codes, sentinel, np.int64)
        for group in np.unique(self.groups[self.is_left]):
            position_by_code[prefixes[group]] = np.arange(lengths[group])
            first_common = np.minimum.reduceat(
                position_by_code[shingles] << 32 | positions, starts
            )
            position_by_code[prefixes[group]] = sentinel
            left_pos, right_pos = np.divmod(first_common, 1 << 32)
            in_bucket = np.zeros(sentinel + 1, bool)
            in_bucket[self.led[representatives[group]].values.to_numpy()] = True
            max_overlap = np.minimum(n_shared[group] - left_pos, n_shared - right_pos)
            yield group, in_bucket[left_pos] & self.similarity.is_reached(
                max_overlap, sizes[group] + sizes
            )

    def _expanded_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left-side member with the right-side candidates to verify."""
        for group, candidate_mask in self._group_pairs():
            group_candidates = np.flatnonzero(
                candidate_mask[self.groups] & self.is_right
            )
            for member in np.flatnonzero((self.groups == group) & self.is_left):
                candidates = (
                    group_candidates[group_candidates > member]
                    if self.is_right[member]
                    else group_candidates
                )
                if len(candidates):
                    yield member, candidates

    def _verify(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to ``member`` meets the threshold."""
        has_shingle = np.zeros(self.n_codes, bool)
        has_shingle[self.sets[member]] = True
        hits = has_shingle[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        lengths = self.n_shared[candidates]
        overlaps = np.add.reduceat(hits, lengths.cumsum() - lengths, dtype=np.int64)
        size_sums = self.sizes[member] + self.sizes[candidates]
        return candidates[self.similarity.is_reached(overlaps, size_sums)]
