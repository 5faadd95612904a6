"""Cluster similar items into connected components without enumerating all pairs in a component.

Items are candidate pairs if they share a blocking key (*block*), such as a rare n-gram. A million
near-duplicates share their blocks, but a linear number of edges is enough to connect them. Each
item is therefore first compared only with its block's head, the highest-priority member. After
that, only pairs still in different groups are compared, which preserves connectivity. The
implementation is pure Spark SQL.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.frames import Materializer, broadcast_if_small
from lineflow.operators.components import connected_components
from lineflow.operators.joins import lookup

# Target members per slice of a block. Slices are smaller when the join itself verifies pairs.
SLICE_MEMBERS, TESTED_SLICE_MEMBERS = 512, 128

CandidateFilter = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]


class PairPrefilter(NamedTuple):
    """A pair filter with no false negatives, evaluated on a small ``summary`` of ``items``."""

    items: DataFrame
    summary: Column
    passes: CandidateFilter


def cluster_similar_nodes(
    entries: DataFrame,
    is_candidate: CandidateFilter,
    verify_pairs: PairVerifier,
    store: Materializer,
    prefilter: PairPrefilter | None = None,
) -> DataFrame:
    """Return each ``node`` that has at least one edge, with its connected ``component``.

    ``entries`` has one row per ``block`` and ``node``, a ``priority`` that is highest for the node
    most likely to match the others, and any additional columns. Two nodes have an edge if a pair of
    their entries shares a block and passes ``is_candidate`` (which receives them as structs), and
    ``verify_pairs`` keeps their (``node``, ``other``) row. Both checks must be symmetric. Each pair
    is verified at most once.

    ``prefilter`` is applied in the join condition for blocks that span several groups, so rejected
    pairs are never materialized.
    """

    def passes_filters(left: Column, right: Column) -> Column:
        return is_candidate(left, right) & (
            prefilter.passes(left, right) if prefilter else True
        )

    members, checked_pairs, groups = _cluster_by_block_heads(
        entries, is_candidate, verify_pairs, store
    )
    members = _materialize(_get_mixed_block_members(members, groups, store), store)
    if members.isEmpty():
        return groups
    if prefilter:
        nodes = broadcast_if_small(members.select("node").distinct())
        items = lookup(prefilter.items, nodes, ["node"], "left_semi")
        summaries = store(items.select("node", prefilter.summary.alias("summary")))
        members = members.join(summaries, "node")
        members = members.withColumn("entry", F.struct("entry.*", "summary")).drop(
            "summary"
        )
    new_pairs = _generate_cross_group_pairs(members, SLICE_MEMBERS, passes_filters)
    new_pairs = _materialize(
        new_pairs.join(checked_pairs, ["node", "other"], "left_anti"), store
    )
    return (
        groups
        if new_pairs.isEmpty()
        else _merge_groups(groups, verify_pairs(new_pairs), store)
    )


def cluster_by_predicate(
    entries: DataFrame,
    is_candidate: CandidateFilter,
    items: DataFrame,
    is_similar: CandidateFilter,
    store: Materializer,
) -> DataFrame:
    """Cluster like ``cluster_similar_nodes``, using a column predicate on two rows of ``items``.

    Dissimilar items that share a block, such as lines with common boilerplate, must still be
    compared pairwise, which takes quadratic time. The comparison runs in the slice join condition,
    and only in a pair's smallest shared block key, so each item is shuffled once per slice and the
    join outputs only edges.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_items = join_pair_items(pairs, items, store)
        return pair_items.filter(is_similar(F.col("left"), F.col("right"))).select(
            "node", "other"
        )

    def is_match(left: Column, right: Column) -> Column:
        in_min_shared_block = (
            F.array_min(F.array_intersect(left.blocks, right.blocks)) >= left.block
        )
        return is_candidate(left, right) & F.when(
            in_min_shared_block, is_similar(left["item"], right["item"])
        )

    members, _, groups = _cluster_by_block_heads(
        entries, is_candidate, verify_pairs, store
    )
    members = _materialize(_get_mixed_block_members(members, groups, store), store)
    if members.isEmpty():
        return groups
    items_with_blocks = (
        _filter_items_by_nodes(items, members.select("node"))
        .select("node", F.struct("*").alias("item"))
        .join(
            members.groupBy("node").agg(F.collect_set("block").alias("blocks")), "node"
        )
    )
    entry = F.struct("entry.*", "item", "blocks")
    members = store(
        members.join(items_with_blocks, "node")
        .withColumn("entry", entry)
        .drop("item", "blocks")
    )
    return _merge_groups(
        groups,
        _generate_cross_group_pairs(members, TESTED_SLICE_MEMBERS, is_match),
        store,
    )


def _materialize(df: DataFrame, store: Materializer) -> DataFrame:
    return store(df.hint("rebalance"))


def _cluster_by_block_heads(
    entries: DataFrame,
    is_candidate: CandidateFilter,
    verify_pairs: PairVerifier,
    store: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members of shared blocks, the member-head pairs checked, and their components."""
    shared_blocks = _materialize(
        entries.groupBy("block").count().filter("count > 1"), store
    )
    members = entries.select("block", "node", F.struct(*entries.columns).alias("entry"))
    members = _materialize(
        lookup(members, broadcast_if_small(shared_blocks), ["block"], "inner"), store
    )

    head = F.max_by("entry", F.struct("entry.priority", "node")).alias("head")
    with_heads = lookup(members, members.groupBy("block").agg(head), ["block"], "inner")
    with_heads = with_heads.filter(is_candidate(F.col("entry"), F.col("head")))
    head_pairs = _materialize(
        _select_distinct_pairs(with_heads, "entry", "head"), store
    )
    return (
        members,
        head_pairs,
        _materialize(
            connected_components(verify_pairs(head_pairs).hint("rebalance")), store
        ),
    )


def _merge_groups(
    groups: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    edges = edges.unionByName(groups.withColumnRenamed("component", "other"))
    return _materialize(connected_components(edges.hint("rebalance")), store)


def _get_mixed_block_members(
    members: DataFrame, groups: DataFrame, store: Materializer
) -> DataFrame:
    """Return members of multi-group blocks, with their ``group`` and the block's ``largest``."""
    members = lookup(members.filter("count > 2"), broadcast_if_small(groups), ["node"])
    members = members.selectExpr(
        "* EXCEPT (component)", "nvl(component, node) AS group"
    )
    group_sizes = members.groupBy("block", "group").count()
    mixed_blocks = group_sizes.groupBy("block").agg(
        F.max_by("group", "count").alias("largest"), F.count("*").alias("groups")
    )
    mixed_blocks = broadcast_if_small(
        _materialize(mixed_blocks.filter("groups > 1"), store)
    )
    return lookup(members, mixed_blocks, ["block"], "inner")


def _generate_cross_group_pairs(
    members: DataFrame, slice_size: int, pair_filter: CandidateFilter
) -> DataFrame:
    """Generate pairs by joining members outside a block's largest group to each of its slices."""
    members = members.withColumn("slices", F.ceil(F.col("count") / slice_size))
    minority_members = members.filter("group != largest").selectExpr(
        "block AS outside_block",
        "entry AS outsider",
        "group AS outside_group",
        "explode(sequence(0, slices - 1)) AS outside_slice",
    )
    same_slice = F.expr("block = outside_block AND slice = outside_slice")
    should_compare = F.expr("group = largest OR group < outside_group")
    joined = members.withColumn(
        "slice", F.pmod(F.xxhash64("entry.node"), "slices")
    ).join(
        minority_members.hint("merge"),
        same_slice & should_compare & pair_filter(F.col("entry"), F.col("outsider")),
    )
    return _select_distinct_pairs(joined, "entry", "outsider")


def _select_distinct_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    nodes = F.col(left).node, F.col(right).node
    return (
        df.filter(nodes[0] != nodes[1])
        .select(F.least(*nodes).alias("node"), F.greatest(*nodes).alias("other"))
        .distinct()
    )


def join_pair_items(
    pairs: DataFrame, items: DataFrame, store: Materializer
) -> DataFrame:
    """Join ``items`` on each pair's ``node`` and ``other``, as structs ``left`` and ``right``.

    Before the joins, ``items`` is filtered to the nodes that occur in a pair and deduplicated.
    """
    items = store(
        _filter_items_by_nodes(
            items, pairs.select(F.explode(F.array("node", "other")).alias("node"))
        )
    )
    items = items.select("node", F.struct("*")).hint("merge")
    pairs = pairs.join(items.toDF("node", "left"), "node")
    return pairs.join(items.toDF("other", "right"), "other")


def _filter_items_by_nodes(items: DataFrame, nodes: DataFrame) -> DataFrame:
    matched_items = lookup(
        items, broadcast_if_small(nodes.distinct()), ["node"], "left_semi"
    )
    return matched_items.dropDuplicates(["node"])
