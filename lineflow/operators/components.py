"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators.joins import BROADCAST_ROWS, lookup
from lineflow.session import materialize

_LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``node``, ``other``) with its ``component``.

    Each iteration contracts every node into the lowest-hash node in its neighbourhood. A hash seed
    is used for two iterations, enough to fully contract a star. Reseeding then shrinks the graph by
    a constant fraction even along a chain, so the iteration count is roughly logarithmic in the
    size of the largest component. A component's ID is one of its nodes. Nodes that have only
    self-loops are omitted.
    """
    edges = materialize(edges.filter("node != other"))
    contractions = []
    while num_edges := edges.count():
        seed = F.lit(len(contractions) // 2)
        num_partitions = ceil(num_edges / _LINKS_PER_TASK)
        node_is_lower = F.xxhash64(seed, "node") < F.xxhash64(seed, "other")
        edges = edges.coalesce(num_partitions)
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.when(node_is_lower, F.col("node"))
            .otherwise(F.col("other"))
            .alias("lower"),
        )
        representative = F.min_by("lower", F.xxhash64(seed, "lower")).alias("component")
        mapping = materialize(
            endpoints.groupBy(F.col("end").alias("node"))
            .agg(representative)
            .coalesce(num_partitions)
        )
        contractions.append((mapping, can_broadcast := 2 * num_edges <= BROADCAST_ROWS))
        edges = _relabel(
            _relabel(edges, "node", mapping, can_broadcast),
            "other",
            mapping,
            can_broadcast,
        )
        edges = materialize(
            edges.filter("node != other").distinct().coalesce(num_partitions)
        )

    labels, can_broadcast = (
        contractions.pop()
        if contractions
        else (edges.selectExpr("node", "other AS component"), True)
    )
    for mapping, can_broadcast_mapping in reversed(contractions):
        labels = _relabel(mapping, "component", labels, can_broadcast)
        can_broadcast = can_broadcast_mapping
    return labels


def _relabel(
    df: DataFrame, col_name: str, labels: DataFrame, can_broadcast: bool
) -> DataFrame:
    labels = labels.selectExpr(f"node AS {col_name}", "component AS _label")
    joined = lookup(df, F.broadcast(labels) if can_broadcast else labels, [col_name])
    return joined.withColumn(col_name, F.coalesce("_label", col_name)).drop("_label")
