"""Connected components for clustering transitively linked rows.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating
large-star and small-star steps reduce each component to a star rooted at its minimum node, in a
number of iterations logarithmic in its size. Before each iteration, edges with nearby node IDs are
merged locally within their partition. Linked records usually arrive close together, so this local
merge alone resolves nearly all components.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from rowproof.operators.skew import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    join_lookup,
    with_group_aggregates,
)
from rowproof.operators.tally import union_and_sum
from rowproof.sources.scratch import materialize


def assign_clusters(memberships: DataFrame) -> DataFrame:
    """Merge overlapping groups and return each row's ``cluster_id`` (minimum row ID) and ``cluster_size``.

    ``memberships`` has two columns: a row ID and the minimum row ID of a group containing that row.
    Groups can be any size, but each row is expected to belong to only a few. Components are computed
    over groups, so the individual rows of a large group are not involved in the iterations.
    """
    id_col, group_col = memberships.columns
    anchored = materialize(
        memberships.withColumn(
            "anchor", F.min(group_col).over(Window.partitionBy(id_col))
        ).distinct()
    )
    row_anchors = anchored.where(col(group_col) == col("anchor")).drop(group_col)
    components = find_connected_components(anchored.select(group_col, "anchor")).toDF(
        "anchor", "cluster_id"
    )
    anchors = row_anchors.groupBy("anchor").count().join(components, "anchor", "left")
    anchors = anchors.withColumn("cluster_id", coalesce("cluster_id", "anchor"))
    cluster_lookup = with_group_aggregates(
        anchors, ["cluster_id"], "anchor", {"cluster_size": F.sum("count")}
    )
    cluster_lookup = cluster_lookup.select(
        "anchor", "cluster_id", coalesce("cluster_size", "count").alias("cluster_size")
    )
    return join_lookup(row_anchors, cluster_lookup, ["anchor"]).drop("anchor")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) of a two-column edge list to its component's minimum node (``low``)."""
    edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = materialize(
        _merge_local_components(edges.where(col("high") != col("low")).distinct())
    )
    while True:
        converged, hot_keys = _check_convergence_and_skew(edges)
        if converged:
            return edges
        edges = materialize(
            _merge_local_components(_small_star(_large_star(edges, hot_keys)))
        )


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a lower one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], hot=hot_keys)
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], "low", {"lowest": F.min("low")}
    )
    high = when(col("low") > col("lowest"), col("low")).otherwise(col("high"))
    return edges_with_min.select(
        high.alias("high"), coalesce("lowest", "low").alias("low")
    ).distinct()


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, list[int]]:
    """Return whether the graph has converged, and the hashes of the hot keys in ``low``.

    The graph has converged when every node with a lower neighbour has no other neighbours. Both results
    come from a single degree count, which avoids a separate sampling job in each iteration.
    """
    endpoints = [
        edges.select(col(side).alias("node"), lit(1).alias(f"as_{side}"))
        for side in ("high", "low")
    ]
    degrees = union_and_sum(endpoints, ["node"])
    is_unconverged = (col("as_high") > 0) & (col("as_high") + col("as_low") > 1)
    is_hot_key = col("as_low") >= HOT_KEY_ROWS
    # Emit a null per unconverged node and a hash per hot key. The nulls are grouped into one row, which sorts first.
    flags = array_compact(
        array(when(is_unconverged, lit(False)), when(is_hot_key, lit(True)))
    )
    flagged_rows = (
        degrees.where(is_unconverged | is_hot_key)
        .withColumn("as_hub", explode(flags))
        .groupBy(when(col("as_hub"), xxhash64("node")).alias("hub"))
        .agg(F.max("as_low").alias("degree"))
        .orderBy(isnotnull("hub"), desc("degree"))
        .take(MAX_HOT_KEYS + 1)
    )
    hot_keys = [row.hub for row in flagged_rows if row.hub is not None]
    return len(hot_keys) == len(flagged_rows), hot_keys


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Range-partition the edges and reduce the components within each Arrow batch to star graphs."""

    def to_stars(batches):
        for batch in batches:
            nodes, endpoints = np.unique(batch.to_numpy(), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            root = np.arange(len(nodes))
            while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
                # Union-find: attach each edge's higher root to its lower root, then apply path compression.
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while (root != root[root]).any():
                    root = root[root]
            stars = pd.DataFrame({"high": nodes, "low": nodes[root]})
            yield stars[stars["high"] != stars["low"]]

    sorted_edges = edges.repartitionByRange("high", "low").sortWithinPartitions(
        "high", "low"
    )
    return sorted_edges.mapInPandas(to_stars, "high BIGINT, low BIGINT").distinct()
