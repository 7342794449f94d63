"""Distributed graph algorithms over links, for components of any size.

Each task processes a partition of at most roughly `EDGES_PER_TASK` edges locally, and joins merge the results.
The number of Spark passes therefore depends on how many partitions a path crosses, not on its length.
"""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from afterclick.operators import graph_steps
from afterclick.operators.reshaping import union_by_name
from afterclick.sources.workspace import checkpoint, materialize

EDGES_PER_TASK = 500_000
# Articles are binned by hash, so bin sizes are uneven. Using smaller bins keeps even the largest near the limit.
BINS_PER_TASK = 4

ROUTE_SCHEMA = "node long, cost long, hops long, goal long, successor long"
GROUP_SCHEMA = "rn long, post_id long, group_id long, group_shares long, group_posts long, group_links long"


def solve_per_article(
    links: DataFrame,
    solve_local: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    solve_distributed: Callable[[DataFrame], DataFrame],
    edges_per_task: int,
) -> DataFrame:
    """Solve a graph problem in which articles are independent of each other.

    Articles that fit in one task are binned together and passed to `solve_local` after a single shuffle. Larger
    articles are passed to `solve_distributed`, which must produce the same result.
    """
    links = checkpoint(links)
    article_sizes = links.groupBy("page_url").count()
    is_large = col("count") > edges_per_task
    num_large_articles, num_small_article_links = article_sizes.agg(
        count_if(is_large), F.sum(when(~is_large, article_sizes["count"]))
    ).first()
    large_articles = article_sizes.where(is_large)

    num_tasks = max(
        math.ceil((num_small_article_links or 0) / edges_per_task),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    bin_id = pmod(xxhash64("page_url"), lit(BINS_PER_TASK * num_tasks))
    small_article_links = (
        links.join(large_articles, "page_url", "left_anti")
        if num_large_articles
        else links
    )
    local_results = small_article_links.groupBy(bin_id).applyInPandas(
        solve_local, schema
    )
    if not num_large_articles:
        return local_results
    return union_by_name(
        local_results,
        solve_distributed(
            checkpoint(links.join(large_articles, "page_url", "left_semi"))
        ),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each endpoint of an edge (`node`, `neighbour`) to a member of its `component`. Self-loops are ignored.

    Each pass contracts every node into a partition-local representative, which removes a constant fraction of
    the nodes, and then recurses on the edges that still connect different representatives.
    """
    canonical_edges = edges.where("node != neighbour").selectExpr(
        "least(node, neighbour) a", "greatest(node, neighbour) b"
    )
    edges = materialize(canonical_edges.distinct())
    schema = edges.toDF("node", "component").schema
    num_partitions = math.ceil(2 * edges.count() / edges_per_task)
    if num_partitions == 0:
        return edges.toDF(*schema.names)

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    partitioned = (
        symmetric_edges.repartitionByRange(num_partitions, "node", "neighbour")
        if num_partitions > 1
        else symmetric_edges.coalesce(1)
    )
    representatives = partitioned.mapInPandas(graph_steps.pick_representatives, schema)
    if num_partitions == 1:
        return representatives

    representatives = checkpoint(
        representatives.groupBy("node").agg(F.min("component").alias("representative"))
    )
    contracted = edges.join(representatives.toDF("a", "node"), "a").join(
        representatives.toDF("b", "neighbour"), "b"
    )
    components = connected_components(contracted, edges_per_task).toDF(
        "representative", "component"
    )
    labelled = representatives.join(components, "representative", "left")
    return checkpoint(
        labelled.select(
            "node", coalesce("component", "representative").alias("component")
        )
    )


def with_components(
    edges: DataFrame,
    left_col: str,
    right_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add the `component` of each edge in a bipartite graph. The component ID is one of its `left_col` values."""
    min_left_ids = checkpoint(
        edges.groupBy(right_col).agg(F.min(left_col).alias("node"))
    )
    joined = edges.join(min_left_ids, right_col)
    components = connected_components(
        joined.select("node", col(left_col).alias("neighbour")), edges_per_task
    )
    labelled = joined.join(components, "node", "left")
    return checkpoint(
        labelled.select(
            *edges.columns, coalesce("component", "node").alias("component")
        )
    )


def conflict_groups(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group links that have a share or post in common, directly or transitively, and compute each group's size."""

    def solve_distributed(large_article_links: DataFrame) -> DataFrame:
        labelled = with_components(
            large_article_links.select("rn", "post_id"), "rn", "post_id", edges_per_task
        )
        groups = labelled.groupBy("component").agg(
            F.min("rn").alias("group_id"),
            count_distinct("rn").alias("group_shares"),
            count_distinct("post_id").alias("group_posts"),
            count("*").alias("group_links"),
        )
        return labelled.join(checkpoint(groups), "component").drop("component")

    links = links.select("page_url", "rn", "post_id")
    return solve_per_article(
        links,
        graph_steps.describe_groups,
        GROUP_SCHEMA,
        solve_distributed,
        edges_per_task,
    )


def find_shortest_paths(arcs: DataFrame, goals: DataFrame) -> DataFrame:
    """Find the lowest-cost path from every node that can reach a goal, breaking ties by fewest hops.

    `arcs` has columns (`slice`, `node`, `successor`, `cost`), where `slice` identifies a partition that fits in
    one task. The graph must have no negative-cost cycles. `goals` has columns (`node`, `cost`): the nodes where a
    path may end, and their terminal costs. Returns each node's `cost`, `hops`, `goal` and next hop `successor`,
    which is null at the end of a path.
    """
    arcs = checkpoint(arcs)
    partition_nodes = checkpoint(
        arcs.select(
            "slice", explode(array("node", "successor")).alias("node")
        ).distinct()
    )
    routes = checkpoint(
        goals.selectExpr(
            "node", "bigint(cost)", "0L hops", "node goal", "bigint(NULL) successor"
        )
    )
    active_partitions = partition_nodes.join(routes, "node")
    while not (
        active_partitions := checkpoint(active_partitions.select("slice").distinct())
    ).isEmpty():
        active_arcs = arcs.join(active_partitions, "slice", "left_semi").groupBy(
            "slice"
        )
        active_routes = (
            partition_nodes.join(active_partitions, "slice", "left_semi")
            .join(routes, "node")
            .withColumnRenamed("slice", "of")
        )
        relaxed = active_arcs.cogroup(active_routes.groupBy("of")).applyInPandas(
            graph_steps.relax_routes, ROUTE_SCHEMA
        )
        improved = checkpoint(relaxed)
        best = F.min(struct("cost", "hops", "goal", "successor")).alias("best")
        routes = materialize(
            routes.union(improved).groupBy("node").agg(best).select("node", "best.*")
        )
        # Each partition has already propagated its own improvements, so only updated nodes that belong to
        # multiple partitions trigger another pass.
        updated_nodes = partition_nodes.join(improved, "node", "left_semi")
        active_partitions = updated_nodes.join(
            updated_nodes.groupBy("node").count().where("count > 1"), "node"
        )
    return routes
