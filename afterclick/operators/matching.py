"""Resolve conflicts between links that have the same share or post.

All functions take the output of `link` under a cost model. Scores are compared as integer hundredths.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    get,
    lead,
    lit,
    max_by,
    min_by,
    rint,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from afterclick.concurrency import run_concurrently
from afterclick.functions.numbers import trunc_div
from afterclick.operators import graph_steps
from afterclick.operators.graphs import (
    EDGES_PER_TASK,
    find_shortest_paths,
    solve_per_article,
)
from afterclick.operators.ordering import add_row_index, add_running_totals
from afterclick.operators.reshaping import union_by_name
from afterclick.sources.workspace import checkpoint, materialize

LINK_COLUMNS = ["page_url", "post_id", "rn", "t_intent_time", "match_score"]
OPPOSITE_ID_COLUMN = {"rn": "post_id", "post_id": "rn"}


def score_cents(score_col: str = "match_score") -> Column:
    return rint(100 * col(score_col)).cast("long").alias("score_cents")


def best_share_per_post(links: DataFrame) -> DataFrame:
    """Return each post's best link, link count and runner-up score.

    Links are ranked by highest score, then shortest delay, then smallest `rn`. They are pre-aggregated to one row
    per post and score, which keeps the collected list small for posts with many links.
    """
    score_groups = links.groupBy("post_id", score_cents()).agg(
        count("*").alias("links"),
        F.min(struct("t_intent_time", "rn", "match_score")).alias("first"),
    )
    ranked = sort_array(
        collect_list(struct("score_cents", "links", "first")), asc=False
    )
    best = get("ranked", 0)
    second = get("ranked", 1)
    runner_up = when(best["links"] > 1, best).otherwise(second)
    return (
        score_groups.groupBy("post_id")
        .agg(ranked.alias("ranked"), F.sum("links").alias("links"))
        .select(
            "post_id",
            *(
                best["first"][field].alias(field)
                for field in ("rn", "t_intent_time", "match_score")
            ),
            "links",
            runner_up["first"]["match_score"].alias("runner_up_score"),
        )
    )


def greedy_one_to_one(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a greedy one-to-one matching, highest score first. Ties are broken by delay, `rn` and `post_id`."""
    uncontested, links = _split_by_conflict(
        links.select(*LINK_COLUMNS, "post_time", score_cents())
    )
    fallback = partial(_match_greedy_distributed, edges_per_task=edges_per_task)
    matched = solve_per_article(
        links, graph_steps.keep_first_claims, links.schema, fallback, edges_per_task
    )
    return union_by_name(uncontested, matched).select(LINK_COLUMNS)


def optimal_one_to_one(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the one-to-one matching of shares and posts with the maximum total score."""
    uncontested, links = _split_by_conflict(
        links.select(*LINK_COLUMNS, "post_time", score_cents()).where("score_cents > 0")
    )
    links = links.selectExpr(
        "*", "0L AS price", "false AS held", "false AS taken", "true AS waiting"
    )
    fallback = partial(_match_optimal_distributed, edges_per_task=edges_per_task)
    matched = solve_per_article(
        links, graph_steps.place_waiting_posts, links.schema, fallback, edges_per_task
    )
    return union_by_name(uncontested, matched).select(LINK_COLUMNS)


def _split_by_conflict(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split links into (uncontested, contested). A link needs no solver if its share and post have no other link."""
    flagged = links = checkpoint(links)

    def count_conflicts(id_col: str) -> DataFrame:
        counts = links.groupBy(id_col).agg(count("*").alias(f"{id_col}_links"))
        return materialize(counts.where(f"{id_col}_links > 1"))

    for counts in run_concurrently(
        links.sparkSession,
        *(partial(count_conflicts, id_col) for id_col in OPPOSITE_ID_COLUMN),
    ):
        flagged = flagged.join(counts, counts.columns[0], "left")
    flagged = checkpoint(
        flagged.selectExpr(
            *links.columns, "nvl(rn_links, post_id_links) IS NULL AS alone"
        )
    )
    return flagged.where("alone").drop("alone"), flagged.where("NOT alone").drop(
        "alone"
    )


def _match_tied_blocks(links: DataFrame, level: Column, isolated: bool) -> DataFrame:
    """Match the k-th share with the k-th post in each block of tied records.

    A block is a complete bipartite subgraph whose links all have the same `level`. Any other links of its records
    must be at higher levels or, with `isolated`, must not exist. The slice-based solver would resolve such a block
    only a few records per pass.
    """
    edges = tied = links.select(*OPPOSITE_ID_COLUMN, level.alias("level"))
    for id_col, other_id_col in OPPOSITE_ID_COLUMN.items():
        tie_aggs = count("*").alias(f"{id_col}_ties"), F.min(other_id_col).alias(
            f"first_{other_id_col}"
        )
        levels = edges.groupBy(id_col, "level").agg(*tie_aggs)
        best = levels.groupBy(id_col).agg(
            F.min(struct(*levels.columns[1:])).alias("best"), count("*").alias("n")
        )
        best = (best.where("n = 1") if isolated else best).select(id_col, "best.*")
        tied = tied.join(materialize(best), [id_col, "level"])

    block_key = ["first_rn", "first_post_id"]
    tied = materialize(tied)
    n_shares = count_distinct("rn")
    n_posts = count_distinct("post_id")
    is_closed = (
        (F.max("rn_ties") == n_posts)
        & (F.max("post_id_ties") == n_shares)
        & (count("*") == n_shares * n_posts)
    )
    closed = tied.join(
        materialize(
            tied.groupBy(block_key).agg(is_closed.alias("closed")).where("closed")
        ),
        block_key,
    )
    members = union_by_name(
        closed.where("post_id = first_post_id").selectExpr(
            *block_key, "rn", "true AS is_share"
        ),
        closed.where("rn = first_rn").selectExpr(
            *block_key, "post_id", "false AS is_share"
        ),
    )
    indexed = add_running_totals(
        members, [*block_key, "is_share"], list(OPPOSITE_ID_COLUMN), {"k": lit(1)}
    )
    pairs = indexed.groupBy(*block_key, "k").agg(
        *(F.max(id_col).alias(id_col) for id_col in OPPOSITE_ID_COLUMN)
    )
    return materialize(links.join(pairs, list(OPPOSITE_ID_COLUMN), "left_semi"))


def _drop_matched_records(links: DataFrame, matched: DataFrame) -> DataFrame:
    return materialize(
        links.join(matched, "rn", "left_anti").join(matched, "post_id", "left_anti")
    )


def _partition_by_time(links: DataFrame, edges_per_task: int) -> DataFrame:
    """Partition links into equal-sized slices by article and time.

    Conflicting links are at most minutes apart, so few conflicts cross a slice boundary.
    """
    indexed = add_row_index(
        links, [xxhash64("page_url"), "post_time", "post_id", "rn"], "slice"
    ).rows
    return indexed.withColumn("slice", trunc_div(col("slice") - 1, edges_per_task))


def _match_greedy_distributed(links: DataFrame, edges_per_task: int) -> DataFrame:
    """Run greedy matching iteratively across slices.

    Each pass accepts the links that no other slice can override, then drops the links that conflict with them.
    """
    matches = []
    while not links.isEmpty():
        matches.append(
            _match_tied_blocks(
                links, expr("(-score_cents, t_intent_time)"), isolated=False
            )
        )
        if (links := _drop_matched_records(links, matches[-1])).isEmpty():
            break
        sliced = _flag_dominated_links(_partition_by_time(links, edges_per_task))
        schema = sliced.drop("outranked").schema
        matches.append(
            checkpoint(
                sliced.groupBy("slice").applyInPandas(
                    graph_steps.keep_first_claims, schema
                )
            )
        )
        links = _drop_matched_records(links, matches[-1])
    return union_by_name(*matches)


def _flag_dominated_links(sliced: DataFrame) -> DataFrame:
    """Flag the links whose share or post has a better link in another slice."""
    rank = struct((-col("score_cents")).alias("loss"), "t_intent_time", "rn", "post_id")
    flagged = sliced.withColumn("outranked", lit(False))
    for id_col in ("rn", "post_id"):
        window = Window.partitionBy(id_col).orderBy("best")
        best_rank = first("best").over(window)
        next_rank = lead("best").over(window)
        other_rank = (
            when(row_number().over(window) == 1, next_rank)
            .otherwise(best_rank)
            .alias("rival")
        )
        competitors = (
            sliced.groupBy(id_col, "slice")
            .agg(F.min(rank).alias("best"))
            .select(id_col, "slice", other_rank)
        )
        flagged = flagged.join(
            competitors.where("rival IS NOT NULL"), [id_col, "slice"], "left"
        )
        is_dominated = col("outranked") | (col("rival") < rank).eqNullSafe(True)
        flagged = flagged.withColumn("outranked", is_dominated).drop("rival")
    return flagged


def _match_optimal_distributed(links: DataFrame, edges_per_task: int) -> DataFrame:
    """Assign posts within slices, then within slices offset by half, then by a global search for any that remain.

    Invariant: after each step, the current assignment is optimal for all posts that are not pending.
    """
    block_matches = _match_tied_blocks(links, -col("score_cents"), isolated=True)
    if (links := _drop_matched_records(links, block_matches)).isEmpty():
        return block_matches
    links = _partition_by_time(links, edges_per_task // 2)
    # Co-locate a post's links in its first half-slice. Posts with too many links for one task go to the global search.
    first_slice = when(count("*") <= edges_per_task, F.min("slice")).alias("home")
    post_slices = checkpoint(links.groupBy("post_id").agg(first_slice))
    colocated = checkpoint(links.join(post_slices.where("home IS NOT NULL"), "post_id"))

    assigned, pending = _assign_within_partitions(colocated, trunc_div("home", 2))
    if not pending.isEmpty():
        assigned, pending = _assign_within_partitions(
            _with_assignment(colocated, assigned, pending),
            trunc_div(col("home") + 1, 2),
        )
    assigned = assigned.select(links.columns)
    pending = pending.union(post_slices.where("home IS NULL").select("post_id"))
    while not pending.isEmpty():
        assigned, pending = _assign_across_partitions(links, assigned, pending)
    return union_by_name(block_matches, assigned)


def _assign_within_partitions(
    links: DataFrame, partition_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Solve each partition independently and return (assigned links, pending posts).

    If several partitions assign the same share, the link with the highest price is kept.
    """
    bids = checkpoint(
        links.groupBy(partition_key).applyInPandas(
            graph_steps.place_waiting_posts, links.schema
        )
    )
    highest_bid = max_by(struct(*links.columns), struct("price", "post_id")).alias(
        "link"
    )
    assigned = checkpoint(
        bids.where("NOT waiting").groupBy("rn").agg(highest_bid).select("link.*")
    )
    return assigned, checkpoint(
        bids.join(assigned, "post_id", "left_anti").select("post_id")
    )


def _with_assignment(
    links: DataFrame, assigned: DataFrame, pending: DataFrame
) -> DataFrame:
    state_exprs = {
        "price": "nvl(paid, 0)",
        "held": "holder <=> post_id",
        "taken": "holder IS NOT NULL",
        "waiting": "waits IS NOT NULL",
    }
    return (
        links.join(
            assigned.selectExpr("rn", "post_id AS holder", "price AS paid"),
            "rn",
            "left",
        )
        .join(pending.selectExpr("post_id", "true AS waits"), "post_id", "left")
        .withColumns({name: expr(value) for name, value in state_exprs.items()})
        .select(links.columns)
    )


def _assign_across_partitions(
    links: DataFrame, assigned: DataFrame, pending: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run one pass of shortest augmenting paths and return (assigned links, pending posts).

    An assigned share is released either by unassigning its post or by moving the post to another share, which may
    have to be released in turn. Each pending post bids for the share that maximizes score minus release cost. Paths
    that end at different `goal` nodes are vertex-disjoint, so one bid per goal can be accepted in the same pass.
    """
    moves = links.join(
        assigned.selectExpr("post_id", "rn AS node", "score_cents AS held_cents"),
        "post_id",
    )
    moves = moves.where("rn != node").selectExpr(
        "*", "rn AS successor", "held_cents - score_cents AS cost"
    )
    unassign_costs = (
        links.select("rn")
        .distinct()
        .join(assigned, "rn", "left")
        .selectExpr("rn node", "nvl(score_cents, 0) cost")
    )
    paths = find_shortest_paths(
        moves.select("slice", "node", "successor", "cost"), unassign_costs
    )

    candidates = links.join(pending, "post_id", "left_semi").join(
        paths.withColumnRenamed("node", "rn"), "rn"
    )
    sort_key = expr("struct(cost - score_cents, hops, xxhash64(post_id, rn))")
    best_bid = min_by(struct(*links.columns, "cost", "hops", "goal"), sort_key).alias(
        "wish"
    )
    bids = checkpoint(
        candidates.where("score_cents > cost")
        .groupBy("post_id")
        .agg(best_bid)
        .select("wish.*")
    )
    accepted = checkpoint(
        bids.groupBy("goal").agg(best_bid).select("wish.*").select(links.columns)
    )

    path_edges = checkpoint(
        moves.join(paths.select("node", "successor"), ["node", "successor"])
    )
    reversed_edges = path_edges.selectExpr(
        "slice", "successor AS node", "node AS successor", "0L AS cost"
    )
    released = find_shortest_paths(
        reversed_edges, accepted.selectExpr("rn AS node", "0L AS cost")
    ).select("node")
    unchanged = assigned.join(released.toDF("rn"), "rn", "left_anti")
    reassigned = path_edges.join(released, "node", "left_semi").select(links.columns)
    still_pending = bids.join(accepted, "post_id", "left_anti").select("post_id")
    return materialize(
        unchanged.unionByName(reassigned).unionByName(accepted)
    ), materialize(still_pending)
