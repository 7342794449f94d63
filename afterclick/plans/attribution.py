"""Conflict resolution for cost-based links that have a share or post in common."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from afterclick.jobs.inputs import labelled_paths, log_paths, read_labelled, read_logs
from afterclick.jobs.linking import conform_logs, link_one_to_one, resolve_links
from afterclick.operators import matching
from afterclick.operators.graphs import conflict_groups
from afterclick.operators.linking import link
from afterclick.operators.recovery import recover_links
from afterclick.operators.reshaping import union_by_name
from afterclick.plans import common_sql as sql
from afterclick.sources.workspace import make_scratch_folder


def best_share_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring share for each linked post, with the post's link count and runner-up score."""
    return matching.best_share_per_post(link(*read_labelled(spark, data_dir)))


BEST_SHARE_PER_POST_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT post_id, rn, d AS t_intent_time, cost AS match_score, count(*) OVER (PARTITION BY post_id) AS links,
       lead(cost) OVER best_first AS runner_up_score
FROM pairs WHERE cost_links
WINDOW best_first AS (PARTITION BY post_id ORDER BY cost DESC, d, rn)
QUALIFY row_number() OVER best_first = 1
"""


def greedy_one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select links greedily by descending score, using each share and each post at most once."""
    return matching.greedy_one_to_one(link(*read_labelled(spark, data_dir))).drop(
        "page_url"
    )


def optimal_one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total score and link count of the maximum-weight one-to-one matching for each article."""
    links, selected_links = link_one_to_one(
        spark, *labelled_paths(data_dir), make_scratch_folder(spark, "one-to-one")
    )
    return (
        union_by_name(
            links.select("page_url", "rn"),
            selected_links.select("page_url", matching.score_cents()),
        )
        .groupBy("page_url")
        .agg(
            count("rn").alias("links"),
            F.sum("score_cents").alias("total_score_cents"),
            count("score_cents").alias("chosen_links"),
        )
    )


def link_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each link with its conflict group (connected component). A single-link group is an unambiguous match."""
    return conflict_groups(link(*read_labelled(spark, data_dir)))


LINK_CONFLICT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.LABELLED_PAIRS_CTE},
links AS MATERIALIZED (SELECT rn, post_id FROM pairs WHERE cost_links),
rivals AS MATERIALIZED (SELECT DISTINCT a.rn AS one, b.rn AS other FROM links a JOIN links b USING (post_id)),
reach(rn, reached) AS (
    SELECT rn, rn FROM links UNION SELECT rn, other FROM reach JOIN rivals ON reached = one
),
grouped AS (SELECT * FROM links JOIN (SELECT rn, min(reached) AS group_id FROM reach GROUP BY rn) USING (rn))
SELECT *, count(DISTINCT rn) OVER tangle AS group_shares, count(DISTINCT post_id) OVER tangle AS group_posts,
       count(*) OVER tangle AS group_links
FROM grouped WINDOW tangle AS (PARTITION BY group_id)
"""


def resolve_unlabelled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the unlabelled production logs, returning each link's triage decision and conflict resolution outcome."""
    scratch_dir = make_scratch_folder(spark, "resolution")
    conform_logs(spark, *log_paths(data_dir), scratch_dir)
    return resolve_links(spark, *labelled_paths(scratch_dir), scratch_dir)


def recover_links_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shares for unlinked posts using cookies that are linked to the same account on other articles."""
    return recover_links(*read_logs(spark, data_dir)).withColumnRenamed(
        "post_id", "t_id"
    )


RECOVER_LINKS_BY_READER_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
evidence AS (
    SELECT DISTINCT domain_userid, t_user_anonymized, block AS article FROM links
    WHERE domain_userid != '' AND t_user_anonymized != ''
),
supported AS (
    SELECT t_id, rn, shares.block AS page_url, t_unix_tstamp - unix_tstamp AS t_intent_time, count(*) AS support
    FROM shares JOIN evidence USING (domain_userid) JOIN posts USING (t_user_anonymized)
    WHERE article != shares.block AND t_intent_time BETWEEN 0 AND 1200 AND t_id NOT IN (SELECT t_id FROM links)
      AND (posts.block = shares.block OR NOT EXISTS (SELECT 1 FROM shares known WHERE known.block = posts.block))
    GROUP BY t_id, rn, shares.block, t_intent_time
)
SELECT *, count(*) OVER (PARTITION BY t_id) AS candidates FROM supported
QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY support DESC, t_intent_time, rn) = 1
"""
