"""Record linkage queries that match shares to posts."""

from pyspark.sql import DataFrame, SparkSession

from afterclick.jobs.inputs import labelled_paths, log_paths, read_labelled, read_logs
from afterclick.jobs.linking import link_labelled, link_logs, triage_links
from afterclick.models import COST, PLAUSIBLE_BAND, PROBABILISTIC
from afterclick.operators import timelines
from afterclick.operators.blocking import block_pairs
from afterclick.operators.linking import (
    compare_pairs,
    evidence_columns,
    label_pairs,
    score_pairs,
)
from afterclick.plans import common_sql as sql
from afterclick.sources.workspace import make_scratch_folder


def link_cost_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the labelled dataset with the cost model and return each link with its ground-truth label."""
    return link_labelled(
        spark, *labelled_paths(data_dir), make_scratch_folder(spark, "cost-links"), COST
    ).links


LINK_COST_BASED_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT rn, post_id, d AS t_intent_time, sim AS sim_intent_time, loc AS score_location, dev AS score_device,
       cost AS match_score, is_true
FROM pairs WHERE cost >= 3
"""


def link_probabilistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the labelled dataset with the probabilistic model and return each link with its ground-truth label."""
    output_dir = make_scratch_folder(spark, "probabilistic-links")
    links = link_labelled(
        spark, *labelled_paths(data_dir), output_dir, PROBABILISTIC
    ).links
    return links.drop("score_location", "score_device")


LINK_PROBABILISTIC_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT rn, post_id, d AS t_intent_time, if(soon = 1, 6.2e0, -1.8e0) AS prob_score_time,
       if(loc = 1, 6.2e0, -1.8e0) AS prob_score_location, if(dev = 1, 2.3e0, -5.6e0) AS prob_score_device,
       weight AS prob_score_summed, is_true
FROM pairs WHERE weight >= 9.03
"""


def link_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production link table by cleaning the raw logs and linking them by cost score."""
    return link_logs(
        spark, *log_paths(data_dir), make_scratch_folder(spark, "log-links")
    ).drop("sim_intent_time")


LINK_RAW_LOGS_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT rn, t_id, block AS page_url, d AS t_intent_time, loc AS score_location, dev AS score_device,
       3 * {sql.TIME_SIMILARITY_SQL} + loc + dev AS match_score
FROM links
"""


def score_plausible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every plausible labelled pair with both models, including pairs below the match thresholds."""
    pairs = compare_pairs(block_pairs(*read_labelled(spark, data_dir), PLAUSIBLE_BAND))
    scored = label_pairs(score_pairs(pairs, COST, PROBABILISTIC))
    return scored.select(
        "rn", "post_id", *evidence_columns(COST), PROBABILISTIC.score_name, "is_true"
    )


SCORE_PLAUSIBLE_PAIRS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT rn, post_id, d AS t_intent_time, sim AS sim_intent_time, loc AS score_location, dev AS score_device,
       cost AS match_score, weight AS prob_score_summed, is_true
FROM pairs WHERE d BETWEEN 0 AND 1200
"""


def three_way_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match probabilities from the hand-derived weights and flag links as matches or for manual review."""
    return triage_links(
        spark, *labelled_paths(data_dir), make_scratch_folder(spark, "triage")
    )


THREE_WAY_DECISIONS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
weighed AS (SELECT *, [-1.78, 6.17][soon + 1] + [-0.30, 3.55][loc + 1] + [-5.64, 2.27][dev + 1] AS bits FROM pairs)
SELECT rn, post_id, d AS t_intent_time, bits::DOUBLE AS score, 1 / (1 + pow(2, 5.88 - bits)) AS probability,
       if(bits >= 9.03, 'match', 'review') AS decision
FROM weighed WHERE bits >= 5.88
"""


def nearest_earlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post to the latest earlier share of its article, with no delay limit (time-only baseline)."""
    return timelines.nearest_earlier_share(
        *read_logs(spark, data_dir)
    ).withColumnRenamed("post_id", "t_id")


NEAREST_EARLIER_SHARE_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
nearest AS (
    SELECT t_id, min([d, rn])[2] AS rn, min(d) AS delay, count(*) AS earlier FROM pairs WHERE d > 0 GROUP BY t_id
)
SELECT t_id, rn, delay AS t_intent_time, coalesce(earlier, 0) AS earlier_shares
FROM posts LEFT JOIN nearest USING (t_id)
"""
