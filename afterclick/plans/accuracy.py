"""Classifier evaluation and error analysis on the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from afterclick.functions.accuracy import f1, precision, recall
from afterclick.functions.draws import DEFAULT_SEED
from afterclick.functions.numbers import total
from afterclick.jobs.inputs import labelled_paths, read_labelled
from afterclick.jobs.linking import evaluate_dataset
from afterclick.models import COST, PLAUSIBLE_BAND, PROBABILISTIC
from afterclick.operators.blocking import block_pairs
from afterclick.operators.bootstrap import f1_intervals
from afterclick.operators.census import count_labelled_pairs
from afterclick.operators.evaluation import (
    outcome_aggregates,
    ranking_metrics,
    sweep_thresholds,
)
from afterclick.operators.linking import TRUE_DELAY_EXPR, compare_pairs, label_pairs
from afterclick.operators.reshaping import union_by_name
from afterclick.plans import common_sql as sql

SUBTOTAL = -1


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, recall, precision and F1 for both classifiers over all blocked pairs."""
    return evaluate_dataset(spark, *labelled_paths(data_dir)).drop("fp", "tn")


EVALUATE_CLASSIFIERS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}, {sql.classified_pairs_cte()}, {sql.CONFUSION_CTE}
SELECT * EXCLUDE (fp), {sql.RECALL_SQL} AS recall, {sql.PRECISION_SQL} AS "precision", {sql.F1_SQL} AS f1
FROM (SELECT *, fp_wrong_share + fp_false_post AS fp FROM confusion)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for both classifiers at every distinct score threshold."""
    return sweep_thresholds(*read_labelled(spark, data_dir)).drop("true_pairs")


SCORE_LEVELS_SQL = f"""
{sql.LABELLED_PAIRS_CTE}, {sql.classified_pairs_cte()},
levels AS (
    SELECT classifier, score_cents, count(*) FILTER (is_true) AS yes, count(*) FILTER (NOT is_true) AS no
    FROM judged GROUP BY ALL
),
sweep AS (
    SELECT *, (sum(yes) OVER downwards)::BIGINT AS tp, (sum(no) OVER downwards)::BIGINT AS fp,
           (sum(yes) OVER (PARTITION BY classifier))::BIGINT - tp AS fn,
           (sum(no) OVER (PARTITION BY classifier))::BIGINT - fp AS tn
    FROM levels WINDOW downwards AS (PARTITION BY classifier ORDER BY score_cents DESC)
)"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORE_LEVELS_SQL}
SELECT classifier, score_cents, yes + no AS pairs, tp, fp, fn,
       {sql.PRECISION_SQL} AS "precision", {sql.RECALL_SQL} AS recall, {sql.F1_SQL} AS f1
FROM sweep WHERE score_cents IS NOT NULL
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for both scores, giving a threshold-independent comparison."""
    return ranking_metrics(sweep_thresholds(*read_labelled(spark, data_dir)))


RANKING_QUALITY_SQL = f"""
WITH {SCORE_LEVELS_SQL}
SELECT classifier, sum(yes * (tn + no / 2)) / nullif(sum(yes) * sum(no), 0) AS roc_auc,
       sum(yes * {sql.PRECISION_SQL}) / nullif(sum(yes), 0) AS average_precision
FROM sweep GROUP BY classifier
"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost model metrics by article popularity (digits in its share count) and device. -1 marks a subtotal."""
    shares, posts = read_labelled(spark, data_dir)
    group_cols = ["page_url", "share_category", COST.accepts().alias("linked")]
    category_counts = (
        union_by_name(
            count_labelled_pairs(shares, posts, COST.link_band, group_cols),
            shares.selectExpr("page_url", "share_category", "1 AS share"),
            posts.selectExpr("page_url", "1 AS post"),
        )
        .filter("page_url IS NOT NULL")
        .groupBy("page_url", col("share_category").alias("category"))
        .agg(
            count("share").alias("shares"),
            count("post").alias("posts"),
            *outcome_aggregates(col("linked")),
        )
    )
    article_window = Window.partitionBy("page_url")
    with_size_class = category_counts.withColumns(
        {
            "size_class": length(F.sum("shares").over(article_window).cast("string")),
            "pairs": col("shares") * F.sum("posts").over(article_window),
        }
    )
    segments = with_size_class.filter("pairs > 0").cube("size_class", "category")
    counts = segments.agg(
        *(F.sum(column).alias(column) for column in ("pairs", "tp", "fp", "fn"))
    )
    return counts.fillna(SUBTOTAL, ["size_class", "category"]).select(
        "*", precision(), recall(), f1()
    )


METRICS_BY_SEGMENT_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
sizes AS (SELECT synth_page_url, length(count(*)::VARCHAR)::INT AS digits FROM synth_shares GROUP BY ALL),
counts AS (
    SELECT coalesce(digits, -1) AS size_class, coalesce(synth_browser_category, -1) AS category,
           count(*) AS pairs, {sql.OUTCOME_COUNTS_SQL}
    FROM (SELECT *, cost_links AS linked FROM pairs) JOIN sizes USING (synth_page_url)
    GROUP BY CUBE (digits, synth_browser_category) HAVING count(*) > 0
)
SELECT *, {sql.PRECISION_SQL} AS "precision", {sql.RECALL_SQL} AS recall, {sql.F1_SQL} AS f1 FROM counts
"""


def link_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cost model's false negatives and positives, their cause, and whether the probabilistic model errs too."""
    band = COST.link_band
    pairs = label_pairs(
        compare_pairs(
            block_pairs(
                *read_labelled(spark, data_dir), band, also_delay=TRUE_DELAY_EXPR
            )
        )
    )
    cause = (
        when(~pairs.true_match, "false_post")
        .when(~pairs.is_true, "wrong_share")
        .when(pairs.t_intent_time < band.lo, "not_after_share")
        .when(pairs.t_intent_time > band.hi, "too_slow")
        .otherwise("weak_evidence")
    )
    return pairs.filter(COST.accepts() != pairs.is_true).select(
        "rn",
        "post_id",
        "t_intent_time",
        when(pairs.is_true, "fn").otherwise("fp").alias("outcome"),
        cause.alias("cause"),
        (PROBABILISTIC.accepts() != pairs.is_true).alias("probabilistic_wrong"),
    )


LINK_ERRORS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT rn, post_id, d AS t_intent_time, if(is_true, 'fn', 'fp') AS outcome,
       CASE WHEN NOT is_true THEN if(true_match, 'wrong_share', 'false_post')
            WHEN d <= 0 THEN 'not_after_share' WHEN d > 183 THEN 'too_slow' ELSE 'weak_evidence' END AS cause,
       weight_links != is_true AS probabilistic_wrong
FROM pairs WHERE cost_links != is_true
"""


def true_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the true share's rank among each true post's candidates; 0 if it is not a candidate.

    Ties count against the true share. Candidates are aggregated by post and score to bound the rows per post.
    """
    shares, posts = read_labelled(spark, data_dir)
    posts = posts.filter("true_match")
    in_band_posts = posts.filter(PLAUSIBLE_BAND.holds("r_intent_time"))
    score_counts = count_labelled_pairs(
        shares,
        in_band_posts,
        PLAUSIBLE_BAND,
        ["post_id", COST.score().alias("score")],
        ["post_id"],
    )
    score_counts = union_by_name(score_counts, posts.select("post_id")).selectExpr(
        "*", "max(if(is_true, score, NULL)) OVER (PARTITION BY post_id) AS true_score"
    )
    num_ranked_higher = total("pairs", expr("NOT is_true AND score >= true_score"))
    share_rank = (
        when(count("true_score") > 0, num_ranked_higher + 1)
        .otherwise(0)
        .alias("share_rank")
    )
    rank_counts = (
        score_counts.groupBy("post_id")
        .agg(share_rank)
        .groupBy("share_rank")
        .agg(count("*").alias("posts"))
    )
    return rank_counts.withColumn(
        "fraction", col("posts") / posts.agg(count("*")).scalar()
    )


TRUE_SHARE_RANK_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
candidates AS (
    SELECT post_id, is_true, cost, max(cost) FILTER (is_true) OVER (PARTITION BY post_id) AS true_cost
    FROM pairs WHERE d BETWEEN 0 AND 1200
),
ranks AS (
    SELECT if(count(true_cost) = 0, 0, 1 + count(*) FILTER (NOT is_true AND cost >= true_cost)) AS share_rank
    FROM synth_posts LEFT JOIN candidates USING (post_id) WHERE true_match GROUP BY post_id
)
SELECT share_rank, count(*) AS posts, count(*) / sum(count(*)) OVER () AS fraction FROM ranks GROUP BY share_rank
"""


def bootstrap_f1_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each classifier's F1 and the cost model's F1 gain by resampling articles."""
    return f1_intervals(*read_labelled(spark, data_dir), seed)
