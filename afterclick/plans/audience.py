"""Article and reader metrics derived from the production share-to-post links."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    unix_date,
    when,
)

from afterclick.functions.numbers import total
from afterclick.functions.times import utc_day
from afterclick.jobs.inputs import log_paths, read_logs
from afterclick.jobs.reporting import summarize_audience
from afterclick.models import COST
from afterclick.operators.blocking import Blocking
from afterclick.operators.census import count_compared_pairs, count_links
from afterclick.operators.readers import (
    cluster_readers,
    flag_best_account,
    build_cookie_account_edges,
)
from afterclick.operators.reshaping import union_by_name
from afterclick.plans import common_sql as sql
from afterclick.sources.workspace import checkpoint, make_scratch_folder


def article_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's share-to-post conversion rate, median delay and fraction of posts linked to a share.

    The median is computed from the article's link counts per delay, which have at most one row per second.
    """
    shares, posts = read_logs(spark, data_dir)
    views = {"share": ["rn"], "post": ["post_id"], "delay": ["t_intent_time"]}
    link_counts = count_links(shares, posts, COST, views)
    count_columns = {
        "shares": "share",
        "posts": "post",
        "linked_shares": "rn",
        "linked_posts": "post_id",
    }
    counts_by_delay = (
        union_by_name(
            shares.selectExpr("page_url", "1 AS share"),
            posts.selectExpr("page_url", "1 AS post"),
            link_counts,
        )
        .filter("page_url IS NOT NULL")
        .groupBy("page_url", "t_intent_time")
        .agg(
            *(count(column).alias(name) for name, column in count_columns.items()),
            total("pairs", col("view") == "delay").alias("links"),
        )
    )
    article_window = Window.partitionBy("page_url")
    reaches_median = 2 * F.sum("links").over(
        article_window.orderBy("t_intent_time")
    ) >= F.sum("links").over(article_window)
    return (
        counts_by_delay.withColumn(
            "upper_delay", when(reaches_median, col("t_intent_time"))
        )
        .groupBy("page_url")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            expr("try_divide(sum(linked_shares), sum(shares)) AS conversion"),
            expr("try_divide(sum(linked_posts), sum(posts)) AS button_fraction"),
            F.min("upper_delay").alias("median_delay"),
        )
    )


ARTICLE_CONVERSION_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
s AS (SELECT block, count(*) AS share_rows FROM shares GROUP BY block),
p AS (SELECT block, count(*) AS post_rows FROM posts GROUP BY block),
l AS (
    SELECT block, count(DISTINCT rn) AS ls, count(DISTINCT t_id) AS lp,
           list(d ORDER BY d)[(count(*) + 1) // 2] AS middle
    FROM links GROUP BY block
)
SELECT block AS page_url, coalesce(share_rows, 0) AS shares, coalesce(post_rows, 0) AS posts,
       coalesce(ls, 0) AS linked_shares, coalesce(lp, 0) AS linked_posts, linked_shares / share_rows AS conversion,
       linked_posts / post_rows AS button_fraction, middle AS median_delay
FROM s FULL JOIN p USING (block) LEFT JOIN l USING (block) WHERE block IS NOT NULL
"""


def daily_conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day share-to-post conversion rates for each device category."""
    shares, posts = read_logs(spark, data_dir)
    shares = shares.filter("share_time IS NOT NULL")
    linked_shares = count_links(
        shares, posts, COST, {"share": ["rn", "share_time", "share_category"]}
    )
    daily_counts = (
        union_by_name(
            shares.selectExpr("share_time", "share_category", "1 AS share"),
            linked_shares,
        )
        .groupBy(
            utc_day("share_time").alias("share_day"),
            col("share_category").alias("category"),
        )
        .agg(count("share").alias("shares"), count("rn").alias("linked_shares"))
    )
    window_7d = (
        Window.partitionBy("category")
        .orderBy(unix_date("share_day"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "conversion": daily_counts.linked_shares / daily_counts.shares,
            "conversion_7d": F.sum("linked_shares").over(window_7d)
            / F.sum("shares").over(window_7d),
        }
    )


DAILY_CONVERSION_BY_DEVICE_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
days AS (
    SELECT make_timestamp(unix_tstamp * 1000000)::DATE AS share_day, category, count(*) AS presses,
           count(*) FILTER (rn IN (SELECT rn FROM links)) AS linked_shares
    FROM shares WHERE unix_tstamp IS NOT NULL GROUP BY share_day, category
)
SELECT share_day, category, presses AS shares, linked_shares, linked_shares / presses AS conversion,
       sum(linked_shares) OVER seven / sum(presses) OVER seven AS conversion_7d
FROM days WINDOW seven AS (PARTITION BY category ORDER BY share_day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def unlinked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that are not linked to any share, each with the first applicable reason."""
    shares, posts = read_logs(spark, data_dir)
    group_columns = ["post_id", COST.accepts().alias("linked")]
    pair_counts = count_compared_pairs(
        shares, posts, Blocking(COST.link_band), group_columns, using=["post_id"]
    )
    link_status = pair_counts.groupBy("post_id").agg(bool_or("linked").alias("linked"))
    shared_urls = checkpoint(shares.select("page_url").distinct()).withColumn(
        "shared", lit(True)
    )
    reason = (
        when(isnull("page_url") | isnull("post_time"), "incomplete")
        .when(isnull("shared"), "never_shared")
        .when(isnull("linked"), "no_recent_share")
        .otherwise("weak_evidence")
    )
    return (
        posts.join(link_status, "post_id", "left")
        .filter("linked IS NOT TRUE")
        .join(shared_urls, "page_url", "left")
        .select(
            col("post_id").alias("t_id"),
            col("page_url").alias("url"),
            reason.alias("reason"),
        )
    )


UNLINKED_POSTS_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT t_id, block AS url,
       CASE WHEN block IS NULL OR t_unix_tstamp IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (SELECT 1 FROM shares WHERE shares.block = posts.block) THEN 'never_shared'
            WHEN t_id NOT IN (SELECT t_id FROM pairs WHERE d BETWEEN 1 AND 183) THEN 'no_recent_share'
            ELSE 'weak_evidence' END AS reason
FROM posts WHERE t_id NOT IN (SELECT t_id FROM links)
"""


def cookie_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cookie-account pairs linked on multiple articles, flagging each cookie's most likely account."""
    edges = flag_best_account(build_cookie_account_edges(*read_logs(spark, data_dir)))
    return edges.withColumnsRenamed(
        {"cookie": "domain_userid", "account": "t_user_anonymized"}
    )


READER_TIES_SQL = f"""
{sql.LOG_PAIRS_CTE},
ties AS MATERIALIZED (
    SELECT domain_userid, t_user_anonymized, count(DISTINCT block) AS articles, count(*) AS links,
           min(unix_tstamp) AS first_time, max(unix_tstamp) AS last_time
    FROM links WHERE domain_userid != '' AND t_user_anonymized != '' GROUP BY ALL HAVING articles >= 2
)"""

COOKIE_ACCOUNT_MATCHES_SQL = f"""
WITH {READER_TIES_SQL}
SELECT *, row_number() OVER (
           PARTITION BY domain_userid ORDER BY articles DESC, ties.links DESC, t_user_anonymized
       ) = 1 AS is_best
FROM ties
"""


def reader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve cookies and accounts into readers by finding the connected components of their repeated links."""
    return cluster_readers(build_cookie_account_edges(*read_logs(spark, data_dir)))


READER_CLUSTERS_SQL = f"""
WITH RECURSIVE {READER_TIES_SQL},
siblings AS MATERIALIZED (
    SELECT DISTINCT a.domain_userid AS one, b.domain_userid AS other FROM ties a JOIN ties b USING (t_user_anonymized)
),
reach(domain_userid, reached) AS (
    SELECT domain_userid, domain_userid FROM ties
    UNION SELECT domain_userid, other FROM reach JOIN siblings ON reached = one
),
clusters AS (SELECT domain_userid, min(reached) AS cluster_id FROM reach GROUP BY ALL),
members AS (
    SELECT 'cookie' AS kind, domain_userid AS member_id, cluster_id FROM clusters
    UNION SELECT 'account', t_user_anonymized, cluster_id FROM ties JOIN clusters USING (domain_userid)
)
SELECT *, count(*) FILTER (kind = 'cookie') OVER reader AS cookies,
       count(*) FILTER (kind = 'account') OVER reader AS accounts
FROM members WINDOW reader AS (PARTITION BY cluster_id)
"""


def approx_article_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cookies and accounts per article, monthly and overall, from stored monthly sketches."""
    return summarize_audience(
        spark, *log_paths(data_dir), make_scratch_folder(spark, "audience")
    )
