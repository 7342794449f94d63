"""Log cleaning and input validation queries."""

from pyspark.sql import DataFrame, SparkSession

from afterclick.concurrency import run_concurrently
from afterclick.jobs.inputs import read_logs
from afterclick.operators import audits, records
from afterclick.operators.ordering import add_row_index
from afterclick.operators.reshaping import union_by_name
from afterclick.operators.timelines import collapse_bursts
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import (
    RAW_POSTS,
    RAW_SHARES,
    RELEASED_POSTS,
    RELEASED_SHARES,
)
from afterclick.sources.tables import read_table


def clean_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged share with its blocking URL and device category, filling in missing cities."""
    return records.clean_shares(read_table(spark, data_dir, RAW_SHARES))


CLEAN_SHARES_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT rn, domain_userid, block AS page_url, unix_tstamp, category AS browser_category, filled_city AS geo_city
FROM shares
"""


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each post with its blocking URL and device category."""
    return records.clean_posts(read_table(spark, data_dir, RAW_POSTS))


CLEAN_POSTS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT t_id, t_unix_tstamp, t_user_anonymized, client AS t_browser_category, aligned_client AS aligned_category,
       block AS url, user_location
FROM posts
"""


def validate_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per log and rule. These cause missed links or bias sampled distributions."""
    return audits.count_rule_violations(
        read_table(spark, data_dir, RAW_SHARES), read_table(spark, data_dir, RAW_POSTS)
    )


VALIDATE_RAW_LOGS_SQL = """
WITH records AS (
    SELECT 'share' AS side, page_url AS url, unix_tstamp AS t, domain_userid AS who, geo_city AS place,
           loaded_at AS arrived, row_number() OVER (PARTITION BY domain_userid, page_url, unix_tstamp) AS copy_no
    FROM raw_shares
    UNION ALL
    SELECT 'post', url, t_unix_tstamp, t_user_anonymized, user_location, fetched_at,
           row_number() OVER (PARTITION BY t_id)
    FROM raw_posts
),
counts AS (
    SELECT side, count(copy_no) AS total_rows,
           count(copy_no) FILTER (url IS NULL OR split_part(url, '?', 1) = '') AS no_url,
           count(copy_no) FILTER (t IS NULL) AS no_time,
           count(*) FILTER (t <= 0) AS bad_time,
           count(copy_no) FILTER (who IS NULL OR who = '') AS no_user,
           count(copy_no) FILTER (place IS NULL OR place = '') AS no_place,
           count(*) FILTER (t > 0 AND epoch_us(arrived) > (t::HUGEINT + 86400) * 1000000) AS late,
           count(*) FILTER (copy_no > 1) AS repeat
    FROM (VALUES ('share'), ('post')) sides(side) LEFT JOIN records USING (side) GROUP BY side
)
SELECT side, rule, violations, total_rows
FROM counts UNPIVOT (violations FOR rule IN (no_url, no_time, bad_time, no_user, no_place, late, repeat))
"""


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each true post for consistency with the shares that its label references."""
    shares = read_table(spark, data_dir, RELEASED_SHARES)
    posts = read_table(spark, data_dir, RELEASED_POSTS)
    return audits.audit_labels(shares, posts)


AUDIT_LABELS_SQL = """
SELECT post_id, count(rn) AS true_shares, min(rn) AS first_rn,
       count(rn) FILTER (synth_browser_category = t_synth_browser_category) > 0 AS device_ok,
       t_synth_location IS NOT DISTINCT FROM 'Nederland'
           OR count(rn) FILTER (synth_geo_city IS NOT DISTINCT FROM t_synth_location) > 0 AS location_ok,
       r_intent_time BETWEEN 0 AND 1200 AND r_intent_time % 5 = 0 AS delay_ok
FROM synth_posts
LEFT JOIN synth_shares ON synth_page_url = t_synth_page_url AND unix_tstamp = t_unix_tstamp - r_intent_time
WHERE true_match
GROUP BY post_id, t_synth_location, r_intent_time
"""


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row indexes to shares (by timestamp) and posts (by ID) for sampling by index."""
    shares, posts = run_concurrently(
        spark,
        lambda: add_row_index(
            read_table(spark, data_dir, RAW_SHARES).select("unix_tstamp", "rn"),
            ["unix_tstamp", "rn"],
        ),
        lambda: add_row_index(
            read_table(spark, data_dir, RAW_POSTS).select("t_id").distinct(), ["t_id"]
        ),
    )
    return union_by_name(
        shares.rows.selectExpr("'share' AS side", "rn AS record_id", "row_index"),
        posts.rows.selectExpr("'post' AS side", "t_id AS record_id", "row_index"),
    )


NUMBER_RECORDS_SQL = """
SELECT 'share' AS side, rn AS record_id, row_number() OVER (ORDER BY unix_tstamp NULLS FIRST, rn) AS row_index
FROM raw_shares
UNION ALL
SELECT 'post', t_id, row_number() OVER (ORDER BY t_id) FROM (SELECT DISTINCT t_id FROM raw_posts)
"""


def collapse_repeat_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize shares by user and article into one row per burst, since repeat clicks compete for the same post."""
    shares = records.conform_raw_shares(read_table(spark, data_dir, RAW_SHARES))
    return collapse_bursts(shares).withColumnRenamed("cookie", "domain_userid")


COLLAPSE_REPEAT_SHARES_SQL = f"""
WITH {sql.SHARES_CTE},
marked AS (
    SELECT *, domain_userid IS NULL OR block IS NULL
              OR coalesce(unix_tstamp - lag(unix_tstamp) OVER presses >= 300, true) AS starts
    FROM shares WINDOW presses AS (PARTITION BY domain_userid, block ORDER BY unix_tstamp, rn)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY domain_userid, block ORDER BY unix_tstamp, rn) AS burst FROM marked
)
SELECT min(rn) FILTER (starts) AS first_rn, domain_userid, block AS page_url, min(unix_tstamp) AS first_time,
       max(unix_tstamp) AS last_time, count(*) AS presses
FROM numbered GROUP BY domain_userid, block, burst
"""


def url_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles split across blocks by URL scheme, case, fragment or trailing slash, and count missed pairs."""
    return audits.find_split_articles(*read_logs(spark, data_dir))


URL_VARIANT_AUDIT_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
sizes AS (
    SELECT block, count(*) FILTER (is_share) AS s, count(*) FILTER (NOT is_share) AS p
    FROM (SELECT block, true AS is_share FROM shares UNION ALL SELECT block, false FROM posts)
    WHERE block IS NOT NULL GROUP BY block
)
SELECT rtrim(regexp_replace(lower(trim(split_part(block, '#', 1), ' ')), '^https?://', ''), '/') AS article,
       count(*) AS blocks, sum(s)::BIGINT AS shares, sum(p)::BIGINT AS posts, sum(s * p)::BIGINT AS blocked_pairs,
       (sum(s) * sum(p) - sum(s * p))::BIGINT AS lost_pairs
FROM sizes GROUP BY article HAVING count(*) >= 2
"""


def near_miss_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias candidates: misspelt profile locations that fail the substring match in pairs with a short delay."""
    return audits.find_near_miss_locations(*read_logs(spark, data_dir))
