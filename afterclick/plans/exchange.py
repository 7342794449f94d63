"""CSV export and import of labelled datasets."""

from pyspark.sql import DataFrame, SparkSession

from afterclick.concurrency import run_concurrently
from afterclick.jobs import exchange
from afterclick.jobs.inputs import labelled_paths
from afterclick.operators.records import union_shares_and_posts
from afterclick.operators.reshaping import union_by_name
from afterclick.plans import common_sql as sql
from afterclick.sources.csv_files import restore_files
from afterclick.sources.schemas import (
    EXPORTED_POSTS,
    EXPORTED_SHARES,
    POST_LINES,
    SHARE_LINES,
    Layout,
)
from afterclick.sources.tables import read_table
from afterclick.sources.workspace import make_scratch_folder


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled dataset to CSV without user IDs and return the rows read back from those files."""
    return union_shares_and_posts(
        *exchange.publish_dataset(
            spark, *labelled_paths(data_dir), make_scratch_folder(spark, "release")
        )
    )


PUBLISH_DATASET_SQL = """
SELECT 'share' AS side, rn AS record_id, unix_tstamp, synth_browser_category AS category, synth_page_url AS page_url,
       synth_geo_city AS place, NULL::BOOLEAN AS true_match, NULL::BIGINT AS r_intent_time
FROM synth_shares
UNION ALL
SELECT 'post', post_id, t_unix_tstamp, t_synth_browser_category, t_synth_page_url, t_synth_location, true_match,
       r_intent_time
FROM synth_posts
"""


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV lines, returning each line's status and, for valid lines, its typed fields."""
    output_dir = make_scratch_folder(spark, "exports")

    def load_archive(
        side: str, archive_layout: Layout, export_layout: Layout
    ) -> DataFrame:
        valid_lines, rejected_lines = exchange.load_lines(
            read_table(spark, data_dir, archive_layout), export_layout, output_dir, side
        )
        typed_rows = valid_lines.selectExpr(
            "line_id", "'ok' AS status", *export_layout.columns
        )
        return union_by_name(typed_rows, rejected_lines.select("line_id", "status"))

    shares, posts = run_concurrently(
        spark,
        lambda: load_archive("shares", SHARE_LINES, EXPORTED_SHARES),
        lambda: load_archive("posts", POST_LINES, EXPORTED_POSTS),
    )
    return union_shares_and_posts(shares, posts).withColumnRenamed("record_id", "rn")


PARSED_LINES_SQL = r"""
split AS (
    SELECT side, line_id, raw_line,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS f,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)*') AND len(f) = width AS well_formed
    FROM (SELECT 'share' AS side, 5 AS width, * FROM share_csv UNION ALL SELECT 'post', 6, * FROM post_csv)
    WHERE line_no != 1
),
named AS (
    SELECT *, if(side = 'share', [f[1], f[2], f[3], NULL], [NULL, f[1], f[2], f[6]]) AS texts,
           list_transform(texts, lambda x: try_cast(regexp_extract(x, '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT)) AS numbers,
           if(side = 'post', lower(f[4]), NULL) AS mark,
           CASE WHEN raw_line = '' THEN 'blank'
                WHEN NOT well_formed THEN 'shape'
                WHEN list_count(numbers) < list_count(texts) OR mark NOT IN ('true', 'false')
                     OR numbers[3] NOT BETWEEN -2147483648 AND 2147483647 THEN 'type'
                ELSE 'ok' END AS status
    FROM split
),
lines AS (
    SELECT side, line_id, status, numbers[1] AS rn, numbers[2] AS unix_tstamp, numbers[3]::INT AS category,
           f[if(side = 'share', 4, 3)] AS page_url, f[5] AS place, mark = 'true' AS true_match,
           numbers[4] AS r_intent_time
    FROM named WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT side, line_id, status FROM named WHERE status != 'ok'
)"""

LOAD_CSV_EXPORTS_SQL = f"WITH {PARSED_LINES_SQL} SELECT * FROM lines"


def evaluate_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV dataset to files, load them and evaluate both classifiers on the result."""
    scratch_dir = make_scratch_folder(spark, "csv-dataset")
    shares_dir = f"{scratch_dir}/files/shares"
    posts_dir = f"{scratch_dir}/files/posts"
    run_concurrently(
        spark,
        lambda: restore_files(read_table(spark, data_dir, SHARE_LINES), shares_dir),
        lambda: restore_files(read_table(spark, data_dir, POST_LINES), posts_dir),
    )
    metrics = exchange.evaluate_exports(
        spark, shares_dir, posts_dir, f"{scratch_dir}/loaded"
    )
    return metrics.select(
        "classifier", "pairs", "tp", "fp", "fn", "tn", "recall", "precision", "f1"
    )


EVALUATE_CSV_DATASET_SQL = f"""
WITH {PARSED_LINES_SQL},
good_shares AS (
    SELECT unix_tstamp, category AS synth_browser_category, page_url AS synth_page_url, place AS synth_geo_city
    FROM lines WHERE side = 'share' AND status = 'ok'
),
good_posts AS (
    SELECT unix_tstamp AS t_unix_tstamp, category AS t_synth_browser_category, page_url AS t_synth_page_url,
           place AS t_synth_location, true_match, r_intent_time
    FROM lines WHERE side = 'post' AND status = 'ok'
),
{sql.labelled_pairs_cte("good_shares", "good_posts")}, {sql.classified_pairs_cte()}
SELECT *, {sql.RECALL_SQL} AS recall, {sql.PRECISION_SQL} AS "precision", {sql.F1_SQL} AS f1
FROM (
    SELECT classifier, count(is_true) AS pairs, {sql.OUTCOME_COUNTS_SQL}, count(*) FILTER (NOT linked AND NOT is_true) AS tn
    FROM judged GROUP BY classifier
)
"""
