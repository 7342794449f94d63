"""Individual steps of record linkage, exposed to inspect intermediate results on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from afterclick.functions import cleaning, similarity
from afterclick.jobs.exchange import load_lines
from afterclick.jobs.inputs import read_labelled
from afterclick.models import CLASSIFIERS, COST, PLAUSIBLE_BAND, PROBABILISTIC
from afterclick.operators import (
    blocking,
    estimation,
    evaluation,
    linking,
    ordering,
    records,
    reshaping,
)
from afterclick.operators.census import tally_all_pairs, tally_pairs_in_band
from afterclick.plans import common_sql as sql
from afterclick.plans.exchange import PARSED_LINES_SQL
from afterclick.sources.csv_files import restore_files
from afterclick.sources.csv_records import read_records
from afterclick.sources.schemas import (
    EXPORTED_SHARES,
    RAW_POSTS,
    RAW_SHARES,
    SHARE_LINES,
    SYNTH_POSTS,
    SYNTH_SHARES,
)
from afterclick.sources.tables import read_table
from afterclick.sources.workspace import make_scratch_folder


def _plausible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.compare_pairs(
        blocking.block_pairs(*read_labelled(spark, data_dir), PLAUSIBLE_BAND)
    )


def _count_plausible_pairs(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return tally_pairs_in_band(
        *read_labelled(spark, data_dir), PLAUSIBLE_BAND, by
    ).filter(PLAUSIBLE_BAND.holds())


def _sum_pairs_by(pair_counts: DataFrame, *keys: str) -> DataFrame:
    return pair_counts.groupBy(*keys).agg(F.sum("pairs").alias("pairs"))


PLAUSIBLE_SQL = f"WITH {sql.LABELLED_PAIRS_CTE}, plausible AS (SELECT * FROM pairs WHERE d BETWEEN 0 AND 1200)"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw post log and validate its schema."""
    return read_table(spark, data_dir, RAW_POSTS)


SCAN_PARQUET_SQL = "SELECT * FROM raw_posts"


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived export to CSV files and parse the valid rows into typed share records."""
    scratch_dir = make_scratch_folder(spark, "csv-files")
    restore_files(read_table(spark, data_dir, SHARE_LINES), f"{scratch_dir}/files")
    valid_shares, _ = load_lines(
        read_records(spark, f"{scratch_dir}/files"),
        EXPORTED_SHARES,
        scratch_dir,
        "shares",
    )
    return valid_shares.select(EXPORTED_SHARES.columns)


SCAN_CSV_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT rn, unix_tstamp, category AS synth_browser_category, page_url AS synth_page_url, place AS synth_geo_city
FROM lines WHERE side = 'share' AND status = 'ok'
"""


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the labelled posts by timestamp."""
    return ordering.sort_records(
        read_table(spark, data_dir, SYNTH_POSTS), "t_unix_tstamp", "post_id"
    )


SORT_RECORDS_SQL = (
    "SELECT * FROM synth_posts ORDER BY t_unix_tstamp NULLS FIRST, post_id"
)


def clean_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shares and distinct raw URLs per blocking key in the share log."""
    shares_by_block = read_table(spark, data_dir, RAW_SHARES).groupBy(
        cleaning.clean_url("page_url").alias("block")
    )
    return shares_by_block.agg(
        count("*").alias("shares"), count_distinct("page_url").alias("spellings")
    )


CLEAN_URL_SQL = f"""
WITH {sql.SHARES_CTE} SELECT block, count(*) AS shares, count(DISTINCT page_url) AS spellings FROM shares GROUP BY block
"""


def share_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shares per device type and operating system, and add the device category."""
    device_counts = reshaping.count_by_all_columns(
        read_table(spark, data_dir, RAW_SHARES).select("dvce_type", "os_family"),
        "shares",
    )
    return device_counts.withColumn(
        "category", cleaning.share_device_category("dvce_type", "os_family")
    )


SHARE_DEVICE_CATEGORY_SQL = f"""
WITH {sql.SHARES_CTE} SELECT dvce_type, os_family, count(*) AS shares, category FROM shares GROUP BY ALL
"""


def post_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per posting client, and add the device category under the default and aligned encodings."""
    client_counts = reshaping.count_by_all_columns(
        read_table(spark, data_dir, RAW_POSTS).select("t_device"), "fetches"
    )
    return client_counts.select(
        "*",
        cleaning.post_device_category("t_device").alias("category"),
        cleaning.post_device_category("t_device", aligned=True).alias(
            "aligned_category"
        ),
    )


POST_DEVICE_CATEGORY_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT t_device, count(*) AS fetches, client AS category, aligned_client AS aligned_category FROM fetches GROUP BY ALL
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the share log to the linkage input schema."""
    return records.conform_raw_shares(read_table(spark, data_dir, RAW_SHARES))


CONFORM_SCHEMA_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT rn, block AS page_url, unix_tstamp AS share_time, category AS share_category, lower(geo_city) AS city,
       domain_userid AS cookie
FROM shares
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all labelled posts, true posts, and posts with the URL and timestamp required for linking."""
    _, posts = read_labelled(spark, data_dir)
    is_usable = records.unusable_reason("page_url", "post_time").isNull()
    return reshaping.row_counts(
        posts, "posts", true_posts=posts.true_match, usable_posts=is_usable
    )


ROW_COUNTS_SQL = """
SELECT count(*) AS posts, count(*) FILTER (true_match) AS true_posts,
       count(t_unix_tstamp) FILTER (t_synth_page_url IS NOT NULL) AS usable_posts
FROM synth_posts
"""


def block_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs from the labelled dataset by blocking on URL and the plausible delay band."""
    return _plausible_pairs(spark, data_dir).select(
        "rn", "post_id", "page_url", "t_intent_time"
    )


BLOCK_PAIRS_SQL = f"{PLAUSIBLE_SQL} SELECT rn, post_id, synth_page_url AS page_url, d AS t_intent_time FROM plausible"


def intent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible pairs by delay in seconds and ground-truth label."""
    return _sum_pairs_by(
        _count_plausible_pairs(spark, data_dir), "t_intent_time", "is_true"
    )


INTENT_TIME_SQL = f"{PLAUSIBLE_SQL} SELECT d AS t_intent_time, is_true, count(*) AS pairs FROM plausible GROUP BY ALL"


def temporal_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible pairs per observed delay, and add the temporal similarity score."""
    delay_counts = _sum_pairs_by(
        _count_plausible_pairs(spark, data_dir), "t_intent_time"
    )
    return delay_counts.withColumn(
        "sim_intent_time", similarity.temporal_similarity("t_intent_time")
    )


TEMPORAL_SIMILARITY_SQL = f"""
{PLAUSIBLE_SQL} SELECT d AS t_intent_time, count(*) AS pairs, sim AS sim_intent_time FROM plausible GROUP BY ALL
"""


def location_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible pairs by raw share city and post location, and add the location agreement score."""
    location_cols = ["synth_geo_city", "t_synth_location"]
    shares = records.conform_labelled_shares(
        read_table(spark, data_dir, SYNTH_SHARES), "synth_geo_city"
    )
    posts = records.conform_labelled_posts(
        read_table(spark, data_dir, SYNTH_POSTS), "t_synth_location"
    )
    pair_counts = _sum_pairs_by(
        tally_pairs_in_band(shares, posts, PLAUSIBLE_BAND, location_cols).filter(
            PLAUSIBLE_BAND.holds()
        ),
        *location_cols,
    )
    return pair_counts.withColumn(
        "score_location", similarity.location_similarity(*location_cols)
    )


LOCATION_SIMILARITY_SQL = f"""
{PLAUSIBLE_SQL}
SELECT synth_geo_city, t_synth_location, count(*) AS pairs, loc AS score_location FROM plausible GROUP BY ALL
"""


def device_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible pairs by share and post device category, with the device agreement score."""
    category_cols = ["share_category", "post_category"]
    return _sum_pairs_by(
        _count_plausible_pairs(spark, data_dir, *category_cols),
        *category_cols,
        "score_device",
    )


DEVICE_SIMILARITY_SQL = f"""
{PLAUSIBLE_SQL}
SELECT synth_browser_category AS share_category, t_synth_browser_category AS post_category, dev AS score_device,
       count(*) AS pairs
FROM plausible GROUP BY ALL
"""


def cost_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost score for each plausible pair."""
    return linking.score_pairs(_plausible_pairs(spark, data_dir), COST).select(
        "rn", "post_id", COST.score_name
    )


COST_SCORE_SQL = (
    f"{PLAUSIBLE_SQL} SELECT rn, post_id, cost AS match_score FROM plausible"
)


def agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-field match weights for each plausible pair."""
    scored = linking.score_pairs(_plausible_pairs(spark, data_dir), PROBABILISTIC)
    return scored.select("rn", "post_id", *PROBABILISTIC.parts())


AGREEMENT_WEIGHTS_SQL = f"""
{PLAUSIBLE_SQL}
SELECT rn, post_id, if(soon = 1, 6.2e0, -1.8e0) AS prob_score_time, if(loc = 1, 6.2e0, -1.8e0) AS prob_score_location,
       if(dev = 1, 2.3e0, -5.6e0) AS prob_score_device
FROM plausible
"""


def probabilistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total match weight for each plausible pair."""
    scored = linking.score_pairs(_plausible_pairs(spark, data_dir), PROBABILISTIC)
    return scored.select("rn", "post_id", PROBABILISTIC.score_name)


PROBABILISTIC_SCORE_SQL = (
    f"{PLAUSIBLE_SQL} SELECT rn, post_id, weight AS prob_score_summed FROM plausible"
)


def classify_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both classifiers' predictions for each plausible pair."""
    pairs = linking.score_pairs(_plausible_pairs(spark, data_dir), *CLASSIFIERS)
    for model in CLASSIFIERS:
        pairs = linking.classify_pairs(pairs, model, f"{model.name}_links")
    return pairs.select("rn", "post_id", "cost_links", "probabilistic_links")


CLASSIFY_PAIRS_SQL = f"""
{PLAUSIBLE_SQL} SELECT rn, post_id, cost_links, weight_links AS probabilistic_links FROM plausible
"""


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth label for each plausible pair."""
    return linking.label_pairs(_plausible_pairs(spark, data_dir)).select(
        "rn", "post_id", "is_true"
    )


LABEL_PAIRS_SQL = f"{PLAUSIBLE_SQL} SELECT rn, post_id, is_true FROM plausible"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both classifiers' confusion matrix counts over all blocked pairs."""
    return evaluation.confusion_counts(
        evaluation.tally_for_models(*read_labelled(spark, data_dir), CLASSIFIERS),
        CLASSIFIERS,
    )


CONFUSION_COUNTS_SQL = f"WITH {sql.LABELLED_PAIRS_CTE}, {sql.classified_pairs_cte()}, {sql.CONFUSION_CTE} SELECT * FROM confusion"


def linkage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both classifiers' recall, precision and F1 over all blocked pairs."""
    metrics = evaluation.linkage_metrics(confusion_counts(spark, data_dir))
    return metrics.select("classifier", "recall", "precision", "f1")


LINKAGE_METRICS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}, {sql.classified_pairs_cte()}
SELECT classifier, {sql.RECALL_SQL} AS recall, {sql.PRECISION_SQL} AS "precision", {sql.F1_SQL} AS f1
FROM (SELECT classifier, {sql.OUTCOME_COUNTS_SQL} FROM judged GROUP BY classifier)
"""


def estimate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's agreement rates and match weights over all blocked pairs."""
    return estimation.estimate_weights(
        tally_all_pairs(*read_labelled(spark, data_dir), PROBABILISTIC.time_band)
    )


ESTIMATE_WEIGHTS_SQL = f"WITH {sql.LABELLED_PAIRS_CTE} {sql.field_weights_sql('pairs')}"


def estimate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score at which a blocked pair has a 90% match probability under the estimated weights."""
    return estimation.estimate_threshold(
        evaluation.tally_for_models(*read_labelled(spark, data_dir), [PROBABILISTIC])
    )


ESTIMATE_THRESHOLD_SQL = (
    f"WITH {sql.LABELLED_PAIRS_CTE} {sql.match_threshold_sql('pairs')}"
)
