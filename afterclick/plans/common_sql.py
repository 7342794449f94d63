"""SQL fragments shared by the reference queries. They enumerate every pair, so they only suit small datasets."""

F1_SQL = "CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END"
PRECISION_SQL = "tp / nullif(tp + fp, 0)"
RECALL_SQL = "tp / nullif(tp + fn, 0)"

OUTCOME_COUNTS_SQL = """
    count(*) FILTER (linked AND is_true) AS tp,
    count(*) FILTER (linked AND NOT is_true) AS fp,
    count(*) FILTER (NOT linked AND is_true) AS fn
"""

TIME_SIMILARITY_SQL = "CASE WHEN d > 0 AND d < 300 THEN round_even(100 * pow(2, -greatest(d - 10, 0) / 110), 0) / 100 ELSE 0 END"


def cost_rule_sql(agreements: str = "loc + dev", delay: str = "d") -> str:
    """Return the default cost model as a SQL predicate with a maximum delay for each number of agreeing fields."""
    return f"coalesce({delay} BETWEEN 1 AND [10, 74, 183][{agreements} + 1], false)"


SHARES_CTE = """
shares AS (
    SELECT *, split_part(page_url, '?', 1) AS block, coalesce(geo_city, 'No City') AS filled_city,
           CASE WHEN os_family = 'Android' THEN 1
                WHEN os_family = 'iOS' AND dvce_type = 'Tablet' THEN 2
                WHEN os_family = 'iOS' AND dvce_type = 'Mobile' THEN 3 ELSE 4 END AS category
    FROM raw_shares
)"""

POSTS_CTE = """
fetches AS (
    SELECT *, split_part(url, '?', 1) AS block,
           CASE t_device WHEN 'Twitter for Android' THEN 1 WHEN 'Twitter for iPhone' THEN 2
                         WHEN 'Twitter for iPad' THEN 3 WHEN 'Twitter Web Client' THEN 4 ELSE 5 END AS client,
           [1, 3, 2, 4, 5][client] AS aligned_client
    FROM raw_posts
),
posts AS (SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY fetched_at DESC) = 1)"""

LOG_COMPARISON_SQL = """
    t_unix_tstamp - unix_tstamp AS d,
    coalesce(contains(lower(user_location), lower(geo_city)), false)::INT AS loc,
    (category = aligned_client)::INT AS dev
"""

LOG_PAIRS_CTE = f"""{SHARES_CTE}, {POSTS_CTE},
pairs AS NOT MATERIALIZED (SELECT *, {LOG_COMPARISON_SQL} FROM shares JOIN posts USING (block)),
links AS (SELECT * FROM pairs WHERE d BETWEEN 1 AND 183 AND {cost_rule_sql()})"""


def labelled_pairs_cte(
    shares_table: str = "synth_shares", posts_table: str = "synth_posts"
) -> str:
    return f"""
compared AS NOT MATERIALIZED (
    SELECT *, t_unix_tstamp - unix_tstamp AS d,
           coalesce(t_unix_tstamp - unix_tstamp BETWEEN 1 AND 119, false)::INT AS soon,
           coalesce(contains(lower(t_synth_location), lower(synth_geo_city)), false)::INT AS loc,
           coalesce(synth_browser_category = t_synth_browser_category, false)::INT AS dev
    FROM {shares_table} JOIN {posts_table} ON synth_page_url = t_synth_page_url
),
pairs AS NOT MATERIALIZED (
    SELECT *, {TIME_SIMILARITY_SQL} AS sim, 3 * sim + loc + dev AS cost,
           ([-1.8, 6.2][soon + 1] + [-1.8, 6.2][loc + 1] + [-5.6, 2.3][dev + 1])::DOUBLE AS weight,
           {cost_rule_sql()} AS cost_links, soon + loc + dev = 3 AS weight_links,
           coalesce(true_match AND r_intent_time = d, false) AS is_true
    FROM compared
)"""


LABELLED_PAIRS_CTE = labelled_pairs_cte()


def classified_pairs_cte(pairs_table: str = "pairs") -> str:
    return f"""
judged AS (
    SELECT *, if(classifier = 'cost', cost_links, weight_links) AS linked,
           round(100 * if(classifier = 'cost', cost, weight))::INT AS score_cents
    FROM (VALUES ('cost'), ('probabilistic')) classifiers(classifier) LEFT JOIN {pairs_table} ON true
)"""


CONFUSION_CTE = """
confusion AS (
    SELECT classifier, count(is_true) AS pairs, count(*) FILTER (is_true) AS true_pairs,
           count(*) FILTER (linked AND is_true) AS tp, count(*) FILTER (NOT linked AND is_true) AS fn,
           count(*) FILTER (linked AND true_match AND NOT is_true) AS fp_wrong_share,
           count(*) FILTER (linked AND NOT true_match) AS fp_false_post,
           count(*) FILTER (NOT linked AND true_match AND NOT is_true) AS tn_wrong_share,
           count(*) FILTER (NOT linked AND NOT true_match) AS tn_false_post
    FROM judged GROUP BY classifier
)"""


def field_weights_sql(pairs_table: str) -> str:
    return f"""
SELECT field, count(*) FILTER (agrees = 1 AND is_true) AS agreeing_true,
       count(*) FILTER (agrees = 1 AND NOT is_true) AS agreeing_other,
       avg(agrees) FILTER (is_true) AS m, avg(agrees) FILTER (NOT is_true) AS u,
       log2(nullif(m, 0) / nullif(u, 0)) AS wm, log2(nullif(1 - m, 0) / nullif(1 - u, 0)) AS wu
FROM (
    SELECT field, is_true, CASE field WHEN 'time' THEN soon WHEN 'location' THEN loc ELSE dev END AS agrees
    FROM unnest(['time', 'location', 'device']) fields(field) LEFT JOIN {pairs_table} ON true
)
GROUP BY field
"""


def match_threshold_sql(pairs_table: str) -> str:
    return f"""
SELECT n AS pairs, yes AS true_pairs, log2(nullif(yes, 0) / nullif(n - yes, 0)) AS prior_weight,
       log2(9) AS target_weight, target_weight - prior_weight AS threshold
FROM (SELECT count(*) AS n, count(*) FILTER (is_true) AS yes FROM {pairs_table})
"""


def denoised_histogram_sql(pairs_table: str, group_expr: str = "0") -> str:
    """Return CTEs that build a denoised histogram of the delay column `d` for each value of `group_expr`."""
    return f"""
grouped AS (SELECT {group_expr} AS grp, d FROM {pairs_table} WHERE d BETWEEN -605 AND 1200),
floors AS (SELECT grp, count(*) FILTER (d BETWEEN -605 AND -10) // 120 AS noise_floor FROM grouped GROUP BY grp),
buckets AS (SELECT grp, d // 5 * 5 AS bucket, count(*) AS n FROM grouped WHERE d >= 0 GROUP BY ALL),
histogram AS (
    SELECT *, greatest(n - noise_floor, 0) AS reduced,
           (sum(reduced) OVER (PARTITION BY grp ORDER BY bucket))::BIGINT AS running,
           (sum(reduced) OVER (PARTITION BY grp))::BIGINT AS matches
    FROM buckets JOIN floors USING (grp)
)"""


PAST_HISTOGRAM_SQL = denoised_histogram_sql(
    "(SELECT t_intent_time AS d FROM past_pairs)"
)
