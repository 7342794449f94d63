"""Fidelity and disclosure risk metrics that compare synthetic shares with real shares."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, try_divide

from afterclick.functions.numbers import floor_div, total
from afterclick.functions.times import DAY, HOUR
from afterclick.operators.records import select_share_identifiers
from afterclick.operators.reshaping import (
    aggregate_grouping_sets,
    union_by_name,
    with_empty_groups,
)
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import RAW_SHARES, SYNTH_SHARES
from afterclick.sources.tables import read_table

IDENTIFIERS = ("category", "url", "cookie", "city")
FIELD_SETS = {
    "cookie": ["cookie"],
    "time": ["time"],
    "url_city": ["url", "city"],
    "url_city_category": ["url", "city", "category"],
    "url_city_category_hour": ["url", "city", "category", "hour"],
}


def _union_raw_and_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        select_share_identifiers(read_table(spark, data_dir, RAW_SHARES)).withColumn(
            "dataset", lit("raw")
        ),
        select_share_identifiers(read_table(spark, data_dir, SYNTH_SHARES)).withColumn(
            "dataset", lit("synth")
        ),
    )


def _count_dataset_rows(dataset: str) -> Column:
    return count_if(col("dataset") == dataset).alias(dataset)


BOTH_DATASETS_SQL = f"""
{sql.SHARES_CTE},
records AS (
    SELECT 'raw' AS dataset, category::VARCHAR AS category, block AS url, domain_userid AS cookie, filled_city AS city,
           unix_tstamp AS t
    FROM shares
    UNION ALL
    SELECT 'synth', synth_browser_category::VARCHAR, synth_page_url, synth_domain_userid, synth_geo_city, unix_tstamp
    FROM synth_shares
)"""


def synthetic_marginal_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between each attribute's real and synthetic marginal distributions."""
    shares = _union_raw_and_synthetic(spark, data_dir)
    grouping_sets = {identifier: [identifier] for identifier in IDENTIFIERS}
    value_counts = aggregate_grouping_sets(
        shares,
        "identifier",
        grouping_sets,
        _count_dataset_rows("raw"),
        _count_dataset_rows("synth"),
    )
    raw_count, synth_count = (
        shares.agg(_count_dataset_rows(dataset)).scalar()
        for dataset in ("raw", "synth")
    )
    value_counts = value_counts.withColumn(
        "gap", F.abs(try_divide("raw", raw_count) - try_divide("synth", synth_count))
    )
    return (
        with_empty_groups(
            value_counts,
            [(identifier,) for identifier in grouping_sets],
            "identifier string",
        )
        .groupBy("identifier")
        .agg(
            expr("count_if(raw > 0) AS raw_values"),
            expr("count_if(synth > 0) AS synth_values"),
            expr("count_if(raw = 0) AS unseen_values"),
            expr("sum(gap) / 2 AS total_variation"),
            expr("max(gap) AS largest_gap"),
        )
    )


SYNTHETIC_MARGINAL_FIDELITY_SQL = f"""
WITH {BOTH_DATASETS_SQL},
counts AS (
    SELECT identifier, count(*) FILTER (dataset = 'raw') AS r, count(*) FILTER (dataset = 'synth') AS s
    FROM unnest(['category', 'url', 'cookie', 'city']) identifiers(identifier) LEFT JOIN records ON true
    GROUP BY identifier,
             CASE identifier WHEN 'category' THEN category WHEN 'url' THEN url WHEN 'cookie' THEN cookie ELSE city END
),
gaps AS (
    SELECT *, abs(r / nullif(sum(r) OVER whole, 0) - s / nullif(sum(s) OVER whole, 0)) AS gap
    FROM counts WINDOW whole AS (PARTITION BY identifier)
)
SELECT identifier, count(*) FILTER (r > 0) AS raw_values, count(*) FILTER (s > 0) AS synth_values,
       count(*) FILTER (r = 0 AND s > 0) AS unseen_values, sum(gap) / 2 AS total_variation, max(gap) AS largest_gap
FROM gaps GROUP BY identifier
"""


def attribute_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise mutual information in each dataset to show which attributes must be sampled jointly.

    Deriving it from entropies as H(a) + H(b) - H(a, b) takes one aggregation and avoids joining back on
    high-frequency values. An empty dataset yields zero combinations and zero mutual information.
    """
    shares = _union_raw_and_synthetic(spark, data_dir).withColumn(
        "day", floor_div("time", DAY)
    )
    attributes = sorted([*IDENTIFIERS, "day"])
    attribute_pairs = list(combinations(attributes, 2))
    grouping_sets = {
        " ".join(columns): columns for columns in [*zip(attributes), *attribute_pairs]
    }
    entropies = (
        aggregate_grouping_sets(
            shares, "columns", grouping_sets, count("*").alias("n"), within=["dataset"]
        )
        .groupBy("dataset", "columns")
        .agg(
            expr(
                "struct(count(*) AS combinations, log2(sum(n)) - sum(n * log2(n)) / sum(n) AS bits) AS entropy"
            )
        )
    )
    entropies_by_dataset = (
        with_empty_groups(entropies, [("raw",), ("synth",)], "dataset string")
        .groupBy("dataset")
        .agg(
            expr(
                "map_from_entries(collect_list((columns, entropy)) FILTER (WHERE columns IS NOT NULL)) AS of"
            )
        )
    )
    return (
        entropies_by_dataset.select(
            "*", explode(lit([list(pair) for pair in attribute_pairs])).alias("couple")
        )
        .selectExpr(
            "*",
            "couple[0] AS attribute_a",
            "couple[1] AS attribute_b",
            "of[array_join(couple, ' ')] AS joint",
        )
        .selectExpr(
            "dataset",
            "attribute_a",
            "attribute_b",
            "nvl(joint.combinations, 0) AS combinations",
            "greatest(of[attribute_a].bits + of[attribute_b].bits - joint.bits, 0) AS mutual_information",
        )
    )


ATTRIBUTE_DEPENDENCE_SQL = f"""
WITH {BOTH_DATASETS_SQL},
cells AS (
    SELECT dataset, id, unnest(['category', 'city', 'cookie', 'day', 'url']) AS attribute,
           unnest([category, city, cookie, floor(t / 86400)::VARCHAR, url]) AS val
    FROM (SELECT *, row_number() OVER (ORDER BY dataset, category, city, cookie, t, url) AS id FROM records)
),
joint AS (
    SELECT a.dataset, a.attribute AS attribute_a, b.attribute AS attribute_b, a.val AS x, b.val AS y, count(*) AS n
    FROM cells a JOIN cells b ON a.id = b.id AND a.attribute < b.attribute GROUP BY ALL
),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY dataset, attribute_a, attribute_b) AS everything,
           sum(n) OVER (PARTITION BY dataset, attribute_a, attribute_b, x) AS nx,
           sum(n) OVER (PARTITION BY dataset, attribute_a, attribute_b, y) AS ny
    FROM joint
),
attributes AS (SELECT unnest(['category', 'city', 'cookie', 'day', 'url']) AS name),
couples AS (
    SELECT unnest(['raw', 'synth']) AS dataset, a.name AS attribute_a, b.name AS attribute_b
    FROM attributes a JOIN attributes b ON a.name < b.name
)
SELECT dataset, attribute_a, attribute_b, count(n) AS combinations,
       coalesce(sum(n / everything * log2(n * everything / (nx * ny))), 0) AS mutual_information
FROM couples LEFT JOIN margins USING (dataset, attribute_a, attribute_b) GROUP BY ALL
"""


def synthetic_disclosure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field set, count the synthetic shares that match real ones and those that identify a single reader."""
    shares = _union_raw_and_synthetic(spark, data_dir).withColumn(
        "hour", floor_div("time", HOUR)
    )
    # Compare cookies within a group by their 64-bit hash to avoid a sort-based aggregation.
    cookie_hash = expr(
        "if(dataset = 'raw' AND cookie IS NOT NULL, xxhash64(cookie), NULL)"
    )
    has_single_reader = (F.min("reader") == F.max("reader")).alias("one_reader")
    group_counts = aggregate_grouping_sets(
        shares.withColumn("reader", cookie_hash),
        "field_set",
        FIELD_SETS,
        _count_dataset_rows("raw"),
        _count_dataset_rows("synth"),
        has_single_reader,
    )
    not_null_filter = " OR ".join(
        " AND ".join(
            [f"field_set = '{name}'", *(f"{field} IS NOT NULL" for field in fields)]
        )
        for name, fields in FIELD_SETS.items()
    )
    return (
        with_empty_groups(
            group_counts.filter(not_null_filter),
            [(name,) for name in FIELD_SETS],
            "field_set string",
        )
        .groupBy("field_set")
        .agg(
            total("synth").alias("checked"),
            total("synth", col("raw") > 0).alias("coinciding"),
            total("synth", col("one_reader")).alias("singled_out"),
        )
    )


SYNTHETIC_DISCLOSURE_CHECK_SQL = f"""
WITH {BOTH_DATASETS_SQL},
field_sets AS (SELECT ['cookie', 'time', 'url_city', 'url_city_category', 'url_city_category_hour'] AS names),
keyed AS (
    SELECT dataset, cookie, unnest(names) AS field_set,
           unnest([[cookie], [t::VARCHAR], [url, city], [url, city, category],
                   [url, city, category, floor(t / 3600)::VARCHAR]]) AS fields
    FROM records, field_sets
),
real_groups AS (
    SELECT field_set, fields, count(DISTINCT cookie) AS readers FROM keyed WHERE dataset = 'raw' GROUP BY ALL
),
checked AS (SELECT field_set, fields FROM keyed WHERE dataset = 'synth' AND list_count(fields) = len(fields))
SELECT field_set, count(fields) AS checked, count(readers) AS coinciding, count(*) FILTER (readers = 1) AS singled_out
FROM (SELECT unnest(names) AS field_set FROM field_sets)
LEFT JOIN checked USING (field_set) LEFT JOIN real_groups USING (field_set, fields)
GROUP BY field_set
"""
