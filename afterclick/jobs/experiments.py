"""End-to-end experiments: generate labelled data, link it with both classifiers and compare their accuracy."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    when,
    xxhash64,
)

from afterclick.concurrency import run_concurrently
from afterclick.functions.accuracy import f1, precision, recall
from afterclick.functions.draws import DEFAULT_SEED
from afterclick.functions.times import shift_timestamp
from afterclick.jobs.generation import generate_dataset, measure_delays
from afterclick.jobs.inputs import labelled_paths
from afterclick.jobs.linking import evaluate_dataset
from afterclick.models import CLASSIFIERS, Band
from afterclick.operators import synthesis
from afterclick.operators.census import tally_pairs_in_band
from afterclick.operators.delays import false_delay_range
from afterclick.operators.evaluation import outcome_aggregates
from afterclick.operators.records import (
    LinkageDataset,
    conform_labelled_posts,
    conform_labelled_shares,
)
from afterclick.operators.reshaping import (
    explode_cases,
    union_by_name,
    with_empty_groups,
)
from afterclick.operators.synthesis import GeneratorConfig
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.tables import read_table, write_table
from afterclick.sources.workspace import materialize

SCENARIO_LAYOUT = Layout(
    "scenario",
    {"seed": "bigint", "match_fraction": "double", "corruption_rate": "double"},
)


@dataclass(frozen=True)
class ScenarioGrid:
    """Parameter grid in which each combination of values defines one scenario."""

    seeds: frozenset[int] = frozenset(range(DEFAULT_SEED, DEFAULT_SEED + 3))
    match_fractions: frozenset[float] = frozenset({0.1, synthesis.MATCH_FRACTION})
    corruption_rates: frozenset[float] = frozenset({0.2, synthesis.CORRUPTION_RATE})


def run_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    """Write a dataset to `output_dir`, evaluate both classifiers on the stored copy and write `metrics` beside it."""
    generate_dataset(spark, input_dir, output_dir, config)
    return write_table(
        evaluate_dataset(spark, *labelled_paths(output_dir)), f"{output_dir}/metrics"
    )


def repeat_experiment(
    spark: SparkSession, input_dir: str, grid: ScenarioGrid = ScenarioGrid()
) -> DataFrame:
    """Return each classifier's accuracy metrics and F1 margin over the other classifier for every scenario.

    Results are identical to calling `run_experiment` with each scenario's settings, but the logs are profiled once
    and all scenarios share the same joins instead of rerunning the full pipeline.
    """
    shares, posts = _generate_scenarios(spark, input_dir, grid)
    per_seed_url_key = col("page_url") * len(grid.seeds) + array_position(
        _sorted_array_literal(grid.seeds), col("seed")
    )
    shares = (
        conform_labelled_shares(shares, "seed")
        .withColumn("page_url", per_seed_url_key)
        .drop("seed")
    )
    posts = conform_labelled_posts(posts, *SCENARIO_LAYOUT.columns).withColumn(
        "page_url", per_seed_url_key
    )
    pair_counts = tally_pairs_in_band(
        shares,
        posts,
        Band.spanning(model.link_band for model in CLASSIFIERS),
        SCENARIO_LAYOUT.columns,
    )

    # False posts do not depend on the corruption rate, so they are generated once and replicated for every rate.
    rates = when(pair_counts.true_match, array("corruption_rate")).otherwise(
        _sorted_array_literal(grid.corruption_rates)
    )
    link_conditions = {model.name: model.accepts() for model in CLASSIFIERS}
    predictions = pair_counts.withColumn("corruption_rate", explode(rates)).select(
        "*", explode_cases("classifier", link_conditions, "linked")
    )
    group_keys = product(
        grid.seeds, grid.match_fractions, grid.corruption_rates, link_conditions
    )
    classifier_f1 = coalesce("f1", lit(0.0))
    other_f1 = (
        F.sum(classifier_f1).over(Window.partitionBy(SCENARIO_LAYOUT.columns))
        - classifier_f1
    )
    return (
        with_empty_groups(
            predictions, group_keys, SCENARIO_LAYOUT.plus(classifier="string").ddl
        )
        .groupBy(*SCENARIO_LAYOUT.columns, "classifier")
        .agg(*outcome_aggregates(col("linked")))
        .select("*", recall(), precision(), f1())
        .withColumn("f1_lead", classifier_f1 - other_f1)
    )


def _generate_scenarios(
    spark: SparkSession, input_dir: str, grid: ScenarioGrid
) -> LinkageDataset:
    """Generate shares for each seed and posts for each scenario.

    Linking ignores user ids and only compares URLs for equality, so ids are omitted and URLs are integer-encoded.
    """
    raw_shares = read_table(spark, input_dir, RAW_SHARES)
    raw_posts = read_table(spark, input_dir, RAW_POSTS)
    profile = measure_delays(spark, input_dir).require_signal()
    share_times, share_marginals, poster_marginals = run_concurrently(
        spark,
        lambda: synthesis.index_share_times(raw_shares),
        lambda: synthesis.compute_share_marginals(raw_shares, user_ids=False),
        lambda: synthesis.compute_poster_marginals(raw_posts, user_ids=False),
    )
    exploded_seeds = explode(_sorted_array_literal(grid.seeds))
    seeded_times = share_times.rows.withColumn("seed", exploded_seeds)
    sampled_shares = share_marginals.with_codes("page_url").draw(
        seeded_times, synthesis.SHARE_ATTRIBUTES, "rn", "seed"
    )
    shares = share_times._replace(
        rows=_materialize_sorted(
            sampled_shares, "synth_geo_city", "synth_browser_category"
        )
    )

    true_counts = {
        float(fraction): synthesis.true_post_count(shares.size, fraction)
        for fraction in sorted(grid.match_fractions)
    }
    slots = synthesis.post_slots(spark, shares.size).withColumn("seed", exploded_seeds)
    true_slots = slots.filter(slots.post_id <= max(true_counts.values()))
    false_slots = slots.filter(slots.post_id > min(true_counts.values()))

    def explode_match_fractions(posts: DataFrame) -> DataFrame:
        materialized_posts = _materialize_sorted(
            posts.drop("source_rn"), "t_synth_location", "t_synth_browser_category"
        )
        return materialized_posts.select(
            "*", explode_cases("match_fraction", true_counts, "true_posts")
        )

    # A post has the same source share in all scenarios with the same seed. Generate it once (true posts without
    # corruption, false posts without delay), then sample only the location or delay for each scenario.
    true_posts = (
        explode_match_fractions(
            synthesis.synthesize_true_posts(
                true_slots, shares, profile, "seed", corruption_rate=0.0
            )
        )
        .filter("post_id <= true_posts")
        .withColumn(
            "corruption_rate", explode(_sorted_array_literal(grid.corruption_rates))
        )
    )
    corrupted_location = synthesis.corrupt_location(
        "t_synth_location", "post_id", "seed", "corruption_rate"
    )
    delay_range = false_delay_range(
        shares.size - col("true_posts"), profile.noise_floor
    )
    false_posts = (
        explode_match_fractions(
            synthesis.synthesize_false_posts(
                false_slots, shares, poster_marginals, delay_range=0, seed="seed"
            )
        )
        .filter("post_id > true_posts")
        .withColumn(
            "r_intent_time",
            synthesis.sample_false_delay("post_id", delay_range, "seed"),
        )
        .withColumn("t_unix_tstamp", shift_timestamp("t_unix_tstamp", "r_intent_time"))
    )
    return LinkageDataset(
        shares.rows,
        union_by_name(
            true_posts.withColumn("t_synth_location", corrupted_location), false_posts
        ),
    )


def _materialize_sorted(
    df: DataFrame, location_col: str, category_col: str
) -> DataFrame:
    """Materialize `df`, sorting within partitions to cluster similar rows so that later shuffles compress well."""
    return materialize(
        df.sortWithinPartitions(xxhash64(location_col), category_col, "seed")
    )


def _sorted_array_literal(values: frozenset) -> Column:
    return lit(sorted(values))
