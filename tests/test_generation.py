"""Test synthetic data generation: invariants, expected distributions and reproducibility."""

from collections import Counter
from pathlib import Path

import pytest

from afterclick.jobs.experiments import ScenarioGrid, repeat_experiment, run_experiment
from afterclick.jobs.generation import (
    build_pair_table,
    generate_dataset,
    generate_from_logs,
)
from afterclick.jobs.inputs import log_paths
from afterclick.operators import synthesis
from afterclick.operators.delays import NoSignalError
from afterclick.operators.records import union_shares_and_posts
from afterclick.operators.synthesis import GeneratorConfig, true_post_count
from afterclick.plans import (
    accuracy,
    blocks,
    delays,
    generator_steps,
    linkage_steps,
    preparation,
    synthetic,
)
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from tests.comparing import (
    assert_matches_distribution,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.datasets import make_edge_case_tables, write_data_folder, write_rows


def count_values(data_dir, columns, table):
    """Count the occurrences of each value, or tuple of values, in the given columns."""
    return Counter(
        row[0] if len(row) == 1 else row
        for row in run_sql(data_dir, f"SELECT {columns} FROM {table}")
    )


def count_clean_share_values(data_dir, column):
    return count_values(data_dir, column, f"({preparation.CLEAN_SHARES_SQL})")


def delay_weights(data_dir):
    return dict(
        run_sql(
            data_dir, f"SELECT bucket, reduced FROM ({delays.INTENT_TIME_PROFILE_SQL})"
        )
    )


def get_rows_by_rn(data_dir, table):
    return {row[0]: row for row in run_sql(data_dir, f"SELECT * FROM {table}")}


def independent_joint_distribution(left_counts, right_counts):
    return {
        (a, b): left_counts[a] * right_counts[b]
        for a in left_counts
        for b in right_counts
    }


def assert_post_consistent_with_share(post, share):
    _, time, cookie, category, url, city = share
    assert (post.t_synth_page_url, post.t_unix_tstamp) == (
        url,
        None if time is None else time + post.r_intent_time,
    )
    if post.true_match:
        assert (post.t_synth_domain_userid, post.t_synth_browser_category) == (
            cookie,
            category,
        )
        assert post.t_synth_location in ("Nederland", city)


def test_true_post_count_is_free_of_floating_point_error():
    assert [
        true_post_count(num_posts) for num_posts in (0, 3, 4, 10, 10**17 + 10)
    ] == [0, 0, 1, 3, 3 * 10**16 + 3]
    assert true_post_count(100, 0.29) == 29


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_synthetic_shares_preserve_timestamps_and_marginals_but_not_correlations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    shares = sorted(synthetic.synthesize_shares(spark, data_dir).collect())
    times = run_sql(
        data_dir, "SELECT unix_tstamp FROM raw_shares ORDER BY 1 NULLS FIRST"
    )
    assert [share[:2] for share in shares] == [
        (rn, *time) for rn, time in enumerate(times, start=1)
    ]
    assert_matches_distribution(
        (share.synth_domain_userid for share in shares),
        count_clean_share_values(data_dir, "domain_userid"),
    )
    for column in ("geo_city", "page_url"):
        sampled = (
            (share.synth_browser_category, share[f"synth_{column}"]) for share in shares
        )
        assert_matches_distribution(
            sampled,
            independent_joint_distribution(
                count_clean_share_values(data_dir, "browser_category"),
                count_clean_share_values(data_dir, column),
            ),
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_true_posts_are_consistent_with_source_share(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shares = get_rows_by_rn(data_dir, "synth_shares")
    posts = synthetic.synthesize_true_posts(spark, data_dir).collect()
    assert sorted(post.post_id for post in posts) == list(
        range(1, 3 * len(shares) // 10 + 1)
    )
    for post in posts:
        assert post.true_match
        assert_post_consistent_with_share(post, shares[post.source_rn])
    assert_matches_distribution(
        (post.r_intent_time for post in posts), delay_weights(data_dir)
    )
    assert_matches_distribution(
        (post.t_synth_location == "Nederland" for post in posts),
        {True: 0.805, False: 0.195},
    )
    assert_matches_distribution(
        (post.t_synth_page_url for post in posts),
        count_values(data_dir, "synth_page_url", "synth_shares"),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_false_posts_have_independently_sampled_attributes_and_uniform_delays(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    shares = get_rows_by_rn(data_dir, "synth_shares")
    posts = synthetic.synthesize_false_posts(spark, data_dir).collect()
    assert sorted(post.post_id for post in posts) == list(
        range(1, len(shares) - 3 * len(shares) // 10 + 1)
    )
    for post in posts:
        assert not post.true_match
        assert_post_consistent_with_share(post, shares[post.source_rn])

    ((_, noise_floor),) = run_sql(data_dir, generator_steps.NOISE_FLOOR_SQL)
    max_delay = 5 * len(posts) // noise_floor if noise_floor else 1200
    assert max(post.r_intent_time for post in posts) <= max_delay
    assert_matches_distribution(
        (post.r_intent_time // 500 for post in posts),
        Counter(d // 500 for d in range(max_delay + 1)),
    )
    account_counts = count_values(data_dir, "t_user_anonymized", "raw_posts")
    assert_matches_distribution(
        (post.t_synth_domain_userid for post in posts), account_counts
    )
    device_counts_sql = f"SELECT category, sum(fetches) FROM ({linkage_steps.POST_DEVICE_CATEGORY_SQL}) GROUP BY 1"
    expected_joint = independent_joint_distribution(
        dict(run_sql(data_dir, device_counts_sql)),
        count_values(data_dir, "user_location", "raw_posts"),
    )
    assert_matches_distribution(
        ((post.t_synth_browser_category, post.t_synth_location) for post in posts),
        expected_joint,
    )


def test_slots_are_a_random_permutation_of_distinct_posts(spark, awkward_dir):
    slots = sorted(synthetic.split_post_slots(spark, awkward_dir).collect())
    assert [slot.t_id for slot in slots] == sorted(
        count_values(awkward_dir, "t_id", "raw_posts")
    )
    assert sorted(slot[1:] for slot in slots) == [
        (slot, slot <= 120) for slot in range(1, 401)
    ]
    assert_matches_distribution(
        (slot.true_match for slot in slots[:120]), {True: 0.3, False: 0.7}
    )


def test_columns_in_a_donor_group_come_from_the_same_row(spark, awkward_dir):
    raw_shares = get_rows_by_rn(awkward_dir, "raw_shares")
    samples = synthetic.sample_donor_groups(spark, awkward_dir).collect()
    assert sorted(row.sample_id for row in samples) == list(
        range(1, len(raw_shares) + 1)
    )
    for row in samples:
        article = raw_shares[row.article_rn]
        reader = raw_shares[row.reader_rn]
        city = raw_shares[row.city_rn]
        assert row[4:] == (
            article[2],
            article[3],
            reader[1],
            reader[4],
            reader[5],
            city[6],
        )
    assert sum(row.article_rn in (row.reader_rn, row.city_rn) for row in samples) < 10
    assert len({row.city_rn for row in samples}) == pytest.approx(
        0.632 * len(raw_shares), rel=0.1
    )


@pytest.mark.parametrize(
    "query",
    [
        synthetic.generate_dataset,
        synthetic.split_post_slots,
        synthetic.sample_donor_groups,
        generator_steps.union_posts,
        blocks.sample_blocked_pairs,
        accuracy.bootstrap_f1_intervals,
    ],
)
def test_seeded_output_is_independent_of_input_order_and_partitioning(
    spark, request, awkward_dir, reordered_dir, query
):
    expected = query(spark, awkward_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(query(spark, reordered_dir), expected)


def test_different_seeds_produce_different_rows(spark, awkward_dir):
    first_rows, second_rows = (
        set(synthetic.split_post_slots(spark, awkward_dir, seed).collect())
        for seed in (1, 2)
    )
    assert len(first_rows & second_rows) < 10


def test_generate_dataset_overwrites_partial_output_with_consistent_dataset(
    spark, awkward_dir, tmp_path
):
    build_pair_table(spark, *log_paths(awkward_dir), f"{tmp_path}/pairs")
    output_dir = write_data_folder(
        tmp_path / "out", {"synth_posts": make_edge_case_tables()["synth_posts"]}
    )
    config = GeneratorConfig(seed=5, true_posts=70, false_posts=30)

    dataset = generate_dataset(
        spark, awkward_dir, output_dir, config, f"{tmp_path}/pairs", single_file=True
    )

    shares = get_rows_by_rn(output_dir, "synth_shares")
    posts = sorted(dataset.posts.collect())
    assert [(post.post_id, post.true_match) for post in posts] == [
        (post_id, post_id <= 70) for post_id in range(1, 101)
    ]
    for post in posts:
        assert_post_consistent_with_share(post, shares[post.source_rn])
    assert len(list(Path(output_dir).glob("synth_*.parquet/*.parquet"))) == 2


def test_generate_dataset_fails_before_writing_if_all_delays_are_noise(spark, tmp_path):
    uniform_pairs = [("u", 0, delay) for delay in range(-605, 1201, 5)]
    data_dir = write_data_folder(
        tmp_path / "in", {**make_edge_case_tables(), "past_pairs": uniform_pairs}
    )
    with pytest.raises(NoSignalError, match="noise floor of 1 "):
        generate_dataset(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(NoSignalError):
        synthetic.synthesize_true_posts(spark, data_dir)


def test_true_and_false_posts_with_same_id_are_sampled_independently(
    spark, awkward_dir
):
    true_pairs, false_pairs = (
        {(post.post_id, post.source_rn) for post in query(spark, awkward_dir).collect()}
        for query in (synthetic.synthesize_true_posts, synthetic.synthesize_false_posts)
    )
    assert len(true_pairs & false_pairs) < 5


def test_generating_from_logs_matches_generating_from_pair_table(
    spark, awkward_dir, tmp_path
):
    for layout in (RAW_SHARES, RAW_POSTS):
        write_rows(
            tmp_path / "logs" / f"{layout.name}.parquet",
            layout,
            make_edge_case_tables()[layout.name],
        )
    build_pair_table(spark, *log_paths(awkward_dir), f"{tmp_path}/pairs")
    expected = union_shares_and_posts(
        *generate_dataset(
            spark, awkward_dir, f"{tmp_path}/a", pairs_path=f"{tmp_path}/pairs"
        )
    )
    assert_same_rows(
        union_shares_and_posts(
            *generate_dataset(spark, f"{tmp_path}/logs", f"{tmp_path}/b")
        ),
        expected,
    )
    assert_same_rows(synthetic.generate_from_logs(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("job", "side"),
    [
        (generate_dataset, "post"),
        (generate_from_logs, "post"),
        (generate_from_logs, "share"),
    ],
)
def test_empty_log_raises_and_preserves_existing_output(spark, tmp_path, job, side):
    data_dir = write_data_folder(
        tmp_path / "in", {**make_edge_case_tables(), f"raw_{side}s": []}
    )
    output_dir = Path(write_data_folder(tmp_path / "out", make_edge_case_tables()))
    paths_before = sorted(output_dir.rglob("*"))
    with pytest.raises(ValueError, match=f"the {side} log is empty"):
        job(spark, data_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before


def test_grid_scenario_matches_single_experiment_with_same_config(
    spark, awkward_dir, tmp_path
):
    config = GeneratorConfig(seed=8, match_fraction=0.5, corruption_rate=0.1)
    single_run = run_experiment(spark, awkward_dir, str(tmp_path), config)
    assert_matches_sql(
        single_run.drop("fp", "tn"), str(tmp_path), accuracy.EVALUATE_CLASSIFIERS_SQL
    )

    grid = ScenarioGrid(frozenset({7, 8}), frozenset({0.2, 0.5}), frozenset({0.1, 1.0}))
    scenarios = repeat_experiment(spark, awkward_dir, grid).collect()
    assert len(scenarios) == 16
    same_config_rows = [row[3:10] for row in scenarios if row[:3] == (8, 0.5, 0.1)]
    assert_same_rows(
        single_run.select("classifier", "tp", "fp", "fn", "recall", "precision", "f1"),
        same_config_rows,
    )


def test_scenarios_look_up_each_post_once_and_encode_urls_as_integers(
    spark, awkward_dir, tmp_path, monkeypatch
):
    config = GeneratorConfig(seed=7, match_fraction=0.2, corruption_rate=0.9)
    single_run = run_experiment(spark, awkward_dir, str(tmp_path), config)
    original_lookup = synthesis.lookup_by_row_index
    lookup_calls = []

    def spy_lookup(posts, donors, *args, **kwargs):
        lookup_calls.append((posts.count(), dict(donors.rows.dtypes)["synth_page_url"]))
        return original_lookup(posts, donors, *args, **kwargs)

    monkeypatch.setattr(synthesis, "lookup_by_row_index", spy_lookup)
    grid = ScenarioGrid(frozenset({7, 8}), frozenset({0.2, 0.5}), frozenset({0.1, 0.9}))
    scenarios = repeat_experiment(spark, awkward_dir, grid).collect()
    same_config_rows = [row[3:7] for row in scenarios if row[:3] == (7, 0.2, 0.9)]
    assert_same_rows(
        single_run.select("classifier", "tp", "fp", "fn"), same_config_rows
    )
    num_shares = len(make_edge_case_tables()["raw_shares"])
    assert lookup_calls == [
        (2 * (num_shares // 2), "bigint"),
        (2 * (num_shares - num_shares // 5), "bigint"),
    ]


def test_cost_model_has_higher_recall_and_f1_but_lower_precision(spark, sample_dir):
    cost, probabilistic = sorted(synthetic.run_experiment(spark, sample_dir).collect())
    assert cost.recall > probabilistic.recall and cost.f1 > probabilistic.f1
    assert cost.precision < probabilistic.precision
    assert all(
        row.f1_lead > 0
        for row in synthetic.repeat_experiment(spark, sample_dir).collect()
        if row[3] == "cost"
    )


def test_individual_sampling_steps(spark, awkward_dir):
    raw_shares = get_rows_by_rn(awkward_dir, "raw_shares")
    synth_shares = get_rows_by_rn(awkward_dir, "synth_shares")

    draws = dict(generator_steps.random_index(spark, awkward_dir).collect())
    assert draws.keys() == raw_shares.keys()
    intervals = run_sql(awkward_dir, generator_steps.CDF_INTERVALS_SQL)
    expected_joined = [
        (rn, draw, url, lo, hi)
        for rn, draw in draws.items()
        for url, _, lo, hi in intervals
        if lo < draw <= hi
    ]
    assert len(expected_joined) == len(raw_shares)
    assert_same_rows(generator_steps.range_join(spark, awkward_dir), expected_joined)

    resampled = generator_steps.resample_column(spark, awkward_dir).collect()
    rows_without_city = run_sql(
        awkward_dir,
        f"SELECT * EXCLUDE (geo_city) FROM ({preparation.CLEAN_SHARES_SQL})",
    )
    assert_same_rows((row[:-1] for row in resampled), rows_without_city)
    city_counts = count_clean_share_values(awkward_dir, "geo_city")
    original_cities = dict(
        run_sql(
            awkward_dir, f"SELECT rn, geo_city FROM ({preparation.CLEAN_SHARES_SQL})"
        )
    )
    unchanged_probability = (
        sum(count**2 for count in city_counts.values()) / city_counts.total() ** 2
    )
    assert_matches_distribution((row.geo_city for row in resampled), city_counts)
    unchanged = (row.geo_city == original_cities[row.rn] for row in resampled)
    assert_matches_distribution(
        unchanged, {True: unchanged_probability, False: 1 - unchanged_probability}
    )

    donors = generator_steps.sample_donors(spark, awkward_dir).collect()
    assert len(donors) == 400 and all(
        row[2:] == (synth_shares[row.rn][4], synth_shares[row.rn][1]) for row in donors
    )
    assert len({row.rn for row in donors}) == pytest.approx(
        0.632 * len(synth_shares), rel=0.1
    )

    split_rows = generator_steps.random_split(spark, awkward_dir).collect()
    synth_posts = get_rows_by_rn(awkward_dir, "synth_posts")
    label_counts = count_values(awkward_dir, "true_match", "synth_posts")
    assert Counter(row.true_match for row in split_rows) == label_counts
    old_and_new_labels = (
        (synth_posts[row.post_id][5], row.true_match) for row in split_rows
    )
    assert_matches_distribution(
        old_and_new_labels, independent_joint_distribution(label_counts, label_counts)
    )

    unioned_posts = sorted(generator_steps.union_posts(spark, awkward_dir).collect())
    assert [(post.post_id, post.true_match) for post in unioned_posts] == [
        (n, n <= 120) for n in range(1, 401)
    ]
    for post in unioned_posts:
        assert_post_consistent_with_share(post, synth_shares[post.source_rn])

    sampled_delays = dict(
        generator_steps.sample_intent_time(spark, awkward_dir).collect()
    )
    assert sampled_delays.keys() == synth_shares.keys()
    assert_matches_distribution(sampled_delays.values(), delay_weights(awkward_dir))

    location_rows = generator_steps.corrupt_location(spark, awkward_dir).collect()
    outcomes = (
        "kept" if location == city else location for _, city, location in location_rows
    )
    assert_matches_distribution(outcomes, {"Nederland": 0.805, "kept": 0.195})
