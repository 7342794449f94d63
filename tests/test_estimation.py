"""Test fitted and approximate results against reference computations and held-out accuracy."""

import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from afterclick.jobs.inputs import labelled_paths, read_labelled
from afterclick.jobs.training import refit_cost_weights, refit_probabilistic
from afterclick.operators import learning
from afterclick.operators.bootstrap import ORIGINAL_SAMPLE_ID, resample_totals
from afterclick.operators.linking import label_pairs, link
from afterclick.plans import accuracy, audience, blocks, common_sql, weights
from afterclick.sources.model_files import load_model
from tests.comparing import assert_same_rows, run_sql
from tests.datasets import make_edge_case_tables, write_data_folder

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]


def query_labelled(data_dir, select_sql):
    return run_sql(data_dir, f"WITH {common_sql.LABELLED_PAIRS_CTE} {select_sql}")


def query_logs(data_dir, select_sql):
    return run_sql(data_dir, f"WITH {common_sql.LOG_PAIRS_CTE} {select_sql}")


def average_precision(scored_labels):
    seen, true_positives, area = 0, 0, 0.0
    for _, ties in groupby(
        sorted(scored_labels, reverse=True), key=lambda entry: entry[0]
    ):
        labels = [is_true for _, is_true in ties]
        seen = seen + len(labels)
        true_positives = true_positives + sum(labels)
        area += sum(labels) * true_positives / seen
    return area / true_positives


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_expectation_maximisation_matches_reference_implementation(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    patterns_sql = (
        "SELECT d BETWEEN 1 AND 119, loc, dev FROM pairs WHERE d BETWEEN -605 AND 1200"
    )
    patterns = Counter(query_logs(data_dir, patterns_sql))

    def likelihood(pattern, rates):
        return math.prod(
            rate if agrees else 1 - rate for agrees, rate in zip(pattern, rates)
        )

    def agreement_rates(counts):
        return [
            sum(n for pattern, n in counts.items() if pattern[field])
            / sum(counts.values())
            for field in range(3)
        ]

    p, m, u = 0.0166, [0.721, 0.2, 0.981], [0.010, 0.0175, 0.203]
    for _ in range(200):
        matches = {
            x: n
            * p
            * likelihood(x, m)
            / (p * likelihood(x, m) + (1 - p) * likelihood(x, u))
            for x, n in patterns.items()
        }
        non_matches = {x: n - matches[x] for x, n in patterns.items()}
        p, m, u = (
            sum(matches.values()) / patterns.total(),
            agreement_rates(matches),
            agreement_rates(non_matches),
        )
    assert_same_rows(
        weights.em_field_weights(spark, data_dir),
        zip(("time", "location", "device"), m, u, [p] * 3),
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_logistic_coefficients_have_zero_gradient_and_are_saved(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    fitted = dict(
        refit_cost_weights(spark, *labelled_paths(data_dir), str(tmp_path)).collect()
    )
    coefficients = np.array(
        [fitted[term] for term in ("intercept", "time", "location", "device")]
    )
    pairs = np.array(
        query_labelled(
            data_dir,
            "SELECT 1, sim, loc, dev, is_true FROM pairs WHERE d BETWEEN 0 AND 1200",
        )
    )
    log_odds = pairs[:, :4] @ coefficients
    gradient = pairs[:, :4].T @ (
        1 / (1 + np.exp(-log_odds)) - pairs[:, 4]
    ) + coefficients * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-7

    links = link(*read_labelled(spark, data_dir), load_model(spark, str(tmp_path)))
    assert (
        links.filter("t_intent_time BETWEEN 0 AND 1200").count()
        == (log_odds >= 0).sum()
    )


def test_linking_with_refitted_weights_reproduces_reported_counts(
    spark, sample_dir, tmp_path
):
    reported = refit_probabilistic(
        spark, *labelled_paths(sample_dir), str(tmp_path)
    ).first()
    links = label_pairs(
        link(*read_labelled(spark, sample_dir), load_model(spark, str(tmp_path)))
    )
    label_counts = Counter(
        row.is_true for row in links.filter("post_id % 5 = 0").collect()
    )
    assert (label_counts[True], label_counts[False]) == (reported.tp, reported.fp)
    assert reported.tp > 0


def test_estimators_handle_empty_input(spark, empty_dir):
    assert {
        row[1:] for row in weights.em_field_weights(spark, empty_dir).collect()
    } == {(None, None, None)}
    assert [
        row.coefficient
        for row in weights.fit_logistic_link_model(spark, empty_dir).collect()
    ] == [None] * 4
    assert {
        row[1:] for row in accuracy.bootstrap_f1_intervals(spark, empty_dir).collect()
    } == {(0, 0, 0)}
    for query in (
        weights.learned_link_classifier,
        blocks.approx_heavy_keys,
        audience.approx_article_audience,
    ):
        assert query(spark, empty_dir).collect() == []


def test_learned_classifier_is_calibrated_and_outperforms_cost_score(spark, sample_dir):
    scored = weights.learned_link_classifier(spark, sample_dir).collect()
    held_out = query_labelled(
        sample_dir,
        "SELECT rn, post_id, is_true, cost FROM pairs WHERE d BETWEEN 0 AND 1200 AND post_id % 5 = 0",
    )
    assert_same_rows((row[:3] for row in scored), (row[:3] for row in held_out))
    assert sum(row.probability for row in scored) == pytest.approx(
        sum(row.is_true for row in scored), rel=0.1
    )
    learned_ap, baseline_ap = (
        average_precision([(row[3], row[2]) for row in rows])
        for rows in (scored, held_out)
    )
    assert learned_ap > baseline_ap + 0.1


def test_held_out_labels_do_not_leak_into_learned_classifier(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    tables["synth_posts"] = [
        (*post[:5], not post[5], post[6], 30) if post[0] % 5 == 0 else post
        for post in tables["synth_posts"]
    ]
    before, after = (
        {
            row[:2]: row.probability
            for row in weights.learned_link_classifier(spark, data_dir).collect()
        }
        for data_dir in (awkward_dir, write_data_folder(tmp_path, tables))
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_bootstrap_resamples_preserve_sample_size(spark):
    units = spark.range(2_000).selectExpr("1L AS one", "id % 1500 AS value")
    totals = {
        row.resample: row
        for row in resample_totals(units, resamples=1_000, seed=1).collect()
    }
    values = np.arange(2_000) % 1_500
    assert totals.pop(ORIGINAL_SAMPLE_ID).value == values.sum()
    assert {row.one for row in totals.values()} == {2_000}
    assert np.std([row.value for row in totals.values()]) == pytest.approx(
        values.std() * math.sqrt(2_000), rel=0.1
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_bootstrap_intervals_match_numpy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    per_article_sql = """
        SELECT count(*) FILTER (cost_links AND is_true), count(*) FILTER (weight_links AND is_true),
               count(*) FILTER (cost_links), count(*) FILTER (weight_links), count(*) FILTER (is_true)
        FROM pairs GROUP BY synth_page_url ORDER BY synth_page_url"""
    articles = np.array(query_labelled(data_dir, per_article_sql))
    resampled = articles[
        np.random.default_rng(0).integers(len(articles), size=(10_000, len(articles)))
    ].sum(axis=1)
    totals = np.vstack([articles.sum(axis=0), resampled])
    cost_f1, probabilistic_f1 = (2 * totals[:, :2] / (totals[:, 2:4] + totals[:, 4:])).T
    reference = {
        "cost": cost_f1,
        "probabilistic": probabilistic_f1,
        "difference": cost_f1 - probabilistic_f1,
    }

    intervals = accuracy.bootstrap_f1_intervals(spark, data_dir).collect()
    assert len(intervals) == 3
    for statistic, estimate, low, high in intervals:
        bounds = np.percentile(reference[statistic][1:], [1, 4, 96, 99])
        assert estimate == pytest.approx(reference[statistic][0])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def make_high_cardinality_shares(num_readers):
    """Build a share log that far exceeds sketch capacity, with cookies above and below the heavy-key threshold."""
    template = make_edge_case_tables()["raw_shares"][0]
    cookies = (
        [f"c{n}" for n in range(num_readers)]
        + ["heavy"] * 304
        + ["light"] * 240
        + [""] * 500
    )
    return {
        "raw_shares": [
            (n, c, "u", n % 2 * 3_000_000, *template[4:]) for n, c in enumerate(cookies)
        ]
    }


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("crowd"), make_high_cardinality_shares(59_700), files=3
    )


@pytest.mark.parametrize("folder", [*DATA_DIR_FIXTURES, "crowd_dir"])
def test_approx_heavy_keys_are_complete_and_within_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT kind, val, count(*), sum(count(*)) OVER (PARTITION BY kind) FROM (
            SELECT unnest(['share_url', 'cookie']) AS kind, unnest([block, domain_userid]) AS val FROM shares
            UNION ALL SELECT unnest(['post_url', 'account']), unnest([block, t_user_anonymized]) FROM fetches
        ) GROUP BY kind, val"""
    estimates = {
        row[:2]: row.estimated_rows
        for row in blocks.approx_heavy_keys(spark, data_dir).collect()
    }
    for kind, value, row_count, total_rows in query_logs(data_dir, exact_sql):
        if (kind, value) in estimates:
            assert value is not None and row_count >= 0.004 * total_rows
            assert abs(estimates.pop((kind, value)) - row_count) <= 0.001 * total_rows
        else:
            assert value is None or row_count < 0.005 * total_rows
    assert not estimates


@pytest.mark.parametrize("folder", [*DATA_DIR_FIXTURES, "crowd_dir"])
def test_approx_audience_is_close_to_exact_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT block, period, count(DISTINCT cookie), count(DISTINCT account) FROM (
            SELECT block, unix_tstamp AS t, domain_userid AS cookie, NULL AS account FROM shares
            UNION ALL SELECT block, t_unix_tstamp, NULL, t_user_anonymized FROM fetches
        ), unnest([strftime(make_timestamp(t * 1000000), '%Y-%m'), 'all']) periods(period)
        WHERE block NOTNULL AND t NOTNULL AND coalesce(cookie, account) NOTNULL GROUP BY ALL"""
    estimates = {
        row[:2]: row[2:]
        for row in audience.approx_article_audience(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.03)
        for row in query_logs(data_dir, exact_sql)
    }


def test_classifier_ignores_generic_location_and_raises_if_not_converged(
    spark, tiny_dir, monkeypatch
):
    candidates = learning.build_candidate_features(*read_labelled(spark, tiny_dir))
    assert (
        learning.train_classifier(candidates).coefficients[
            learning.FEATURES.index("location_is_generic")
        ]
        == 0
    )
    monkeypatch.setattr(learning, "MOST_ITERATIONS", 3)
    with pytest.raises(learning.NotConvergedError):
        learning.train_classifier(candidates)
