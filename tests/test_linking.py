"""Test blocking, linking and evaluation against a pairwise Python reference, including custom models and skew."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from afterclick.jobs.inputs import read_labelled
from afterclick.models import (
    COST,
    HAND_DERIVED,
    OBSERVED_BAND,
    PROBABILISTIC,
    Band,
    CostModel,
    FieldWeights,
    TimeDecay,
)
from afterclick.operators import salting
from afterclick.operators.blocking import block_pairs
from afterclick.operators.evaluation import evaluate, link_and_evaluate
from afterclick.operators.linking import label_pairs, link
from afterclick.operators.records import conform_labelled_posts, conform_labelled_shares
from afterclick.plans import linkage_steps
from afterclick.sources.schemas import RELEASED_POSTS, RELEASED_SHARES
from afterclick.sources.tables import create_local_table
from afterclick.sources.workspace import checkpoint
from tests.comparing import assert_same_rows
from tests.datasets import awkward_pairs, write_data_folder

COST_MODELS = {
    "cost": COST,
    "late peak": CostModel(
        TimeDecay(scale=20, offset=0, origin=120, lo=-100, hi=1300), threshold=4
    ),
    "time penalised": CostModel(time_weight=-1, threshold=1.5),
    "one field suffices": CostModel(threshold=1),
    "everything": CostModel(threshold=0),
    "nothing": CostModel(threshold=9),
    "hand derived": HAND_DERIVED,
    "both fields suffice": replace(PROBABILISTIC, threshold=6.7, time_limit=31),
    "device must differ": replace(PROBABILISTIC, device=FieldWeights(-9, 5)),
}


def score(model, pair):
    if isinstance(model, CostModel):
        decay, time_score = model.decay, 0
        if pair.delay is not None and decay.lo < pair.delay < decay.hi:
            time_score = (
                round(
                    100
                    * 2
                    ** (
                        -max(abs(pair.delay - decay.origin) - decay.offset, 0)
                        / decay.scale
                    )
                )
                / 100
            )
        return (
            model.time_weight * time_score
            + model.location_weight * pair.location
            + model.device_weight * pair.device
        )
    time_agrees = pair.delay is not None and 0 < pair.delay < model.time_limit
    fields = (
        (model.time, time_agrees),
        (model.location, pair.location),
        (model.device, pair.device),
    )
    return sum(
        weights.agree if agrees else weights.disagree for weights, agrees in fields
    )


def test_worked_example(spark):
    shares = [
        (1, 1000, 1, "A", "Utrecht"),
        (2, 1050, 4, "A", "Ede"),
        (3, 2000, 2, "B", "No City"),
        (4, 3000, 3, "C", "Breda"),
    ]
    posts = [
        (1, 1030, 1, "A", True, "Utrecht", 30),
        (2, 1200, 4, "A", True, "Nederland", 150),
        (3, 2000, 2, "B", True, "No City", 0),
        (4, 1058, 5, "A", False, None, 8),
        (5, 4000, 1, "D", False, "Breda", 40),
    ]
    shares = conform_labelled_shares(
        create_local_table(spark, shares, RELEASED_SHARES.ddl)
    )
    posts = conform_labelled_posts(create_local_table(spark, posts, RELEASED_POSTS.ddl))

    links = label_pairs(link(shares, posts)).select(
        "rn", "post_id", "match_score", "is_true"
    )
    assert_same_rows(
        links, [(1, 1, 4.64, True), (2, 2, 3.23, True), (2, 4, 3.0, False)]
    )
    metrics = evaluate(shares, posts).select(
        "classifier", "pairs", "tn", "recall", "precision", "f1"
    )
    assert_same_rows(
        metrics,
        [("cost", 7, 3, 2 / 3, 2 / 3, 2 / 3), ("probabilistic", 7, 4, 1 / 3, 1.0, 0.5)],
    )


@pytest.mark.parametrize("model", COST_MODELS.values(), ids=COST_MODELS)
def test_links_and_confusion_counts_match_pairwise_reference(spark, awkward_dir, model):
    records = read_labelled(spark, awkward_dir)
    predictions = [
        (pair, round(score(model, pair), 9) >= model.threshold)
        for pair in awkward_pairs()
    ]
    expected_links = [
        (pair.rn, pair.post_id, float(score(model, pair)))
        for pair, linked in predictions
        if linked
    ]
    counts = Counter((linked, pair.is_true) for pair, linked in predictions)
    expected_confusion = [
        (
            counts[True, True],
            counts[True, False],
            counts[False, True],
            counts[False, False],
        )
    ]

    results = [link_and_evaluate(*records, model)]
    if not model.distant_links:
        results.append((link(*records, model), evaluate(*records, [model])))
    for actual_links, metrics in results:
        assert_same_rows(
            actual_links.select("rn", "post_id", model.score_name), expected_links
        )
        assert_same_rows(metrics.select("tp", "fp", "fn", "tn"), expected_confusion)


def test_default_models_have_narrow_link_bands():
    assert (COST.link_band, PROBABILISTIC.link_band) == (Band(1, 183), Band(1, 119))
    assert not COST.distant_links and not PROBABILISTIC.distant_links


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("broadcast_limit", [1, 1_000])
@pytest.mark.parametrize(
    "band", [OBSERVED_BAND, Band(0, 0), Band(-10, -9), None], ids=str
)
def test_salting_does_not_drop_or_duplicate_pairs(
    spark, awkward_dir, monkeypatch, band, broadcast_limit
):
    monkeypatch.setattr(salting, "MOST_BROADCAST_CELLS", broadcast_limit)
    pairs_in_band = [
        pair
        for pair in awkward_pairs()
        if band is None or pair.delay in range(band.lo, band.hi + 1)
    ]
    pairs = block_pairs(*read_labelled(spark, awkward_dir), band)
    assert_same_rows(
        pairs.select("rn", "post_id", "t_intent_time"),
        [pair[:3] for pair in pairs_in_band],
    )


def copies(spark, num_shares, num_posts):
    """Return copies of one share and one post, checkpointed to prevent constant folding."""
    share_exprs = [
        "id rn",
        "'hot' page_url",
        "100L share_time",
        "1 share_category",
        "'ede' city",
    ]
    post_exprs = [
        "id post_id",
        "'hot' page_url",
        "130L post_time",
        "1 post_category",
        "'nederland' location",
    ]
    label_exprs = ["id % 2 = 0 true_match", "30L r_intent_time"]
    return checkpoint(spark.range(num_shares).selectExpr(share_exprs)), checkpoint(
        spark.range(num_posts).selectExpr(post_exprs + label_exprs)
    )


def test_evaluate_counts_a_trillion_duplicate_pairs_without_materializing_them(spark):
    metrics = evaluate(*copies(spark, 1_000_000, 1_000_000), [COST]).first()
    assert (metrics.pairs, metrics.tp, metrics.fp_false_post) == (
        10**12,
        10**12 // 2,
        10**12 // 2,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("shares", "posts"), [(200_000, 5), (3, 200_000), (3_000, 60_000), (60_000, 3_000)]
)
def test_hot_key_pairs_are_spread_across_partitions(spark, shares, posts):
    partition_counts = (
        block_pairs(*copies(spark, shares, posts), COST.link_band)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == shares * posts
    assert max(sizes) < 0.3 * shares * posts


def test_true_pair_delayed_over_a_day_is_counted_in_every_step(spark, tmp_path):
    shares = [(1, 0, "c", 1, "u", "Ede")]
    posts = [
        (post_id, delay, "c", 1, "u", post_id < 2, "Ede", delay)
        for post_id, delay in enumerate([5, 90_000, 5_000])
    ]
    data_dir = write_data_folder(
        tmp_path, {"synth_shares": shares, "synth_posts": posts}
    )
    assert {
        (row.pairs, row.tp, row.fn)
        for row in linkage_steps.confusion_counts(spark, data_dir).collect()
    } == {(3, 1, 1)}
    assert {
        row.recall for row in linkage_steps.linkage_metrics(spark, data_dir).collect()
    } == {0.5}
    assert (
        linkage_steps.estimate_weights(spark, data_dir)
        .filter("field = 'time'")
        .first()
        .m
        == 0.5
    )
    assert linkage_steps.estimate_threshold(spark, data_dir).first().prior_weight == 1


def test_labelling_by_id_distinguishes_shares_with_same_timestamp(spark):
    shares, posts = copies(spark, 2, 1)
    pairs = block_pairs(shares, posts.withColumn("source_rn", lit(1)), COST.link_band)
    assert_same_rows(label_pairs(pairs).select("rn", "is_true"), [(0, True), (1, True)])
    assert_same_rows(
        label_pairs(pairs, by="id").select("rn", "is_true"), [(0, False), (1, True)]
    )
