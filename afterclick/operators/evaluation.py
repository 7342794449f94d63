"""Accuracy metrics for linkage rules, computed from a tally of labelled pairs (see `census`).

Window functions run over one row per distinct score or threshold, so partition sizes do not grow with the data.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
)

from afterclick.functions.accuracy import f1, precision, recall
from afterclick.functions.numbers import total
from afterclick.models import CLASSIFIERS, Band, LinkModel, meets_threshold
from afterclick.operators.blocking import block_pairs
from afterclick.operators.census import (
    add_remaining_pairs,
    tally_all_pairs,
    tally_pairs_in_band,
)
from afterclick.operators.linking import (
    TRUE_DELAY_EXPR,
    classify_pairs,
    compare_pairs,
    evidence_columns,
    label_pairs,
    link,
    score_pairs,
)
from afterclick.operators.reshaping import explode_cases, with_empty_groups
from afterclick.sources.workspace import checkpoint


class EvaluatedLinks(NamedTuple):
    links: DataFrame
    metrics: DataFrame


def outcome_aggregates(is_linked: Column, prefix: str = "") -> list[Column]:
    """Return aggregate expressions over a tally for the `tp`, `fp` and `fn` counts of the rule `is_linked`."""
    is_true = col("is_true")
    conditions = {
        "tp": is_linked & is_true,
        "fp": is_linked & ~is_true,
        "fn": ~is_linked & is_true,
    }
    return [
        total("pairs", condition).alias(prefix + name)
        for name, condition in conditions.items()
    ]


def outcomes_by_rule(
    tally: DataFrame, rule_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named rule with its `tp`, `fp` and `fn` counts."""
    return (
        _evaluate_rules(tally, rule_col, rules)
        .groupBy(rule_col)
        .agg(*outcome_aggregates(col("linked")))
    )


def confusion_counts(tally: DataFrame, models: Sequence[LinkModel]) -> DataFrame:
    """Return one row per `classifier` with six confusion counts that sum to `pairs`.

    False positives and true negatives are split by whether the post truly matches a different share or none.
    """
    rules = {model.name: model.accepts() for model in models}
    if len(rules) < len(models):
        raise ValueError(
            "models of one kind share a name; compare them with outcomes_by_rule instead"
        )
    conditions = {
        "pairs": "true",
        "true_pairs": "is_true",
        "tp": "is_true AND linked",
        "fn": "is_true AND NOT linked",
        "fp_wrong_share": "true_match AND NOT is_true AND linked",
        "fp_false_post": "NOT true_match AND linked",
        "tn_wrong_share": "true_match AND NOT is_true AND NOT linked",
        "tn_false_post": "NOT true_match AND NOT linked",
    }
    counts = (
        total("pairs", expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        _evaluate_rules(tally, "classifier", rules).groupBy("classifier").agg(*counts)
    )


def linkage_metrics(counts: DataFrame) -> DataFrame:
    """Add `fp`, `tn`, `recall`, `precision` and `f1` to confusion counts."""
    with_totals = counts.selectExpr(
        "*",
        "fp_wrong_share + fp_false_post AS fp",
        "tn_wrong_share + tn_false_post AS tn",
    )
    return with_totals.select("*", recall(), precision(), f1())


def tally_for_models(
    shares: DataFrame,
    posts: DataFrame,
    models: Sequence[LinkModel],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the cheapest tally of all pairs on which `models` give the same predictions as on the individual pairs."""
    in_band_tally = tally_pairs_in_band(
        shares, posts, Band.spanning(model.link_band for model in models), by
    )
    return add_remaining_pairs(
        in_band_tally,
        shares,
        posts,
        by,
        with_agreements=any(model.distant_links for model in models),
    )


def evaluate(
    shares: DataFrame, posts: DataFrame, models: Sequence[LinkModel] = CLASSIFIERS
) -> DataFrame:
    """Compute each model's confusion counts and metrics over all blocked pairs of a labelled dataset."""
    return linkage_metrics(
        confusion_counts(tally_for_models(shares, posts, models), models)
    )


def link_and_evaluate(
    shares: DataFrame, posts: DataFrame, model: LinkModel
) -> EvaluatedLinks:
    """Return the results of `link` and `evaluate` for one model.

    Unless the model allows distant links, both come from a single join that retains the linked and the true pairs.
    """
    columns = ["rn", "post_id", *evidence_columns(model), "is_true"]
    if model.distant_links:
        return EvaluatedLinks(
            label_pairs(link(shares, posts, model)).select(columns),
            evaluate(shares, posts, [model]),
        )
    pairs = label_pairs(
        compare_pairs(
            block_pairs(shares, posts, model.link_band, also_delay=TRUE_DELAY_EXPR)
        )
    )
    classified = classify_pairs(score_pairs(pairs, model), model)
    linked_or_true = checkpoint(
        classified.filter("linked OR is_true").select(*columns, "true_match", "linked")
    )
    tally = add_remaining_pairs(
        linked_or_true.withColumn("pairs", lit(1)), shares, posts, with_agreements=False
    )
    return EvaluatedLinks(
        linked_or_true.filter("linked").select(columns),
        linkage_metrics(confusion_counts(tally, [model])),
    )


def sweep_thresholds(
    shares: DataFrame, posts: DataFrame, models: Sequence[LinkModel] = CLASSIFIERS
) -> DataFrame:
    """Compute metrics for each `classifier`, using each distinct score (in hundredths) as an inclusive threshold."""
    tally = tally_all_pairs(
        shares, posts, Band.spanning(model.time_band for model in models)
    )
    score_cents = {
        model.name: rint(100 * model.score()).cast("int") for model in models
    }
    score_counts = (
        tally.select(
            "pairs", "is_true", explode_cases("classifier", score_cents, "score_cents")
        )
        .groupBy("classifier", "score_cents")
        .agg(
            F.sum("pairs").alias("pairs"),
            total("pairs", col("is_true")).alias("true_pairs"),
        )
    )
    classifier_window = Window.partitionBy("classifier")
    cumulative_window = classifier_window.orderBy(desc("score_cents"))
    tp = F.sum("true_pairs").over(cumulative_window)
    counts = {
        "tp": tp,
        "fp": F.sum("pairs").over(cumulative_window) - tp,
        "fn": F.sum("true_pairs").over(classifier_window) - tp,
    }
    return score_counts.withColumns(counts).select("*", precision(), recall(), f1())


def ranking_metrics(
    sweep: DataFrame, models: Sequence[LinkModel] = CLASSIFIERS
) -> DataFrame:
    """Compute ROC AUC, counting ties as half, and average precision from the output of `sweep_thresholds`."""
    negatives_ranked_higher = col("fp") - (col("pairs") - col("true_pairs")) / 2
    true_pairs = F.sum("true_pairs").cast("double")
    inversion_rate = try_divide(
        F.sum(col("true_pairs") * negatives_ranked_higher), true_pairs * F.max("fp")
    )
    average_precision = try_divide(
        F.sum(col("true_pairs") * col("precision")), true_pairs
    )
    return (
        with_empty_groups(
            sweep, [(model.name,) for model in models], "classifier string"
        )
        .groupBy("classifier")
        .agg(
            (1 - inversion_rate).alias("roc_auc"),
            average_precision.alias("average_precision"),
        )
    )


def cross_validate(
    tally: DataFrame, score: Column, thresholds: Sequence[float], num_folds: int
) -> DataFrame:
    """For each `fold`, select the threshold with the best F1 on the other folds and evaluate it on the held-out fold.

    Ties go to the highest threshold. The tally must include every pair that can reach the lowest threshold.
    """
    score_counts = tally.groupBy("fold", "is_true", score.alias("score")).agg(
        F.sum("pairs").alias("pairs")
    )
    with_thresholds = score_counts.withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    grid = [(fold, threshold) for fold in range(num_folds) for threshold in thresholds]
    fold_counts = (
        with_empty_groups(with_thresholds, grid, "fold int, threshold double")
        .groupBy("fold", "threshold")
        .agg(
            struct(*outcome_aggregates(meets_threshold("score", "threshold"))).alias(
                "own"
            )
        )
    )
    threshold_window = Window.partitionBy("threshold")
    train_counts = fold_counts.withColumns(
        {
            n: F.sum(fold_counts.own[n]).over(threshold_window) - fold_counts.own[n]
            for n in ("tp", "fp", "fn")
        }
    )
    ranking_key = struct(coalesce(f1(), lit(0.0)), "threshold")
    best_per_fold = train_counts.groupBy("fold").agg(
        max_by(struct("threshold", "own.*"), ranking_key).alias("best")
    )
    return best_per_fold.select("fold", "best.*").select("*", f1())


def _evaluate_rules(
    tally: DataFrame, rule_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    predictions = tally.select(
        "true_match", "is_true", "pairs", explode_cases(rule_col, rules, "linked")
    )
    return with_empty_groups(
        predictions, [(name,) for name in rules], f"{rule_col} string"
    )
