"""Estimation of model parameters from pairs.

Each fit depends on the data only through a fixed-size table of counts: eight agreement patterns, a few hundred
comparison levels or sixty delay buckets. Spark computes that table in one pass, and the iterations then run on
the driver without rescanning the pairs.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, struct, try_divide

from afterclick.functions.numbers import total
from afterclick.functions.times import BUCKET_WIDTH
from afterclick.models import (
    COST,
    PROBABILISTIC,
    CostModel,
    FieldWeights,
    ProbabilisticModel,
    TimeDecay,
)
from afterclick.operators.delays import DelayProfile
from afterclick.operators.reshaping import explode_cases

COMPARISON_FIELDS = ("time", "location", "device")
TARGET_PROBABILITY = 0.9


def log2_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the base-2 logarithm of the ratio, or null if the ratio is zero or undefined."""
    return log2(try_divide(numerator, denominator))


def agreement_counts(
    tally: DataFrame, model: ProbabilisticModel = PROBABILISTIC
) -> DataFrame:
    """Count the true and non-matching pairs that agree on each `field`, along with the totals of both classes."""
    is_true = col("is_true")

    def count_by_label(condition: Column, true_name: str, other_name: str) -> Column:
        counts = total("pairs", condition & is_true).alias(true_name), total(
            "pairs", condition & ~is_true
        ).alias(other_name)
        return struct(*counts)

    agreement_aggs = (
        count_by_label(agrees, "agreeing_true", "agreeing_other").alias(f)
        for f, agrees in model.agreements().items()
    )
    counts = tally.agg(
        count_by_label(lit(True), "true_pairs", "other_pairs").alias("totals"),
        *agreement_aggs
    )
    by_field = counts.select(
        "totals",
        explode_cases(
            "field", {field: field for field in COMPARISON_FIELDS}, "agreeing"
        ),
    )
    return by_field.select("field", "agreeing.*", "totals.*")


def estimate_weights(
    tally: DataFrame, model: ProbabilisticModel = PROBABILISTIC
) -> DataFrame:
    """Estimate each field's agreement rate among matches (`m`) and non-matches (`u`), and the resulting weights."""
    m = try_divide("agreeing_true", "true_pairs")
    u = try_divide("agreeing_other", "other_pairs")
    estimates = {"m": m, "u": u, "wm": log2_ratio(m, u), "wu": log2_ratio(1 - m, 1 - u)}
    return (
        agreement_counts(tally, model)
        .withColumns(estimates)
        .drop("true_pairs", "other_pairs")
    )


def estimate_threshold(
    tally: DataFrame, probability: float = TARGET_PROBABILITY
) -> DataFrame:
    """Estimate the score at which a blocked pair reaches the given match probability."""
    counts = tally.agg(
        total("pairs").alias("pairs"),
        total("pairs", col("is_true")).alias("true_pairs"),
    )
    prior_weight = log2_ratio(counts.true_pairs, counts.pairs - counts.true_pairs)
    target_weight = lit(math.log2(probability / (1 - probability)))
    return counts.withColumns(
        {
            "prior_weight": prior_weight,
            "target_weight": target_weight,
            "threshold": target_weight - prior_weight,
        }
    )


def fit_probabilistic_model(
    tally: DataFrame,
    probability: float = TARGET_PROBABILITY,
    base_model: ProbabilisticModel = PROBABILISTIC,
) -> ProbabilisticModel:
    """Fit the weights and threshold from a tally of all pairs. Add-one smoothing keeps every weight finite."""
    counts = agreement_counts(tally, base_model).collect()
    true_pairs = counts[0].true_pairs
    other_pairs = counts[0].other_pairs
    weights = {
        row.field: FieldWeights.from_rates(
            m=(row.agreeing_true + 1) / (true_pairs + 2),
            u=(row.agreeing_other + 1) / (other_pairs + 2),
        )
        for row in counts
    }
    threshold = math.log2(
        probability / (1 - probability) * (other_pairs + 1) / (true_pairs + 1)
    )
    return replace(base_model, **weights, threshold=threshold)


@dataclass(frozen=True)
class MixtureModel:
    """A two-class mixture of matches and non-matches, with conditionally independent field agreements."""

    match_fraction: float
    m: Mapping[str, float]
    u: Mapping[str, float]


# Rates measured on labelled data, used as initial values when fitting unlabelled data.
MEASURED_RATES = MixtureModel(
    match_fraction=0.0166,
    m={"time": 0.721, "location": 0.2, "device": 0.981},
    u={"time": 0.010, "location": 0.0175, "device": 0.203},
)


def fit_mixture(
    compared_pairs: DataFrame,
    initial_model: MixtureModel = MEASURED_RATES,
    iterations: int = 200,
) -> MixtureModel:
    """Fit a mixture to unlabelled compared pairs by expectation-maximisation, weighting each row by `pairs`.

    Parameters that the data cannot determine, such as the rates of a class that becomes empty, are returned as NaN.
    """
    patterns = (
        compared_pairs.groupBy(*PROBABILISTIC.agreements().values())
        .agg(F.sum("pairs"))
        .collect()
    )
    table = np.array(sorted(patterns), dtype=float).reshape(
        -1, len(COMPARISON_FIELDS) + 1
    )
    agreements = table[:, :-1]
    pair_counts = table[:, -1]
    priors = np.array([initial_model.match_fraction, 1 - initial_model.match_fraction])
    rates = np.array(
        [
            [by_field[field] for field in COMPARISON_FIELDS]
            for by_field in (initial_model.m, initial_model.u)
        ]
    )
    with np.errstate(invalid="ignore"):
        for _ in range(iterations):
            likelihood = np.where(agreements[:, None, :] == 1, rates, 1 - rates).prod(
                axis=2
            )
            joint = np.nan_to_num(priors * likelihood)
            expected_counts = (
                pair_counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
            )
            priors = expected_counts.sum(axis=0) / pair_counts.sum()
            rates = np.minimum(
                expected_counts.T @ agreements / expected_counts.sum(axis=0)[:, None], 1
            )
    return MixtureModel(
        float(priors[0]), *(dict(zip(COMPARISON_FIELDS, row)) for row in rates.tolist())
    )


def fit_logistic_model(
    tally: DataFrame, penalty: float = 1.0, decay: TimeDecay = COST.decay
) -> CostModel | None:
    """Fit an L2-regularised logistic regression of `is_true` on time similarity and location and device agreement.

    Returns a cost model whose score minus its threshold is the log-odds of a true pair, so it links pairs that
    are more likely true than not. Returns None unless both classes are present.
    """
    by_level = tally.groupBy(decay.similarity(), "score_location", "score_device")
    counts = by_level.agg(F.sum("pairs"), total("pairs", col("is_true"))).collect()
    table = np.array(sorted(counts), dtype=float).reshape(-1, 5)
    pairs, true_pairs = table[:, 3], table[:, 4]
    if true_pairs.sum() in (0, pairs.sum()):
        return None
    features = np.column_stack([np.ones(len(table)), table[:, :3]])
    intercept, *weights = _minimise_log_loss(
        features, pairs, true_pairs, np.array([0, penalty, penalty, penalty])
    )
    return CostModel(decay, *weights, threshold=-intercept)


def _minimise_log_loss(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: np.ndarray
) -> list[float]:
    """Minimise the penalised log loss with Newton's method, halving any step that increases the loss."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            successes @ np.logaddexp(0, -logits)
            + (trials - successes) @ np.logaddexp(0, logits)
            + penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (trials * probs - successes) + penalty * coefficients
        hessian = (features.T * (trials * probs * (1 - probs))) @ features + np.diag(
            penalty
        )
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(coefficients - step) > loss(coefficients) * (1 + 1e-12):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-12:
            break
    return coefficients.tolist()


class DecayFit(NamedTuple):
    half_life: int
    amplitude: float
    squared_error: float


def fit_decay(
    profile: DelayProfile, decay: TimeDecay = COST.decay, max_half_life: int = 1200
) -> DecayFit:
    """Fit an integer half-life to the denoised histogram by least squares. Ties go to the shortest half-life."""
    buckets = np.arange(decay.lo, decay.hi, BUCKET_WIDTH)
    observed = np.array(
        [profile.matches.get(bucket, 0) for bucket in buckets.tolist()], dtype=float
    )
    half_lives = np.arange(1, max_half_life + 1)
    curves = np.exp2(
        -np.maximum(np.abs(buckets - decay.origin) - decay.offset, 0)
        / half_lives[:, None]
    )
    amplitudes = curves @ observed / (curves**2).sum(axis=1)
    errors = ((amplitudes[:, None] * curves - observed) ** 2).sum(axis=1)
    best_idx = errors.argmin()
    return DecayFit(
        int(half_lives[best_idx]), float(amplitudes[best_idx]), float(errors[best_idx])
    )
