"""Logistic regression pair classifier with features for the other shares competing for the same post.

The rule-based models score each pair independently, so a share 20 seconds before a post scores the same whether it
is the only candidate or one of fifty. To avoid label leakage, no feature uses a label, a user id or the remainder of
a delay, all of which would identify injected posts. The model still learns the generator's assumptions, so its
probabilities on real logs are only as reliable as those assumptions.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exp, expr, lit

from afterclick.models import COST, PLAUSIBLE_BAND
from afterclick.operators.blocking import block_pairs
from afterclick.operators.linking import compare_pairs, label_pairs
from afterclick.operators.reshaping import count_by_all_columns
from afterclick.operators.synthesis import GENERIC_LOCATION
from afterclick.sources.workspace import checkpoint

# Base features of a candidate pair. Delay and rivalry are log-scaled and binned, so the number of distinct
# feature vectors barely grows with the data and training can use their counts as weights.
TRAITS = [
    "log_delay",
    "log_rivalry",
    "score_location",
    "score_device",
    "location_is_city",
    "location_is_generic",
]
FEATURES = [
    *TRAITS,
    "log_delay = 0",
    "exp(log_delay) / 60",
    "pow(2, -exp(log_delay) / 110)",
    "greatest(log_rivalry - 4, 0)",
    "log_rivalry * log_delay",
]
TOLERANCE = 1e-5
MOST_ITERATIONS = 1_000


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit before converging."""


def build_candidate_features(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each plausible pair with `rn`, `post_id`, the `TRAITS` columns and, for labelled posts, `is_true`.

    `appeal` is exponential in the pair's cost score. `log_rivalry` is based on the total appeal of the post's
    other pairs.
    """
    pairs = compare_pairs(block_pairs(shares, posts, PLAUSIBLE_BAND))
    base_cols = ["rn", "post_id"]
    if "true_match" in posts.columns:
        pairs = label_pairs(pairs)
        base_cols = [*base_cols, "is_true"]
    pairs = checkpoint(
        pairs.select(
            *base_cols,
            "score_location",
            "score_device",
            expr("rint(8 * log1p(t_intent_time)) / 8 AS log_delay"),
            expr("nvl(location = city, false) AS location_is_city"),
            col("location")
            .eqNullSafe(GENERIC_LOCATION.lower())
            .alias("location_is_generic"),
            ceil(exp(COST.score())).alias("appeal"),
        )
    )
    post_totals = checkpoint(
        pairs.groupBy("post_id").agg(F.sum("appeal").alias("total_appeal"))
    )
    log_rivalry = expr("rint(4 * log1p(total_appeal - appeal)) / 4")
    return (
        pairs.join(post_totals, "post_id")
        .withColumn("log_rivalry", log_rivalry)
        .select(*base_cols, *TRAITS)
    )


def train_classifier(
    candidates: DataFrame, use_generic_location: bool = False
) -> LogisticRegressionModel | None:
    """Fit a logistic regression to convergence on all labelled candidates, or return None if there are none.

    The predicted probabilities sum to the number of true pairs without further calibration. Enable
    `use_generic_location` only to score synthetic data: the generator gives most true posts the same generic
    location, which real posts do not have.
    """
    if not use_generic_location:
        candidates = candidates.withColumn("location_is_generic", lit(False))
    counts = checkpoint(
        count_by_all_columns(candidates.select("is_true", *TRAITS), "pairs")
    )
    if counts.isEmpty():
        return None
    train_df = counts.select(
        _feature_vector(), col("is_true").cast("double").alias("label"), "pairs"
    )
    model = LogisticRegression(
        weightCol="pairs", regParam=1e-6, maxIter=MOST_ITERATIONS, tol=TOLERANCE
    ).fit(train_df)
    if model.summary.totalIterations >= MOST_ITERATIONS:
        raise NotConvergedError(
            f"the classifier has not converged after {MOST_ITERATIONS} iterations"
        )
    return model


def predict(model: LogisticRegressionModel, candidates: DataFrame) -> DataFrame:
    """Add each candidate's `probability` of being a true pair and drop the `TRAITS` columns."""
    scored = model.transform(candidates.select("*", _feature_vector()))
    probability = 1 - vector_to_array(col("probability"))[0]
    return scored.select(
        *candidates.drop(*TRAITS).columns, probability.alias("probability")
    )


def _feature_vector() -> Column:
    return array_to_vector(
        array(*(expr(f"double({feature})") for feature in FEATURES))
    ).alias("features")
