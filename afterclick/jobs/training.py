"""Jobs that fit models on a labelled dataset and save them for later runs.

Data is split by post rather than by pair, so that no post leaks between the training and test sets.
"""

from itertools import zip_longest

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from afterclick.jobs.inputs import read_labelled_from_paths, read_logs_from_paths
from afterclick.models import PLAUSIBLE_BAND, PROBABILISTIC
from afterclick.operators.census import tally_all_pairs, tally_pairs_in_band
from afterclick.operators.estimation import (
    COMPARISON_FIELDS,
    fit_logistic_model,
    fit_probabilistic_model,
)
from afterclick.operators.evaluation import confusion_counts, linkage_metrics
from afterclick.operators.learning import (
    build_candidate_features,
    predict,
    train_classifier,
)
from afterclick.sources.model_files import (
    load_model,
    latest_version_path,
    next_version_path,
    save_model,
)
from afterclick.sources.tables import create_local_table, write_table
from afterclick.sources.workspace import checkpoint

NUM_FOLDS = 5
TEST_FOLD = 0


def with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", pmod("post_id", lit(NUM_FOLDS)).cast("int"))


def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_test = col("fold") == TEST_FOLD
    return df.filter(~is_test).drop("fold"), df.filter(is_test).drop("fold")


def refit_probabilistic(
    spark: SparkSession, shares_path: str, posts_path: str, model_dir: str
) -> DataFrame:
    """Fit and save the weights and threshold. Returns the saved model's test-set metrics and `threshold`."""
    shares, posts = read_labelled_from_paths(spark, shares_path, posts_path)
    pair_counts = checkpoint(
        tally_all_pairs(shares, with_fold(posts), PROBABILISTIC.time_band, by=["fold"])
    )
    train_df, test_df = train_test_split(pair_counts)
    model = load_model(
        spark, save_model(spark, fit_probabilistic_model(train_df), model_dir)
    )
    return linkage_metrics(confusion_counts(test_df, [model])).withColumn(
        "threshold", lit(model.threshold)
    )


def refit_cost_weights(
    spark: SparkSession, shares_path: str, posts_path: str, model_dir: str
) -> DataFrame:
    """Fit and save cost weights using logistic regression on all plausible pairs. Returns the coefficients.

    Unless the data has both matches and non-matches, the coefficients are null and no model is saved.
    """
    pair_counts = tally_pairs_in_band(
        *read_labelled_from_paths(spark, shares_path, posts_path), PLAUSIBLE_BAND
    )
    coefficients = []
    if model := fit_logistic_model(pair_counts.filter(PLAUSIBLE_BAND.holds())):
        save_model(spark, model, model_dir)
        coefficients = [
            -model.threshold,
            model.time_weight,
            model.location_weight,
            model.device_weight,
        ]
    return create_local_table(
        spark,
        zip_longest(("intercept", *COMPARISON_FIELDS), coefficients),
        "term string, coefficient double",
    )


def train_pair_classifier(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    model_dir: str,
    use_generic_location: bool = False,
) -> DataFrame:
    """Train and save the contextual classifier. Returns the test-set candidates, scored by the reloaded model."""
    candidates = build_candidate_features(
        *read_labelled_from_paths(spark, shares_path, posts_path)
    )
    train_df, test_df = train_test_split(with_fold(candidates))
    model = train_classifier(train_df, use_generic_location)
    if model is None:
        return test_df.select("rn", "post_id", "is_true", lit(0.5).alias("probability"))
    model_path = next_version_path(spark, model_dir)
    model.save(model_path)
    return predict(LogisticRegressionModel.load(model_path), test_df)


def score_logs(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Score all plausible pairs in the raw logs with the latest saved classifier. Overwrites `probabilities`."""
    model = LogisticRegressionModel.load(latest_version_path(spark, model_dir))
    predictions = predict(
        model,
        build_candidate_features(*read_logs_from_paths(spark, shares_path, posts_path)),
    )
    return write_table(
        predictions.withColumnRenamed("post_id", "t_id"), f"{output_dir}/probabilities"
    )


TRAINERS = {
    "probabilistic": refit_probabilistic,
    "logistic": refit_cost_weights,
    "contextual": train_pair_classifier,
}
