"""Batch jobs that read the shares and posts tables, link them and write the results."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from afterclick.concurrency import run_concurrently
from afterclick.jobs.inputs import (
    labelled_paths,
    read_labelled_from_paths,
    read_linkage_inputs,
)
from afterclick.models import (
    CLASSIFIERS,
    COST,
    HAND_DERIVED,
    HAND_DERIVED_PRIOR,
    Band,
    LinkModel,
    ProbabilisticModel,
)
from afterclick.operators.blocking import block_pairs
from afterclick.operators.evaluation import EvaluatedLinks, evaluate, link_and_evaluate
from afterclick.operators.linking import (
    classify_pairs,
    compare_pairs,
    evidence_columns,
    link,
    score_pairs,
)
from afterclick.operators.matching import (
    LINK_COLUMNS,
    greedy_one_to_one,
    optimal_one_to_one,
)
from afterclick.operators.records import (
    LinkageDataset,
    conform_latest_posts,
    conform_raw_shares,
    build_dataset_from_logs,
    unusable_reason,
)
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from afterclick.sources.tables import scan_parquet, write_table
from afterclick.sources.workspace import checkpoint

ONE_TO_ONE_METHODS = {"optimal": optimal_one_to_one, "greedy": greedy_one_to_one}


class OneToOneLinks(NamedTuple):
    links: DataFrame
    chosen: DataFrame


def link_labelled(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    output_dir: str,
    model: LinkModel = COST,
) -> EvaluatedLinks:
    """Link a labelled dataset. Overwrites `links`, and `metrics` with the accuracy over all blocked pairs."""
    links, metrics = link_and_evaluate(
        *read_labelled_from_paths(spark, shares_path, posts_path), model
    )
    outputs = run_concurrently(
        spark,
        lambda: write_table(links, f"{output_dir}/links"),
        lambda: write_table(metrics, f"{output_dir}/metrics"),
    )
    return EvaluatedLinks(*outputs)


def evaluate_dataset(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    models: Sequence[LinkModel] = CLASSIFIERS,
) -> DataFrame:
    """Evaluate several models on a labelled dataset in a single pass over its pairs."""
    return evaluate(*read_labelled_from_paths(spark, shares_path, posts_path), models)


def link_logs(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    output_dir: str,
    model: LinkModel = COST,
) -> DataFrame:
    """Link the raw logs. Overwrites `links`, and `quarantine` with the rows that have a null URL or timestamp."""
    raw_shares = scan_parquet(spark, shares_path, RAW_SHARES)
    raw_posts = scan_parquet(spark, posts_path, RAW_POSTS)

    def write_links() -> DataFrame:
        links = link(
            conform_raw_shares(raw_shares), conform_latest_posts(raw_posts), model
        ).withColumnRenamed("post_id", "t_id")
        return write_table(
            links.select("rn", "t_id", "page_url", *evidence_columns(model)),
            f"{output_dir}/links",
        )

    def write_quarantine(
        table_name: str, df: DataFrame, url_col: str, time_col: str
    ) -> None:
        invalid_rows = df.filter(isnull(url_col) | isnull(time_col)).withColumn(
            "reason", unusable_reason(url_col, time_col)
        )
        write_table(invalid_rows, f"{output_dir}/quarantine/{table_name}")

    return run_concurrently(
        spark,
        write_links,
        lambda: write_quarantine("shares", raw_shares, "page_url", "unix_tstamp"),
        lambda: write_quarantine("posts", raw_posts, "url", "t_unix_tstamp"),
    )[0]


def triage_links(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    output_dir: str,
    model: ProbabilisticModel = HAND_DERIVED,
    prior_weight: float = HAND_DERIVED_PRIOR,
) -> DataFrame:
    """Overwrite `matches` with the links the model accepts and `review` with other pairs of probability >= 0.5.

    The input can be raw logs or a labelled or unlabelled dataset.
    `prior_weight` is the log2 odds that a blocked pair is a match before any field is compared.
    """
    review_model = _cap_threshold_at_even_odds(model, prior_weight)
    candidates = classify_pairs(
        link(*read_linkage_inputs(spark, shares_path, posts_path), review_model),
        model,
        "sure",
    )
    score = col(model.score_name)
    decisions = checkpoint(
        candidates.select(
            "rn",
            "post_id",
            "t_intent_time",
            score.alias("score"),
            (1 / (1 + F.pow(2.0, -prior_weight - score))).alias("probability"),
            when(candidates.sure, "match").otherwise("review").alias("decision"),
        )
    )
    matches = write_table(
        decisions.filter("decision = 'match'"), f"{output_dir}/matches"
    )
    return matches.union(
        write_table(decisions.filter("decision = 'review'"), f"{output_dir}/review")
    )


def link_one_to_one(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    output_dir: str,
    method: str = "optimal",
) -> OneToOneLinks:
    """Overwrite `links` with all cost-based links and `chosen` with a one-to-one subset of them.

    The input can be raw logs or a labelled or unlabelled dataset.
    """
    match_fn = ONE_TO_ONE_METHODS[method]
    links = link(*read_linkage_inputs(spark, shares_path, posts_path)).select(
        *LINK_COLUMNS, "post_time"
    )
    links = write_table(links, f"{output_dir}/links")
    return OneToOneLinks(links, write_table(match_fn(links), f"{output_dir}/chosen"))


def conform_logs(
    spark: SparkSession, shares_path: str, posts_path: str, output_dir: str
) -> LinkageDataset:
    """Convert the raw logs to an unlabelled dataset and write it to `output_dir`."""
    raw_shares = scan_parquet(spark, shares_path, RAW_SHARES)
    raw_posts = scan_parquet(spark, posts_path, RAW_POSTS)
    outputs = zip(
        build_dataset_from_logs(raw_shares, raw_posts), labelled_paths(output_dir)
    )
    return LinkageDataset(
        *run_concurrently(
            spark, *(partial(write_table, df, path) for df, path in outputs)
        )
    )


def resolve_links(
    spark: SparkSession, shares_path: str, posts_path: str, output_dir: str
) -> DataFrame:
    """Link, triage and resolve conflicts using a single blocking join. No labels are required.

    Overwrites `matches` and `review` with the same pairs as `triage_links`, and `kept` with the greedy one-to-one
    matching of the cost-based links. Returns one row per triaged pair or cost-based link, with its `decision` and
    the `cost_link` and `kept` flags.
    """
    review_model = _cap_threshold_at_even_odds(HAND_DERIVED, HAND_DERIVED_PRIOR)
    band = Band.spanning(model.bounded_band for model in (COST, review_model))
    pairs = score_pairs(
        compare_pairs(
            block_pairs(*read_linkage_inputs(spark, shares_path, posts_path), band)
        ),
        COST,
    )
    decision = (
        when(HAND_DERIVED.accepts(), "match")
        .when(review_model.accepts(), "review")
        .otherwise("reject")
    )
    decisions = pairs.select(
        *LINK_COLUMNS,
        "post_time",
        COST.accepts().alias("cost_link"),
        decision.alias("decision"),
    )
    decisions = checkpoint(decisions.filter("cost_link OR decision != 'reject'"))
    one_to_one_links, *_ = run_concurrently(
        spark,
        lambda: write_table(
            greedy_one_to_one(decisions.filter("cost_link")), f"{output_dir}/kept"
        ),
        lambda: write_table(
            decisions.filter("decision = 'match'"), f"{output_dir}/matches"
        ),
        lambda: write_table(
            decisions.filter("decision = 'review'"), f"{output_dir}/review"
        ),
    )
    flagged_pairs = decisions.join(
        one_to_one_links.selectExpr("rn", "post_id", "true AS kept"),
        ["rn", "post_id"],
        "left",
    )
    return flagged_pairs.fillna(False, "kept").drop("page_url", "post_time")


def _cap_threshold_at_even_odds(
    model: ProbabilisticModel, prior_weight: float
) -> ProbabilisticModel:
    return replace(model, threshold=min(-prior_weight, model.threshold))
