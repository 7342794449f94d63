"""Compare, score, classify and label blocked pairs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from afterclick.functions.numbers import to_indicator
from afterclick.functions.similarity import device_similarity, contains_city
from afterclick.models import COST, LinkModel, meets_threshold
from afterclick.operators.blocking import block_pairs
from afterclick.operators.containment import with_mentioned_cities

# Delay between a labelled post and its source share; null if the post has no source share.
TRUE_DELAY_EXPR = "if(true_match, r_intent_time, NULL)"
TRUE_MATCH_CONDITIONS = {
    "delay": f"{TRUE_DELAY_EXPR} = t_intent_time",
    "id": "true_match AND source_rn = rn",
}


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add `score_location` and `score_device`: 1 where the field agrees, else 0."""
    return pairs.withColumns(
        {
            "score_location": to_indicator(contains_city("location", "city")),
            "score_device": device_similarity("share_category", "post_category"),
        }
    )


def agreements() -> Column:
    """Return the number of fields (location and device) that agree in a compared pair."""
    return (col("score_location") + col("score_device")).alias("agreements")


def score_pairs(compared_pairs: DataFrame, *models: LinkModel) -> DataFrame:
    """Add each model's score and score components."""
    columns = {}
    for model in models:
        columns |= {**model.parts(), model.score_name: model.score()}
    return compared_pairs.withColumns(columns)


def evidence_columns(model: LinkModel) -> list[str]:
    """Return the names of the delay and score columns stored with each link."""
    return [
        "t_intent_time",
        *model.parts(),
        "score_location",
        "score_device",
        model.score_name,
    ]


def classify_pairs(
    scored_pairs: DataFrame, model: LinkModel, output_col: str = "linked"
) -> DataFrame:
    """Flag the pairs that meet the model's threshold. Each pair is classified independently."""
    return scored_pairs.withColumn(
        output_col, meets_threshold(model.score_name, model.threshold)
    )


def is_true_pair(by: str = "delay") -> Column:
    """Return a boolean column indicating whether the labelled post originated from the paired share.

    With `by='delay'`, any share of the article that precedes the post by exactly the injected delay matches. With
    `by='id'`, only the share referenced by `source_rn` matches; that column exists only in generated datasets.
    """
    if by not in TRUE_MATCH_CONDITIONS:
        raise ValueError(
            f"pairs are labelled by one of {sorted(TRUE_MATCH_CONDITIONS)}, not by {by!r}"
        )
    return expr(f"({TRUE_MATCH_CONDITIONS[by]}) IS TRUE AS is_true")


def label_pairs(pairs: DataFrame, by: str = "delay") -> DataFrame:
    """Add `is_true` to pairs of labelled records."""
    return pairs.select("*", is_true_pair(by))


def link(shares: DataFrame, posts: DataFrame, model: LinkModel = COST) -> DataFrame:
    """Return all pairs the model links, with the columns of both records, the evidence columns and the score."""
    candidates = compare_pairs(block_pairs(shares, posts, model.link_band))
    out_of_band = [
        _out_of_band_pairs(shares, posts, model, *pattern)
        for pattern in sorted(model.distant_links)
    ]
    candidates = reduce(DataFrame.unionByName, out_of_band, candidates)
    return (
        classify_pairs(score_pairs(candidates, model), model)
        .filter("linked")
        .drop("linked")
    )


def _out_of_band_pairs(
    shares: DataFrame, posts: DataFrame, model: LinkModel, location: int, device: int
) -> DataFrame:
    """Return pairs outside the link band that have exactly the given location and device agreement pattern.

    Only needed for models lenient enough to link such pairs. Time cannot narrow the join, so the fields that must
    agree are added to the blocking key instead.
    """
    keys = ["page_url"]
    if location:
        posts = with_mentioned_cities(posts, shares)
        keys = [*keys, "city"]
    if device:
        shares = shares.withColumn("_category", col("share_category"))
        posts = posts.withColumn("_category", col("post_category"))
        keys = [*keys, "_category"]
    pairs = compare_pairs(block_pairs(shares, posts, None, keys).drop("_category"))
    return pairs.filter(
        (pairs.score_location == location)
        & (pairs.score_device == device)
        & ~model.link_band.holds().eqNullSafe(True)
    )
