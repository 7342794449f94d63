"""Sampling a corpus so that its tokens meet target shares of source, language and topic all at once.

Reweighting one of these disturbs the others, because they are correlated. Iterative proportional fitting (Deming
and Stephan, 1940) scales the weights of the cells of their cross-table to each target in turn until they settle.
A cell's weight, capped at one, is the chance that each of its documents is drawn. Everything is a built-in Spark
expression, and only the cross-table is iterated on.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    create_map,
    greatest,
    least,
    lit,
    octet_length,
    when,
)

from afterclick.functions.draws import DEFAULT_SEED, random_bernoulli
from afterclick.llm.corpus import join_lookup, wrap_with_key, stored, unwrap_row
from afterclick.llm.text import count_matches

# Raking has converged when an iteration moves less than this fraction of the sample's tokens between cells.
TOLERANCE = 1e-5
SWEEPS_PER_JOB = 4
MOST_SWEEPS = 200
# Contingency tables with up to this many cells are coalesced to one partition to avoid a shuffle per step.
CELLS_PER_TASK = 100_000
# Prevents weight overflow in cells that can never meet their target.
LARGEST_WEIGHT = 1e30


@dataclass(frozen=True)
class MarginalTarget:
    """The target share of tokens for each value of a column.

    Values listed in `shares` get the given share. All other values, including null, split the remainder in proportion
    to their token counts raised to `exponent`: 1 preserves their proportions and 0 makes them uniform. Shares that
    no value in the corpus can fill are redistributed proportionally among the others.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up to more than 1"
            )


def classify_topic_by_keywords(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic with a keyword in the text, as a rough label for corpora without a topic column."""
    topic_matches = (
        when(contains(text, lit(word)), topic)
        for topic, words in keywords.items()
        for word in words
    )
    return coalesce(*topic_matches, lit(default))


def compute_sampling_probabilities(
    cells: DataFrame, marginals: Sequence[MarginalTarget], token_share: float
) -> DataFrame:
    """Add the sampling `probability` of each `cell` (an array with one value per marginal), given its `tokens` count.

    The expected sample size is `token_share` of all tokens. Sampling is without replacement, so a value with fewer
    tokens than its target is fully included and still falls short. If targets conflict, later marginals take priority.
    """
    if not marginals or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a margin, and a token share above 0 and at most 1"
        )
    cells = stored(cells)
    n_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0))
    ).first()
    token_budget = token_share * total_tokens

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if n_cells <= CELLS_PER_TASK else df

    targets = array(
        *(
            token_budget * _target_share(coalesce_if_small(cells), axis, marginal)
            for axis, marginal in enumerate(marginals)
        )
    )
    cells = coalesce_if_small(cells).select(
        "cell",
        "tokens",
        targets.alias("targets"),
        lit(token_share * 1.0).alias("weight"),
    )
    probability = least("weight", lit(1.0))
    for _ in range(0, MOST_SWEEPS, SWEEPS_PER_JOB):
        cells = coalesce_if_small(cells)
        for _ in range(SWEEPS_PER_JOB):
            cells = _run_raking_iteration(
                cells.withColumn("before", probability), len(marginals)
            )
        cells = stored(cells)
        token_delta = (
            cells.agg(
                F.sum(F.abs(probability - col("before")) * col("tokens"))
            ).first()[0]
            or 0
        )
        if token_delta <= TOLERANCE * token_budget:
            break
    else:
        warnings.warn(
            f"the targets can barely be met: the last sweep still moved {token_delta / token_budget:.3%} of the tokens"
        )
    return cells.select("cell", "tokens", probability.alias("probability"))


def _target_share(cells: DataFrame, axis: int, marginal: MarginalTarget) -> Column:
    """Return the target share of the sample for each cell's value on the given axis."""
    value = col("cell")[axis]
    share_map = create_map(
        *(lit(part) for entry in marginal.shares.items() for part in entry)
    )
    explicit_share = share_map.cast("map<string, double>")[value]
    value_totals = (
        cells.groupBy(value, explicit_share.alias("named"))
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    implicit_weight = when(
        col("named").isNull(), F.pow("tokens", lit(marginal.exponent))
    )
    total_explicit_share, total_weight = (
        total or 0.0
        for total in value_totals.agg(F.sum("named"), F.sum(implicit_weight)).first()
    )
    remaining_share = (
        max(1.0 - sum(marginal.shares.values()), 0.0) if total_weight else 0.0
    )

    value_weight = F.pow(
        F.sum("tokens").over(Window.partitionBy(value)), lit(marginal.exponent)
    )
    return coalesce(
        explicit_share, remaining_share * value_weight / (total_weight or 1.0)
    ) / (total_explicit_share + remaining_share or 1.0)


def _run_raking_iteration(cells: DataFrame, n_axes: int) -> DataFrame:
    for axis in range(n_axes):
        expected_tokens = (
            f"sum(tokens * least(weight, 1d)) OVER (PARTITION BY cell[{axis}])"
        )
        scaled_weight = f"least(weight * nvl(try_divide(targets[{axis}], {expected_tokens}), 0d), {LARGEST_WEIGHT}) AS weight"
        cells = cells.selectExpr("cell", "tokens", "targets", "before", scaled_weight)
    return cells


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[MarginalTarget],
    token_share: float,
    token_column: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `n_tokens`, the calibrated sampling `probability` and a `kept` flag marking the sampled rows.

    Token counts come from `token_column`, with null or negative values treated as 0, or default to word counts. Null
    is treated as its own category in a marginal. Rows with no tokens have probability 0. Sampling hashes the seed and
    the document key, so it is deterministic and duplicate rows are kept or dropped together.
    """
    token_count = (
        None
        if token_column is None
        else greatest(col("row")[token_column].cast("long"), lit(0))
    )
    cell = array(
        *(col("row")[marginal.column].cast("string") for marginal in marginals)
    )
    rows = wrap_with_key(docs).withColumns(
        {
            "cell": cell,
            "n_tokens": (
                count_matches("row.text") if token_count is None else token_count
            ),
        }
    )
    cell_probabilities = compute_sampling_probabilities(
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")),
        marginals,
        token_share,
    )

    cell_bytes = 16 * len(marginals) + octet_length(concat_ws("", "cell"))
    joined = join_lookup(rows, cell_probabilities, ["cell"], "left", cell_bytes)
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    is_sampled = random_bernoulli(col("key"), probability, seed, "mixture")
    return unwrap_row(
        joined, n_tokens=col("n_tokens"), probability=probability, kept=is_sampled
    )
