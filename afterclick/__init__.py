"""Temporal record linkage on Spark: match share-button clicks to the social media posts they led to."""

from afterclick.models import (
    COST,
    PROBABILISTIC,
    Band,
    CostModel,
    FieldWeights,
    ProbabilisticModel,
    TimeDecay,
)
from afterclick.operators.blocking import block_pairs
from afterclick.operators.evaluation import evaluate
from afterclick.operators.linking import link
from afterclick.session import build_session

__all__ = [
    "COST",
    "PROBABILISTIC",
    "Band",
    "CostModel",
    "FieldWeights",
    "ProbabilisticModel",
    "TimeDecay",
    "block_pairs",
    "build_session",
    "evaluate",
    "link",
]
