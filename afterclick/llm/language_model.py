"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each order.
The weights are bucketed by the longest context seen in training and by that context's count, in powers of two.
They are fitted by expectation-maximisation on leave-one-out predictions: each training document is subtracted from
the counts and predicted from the rest.

The n-gram counts stay distributed. Words are identified by 128-bit hashes and longer n-grams by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from afterclick.llm.arrays import (
    HashGroups,
    run_start_mask,
    combine_hashes,
    segment_offsets,
    segment_ids,
)
from afterclick.llm.blocks import Block, BlockedCorpus
from afterclick.llm.corpus import eager_shuffle_cleanup

LONGEST_ORDER = 4
START, END = 1, 2
BUCKETS_PER_ORDER = 64
# Held-out predictions are aggregated into a histogram, with each estimate quantized to a power of sqrt(2). This bounds
# the histogram size regardless of corpus size. The last level represents zero.
LEVELS = 128
LEVELS_PER_HALVING = 2
# Expectation-maximisation stops once an iteration improves the per-token log-likelihood by less than this.
TOLERANCE = 1e-8

SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


class TrainingStats(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform token probability, counting all out-of-vocabulary tokens as one extra vocabulary entry."""
        return 1 / (self.vocabulary + 1)


def score_documents(
    docs: DataFrame, is_training: Column | bool = True, order: int = 3
) -> DataFrame:
    """Train a model on the rows where `is_training` is true, and score every row with it.

    Tokens are the words, with ASCII letters lowercased, plus an end token, so a null or empty text has only that token.
    Each input row yields one output row, duplicate rows are counted every time, and `doc_id` is only passed through.

    The result has `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score`
    (log10 probability) and `base_score` (the same under an add-one smoothed unigram model). With no training rows,
    every token is out of vocabulary and both scores are 0. Other columns are dropped.
    """
    if not 1 <= order <= LONGEST_ORDER:
        raise ValueError(f"the order must be between 1 and {LONGEST_ORDER}")
    corpus = BlockedCorpus(docs, is_training)
    ngram_counts = [
        corpus.reduce(partial(_count_training_ngrams, order=n), np.add)
        for n in range(1, order + 1)
    ]
    vocab_size = ngram_counts[0].agg(F.sum("nonzero_hashes")).first()[0] or 0
    stats = TrainingStats(
        corpus.flagged_documents,
        corpus.flagged_words + corpus.flagged_documents,
        vocab_size,
    )

    predictions = corpus.map(
        partial(_count_deleted_interpolation_cells, stats),
        "cell long, tokens long",
        *ngram_counts,
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        histogram = (
            predictions.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
    weights = fit_weights(
        *_decode_cells(histogram["cell"].to_numpy(), order, stats),
        histogram["tokens"].to_numpy(),
    )

    scores = corpus.map(
        partial(_score_block, stats, weights), SCORE_SCHEMA, *ngram_counts
    )
    return scores.withColumn("train_tokens", lit(stats.tokens).cast("long"))


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit the interpolation weight of each order (rows, starting with uniform) in each bucket (columns).

    Each column of `estimates` is a held-out prediction shared by `token_counts` tokens. Orders with an unseen context
    get zero weight, so every mixture sums to one. The rest get a pseudocount of one, so no token has zero probability.
    """
    orders = np.arange(len(estimates))
    is_seen = (
        orders[:, None]
        <= np.arange(len(orders) * BUCKETS_PER_ORDER) // BUCKETS_PER_ORDER
    )
    weights = is_seen / is_seen.sum(axis=0)
    prev_objective = -np.inf
    while True:
        components = weights[:, buckets] * estimates
        mixture = components.sum(axis=0)
        objective = token_counts @ np.log(mixture) + np.log(weights[is_seen]).sum()
        if objective - prev_objective <= TOLERANCE * token_counts.sum():
            return weights
        expected_counts = (
            np.stack(
                [
                    np.bincount(
                        buckets, component * token_counts / mixture, is_seen.shape[1]
                    )
                    for component in components
                ]
            )
            + is_seen
        )
        weights = expected_counts / expected_counts.sum(axis=0)
        prev_objective = objective


def _ngram_hashes(block: Block, order: int) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each token, for n up to `order`. Documents are left-padded with `START`."""
    offsets = segment_offsets(block.words.lengths)
    tokens = np.insert(block.words.hashes(lower=True), offsets[1:], END, axis=0)
    yield tokens
    ngrams = tokens = tokens[:, :1].copy()
    for _ in range(1, order):
        contexts = np.roll(ngrams, 1)
        contexts[_first_token_offsets(block)] = START
        yield (ngrams := combine_hashes(contexts, tokens))


def _first_token_offsets(block: Block) -> np.ndarray:
    return segment_offsets(block.words.lengths + 1)[:-1]


def _count_training_ngrams(block: Block, order: int) -> tuple[HashGroups, np.ndarray]:
    *_, ngrams = _ngram_hashes(block, order)
    groups = HashGroups(ngrams)
    return groups, groups.reduce(
        np.add, np.repeat(block.flags, block.words.lengths + 1)
    )


def _estimate_ngram_probabilities(
    ngram_counts: Iterable[np.ndarray],
    doc_offsets: np.ndarray,
    n_docs: int,
    context_counts: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order probability estimates, given empty-context counts in `context_counts`.

    An n-gram's context is the (n-1)-gram ending one token earlier, so contexts need not be counted separately.
    """
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for order, count in enumerate(ngram_counts, 1):
        np.copyto(
            buckets,
            order * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        estimates.append(count / np.maximum(context_counts, 1))
        context_counts = np.roll(count, 1)
        context_counts[doc_offsets] = n_docs
    return buckets, estimates


def _count_deleted_interpolation_cells(
    size: TrainingStats, block: Block, *totals: np.ndarray
) -> pa.Table:
    n_tokens = block.words.lengths + 1
    doc_index = segment_ids(n_tokens)
    is_training = np.repeat(block.flags, n_tokens)
    train_lengths = n_tokens[block.flags]

    def count_in_other_docs(ngrams: np.ndarray, total: np.ndarray) -> np.ndarray:
        groups = HashGroups(ngrams)
        ngram_ids = segment_ids(groups.sizes)
        run_starts = np.flatnonzero(run_start_mask(ngram_ids, doc_index[groups.order]))
        in_doc_counts = np.diff(run_starts, append=len(ngram_ids))
        return groups.spread(
            total[ngram_ids[run_starts]] - in_doc_counts, in_doc_counts
        )[is_training]

    ngram_counts = map(count_in_other_docs, _ngram_hashes(block, len(totals)), totals)
    context_counts = np.repeat(size.tokens - train_lengths, train_lengths)
    cells, estimates = _estimate_ngram_probabilities(
        ngram_counts,
        segment_offsets(train_lengths)[:-1],
        size.documents - 1,
        context_counts,
    )
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            level = np.minimum(
                np.rint(-LEVELS_PER_HALVING * np.log2(estimate)), LEVELS - 1
            )
        cells = cells * LEVELS + level.astype(np.int64)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])


def _decode_cells(
    cells: np.ndarray, order: int, size: TrainingStats
) -> tuple[np.ndarray, np.ndarray]:
    estimates = np.full((order + 1, len(cells)), size.uniform)
    for n in range(order, 0, -1):
        cells, level = np.divmod(cells, LEVELS)
        estimates[n] = np.where(
            level < LEVELS - 1, 2.0 ** (-level / LEVELS_PER_HALVING), 0
        )
    return cells, estimates


def _score_block(
    size: TrainingStats, weights: np.ndarray, block: Block, *totals: np.ndarray
) -> pa.Table:
    doc_offsets = _first_token_offsets(block)
    ngram_counts = [
        HashGroups(ngrams).spread(total)
        for ngrams, total in zip(_ngram_hashes(block, len(totals)), totals)
    ]
    buckets, estimates = _estimate_ngram_probabilities(
        ngram_counts,
        doc_offsets,
        size.documents,
        np.full(len(ngram_counts[0]), size.tokens),
    )
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights, [size.uniform, *estimates])
    )
    add_one_probs = (ngram_counts[0] + 1) / (size.tokens + size.vocabulary + 1)
    columns = {
        "doc_id": block.doc_ids,
        "trained_on": block.flags,
        "n_tokens": block.words.lengths + 1,
        "n_known": np.add.reduceat(ngram_counts[0] > 0, doc_offsets, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(add_one_probs), doc_offsets),
        "score": np.add.reduceat(np.log10(interpolated_probs), doc_offsets),
    }
    return pa.table(columns)
