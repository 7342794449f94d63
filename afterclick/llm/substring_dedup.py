"""Exact substring deduplication across documents, using recompression (Jeż, 2016).

Recompression alternates two steps: run compression collapses each run of a symbol into a single symbol, and pair
compression merges each "left" symbol with a following "right" symbol. A new symbol's id is a hash of its parts and
also determines its side, so all tasks assign the same ids without a shared dictionary. Identical passages therefore
compress to the same symbols regardless of position, except near their boundaries.

1. Candidate generation. A window's anchor is the highest-level symbol pair in its interior. Adjacent windows usually
   share an anchor, and one pass over the corpus finds the anchors that occur in multiple documents.
2. Verification. Only windows with such an anchor can be duplicates. A second pass finds the first document containing
   each of them, keyed by a 128-bit hash of all the window's words.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterclick.llm.arrays import (
    HashGroups,
    run_start_mask,
    combine_hashes,
    segment_offsets,
    segment_ids,
    segment_positions,
)
from afterclick.llm.blocks import Block, BlockedCorpus
from afterclick.llm.corpus import LAST_RANK
from afterclick.llm.word_codes import window_hashes

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and words must match exactly. Returns `doc_id`, the remaining
    `text` with its original formatting, `n_words`, `n_removed`, and `removed` (0-based, end-exclusive word spans).

    A null or blank text is returned as an empty string. Repeats within a document or between rows with the same id
    are kept. Rows with a null id are deduplicated against all rows that have an id, but not against each other.
    Other columns are dropped.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    corpus = BlockedCorpus(docs)
    anchor_spread = corpus.reduce(partial(_count_documents_per_anchor, window), np.add)
    first_ranks = corpus.reduce(
        partial(_first_document_per_window, window), np.minimum, anchor_spread
    )
    return corpus.map(
        partial(_remove_block_duplicates, window),
        RESULT_SCHEMA,
        anchor_spread,
        first_ranks,
    )


def window_anchors(symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window at each of `starts`. An anchor depends only on the window's contents.

    `first` and `last` track the bounds of each window's interior at each level. A run keeps its symbol's id regardless
    of length, so runs that cross a window boundary do not shrink the interior; run lengths are checked in verification.
    """
    anchors = np.empty(len(starts), np.uint64)
    active = np.arange(len(starts))
    first = starts
    last = starts + window - 1
    for level in count():
        has_pair = first < last
        active = active[has_pair]
        first = first[has_pair]
        last = last[has_pair]
        if not len(active):
            return anchors
        pair_hashes = combine_hashes(symbols, np.roll(symbols, -1))
        anchors[active] = pair_hashes[first]
        if level % 2 == 0:
            is_parent_start = run_start_mask(symbols)
        else:
            is_left = combine_hashes(symbols, level) >> 63 == 0
            merges_with_next = is_left & np.append(~is_left[1:], False)
            is_parent_start = ~np.roll(merges_with_next, 1)
            symbols = np.where(merges_with_next, pair_hashes, symbols)
            # Exclude boundary symbols from the interior if they could merge with a symbol outside the window.
            first = first + ~is_left[first]
            last = last - is_left[last]
        parent = np.cumsum(is_parent_start) - 1
        symbols = symbols[is_parent_start]
        first = parent[first]
        last = parent[last]


class _BlockWindows:
    """All sliding windows in a block, grouped by anchor."""

    def __init__(self, block: Block, window: int):
        window_counts = np.maximum(block.words.lengths - window + 1, 0)
        self.window = window
        self.words = block.words.hashes(lower=False)
        self.starts = np.repeat(
            segment_offsets(block.words.lengths)[:-1], window_counts
        ) + segment_positions(window_counts)
        self.ranks = np.repeat(
            block.doc_ids.fill_null(LAST_RANK).to_numpy(), window_counts
        )
        self.anchors = HashGroups(
            window_anchors(self.words[:, 0], self.starts, window)[:, None]
        )

    def suspects(
        self, anchor_spread: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, HashGroups]:
        """Return the starts, document ranks and content-hash groups of windows whose anchor is in multiple documents."""
        is_candidate = self.anchors.spread(anchor_spread > 1)
        starts = self.starts[is_candidate]
        return (
            starts,
            self.ranks[is_candidate],
            HashGroups(window_hashes(self.words, self.window).take(starts, axis=0)),
        )


def _count_documents_per_anchor(
    window: int, block: Block
) -> tuple[HashGroups, np.ndarray]:
    """Count the documents in the block that contain each anchor, capped at 2."""
    windows = _BlockWindows(block, window)
    anchors = windows.anchors
    return anchors, 1 + (
        anchors.reduce(np.minimum, windows.ranks)
        < anchors.reduce(np.maximum, windows.ranks)
    )


def _first_document_per_window(
    window: int, block: Block, anchor_spread: np.ndarray
) -> tuple[HashGroups, np.ndarray]:
    _, ranks, groups = _BlockWindows(block, window).suspects(anchor_spread)
    return groups, groups.reduce(np.minimum, ranks)


def _remove_block_duplicates(
    window: int, block: Block, anchor_spread: np.ndarray, first_ranks: np.ndarray
) -> pa.Table:
    starts, ranks, groups = _BlockWindows(block, window).suspects(anchor_spread)
    duplicate_starts = starts[groups.spread(first_ranks) < ranks]
    is_removed = np.zeros(len(block.words.codes), bool)
    for offset in range(window):
        is_removed[duplicate_starts + offset] = True

    lengths = block.words.lengths
    doc_offsets = segment_offsets(lengths)
    doc_indices = segment_ids(lengths)
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(doc_indices, is_removed)), len(is_removed)
    )
    is_removed_run = is_removed[run_bounds[:-1]]
    span_starts = run_bounds[:-1][is_removed_run]
    span_ends = run_bounds[1:][is_removed_run]
    doc_starts = doc_offsets[doc_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    columns = {
        "doc_id": block.doc_ids,
        "text": block.words.texts(~is_removed),
        "n_words": lengths,
        "n_removed": np.diff(segment_offsets(is_removed)[doc_offsets]),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(span_starts, doc_offsets).astype(np.int32), spans
        ),
    }
    return pa.table(columns)
