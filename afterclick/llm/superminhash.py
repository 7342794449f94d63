"""Vectorized computation of shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np

from afterclick.llm.arrays import (
    run_start_mask,
    combine_hashes,
    segment_offsets,
    segment_ids,
    segment_positions,
)
from afterclick.llm.word_codes import EncodedWords, window_hashes

SIGNATURE_SIZE = 256
# Computing signatures needs up to `SIGNATURE_SIZE` bytes per shingle, so batches are limited to this much text.
BYTES_PER_BATCH = 2**20
EMPTY_SLOT = np.iinfo(np.uint64).max
# LSH uses the longest bands that keep the false negative rate within this limit for a pair exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def shingle_sets(words: EncodedWords, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `width` words has a single shingle, or none if it has no words.
    """
    # Pad each text so that short texts fill a whole shingle and no shingle spans two texts.
    offsets = segment_offsets(words.lengths + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[
        np.repeat(offsets[:-1], words.lengths) + segment_positions(words.lengths)
    ] = words.hashes(lower=True)[:, 0]
    shingles = window_hashes(padded, width)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(shingles[offset : offset + count])
        for offset, count in zip(offsets, counts)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a signature of `SIGNATURE_SIZE` slots for each set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element assigns the ranks 0, 1, 2... to the slots using its own Fisher-Yates permutation, and each slot keeps
    the minimum rank, with a random fraction as a tie-breaker. Because an element uses each rank only once, the slots
    sample the set more evenly than independent hashes would. Processing of a set stops once all its slots are filled.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements, set_ids, unfinished = np.concatenate(sets), segment_ids(sizes), sizes > 0
    signatures = np.full((len(sets), SIGNATURE_SIZE), EMPTY_SLOT)
    for rank in range(SIGNATURE_SIZE):
        random_bits = combine_hashes(elements, rank)
        swap_idx = rank + (
            (random_bits & 0xFFFFFFFF) * (SIGNATURE_SIZE - rank) >> 32
        ).view(np.int64)
        if rank == 0:
            # Large sets fill every slot in the first iteration, so permutations are allocated only for small sets.
            np.minimum.at(
                signatures.ravel(),
                set_ids * SIGNATURE_SIZE + swap_idx,
                random_bits >> 32,
            )
            unfinished &= signatures.max(axis=1) == EMPTY_SLOT
            elements, set_ids, swap_idx = (
                values[unfinished[set_ids]] for values in (elements, set_ids, swap_idx)
            )
            permutations = np.tile(
                np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(set_ids)
            )
            offsets = np.arange(len(set_ids)) * SIGNATURE_SIZE
        else:
            np.minimum.at(
                signatures.ravel(),
                set_ids * SIGNATURE_SIZE + permutations[offsets + swap_idx],
                rank << 32 | random_bits >> 32,
            )
        permutations[offsets + swap_idx] = permutations[offsets + rank]

        may_finish = np.flatnonzero(unfinished & (sizes * (rank + 1) >= SIGNATURE_SIZE))
        finished = may_finish[signatures[may_finish].max(axis=1) < EMPTY_SLOT]
        unfinished[finished] = False
        if not unfinished.any():
            break
        if len(finished):
            is_active = unfinished[set_ids]
            elements, set_ids, offsets = (
                elements[is_active],
                set_ids[is_active],
                offsets[is_active],
            )
    return signatures


def slots_per_band(similarity: float) -> int:
    valid_sizes = (
        n
        for n in range(1, SIGNATURE_SIZE + 1)
        if (1 - similarity**n) ** (SIGNATURE_SIZE // n) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def band_hashes(signatures: np.ndarray, band_slots: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, computed from the band index and the band's slot values."""
    n_bands = SIGNATURE_SIZE // band_slots
    hashes = np.arange(n_bands, dtype=np.uint64)
    for slot in range(band_slots):
        hashes = combine_hashes(
            hashes, signatures[:, slot * n_bands : (slot + 1) * n_bands]
        )
    return hashes.view(np.int64)
