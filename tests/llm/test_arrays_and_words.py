"""Property-based tests that compare the executor-side helpers with plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from afterclick.llm.arrays import (
    HashGroups,
    decode_varints,
    encode_varints,
    split_batches_by_bytes,
)
from afterclick.llm.word_codes import decompress_words, split_words
from tests.llm.samples import split

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(
    st.none() | st.text("aAb é\t\n\x0b\x00\u00a0", max_size=12), max_size=8
)


@hypothesis_settings
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1)
        | st.sampled_from([0, 127, 128, 16_383, 16_384])
    )
)
def test_varints_round_trip(numbers):
    encoded, offsets = encode_varints(np.array(numbers, np.int64))
    assert decode_varints(encoded).tolist() == numbers
    assert (
        decode_varints(encoded[offsets[len(numbers) // 2] :]).tolist()
        == numbers[len(numbers) // 2 :]
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2, 2**40, 2**63, 2**64 - 1]), st.integers(0, 1)
        )
    )
)
def test_hash_groups_distinguish_hashes_that_differ_in_any_bit(hashes):
    groups = HashGroups(np.array(hashes, np.uint64).reshape(-1, 2))
    counts = Counter(hashes)
    assert list(map(tuple, groups.distinct.tolist())) == sorted(counts)
    assert groups.spread(
        groups.reduce(np.add, np.ones(len(hashes), bool))
    ).tolist() == [counts[h] for h in hashes]


@hypothesis_settings
@given(TEXTS)
def test_word_encoding_round_trip(texts):
    words = decompress_words(
        split_words(pa.array(["cut off", *texts], pa.string())[1:]).compress()
    )
    assert words.lengths.tolist() == [len(split(text)) for text in texts]
    assert words.texts(np.ones(len(words.codes), bool)).to_pylist() == [
        text if split(text) else "" for text in texts
    ]
    for lower in (False, True):
        tokens = [word for text in texts for word in split(text, lower)]
        hashes = list(map(bytes, words.hashes(lower)))
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@hypothesis_settings
@given(TEXTS, st.integers(1, 30))
def test_split_batches_preserves_rows_and_bounds_batch_size(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        part["text"].to_pylist() for part in split_batches_by_bytes([batch], max_bytes)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in part[:-1]) <= max_bytes
        for part in slices
    )
