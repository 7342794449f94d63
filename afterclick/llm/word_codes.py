"""Dictionary-encode a batch of texts as a vocabulary and one code per word, for compact storage and fast processing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from afterclick.llm.arrays import (
    combine_hashes,
    decode_varints,
    encode_varints,
    segment_offsets,
    pack_binary,
    unpack_binary,
)
from afterclick.llm.text import WORD_PATTERN


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. Vocabulary entries include trailing whitespace so the texts can be reconstructed."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self, lower: bool) -> np.ndarray:
        """Return each word's 128-bit hash as two uint64 values, ASCII-lowercasing the word first if `lower` is set."""
        entries = map(bytes.strip, self.vocabulary.to_numpy(zero_copy_only=False))
        digests = b"".join(
            map(xxhash.xxh3_128_digest, map(bytes.lower, entries) if lower else entries)
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).take(self.codes, axis=0)

    def texts(self, keep_mask: np.ndarray) -> pa.Array:
        """Reconstruct the texts from the words selected by `keep_mask`, including their trailing whitespace."""
        data, offsets = unpack_binary(self.vocabulary.take(self.codes[keep_mask]))
        return pack_binary(
            data, offsets[segment_offsets(keep_mask)[segment_offsets(self.lengths)]]
        ).view(pa.string())

    def compress(self) -> list[bytes]:
        vocab_bytes, offsets = unpack_binary(self.vocabulary)
        varint_buffers = (
            encode_varints(part)[0]
            for part in (np.diff(offsets), self.codes, self.lengths)
        )
        return [
            zstandard.compress(part.tobytes(), 1)
            for part in (vocab_bytes, *varint_buffers)
        ]


def decompress_words(parts: list[bytes]) -> EncodedWords:
    vocab_bytes, *varint_buffers = (
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in parts
    )
    entry_sizes, codes, lengths = map(decode_varints, varint_buffers)
    return EncodedWords(
        pack_binary(vocab_bytes, segment_offsets(entry_sizes)), codes, lengths
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null or blank texts have no words."""
    has_words = pc.match_substring_regex(
        texts.cast(pa.large_binary()), WORD_PATTERN
    ).fill_null(False)
    data, offsets = unpack_binary(texts.filter(has_words))
    offsets = offsets[segment_offsets(has_words.to_numpy(zero_copy_only=False))]
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    first_word_indices = np.searchsorted(word_starts, offsets)
    lengths = np.diff(first_word_indices)
    word_starts[first_word_indices[:-1][lengths > 0]] = offsets[:-1][lengths > 0]
    encoded = pack_binary(data, np.append(word_starts, len(data))).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one hash by recursive doubling."""
    if width == 1:
        return hashes
    shift = width // 2
    halves = window_hashes(hashes, width - shift)
    return combine_hashes(halves[:-shift], halves[shift:])
