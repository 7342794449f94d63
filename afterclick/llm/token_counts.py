"""Count byte-pair encoding (BPE) tokens without materializing them.

Text is normalized and pre-tokenized into pieces according to the tokenizer's definition. A piece's token count is
its byte length minus the number of merges applied. Each task caches the counts of the pieces it has seen.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from afterclick.llm.text import null_to_empty
from afterclick.sources import files

MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHED_LENGTH = 64
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# Used when a byte-level tokenizer's definition does not specify its own pattern.
DEFAULT_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Long texts are chunked to bound memory. Chunks end between a word and whitespace, so no piece spans two chunks.
TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,4096}.*?(?:(?<=\w)(?=[ \n])|\Z)")
COLLAPSE_SPACES_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Unicode versions agree on Latin, Cyrillic, common punctuation, the main Han block and Hangul. Text with any other
# character falls back to the `tokenizers` library, which is slower but has the Unicode tables the tokenizer expects.
UNICODE_VERSION_DEPENDENT_PATTERN = re.compile(
    r"[^\x00-\u024F\u0400-\u045F\u2000-\u205F\u4E00-\u9FA5\uAC00-\uD7A3]"
)


def count_after_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Uses a linked list of symbols and a heap of candidate pairs, so n symbols take O(n log n).
    """
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    remaining = len(symbols)
    # The empty string never merges. It is the sentinel for both ends of the list and marks symbols removed by a merge.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, remaining))
    next_index = list(range(1, remaining + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        remaining -= 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return remaining


class _TokenCountCache(dict):
    """A size-bounded cache of token counts for short strings."""

    def __init__(self, compute: Callable[[str], int]):
        self.compute = compute

    def __missing__(self, text: str) -> int:
        token_count = self.compute(text)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(text) <= MAX_CACHED_LENGTH:
            self[text] = token_count
        return token_count


def _byte_symbols() -> list[str]:
    """Return the vocabulary symbol for each byte: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


class BytePairTokenizer:
    """A byte-level BPE tokenizer defined in the `tokenizers` JSON format. Other tokenizer types raise `ValueError`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        hf_tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizer_steps = _get_component_steps(config["normalizer"], "normalizers")
        pattern = _get_pretokenizer_pattern(
            _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        )
        if (
            model["type"] != "BPE"
            or pattern is None
            or any(
                re.search(r"\w\s", piece)
                for piece in regex.findall(pattern, "a b\n1 2\n_ _\n")
            )
            or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(
                step
                not in (
                    {"type": "NFC"},
                    {"type": "Lowercase"},
                    COLLAPSE_SPACES_NORMALIZER,
                )
                for step in normalizer_steps
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.normalizer = hf_tokenizer.normalizer
        self.splitter = hf_tokenizer.pre_tokenizer
        self.normalizing = [step["type"] for step in normalizer_steps]
        self.piece = regex.compile(pattern)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self.symbols = _byte_symbols()
        self.word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def pieces(self, text: str) -> list[str]:
        if UNICODE_VERSION_DEPENDENT_PATTERN.search(text):
            text = (
                text if self.normalizer is None else self.normalizer.normalize_str(text)
            )
            return [
                text[start:end]
                for _, (start, end) in self.splitter.pre_tokenize_str(text)
            ]
        for step in self.normalizing:
            match step:
                case "NFC":
                    text = unicodedata.normalize("NFC", text)
                case "Lowercase":
                    text = text.lower()
                case "Replace":
                    text = regex.sub(r"\s{2,}|[^\S ]", " ", text)
        return self.piece.findall(text, concurrent=False)

    def count_piece(self, piece: str) -> int:
        symbols = [self.symbols[byte] for byte in piece.encode()]
        symbols[-1] += self.word_end
        return count_after_merges(symbols, self.ranks)

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, caching per-piece counts across calls."""
        cached_count = _TokenCountCache(self.count_piece).__getitem__

        def count_text(text: str) -> int:
            parts = self.specials.split(text)
            chunks = (
                chunk[0]
                for part in parts
                for chunk in TEXT_CHUNK_PATTERN.finditer(part)
            )
            return (
                len(parts)
                - 1
                + sum(sum(map(cached_count, self.pieces(chunk))) for chunk in chunks)
            )

        return count_text


def _get_pretokenizer_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return DEFAULT_PRETOKENIZER_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    return None


def load_tokenizer(
    spark: SparkSession, file_name: str, directory: str | None = None
) -> BytePairTokenizer:
    """Load a tokenizer from a local directory or URI, by default `TOKENIZER_DIR`. Executors do not need the file."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    base_uri = (
        directory if "://" in directory else f"file://{os.path.abspath(directory)}"
    )
    return BytePairTokenizer(files.read_text(spark, f"{base_uri}/{file_name}"))


def count_tokens(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add `n_tokens`, the token count of each row's full `text`, in one pass without a shuffle.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token. Null or empty text
    has 0 tokens. Invalid UTF-8 bytes are read as replacement characters.
    """

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text = tokenizer.counter()
        for texts in batches:
            yield pa.array([count_text(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", n_tokens(make_valid_utf8(null_to_empty("text"))))
