"""Tests that token counts match the encoding lengths from the `tokenizers` library."""

import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterclick.llm.queries import TOKENIZER_FILE, document_token_counts
from afterclick.llm.token_counts import (
    UNICODE_VERSION_DEPENDENT_PATTERN,
    BytePairTokenizer,
    count_after_merges,
    count_tokens,
    load_tokenizer,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_texts

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "don't",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
    ),
    *(
        "\x85",
        "\u00a0",
        "\u200b",
        "ΣΑΣ",
        "İ",
        "ß",
        "e\u0301",
        "12",
        "½",
        "...",
        "🌍",
        "雲",
        "한",
        "the",
        "aaaa",
        "\x00",
    ),
]


def read_tokenizer_definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


@cache
def library_count(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def own_count(name):
    return BytePairTokenizer(read_tokenizer_definition(name)).counter()


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_after_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert count_after_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_after_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_after_merges([], {}) == 0


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=8).map("".join)
)
def test_token_count_matches_library_for_arbitrary_text(name, text):
    assert own_count(name)(text) == library_count(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pretokenization_matches_library_for_version_independent_characters(name):
    stable_chars = UNICODE_VERSION_DEPENDENT_PATTERN.sub(
        "", "".join(map(chr, range(0xD800)))
    )
    for start in range(0, len(stable_chars), 50):
        text = " ".join(
            f"a{character}1{character}.{character}"
            for character in stable_chars[start : start + 50]
        )
        assert own_count(name)(text) == library_count(name)(text)


def test_report_matches_library_on_edge_case_rows(spark, odd_corpus_dir):
    count = library_count(TOKENIZER_FILE)
    expected = [
        (doc_id, len((text or "").encode()), count(text), count(text) > 2048)
        for doc_id, text in make_edge_case_texts()
    ]
    assert_same_rows(document_token_counts(spark, odd_corpus_dir), expected)


def test_preserves_other_columns_and_replaces_invalid_utf8(spark, odd_docs):
    tokenizer = load_tokenizer(spark, TOKENIZER_FILE)
    token_counts_df = count_tokens(odd_docs, tokenizer)
    assert dict(token_counts_df.dtypes)["n_tokens"] == "bigint"
    assert_same_rows(token_counts_df.drop("n_tokens"), odd_docs.drop("n_tokens"))
    # The corrupt bytes are synthetic test data.
    invalid_utf8_df = spark.sql("SELECT string(unhex('61FF62')) AS text")
    assert count_tokens(invalid_utf8_df, tokenizer).select("n_tokens").first()[
        0
    ] == library_count(TOKENIZER_FILE)("a\ufffdb")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            json.dumps(
                json.loads(read_tokenizer_definition(TOKENIZER_FILES[1]))
                | {"pre_tokenizer": {"type": "Whitespace"}}
            )
        )
