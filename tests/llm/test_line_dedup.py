"""Tests that line deduplication over sorted hashes matches an in-memory reference, regardless of batch boundaries."""

import zlib
from collections import defaultdict

import pytest

from afterclick.llm.line_dedup import (
    apply_bitmaps,
    drop_common_lines,
    build_keep_bitmaps,
)
from afterclick.llm.text import WHITE_SPACE
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_texts, split, make_texts_df


def reference_line_dedup(docs, least_documents, keep_first):
    def get_line_keys(text):
        return [
            line.strip(WHITE_SPACE).encode().lower()
            for line in (text or "").split("\n")
        ]

    occurrences_by_key = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        for position, key in enumerate(get_line_keys(doc[1])):
            occurrences_by_key[key].append((doc, position))
    common_keys = {
        key
        for key, occurrences in occurrences_by_key.items()
        if key and len({doc for doc, _ in occurrences}) >= least_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keep_first_mask = [
            keep_first and occurrences_by_key[key][0] == ((doc_id, text), i)
            for i, key in enumerate(get_line_keys(text))
        ]
        kept_lines = [
            line
            for line, key, is_first in zip(lines, get_line_keys(text), keep_first_mask)
            if key not in common_keys or is_first
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("least_documents", "keep_first", "batch"),
    [(2, True, 10_000), (10, True, 3), (12, False, 1)],
)
def test_edge_cases_match_reference_for_any_batch_size(
    odd_docs, configure, least_documents, keep_first, batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)})
    deduped_df = apply_bitmaps(
        odd_docs, build_keep_bitmaps(odd_docs, least_documents, keep_first)
    )
    expected = reference_line_dedup(make_edge_case_texts(), least_documents, keep_first)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = [(doc_id, "menu\n" * 5) for doc_id in range(9)] * 2
    assert build_keep_bitmaps(make_texts_df(spark, docs)).collect() == []


def test_bitmap_of_long_document_is_compressed(spark):
    (row,) = build_keep_bitmaps(
        make_texts_df(spark, [(1, "menu"), (2, "own\nmenu\n" * 40_000)]), 2
    ).collect()
    assert (row.key.rank, row.n_dropped) == (2, 40_000) and len(row.bitmap) < 100
    assert zlib.decompress(row.bitmap, wbits=-15) == bytes([0b10101010]) * 10_000


def test_drops_only_documents_emptied_by_deduplication(odd_docs):
    expected = [
        row[:2]
        for row in reference_line_dedup(make_edge_case_texts(), 10, True)
        if split(row[1]) or not row[3]
    ]
    deduped_df = drop_common_lines(odd_docs)
    assert (
        deduped_df.columns == odd_docs.columns
        and len(expected) == len(make_edge_case_texts()) - 11
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
