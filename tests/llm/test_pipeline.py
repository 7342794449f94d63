"""Tests that each stage removes only its target rows and that the pipeline runs end to end on any corpus."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from afterclick.llm.corpus import DOCUMENTS, stored
from afterclick.sources.tables import read_table
from afterclick.sources.workspace import get_shared_folder
from tests.llm.samples import (
    BENCHMARK_ITEMS,
    SYLLABLES,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_its_injected_bad_rows(spark, tmp_path):
    languages = list(SYLLABLES) * 40
    clean_rows = [
        (doc_id, make_random_text(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows_with_footer = [
        (doc_id, f"{text}\nShare this page", lang)
        for doc_id, text, lang in clean_rows[:30]
    ]
    mixed_language_text = " ".join(
        make_random_text("jumble", 100, lang) for lang in SYLLABLES
    )
    bad_rows_by_stage = {
        "language_id": [
            (200, None, "en"),
            (201, "12 34", None),
            (202, "", None),
            (203, mixed_language_text, None),
        ],
        "line_dedup": [
            (210, f"{clean_rows[40][1]}", "en"),
            *((doc_id, clean_rows[40][1], "en") for doc_id in range(211, 220)),
        ],
        "near_dedup": [
            (220, clean_rows[44][1], "en"),
            (None, f"{clean_rows[48][1]} thing", "en"),
            clean_rows[52],
        ],
        "decontamination": [
            (230, f"{make_random_text('host', 100)} {BENCHMARK_ITEMS[0][1]}", "en")
        ],
    }
    rows = [
        *rows_with_footer,
        *clean_rows[30:],
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    data_dir = write_corpus(
        tmp_path, [(*row, "web", len(row[1] or "")) for row in rows], BENCHMARK_ITEMS
    )
    docs = with_conflicting_columns(read_table(spark, data_dir, DOCUMENTS))
    expected_ids = [row[0] for row in rows]
    expected_dtypes = docs.dtypes

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        for doc_id, *_ in bad_rows_by_stage[name]:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name

    assert {row[:2] for row in docs.collect()} == {
        row[:2] for row in [rows_with_footer[0], *clean_rows[1:]]
    }
    assert docs.filter("n_chars != length(text)").isEmpty()
    sample = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert (
        60 < len(sample) < 100
        and 0.35 < sum(row.lang == "en" for row in sample) / len(sample) < 0.65
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_pipeline_handles_edge_case_and_empty_tables_and_removes_intermediate_files(
    spark, request, folder
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("*.parquet"))
    result = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert set(shared_dir.rglob("*.parquet")) == files_before | {
        Path(urlparse(file).path) for file in result.inputFiles()
    }
    rows = result.collect()
    assert bool(rows) == (folder == "odd_corpus_dir")
    assert len({row.text for row in rows}) == len(rows) and all(
        row.n_tokens > 0 for row in rows
    )
