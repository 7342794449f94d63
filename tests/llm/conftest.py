import pytest
from pyspark.sql import DataFrame, SparkSession

from afterclick.llm import blocks, corpus
from afterclick.sources.tables import read_table
from tests.llm.samples import (
    BENCHMARK_ITEMS,
    odd_documents,
    make_edge_case_pages,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        odd_documents(),
        BENCHMARK_ITEMS,
        make_edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_corpus_dir: str) -> DataFrame:
    """Return the edge-case documents with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(read_table(spark, odd_corpus_dir, corpus.DOCUMENTS))


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(blocks, "BYTES_PER_BLOCK", 5_000)


@pytest.fixture
def no_broadcast(monkeypatch: pytest.MonkeyPatch, as_if_large: None) -> None:
    monkeypatch.setattr(corpus, "MOST_BROADCAST_BYTES", -1)
