"""A five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output and the data directory. Line deduplication runs
before near-duplicate detection so that shared boilerplate, such as menus, does not make unrelated pages look
similar. Mixing runs last so that its target proportions apply to the fully filtered corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from afterclick.llm.corpus import (
    BENCHMARK,
    read_corpus_table,
    read_documents,
    materialize_and_clean_up,
)
from afterclick.llm.decontamination import drop_contaminated
from afterclick.llm.language_id import filter_by_language, train_identifier
from afterclick.llm.line_dedup import drop_common_lines
from afterclick.llm.mixing import sample_mixture, classify_topic_by_keywords
from afterclick.llm.near_dedup import drop_near_duplicates
from afterclick.llm.queries import MIXTURE_MARGINS, MIXTURE_TOKEN_SHARE, TOPIC_KEYWORDS


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant corpus language, including null texts and texts without letters.

    A missing or incorrect `lang` does not cause a document to be dropped, but if no row has a language label, no
    language can be identified.
    """
    return filter_by_language(docs, train_identifier(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines shared by at least ten documents, and recompute `n_chars`.

    Documents that lose all their words are dropped. Null and empty texts are kept.
    """
    return drop_common_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (similarity threshold 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture and set `topic`, `n_tokens`, `probability` and `kept`. Texts with no words are excluded."""
    docs = docs.withColumn("topic", classify_topic_by_keywords("text", TOPIC_KEYWORDS))
    return sample_mixture(docs, MIXTURE_MARGINS, MIXTURE_TOKEN_SHARE).filter("kept")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in a data directory.

    Each stage's output is materialized as Parquet in the shared folder and read by the next stage. Once that stage
    has written its own output, the previous output and all intermediate tables are deleted, so at most two copies of
    the corpus exist at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
