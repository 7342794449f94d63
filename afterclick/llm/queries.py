"""Report queries, one per corpus operator, run with production settings on the full tables in a data directory.

Reports that can be expressed in plain SQL have a reference query, which the tests run on DuckDB to check the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
)

from afterclick.llm.corpus import BENCHMARK, PAGES, read_corpus_table, read_documents
from afterclick.llm.decontamination import PLAIN_WORD_PATTERN, measure_contamination
from afterclick.llm.language_id import identify_languages, train_identifier
from afterclick.llm.language_model import score_documents
from afterclick.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from afterclick.llm.mixing import (
    MarginalTarget,
    sample_mixture,
    classify_topic_by_keywords,
)
from afterclick.llm.near_dedup import group_near_duplicates
from afterclick.llm.quality import assess_quality
from afterclick.llm.substring_dedup import remove_repeated_passages
from afterclick.llm.text import WORD_PATTERN, null_to_empty, words
from afterclick.llm.token_counts import count_tokens, load_tokenizer
from afterclick.llm.url_filter import ALLOW, BLOCK, apply_url_rules

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Training mixture: sample 50% of the tokens, half of them English, and downweight large sources and topics.
MIXTURE_TOKEN_SHARE = 0.5
MIXTURE_MARGINS = (
    MarginalTarget("topic", exponent=0.95),
    MarginalTarget("lang", {"en": 0.5}, exponent=0.7),
    MarginalTarget("source", exponent=0.5),
)
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright"),
    "technical": ("token", "://"),
    "contact": ("@",),
}


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _lower_sql(text_expr: str) -> str:
    return f"translate(coalesce({text_expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words_sql(
    table: str, id_col: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build the CTEs `<table>_words` (each row's words) and `<table>_places` (each word and the n-gram it starts)."""
    return f"""
{table}_words AS MATERIALIZED (
  SELECT row_number() OVER () AS n, {id_col}, regexp_extract_all({text_expr}, '{pattern}') AS w FROM {table}),
{table}_places AS MATERIALIZED (
  SELECT *, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS ahead
  FROM (SELECT n, {id_col}, unnest(w) AS word, unnest(range(len(w))) AS place FROM {table}_words))"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a network trained with one of four folds held out."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_identifier(docs.filter(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH {_words_sql("documents", "doc_id", _lower_sql("text"), PLAIN_WORD_PATTERN, 13)},
{_words_sql("benchmark", "item_id", _lower_sql("text"), PLAIN_WORD_PATTERN, 13)},
windows AS (SELECT item_id, ahead AS words, len(ahead) AS size FROM benchmark_places WHERE size = 13 OR place = 0),
stretches AS (
  SELECT n, place, ahead[:size] AS words
  FROM documents_places JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)),
hits AS (SELECT n, item_id, unnest(range(place, place + size)) AS word FROM stretches JOIN windows USING (words)),
found AS (
  SELECT n, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
         string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS ids FROM hits GROUP BY n)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents_words LEFT JOIN found USING (n)"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, with a count and digest of the matched items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    contamination = measure_contamination(
        docs, read_corpus_table(spark, data_dir, BENCHMARK)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), load_tokenizer(spark, TOKENIZER_FILE)
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of seven folds held out."""
    scored = score_documents(read_documents(spark, data_dir), ~_is_held_out(7))
    held_out = (~col("trained_on")).alias("held_out")
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


REPEATED_PASSAGES_SQL = f"""
WITH {_words_sql("documents", "doc_id", "coalesce(text, '')", WORD_PATTERN, 13)},
repeated AS (
  SELECT n, place FROM documents_places WHERE len(ahead) = 13
  QUALIFY rank() OVER (PARTITION BY ahead ORDER BY doc_id NULLS LAST) > 1),
removed AS (SELECT n, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
  SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
  FROM documents_places ANTI JOIN removed USING (n, place) GROUP BY n)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM documents_words LEFT JOIN kept USING (n)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 13-grams seen in earlier documents, with a digest of the remainder."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether it passes the thresholds for its language and source."""
    assessed = assess_quality(read_documents(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


URL_VERDICTS_SQL = f"""
WITH rules(says, suffix, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS MATERIALIZED (
  SELECT row_number() OVER () AS n, page_id, {_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path FROM pages)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(says, if(host = '', 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule for each page's URL, and whether the page is allowed or blocked."""
    rules = spark.sql(f"VALUES {', '.join(map(str, URL_RULES))}").toDF(
        "verdict", "host", "path"
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, PAGES).select("page_id", "url"), rules
    ).drop("url")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_words_sql("documents", "doc_id", _lower_sql("text"), WORD_PATTERN, 5)},
shingles AS (SELECT DISTINCT n, ahead AS shingle FROM documents_places WHERE len(ahead) = 5 OR place = 0),
sets AS (SELECT n, doc_id, count(shingle) AS size FROM documents_words LEFT JOIN shingles USING (n) GROUP BY ALL),
members AS MATERIALIZED (SELECT * FROM shingles JOIN sets USING (n)),
links AS MATERIALIZED (
  SELECT a.n, b.n AS other FROM members a JOIN members b USING (shingle)
  GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(n, id) AS (SELECT n, doc_id FROM sets UNION SELECT other, id FROM reach JOIN links USING (n))
SELECT doc_id, size AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT n, min(id) AS component_id FROM reach GROUP BY n) USING (n)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.85 on five-word shingles) and flag each group's representative as `kept`."""
    grouped = group_near_duplicates(read_documents(spark, data_dir), similarity=0.85)
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated inclusion probability for the training mixture, and whether it is sampled."""
    docs = read_documents(spark, data_dir).withColumn(
        "topic", classify_topic_by_keywords("text", TOPIC_KEYWORDS)
    )
    mixture = sample_mixture(docs, MIXTURE_MARGINS, MIXTURE_TOKEN_SHARE)
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


COMMON_LINES_SQL = rf"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id, md5(text) AS version, string_split(coalesce(text, ''), chr(10)) AS parts
  FROM documents),
lines AS (SELECT n, doc_id, version, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM docs),
keyed AS (
  SELECT *, regexp_replace({_lower_sql("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (
  SELECT key, true AS goes FROM keyed WHERE key != '' GROUP BY key HAVING count(DISTINCT (doc_id, version)) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY n, doc_id"""


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped per document for occurring in ten or more documents, with a digest of the remainder."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_first=False))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )
