"""Quality filtering with adaptive thresholds per language and source.

Typical values of signals such as word length or uppercase ratio vary by language and type of site. Each signal is
therefore summarised per language and source in a DDSketch (Masson, Rim and Lee, 2019), and a document is rejected
if any signal lies far outside its group's interquartile range (IQR). Unlike trimming a fixed percentile, this
rejects nothing from a group that has no outliers.

A sketch is a table of counts per logarithmic bucket. Sketches merge by addition, so they are independent of
partitioning, large sources do not cause skew, and input batches can be sketched incrementally.
Only built-in Spark expressions are used.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    max_by,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from afterclick.llm.corpus import join_lookup, row_key, stored, without
from afterclick.llm.text import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    ngram_hashes,
    null_to_empty,
    index_range,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"
REPEAT_WINDOW = 5

# Base rules, applied to every group.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Each bucket is 1% wider than the previous one. Values up to MIN_SKETCH_VALUE fall into the lowest bucket.
BUCKET_GROWTH = 1.01
MIN_SKETCH_VALUE = 1e-4


class QualitySignal(NamedTuple):
    """A ratio of two count columns. `least_spread` is a floor on its IQR, since the quartiles are often equal."""

    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
    "doubled_words": QualitySignal("n_doubled_words", "n_words", 0.08),
}


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, `doc_id`, `lang` and `source` with the counts used by the quality signals.

    `word_chars` counts the code points in words. `n_lines` counts lines containing a word, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the
    text, and `n_doubled_words` counts words equal to the previous word. `base_failed` flags texts that are too short
    or too repetitive regardless of group. A null or empty text has all counts 0 and fails the base rules.
    """

    def build_stats(word_array: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": length(concat_ws("", word_array)),
            "n_symbols": count_matches("text", SYMBOL_PATTERN),
            "n_capitals": count_matches("text", UPPERCASE_PATTERN),
            "n_non_letters": count_matches("text", NON_LETTER_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(word_array),
            "n_doubled_words": size(
                F.filter(word_array, lambda word, i: word == get(word_array, i - 1))
            ),
        }
        return array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )

    lines = F.filter(
        split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = bind_once(
        words("text"),
        lambda word_array: bind_once(
            lines, lambda line_array: build_stats(word_array, line_array)
        ),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    text_stats = docs.select(row_key(), "doc_id", "lang", "source", inline(stats))
    return text_stats.withColumn("base_failed", expr(base_failed_sql))


def _count_repeated_words(word_array: Column) -> Column:
    def ngram_at(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(word_array[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Most texts have no repeated n-grams, so a hash check lets them skip the sort. The rest are compared exactly.
    hashes = ngram_hashes(word_array, REPEAT_WINDOW)
    may_repeat = bind_once(
        hashes, lambda hash_array: size(array_distinct(hash_array)) < size(hash_array)
    )
    ngrams = sort_array(
        transform(index_range(size(word_array) - REPEAT_WINDOW + 1), ngram_at)
    )
    return when(
        may_repeat,
        bind_once(bind_once(ngrams, find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def sketch_signals(text_stats: DataFrame) -> DataFrame:
    """Count the `documents` that pass the base rules per `group`, `signal` and `bucket`. Merge sketches by union."""
    values = create_map(
        *(
            part
            for name, signal in QUALITY_SIGNALS.items()
            for part in (lit(name), signal.value())
        )
    )
    bucket = ceil(
        log(greatest("value", lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_GROWTH)
    ).alias("bucket")
    observations = text_stats.filter("NOT base_failed").select(
        _group_key(), explode(values).alias("signal", "value")
    )
    return observations.groupBy("group", "signal", bucket).agg(
        F.count("*").alias("documents")
    )


def fit_thresholds(
    sketches: DataFrame, reach: float = 3.0, least_documents: int = 50
) -> DataFrame:
    """Compute Tukey `fences` for each `group` and signal, at `reach` times the IQR beyond the quartiles.

    A group with fewer than `least_documents` documents falls back to the merged sketch of its language, then to that
    of the whole corpus. If the corpus is also too small, the group gets no fences.
    """
    scopes = explode(array(*(_rollup_key(depth) for depth in range(3)))).alias("scope")
    merged = (
        sketches.select("*", scopes)
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("documents").alias("n"))
    )
    window = Window.partitionBy("scope", "signal")
    ranked = merged.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(when(col("rank") >= probability * col("total"), col("bucket")))
        return 2 * F.pow(lit(BUCKET_GROWTH), bucket) / (BUCKET_GROWTH + 1)

    min_iqrs = create_map(
        *(
            lit(part)
            for name, s in QUALITY_SIGNALS.items()
            for part in (name, s.least_spread)
        )
    )
    q1, q3 = quantile(0.25), quantile(0.75)
    margin = reach * greatest(q3 - q1, min_iqrs[col("signal")])
    fence = struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(
        "fence"
    )
    fences = (
        ranked.filter(col("total") >= least_documents)
        .groupBy("scope", "signal")
        .agg(fence)
    )
    fences_by_scope = fences.groupBy("scope").agg(
        expr("map_from_entries(collect_list((signal, fence))) AS fences")
    )
    candidate_fences = (
        sketches.select("group")
        .distinct()
        .select("group", scopes)
        .join(fences_by_scope, "scope")
    )
    return candidate_fences.groupBy("group").agg(
        max_by("fences", "scope.depth").alias("fences")
    )


def _rollup_key(depth: int) -> Column:
    """Return the rollup key at `depth`: 0 for the whole corpus, 1 for language, 2 for language and source."""
    names = array(col("group.lang").cast("string"), col("group.source").cast("string"))
    return struct(lit(depth).alias("depth"), F.slice(names, 1, depth).alias("names"))


def apply_thresholds(text_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `outliers` (the names of the signals outside the group's fences) and the `kept` flag to each row."""

    def name_if_outlier(name: str, signal: QualitySignal) -> Column:
        value = signal.value()
        fence = col("fences")[name]
        return when(
            (value > fence["high"]) | ((value < fence["low"]) & signal.can_be_too_low),
            name,
        )

    fence_bytes = 64 * len(QUALITY_SIGNALS) + octet_length(col("group").cast("string"))
    joined = join_lookup(
        text_stats.select("*", _group_key()), thresholds, ["group"], "left", fence_bytes
    )
    outliers = array_compact(
        array(*(name_if_outlier(*entry) for entry in QUALITY_SIGNALS.items()))
    )
    with_outliers = joined.select(*text_stats.columns, outliers.alias("outliers"))
    return with_outliers.withColumn(
        "kept", expr("NOT base_failed AND size(outliers) = 0")
    )


def assess_quality(
    docs: DataFrame, reach: float = 3.0, least_documents: int = 50
) -> DataFrame:
    """Compute text statistics, fit thresholds on all rows and apply them. Texts are read once and never shuffled.

    A null language or source is treated as a regular group value. Duplicate rows are each counted. A value exactly
    on a fence passes, and a group without fences is checked against the base rules only.
    """
    text_stats = stored(compute_text_stats(docs))
    return apply_thresholds(
        text_stats,
        fit_thresholds(stored(sketch_signals(text_stats)), reach, least_documents),
    )


def drop_low_quality(
    docs: DataFrame, reach: float = 3.0, least_documents: int = 50
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`."""
    return without(
        docs, assess_quality(docs, reach, least_documents).filter("NOT kept")
    )
