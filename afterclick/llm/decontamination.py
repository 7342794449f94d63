"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window of t words contains t - k + 1 overlapping k-grams, and their minimum hash is its fingerprint. Adjacent
windows usually share a fingerprint, so each text has few of them, yet two texts with t consecutive words in common
are guaranteed to share one (t is the guarantee threshold). Documents and benchmark items are joined on fingerprint,
and each hit is expanded to full candidate passages that are verified by exact match. Only built-in Spark
expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from afterclick.llm.corpus import (
    join_annotations,
    join_lookup,
    wrap_with_key,
    row_key,
    stored,
    unwrap_row,
    without,
)
from afterclick.llm.text import (
    ascii_lower,
    bind_once,
    count_matches,
    ngram_hashes,
    index_range,
    sliding_reduce,
    words,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
NGRAM_WORDS = 8
MIN_OVERLAP_PERCENT = 5


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return one row per document `key` that contains a window of any benchmark item (`item_id`, `text`).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter, with ASCII letters
    lowercased. Each row has the document's `n_words`, the maximal `spans` of matched words (zero-based,
    end-exclusive), their total length `n_hit`, and the distinct `item_ids`. `ngram_size` does not affect the result;
    it only trades the number of fingerprints against the number of false-positive candidates.

    An item with no words matches nothing. An item with a null id still matches but is omitted from `item_ids`.
    """
    windows = stored(_item_windows(benchmark, window_size))
    # Window lengths in the same power-of-two bucket share one document pass, with the shortest as guarantee threshold.
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    ) or [window_size]
    thresholds = {
        n: min(m for m in lengths if m.bit_length() == n.bit_length()) for n in lengths
    }

    benchmark_fingerprints = _window_fingerprints(windows, thresholds, ngram_size)
    doc_fingerprints = _document_fingerprints(
        docs, sorted(set(thresholds.values())), ngram_size
    )
    hits = join_lookup(
        doc_fingerprints, benchmark_fingerprints, ["guarantee", "fingerprint"]
    )
    last_start = col("first") + greatest(col("guarantee") - ngram_size, lit(0))
    hits = hits.groupBy("key").agg(
        collect_set(struct("first", last_start.alias("last"), "length")).alias("hits")
    )
    candidates = join_annotations(
        docs.select(row_key(), "text"), hits, "inner", 40 * size("hits")
    )

    passages = windows.select("passage", "item_id")
    matches = join_lookup(
        _extract_candidate_passages(candidates),
        passages,
        ["passage"],
        "inner",
        octet_length("passage"),
    )
    overlaps = matches.groupBy("key", "n_words").agg(
        bind_once(sort_array(collect_set(struct("start", "end"))), _merge_spans).alias(
            "spans"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return overlaps.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"),
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_overlap_percent: float = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Add the `find_overlaps` columns to every row, and flag it `contaminated` if it reaches `min_overlap_percent`.

    A document with no matches, including a null or empty one, gets empty arrays and is never contaminated.
    """
    # Count words before the join so that the text column can be pruned from it if the caller does not select it.
    with_word_counts = wrap_with_key(docs).withColumn(
        "n_words", count_matches("row.text", PLAIN_WORD_PATTERN)
    )
    overlaps = find_overlaps(docs, benchmark, window_size).drop("n_words")
    return unwrap_row(
        join_annotations(
            with_word_counts, overlaps, "left", 32 * (size("spans") + size("item_ids"))
        ),
        n_words=col("n_words"),
        n_hit=coalesce("n_hit", lit(0)),
        spans=coalesce("spans", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=coalesce(_is_contaminated(min_overlap_percent), lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_overlap_percent: float = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag as contaminated."""
    return without(
        docs,
        find_overlaps(docs, benchmark, window_size).filter(
            _is_contaminated(min_overlap_percent)
        ),
    )


def _is_contaminated(min_overlap_percent: float) -> Column:
    return 100 * col("n_hit") >= min_overlap_percent * col("n_words")


def _normalized_words() -> Column:
    return words(ascii_lower("text"), PLAIN_WORD_PATTERN)


def _extract_passage(word_array: Column, start: Column, length: Column) -> Column:
    return array_join(
        transform(sequence(start, start + length - 1), lambda i: get(word_array, i)),
        " ",
    )


def _item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def build_windows(word_array: Column) -> Column:
        length = greatest(least(size(word_array), lit(window_size)), lit(1))
        return transform(
            index_range(size(word_array) - length + 1),
            lambda start: struct(
                _extract_passage(word_array, start, length).alias("passage"),
                length.alias("length"),
            ),
        )

    return benchmark.select(
        "item_id", inline(bind_once(_normalized_words(), build_windows))
    ).distinct()


def _winnow(word_array: Column, threshold: int, ngram_size: int) -> Column:
    """Return the minimum k-gram hash of each sliding window of `threshold` words."""
    ngram_size = min(ngram_size, threshold)
    return sliding_reduce(
        ngram_hashes(word_array, ngram_size), threshold - ngram_size + 1, least
    )


def _window_fingerprints(
    windows: DataFrame, thresholds: dict[int, int], ngram_size: int
) -> DataFrame:
    """Fingerprint each benchmark window by its first t words, where t is its guarantee threshold."""
    entry = lit(None)
    for threshold in sorted(set(thresholds.values())):
        fingerprint = _winnow(split("passage", " "), threshold, ngram_size)[0].alias(
            "fingerprint"
        )
        threshold_entry = struct(
            lit(threshold).alias("guarantee"), fingerprint, "length"
        )
        entry = when(col("length") >= threshold, threshold_entry).otherwise(entry)
    return windows.select(entry.alias("entry")).distinct().select("entry.*")


def _document_fingerprints(
    docs: DataFrame, thresholds: list[int], ngram_size: int
) -> DataFrame:
    """Return each `fingerprint` with the `first` window to select it. It also covers later windows with that k-gram."""

    def select_fingerprints(word_array: Column, threshold: int) -> Column:
        def mask_duplicates(min_hashes: Column) -> Column:
            def is_new(min_hash: Column, i: Column) -> Column:
                # A hash can stay the minimum for more than `n_ngrams` windows only if its k-gram repeats.
                return (
                    (i == 0)
                    | (min_hash != get(min_hashes, i - 1))
                    | (min_hash == get(min_hashes, i - n_ngrams))
                )

            return transform(
                min_hashes, lambda min_hash, i: when(is_new(min_hash, i), min_hash)
            )

        n_ngrams = threshold - ngram_size + 1
        min_hashes = _winnow(word_array, threshold, ngram_size)
        selected = (
            bind_once(min_hashes, mask_duplicates) if n_ngrams > 1 else min_hashes
        )
        return struct(lit(threshold).alias("guarantee"), selected.alias("selected"))

    fingerprints = bind_once(
        _normalized_words(),
        lambda word_array: array(
            *(select_fingerprints(word_array, n) for n in thresholds)
        ),
    )
    by_threshold = docs.select(row_key(), "text").select("key", inline(fingerprints))
    exploded = by_threshold.select(
        "key", "guarantee", posexplode("selected").alias("first", "fingerprint")
    )
    return exploded.filter("fingerprint IS NOT NULL")


def _extract_candidate_passages(candidates: DataFrame) -> DataFrame:
    """Extract a `passage` of the hit's length at each start it covers, skipping any that overrun the document."""

    def build_passages(word_array: Column) -> Column:
        def build_passage(start: Column, length: Column) -> Column:
            n_words = size(word_array).cast("long")
            passage = _extract_passage(word_array, start, length)
            span = start.alias("start"), (start + length).alias("end")
            return struct(n_words.alias("n_words"), *span, passage.alias("passage"))

        def expand_hit(hit: Column) -> Column:
            starts = sequence(hit["first"], hit["last"])
            valid_starts = F.filter(
                starts, lambda start: start + hit["length"] <= size(word_array)
            )
            return transform(
                valid_starts, lambda start: build_passage(start, hit["length"])
            )

        return flatten(transform("hits", expand_hit))

    return candidates.select(
        "key", inline(bind_once(_normalized_words(), build_passages))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered_positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return bind_once(array_distinct(covered_positions), to_spans)
