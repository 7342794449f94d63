"""Split CSV files into records, handling multiline quoted values and truncated lines.

In multiline mode, Spark's CSV reader reads each file in a single task, and an unclosed quote consumes the valid
lines after it. This module instead reads files line by line in parallel blocks. A multiline record starts at a line
with an odd number of quotes and ends at the next such line. The lines in that span are merged if they form a
well-formed record with the same field count as the header; otherwise each is validated as a separate record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    every,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from afterclick.functions.csv_fields import split_fields
from afterclick.functions.numbers import trunc_div
from afterclick.sources.workspace import broadcast_if_small, checkpoint

MOST_BROADCAST_LINES = 50_000
LINES_PER_WINDOW = 1_000_000
LINE = ["file_name", "line_no"]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the records under `folder` as `file_name`, starting `line_no` and `raw_line`.

    Both LF and CRLF line endings are supported.
    """
    lines = _read_lines(spark, folder)
    return _merge_multiline_records(lines).withColumn(
        "raw_line", _strip_carriage_return()
    )


def _strip_carriage_return() -> Column:
    return expr(
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines, numbering each by its position in its block plus the line count of the file's preceding blocks."""
    raw_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    indexed_lines = checkpoint(
        raw_lines.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS raw_line",
        )
    )
    blocks = indexed_lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - col("last_place")).alias("shift")
    )
    offsets = broadcast_if_small(offsets, MOST_BROADCAST_LINES) or offsets
    return indexed_lines.join(offsets, ["file_name", "block"]).selectExpr(
        "file_name", "place + shift AS line_no", "raw_line"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    explode_exprs = (
        "file_name",
        "first",
        "last",
        "explode(sequence(first, last)) AS line_no",
    )
    candidate_keys = broadcast_if_small(
        _find_quote_spans(lines).selectExpr(*explode_exprs), MOST_BROADCAST_LINES
    )
    if candidate_keys is None:
        return lines
    candidate_lines = checkpoint(
        lines.join(candidate_keys, LINE, "left").filter(
            "first IS NOT NULL OR line_no = 1"
        )
    )
    valid_keys = broadcast_if_small(
        _drop_overlapping_spans(_filter_valid_spans(candidate_lines)).selectExpr(
            *explode_exprs
        ),
        MOST_BROADCAST_LINES,
    )
    if valid_keys is None:
        return lines
    record_text = expr(
        r"array_join(sort_array(collect_list((line_no, raw_line))).raw_line, '\n')"
    )
    merged_records = (
        candidate_lines.join(valid_keys, [*LINE, "first"])
        .groupBy("file_name", "first")
        .agg(record_text)
    )
    return lines.join(valid_keys, LINE, "left_anti").union(merged_records)


def _count_separators(
    starts_in_quotes: Column | bool, ends_in_quotes: Column | bool
) -> Column:
    """Count the field separators in a line, or return null if its quoting is malformed."""
    prefix, suffix = (
        when(lit(in_quotes), '"').otherwise("")
        for in_quotes in (starts_in_quotes, ends_in_quotes)
    )
    return (
        array_size(split_fields(concat(prefix, _strip_carriage_return(), suffix))) - 1
    )


def _find_quote_spans(lines: DataFrame) -> DataFrame:
    """Pair each line with an unclosed quote (`first`) with the next odd-quote line (`last`), if it can close it."""
    odd_quote_lines = lines.filter(
        """(octet_length(raw_line) - octet_length(replace(raw_line, '"'))) % 2 = 1"""
    )
    opens_quote = _count_separators(False, True).isNotNull()
    closes_quote = _count_separators(True, False).isNotNull()
    line_info = struct(
        "line_no", opens_quote.alias("opens"), closes_quote.alias("closes")
    ).alias("line")
    odd_quote_lines = checkpoint(
        odd_quote_lines.select(
            "file_name",
            trunc_div("line_no", LINES_PER_WINDOW).alias("stretch"),
            line_info,
        )
    )

    # Large files are windowed in chunks. Each chunk also gets the next chunk's first odd-quote line.
    first_per_chunk = odd_quote_lines.groupBy("file_name", "stretch").agg(
        F.min("line").alias("line")
    )
    boundary_lines = first_per_chunk.withColumn(
        "stretch",
        lag("stretch").over(Window.partitionBy("file_name").orderBy("stretch")),
    )
    next_line = lead("line").over(
        Window.partitionBy("file_name", "stretch").orderBy("line.line_no")
    )
    spans = (
        odd_quote_lines.union(boundary_lines)
        .withColumn("following", next_line)
        .filter("line.opens AND following.closes")
    )
    return spans.selectExpr(
        "file_name", "line.line_no AS first", "following.line_no AS last"
    )


def _filter_valid_spans(candidate_lines: DataFrame) -> DataFrame:
    """Return the spans with valid quoting on every line and the same total separator count as the file's header."""
    headers = candidate_lines.filter("line_no = 1").select(
        "file_name", _count_separators(False, False).alias("separators")
    )
    separator_count = _count_separators(expr("line_no > first"), expr("line_no < last"))
    spans = (
        candidate_lines.filter("first IS NOT NULL")
        .groupBy("file_name", "first", "last")
        .agg(
            F.sum(separator_count).alias("separators"),
            every(separator_count.isNotNull()).alias("well_quoted"),
        )
    )
    return checkpoint(
        spans.filter("well_quoted").join(
            headers, ["file_name", "separators"], "left_semi"
        )
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve rare chains of spans that share a boundary line by keeping alternate spans, starting with the first."""
    chained_spans = spans.join(
        spans.selectExpr("file_name", "last AS first"),
        ["file_name", "first"],
        "left_semi",
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY first)"
    spans_to_drop = (
        chained_spans.selectExpr(
            "*",
            f"row_number() {file_window} AS number",
            f"lag(last) {file_window} <=> first AS goes_on",
        )
        .selectExpr(
            "*", f"number - max(if(goes_on, NULL, number)) {file_window} AS step"
        )
        .filter("step % 2 = 0")
    )
    return spans.join(spans_to_drop, ["file_name", "first"], "left_anti")
