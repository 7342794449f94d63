"""CSV I/O for lossless dataset releases and for external exports that may contain malformed records."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    size,
    transform,
    when,
)

from afterclick.functions.csv_fields import parse_field, split_fields, unquote
from afterclick.functions.numbers import trunc_div
from afterclick.sources import files
from afterclick.sources.schemas import Layout, SchemaError
from afterclick.sources.tables import to_single_partition
from afterclick.sources.workspace import broadcast_if_small

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so limit the file size.
RECORDS_PER_FILE = 1_000_000
MAX_BROADCAST_FILES = 50_000


def write_csv(
    df: DataFrame, path: str, single_file_order: Sequence[str] | None = None
) -> None:
    """Overwrite `path` with CSV files with headers. Nulls are written as empty fields and empty strings as `""`."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    max_records = 0 if single_file_order else RECORDS_PER_FILE
    writer = to_single_partition(df, single_file_order).write.option(
        "maxRecordsPerFile", max_records
    )
    writer.csv(path, mode="overwrite", **CSV_OPTIONS)


def scan_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on any header or value that does not match the schema."""
    # Spark reads an empty field as `nullValue`, and any string equal to `nullValue` as null. Only a sentinel that
    # never occurs in the data distinguishes empty strings from nulls.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.csv(path, layout.ddl, **CSV_OPTIONS, **strict_options)


def restore_files(
    lines: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write archived records back to plain CSV, partitioned by source file name.

    Each source file becomes a partition directory. Large files are split into chunks that each repeat the header.
    """
    is_header = col("line_no") == 1
    chunked = lines.select(
        "file_name",
        trunc_div("line_no", records_per_file).alias("piece"),
        "line_no",
        "raw_line",
    )
    header = F.max(when(is_header, col("raw_line"))).alias("raw_line")
    headers = (
        chunked.filter(is_header | (col("piece") > 0))
        .groupBy("file_name")
        .agg(header, collect_set("piece").alias("pieces"))
        .select(
            "file_name",
            explode("pieces").alias("piece"),
            lit(1).alias("line_no"),
            "raw_line",
        )
    )
    ordered = (
        chunked.filter(~is_header).union(headers).repartition("file_name", "piece")
    )
    ordered = ordered.sortWithinPartitions("file_name", "piece", "line_no").drop(
        "line_no"
    )
    ordered.write.partitionBy("file_name", "piece").option("maxRecordsPerFile", 0).text(
        folder, lineSep="\r\n"
    )


def validate_headers(lines: DataFrame, layout: Layout) -> None:
    """Raise `SchemaError` if any file's header does not list the schema's columns in order."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in layout.columns)
    invalid_header = (
        lines.filter(
            (col("line_no") == 1) & ~col("raw_line").rlike(rf"\A{header_pattern}\z")
        )
        .sort("file_name")
        .first()
    )
    if invalid_header:
        raise SchemaError(
            f"{invalid_header.file_name}: the header is {invalid_header.raw_line!r}, not {','.join(layout.columns)!r}"
        )


def locate_columns(
    lines: DataFrame, layout: Layout, optional: Collection[str] = ()
) -> DataFrame:
    """Return each file's field count (`_width`) and the index of each schema column (`_positions`, -1 if absent).

    Raises `SchemaError` if a header duplicates a schema column or is missing one that is not `optional`.
    """
    header_names = transform(
        coalesce(split_fields("raw_line"), array()), lambda name: btrim(name, lit('"'))
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", header_names.alias("names")
    )

    def describe_error(column: str) -> Column:
        occurrences = size("names") - size(array_remove("names", column))
        return when(occurrences > 1, f"repeats {column}").when(
            (occurrences == 0) & (column not in optional), f"lacks {column}"
        )

    column_positions = headers.select(
        "file_name",
        size("names").alias("_width"),
        array(
            *(
                array_position("names", column).cast("int") - 1
                for column in layout.columns
            )
        ).alias("_positions"),
        concat_ws(" and ", *map(describe_error, layout.columns)).alias("problems"),
    )
    column_positions = (
        broadcast_if_small(column_positions, MAX_BROADCAST_FILES) or column_positions
    )
    if (
        invalid_header := column_positions.filter("problems != ''")
        .sort("file_name")
        .first()
    ):
        raise SchemaError(
            f"{invalid_header.file_name}: the header {invalid_header.problems}"
        )
    return column_positions.drop("problems")


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    by_name: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Parse non-header records into a `status` and the schema's columns, which are null unless the status is 'ok'.

    The status is 'blank' for an empty record, 'shape' for invalid quoting or field count, and 'type' if a value cannot
    be parsed as its column's type. Headers must match the schema exactly unless `by_name` is set, in which case column
    order may vary by file, unknown columns are ignored, and missing `optional` columns are null.
    """
    if by_name:
        lines_with_positions = lines.join(
            locate_columns(lines, layout, optional), "file_name"
        )
    else:
        validate_headers(lines, layout)
        num_columns = len(layout.columns)
        lines_with_positions = lines.withColumns(
            {"_width": lit(num_columns), "_positions": lit(list(range(num_columns)))}
        )
    raw_columns = {name: f"_text_of_{name}" for name in layout.columns}
    has_type_error = " OR ".join(
        f"{raw_column} IS NOT NULL AND {name} IS NULL"
        for name, raw_column in raw_columns.items()
    )
    status_expr = f"""CASE WHEN raw_line = '' THEN 'blank'
                      WHEN _fields IS NULL OR size(_fields) != _width THEN 'shape'
                      WHEN {has_type_error} THEN 'type' ELSE 'ok' END"""
    return (
        lines_with_positions.filter("line_no != 1")
        .withColumn("_fields", split_fields("raw_line"))
        .withColumns(
            {
                raw_column: unquote(f"get(_fields, _positions[{index}])")
                for index, raw_column in enumerate(raw_columns.values())
            }
        )
        .withColumns(
            {
                name: parse_field(raw_columns[name], sql_type)
                for name, sql_type in layout.types.items()
            }
        )
        # The explode blocks predicate pushdown, which would duplicate the parsing above in downstream filters.
        .withColumn("status", expr(f"explode(array({status_expr}))"))
        .selectExpr(
            *lines.columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in raw_columns),
        )
    )
