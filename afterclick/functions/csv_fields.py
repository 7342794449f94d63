"""Strict CSV parsing. These expressions detect malformed quoting, which Spark's CSV reader silently repairs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from afterclick.functions.numbers import as_column

# Matches a quoted field with doubled inner quotes, or an unquoted field with no quotes. Possessive quantifiers
# prevent backtracking, so long fields match in linear time without growing the stack.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    text = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    is_well_formed = text.rlike(rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z")
    return when(~text.contains('"'), split(text, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: str) -> Column:
    """Unquote and unescape a well-formed field. Empty fields become null, whether quoted or not."""
    unescaped_sql = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return expr(
        f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unescaped_sql} ELSE {field} END"""
    )


def parse_field(col_name: str, sql_type: str) -> Column:
    """Cast a string column to `sql_type`, returning null for invalid values. Integers may be written like `35.0`."""
    if sql_type == "string":
        return col(col_name)
    if sql_type == "boolean":
        return when(
            col(col_name).rlike(BOOLEAN_PATTERN), col(col_name).try_cast(sql_type)
        )
    return when(
        col(col_name).rlike(INTEGER_PATTERN),
        substring_index(col_name, ".", 1).try_cast(sql_type),
    )
