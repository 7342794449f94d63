"""Column expressions for text and word processing. Each runs in time linear in the length of the text."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so the result does not depend on the locale or Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split a text into an array of words. Null input gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark may otherwise inline a column expression into a lambda and recompute it for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` elements by recursive doubling.

    The two halves of a window may overlap, so `combine` must tolerate repeated elements, as hash and min do.
    """
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        num_windows = greatest(size(halves) - shift, lit(0))
        return zip_with(
            F.slice(halves, 1, num_windows),
            F.slice(halves, shift + 1, num_windows),
            lambda a, b: combine(a, b),
        )

    return bind_once(sliding_reduce(values, width - shift, combine), combine_halves)


def ngram_hashes(word_array: Column, width: int) -> Column:
    """Hash each n-gram of `width` consecutive words."""
    if width == 1:
        return transform(word_array, lambda word: xxhash64(word))
    return sliding_reduce(word_array, width, xxhash64)
