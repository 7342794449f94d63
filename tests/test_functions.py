"""Test column expressions on boundary values and edge cases."""

from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from afterclick.functions.cleaning import (
    canonicalize_url,
    clean_url,
    post_device_category,
    share_device_category,
)
from afterclick.functions.csv_fields import split_fields
from afterclick.functions.numbers import floor_div, trunc_div
from afterclick.functions.similarity import (
    device_similarity,
    location_similarity,
    contains_city_as_word,
    temporal_similarity,
)
from afterclick.functions.times import bucket_seconds, utc_day, utc_month
from afterclick.operators.delays import false_delay_range, noise_floor
from afterclick.sources.tables import create_local_table


@pytest.fixture
def check(spark):
    """Assert that an expression over the columns `a` and `b` maps each input to its expected value."""

    def assert_expression(expression, sql_type, cases):
        rows = [case if isinstance(case, tuple) else (case, None) for case in cases]
        actual = (
            create_local_table(spark, rows, f"a {sql_type}, b {sql_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (value for (value,) in actual))) == cases

    return assert_expression


def test_clean_url_truncates_at_first_question_mark_only(check):
    check(
        clean_url("a"),
        "string",
        {"a?b?c": "a", "?x": "", "A#f ": "A#f ", "a?x#f": "a", None: None},
    )


def test_canonicalize_url_normalizes_variants(check):
    cases = {
        " HTTPS://X/a// #f": "x/a",
        "http://http://x": "http://x",
        "x/\n": "x/\n",
        "//": "",
    }
    check(canonicalize_url("a"), "string", cases)


def test_share_device_category(check):
    cases = {("Tablet", "Android"): 1, ("Tablet", "iOS"): 2, ("Mobile", "iOS"): 3}
    check(
        share_device_category("a", "b"),
        "string",
        {**cases, ("mobile", "iOS"): 4, (None, None): 4},
    )


def test_aligned_post_device_category_swaps_only_iphone_and_ipad(check):
    unchanged = {
        "Twitter for Android": 1,
        "Twitter Web Client": 4,
        "twitter for android": 5,
        None: 5,
    }
    check(
        post_device_category("a"),
        "string",
        {**unchanged, "Twitter for iPhone": 2, "Twitter for iPad": 3},
    )
    check(
        post_device_category("a", aligned=True),
        "string",
        {**unchanged, "Twitter for iPhone": 3, "Twitter for iPad": 2},
    )


def test_buckets_truncate_toward_zero(check):
    check(
        bucket_seconds("a"), "long", {-7: -5, -4: 0, 0: 0, 4: 0, 5: 5, 7: 5, None: None}
    )


def test_division_is_exact_for_large_and_negative_numbers(check):
    check(trunc_div("a", 3), "long", {-4: -1, 2**62 + 2: (2**62 + 2) // 3})
    check(floor_div("a", 3), "long", {-4: -2, -3: -1, 2**62 + 2: (2**62 + 2) // 3})


def test_days_and_months_are_utc(check):
    check(
        utc_day("a"),
        "long",
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 1_706_745_599: date(2024, 1, 31)},
    )
    check(
        utc_month("a"),
        "long",
        {1_706_745_599: date(2024, 1, 1), 1_706_745_600: date(2024, 2, 1), None: None},
    )


def test_temporal_similarity_at_decision_thresholds(check):
    cases = {
        None: 0,
        -1: 0,
        0: 0,
        1: 1,
        10: 1,
        11: 0.99,
        74: 0.67,
        75: 0.66,
        120: 0.5,
        183: 0.34,
        184: 0.33,
        300: 0,
    }
    check(temporal_similarity("a"), "long", cases)


@pytest.mark.parametrize(("scale", "origin"), [(110, 5), (55, 0), (220, 30)])
def test_temporal_similarity_matches_decimal_arithmetic(check, scale, origin):
    def expected_similarity(delay):
        value = Decimal(2 ** (-max(abs(delay - origin) - 5, 0) / scale))
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_EVEN))

    check(
        temporal_similarity("a", scale, origin=origin),
        "long",
        {delay: expected_similarity(delay) for delay in range(1, 300)},
    )


def test_location_similarity_is_case_insensitive_substring_match(check):
    matches = [
        ("Ede", "Nederland"),
        ("ÉSKER", "ésker, nl"),
        ("", "x"),
        ("No City", "no city"),
    ]
    non_matches = [
        (None, "x"),
        ("x", None),
        ("Den Haag", "haag"),
        ("Ede ", "Ede"),
        ("ë", "e"),
        ("a%", "ab"),
    ]
    check(
        location_similarity("a", "b"),
        "string",
        dict.fromkeys(matches, 1) | dict.fromkeys(non_matches, 0),
    )


def test_whole_word_match_rejects_adjacent_unicode_letters(check):
    matches = [
        ("nederland, ede", "ede"),
        ("1ede_", "ede"),
        ("🌍ede🌍", "ede"),
        ("in a.b (c)", "a.b (c)"),
    ]
    non_matches = [
        ("nederland", "ede"),
        ("éede", "ede"),
        ("𝒜ede", "ede"),
        ("ede𝒜", "ede"),
        ("axb xa.b", "a.b"),
    ]
    check(
        contains_city_as_word("a", "b"),
        "string",
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False),
    )


def test_null_devices_never_match(check):
    check(
        device_similarity("a", "b"),
        "int",
        {(1, 1): 1, (1, 2): 0, (None, 1): 0, (None, None): 0},
    )


def test_noise_floor_and_false_delay_range(check):
    check(noise_floor("a"), "long", {119: 0, 120: 1, 239: 1})
    check(
        false_delay_range("a", "b"),
        "int",
        {(8_893, 10): 4_446, (8_893, 0): 1_200, (2**31 - 1, 1): 5 * (2**31 - 1)},
    )


def test_split_fields_handles_very_long_quoted_field(check):
    field = '"' + 'a""' * 100_000 + '"'
    check(
        split_fields("a"),
        "string",
        {f"1,{field},": ["1", field, ""], f"1,{field}x": None},
    )
