"""Test the scalar date and text expressions on boundary values."""

from datetime import date, datetime

import pytest

from clubmart.functions.dates import (
    index_to_month,
    key_to_date,
    last_full_month,
    month_end_after,
    month_index,
    plus_days,
    parse_timestamp,
)
from clubmart.functions.text import matches_any_name, literal
from tests.support import collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    return lambda expr: collect_sorted_rows(spark.sql(f"SELECT {expr} AS result"))[0][0]


@pytest.mark.parametrize(
    ("key", "day"),
    [
        (20240229, date(2024, 2, 29)),
        (10000101, date(1000, 1, 1)),
        (99991231, date(9999, 12, 31)),
        *(
            (key, None)
            for key in (20230229, 20231301, 20230100, 0, -20230101, 9990101, 2**63 - 1)
        ),
    ],
)
def test_key_to_date_returns_date_or_null_if_invalid(evaluate, key, day):
    assert evaluate(key_to_date(f"{key}L")) == day


# Synthetic malformed timestamps.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "2023-02-30 10:00:00",
        "2023-01-01",
        "2023-01-01 10:00:00\n",
        "２０２３-01-01 10:00:00",
    ],
)
def test_malformed_timestamps_parse_to_null(evaluate, text):
    assert evaluate(parse_timestamp(literal(text))) is None


def test_plus_days_preserves_time_and_returns_null_on_overflow(evaluate):
    timestamp_expr = parse_timestamp("'2023-12-31 15:04:05'")
    assert evaluate(plus_days(timestamp_expr, "60")) == datetime(2024, 2, 29, 15, 4, 5)
    for days in ("2147483647", "-2147483648", "NULL"):
        assert evaluate(plus_days(timestamp_expr, days)) is None


def test_month_arithmetic(evaluate):
    assert evaluate(month_end_after("DATE '2023-12-31'", 2)) == date(2024, 2, 29)
    assert evaluate(last_full_month("DATE '2024-02-28'")) == date(2024, 1, 1)
    assert evaluate(last_full_month("DATE '2024-02-29'")) == date(2024, 2, 1)
    assert evaluate(index_to_month(month_index("DATE '1969-07-20'"))) == date(
        1969, 7, 1
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${java.version}", "'; SELECT '"]
)
def test_literal_round_trips_special_characters(evaluate, text):
    assert evaluate(literal(text)) == text


@pytest.mark.parametrize(
    ("text", "exact", "loose"),
    [
        ("Kick", True, True),
        ("kICK  ", False, True),
        (" Kick", False, False),
        ("Kick\t", False, False),
        ("\N{KELVIN SIGN}ick", False, False),
    ],
)
def test_loose_matching_ignores_only_ascii_case_and_trailing_spaces(
    evaluate, text, exact, loose
):
    assert evaluate(matches_any_name(literal(text), "Kick")) is exact
    assert evaluate(matches_any_name(literal(text), "Kick", loose=True)) is loose
