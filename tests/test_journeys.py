"""Test the member journey queries on small inputs with hand-computed expected results."""

from datetime import date, datetime

from clubmart import journeys, measures
from tests.support import (
    make_consultation_tables,
    collect_sorted_rows,
    make_sales_tables,
)

SOFT_DELETE_FIELDS = {"deleted_at": datetime(2024, 6, 1, 8)}


def test_attendance_deduplicates_statuses_and_includes_deleted_events(spark, tables):
    consultations = make_consultation_tables(
        (1, 20230229, 7, SOFT_DELETE_FIELDS), (2, None, None), (99, 20240110, 7)
    )
    consultations["activities"] += [{}, {"current_status_key": 3}]
    assert collect_sorted_rows(
        measures.consultation_attendance(spark, tables(**consultations))
    ) == [
        (1, 1, 3, "std", 1, "C1", 20230229, date(2024, 6, 1)),
        (1, 1, 7, "std", 1, "C1", 20230229, date(2024, 6, 1)),
        (2, 2, None, "std", 1, "C1", None, date(2999, 12, 31)),
    ]


def test_funnel_counts_purchases_within_30_days(spark, tables):
    consultations = make_consultation_tables(
        *((member, 20240101, 7) for member in (1, 1, 2, 3)),
        (4, 20240101, 3),
        (5, 20240101, 7, SOFT_DELETE_FIELDS),
        (6, 20240215, 3),
        (7, 20240216, 7),
    )
    sales = make_sales_tables(
        (1, 20240131, 0), (2, 20240201, 0), (3, 20231231, 0), (4, 20240101, 0)
    )
    assert collect_sorted_rows(
        journeys.consultation_funnel(spark, tables(**consultations | sales))
    ) == [
        ("std", 1, date(2024, 1, 1), 4, 3, 1, 3 / 4, 1 / 3),
        ("std", 1, date(2024, 2, 1), 1, 0, 0, 0.0, None),
    ]


def test_cross_club_sale_requires_same_day_attended_consultation(spark, tables):
    consultations = make_consultation_tables(
        (1, 20240110, 7, SOFT_DELETE_FIELDS), (1, 20240110, 7), (2, 20240110, 3)
    )
    sale_specs = [
        *((1, 20240110, club) for club in (1, 2, 3)),
        (1, 20240111, 3),
        (2, 20240110, 3),
    ]
    sales = make_sales_tables(
        *(
            (member, date_key, 0, {"location_key": club})
            for member, date_key, club in sale_specs
        )
    )
    actual = collect_sorted_rows(
        journeys.cross_club_sales(spark, tables(**consultations | sales))
    )
    assert actual == [(1, 2, 1, True), (1, 3, 1, False)]


def test_last_touch_picks_latest_within_30_days_and_breaks_ties_by_largest_key(
    spark, tables
):
    consultations = make_consultation_tables(
        (1, 20240101, 7),
        (1, 20240101, 7, {"location_key": 3}),
        (1, 20240120, 7, SOFT_DELETE_FIELDS),
        (1, 20240121, 3),
        (1, 20240202, 7),
    )
    sales = make_sales_tables((1, 20240131, 0), (1, 20240201, 0))
    assert collect_sorted_rows(
        journeys.last_touch_attribution(spark, tables(**consultations | sales))
    ) == [
        (1, 1, date(2024, 1, 31), 2, 3, 30),
        (1, 2, date(2024, 2, 1), None, None, None),
    ]


def test_households_link_members_transitively_through_shared_agreements(spark, tables):
    relationships = [(10, 5), (10, 7), (10, 7), (11, 7), (11, 2), (12, 9)]
    relationships += [(None, 9), (None, 5), (12, None)]
    data_dir = tables(
        relationships=[
            {"agreement_key": a, "customer_key": c} for a, c in relationships
        ]
    )
    households = collect_sorted_rows(journeys.member_households(spark, data_dir))
    assert households == [(2, 2, 3, 2), (5, 2, 3, 2), (7, 2, 3, 2), (9, 9, 1, 1)]


def test_attendance_resets_no_show_streak(spark, tables):
    consultations = make_consultation_tables(
        *((1, 20240101 + n, status) for n, status in enumerate((3, None, 3, 3, 3))),
        (1, 20240216, 3),
        (1, 20240110, 3, SOFT_DELETE_FIELDS),
        (2, 20240101, 3),
        (2, 20240101, 7),
        (3, 20240101, 7),
    )
    consultations["activities"].append({"event_key": 4})
    streaks = collect_sorted_rows(
        journeys.no_show_streaks(spark, tables(**consultations))
    )
    assert streaks == [(1, 5, 4, 3, 1), (2, 2, 1, 1, 0)]


def test_unconverted_consultations_use_90_day_lookback_and_exclude_conversions(
    spark, tables
):
    consultations = make_consultation_tables(
        (1, 20231117, 7), (2, 20231116, 7), (3, 20240110, 7), *[(4, 20240110, 7)] * 2
    )
    sales = make_sales_tables((3, 20240110, 0), (4, 20240109, 0))
    assert collect_sorted_rows(
        journeys.unconverted_consultations(spark, tables(**consultations | sales))
    ) == [
        (1, "std", 1, 1, date(2023, 11, 17), 90, False),
        (4, "std", 5, 1, date(2024, 1, 10), 36, True),
    ]
