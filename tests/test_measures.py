"""Unit tests for the business rules behind each measure, using small datasets."""

from datetime import date, datetime

import pytest

from clubmart import Rules, measures
from tests.support import collect_sorted_rows

JANUARY = date(2024, 1, 1)


def test_month_settles_on_tenth_day_of_next_month(spark, tables):
    settled_months = dict(
        collect_sorted_rows(
            measures.settled_month(spark, tables()), "run_date", "first_day"
        )
    )
    assert settled_months[date(2024, 2, 9)] == date(2023, 12, 1)
    assert settled_months[date(2024, 2, 10)] == JANUARY
    assert settled_months[date(2019, 2, 9)] is None


def test_spine_includes_club_through_closing_month(spark, tables):
    close_dates = [
        date(2018, 5, 1),
        date(2023, 12, 31),
        JANUARY,
        date(2030, 1, 1),
        None,
    ]
    clubs = [
        {"location_key": key, "close_date": day} for key, day in enumerate(close_dates)
    ]
    spine_df = measures.club_month_spine(spark, tables(clubs=clubs))
    assert collect_sorted_rows(spine_df.groupBy("location_key").count()) == [
        (1, 60),
        (2, 61),
        (3, 61),
        (4, 61),
    ]


def test_member_segments_exclude_test_members_and_null_types(spark, tables):
    members = [
        {"customer_key": 1, "is_test_member": None},
        {"customer_key": 2, "is_test_member": 1},
        {"customer_key": 3, "current_type_key": None},
        {"customer_key": 4, "is_test_member": 0, "current_type_key": 5},
    ]
    segments_df = measures.member_segments(spark, tables(club_members=members))
    assert collect_sorted_rows(segments_df, "customer_key", "segment") == [
        (1, "std"),
        (4, "ppv"),
    ]


@pytest.mark.parametrize(
    ("deleted_at", "count"),
    [
        (None, 1),
        (datetime(2024, 1, 31), 1),
        (datetime(2024, 1, 30, 23, 59, 59, 999999), 0),
    ],
)
def test_consultation_is_counted_unless_deleted_before_last_day_of_month(
    spark, tables, deleted_at, count
):
    data_dir = tables(
        club_events=[{"deleted_at": deleted_at}],
        activities=[{}, {}, {"current_status_key": 3}],
    )
    counts_df = measures.consultations_scheduled_showed(spark, data_dir)
    assert collect_sorted_rows(counts_df) == [("std", 1, JANUARY, count, count)]


def test_expiration_uses_first_matching_rule(spark, tables):
    terms = [
        {"renew_type": 0},
        {"renew_type": 1, "renewal_cycle": 30},
        {"renew_type": 1},
        {"renew_type": 2, "billing_cycle": 14},
        {"renew_type": 2, "billing_cycle": 14},
        {"renew_type": 3},
        {"renew_type": None},
    ]
    data_dir = tables(
        agreements=[
            row | {"agreement_key": n, "agreement_id": n} for n, row in enumerate(terms)
        ],
        invoice_details=[
            {
                "agreement_id": 0,
                "invoice_type": "Cancellation",
                "response_time": "pending",
            },
            {"agreement_id": 4, "response_time": "2024-01-20 08:30:00"},
            {
                "agreement_id": 6,
                "invoice_type": "Cancellation",
                "response_time": "2024-02-01 09:00:00",
            },
        ],
    )
    expirations_df = measures.agreement_expiration(spark, data_dir)
    assert collect_sorted_rows(
        expirations_df, "agreement_key", "basis", "expires_at"
    ) == [
        (0, "fixed", datetime(2024, 4, 10)),
        (1, "renewing", datetime(2024, 5, 10)),
        (2, "renewing", None),
        (3, "billed", datetime(2024, 4, 24)),
        (4, "billed", datetime(2024, 2, 3, 8, 30)),
        (5, "unknown", None),
        (6, "cancelled", datetime(2024, 2, 1, 9)),
    ]


def collect_totals(spark, data_dir):
    totals_df = measures.total_training_agreements(spark, data_dir)
    return collect_sorted_rows(
        totals_df, "location_key", "new_from_fc", "new_not_from_fc", "renewed"
    )


def test_first_sale_without_consultation_is_not_counted(spark, tables):
    assert collect_totals(spark, tables(agreements=[{}], relationships=[{}])) == []


def test_no_show_on_sale_date_yields_zero_counts(spark, tables):
    data_dir = tables(
        club_events=[{}],
        activities=[{"current_status_key": 3}],
        agreements=[{}],
        relationships=[{}],
    )
    assert collect_totals(spark, data_dir) == [(1, 0, 0, 0)]


@pytest.mark.parametrize(
    ("other_key", "other_day"), [(20240301, 1), (-1, 1), (None, 0)]
)
def test_second_consultation_double_counts_sale(spark, tables, other_key, other_day):
    data_dir = tables(
        club_events=[{}, {"event_key": 2, "start_time_key": other_key}],
        activities=[{}, {"event_key": 2, "current_status_key": None}],
        agreements=[{"agreement_id": None}],
        relationships=[{}],
    )
    assert collect_totals(spark, data_dir) == [(1, 1, other_day, 0)]


@pytest.mark.parametrize(("number", "expected"), [("C1", [(2, 1, 0, 0)]), (None, [])])
def test_shared_club_number_attributes_sale_to_consulting_club(
    spark, tables, number, expected
):
    data_dir = tables(
        clubs=[{"location_key": key, "location_id": number} for key in (1, 2)],
        club_events=[{"location_key": 2}],
        activities=[{}],
        agreements=[{}],
        relationships=[{}],
    )
    assert collect_totals(spark, data_dir) == expected


def test_agreement_sold_at_two_clubs_counts_as_renewal_unless_strict(spark, tables):
    data_dir = tables(
        clubs=[{}, {"location_key": 2}],
        agreements=[{}],
        relationships=[{}, {}, {"location_key": 2}],
    )
    assert collect_totals(spark, data_dir) == [(2, 0, 0, 1)]
    assert measures.renewed_agreements(
        spark, data_dir, Rules(strict_renewals=True)
    ).isEmpty()


@pytest.mark.parametrize(("sold", "is_renewal"), [(20240229, True), (20240301, False)])
def test_renewal_grace_period_lasts_through_second_month(
    spark, tables, sold, is_renewal
):
    data_dir = tables(
        agreements=[
            {
                "sale_date_key": 20230101,
                "start_date_key": 20230101,
                "end_date_key": 20231231,
            },
            {"agreement_key": 2, "agreement_id": 2, "sale_date_key": sold},
        ],
        relationships=[{}, {"agreement_key": 2}],
    )
    flags_df = measures.sale_renewal_flags(
        spark, data_dir, Rules(run_date=date(2024, 3, 15))
    )
    assert collect_sorted_rows(flags_df, "sale_number", "is_renewal") == [
        (1, False),
        (2, is_renewal),
    ]


def test_loose_text_matching_finds_sales_missed_by_exact_matching(spark, tables):
    data_dir = tables(
        clubs=[{"country": "usa "}],
        agreements=[{"agreement_type_key": 3}],
        relationships=[{}],
    )
    assert measures.training_sales(spark, data_dir).count() == 0
    assert measures.training_sales(spark, data_dir, Rules(loose_text=True)).count() == 1
