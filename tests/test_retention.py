"""Tests for coverage, renewals, payments and revenue, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from clubmart import retention
from tests.support import (
    assert_same_rows,
    make_invoice_rows,
    collect_sorted_rows,
    make_sales_tables,
)


def test_member_is_active_through_expiration_date(spark, tables):
    sales = make_sales_tables(
        (1, 20231130, 20231231),
        (1, 20231201, 20240130),
        (2, 20240131, 20991231),
        (3, 20231231, 20231101),
    )
    assert collect_sorted_rows(
        retention.active_training_members(spark, tables(**sales))
    ) == [
        ("std", 1, date(2023, 11, 30), 1, 1),
        ("std", 1, date(2023, 12, 31), 1, 2),
        ("std", 1, date(2024, 1, 31), 1, 1),
    ]


def test_survival_curve_censors_recent_agreements(spark, tables):
    sales = make_sales_tables(
        *[(1, 20240101, 0)] * 4, (1, 20240210, 0), (1, 20240216, 0)
    )
    cancel_dates = {1: "2023-12-25", 2: "2024-01-11", 3: "2024-02-16"}
    invoices = make_invoice_rows(
        *((n, f"{day} 09:00:00", "Cancellation") for n, day in cancel_dates.items())
    )
    survival_df = retention.cancellation_survival(
        spark, tables(**sales, invoice_details=invoices)
    )
    assert_same_rows(
        collect_sorted_rows(survival_df),
        [(0, 0, 5, 1, 4 / 5), (0, 10, 3, 1, 4 / 5 * 2 / 3)],
    )


def test_coverage_merges_nested_and_adjacent_periods_but_splits_on_one_day_gap(
    spark, tables
):
    sales = make_sales_tables(
        (1, 20230101, 20230331),
        (1, 20230201, 20230210),
        (1, 20230401, 20230430),
        (1, 20230502, 20230502),
        (1, 20230601, 20230501),
    )
    assert collect_sorted_rows(retention.coverage_spells(spark, tables(**sales))) == [
        (1, date(2023, 1, 1), date(2023, 4, 30), 3, None),
        (1, date(2023, 5, 2), date(2023, 5, 2), 1, 1),
    ]


def test_expiring_agreements_include_grace_period_and_next_thirty_days(spark, tables):
    end_dates = [
        (1, 20240316),
        (2, 20240317),
        (2, 20240220),
        *[(3, 20231201)] * 2,
        (4, 20231130),
    ]
    data_dir = tables(
        **make_sales_tables(*((member, 20230101, end) for member, end in end_dates))
    )
    assert collect_sorted_rows(retention.expiring_agreements(spark, data_dir)) == [
        (1, "std", 1, 1, date(2024, 3, 16), date(2024, 5, 31), 30),
        (3, "std", 5, 1, date(2023, 12, 1), date(2024, 2, 29), -76),
    ]


def test_cohort_retention_includes_months_without_payments(spark, tables):
    invoices = make_invoice_rows(
        (1, "2017-12-31 23:59:59", 1),
        (1, "2023-11-01 00:00:00", 1),
        (1, "2024-01-31 23:59:59", 1),
        (2, "2023-11-30 10:00:00", 1),
        (2, "2023-12-30 10:00:00", 2),
        (2, "2024-02-01 00:00:00", 1),
    )
    cohorts = collect_sorted_rows(
        retention.payment_cohort_retention(spark, tables(invoice_details=invoices))
    )
    november = date(2023, 11, 1)
    assert cohorts == [
        (november, n, 2, paid, paid / 2) for n, paid in enumerate((2, 0, 1))
    ]


def test_declined_payment_is_resolved_only_by_later_event_within_thirty_days(
    spark, tables
):
    declined_at = "2023-01-01 12:00:00"
    window_end = "2023-01-31 12:00:00"
    invoices = make_invoice_rows(
        *((key, declined_at, 2) for key in (1, 1, 2, 3)),
        (1, window_end, 1),
        (2, declined_at, 1),
        (2, "2023-01-31 12:00:01", 1),
        (3, window_end, 1),
        (3, window_end, "Cancellation"),
    )
    recovery_df = retention.payment_recovery(spark, tables(invoice_details=invoices))
    assert collect_sorted_rows(
        recovery_df, "agreement_id", "resolved_at", "outcome"
    ) == [
        (1, datetime(2023, 1, 31, 12), "paid"),
        (2, None, "open"),
        (3, datetime(2023, 1, 31, 12), "cancelled"),
    ]


# Sale 2 is on the last day of sale 1's grace period; sale 3 misses sale 2's by one day.
THREE_SALES = make_sales_tables(
    (1, 20230101, 20230131), (1, 20230331, 20230415), (1, 20230701, 20231201)
)


def test_renewal_chain_ends_when_grace_period_is_missed(spark, tables):
    assert collect_sorted_rows(
        retention.renewal_chains(spark, tables(**THREE_SALES))
    ) == [
        (1, 1, 1, 1, 2, 2, date(2023, 1, 1), datetime(2023, 4, 15)),
        (1, 2, 3, 1, 1, 1, date(2023, 7, 1), datetime(2023, 12, 1)),
    ]


def test_renewal_rates_include_only_months_with_elapsed_grace_period(spark, tables):
    assert collect_sorted_rows(
        retention.renewal_rate_by_expiry(spark, tables(**THREE_SALES))
    ) == [
        ("std", 1, date(2023, 1, 1), 1, 1, 1.0),
        ("std", 1, date(2023, 4, 1), 1, 0, 0.0),
    ]


def test_revenue_is_recognized_daily_rounded_down_and_never_before_sale(spark, tables):
    sales = make_sales_tables(
        (1, 20230101, 20230131, {"agreement_id": 2}),
        (1, 20231030, 20231101),
        (2, 20240115, 20240229, {"start_date_key": 20231122, "location_key": 2}),
        (3, 20240120, 20240101, {"location_key": 2}),
        (4, 20240201, 20240301, {"location_key": 3}),
    )
    sales["relationships"] *= 2
    assert collect_sorted_rows(
        retention.training_revenue_schedule(spark, tables(**sales))
    ) == [
        (1, date(2023, 10, 1), 100, Decimal("66.66"), Decimal("33.34")),
        (1, date(2023, 11, 1), 0, Decimal("33.34"), 0),
        (1, date(2023, 12, 1), 0, 0, 0),
        (1, date(2024, 1, 1), 0, 0, 0),
        (2, date(2024, 1, 1), 200, 71 + 100, 29),
    ]


def test_payment_applies_only_to_its_own_billing_cycle(spark, tables):
    sales = make_sales_tables(
        (1, 20240101, 20991231, {"billing_cycle": 15}),
        (2, 20240101, 20240116, {"billing_cycle": 15}),
        (3, 20240201, 20991231, {"billing_cycle": 15}),
    )
    invoices = make_invoice_rows(
        (1, "2024-01-02 10:00:00", 1),
        (1, "2024-01-15 23:59:59", 1),
        *[(1, "2024-01-16 00:00:00", 2)] * 2,
        (2, "2023-12-31 10:00:00", 1),
    )
    unpaid_df = retention.unpaid_billing_cycles(
        spark, tables(**sales, invoice_details=invoices)
    )
    assert collect_sorted_rows(unpaid_df) == [
        (1, 2, date(2024, 1, 16), date(2024, 1, 30), 1),
        (1, 3, date(2024, 1, 31), date(2024, 2, 14), 0),
        (2, 1, date(2024, 1, 1), date(2024, 1, 15), 0),
    ]
