"""Test the data quality audits on small inputs with hand-computed expected results."""

from datetime import date, datetime

from clubmart import quality
from tests.support import (
    make_consultation_tables,
    make_invoice_rows,
    make_mart_rows,
    collect_sorted_rows,
    make_sales_tables,
)

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def test_agreement_counts_in_up_to_three_measures(spark, tables):
    sales = make_sales_tables(
        *((member, 20240110, 20240410) for member in (1, 1, 2, 3))
    )
    consultations = make_consultation_tables(
        (1, 20240110, 7), (1, 20230229, 3), (2, 20240110, 3), (3, 20240110, 7)
    )
    assert collect_sorted_rows(
        quality.attribution_overlap(spark, tables(**sales | consultations))
    ) == [
        (1, 1, True, True, False, 2),
        (1, 2, True, True, True, 3),
        (2, 3, False, False, False, 0),
        (3, 4, True, False, False, 1),
    ]


def test_loose_collation_ignores_case_and_trailing_but_not_leading_spaces(
    spark, tables
):
    sales = make_sales_tables(
        (1, 20240110, 20240410),
        (1, 20240110, 20240410, {"agreement_type_key": 3}),
        (1, 20240110, 20240410, {"location_key": 2}),
        (1, 20240110, 20240410, {"location_key": 3}),
    )
    clubs = [
        {},
        {"location_key": 2, "country": "usa "},
        {"location_key": 3, "country": " USA"},
    ]
    invoices = make_invoice_rows((1, None, "CANCELLATION "), (2, None, "Cancellation"))
    data_dir = tables(**sales | {"clubs": clubs}, invoice_details=invoices)
    assert collect_sorted_rows(quality.collation_impact(spark, data_dir)) == [
        (1, 1, 2, 0, 2),
        (2, 0, 1, 0, 0),
    ]


def test_double_counts_only_include_club_months_in_mart(spark, tables):
    reschedules = [
        (20240110, {}),
        (20240210, {}),
        (20231206, {"location_key": 3}),
        (20240110, {"deleted_at": datetime(2024, 1, 30)}),
    ]
    consultations = make_consultation_tables(
        *[(1, 20231205, 1)] * 4,
        *(
            (1, date_key, 1, overrides | {"event_id": n})
            for n, (date_key, overrides) in enumerate(reschedules, start=1)
        ),
    )
    data_dir = tables(
        **consultations, stored_mart=make_mart_rows({}, {}, {"first_day": JANUARY})
    )
    actual = collect_sorted_rows(quality.consultation_double_counts(spark, data_dir))
    assert actual == [(1, 2, DECEMBER, JANUARY, False, False)]


def test_consultation_exclusion_uses_first_matching_reason(spark, tables):
    deleted_without_id = {"event_id": None, "deleted_at": datetime(2018, 1, 1)}
    consultations = make_consultation_tables(
        (99, 20230229, 7, deleted_without_id | {"location_key": 99}),
        (99, 20170101, 7, deleted_without_id),
        (99, 20181231, 7, deleted_without_id),
        (99, 20190101, 7, deleted_without_id),
        (
            1,
            20240110,
            7,
            deleted_without_id | {"deleted_at": datetime(2024, 1, 30, 23, 59, 59)},
        ),
        (1, 20240110, 7, {"event_id": None}),
        (1, 20240110, 7, {"deleted_at": datetime(2024, 1, 31)}),
        (1, 20240111, 7, {"event_id": 7}),
    )
    consultations["club_events"].append(deleted_without_id | {"event_key": 50})
    assert collect_sorted_rows(
        quality.consultation_exclusion_reasons(spark, tables(**consultations))
    ) == [
        (1, "bad_date", 1, 0),
        (1, "counted", 2, 1),
        (1, "deleted", 1, 0),
        (1, "no_activity", 1, 0),
        (1, "no_counted_member", 1, 0),
        (1, "no_id", 1, 0),
        (1, "too_early", 1, 0),
        (99, "no_club", 1, 0),
    ]


def test_sale_exclusion_uses_first_matching_reason(spark, tables):
    excluded_values = {
        "relationship_value": 0,
        "agreement_type_key": 2,
        "current_status_key": 2,
    }
    unknown_club = {"location_key": 99}
    sales = make_sales_tables(
        *(
            (99, 0, 0, dict(list(excluded_values.items())[n:]) | unknown_club)
            for n in range(4)
        ),
        (99, 20240216, 0, unknown_club),
        (99, 20240215, 0, unknown_club),
        (99, 20240215, 0),
        (1, 20240215, 0),
    )
    sales["relationships"].append({"agreement_key": None, "relationship_value": None})
    assert collect_sorted_rows(
        quality.sale_exclusion_reasons(spark, tables(**sales))
    ) == [
        (1, "counted", 1, 100),
        (1, "no_agreement", 1, 0),
        (1, "other_member", 1, 100),
        (99, "bad_sale_date", 1, 100),
        (99, "future_sale", 1, 100),
        (99, "no_value", 1, 0),
        (99, "other_club", 1, 100),
        (99, "other_status", 1, 100),
        (99, "other_type", 1, 100),
    ]


def test_rows_are_late_from_eleventh_day_after_month_end(spark, tables):
    load_times = [datetime(2024, 1, 8)] * 98 + [
        datetime(2024, 2, 10, 23, 59),
        datetime(2024, 2, 11),
    ]
    data_dir = tables(
        club_events=[
            {"loaded_at": datetime(2024, 1, 8)},
            {"event_key": 2, "start_time_key": 0},
        ],
        activities=[{"loaded_at": loaded_at} for loaded_at in load_times],
    )
    assert collect_sorted_rows(quality.late_arrival_profile(spark, data_dir)) == [
        ("activities", JANUARY, 100, 1, 31, 32),
        ("club_events", JANUARY, 1, 0, -2, -2),
    ]


def test_integrity_check_counts_violations_per_rule_and_ignores_null_comparisons(
    spark, tables
):
    rows = [
        {"location_key": 1},
        {"location_key": 1, "mart_key": 1},
        {"location_key": 99},
        {"club_number": "x" * 263, "total_agreements": None, "last_day": None},
        {"club_number": "x" * 264},
        {"last_day": date(2023, 12, 30)},
        {"showed_ppv": 6},
        {"renewed_ppv": 6},
    ]
    base_row = {
        "location_key": None,
        "total_agreements": 15,
        "total_agreements_ppv": 15,
    }
    data_dir = tables(stored_mart=make_mart_rows(*(base_row | row for row in rows)))
    assert collect_sorted_rows(quality.mart_integrity_check(spark, data_dir)) == [
        ("long_number", 1, 5),
        ("null_grain", 5, 4),
        ("repeated_grain", 2, 1),
        ("repeated_key", 2, 1),
        ("showed_above_scheduled", 1, 7),
        ("unknown_club", 1, 3),
        ("wrong_last_day", 1, 6),
        ("wrong_total", 1, 8),
    ]


def test_missing_months_reports_gaps_between_stored_months(spark, tables):
    months = [
        date(2022, 11, 1),
        date(2023, 3, 1),
        date(2023, 3, 1),
        date(2023, 4, 1),
        None,
    ]
    data_dir = tables(
        stored_mart=make_mart_rows(
            *({"first_day": day} for day in months), {"location_key": 2}
        )
    )
    gaps = collect_sorted_rows(quality.mart_missing_months(spark, data_dir))
    assert gaps == [(1, date(2022, 12, 1), date(2023, 2, 1), 3)]


def test_month_is_on_time_if_loaded_between_its_settlement_date_and_the_next(
    spark, tables
):
    created_dates = [
        None,
        *(datetime(2024, month, day) for month in (1, 2) for day in (9, 10)),
    ]
    rows = [{"created_by": 6, "created_date": day} for day in created_dates]
    data_dir = tables(
        stored_mart=make_mart_rows(*rows, {"created_by": 7}, {"created_by": 8})
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(quality.mart_provenance_audit(spark, data_dir))
    ] == [
        ("backfilled", 1, 5),
        ("on_time", 2, 3),
        ("too_early", 1, 2),
        ("undated", 1, 1),
        ("unfinished_run", 1, 6),
        ("unknown_run", 1, 7),
    ]


def test_agreement_sold_at_two_clubs_is_self_renewal_only_under_loose_rule(
    spark, tables
):
    sales = make_sales_tables(
        (1, 20231110, 20231130),
        (1, 20231110, 20231130, {"agreement_id": 1, "location_key": 2}),
        (1, 20240131, 20240410),
    )
    assert collect_sorted_rows(quality.self_renewal_audit(spark, tables(**sales))) == [
        ("std", 1, NOVEMBER, 1, 0, 0),
        ("std", 1, JANUARY, 1, 1, 1),
        ("std", 2, NOVEMBER, 1, 1, 0),
    ]


def test_orphans_are_counted_by_row_and_by_distinct_key(spark, tables):
    data_dir = tables(
        agreements=[{}, {"agreement_key": 2, "current_status_key": None}],
        invoice_details=[{"agreement_id": key} for key in (1, 1, 8, 8, 9, None)],
    )
    foreign_key_stats = collect_sorted_rows(quality.source_orphan_keys(spark, data_dir))
    assert len(foreign_key_stats) == 9
    assert [row for row in foreign_key_stats if row[1:] != (0, 0, 0, 0)] == [
        ("agreements.agreement_type_key", 2, 0, 0, 0),
        ("agreements.current_status_key", 2, 1, 0, 0),
        ("invoice_details.agreement_id", 6, 1, 3, 2),
    ]
