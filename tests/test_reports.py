"""Tests for mart reports and history tables, using small inputs with hand-computed results."""

from datetime import date, datetime

from clubmart import Warehouse, plans, reports
from clubmart.ingest.terms import TermsHistory
from clubmart.plans.rows import COUNTED_COLUMNS, parse_measure_column
from tests.support import make_mart_rows, collect_sorted_rows

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def test_trends_compare_calendar_months_not_adjacent_rows(spark, tables):
    months = [date(2022, 12, 1), date(2023, 1, 1), DECEMBER, DECEMBER, JANUARY]
    mart = [
        {"first_day": month, "total_agreements": total, "total_agreements_ppv": None}
        for month, total in zip(months, (4, 0, 99, 6, 3), strict=True)
    ]
    trends = collect_sorted_rows(
        reports.club_kpi_trends(spark, tables(stored_mart=make_mart_rows(*mart)))
    )
    assert [row[2:] for row in trends] == [
        (4, None, None, 4, 4, None),
        (0, 4, None, 4, 0, None),
        (6, None, 4, 6, 6, 0.5),
        (3, 6, 0, 9, 3, None),
    ]


def test_leaderboard_returns_top_ten_and_breaks_ties_by_volume_and_key(spark, tables):
    # Each club also has five pay-per-visit consultations and five pay-per-visit sales.
    club_counts = [(4, 9), (5, 0), (15, 5), *[(5, 0)] * 9, (5, 1)]
    mart = [
        {"location_key": club, "showed": showed, "new_from_fc": conversions}
        for club, (showed, conversions) in enumerate(club_counts)
    ]
    data_dir = tables(
        stored_mart=make_mart_rows(*mart),
        clubs=[{"location_key": n} for n in range(13)],
    )
    rankings = collect_sorted_rows(
        reports.club_leaderboard(spark, data_dir), "place", "location_key"
    )
    assert rankings == list(enumerate([12, 2, 1, 3, 4, 5, 6, 7, 8, 9], start=1))


def test_anomaly_requires_twelve_months_and_absolute_score_above_four(spark, tables):
    counts_by_club = {1: [10] * 8 + [14, 15, 6, 5], 2: [10] * 10 + [99, None]}
    mart = [
        {"location_key": club, "first_day": date(2023, month, 1), "scheduled": count}
        for club, counts in counts_by_club.items()
        for month, count in enumerate(counts, start=1)
    ]
    assert collect_sorted_rows(
        reports.club_month_anomalies(spark, tables(stored_mart=make_mart_rows(*mart)))
    ) == [
        (1, date(2023, 10, 1), 15, 10.0, 1.0, 5.0),
        (1, DECEMBER, 5, 10.0, 1.0, -5.0),
    ]


def test_mart_load_is_atomic_and_idempotent(spark, tables):
    stored_rows = make_mart_rows({}, {"first_day": JANUARY}, {"first_day": JANUARY})
    data_dir = tables(club_events=[{}], activities=[{}], stored_mart=stored_rows)
    assert collect_sorted_rows(plans.mart_load_restart(spark, data_dir)) == [
        (1, DECEMBER, 1, 5, 5, 5, 5),
        (1, JANUARY, 2, 10, 10, 10, 10),
        (2, DECEMBER, 1, 5, 5, 15, 15),
        (2, JANUARY, 1, 1, 0, 0, 0),
        (3, DECEMBER, 1, 5, 5, 15, 15),
        (3, JANUARY, 1, 1, 0, 0, 0),
    ]


def test_drill_through_row_counts_match_mart_measures(spark, messy_dir):
    expected_counts = [
        (*parse_measure_column(column), row.location_key, row.first_day, row[column])
        for row in plans.mart_backfill(spark, messy_dir).collect()
        for column in COUNTED_COLUMNS
        if row[column]
    ]
    detail_df = plans.mart_drill_through(spark, messy_dir)
    counts_df = detail_df.groupBy(
        "segment", "measure_name", "location_key", "first_day"
    ).count()
    assert collect_sorted_rows(counts_df) == sorted(expected_counts)


def test_late_amendments_split_and_retract_versions(spark, tables, tmp_path):
    days = {day: datetime(2023, 1, day) for day in range(1, 6)}
    amendments = [(1, 30), (3, 30), (5, 7), (2, 7), (2, None), (4, 7)]
    rows = [
        {"agreement_key": key, "loaded_at": days[day], "billing_cycle": cycle}
        for key, (day, cycle) in enumerate(amendments)
    ]
    agreements_df = Warehouse(spark, tables(agreements=rows)).table("agreements")
    history = TermsHistory(spark, str(tmp_path))
    columns = (
        "version_number",
        "agreement_key",
        "billing_cycle",
        "valid_from",
        "valid_to",
    )

    history.merge(agreements_df.filter("agreement_key < 3"))
    assert collect_sorted_rows(history.versions(), *columns) == [
        (1, 0, 30, days[1], days[5]),
        (2, 2, 7, days[5], None),
    ]
    for _ in range(2):
        history.merge(agreements_df.filter("agreement_key >= 3"))
        assert collect_sorted_rows(history.versions(), *columns) == [
            (1, 0, 30, days[1], days[2]),
            (2, 4, None, days[2], days[3]),
            (3, 1, 30, days[3], days[4]),
            (4, 5, 7, days[4], None),
        ]
