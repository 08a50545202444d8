"""Tests for streaming jobs: crash recovery, micro-batch boundaries and late-arriving data."""

import random
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from clubmart import DEFAULT_RULES, Rules, Warehouse, streaming
from clubmart.expected import expected_sql
from clubmart.measures import renewed_agreements
from clubmart.session import get_checkpoint_dir
from clubmart.sources.tables import VersionedTable
from clubmart.streaming import feeds, renewals
from clubmart.streaming.activities import land_activities
from clubmart.streaming.consultations import announce_conversions
from clubmart.streaming.feeds import read_feed
from clubmart.streaming.month_close import close_months
from clubmart.streaming.payments import update_payment_dates
from clubmart.streaming.renewals import update_renewals
from tests.support import (
    assert_matches_sql,
    make_consultation_tables,
    collect_sorted_rows,
    make_sales_tables,
    write_table,
)

JANUARY = date(2024, 1, 1)


@pytest.mark.parametrize("name", streaming.__all__)
def test_output_is_exactly_once_with_crashes_before_and_after_publish(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    original_publish = VersionedTable.publish
    call_counter = count(1)

    def flaky_publish(table, version):
        call_number = next(call_counter)
        if call_number != 2:
            original_publish(table, version)
        if call_number in (2, 3):
            raise OSError("made-up crash")

    monkeypatch.setattr(VersionedTable, "publish", flaky_publish)
    query = getattr(streaming, name)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            query(spark, messy_dir, work_dir=str(tmp_path))
    result_df = query(spark, messy_dir, work_dir=str(tmp_path))
    assert_matches_sql(result_df, messy_dir, expected_sql(name))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to streaming sources and runs a job on the new data."""
    file_ids = count()

    def append_and_run(job, data_dir, rules=DEFAULT_RULES, **rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(tmp_path / name / f"{next(file_ids)}.parquet", name, rows)
        streams = {
            name: read_feed(spark, name, str(tmp_path / name)) for name in rows_by_table
        }
        return job(
            Warehouse(spark, data_dir, rules).with_tables(**streams),
            str(tmp_path / "job"),
        )

    return append_and_run


def test_facts_are_deduplicated_keeping_earliest_load_time(deliver, tables):
    first, second, third = (datetime(year, 1, 1) for year in (2019, 2020, 2024))
    null_key_row = {"customer_key": None}
    deliver(
        land_activities,
        tables(),
        activities=[{"loaded_at": second}, {"loaded_at": first}],
    )
    sinks = deliver(
        land_activities,
        tables(),
        activities=[{"loaded_at": third}, null_key_row, null_key_row],
    )
    assert collect_sorted_rows(sinks.facts.read()) == [(1, 1, 7, first)]
    assert sinks.quarantine.read().count() == 2


def test_out_of_order_payment_does_not_overwrite_latest_payment_date(deliver, tables):
    for paid_at in ("2024-02-01 10:00:00", "2020-01-01 10:00:00"):
        payment_dates = deliver(
            update_payment_dates, tables(), invoice_details=[{"response_time": paid_at}]
        )
    assert collect_sorted_rows(payment_dates.current()) == [
        (1, None, datetime(2024, 2, 1, 10))
    ]


def test_conversion_is_emitted_once_when_visit_arrives_late(deliver, tables):
    data_dir = tables(club_events=[{}], agreements=[{"agreement_id": None}])
    assert (
        deliver(announce_conversions, data_dir, activities=[], relationships=[{}])
        .read()
        .isEmpty()
    )
    late_rows = [{"loaded_at": datetime(2030, 1, 1)}]
    for _ in range(2):
        conversions = deliver(
            announce_conversions, data_dir, activities=late_rows, relationships=[{}]
        )
        assert collect_sorted_rows(conversions.read()) == [
            (1, 1, None, 1, date(2024, 1, 10))
        ]


def test_shared_account_matches_across_salt_buckets_when_rules_change(deliver, tables):
    rows_by_table = make_consultation_tables(
        *[(1, 20240110, 7)] * 12
    ) | make_sales_tables(*[(1, 20240110, 20240410)] * 10)
    data_dir = tables(**rows_by_table)
    for offset, rules in enumerate([Rules(), Rules(shared_accounts=())]):
        batch = {
            name: rows_by_table[name][offset::2]
            for name in ("activities", "relationships")
        }
        conversions = deliver(announce_conversions, data_dir, rules, **batch)
    pairs = collect_sorted_rows(conversions.read().select("event_key", "agreement_id"))
    assert pairs == [
        (event, agreement) for event in range(1, 13) for agreement in range(1, 11)
    ]


def test_month_closes_after_tenth_of_next_month_and_stays_frozen(deliver, tables):
    data_dir = tables(club_events=[{}, {"event_key": 2, "event_id": 2}])
    on_time_row = {"loaded_at": datetime(2024, 2, 10, 23, 59, 59)}
    unrelated_row = {"event_key": None, "loaded_at": datetime(2024, 2, 11)}
    late_row = {"event_key": 2, "loaded_at": datetime(2024, 4, 1)}
    assert deliver(close_months, data_dir, activities=[on_time_row]).report().isEmpty()
    close_state = deliver(close_months, data_dir, activities=[unrelated_row])
    assert collect_sorted_rows(close_state.report()) == [(1, JANUARY, 1, 1, 0)]
    close_state = deliver(close_months, data_dir, activities=[late_row, late_row])
    assert collect_sorted_rows(close_state.report()) == [(1, JANUARY, 1, 1, 2)]
    assert close_state.closed.read().count() == 1


def test_late_sale_retracts_renewal(deliver, tables):
    def make_agreement(key, date_key, **overrides):
        return {
            "agreement_key": key,
            "sale_date_key": date_key,
            "start_date_key": date_key,
        } | overrides

    non_expiring = make_agreement(2, 20230601, renew_type=3)
    data_dir = tables(
        agreements=[
            make_agreement(1, 20230101),
            non_expiring,
            make_agreement(3, 20240110),
        ]
    )
    counts = deliver(
        update_renewals, data_dir, relationships=[{}, {"agreement_key": 3}]
    )
    assert collect_sorted_rows(counts.current()) == [("std", 1, JANUARY, 1)]
    counts = deliver(update_renewals, data_dir, relationships=[{"agreement_key": 2}])
    assert collect_sorted_rows(counts.current()) == [("std", 1, date(2023, 6, 1), 1)]


def test_backlog_runs_in_multiple_batches_but_scans_invoices_once(
    spark, deliver, tables, tmp_path, monkeypatch
):
    monkeypatch.setitem(feeds.FEED_OPTIONS, "maxBytesPerTrigger", 1)
    monkeypatch.setattr(renewals, "with_terms", Mock(wraps=renewals.with_terms))
    data_dir = tables(agreements=[{}, {"agreement_key": 2, "agreement_id": 2}])
    write_table(tmp_path / "relationships/waiting.parquet", "relationships", [{}])
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    counts = deliver(update_renewals, data_dir, relationships=[{"agreement_key": 2}])
    assert collect_sorted_rows(counts.current()) == [("std", 1, JANUARY, 1)]
    assert (counts.version().number, renewals.with_terms.call_count) == (2, 1)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize("strict", [False, True])
def test_late_sales_recompute_only_affected_rows(
    spark, deliver, tables, monkeypatch, strict
):
    monkeypatch.setattr(renewals, "flag_renewals", Mock(wraps=renewals.flag_renewals))
    rng = random.Random(0)
    rules = Rules(strict_renewals=strict)
    start_dates = [20190110, 20200110, 20210110, 20220110, 20230110] * 20
    start_dates += [20190601, 20200110, 20210601, 20220601]
    sales = [
        (start, rng.choice([start, 20991231]), rng.randrange(40), rng.choice([0, 3]))
        for start in start_dates
    ]
    rows_by_table = make_sales_tables(
        *(
            (1, start, end, {"agreement_id": n, "renew_type": renew_type})
            for start, end, n, renew_type in sales
        )
    )
    data_dir = tables(**rows_by_table)
    relationships = rows_by_table["relationships"]
    for batch in (relationships[:100], relationships[100:]):
        counts = deliver(update_renewals, data_dir, rules, relationships=batch)
    assert collect_sorted_rows(counts.current()) == collect_sorted_rows(
        renewed_agreements(spark, data_dir, rules)
    )
    recomputed_df, _ = renewals.flag_renewals.call_args.args
    affected_sales = {sale for sale in sales if strict or sale[0] in start_dates[100:]}
    unaffected_dates = set(start_dates) - {sale[0] for sale in affected_sales}
    assert recomputed_df.count() == len(affected_sales) + 2 * len(unaffected_dates)
