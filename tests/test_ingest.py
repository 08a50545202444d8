"""Test that feed ingestion neither drops nor duplicates records."""

import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from clubmart import Warehouse
from clubmart.expected import expected_sql
from clubmart.ingest.appointments import AppointmentStore
from clubmart.ingest.date_keys import validate_date_keys
from clubmart.ingest.events import (
    land_events,
    read_event_extracts,
    write_event_extracts,
)
from clubmart.ingest.invoices import land_invoices
from clubmart.sources.tables import KeyedTable
from tests.support import assert_matches_sql, collect_sorted_rows

# Synthetic fragments for building notes that exercise CSV edge cases.
TEXT_FRAGMENTS = [*'",\\\n\r \t#😀\0\ufeff', '""', "\\N", "\r\n", "NULL"]


def test_event_extracts_round_trip_losslessly(spark, tables, tmp_path):
    rng = random.Random(1)
    random_notes = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2024, 1, 1, 0, 0, 0, 1),
    ]
    rows = [
        {
            "event_key": key,
            "notes": note,
            "deleted_at": rng.choice([*timestamps, datetime.max]),
        }
        for key, note in enumerate(
            [None, "", "long " * 500_000, *TEXT_FRAGMENTS, *random_notes]
        )
    ]
    events_df = Warehouse(spark, tables(club_events=rows)).table("club_events")
    write_event_extracts(events_df.repartition(3), str(tmp_path / "extracts"))
    assert collect_sorted_rows(
        read_event_extracts(spark, str(tmp_path / "extracts"))
    ) == collect_sorted_rows(events_df)


def test_land_events_deduplicates_and_quarantines_invalid_rows(spark, tables, tmp_path):
    rows = [
        {},
        {"event_key": 2, "start_time_key": 20170101, "location_key": None},
        {"event_key": 3, "location_key": 9},
    ]
    warehouse = Warehouse(spark, tables(club_events=rows))
    events_df = warehouse.table("club_events")
    for batch_df in (
        events_df.filter("event_key < 3"),
        events_df.union(events_df),
        events_df,
    ):
        landing = land_events(warehouse, batch_df, str(tmp_path))
    assert collect_sorted_rows(landing.landed(), "event_key", "outcome") == [
        (1, "landed")
    ]
    assert collect_sorted_rows(landing.quarantine(), "event_key", "outcome") == [
        (2, "bad_date"),
        (3, "bad_club"),
    ]


def test_extract_with_mismatched_schema_is_rejected(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("event_id,event_key\n1,2\n")
    with pytest.raises(Py4JJavaError):
        read_event_extracts(spark, str(tmp_path)).collect()


def test_quarantined_invoices_preserve_raw_text(spark, tables, tmp_path):
    rows = [
        {},
        {},
        {"response_time": "pending"},
        {"agreement_id": None, "response_time": ""},
    ]
    raw_df = Warehouse(spark, tables(invoice_details=rows)).table("invoice_details")
    landing = land_invoices(raw_df, str(tmp_path))
    assert collect_sorted_rows(landing.landed(), "responded_at", "deliveries") == [
        (None, 2)
    ]
    assert collect_sorted_rows(landing.quarantine(), "outcome", "response_time") == [
        ("bad_time", "pending"),
        ("no_agreement", ""),
    ]


def test_row_with_multiple_invalid_date_keys_is_quarantined_once(
    spark, tables, tmp_path
):
    invalid_row = {
        "agreement_key": 2,
        "sale_date_key": 20991231,
        "start_date_key": None,
    }
    warehouse = Warehouse(
        spark, tables(agreements=[{"end_date_key": 20991231}, invalid_row])
    )
    landing = validate_date_keys(warehouse, "agreements", str(tmp_path))
    assert collect_sorted_rows(landing.landed(), "agreement_key") == [(1,)]
    assert collect_sorted_rows(landing.quarantine(), "faults.reason") == [
        (["off_calendar", "missing"],)
    ]


def test_appointment_merge_handles_out_of_order_overlapping_and_duplicate_batches(
    spark, messy_dir, tmp_path
):
    events_df = Warehouse(spark, messy_dir).table("club_events")
    for batch_filter in (
        "event_key > 300",
        "event_key > 300",
        "event_key % 2 = 0",
        "event_key < 400",
    ):
        AppointmentStore(spark, str(tmp_path)).merge(events_df.filter(batch_filter))
    current_df = AppointmentStore(spark, str(tmp_path)).current()
    assert_matches_sql(current_df, messy_dir, expected_sql("event_version_upsert"))


def test_interrupted_merge_completes_on_retry(spark, tables, tmp_path, monkeypatch):
    events_df = Warehouse(spark, tables(club_events=[{}, {"event_key": 2}])).table(
        "club_events"
    )
    store = AppointmentStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda table, df: None)
        store.merge(events_df)
    store.merge(events_df)
    assert collect_sorted_rows(store.current(), "event_key", "versions") == [(2, 2)]
