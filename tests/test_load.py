"""Tests for the mart write jobs: published output and state after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest

from clubmart import Warehouse, plans, quality, reports
from clubmart.expected import expected_sql
from clubmart.operators.joins import FILTER_WORDS
from clubmart.plans import load
from clubmart.plans.backfill import backfill, fill_gaps
from clubmart.plans.errors import BadDateKeyError, KeyViolationError, LoadFailedError
from clubmart.plans.load import catch_up, run_load
from clubmart.plans.refresh import refresh_new_arrivals
from clubmart.plans.store import MartStore, get_or_create_store, get_current_run_key
from clubmart.sources.schemas import MEASURE_COLUMNS
from clubmart.sources.tables import ConcurrentWriteError
from clubmart.sources.warehouse import FEED_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_consultation_tables,
    load_into_duckdb,
    collect_sorted_rows,
    make_sales_tables,
)

TODAY = date(2024, 2, 15)
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)

ONE_CONVERSION = {
    "club_events": [{}],
    "activities": [{}],
    "agreements": [{}],
    "relationships": [{}],
    "stored_mart": [{}, {"mart_key": 2, "first_day": JANUARY}],
}


@pytest.fixture
def opened(spark, tables, tmp_path):
    """Return a factory for a warehouse with one same-day January sale and a store seeded from it."""

    def make_warehouse_and_store(**overrides):
        warehouse = Warehouse(spark, tables(**ONE_CONVERSION | overrides))
        return warehouse, get_or_create_store(warehouse, str(tmp_path))

    return make_warehouse_and_store


def test_load_replaces_target_month_keeps_stale_values_and_logs_run(opened):
    warehouse, store = opened()
    for _ in range(2):
        run_load(warehouse, store, 7, TODAY)
    mart_df = store.mart.read()
    assert collect_sorted_rows(
        mart_df, "first_day", "scheduled", "renewed", "total_agreements", "created_by"
    ) == [
        (DECEMBER, 5, 5, 15, None),
        (JANUARY, 1, 0, 1, 7),
    ]
    assert [
        key > 2 for _, key in collect_sorted_rows(mart_df, "first_day", "mart_key")
    ] == [False, True]
    previous_run, run = collect_sorted_rows(store.log.runs.read())
    assert previous_run == collect_sorted_rows(warehouse.table("load_runs"))[0]
    assert run[:2] == (7, datetime(2024, 2, 15, 20))
    assert run[2] > run[1]
    assert run[3:] == (0, 2, 0, "Completed", "||")
    assert store.log.errors.read().isEmpty()


def test_prefilter_false_positives_are_not_counted(opened):
    colliding_key = 1 + 64 * FILTER_WORDS
    warehouse, store = opened(
        club_members=[{}, {"customer_key": colliding_key, "current_type_key": 5}],
        club_events=[
            {},
            {"event_key": colliding_key, "event_id": 2, "event_type_key": 1},
        ],
        activities=[{"customer_key": colliding_key}, {"event_key": colliding_key}],
    )
    run_load(warehouse, store, 7, TODAY)
    january_df = store.mart.read().filter("created_by = 7")
    assert collect_sorted_rows(
        january_df, "scheduled", "scheduled_ppv", "new_from_fc"
    ) == [(0, 1, 0)]


def test_load_only_refreshes_when_no_month_is_settled(opened):
    warehouse, store = opened()
    run_load(warehouse, store, 8, date(2019, 2, 9))
    assert collect_sorted_rows(store.mart.read(), "mart_key", "scheduled") == [
        (1, 5),
        (2, 1),
    ]
    assert store.log.is_completed(8)


@pytest.mark.parametrize(
    ("fault", "cause"),
    [
        ({"agreements": [{"end_date_key": 20240230}]}, BadDateKeyError),
        ({"agreements": [{"start_date_key": 0}]}, BadDateKeyError),
        ({"stored_mart": [{}, {"mart_key": 2, "location_key": 99}]}, KeyViolationError),
        ({"stored_mart": [{}, {}]}, KeyViolationError),
    ],
)
def test_failed_load_raises_logs_error_and_leaves_mart_unchanged(opened, fault, cause):
    warehouse, store = opened(**fault)
    with pytest.raises(LoadFailedError) as exc_info:
        run_load(warehouse, store, 7, TODAY)
    assert isinstance(exc_info.value.__cause__, cause)
    assert collect_sorted_rows(store.mart.read()) == collect_sorted_rows(
        warehouse.table("stored_mart")
    )
    (error,) = store.log.errors.read().collect()
    assert None not in error
    assert error.error_number == cause.number
    assert error.error_message.startswith(
        f"For LogTaskControlFlowKey: 7 - {cause.__name__}"
    )
    run = store.log.runs.read().filter("log_key = 7").first()
    assert (run.load_status, run.rows_inserted) == ("Procedure Failed", 2)
    assert run.error_message.startswith(f"|{cause.__name__}")


@pytest.mark.parametrize(
    "query",
    [
        plans.monthly_mart_load,
        plans.load_run_audit,
        plans.mart_load_restart,
        plans.mart_backfill,
    ],
)
def test_queries_return_published_data_when_sale_has_invalid_date_key(
    spark, tables, query
):
    data_dir = tables(**ONE_CONVERSION | {"agreements": [{"end_date_key": 20240230}]})
    assert_matches_sql(query(spark, data_dir), data_dir, expected_sql(query.__name__))


def test_load_tolerates_null_date_keys_and_invalid_keys_on_non_sales(opened):
    warehouse, store = opened(
        agreements=[{"end_date_key": None}, {"agreement_key": 2, "end_date_key": 0}],
        relationships=[{}, {"agreement_key": 2, "relationship_value": 0}],
    )
    run_load(warehouse, store, 7, TODAY)
    assert store.log.is_completed(7)


def test_catch_up_updates_prior_months_and_resumes_after_interruption(
    spark, tables, tmp_path, monkeypatch
):
    load_times = [
        datetime(2023, 12, 10, 23, 59),
        datetime(2023, 12, 11),
        datetime(2024, 2, 16),
    ]
    data_dir = tables(
        club_events=[
            {"event_key": n, "event_id": n, "start_time_key": 20231105}
            for n in range(3)
        ],
        activities=[
            {"event_key": n, "loaded_at": loaded_at}
            for n, loaded_at in enumerate(load_times)
        ],
    )
    warehouse = Warehouse(spark, data_dir)
    store = MartStore(spark, str(tmp_path))
    original_stage_load = load.stage_load
    attempts = []

    def exit_on_second_attempt(warehouse, store, run_key):
        attempts.append(run_key)
        if attempts == [1, 2]:
            raise SystemExit
        return original_stage_load(warehouse, store, run_key)

    monkeypatch.setattr(load, "stage_load", exit_on_second_attempt)
    with pytest.raises(SystemExit):
        catch_up(warehouse, store, load.MISSED_RUNS)
    assert collect_sorted_rows(store.mart.read(), "first_day", "scheduled") == [
        (NOVEMBER, 1)
    ]

    mart_df = plans.mart_catch_up_loads(spark, data_dir, work_dir=str(tmp_path))
    assert attempts == [1, 2, 2, 3]
    assert collect_sorted_rows(
        mart_df, "first_day", "scheduled", "created_by", "created_date"
    ) == [
        (NOVEMBER, 2, 1, datetime(2023, 12, 10)),
        (DECEMBER, 0, 2, datetime(2024, 2, 9)),
        (JANUARY, 0, 3, datetime(2024, 2, 15)),
    ]
    assert collect_sorted_rows(store.log.runs.read(), "log_key", "rows_inserted") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_catch_up_matches_sequential_loads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mart_rows = None
    months = (NOVEMBER, DECEMBER, JANUARY)
    for (run_key, run_date), month in zip(
        load.MISSED_RUNS.items(), months, strict=True
    ):
        sql = expected_sql("monthly_mart_load").replace(f"{JANUARY}", f"{month}")
        sql = sql.replace(f"{TODAY}", f"{run_date}")
        with load_into_duckdb(data_dir) as conn:
            for table_name in FEED_TABLES:
                conn.execute(
                    f"DELETE FROM {table_name} WHERE loaded_at::DATE > '{run_date}'"
                )
            conn.execute(
                f"DELETE FROM stored_mart; UPDATE load_runs SET log_key = {run_key}"
            )
            if mart_rows:
                conn.executemany(
                    f"INSERT INTO stored_mart VALUES (1{', ?' * 19})", mart_rows
                )
            mart_rows = conn.sql(sql).fetchall()
    assert_same_rows(
        collect_sorted_rows(plans.mart_catch_up_loads(spark, data_dir)), mart_rows
    )


def test_catch_up_aggregates_only_target_months_using_full_history(
    spark, tables, tmp_path, monkeypatch
):
    sales = make_sales_tables(
        (1, 20230601, 20231031), (1, 20231105, 20240105), (2, 20230601, 20231031)
    )
    consultations = make_consultation_tables(
        (1, 20220301, 7), (2, 20230601, 7), (3, 20231120, 7)
    )
    warehouse = Warehouse(spark, tables(**sales | consultations))
    store = MartStore(spark, str(tmp_path))
    original_refreshed = load.refreshed
    aggregated_months = []

    def refresh_spy(mart_df, measures_df):
        aggregated_months.extend(collect_sorted_rows(measures_df, "first_day"))
        return original_refreshed(mart_df, measures_df)

    monkeypatch.setattr(load, "refreshed", refresh_spy)
    catch_up(warehouse, store, {1: date(2023, 12, 10)})
    assert aggregated_months == [(NOVEMBER,)]
    club_df = store.mart.read().filter("location_key = 1")
    assert collect_sorted_rows(club_df, "scheduled", "new_not_from_fc", "renewed") == [
        (1, 1, 1)
    ]


def test_load_fails_on_invalid_date_key_outside_mart_months(spark, tables, tmp_path):
    warehouse = Warehouse(spark, tables(**make_sales_tables((1, 20220101, 20220230))))
    with pytest.raises(LoadFailedError, match="20220230"):
        run_load(warehouse, MartStore(spark, str(tmp_path)), 1, TODAY)


def test_catch_up_skips_runs_with_invalid_data(spark, tables, tmp_path):
    invalid_agreement = {"end_date_key": 0, "loaded_at": datetime(2024, 2, 10)}
    warehouse = Warehouse(
        spark, tables(agreements=[invalid_agreement], relationships=[{}])
    )
    store = MartStore(spark, str(tmp_path))
    assert catch_up(warehouse, store, {2: date(2024, 2, 9), 3: TODAY}) == [3]
    assert collect_sorted_rows(store.mart.read(), "first_day") == [(DECEMBER,)]


def test_backfill_preserves_rows_outside_range_and_overwrites_all_without_range(opened):
    stored_rows = [*ONE_CONVERSION["stored_mart"], {"mart_key": 3, "first_day": None}]
    warehouse, store = opened(stored_mart=stored_rows)
    backfill(warehouse, store, TODAY, NOVEMBER, DECEMBER)
    monthly_counts = collect_sorted_rows(store.mart.read(), "first_day", "scheduled")
    assert monthly_counts == [(None, 5), (NOVEMBER, 0), (DECEMBER, 0), (JANUARY, 5)]
    backfill(warehouse, store, TODAY)
    assert collect_sorted_rows(store.mart.read(), "scheduled") == [(0,)] * 60 + [(1,)]


def test_period_replace_deletes_old_rows_even_if_no_club_qualifies(spark, tables):
    data_dir = tables(**ONE_CONVERSION, clubs=[{"is_test_club": None}])
    assert collect_sorted_rows(
        plans.mart_period_replace(spark, data_dir), "first_day"
    ) == [(DECEMBER,)]


@pytest.mark.parametrize(
    "job", [plans.mart_period_replace, plans.mart_measure_refresh, plans.mart_gap_fill]
)
def test_job_is_idempotent(spark, messy_dir, tmp_path, job):
    first_df, second_df = (
        job(spark, messy_dir, work_dir=str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("mart_key")) == collect_sorted_rows(
        second_df.drop("mart_key")
    )
    assert second_df.select("mart_key").distinct().count() == second_df.count()


def test_restatement_is_idempotent(spark, messy_dir, tmp_path):
    assert not plans.mart_restatement(
        spark, messy_dir, work_dir=str(tmp_path)
    ).isEmpty()
    assert plans.mart_restatement(spark, messy_dir, work_dir=str(tmp_path)).isEmpty()
    assert MartStore(spark, str(tmp_path)).mart.read().count() == 500


def test_incremental_refresh_resumes_from_bookmark(opened):
    warehouse, store = opened(
        club_events=[{}, {"event_key": 2, "start_time_key": 20231205}],
        activities=[
            {"loaded_at": datetime(2024, 2, 3, 4, 5, 6, 7)},
            {"event_key": 2, "loaded_at": datetime(2024, 2, 2)},
        ],
    )
    for expected_months in ([(DECEMBER,), (JANUARY,)], [(JANUARY,)]):
        refreshed_df = refresh_new_arrivals(
            warehouse, store, first_since=date(2024, 2, 1)
        )
        assert collect_sorted_rows(refreshed_df, "first_day") == expected_months
        assert (
            store.mart.version().bookmarks["loaded_through"]
            == "2024-02-03 04:05:06.000007"
        )
    assert (
        collect_sorted_rows(store.mart.read(), "scheduled", "scheduled_ppv", "renewed")
        == [(1, 0, 5)] * 2
    )


def test_view_and_reports_reflect_jobs_run_without_table_name(spark, tables, tmp_path):
    data_dir = tables(**ONE_CONVERSION)
    work_dir = str(tmp_path / "the mart")
    plans.mart_report_view(spark, data_dir, work_dir=work_dir, table_name="followed")
    report_sql = "SELECT sum(scheduled) FROM followed_report"
    assert spark.sql(report_sql).first()[0] == 5 + 5
    for job, expected_scheduled in [
        (plans.monthly_mart_load, 5 + 1),
        (plans.mart_period_replace, 5 + 0),
        (plans.mart_measure_refresh, 5 + 1),
        (plans.mart_restatement, 0 + 1),
    ]:
        job(spark, data_dir, work_dir=work_dir)
        assert spark.sql(report_sql).first()[0] == expected_scheduled
    grand_total_df = reports.kpi_rollup(spark, [work_dir, data_dir]).filter(
        "rollup_level = 'all'"
    )
    assert grand_total_df.first().scheduled == 1


def test_view_reflects_each_cycle_stage_and_rerun_adds_no_tables(
    spark, tables, tmp_path
):
    data_dir = tables(
        **ONE_CONVERSION | {"activities": [{"loaded_at": datetime(2024, 2, 2)}]}
    )
    december_counts = [(5, 5), (5, 5), (5, 15), (0, 0)]
    january_counts = [(5, 5), (1, 5), (1, 1), (1, 1)]
    expected = [
        (stage, DECEMBER, *values)
        for stage, values in enumerate(december_counts, start=1)
    ]
    expected += [
        (stage, JANUARY, *values)
        for stage, values in enumerate(january_counts, start=1)
    ]
    initial_table_count = spark.sql("SHOW TABLES").count()
    for _ in range(2):
        actual = plans.mart_reporting_cycle(spark, data_dir, work_dir=str(tmp_path))
        actual = collect_sorted_rows(
            actual, "stage", "first_day", "scheduled", "total_agreements"
        )
        assert actual == sorted(expected)
        assert spark.sql("SHOW TABLES").count() == initial_table_count + 2


def test_catalog_failure_leaves_mart_unchanged_and_marks_run_failed(spark, opened):
    warehouse, store = opened()
    with pytest.raises(LoadFailedError):
        run_load(
            warehouse, MartStore(spark, store.root, "no_such_database.mart"), 7, TODAY
        )
    assert collect_sorted_rows(store.mart.read()) == collect_sorted_rows(
        warehouse.table("stored_mart")
    )
    assert collect_sorted_rows(store.log.errors.read(), "log_key") == [(7,)]
    assert collect_sorted_rows(store.log.runs.read(), "log_key", "load_status")[1] == (
        7,
        "Procedure Failed",
    )


def test_catalog_reverts_to_committed_version_after_write_conflict(spark, opened):
    store = MartStore(spark, opened()[1].root, "contested")
    first_version, conflicting_version = (
        store.mart.stage(store.mart.read().filter(f"mart_key = {n}")) for n in (1, 2)
    )
    store.publish(first_version)
    with pytest.raises(ConcurrentWriteError):
        store.publish(conflicting_version)
    assert collect_sorted_rows(spark.table("contested"), "mart_key") == [(1,)]


@pytest.mark.parametrize(
    "job", [plans.mart_period_replace, plans.mart_incremental_refresh]
)
def test_unaffected_partitions_are_not_rewritten(spark, tables, tmp_path, job):
    stored_rows = [*ONE_CONVERSION["stored_mart"], {"mart_key": 3, "first_day": None}]
    new_activities = [{"loaded_at": datetime(2024, 2, 2)}]
    data_dir = tables(
        **ONE_CONVERSION | {"stored_mart": stored_rows, "activities": new_activities}
    )
    plans.mart_report_view(
        spark, data_dir, work_dir=str(tmp_path), table_name=job.__name__
    )
    files_sql = f"SELECT first_day, input_file_name() FROM {job.__name__}"
    files_before = dict(collect_sorted_rows(spark.sql(files_sql)))
    job(spark, data_dir, work_dir=str(tmp_path))
    unchanged = [
        (month, file == files_before[month])
        for month, file in collect_sorted_rows(spark.sql(files_sql))
    ]
    assert unchanged == [(None, True), (DECEMBER, True), (JANUARY, False)]


def test_fill_gaps_only_adds_months_after_each_clubs_first_month(opened):
    october = date(2023, 10, 1)
    club_months = [
        (1, NOVEMBER),
        (2, october),
        (2, DECEMBER),
        (None, october),
        (3, None),
    ]
    warehouse, store = opened(
        clubs=[{}, {"location_key": 2, "is_test_club": 1}, {"location_key": 3}],
        stored_mart=[
            {"mart_key": key, "location_key": club, "first_day": month}
            for key, (club, month) in enumerate(club_months)
        ],
    )
    fill_gaps(warehouse, store)
    inserted_df = store.mart.read().filter("created_by = 8")
    assert collect_sorted_rows(
        inserted_df, "location_key", "first_day", "scheduled"
    ) == [
        (1, DECEMBER, 0),
        (1, JANUARY, 1),
        (2, NOVEMBER, 0),
    ]
    assert store.mart.read().count() == 5 + 3
    assert collect_sorted_rows(store.log.runs.read(), "log_key", "load_status")[1:] == [
        (7, "Running"),
        (8, "Completed"),
    ]


def test_provenance_audit_flags_backfilled_months(spark, tables, tmp_path):
    data_dir = tables(**ONE_CONVERSION)
    plans.mart_backfill(spark, data_dir, work_dir=str(tmp_path))
    audit_df = quality.mart_provenance_audit(spark, [str(tmp_path), data_dir])
    assert collect_sorted_rows(audit_df.groupBy("finding").count()) == [
        ("backfilled", 60),
        ("on_time", 1),
    ]


def test_deploy_creates_empty_table_and_view_without_modifying_input(
    spark, tables, tmp_path
):
    data_dir = tables(**ONE_CONVERSION)
    original_bytes = Path(data_dir, "stored_mart.parquet").read_bytes()
    first_rows, second_rows = (
        collect_sorted_rows(
            plans.mart_deploy(
                spark, data_dir, work_dir=str(tmp_path), table_name="deployed"
            )
        )
        for _ in range(2)
    )
    assert first_rows == second_rows
    assert [row[:2] for row in first_rows] == [
        *(("table", position) for position in range(1, 21)),
        *(("view", position) for position in range(1, 17)),
    ]
    assert tuple(row[2] for row in first_rows if row[4] == 0) == MEASURE_COLUMNS
    assert {row[5] for row in first_rows} == {0}
    assert Path(data_dir, "stored_mart.parquet").read_bytes() == original_bytes
    spark.sql("INSERT INTO deployed (mart_key, club_number) VALUES (1, 'C1')")
    assert collect_sorted_rows(spark.table("deployed_report")) == [
        ("C1", None, None, *[0] * 13)
    ]


def test_export_partitions_by_month_and_overwrites_previous_output(
    spark, tables, tmp_path
):
    plans.mart_long_export(spark, tables(**ONE_CONVERSION), work_dir=str(tmp_path))
    data_dir = tables(stored_mart=[{}, {"mart_key": 2, "first_day": None}])
    export_df = plans.mart_long_export(spark, data_dir, work_dir=str(tmp_path))
    assert collect_sorted_rows(export_df.groupBy("first_day").count()) == [
        (None, 13),
        (DECEMBER, 13),
    ]
    partition_dirs = {Path(file).parent.name for file in export_df.inputFiles()}
    assert partition_dirs == {
        "first_day=2023-12-01",
        "first_day=__HIVE_DEFAULT_PARTITION__",
    }


@pytest.mark.parametrize(("day", "is_warned"), [(15, False), (16, True)])
def test_warns_when_run_date_precedes_current_run(
    spark, tables, caplog, day, is_warned
):
    data_dir = tables(
        load_runs=[{"log_key": 7, "start_time": datetime(2024, 2, day, 23)}]
    )
    assert get_current_run_key(Warehouse(spark, data_dir)) == 7
    assert ("Rules.run_date is 2024-02-15" in caplog.text) == is_warned
