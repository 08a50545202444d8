"""End-to-end tests for the command-line interface."""

from datetime import date

import pytest

from clubmart import Warehouse
from clubmart.catalog import QUERIES
from clubmart.cli import main
from clubmart.ingest.events import write_event_extracts
from clubmart.plans.store import MartStore
from clubmart.sources.tables import KeyedTable
from clubmart.streaming.payments import PAYMENT_DATE_SCHEMA
from tests.support import collect_sorted_rows, write_table


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.partition(": ") for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _, description in lines if description] == list(QUERIES)


def test_deploy_load_and_report_with_custom_rules(spark, tables, tmp_path):
    data_dir = tables(clubs=[{"brand": "Studio"}], club_events=[{}], activities=[{}])
    mart_dir, output_dir, rules_path = (
        str(tmp_path / name) for name in ("mart", "out", "rules.toml")
    )
    (tmp_path / "rules.toml").write_text(
        'reported_brand = "Studio"\nrun_date = 2024-02-15\n'
    )
    target_args = ["--mart", mart_dir, "--table", "commanded"]
    assert main(["deploy", *target_args]) == 0
    assert (
        main(
            [
                "load",
                "--data",
                data_dir,
                *target_args,
                "--run-key",
                "1",
                "--rules",
                rules_path,
            ]
        )
        == 0
    )
    report_df = spark.table("commanded_report")
    assert collect_sorted_rows(report_df, "first_day", "showed") == [
        (date(2024, 1, 1), 1)
    ]
    assert (
        main(
            [
                "query",
                "kpi_rollup",
                "--data",
                mart_dir,
                "--data",
                data_dir,
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "showed") == [(1,)] * 4


def test_unknown_rule_is_named_in_error_message(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("grace_weeks = 2")
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "kpi_rollup",
                "--data",
                "any",
                "--rules",
                str(tmp_path / "rules.toml"),
            ]
        )
    assert "unknown rules: grace_weeks" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "scheduled"),
    [
        (["catch-up", "8=2024-02-15"], [1]),
        (["backfill", "--first-month", "2023-12-01"], [0, 1]),
        (["fill-gaps"], [5]),
        (["refresh"], [1]),
        (["refresh", "--new-only"], [5]),
        (["restate"], [1]),
    ],
)
def test_maintenance_commands_dispatch_to_jobs(
    spark, tables, tmp_path, command, scheduled
):
    data_dir = tables(
        club_events=[{}], activities=[{}], stored_mart=[{"first_day": date(2024, 1, 1)}]
    )
    path_args = ["--data", data_dir, "--mart", str(tmp_path)]
    assert main(["adopt", *path_args]) == 0
    assert main([*command, *path_args, "--run-date", "2024-02-15"]) == 0
    mart = MartStore(spark, str(tmp_path)).mart
    assert mart.version().number == 2
    assert [
        count for (count,) in collect_sorted_rows(mart.read(), "scheduled")
    ] == scheduled


@pytest.mark.parametrize(
    "command",
    [
        ["load", "--run-key", "7", "--mart"],
        ["query", "monthly_mart_load", "--work-dir"],
    ],
)
def test_rejected_load_exits_with_error(spark, tables, tmp_path, capsys, command):
    data_dir = tables(
        agreements=[{"end_date_key": 0}], relationships=[{}], stored_mart=[{}]
    )
    assert main(["adopt", "--data", data_dir, "--mart", str(tmp_path)]) == 0
    assert (
        main([*command, str(tmp_path), "--data", data_dir, "--run-date", "2024-02-15"])
        == 1
    )
    assert "Run 7 failed" in capsys.readouterr().err
    assert MartStore(spark, str(tmp_path)).mart.read().count() == 1


def test_land_events_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(club_events=[{}, {"event_key": 2, "location_key": 9}])
    extracts_dir = str(tmp_path / "extracts")
    output_dir = str(tmp_path / "events")
    write_event_extracts(Warehouse(spark, data_dir).table("club_events"), extracts_dir)
    for _ in range(2):
        assert (
            main(
                [
                    "land-events",
                    "--data",
                    data_dir,
                    "--extracts",
                    extracts_dir,
                    "--out",
                    output_dir,
                ]
            )
            == 0
        )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(output_dir), "event_key", "zone"
    )
    assert stored_rows == [(1, "landed"), (2, "quarantine")]


def test_stream_processes_files_in_feed_directory(spark, tables, tmp_path):
    write_table(
        tmp_path / "feeds/invoice_details/first.parquet", "invoice_details", [{}]
    )
    assert (
        main(
            ["stream", "payment-dates", "--data", tables(), "--work-dir", str(tmp_path)]
        )
        == 0
    )
    payment_dates = KeyedTable(
        spark, f"{tmp_path}/payment_dates", PAYMENT_DATE_SCHEMA, ["agreement_id"]
    )
    assert collect_sorted_rows(payment_dates.current()) == [(1, None, None)]
