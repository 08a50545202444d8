"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from clubmart import (
    Warehouse,
    journeys,
    measures,
    quality,
    reports,
    retention,
    sketches,
)
from clubmart.catalog import QUERIES
from clubmart.plans.rows import fresh_measures
from clubmart.session import overridden
from clubmart.sources import warehouse as warehouse_module
from clubmart.sources.warehouse import LOOKUP_TABLES
from tests.support import LARGE_DATA_SETTINGS

PACKAGES = (measures, quality, reports, journeys, retention, sketches)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        with overridden(
            spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name for package in PACKAGES for name in package.__all__]
)
def test_plan_has_no_cross_join_global_sort_python_udf_or_forced_broadcast(
    plan_of, name
):
    plan = plan_of(QUERIES[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    lookup_scan_count = sum(plan.count(f"/{table}.parquet") for table in LOOKUP_TABLES)
    assert plan.count("BroadcastExchange") <= lookup_scan_count


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(measures.consultations_scheduled_showed)
    assert "EqualTo(event_type_key,8)" in plan
    assert "notes" not in plan
    assert "loaded_at" not in plan
    assert "GreaterThan(relationship_value,0.00)" in plan_of(measures.training_sales)


def test_segments_and_counts_are_computed_in_single_scan(plan_of):
    plan = plan_of(measures.agreements_from_consultation)
    assert plan.count("/activities.parquet") == 1
    assert "Expand" not in plan


@pytest.mark.parametrize(
    "query",
    [
        measures.agreements_from_consultation,
        measures.agreements_not_from_consultation,
        quality.attribution_overlap,
        journeys.last_touch_attribution,
    ],
)
def test_only_sales_are_joined_to_members(plan_of, query):
    assert plan_of(query).count("/club_members.parquet") == 1


def test_other_day_sales_are_counted_without_collecting_days(plan_of):
    plan = plan_of(measures.agreements_not_from_consultation)
    assert "collect_" not in plan
    assert plan.count("Exchange hashpartitioning") <= 14


def test_same_day_sales_are_counted_without_collecting_days(plan_of):
    assert "collect_" not in plan_of(measures.agreements_from_consultation)


def test_load_shuffles_only_consultations_of_eligible_members(spark, tables, capsys):
    with overridden(spark, LARGE_DATA_SETTINGS), fresh_measures(
        Warehouse(spark, tables())
    ) as measures_df:
        measures_df.explain()
    plan_sections = re.split(
        r"FileScan parquet \[event_key\S*,customer_key", capsys.readouterr().out
    )
    assert len(plan_sections) > 1
    pre_shuffle_plan = plan_sections[0].rpartition("Exchange hashpartitioning")[2]
    assert re.search("BroadcastHashJoin .*event_key.* LeftSemi", pre_shuffle_plan)
    assert re.search("BroadcastHashJoin .*customer_key.* Inner", pre_shuffle_plan)


def test_leaderboard_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(reports.club_leaderboard))


def test_oversized_lookup_is_not_broadcast(plan_of, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_LOOKUP_BYTES", 0)
    assert "Broadcast" not in plan_of(measures.training_sales)


def test_tuning_does_not_override_explicit_session_config(spark, small_dir):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with overridden(spark, {config_key: "1g"}):
        Warehouse(spark, small_dir)
        assert spark.conf.get(config_key) == "1g"
