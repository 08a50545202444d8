"""Tests for versioned tables, keyed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from clubmart.session import get_checkpoint_dir, resolve_work_dir
from clubmart.sources import tables as table_module
from clubmart.sources.tables import ConcurrentWriteError, KeyedTable, VersionedTable
from tests.support import collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def values(spark):
    return lambda rows_sql: spark.sql(
        f"SELECT * FROM VALUES {rows_sql} AS given(key, value)"
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "with space"), SCHEMA)


def test_staged_rows_are_invisible_until_published(table, values):
    table.replace(values("(1, 'old')"))
    staged = table.stage(values("(1, 'new')"))
    snapshot_df = table.read()
    table.publish(staged)
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_failed_write_leaves_table_unchanged(table, values):
    table.replace(values("(1, 'old')"))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("key", "raise_error('stop') AS value"))
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_second_concurrent_write_is_rejected(table, values):
    first = table.stage(values("(1, 'a')"))
    second = table.stage(values("(2, 'b')"))
    table.publish(first)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second)
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_append_is_idempotent_per_batch_id(table, values):
    for batch_id in (0, 0, 1, 1):
        table.append(values(f"({batch_id}, 'a')"), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, "a"), (1, "a")]


def test_compaction_preserves_rows_and_skips_compacted_dirs(table, values, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_APPENDS", 2)
    for key in range(5):
        table.append(values(f"({key}, 'a')"))
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(5)]
    assert len(table.locations()) == 3
    assert table.locations()[0] == table.locations(table.version(3))[0]


def test_superseded_lists_only_unreferenced_dirs_owned_by_table(
    table, values, tmp_path
):
    values("(0, 'given')").write.parquet(str(tmp_path / "given"))
    table.start_from([str(tmp_path / "given")])
    for key in (1, 2, 3):
        table.replace(values(f"({key}, 'a')"))
    assert table.superseded(keep_versions=2) == table.locations(table.version(2))
    assert collect_sorted_rows(table.read(table.version(1))) == [(0, "given")]


@pytest.mark.parametrize("max_appends", [2, 100])
def test_upserts_insert_update_and_delete(
    spark, tmp_path, values, monkeypatch, max_appends
):
    monkeypatch.setattr(table_module, "MAX_APPENDS", max_appends)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(values("(1, 'a'), (2, 'b'), (3, 'c'), (NULL, 'd')"))
    table.upsert(
        values("(1, NULL), (2, 'gone'), (3, 'gone')"), delete_where="value = 'gone'"
    )
    table.upsert(values("(3, 'back'), (NULL, 'e')"))
    assert collect_sorted_rows(table.current()) == [(None, "e"), (1, None), (3, "back")]
    assert collect_sorted_rows(table.last_written(), "key") == [(None,), (3,)]
    assert collect_sorted_rows(
        table.current(values("(2, ''), (3, '')").select("key"))
    ) == [(3, "back")]
    assert len(table.locations()) <= max_appends


def test_lookup_pushes_down_filter_on_layout_column(spark, tmp_path, values, capsys):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], layout=["key"])
    table.upsert(values("(1, 'a'), (2, 'b')"))
    result_df = table.current(values("(2, '')").select("key"))
    assert collect_sorted_rows(result_df) == [(2, "b")]
    result_df.explain()
    assert "EqualTo(key,2)" in capsys.readouterr().out


def test_default_work_dir_is_under_checkpoint_dir(spark):
    assert Path(resolve_work_dir(spark, None)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
