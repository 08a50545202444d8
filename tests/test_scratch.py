"""Tests for scratch table cleanup and resuming jobs from step checkpoints."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from clubmart.operators.components import connected_components
from clubmart.session import scratch_space, resolve_work_dir, written, written_alone
from clubmart.sources.steps import StepCheckpointStore
from tests.support import collect_sorted_rows


def test_scratch_space_removes_only_its_own_tables_on_error(spark, shared):
    existing_df = written(spark.range(3))
    paths_before = set(shared.iterdir())
    with pytest.raises(KeyError), scratch_space(spark):
        written(spark.range(5))
        raise KeyError
    assert set(shared.iterdir()) == paths_before
    assert (existing_df.count(), written(spark.range(4)).count()) == (3, 4)


def test_result_outlives_intermediate_tables_but_not_enclosing_scope(spark, shared):
    with scratch_space(spark):
        result_df = written_alone(
            spark, lambda: written(spark.range(9)).filter("id > 6")
        )
        assert collect_sorted_rows(result_df) == [(7,), (8,)]
        assert len(list(shared.rglob("_SUCCESS"))) == 1
    assert not list(shared.iterdir())


def test_cleanup_preserves_work_dirs_and_tables_from_other_threads(spark, shared):
    with scratch_space(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(written, spark.range(3)).result()
        work_dir = resolve_work_dir(spark, None)
        spark.range(2).write.parquet(work_dir)
    assert (other_thread_df.count(), spark.read.parquet(work_dir).count()) == (3, 2)


def test_connected_components_removes_intermediate_tables(spark, shared):
    labels_df = connected_components(
        spark.range(0, 99, 1, 4).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(labels_df.groupBy("component").count(), "count") == [
        (100,)
    ]
    assert len(list(shared.iterdir())) == 1


def test_restart_reruns_only_failed_step(spark, tmp_path):
    def run_step(name, value):
        store = StepCheckpointStore(
            spark, str(tmp_path / "work"), str(tmp_path / "source")
        )
        return collect_sorted_rows(
            store.result(name, lambda: spark.range(1).selectExpr(f"{value} AS value"))
        )

    assert run_step("first", "1") == [(1,)]
    with pytest.raises(PySparkException, match="broke off"):
        run_step("second", "int(raise_error('broke off'))")
    assert (run_step("first", "9"), run_step("second", "2")) == ([(1,)], [(2,)])


def test_checkpoint_store_rejects_different_source(spark, tmp_path):
    StepCheckpointStore(spark, str(tmp_path / "work"), f"{tmp_path}/monday")
    StepCheckpointStore(spark, str(tmp_path / "work"), f"{tmp_path}/monday/")
    with pytest.raises(ValueError, match="monday"):
        StepCheckpointStore(spark, str(tmp_path / "work"), f"{tmp_path}/tuesday")
