from unittest.mock import Mock

import pytest

from statloom import workspace


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(
        spark, "step"
    )


def unconfigured_session(master, warehouse):
    session = Mock(
        conf={"spark.sql.warehouse.dir": warehouse},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(unconfigured_session(master, "file:/warehouse"))


def test_checkpoint_dir_falls_back_to_env_var_then_warehouse(monkeypatch):
    session = unconfigured_session("yarn", "hdfs://store/warehouse")
    monkeypatch.delenv("STATLOOM_CHECKPOINT_DIR", raising=False)
    workspace.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_with(
        "hdfs://store/warehouse/_checkpoints"
    )
    monkeypatch.setenv("STATLOOM_CHECKPOINT_DIR", "hdfs://store/scratch")
    workspace.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://store/scratch")


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(array(text))", "array(struct(1, text))"]
)
def test_broadcast_size_estimate_includes_nested_values(spark, monkeypatch, value):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    for length, should_fit in [(100, True), (1000, False)]:
        df = spark.sql(f"SELECT repeat('x', {length}) AS text").selectExpr(
            f"{value} AS value"
        )
        assert workspace.fits_broadcast(df) == should_fit


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(workspace.collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        workspace.collect_at_most(spark.range(4), 3, "ids")


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    with workspace.cached(spark.range(5)) as outer_df:
        with workspace.cached(outer_df):
            pass
        assert outer_df.is_cached
    assert not outer_df.is_cached


def test_materialized_table_survives_shuffle_and_cache_loss(spark):
    nondeterministic_df = (
        spark.range(50)
        .repartition(3)
        .selectExpr("id", "reflect('java.util.UUID', 'randomUUID')")
    )
    materialized_df = workspace.materialize(nondeterministic_df)
    before = sorted(materialized_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert sorted(materialized_df.select("*").collect()) == before


def test_custom_cache_batch_size_does_not_affect_other_dataframes(spark):
    def get_batch_sizes(df):
        batches = (
            df._jdf.queryExecution()
            .optimizedPlan()
            .cacheBuilder()
            .cachedColumnBuffers()
        )
        return [batch.numRows() for batch in batches.collect()]

    with workspace.cached_in_batches(spark.range(25).repartition(1), 10) as batched_df:
        with workspace.cached(spark.range(26).repartition(1)) as default_df:
            assert (get_batch_sizes(batched_df), get_batch_sizes(default_df)) == (
                [10, 10, 5],
                [26],
            )
    assert not batched_df.is_cached
