from pathlib import Path
from unittest.mock import Mock

import pytest

from corpusfreq.plans import frequencies, keywords
from corpusfreq.scratch import (
    materialize,
    partitioned_cache,
    new_scratch_path,
    get_checkpoint_root,
)
from tests.helpers import get_executed_plan, rows


def unconfigured_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_root.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(checkpoint_root.glob("*/rdd-*")) - existing_checkpoints
    assert Path(new_scratch_path(spark, "trial")).parent == checkpoint_root


@pytest.mark.parametrize("adaptive", [True, False])
def test_partitioned_cache_is_reused_and_cleaned_up(spark, configure, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    source_df = materialize(spark.range(100).repartition("id"))
    with partitioned_cache(source_df, 4, ["id"]) as cached_df:
        hinted_df = cached_df.hint("shuffle_hash")
        joined_df = cached_df.join(hinted_df, "id").join(hinted_df, "id")
        assert get_executed_plan(joined_df).count("InMemoryTableScan") == 3
        assert joined_df.count() == 100
    assert not list(Path(get_checkpoint_root(spark)).glob("cached-*"))


def test_uses_checkpoint_dir_configured_after_startup():
    session = unconfigured_session("yarn", "hdfs:///shared/")
    assert get_checkpoint_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(unconfigured_session("yarn"))


@pytest.mark.parametrize("query", [frequencies.secondary_sort, keywords.file_keywords])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, odd_dir, as_if_large, query
):
    result_df = query(spark, odd_dir)
    expected = rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(result_df) == expected
