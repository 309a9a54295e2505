"""Tests for cluster requirements: jobs need a shared directory but no package installation on executors."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tillwise.operators.networks.layers import Architecture, initialize_network, predict
from tillwise.runtime import (
    checkpoint,
    make_scratch_path,
    get_shared_dir,
    spread,
    temporary_folder,
)


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=50)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_checkpoints_and_scratch_paths_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_rdd = checkpoint(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert checkpoint_dir in checkpointed_rdd.getCheckpointFile().get()
    assert make_scratch_path(spark, "a").startswith(checkpoint_dir)
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_temporary_folder_is_removed_on_failure_without_affecting_siblings(spark):
    sibling_dir = Path(make_scratch_path(spark, "kept"))
    sibling_dir.mkdir()
    with pytest.raises(KeyboardInterrupt), temporary_folder(spark) as temp_dir:
        Path(temp_dir, "part").touch()
        raise KeyboardInterrupt
    assert not Path(temp_dir).exists()
    assert sibling_dir.exists()


def test_task_functions_run_without_package_installed():
    network = initialize_network(
        Architecture((2,), hidden=(3,), dropout=(0.0, 0.0)), seed=0
    )
    pickled_task = cloudpickle.dumps(lambda: predict(network, [[0.0, 0.0]]).item())
    executor_script = "import pickle, sys; sys.modules['tillwise'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert float(
        subprocess.check_output(
            [sys.executable, "-c", executor_script], input=pickled_task
        )
    ) == pytest.approx(0.5)
