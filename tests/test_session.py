from unittest.mock import Mock

import pytest

from riskloom.session import run_concurrently, get_shared_folder, compute_task_count


def make_mock_session(master: str, conf_value: str | None = None) -> Mock:
    """Return a mock SparkSession with no checkpoint directory set."""
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.defaultParallelism = 100
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = conf_value
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_does_not_fall_back_to_local_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master))


def test_task_count_uses_default_parallelism_within_task_size_bounds():
    counts = [
        compute_task_count(make_mock_session("yarn"), n_rows, 10, 1_000)
        for n_rows in (0, 55, 50_000, 1_000_001)
    ]
    assert counts == [1, 5, 100, 1_001]


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, [spark.range(n_rows).count for n_rows in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
