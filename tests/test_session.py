"""Session sizing follows the input size."""

from churnlake.session import PARTITION_BYTES, lake_settings, small_data_settings


def test_shuffle_partitions_follow_input_size():
    tb = 1024**4
    assert lake_settings(100 * tb, 8000)["spark.sql.shuffle.partitions"] == str(100 * tb // PARTITION_BYTES)
    assert lake_settings(0, 8)["spark.sql.shuffle.partitions"] == "16"
    settings = lake_settings(tb, 64)
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_small_data_settings_lower_the_coalescing_floor():
    assert small_data_settings(8)["spark.sql.adaptive.coalescePartitions.minPartitionSize"] == "64KB"
