"""Session settings for running the lake's jobs at any size.

The jobs never change session settings themselves; a deployment applies these (or its
own) when it builds the session.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per input split: large enough to amortise task
# start-up, small enough to aggregate and sort in executor memory without spilling much.
PARTITION_BYTES = 128 * 1024 * 1024


def lake_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Recommended settings for jobs reading about ``input_bytes`` on ``total_cores`` cores.

    * ``spark.sql.shuffle.partitions``: one partition per 128 MB of input, at least two
      per core; adaptive execution then coalesces the small ones at run time.
    * Adaptive execution with skew-join splitting, so a hot customer's partition is split
      rather than run by one task.
    * Input splits of 128 MB.
    * Streaming state (seen notification ids, running totals) in RocksDB, so it lives on
      local disk rather than the executor heap.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def small_data_settings(total_cores: int) -> dict[str, str]:
    """Settings for inputs of a few megabytes (tests, samples): the same plans, but adaptive
    coalescing keeps enough partitions to write many daily folders in parallel."""
    settings = lake_settings(0, total_cores)
    settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64KB"
    return settings
