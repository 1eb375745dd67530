"""Spark settings for running the reports on a cluster.

The reports set no session options themselves; these are the settings they
are designed for, sized from the volume of input they read.
"""

from __future__ import annotations

import math

MiB = 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * MiB) -> dict[str, str]:
    """Session options for a run over ``input_bytes`` of Parquet input on a
    cluster with ``total_cores`` task slots.

    - Shuffle partitions: enough that each holds about
      ``target_partition_bytes`` of the largest input, rounded up to whole
      waves of the cluster's task slots; adaptive execution then coalesces
      small ones and splits skewed ones at run time.
    - File splits of 256 MiB, so scan tasks match shuffle partitions.
    - Skew-join handling on: a key holding several times the median
      partition size is split across tasks on the large side.
    - Broadcasts are left to adaptive execution, which decides on measured
      sizes under the threshold given here.
    """
    waves = max(1, math.ceil(input_bytes / target_partition_bytes / max(1, total_cores)))
    partitions = waves * max(1, total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MiB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    }


def apply(builder, settings: dict[str, str]):
    """Apply settings to a ``SparkSession.builder``."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
