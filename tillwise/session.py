"""Session settings for running the jobs at scale.

Spark's defaults (200 shuffle partitions, fixed join strategies) fit neither a laptop nor a thousand
executors. ``scale_settings`` derives the settings these jobs rely on from the size of the input and the
cluster: adaptive execution with partition coalescing and skew-join splitting (hot customers and sessions),
shuffle partitions sized so one task handles about ``target_partition_bytes``, and scan splits of the same
size. ``apply_scale_settings`` sets the runtime-changeable ones on a session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    The initial shuffle partition count is the larger of three waves of tasks and one partition per
    ``target_partition_bytes`` of input (Parquet expands several times in memory, so shuffles are sized
    on the compressed input); adaptive execution then coalesces small partitions and splits skewed ones.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int | None = None) -> dict[str, str]:
    """Apply :func:`scale_settings` to ``spark`` and return them. ``total_cores`` defaults to the
    session's default parallelism."""
    cores = total_cores or spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes, cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
