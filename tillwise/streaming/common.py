"""Stream sources and sinks shared by the streaming jobs.

Sources are folders of Parquet files read with the table's declared schema. Stateful jobs publish their
updated rows through a change-log sink: each micro-batch appends its rows tagged with the batch id, and
readers take, per key, the rows of the newest batch. A batch replayed after a failure appends identical
rows with the same id, so the current view is unchanged and no file is ever deleted or rewritten.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources import TABLE_SCHEMAS

BATCH_COLUMN = "_batch"
#: The state store that timers need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Serialises the brief change of the session's settings in start_stateful across threads.
_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    ``<name>.parquet`` and ``<name>-<anything>.parquet`` are picked up, each a file or a folder of part files;
    other tables that share the folder are ignored.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


class ChangelogSink:
    """``foreachBatch`` target appending each micro-batch's rows, tagged with the batch id, to ``path``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a change log with the id of their batch; none if no batch has written to it yet."""
    with_batch = f"{schema}, {BATCH_COLUMN} BIGINT"
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


def latest_rows(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, before: int | None = None
) -> DataFrame:
    """Current view of a change log: per key, the rows written by the newest batch, each once.

    When the log has been compacted, the newest base snapshot stands in for every batch up to its own,
    and only later batches are read; the batch id of each log file is constant, so Parquet statistics
    skip the older files. A log that no batch has written to yet reads as empty (``schema`` gives its
    columns). With ``before``, the view as it was before that batch, for batches that build on earlier ones.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    try:
        log = reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.filter(F.col(BATCH_COLUMN) < F.lit(before))
    base = _latest_base(spark, path)
    if base is not None and (before is None or base[1] < before):
        base_rows, base_batch = base
        log = base_rows.unionByName(log.filter(F.col(BATCH_COLUMN) > F.lit(base_batch)))
    newest = Window.partitionBy(*keys)
    return (
        log.withColumn("_newest", F.max(BATCH_COLUMN).over(newest))
        .filter(F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop("_newest", BATCH_COLUMN)
        .dropDuplicates()
    )


def _latest_base(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    try:
        newest = spark.read.parquet(f"{path}/_bases/_committed").agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return None
    if newest is None:
        return None
    rows = spark.read.parquet(f"{path}/_bases/{BATCH_COLUMN}={newest}").withColumn(
        BATCH_COLUMN, F.lit(newest).cast("bigint")
    )
    return rows, int(newest)


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> int | None:
    """Write the current view of a change log as a base snapshot so readers skip older batches.

    Each key's newest rows are written with the batch id they came from, under ``_bases`` (ignored by
    plain readers of the log), and the base is recorded as committed only after the write. Runs beside
    a live stream: batches after the base keep appending to the log as before. Returns the base's batch
    id, or None for an empty log.
    """
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(path)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    base = _latest_base(spark, path)
    if base is not None and base[1] >= upto:
        return base[1]
    newest = Window.partitionBy(*keys)
    stamped = (
        log.filter(F.col(BATCH_COLUMN) <= F.lit(upto))
        .unionByName(base[0] if base is not None else log.limit(0))
        .withColumn("_newest", F.max(BATCH_COLUMN).over(newest))
        .filter(F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop("_newest", BATCH_COLUMN)
        .dropDuplicates()
    )
    stamped.write.mode("append").parquet(f"{path}/_bases/{BATCH_COLUMN}={upto}")
    spark.createDataFrame([(upto,)], f"{BATCH_COLUMN} BIGINT").write.mode("append").parquet(f"{path}/_bases/_committed")
    return int(upto)


def start_stateful(
    spark: SparkSession,
    start: Callable[[], StreamingQuery],
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` state-store partitions, in the session's state store or the
    given one.

    A stateful query fixes its number of state partitions at its first start (later restarts from the
    checkpoint keep it). Each partition costs a fixed amount per trigger, so the count should follow the
    cluster, not whatever shuffle setting the session happens to carry: it defaults to the cluster's
    total cores. The session setting is changed only while ``start`` runs; the query copies the
    session's settings when it starts. A query planned by another thread of the same session during that
    moment would use the same partition count, which changes its task sizes but never its results.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    wanted = {"spark.sql.shuffle.partitions": str(partitions)}
    if state_store:
        wanted["spark.sql.streaming.stateStore.providerClass"] = state_store
    with _START_LOCK:
        previous = {key: spark.conf.get(key) for key in wanted}
        try:
            for key, value in wanted.items():
                spark.conf.set(key, value)
            return start()
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
