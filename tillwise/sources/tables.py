"""Declared schemas of the input tables, typed readers and versioned table writes.

Every reader applies the declared schema instead of inferring one, so a file with an extra or re-typed
column fails loudly rather than silently changing a query's types.

Written tables are versioned: each write appends a new ``version=<stamp>`` partition to the table folder,
then records the stamp in a small manifest, and readers take the newest recorded one. A rerun therefore
replaces the visible table without deleting anything that an earlier run (or another writer) left behind,
and a run that fails before its commit leaves the previous version visible. A job that writes several tables
commits them together (see :class:`JobOutput`), so readers never combine tables of different runs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of every input table, as Spark DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "menu": "product_id BIGINT, product_name STRING, price INT, category STRING",
    "menu_feed": "product_id BIGINT, product_name STRING, price_text STRING, category STRING, sent_at TIMESTAMP",
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT, received_at TIMESTAMP",
    "memberships": "customer_id STRING, join_date DATE",
    "accounts": "customer_number BIGINT, customer_name STRING, country STRING, credit_limit DECIMAL(12,2)",
    "order_headers": "order_number BIGINT, customer_number BIGINT, order_date DATE, status STRING",
    "order_lines": (
        "order_number BIGINT, order_line_number INT, product_code STRING, quantity_ordered INT, "
        "price_each DECIMAL(12,2)"
    ),
    "contacts": "cid BIGINT, name STRING, email STRING, last_change TIMESTAMP",
    "contact_edits": "edit_id BIGINT, cid BIGINT, op STRING, name STRING, email STRING, changed_at TIMESTAMP",
    "store_stock": "item STRING, price BIGINT, stock BIGINT",
    "shoppers": "session_id BIGINT, name STRING, address STRING, distance_text STRING",
    "cart_requests": "session_id BIGINT, seq BIGINT, item_text STRING, qty_text STRING, typed_at TIMESTAMP",
    "till_lines": (
        "visit_id BIGINT, line_no BIGINT, customer_id STRING, product_id BIGINT, date_text STRING, "
        "quantity_text STRING"
    ),
}

VERSION_COLUMN = "version"
MANIFEST_SCHEMA = f"table_name STRING, {VERSION_COLUMN} STRING"


def table_path(folder: str, name: str) -> str:
    """Location of input table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema; a declared column that the files
    lack is an error, where Spark alone would read NULLs."""
    path = table_path(folder, name)
    declared = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    missing = set(declared) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy, typed access to the input tables of one folder: ``Tables(spark, folder).purchases``.

    Each table is read once per ``Tables`` object, so a query that uses a table twice plans both uses
    over the same relation and Spark can reuse its exchanges.
    """

    spark: SparkSession
    folder: str
    _read: dict = field(default_factory=dict, compare=False, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
    temporary folder; on a cluster the setting is required, because executors must all see the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """The folder under :func:`work_root` for the tables that ``job`` makes from the input folder ``inputs``. It
    is the same for every run, so a rerun replaces what readers of these tables see."""
    return f"{work_root(spark)}/{job}-{hashlib.sha256(inputs.rstrip('/').encode()).hexdigest()[:12]}"


def new_version_stamp() -> str:
    """A version label that sorts in write order: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, version: str, sort_by: list | None = None) -> DataFrame:
    """Write ``df`` as a version of the table at ``path`` that readers don't see yet, and return the stored rows."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("append").parquet(f"{path}/{VERSION_COLUMN}={version}")  # an empty table keeps its schema
    # With the schema at hand, Spark needs no job to infer it from the files.
    stored = df.sparkSession.read.schema(df.schema).option("basePath", path)
    return stored.parquet(f"{path}/{VERSION_COLUMN}={version}").drop(VERSION_COLUMN)


def commit_version(spark: SparkSession, path: str, version: str, facts: dict | None = None, schema: str = "") -> None:
    """Make a written version of the table at ``path`` the visible one. ``facts``, with their ``schema``, are kept
    in the same manifest row, so they are recorded if and only if the version is."""
    kinds = {f.name: f.dataType for f in StructType.fromDDL(schema)} if facts else {}
    columns = [F.lit(version).alias(VERSION_COLUMN), *[F.lit(v).cast(kinds[k]).alias(k) for k, v in (facts or {}).items()]]
    spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(f"{path}/_versions")


class JobOutput:
    """The tables that one run of a job writes under ``folder``. Readers see the new version of all of them once
    :meth:`commit` has returned, and of none before."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.version = spark, folder, new_version_stamp()
        self.names: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored rows, for later steps to start from."""
        self.names.append(name)
        return write_version(df, f"{self.folder}/{name}", self.version)

    def commit(self) -> None:
        """Record all written tables in one manifest file."""
        names = F.explode(F.array(*map(F.lit, self.names))).alias("table_name")
        rows = self.spark.range(1, numPartitions=1).select(names, F.lit(self.version).alias(VERSION_COLUMN))
        rows.write.mode("append").parquet(f"{self.folder}/_commits")


def publish(df: DataFrame, path: str, version: str | None = None, sort_by: list | None = None) -> str:
    """Append ``df`` as a new version of the table at ``path`` and return the version label.

    The rows go to ``<path>/version=<label>``; only after that write has committed is the label appended
    to the table's manifest (``<path>/_versions``), so readers never see a half-written version. Nothing
    is overwritten or deleted. ``sort_by`` stores the rows globally ordered (range-partitioned, then sorted
    within files).
    """
    label = version or new_version_stamp()
    write_version(df, path, label, sort_by)
    commit_version(df.sparkSession, path, label)
    return label


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One version of a table written with :func:`publish`, without its version column. A job that has
    just published a version reads it back this way, without consulting the manifest."""
    return spark.read.option("basePath", path).parquet(f"{path}/{VERSION_COLUMN}={version}").drop(VERSION_COLUMN)


def _newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest label committed for the table at ``path``, on its own or with the other tables of a job."""
    folder, _, name = path.rstrip("/").rpartition("/")
    newest = []
    for manifest in (f"{path}/_versions", f"{folder or '.'}/_commits"):
        try:
            rows = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
        except AnalysisException:
            continue  # nothing was committed this way
        newest.append(rows.filter(F.coalesce("table_name", F.lit(name)) == name).agg(F.max(VERSION_COLUMN)).first()[0])
    return max(filter(None, newest), default=None)


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a version of the table at ``path`` has been committed."""
    return _newest_version(spark, path) is not None


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``, without its version column.

    Reads the small manifests for the newest label, then lists and reads only that version's folder.
    """
    newest = _newest_version(spark, path)
    if newest is None:
        raise ValueError(f"no committed version at {path}")
    return read_version(spark, path, newest)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Keep a query's result under a session view name as a snapshot, not a lazy view.

    The rows are computed once and written to the checkpoint folder (see :func:`work_root`), which also
    cuts the lineage; later changes to the inputs do not change the view.
    """
    work_root(df.sparkSession)
    snapshot = df.checkpoint(eager=True)
    snapshot.createOrReplaceTempView(name)
    return snapshot
