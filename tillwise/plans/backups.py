"""The daily backup of the contacts, kept as one full copy and the changes of each day after it.

A day's changes hold only the contacts that differ from the day before, so a day costs what was edited on it, not
what the table holds. Reading merges the copy with each contact's newest change up to the wanted day, and any past
day can be brought back. Stored backups are never altered: a day becomes visible when its row is in the manifest.

Days are UTC dates of ``changed_at``. Runs are given the contacts as they were before the first day and all edits
since. Edits that arrive after their day was backed up go into the next day's backup, or, if there is none yet, into a
second backup of the last day, which then takes the place of the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import require_unique_keys
from tillwise.plans.contacts import REPLAY_CTES, VALUE_COLUMNS, contact_snapshot_clone, quarantined_edits, replayed, valid_edits
from tillwise.sources import Tables, latest_version, publish, read_version
from tillwise.sources.tables import commit_version, has_version, new_run_folder, new_version_stamp

RESTORE_DATE = dt.date(2024, 7, 15)

#: What the manifest records about each day.
DAY_SCHEMA = "sync_date DATE, updated BIGINT, changed BIGINT, inserted BIGINT, deleted BIGINT, backup_rows BIGINT"
CHANGE_SCHEMA = "cid BIGINT, name STRING, email STRING, last_change TIMESTAMP, action STRING, version STRING, sync_date DATE"
STORED = (*VALUE_COLUMNS, "last_change")


def _utc_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))


def _finished_days(spark: SparkSession, folder: str, until: dt.date | None = None) -> DataFrame:
    """The manifest row of each finished day up to ``until``, the newest one where a day was backed up twice."""
    path = f"{folder}/changes"
    names = [c.split()[0] for c in DAY_SCHEMA.split(", ")]
    if not has_version(spark, path):
        return spark.createDataFrame([], f"version STRING, {DAY_SCHEMA}")
    days = spark.read.schema(f"version STRING, {DAY_SCHEMA}").parquet(f"{path}/_versions")
    if until is not None:
        days = days.filter(F.col("sync_date") <= F.lit(until))
    newest = days.groupBy("sync_date").agg(F.max_by(F.struct("version", *names[1:]), "version").alias("row"))
    return newest.select("row.version", "sync_date", *[f"row.{n}" for n in names[1:]])


def stored_backup(spark: SparkSession, folder: str, until: dt.date | None = None) -> DataFrame:
    """The contacts as the last backup on or before ``until`` holds them; by default the newest one."""
    base = latest_version(spark, f"{folder}/base")
    days = _finished_days(spark, folder, until).select("version", "sync_date")
    if days.isEmpty():
        return base
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder}/changes").join(days, ["version", "sync_date"])
    newest = changes.groupBy("cid").agg(F.max_by(F.struct(*STORED, "action"), "sync_date").alias("new"))
    merged = base.join(newest, "cid", "full_outer").filter("new IS NULL OR new.action <> 'delete'")
    return merged.select("cid", *[F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) for c in STORED])


def _changes_by_day(contacts: DataFrame, edits: DataFrame, backup: DataFrame, first: dt.date) -> DataFrame:
    """Per day from ``first`` on, the contacts that differ from the day before, with the ``action`` that changes them.

    ``backup`` is what was stored before ``first``. Edits of earlier days that it lacks count as made on ``first``.
    """
    in_order = F.struct("changed_at", "edit_id")
    edited = (
        replayed(contacts, edits)
        .filter("_is_edit")
        .groupBy("cid", F.greatest(_utc_day(), F.lit(first)).alias("sync_date"))
        .agg(
            F.min_by(F.when(F.col("_present_before"), F.col("_held")), in_order).alias("held"),
            F.max_by(F.when(F.col("_present_after"), F.col("_after")), in_order).alias("new"),
        )
    )
    stored = backup.select("cid", F.struct(*STORED).alias("stored"))
    old = F.when(F.col("sync_date") == F.lit(first), F.col("stored")).otherwise(F.col("held"))
    action = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert").otherwise("update")
    compared = edited.join(stored, "cid", "left").withColumn("old", old).filter(~F.col("old").eqNullSafe(F.col("new")))
    return compared.select("cid", "new.*", action.alias("action"), "sync_date")


def contact_daily_backup_sync(contacts: DataFrame, edits: DataFrame, folder: str) -> DataFrame:
    """Day by day, apply the day's edits to the contacts and merge what changed into the backup under ``folder``.

    The first run stores the contacts as a whole. Edits that cannot be applied go to ``quarantine``. The changes of
    all open days are worked out in one pass and stored by day; then one day after the other is committed with its
    counts, so a run that fails leaves the backup of the last finished day visible, and the next run goes on from
    there. Returns a row for each finished day.
    """
    spark = contacts.sparkSession
    if not has_version(spark, f"{folder}/base"):
        require_unique_keys(contacts, "cid", "contacts")
        contact_snapshot_clone(contacts, f"{folder}/base")
    publish(quarantined_edits(edits), f"{folder}/quarantine")

    finished = {row["sync_date"]: row["backup_rows"] for row in _finished_days(spark, folder).toLocalIterator()}
    dated = sorted(row[0] for row in valid_edits(edits).select(_utc_day()).distinct().collect())
    last = max(finished, default=None)
    days = [day for day in dated if last is None or day > last] or dated and [last]
    if days:
        before = days[0] - dt.timedelta(days=1)
        backup = stored_backup(spark, folder, before)
        rows = next((finished[day] for day in sorted(finished, reverse=True) if day <= before), None)
        rows = backup.count() if rows is None else rows
        version, path = new_version_stamp(), f"{folder}/changes"
        changes = _changes_by_day(contacts, edits, backup, days[0])
        changes.repartition("sync_date").write.partitionBy("sync_date").parquet(f"{path}/version={version}")
        stored = spark.read.schema(CHANGE_SCHEMA).parquet(path).filter(F.col("version") == version)
        counts = {(row["sync_date"], row["action"]): row["count"] for row in stored.groupBy("sync_date", "action").count().collect()}
        for day in days:
            inserted, deleted = counts.get((day, "insert"), 0), counts.get((day, "delete"), 0)
            facts = {"updated": rows - deleted, "changed": counts.get((day, "update"), 0), "inserted": inserted, "deleted": deleted}
            rows += inserted - deleted
            commit_version(spark, path, version, {"sync_date": day, **facts, "backup_rows": rows}, DAY_SCHEMA)
    return _finished_days(spark, folder).drop("version")


def contact_backup_restore(spark: SparkSession, folder: str, restore_date: dt.date, out_path: str) -> DataFrame:
    """Write the contacts as the backup under ``folder`` held them at the end of ``restore_date`` to a new version of
    the table at ``out_path``, and return the stored rows. Only the stored backups are read."""
    version = publish(stored_backup(spark, folder, restore_date), out_path)
    return read_version(spark, out_path, version)


def run_contact_daily_backup_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Starts with a backup of its own, as the input contacts are the state before the edits."""
    t = Tables(spark, folder)
    return contact_daily_backup_sync(t.contacts, t.contact_edits, new_run_folder(spark, "contact-daily-sync"))


def run_contact_backup_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Backs the contacts up day by day, then restores the default date."""
    t, backups = Tables(spark, folder), new_run_folder(spark, "contact-daily-sync")
    contact_daily_backup_sync(t.contacts, t.contact_edits, backups)
    return contact_backup_restore(spark, backups, RESTORE_DATE, new_run_folder(spark, "contact-restore"))


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.

CONTACT_DAILY_BACKUP_SYNC_SQL = f"""
WITH RECURSIVE {REPLAY_CTES},
daily AS (
  SELECT cid, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS sync_date, min(rn) AS first_rn, max(rn) AS last_rn
  FROM valid GROUP BY ALL),
moves AS (
  SELECT d.sync_date, o.present AS was, n.present AS now,
         o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email
           OR o.last_change IS DISTINCT FROM n.last_change AS differs
  FROM daily d JOIN steps o ON o.cid = d.cid AND o.rn = d.first_rn - 1 JOIN steps n ON n.cid = d.cid AND n.rn = d.last_rn),
counts AS (
  SELECT sync_date, count(*) FILTER (was AND now AND differs) AS changed, count(*) FILTER (now AND NOT was) AS inserted,
         count(*) FILTER (was AND NOT now) AS deleted
  FROM moves GROUP BY sync_date),
totals AS (
  SELECT *, CAST((SELECT count(*) FROM contacts) + sum(inserted - deleted) OVER (ORDER BY sync_date) AS BIGINT) AS backup_rows
  FROM counts)
SELECT sync_date, backup_rows - inserted AS updated, changed, inserted, deleted, backup_rows FROM totals
"""

CONTACT_BACKUP_RESTORE_SQL = f"""
WITH RECURSIVE {REPLAY_CTES},
reached AS (
  SELECT cid, max(rn) AS rn FROM steps
  WHERE rn = 0 OR CAST(changed_at AT TIME ZONE 'UTC' AS DATE) <= DATE '{RESTORE_DATE}' GROUP BY cid)
SELECT cid, name, email, last_change AT TIME ZONE 'UTC' AS last_change FROM steps JOIN reached USING (cid, rn) WHERE present
"""
