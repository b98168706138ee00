"""Contact table maintenance: applying a batch of keyed edits, tombstones, edit validation, declared
constraints, backups and the backup sync (a three-branch merge).

``contacts`` is the snapshot (unique ``cid``); ``contact_edits`` holds pending inserts, updates and
deletes. Rows sharing an ``edit_id`` are copies. An edit is valid when its ``cid`` is present and its
``op``, trimmed and ignoring case, is insert, update or delete. Valid edits apply per cid in
(``changed_at``, ``edit_id``) order, whatever order they arrived in.

Snapshots are immutable: each job writes a new version of its output table and never touches its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import folded
from tillwise.operators import (
    apply_edits,
    constraint_violations,
    merge_by_key,
    near_pairs,
    replay_edits,
    require_unique_keys,
)
from tillwise.operators.edits import final_rows
from tillwise.sources import Tables, latest_version, publish, read_version
from tillwise.sources.tables import JobOutput, has_version, job_folder, new_run_folder

VALID_OPS = ("insert", "update", "delete")
VALUE_COLUMNS = ("name", "email")
# Declared column limits of the system of record, in characters.
MAX_LENGTHS = {"name": 20, "email": 30}


def classify_edits(edits: DataFrame) -> DataFrame:
    """Edits counted once per ``edit_id``, with the normalised ``_op`` and a ``reason`` (NULL when valid):
    ``null_cid`` first, then ``bad_op``. Rows sharing an ``edit_id`` are copies, so ``distinct`` (a
    map-side hash aggregation) removes re-deliveries."""
    op = F.lower(F.trim("op"))
    reason = F.when(F.col("cid").isNull(), F.lit("null_cid")).when(~op.isin(*VALID_OPS), F.lit("bad_op"))
    return edits.distinct().withColumn("_op", op).withColumn("reason", reason)


def valid_edits(edits: DataFrame) -> DataFrame:
    """The edits that can be applied, each once, with their operation in lower case."""
    return (
        classify_edits(edits)
        .filter(F.col("reason").isNull())
        .select("edit_id", "cid", F.col("_op").alias("op"), *VALUE_COLUMNS, "changed_at")
    )


def replayed(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every valid edit, and the snapshot row of each edited cid, after replay, with presence, effect
    and held values. Contacts without edits are left out: nothing happens to them."""
    valid = valid_edits(edits)
    touched = contacts.join(valid.select("cid").distinct(), "cid", "left_semi")
    return replay_edits(
        touched, valid, key="cid", values=list(VALUE_COLUMNS), stamp="last_change", time_col="changed_at", id_col="edit_id"
    )


def applied_contacts(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """The snapshot after the edits: one row per cid present at the end; untouched rows unchanged."""
    return apply_edits(
        contacts,
        valid_edits(edits),
        key="cid",
        values=list(VALUE_COLUMNS),
        stamp="last_change",
        time_col="changed_at",
        id_col="edit_id",
    )


def contact_tombstones(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every delete that took effect: the cid, the values it held just before, and the delete's time."""
    return _tombstones(replayed(contacts, edits))


def _tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("_is_edit") & (F.col("_op") == "delete") & F.col("_effective")).select(
        "cid",
        F.col("_held.name").alias("name"),
        F.col("_held.email").alias("email"),
        F.col("changed_at").alias("deleted_at"),
    )


def contact_version_history(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version each contact has had: the starting row, and one for each insert or update that took effect.

    ``valid_to`` and ``ended_by`` come from the next edit of the cid that took effect; both are NULL for the
    version that is current at the end.
    """
    in_order = Window.partitionBy("cid").orderBy("_is_edit", "changed_at", "edit_id")
    changes = replayed(contacts, edits).filter("_effective")
    versions = changes.withColumns(
        {
            "version": F.count(F.when(F.col("_op") != "delete", 1)).over(in_order),
            "valid_to": F.lead("changed_at").over(in_order),
            "ended_by": F.lead("_op").over(in_order),
        }
    ).filter(F.col("_op") != "delete")
    columns = ("cid", "version", *VALUE_COLUMNS, F.col("last_change").alias("valid_from"), "valid_to", "ended_by")
    untouched = contacts.join(valid_edits(edits).select("cid").distinct(), "cid", "left_anti").withColumns(
        {
            "version": F.lit(1).cast("bigint"),
            "valid_to": F.lit(None).cast("timestamp"),
            "ended_by": F.lit(None).cast("string"),
        }
    )
    return untouched.select(*columns).unionByName(versions.select(*columns))


def run_contact_version_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contact_version_history(t.contacts, t.contact_edits)


def quarantined_edits(edits: DataFrame) -> DataFrame:
    """Edits that cannot be applied (NULL cid or unknown op), whole, with their ``reason``."""
    return classify_edits(edits).filter(F.col("reason").isNotNull()).drop("_op")


def edits_without_effect(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Valid edits that changed nothing, from the rows of :func:`replayed`, with the reason ``insert_existing`` or
    ``missing_target``."""
    reason = F.when(F.col("_op") == "insert", F.lit("insert_existing")).otherwise(F.lit("missing_target"))
    no_effect = rows.filter(F.col("_is_edit") & ~F.col("_effective")).select("edit_id", reason.alias("reason"))
    stored_ops = classify_edits(edits).select("edit_id", "cid", "op")
    return no_effect.join(stored_ops, "edit_id").select("edit_id", "cid", "op", "reason")


def edit_batch_validation(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit that was rejected or had no effect, with the first reason that applies:
    ``null_cid``, ``bad_op``, ``insert_existing`` or ``missing_target``."""
    rejected = quarantined_edits(edits).select("edit_id", "cid", "op", "reason")
    return rejected.unionByName(edits_without_effect(replayed(contacts, edits), edits))


def contact_constraint_violations(contacts: DataFrame) -> DataFrame:
    """Rows breaking the declared key (non-NULL, unique cid) or the name and e-mail length limits."""
    return constraint_violations(contacts, "cid", MAX_LENGTHS, rule_col="rule", count_col="offending_rows")


def contact_duplicates(contacts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of contacts whose names are at most ``max_distance`` edits apart, ignoring case and outer white space.

    Different names are compared once, however many contacts have them; only then does each pair of contacts get
    its row.
    """
    named = contacts.select("cid", "name", folded("email").alias("email"), folded("name").alias("text"))
    shared = named.groupBy("text").count().filter("count > 1 AND text IS NOT NULL")
    equal = shared.select("text", F.col("text").alias("other"), F.lit(0).alias("distance"))
    near = near_pairs(named, max_distance).unionByName(equal)
    a = named.select("text", F.struct("cid", "name", "email").alias("a"))
    b = named.select(F.col("text").alias("other"), F.struct("cid", "name", "email").alias("b"))
    pairs = near.join(a, "text").join(b, "other").filter("text < other OR a.cid < b.cid")
    first = F.when(F.col("a.cid") < F.col("b.cid"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select(first.alias("pair"), "distance").select(
        F.col("pair.a.cid").alias("cid_a"),
        F.col("pair.b.cid").alias("cid_b"),
        F.col("pair.a.name").alias("name_a"),
        F.col("pair.b.name").alias("name_b"),
        "distance",
        F.coalesce(F.col("pair.a.email") == F.col("pair.b.email"), F.lit(False)).alias("same_email"),
    )


def run_contact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return contact_duplicates(Tables(spark, folder).contacts)


def contact_snapshot_clone(contacts: DataFrame, backup_path: str) -> DataFrame:
    """Write the contacts, schema and rows, as a new version of an independent backup table and return
    the stored copy. The source is only read."""
    version = publish(contacts, backup_path)
    return read_version(contacts.sparkSession, backup_path, version)


def sync_actions(backup: DataFrame, current: DataFrame) -> DataFrame:
    """Merge the current contacts into the backup: one row per cid with ``action`` update, insert or
    delete. Rejects either side when a cid is NULL or repeated."""
    require_unique_keys(backup, "cid", "backup")
    require_unique_keys(current, "cid", "source")
    return merge_by_key(backup, current, "cid").select("cid", "name", "email", "last_change", "action")


def contact_backup_sync(contacts: DataFrame, edits: DataFrame, out_folder: str) -> DataFrame:
    """Apply the edit batch to the contacts, and synchronise the standing backup with the result.

    The backup that an earlier run left under ``out_folder`` is merged into; only the first run clones the
    contacts. Writes the edited snapshot, the sync report and the new backup (the non-delete rows), committed
    together; a failed run leaves the previous versions visible. Returns the sync report.
    """
    spark = contacts.sparkSession
    path = f"{out_folder}/backup"
    backup = latest_version(spark, path) if has_version(spark, path) else contact_snapshot_clone(contacts, path)
    out = JobOutput(spark, out_folder)
    current = out.write(applied_contacts(contacts, edits), "contacts")
    report = out.write(sync_actions(backup, current), "sync_report")
    out.write(report.filter(F.col("action") != "delete").drop("action"), "backup")
    out.commit()
    return report


def contact_edits_apply(contacts: DataFrame, edits: DataFrame, out_folder: str) -> DataFrame:
    """The whole edit job: write the new snapshot, the tombstones, the quarantined edits and the edits
    without effect under ``out_folder``, committed together, never over the input. Returns the snapshot.

    The edits are replayed once; the stored replay is where the snapshot and the other tables come from."""
    out = JobOutput(contacts.sparkSession, out_folder)
    replay = out.write(replayed(contacts, edits), "replay")
    untouched = contacts.join(replay.select("cid").distinct(), "cid", "left_anti")
    edited = final_rows(replay, "cid", VALUE_COLUMNS, "last_change")
    snapshot = out.write(untouched.select(*edited.columns).unionByName(edited), "contacts")
    out.write(_tombstones(replay), "tombstones")
    out.write(quarantined_edits(edits), "quarantine")
    out.write(edits_without_effect(replay, edits), "no_effect")
    out.commit()
    return snapshot


def run_contact_edits_apply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contact_edits_apply(t.contacts, t.contact_edits, job_folder(spark, "contact-edits", folder))


def run_contact_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contact_tombstones(t.contacts, t.contact_edits)


def run_edit_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return edit_batch_validation(t.contacts, t.contact_edits)


def run_contact_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return contact_constraint_violations(Tables(spark, folder).contacts)


def run_contact_snapshot_clone(spark: SparkSession, folder: str) -> DataFrame:
    return contact_snapshot_clone(Tables(spark, folder).contacts, new_run_folder(spark, "contact-backup"))


def run_contact_backup_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Starts with a backup of its own, as the input contacts are the state before the edits."""
    t = Tables(spark, folder)
    return contact_backup_sync(t.contacts, t.contact_edits, new_run_folder(spark, "contact-sync"))


# The same results in DuckDB SQL, over views named after the input tables; tests compare the two.
# The edit batch is stated as a recursive CTE that applies each cid's edits one at a time.

REPLAY_CTES = """
edits AS (
  SELECT DISTINCT edit_id, cid, op AS stored_op, lower(trim(op)) AS op, name, email, changed_at
  FROM contact_edits),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY changed_at, edit_id) AS rn
  FROM edits WHERE cid IS NOT NULL AND op IN ('insert', 'update', 'delete')),
keys AS (SELECT cid FROM contacts UNION SELECT cid FROM valid),
steps(cid, rn, present, name, email, last_change, edit_id, op, changed_at, effective, held_name, held_email) AS (
  SELECT k.cid, CAST(0 AS BIGINT), c.cid IS NOT NULL, c.name, c.email, c.last_change,
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS BOOLEAN),
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM keys k LEFT JOIN contacts c ON c.cid = k.cid
  UNION ALL
  SELECT s.cid, v.rn,
         CASE WHEN v.op = 'insert' THEN true WHEN v.op = 'delete' THEN false ELSE s.present END,
         CASE WHEN (v.op = 'insert' AND NOT s.present) OR (v.op = 'update' AND s.present) THEN v.name
              ELSE s.name END,
         CASE WHEN (v.op = 'insert' AND NOT s.present) OR (v.op = 'update' AND s.present) THEN v.email
              ELSE s.email END,
         CASE WHEN (v.op = 'insert' AND NOT s.present) OR (v.op = 'update' AND s.present) THEN v.changed_at
              ELSE s.last_change END,
         v.edit_id, v.op, v.changed_at,
         (v.op = 'insert' AND NOT s.present) OR (v.op <> 'insert' AND s.present),
         s.name, s.email
  FROM steps s JOIN valid v ON v.cid = s.cid AND v.rn = s.rn + 1),
final AS (
  SELECT s.* FROM steps s
  JOIN (SELECT cid, max(rn) AS rn FROM steps GROUP BY cid) m ON m.cid = s.cid AND m.rn = s.rn)
"""

CONTACT_EDITS_APPLY_SQL = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT cid, name, email, last_change AT TIME ZONE 'UTC' AS last_change FROM final WHERE present
"""

CONTACT_TOMBSTONES_SQL = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT cid, held_name AS name, held_email AS email, changed_at AT TIME ZONE 'UTC' AS deleted_at
FROM steps WHERE op = 'delete' AND effective
"""

EDIT_BATCH_VALIDATION_SQL = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT edit_id, cid, stored_op AS op,
       CASE WHEN cid IS NULL THEN 'null_cid' ELSE 'bad_op' END AS reason
FROM edits WHERE cid IS NULL OR op NOT IN ('insert', 'update', 'delete') OR op IS NULL
UNION ALL
SELECT s.edit_id, s.cid, e.stored_op,
       CASE WHEN s.op = 'insert' THEN 'insert_existing' ELSE 'missing_target' END
FROM steps s JOIN edits e ON e.edit_id = s.edit_id
WHERE s.rn > 0 AND NOT s.effective
"""

CONTACT_CONSTRAINT_VIOLATIONS_SQL = """
SELECT cid, 'null_key' AS rule, CAST(count(*) AS BIGINT) AS offending_rows FROM contacts
WHERE cid IS NULL GROUP BY cid
UNION ALL
SELECT cid, 'duplicate_key', CAST(count(*) AS BIGINT) FROM contacts
WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT cid, 'name_too_long', CAST(count(*) AS BIGINT) FROM contacts WHERE length(name) > 20 GROUP BY cid
UNION ALL
SELECT cid, 'email_too_long', CAST(count(*) AS BIGINT) FROM contacts WHERE length(email) > 30 GROUP BY cid
"""

CONTACT_SNAPSHOT_CLONE_SQL = "SELECT cid, name, email, last_change AT TIME ZONE 'UTC' AS last_change FROM contacts"

CONTACT_BACKUP_SYNC_SQL = f"""
WITH RECURSIVE {REPLAY_CTES},
source AS (SELECT cid, name, email, last_change FROM final WHERE present)
SELECT COALESCE(s.cid, t.cid) AS cid,
       CASE WHEN s.cid IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.cid IS NOT NULL THEN s.email ELSE t.email END AS email,
       (CASE WHEN s.cid IS NOT NULL THEN s.last_change ELSE t.last_change END) AT TIME ZONE 'UTC' AS last_change,
       CASE WHEN s.cid IS NOT NULL AND t.cid IS NOT NULL THEN 'update'
            WHEN s.cid IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM contacts t FULL OUTER JOIN source s ON s.cid = t.cid
"""

CONTACT_VERSION_HISTORY_SQL = f"""
WITH RECURSIVE {REPLAY_CTES},
changes AS (
  SELECT cid, rn, name, email, last_change, coalesce(op, 'insert') AS op,
         lead(changed_at) OVER (PARTITION BY cid ORDER BY rn) AS valid_to,
         lead(op) OVER (PARTITION BY cid ORDER BY rn) AS ended_by
  FROM steps WHERE (rn = 0 AND present) OR effective)
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY rn) AS version, name, email,
       last_change AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to, ended_by
FROM changes WHERE op <> 'delete'
"""
