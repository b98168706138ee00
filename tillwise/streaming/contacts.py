"""Streaming contact upserts: apply contact edits as they arrive to a snapshot that survives restarts.

The state of a cid is the set of its valid edits. On every update, all edits of the cids that got new ones are
applied to the starting snapshot (a static table) in (``changed_at``, ``edit_id``) order, like in the batch job,
so re-delivered edits and edits arriving after later-stamped ones end in the batch result. Invalid edits
(NULL cid, unknown op) go to a quarantine file sink. The current snapshot is the starting snapshot with
every touched cid replaced by its newest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.plans.contacts import VALID_OPS, replayed
from tillwise.sources import read_table
from tillwise.sources.tables import new_run_folder
from tillwise.streaming.common import ChangelogSink, latest_rows, read_stream, run_to_completion, start_stateful

CONTACT_STATE_COLUMNS = (
    "cid BIGINT, present BOOLEAN, name STRING, email STRING, last_change TIMESTAMP, "
    "removed ARRAY<STRUCT<name: STRING, email: STRING, deleted_at: TIMESTAMP>>"
)


def contact_states(contacts: DataFrame, edits: DataFrame) -> DataFrame:
    """The final state of every cid that ``edits`` touch, and the deletions that took effect."""
    rows = replayed(contacts, edits)
    final = F.struct(F.col("_present_after").alias("present"), "_after.name", "_after.email", "_after.last_change")
    deletion = F.struct("_held.name", "_held.email", F.col("changed_at").alias("deleted_at"))
    took_effect = F.col("_is_edit") & (F.col("_op") == "delete") & F.col("_effective")
    return (
        rows.groupBy("cid")
        .agg(F.max(F.when(F.col("_is_last"), final)).alias("final"), F.collect_list(F.when(took_effect, deletion)).alias("removed"))
        .select("cid", "final.*", "removed")
    )


def start_contact_upsert(
    spark: SparkSession, source_folder: str, contacts: DataFrame, state_folder: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the upsert (current states to ``<state>/contact_states``) and the quarantine of invalid
    edits (``<state>/quarantine``, each once, however often it is delivered)."""
    edits = read_stream(spark, source_folder, "contact_edits", max_files_per_trigger)
    op = F.lower(F.trim("op"))
    reason = F.when(F.col("cid").isNull(), F.lit("null_cid")).when(~op.isin(*VALID_OPS), F.lit("bad_op"))
    tagged = edits.withColumn("reason", reason)
    edit = F.struct("edit_id", "op", "name", "email", "changed_at")
    histories = tagged.filter(F.col("reason").isNull()).groupBy("cid").agg(F.collect_set(edit).alias("edits"))
    sink = ChangelogSink(f"{state_folder}/contact_states")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored first, as the state must be updated once only and the replay reads the edits twice.
        stored = batch.select("cid", F.inline("edits")).persist()
        stored.count()
        sink(contact_states(contacts, stored), batch_id)
        stored.unpersist()

    trig = trigger or {"availableNow": True}
    writer = (
        histories.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_folder}/_checkpoints/contact_states")
        .trigger(**trig)
    )
    upsert = start_stateful(spark, writer.start, state_partitions)
    writer = (
        tagged.filter(F.col("reason").isNotNull())
        .dropDuplicates(["edit_id"])
        .writeStream.format("parquet")
        .option("path", f"{state_folder}/quarantine")
        .option("checkpointLocation", f"{state_folder}/_checkpoints/quarantine")
        .trigger(**trig)
    )
    quarantine = start_stateful(spark, writer.start, state_partitions)
    return [upsert, quarantine]


def current_contacts(spark: SparkSession, state_folder: str, contacts: DataFrame) -> DataFrame:
    """The current snapshot: untouched starting rows plus the newest state of every touched cid."""
    states = latest_rows(spark, f"{state_folder}/contact_states", ["cid"], CONTACT_STATE_COLUMNS)
    untouched = contacts.join(states.select("cid"), "cid", "left_anti")
    touched = states.filter("present").select("cid", "name", "email", "last_change")
    return untouched.select("cid", "name", "email", "last_change").unionByName(touched)


def current_tombstones(spark: SparkSession, state_folder: str) -> DataFrame:
    """The deletions published so far, each with the values it removed. They are part of the newest state of each
    cid, so a late edit corrects or withdraws them."""
    states = latest_rows(spark, f"{state_folder}/contact_states", ["cid"], CONTACT_STATE_COLUMNS)
    return states.select("cid", F.inline("removed"))


def run_stream_contact_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-contact-tombstones")
    for query in start_contact_upsert(spark, folder, read_table(spark, folder, "contacts"), state):
        run_to_completion(query)
    return current_tombstones(spark, state)


def run_stream_contact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    state = new_run_folder(spark, "stream-contact-upsert")
    contacts = read_table(spark, folder, "contacts")
    for query in start_contact_upsert(spark, folder, contacts, state):
        run_to_completion(query)
    return current_contacts(spark, state, contacts)
