"""Collapses logged snapshots of growing conversations, and renders what remains as training text.

Chat systems often log the whole conversation after every turn, so that one conversation appears many times,
each time a little longer. A running hash over the turns identifies every beginning of every conversation; a
conversation whose last hash is an inner beginning of another one is a snapshot, and an anti-join drops it.
Hashes, not texts, are compared. Of equal conversations, that with the smallest id stays.

Defined results for odd input: turns are ordered by turn number, NULL first, then by content; a turn delivered
twice counts once; NULL role and text are values of their own, rendered as 'unknown' and as nothing; turns
without a conversation id belong to no conversation and are left out; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text import read

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def _turn_hashes() -> list:
    """Two independent hashes of a turn's role and text, in which NULL differs from every text."""
    content = (F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text"))
    return [F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id and n_turns of every conversation in ``turns`` (conv_id, turn, role, text) that neither
    begins a longer one nor equals one with a smaller id."""
    hashed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *_turn_hashes()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = (
        hashed.withColumn("n_turns", F.row_number().over(order))
        .withColumn("last", F.lead("h1").over(order).isNull())
        # With the position hashed in, combining turns by XOR depends on their order.
        .withColumn("p1", F.bit_xor(F.xxhash64("n_turns", "h1")).over(so_far))
        .withColumn("p2", F.bit_xor(F.xxhash64("n_turns", "h2")).over(so_far))
    )
    prefix = ["n_turns", "p1", "p2"]
    whole = prefixes.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("NOT last").select(*prefix).distinct()
    return whole.join(inner, prefix, "left_anti").select("conv_id", "n_turns")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and text, all its turns in chat markup."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    rendered = turns.select("conv_id", "turn", *_turn_hashes(), F.format_string(TURN_TEMPLATE, role, text).alias("part"))
    kept = rendered.join(maximal_conversations(turns), "conv_id")
    parts = F.sort_array(F.collect_set(F.struct("turn", "h1", "h2", "part")))
    return kept.groupBy("conv_id", "n_turns").agg(parts.alias("parts")).select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.array_join("parts.part", "").alias("text")
    )


def run_render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that is no snapshot of a longer one."""
    return render_conversations(read(spark, folder, "conversations"))
