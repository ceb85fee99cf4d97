"""Render logged conversations as training text, each conversation once.

Chat services often log a conversation anew after every turn, so the log holds
all its beginnings as separate conversations.  A rolling hash over the turns
names every beginning of every conversation; one whose whole hash is a
beginning of a longer one adds nothing and goes, as do repeats.  Only then are
the texts gathered and rendered.

Nulls and odd rows: turns without a conversation id belong to none and are left
out.  Turns without a number come last.  A null role is rendered as ``unknown``
and a null text as an empty one.  A repeated turn row counts once; two different
rows with one number both stay, ordered by role and text.  An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(log: DataFrame) -> DataFrame:
    """The log's own columns with the defined values for nulls, and a hash of each turn's content."""
    turns = log.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.withColumn("content", F.xxhash64("role", "text"))


def maximal(log: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that begins no longer one; of equal ones the least id.

    The hash of a beginning combines, for each turn, its place and content, so
    it is a running aggregate.  Two hashes with different seeds make a chance
    match negligible.  Only ids and hashes are shuffled here.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "content")
    turns = _turns(log).select("conv_id", "turn", "role", "content")
    before = F.lag(F.struct("turn", "role", "content")).over(order)
    once = turns.withColumn("again", before.eqNullSafe(F.struct("turn", "role", "content"))).where(~F.col("again"))
    placed = once.withColumn("place", F.row_number().over(order))
    beginnings = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64("place", "content")).over(order).alias("hash"),
        F.bit_xor(F.xxhash64("content", "place", F.lit(1))).over(order).alias("hash2"),
        F.lead("place").over(order).isNull().alias("whole"),
    )
    key = ["place", "hash", "hash2"]
    whole = beginnings.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = beginnings.where("not whole").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id")


def rendered(text: Column) -> Column:
    """A turn's text with the markers of the format broken up, so that no text can end its own turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def conversations(log: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each maximal conversation.

    A rendered conversation is one value, so its turns meet in one group; that
    group is as large as its result and no larger.
    """
    turns = _turns(log).join(maximal(log), "conv_id", "left_semi")
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(
        F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "content", "text"))).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), rendered(t["role"]), F.lit("\n"), rendered(t["text"]), F.lit(CLOSE + "\n")))
    return gathered.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "").alias("text"))
