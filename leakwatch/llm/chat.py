"""Preference pairs of conversations, formatted for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|start|>", "<|end|>"


def _rendered(turns: Column) -> Column:
    turn = lambda one: F.concat(F.lit(TURN_START), F.coalesce(one.role, F.lit("")), F.lit("\n"),
                                F.coalesce(one.text, F.lit("")), F.lit(TURN_END + "\n"))
    return F.array_join(F.transform(turns, turn), "")


def _segments(turns: Column) -> Column:
    """Each turn's text and whether the loss counts it: only what the assistant says."""
    return F.transform(turns, lambda one: F.struct(
        _rendered(F.array(one)).alias("text"), (F.coalesce(one.role, F.lit("")) == "assistant").alias("trained")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format ``pairs`` (pair_id, chosen, rejected), two conversations each.

    A conversation is an array of (role, text). The longest run of turns that
    both begin with is rendered once, as ``prompt``; what each side says from
    there on is its completion, with a mask that leaves out all turns but the
    assistant's. Work stays within a row, so no key can grow hot.

    Returns pair_id, prompt, prompt_turns, chosen and rejected (arrays of
    (text, trained), to be joined after the prompt) and has_preference: false
    where the sides are equal or neither completion has a turn to learn from.
    Null conversations count as empty, null roles and texts as "" and equal to
    each other; repeated rows return as often; other columns are left out.
    """
    empty = F.expr("cast(array() as array<struct<role: string, text: string>>)")
    sides = pairs.select("pair_id", *(F.coalesce(F.transform(side, lambda one: F.struct(
        F.coalesce(one.role, F.lit("")).alias("role"), F.coalesce(one.text, F.lit("")).alias("text"))), empty)
        .alias(side) for side in ("chosen", "rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    # The first place where the sides differ; beyond the shorter side all places do.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    common = F.when(differs > 0, F.least(differs - 1, shorter)).otherwise(shorter).cast("int")
    cut = sides.withColumn("prompt_turns", common)
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    masked = cut.select("pair_id", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        "prompt_turns", _segments(rest("chosen")).alias("chosen"),
                        _segments(rest("rejected")).alias("rejected"))
    return masked.withColumn("has_preference", ~F.col("chosen").eqNullSafe(F.col("rejected"))
                             & (F.exists("chosen", lambda one: one.trained) | F.exists("rejected", lambda one: one.trained)))
