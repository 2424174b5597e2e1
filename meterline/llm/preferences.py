"""Preference data: a shared prompt with a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _render(turns: Column) -> Column:
    before, rest = TURN.split("{role}")
    between, after = rest.split("{text}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def _learned(turns: Column) -> Column:
    """[start, end) characters of the assistant's words in the rendered turns."""
    fixed = len(TURN.format(role="", text=""))
    lead = len(TURN.split("{text}")[0].format(role=""))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        first = state["at"] + lead + F.length(turn["role"])
        span = F.struct(first.alias("start"), (first + F.length(turn["text"])).alias("end"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + fixed + F.length(turn["role"]) + F.length(turn["text"])).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    ``turns`` has one row per turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``. The longest common prefix of turns
    is the prompt, rendered once; what follows is each side's completion, with a
    mask of the characters to learn (the assistant's words).

    Returns ``pair_id``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``,
    ``rejected_mask`` and ``prompt_turns``. NULL roles and texts are empty, repeated
    rows count once, equal turn numbers are ordered by role and text, turns without a
    number come first. A side without turns has an empty completion.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = F.array_position(same, F.lit(False))
    after = lambda name: F.slice(F.col(name), F.col("prompt_turns") + 1, F.size(name))
    return (
        turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
        .withColumn("prompt_turns", F.when(split > 0, split - 1).otherwise(F.size("chosen")).cast("int"))
        .withColumn("shared", F.slice("chosen", 1, F.col("prompt_turns"))).withColumn("good", after("chosen")).withColumn("bad", after("rejected"))
        .select("pair_id", _render(F.col("shared")).alias("prompt"), _render(F.col("good")).alias("chosen"), _learned(F.col("good")).alias("chosen_mask"),
                _render(F.col("bad")).alias("rejected"), _learned(F.col("bad")).alias("rejected_mask"), "prompt_turns")
    )
