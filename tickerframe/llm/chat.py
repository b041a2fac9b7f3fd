"""Turn each dialogue into training text from the point of view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _clean(text: Column) -> Column:
    """Text in which the format's own markers are defused, so that no turn can forge another."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<¦$1¦>")


def rotate_perspectives(turns: DataFrame, block_turns: int = 64) -> DataFrame:
    """Render every dialogue once per participant, who speaks as the assistant.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. The others appear as
    named users; ``system`` turns keep their role and nobody takes their place. Returns ``conv_id``,
    ``participant``, ``part``, ``text``, ``spans`` (start and end, in characters, of what the
    participant says with its end marker: the part to train on) and ``n_turns``. A part holds the
    turns numbered ``part * block_turns`` and on; the parts of one dialogue, in order, are its
    full text. So a dialogue of any length is rendered piecewise and never gathered whole.

    Repeated rows count once. Turns with one number keep the order of speaker and text. A null
    text is an empty turn, a null speaker is ``unknown``, and a null turn number comes before 0, in
    part -1. Rows without a ``conv_id`` belong to no dialogue and are left out.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-1)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), _clean(F.col("text")).alias("text")).alias("said"),
    )
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    speakers = parts.select("conv_id", F.explode(F.array_distinct("turns.role")).alias("participant"))
    speakers = speakers.where("participant <> 'system'").distinct()

    def rendered(turn: Column) -> Column:
        own = turn["role"] == F.col("participant")
        name = F.regexp_replace(turn["role"], r"\s+", "_")
        head = F.when(own, "assistant").when(turn["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), name))
        head = F.concat(F.lit(OPEN), head, F.lit("\n"))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def placed(state: Column, piece: Column) -> Column:
        first = state["end"] + F.length(piece["head"])
        last = first + F.length(piece["body"])
        span = F.struct(first.alias("start"), last.alias("end"))
        spans = F.when(piece["own"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((last + 1).alias("end"), spans.alias("spans"))

    pieces = parts.join(speakers, "conv_id").select("conv_id", "participant", "part", F.transform("turns", rendered).alias("pieces"))
    return pieces.select(
        "conv_id",
        "participant",
        "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, placed, lambda state: state["spans"]).alias("spans"),
        F.size("pieces").alias("n_turns"),
    )
