"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """The distinct turns of one side in order; rows without a turn number come last."""
    turn = F.struct(F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _trained(turns: Column) -> Column:
    """Character ranges [start, end) of a completion that count in the loss: assistant texts."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["role"]) + 5
        span = F.struct(start.alias("start"), (start + F.length(turn["text"])).alias("end"))
        own = (turn["role"] == "assistant") & (F.length(turn["text"]) > 0)
        return F.struct((acc["at"] + F.length(_render(turn))).alias("at"),
                        F.when(own, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                       lambda acc: acc["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training record for each pair of conversations.

    `turns` has pair_id, side ("chosen" or "rejected"), turn, role and text. The
    longest run of first turns that both sides share (equal role and text) is
    rendered once, as the prompt; what follows on each side is its completion.
    Only assistant texts of a completion count in the loss, as the character
    ranges in chosen_trained and rejected_trained say.

    Returns pair_id, n_shared, prompt, chosen, chosen_trained, rejected and
    rejected_trained. A repeated turn row counts once; turns of equal number
    are ordered by role and text; a null role or text is empty; a side with no
    rows has an empty completion, and so have both sides of equal
    conversations. Other columns and other sides are ignored.
    """
    sides = turns.groupBy("pair_id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("c"), F.size("r"))).cast("int")
    cut = sides.withColumn("n_shared", shared)
    cut = cut.select(
        "pair_id", "n_shared", F.slice("c", F.lit(1), F.col("n_shared")).alias("p"),
        F.slice("c", F.col("n_shared") + 1, F.size("c")).alias("c"),
        F.slice("r", F.col("n_shared") + 1, F.size("r")).alias("r"))
    return cut.select("pair_id", "n_shared", _text(F.col("p")).alias("prompt"),
                      _text(F.col("c")).alias("chosen"), _trained(F.col("c")).alias("chosen_trained"),
                      _text(F.col("r")).alias("rejected"), _trained(F.col("r")).alias("rejected_trained"))
