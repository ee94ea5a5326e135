"""Format pairs of conversations for preference training.

The turns that the chosen and the rejected conversation have in common are rendered once
as the prompt.  What follows in each becomes a completion, with the character ranges
that count towards the loss: the assistant's words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("pair_id IS NOT NULL AND turn IS NOT NULL").groupBy("pair_id").agg(
        F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.struct(t["role"], t["text"])).alias(name)
    )


def _opening(turn: F.Column) -> F.Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: F.Column) -> F.Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(TURN_END))), "")


def _loss_ranges(turns: F.Column) -> F.Column:
    """Character ranges ``(start, end)`` of the trained turns within their rendered text."""
    empty = F.array().cast("array<struct<start:long,end:long>>")

    def step(state: F.Column, turn: F.Column) -> F.Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(turn["text"]) + len(TURN_END.rstrip("\n"))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair ``chosen`` with ``rejected (pair_id, turn, role, text)`` and render both.

    Returns ``pair_id``, ``shared_turns``, ``prompt``, and for each side its completion and
    ``*_loss``, the character ranges of the completion that are trained on.  The prompt is
    the longest common prefix of turns, equal in role and text.  Turns are ordered by
    ``turn``; exact repeats count once, and several texts of one turn follow in text order.
    A null role or text is an empty one; rows without a pair or turn are left out, as are
    pairs that lack a side and pairs whose sides are equal.  Other columns are ignored.
    """
    both = _turns(chosen, "chosen_turns").join(_turns(rejected, "rejected_turns"), "pair_id")
    same = F.transform(F.arrays_zip("chosen_turns", "rejected_turns"), lambda z: z["chosen_turns"].eqNullSafe(z["rejected_turns"]))
    first_other = F.array_position(same, False)
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    return (
        both.withColumn("shared_turns", (first_other - 1).cast("int")).where(first_other > 0)
        .withColumn("chosen_rest", rest("chosen_turns")).withColumn("rejected_rest", rest("rejected_turns"))
        .select(
            "pair_id", "shared_turns",
            _rendered(F.slice("chosen_turns", F.lit(1), F.col("shared_turns"))).alias("prompt"),
            _rendered(F.col("chosen_rest")).alias("chosen"), _loss_ranges(F.col("chosen_rest")).alias("chosen_loss"),
            _rendered(F.col("rejected_rest")).alias("rejected"), _loss_ranges(F.col("rejected_rest")).alias("rejected_loss"),
        )
    )
