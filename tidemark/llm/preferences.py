"""Preference pairs as one prompt and two completions with loss masks.

What a chosen and a rejected conversation have in common from the start is rendered once,
as the prompt. From the first turn that differs on, each side is a completion, in which
only the assistant's words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one row of the result holds at most; a longer conversation goes on in the next row.
PIECE_TURNS = 256


def shared_turns(turns: DataFrame) -> DataFrame:
    """Per pair the number of turns, from the first on, that both sides have in common."""
    said = F.struct("role", "text")
    places = turns.groupBy("pair_id", "place").agg(((F.count("*") == 2) & F.min(said).eqNullSafe(F.max(said))).alias("same"))
    first_other = F.min(F.when(~F.col("same"), F.col("place")))
    return places.groupBy("pair_id").agg(F.coalesce(first_other, F.max("place") + 1).alias("shared"))


def _joined(part: str) -> Column:
    """The turns of one part in order."""
    return F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("place", "head", "body", "train"))))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")


def _mask(turns: Column) -> Column:
    """Runs of characters, in the order of the text, and whether they count for the loss."""
    run = lambda text, train: F.struct(F.length(text).alias("length"), train.alias("train"))
    return F.flatten(F.transform(turns, lambda t: F.array(run(t["head"], F.lit(False)), run(t["body"], t["train"]))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    ``turns`` has a row per turn: ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (its
    order, null last), ``role`` and ``text``. Returns ``pair_id``, ``piece``, ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected`` and ``rejected_mask``. A mask lists runs of characters with
    ``length`` and ``train``. Pieces count from 0; only conversations of over 256 turns have
    more than one, to be joined in order.

    Rows that are equal in every column count once; turns of one number go by role and text.
    A null role is ``unknown``, a null text empty. Equal conversations are all prompt, with
    empty completions. A side without turns is an empty completion. Rows with a null pair or
    another side are no part of a pair and left out.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    rows = turns.where("pair_id is not null and side in ('chosen', 'rejected')").select("pair_id", "side", "turn", role.alias("role"), text.alias("text")).distinct()
    place = F.row_number().over(Window.partitionBy("pair_id", "side").orderBy(F.col("turn").asc_nulls_last(), "role", "text")) - 1
    rows = rows.withColumn("place", place)
    parted = rows.join(shared_turns(rows), "pair_id").where("place >= shared or side = 'chosen'")
    rendered = parted.select(
        "pair_id",
        "place",
        F.floor(F.col("place") / PIECE_TURNS).cast("int").alias("piece"),
        F.when(F.col("place") < F.col("shared"), "prompt").otherwise(F.col("side")).alias("part"),
        F.concat(F.lit("<|"), "role", F.lit("|>\n")).alias("head"),
        F.concat("text", F.lit("<|end|>\n")).alias("body"),
        (F.col("role") == "assistant").alias("train"),
    )
    parts = rendered.groupBy("pair_id", "piece").agg(*[_joined(p).alias(p) for p in ("prompt", "chosen", "rejected")])
    return parts.select("pair_id", "piece", _text(F.col("prompt")).alias("prompt"), _text(F.col("chosen")).alias("chosen"), _mask(F.col("chosen")).alias("chosen_mask"), _text(F.col("rejected")).alias("rejected"), _mask(F.col("rejected")).alias("rejected_mask"))
