"""Preference pairs: one prompt, a chosen and a rejected completion with loss masks.

The turns that both conversations begin with are rendered once, as the prompt.  What
follows on either side is a completion: a list of segments, of which only the words of
the assistant and the mark that ends them are trained on.

Texts and roles can't forge turns: what looks like the beginning of a mark in them gets a
space, so ``<|im_end|>`` becomes ``< |im_end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def harmless(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def opening(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), harmless(turn["role"]), F.lit("\n"))


def body(turn: Column) -> Column:
    return F.concat(harmless(turn["text"]), F.lit("<|im_end|>\n"))


def completion(turns: Column) -> Column:
    """Segments of ``text`` and ``trained``, two for each turn."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))))


def preference_pairs(turns: DataFrame, pair: str = "pair_id", side: str = "side", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """One row per ``pair``: ``shared_turns``, ``prompt``, ``chosen``, ``rejected`` and ``usable``.

    ``turns`` has a row for each turn of either side (``chosen`` or ``rejected``).  Turns
    count as shared up to the first number at which role or text differ or one side has no
    turn.  A null role or text equals another null and is rendered empty.  Of several turns
    with one number, the first by role and text counts.  Rows without a pair or a number
    belong to no conversation.  A pair is usable if both completions train on something.
    """
    content = F.struct(F.col(role).alias("role"), F.col(text).alias("text"))
    each = (turns.where(F.col(pair).isNotNull() & F.col(turn).isNotNull()).groupBy(pair, F.col(turn).alias("at"))
            .agg(*[F.min(F.when(F.col(side) == s, content)).alias(s) for s in SIDES]))
    whole = each.groupBy(pair).agg(F.sort_array(F.collect_list(F.struct("at", *SIDES))).alias("turns"))
    apart = F.filter("turns", lambda t: ~t["chosen"].eqNullSafe(t["rejected"]))
    split = whole.select(pair, "turns", F.get(apart, F.lit(0))["at"].alias("first"))
    before = F.filter("turns", lambda t: F.col("first").isNull() | (t["at"] < F.col("first")))
    after = lambda s: F.filter(F.transform(F.filter("turns", lambda t: t["at"] >= F.col("first")), lambda t: t[s]), lambda t: t.isNotNull())
    none = F.array().cast("array<struct<text:string,trained:boolean>>")
    found = split.select(pair, F.size(before).alias("shared_turns"),
                         F.array_join(F.transform(before, lambda t: F.concat(opening(t["chosen"]), body(t["chosen"]))), "").alias("prompt"),
                         *[F.coalesce(completion(after(s)), none).alias(s) for s in SIDES])
    return found.withColumn("usable", F.exists("chosen", lambda s: s["trained"]) & F.exists("rejected", lambda s: s["trained"]))
