"""Repairing the turns of conversations: blank, repeated, cut-off and misattributed ones.

Each conversation is judged on a short code per turn, so aligning it with a
well-formed one (see `turn_alignment`) never loads its texts. The texts meet the
edits again in a join and stay rows throughout, however long a conversation is.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import saved
from tickerlake.llm.turn_alignment import MUST_GO, align, steps

# A space and the control characters from tab to carriage return.
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = [".", "!", "?"]
FIRST_ROLES = ["su", "ua", "au"]
EDITS_SCHEMA = "cost long, audit string, steps array<string>"


@dataclass(frozen=True)
class Repair:
    """`audits`: one row per conversation with its faults and edits; `turns`: the repaired conversations' turns.

    turns are ordered by `place` and then `part`.
    """

    audits: DataFrame
    turns: DataFrame


def _edits(codes: pd.Series) -> pd.DataFrame:
    found = {}
    for code in codes.unique():
        cost, audit, system = align(code)
        found[code] = (cost, audit, steps(code, audit, system))
    return pd.DataFrame([found[code] for code in codes], columns=["cost", "audit", "steps"])


def _judged(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its place in the conversation, its first fault and its code."""
    turns = rows.select(
        F.col(f"`{key}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
    )
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    ending = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (
        F.when(ending == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~ending.isin(SENTENCE_ENDS), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )
    pair = F.concat(F.lag(initial).over(order), initial)
    return (
        turns.withColumns(
            {
                "place": F.row_number().over(order),
                "illegal": F.coalesce(~pair.isin(FIRST_ROLES), F.lit(False)),
                "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
            }
        )
        .withColumn("fault", fault)
        .withColumn("code", code)
    )


def repair_conversations(rows: DataFrame, key: str, turn: str, role: str, text: str) -> Repair:
    """Find the faults of every conversation and its cheapest repair.

    Turns are taken in order of `turn`, nulls first; equal ones by role and text.
    A null role or text counts as one space. A turn's first fault counts: blank,
    duplicate (role and text occur earlier), or truncated (its last character
    other than white space ends no sentence). Blank and duplicate turns go; others
    may be kept, given another role or deleted, and empty turns may be inserted,
    so that roles alternate from user to assistant after at most one system turn.
    Of the cheapest repairs the one with the least audit (the edits' initials in
    ASCII order) is taken.

    audits: `key`, gaps (turn numbers missing between the least and the greatest),
    blank, duplicate, truncated, illegal (neighbours that may not follow each
    other), cost and audit. turns: `key`, place, part, role and text. Columns
    besides the named four are ignored; an empty table gives empty results.
    """
    judged = saved(_judged(rows, key, turn, role, text))
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    summed = judged.groupBy("conversation").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(in_order["code"], "").alias("codes"),
    )
    audits = saved(summed.withColumn("edits", F.pandas_udf(_edits, EDITS_SCHEMA)("codes")).select("*", "edits.*").drop("edits", "codes"))

    # One letter for each turn that the repaired conversation has in place of this one.
    edits = audits.select("conversation", "steps")
    letters = F.split(F.col("steps")[F.col("place") - 1], "")
    parts = (
        judged.select("conversation", "place", "role", "text")
        .join(edits, "conversation")
        .select("conversation", "place", "role", "text", F.posexplode(letters).alias("part", "letter"))
        .where("letter != ''")
    )
    new_role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("letter").isin("u", "a")
    turns = parts.select(
        F.col("conversation").alias(key),
        "place",
        "part",
        new_role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return Repair(audits.drop("steps").withColumnRenamed("conversation", key), turns)
