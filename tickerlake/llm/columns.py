"""Operators add columns to rows of any schema without touching the columns they came with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(rows: DataFrame, **own: Column) -> DataFrame:
    """The operator's own columns beside `row`, which holds the whole input row."""
    whole = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")
    return rows.select(whole, *(value.alias(name) for name, value in own.items()))


def unpack(packed: DataFrame, *added: str) -> DataFrame:
    """The input row's columns, then the added ones; an added column replaces one of the same name."""
    taken = {name.lower() for name in added}
    kept = [name for name in packed.schema["row"].dataType.names if name.lower() not in taken]
    return packed.select(*(F.col("row")[name].alias(name) for name in kept), *added)
