"""Sharding by jump consistent hashing: a stable key and the shard count decide the shard.

There is no ring table to store or broadcast. When shards are appended, a row
either stays or moves into a new shard, and only the share that the new shards
need moves. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.numbering import running_totals

LOW = 0xFFFFFFFF
# The multiplier of the generator in the published jump hash, as its high and low 32 bits.
HIGH_FACTOR, LOW_FACTOR = divmod(2862933555777941757, 1 << 32)
# A key makes about ln(shards) jumps; the few that need more than this go on in a second pass.
USUAL_JUMPS = 48


def _low_product(value: Column, factor: int) -> Column:
    """The low 32 bits of a 32-bit value times a 32-bit factor, without overflowing a bigint."""
    upper = (value * F.lit(factor >> 16)).bitwiseAND(0xFFFF)
    return (value * F.lit(factor & 0xFFFF) + F.shiftleft(upper, 16)).bitwiseAND(F.lit(LOW))


def _jump(state: Column, shards: int) -> Column:
    """One step of the hash: the generator's next number says how far the key jumps."""
    high, low = state["high"], state["low"]
    first, second = low.bitwiseAND(0xFFFF) * F.lit(LOW_FACTOR), F.shiftright(low, 16) * F.lit(LOW_FACTOR)
    bottom = first + F.shiftleft(second.bitwiseAND(0xFFFF), 16) + F.lit(1)
    carried = F.shiftright(bottom, 32) + F.shiftright(second, 16)
    top = (carried + _low_product(high, LOW_FACTOR) + _low_product(low, HIGH_FACTOR)).bitwiseAND(F.lit(LOW))
    ahead = (state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(top, 1) + 1))
    moved = F.struct(
        top.alias("high"),
        bottom.bitwiseAND(F.lit(LOW)).alias("low"),
        state["next"].alias("shard"),
        F.least(ahead, F.lit(float(1 << 31))).cast("long").alias("next"),
    )
    return F.when(state["next"] >= shards, state).otherwise(moved)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard, from 0, of a bigint key."""
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(LOW)).alias("low"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )

    def run(state: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), state, lambda now, _: _jump(now, shards))

    state = run(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        state = F.when(state["next"] >= shards, state).otherwise(run(state, shards))
    return state["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1), `slot` and `grown_shard` to every row.

    `shard` depends on the key's value and type and on the shard count alone.
    `slot` numbers the rows of a shard from 0 without gaps, in a fixed shuffled
    order; rows with equal keys get different slots in no fixed order.
    `grown_shard` is the shard once one more is appended: the same one, or the
    new one. Null keys are one key. Columns of these names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = pack(rows, key=F.col(f"`{key}`"), one=F.lit(1).cast("long")).withColumn("hash", F.xxhash64("key"))
    dealt = hashed.withColumn("shard", jump_hash(F.col("hash"), shards)).withColumn(
        "grown_shard", jump_hash(F.col("hash"), shards + 1)
    )
    return unpack(running_totals(dealt, "shard", "key", "one", "slot"), "shard", "slot", "grown_shard")
