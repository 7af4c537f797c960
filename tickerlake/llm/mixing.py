"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's rows are cut into blocks of equal size. With a share w of the
mix, a source's block k (from 0) may start at time floor(k / w) and must be out
by ceil((k + 1) / w); one block goes out per time slot, always the one with the
earliest deadline among those released. Every source then stays less than one
block away from its share at every point of the mix.

Shares are exact: whole units of a cycle whose schedule repeats for ever, so a
block's slot follows from its number alone. Weights such as 2 to 1 have short
cycles. The driver plans one cycle, or, if the cycle is longer than the mix, as
many slots as there are blocks. When a source runs out, a new phase divides the
mix among the rest.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.numbering import running_totals

PHASES = pa.schema(
    [("scheduled", pa.string()), ("phase", pa.int32())]
    + [(name, pa.int64()) for name in ("first_block", "end_block", "start", "units", "cycle")]
)
PLACES = pa.schema(
    [("placed_source", pa.string()), ("placed_phase", pa.int32())]
    + [(name, pa.int64()) for name in ("number", "released", "due", "place_in_cycle")]
)
# Larger numbers of slots than any mix has count as this many.
ENDLESS = 1 << 61
BROADCAST_PLACES = 200_000


def whole_units(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """The smallest whole numbers in exactly the proportions of the weights as they are written (0.1 is a tenth)."""
    exact = {source: Fraction(str(weight)) for source, weight in weights.items()}
    scale = math.lcm(*(weight.denominator for weight in exact.values()))
    units = {source: int(weight * scale) for source, weight in exact.items()}
    common = math.gcd(*units.values())
    return {source: number // common for source, number in units.items()}


def cycle_places(units: list[int], slots: int | None = None) -> list[list[int]]:
    """For each source, the slots of its blocks in one cycle of sum(units) slots, or in the first `slots` of it."""
    cycle = sum(units)
    waiting = [(0, source, 0) for source in range(len(units))]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    places: list[list[int]] = [[] for _ in units]
    for slot in range(cycle if slots is None else min(cycle, slots)):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * cycle // units[source]), source, block))
        _, source, block = heapq.heappop(ready)
        places[source].append(slot)
        if block + 1 < units[source]:
            heapq.heappush(waiting, ((block + 1) * cycle // units[source], source, block + 1))
    return places


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> tuple[list[tuple], list[tuple]]:
    """Phases of each source (see PHASES) that send out all its blocks, and the places in their cycles (see PLACES).

    Sources without a positive weight share the mix equally once all others have run out.
    """
    done = dict.fromkeys(blocks, 0)
    phases, planned, start, phase = [], [], 0, 0
    while left := sorted((s for s in blocks if done[s] < blocks[s]), key=lambda s: (s is not None, s)):
        active = [s for s in left if weights.get(s, 0) > 0]
        units = whole_units({s: weights[s] for s in active} if active else dict.fromkeys(left, 1))
        cycle = sum(units.values())
        # By then a source has run out, as its last block is due.
        slots = min(-(-(blocks[s] - done[s]) * cycle // number) for s, number in units.items())
        places = dict(zip(units, cycle_places(list(units.values()), slots), strict=True))

        def ends(source: str | None) -> float:
            rounds, rest = divmod(blocks[source] - done[source] - 1, units[source])
            return rounds * cycle + places[source][rest] + 1 if rest < len(places[source]) else math.inf

        length = min(ends(source) for source in units)
        rounds, rest = divmod(length, cycle)
        for source, number in units.items():
            sent = rounds * number + sum(place < rest for place in places[source])
            if sent:
                upto = done[source] + sent
                phases.append((source, phase, done[source], upto, start, min(number, ENDLESS), min(cycle, ENDLESS)))
                for block, place in enumerate(places[source][:sent]):
                    due = min(-(-(block + 1) * cycle // number), ENDLESS)
                    planned.append((source, phase, block, block * cycle // number, due, place))
                done[source] = upto
        start, phase = start + length, phase + 1
    return phases, planned


def _local_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """The rows as a table that Spark reads without starting Python workers, as it would for a list."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, schema=schema))


def mix_sources(
    rows: DataFrame,
    source: str,
    key: str,
    size: str,
    weights: Mapping[str | None, float] | None = None,
    block_size: int = 1 << 20,
    max_sources: int = 1000,
) -> DataFrame:
    """Add the place of every row in the mix: `slot`, then `place`, order it.

    weights: target share of each source, in units of `size` (say bytes); by
    default all are equal. A row belongs to the block in which it starts, so a
    row longer than a block leaves the next ones empty. `block` is the block's
    number in its source, `release` and `deadline` bound its slot, and `place`
    is the row's offset in its source. All rows stay. A null source is a source
    of its own, a null or negative size counts as 0, and columns of the added
    names are replaced. The table of sources is held by the driver, so more
    than max_sources of them are an error.
    """
    sized = pack(
        rows,
        source=F.col(f"`{source}`").cast("string"),
        key=F.col(f"`{key}`"),
        size=F.greatest(F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)), F.lit(0)),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("total")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    blocks = {row.source: row.total // block_size + 1 for row in totals}
    wanted = dict.fromkeys(blocks, 1.0) if weights is None else weights
    phases, planned = schedule(blocks, wanted)
    places = _local_table(rows.sparkSession, planned, PLACES)
    if len(planned) <= BROADCAST_PLACES:
        places = F.broadcast(places)
    phases = _local_table(rows.sparkSession, phases, PHASES)
    placed = running_totals(sized, "source", "key", "size", "place").withColumn(
        "block", F.floor(F.col("place") / F.lit(block_size)).cast("long")
    )
    in_phase = (
        F.col("source").eqNullSafe(F.col("scheduled"))
        & (F.col("block") >= F.col("first_block"))
        & (F.col("block") < F.col("end_block"))
    )
    in_cycle = (
        F.col("source").eqNullSafe(F.col("placed_source"))
        & (F.col("phase") == F.col("placed_phase"))
        & ((F.col("block") - F.col("first_block")) % F.col("units") == F.col("number"))
    )
    begin = F.col("start") + F.expr("(block - first_block) div units") * F.col("cycle")
    slots = placed.join(F.broadcast(phases), in_phase).join(places, in_cycle).select(
        "row",
        "block",
        "place",
        (begin + F.col("released")).alias("release"),
        (begin + F.col("due")).alias("deadline"),
        (begin + F.col("place_in_cycle")).alias("slot"),
    )
    return unpack(slots, "block", "release", "deadline", "slot", "place")
