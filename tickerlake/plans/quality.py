"""Delivery quality reports: per-file line checks and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.running import running_total
from ..schema import PRICE_COLUMNS
from ..sources.bars import fail_on_bad_text, parse_lines
from ..sources.headers import file_headers
from ..sources.tables import Deliveries

FILE_KEY = ["drop_id", "file_name"]


def file_quality_report(tables: Deliveries) -> DataFrame:
    """Per price file with a usable header: counts of empty, zero, repeated and out-of-order lines.

    One scan of the price lines. Each line is emitted twice -- under its own
    number and as the predecessor of the next number -- so one aggregation
    keyed on (file, line number) pairs every line with the date on the line
    just before it, without a self-join. The key is unique per line, so no
    key is hot however large a file is. The per-line rows are then grouped
    by line text (repeats) and by file. Field text that cannot be typed
    raises, as in the ingest.
    """
    headers = file_headers(tables)
    parsed = fail_on_bad_text(parse_lines(tables, headers.where("ok")))

    all_prices_null = F.lit(True)
    for c in PRICE_COLUMNS:
        all_prices_null = all_prices_null & F.col(c).isNull()
    flags = {
        "empty": all_prices_null.cast("int"),
        "nclose": F.col("close").isNull().cast("int"),
        "zclose": F.coalesce((F.col("close") == 0).cast("int"), F.lit(0)),
        "nvol": F.col("volume").isNull().cast("int"),
    }
    own = F.struct(
        F.col("line_no").alias("k"),
        F.lit(True).alias("own"),
        F.col("date"),
        F.col("line"),
        *[v.alias(k) for k, v in flags.items()],
    )
    as_previous = F.struct(
        (F.col("line_no") + 1).alias("k"),
        F.lit(False).alias("own"),
        F.col("date"),
        F.lit(None).cast("string").alias("line"),
        *[F.lit(None).cast("int").alias(k) for k in flags],
    )
    both = parsed.select(*FILE_KEY, F.explode(F.array(own, as_previous)).alias("e")).select(*FILE_KEY, "e.*")

    def of_own(c):
        return F.max(F.when(F.col("own"), F.col(c)))

    per_line = (
        both.groupBy(*FILE_KEY, "k")
        .agg(
            F.max(F.col("own").cast("int")).alias("is_line"),
            of_own("date").alias("date"),
            F.max(F.when(~F.col("own"), F.col("date"))).alias("prev_date"),
            of_own("line").alias("line"),
            *[of_own(k).alias(k) for k in flags],
        )
        .where(F.col("is_line") == 1)
        .withColumn("ooo", F.coalesce((F.col("date") < F.col("prev_date")).cast("int"), F.lit(0)))
    )
    by_text = per_line.groupBy(*FILE_KEY, "line").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(k).alias(k) for k in flags],
        F.sum("ooo").alias("ooo"),
        F.min("date").alias("lo"),
        F.max("date").alias("hi"),
    )
    per_file = by_text.groupBy(*FILE_KEY).agg(
        F.sum("n").alias("data_lines"),
        F.sum("empty").alias("empty_price_rows"),
        F.sum("nclose").alias("null_close"),
        F.sum("zclose").alias("zero_close"),
        F.sum("nvol").alias("null_volume"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
        F.sum("ooo").alias("out_of_order"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )

    zero = F.lit(0)
    return (
        headers.where(F.col("ok"))
        .select(*FILE_KEY, "symbol")
        .join(per_file, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "symbol",
            *[
                F.coalesce(c, zero).cast("bigint").alias(c)
                for c in (
                    "data_lines",
                    "empty_price_rows",
                    "null_close",
                    "zero_close",
                    "null_volume",
                    "repeated_lines",
                    "out_of_order",
                )
            ],
            "first_date",
            "last_date",
        )
    )


def _key_ranks(d: DataFrame) -> DataFrame:
    """0-based rank of each delivery by (drop_date, drop_id), as a distributed running count."""
    ones = d.withColumn("_one", F.lit(1))
    ranked = running_total(ones, [F.col("drop_date"), F.col("drop_id")], "_one", "_n")
    return ranked.withColumn("r", (F.col("_n") - 1).cast("long")).drop("_one", "_n")


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries overtaken by a later delivery (greater drop_date, drop_id) that arrived earlier.

    overtaken_by(A) = #{B : (drop_date, drop_id)_B > (drop_date, drop_id)_A
    and arrived_at_B < arrived_at_A}, both arrivals known. This dominance
    count is computed without pairing deliveries: they are ranked by key,
    and for each level l of the binary decomposition of the ranks, A asks
    its right-hand sibling block at that level how many of its members
    arrived strictly before A. Every later delivery lies in exactly one such
    block. The questions are answered by one distributed running count in
    arrival order per block, so the work is O(n log n) rows and no block,
    however large, is gathered into one task.
    """
    d = deliveries.where(F.col("arrived_at").isNotNull()).select("drop_id", "drop_date", "arrived_at")
    n = d.count()
    if n < 2:
        return deliveries.where(F.lit(False)).select(
            "drop_id",
            "drop_date",
            F.col("arrived_at").cast("timestamp").alias("arrived_at"),
            F.lit(0).cast("bigint").alias("overtaken_by"),
        )
    ranked = _key_ranks(d)
    rows = ranked.select(
        "drop_id", "arrived_at", "r", F.explode(F.sequence(F.lit(0), F.lit((n - 1).bit_length() - 1))).alias("l")
    )
    block = F.expr("shiftright(r, l)")
    members = rows.select("drop_id", "arrived_at", "l", block.alias("blk"), F.lit(1).alias("member"))
    asks = rows.where(block % 2 == 0).select(
        "drop_id", "arrived_at", "l", (block + 1).alias("blk"), F.lit(0).alias("member")
    )
    # Questions sort before members of equal arrival: only strictly earlier arrivals count.
    counted = running_total(
        members.unionByName(asks),
        [F.col("arrived_at"), F.col("member"), F.col("drop_id")],
        "member",
        "before",
        group=["l", "blk"],
    ).where(F.col("member") == 0)
    per = counted.groupBy("drop_id").agg(F.sum("before").alias("overtaken_by"))
    return (
        deliveries.join(per, "drop_id")
        .where(F.col("overtaken_by") > 0)
        .select(
            "drop_id",
            "drop_date",
            F.col("arrived_at").cast("timestamp").alias("arrived_at"),
            F.col("overtaken_by").cast("bigint"),
        )
    )
