"""Price file discovery and per-delivery manifests.

Discovery works on the folder listings (`price_files`), never on the
lines, so it costs one pass over a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_price_file, symbol_from_file_name
from ..session import broadcast_if_bounded, broadcast_limit_bytes, new_scratch_dir
from .tables import Deliveries

# Largest number of offending names quoted in one error message.
MAX_NAMES_IN_ERROR = 20


def price_files(files: DataFrame) -> DataFrame:
    """Files whose name ends in '.csv' in any case, with the ticker they carry."""
    return files.where(is_price_file("file_name")).withColumn(
        "symbol", symbol_from_file_name("file_name")
    )


def data_lines(tables: Deliveries) -> DataFrame:
    """(drop_id, file_name) of every line after the header of a listed price file; each is one bar. Reads no text."""
    lines = tables.lines.where((F.col("line_no") > 1) & is_price_file("file_name")).select("drop_id", "file_name")
    return lines.join(tables.files.select("drop_id", "file_name"), ["drop_id", "file_name"], "left_semi")


def deliveries_side(tables: Deliveries) -> DataFrame:
    """The deliveries table as a join side, broadcast when its counted size allows."""
    d = tables.deliveries
    spark = d.sparkSession
    return broadcast_if_bounded(d, d.count(), 96, broadcast_limit_bytes(spark))


def folders_without_price_files(tables: Deliveries) -> DataFrame:
    """One text row per delivery folder that holds no price file."""
    with_prices = price_files(tables.files).select("drop_id").distinct()
    return tables.deliveries.join(with_prices, "drop_id", "left_anti").select(
        F.concat(F.lit("delivery folder holds no price file: "), F.col("folder")).alias("problem")
    )


def raise_problems(problems: DataFrame, what: str) -> None:
    """Raise one error quoting up to MAX_NAMES_IN_ERROR problem rows, if there are any.

    Only the quoted rows reach the driver. When there are more, all of them
    are written as text to the shared scratch folder, and the error gives
    their number and that path.
    """
    bad = [r.problem for r in problems.orderBy("problem").limit(MAX_NAMES_IN_ERROR + 1).collect()]
    if not bad:
        return
    if len(bad) > MAX_NAMES_IN_ERROR:
        spark = problems.sparkSession
        path = new_scratch_dir(spark, "problems")
        problems.write.text(path)
        raise RuntimeError(
            f"{what}: {spark.read.text(path).count()} problems, all listed in {path}, "
            f"the first {MAX_NAMES_IN_ERROR}: " + " | ".join(bad[:MAX_NAMES_IN_ERROR])
        )
    raise RuntimeError(f"{what}: " + " | ".join(bad))


def require_price_files(tables: Deliveries) -> None:
    """Fail, naming the folders, when a delivery holds no price file."""
    raise_problems(folders_without_price_files(tables), "delivery check failed")


def file_listing(tables: Deliveries) -> DataFrame:
    """Every price file of every delivery with its folder, trading day and ticker."""
    require_price_files(tables)
    return (
        price_files(tables.files)
        .join(deliveries_side(tables).select("drop_id", "folder", "drop_date"), "drop_id")
        .select("drop_id", "folder", "drop_date", "file_name", "symbol", "byte_size")
    )


def file_symbols(files: DataFrame) -> DataFrame:
    """One row per distinct price file name with the ticker it carries."""
    return (
        files.where(is_price_file("file_name"))
        .select("file_name")
        .distinct()
        .select("file_name", symbol_from_file_name("file_name").alias("symbol"))
    )


def delivery_manifest(tables: Deliveries) -> DataFrame:
    """Per delivery: price files, other files, empty files, data lines, tickers, bytes.

    Files are aggregated per delivery from the listing; data lines are
    counted from `price_lines` with only `drop_id`, `file_name` and
    `line_no` read, and partially aggregated before the shuffle, so the
    largest table contributes one small row per delivery and task.
    """
    f = tables.files.withColumn("is_price", is_price_file("file_name"))
    per_drop = f.groupBy("drop_id").agg(
        F.count(F.when(F.col("is_price"), 1)).alias("price_files"),
        F.count(F.when(~F.col("is_price"), 1)).alias("other_files"),
        F.count(F.when(F.col("byte_size") == 0, 1)).alias("empty_files"),
        F.count_distinct(F.when(F.col("is_price"), symbol_from_file_name("file_name"))).alias("symbols"),
        F.sum("byte_size").alias("bytes"),
    )
    lines = (
        tables.lines.where((F.col("line_no") > 1) & is_price_file("file_name"))
        .groupBy("drop_id")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
    return (
        tables.deliveries.join(per_drop, "drop_id", "left")
        .join(lines, "drop_id", "left")
        .select(
            "drop_id",
            "drop_date",
            "folder",
            F.col("arrived_at").cast("timestamp").alias("arrived_at"),
            F.coalesce("price_files", F.lit(0)).cast("bigint").alias("price_files"),
            F.coalesce("other_files", F.lit(0)).cast("bigint").alias("other_files"),
            F.coalesce("empty_files", F.lit(0)).cast("bigint").alias("empty_files"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        )
    )
