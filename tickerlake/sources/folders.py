"""Reading delivery folders of real per-ticker CSV files.

A delivery folder holds one CSV file per ticker (plus stray files such as a
README or partial `*.csv.tmp` transfers). Reading a folder yields the same
three tables as the stored raw input -- the delivery row, the file listing
and the numbered text lines of every price file -- so every check, report
and job runs unchanged on folders.

* The listing is the folder's direct files (name, size, time) from the
  Hadoop file-system API -- the same metadata listing a Spark file scan
  makes -- so zero-byte files stay listed and subfolders are ignored; file
  contents are not read for it.
* Lines come from one whole-file text read of the price files of every
  folder, split into numbered lines with `posexplode`. A price file is one
  ticker's history (at most one line per trading day), so each file is a
  small, bounded unit of work in one task; the files themselves are spread
  over all tasks. A small path -> (delivery, file) table, broadcast behind
  its counted size, tags each file with its delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_bounded, broadcast_limit_bytes
from .tables import RAW_SCHEMAS, Deliveries

# Folders listed at the same time when several deliveries are read.
LISTING_THREADS = 16


def _decoded(path_col) -> F.Column:
    """A file path as Spark reports it (URL-encoded), decoded to the file system's own form."""
    return F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))


def _direct_files(spark: SparkSession, folder: str) -> list:
    """File statuses directly inside `folder` (subfolders and hidden names are skipped).

    Spark cannot read a file whose name starts with `_` or `.`, so a price file named so is an error.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise RuntimeError(f"delivery folder does not exist or is not a folder: {folder}")
    files = [st for st in fs.listStatus(path) if st.isFile()]
    hidden = {st.getPath().getName() for st in files if st.getPath().getName().startswith((".", "_"))}
    if unreadable := sorted(name for name in hidden if name.lower().endswith(".csv")):
        raise RuntimeError(f"price files whose names start with _ or . cannot be read in {folder}: {unreadable}")
    return [st for st in files if st.getPath().getName() not in hidden]


def _lines(spark: SparkSession, price_paths: list[tuple]) -> DataFrame:
    """Numbered lines of the given (path, drop_id, file_name) price files, read in one scan."""
    if not price_paths:
        return spark.createDataFrame([], RAW_SCHEMAS["price_lines"])
    owners = spark.createDataFrame(price_paths, "path string, drop_id bigint, file_name string")
    owners = broadcast_if_bounded(owners, len(price_paths), 256, broadcast_limit_bytes(spark))
    text = spark.read.text([p for p, _, _ in price_paths], wholetext=True).select(
        _decoded(F.col("_metadata.file_path")).alias("path"), "value"
    )
    # A leading byte-order mark is encoding, not text. Blank lines are no lines of
    # the file: those before the header are cut off, so that the header has number 1.
    body = F.regexp_replace(F.regexp_replace("value", "^\ufeff", ""), r"\A(?:[ \t\r]*\n)+", "")
    exploded = text.join(owners, "path").select(
        "drop_id", "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    return exploded.select(
        "drop_id",
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    ).where(F.trim("line") != "")


def read_delivery_folders(spark: SparkSession, folders: Iterable[tuple]) -> Deliveries:
    """Delivery folders, given as (folder, drop_id, drop_date[, arrived_at]) tuples, as delivery tables.

    Each folder is listed once (metadata only, several folders at a time);
    the price files of all folders are then read in a single scan.
    """
    specs = [tuple(spec) + (None,) * (4 - len(spec)) for spec in folders]
    if not specs:
        raise RuntimeError("no delivery folder given")
    listing, price_paths = [], []
    # Folder listings are metadata calls; run them concurrently (thread pool on the driver).
    with ThreadPoolExecutor(max_workers=LISTING_THREADS) as pool:
        statuses = list(pool.map(lambda spec: _direct_files(spark, spec[0]), specs))
    for (folder, drop_id, _, _), folder_files in zip(specs, statuses):
        for st in folder_files:
            name = st.getPath().getName()
            modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
            listing.append((drop_id, name, st.getLen(), modified))
            if st.getLen() > 0 and name.lower().endswith(".csv"):
                price_paths.append((st.getPath().toString(), drop_id, name))
    return Deliveries(
        spark.createDataFrame([(d, day, f, at) for f, d, day, at in specs], RAW_SCHEMAS["deliveries"]),
        spark.createDataFrame(listing, RAW_SCHEMAS["price_files"]),
        _lines(spark, price_paths),
    )


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    drop_id: int,
    drop_date: dt.date,
    arrived_at: dt.datetime | None = None,
) -> Deliveries:
    """One delivery folder (any Hadoop file-system URI) as delivery tables."""
    return read_delivery_folders(spark, [(folder, drop_id, drop_date, arrived_at)])
