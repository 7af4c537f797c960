"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir; on one machine a temporary folder if that is not set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"file://{tempfile.gettempdir()}"


def saved(rows: DataFrame) -> DataFrame:
    """The rows written as Parquet to shared storage and read back.

    Later steps read the written table instead of computing the rows again, also
    after an executor is lost.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/tickerlake-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
