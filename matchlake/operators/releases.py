"""Several tables published together: readers see all of a release or nothing of it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published release under ``root``, if there is one."""
    try:
        row = spark.read.parquet(f"{root}/_published").agg(F.max(F.struct("number", "folder")).alias("last")).first()
    except AnalysisException:  # nothing published yet
        return None
    return row["last"]["folder"] if row["last"] else None


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make the tables in ``folder`` the current release of ``root``.

    All tables must be complete; this adds one row to the list of releases, which is what readers go by. A job that
    fails before it leaves the earlier release in place. One job publishes at a time.
    """
    number = spark.range(1).select(F.lit(0).cast("long").alias("number"))
    if latest_release(spark, root):
        number = spark.read.parquet(f"{root}/_published").agg((F.max("number") + 1).alias("number"))
    number.withColumn("folder", F.lit(folder)).coalesce(1).write.mode("append").parquet(f"{root}/_published")


def read_release(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the current release."""
    folder = latest_release(spark, root)
    if folder is None:
        raise ValueError(f"nothing is published under {root}")
    return spark.read.parquet(f"{folder}/{table}")
