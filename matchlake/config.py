"""Session-level settings shared by the jobs: scratch space, run stamps, table paths."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Session settings the jobs are planned for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured under the threshold), splits
# skewed join partitions and coalesces small ones; times are UTC wall clock.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``) or the context. Only a local-mode
    session without one gets a fresh private folder; a cluster must name a shared one.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="matchlake-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``.

    Each run gets its own folder, so a rerun never overwrites a table a plan still reads.
    """
    return f"{checkpoint_root(spark)}/matchlake/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and scan it back.

    Cuts the lineage: the batch is computed once, later steps (validation, merge,
    write) read the staged copy, and a lost executor re-reads files instead of
    recomputing the plan. Parquet keeps column pruning for the readers; zstd packs
    response bodies, most of what jobs stage, into much less than the default.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/matchlake/stage/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def run_stamp_of(snapshots: DataFrame) -> _dt.datetime:
    """A reproducible run time for a load: the latest arrival in bronze.

    Loads stamp ``created``/``modified`` with it, so running again over the same
    bronze gives the same table.
    """
    row = snapshots.agg(F.max("landed_at").alias("ts")).first()
    ts = row["ts"] if row is not None else None
    return ts if ts is not None else _dt.datetime(1970, 1, 1)
