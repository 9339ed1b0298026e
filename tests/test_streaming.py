"""Streaming jobs: any batch boundaries and a restart give the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlake.plans.bronze import run_latest_per_entity
from matchlake.plans.silver import load_match_details, run_stamp_of
from matchlake.schemas import MATCH_DETAIL_SCHEMA
from matchlake.streaming.snapshots import (
    current_latest, current_match_details, run_stream, stream_latest_snapshots, stream_match_details,
)
from tests.conftest import rows_of


def split_by_arrival(spark, root, folder, parts):
    """Write the snapshots as ``parts`` files in arrival order (oldest landing first)."""
    snaps = spark.read.parquet(f"{root}/snapshots.parquet")
    ordered = snaps.withColumn("_bucket", F.ntile(parts).over(Window.orderBy("landed_at", "path")))
    for b in range(1, parts + 1):
        ordered.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(f"{folder}/part-{b:03d}")


def test_latest_stream_in_small_batches_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    split_by_arrival(spark, sf0001, f"{work}/src", 5)
    for b in range(1, 6):
        spark.read.parquet(f"{work}/src/part-{b:03d}").write.mode("append").parquet(f"{work}/flat")
    run_stream(stream_latest_snapshots(spark, f"{work}/flat", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1))
    want = rows_of(run_latest_per_entity(spark, sf0001))
    assert rows_of(current_latest(spark, f"{work}/out")) == want
    assert spark.read.parquet(f"{work}/out/changes").select("batch").distinct().count() > 1


def test_latest_stream_resumes_from_checkpoint(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    split_by_arrival(spark, sf0001, f"{work}/staging", 3)
    src = f"{work}/src"
    spark.read.parquet(f"{work}/staging/part-001").write.mode("append").parquet(src)
    run_stream(stream_latest_snapshots(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1))
    for b in (2, 3):
        spark.read.parquet(f"{work}/staging/part-{b:03d}").write.mode("append").parquet(src)
    run_stream(stream_latest_snapshots(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1))
    want = rows_of(run_latest_per_entity(spark, sf0001))
    assert rows_of(current_latest(spark, f"{work}/out")) == want


@pytest.mark.parametrize("compact_after", [2, 50])
def test_match_details_stream_equals_batch_load(spark, sf0001, compact_after):
    work = tempfile.mkdtemp(prefix="stream-")
    split_by_arrival(spark, sf0001, f"{work}/staging", 3)
    for b in range(1, 4):
        spark.read.parquet(f"{work}/staging/part-{b:03d}").write.mode("append").parquet(f"{work}/src")
    registry = spark.read.parquet(f"{sf0001}/registry.parquet")
    snaps = spark.read.parquet(f"{sf0001}/snapshots.parquet")
    run_stream(stream_match_details(spark, f"{work}/src", registry, f"{work}/out", f"{work}/ckpt",
                                    max_files_per_trigger=1, compact_after=compact_after))
    streamed = current_match_details(spark, f"{work}/out")
    batch = load_match_details(snaps, spark.createDataFrame([], MATCH_DETAIL_SCHEMA), registry, run_stamp_of(snaps),
                               f"{work}/batch").table
    cols = [c for c in batch.columns if c not in ("match_details_sk", "created", "modified")]
    assert rows_of(streamed.select(*cols)) == rows_of(batch.select(*cols))
    keys = [r.match_details_sk for r in streamed.collect()]
    assert len(set(keys)) == len(keys) and min(keys) >= 1
    written = spark.read.parquet(f"{work}/out/changes").groupBy("match_id").agg(
        F.count("*").alias("n"), F.count_distinct("_fetched_at", "_path").alias("documents"), F.count_distinct("match_details_sk").alias("keys"))
    assert written.where("n > documents or keys > 1").isEmpty()  # a batch writes what it changes, under the key given once
