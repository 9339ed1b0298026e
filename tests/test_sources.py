"""Readers: declared-schema tables, file-per-response bronze, and the bronze split."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchlake.plans.bronze import split_bronze
from matchlake.schemas import ROSTER_SCHEMA
from matchlake.sources.files import list_snapshot_files, read_snapshot_files
from matchlake.sources.tables import read_table


def test_missing_table_reads_empty_with_schema(spark, tmp_path):
    df = read_table(spark, str(tmp_path / "not_there"), ROSTER_SCHEMA)
    assert df.count() == 0 and df.schema == ROSTER_SCHEMA


def test_existing_table_keeps_declared_order_and_types(spark, sf001):
    df = read_table(spark, f"{sf001}/rosters.parquet", ROSTER_SCHEMA)
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in ROSTER_SCHEMA.fields]
    assert df.count() == spark.read.parquet(f"{sf001}/rosters.parquet").count()


def test_files_are_read_whole_and_unparsed(spark, tmp_path):
    # Made-up responses; the second is deliberately truncated JSON.
    files = {
        "heroes/heroes-2024_01_02_03_04_05.json": '[\n  {"id": 1, "name": "Ünï"}\n]\n',
        "matches/matches-77-2024_01_02_03_04_05.json": '{"match_id": 77, "players": [',
    }
    for rel, text in files.items():
        os.makedirs(tmp_path / os.path.dirname(rel), exist_ok=True)
        (tmp_path / rel).write_text(text, encoding="utf-8")
    got = {r.path: (r.name_id, r.body) for r in read_snapshot_files(spark, str(tmp_path)).collect()}
    assert got == {"heroes/heroes-2024_01_02_03_04_05.json": ("heroes", files["heroes/heroes-2024_01_02_03_04_05.json"]),
                   "matches/matches-77-2024_01_02_03_04_05.json": ("77", files["matches/matches-77-2024_01_02_03_04_05.json"])}
    assert sorted(r.path for r in list_snapshot_files(spark, str(tmp_path)).collect()) == sorted(files)


def test_split_bronze_reasons_and_good_rows(spark):
    # Made-up bronze rows covering each reason a row cannot be loaded.
    rows = [("a/a-1-2024_01_01_00_00_00.json", 200, "[1]"), ("a/a-2-2024_01_01_00_00_00.json", 500, "[1]"),
            ("a/a-3-2024_01_01_00_00_00.json", 200, ""), ("a/a-4-2024_01_01_00_00_00.json", 200, "{oops"),
            ("a/a-5-2024_01_01_00_00_00.json", 200, "5"), ("a/a-6-2024_01_01_00_00_00.json", 200, None),
            ("a/a-7-2024_01_01_00_00_00.json", 200, ' {"x": 1} ')]
    df = spark.createDataFrame(rows, "path string, status int, body string").withColumn(
        "entity", F.lit("a")).withColumn("entity_id", F.lit(1).cast("bigint"))
    good, bad = split_bronze(df)
    assert sorted(r.path[4] for r in good.collect()) == ["1", "7"]
    assert {r.path[4]: r.reason for r in bad.collect()} == {
        "2": "status", "3": "empty", "4": "unparsable", "5": "root", "6": "empty"}


def test_staged_and_landed_bodies_are_packed_with_zstd(spark, tmp_path):
    import datetime as dt

    from matchlake.config import stage
    from matchlake.plans.ingest import land_snapshots

    # A made-up response.
    rows = [("matches", 1, "u", 200, "{}", dt.datetime(2024, 1, 1))]
    responses = stage(spark.createDataFrame(rows, "entity string, entity_id bigint, url string, status int, body string, fetched_at timestamp_ntz"))
    landed = land_snapshots(responses, str(tmp_path / "bronze"))
    assert landed.count() == 1
    assert all(".zstd." in f for f in [*responses.inputFiles(), *landed.inputFiles()])
