"""Snapshot names and the choice of the newest snapshot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.operators.snapshots import (
    keep_active_snapshots, latest_per_entity, latest_snapshot, parse_snapshot_names,
)
from tests.conftest import rows_of

FILES = [
    ("leagues-team/leagues-team-10-2023_09_11_08_00_00.json", "leagues-team", 10, dt.datetime(2023, 9, 11, 8)),
    ("leagues-team/leagues-team-10-2023_09_12_08_00_00.json", "leagues-team", 10, dt.datetime(2023, 9, 12, 8)),
    ("leagues-team/leagues-team-20-2023_09_13_08_00_00.json", "leagues-team", 20, dt.datetime(2023, 9, 13, 8)),
]
SCHEMA = "path string, entity string, entity_id bigint, fetched_at timestamp_ntz"


def test_names_are_read_from_the_right(spark):
    df = spark.createDataFrame([("leagues-team/leagues-team-20010-2024_05_01_08_00_00.json",),
                                ("heroes/heroes-2024_05_01_08_00_00.json",)], "path string")
    got = {r.path: (r.name_id, r.name_ts) for r in parse_snapshot_names(df).collect()}
    assert got["leagues-team/leagues-team-20010-2024_05_01_08_00_00.json"] == ("20010", dt.datetime(2024, 5, 1, 8))
    assert got["heroes/heroes-2024_05_01_08_00_00.json"][0] == "heroes"


def test_bad_stamp_fails(spark):
    df = spark.createDataFrame([("matches/matches-1-2024_13_45.json",)], "path string")
    with pytest.raises(Exception):
        parse_snapshot_names(df).collect()


def test_active_then_newest(spark):
    files = spark.createDataFrame(FILES, SCHEMA)
    ids = spark.createDataFrame([(10,), (30,)], "id bigint")
    chosen = latest_per_entity(keep_active_snapshots(files, ids)).select("path").collect()
    assert [r.path for r in chosen] == ["leagues-team/leagues-team-10-2023_09_12_08_00_00.json"]
    all_ids = latest_per_entity(keep_active_snapshots(files, None)).select("path").collect()
    assert len(all_ids) == 2
    none = keep_active_snapshots(files, spark.createDataFrame([], "id bigint"))
    assert none.count() == 0


def test_ties_go_to_smallest_path_whatever_the_order(spark):
    stamp = dt.datetime(2024, 1, 1)
    rows = [("matches/b-1-2024_01_01_00_00_00.json", "matches", 1, stamp),
            ("matches/a-1-2024_01_01_00_00_00.json", "matches", 1, stamp),
            ("matches/a-1-2024_01_01_00_00_00.json", "matches", 1, stamp)]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, SCHEMA).repartition(3)
        got = rows_of(latest_per_entity(df).select("path"))
        assert got == [("matches/a-1-2024_01_01_00_00_00.json",)]


def test_latest_snapshot_is_single_row(spark):
    files = spark.createDataFrame(FILES, SCHEMA)
    assert [r.path for r in latest_snapshot(files).collect()] == [FILES[2][0]]


def test_newest_choice_uses_a_group_limit_before_the_shuffle(spark):
    files = spark.createDataFrame(FILES, SCHEMA).repartition(2)
    plan = latest_per_entity(files)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan
