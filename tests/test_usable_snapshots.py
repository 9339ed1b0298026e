"""Choosing usable snapshots, the roster history and loads on usable snapshots only."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from matchlake.functions.json import is_json
from matchlake.operators.records import parses_as
from matchlake.operators.snapshots import keep_active_snapshots, latest_per_entity
from matchlake.plans import analytics, history, silver
from matchlake.schemas import REGISTRY_SCHEMA, SNAPSHOT_SCHEMA
from tests.conftest import assert_same_rows


def snapshot(entity, id, day, body):
    stamp = dt.datetime(2024, 1, day)
    return (f"{entity}/{entity}-{id}-2024_01_{day:02d}_00_00_00.json", entity, id, stamp, stamp, 200, body)


def test_json_must_be_one_whole_value(spark):
    texts = {'{"a":1}': True, ' [1, {"b": []}]\n': True, "3": True, '{"a":1,"a":2}': True, '{"a":1} junk': False,
             '{"a":1': False, "1,2": False, "1],[2": False, '{"a":1}{"b":2}': False, "": False, "{'a':1}": False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in got.collect()} == texts


def test_truncated_newest_falls_back_to_the_older_one(spark):
    # Made-up rosters; the newest of team 1 is cut off, team 3 has none that is whole.
    rows = [snapshot("teams-players", 1, 1, "[1]"), snapshot("teams-players", 1, 2, "[2]"),
            snapshot("teams-players", 1, 3, "[3"), snapshot("teams-players", 2, 1, "[4]"),
            snapshot("teams-players", 2, 1, "[4]"), snapshot("teams-players", 3, 1, "[5")]
    got = silver.newest_active(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), "teams-players", None)
    assert sorted((r.entity_id, r.body) for r in got.collect()) == [(1, "[2]"), (2, "[4]")]


def test_choosing_documents_joins_no_bodies(spark):
    rows = spark.createDataFrame([snapshot("matches", 1, 1, "{}")], SNAPSHOT_SCHEMA)
    newest = latest_per_entity(silver.named_files(rows, "matches").where(parses_as(F.col("body"), "{")))
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("WindowGroupLimit") == 2


def test_only_object_profiles_compete(spark):
    rows = [snapshot("players", 1, 1, '{"account_id": 1}'), snapshot("players", 1, 2, "[]")]
    registry = spark.createDataFrame([("matchfeed", "player", "account_id", 1, True, None)], REGISTRY_SCHEMA)
    assert silver.people_records(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), registry).count() == 1


def test_roster_history_has_one_row_per_unbroken_run(spark):
    def roster(day, *ids):
        return snapshot("teams-players", 1, day, json.dumps(
            [{"account_id": i, "is_current_team_member": True} for i in ids]
            + [{"account_id": 99, "is_current_team_member": None}, {"account_id": 98, "is_current_team_member": "true"}]))
    rows = [roster(1, 7, 8), roster(2, 7), roster(2, 7), roster(4, 8, 7), snapshot("teams-players", 1, 3, "[{"),
            snapshot("teams-players", 1, 5, "[]"), roster(6, 8, None)]
    got = history.roster_history(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()
    days = sorted((r.account_id, r.member_from.day, r.last_seen.day, r.gone_by and r.gone_by.day) for r in got)
    assert days == [(7, 1, 4, 5), (8, 1, 1, 2), (8, 4, 4, 5), (8, 6, 6, None)]


def test_people_merge_keeps_created_and_other_accounts(spark, sf001):
    before = {r.account_id: r for r in spark.read.parquet(f"{sf001}/people.parquet").collect()}
    stamp = dt.datetime(2026, 2, 1)
    after = {r.account_id: r for r in silver.run_load_people_merge(spark, sf001).collect()}
    assert set(before) <= set(after)
    for key, row in after.items():
        if key in before:
            assert row.created == before[key].created
            assert row.modified == stamp or row == before[key]
        else:
            assert row.created == row.modified == stamp


def test_league_standings(spark, sf001):
    assert_same_rows(analytics.run_league_standings(spark, sf001), sf001, analytics.LEAGUE_STANDINGS_SQL)


def test_active_documents_are_shuffled_once(spark):
    files = silver.named_files(spark.createDataFrame([snapshot("matches", i, 1, "{}") for i in (1, 2)], SNAPSHOT_SCHEMA), "matches")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_active_snapshots(latest_per_entity(files, ("entity_id",)), spark.range(2, 9), number="entity_id")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(entity_id") == 2  # the documents and the ids
        assert [r.entity_id for r in kept.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
