"""Silver loads: keys, strictness and merge rules that SQL cannot state."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlake.config import run_stamp_of
from matchlake.plans import silver
from matchlake.schemas import LEAGUE_MATCH_COLUMNS, MATCH_DETAIL_SCHEMA, PEOPLE_COLUMNS, SNAPSHOT_SCHEMA
from tests.conftest import rows_of


def tables(spark, root):
    return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in
            ["snapshots", "registry", "league_matches", "match_players", "leagues"]}


def test_league_matches_keep_keys_and_number_new_ones(spark, sf001):
    t = tables(spark, sf001)
    ts = run_stamp_of(t["snapshots"])
    out = silver.load_league_matches(t["snapshots"], t["league_matches"], t["registry"], ts,
                                     tempfile.mkdtemp(prefix="lm-")).table
    old = {r.match_id: (r.match_league_sk, r.created) for r in t["league_matches"].collect()}
    new = out.collect()
    assert len({r.match_id for r in new}) == len(new)
    mx = max(sk for sk, _ in old.values())
    fresh = sorted(r.match_league_sk for r in new if r.match_id not in old)
    assert fresh == list(range(mx + 1, mx + 1 + len(fresh)))
    for r in new:
        if r.match_id in old:
            assert (r.match_league_sk, r.created) == old[r.match_id]
        else:
            assert r.created == ts and r.modified == ts
    batch_ids = {r.match_id for r in silver.league_match_batch(
        silver.league_match_records(t["snapshots"], t["registry"]), ts).collect()}
    assert all(r.modified == ts for r in new if r.match_id in batch_ids)


def test_league_matches_reject_unknown_keys(spark):
    # A made-up listing with a key the schema lacks.
    body = json.dumps([{"match_id": 1, "leagueid": 2, "radiant_team_id": 3, "dire_team_id": 4, "series_id": 5,
                        "radiant_lineup": "5p"}])
    snaps = spark.createDataFrame([("league-matches/league-matches-2-2024_01_01_00_00_00.json", "league-matches", 2,
                                    dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 200, body)], SNAPSHOT_SCHEMA)
    registry = spark.createDataFrame([("matchfeed", "leagues", "leagueid", 2, True, dt.datetime(2024, 1, 1))],
                                     "source string, object string, id_column_name string, id_column_value bigint, "
                                     "is_active boolean, modified timestamp_ntz")
    empty = spark.createDataFrame([], silver.LEAGUE_MATCH_SCHEMA)
    out = tempfile.mkdtemp(prefix="lm-")
    with pytest.raises(ValueError, match="radiant_lineup"):
        silver.load_league_matches(snaps, empty, registry, dt.datetime(2024, 1, 2), out)
    assert not os.path.exists(f"{out}/league_matches")


def test_match_details_keys_are_one_to_n(spark, sf001):
    t = tables(spark, sf001)
    out = silver.load_match_details(t["snapshots"], spark.createDataFrame([], MATCH_DETAIL_SCHEMA), t["registry"],
                                    run_stamp_of(t["snapshots"]), tempfile.mkdtemp(prefix="md-")).table
    keys = sorted(r.match_details_sk for r in out.collect())
    assert keys == list(range(1, len(keys) + 1))
    assert out.where(F.col("skill") == "").count() == 0


def test_hero_roles_keys_are_one_to_n(spark, sf001):
    out = silver.load_hero_roles(spark.read.parquet(f"{sf001}/snapshots.parquet"),
                                 f"{tempfile.mkdtemp(prefix='hr-')}/hero_roles")
    keys = sorted(r.sk for r in out.collect())
    assert keys == list(range(1, len(keys) + 1))


def test_people_are_strict_and_flattened(spark, sf001):
    t = tables(spark, sf001)
    out = silver.load_people(t["snapshots"], t["registry"], run_stamp_of(t["snapshots"]),
                             tempfile.mkdtemp(prefix="pp-")).table
    assert out.columns == [c for c, _ in PEOPLE_COLUMNS] + ["created", "modified"]
    assert out.where("account_id is null").count() == 0
    assert out.select("account_id").distinct().count() == out.count()


def test_people_fail_on_unknown_key(spark):
    # A made-up profile document carrying an undeclared top-level key.
    body = json.dumps({"profile": {"account_id": 5, "personaname": "x"}, "mmr_estimate": {}, "surprise": 1})
    snaps = spark.createDataFrame([("players/players-5-2024_01_01_00_00_00.json", "players", 5,
                                    dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 200, body)], SNAPSHOT_SCHEMA)
    registry = spark.createDataFrame([("matchfeed", "player", "account_id", 5, True, dt.datetime(2024, 1, 1))],
                                     "source string, object string, id_column_name string, id_column_value bigint, "
                                     "is_active boolean, modified timestamp_ntz")
    with pytest.raises(ValueError, match="surprise"):
        silver.load_people(snaps, registry, dt.datetime(2024, 1, 2), tempfile.mkdtemp(prefix="pp-"))


def test_teams_take_the_newest_record(spark):
    def snap(path, stamp, teams):
        return (path, "leagues-team", int(path.split("-")[-2]), stamp, stamp, 200, json.dumps(teams))
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [snap("leagues-team/leagues-team-1-2024_01_01_00_00_00.json", t1, [{"team_id": 7, "name": "old"}]),
            snap("leagues-team/leagues-team-2-2024_02_01_00_00_00.json", t2,
                 [{"team_id": 7, "name": "first"}, {"team_id": 7, "name": "later"}])]
    snaps = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    registry = spark.createDataFrame([("x", "leagues", "leagueid", i, True, t1) for i in (1, 2)],
                                     "source string, object string, id_column_name string, id_column_value bigint, "
                                     "is_active boolean, modified timestamp_ntz")
    teams = spark.createDataFrame([(7, 1.5, 1, 1, 0, "stored", "T", None), (8, 2.0, 0, 0, 0, "other", "O", None)],
                                  silver.TEAM_SCHEMA)
    out = silver.load_teams(snaps, teams, registry, t2, tempfile.mkdtemp(prefix="tm-")).table
    got = {r.team_id: (r.name, r.rating) for r in out.collect()}
    assert got == {7: ("later", None), 8: ("other", 2.0)}


def test_match_players_replace_whole_matches(spark, sf001):
    t = tables(spark, sf001)
    ts = run_stamp_of(t["snapshots"])
    out = silver.load_match_players(t["snapshots"], t["match_players"], t["registry"], ts,
                                    tempfile.mkdtemp(prefix="mp-")).table
    reloaded = {r.match_id for r in silver.document_match_ids(
        silver.match_documents(t["snapshots"], t["registry"])).collect()}
    kept_old = t["match_players"].where(~F.col("match_id").isin(list(reloaded)))
    assert out.where(~F.col("match_id").isin(list(reloaded))).count() == kept_old.count()
    assert out.where(F.col("match_id").isin(list(reloaded))).where(F.col("modified") != F.lit(ts)).count() == 0
