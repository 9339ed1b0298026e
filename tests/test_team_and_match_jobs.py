"""Ratings, form, rosters, patterns and the star schema's refresh against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input
from matchlake.operators.releases import latest_release, publish, read_release
from matchlake.plans import crawl, gold, history, patterns, ratings, refresh, sketches, win_probability
from matchlake.schemas import SNAPSHOT_SCHEMA
from matchlake.streaming import overdue, snapshots
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(spark, root, name):
    return [r.asDict() for r in read_input(spark, root, name).collect()]


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def sides(matches):
    """``(match, start, team, opponent, won)`` of both sides of matches between different teams."""
    for m in matches:
        a, b, win = m["radiant_team_id"], m["dire_team_id"], m["radiant_win"]
        if a != b:
            yield m["match_id"], m["start_time"], a, b, win
            yield m["match_id"], m["start_time"], b, a, None if win is None else not win


def test_team_strength_solves_the_likelihood_equations(spark, root):
    games = [s for s in sides(table(spark, root, "league_matches")) if s[4] is not None]
    got = {r.team_id: r for r in ratings.run_team_strength(spark, root).collect()}
    assert set(got) == {s[2] for s in games}
    expected = {t: 2 * r.strength / (r.strength + 1) for t, r in got.items()}
    for _, _, team, other, _ in games:
        expected[team] += got[team].strength / (got[team].strength + got[other].strength)
    for team, r in got.items():
        assert r.n_games == sum(s[2] == team for s in games) and r.n_wins == sum(s[2] == team and s[4] for s in games)
        assert expected[team] == pytest.approx(r.n_wins + 1, rel=1e-5)


def test_team_form(spark, root, monkeypatch):
    by_team = defaultdict(list)
    for match, start, team, other, won in sides(table(spark, root, "league_matches")):
        if start is not None:
            by_team[team].append((start, match, other, won))
    want = []
    for team, games in by_team.items():
        games.sort(key=lambda g: g[:2])
        for start, match, other, _ in games:
            before = [g for g in games if g[0] < start]
            decided = [g for g in before if g[3] is not None]
            met = [g for g in decided if g[2] == other]
            want.append((match, team, other, len(before), start - before[-1][0] if before else None, len(decided[-10:]),
                         sum(g[3] for g in decided[-10:]), len(met), sum(g[3] for g in met)))
    assert sorted(tuple(r) for r in ratings.run_team_form(spark, root).collect()) == sorted(want)


def test_roster_at_match(spark, root):
    rosters = defaultdict(dict)
    for s in sorted(table(spark, root, "snapshots"), key=lambda s: s["path"], reverse=True):  # the smallest path comes last
        entries = parse(s["body"])
        if s["entity"] == "teams-players" and s["status"] == 200 and isinstance(entries, list):
            team, stamp = s["path"][:-5].split("-")[-2:]
            stamp = dt.datetime.strptime(stamp, "%Y_%m_%d_%H_%M_%S").replace(tzinfo=dt.timezone.utc).timestamp()
            rosters[int(team)][stamp] = {e["account_id"] for e in entries if e.get("is_current_team_member") is True} - {None}
    played = defaultdict(set)
    for p in table(spark, root, "match_players"):
        if p["isradiant"] is not None and p["account_id"] not in (None, 4294967295):
            played[p["match_id"], p["radiant_team_id"] if p["isradiant"] else p["dire_team_id"]].add(p["account_id"])
    want = set()
    for m in table(spark, root, "league_matches"):
        for team in {m["radiant_team_id"], m["dire_team_id"]} if m["start_time"] is not None else ():
            stamps = [s for s in rosters[team] if s <= m["start_time"]]
            members = rosters[team][max(stamps)] if stamps else set()
            players = played[m["match_id"], team]
            want |= {(m["match_id"], team, a, a in members if stamps else None, a in players) for a in members | players}
    got = [tuple(r) for r in history.run_roster_at_match(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def late_documents(rows):
    listed, arrived = {}, {}
    for s in rows:
        doc = parse(s["body"]) if s["status"] == 200 else None
        if s["entity"] == "league-matches" and isinstance(doc, (list, dict)):
            for i in {r.get("match_id") for r in (doc if isinstance(doc, list) else [doc])} - {None}:
                listed[i] = min(listed.get(i, s["landed_at"]), s["landed_at"])
        if s["entity"] == "matches" and isinstance(doc, dict):
            i = int(s["path"].split("-")[-2])
            arrived[i] = min(arrived.get(i, s["landed_at"]), s["landed_at"])
    clock, week = max(s["landed_at"] for s in rows), dt.timedelta(7)
    return sorted((i, t, t + week) for i, t in listed.items() if t + week < clock and not arrived.get(i, clock) <= t + week)


def test_overdue_documents_in_one_batch_or_many(spark, root, tmp_path):
    rows = table(spark, root, "snapshots")
    want = late_documents(rows)
    assert want and rows_of(overdue.run_overdue_documents(spark, root)) == sorted(want, key=repr)
    rows.sort(key=lambda s: s["landed_at"])
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    cuts = [0, len(rows) // 5, len(rows) // 2, len(rows) * 3 // 4, len(rows)]
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):  # the stream stops and starts again for each file
        part = spark.createDataFrame([tuple(s[f] for f in SNAPSHOT_SCHEMA.fieldNames()) for s in rows[a:b]], SNAPSHOT_SCHEMA)
        part.toPandas().to_parquet(source / f"{number}.parquet", coerce_timestamps="us")
        snapshots.run_stream(overdue.stream_overdue_documents(spark, str(source), out, str(tmp_path / "checkpoint")))
    assert rows_of(overdue.overdue_documents(spark, out)) == sorted(want, key=repr)


def test_star_schema_is_published_whole_or_not_at_all(spark, sf0001):
    place = new_workspace(spark, "test_release")
    tables = {t: read_input(spark, sf0001, t) for t in refresh.CURRENT_TABLES}
    snaps = read_input(spark, sf0001, "snapshots")
    run = dt.datetime(2026, 1, 1)
    refresh.refresh_star_schema(spark, snaps, tables, run, place, f"{place}/1")
    first = latest_release(spark, place)
    plays, matches = read_release(spark, place, "match_players"), read_release(spark, place, "league_matches")
    want = gold.play_batch(plays, matches, tables["date_dimension"])
    assert rows_of(read_release(spark, place, "play_fact")) == rows_of(want)
    activity = refresh.tier_activity(want, matches, read_release(spark, place, "leagues")).collect()
    assert sum(r.n_plays for r in activity) == want.count() and len({r[:2] for r in activity}) == len(activity)
    # A made-up listing with a key that the table lacks: the load of league matches fails.
    active = tables["registry"].where("object = 'leagues' and source = 'matchfeed' and is_active").first()["id_column_value"]
    stamp = dt.datetime(2027, 1, 1)
    bad = (f"league-matches/league-matches-{active}-2027_01_01_00_00_00.json", "league-matches", active, stamp, stamp, 200, '[{"new_key": 1}]')
    with pytest.raises(ValueError, match="new_key"):
        refresh.refresh_star_schema(spark, snaps.unionByName(spark.createDataFrame([bad], SNAPSHOT_SCHEMA)), tables, run, place, f"{place}/2")
    assert latest_release(spark, place) == first
    publish(spark, place, "later")
    assert latest_release(spark, place) == "later"


def test_facts_after_a_calendar_extension_equal_those_with_a_full_calendar(spark, root):
    dates, matches, plays = (read_input(spark, root, t) for t in ("date_dimension", "league_matches", "match_players"))
    place = new_workspace(spark, "test_calendar")
    gold.load_series_fact(spark, matches, dates, f"{place}/none", f"{place}/series")
    gold.load_play_fact(spark, plays, matches, dates, f"{place}/none", f"{place}/plays")
    report = refresh.extend_calendar(spark, dates, matches, plays, f"{place}/series", f"{place}/plays", f"{place}/next").collect()
    calendar = spark.read.parquet(f"{place}/next/date_dimension")
    days = [r.date for r in calendar.orderBy("date").collect()]
    assert days == [days[0] + dt.timedelta(i) for i in range(len(days))] and len(days) > dates.count()
    series, played = gold.series_fact(matches, calendar), gold.play_batch(plays, matches, calendar)
    assert rows_of(spark.read.parquet(f"{place}/next/series_fact")) == rows_of(series)
    assert rows_of(spark.read.parquet(f"{place}/next/play_fact")) == rows_of(played)
    assert sum(r.n_play_rows for r in report) == played.where("date_key is not null").count()
    assert sum(r.n_series_rows for r in report) == series.where("date_key is not null").count()


def test_draft_combinations_equal_a_count_of_all_subsets(spark, root):
    drafted = defaultdict(set)
    for p in table(spark, root, "match_players"):
        if p["isradiant"] is not None and p["hero_id"] is not None:
            drafted[p["match_id"], p["isradiant"]].add(p["hero_id"])
    wins = {m["match_id"]: m["radiant_win"] for m in table(spark, root, "league_matches")}
    held, decided, won = Counter(), Counter(), Counter()
    for (match, radiant), heroes in drafted.items():
        for n in range(2, len(heroes) + 1):
            for combination in combinations(sorted(heroes), n):
                held[combination] += 1
                decided[combination] += wins.get(match) is not None
                won[combination] += wins.get(match) is not None and wins[match] == radiant
    want = sorted((",".join(map(str, c)), n, decided[c], won[c]) for c, n in held.items() if 1000 * n >= len(drafted))
    assert sorted(tuple(r) for r in patterns.run_draft_combinations(spark, root).collect()) == want


def match_document(number, fields, day=1):
    stamp = dt.datetime(2024, 1, day)
    return f"matches/matches-{number}-2024_01_{day:02d}_00_00_00.json", "matches", number, stamp, stamp, 200, json.dumps(fields)


def test_objective_sequences_equal_a_count_of_all_subsequences(spark):
    pick = random.Random(5)
    rows, held, decided, won = [], Counter(), Counter(), Counter()
    for i in range(60):  # made-up matches
        events = [{"time": pick.choice([1, 2, 3, 4, None]), "type": pick.choice(["boss", "Gate", None]), "team": pick.choice([2, 3])} for _ in range(i % 9)]
        win = pick.choice([True, False, None])
        rows.append(match_document(i, {"objectives": events or None, "radiant_win": win}, 2))
        rows.append(match_document(i, {"objectives": [{"time": 1, "type": "old", "team": 2}] * 2}))
        names = [f"{e['type']}:{e['team']}" for e in sorted((e for e in events if e["time"] and e["type"]), key=lambda e: e["time"])]
        held["any"] += bool(names)
        for sequence in {" > ".join(c) for n in range(2, len(names) + 1) for c in combinations(names, n)}:
            held[sequence] += 1
            decided[sequence] += win is not None
            won[sequence] += win is True
    total = held.pop("any")
    want = sorted((q, n, decided[q], won[q]) for q, n in held.items() if 20 * n >= total)
    got = patterns.objective_sequences(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    assert len(want) > 20 and sorted(tuple(r) for r in got.collect()) == want


def test_duplicate_teams_equal_all_pairs(spark):
    pick = random.Random(3)
    names = ["".join(pick.choice("abc é") for _ in range(pick.randint(0, 9))) for _ in range(150)]
    names += ["Team Red ", " team  RED", "team red!", None, "", "ab", "AB", " "]  # made-up names
    teams = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "team_id long, name string")
    rosters = spark.createDataFrame([(i, a) for i in range(len(names)) for a in {i % 7, i % 5, 50}], "team_id long, account_id long")
    plain = {i: " ".join((n or "").lower().split()) for i, n in enumerate(names)}
    pieces = {i: {n[k : k + 3] for k in range(max(len(n) - 2, 1))} for i, n in plain.items() if n}
    want = []
    for a, b in combinations(sorted(pieces), 2):
        shared, union = len(pieces[a] & pieces[b]), len(pieces[a] | pieces[b])
        if 10 * shared >= 6 * union:
            want.append((a, b, shared / union, len({a % 7, a % 5, 50} & {b % 7, b % 5, 50})))
    assert len(want) > 5 and sorted(tuple(r) for r in patterns.duplicate_teams(teams, rosters).collect()) == want


def test_win_probability_equals_a_fit_of_each_minute(spark):
    pick = random.Random(11)
    games, rows = [], []
    for i in range(200):  # made-up matches; the side ahead wins more often, at minute 2 always
        leads = [0, pick.randint(-9000, 9000), pick.randint(-9000, 9000), pick.choice([None, "5", 700])][: pick.randint(1, 4)]
        won = leads[2] > 0 if len(leads) > 2 else pick.random() < 0.6
        start = dt.datetime(2024 + (i % 4 == 0), 1, 1, tzinfo=dt.timezone.utc).timestamp()
        games.append((leads, won, start))
        rows.append(match_document(i, {"radiant_gold_adv": leads, "radiant_win": won, "start_time": int(start)}))
    rows += [match_document(900, {"radiant_gold_adv": [1], "radiant_win": "true", "start_time": 5}), match_document(901, {"radiant_gold_adv": None, "radiant_win": True})]
    got = {r.minute: r for r in win_probability.win_probability(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()}
    assert set(got) == {0, 1, 2, 3}
    for minute, r in got.items():
        data = [(g[0][minute] / 1000, g[1], g[2]) for g in games if len(g[0]) > minute and isinstance(g[0][minute], int)]
        x, y = (np.array([d[k] for d in data if d[2] < 1735689600], float) for k in (0, 1))
        line, design = np.zeros(2), np.stack([np.ones_like(x), x], 1)
        for _ in range(200):
            p = 1 / (1 + np.exp(-design @ line))
            line += 0.5 * np.linalg.solve((design.T * (p * (1 - p))) @ design + np.eye(2), design.T @ (y - p) - line)
        chance = [1 / (1 + math.exp(-line @ (1, lead))) for lead in (-5, 0, 5)]
        assert (r.chance_behind, r.chance_even, r.chance_ahead) == pytest.approx(chance, abs=1e-6)
        later = [math.log1p(math.exp(-(line @ (1, d[0])) * (1 if d[1] else -1))) for d in data if d[2] >= 1735689600]
        assert (r.n_fit, r.n_test) == (len(x), len(later))
        assert r.log_loss == pytest.approx(sum(later) / len(later), abs=1e-6)


def test_monthly_players_from_stored_sketches(spark, root):
    matches = {m["match_id"]: m for m in table(spark, root, "league_matches")}
    exact = defaultdict(set)
    for p in table(spark, root, "match_players"):
        if p["account_id"] is not None and p["match_id"] in matches:
            m = matches[p["match_id"]]
            start = m["start_time"] and dt.datetime.fromtimestamp(m["start_time"], dt.timezone.utc)
            exact[m["leagueid"], start and start.year * 100 + start.month].add(p["account_id"])
    got = {(r.leagueid, r.month): r.n_players for r in sketches.run_monthly_players(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


CRAWLED = ["registry", "leagues", "teams", "rosters", "people", "league_matches", "match_players", "date_dimension"]


def test_crawl_needs_all_endpoints_and_follows_new_ids(spark, sf0001):
    tables = {t: read_input(spark, sf0001, t) for t in CRAWLED}
    endpoints, run = read_input(spark, sf0001, "endpoints"), dt.datetime(2026, 2, 1)
    asked = []
    with pytest.raises(ValueError, match="endpoint 7"):
        crawl.crawl_and_load(spark, endpoints.where("config_id <> 7"), tables, asked.append, run, new_workspace(spark, "test_crawl"))
    assert not asked

    def fetch(requests):
        """A made-up API: one new league, whose match list has one new match; two empty lists; nothing else."""
        asked.append({r["entity_id"] for r in requests.collect()})
        entity, i = F.col("entity"), F.col("entity_id")
        match = '[{"match_id": 5, "leagueid": 77, "radiant_team_id": 1, "dire_team_id": 2, "series_id": 3}]'
        body = (F.when(entity == "leagues", '[{"leagueid": 77, "name": "New Cup"}]').when(entity == "heroes", "[]")
                .when((entity == "league-matches") & (i == 77), match))
        return requests.select("*", F.when(body.isNull(), 404).otherwise(200).alias("status"), body.alias("body"),
                               F.lit(run).cast("timestamp_ntz").alias("fetched_at"))

    place = new_workspace(spark, "test_crawl")
    report = {r.entity: tuple(r)[1:] for r in crawl.crawl_and_load(spark, endpoints, tables, fetch, run, place).collect()}
    assert report["leagues"] == (1, 1, tables["leagues"].join(tables["registry"].where("object = 'leagues' and source = 'matchfeed'"),
                                 F.col("leagueid") == F.col("id_column_value"), "left_anti").count() + 1, tables["leagues"].count() + 1)
    assert report["heroes"] == (1, 1, 0, 0) and report["players"][1] == 0 and report["league-matches"][1] == 1
    assert report["league-matches"][3] == tables["league_matches"].count() + 1
    assert 77 in asked[5] and 5 in asked[6]
