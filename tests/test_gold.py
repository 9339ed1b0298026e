"""Gold facts: hand-worked series and play cases, reruns, and agreement with a plain-Python model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchlake.operators.matches import date_dimension, series_best_of, unpivot_sides, utc_day, win_loss_tally
from matchlake.plans import gold
from matchlake.schemas import LEAGUE_MATCH_SCHEMA, PLAY_FACT_SCHEMA, SERIES_FACT_SCHEMA

from tests.conftest import rows_of

# Hand-worked matches: (match_id, series_id, series_type, leagueid, radiant, dire, radiant_win, start_time).
SERIES_MATCHES = [
    (1, 100, 1, 10, 1, 2, True, 1694426400),
    (2, 100, 1, 10, 2, 1, True, 1694433600),
    (3, 100, 1, 10, 1, 2, True, 1694440800),
    (4, 200, 1, 10, 3, 4, True, 1694473200),
    (5, 200, 1, 10, 3, 4, False, 1694476800),
    (6, 300, 0, 99, 1, 3, True, 1694512800),
    (7, 400, 2, 10, 1, 4, None, 1694516400),
    (8, 400, 2, 10, 4, 1, None, 1694520000),
    (9, 500, 1, 10, 2, 3, True, 1694599200),
    (10, 500, 1, 10, 2, 3, None, 1694602800),
    (11, 600, 1, 10, 1, 2, True, 1694394000),
    (12, 600, 1, 10, 1, 2, True, 1694397600),
    (13, 600, 2, 10, 1, 2, True, 1694401200),
    (14, 600, 2, 10, 1, 2, True, 1694404800),
]

EXPECTED_SERIES_FACT = [
    (100, 1, 20230911, 0, 2, 1), (100, 2, 20230911, 0, 1, 2),
    (200, 3, 20230911, 0, 1, 1), (200, 3, 20230912, 0, 1, 1),
    (200, 4, 20230911, 0, 1, 1), (200, 4, 20230912, 0, 1, 1),
    (400, 1, 20230912, 0, None, None), (400, 4, 20230912, 0, None, None),
    (500, 2, None, 0, 1, 0), (500, 3, None, 0, 0, 1),
    (600, 1, 20230911, 0, 8, 0), (600, 2, 20230911, 0, 0, 8),
]


def matches_df(spark, rows=SERIES_MATCHES):
    names = ["match_id", "series_id", "series_type", "leagueid", "radiant_team_id", "dire_team_id",
             "radiant_win", "start_time"]
    base = spark.createDataFrame(rows, "match_id bigint, series_id bigint, series_type int, leagueid bigint, "
                                       "radiant_team_id bigint, dire_team_id bigint, radiant_win boolean, start_time bigint")
    full = base
    for f in LEAGUE_MATCH_SCHEMA.fields:
        if f.name not in names:
            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    return full.select(*LEAGUE_MATCH_SCHEMA.fieldNames())


def calendar(spark):
    return date_dimension(spark, "2023-09-11", "2023-09-12")


def test_series_fact_hand_worked(spark):
    got = rows_of(gold.series_fact(matches_df(spark), calendar(spark)))
    assert got == sorted(EXPECTED_SERIES_FACT, key=repr)


def test_series_fact_rerun_leaves_same_table(spark):
    batch = gold.series_fact(matches_df(spark), calendar(spark))
    empty = spark.createDataFrame([], SERIES_FACT_SCHEMA)
    once = gold.merge_series_fact(empty, batch)
    twice = gold.merge_series_fact(once.cache(), batch)
    assert rows_of(twice) == rows_of(once) == sorted(EXPECTED_SERIES_FACT, key=repr)


def test_league_series_hand_worked(spark):
    leagues = spark.createDataFrame([(10, "Cup", "top")], "leagueid bigint, name string, tier string")
    got = rows_of(gold.league_series(matches_df(spark), leagues))
    assert len(got) == 7
    assert (300, None, None, 0) in got
    assert (600, "Cup", "top", 1) in got and (600, "Cup", "top", 2) in got


PLAYS = [
    # match_id, pos, account_id, hero_id, isradiant, radiant_team_id, dire_team_id
    (1, 0, 11, 5, True, 1, 2),
    (2, 5, 11, 6, False, 2, 1),
    (9, 3, 13, 7, None, 2, 3),
    (77, 1, 14, 8, True, 5, 6),
    (1, 7, None, 9, False, 1, 2),
]


def plays_df(spark, rows=PLAYS):
    df = spark.createDataFrame(rows, "match_id bigint, pos int, account_id bigint, hero_id int, isradiant boolean, "
                                     "radiant_team_id bigint, dire_team_id bigint")
    for c in ["hero_damage", "deaths", "gold_per_min", "xp_per_min", "kills", "assists", "win", "lose",
              "last_hits", "denies"]:
        df = df.withColumn(c, F.lit(1))
    return df.withColumn("created", F.lit(None).cast("timestamp_ntz")).withColumn("modified", F.lit(None).cast("timestamp_ntz"))


def test_play_fact_hand_worked(spark):
    batch = gold.play_batch(plays_df(spark), matches_df(spark), calendar(spark))
    got = {(r.account_id, r.match_id): (r.team_id, r.map_id, r.date_key) for r in batch.collect()}
    assert got[(11, 1)] == (1, 1, 20230911)
    assert got[(11, 2)] == (1, 2, 20230911)
    assert got[(13, 9)] == (None, None, None)
    assert got[(14, 77)] == (5, 1, None)
    assert got[(None, 1)] == (2, 2, 20230911)


def test_play_fact_keeps_highest_pos_and_null_accounts(spark):
    rows = PLAYS + [(1, 3, 11, 99, True, 1, 2), (1, 7, None, 9, False, 1, 2), (1, 8, None, 10, True, 1, 2)]
    batch = gold.play_batch(plays_df(spark, rows), matches_df(spark), calendar(spark))
    mine = [r for r in batch.collect() if r.match_id == 1]
    assert [r.hero_id for r in mine if r.account_id == 11] == [99]
    assert sorted(r.hero_id for r in mine if r.account_id is None) == [9, 10]


def test_only_exact_copies_of_a_play_without_account_count_once(spark):
    day = dt.datetime(2024, 1, 1)
    plays = plays_df(spark, [(1, 7, None, 9, False, 1, 2)])
    later = plays.withColumn("modified", F.lit(day).cast("timestamp_ntz"))
    rows = plays.unionByName(later).unionByName(plays).unionByName(later).unionByName(plays)
    assert gold.play_batch(rows, matches_df(spark), calendar(spark)).count() == 2


def test_between_plays_of_one_place_the_fewest_nulls_win(spark):
    rows = [(1, 3, 11, 5, None, 1, 2), (1, 3, 11, 9, True, 1, 2), (1, 3, 11, 8, True, 1, 2)]
    for order in (rows, rows[::-1]):
        (play,) = gold.play_batch(plays_df(spark, order), matches_df(spark), calendar(spark)).collect()
        assert (play.team_id, play.hero_id) == (1, 8)


def test_play_fact_rerun_does_not_pile_up_null_accounts(spark):
    batch = gold.play_batch(plays_df(spark), matches_df(spark), calendar(spark))
    once = gold.merge_play_fact(spark.createDataFrame([], PLAY_FACT_SCHEMA), batch).cache()
    twice = gold.merge_play_fact(once, batch)
    assert rows_of(twice) == rows_of(once)
    assert len([r for r in twice.collect() if r.account_id is None]) == 1


def test_gold_agrees_with_a_plain_python_model(spark, sf001):
    lm = spark.read.parquet(f"{sf001}/league_matches.parquet")
    dates = spark.read.parquet(f"{sf001}/date_dimension.parquet")
    calendar = {r.date: r.date_key for r in dates.collect()}
    epoch = dt.date(1970, 1, 1)
    by_series, types = defaultdict(list), defaultdict(Counter)
    for r in lm.collect():
        by_series[r.series_id].append(r)
        types[r.series_id][r.series_type] += 1
    want = []
    for series, rows in by_series.items():
        times = sum(n > 1 for n in types[series].values())
        if not times:
            continue
        won, lost = Counter(), Counter()
        for r in rows:
            for team, win in ((r.radiant_team_id, r.radiant_win), (r.dire_team_id, None if r.radiant_win is None else not r.radiant_win)):
                won[team] += times * (win is True)
                lost[team] += times * (win is False)
        decided = {t for t in won if won[t] + lost[t]}
        days = {None if r.start_time is None else epoch + dt.timedelta(r.start_time // 86400) for r in rows}
        want += [(series, t, calendar.get(d), won[t] if t in decided else None, lost[t] if t in decided else None) for t in won for d in days]
    got = [(r.series_id, r.team_id, r.date_key, r.win_count, r.lost_count) for r in gold.series_fact(lm, dates).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_second_load_keeps_the_rows_of_the_first(spark, sf001, tmp_path):
    lm = spark.read.parquet(f"{sf001}/league_matches.parquet")
    dates = spark.read.parquet(f"{sf001}/date_dimension.parquet")
    half = [lm.where(F.col("series_id") % 2 == k) for k in (0, 1)]
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    gold.load_series_fact(spark, half[0], dates, str(tmp_path / "none"), first)
    both = gold.load_series_fact(spark, half[1], dates, first, second)
    assert rows_of(both) == rows_of(gold.series_fact(lm, dates))
    with pytest.raises(Exception, match="(?i)exists"):
        gold.load_series_fact(spark, half[1], dates, first, second)


def test_days_do_not_depend_on_the_session_zone(spark):
    matches = spark.createDataFrame([(0,), (86399,), (86400,), (1710054000,)], "start_time bigint")
    days = matches.select(utc_day(F.col("start_time")).alias("day"))
    expected = rows_of(days)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(days) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sides_double_and_series_wins_equal_losses(spark, sf001):
    lm = spark.read.parquet(f"{sf001}/league_matches.parquet")
    assert unpivot_sides(lm).count() == 2 * lm.count()
    tally = win_loss_tally(unpivot_sides(lm.where("radiant_team_id <> dire_team_id")))
    per_series = tally.groupBy("series_id").agg(F.sum("win_count").alias("w"), F.sum("lost_count").alias("l"))
    assert per_series.where("w <> l").count() == 0


def test_date_dimension_keys(spark):
    cal = date_dimension(spark, "2024-02-28", "2024-03-01").collect()
    assert [(r.date, r.date_key) for r in cal] == [
        (dt.date(2024, 2, 28), 20240228), (dt.date(2024, 2, 29), 20240229), (dt.date(2024, 3, 1), 20240301)]


def test_sides_tallies_and_lengths_hand_worked(spark):
    rows = [(1, 7, 1, 10, 1, 2, True, 0), (2, 7, 1, 10, 2, 1, None, 0), (3, 8, 2, 10, 3, 4, False, 0), (4, 9, None, 10, 5, 5, None, 0)]
    sides = unpivot_sides(matches_df(spark, rows))
    assert rows_of(sides) == sorted([
        (1, 7, "radiant", 1, True), (1, 7, "dire", 2, False), (2, 7, "radiant", 2, None), (2, 7, "dire", 1, None),
        (3, 8, "radiant", 3, False), (3, 8, "dire", 4, True), (4, 9, "radiant", 5, None), (4, 9, "dire", 5, None)], key=repr)
    assert rows_of(win_loss_tally(sides)) == sorted([
        (7, 1, 0, 1, 0), (7, 2, 0, 0, 1), (8, 3, 0, 0, 1), (8, 4, 0, 1, 0), (9, 5, 0, None, None)], key=repr)
    lengths = series_best_of(matches_df(spark, rows).select("series_id", "series_type").distinct())
    assert rows_of(lengths) == [(7, 1, 3), (8, 2, 5), (9, None, None)]
