"""Reports over the silver tables: team records, player and hero statistics, activity.

All are aggregations over ``league_matches``, ``match_players`` and ``rosters``; each
is one or two hash aggregations with map-side partial aggregation, so a hot key
(the private-profile account, the open qualifier league) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.operators.matches import series_best_of, unpivot_sides, utc_day, win_loss_tally, multi_match_series


def team_match_record(matches: DataFrame) -> DataFrame:
    """Per team: sides played, won, lost and undecided over all league matches."""
    sides = unpivot_sides(matches)
    w = F.col("is_win")
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.count_if(w).alias("n_won"),
        F.count_if(~w).alias("n_lost"), F.count_if(w.isNull()).alias("n_undecided"),
    )


def team_head_to_head(matches: DataFrame) -> DataFrame:
    """Record between every pair of teams that met, whichever side each played."""
    r, d, win = F.col("radiant_team_id"), F.col("dire_team_id"), F.col("radiant_win")
    pairs = matches.where(r != d).select(
        F.least(r, d).alias("team_a"), F.greatest(r, d).alias("team_b"),
        F.when(win, r).when(~win, d).alias("_winner"), win.alias("_win"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if(F.col("_winner") == F.col("team_a")).alias("wins_a"),
        F.count_if(F.col("_winner") == F.col("team_b")).alias("wins_b"),
        F.count_if(F.col("_win").isNull()).alias("n_undecided"),
    )


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Plays with exact repeats counted once (a match loaded twice repeats its rows)."""
    return plays.dropDuplicates()


def player_career_totals(plays: DataFrame) -> DataFrame:
    """Per account: matches, plays, wins, kill/death/assist sums and per-minute means.

    The distinct match count is planned as a pre-aggregation on (account, match), so
    the private-profile account's rows are combined before they meet in one task.
    """
    p = distinct_plays(plays).where(F.col("account_id").isNotNull())
    return p.groupBy("account_id").agg(
        F.count_distinct("match_id").alias("n_matches"), F.count(F.lit(1)).alias("n_plays"),
        F.count_if(F.col("win") == 1).alias("n_wins"),
        F.sum("kills").cast("bigint").alias("kills"), F.sum("deaths").cast("bigint").alias("deaths"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.avg("gold_per_min").alias("avg_gold_per_min"), F.avg("xp_per_min").alias("avg_xp_per_min"),
    )


def hero_usage_stats(plays: DataFrame) -> DataFrame:
    """Per hero: plays, decided plays, wins, win rate and mean hero damage."""
    p = distinct_plays(plays).where(F.col("hero_id").isNotNull())
    agg = p.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count("win").alias("n_decided"),
        F.count_if(F.col("win") == 1).alias("n_wins"), F.avg("hero_damage").alias("avg_hero_damage"),
    )
    rate = F.when(F.col("n_decided") > 0, F.col("n_wins") / F.col("n_decided")).cast("double")
    return agg.select("hero_id", "n_plays", "n_decided", "n_wins", rate.alias("win_rate"), "avg_hero_damage")


def league_daily_activity(matches: DataFrame) -> DataFrame:
    """Per league and UTC day: matches, distinct series, distinct teams, decided matches.

    A NULL ``start_time`` forms the NULL day. Each match becomes its two sides, so
    matches and decided matches are half the side counts.
    """
    sides = matches.select(
        "leagueid", utc_day(F.col("start_time")).alias("day"), "series_id", "radiant_win",
        F.explode(F.array("radiant_team_id", "dire_team_id")).alias("team_id"),
    )
    agg = sides.groupBy("leagueid", "day").agg(
        F.count(F.lit(1)).alias("_sides"), F.count("radiant_win").alias("_decided_sides"),
        F.count_distinct("series_id").alias("n_series"), F.count_distinct("team_id").alias("n_teams"),
    )
    return agg.select(
        "leagueid", "day", (F.col("_sides") / 2).cast("bigint").alias("n_matches"), "n_series",
        "n_teams", (F.col("_decided_sides") / 2).cast("bigint").alias("n_decided"),
    )


def multi_team_accounts(rosters: DataFrame) -> DataFrame:
    """Accounts current on at least two teams, with those teams in ascending order."""
    members = rosters.where(F.col("is_current_team_member")).select("account_id", "team_id").distinct()
    return (members.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_teams"), F.array_sort(F.collect_list("team_id")).alias("team_ids"))
            .where("n_teams >= 2"))


def approx_distinct_players_per_league(plays: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per league: exact joined play count and a HyperLogLog++ estimate of distinct accounts.

    Plays of matches missing from ``league_matches`` are ignored. The sketch merges
    per task, so a league's accounts are never gathered in one place.
    """
    joined = plays.select("match_id", "account_id").join(matches.select("match_id", "leagueid"), "match_id")
    return joined.groupBy("leagueid").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("approx_accounts"),
    )


def registry_object_summary(registry: DataFrame) -> DataFrame:
    """Per (source, object): ids, active, inactive, unset and the latest modification."""
    a = F.col("is_active")
    return registry.groupBy("source", "object").agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if(a).alias("n_active"),
        F.count_if(~a).alias("n_inactive"), F.count_if(a.isNull()).alias("n_unset"),
        F.max("modified").cast("timestamp_ntz").alias("last_modified"),
    )


def run_team_match_record(spark: SparkSession, root: str) -> DataFrame:
    return team_match_record(read_input(spark, root, "league_matches"))


def run_team_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return team_head_to_head(read_input(spark, root, "league_matches"))


def run_player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return player_career_totals(read_input(spark, root, "match_players"))


def run_hero_usage_stats(spark: SparkSession, root: str) -> DataFrame:
    return hero_usage_stats(read_input(spark, root, "match_players"))


def run_league_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return league_daily_activity(read_input(spark, root, "league_matches"))


def run_multi_team_accounts(spark: SparkSession, root: str) -> DataFrame:
    return multi_team_accounts(read_input(spark, root, "rosters"))


def run_approx_distinct_players_per_league(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_players_per_league(read_input(spark, root, "match_players"),
                                              read_input(spark, root, "league_matches"))


def run_registry_object_summary(spark: SparkSession, root: str) -> DataFrame:
    return registry_object_summary(read_input(spark, root, "registry"))


def run_multi_match_series(spark: SparkSession, root: str) -> DataFrame:
    """``(series_id, series_type, n_matches)`` of groups with more than one match."""
    return multi_match_series(read_input(spark, root, "league_matches"))


def run_unpivot_sides(spark: SparkSession, root: str) -> DataFrame:
    """Two side rows per league match."""
    return unpivot_sides(read_input(spark, root, "league_matches"))


def run_win_loss_tally(spark: SparkSession, root: str) -> DataFrame:
    """Wins and losses per series and team over every match, single-match series included."""
    return win_loss_tally(unpivot_sides(read_input(spark, root, "league_matches")))


def run_series_best_of(spark: SparkSession, root: str) -> DataFrame:
    """Best-of length of each distinct (series, type)."""
    return series_best_of(read_input(spark, root, "league_matches").select("series_id", "series_type").distinct())


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
TEAM_MATCH_RECORD_SQL = """
with sides as (
    select radiant_team_id as team_id, radiant_win as is_win from league_matches
    union all select dire_team_id, not radiant_win from league_matches)
select team_id, count(*) as n_matches, count(*) filter (where is_win) as n_won,
       count(*) filter (where not is_win) as n_lost, count(*) filter (where is_win is null) as n_undecided
from sides group by team_id
"""

TEAM_HEAD_TO_HEAD_SQL = """
select least(radiant_team_id, dire_team_id) as team_a, greatest(radiant_team_id, dire_team_id) as team_b,
       count(*) as n_matches,
       count(*) filter (where (radiant_win and radiant_team_id < dire_team_id)
                           or (not radiant_win and dire_team_id < radiant_team_id)) as wins_a,
       count(*) filter (where (radiant_win and radiant_team_id > dire_team_id)
                           or (not radiant_win and dire_team_id > radiant_team_id)) as wins_b,
       count(*) filter (where radiant_win is null) as n_undecided
from league_matches where radiant_team_id <> dire_team_id group by 1, 2
"""

PLAYER_CAREER_TOTALS_SQL = """
with p as (select distinct * from match_players)
select account_id, count(distinct match_id) as n_matches, count(*) as n_plays,
       count(*) filter (where win = 1) as n_wins, cast(sum(kills) as bigint) as kills,
       cast(sum(deaths) as bigint) as deaths, cast(sum(assists) as bigint) as assists,
       avg(gold_per_min) as avg_gold_per_min, avg(xp_per_min) as avg_xp_per_min
from p where account_id is not null group by account_id
"""

HERO_USAGE_STATS_SQL = """
with p as (select distinct * from match_players)
select hero_id, count(*) as n_plays, count(win) as n_decided, count(*) filter (where win = 1) as n_wins,
       case when count(win) > 0 then (count(*) filter (where win = 1)) / count(win) end as win_rate,
       avg(hero_damage) as avg_hero_damage
from p where hero_id is not null group by hero_id
"""

LEAGUE_DAILY_ACTIVITY_SQL = """
with m as (select *, cast(make_timestamp(start_time * 1000000) as date) as day from league_matches),
t as (select leagueid, day, radiant_team_id as team_id from m union all
      select leagueid, day, dire_team_id from m),
a as (select leagueid, day, count(*) as n_matches, count(distinct series_id) as n_series,
             count(radiant_win) as n_decided from m group by all),
b as (select leagueid, day, count(distinct team_id) as n_teams from t group by all)
select a.leagueid, a.day, a.n_matches, a.n_series, b.n_teams, a.n_decided
from a join b on a.leagueid = b.leagueid and a.day is not distinct from b.day
"""

MULTI_TEAM_ACCOUNTS_SQL = """
with m as (select distinct account_id, team_id from rosters where is_current_team_member)
select account_id, count(*) as n_teams, list_sort(list(team_id)) as team_ids
from m group by account_id having count(*) >= 2
"""

REGISTRY_OBJECT_SUMMARY_SQL = """
select source, object, count(*) as n_ids, count(*) filter (where is_active) as n_active,
       count(*) filter (where not is_active) as n_inactive,
       count(*) filter (where is_active is null) as n_unset, max(modified) as last_modified
from registry group by source, object
"""

MULTI_MATCH_SERIES_SQL = """
select series_id, series_type, count(*) as n_matches from league_matches
group by series_id, series_type having count(*) > 1
"""


def league_standings(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per league and team: series and matches won and lost, and the place by series won.

    The team with most match wins takes a series; equal bests draw. Matches of series 0
    belong to no series and count as one each.
    """
    games = matches.where("radiant_win is not null and radiant_team_id <> dire_team_id")
    alone = F.when(F.col("series_id") == 0, F.col("match_league_sk"))
    sides = F.array(F.struct(F.col("radiant_team_id").alias("team_id"), F.col("radiant_win").alias("won")),
                    F.struct(F.col("dire_team_id").alias("team_id"), (~F.col("radiant_win")).alias("won")))
    series = ["leagueid", "series_id", "_alone"]
    tally = (games.select("leagueid", "series_id", alone.alias("_alone"), F.inline(sides))
             .groupBy(*series, "team_id").agg(F.count_if("won").alias("_w"), F.count_if(~F.col("won")).alias("_l")))
    within = Window.partitionBy(*series)
    best = tally.withColumn("_best", F.col("_w") == F.max("_w").over(within))
    best = best.withColumn("_n_best", F.count_if("_best").over(within))
    table = best.groupBy("leagueid", "team_id").agg(
        F.count_if(F.col("_best") & (F.col("_n_best") == 1)).alias("series_won"),
        F.count_if(F.col("_best") & (F.col("_n_best") > 1)).alias("series_drawn"),
        F.count_if(~F.col("_best")).alias("series_lost"),
        F.sum("_w").alias("matches_won"), F.sum("_l").alias("matches_lost"))
    place = F.rank().over(Window.partitionBy("leagueid").orderBy(F.col("series_won").desc())).cast("bigint")
    named = table.withColumn("place", place).join(
        leagues.select("leagueid", F.col("name").alias("league_name")), "leagueid", "left")
    return named.select("leagueid", "team_id", "league_name", "series_won", "series_drawn", "series_lost",
                        "matches_won", "matches_lost", "place")


def run_league_standings(spark: SparkSession, root: str) -> DataFrame:
    return league_standings(read_input(spark, root, "league_matches"), read_input(spark, root, "leagues"))


LEAGUE_STANDINGS_SQL = """
with g as (select *, case when series_id = 0 then match_league_sk end as alone from league_matches
           where radiant_win is not null and radiant_team_id <> dire_team_id),
s as (select leagueid, series_id, alone, radiant_team_id as team_id, radiant_win as won from g
      union all select leagueid, series_id, alone, dire_team_id, not radiant_win from g),
t as (select leagueid, series_id, alone, team_id, sum(won::int) as w, sum((not won)::int) as l from s group by all),
top as (select leagueid, series_id, alone, max(w) as m from t group by all),
ties as (select t.leagueid, t.series_id, t.alone, count(*) as n from t join top
         on t.leagueid = top.leagueid and t.series_id = top.series_id and t.alone is not distinct from top.alone
         and t.w = top.m group by all),
r as (select t.leagueid, t.team_id, sum((w = m and n = 1)::int) as won, sum((w = m and n > 1)::int) as drawn,
             sum((w < m)::int) as lost, sum(w) as mw, sum(l) as ml
      from t join top on t.leagueid = top.leagueid and t.series_id = top.series_id and t.alone is not distinct from top.alone
      join ties on t.leagueid = ties.leagueid and t.series_id = ties.series_id and t.alone is not distinct from ties.alone
      group by all)
select r.leagueid, r.team_id, (select any_value(name) from leagues l where l.leagueid = r.leagueid),
       won::bigint, drawn::bigint, lost::bigint, mw::bigint, ml::bigint,
       1 + (select count(*) from r o where o.leagueid = r.leagueid and o.won > r.won)
from r
"""
