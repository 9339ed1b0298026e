"""Jobs that bring the whole star schema up to date in one run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input, run_stamp_of, stage
from matchlake.operators.matches import date_dimension, utc_day
from matchlake.operators.releases import publish, read_release
from matchlake.operators.tables import write_table
from matchlake.plans import silver
from matchlake.plans.bronze import split_bronze
from matchlake.plans.gold import league_series, load_play_fact, load_series_fact

CURRENT_TABLES = ["registry", "leagues", "league_matches", "match_players", "date_dimension"]


def refresh_star_schema(spark: SparkSession, snapshots: DataFrame, tables: dict[str, DataFrame], run_ts: _dt.datetime,
                        root: str, folder: str) -> None:
    """Load leagues, league matches and plays from usable snapshots, rebuild the gold tables, publish all together.

    ``tables`` holds the current tables by name. Everything is written to ``folder``, a new one for each run, and becomes
    the current release of ``root`` at the end. A load that fails ends the job, and the earlier release stays.
    """
    read = snapshots.where(F.col("entity").isin("leagues", "league-matches", "matches"))
    good = stage(split_bronze(read)[0])
    leagues = silver.load_leagues(good, tables["leagues"], tables["registry"], run_ts, f"{folder}/steps")
    matches = silver.load_league_matches(good, tables["league_matches"], leagues.registry, run_ts, folder)
    plays = silver.load_match_players(good, tables["match_players"], matches.registry, run_ts, folder)
    write_table(leagues.table, f"{folder}/leagues")
    write_table(league_series(matches.table, leagues.table), f"{folder}/league_series")
    load_series_fact(spark, matches.table, tables["date_dimension"], f"{folder}/none", f"{folder}/series_fact")
    load_play_fact(spark, plays.table, matches.table, tables["date_dimension"], f"{folder}/none", f"{folder}/play_fact")
    publish(spark, root, folder)


def tier_activity(plays: DataFrame, matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Plays, matches, accounts, kills and wins per league tier and month of a play fact; unknown ones are NULL."""
    tiers = leagues.select("leagueid", F.col("tier").alias("league_tier"))
    of_match = matches.select("match_id", "leagueid").join(tiers, "leagueid", "left").select("match_id", "league_tier")
    month = F.floor(F.col("date_key") / 100).cast("int").alias("month")
    return plays.join(of_match, "match_id", "left").groupBy("league_tier", month).agg(
        F.count("*").alias("n_plays"), F.count_distinct("match_id").alias("n_matches"), F.count_distinct("account_id").alias("n_accounts"),
        F.sum("kills").alias("kills"), F.sum("win_count").alias("wins"))


def run_refresh_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the star schema over the tables in ``root`` and report play activity from the new release."""
    snapshots = read_input(spark, root, "snapshots")
    place = new_workspace(spark, "star_schema")
    refresh_star_schema(spark, snapshots, {t: read_input(spark, root, t) for t in CURRENT_TABLES}, run_stamp_of(snapshots),
                        place, f"{place}/run")
    return tier_activity(*[read_release(spark, place, t) for t in ("play_fact", "league_matches", "leagues")])


def extended_calendar(dates: DataFrame, matches: DataFrame) -> DataFrame:
    """``dates`` with every day from the earliest to the latest of its own and the matches' days; stored keys stay."""
    days = dates.select("date").unionByName(matches.select(utc_day(F.col("start_time")).alias("date")))
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return dates.select("date", "date_key")
    every = date_dimension(dates.sparkSession, str(first), str(last)).withColumnRenamed("date_key", "new_key")
    return every.join(dates.select("date", "date_key"), "date", "left").select(
        "date", F.coalesce("date_key", "new_key").alias("date_key"))


def extend_calendar(spark: SparkSession, dates: DataFrame, matches: DataFrame, plays: DataFrame, series_fact: str,
                    play_fact: str, out: str) -> DataFrame:
    """Extend the calendar to all match days and load both facts again onto the tables at the given paths.

    Facts of days that the calendar lacked were stored without a day; the new load replaces them. The next
    ``date_dimension``, ``series_fact`` and ``play_fact`` are written under ``out``. Returns the number of fact rows of each day.
    """
    calendar = write_table(extended_calendar(dates, matches), f"{out}/date_dimension")
    series = load_series_fact(spark, matches, calendar, series_fact, f"{out}/series_fact")
    played = load_play_fact(spark, plays, matches, calendar, play_fact, f"{out}/play_fact")
    counted = calendar
    for fact, name in ((series, "n_series_rows"), (played, "n_play_rows")):
        counted = counted.join(fact.groupBy("date_key").agg(F.count("*").alias(name)), "date_key", "left")
    return counted.select("date", "date_key", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_series_rows", "n_play_rows")])
