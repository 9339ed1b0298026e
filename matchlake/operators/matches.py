"""Match-level building blocks of the gold layer: sides, tallies, days, series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_day(epoch_seconds: Column) -> Column:
    """Calendar day (UTC) of an epoch-seconds value, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_seconds / 86400).cast("int"))


def unpivot_sides(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match: ``radiant`` with ``radiant_win`` and ``dire`` with its negation.

    A NULL result stays NULL on both sides. One scan: ``inline`` of a two-element array.
    """
    def side(name: str, team: str, win: Column) -> Column:
        return F.struct(
            F.col("match_id"), F.col("series_id"), F.lit(name).alias("side"),
            F.col(team).alias("team_id"), win.alias("is_win"), *[F.col(c) for c in extra],
        )
    return matches.select(F.inline(F.array(
        side("radiant", "radiant_team_id", F.col("radiant_win")),
        side("dire", "dire_team_id", ~F.col("radiant_win")),
    )))


def multi_match_series(matches: DataFrame) -> DataFrame:
    """``(series_id, series_type, n_matches)`` for groups with more than one match.

    A NULL ``series_type`` is its own group; series 0 is an ordinary id.
    """
    return (matches.groupBy("series_id", "series_type")
            .agg(F.count(F.lit(1)).alias("n_matches"))
            .where("n_matches > 1"))


def win_loss_tally(sides: DataFrame, weight: str | None = None) -> DataFrame:
    """Per series and team: wins, decided minus wins as losses, and a constant 0 draws.

    Both counts are NULL when no side of the group has a result. ``weight`` names a
    column that counts each side several times (a match seen under several series
    types).
    """
    w = F.col(weight) if weight else F.lit(1)
    wins = F.sum(F.col("is_win").cast("int") * w)
    decided = F.sum(F.when(F.col("is_win").isNotNull(), w))
    return (sides.groupBy("series_id", "team_id")
            .agg(wins.cast("bigint").alias("win_count"), decided.cast("bigint").alias("_decided"))
            .select("series_id", "team_id", F.lit(0).cast("bigint").alias("draw_count"),
                    "win_count", (F.col("_decided") - F.col("win_count")).alias("lost_count")))


def series_best_of(df: DataFrame) -> DataFrame:
    """Add ``best_of``: 3 for series type 1, 5 for type 2, NULL otherwise."""
    t = F.col("series_type")
    return df.withColumn("best_of", F.when(t == 1, F.lit(3)).when(t == 2, F.lit(5)).cast("int"))


def resolve_side(plays: DataFrame) -> DataFrame:
    """Add ``team_id`` and ``map_id`` from the side flag: radiant 1, dire 2, NULL side NULLs."""
    side = F.col("isradiant")
    return (plays
            .withColumn("team_id", F.when(side, F.col("radiant_team_id")).when(~side, F.col("dire_team_id")))
            .withColumn("map_id", F.when(side, F.lit(1)).when(~side, F.lit(2)).cast("int")))


def attach_date_key(df: DataFrame, day_col: str, dates: DataFrame) -> DataFrame:
    """Left join to the calendar: ``date_key`` of the day, NULL when the day is missing.

    The calendar is a bounded table (one row per day); the planner broadcasts it by size.
    """
    cal = dates.select(F.col("date").alias("_cal_date"), F.col("date_key"))
    return df.join(cal, F.col(day_col) == F.col("_cal_date"), "left").drop("_cal_date")


def attach_league(series: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add league name and tier by ``leagueid``; unknown leagues give NULLs."""
    lg = leagues.select(F.col("leagueid").alias("_lg_id"), F.col("name").alias("league_name"),
                        F.col("tier").alias("league_tier"))
    return series.join(lg, F.col("leagueid") == F.col("_lg_id"), "left").drop("_lg_id")


def date_dimension(spark, start: str, end: str) -> DataFrame:
    """A calendar ``(date, date_key)`` with ``date_key`` as ``yyyyMMdd``, one row per day."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    return days.select("date", F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"))
