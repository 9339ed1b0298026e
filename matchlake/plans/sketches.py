"""Distinct players per league and day as stored sketches, rolled up without reading the plays again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input
from matchlake.operators.matches import utc_day
from matchlake.operators.tables import write_table

LOG_REGISTERS = 14  # a standard error of about 0.8 percent


def daily_players(plays: DataFrame, matches: DataFrame) -> DataFrame:
    """``leagueid, day, players``: a mergeable sketch of the accounts that played in a league on a day.

    Plays without an account are left out; matches without a start have no day. A new day's rows can be added to the stored table.
    """
    days = matches.select("match_id", "leagueid", utc_day(F.col("start_time")).alias("day"))
    played = plays.where("account_id is not null").select("match_id", "account_id").join(days, "match_id")
    return played.groupBy("leagueid", "day").agg(F.hll_sketch_agg("account_id", LOG_REGISTERS).alias("players"))


def monthly_players(sketches: DataFrame) -> DataFrame:
    """``leagueid, month, n_days, n_players``: the estimated number of distinct accounts from daily sketches."""
    month = F.date_format("day", "yyyyMM").cast("int").alias("month")
    return sketches.groupBy("leagueid", month).agg(
        F.count("day").alias("n_days"), F.hll_sketch_estimate(F.hll_union_agg("players")).alias("n_players"))


def run_monthly_players(spark: SparkSession, root: str) -> DataFrame:
    """Store daily sketches of all plays, then estimate each league's distinct players per month from them alone."""
    sketches = daily_players(read_input(spark, root, "match_players"), read_input(spark, root, "league_matches"))
    return monthly_players(write_table(sketches, f"{new_workspace(spark, 'players')}/daily_players"))
