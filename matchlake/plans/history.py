"""Roster history: when each account belonged to each team, rebuilt from all roster snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import read_input, stage
from matchlake.functions.names import name_id, name_ts
from matchlake.operators.matches import resolve_side
from matchlake.operators.records import parses_as
from matchlake.operators.running import running
from matchlake.operators.snapshots import successful


def roster_lists(snapshots: DataFrame) -> DataFrame:
    """``team_id, stamp, members``: the accounts that each usable roster lists as current members.

    Team and stamp come from the file name; of equal stamps the smallest path counts.
    """
    files = successful(snapshots, "teams-players").where(parses_as(F.col("body"), "["))
    entries = F.from_json("body", "array<struct<account_id: string, is_current_team_member: variant>>")
    current = F.filter(entries, lambda e: F.to_json(e["is_current_team_member"]) == "true")
    accounts = F.transform(current, lambda e: e["account_id"].try_cast("bigint"))
    path = F.col("path")
    named = files.select(name_id(path).try_cast("bigint").alias("team_id"), name_ts(path).alias("stamp"), path,
                         F.array_distinct(accounts).alias("members"))
    return named.groupBy("team_id", "stamp").agg(F.min_by("members", "path").alias("members"))


def roster_history(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken run of a team's rosters that list an account.

    ``member_from`` and ``last_seen`` are the stamps of the run's first and last roster;
    ``gone_by`` is the team's next roster, NULL while there is none.
    """
    lists = stage(roster_lists(snapshots))
    by_team = Window.partitionBy("team_id").orderBy("stamp")
    order = lists.select("team_id", "stamp", F.row_number().over(by_team).alias("_n"),
                         F.lead("stamp").over(by_team).alias("_next"))
    listed = (lists.select("team_id", "stamp", F.explode("members").alias("account_id"))
              .where("account_id is not null").join(order, ["team_id", "stamp"]))
    by_account = Window.partitionBy("team_id", "account_id").orderBy("stamp")
    runs = listed.withColumn("_run", F.col("_n") - F.row_number().over(by_account))
    return (runs.groupBy("team_id", "account_id", "_run")
            .agg(F.min("stamp").alias("member_from"), F.max("stamp").alias("last_seen"),
                 F.max_by("_next", "stamp").alias("gone_by"))
            .drop("_run"))


PRIVATE_ACCOUNT = 4294967295  # stands for every private profile


def roster_at_match(snapshots: DataFrame, matches: DataFrame, plays: DataFrame) -> DataFrame:
    """Who belonged to each team when a match began, and who of them played: one row per match, team and account.

    Members are those of the team's latest roster by then; ``is_member`` is NULL for all accounts of a team without one. An
    account that played without being a member stood in.
    """
    lists = stage(roster_lists(snapshots).withColumn("roster", F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("stamp"))))
    sides = matches.where("start_time is not null").select(
        "match_id", F.col("start_time").alias("time"), F.explode(F.array("radiant_team_id", "dire_team_id")).alias("team_id")).distinct()
    moments = sides.withColumn("stamp", F.lit(None).cast("long")).unionByName(
        lists.select(F.lit(None).cast("long").alias("match_id"), F.col("roster").alias("time"), "team_id", F.col("roster").alias("stamp")))
    sides = stage(running(moments, ["team_id"], "time", maxima={"roster": F.col("stamp")}, include_now=True)
                  .where("match_id is not null").select("match_id", "team_id", "roster"))
    members = (sides.join(lists.select("team_id", "roster", F.explode("members").alias("account_id")), ["team_id", "roster"])
               .where("account_id is not null").select("match_id", "team_id", "account_id", F.lit(True).alias("member"), F.lit(False).alias("played")))
    players = (resolve_side(plays).where(F.col("account_id") != PRIVATE_ACCOUNT)
               .select("match_id", "team_id", "account_id", F.lit(False).alias("member"), F.lit(True).alias("played")))
    people = members.unionByName(players).groupBy("match_id", "team_id", "account_id").agg(
        F.max("member").alias("member"), F.max("played").alias("played"))
    return people.join(sides, ["match_id", "team_id"]).select(
        "match_id", "team_id", "account_id", F.when(F.col("roster").isNotNull(), F.col("member")).alias("is_member"), "played")


def run_roster_at_match(spark: SparkSession, root: str) -> DataFrame:
    return roster_at_match(*[read_input(spark, root, t) for t in ("snapshots", "league_matches", "match_players")])


def run_roster_history(spark: SparkSession, root: str) -> DataFrame:
    return roster_history(read_input(spark, root, "snapshots"))
