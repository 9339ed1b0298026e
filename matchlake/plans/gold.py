"""Gold: the series and play facts and the series dimension.

* ``series_fact`` -- per multi-match series and team, wins and losses, repeated for
  each day the series was played (summing across days double counts, by design).
* ``play_fact``   -- one row per account and match with side, team, day and measures.
* ``league_series`` -- each distinct series, league and type with league name and tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input, stage
from matchlake.operators.matches import (
    attach_date_key, attach_league, multi_match_series, resolve_side, unpivot_sides, utc_day,
    win_loss_tally,
)
from matchlake.operators.tables import upsert, write_table
from matchlake.schemas import (
    LEAGUE_SERIES_SCHEMA, PLAY_FACT_COLUMNS, PLAY_FACT_KEY, PLAY_FACT_SCHEMA, SERIES_FACT_KEY,
    SERIES_FACT_SCHEMA,
)
from matchlake.sources.tables import read_table

SERIES_FACT_COLUMNS = SERIES_FACT_SCHEMA.fieldNames()
# What can differ between plays of one account and match, in the order of the play fact.
PLAY_VALUES = ["team_id", "hero_id", "map_id", "win", "lose", "kills", "deaths", "assists", "gold_per_min", "xp_per_min",
               "last_hits", "denies", "hero_damage"]


def series_fact(matches: DataFrame, dates: DataFrame) -> DataFrame:
    """Tally each team's wins and losses in every multi-match series, per day played.

    A ``(series_id, series_type)`` pair qualifies with more than one match, and brings
    every match of that ``series_id``; a series qualifying under two types counts each
    match twice. Instead of duplicating rows, each match carries the number of types it
    qualifies under as a weight. Days come from the qualifying matches' UTC start
    days; a day missing from the calendar gives a NULL ``date_key`` row of its own.
    """
    m = matches.select("match_id", "series_id", "series_type", "radiant_team_id",
                       "dire_team_id", "radiant_win", "start_time")
    qualifying = (multi_match_series(m).groupBy("series_id")
                  .agg(F.count(F.lit(1)).alias("_types")))
    chosen = m.join(qualifying, "series_id")
    tally = win_loss_tally(unpivot_sides(chosen, extra=("_types",)), weight="_types")
    played = m.select("series_id", utc_day(F.col("start_time")).alias("_day")).distinct()
    days = played.join(qualifying.select("series_id"), "series_id")
    series_days = attach_date_key(days, "_day", dates).select("series_id", "date_key")
    return tally.join(series_days, "series_id", "left").select(*SERIES_FACT_COLUMNS)


def merge_series_fact(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a series-fact batch on ``(series_id, team_id, date_key)``.

    Rows with a NULL ``date_key`` never match a key, so the target's NULL-key rows of
    every reloaded series are removed first; a rerun then leaves the same table.
    """
    reloaded = batch.select("series_id").distinct()
    keep = target.where(F.col("date_key").isNotNull()).unionByName(
        target.where(F.col("date_key").isNull()).join(reloaded, "series_id", "left_anti"))
    return upsert(keep, batch, SERIES_FACT_KEY, update_cols=["draw_count", "win_count", "lost_count"])


def play_batch(plays: DataFrame, matches: DataFrame, dates: DataFrame) -> DataFrame:
    """Play-fact rows: one per non-null ``(account_id, match_id)`` (highest ``pos``), one
    per play with a NULL account; exact repeated plays count once. Between plays of one key at
    the same ``pos``, the one with the fewest NULLs among the returned columns wins, then the one with the
    smallest values in their order, so the choice never depends on row order.

    Plays are shuffled and sorted once: de-duplication, the per-key choice and the join to the match
    days all use that order. No task holds a table of the plays it reads.
    """
    p = resolve_side(plays.repartition("match_id"))
    n_null = sum((F.col(c).isNull().cast("int") for c in PLAY_VALUES), F.lit(0))
    others = [c for c in plays.columns if c not in ("match_id", "account_id", "pos", *PLAY_VALUES)]
    w = Window.partitionBy("match_id", "account_id").orderBy(
        F.col("pos").desc_nulls_last(), n_null, *[F.col(c).asc_nulls_last() for c in PLAY_VALUES + others])
    # All columns are in the order, so copies share a rank; the first of them has it as its row number too.
    ranked = p.withColumns({"_r": F.row_number().over(w), "_rank": F.rank().over(w)})
    first = (F.col("_r") == 1) | (F.col("account_id").isNull() & (F.col("_r") == F.col("_rank")))
    chosen = ranked.where(first).drop("_r", "_rank")
    match_days = attach_date_key(
        matches.select("match_id", utc_day(F.col("start_time")).alias("_day")), "_day", dates
    ).select("match_id", "date_key")
    renamed = chosen.join(match_days, "match_id", "left").select(
        "account_id", "team_id", "hero_id", "date_key", "match_id", "map_id",
        F.col("win").alias("win_count"), F.col("lose").alias("lose_count"), "kills",
        F.col("deaths").alias("death"), F.col("assists").alias("assist"), "gold_per_min",
        "xp_per_min", F.col("last_hits").alias("last_hit"), F.col("denies").alias("deny_hit"),
        "hero_damage",
    )
    return renamed.select(*[F.col(c).cast(t).alias(c) for c, t in PLAY_FACT_COLUMNS])


def merge_play_fact(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert plays on ``(account_id, match_id)``; NULL-account rows of reloaded matches
    are replaced, not piled up."""
    reloaded = batch.select("match_id").distinct()
    keep = target.where(F.col("account_id").isNotNull()).unionByName(
        target.where(F.col("account_id").isNull()).join(reloaded, "match_id", "left_anti"))
    update = [c for c in batch.columns if c not in PLAY_FACT_KEY]
    return upsert(keep, batch, PLAY_FACT_KEY, update_cols=update)


def league_series(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each distinct ``(series_id, leagueid, series_type)`` with the league's name and tier.

    ``leagueid`` is not output, so a series in two leagues with equal name and tier
    gives two equal rows. Unknown leagues give NULL name and tier.
    """
    srs = matches.select("series_id", "leagueid", "series_type").distinct()
    return attach_league(srs, leagues).select(*LEAGUE_SERIES_SCHEMA.fieldNames())


def load_series_fact(spark: SparkSession, matches: DataFrame, dates: DataFrame, current: str, out: str) -> DataFrame:
    """Upsert the series fact into the table at ``current`` and write the next version to ``out``.

    ``out`` must not exist, so no load can overwrite an earlier one. The batch is computed once."""
    target = read_table(spark, current, SERIES_FACT_SCHEMA)
    return write_table(merge_series_fact(target, stage(series_fact(matches, dates))), out, mode="error")


def load_play_fact(spark: SparkSession, plays: DataFrame, matches: DataFrame, dates: DataFrame,
                   current: str, out: str) -> DataFrame:
    """Upsert the play fact into the table at ``current`` and write the next version to ``out``,
    which must not exist."""
    target = read_table(spark, current, PLAY_FACT_SCHEMA)
    return write_table(merge_play_fact(target, stage(play_batch(plays, matches, dates))), out, mode="error")


def run_series_fact(spark: SparkSession, root: str) -> DataFrame:
    """Series fact from ``league_matches`` and ``date_dimension``, upserted into a new table."""
    ws = new_workspace(spark, "series_fact")
    return load_series_fact(spark, read_input(spark, root, "league_matches"),
                            read_input(spark, root, "date_dimension"), f"{ws}/none", f"{ws}/series_fact")


def run_play_fact(spark: SparkSession, root: str) -> DataFrame:
    """Play fact from ``match_players``, ``league_matches`` and ``date_dimension``."""
    ws = new_workspace(spark, "play_fact")
    return load_play_fact(spark, read_input(spark, root, "match_players"),
                          read_input(spark, root, "league_matches"),
                          read_input(spark, root, "date_dimension"), f"{ws}/none", f"{ws}/play_fact")


def run_league_series(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the series dimension in full and return the written table."""
    ws = new_workspace(spark, "league_series")
    df = league_series(read_input(spark, root, "league_matches"), read_input(spark, root, "leagues"))
    return write_table(df, f"{ws}/league_series")
