"""How good teams are: strengths from all results, and form as known before each match."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input, stage
from matchlake.operators.running import running
from matchlake.operators.tables import assign_surrogate_keys

FORM_MATCHES = 10


def team_games(matches: DataFrame) -> DataFrame:
    """Two rows per match between different teams: ``match_id, start_time, team_id, opponent_id, won`` (NULL: undecided)."""
    def side(team: str, other: str, won):
        return F.struct("match_id", "start_time", F.col(team).alias("team_id"), F.col(other).alias("opponent_id"),
                        won.cast("long").alias("won"))
    return matches.where("radiant_team_id <> dire_team_id").select(F.inline(F.array(
        side("radiant_team_id", "dire_team_id", F.col("radiant_win")),
        side("dire_team_id", "radiant_team_id", ~F.col("radiant_win")))))


@F.udf(VectorUDT())
def _difference(size, team, opponent):
    """1 at the team's place and -1 at its opponent's, if it has one."""
    return SparseVector(size, {team: 1.0} if opponent is None else {team: 1.0, opponent: -1.0})


def team_strength(matches: DataFrame) -> DataFrame:
    """``team_id, n_games, n_wins, strength`` of every team with a decided game.

    Strengths are those under which the results are likeliest when a team of strength a beats one of strength b with
    probability a / (a + b). Each team also has one win and one loss against an opponent of strength 1, so teams
    without a loss stay finite and separate groups of teams share one scale.

    With logarithms of strengths this is a logistic regression on the difference of two teams. Games are counted per pair
    first, so the fit reads one or two rows per pair of teams. The optimiser keeps one number per team on the driver.
    """
    games = team_games(matches.where("radiant_win is not null"))
    teams = games.groupBy("team_id").agg(F.count("*").alias("n_games"), F.sum("won").alias("n_wins"))
    teams = stage(assign_surrogate_keys(teams.withColumn("place", F.lit(None).cast("long")), "place", ["team_id"], base=0)
                  .withColumn("place", F.col("place") - 1))
    size = F.lit(teams.count())
    place = teams.select("team_id", "place")
    pairs = (games.where("team_id < opponent_id").groupBy("team_id", "opponent_id", F.col("won").alias("label")).agg(F.count("*").alias("n"))
             .join(place, "team_id").join(place.toDF("opponent_id", "other"), "opponent_id").select("place", "other", "label", "n"))
    virtual = place.select("place", F.lit(None).cast("long").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("label"),
                           F.lit(1).cast("long").alias("n"))
    rows = stage(pairs.unionByName(virtual).select(
        _difference(size, "place", "other").alias("features"), F.col("label").cast("double").alias("label"), F.col("n").cast("double").alias("n")))
    fitted = LogisticRegression(fitIntercept=False, weightCol="n", maxIter=1000, tol=1e-12).fit(rows)
    alone = teams.withColumn("features", _difference(size, "place", F.lit(None).cast("long")))
    return fitted.transform(alone).select(
        "team_id", "n_games", "n_wins", F.exp(vector_to_array("rawPrediction")[1]).alias("strength"))


def team_form(matches: DataFrame) -> DataFrame:
    """Per match and team, what was known of the team when the match began.

    Only matches with a smaller ``start_time`` count. ``form_won`` of the last ``form_played`` decided ones, at most
    ``FORM_MATCHES``, were won; ``met`` and ``beaten`` count decided matches against this opponent.
    """
    games = team_games(matches.where("start_time is not null"))
    decided, won = F.col("won").isNotNull().cast("long"), F.coalesce("won", F.lit(0))
    known = running(games, ["team_id"], "start_time",
                    sums={"n_before": F.lit(1), "decided": decided, "wins": won}, maxima={"last_start": F.col("start_time")})
    known = stage(running(known, ["team_id", "opponent_id"], "start_time", sums={"met": decided, "beaten": won}))
    # Number the decided matches of a team, equal times by match, with the wins up to each.
    same = known.where("won is not null").select("team_id", "start_time", "match_id", "won", "decided", "wins")
    moment = F.sort_array(F.collect_list(F.struct("match_id", "won")))
    results = same.groupBy("team_id", "start_time", "decided", "wins").agg(moment.alias("now")).select(
        "team_id", "decided", "wins", F.posexplode("now").alias("at", "game"), "now")
    numbered = results.select(
        "team_id", (F.col("decided") + F.col("at") + 1 + FORM_MATCHES).alias("decided"),
        (F.col("wins") + F.aggregate(F.slice("now", F.lit(1), F.col("at") + 1), F.lit(0).cast("long"), lambda n, g: n + g["won"])).alias("old_wins"))
    return known.join(numbered, ["team_id", "decided"], "left").select(
        "match_id", "team_id", "opponent_id", "n_before", (F.col("start_time") - F.col("last_start")).alias("rest_seconds"),
        F.least("decided", F.lit(FORM_MATCHES)).cast("int").alias("form_played"),
        (F.col("wins") - F.coalesce("old_wins", F.lit(0))).cast("int").alias("form_won"), "met", "beaten")


def run_team_strength(spark: SparkSession, root: str) -> DataFrame:
    return team_strength(read_input(spark, root, "league_matches"))


def run_team_form(spark: SparkSession, root: str) -> DataFrame:
    return team_form(read_input(spark, root, "league_matches"))
