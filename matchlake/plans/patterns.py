"""What recurs over many matches: hero combinations, orders of objectives, and nearly equal team names."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input, stage
from matchlake.operators.records import value_map
from matchlake.operators.snapshots import with_name_ids
from matchlake.plans.bronze import newest_documents


def _share(permille: int, n: int) -> float:
    """A minimum support that asks for exactly ``ceil(permille * n / 1000)`` of ``n`` rows, whatever the rounding."""
    return max(-(-permille * n // 1000) - 0.5, 0.5) / max(n, 1)


def drafts(plays: DataFrame, matches: DataFrame) -> DataFrame:
    """``heroes`` (distinct, ascending) of each side of each match, and whether it ``won`` (NULL: undecided)."""
    sides = (plays.where("isradiant is not null and hero_id is not null").groupBy("match_id", "isradiant")
             .agg(F.sort_array(F.collect_set("hero_id")).alias("heroes")))
    return sides.join(matches.select("match_id", "radiant_win"), "match_id", "left").select(
        "heroes", (F.col("radiant_win") == F.col("isradiant")).alias("won"))


def draft_combinations(plays: DataFrame, matches: DataFrame, permille: int = 1) -> DataFrame:
    """Sets of two or more heroes that at least ``permille`` of all sides contain, with decided and won sides.

    Frequent sets are found by FP-growth. Each side then meets the sets that begin with a pair of its heroes, and
    those it holds completely are counted.
    """
    sides = stage(drafts(plays, matches))
    growth = FPGrowth(itemsCol="heroes", minSupport=_share(permille, sides.count())).fit(sides)
    sets = growth.freqItemsets.where(F.size("items") > 1).select(F.sort_array("items").alias("items")).withColumn(
        "pair", F.slice("items", 1, 2))
    pairs = F.flatten(F.transform("heroes", lambda a: F.transform(F.filter("heroes", lambda b: b > a), lambda b: F.array(a, b))))
    held = (sides.select("heroes", "won", F.explode(pairs).alias("pair")).join(stage(sets), "pair")
            .where(F.size(F.array_except("items", "heroes")) == 0))
    return held.groupBy("items").agg(
        F.count("*").alias("n_sides"), F.count("won").alias("n_decided"), F.count_if("won").alias("n_won")).select(
        F.array_join(F.transform("items", lambda i: i.cast("string")), ",").alias("heroes"), "n_sides", "n_decided", "n_won")


def objective_events(snapshots: DataFrame) -> DataFrame:
    """``events`` of each newest match document by time, named by type and team, and ``radiant_win`` (NULL: undecided)."""
    docs = newest_documents(with_name_ids(snapshots), "matches", kinds="{").withColumn("doc", value_map(F.col("body")))
    found = F.from_json(F.to_json(F.col("doc")["objectives"]), "array<struct<time: double, type: string, team: string>>")
    timed = F.transform(found, lambda e, i: F.struct(e["time"].alias("time"), i.alias("place"), F.concat(e["type"], F.lit(":"), e["team"]).alias("name")))
    known = F.array_sort(F.filter(timed, lambda e: e["time"].isNotNull() & e["name"].isNotNull()))
    won = F.to_json(F.col("doc")["radiant_win"])
    return docs.select(F.transform(known, lambda e: e["name"]).alias("events"),
                       F.when(won == "true", True).when(won == "false", False).alias("radiant_win")).where(F.size("events") > 0)


def objective_sequences(snapshots: DataFrame, permille: int = 50) -> DataFrame:
    """Sequences of two or more events that at least ``permille`` of the matches with events contain in this order.

    Frequent sequences are found by PrefixSpan. Each match then meets the sequences that begin with two of its
    events in their order, and those it contains completely are counted.
    """
    games = stage(objective_events(snapshots))
    span = PrefixSpan(minSupport=_share(permille, games.count()), maxPatternLength=2**31 - 1)
    found = span.findFrequentSequentialPatterns(games.select(F.transform("events", lambda e: F.array(e)).alias("sequence")))
    sequences = stage(found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("names")).withColumn("pair", F.slice("names", 1, 2)))
    later = F.transform("events", lambda a, i: F.transform(F.slice("events", i + 2, F.size("events")), lambda b: F.array(a, b)))
    met = games.select("events", "radiant_win", F.explode(F.array_distinct(F.flatten(later))).alias("pair")).join(sequences, "pair")
    # Taking each name where it first comes next finds a sequence whenever it is there.
    taken = F.aggregate("events", F.lit(0), lambda n, e: F.when(F.get("names", n) == e, n + 1).otherwise(n))
    return met.where(taken == F.size("names")).groupBy("names").agg(
        F.count("*").alias("n_matches"), F.count("radiant_win").alias("n_decided"), F.count_if("radiant_win").alias("n_radiant_won")).select(
        F.array_join("names", " > ").alias("sequence"), "n_matches", "n_decided", "n_radiant_won")


def name_pieces(teams: DataFrame) -> DataFrame:
    """``name`` (lower case, single spaces) and its distinct runs of three characters, for each distinct name of a team."""
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    size = F.char_length("name")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(size - 2, F.lit(1))), lambda i: F.substr("name", i, F.lit(3)))
    return teams.select(name.alias("name")).where("name <> ''").distinct().withColumn("pieces", F.array_distinct(runs))


def similar_names(names: DataFrame, percent: int = 60) -> DataFrame:
    """``name, other, similarity``: pairs of names that share at least ``percent`` of their pieces.

    The pieces of a name are ordered from rare to common. Two names that are similar enough must share one of their
    first pieces, so only names that do are compared.
    """
    names = stage(names)
    counts = names.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    ranked = names.select("name", F.explode("pieces").alias("piece")).join(counts, "piece").groupBy("name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "piece"))), lambda p: p["piece"]).alias("pieces"))
    ranked = stage(ranked.withColumn("size", F.size("pieces")))
    needed = F.ceil(F.col("size") * percent / 100).cast("int")
    first = ranked.select("name", "size", F.explode(F.slice("pieces", F.lit(1), F.col("size") - needed + 1)).alias("piece"))
    other = first.toDF("other", "other_size", "piece")
    close = (F.col("name") < F.col("other")) & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
    pairs = first.join(other, "piece").where(close).select("name", "other").distinct()
    pieces = ranked.select("name", "pieces")
    both = pairs.join(pieces, "name").join(pieces.toDF("other", "others"), "other")
    shared, union = F.size(F.array_intersect("pieces", "others")), F.size(F.array_union("pieces", "others"))
    return both.where(100 * shared >= percent * union).select("name", "other", (shared / union).alias("similarity"))


def duplicate_teams(teams: DataFrame, rosters: DataFrame) -> DataFrame:
    """Pairs of teams with equal or similar names, and how many accounts both rosters list."""
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    named = stage(teams.select("team_id", name.alias("name")).where("name <> ''"))
    other = named.toDF("other_id", "other")
    similar = similar_names(name_pieces(teams))
    equal = named.join(other, F.col("name") == F.col("other")).where("team_id < other_id").select("team_id", "other_id", F.lit(1.0).alias("similarity"))
    near = similar.join(named, "name").join(other, "other").select("team_id", "other_id", "similarity")
    pairs = stage(equal.unionByName(near).select(
        F.least("team_id", "other_id").alias("team_a"), F.greatest("team_id", "other_id").alias("team_b"), "similarity"))
    listed = rosters.select("team_id", "account_id").distinct()
    shared = (pairs.join(listed.toDF("team_a", "account_id"), "team_a").join(listed.toDF("team_b", "account_id"), ["team_b", "account_id"])
              .groupBy("team_a", "team_b").agg(F.count("*").alias("n_shared")))
    return pairs.join(shared, ["team_a", "team_b"], "left").select(
        "team_a", "team_b", "similarity", F.coalesce("n_shared", F.lit(0)).alias("n_shared"))


def run_draft_combinations(spark: SparkSession, root: str) -> DataFrame:
    return draft_combinations(read_input(spark, root, "match_players"), read_input(spark, root, "league_matches"))


def run_objective_sequences(spark: SparkSession, root: str) -> DataFrame:
    return objective_sequences(read_input(spark, root, "snapshots"))


def run_duplicate_teams(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_teams(read_input(spark, root, "teams"), read_input(spark, root, "rosters"))
