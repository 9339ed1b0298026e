"""Id discovery: which leagues, teams, accounts and matches the newest snapshots reach.

Each newest usable snapshot is an edge list from the id it was fetched for to the
ids it mentions. Starting from the flagged leagues, a breadth-first search over
that edge table runs as one join per level, with each level's frontier staged so
the plan never grows; it stops when a level adds nothing.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input, stage
from matchlake.functions.json import read_text_fields
from matchlake.operators.records import parses_as, to_records
from matchlake.operators.tables import write_table
from matchlake.operators.snapshots import latest_per_entity, successful
from matchlake.sources.control import flagged_leagues

# Which node each per-id entity was fetched for.
ENTITY_NODE = {"leagues-team": "league", "league-matches": "league", "teams-players": "team",
               "matches": "match"}


def discovery_edges(snapshots: DataFrame) -> DataFrame:
    """``(src_object, src_id, dst_object, dst_id)`` from the newest usable snapshot of each id."""
    docs = latest_per_entity(
        successful(snapshots, list(ENTITY_NODE)).where(parses_as(F.col("body")))
        .select("entity", "entity_id", "path", "fetched_at", "body"))
    recs = to_records(docs, keep=["entity", "entity_id"]).withColumn(
        "_f", read_text_fields(F.col("record"), ["team_id", "match_id", "account_id", "leagueid",
                                                 "radiant_team_id", "dire_team_id", "players"]))
    f = F.col("_f")

    def edge(dst_object: str, text) -> F.Column:
        return F.struct(F.lit(dst_object).alias("dst_object"), text.try_cast("bigint").alias("dst_id"))

    players = F.transform(F.coalesce(F.from_json(f["players"], "array<string>"), F.array().cast("array<string>")),
                          lambda p: edge("account", F.get_json_object(p, "$.account_id")))
    e = F.col("entity")
    targets = (F.when(e == "leagues-team", F.array(edge("team", f["team_id"])))
               .when(e == "league-matches", F.array(edge("match", f["match_id"])))
               .when(e == "teams-players", F.array(edge("account", f["account_id"])))
               .when(e == "matches", F.concat(F.array(edge("league", f["leagueid"]), edge("team", f["radiant_team_id"]),
                                                      edge("team", f["dire_team_id"])), players)))
    node = F.create_map(*[x for k, v in ENTITY_NODE.items() for x in (F.lit(k), F.lit(v))])
    out = recs.select(node[e].alias("src_object"), F.col("entity_id").alias("src_id"), F.inline(targets))
    return out.where(F.col("dst_id").isNotNull() & F.col("src_id").isNotNull()).distinct()


def id_discovery_closure(leagues: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(object, id, depth)`` of every node reachable from the flagged leagues.

    ``depth`` is the fewest edges from any start node. Each level is one join of the
    frontier with the edge table and one anti join with the nodes seen so far.
    """
    edges = stage(discovery_edges(snapshots))
    folder = new_workspace(snapshots.sparkSession, "discovery")
    seen = write_table(flagged_leagues(leagues).select(F.lit("league").alias("object"), F.col("leagueid").alias("id"),
                                                 F.lit(0).alias("depth")), f"{folder}/level=0")
    frontier = seen
    for depth in count(1):
        reached = (frontier.join(edges, (frontier.object == edges.src_object) & (frontier.id == edges.src_id))
                   .select(F.col("dst_object").alias("object"), F.col("dst_id").alias("id")).distinct())
        frontier = write_table(reached.join(seen.select("object", "id"), ["object", "id"], "left_anti")
                               .withColumn("depth", F.lit(depth)), f"{folder}/level={depth}")
        # All levels lie in one folder and are read as one table, however many there are.
        seen = seen.sparkSession.read.parquet(folder).drop("level")
        if frontier.isEmpty():
            return seen


def run_id_discovery_closure(spark: SparkSession, root: str) -> DataFrame:
    return id_discovery_closure(read_input(spark, root, "leagues"), read_input(spark, root, "snapshots"))
