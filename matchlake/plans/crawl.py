"""One run of the whole lake: fetch, load and register every object type in turn, then rebuild gold."""

from __future__ import annotations

import datetime as _dt
import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import stage
from matchlake.operators.tables import is_data_error, register_ids, write_table
from matchlake.plans import silver
from matchlake.plans.gold import league_series, load_play_fact, load_series_fact
from matchlake.plans.ingest import EXTRACTS, land_snapshots, plan_requests, read_bronze
from matchlake.schemas import DEFAULT_SOURCE
from matchlake.sources.control import active_endpoint

log = logging.getLogger(__name__)

# Answers requests (entity, entity_id, url) with the same columns, status, body and fetched_at.
Fetch = Callable[[DataFrame], DataFrame]
# The table whose ids each entity's load registers: table, registry object, id column.
REGISTERED = {
    "leagues": ("leagues", "leagues", "leagueid"), "leagues-team": ("teams", "leagues-team", "team_id"),
    "teams-players": ("rosters", "player", "account_id"), "league-matches": ("league_matches", "match", "match_id"),
}


def _loads(entity: str, bronze: DataFrame, tables: dict[str, DataFrame], registry: DataFrame, run_ts: _dt.datetime,
           out: str) -> dict[str, Callable[[], DataFrame]]:
    """The loads that read an entity, by table; the first one is the entity's own table."""
    @functools.cache
    def docs() -> DataFrame:  # chosen once for the six loads that read them
        return silver.match_documents(bronze, registry)

    def child(field: str) -> Callable[[], DataFrame]:
        return lambda: silver.load_match_child(bronze, None, registry, field, run_ts, out, docs=docs()).table

    steps = f"{out}/steps/{entity}"  # loads also write a registry of their own, which this run replaces
    return {
        "leagues": {"leagues": lambda: silver.load_leagues(bronze, tables["leagues"], registry, run_ts, steps).table},
        "heroes": {"heroes": lambda: silver.load_heroes(bronze, f"{out}/heroes"),
                   "hero_roles": lambda: silver.load_hero_roles(bronze, f"{out}/hero_roles")},
        "leagues-team": {"teams": lambda: silver.load_teams(bronze, tables["teams"], registry, run_ts, steps).table},
        "teams-players": {"rosters": lambda: silver.load_rosters(bronze, tables["rosters"], registry, run_ts, steps).table},
        "players": {"people": lambda: silver.load_people(bronze, registry, run_ts, out, current=tables["people"]).table},
        "league-matches": {"league_matches": lambda: silver.load_league_matches(
            bronze, tables["league_matches"], registry, run_ts, steps).table},
        "matches": {"match_details": lambda: silver.load_match_details(bronze, None, registry, run_ts, out, docs=docs()).table,
                    **{f"match_{f}": child(f) for f in ("chat", "objectives", "picks_bans", "draft_timings")},
                    "match_players": lambda: silver.load_match_players(
                        bronze, tables["match_players"], registry, run_ts, out, docs=docs()).table},
    }[entity]


def crawl_and_load(spark: SparkSession, endpoints: DataFrame, tables: dict[str, DataFrame], fetch: Fetch, run_ts: _dt.datetime,
                   out: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fetch and load all object types from ``tables``, the current ones by name, and report one row per entity.

    Each load sees what the loads before it left: new ids are active at once and drive the next fetch. Responses are landed in
    ``out/bronze``, tables written under ``out``. The run ends before any fetch when an endpoint is missing or inactive. A
    load that its data fails is logged, registers nothing and does not stop the others.
    """
    for spec in EXTRACTS.values():
        active_endpoint(endpoints, spec.config_id)
    tables = dict(tables)
    registry = tables["registry"]
    n_ids = registry.count()
    report = []
    for entity, spec in EXTRACTS.items():
        requests = stage(plan_requests(endpoints, spec, registry, tables["leagues"], source))
        responses = stage(fetch(requests))
        n_landed = land_snapshots(responses, f"{out}/bronze", run_ts).count()
        failed = responses.where("status <> 200").groupBy("status").count().collect()
        if failed:
            log.warning("%s: failed requests by status: %s", entity, {r["status"]: r["count"] for r in failed})
        bronze = read_bronze(spark, f"{out}/bronze").drop("landing")
        n_rows = []
        for name, load in _loads(entity, bronze, tables, registry, run_ts, out).items():
            try:
                tables[name] = load()
                n_rows.append(tables[name].count())
            except Exception as error:
                if not is_data_error(error):
                    raise
                log.exception("load of %s failed", name)
                n_rows.append(None)
        n_new = 0
        if entity in REGISTERED and n_rows[0] is not None:
            name, object_name, column = REGISTERED[entity]
            registry = write_table(register_ids(registry, tables[name], source, object_name, column, run_ts, default_active=True),
                                   f"{out}/registry/after={entity}")
            n_new, n_ids = registry.count() - n_ids, registry.count()
        report.append((entity, requests.count(), n_landed, n_new, n_rows[0]))
    write_table(league_series(tables["league_matches"], tables["leagues"]), f"{out}/league_series")
    load_series_fact(spark, tables["league_matches"], tables["date_dimension"], f"{out}/none", f"{out}/series_fact")
    load_play_fact(spark, tables["match_players"], tables["league_matches"], tables["date_dimension"], f"{out}/none", f"{out}/play_fact")
    return spark.createDataFrame(report, "entity string, n_requests bigint, n_landed bigint, n_new_ids bigint, n_rows bigint")
