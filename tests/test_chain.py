"""The whole chain on a fake API: extract, land, load silver, rebuild gold.

The fake fetcher answers each planned URL with the newest successful body the test
tables hold for that id; no request leaves the process.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from matchlake.config import run_stamp_of
from matchlake.operators.snapshots import latest_per_entity, successful
from matchlake.plans import gold, silver
from matchlake.plans.ingest import EXTRACTS, plan_requests, read_bronze, run_extract


class TableFetcher:
    """Serves ``url -> (status, body)`` from a prepared mapping; unknown URLs get 404."""

    def __init__(self, answers: dict[str, str]):
        self.answers = answers

    def __call__(self, url):
        body = self.answers.get(url)
        return (200, body) if body is not None else (404, '{"error": "Not Found"}')


def test_extract_load_and_model(spark, sf0001):
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in
              ["endpoints", "registry", "snapshots", "league_matches", "date_dimension", "leagues"]}
    spec = EXTRACTS["league-matches"]
    plan = plan_requests(tables["endpoints"], spec, tables["registry"])
    newest = latest_per_entity(successful(tables["snapshots"], "league-matches")
                               .select("entity", "entity_id", "path", "fetched_at", "body"))
    answers = {r.url: r.body for r in plan.join(newest.select("entity_id", "body"), "entity_id").collect()}
    bronze_root = tempfile.mkdtemp(prefix="bronze-")
    result = run_extract(spark, spec, tables["endpoints"], bronze_root, TableFetcher(answers),
                         registry=tables["registry"], parallelism=3, delay_s=0)
    planned = plan.count()
    assert result.landed.count() == len(answers)
    assert result.failures.count() == planned - len(answers)
    bronze = read_bronze(spark, bronze_root).drop("landing")
    assert bronze.where(F.col("path").startswith("league-matches/league-matches-")).count() == len(answers)
    work = tempfile.mkdtemp(prefix="chain-")
    loaded = silver.load_league_matches(bronze, tables["league_matches"], tables["registry"], run_stamp_of(bronze),
                                        work)
    next_matches = loaded.table
    listed = silver.league_match_records(bronze, tables["registry"]).count()
    assert next_matches.count() >= tables["league_matches"].count()
    assert listed > 0
    assert loaded.registry.where("object = 'match'").count() >= next_matches.select("match_id").distinct().count()
    facts = gold.load_series_fact(spark, next_matches, tables["date_dimension"], f"{work}/none", f"{work}/series_fact")
    assert facts.count() > 0
    assert facts.where("win_count < 0 or lost_count < 0").count() == 0
