"""Bronze ingest: plan requests from the control tables, fetch them, land the responses.

An extract is one Spark job over its id table: requests are spread over
``parallelism`` tasks (a real cap on concurrent calls), each task calls the API
for its rows with the configured pause and retries, and the responses are staged
once before landing, so a recomputed task can never land a response twice.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.config import new_workspace, read_input, stage
from matchlake.functions.names import snapshot_path
from matchlake.sources.control import active_endpoint, active_ids, flagged_leagues
from matchlake.schemas import DEFAULT_SOURCE, SNAPSHOT_SCHEMA

Fetcher = Callable[[str], tuple[int, str | None]]


@dataclass(frozen=True)
class ExtractSpec:
    """One bronze extract: which endpoint, which entity, where its ids come from."""

    entity: str
    config_id: int
    id_object: str | None = None        # registry object giving the ids
    ids_from_flagged_leagues: bool = False
    delay_s: float = 0.0                # pause after each call
    retries: int = 0                    # extra attempts after a failed call
    retry_wait_s: float = 0.0           # wait between attempts


# The seven extracts: endpoint config ids, entities and id sources.
EXTRACTS = {
    "leagues": ExtractSpec("leagues", 1),
    "heroes": ExtractSpec("heroes", 2),
    "leagues-team": ExtractSpec("leagues-team", 3, ids_from_flagged_leagues=True),
    "teams-players": ExtractSpec("teams-players", 4, id_object="leagues-team"),
    "players": ExtractSpec("players", 5, id_object="player", delay_s=40.0, retries=2, retry_wait_s=60.0),
    "league-matches": ExtractSpec("league-matches", 6, id_object="leagues"),
    "matches": ExtractSpec("matches", 7, id_object="match", delay_s=40.0),
}

REQUEST_COLUMNS = ["entity", "entity_id", "url"]


def plan_requests(endpoints: DataFrame, spec: ExtractSpec, registry: DataFrame | None = None,
                  leagues: DataFrame | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """``entity, entity_id, url`` for every request of an extract.

    Fails, fetching nothing, when the endpoint is missing or not active. Whole-list
    endpoints give one request with a NULL id; others one per distinct id, with every
    ``{}`` of the URL replaced by the id in plain decimal.
    """
    ep = active_endpoint(endpoints, spec.config_id)
    spark = endpoints.sparkSession
    if spec.id_object is None and not spec.ids_from_flagged_leagues:
        return spark.range(1).select(F.lit(spec.entity).alias("entity"),
                                     F.lit(None).cast("bigint").alias("entity_id"),
                                     F.lit(ep["source_api"]).alias("url"))
    if spec.ids_from_flagged_leagues:
        ids = flagged_leagues(leagues).select(F.col("leagueid").alias("id"))
    else:
        ids = active_ids(registry, spec.id_object, source).select("id")
    url = F.replace(F.lit(ep["source_api"]), F.lit("{}"), F.col("id").cast("string"))
    return ids.select(F.lit(spec.entity).alias("entity"), F.col("id").cast("bigint").alias("entity_id"),
                      url.alias("url"))


class HttpFetcher:
    """A plain HTTP GET returning ``(status, body)``; credentials go in ``headers``."""

    def __init__(self, headers: dict[str, str] | None = None, timeout_s: float = 60.0):
        self.headers = dict(headers or {})
        self.timeout_s = timeout_s

    def __call__(self, url: str) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError) as err:
            return 0, str(err)


FETCH_SCHEMA = "entity string, entity_id bigint, url string, status int, body string, fetched_at timestamp_ntz, attempts int"
FETCHED = ["entity", "entity_id", "url", "status", "body", "fetched_at", "attempts"]
RESPONSES_HELD = 20  # passed on in groups of this size, as a body can be large


def fetch_json(requests: DataFrame, fetcher: Fetcher, delay_s: float = 0.0, retries: int = 0,
               retry_wait_s: float = 0.0, parallelism: int | None = None) -> DataFrame:
    """Call the API once per request row, in Spark tasks.

    Each call is followed by ``delay_s`` of pause; a call that does not return 200 is
    retried up to ``retries`` times, ``retry_wait_s`` apart. ``parallelism`` sets the
    number of tasks, which bounds concurrent calls; by default one per core. A call that
    raises counts as status 0. Returns one row per request with the
    final status, body and the fetch time (UTC, whole seconds).
    """
    # A stated number of partitions is kept by adaptive execution, which would merge small ones.
    requests = requests.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for entity, entity_id, url in batch[REQUEST_COLUMNS].itertuples(index=False):
                attempts = 0
                while True:
                    attempts += 1
                    fetched = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
                    try:
                        status, body = fetcher(url)
                    except Exception as error:  # one broken call must not end the others
                        status, body = 0, f"{type(error).__name__}: {error}"
                    if delay_s:
                        time.sleep(delay_s)
                    if status == 200 or attempts > retries:
                        break
                    if retry_wait_s:
                        time.sleep(retry_wait_s)
                out.append((entity, None if pd.isna(entity_id) else int(entity_id), url, int(status), body,
                            fetched, attempts))
                if len(out) >= RESPONSES_HELD:
                    yield pd.DataFrame(out, columns=FETCHED)
                    out = []
            yield pd.DataFrame(out, columns=FETCHED)

    return requests.select(*REQUEST_COLUMNS).mapInPandas(run, FETCH_SCHEMA)


def land_snapshots(responses: DataFrame, bronze_root: str, landed_at: _dt.datetime | None = None) -> DataFrame:
    """Append successful responses to bronze and return the rows this call landed.

    Each response gets its file-layout name (``<entity>/<entity>[-<id>]-<stamp>.json``)
    and the landing time. Rows are appended under ``entity`` and a per-call
    ``landing`` partition; existing bronze rows are never changed or removed.
    """
    landing = uuid.uuid4().hex
    ts = landed_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = responses.where(F.col("status") == 200).select(
        snapshot_path(F.col("entity"), F.col("entity_id"), F.col("fetched_at")).alias("path"),
        "entity", F.col("entity_id").cast("bigint").alias("entity_id"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(ts).cast("timestamp_ntz").alias("landed_at"), F.col("status").cast("int").alias("status"),
        "body", F.lit(landing).alias("landing"),
    )
    rows.write.option("compression", "zstd").mode("append").partitionBy("entity", "landing").parquet(bronze_root)
    spark = responses.sparkSession
    return read_bronze(spark, bronze_root).where(F.col("landing") == landing).drop("landing")


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Scan landed bronze; ``entity`` and ``landing`` are partition columns, so a filter on
    them prunes folders."""
    schema = StructType([*SNAPSHOT_SCHEMA.fields, StructField("landing", StringType())])
    return spark.read.schema(schema).parquet(bronze_root).select(*SNAPSHOT_SCHEMA.fieldNames(), "landing")


@dataclass
class ExtractResult:
    requests: DataFrame
    landed: DataFrame
    failures: DataFrame


def run_extract(spark: SparkSession, spec: ExtractSpec, endpoints: DataFrame, bronze_root: str,
                fetcher: Fetcher, registry: DataFrame | None = None, leagues: DataFrame | None = None,
                parallelism: int | None = None, delay_s: float | None = None,
                retries: int | None = None, retry_wait_s: float | None = None) -> ExtractResult:
    """Plan, fetch, stage and land one extract; failed ids are reported, not landed.

    One failed id never blocks landing the others.
    """
    requests = plan_requests(endpoints, spec, registry, leagues)
    fetched = fetch_json(
        requests, fetcher,
        delay_s=spec.delay_s if delay_s is None else delay_s,
        retries=spec.retries if retries is None else retries,
        retry_wait_s=spec.retry_wait_s if retry_wait_s is None else retry_wait_s,
        parallelism=parallelism,
    )
    staged = stage(fetched)
    landed = land_snapshots(staged, bronze_root)
    failures = staged.where(F.col("status") != 200).select("entity", "entity_id", "url", "status", "attempts")
    return ExtractResult(requests, landed, failures)


def _planned(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = EXTRACTS[entity]
    registry = read_input(spark, root, "registry") if spec.id_object else None
    leagues = read_input(spark, root, "leagues") if spec.ids_from_flagged_leagues else None
    return plan_requests(read_input(spark, root, "endpoints"), spec, registry, leagues)


def run_extract_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Planned request of the league list extract (endpoint 1)."""
    return _planned(spark, root, "leagues")


def run_extract_heroes(spark: SparkSession, root: str) -> DataFrame:
    """Planned request of the hero list extract (endpoint 2)."""
    return _planned(spark, root, "heroes")


def run_extract_league_teams(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests of the league team lists (endpoint 3, flagged leagues)."""
    return _planned(spark, root, "leagues-team")


def run_extract_team_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests of the team rosters (endpoint 4, registered teams)."""
    return _planned(spark, root, "teams-players")


def run_extract_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests of the player profiles (endpoint 5, registered accounts)."""
    return _planned(spark, root, "players")


def run_extract_league_match_lists(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests of the league match lists (endpoint 6, registered leagues)."""
    return _planned(spark, root, "league-matches")


def run_extract_match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests of the match documents (endpoint 7, registered matches)."""
    return _planned(spark, root, "matches")


def run_active_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the endpoint lookup returns, over every config id of the table.

    Ids whose endpoint is inactive fail the lookup and give no row here.
    """
    endpoints = read_input(spark, root, "endpoints")
    return endpoints.where(F.col("is_active") == F.lit(True)).select("config_id", "source_api", "is_active")


# Request plans per endpoint: (config id, registry object or None for whole lists).
REQUEST_PLANS = [(1, None), (2, None), (4, "leagues-team"), (5, "player"), (6, "leagues"), (7, "match")]


def build_fetch_requests(endpoints: DataFrame, registry: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """``config_id, id, url`` for the registry-driven endpoints and the whole-list ones.

    Endpoint activity is not checked here. The endpoint table has one row per config
    id, so joining it to the ids adds no rows.
    """
    spark = endpoints.sparkSession
    parts = []
    for config_id, obj in REQUEST_PLANS:
        if obj is None:
            ids = spark.range(1).select(F.lit(None).cast("bigint").alias("id"))
        else:
            ids = active_ids(registry, obj, source).select("id")
        parts.append(ids.select(F.lit(config_id).alias("config_id"), "id"))
    all_ids = parts[0]
    for p in parts[1:]:
        all_ids = all_ids.unionByName(p)
    ep = endpoints.select("config_id", "source_api")
    joined = all_ids.join(F.broadcast(ep), "config_id")
    url = F.when(F.col("id").isNull(), F.col("source_api")).otherwise(
        F.replace(F.col("source_api"), F.lit("{}"), F.col("id").cast("string")))
    return joined.select("config_id", "id", url.alias("url"))


def run_build_fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return build_fetch_requests(read_input(spark, root, "endpoints"), read_input(spark, root, "registry"))


def run_active_ids(spark: SparkSession, root: str) -> DataFrame:
    """Active ids of the four registry objects from the main source."""
    reg = read_input(spark, root, "registry")
    out = None
    for obj in ["leagues", "leagues-team", "player", "match"]:
        part = active_ids(reg, obj, DEFAULT_SOURCE)
        out = part if out is None else out.unionByName(part)
    return out


def run_flagged_leagues(spark: SparkSession, root: str) -> DataFrame:
    return flagged_leagues(read_input(spark, root, "leagues"))


# Expected-result SQL (DuckDB) for the request plans and lookups, used by the tests.
ACTIVE_ENDPOINT_SQL = "select config_id, source_api, is_active from endpoints where is_active"
ACTIVE_IDS_SQL = """
select distinct object, id_column_value as id from registry
where source = 'matchfeed' and is_active and object in ('leagues', 'leagues-team', 'player', 'match')
"""
FLAGGED_LEAGUES_SQL = "select distinct leagueid from leagues where is_etl_active"
BUILD_FETCH_REQUESTS_SQL = """
with p(config_id, object) as (values (4, 'leagues-team'), (5, 'player'), (6, 'leagues'), (7, 'match')),
ids as (select distinct p.config_id, r.id_column_value as id from registry r join p on r.object = p.object
        where r.source = 'matchfeed' and r.is_active)
select e.config_id, ids.id, replace(e.source_api, '{}', cast(ids.id as varchar)) as url
from ids join endpoints e on e.config_id = ids.config_id
union all
select config_id, null, source_api from endpoints where config_id in (1, 2)
"""


def _extract_sql(entity: str, config_id: int, object_name: str) -> str:
    return f"""
select '{entity}' as entity, id as entity_id, replace(e.source_api, '{{}}', cast(id as varchar)) as url
from (select distinct id_column_value as id from registry
      where object = '{object_name}' and source = 'matchfeed' and is_active) i
cross join (select source_api from endpoints where config_id = {config_id}) e
"""


EXTRACT_LEAGUES_SQL = "select 'leagues' as entity, cast(null as bigint) as entity_id, source_api as url from endpoints where config_id = 1"
EXTRACT_HEROES_SQL = "select 'heroes' as entity, cast(null as bigint) as entity_id, source_api as url from endpoints where config_id = 2"
EXTRACT_LEAGUE_TEAMS_SQL = """
select 'leagues-team' as entity, leagueid as entity_id, replace(e.source_api, '{}', cast(leagueid as varchar)) as url
from (select distinct leagueid from leagues where is_etl_active) l
cross join (select source_api from endpoints where config_id = 3) e
"""
EXTRACT_TEAM_ROSTERS_SQL = _extract_sql("teams-players", 4, "leagues-team")
EXTRACT_PLAYER_PROFILES_SQL = _extract_sql("players", 5, "player")
EXTRACT_LEAGUE_MATCH_LISTS_SQL = _extract_sql("league-matches", 6, "leagues")
EXTRACT_MATCH_DOCUMENTS_SQL = _extract_sql("matches", 7, "match")
