"""Silver loads: merge the newest bronze snapshots into current-state tables.

Every load follows one shape:

1. keep the snapshots of active ids (registry) and pick the newest usable one per id;
2. turn the chosen bodies into typed records (by name; strict loads reject unknown keys);
3. validate the batch in one aggregate pass and fail before writing anything;
4. merge into the current table (upsert, full replace or replace-by-match) and write
   the next version to a new folder;
5. register the ids the table now holds, for the next extract.

Each function returns the next table as a DataFrame read back from where it was
written, so the caller sees exactly what was stored.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input, run_stamp_of, stage
from matchlake.functions.json import convert, read_text_fields
from matchlake.functions.names import name_id
from matchlake.operators.records import (
    bind_by_name, conform_to_schema, explode_children, hoist_fields, membership_flag, parses_as,
    record_keys, to_records,
)
from matchlake.operators.snapshots import newest_usable, successful, with_name_ids
from matchlake.operators.tables import (
    assign_surrogate_keys, check_constraints, max_key, raise_on_violations, register_ids, replace_groups, upsert,
    write_table,
)
from matchlake.plans.bronze import newest_whole_list
from matchlake.schemas import (
    DEFAULT_SOURCE, HERO_COLUMNS, HERO_MAX_LEN, HERO_ROLE_MAX_LEN, LEAGUE_COLUMNS, LEAGUE_MATCH_COLUMNS,
    LEAGUE_MATCH_REQUIRED, LEAGUE_MATCH_SCHEMA, LEAGUE_SCHEMA, MATCH_CHILD_FIELDS, MATCH_DETAIL_COLUMNS,
    MATCH_DETAIL_SCHEMA, MATCH_PLAYER_FIELDS, MATCH_PLAYER_SCHEMA, PEOPLE_COLUMNS, REGISTRY_SCHEMA,
    ROSTER_FIELDS, ROSTER_NAME_MAX_LEN, ROSTER_SCHEMA, TEAM_FIELDS, TEAM_SCHEMA,
)
from matchlake.sources.control import active_ids

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """The next version of a table and, for loads that register ids, of the registry."""

    table: DataFrame
    registry: DataFrame | None = None


def named_files(snapshots: DataFrame, entity: str) -> DataFrame:
    """Successful snapshots of ``entity`` keyed by the id in their file name.

    The file name is the authority on which id a response belongs to, as it is for
    the file-per-response layout; ``entity_id`` is taken from it.
    """
    return with_name_ids(successful(snapshots, entity).select("entity", "path", "fetched_at", "body"))


def newest_active(snapshots: DataFrame, entity: str, ids: DataFrame | None, kinds: str = "[{") -> DataFrame:
    """The newest usable snapshot of each active id of ``entity``, body included.

    Usable means status 200 and a body that parses with a root among ``kinds``, so a
    truncated response never hides an older good one. ``ids=None`` means every id.
    """
    return newest_usable(named_files(snapshots, entity), parses_as(F.col("body"), kinds), ("entity_id",), ids)


def _ts(run_ts: _dt.datetime):
    return F.lit(run_ts).cast("timestamp_ntz")


def _audit(df: DataFrame, run_ts: _dt.datetime, created: bool = True) -> DataFrame:
    out = df.withColumn("created", _ts(run_ts)) if created else df
    return out.withColumn("modified", _ts(run_ts))


def _log_counts(name: str, batch: DataFrame, key: str) -> None:
    row = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
    log.info("%s batch: %s rows, %s distinct %s", name, row["rows"], row["keys"], key)


# --- heroes ----------------------------------------------------------------------------

def hero_batch(snapshots: DataFrame) -> DataFrame:
    """Elements of the newest hero list bound by name, roles dropped."""
    recs = to_records(newest_whole_list(snapshots, "heroes"), keep=[])
    return conform_to_schema(recs, HERO_COLUMNS)


def hero_role_batch(snapshots: DataFrame) -> DataFrame:
    """``(sk, id, role)``: one row per role of each hero of the newest list; sk is 1..n."""
    recs = to_records(newest_whole_list(snapshots, "heroes"), keep=[])
    recs = recs.withColumn("_f", read_text_fields(F.col("record"), ["id", "roles"]))
    f = F.col("_f")
    roles = recs.select(convert(f["id"], "int", "id").alias("id"),
                        F.explode(F.from_json(f["roles"], "array<string>")).alias("role"))
    keyed = stage(roles.select(F.lit(None).cast("bigint").alias("sk"), "id", "role"))
    return assign_surrogate_keys(keyed, "sk", ["id", "role"])


def load_heroes(snapshots: DataFrame, table_path: str) -> DataFrame:
    """Replace the hero table with the newest hero list, after checking string lengths."""
    batch = stage(hero_batch(snapshots))
    raise_on_violations(check_constraints(batch, "heroes", max_len=HERO_MAX_LEN))
    return write_table(batch, table_path)


def load_hero_roles(snapshots: DataFrame, table_path: str) -> DataFrame:
    """Replace the hero-to-role bridge, after checking role lengths."""
    batch = stage(hero_role_batch(snapshots))
    raise_on_violations(check_constraints(batch, "hero_roles", max_len={"role": HERO_ROLE_MAX_LEN}))
    return write_table(batch, table_path)


# --- leagues and teams -----------------------------------------------------------------

def league_batch(snapshots: DataFrame) -> DataFrame:
    """Elements of the newest league list bound by name."""
    return conform_to_schema(to_records(newest_whole_list(snapshots, "leagues"), keep=[]), LEAGUE_COLUMNS)


def load_leagues(snapshots: DataFrame, leagues: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
                 out: str, source: str = DEFAULT_SOURCE) -> LoadResult:
    """Upsert the newest league list and register every league id.

    Present leagues take the batch's ticket, banner, tier and name (NULLs overwrite)
    and keep their flag; new leagues start with ``is_etl_active`` false.
    """
    batch = stage(league_batch(snapshots))
    raise_on_violations(check_constraints(batch, "leagues", unique=[["leagueid"]]))
    target = leagues.select(*LEAGUE_SCHEMA.fieldNames())
    nxt = write_table(upsert(target, batch, ["leagueid"], update_cols=["ticket", "banner", "tier", "name"],
                             insert_defaults={"is_etl_active": F.lit(False)}), f"{out}/leagues")
    reg = write_table(register_ids(registry, nxt, source, "leagues", "leagueid", run_ts), f"{out}/registry")
    return LoadResult(nxt, reg)


def team_batch(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Team records of the newest list of every active league, with their snapshot order."""
    ids = active_ids(registry, "leagues").select("id")
    docs = newest_active(snapshots, "leagues-team", ids)
    recs = to_records(docs, keep=["path", "fetched_at"])
    return bind_by_name(recs, TEAM_FIELDS, keep=["path", "fetched_at", "pos"])


def load_teams(snapshots: DataFrame, teams: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
               out: str, source: str = DEFAULT_SOURCE) -> LoadResult:
    """Upsert the newest team lists; a team in several lists takes its newest record.

    Order of preference: newest stamp, then the larger path, then the later element.
    """
    batch = stage(team_batch(snapshots, registry))
    target = teams.select(*TEAM_SCHEMA.fieldNames())
    merged = upsert(target, batch, ["team_id"], update_cols=[c for c in TEAM_SCHEMA.fieldNames() if c != "team_id"],
                    order_by=["fetched_at", "path", "pos"])
    nxt = write_table(merged, f"{out}/teams")
    reg = write_table(register_ids(registry, batch, source, "leagues-team", "team_id", run_ts), f"{out}/registry")
    return LoadResult(nxt, reg)


# --- rosters and people ----------------------------------------------------------------

def roster_batch(snapshots: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """Entries of the newest roster of every active team; the team id comes from the file name."""
    ids = active_ids(registry, "leagues-team", source).select("id")
    recs = to_records(newest_active(snapshots, "teams-players", ids), keep=["path"])
    bound = bind_by_name(recs, [(c, c, t) for c, t in ROSTER_FIELDS], keep=["path", "record"])
    return bound.select(
        name_id(F.col("path")).cast("bigint").alias("team_id"), "account_id", "name", "games_played", "wins",
        membership_flag(F.col("record")).alias("is_current_team_member"), _ts(run_ts).alias("modified"),
    )


def load_rosters(snapshots: DataFrame, rosters: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
                 out: str, source: str = DEFAULT_SOURCE) -> LoadResult:
    """Upsert roster entries on (team, account) after checking nulls, repeats and name lengths."""
    batch = stage(roster_batch(snapshots, registry, run_ts, source))
    raise_on_violations(check_constraints(
        batch, "rosters", not_null=["team_id", "account_id"], unique=[["team_id", "account_id"]],
        max_len={"name": ROSTER_NAME_MAX_LEN}))
    target = rosters.select(*[F.col(f.name).cast(f.dataType) for f in ROSTER_SCHEMA.fields])
    nxt = write_table(upsert(target, batch, ["team_id", "account_id"]), f"{out}/rosters")
    reg = write_table(register_ids(registry, batch, source, "player", "account_id", run_ts), f"{out}/registry")
    return LoadResult(nxt, reg)


PEOPLE_NAMES = [c for c, _ in PEOPLE_COLUMNS]


def people_records(snapshots: DataFrame, registry: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The newest profile of every active account, flattened to ``map<string, variant>``."""
    ids = active_ids(registry, "player", source).select("id")
    docs = newest_active(snapshots, "players", ids, kinds="{")
    return hoist_fields(docs, alias="rec").select("path", "rec")


def people_unexpected_keys(records: DataFrame) -> DataFrame:
    """Flattened profile keys that the people table does not declare, one row per occurrence."""
    keys = records.select(F.explode(F.map_keys("rec")).alias("key"))
    return keys.where(~F.col("key").isin(PEOPLE_NAMES))


def people_batch(records: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed people rows; empty strings are NULL, a value that does not convert fails."""
    cols = []
    for c, t in PEOPLE_COLUMNS:
        text = F.variant_get(F.col("rec")[c], "$", "string")
        cols.append(convert(text, t, c, empty_as_null=True).alias(c))
    return _audit(records.select(*cols), run_ts)


def load_people(snapshots: DataFrame, registry: DataFrame, run_ts: _dt.datetime, out: str,
                source: str = DEFAULT_SOURCE, current: DataFrame | None = None) -> LoadResult:
    """Load the strict people table: unknown keys and NULL or repeated account ids fail the load.

    With a ``current`` table the newest profiles are merged into it: stored accounts keep
    ``created`` and take all other values of the batch, NULLs included.
    """
    records = stage(people_records(snapshots, registry, source))
    unknown = people_unexpected_keys(records).first()
    if unknown:
        raise ValueError(f"people: unexpected key {unknown['key']}")
    batch = stage(people_batch(records, run_ts))
    raise_on_violations(check_constraints(batch, "people", not_null=["account_id"], unique=[["account_id"]]))
    if current is None:
        return LoadResult(write_table(batch, f"{out}/people"))
    target = current.select(*[F.col(f.name).cast(f.dataType) for f in batch.schema.fields])
    merged = upsert(target, batch, ["account_id"], update_cols=[c for c in PEOPLE_NAMES if c != "account_id"] + ["modified"])
    return LoadResult(write_table(merged, f"{out}/people"))


# --- league matches --------------------------------------------------------------------

LEAGUE_MATCH_NAMES = [c for c, _ in LEAGUE_MATCH_COLUMNS]


def league_match_records(snapshots: DataFrame, registry: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Records of the newest match list of every active league."""
    ids = active_ids(registry, "leagues", source).select("id")
    records = to_records(newest_active(snapshots, "league-matches", ids), keep=["path"])
    # One league's listing can hold most records; spread them before the per-record typing.
    return records.repartition("path", "pos")


def league_match_batch(records: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Strictly typed league match rows (empty strings NULL), stamped with the run time.

    ``_unknown_keys`` lists each record's keys outside the 39 data columns, so the
    strict check needs no second pass over the JSON.
    """
    declared = F.array(*[F.lit(n) for n in LEAGUE_MATCH_NAMES])
    unknown = F.array_except(record_keys(F.col("record")), declared)
    typed = conform_to_schema(records.withColumn("_unknown_keys", unknown), LEAGUE_MATCH_COLUMNS,
                              empty_as_null=True, keep=["_unknown_keys"])
    return typed.withColumn("modified", _ts(run_ts))


def validate_league_match_batch(batch: DataFrame) -> None:
    """Fail on unknown keys, NULL required ids or a repeated match id; logs row and key counts."""
    unknown = batch.select(F.explode("_unknown_keys").alias("key")).first()
    if unknown:
        raise ValueError(f"league_matches: unexpected key {unknown['key']}")
    raise_on_violations(check_constraints(batch, "league_matches", not_null=LEAGUE_MATCH_REQUIRED,
                                          unique=[["match_id"]]))


def fresh_keys(batch: DataFrame, target: DataFrame, key: str, sk: str) -> DataFrame:
    """``(key, sk)`` for batch keys the target lacks, numbered after the target's largest key.

    Only key columns are read from the target.
    """
    new = batch.select(key).distinct().join(target.select(key), key, "left_anti")
    keyed = new.withColumn(sk, F.lit(None).cast("bigint"))
    return assign_surrogate_keys(keyed, sk, [key], base=max_key(target, sk))


def merge_league_matches(current: DataFrame, batch: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Upsert on ``match_id``: batch rows overwrite all data columns and ``modified``;
    existing rows keep ``match_league_sk`` and ``created``; new rows get fresh keys."""
    target = current.select(*[F.col(f.name).cast(f.dataType) for f in LEAGUE_MATCH_SCHEMA.fields])
    data = batch.select(*LEAGUE_MATCH_NAMES, "modified")
    keyed = data.join(fresh_keys(data, target, "match_id", "match_league_sk"), "match_id", "left")
    return upsert(target, keyed, ["match_id"], update_cols=LEAGUE_MATCH_NAMES + ["modified"],
                  insert_defaults={"created": _ts(run_ts)})


def load_league_matches(snapshots: DataFrame, current: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
                        out: str, source: str = DEFAULT_SOURCE) -> LoadResult:
    """Strict upsert of the newest league match lists; registers the match ids."""
    batch = stage(league_match_batch(league_match_records(snapshots, registry, source), run_ts))
    validate_league_match_batch(batch)
    _log_counts("league_matches", batch, "match_id")
    nxt = write_table(merge_league_matches(current, batch, run_ts), f"{out}/league_matches")
    reg = write_table(register_ids(registry, nxt, source, "match", "match_id", run_ts), f"{out}/registry")
    return LoadResult(nxt, reg)


# --- match documents -------------------------------------------------------------------

def match_documents(snapshots: DataFrame, registry: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The newest usable document of every active match (an object root)."""
    ids = active_ids(registry, "match", source).select("id")
    return newest_active(snapshots, "matches", ids, kinds="{")


def match_detail_batch(docs: DataFrame, run_ts: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per document, leniently bound by name; nested values stay JSON text."""
    typed = conform_to_schema(docs, MATCH_DETAIL_COLUMNS, record="body", empty_as_null=True, keep=keep)
    return _audit(typed, run_ts)


def merge_match_details(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert on ``match_id``; existing rows keep their key and ``created``, new rows get
    fresh keys after the largest stored one."""
    target = current.select(*[F.col(f.name).cast(f.dataType) for f in MATCH_DETAIL_SCHEMA.fields])
    names = [c for c, _ in MATCH_DETAIL_COLUMNS]
    data = batch.select(*names, "created", "modified")
    keyed = data.join(fresh_keys(data, target, "match_id", "match_details_sk"), "match_id", "left")
    return upsert(target, keyed, ["match_id"], update_cols=names + ["modified"])


def load_match_details(snapshots: DataFrame, current: DataFrame | None, registry: DataFrame,
                       run_ts: _dt.datetime, out: str, source: str = DEFAULT_SOURCE,
                       docs: DataFrame | None = None) -> LoadResult:
    """Load the newest active match documents into the wide ``match_details`` table.

    With no current table (``current=None``) the batch becomes the table, numbered 1..n;
    otherwise it is merged, and stored matches keep their key and ``created``. ``docs`` are the
    ``match_documents`` of these snapshots, for jobs that run several loads on them.
    """
    docs = docs if docs is not None else match_documents(snapshots, registry, source)
    batch = stage(match_detail_batch(docs, run_ts))
    raise_on_violations(check_constraints(batch, "match_details", unique=[["match_id"]]))
    if current is None:
        keyed = batch.withColumn("match_details_sk", F.lit(None).cast("bigint"))
        nxt = assign_surrogate_keys(keyed, "match_details_sk", ["match_id"]).select(*MATCH_DETAIL_SCHEMA.fieldNames())
    else:
        nxt = merge_match_details(current, batch)
    return LoadResult(write_table(nxt, f"{out}/match_details"))


def child_batch(docs: DataFrame, field: str, run_ts: _dt.datetime) -> DataFrame:
    """Rows of one child array of each document, keyed by match and position."""
    rows = explode_children(docs, field, MATCH_CHILD_FIELDS[field], body="body")
    return _audit(rows, run_ts)


def document_match_ids(docs: DataFrame) -> DataFrame:
    """The match id of each chosen document (its own ``match_id``, else the file's id)."""
    f = read_text_fields(F.col("body"), ["match_id"])
    return docs.select(F.coalesce(convert(f["match_id"], "bigint", "match_id"), F.col("entity_id")).alias("match_id"))


def load_match_child(snapshots: DataFrame, current: DataFrame | None, registry: DataFrame, field: str,
                     run_ts: _dt.datetime, out: str, source: str = DEFAULT_SOURCE,
                     docs: DataFrame | None = None) -> LoadResult:
    """Replace the child rows of every reloaded match with those of its newest document (``docs``, when chosen before)."""
    docs = docs if docs is not None else match_documents(snapshots, registry, source)
    batch = child_batch(docs, field, run_ts)
    if current is None:
        nxt = batch
    else:
        nxt = replace_groups(current, batch, ["match_id"], reloaded=document_match_ids(docs))
    return LoadResult(write_table(nxt, f"{out}/match_{field}"))


def match_player_batch(docs: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One row per player slot of each document, with the document's two team ids."""
    docs = docs.withColumn("_f", read_text_fields(F.col("body"), ["match_id", "players", "radiant_team_id",
                                                                  "dire_team_id"]))
    f = F.col("_f")
    slots = docs.select(
        f["match_id"].alias("_parent"), f["radiant_team_id"].alias("_rt"), f["dire_team_id"].alias("_dt"),
        F.posexplode(F.from_json(f["players"], "array<string>")).alias("pos", "_p"),
    )
    fields = [("match_id", "_own", "bigint")] + list(MATCH_PLAYER_FIELDS)
    bound = bind_by_name(slots, fields, record="_p", keep=["_parent", "_rt", "_dt", "pos"])
    out = bound.select(
        F.coalesce(F.col("_own"), convert(F.col("_parent"), "bigint", "match_id")).alias("match_id"),
        F.col("pos").cast("int").alias("pos"), *[c for _, c, _ in MATCH_PLAYER_FIELDS],
        convert(F.col("_rt"), "bigint", "radiant_team_id").alias("radiant_team_id"),
        convert(F.col("_dt"), "bigint", "dire_team_id").alias("dire_team_id"),
    )
    return _audit(out, run_ts)


def load_match_players(snapshots: DataFrame, current: DataFrame, registry: DataFrame, run_ts: _dt.datetime,
                       out: str, source: str = DEFAULT_SOURCE, docs: DataFrame | None = None) -> LoadResult:
    """Refresh ``match_players``: reloaded matches lose all their rows and get the new ones (of ``docs``, when chosen before)."""
    docs = docs if docs is not None else match_documents(snapshots, registry, source)
    batch = stage(match_player_batch(docs, run_ts))
    reloaded = document_match_ids(docs).unionByName(batch.select("match_id"))
    cur = current.select(*[F.col(f.name).cast(f.dataType) for f in MATCH_PLAYER_SCHEMA.fields])
    nxt = replace_groups(cur, batch, ["match_id"], reloaded=reloaded)
    return LoadResult(write_table(nxt, f"{out}/match_players"))


# --- jobs over a folder of tables ------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    snaps = read_input(spark, root, "snapshots")
    return snaps, read_input(spark, root, "registry"), run_stamp_of(snaps)


def run_load_heroes(spark: SparkSession, root: str) -> DataFrame:
    return load_heroes(read_input(spark, root, "snapshots"), f"{new_workspace(spark, 'heroes')}/heroes")


def run_load_hero_roles(spark: SparkSession, root: str) -> DataFrame:
    return load_hero_roles(read_input(spark, root, "snapshots"), f"{new_workspace(spark, 'hero_roles')}/hero_roles")


def run_load_leagues(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_leagues(snaps, read_input(spark, root, "leagues"), reg, ts, new_workspace(spark, "leagues")).table


def run_load_teams(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_teams(snaps, read_input(spark, root, "teams"), reg, ts, new_workspace(spark, "teams")).table


def run_load_rosters(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_rosters(snaps, read_input(spark, root, "rosters"), reg, ts, new_workspace(spark, "rosters")).table


def run_load_people(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_people(snaps, reg, ts, new_workspace(spark, "people")).table


def run_load_people_merge(spark: SparkSession, root: str,
                          run_ts: _dt.datetime = _dt.datetime(2026, 2, 1)) -> DataFrame:
    """Merge the newest profiles into the stored ``people`` table, stamped with ``run_ts``."""
    snaps, reg, _ = _inputs(spark, root)
    return load_people(snaps, reg, run_ts, new_workspace(spark, "people"), current=read_input(spark, root, "people")).table


def run_load_league_matches(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_league_matches(snaps, read_input(spark, root, "league_matches"), reg, ts,
                               new_workspace(spark, "league_matches")).table


def run_load_match_details(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_match_details(snaps, None, reg, ts, new_workspace(spark, "match_details")).table


def _run_child(spark: SparkSession, root: str, field: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_match_child(snaps, None, reg, field, ts, new_workspace(spark, f"match_{field}")).table


def run_load_match_chat(spark: SparkSession, root: str) -> DataFrame:
    return _run_child(spark, root, "chat")


def run_load_match_objectives(spark: SparkSession, root: str) -> DataFrame:
    return _run_child(spark, root, "objectives")


def run_load_match_picks_bans(spark: SparkSession, root: str) -> DataFrame:
    return _run_child(spark, root, "picks_bans")


def run_load_match_draft_timings(spark: SparkSession, root: str) -> DataFrame:
    return _run_child(spark, root, "draft_timings")


def run_load_match_players(spark: SparkSession, root: str) -> DataFrame:
    snaps, reg, ts = _inputs(spark, root)
    return load_match_players(snaps, read_input(spark, root, "match_players"), reg, ts,
                              new_workspace(spark, "match_players")).table


# --- table maintenance over a folder of tables ----------------------------------------

def new_match_keys(league_matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(match_id, match_league_sk)``: stored keys kept, fresh keys for newly fetched match ids.

    New ids are the successful ``matches`` snapshot ids not yet in ``league_matches``;
    they get exactly ``max+1 .. max+n``, the same way on every run.
    """
    stored = league_matches.select("match_id", "match_league_sk")
    fetched = (successful(snapshots, "matches").select(F.col("entity_id").alias("match_id"))
               .where(F.col("match_id").isNotNull()).distinct())
    new = fetched.join(stored, "match_id", "left_anti").select("match_id", F.lit(None).cast("bigint").alias("match_league_sk"))
    return assign_surrogate_keys(stored.unionByName(new), "match_league_sk", ["match_id"])


def run_assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return new_match_keys(read_input(spark, root, "league_matches"), read_input(spark, root, "snapshots"))


def run_register_ids(spark: SparkSession, root: str) -> DataFrame:
    """Register the match ids of ``league_matches`` and write the next registry.

    The run time is the latest ``modified`` already in the registry, so the job is
    reproducible over the same tables.
    """
    registry = read_input(spark, root, "registry")
    run_ts = registry.agg(F.max("modified").cast("timestamp_ntz").alias("ts")).first()["ts"]
    nxt = register_ids(registry, read_input(spark, root, "league_matches"), DEFAULT_SOURCE, "match",
                       "match_id", run_ts)
    return write_table(nxt, f"{new_workspace(spark, 'registry')}/registry")


def silver_constraint_checks(match_players: DataFrame, rosters: DataFrame) -> DataFrame:
    """Violation counts a match-players or roster batch must clear before it is written."""
    a = check_constraints(match_players, "match_players", not_null=["account_id", "isradiant"],
                          unique=[["match_id", "pos"]])
    b = check_constraints(rosters, "rosters", max_len={"name": ROSTER_NAME_MAX_LEN})
    return a.unionByName(b)


def run_check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return silver_constraint_checks(read_input(spark, root, "match_players"), read_input(spark, root, "rosters"))


def run_read_silver_table(spark: SparkSession, root: str) -> DataFrame:
    """The rosters table read with its declared schema (empty if not created yet)."""
    from matchlake.config import table_path
    from matchlake.sources.tables import read_table
    return read_table(spark, table_path(root, "rosters"), ROSTER_SCHEMA)


def run_bronze_to_gold_series(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest league match lists, register match ids, then rebuild the series fact."""
    from matchlake.plans.gold import load_series_fact
    snaps, reg, ts = _inputs(spark, root)
    ws = new_workspace(spark, "bronze_to_gold")
    merged = load_league_matches(snaps, read_input(spark, root, "league_matches"), reg, ts, ws)
    return load_series_fact(spark, merged.table, read_input(spark, root, "date_dimension"),
                            f"{ws}/none", f"{ws}/series_fact")


# Expected-result SQL (DuckDB) for the maintenance queries, used by the tests.
CHECK_CONSTRAINTS_SQL = """
select 'match_players' as table_name, 'not_null' as rule, 'account_id' as columns,
       count(*) filter (where account_id is null) as violations from match_players
union all
select 'match_players', 'not_null', 'isradiant', count(*) filter (where isradiant is null) from match_players
union all
select 'match_players', 'unique', 'match_id,pos',
       (select count(*) from (select match_id, pos from match_players group by all having count(*) > 1))
union all
select 'rosters', 'max_len', 'name', count(*) filter (where length(name) > 255) from rosters
"""

READ_SILVER_TABLE_SQL = "select * from rosters"

REGISTER_IDS_SQL = """
with run as (select max(modified) as ts from registry),
ids as (select distinct match_id from league_matches where match_id is not null)
select r.source, r.object, r.id_column_name, r.id_column_value, r.is_active,
       case when r.source = 'matchfeed' and r.object = 'match' and r.id_column_name = 'match_id'
                 and r.id_column_value in (select match_id from ids) then (select ts from run)
            else r.modified end as modified
from registry r
union all
select 'matchfeed', 'match', 'match_id', i.match_id, false, (select ts from run) from ids i
where not exists (select 1 from registry r where r.source = 'matchfeed' and r.object = 'match'
                  and r.id_column_name = 'match_id' and r.id_column_value = i.match_id)
"""


# --- expected-result SQL (DuckDB), used by the tests ---------------------------------------
# Built from the same column specs as the loads; run_ts is the latest bronze arrival.

def _sql_value(json_col: str, key: str, type_name: str, empty_as_null: bool = False) -> str:
    text = f"json_extract_string({json_col}, '$.\"{key}\"')"
    if type_name == "json":
        return f"json_extract({json_col}, '$.\"{key}\"')::varchar"
    if empty_as_null:
        text = f"nullif({text}, '')"
    sql_type = {"bigint": "bigint", "int": "int", "boolean": "boolean", "double": "double"}.get(type_name)
    return f"cast({text} as {sql_type})" if sql_type else text


_NAME_ID_SQL = "split_part(regexp_replace(split_part(path, '/', -1), '\\.json$', ''), '-', -2)"


def _newest_sql(entity: str, object_name: str | None, root_type: str, source_filter: bool = True) -> str:
    active = ""
    if object_name is not None:
        src = "and source = 'matchfeed'" if source_filter else ""
        active = (f"and {_NAME_ID_SQL} in (select cast(id_column_value as varchar) from registry "
                  f"where object = '{object_name}' {src} and is_active)")
    return f"""select * exclude (entity_id), try_cast({_NAME_ID_SQL} as bigint) as entity_id from (
        select *, row_number() over (partition by {_NAME_ID_SQL} order by fetched_at desc, path) as rn
        from snapshots where status = 200 and entity = '{entity}' {active}
          and json_valid(body) and json_type(body) in ({root_type})) where rn = 1"""


RUN_TS_SQL = "(select max(landed_at) from snapshots)"

LOAD_HEROES_SQL = f"""
with d as (select body from snapshots where status = 200 and entity = 'heroes'
           order by fetched_at desc, path limit 1),
e as (select unnest(json_extract(body, '$[*]')) as e from d)
select {", ".join(f"{_sql_value('e', c, t)} as {c}" for c, t in HERO_COLUMNS)} from e
"""

LOAD_LEAGUES_SQL = f"""
with d as (select body from snapshots where status = 200 and entity = 'leagues'
           order by fetched_at desc, path limit 1),
e as (select unnest(json_extract(body, '$[*]')) as e from d),
b as (select {", ".join(f"{_sql_value('e', c, t)} as {c}" for c, t in LEAGUE_COLUMNS)} from e)
select b.leagueid, b.ticket, b.banner, b.tier, b.name,
       case when l.leagueid is null then false else l.is_etl_active end as is_etl_active
from b left join leagues l on l.leagueid = b.leagueid
union all
select * from leagues where leagueid not in (select leagueid from b)
"""

LOAD_TEAMS_SQL = f"""
with d as ({_newest_sql('leagues-team', 'leagues', "'ARRAY', 'OBJECT'", source_filter=False)}),
r as (select path, fetched_at,
             case when json_type(body) = 'ARRAY' then json_extract(body, '$[*]') else [body::json] end as recs
      from d),
u as (select path, fetched_at, unnest(recs) as e, generate_subscripts(recs, 1) as pos from r),
b as (select {", ".join(f"{_sql_value('e', k, t)} as {c}" for k, c, t in TEAM_FIELDS)},
             row_number() over (partition by {_sql_value('e', 'team_id', 'bigint')}
                                order by fetched_at desc, path desc, pos desc) as rn from u),
nb as (select * exclude (rn) from b where rn = 1)
select * from nb
union all
select * from teams where team_id not in (select team_id from nb)
"""

LOAD_ROSTERS_SQL = f"""
with d as ({_newest_sql('teams-players', 'leagues-team', "'ARRAY', 'OBJECT'")}),
r as (select entity_id, case when json_type(body) = 'ARRAY' then json_extract(body, '$[*]') else [body::json] end as recs
      from d),
u as (select entity_id, unnest(recs) as e from r),
b as (select entity_id as team_id, {", ".join(f"{_sql_value('e', c, t)} as {c}" for c, t in ROSTER_FIELDS)},
             coalesce(json_extract(e, '$.is_current_team_member')::varchar = 'true', false) as is_current_team_member,
             {RUN_TS_SQL} as modified from u)
select * from b
union all
select * from rosters r where not exists (select 1 from b where b.team_id = r.team_id and b.account_id = r.account_id)
"""


def _child_sql(field: str) -> str:
    fields = MATCH_CHILD_FIELDS[field]
    values = ", ".join(f"{_sql_value('e', c, t)} as \"{c}\"" for c, t in fields)
    return f"""
with d as ({_newest_sql('matches', 'match', "'OBJECT'")}),
r as (select json_extract(body, '$.match_id') as doc_id, json_extract(body, '$.{field}[*]') as els from d),
u as (select doc_id, unnest(els) as e, generate_subscripts(els, 1) - 1 as pos from r where els is not null)
select cast(coalesce(json_extract_string(e, '$.match_id'), json_extract_string(doc_id, '$')) as bigint) as match_id,
       cast(pos as int) as pos, {values}, {RUN_TS_SQL} as created, {RUN_TS_SQL} as modified
from u
"""


LOAD_MATCH_CHAT_SQL = _child_sql("chat")
LOAD_MATCH_OBJECTIVES_SQL = _child_sql("objectives")
LOAD_MATCH_PICKS_BANS_SQL = _child_sql("picks_bans")
LOAD_MATCH_DRAFT_TIMINGS_SQL = _child_sql("draft_timings")

LOAD_MATCH_PLAYERS_SQL = f"""
with d as ({_newest_sql('matches', 'match', "'OBJECT'")}),
r as (select cast(json_extract_string(body, '$.match_id') as bigint) as doc_id,
             cast(json_extract_string(body, '$.radiant_team_id') as bigint) as rt,
             cast(json_extract_string(body, '$.dire_team_id') as bigint) as dt,
             json_extract(body, '$.players[*]') as els from d),
u as (select doc_id, rt, dt, unnest(els) as e, generate_subscripts(els, 1) - 1 as pos from r where els is not null),
b as (select coalesce(cast(json_extract_string(e, '$.match_id') as bigint), doc_id) as match_id, cast(pos as int) as pos,
             {", ".join(f"{_sql_value('e', k, t)} as {c}" for k, c, t in MATCH_PLAYER_FIELDS)},
             rt as radiant_team_id, dt as dire_team_id, {RUN_TS_SQL} as created, {RUN_TS_SQL} as modified from u)
select * from match_players where match_id not in (select doc_id from r)
union all
select * from b
"""

