"""Bronze reports and document views: snapshot choice, landing audits, JSON structure.

Everything here reads the ``snapshots`` table (one row per landed response). Choices
are made on the narrow name columns; bodies are parsed only for the chosen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input
from matchlake.functions.json import castable, is_json, read_text_fields, root_kind
from matchlake.functions.names import name_id, name_ts
from matchlake.operators.records import (
    array_size, bind_by_position, hoist_fields, observed_keys, parses_as, record_keys, to_records,
    unexpected_keys, value_map,
)
from matchlake.operators.snapshots import (
    OK_STATUS, keep_active_snapshots, latest_per_entity, latest_snapshot, newest_usable, parse_snapshot_names,
    require_one, successful, with_name_ids,
)
from matchlake.operators.tables import write_table
from matchlake.schemas import (
    ENTITY_ID_OBJECT, LEAGUE_COLUMNS, LEAGUE_MATCH_COLUMNS, MATCH_DETAIL_COLUMNS, PER_ID_ENTITIES,
    WHOLE_LIST_ENTITIES,
)

SNAPSHOT_KEYS = ["entity", "entity_id", "path", "fetched_at"]


def newest_documents(snapshots: DataFrame, entity: str, kinds: str | None = None) -> DataFrame:
    """The newest successful snapshot of each ``entity_id`` of ``entity``, body included.

    With ``kinds`` (``[``, ``{`` or both) only bodies that parse with such a root
    compete, so a truncated response never hides an older usable one.
    """
    files = successful(snapshots, entity).select(*SNAPSHOT_KEYS, "body")
    if kinds:
        return newest_usable(files, parses_as(F.col("body"), kinds))
    return latest_per_entity(files)


def newest_whole_list(snapshots: DataFrame, entity: str) -> DataFrame:
    """The single newest successful snapshot of a whole-list entity, body included.

    The winner is chosen on the name columns first (one small action), then only its
    body is read, with the path filter pushed down to the scan. Fails when there is none.
    """
    winner = require_one(latest_snapshot(successful(snapshots, entity).select("path", "fetched_at")),
                         f"successful {entity} snapshot")
    return (successful(snapshots, entity).where(F.col("path") == winner["path"])
            .select("entity", "entity_id", "path", "fetched_at", "body").dropDuplicates(["path"]))


# --- snapshot choice ----------------------------------------------------------------

def run_parse_snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """``path, name_id, name_ts`` for every distinct snapshot path."""
    paths = read_input(spark, root, "snapshots").select("path").distinct()
    return parse_snapshot_names(paths).select("path", "name_id", "name_ts")


def active_id_sets(registry: DataFrame, source: str | None = None) -> DataFrame:
    """``(entity, id)`` of active registry ids, mapped to the bronze entity they fetch."""
    active = registry.where(F.col("is_active") == F.lit(True))
    if source is not None:
        active = active.where(F.col("source") == source)
    objects = active.select("object", F.col("id_column_value").alias("id")).distinct()
    entities = [(e, o) for e, o in ENTITY_ID_OBJECT.items()]
    pairs = F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(o).alias("object")) for e, o in entities])
    per_entity = objects.join(
        objects.sparkSession.range(1).select(F.inline(pairs)), "object")
    return per_entity.select("entity", "id")


def run_keep_active_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """``entity, path`` of snapshots whose name id is an active id of their entity."""
    snaps = read_input(spark, root, "snapshots").where(F.col("entity").isin(list(ENTITY_ID_OBJECT)))
    ids = active_id_sets(read_input(spark, root, "registry"))
    kept = keep_active_snapshots(snaps.select("entity", "path"), ids, id_col="id", by=["entity"])
    return kept.distinct()


def run_latest_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful snapshot of each id of every per-id entity; ids come from the file names."""
    snaps = successful(read_input(spark, root, "snapshots"), PER_ID_ENTITIES)
    return latest_per_entity(with_name_ids(snaps.select(*SNAPSHOT_KEYS))).select(*SNAPSHOT_KEYS)


def run_latest_whole_list_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful heroes and leagues snapshots; fails when either has none."""
    snaps = successful(read_input(spark, root, "snapshots"), WHOLE_LIST_ENTITIES)
    chosen = latest_per_entity(snaps.select("entity", "path", "fetched_at"), keys=("entity",))
    found = {r["entity"] for r in chosen.select("entity").collect()}
    missing = [e for e in WHOLE_LIST_ENTITIES if e not in found]
    if missing:
        raise ValueError(f"no successful snapshot of {missing}")
    return chosen


# --- landing audits -----------------------------------------------------------------

def snapshot_load_stats(snapshots: DataFrame) -> DataFrame:
    """Per entity: rows, distinct files, distinct ids, successes, failures, body characters."""
    ok = F.col("status") == OK_STATUS
    return snapshots.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_files"),
        F.count_distinct("entity_id").alias("n_ids"), F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_failed"),
        F.coalesce(F.sum(F.char_length("body")), F.lit(0)).cast("bigint").alias("body_chars"),
    )


def snapshot_landing_lag(snapshots: DataFrame) -> DataFrame:
    """Per entity: rows, rows landing over a day late, the largest lag, and out-of-order rows.

    A row is out of order when some row of the same entity and id was fetched later
    but landed earlier. Rows are first counted per (entity, id, fetch stamp, landing).
    The earliest landing of any later fetch is then the smaller of two minimums: over
    later stamps of the same fetch day (a window per id and day), and over all later
    days (a window per id over one row per day). Splitting by day keeps an id that is
    polled constantly from landing whole in one task.
    """
    key = ["entity", "entity_id"]
    g = (snapshots.groupBy(*key, "fetched_at", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
         .withColumn("_day", F.to_date("fetched_at"))
         .withColumn("_stamp", F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                                F.col("fetched_at"))))
    same_day = (Window.partitionBy(*key, "_day").orderBy(F.col("_stamp").desc())
                .rangeBetween(Window.unboundedPreceding, -1))
    g = g.withColumn("_later_same_day", F.min("landed_at").over(same_day))
    per_day = g.groupBy(*key, "_day").agg(F.min("landed_at").alias("_day_min"))
    later_days = Window.partitionBy(*key).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*[F.col(k).alias(f"_d_{k}") for k in key], F.col("_day").alias("_d_day"),
                             F.min("_day_min").over(later_days).alias("_later_days"))
    cond = ((F.col("entity").eqNullSafe(F.col("_d_entity"))) & (F.col("entity_id").eqNullSafe(F.col("_d_entity_id")))
            & (F.col("_day") == F.col("_d_day")))
    joined = g.join(per_day, cond, "left")
    later = F.least(F.col("_later_same_day"), F.col("_later_days"))
    lag = F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at"))
    return joined.groupBy("entity").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(lag > 86400, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_late"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
        F.coalesce(F.sum(F.when(F.col("landed_at") > later, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("n_out_of_order"),
    )


def duplicate_landings(snapshots: DataFrame) -> DataFrame:
    """Paths landed more than once, with the number of distinct versions among the copies.

    Repeated paths are found on the path column alone; only their rows are then
    compared, by a digest of the body rather than the body itself.
    """
    repeated = snapshots.groupBy("path").agg(F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1")
    rows = snapshots.join(repeated.select("path"), "path", "left_semi")
    version = F.struct("entity", "entity_id", "fetched_at", "landed_at", "status",
                       F.sha2(F.col("body"), 256).alias("digest"), F.col("body").isNull().alias("no_body"))
    variants = rows.groupBy("path").agg(F.count_distinct(version).alias("n_variants"))
    return repeated.join(variants, "path")


QUARANTINE_REASONS = ["status", "empty", "unparsable", "root"]


def quarantine_reason(status: str = "status", body: str = "body"):
    """The first reason a bronze row is unusable, or NULL when it is usable."""
    status, body = F.col(status), F.col(body)
    kind = root_kind(body)
    return (F.when(status != OK_STATUS, F.lit("status"))
            .when(body.isNull() | (body == ""), F.lit("empty"))
            .when(~is_json(body), F.lit("unparsable"))
            .when(~kind.isin("[", "{"), F.lit("root")))


def split_bronze(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: usable rows, and unusable distinct paths with their reason."""
    tagged = snapshots.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = (tagged.where(F.col("reason").isNotNull())
           .select("path", "entity", "entity_id", "status", "reason").dropDuplicates(["path"]))
    return good, bad


def run_quarantine_bad_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable bronze rows to a quarantine table and return it."""
    _, bad = split_bronze(read_input(spark, root, "snapshots"))
    return write_table(bad, f"{new_workspace(spark, 'quarantine')}/quarantine")


def pending_fetch_ids(registry: DataFrame, snapshots: DataFrame, source: str = "matchfeed") -> DataFrame:
    """Active ids with no successful snapshot yet, and how many failed responses they have."""
    wanted = {"leagues": "league-matches", "leagues-team": "teams-players", "player": "players", "match": "matches"}
    pairs = F.array(*[F.struct(F.lit(o).alias("object"), F.lit(e).alias("entity")) for o, e in wanted.items()])
    objects = registry.sparkSession.range(1).select(F.inline(pairs))
    ids = (registry.where((F.col("source") == source) & (F.col("is_active") == F.lit(True)))
           .select("object", F.col("id_column_value").alias("id")).distinct().join(objects, "object"))
    per_id = (snapshots.where(F.col("entity").isin(list(wanted.values())))
              .groupBy("entity", F.col("entity_id").alias("id"))
              .agg(F.count_if(F.col("status") == OK_STATUS).alias("_ok"),
                   F.count_if(F.col("status") != OK_STATUS).alias("n_failed")))
    joined = ids.join(per_id, ["entity", "id"], "left")
    return (joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("object", "id", F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("n_failed")))


def run_snapshot_load_stats(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_load_stats(read_input(spark, root, "snapshots"))


def run_snapshot_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_landing_lag(read_input(spark, root, "snapshots"))


def run_duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landings(read_input(spark, root, "snapshots"))


def run_pending_fetch_ids(spark: SparkSession, root: str) -> DataFrame:
    return pending_fetch_ids(read_input(spark, root, "registry"), read_input(spark, root, "snapshots"))


# --- document structure -------------------------------------------------------------

def run_json_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the newest league match lists: path, position, match id, key count.

    A body whose root is neither an array nor an object, or that does not parse,
    fails the job.
    """
    docs = newest_documents(read_input(spark, root, "snapshots"), "league-matches")
    recs = to_records(docs, keep=["path"])
    fields = read_text_fields(F.col("record"), ["match_id"])
    return recs.select("path", F.col("pos").cast("int").alias("pos"),
                       fields["match_id"].try_cast("bigint").alias("match_id"),
                       F.size(record_keys(F.col("record"))).cast("int").alias("n_keys"))


def run_observed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys of the newest match documents and how many documents hold each."""
    return observed_keys(newest_documents(read_input(spark, root, "snapshots"), "matches"))


LEAGUE_MATCH_NAMES = [c for c, _ in LEAGUE_MATCH_COLUMNS]


def unexpected_league_match_keys(snapshots: DataFrame) -> DataFrame:
    """Keys of league match records outside the declared columns, per batch.

    Batch ``newest`` is the newest listing of each league; batch ``all`` is every
    distinct successful listing that parses.
    """
    newest = to_records(newest_documents(snapshots, "league-matches"), keep=[])
    every = successful(snapshots, "league-matches").select("path", "body").dropDuplicates(["path"])
    every = to_records(every.where(parses_as(F.col("body"))), keep=[])
    a = unexpected_keys(newest, LEAGUE_MATCH_NAMES).select(F.lit("newest").alias("batch"), "key", "n_records")
    b = unexpected_keys(every, LEAGUE_MATCH_NAMES).select(F.lit("all").alias("batch"), "key", "n_records")
    return a.unionByName(b)


def run_unexpected_keys(spark: SparkSession, root: str) -> DataFrame:
    return unexpected_league_match_keys(read_input(spark, root, "snapshots"))


def run_bind_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The newest league list bound to the league columns by key order."""
    doc = newest_whole_list(read_input(spark, root, "snapshots"), "leagues")
    return bind_by_position(to_records(doc, keep=[]), LEAGUE_COLUMNS)


def run_hoist_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each newest player profile flattened to ``(entity_id, key, value_json)`` rows.

    As in the people load, the newest profile that parses as an object is used, so a
    truncated response does not hide the account.
    """
    docs = newest_documents(with_name_ids(read_input(spark, root, "snapshots")), "players", kinds="{")
    flat = hoist_fields(docs).select("entity_id", F.explode("flat").alias("key", "value"))
    return flat.select("entity_id", "key", F.coalesce(F.to_json("value"), F.lit("null")).alias("value_json"))


def run_roster_membership_flags(spark: SparkSession, root: str) -> DataFrame:
    """How the membership flag arrives in the newest rosters (true, false, null, absent)."""
    docs = newest_documents(read_input(spark, root, "snapshots"), "teams-players")
    recs = to_records(docs, keep=[]).withColumn("_m", value_map(F.col("record")))
    m = F.col("_m")
    key = "is_current_team_member"
    v = m[key]
    form = (F.when(~F.map_contains_key(m, key), F.lit("absent"))
            .when(F.is_variant_null(v) | v.isNull(), F.lit("null"))
            .otherwise(F.to_json(v)))
    return (recs.select(form.alias("raw_form")).groupBy("raw_form")
            .agg(F.count(F.lit(1)).alias("n_entries"))
            .select("raw_form", "n_entries", (F.col("raw_form") == "true").alias("coerced")))


MATCH_CHILD_ARRAYS = ["players", "chat", "objectives", "picks_bans", "draft_timings"]


def run_match_children_counts(spark: SparkSession, root: str) -> DataFrame:
    """Element counts of the child arrays of each newest match document."""
    docs = newest_documents(read_input(spark, root, "snapshots"), "matches", kinds="{")
    docs = docs.withColumn("_f", read_text_fields(F.col("body"), ["match_id"] + MATCH_CHILD_ARRAYS))
    f = F.col("_f")
    return docs.select(f["match_id"].try_cast("bigint").alias("match_id"),
                       *[array_size(f[a]).alias(f"n_{a}") for a in MATCH_CHILD_ARRAYS])


def run_hero_pick_ban_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hero: picks, bans and matches with any draft action, over the newest documents."""
    docs = newest_documents(read_input(spark, root, "snapshots"), "matches", kinds="{")
    f = read_text_fields(F.col("body"), ["match_id", "picks_bans"])
    actions = docs.select(f["match_id"].alias("match_id"), F.explode(F.from_json(f["picks_bans"], "array<string>")).alias("a"))
    actions = actions.withColumn("_a", read_text_fields(F.col("a"), ["hero_id", "is_pick"]))
    a = F.col("_a")
    typed = actions.select("match_id", a["hero_id"].try_cast("int").alias("hero_id"),
                           a["is_pick"].alias("is_pick"))
    return (typed.where(F.col("hero_id").isNotNull()).groupBy("hero_id").agg(
        F.count_if(F.col("is_pick") == "true").alias("picks"),
        F.count_if(F.col("is_pick") == "false").alias("bans"),
        F.count_distinct("match_id").alias("n_matches")))


def run_chat_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per chat word: total count and number of documents, over the newest documents."""
    docs = newest_documents(read_input(spark, root, "snapshots"), "matches", kinds="{")
    f = read_text_fields(F.col("body"), ["all_word_counts"])
    words = docs.select(F.explode(F.from_json(f["all_word_counts"], "map<string,bigint>")).alias("word", "n"))
    return words.groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
                                     F.count(F.lit(1)).alias("n_matches"))


def run_explode_hero_roles_all(spark: SparkSession, root: str) -> DataFrame:
    """Role counts per hero in every distinct successful hero list."""
    lists = (successful(read_input(spark, root, "snapshots"), "heroes")
             .select("path", "body").dropDuplicates(["path"]).where(parses_as(F.col("body"), "[")))
    heroes = lists.select("path", F.explode(F.from_json("body", "array<string>")).alias("h"))
    heroes = heroes.withColumn("_f", read_text_fields(F.col("h"), ["id", "roles"]))
    f = F.col("_f")
    roles = heroes.select("path", f["id"].try_cast("int").alias("id"),
                          F.explode(F.from_json(f["roles"], "array<string>")).alias("role"))
    return roles.groupBy("path", "id", "role").agg(F.count(F.lit(1)).alias("n"))


SCALAR_DETAIL_COLUMNS = [(c, t) for c, t in MATCH_DETAIL_COLUMNS if t not in ("json", "string")]


def uncastable_values(snapshots: DataFrame) -> DataFrame:
    """``(path, column_name, value_text)`` for document values that do not convert.

    Every distinct successful match document that parses as an object is checked
    against the scalar column types; an empty string counts as NULL.
    """
    docs = (successful(snapshots, "matches").select("path", "body").dropDuplicates(["path"])
            .where(parses_as(F.col("body"), "{")))
    # The loads convert the text of a value, so the same text is tested here.
    docs = docs.select("path", value_map(F.col("body")).alias("_m"),
                       read_text_fields(F.col("body"), [c for c, _ in SCALAR_DETAIL_COLUMNS]).alias("_f"))
    checks = [F.struct(F.lit(c).alias("column_name"), F.to_json(F.col("_m")[c]).alias("value_text"),
                       castable(F.nullif(F.col("_f")[c], F.lit("")), t).alias("ok"))
              for c, t in SCALAR_DETAIL_COLUMNS]
    exploded = docs.select("path", F.inline(F.array(*checks)))
    return exploded.where(~F.col("ok")).select("path", "column_name", "value_text")


def run_uncastable_values(spark: SparkSession, root: str) -> DataFrame:
    return uncastable_values(read_input(spark, root, "snapshots"))


# Expected-result SQL (DuckDB) for the bronze reports, used by the tests.
PARSE_SNAPSHOT_NAMES_SQL = """
with p as (select distinct path, regexp_replace(split_part(path, '/', -1), '\\.json$', '') as stem from snapshots)
select path, split_part(stem, '-', -2) as name_id,
       strptime(split_part(stem, '-', -1), '%Y_%m_%d_%H_%M_%S') as name_ts
from p
"""

LATEST_PER_ENTITY_SQL = """
with named as (select * replace (
    try_cast(split_part(regexp_replace(split_part(path, '/', -1), '\\.json$', ''), '-', -2) as bigint) as entity_id)
    from snapshots)
select entity, entity_id, path, fetched_at from (
    select *, row_number() over (partition by entity, entity_id order by fetched_at desc, path) as rn
    from named where status = 200
      and entity in ('leagues-team', 'teams-players', 'players', 'league-matches', 'matches'))
where rn = 1
"""

LATEST_WHOLE_LIST_SNAPSHOT_SQL = """
select entity, path, fetched_at from (
    select *, row_number() over (partition by entity order by fetched_at desc, path) as rn
    from snapshots where status = 200 and entity in ('heroes', 'leagues'))
where rn = 1
"""

KEEP_ACTIVE_SNAPSHOTS_SQL = """
with m(entity, object) as (values ('league-matches', 'leagues'), ('leagues-team', 'leagues'),
        ('teams-players', 'leagues-team'), ('players', 'player'), ('matches', 'match')),
ids as (select distinct m.entity, cast(r.id_column_value as varchar) as id
        from registry r join m on r.object = m.object where r.is_active)
select distinct s.entity, s.path from snapshots s
join ids on ids.entity = s.entity
 and ids.id = split_part(regexp_replace(split_part(s.path, '/', -1), '\\.json$', ''), '-', -2)
"""

SNAPSHOT_LOAD_STATS_SQL = """
select entity, count(*) as n_rows, count(distinct path) as n_files, count(distinct entity_id) as n_ids,
       count(*) filter (where status = 200) as n_ok, count(*) filter (where status <> 200) as n_failed,
       cast(coalesce(sum(length(body)), 0) as bigint) as body_chars
from snapshots group by entity
"""

SNAPSHOT_LANDING_LAG_SQL = """
select s.entity, count(*) as n_rows,
       count(*) filter (where epoch(s.landed_at) - epoch(s.fetched_at) > 86400) as n_late,
       cast(max(epoch(s.landed_at) - epoch(s.fetched_at)) as bigint) as max_lag_seconds,
       count(*) filter (where exists (
           select 1 from snapshots o where o.entity = s.entity
              and o.entity_id is not distinct from s.entity_id
              and o.fetched_at > s.fetched_at and o.landed_at < s.landed_at)) as n_out_of_order
from snapshots s group by s.entity
"""

DUPLICATE_LANDINGS_SQL = """
select path, count(*) as n_copies,
       count(distinct (entity, entity_id, fetched_at, landed_at, status, body)) as n_variants
from snapshots group by path having count(*) > 1
"""

PENDING_FETCH_IDS_SQL = """
with m(object, entity) as (values ('leagues', 'league-matches'), ('leagues-team', 'teams-players'),
        ('player', 'players'), ('match', 'matches')),
ids as (select distinct r.object, m.entity, r.id_column_value as id from registry r
        join m on r.object = m.object where r.source = 'matchfeed' and r.is_active)
select ids.object, ids.id,
       (select count(*) from snapshots s where s.entity = ids.entity and s.entity_id = ids.id
          and s.status <> 200) as n_failed
from ids
where not exists (select 1 from snapshots s where s.entity = ids.entity and s.entity_id = ids.id
                  and s.status = 200)
"""

OBSERVED_KEYS_SQL = """
with d as (
    select body from (
        select *, row_number() over (partition by entity_id order by fetched_at desc, path) as rn
        from snapshots where status = 200 and entity = 'matches') where rn = 1),
k as (select unnest(list_distinct(json_keys(body))) as key from d where json_valid(body))
select key, count(*) as n_docs from k group by key
"""

QUARANTINE_BAD_SNAPSHOTS_SQL = """
with r as (
    select distinct path, entity, entity_id, status,
        case when status <> 200 then 'status'
             when body is null or body = '' then 'empty'
             when not json_valid(body) then 'unparsable'
             when json_type(body) not in ('ARRAY', 'OBJECT') then 'root' end as reason
    from snapshots)
select * from r where reason is not null
"""

_NEWEST_MATCH_DOCS_SQL = """
    select entity_id, path, body from (
        select *, row_number() over (partition by entity_id order by fetched_at desc, path) as rn
        from snapshots where status = 200 and entity = 'matches'
          and json_valid(body) and json_type(body) = 'OBJECT') where rn = 1"""

MATCH_CHILDREN_COUNTS_SQL = f"""
with d as ({_NEWEST_MATCH_DOCS_SQL})
select cast(json_extract(body, '$.match_id') as bigint) as match_id,
       cast(coalesce(json_array_length(body, '$.players'), 0) as int) as n_players,
       cast(coalesce(json_array_length(body, '$.chat'), 0) as int) as n_chat,
       cast(coalesce(json_array_length(body, '$.objectives'), 0) as int) as n_objectives,
       cast(coalesce(json_array_length(body, '$.picks_bans'), 0) as int) as n_picks_bans,
       cast(coalesce(json_array_length(body, '$.draft_timings'), 0) as int) as n_draft_timings
from d
"""

HERO_PICK_BAN_COUNTS_SQL = f"""
with d as ({_NEWEST_MATCH_DOCS_SQL}),
a as (select json_extract_string(body, '$.match_id') as match_id, unnest(json_extract(body, '$.picks_bans[*]')) as a from d),
t as (select match_id, cast(json_extract(a, '$.hero_id') as int) as hero_id,
             json_extract(a, '$.is_pick') as is_pick from a)
select hero_id, count(*) filter (where is_pick::varchar = 'true') as picks,
       count(*) filter (where is_pick::varchar = 'false') as bans, count(distinct match_id) as n_matches
from t where hero_id is not null group by hero_id
"""

CHAT_WORD_TOTALS_SQL = f"""
with d as ({_NEWEST_MATCH_DOCS_SQL}),
w as (select unnest(map_entries(json_transform(json_extract(body, '$.all_word_counts'), '"MAP(VARCHAR, BIGINT)"'))) as e from d)
select e.key as word, cast(sum(e.value) as bigint) as n_total, count(*) as n_matches from w group by e.key
"""

EXPLODE_HERO_ROLES_ALL_SQL = """
with l as (select distinct path, body from snapshots
           where status = 200 and entity = 'heroes' and json_valid(body) and json_type(body) = 'ARRAY'),
h as (select path, unnest(json_extract(body, '$[*]')) as h from l),
r as (select path, cast(json_extract(h, '$.id') as int) as id,
             unnest(json_extract_string(h, '$.roles[*]')) as role from h)
select path, id, role, count(*) as n from r group by all
"""

JSON_TO_RECORDS_SQL = """
with d as (
    select path, body from (
        select *, row_number() over (partition by entity_id order by fetched_at desc, path) as rn
        from snapshots where status = 200 and entity = 'league-matches') where rn = 1),
r as (select path, case when json_type(body) = 'ARRAY' then json_extract(body, '$[*]') else [body::json] end as recs from d),
u as (select path, unnest(recs) as rec, generate_subscripts(recs, 1) - 1 as pos from r)
select path, cast(pos as int) as pos, cast(json_extract(rec, '$.match_id') as bigint) as match_id,
       cast(len(json_keys(rec)) as int) as n_keys
from u
"""

ROSTER_MEMBERSHIP_FLAGS_SQL = """
with d as (
    select body from (
        select *, row_number() over (partition by entity_id order by fetched_at desc, path) as rn
        from snapshots where status = 200 and entity = 'teams-players') where rn = 1),
e as (select unnest(json_extract(body, '$[*]')) as e from d),
f as (select case when not list_contains(json_keys(e), 'is_current_team_member') then 'absent'
                  else json_extract(e, '$.is_current_team_member')::varchar end as raw_form from e)
select raw_form, count(*) as n_entries, raw_form = 'true' as coerced from f group by raw_form
"""


def match_result_changes(league_matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Matches whose newest document disagrees with the stored row on result, duration or score.

    Comparison is NULL-safe: a NULL against a value is a change.
    """
    from matchlake.functions.json import convert
    docs = newest_documents(snapshots, "matches", kinds="{")
    docs = docs.withColumn("_f", read_text_fields(F.col("body"), ["radiant_win", "duration", "radiant_score"]))
    f = F.col("_f")
    new = docs.select(
        F.col("entity_id").alias("match_id"),
        convert(f["radiant_win"], "boolean", "radiant_win", empty_as_null=True).alias("new_radiant_win"),
        convert(f["duration"], "int", "duration", empty_as_null=True).alias("new_duration"),
        convert(f["radiant_score"], "int", "radiant_score", empty_as_null=True).alias("new_radiant_score"),
    )
    old = league_matches.select("match_id", F.col("radiant_win").alias("old_radiant_win"),
                                F.col("duration").alias("old_duration"),
                                F.col("radiant_score").alias("old_radiant_score"))
    j = old.join(new, "match_id")
    changed = (~F.col("old_radiant_win").eqNullSafe(F.col("new_radiant_win"))
               | ~F.col("old_duration").eqNullSafe(F.col("new_duration"))
               | ~F.col("old_radiant_score").eqNullSafe(F.col("new_radiant_score")))
    return j.where(changed).select("match_id", "old_radiant_win", "new_radiant_win", "old_duration",
                                   "new_duration", "old_radiant_score", "new_radiant_score")


def run_match_result_changes(spark: SparkSession, root: str) -> DataFrame:
    return match_result_changes(read_input(spark, root, "league_matches"), read_input(spark, root, "snapshots"))


MATCH_RESULT_CHANGES_SQL = f"""
with d as ({_NEWEST_MATCH_DOCS_SQL}),
n as (select entity_id as match_id,
             cast(nullif(json_extract_string(body, '$.radiant_win'), '') as boolean) as new_radiant_win,
             cast(nullif(json_extract_string(body, '$.duration'), '') as int) as new_duration,
             cast(nullif(json_extract_string(body, '$.radiant_score'), '') as int) as new_radiant_score
      from d)
select l.match_id, l.radiant_win as old_radiant_win, n.new_radiant_win, l.duration as old_duration,
       n.new_duration, l.radiant_score as old_radiant_score, n.new_radiant_score
from league_matches l join n on l.match_id = n.match_id
where l.radiant_win is distinct from n.new_radiant_win or l.duration is distinct from n.new_duration
   or l.radiant_score is distinct from n.new_radiant_score
"""
