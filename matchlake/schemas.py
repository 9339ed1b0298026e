"""Table specifications: column names, types, keys and limits, as plain data.

Types use Spark's DDL names. ``json`` marks a string column holding JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# league_matches: the 39 data columns of a league match listing, in table order.
LEAGUE_MATCH_COLUMNS: list[tuple[str, str]] = [
    ("match_id", "bigint"), ("match_seq_num", "bigint"), ("radiant_win", "boolean"),
    ("start_time", "bigint"), ("duration", "int"), ("tower_status_radiant", "int"),
    ("tower_status_dire", "int"), ("barracks_status_radiant", "int"),
    ("barracks_status_dire", "int"), ("cluster", "int"), ("first_blood_time", "int"),
    ("lobby_type", "int"), ("human_players", "int"), ("leagueid", "bigint"),
    ("positive_votes", "int"), ("negative_votes", "int"), ("game_mode", "int"),
    ("engine", "int"), ("radiant_team_id", "bigint"), ("dire_team_id", "bigint"),
    ("radiant_team_name", "string"), ("dire_team_name", "string"),
    ("radiant_team_complete", "int"), ("dire_team_complete", "int"),
    ("radiant_captain", "bigint"), ("dire_captain", "bigint"), ("version", "int"),
    ("radiant_score", "int"), ("dire_score", "int"), ("series_id", "bigint"),
    ("series_type", "int"), ("picks_bans", "json"), ("chat", "json"), ("objectives", "json"),
    ("radiant_gold_adv", "json"), ("radiant_xp_adv", "json"), ("teamfights", "json"),
    ("cosmetics", "json"), ("draft_timings", "json"),
]
LEAGUE_MATCH_REQUIRED = ["match_id", "leagueid", "radiant_team_id", "dire_team_id", "series_id"]

# match_details: the 46 data columns of a full match document, in table order.
MATCH_DETAIL_COLUMNS: list[tuple[str, str]] = [
    ("match_id", "bigint"), ("match_seq_num", "bigint"), ("radiant_win", "boolean"),
    ("start_time", "bigint"), ("duration", "int"), ("tower_status_radiant", "int"),
    ("tower_status_dire", "int"), ("barracks_status_radiant", "int"),
    ("barracks_status_dire", "int"), ("cluster", "int"), ("first_blood_time", "int"),
    ("lobby_type", "int"), ("human_players", "int"), ("leagueid", "bigint"),
    ("positive_votes", "int"), ("negative_votes", "int"), ("game_mode", "int"),
    ("engine", "int"), ("radiant_team_id", "bigint"), ("dire_team_id", "bigint"),
    ("version", "int"), ("radiant_score", "int"), ("dire_score", "int"),
    ("series_id", "bigint"), ("series_type", "int"), ("picks_bans", "json"), ("chat", "json"),
    ("objectives", "json"), ("radiant_gold_adv", "json"), ("radiant_xp_adv", "json"),
    ("teamfights", "json"), ("cosmetics", "json"), ("draft_timings", "json"),
    ("skill", "string"), ("replay_url", "string"), ("replay_salt", "bigint"), ("patch", "int"),
    ("region", "int"), ("comeback", "int"), ("stomp", "int"), ("league", "json"),
    ("radiant_team", "json"), ("dire_team", "json"), ("players", "json"),
    ("all_word_counts", "json"), ("my_word_counts", "json"),
]

# Child arrays of a match document and the element fields each child table keeps.
MATCH_CHILD_FIELDS: dict[str, list[tuple[str, str]]] = {
    "chat": [("time", "int"), ("type", "string"), ("key", "string"), ("slot", "int"),
             ("player_slot", "int")],
    "objectives": [("time", "int"), ("type", "string"), ("team", "int"), ("key", "string")],
    "picks_bans": [("is_pick", "boolean"), ("hero_id", "int"), ("team", "int"), ("order", "int")],
    "draft_timings": [("order", "int"), ("pick", "boolean"), ("active_team", "int"),
                      ("hero_id", "int"), ("extra_time", "int"), ("total_time_taken", "int")],
}

# Fields of one player slot of a match document; (json key, column, type).
MATCH_PLAYER_FIELDS: list[tuple[str, str, str]] = [
    ("account_id", "account_id", "bigint"), ("hero_id", "hero_id", "int"),
    ("isRadiant", "isradiant", "boolean"), ("hero_damage", "hero_damage", "int"),
    ("deaths", "deaths", "int"), ("gold_per_min", "gold_per_min", "int"),
    ("xp_per_min", "xp_per_min", "int"), ("kills", "kills", "int"),
    ("assists", "assists", "int"), ("win", "win", "int"), ("lose", "lose", "int"),
    ("last_hits", "last_hits", "int"), ("denies", "denies", "int"),
]

# Hero list elements bound by name, and the length limits of the hero tables.
HERO_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"), ("name", "string"), ("localized_name", "string"),
    ("primary_attr", "string"), ("attack_type", "string"), ("legs", "int"),
]
HERO_MAX_LEN = {"name": 255, "localized_name": 255, "primary_attr": 10, "attack_type": 10}
HERO_ROLE_MAX_LEN = 20

LEAGUE_COLUMNS: list[tuple[str, str]] = [
    ("leagueid", "bigint"), ("ticket", "string"), ("banner", "string"), ("tier", "string"),
    ("name", "string"),
]

# Team list elements: (json key, column, type). The API calls the raw time last_match_time.
TEAM_FIELDS: list[tuple[str, str, str]] = [
    ("team_id", "team_id", "bigint"), ("rating", "rating", "double"), ("wins", "wins", "int"),
    ("losses", "losses", "int"), ("last_match_time", "last_match_time_raw", "bigint"),
    ("name", "name", "string"), ("tag", "tag", "string"), ("logo_url", "logo_url", "string"),
]

ROSTER_FIELDS: list[tuple[str, str]] = [
    ("account_id", "bigint"), ("name", "string"), ("games_played", "int"), ("wins", "int"),
]
ROSTER_NAME_MAX_LEN = 255

# People: the declared columns of a flattened player profile, in table order.
PEOPLE_COLUMNS: list[tuple[str, str]] = [
    ("account_id", "bigint"), ("personaname", "string"), ("name", "string"), ("plus", "boolean"),
    ("cheese", "int"), ("avatar", "string"), ("last_login", "string"),
    ("loccountrycode", "string"), ("is_contributor", "boolean"), ("mmr_estimate", "int"),
    ("rank_tier", "int"), ("leaderboard_rank", "int"),
]

AUDIT = [("created", "timestamp_ntz"), ("modified", "timestamp_ntz")]


def spark_type(name: str) -> str:
    """Spark DDL type of a spec type (``json`` is stored as text)."""
    return "string" if name == "json" else name


_ATOMIC = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def atomic(name: str) -> T.DataType:
    """The Spark type of a spec type name."""
    return _ATOMIC[spark_type(name)]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable ``StructType`` for ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, atomic(t), True) for n, t in columns])


REGISTRY_SCHEMA = struct([
    ("source", "string"), ("object", "string"), ("id_column_name", "string"),
    ("id_column_value", "bigint"), ("is_active", "boolean"), ("modified", "timestamp_ntz"),
])
REGISTRY_KEY = ["source", "object", "id_column_name", "id_column_value"]

ROSTER_SCHEMA = struct([
    ("team_id", "bigint"), ("account_id", "bigint"), ("name", "string"),
    ("games_played", "int"), ("wins", "int"), ("is_current_team_member", "boolean"),
    ("modified", "timestamp_ntz"),
])

TEAM_SCHEMA = struct([(c, t) for _, c, t in TEAM_FIELDS])
LEAGUE_SCHEMA = struct(LEAGUE_COLUMNS + [("is_etl_active", "boolean")])
LEAGUE_MATCH_SCHEMA = struct([("match_league_sk", "bigint")] + LEAGUE_MATCH_COLUMNS + AUDIT)
MATCH_DETAIL_SCHEMA = struct([("match_details_sk", "bigint")] + MATCH_DETAIL_COLUMNS + AUDIT)
MATCH_PLAYER_SCHEMA = struct(
    [("match_id", "bigint"), ("pos", "int")]
    + [(c, t) for _, c, t in MATCH_PLAYER_FIELDS]
    + [("radiant_team_id", "bigint"), ("dire_team_id", "bigint")]
    + AUDIT
)

SNAPSHOT_SCHEMA = struct([
    ("path", "string"), ("entity", "string"), ("entity_id", "bigint"),
    ("fetched_at", "timestamp_ntz"), ("landed_at", "timestamp_ntz"), ("status", "int"),
    ("body", "string"),
])

SERIES_FACT_SCHEMA = struct([
    ("series_id", "bigint"), ("team_id", "bigint"), ("date_key", "int"),
    ("draw_count", "bigint"), ("win_count", "bigint"), ("lost_count", "bigint"),
])
SERIES_FACT_KEY = ["series_id", "team_id", "date_key"]

PLAY_FACT_COLUMNS: list[tuple[str, str]] = [
    ("account_id", "bigint"), ("team_id", "bigint"), ("hero_id", "int"), ("date_key", "int"),
    ("match_id", "bigint"), ("map_id", "int"), ("win_count", "int"), ("lose_count", "int"),
    ("kills", "int"), ("death", "int"), ("assist", "int"), ("gold_per_min", "int"),
    ("xp_per_min", "int"), ("last_hit", "int"), ("deny_hit", "int"), ("hero_damage", "int"),
]
PLAY_FACT_SCHEMA = struct(PLAY_FACT_COLUMNS)
PLAY_FACT_KEY = ["account_id", "match_id"]

LEAGUE_SERIES_SCHEMA = struct([
    ("series_id", "bigint"), ("league_name", "string"), ("league_tier", "string"),
    ("series_type", "int"),
])

# Registry object names each per-id bronze entity takes its ids from.
ENTITY_ID_OBJECT = {
    "league-matches": "leagues",
    "leagues-team": "leagues",
    "teams-players": "leagues-team",
    "players": "player",
    "matches": "match",
}
PER_ID_ENTITIES = ["leagues-team", "teams-players", "players", "league-matches", "matches"]
WHOLE_LIST_ENTITIES = ["heroes", "leagues"]
DEFAULT_SOURCE = "matchfeed"
