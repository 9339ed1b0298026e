"""Document reports checked against plain-Python versions over the same snapshot rows."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict, deque

import duckdb
import pytest

from matchlake.plans import analytics, bronze, discovery
from matchlake.schemas import LEAGUE_MATCH_COLUMNS, MATCH_DETAIL_COLUMNS, PER_ID_ENTITIES
from matchlake.streaming import snapshots

FOLDERS = ["sf0.01", "odd"]


def snapshot_rows(root):
    con = duckdb.connect()
    return con.execute(f"select path, entity, entity_id, fetched_at, status, body "
                       f"from read_parquet('{root}/snapshots.parquet')").fetchall()


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def named(rows):
    """Rows with the id of their file name in place of the column's."""
    return [(r[0], r[1], int(i) if (i := r[0].split("-")[-2]).isdigit() else None, *r[3:]) for r in rows]


def newest(rows, entity, kinds=None):
    best = {}
    for path, ent, eid, ts, status, body in rows:
        if ent != entity or status != 200:
            continue
        if kinds is not None and not isinstance(parse(body), kinds):
            continue
        cur = best.get(eid)
        if cur is None or (ts, [-ord(c) for c in path]) > (cur[3], [-ord(c) for c in cur[0]]):
            best[eid] = (path, ent, eid, ts, status, body)
    return best


@pytest.fixture(scope="module", params=FOLDERS)
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_hoisted_profiles(spark, root):
    rows = snapshot_rows(root)
    want = set()
    for path, _, eid, _, _, body in newest(named(rows), "players", dict).values():
        doc = parse(body)
        top = {k: v for k, v in doc.items() if k not in ("profile", "mmr_estimate")}
        flat = {k: v for k, v in (doc.get("profile") or {}).items() if k not in top and k != "mmr_estimate"}
        flat.update(top)
        est = doc.get("mmr_estimate")
        flat["mmr_estimate"] = est.get("estimate") if isinstance(est, dict) else None
        want |= {(eid, k, json.dumps(v, sort_keys=True)) for k, v in flat.items()}
    got = {(r.entity_id, r.key, json.dumps(json.loads(r.value_json), sort_keys=True))
           for r in bronze.run_hoist_profile_fields(spark, root).collect()}
    assert got == want


def test_latest_per_entity(spark, root):
    rows = named(snapshot_rows(root))
    want = {r[:4] for entity in PER_ID_ENTITIES for r in newest(rows, entity).values()}
    for job in (bronze.run_latest_per_entity, snapshots.run_streaming_latest_snapshots):
        assert {(r.path, r.entity, r.entity_id, r.fetched_at) for r in job(spark, root).collect()} == want


def convertible(value, type_name):
    if value is None or value == "":
        return True
    if type_name in ("int", "bigint"):
        if isinstance(value, bool):
            return False
        if isinstance(value, int):
            n = value
        elif isinstance(value, str) and value.lstrip("-").isdigit():
            n = int(value)
        else:
            return False
        limit = 2**31 if type_name == "int" else 2**63
        return -limit <= n < limit
    if type_name == "boolean":
        return isinstance(value, bool) or value in ("true", "false")
    return True


def test_uncastable_values(spark, root):
    rows = snapshot_rows(root)
    scalar = [(c, t) for c, t in MATCH_DETAIL_COLUMNS if t not in ("json", "string")]
    want = set()
    for path, ent, _, _, status, body in {r[0]: r for r in rows}.values():
        doc = parse(body) if ent == "matches" and status == 200 else None
        if not isinstance(doc, dict):
            continue
        for c, t in scalar:
            if c in doc and not convertible(doc[c], t):
                want.add((path, c, json.dumps(doc[c])))
    got = {(r.path, r.column_name, json.dumps(json.loads(r.value_text)))
           for r in bronze.run_uncastable_values(spark, root).collect()}
    assert got == want


def records(body):
    doc = parse(body)
    return doc if isinstance(doc, list) else [doc]


def test_unexpected_keys(spark, root):
    rows = snapshot_rows(root)
    declared = {c for c, _ in LEAGUE_MATCH_COLUMNS}
    want = Counter()
    for r in newest(rows, "league-matches").values():
        for rec in records(r[5]):
            for k in set(rec) - declared:
                want[("newest", k)] += 1
    for path, ent, _, _, status, body in {r[0]: r for r in rows}.values():
        if ent == "league-matches" and status == 200 and isinstance(parse(body), (list, dict)):
            for rec in records(body):
                for k in set(rec) - declared:
                    want[("all", k)] += 1
    got = {(r.batch, r.key): r.n_records for r in bronze.run_unexpected_keys(spark, root).collect()}
    assert got == dict(want)


def test_bind_by_position(spark, root):
    rows = snapshot_rows(root)
    lists = [r for r in rows if r[1] == "leagues" and r[4] == 200]
    path, *_, body = max(lists, key=lambda r: (r[3], [-ord(c) for c in r[0]]))
    want = []
    for rec in parse(body):
        vals = list(rec.values()) + [None] * 5
        want.append((vals[0], vals[1], vals[2], vals[3], vals[4]))
    got = [tuple(r) for r in bronze.run_bind_by_position(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_id_discovery_closure(spark, root):
    rows = snapshot_rows(root)
    con = duckdb.connect()
    start = [r[0] for r in con.execute(
        f"select distinct leagueid from read_parquet('{root}/leagues.parquet') where is_etl_active").fetchall()]
    edges = defaultdict(set)
    node_of = {"leagues-team": "league", "league-matches": "league", "teams-players": "team", "matches": "match"}
    for entity, obj in node_of.items():
        for r in newest(rows, entity, (list, dict)).values():
            src = (obj, r[2])
            for rec in records(r[5]):
                if not isinstance(rec, dict):
                    continue
                found = []
                if entity == "leagues-team":
                    found = [("team", rec.get("team_id"))]
                elif entity == "league-matches":
                    found = [("match", rec.get("match_id"))]
                elif entity == "teams-players":
                    found = [("account", rec.get("account_id"))]
                else:
                    found = [("league", rec.get("leagueid")), ("team", rec.get("radiant_team_id")),
                             ("team", rec.get("dire_team_id"))]
                    found += [("account", p.get("account_id")) for p in rec.get("players") or [] if isinstance(p, dict)]
                edges[src] |= {(o, i) for o, i in found if isinstance(i, int)}
    depth = {("league", s): 0 for s in start}
    queue = deque(depth)
    while queue:
        node = queue.popleft()
        for nxt in edges.get(node, ()):
            if nxt not in depth:
                depth[nxt] = depth[node] + 1
                queue.append(nxt)
    got = {(r.object, r.id): r.depth for r in discovery.run_id_discovery_closure(spark, root).collect()}
    assert got == depth


def test_approx_distinct_players_within_bounds(spark, root):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"select l.leagueid, count(distinct p.account_id) from read_parquet('{root}/match_players.parquet') p "
        f"join read_parquet('{root}/league_matches.parquet') l using (match_id) group by 1").fetchall())
    plays = dict(con.execute(
        f"select l.leagueid, count(*) from read_parquet('{root}/match_players.parquet') p "
        f"join read_parquet('{root}/league_matches.parquet') l using (match_id) group by 1").fetchall())
    got = analytics.run_approx_distinct_players_per_league(spark, root).collect()
    assert {r.leagueid for r in got} == set(exact)
    for r in got:
        assert r.n_plays == plays[r.leagueid]
        assert abs(r.approx_accounts - exact[r.leagueid]) <= 0.05 * max(exact[r.leagueid], 1)
