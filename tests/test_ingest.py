"""Extracts with a fake fetcher: planning, pauses, retries, landing and failures.

The endpoints, ids and responses here are made up for the tests; nothing leaves
the process.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlake.plans.ingest import EXTRACTS, ExtractSpec, fetch_json, land_snapshots, plan_requests, run_extract
from matchlake.schemas import REGISTRY_SCHEMA

ENDPOINTS = [(1, "https://api.example.test/leagues", True), (7, "https://api.example.test/m/{}?x={}", True),
             (8, "https://api.example.test/old/{} ", False), (9, "https://api.example.test/pro", None)]


class FakeFetcher:
    """Answers 200 with a small JSON body, except for ids listed as failing."""

    def __init__(self, failing=(), flaky=()):
        self.failing = set(failing)
        self.flaky = set(flaky)

    def __call__(self, url):
        ident = url.rsplit("/", 1)[-1].split("?")[0]
        if ident in self.failing:
            return 500, '{"error": "boom"}'
        if ident in self.flaky:
            marker = os.path.join(tempfile.gettempdir(), f"flaky-{ident}-{os.getpid()}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 429, None
        return 200, '{"match_id": %s}' % ident if ident.isdigit() else "[]"


def endpoints(spark):
    return spark.createDataFrame(ENDPOINTS, "config_id int, source_api string, is_active boolean")


def registry(spark, ids):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([("matchfeed", "match", "match_id", i, True, now) for i in ids]
                                 + [("matchfeed", "match", "match_id", 999, None, now)], REGISTRY_SCHEMA)


def test_plan_replaces_every_placeholder(spark):
    plan = plan_requests(endpoints(spark), EXTRACTS["matches"], registry(spark, [5, 12]))
    assert sorted((r.entity_id, r.url) for r in plan.collect()) == [
        (5, "https://api.example.test/m/5?x=5"), (12, "https://api.example.test/m/12?x=12")]


@pytest.mark.parametrize("config_id", [8, 9, 3])
def test_inactive_or_missing_endpoint_fails(spark, config_id):
    with pytest.raises(ValueError):
        plan_requests(endpoints(spark), ExtractSpec("x", config_id, id_object="match"), registry(spark, [1]))


def test_whole_list_plan_is_one_request(spark):
    rows = plan_requests(endpoints(spark), EXTRACTS["leagues"]).collect()
    assert [(r.entity, r.entity_id, r.url) for r in rows] == [("leagues", None, "https://api.example.test/leagues")]


def test_extract_lands_successes_and_reports_failures(spark):
    bronze = tempfile.mkdtemp(prefix="bronze-")
    res = run_extract(spark, EXTRACTS["matches"], endpoints(spark), bronze, FakeFetcher(failing={"13"}),
                      registry=registry(spark, [11, 12, 13]), parallelism=2, delay_s=0)
    landed = sorted((r.entity_id, r.path) for r in res.landed.collect())
    assert [i for i, _ in landed] == [11, 12]
    assert all(p.startswith(f"matches/matches-{i}-") and p.endswith(".json") for i, p in landed)
    assert [(r.entity_id, r.status) for r in res.failures.collect()] == [(13, 500)]
    again = run_extract(spark, EXTRACTS["matches"], endpoints(spark), bronze, FakeFetcher(),
                        registry=registry(spark, [11]), delay_s=0)
    assert again.landed.count() == 1
    assert spark.read.parquet(bronze).count() == 3


def test_retries_until_success(spark):
    reqs = spark.createDataFrame([("players", 77, "https://api.example.test/p/77")], "entity string, entity_id bigint, url string")
    out = fetch_json(reqs, FakeFetcher(flaky={"77"}), retries=2, retry_wait_s=0).collect()
    assert [(r.status, r.attempts) for r in out] == [(200, 2)]
    out = fetch_json(reqs, FakeFetcher(failing={"77"}), retries=2, retry_wait_s=0).collect()
    assert [(r.status, r.attempts) for r in out] == [(500, 3)]


def test_pause_after_each_call(spark):
    reqs = spark.createDataFrame([("players", i, f"https://api.example.test/p/{i}") for i in (1, 2)],
                                 "entity string, entity_id bigint, url string").coalesce(1)
    start = dt.datetime.now()
    fetch_json(reqs, FakeFetcher(), delay_s=0.5, parallelism=1).collect()
    assert (dt.datetime.now() - start).total_seconds() >= 1.0


def test_landed_names_follow_the_file_layout(spark):
    stamp = dt.datetime(2024, 5, 1, 8, 0, 0)
    resp = spark.createDataFrame([("heroes", None, stamp, 200, "[]"), ("leagues-team", 20010, stamp, 200, "[]"),
                                  ("leagues-team", 1, stamp, 404, "{}")],
                                 "entity string, entity_id bigint, fetched_at timestamp_ntz, status int, body string")
    got = sorted(r.path for r in land_snapshots(resp, tempfile.mkdtemp(prefix="bronze-")).collect())
    assert got == ["heroes/heroes-2024_05_01_08_00_00.json",
                   "leagues-team/leagues-team-20010-2024_05_01_08_00_00.json"]


class CountingFetcher:
    """Records every call as a file, so calls made in executor tasks can be counted."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url):
        ident = url.rsplit("/", 1)[-1].split("?")[0]
        fd, _ = tempfile.mkstemp(prefix=f"call-{ident}-", dir=self.folder)
        os.close(fd)
        return 200, '{"match_id": %s}' % ident


def test_each_request_is_fetched_and_landed_once(spark):
    calls = tempfile.mkdtemp(prefix="calls-")
    bronze = tempfile.mkdtemp(prefix="bronze-")
    res = run_extract(spark, EXTRACTS["matches"], endpoints(spark), bronze, CountingFetcher(calls),
                      registry=registry(spark, [21, 22, 23]), parallelism=2, delay_s=0)
    assert res.landed.count() == 3
    assert res.landed.count() == 3
    res.failures.collect()
    assert len(os.listdir(calls)) == 3
    assert spark.read.parquet(bronze).count() == 3


class BrokenFetcher:
    """Raises on some ids, as a dropped connection does."""

    def __init__(self, breaking):
        self.breaking = set(breaking)

    def __call__(self, url):
        ident = url.rsplit("/", 1)[-1].split("?")[0]
        if ident in self.breaking:
            raise OSError("connection dropped")
        return 200, "{}"


def test_a_call_that_raises_does_not_stop_the_others(spark, tmp_path):
    res = run_extract(spark, EXTRACTS["matches"], endpoints(spark), str(tmp_path), BrokenFetcher({"12"}),
                      registry=registry(spark, [11, 12, 13]), delay_s=0, retries=0)
    assert sorted(r.entity_id for r in res.landed.collect()) == [11, 13]
    assert [(r.entity_id, r.status) for r in res.failures.collect()] == [(12, 0)]


@pytest.mark.parametrize("ids", [[11, 12], []])
def test_nothing_fetched_into_a_new_folder(spark, tmp_path, ids):
    res = run_extract(spark, EXTRACTS["matches"], endpoints(spark), str(tmp_path), BrokenFetcher(map(str, ids)),
                      registry=registry(spark, ids), delay_s=0, retries=0)
    assert res.landed.count() == 0 and res.failures.count() == len(ids)
