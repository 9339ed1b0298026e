"""Upsert, surrogate keys, constraint checks and the id registry."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.operators.tables import (
    assign_surrogate_keys, check_constraints, raise_on_violations, register_ids, replace_groups, upsert,
)
from matchlake.schemas import REGISTRY_SCHEMA
from tests.conftest import rows_of

TARGET = "leagueid bigint, tier string, name string, is_etl_active boolean"
BATCH = "leagueid bigint, tier string, name string"


def merge(spark, target_rows, batch_rows, **kw):
    target = spark.createDataFrame(target_rows, TARGET)
    batch = spark.createDataFrame(batch_rows, BATCH)
    return upsert(target, batch, ["leagueid"], update_cols=["tier", "name"],
                  insert_defaults={"is_etl_active": F.lit(False)}, **kw)


def test_upsert_hand_worked(spark):
    got = rows_of(merge(spark, [(1, "top", "A", True), (2, "low", "B", False)], [(1, None, "A2"), (3, "top", "C")]))
    assert got == [(1, None, "A2", True), (2, "low", "B", False), (3, "top", "C", False)]


def test_upsert_repeated_key_fails_without_order(spark):
    with pytest.raises(Exception):
        merge(spark, [], [(4, "x", "a"), (4, "y", "b")]).collect()


def test_upsert_repeated_key_last_wins_with_order(spark):
    target = spark.createDataFrame([], TARGET)
    batch = spark.createDataFrame([(4, "x", "a", 1), (4, "y", "b", 2)], BATCH + ", seq int")
    got = rows_of(upsert(target, batch, ["leagueid"], update_cols=["tier", "name"], order_by=["seq"]))
    assert got == [(4, "y", "b", None)]


def test_upsert_twice_equals_once(spark):
    once = merge(spark, [(1, "top", "A", True)], [(1, "mid", "Z"), (5, "t", "n")]).cache()
    batch = spark.createDataFrame([(1, "mid", "Z"), (5, "t", "n")], BATCH)
    twice = upsert(once, batch, ["leagueid"], update_cols=["tier", "name"],
                   insert_defaults={"is_etl_active": F.lit(False)})
    assert rows_of(twice) == rows_of(once)


def test_null_keys_never_match(spark):
    got = rows_of(merge(spark, [(None, "a", "x", True)], [(None, "b", "y")]))
    assert len(got) == 2


def test_surrogate_keys_are_dense_unique_and_stable(spark):
    rows = [(i * 7 % 1000, None) for i in range(1000)] + [(5000 + i, i + 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k bigint, sk bigint").dropDuplicates(["k"])
    a = assign_surrogate_keys(df, "sk", ["k"], buckets=16)
    keys = sorted(r.sk for r in a.collect())
    n_new = df.where("sk is null").count()
    assert keys == list(range(1, 11)) + list(range(11, 11 + n_new))
    b = assign_surrogate_keys(df.repartition(5), "sk", ["k"], buckets=16)
    assert rows_of(a) == rows_of(b)
    kept = {r.k: r.sk for r in a.collect() if r.k >= 5000}
    assert kept == {5000 + i: i + 1 for i in range(10)}


def test_check_constraints_counts(spark):
    df = spark.createDataFrame([(1, 1, "a" * 300), (1, 1, None), (None, 2, "b")], "m bigint, p int, name string")
    got = {(r.rule, r.columns): r.violations for r in
           check_constraints(df, "t", not_null=["m"], unique=[["m", "p"]], max_len={"name": 255}).collect()}
    assert got == {("not_null", "m"): 1, ("max_len", "name"): 1, ("unique", "m,p"): 1}
    with pytest.raises(ValueError):
        raise_on_violations(check_constraints(df, "t", not_null=["m"]))


def test_register_ids_touches_known_and_adds_new(spark):
    old = dt.datetime(2024, 1, 1)
    run = dt.datetime(2025, 1, 1)
    reg = spark.createDataFrame([("matchfeed", "match", "match_id", 1, True, old),
                                 ("matchfeed", "match", "match_id", 2, None, old),
                                 ("other", "match", "match_id", 1, False, old)], REGISTRY_SCHEMA)
    table = spark.createDataFrame([(1,), (3,), (None,), (3,)], "match_id bigint")
    got = rows_of(register_ids(reg, table, "matchfeed", "match", "match_id", run))
    assert got == sorted([
        ("matchfeed", "match", "match_id", 1, True, run), ("matchfeed", "match", "match_id", 2, None, old),
        ("matchfeed", "match", "match_id", 3, False, run), ("other", "match", "match_id", 1, False, old),
    ], key=repr)
    again = register_ids(register_ids(reg, table, "matchfeed", "match", "match_id", run).cache(), table,
                         "matchfeed", "match", "match_id", run)
    assert rows_of(again) == got


def test_replace_groups_drops_whole_reloaded_groups(spark):
    cur = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (2, 0, "c")], "m bigint, pos int, v string")
    batch = spark.createDataFrame([(1, 0, "z")], "m bigint, pos int, v string")
    reloaded = spark.createDataFrame([(1,), (3,)], "m bigint")
    got = rows_of(replace_groups(cur, batch, ["m"], reloaded=reloaded))
    assert got == [(1, 0, "z"), (2, 0, "c"), (2, 0, "c")]


@pytest.mark.parametrize("strategy", ["shuffle", "narrow"])
def test_upsert_strategies_agree(spark, sf001, strategy):
    teams = spark.read.parquet(f"{sf001}/teams.parquet")
    batch = (teams.where(F.col("team_id") % 3 == 0).withColumn("rating", F.lit(None).cast("double"))
             .unionByName(teams.limit(2).withColumn("team_id", F.col("team_id") + F.lit(10**12)))
             .unionByName(teams.limit(1).withColumn("team_id", F.lit(None).cast("bigint"))))
    target = teams.unionByName(teams.limit(1).withColumn("team_id", F.lit(None).cast("bigint")))
    want = rows_of(upsert(target, batch, ["team_id"], update_cols=["rating", "name"]))
    got = rows_of(upsert(target, batch, ["team_id"], update_cols=["rating", "name"], strategy=strategy))
    assert got == want
    assert len(got) == teams.count() + 2 + 2


def test_narrow_upsert_hand_worked(spark):
    target = spark.createDataFrame([(1, "top", "A", True), (2, "low", "B", False)], TARGET)
    batch = spark.createDataFrame([(1, None, "A2"), (3, "top", "C")], BATCH)
    got = rows_of(upsert(target, batch, ["leagueid"], update_cols=["tier", "name"],
                         insert_defaults={"is_etl_active": F.lit(False)}, strategy="narrow"))
    assert got == [(1, None, "A2", True), (2, "low", "B", False), (3, "top", "C", False)]
