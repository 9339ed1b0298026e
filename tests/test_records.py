"""From JSON documents to records and typed columns (inputs are made up for the tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from matchlake.operators.records import (
    bind_by_position, conform_to_schema, explode_children, explode_values, hoist_fields, membership_flag,
    to_records, unexpected_keys,
)
from matchlake.schemas import MATCH_CHILD_FIELDS


def docs(spark, bodies):
    return spark.createDataFrame([(f"p{i}", b) for i, b in enumerate(bodies)], "path string, body string")


def test_roots_give_records(spark):
    got = to_records(docs(spark, ["[]", '{"a":1}', ' [{"b":2},{"b":3}] '])).collect()
    assert [(r.path, r.pos) for r in got] == [("p1", 0), ("p2", 0), ("p2", 1)]


@pytest.mark.parametrize("body", ["5", "{oops", "null", '"text"'])
def test_other_roots_fail(spark, body):
    with pytest.raises(Exception):
        to_records(docs(spark, [body])).collect()


def test_explode_values_keeps_repeats(spark):
    df = spark.createDataFrame([(1, ["x", "x"]), (2, [])], "id int, roles array<string>")
    assert [(r.id, r.role) for r in explode_values(df, "roles", "id", "role").collect()] == [(1, "x"), (1, "x")]


def test_children_take_the_parent_key(spark):
    body = '{"match_id":1,"chat":[{"time":5},{"time":9,"match_id":4}],"objectives":null}'
    d = docs(spark, [body])
    chat = explode_children(d, "chat", MATCH_CHILD_FIELDS["chat"]).collect()
    assert [(r.match_id, r.pos, r.time) for r in chat] == [(1, 0, 5), (4, 1, 9)]
    assert explode_children(d, "objectives", MATCH_CHILD_FIELDS["objectives"]).count() == 0
    assert explode_children(docs(spark, ['{"match_id":2}']), "chat", MATCH_CHILD_FIELDS["chat"]).count() == 0


def test_hoist_profile_fields(spark):
    body = '{"profile":{"account_id":7,"rank":1},"mmr_estimate":{"estimate":4000},"rank":2}'
    m = hoist_fields(docs(spark, [body])).select(F.explode("flat").alias("k", "v"))
    got = {r.k: json.loads(r.v) for r in m.select("k", F.to_json("v").alias("v")).collect()}
    assert got == {"account_id": 7, "mmr_estimate": 4000, "rank": 2}
    empty = hoist_fields(docs(spark, ['{"profile":null,"mmr_estimate":{},"x":"a"}'])).select(F.explode("flat"))
    got2 = {r.key: r.value for r in empty.collect()}
    assert set(got2) == {"mmr_estimate", "x"} and got2["mmr_estimate"] is None


def test_lenient_and_strict_keys(spark):
    recs = docs(spark, ['{"match_id":1,"surprise":true}']).withColumnRenamed("body", "record")
    typed = conform_to_schema(recs, [("match_id", "bigint"), ("duration", "int")]).collect()
    assert [(r.match_id, r.duration) for r in typed] == [(1, None)]
    assert [r.key for r in unexpected_keys(recs, ["match_id", "duration"]).collect()] == ["surprise"]


def test_typing_rules(spark):
    recs = docs(spark, ['{"skill":"","duration":"12"}']).withColumnRenamed("body", "record")
    r = conform_to_schema(recs, [("skill", "string"), ("duration", "int")], empty_as_null=True).first()
    assert (r.skill, r.duration) == (None, 12)
    bad = docs(spark, ['{"duration":"abc"}']).withColumnRenamed("body", "record")
    with pytest.raises(Exception):
        conform_to_schema(bad, [("duration", "int")]).collect()
    frac = docs(spark, ['{"duration":2.5}']).withColumnRenamed("body", "record")
    with pytest.raises(Exception):
        conform_to_schema(frac, [("duration", "int")]).collect()
    flag = docs(spark, ['{"b":1}']).withColumnRenamed("body", "record")
    with pytest.raises(Exception):
        conform_to_schema(flag, [("b", "boolean")]).collect()


def test_membership_flag(spark):
    recs = docs(spark, ['{"is_current_team_member":true}', '{"is_current_team_member":null}', "{}",
                        '{"is_current_team_member":false}']).withColumnRenamed("body", "record")
    assert [r.f for r in recs.select(membership_flag(F.col("record")).alias("f")).collect()] == [True, False, False, False]


def test_bind_by_position_ignores_names(spark):
    recs = docs(spark, ['{"z":5,"y":"t","x":null}']).withColumnRenamed("body", "record")
    r = bind_by_position(recs, [("leagueid", "bigint"), ("ticket", "string"), ("banner", "string"),
                                ("tier", "string")]).first()
    assert (r.leagueid, r.ticket, r.banner, r.tier) == (5, "t", None, None)
