"""Upsert against a plain-Python model on generated tables, for both join plans."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchlake.operators.tables import upsert

KEY = st.one_of(st.none(), st.integers(min_value=0, max_value=8))
VAL = st.one_of(st.none(), st.text(alphabet="abxé ", max_size=3))


def model(target, batch):
    """Expected next table: batch values win for matched keys, NULL keys never match."""
    batch_by_key = {k: (v, w) for k, v, w in batch if k is not None}
    out = []
    matched = set()
    for k, v, w, flag in target:
        if k is not None and k in batch_by_key:
            nv, nw = batch_by_key[k]
            out.append((k, nv, nw, flag))
            matched.add(k)
        else:
            out.append((k, v, w, flag))
    for k, v, w in batch:
        if k is None or k not in matched:
            out.append((k, v, w, None))
    return sorted(out, key=repr)


target_rows = st.lists(st.tuples(KEY, VAL, VAL, st.one_of(st.none(), st.booleans())), max_size=8).map(
    lambda rows: [r for i, r in enumerate(rows) if r[0] is None or r[0] not in [x[0] for x in rows[:i]]])
batch_rows = st.lists(st.tuples(KEY, VAL, VAL), max_size=6).map(
    lambda rows: [r for i, r in enumerate(rows) if r[0] is None or r[0] not in [x[0] for x in rows[:i]]])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, batch=batch_rows, strategy=st.sampled_from(["shuffle", "narrow"]))
def test_upsert_matches_model(spark, target, batch, strategy):
    t = spark.createDataFrame(target, "k bigint, v string, w string, flag boolean")
    b = spark.createDataFrame(batch, "k bigint, v string, w string")
    got = sorted((tuple(r) for r in upsert(t, b, ["k"], update_cols=["v", "w"], strategy=strategy).collect()), key=repr)
    assert got == model(target, batch)
