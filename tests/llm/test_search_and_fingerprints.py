"""Lexical search, hard negatives and fingerprints against brute force, on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from matchlake.llm import fingerprints, hard_negatives, lexical_search

WORDS = [a + b for a in ("ka", "lo", "mi", "Ru", "té", "9") for b in ("ba", "do", "fe", "Gi", "ß", "")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice((" ", ", ", "\n", "-", "_")) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rows = [(i * 3, prose(i, i % 40)) for i in range(400)]
    rows += [(2000 + i, prose(7, 30)) for i in range(60)]  # copies
    rows += [(5000, None), (5001, ""), (5002, "ka" * 5000), (5003, prose(9, 20_000)), (5004, " \t"), (5005, "ka ka KA"), (5006, "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(*r, "x", 1) for r in [*texts, (None, "ka lo")]]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank int").repartition(5)


# --- lexical search ---------------------------------------------------------------------

def best_documents(rows, items):
    """Every document scored for every item."""
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    held = {i: terms(t) for i, t in rows}
    held = {i: t for i, t in held.items() if t}
    n_docs, total = len(held), sum(map(len, held.values()))
    out = []
    for item_id, text in items:
        scores = {i: 0 for i in held}
        for term in terms(text):
            df = sum(term in t for t in held.values())
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, t in held.items():
                m, tf = 25 + 75 * len(t) * n_docs // total, t.count(term)
                scores[i] += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        order = sorted((-s, i) for i, s in scores.items() if s)[:10]
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    return out


def test_search_equals_scoring_every_document(spark, texts, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 3)
    items = [(1, "ka lo ka"), (2, prose(7, 30)), (3, "té-ß miGI"), (4, None), (5, "unheard words"), (6, prose(12, 12)), (7, "x")]
    table = spark.createDataFrame([(*i, 0) for i in [*items, (None, "ka"), (1, "ka lo ka")]], "item_id long, text string, doc_id int")
    got = sorted(tuple(r) for r in lexical_search.search_documents(docs, table).collect())
    assert got == best_documents(texts, items)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    assert sorted(tuple(r) for r in lexical_search.search_documents(docs, table).collect()) == got


def test_search_in_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical_search.search_documents(docs.where("false"), items).collect() == []
    assert lexical_search.search_documents(docs, items.where("false")).collect() == []


# --- hard negatives ---------------------------------------------------------------------

def brute_negatives(rows):
    """All pairs of rows scored; rows are ``vec_id -> (label, vector)``, every fifth id an anchor."""
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items())
        positives = [(i, -s) for s, i in scores if rows[i][0] == label and i != anchor][:5]
        for positive, p in positives:
            fits = [(i, -s) for s, i in scores if rows[i][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 300, 2**27])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 37)
    pick = random.Random(spread)
    centres = [[pick.randint(-spread, spread) for _ in range(6)] for _ in range(8)]
    rows = {i: (pick.randint(0, 2), [x + pick.randint(-2, 2) for x in centres[i % 8]]) for i in range(300)}
    rows |= {i: rows[i % 7] for i in range(300, 340)}  # copies, so scores tie
    rows[340] = (1, [0] * 6)
    odd = [(None, 1, [1.0] * 6), (500, None, [1.0] * 6), (505, 1, None), (510, 1, [None] * 6), (515, 1, [float("nan")] * 6), (520, 1, [1e300] * 6), (525, 1, [])]
    table = [(i, label, [float(x) for x in v]) for i, (label, v) in rows.items()] + odd + [(3, *rows[3])]
    table = [(*r[:2], None if r[2] is None else [None if x is None else float(x) for x in r[2]], 0) for r in table]
    vectors = spark.createDataFrame(table, "vec_id long, label int, vector array<double>, rank int").repartition(4)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_negatives(rows)
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.col("vec_id") % 5 == 0).collect() == []


# --- fingerprints -----------------------------------------------------------------------

def test_equal_substrings_share_phrases_at_any_offset():
    a, b = prose(1, 3000), prose(2, 3000)
    whole, moved = fingerprints.fingerprints([a, "7, " + a])
    assert fingerprints.likeness(whole, moved) > 0.9
    assert fingerprints.likeness(whole, fingerprints.fingerprints([b])[0]) < 0.1
    half = fingerprints.fingerprints([a[: len(a) // 2] + b[: len(b) // 2]])[0]
    assert 0.15 < fingerprints.likeness(whole, half) < 0.55  # a third of all phrases are common
    assert fingerprints.likeness("..", "..") == 1 and fingerprints.likeness("..", whole) == 0


def test_fingerprints_do_not_depend_on_neighbours():
    texts = ["", "a", "aa", "ab" * 50, "a" * 10_000, prose(3, 50), "😀é" * 30, "", prose(4, 500)]
    assert fingerprints.fingerprints(texts) == [fingerprints.fingerprints([t])[0] for t in texts]


def test_documents_are_compared_with_their_successors(texts, docs):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(((i, t or "") for i, t in texts), reverse=True)
    assert len(got) == len(order)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        k = len(text) // 3
        edited = text[: len(text) - k] + following[:k]
        own, changed, other = fingerprints.fingerprints([text, edited, following])
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (own, changed)
        assert got[i].near_edited == fingerprints.likeness(own, changed) and got[i].near_next == fingerprints.likeness(own, other)


def test_fingerprints_of_few_or_repeated_rows(spark, docs):
    schema = "doc_id long, text string"
    assert fingerprints.fingerprint_documents(docs.where("false")).collect() == []
    (alone,) = fingerprints.fingerprint_documents(spark.createDataFrame([(5, prose(1, 40))], schema)).collect()
    assert alone.near_next == 1
    twice = fingerprints.fingerprint_documents(spark.createDataFrame([(5, "one"), (5, "one"), (None, "two"), (4, "four")], schema))
    assert sorted(r.doc_id for r in twice.collect()) == [4, 5, 5]
