"""Corpus operators on small invented tables with odd rows, against brute force.

All names, addresses, numbers and insults below are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchlake.llm import (
    decontamination, language_model, licenses, main_text, near_documents, near_embeddings, packing, personal_data,
    repeated_passages, toxicity,
)
from matchlake.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, node string"  # an extra column with a clashing name
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("ba", "do", "fe", "gi") for c in ("n", "s", "r", "")]
MANY_WORDS = [a + b for a in WORDS for b in WORDS]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(prose(4, 150))),
        (5, " ".join([*prose(5, 20), *base[10:40], *prose(6, 20)])), (6, ""), (7, None), (8, "one"), (9, "ONE"),
        (10, " \n\t"), (4, " ".join(prose(4, 150))), (None, " ".join(base)), (11, " ".join(prose(11, 30_000))),
    ]
    return spark.createDataFrame([(*r, "en", "x") for r in rows], SCHEMA)


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 5)]
    got = {r.node: r.component_id for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_near_documents(spark, docs):
    rows = by_id(near_documents.link_near_duplicates(docs))
    assert {i: r.component_id for i, r in rows.items()} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    assert rows[7].n_shingles == 0 and rows[8].n_shingles == 1 and rows[3].kept is False
    assert near_documents.link_near_duplicates(docs).count() == docs.count()
    assert near_documents.link_near_duplicates(docs.where("false")).count() == 0


def test_pipeline_drops_extended_copies_only(spark):
    base, other, new = (random.Random(n).choices(MANY_WORDS, k=200) for n in (70, 71, 72))
    scattered = [new[i] if i % 40 == 20 else w for i, w in enumerate(other)]  # shares most 3-grams, fewer 5-grams
    rows = [(i, " ".join(words), "en", "x", 0) for i, words in enumerate([base, base + new[:44], other, scattered])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2, 3}


def test_repeated_passages(spark, docs):
    kept = by_id(repeated_passages.remove_repeated_passages(docs))
    assert kept[3].n_removed == 120 and kept[3].kept_text == "" and kept[1].n_removed == 0
    assert kept[2].n_removed == 119 and kept[2].kept_text == "changed"
    assert kept[5].n_removed >= 30 and kept[5].n_words == 70
    assert kept[4].n_removed == 0 and kept[None].n_removed == 0 and kept[7].n_words == 0
    assert repeated_passages.remove_repeated_passages(docs.where("false")).count() == 0


def test_language_model(spark, docs):
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (6, 7, 10)} == {1}
    assert language_model.score_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("order, shard_tokens", [(2, 1 << 22), (3, 200), (4, 1 << 22)])
def test_language_model_against_brute_force(spark, order, shard_tokens):
    texts = [" ".join(prose(i, 40)[: 5 + i]) for i in range(30)] + ["", "ka ka ka", "lo mi " * 300, *[" ".join(prose(3, 20))] * 2]
    start = ("<end>",) * (order - 1)
    counts = {order: Counter(g for t in texts for w in [(*start, *t.split(), "<end>")] for g in zip(*(w[k:] for k in range(order))))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter()
        for gram, n in counts[length + 1].items():
            counts[length][gram[1:]] += n if length > 1 and gram[1] == "<end>" else 1
    taken = {k: language_model.discounts(*(sum(n == m for n in c.values()) for m in (1, 2, 3, 4))) for k, c in counts.items()}

    def chance(gram):
        """Of the last word, after the others."""
        k = len(gram)
        after = {g[-1]: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        lower = chance(gram[1:]) if k > 1 else 1 / (len(after) + 1)
        if not after:
            return lower
        n = after.get(gram[-1], 0)
        freed = sum(taken[k][min(x, 3) - 1] for x in after.values())
        return (n - (taken[k][min(n, 3) - 1] if n else 0) + freed * lower) / sum(after.values())

    vocabulary = [w for w, in counts[1]]
    for context in (start, ("ka",) * (order - 1), tuple(texts[3].split()[: order - 1])):
        assert sum(chance((*context, w)) for w in [*vocabulary, "new"]) == pytest.approx(1)
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), order, shard_tokens)
    probes = [*texts[:10], "new " + texts[5], "new new", "lo mi lo mi lo", ""]
    scored = by_id(language_model.score(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), model))
    seen = Counter(w for t in texts for w in [*t.split(), "<end>"])
    for i, text in enumerate(probes):
        words = [*start, *text.split(), "<end>"]
        grams = list(zip(*(words[k:] for k in range(order))))
        assert scored[i].score == pytest.approx(sum(np.log10(chance(g)) for g in grams))
        base = [(seen[g[-1]] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1)) for g in grams]
        assert scored[i].base_score == pytest.approx(sum(np.log10(base)))
        assert (scored[i].n_tokens, scored[i].n_known) == (len(grams), sum(g[-1] in seen for g in grams))


def test_language_model_takes_little_disk(spark):
    texts = [" ".join(prose(i, 600)) for i in range(100)]
    words = [["<end>", "<end>", *t.split(), "<end>"] for t in texts]
    different = len({g for w in words for g in zip(w, w[1:], w[2:])})
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), 3)
    files = Path(model["folder"].removeprefix("file:")).iterdir()
    assert 0 < sum(f.stat().st_size for f in files) < 8 * different


def test_embeddings_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 16))
    vectors = np.concatenate([centres[rng.integers(0, 20, 300)] + 0.12 * rng.standard_normal((300, 16)), rng.standard_normal((200, 16))])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), (905, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    rows = by_id(near_embeddings.link_embeddings(table), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = sum(rows[i].n_links for i in range(500))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 906)) and len(rows) == 506
    assert near_embeddings.link_embeddings(table.where("false")).count() == 0


def test_benchmark_passages_and_paraphrases(spark, docs):
    item = prose(50, 40)
    paraphrase = [w for i, w in enumerate(item) if i % 5 or i > 35]
    more = spark.createDataFrame(
        [(20, " ".join([*prose(51, 90), *item, *prose(52, 90)]), "", ""), (21, " ".join(paraphrase), "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " ")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs.unionByName(more), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(20, 1), (21, 1)}
    assert not {1, 2, 3, 4, 5} & {r.doc_id for r in found.collect()}
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).count() == 0


def planted(spark, items, places):
    """Documents that hold one of the items each, and the items as a benchmark."""
    rng = random.Random(61)
    texts = [" ".join([*rng.choices(MANY_WORDS, k=rng.randrange(150)), *items[i], *rng.choices(MANY_WORDS, k=120)]) for i in places]
    return (spark.createDataFrame(list(zip(places, texts)), "doc_id long, text string"),
            spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))


def test_copies_of_thousands_of_benchmark_items(spark):
    rng = random.Random(60)
    items = [rng.choices(MANY_WORDS, k=rng.randrange(30, 60)) for _ in range(3000)]
    places = range(0, 3000, 10)
    found = decontamination.find_benchmark_passages(*planted(spark, items, places)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in places}


def test_copies_of_benchmark_items_of_any_length(spark):
    items = [random.Random(n).choices(MANY_WORDS, k=n) for n in (6, 15, 59, 450, 1500)]
    found = decontamination.find_benchmark_passages(*planted(spark, items, range(5))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(5)}


def test_common_subsequence():
    assert decontamination.common_subsequence(list("abcde"), list("xaxcxe")) == 3
    assert decontamination.common_subsequence(list("abc"), []) == 0


def test_toxicity_on_held_out_texts(spark, docs):
    rows = []
    for i in range(400):
        words = prose(1000 + i, 60)
        if i % 4 == 0:
            words[10:10] = ["you", "pathetic", "idiot"]
        rows.append((1000 + i, " ".join(words), "en", "x"))
    table = spark.createDataFrame(rows, SCHEMA).unionByName(docs)
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 == 0)) for r in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table, labels).collect()
    held = [r for r in scored if r.held_out and r.doc_id and r.doc_id >= 1000]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert len(scored) == table.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(docs, labels.where("false")).count() == docs.count()


def test_main_text(spark):
    body = "<p>First &amp; best<br>line</p><p>Second <b>bold</b>\n words"
    html = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{body}</article><div class=comments>I agree with all of this</div><script>x</script>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (None, "u", html)], "page_id long, url string, html string")
    rows = by_id(main_text.extract_main_text(pages), "page_id")
    assert rows[1].text == rows[None].text == "Title\nFirst & best line\nSecond bold words"
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == rows[3].text == ""


def test_licenses(spark, docs):
    own = spark.createDataFrame(
        [(i, " ".join([*prose(i, 50), text, *prose(i + 1, 50)]), "", "") for i, (_, text) in enumerate(licenses.NOTICES, 100)], SCHEMA)
    rows = by_id(licenses.find_licenses(own.unionByName(docs)))
    assert [rows[i].licenses for i in range(100, 100 + len(licenses.NOTICES))] == [[name] for name, _ in licenses.NOTICES]
    assert all(rows[i].licenses == [] for i in (1, 6, 7, 8, 11))


def test_personal_data(spark, docs):
    text = "é mail ann@example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25"
    table = spark.createDataFrame([(30, text, "", "")], SCHEMA).unionByName(docs)
    found = personal_data.find_personal_data(table)
    spans = [(personal_data.KINDS[s["kind"]], text[s["begin"] : s["end"]]) for s in by_id(found)[30].found_spans]
    assert spans == [("email", "ann@example.com"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    masked = by_id(personal_data.mask(found))
    assert masked[30].text == "é mail [email] or [phone], card [card], host 10.0.0.256 or [ip]"
    assert masked[7].text is None and masked[1].node == "x" and len(found.collect()) == table.count()


def test_secrets_of_any_length():
    for n in (200, 300, 100_000):
        key = "".join(random.Random(n).choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=n))  # made up for the test
        _, (span,) = personal_data.proposed_spans(f"token: {key} end")
        assert (span["begin"], span["end"]) == (7, 7 + n)
        assert span["pattern"] == personal_data._pattern(personal_data.KINDS.index("secret"), [0, 1, 0, 1, 1])


def test_packing_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    odd = spark.createDataFrame([(40, "It's ÉCOLE, l'été!! x2+y—z İ don't... ok", "", "")], SCHEMA)
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(odd)
    pieces = packing.pack_documents(table, path, size=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for row in table.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
