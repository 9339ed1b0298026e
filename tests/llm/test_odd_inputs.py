"""Corpus operators against brute force on invented texts, and on markup and texts that are odd or very long."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import licenses, main_text, near_documents, packing, personal_data, repeated_passages, toxicity

LONG = "The river rose again last night and the people who live near it moved their things upstairs. " * 3


@pytest.fixture(scope="module")
def extracted(spark):
    pages = {
        "sidebar class on body": f'<body class="page has-sidebar"><h1>Flood</h1><p>{LONG}</p><p>{LONG}</p></body>',
        "header in article": f'<article><header class="entry-header"><h1>Flood</h1></header><p>{LONG}</p></article>',
        "plain page": f"<body><div><a href=/>Home</a></div><h1>Flood</h1><p>{LONG}</p><p>{LONG}</p></body>",
        "open button": f"<article><h1>Flood</h1><div><button>Like</div><p>{LONG}</p></article><footer>Imprint</footer>",
        "comments": f"<article><h1>Flood</h1><p>{LONG}</p><ul class='comments-list'><li>{LONG}</ul></article>",
    }
    table = spark.createDataFrame(list(enumerate(pages.values())), "page_id long, html string").withColumn("url", F.lit("u"))
    rows = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert main_text.extract_main_text(table.where("false")).count() == 0
    return {name: rows[i] for i, name in enumerate(pages)}


@pytest.mark.parametrize("page,paragraphs", [
    ("sidebar class on body", 2), ("header in article", 1), ("plain page", 2), ("open button", 1), ("comments", 1)])
def test_articles_stay_whole(extracted, page, paragraphs):
    assert extracted[page] == "\n".join(["Flood", *[LONG.strip()] * paragraphs])


def test_nested_pages_take_linear_time():
    start = time.process_time()
    assert len(main_text.text_blocks("<div>x" * 50_000 + "</p>" * 50_000)) == 50_000
    assert time.process_time() - start < 20


# The patterns that base spans are defined by.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_equal_their_patterns():
    pick = random.Random(2)
    for _ in range(20_000):
        text = "".join(pick.choices("a1.@_% 2-", k=pick.randrange(25)))
        spans = personal_data.strict_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in spans if s[0] == 1] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize("text", ["1" * 10**6, "@" + "a" * 10**6, "ann@example.com " * 10**5, "1." * 10**5, "+1" + "(" * 10**6], ids=lambda t: t[:6])
def test_personal_data_in_very_long_texts(text):
    start = time.process_time()
    strict, _ = personal_data.proposed_spans(text)
    assert len(strict) == text.count("example") + text.count("1.1.1.1.") and time.process_time() - start < 20


def test_personal_data_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty).count() == 0 and licenses.find_licenses(empty).count() == 0


def test_texts_with_added_tokens_get_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = ["plain words", *[f"One{m}two {m} end." for m in marks], None, marks[0], "more"]
    import pyarrow as pa
    ids, ends = packing.tokenizer_at(path).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def texts_with_copies(seed: int, n: int) -> dict[int, list[str]]:
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: dict[int, list[str]] = {}
    for i in range(n):
        words = pick.choices(vocabulary, k=pick.randrange(60))
        if texts and pick.random() < 0.5:
            old = texts[pick.choice(list(texts))]
            begin = pick.randrange(len(old) + 1)
            words = [*words[: pick.choice((0, 2, 30))], *old[begin // 4 :], *words[:1]]
        texts[i] = words
    return texts


@pytest.mark.parametrize("crowded", [3, 30_000])
def test_repeated_passages_against_brute_force(spark, crowded):
    texts = texts_with_copies(4, 150)
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    removed = 0
    for r in repeated_passages.remove_repeated_passages(table, crowded).collect():
        words = texts[r.doc_id]
        gone = {k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < r.doc_id for k in range(at, at + 13)}
        assert r.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone) and r.n_removed == len(gone)
        removed += len(gone)
    assert removed > 500


def test_repeated_passages_of_rows_with_one_id(spark):
    shared, own = ([f"{w}{i}" for i in range(20)] for w in ("shared", "own"))
    rows = [(1, " ".join(shared)), (2, " ".join(own)), (2, "\t ".join([*own, *shared])), (2, "  ".join([*shared, "end"])),
            (3, " ".join(["same"] * 40)), (4, "same\n" * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in repeated_passages.remove_repeated_passages(table).collect())
    assert got == [(1, 20, 0, " ".join(shared)), (2, 20, 0, " ".join(own)), (2, 21, 20, "end"), (2, 40, 20, " ".join(own)),
                   (3, 40, 0, " ".join(["same"] * 40)), (4, 30, 30, "")]


def test_near_documents_against_brute_force(spark):
    texts = texts_with_copies(5, 200)
    shingles = {i: {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set() for i, w in texts.items()}
    root = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])]
    assert links
    for _ in texts:  # the smallest id spreads along the links
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.link_near_duplicates(table).collect()}
    assert got == {i: (len(shingles[i]), root[i]) for i in texts}


def test_harmless_rows_stay_as_they_are(spark):
    rows = defaultdict(list)
    for i in range(300):
        words = random.Random(i).choices(["river", "town", "bread", "light", "stone"], k=30)
        toxic = i % 3 == 0
        rows[toxic].append((i, " ".join(["you", "pathetic", "idiot", *words] if toxic else words), 0.5, "x", [1, None]))  # made-up insults
    extra = [(None, None, None, None, None), (None, "river town", 0.1, "y", []), rows[False][0]]
    schema = "doc_id long, text string, score double, `row` string, features array<int>"  # names that the model uses itself
    docs = spark.createDataFrame([*rows[False], *rows[True], *extra], schema)
    labels = spark.createDataFrame([(r[0], int(toxic)) for toxic in rows for r in rows[toxic]], "doc_id long, toxic int")
    kept = toxicity.keep_harmless(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [*rows[False], *extra]))


def test_long_notices_with_a_few_words_changed(spark):
    rows, pick = [], random.Random(9)
    long = [(name, text.split()) for name, text in licenses.NOTICES if len(text.split()) > 30]
    for i, (_, words) in enumerate(long):
        changed = list(words)
        changed[len(words) // 2] = "altered"
        rows.append((i, " ".join([*pick.choices(["river", "town", "bread"], k=40), *changed, *pick.choices(["light", "stone"], k=40)])))
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(long) >= 9 and [found[i] for i in range(len(long))] == [[name] for name, _ in long]
