"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of blocks. Each block is described by its word count and link density,
those of its neighbours, and the containers it lies in. A decision tree, trained on the small
labelled table below, keeps the blocks of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template title svg textarea select button iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLINGS = frozenset("p li dt dd tr td th option".split())  # a tag of these ends an open one of its own kind
ASIDE_TAGS = frozenset("nav header footer aside form dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice notification popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside one of these in a class name, as in site-header or comments-list, without changing it.
NEUTRAL_NAMES = frozenset(
    "site page main primary secondary top bottom left right list box bar wrap wrapper container section block area inner outer "
    "items links buttons text form global mobile desktop sticky fixed".split())
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_aside", "heading"]
_NAME_PARTS = re.compile(r"[^a-z]+")


@lru_cache(maxsize=10_000)
def _is_aside(name: str) -> bool:
    """Whether a class, id or role names a side container: has-sidebar and entry-header do not."""
    parts = [part for part in _NAME_PARTS.split(name.lower()) if part]
    return any(part in ASIDE_NAMES for part in parts) and all(part in ASIDE_NAMES or part in NEUTRAL_NAMES for part in parts)


class _Open(NamedTuple):
    """An open tag and what holds for the text directly in it."""

    tag: str
    article: bool = False
    aside: bool = False
    unseen: bool = False
    heading: bool = False


class _Blocks(HTMLParser):
    """Collects ``[text, words, link density, in article, in aside, heading]`` per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self._open = [_Open("")]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked: list[str] = []
        self._links = 0

    def finish(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inside = self._open[-1]
            words = text.count(" ") + 1
            density = min(1.0, len("".join(self._linked).split()) / words)
            self.blocks.append([text, words, density, inside.article, inside.aside, inside.heading])
        self._text, self._linked = [], []

    def _close(self, tag: str) -> None:
        """End the last open ``tag`` and all that was left open in it."""
        if self._count[tag]:
            while True:
                last = self._open.pop().tag
                self._count[last] -= 1
                if last == tag:
                    break

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._links += 1
        elif tag == "br":
            self._text.append(" ")
        if tag in INLINE:
            return
        if tag not in UNSEEN:
            self.finish()
            last = self._open[-1].tag
            if last == "p" or last == tag and tag in SIBLINGS:
                self._close(last)
        if tag in VOID:
            return
        around = self._open[-1]
        inside = around._replace(tag=tag, unseen=around.unseen or tag in UNSEEN, heading=around.heading or tag in HEADINGS)
        if tag not in ("html", "body"):
            named = any(_is_aside(name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()
                        if not (around.article and name.lower() == "header"))
            if tag in ("article", "main") and not named:
                inside = inside._replace(article=True, aside=False)
            elif named or tag in ASIDE_TAGS and not (tag == "header" and around.article):
                inside = inside._replace(aside=True)
        self._open.append(inside)
        self._count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE:
            if tag not in UNSEEN:
                self.finish()
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._text.append(data)
            if self._links:
                self._linked.append(data)


def text_blocks(html: str | None) -> list[dict]:
    """Blocks of a page in order, each with its text and features. NULL counts as empty."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    edge = ["", 0, 0.0, False, False, False]
    around = [edge, *parser.blocks, edge]
    return [
        {"text": b[0], "features": [float(x) for x in (b[1], b[2], before[1], before[2], after[1], after[2], *b[3:])]}
        for before, b, after in zip(around, around[1:], around[2:])
    ]


_LONG = "A longer paragraph tells what happened, who took part, and why it matters to the people who live there. " * 2
# Small made-up pages. Each entry is one block and whether it belongs to the main text.
LABELLED_PAGES = [
    [("<nav><a href=/>Home</a> <a href=/n>News</a></nav>", 0), (f"<article><h1>River bridge opens</h1>", 1), (f"<p>{_LONG}", 1),
     ("<p>Well.", 1), (f"<p>{_LONG}</p></article>", 1), ("<footer>All rights reserved by the publisher of this page</footer>", 0)],
    [("<div class=ad>Buy two pairs of warm shoes and pay for one today only</div>", 0), ("<article><h1>Short</h1>", 1), ("<p>So.</p>", 1),
     ("<ul><li>First point of three</ul>", 1), ("<p><a href=/s>The full report</a></p>", 1), (f"<div class=comments>{_LONG}</div></article>", 0)],
    [(f"<header>{_LONG}</header>", 0), ("<main><p>One line.</p>", 1), (f"<aside>{_LONG}</aside>", 0), (f"<p>{_LONG}</p></main>", 1),
     (f"<div id=cookie-notice>{_LONG}</div>", 0), ("<form>Your name and address</form>", 0)],
    [("<div><a href=/>Home</a></div>", 0), ("<div><a href=/a>About us and our work</a></div>", 0), (f"<div><p>{_LONG}</p>", 1),
     (f"<p>{_LONG}</p>", 1), (f"<p>{_LONG}</p></div>", 1), ("<div><a href=/t>Terms of use</a></div>", 0), ("<div>Page 1</div>", 0)],
    [("<div>Menu</div>", 0), ("<div><a href=/b>Back to the list</a></div>", 0), (f"<p>{_LONG}</p>", 1), (f"<p>{_LONG}</p>", 1),
     ("<div><a href=/m>More stories like this one</a></div>", 0), (f"<div class=sidebar>{_LONG}</div>", 0), ("<div>Imprint</div>", 0)],
    [("<main><article><h2>Notes</h2>", 1), ("<p>Yes, of course.</p>", 1), ("<div class='share'>Tell your friends about it</div>", 0),
     (f"<blockquote>{_LONG}</blockquote>", 1), ("<p>End</p></article></main>", 1), (f"<div class=related>{_LONG}</div>", 0)],
    [("<div><a href=/>Home</a></div>", 0), ("<h1>Bridge opens</h1>", 1), (f"<p>{_LONG}</p>", 1), ("<h2>Costs</h2>", 1), (f"<p>{_LONG}</p>", 1),
     ("<div class=sidebar><h3>Latest</h3>", 0), (f"<p>{_LONG}</p></div>", 0), ("<div>Imprint</div>", 0)],
    [("<article><h1>Rain</h1>", 1), (f"<p>{_LONG}</p>", 1), ("<p>The end.</p></article>", 1)],
    [("<article><p>One line.</p>", 1), (f"<p>{_LONG}</p></article>", 1), ("<div>Imprint</div>", 0)],
    [("<h1>Rain</h1>", 1), (f"<p>{_LONG}</p>", 1), (f"<p>{_LONG}</p>", 1)],
    [("<div>Menu</div>", 0), ("<h1>Rain again</h1>", 1), (f"<p>{_LONG}</p>", 1)],
    [(f"<p>{_LONG}</p>", 1)],
]


def _as_condition(node, block: Column) -> Column:
    """A trained tree as one SQL condition on a block."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    below = block["features"][split.featureIndex()] <= split.threshold()
    return F.when(below, _as_condition(node.leftChild(), block)).otherwise(_as_condition(node.rightChild(), block))


def train_block_tree(spark: SparkSession, pages: list[list[tuple[str, int]]] = LABELLED_PAGES):
    """Decision tree over block features, trained on labelled pages."""
    rows = [
        (block["features"], float(label))
        for page in pages
        for block, (_, label) in zip(text_blocks("".join(html for html, _ in page)), page, strict=True)
    ]
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1)
    return tree.fit(table.select(array_to_vector("features").alias("features"), "label"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            blocks = pa.array([text_blocks(html) for html in part["html"].to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], blocks], ["page_id", "url", "blocks"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` joins the kept blocks in page order by a line feed; white space inside a block is one
    space, character references are decoded. Scripts, styles and controls are never text.

    NULL, empty and text-free pages give an empty text. Repeated rows and NULL ids pass through.
    Broken markup is read as browsers do it: tags left open end with their container. Other columns
    are ignored.
    """
    root = train_block_tree(pages.sparkSession)._call_java("rootNode")
    blocks = pages.select("page_id", "url", "html").mapInArrow(
        _blocks, "page_id long, url string, blocks array<struct<text string, features array<double>>>")
    kept = F.filter("blocks", lambda block: _as_condition(root, block))
    return blocks.select(
        "page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_input(spark, sf_dir, "pages"))
