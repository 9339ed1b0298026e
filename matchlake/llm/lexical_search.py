"""Ranked lexical search through document FP-trees.

Each document is reduced to the terms that the queries ask for, ordered by how many documents hold them, rarest
first, so documents with the same rare terms share a path in a prefix tree. A node keeps, for all documents below
it, the largest frequency of each term and the smallest length factor. These bound the score of any document
below for any query. Each query descends depth-first into the most promising branch and leaves out branches whose
bound is below its tenth-best score so far; what it returns is exact.

Trees are built and searched inside tasks over bounded groups of documents; the best of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.staging import stage
from matchlake.llm.words import slices

BLOCK_ITEMS = 1000  # queries searched together
TREE_DOCS = 16_384
TREE_TERMS = 2_000_000  # pairs of document and term in one tree
LEAF_DOCS = 16
LENGTH_SHARE = 75  # percent of a document's length factor that follows its length

# A-Z become a-z; ASCII characters other than letters and digits part terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(_FOLD).split()


@dataclass
class Query:
    item_id: int
    terms: np.ndarray  # distinct, as places in the vocabulary
    weights: np.ndarray  # of each term, times its repeats


def _restrict(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and the known ones with their frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                lengths, sizes, terms, counts = [], [0], [], []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    words = terms_of(text or b"")
                    lengths.append(len(words))
                    known = Counter(vocabulary[w] for w in words if w in vocabulary)
                    terms.extend(known.keys())
                    counts.extend(known.values())
                    sizes.append(len(terms))
                offsets = pa.array(sizes, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_terms": pa.array(lengths, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))})

    return run


def _share(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """How much a term's frequency earns in a document with this length factor; 0 without the term."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * factors)


class Tree:
    """Documents in the order of a prefix tree over their terms, and bounds for each of its nodes."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, counts: np.ndarray, n_terms: int):
        """``ranks`` and ``counts`` hold the terms of all documents one after the other, ``sizes`` how many each has."""
        doc = np.repeat(np.arange(len(ids)), sizes)
        inside = np.lexsort((ranks, doc))
        ranks, counts = ranks[inside], counts[inside]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = ranks.astype(">u4").tobytes()
        paths = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        moved = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in order])
        self.ids, self.factors = ids[order], factors[order]
        self.terms, self.counts = ranks[moved], counts[moved].astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(sizes[order])])
        shared = np.zeros(len(ids), int)  # terms at the beginning that a document shares with the one before it
        for i in range(1, len(ids)):
            a, b = paths[order[i - 1]], paths[order[i]]
            n = min(len(a), len(b))
            if a[:n] == b[:n]:
                shared[i] = n // 4
            else:
                x, y = np.frombuffer(a[:n], np.uint32), np.frombuffer(b[:n], np.uint32)
                shared[i] = np.argmax(x != y)
        # Each node is a range of documents; those of over LEAF_DOCS part where their paths do.
        ranges, self.children = [(0, len(ids))], []
        at = 0
        while at < len(ranges):
            begin, end = ranges[at]
            children: list[int] = []
            if end - begin > LEAF_DOCS:
                inner = shared[begin + 1 : end]
                cuts = [begin, *(np.flatnonzero(inner == inner.min()) + begin + 1).tolist(), end]
                start = begin
                for cut, following in zip(cuts[1:], [*cuts[2:], math.inf]):
                    if following - start > LEAF_DOCS:  # small neighbours share a leaf
                        children.append(len(ranges))
                        ranges.append((start, cut))
                        start = cut
            self.children.append(np.array(children, int))
            at += 1
        self.ranges = ranges
        self.most = np.zeros((len(ranges), n_terms), np.uint32 if len(counts) and counts.max() > 65535 else np.uint16)
        self.least = np.zeros(len(ranges), np.int64)
        self.first_id = np.zeros(len(ranges), np.int64)
        for node in range(len(ranges) - 1, -1, -1):
            begin, end = ranges[node]
            if len(children := self.children[node]):
                self.most[node] = self.most[children].max(0)
                self.least[node], self.first_id[node] = self.least[children].min(), self.first_id[children].min()
            else:
                a, b = self.bounds[begin], self.bounds[end]
                np.maximum.at(self.most[node], self.terms[a:b], self.counts[a:b].astype(self.most.dtype))
                self.least[node], self.first_id[node] = self.factors[begin:end].min(), self.ids[begin:end].min()

    def search(self, query: Query, weight_of: np.ndarray, best: list[tuple[int, int]], count: int) -> None:
        """Add this tree's documents to ``best``, a sorted list of at most ``count`` pairs ``(-score, doc_id)``.

        ``weight_of`` holds the query's weight of every term.
        """
        waiting = [(0, 0, 0)] if len(self.ids) else []
        while waiting:
            bound, first_id, node = waiting.pop()
            if node and len(best) == count and (bound, first_id) >= best[-1]:
                continue
            if len(children := self.children[node]):
                most = self.most[children[:, None], query.terms].astype(np.int64)
                bounds = -(_share(most, self.least[children][:, None]) @ query.weights)
                found = [b for b in zip(bounds.tolist(), self.first_id[children].tolist(), children.tolist()) if b[0]]
                waiting.extend(sorted(found, reverse=True))  # the most promising is next
                continue
            begin, end = self.ranges[node]
            a, b = self.bounds[begin], self.bounds[end]
            asked = np.flatnonzero(weight_of[self.terms[a:b]]) + a
            doc = np.searchsorted(self.bounds, asked, "right") - 1
            parts = weight_of[self.terms[asked]] * _share(self.counts[asked], self.factors[doc])
            scores = np.zeros(end - begin, np.int64)
            np.add.at(scores, doc - begin, parts)
            for i in np.flatnonzero(scores):
                row = (-int(scores[i]), int(self.ids[begin + i]))
                if len(best) < count or row < best[-1]:
                    insort(best, row)
                    del best[count:]


def _search(queries: list[Query], rank_of: np.ndarray, n_docs: int, all_terms: int, count: int):
    """Per task and query, the ``count`` best documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        weight_of = np.zeros(len(rank_of), np.int64)

        def search(parts: list[pa.RecordBatch]) -> None:
            docs = pa.Table.from_batches(parts).combine_chunks()
            terms, counts = docs["terms"].combine_chunks(), docs["counts"].combine_chunks()
            factors = 100 - LENGTH_SHARE + LENGTH_SHARE * docs["n_terms"].to_numpy() * n_docs // all_terms
            tree = Tree(docs["doc_id"].to_numpy(), factors, terms.value_lengths().to_numpy(),
                        rank_of[terms.flatten().to_numpy()], counts.flatten().to_numpy(), len(rank_of))
            for query, rows in zip(queries, best):
                weight_of[query.terms] = query.weights
                tree.search(query, weight_of, rows, count)
                weight_of[query.terms] = 0

        parts, docs, pairs = [], 0, 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                parts.append(part)
                docs += part.num_rows
                pairs += len(part["terms"].flatten())
                if docs >= TREE_DOCS or pairs >= TREE_TERMS:
                    search(parts)
                    parts, docs, pairs = [], 0, 0
        if docs:
            search(parts)
        rows = [(q.item_id, doc_id, -score) for q, found in zip(queries, best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return run


def search_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best documents of ``docs`` (``doc_id, text``) for each text of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``, ranks from 1, equal scores by ascending ``doc_id``, no score of 0. A
    score sums, over the terms of the item with repeats, the term's rarity times a share that grows with its frequency
    in the document and falls with the document's length; all but the logarithm of the rarity is in whole numbers.

    NULL texts have no terms, and documents without terms do not count. Rows without an id are left out. Of items
    that repeat an ``item_id``, the smallest text counts; documents that repeat a ``doc_id`` are ranked each
    on its own. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = stage(items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")))
    blocks = -(-asked.count() // BLOCK_ITEMS)
    found = None
    for block in range(blocks):
        # A block holds about BLOCK_ITEMS items, whatever the number of all items.
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        wanted = {r["item_id"]: Counter(terms_of((r["text"] or "").encode())) for r in rows}
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        if not vocabulary:
            continue
        reduced = stage(texts.mapInArrow(_restrict(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0"))
        n_docs, all_terms = reduced.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        for r in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
            holders[r["term"]] = r["count"]
        rank_of = np.empty(len(vocabulary), np.int64)
        rank_of[np.argsort(holders, kind="stable")] = np.arange(len(vocabulary))
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
        queries = [
            Query(item_id, rank_of[[vocabulary[t] for t in terms]], np.array([n * weight[vocabulary[t]] for t, n in terms.items()], np.int64))
            for item_id, terms in wanted.items() if terms]
        part = reduced.mapInArrow(_search(queries, rank_of, n_docs, all_terms, count), "item_id long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents of the whole ``documents`` table for every item of ``benchmark``."""
    return search_documents(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
