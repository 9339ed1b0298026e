"""Find benchmark passages in documents by latent semantic retrieval, then confirm them word by word.

A randomised singular value decomposition of the benchmark's TF-IDF matrix, computed over Spark's
partitions, gives a latent space. Overlapping windows of every document are projected into it;
windows whose cosine with a benchmark item is high enough are candidates. Items are compared in blocks
of similar length: the windows are about as long as the items, and each block has its own latent space
with room for all of them, so a verbatim copy keeps its full cosine. A candidate counts when the
longest common subsequence covers most of the item, or a good part of it together with the answer,
its closing words; the latter catches paraphrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.staging import stage
from matchlake.llm.words import slices, split_words

ITEM_BLOCK = 256  # items that share a latent space, which has a dimension for each of them
BLOCK_WORDS = 16_384  # words that the items of a block may have together; long items come in smaller blocks
PASS_BLOCKS = 8  # blocks compared in one pass over the documents
SHORTEST_STRIDE = 4  # a word or two alone are no match
MIN_COSINE = 0.3
COPIED = 0.8
PARAPHRASED = 0.6
ANSWER_WORDS = 4
_U = np.uint64


def _count_words(vocabulary: np.ndarray):
    """How often each word of ``vocabulary`` (sorted hashes) occurs, and all words, per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = split_words(part["text"]).hashes
                at, known = _find(vocabulary, hashes)
                counts[:-1] += np.bincount(at[known], minlength=len(vocabulary))
                counts[-1] += len(hashes)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    return run


def _find(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return at, vocabulary[at] == hashes


def _tfidf(texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    words = split_words(texts)
    rows = np.zeros((len(texts), len(vocabulary)), np.float32)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    at, known = _find(vocabulary, words.hashes)
    np.add.at(rows, (text[known], at[known]), weights[at[known]])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_basis(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, one row per word.

    Each partition multiplies its own rows; only sketches of ``rank`` columns are added up.
    """

    def multiplied(by: np.ndarray) -> np.ndarray:
        """A' (A by), summed over partitions."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 500):
                    rows = _tfidf(batch["text"].slice(begin, 500), vocabulary, weights)
                    words = np.flatnonzero(rows.any(0))
                    part = rows[:, words].T @ (rows @ by)
                    yield pa.RecordBatch.from_pydict({"word": words, "row": pa.array([r.tobytes() for r in part], pa.binary())})

        total = np.zeros(by.shape, np.float32)
        for row in items.select("text").mapInArrow(run, "word long, row binary").toLocalIterator():
            total[row["word"]] += np.frombuffer(row["row"], np.float32)
        return total

    rank = min(rank, len(vocabulary))
    basis = np.random.default_rng(3).standard_normal((len(vocabulary), rank)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(multiplied(basis))[0]
    _, vectors = np.linalg.eigh(basis.T @ multiplied(basis))
    return (basis @ vectors[:, ::-1]).astype(np.float32)


def common_subsequence(item: list, text: list) -> int:
    """Length of the longest common subsequence, with the item's words as bits of one integer."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in text:
        taken = free & places.get(word, 0)
        free = (free + taken | free - taken) & every
    return len(item) - free.bit_count()


def length_groups(lengths: dict[int, int]) -> list[tuple[int, int, int]]:
    """``(shortest, longest, items)`` of groups in which no item has more than twice the words of another.

    ``lengths`` tells how many items have each number of words.
    """
    groups: list[tuple[int, int, int]] = []
    for n in sorted(lengths, reverse=True):
        if groups and 2 * n >= groups[-1][1]:
            groups[-1] = (n, groups[-1][1], groups[-1][2] + lengths[n])
        else:
            groups.append((n, n, lengths[n]))
    return groups


@dataclass
class _Block:
    """Items of similar length with their latent space."""

    ids: list
    words: list[list[int]]  # hashes of each item's words
    places: np.ndarray  # row of ``basis`` for each word of the pass, or -1
    basis: np.ndarray  # weighted, one row per word of the block, then zeros for all other words
    latent: np.ndarray  # one row per item
    rows: np.ndarray  # rows of ``basis`` for the words of all items
    offsets: np.ndarray  # each item's range of ``rows``
    stride: int  # a window has three strides


def _runs(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin[i] .. begin[i] + sizes[i]`` for every i, one after the other."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _candidates(block: _Block, offsets: np.ndarray, places: np.ndarray, squares: np.ndarray):
    """``text, item, low, high, cosine``: items that may lie within the words ``low .. high`` of a text.

    Only items of which enough words occur there, in any order, are given.
    """
    stride, margin = block.stride, max(map(len, block.words)) // 2
    counts = np.diff(offsets)
    parts = -(-counts // stride)
    first_part = np.cumsum(parts) - parts
    part_text = np.repeat(np.arange(len(counts)), parts)
    part_begin = offsets[:-1][part_text] + (np.arange(len(part_text)) - first_part[part_text]) * stride
    part_end = np.minimum(part_begin + stride, offsets[1:][part_text])
    windows = np.where(counts > 0, np.maximum(parts - 2, 1), 0)
    text = np.repeat(np.arange(len(counts)), windows)
    part = _runs(first_part, windows)
    begin = part_begin[part]
    end = np.minimum(begin + 3 * stride, offsets[1:][text])
    both = np.zeros((2, len(places) + 1))
    np.cumsum(np.stack([squares * (places >= 0), squares]), axis=1, out=both[:, 1:])
    shared, norm = both[:, end] - both[:, begin]
    # The projection is no longer than the known part, which bounds the cosine.
    hopeful = np.flatnonzero(shared >= MIN_COSINE**2 * norm)
    for at in range(0, len(hopeful), 256):
        some = hopeful[at : at + 256]
        # Windows overlap, so every part is projected once and counts for up to three windows.
        own = part[some][:, None] + np.arange(3)
        inside = own < (first_part + parts)[text[some]][:, None]
        used, of_window = np.unique(np.where(inside, own, own[:, :1]), return_inverse=True)
        projected = np.zeros((len(used), block.basis.shape[1]), np.float32)
        for k in range(stride):
            word = part_begin[used] + k
            projected += block.basis[np.where(word < part_end[used], places[np.minimum(word, len(places) - 1)], -1)]
        cosines = (projected @ block.latent.T)[of_window.reshape(own.shape)]
        cosines = (cosines * inside[:, :, None]).sum(1) / np.sqrt(norm[some])[:, None]
        window, item = np.nonzero(cosines >= MIN_COSINE)
        if not len(window):
            continue
        low = np.maximum(offsets[:-1][text[some]], begin[some] - margin)
        high = np.minimum(offsets[1:][text[some]], end[some] + margin)
        near = places[_runs(low, high - low)]
        present = np.zeros((len(some), len(block.basis)), bool)
        present[np.repeat(np.arange(len(some)), high - low)[near >= 0], near[near >= 0]] = True
        sizes = np.diff(block.offsets)[item]
        held = present[np.repeat(window, sizes), block.rows[_runs(block.offsets[item], sizes)]]
        enough = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64) / sizes >= PARAPHRASED
        for w, i in zip(window[enough], item[enough]):
            yield int(text[some[w]]), int(i), low[w], high[w], float(cosines[w, i])


def _search(blocks: list[_Block], vocabulary: np.ndarray, weights: np.ndarray, rare: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                at, known = _find(vocabulary, words.hashes)
                squares = np.where(known, weights[at], rare) ** 2
                found: dict[tuple[int, int, int], tuple[float, float, bool]] = {}
                for b, block in enumerate(blocks):
                    places = np.where(known, block.places[at], -1)
                    for t, item, low, high, cosine in _candidates(block, words.offsets, places, squares):
                        own, near = block.words[item], words.hashes[low:high].tolist()
                        share = common_subsequence(own, near) / len(own)
                        answered = set(own[-ANSWER_WORDS:]) <= set(near)
                        if share >= COPIED or share >= PARAPHRASED and answered:
                            best = found.get((t, b, item), (0.0, 0.0, False))
                            found[t, b, item] = max(best, (share, cosine, answered))
                doc_ids = part["doc_id"].to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_ids[t] for t, _, _ in found], pa.int64()),
                    "item_id": pa.array([blocks[b].ids[i] for _, b, i in found], pa.int64()),
                    "cosine": pa.array([v[1] for v in found.values()], pa.float64()),
                    "overlap": pa.array([v[0] for v in found.values()], pa.float64()),
                    "has_answer": pa.array([v[2] for v in found.values()], pa.bool_()),
                })

    return run


def _latent_block(items: DataFrame, table: pa.Table, longest: int, vocabulary: np.ndarray, weights: np.ndarray) -> _Block:
    texts = table["text"].combine_chunks()
    split = split_words(texts)
    own = np.unique(split.hashes)
    at = np.searchsorted(vocabulary, own)
    places = np.full(len(vocabulary), -1)
    places[at] = np.arange(len(own))
    basis = latent_basis(items, own, weights[at], len(texts))
    latent = _tfidf(texts, own, weights[at]) @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    words = [split.hashes[a:b].tolist() for a, b in zip(split.offsets[:-1], split.offsets[1:])]
    return _Block(
        table["item_id"].to_pylist(), words, places, np.pad(basis * weights[at][:, None], ((0, 1), (0, 0))), latent,
        np.searchsorted(own, split.hashes), split.offsets, max(SHORTEST_STRIDE, 4 * longest // 15))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, overlap, has_answer`` for each benchmark item found in a document.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. ``overlap`` is the share of
    the item's words that occur in order. A pass over the documents compares ``PASS_BLOCKS`` blocks of
    about ``ITEM_BLOCK`` items, so what workers hold stays bounded however large the benchmark is.

    NULL and empty texts match nothing, on either side. A repeated item or document is reported as
    often as it occurs; rows without ``doc_id`` are searched and keep their NULL. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_words = F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+"))
    items = stage(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", n_words.alias("n_words")).where("n_words > 0"))
    lengths = {r["n_words"]: r["count"] for r in items.groupBy("n_words").count().collect()}
    blocks = []
    for shortest, longest, n in length_groups(lengths):
        split = -(-n // max(1, min(ITEM_BLOCK, BLOCK_WORDS // longest)))
        own = items.where(F.col("n_words").between(shortest, longest))
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(split))
        blocks += [(own.where(block == k), longest) for k in range(split)]
    result = texts.where("false").selectExpr(
        "doc_id", "doc_id as item_id", "0D as cosine", "0D as overlap", "false as has_answer")
    for begin in range(0, len(blocks), PASS_BLOCKS):
        held = [(own, own.orderBy("item_id", "text").toArrow(), longest) for own, longest in blocks[begin : begin + PASS_BLOCKS]]
        held = [h for h in held if h[1].num_rows]
        if not held:
            continue
        vocabulary = np.unique(np.concatenate([split_words(t["text"].combine_chunks()).hashes for _, t, _ in held]))
        counts = texts.mapInArrow(_count_words(vocabulary), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
        occurs = np.zeros(len(vocabulary) + 1)
        for row in counts.collect():  # one row per word of this pass's items
            occurs[row["place"]] = row["n"]
        rare = float(np.log(occurs[-1] + 2))
        weights = (rare - np.log(occurs[:-1] + 1)).astype(np.float32)
        search = _search([_latent_block(*h, vocabulary, weights) for h in held], vocabulary, weights, rare)
        found = texts.mapInArrow(search, "doc_id long, item_id long, cosine double, overlap double, has_answer boolean")
        result = found if begin == 0 else result.unionByName(found)
    return result


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_benchmark_passages(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
