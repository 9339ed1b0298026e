"""Remove passages that an earlier document already has, with Aho-Corasick automata.

A window is 13 consecutive words. A word goes if some window over it also starts in a document with a
smaller id.

1. Every window is represented by the smallest hash among its word 5-grams, its anchor. Equal windows
   have equal anchors, and neighbouring windows mostly share one. Anchors of one document only are
   dropped; what the others cover is cut out of the texts as passages.
2. Equal passages are merged and dealt to shards by their anchor, so all copies of a window meet. A
   shard confirms the windows that several documents have, joins those that always occur together to
   phrases, and compiles these into one automaton over words.
3. The passages of all documents stream through the automaton of their shard. Its matches, and the
   smallest document each of them names, are the words to remove.

An anchor that very many windows share would overfill a shard. Its windows are dealt one by one, by
their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.staging import stage
from matchlake.llm.words import Words, slices, split_words

WINDOW = 13
ANCHOR = 5
CROWDED = 30_000  # windows that may share an anchor before they are dealt one by one
SHARD_BYTES = 1 << 18  # passages behind one automaton; its nodes take some 50 times as much memory
_U = np.uint64


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and first word of every window inside one text."""
    hashes, at = words.ngrams(WINDOW)
    if not len(at):
        return hashes, hashes, at
    grams = np.full(len(words.hashes), ~_U(0))
    inner, begins = words.ngrams(ANCHOR)
    grams[begins] = inner
    # The smallest of each run of 9 grams: doubled up to 8, then one more.
    low = grams
    for step in (1, 2, 4):
        low = np.minimum(low[:-step], low[step:])
    return hashes, np.minimum(low[at], grams[at + WINDOW - ANCHOR]), at


def _text_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, at, "right") - 1


def _starts_of_runs(*changes: np.ndarray) -> np.ndarray:
    """First positions of runs; each array tells for every position but the first whether a run starts there."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)]))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each document, with the number of its windows that have them."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part["text"], fold_case=False)
            _, anchors, at = _windows(words)
            if not len(at):
                continue
            doc_ids = part["doc_id"].to_numpy()[_text_of(words, at)]
            order = np.lexsort((doc_ids, anchors))
            doc_ids, anchors = doc_ids[order], anchors[order]
            runs = _starts_of_runs(anchors[1:] != anchors[:-1], doc_ids[1:] != doc_ids[:-1])
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors[runs].view(np.int64), "doc_id": doc_ids[runs],
                "windows": np.diff(runs, append=len(order))})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of text whose windows share one recurring anchor."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part["text"], fold_case=False)
            hashes, anchors, at = _windows(words)
            recurs = np.isin(anchors, np.unique(part["anchors"].flatten().to_numpy()).view(_U))
            hashes, anchors, at = hashes[recurs], anchors[recurs], at[recurs]
            if not len(at):
                continue
            alone = np.isin(anchors, np.unique(part["crowded"].flatten().to_numpy()).view(_U))
            keys = np.where(alone, hashes, anchors)
            runs = _starts_of_runs(keys[1:] != keys[:-1], np.diff(at) != 1, alone[1:])
            begins, lasts = at[runs], at[np.append(runs[1:], len(at)) - 1] + WINDOW - 1
            first_bytes, end_bytes = words.starts[begins], words.ends[lasts]
            text, data = _text_of(words, begins), words.data.tobytes()
            yield pa.RecordBatch.from_pydict({
                "key": keys[runs].view(np.int64),
                "passage_id": words.between(first_bytes, end_bytes).view(np.int64),
                "passage": pa.array([data[a:b] for a, b in zip(first_bytes.tolist(), end_bytes.tolist())], pa.binary()),
                "doc_id": part["doc_id"].to_numpy()[text],
                "text_id": part["text_id"].to_numpy()[text],
                "at": begins - words.offsets[text],
            })


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by key into parts of about ``SHARD_BYTES`` that hold every key whole."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held else batch
        if held.nbytes > SHARD_BYTES:
            keys = held["key"].to_numpy()
            last_key = int(np.searchsorted(keys, keys[-1]))
            if last_key:
                yield held.slice(0, last_key)
                held = held.slice(last_key)
    if held:
        yield held


def _phrases(window: np.ndarray, at: np.ndarray, order: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join windows that always occur together: one occurrence of each phrase, and its number of windows.

    ``window`` numbers the windows that start at the words ``at``; ``order`` sorts them by number, and
    ``groups`` are the first positions of each number in that order.
    """
    follows = np.flatnonzero(np.diff(at) == 1)
    before, after = np.full(len(at), -1), np.full(len(at), -1)
    before[follows + 1], after[follows] = window[follows], window[follows + 1]

    def always(neighbour: np.ndarray) -> np.ndarray:
        lowest, highest = (f.reduceat(neighbour[order], groups) for f in (np.minimum, np.maximum))
        return np.where(lowest == highest, lowest, -1)

    before, after = always(before), always(after)
    inner = (before >= 0) & (after[before] >= 0)
    starts = np.flatnonzero(~inner[window])
    samples = np.unique(window[starts], return_index=True)[1]
    return starts[samples], np.diff(starts, append=len(at))[samples]


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each passage repeats a smaller document: runs of words, and that document."""
    for shard in _shards(batches):
        words = split_words(shard["passage"].cast(pa.string()), fold_case=False)
        first_ids, last_ids = shard["first_id"].to_numpy(), shard["last_id"].to_numpy()

        # Phrases that several documents have, and the smallest of these.
        hashes, at = words.ngrams(WINDOW)
        order = np.argsort(hashes)
        groups = _starts_of_runs(np.diff(hashes[order]) != 0)
        holders = _text_of(words, at)[order]
        smallest = np.minimum.reduceat(first_ids[holders], groups)
        confirmed = smallest < np.maximum.reduceat(last_ids[holders], groups)
        if not confirmed.any():
            continue
        window = np.empty(len(at), np.int64)
        window[order] = np.repeat(np.arange(len(groups)), np.diff(groups, append=len(at)))
        samples, sizes = _phrases(window, at, order, groups)
        known = confirmed[window[samples]]
        samples, sizes = samples[known], sizes[known] + WINDOW - 1
        smallest = smallest[window[samples]]

        # Two letters a word, from an alphabet for each, so that no node has many children; zeros after each passage.
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        base = int(len(vocabulary) ** 0.5) + 1
        spots = np.arange(len(numbers)) + np.repeat(np.arange(shard.num_rows), np.diff(words.offsets))
        letters = np.zeros((len(numbers) + shard.num_rows, 2), np.uint32)
        letters[spots, 0], letters[spots, 1] = 1 + numbers // base, 1 + base + numbers % base
        stream = letters.tobytes().decode("utf-32-le")

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, (spot, size) in enumerate(zip(spots[at[samples]].tolist(), sizes.tolist())):
            automaton.add_word(stream[2 * spot : 2 * (spot + size)], number)
        automaton.make_automaton()
        found = np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64).reshape(-1, 2)

        ends, sources = found[:, 0] // 2 + 1, smallest[found[:, 1]]
        begins = ends - sizes[found[:, 1]]
        passage_starts = words.offsets[:-1] + np.arange(shard.num_rows)
        passages = np.searchsorted(passage_starts, begins, "right") - 1
        repeats = sources < last_ids[passages]
        if not repeats.any():
            continue
        begins, ends, sources, passages = begins[repeats], ends[repeats], sources[repeats], passages[repeats]
        runs = _starts_of_runs(begins[1:] > ends[:-1], np.diff(passages) != 0, np.diff(sources) != 0)
        ends = ends[np.append(runs[1:], len(ends)) - 1]
        begins, sources, passages = begins[runs], sources[runs], passages[runs]
        yield pa.RecordBatch.from_pydict({
            "key": shard["key"].take(pa.array(passages)), "passage_id": shard["passage_id"].take(pa.array(passages)),
            "begin": begins - passage_starts[passages], "end": ends - passage_starts[passages], "source_id": sources})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            n_words, n_removed, kept_texts = [], [], []
            for text, begins, ends in zip(part["text"].cast(pa.string()).to_pylist(), part["begins"], part["ends"]):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if begins.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, begins.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept_texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept_texts, pa.string())})


def remove_repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id, text``).

    ``kept_text`` joins the words that stay by one space. Windows are judged on the given texts, not on
    what is left of them, so the smallest document keeps each passage. ``crowded`` bounds the work of one
    shard and does not change the result.

    NULL and empty texts have no words. Rows that repeat a ``doc_id`` do not remove words from each
    other. Rows without ``doc_id`` neither lose words nor cause others to. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    named = texts.where("doc_id is not null")
    anchors = named.select("doc_id", "text").mapInArrow(_anchors, "anchor long, doc_id long, windows long")
    recurring = stage(
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.sum("windows").alias("windows"))
        .where("first_id < last_id").select("anchor", (F.col("windows") > crowded).alias("is_crowded")))
    per_doc = stage(
        anchors.join(recurring, "anchor").groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.expr("if(is_crowded, anchor, null)")).alias("crowded")))
    passages = stage(named.join(per_doc, "doc_id").mapInArrow(
        _passages, "key long, passage_id long, passage binary, doc_id long, text_id long, at long"))
    located = stage(
        passages.groupBy("key", "passage_id", "passage")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_locate, "key long, passage_id long, begin long, end long, source_id long"))
    repeats = stage(
        passages.drop("passage").join(located, ["key", "passage_id"]).where("source_id < doc_id")
        .groupBy("doc_id", "text_id")
        .agg(F.collect_list(F.expr("at + begin")).alias("begins"), F.collect_list(F.expr("at + end")).alias("ends")))
    return texts.join(repeats, ["doc_id", "text_id"], "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the whole ``documents`` table keeps, as a digest of each text."""
    kept = remove_repeated_passages(read_input(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
