"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by looking at a few neighbouring characters only: deterministic coin tossing
gives each character a small label that differs from its neighbours', and a phrase begins at each label
that is a local maximum. Each phrase gets a name, a hash of its content, and the names are parsed again in
the same way. So equal substrings have equal names inside, wherever they stand, and only phrases at their
ends can differ.

Phrases of the third level hold about 30 characters. A fingerprint keeps the smallest names of a level, which
is a uniform sample of the distinct ones; two fingerprints show which share of their phrases two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.words import mix

LEVELS = 3
KEPT = 48  # names that a fingerprint keeps of one level
ENOUGH = 16  # with so many names, a level needs no finer one beside it
SLICE_CHARS = 200_000  # characters parsed together
PART_CHARS = 32 << 20  # characters that one task reads
DIGITS = 8  # hexadecimal digits of a name in a fingerprint
_U = np.uint64
# Weights of the places in a phrase. Labels fall and rise between two maxima, so no phrase has over 12 names.
_POWERS = np.cumprod(np.full(16, 0x9E3779B97F4A7C15, np.uint64))


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from 0 to 5, never equal to the left neighbour's, for names that have this property.

    Each round replaces a value by the place and value of the lowest bit in which it differs from its
    left neighbour; four rounds bring 64 bits down to six labels. ``first`` marks where texts begin.
    """
    for _ in range(4):
        one = names.dtype.type(1)
        differs = np.empty_like(names)
        np.bitwise_xor(names[1:], names[:-1], out=differs[1:])
        differs[first] = one
        place = np.bitwise_count(~differs & (differs - one))
        names = (place << 1) | ((names >> place) & one).astype(np.uint8)
    return names


def _parse(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of the next level, and each text's range of them.

    A run of equal names becomes one name first, so all neighbours differ.
    """
    first = offsets[:-1][np.diff(offsets) > 0]
    change = np.empty(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=change[1:])
    change[first] = True
    begins = np.flatnonzero(change)
    if len(begins) < len(names):
        lengths = np.diff(begins, append=len(names))
        names = names[begins]
        long = np.flatnonzero(lengths > 1)
        names[long] = mix(names[long] + lengths[long].astype(np.uint64)).astype(names.dtype)
        first = np.searchsorted(begins, first)
    labels = _labels(names, first)
    rises = np.ones(len(names), bool)  # a text's first and last labels have one neighbour
    np.greater(labels[1:], labels[:-1], out=rises[1:])
    falls = ~np.roll(rises, -1)
    rises[first] = True
    falls[first - 1] = True
    cut = rises & falls
    cut[first] = True
    cuts = np.flatnonzero(cut)
    sizes = np.diff(cuts, append=len(names))
    place = np.arange(len(names), dtype=np.int32) - np.repeat(cuts.astype(np.int32), sizes)
    phrases = mix(np.add.reduceat(names * _POWERS[place], cuts))
    return phrases, np.searchsorted(begins[cuts], offsets)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: the sampled names of its levels from the first up, with a dot between levels.

    Finer levels are left empty once a coarser one has ``ENOUGH`` names. Equal texts have equal
    fingerprints; an empty text has no names.
    """
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    levels: list[list[np.ndarray]] = []
    if offsets[-1]:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        names = points + np.uint32(1)
        parsed = []
        for _ in range(LEVELS):
            names, offsets = _parse(names, offsets)
            parsed.append((names, offsets))
        done = np.zeros(len(texts), bool)
        for names, offsets in reversed(parsed):
            kept = [np.empty(0, np.uint32)] * len(texts)
            for i in np.flatnonzero(~done):
                distinct = np.unique((names[offsets[i] : offsets[i + 1]] >> _U(32)).astype(np.uint32))
                kept[i] = distinct[:KEPT]
                done[i] = len(distinct) >= ENOUGH
            levels.insert(0, kept)
    if not levels:
        return ["." * (LEVELS - 1)] * len(texts)
    return [".".join(level[i].astype(">u4").tobytes().hex() for level in levels) for i in range(len(texts))]


def likeness(a: str, b: str) -> float:
    """The share of common phrases that two fingerprints show, from 0 to 1.

    Compares the coarsest level of which both have at least four names, else the finest that both have.
    """
    if a == b:
        return 1.0
    levels = [
        tuple({level[i : i + DIGITS] for i in range(0, len(level), DIGITS)} for level in pair)
        for pair in zip(a.split("."), b.split("."))]
    both = [pair for pair in levels if pair[0] and pair[1]]
    if not both:
        return 0.0
    x, y = next((pair for pair in reversed(both) if min(map(len, pair)) >= 4), both[0])
    # Names sort as their hash values do; the smallest of the union are a sample of it.
    union = sorted(x | y)[: max(KEPT if max(len(x), len(y)) >= KEPT else len(x | y), 1)]
    return sum(name in x and name in y for name in union) / len(union)


def _with_next(docs: DataFrame) -> DataFrame:
    """``part, doc_id, ahead, text``: documents dealt into ranges of descending id.

    Each range is followed by the first document of the next one (``ahead``), the last by the first of all, so
    every document has its successor in its own range. Texts are shuffled once. A sample of the ids
    chooses the ranges; it has no bearing on the result.
    """
    size = docs.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, int(size["chars"]) // PART_CHARS + 1)
    ids = docs.select("doc_id")
    every = max(1, size["n"] // (40 * parts))
    sample = np.sort(ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).toArrow()["doc_id"].to_numpy())
    splits = np.unique(sample[np.arange(1, parts) * len(sample) // parts]) if len(sample) else sample

    def part_of(doc_ids: np.ndarray) -> np.ndarray:
        return (len(splits) - np.searchsorted(splits, doc_ids, "right")).astype(np.int32)

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: dict[int, int] = {}
        for batch in batches:
            found = batch["doc_id"].to_numpy()
            order = np.argsort(found)
            top |= {p: max(i, top.get(p, i)) for p, i in dict(zip(part_of(found[order]).tolist(), found[order].tolist())).items()}
        yield pa.RecordBatch.from_pydict({"part": pa.array(top.keys(), pa.int32()), "doc_id": pa.array(top.values(), pa.int64())})

    # One row per range.
    firsts = ids.mapInArrow(first_ids, "part int, doc_id long").groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").toArrow()
    first_id = firsts["doc_id"].to_numpy()
    before = np.roll(firsts["part"].to_numpy(), 1)  # the range that a first document also follows
    order = np.argsort(first_id)
    first_id, before = first_id[order], before[order]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["doc_id"].to_numpy()
            at = np.minimum(np.searchsorted(first_id, found), max(len(first_id) - 1, 0))
            again = np.flatnonzero(first_id[at] == found) if len(found) else np.empty(0, np.int64)
            for rows, part, ahead in ((slice(None), part_of(found), False), (again, before[at[again]], True)):
                table = batch if not ahead else batch.take(pa.array(again))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part, pa.int32()), "doc_id": table["doc_id"],
                    "ahead": pa.array(np.full(table.num_rows, ahead)), "text": table["text"]})

    dealt = docs.mapInArrow(deal, "part int, doc_id long, ahead boolean, text string")
    return dealt.repartitionById(len(splits) + 1, "part").sortWithinPartitions("part", "ahead", F.desc("doc_id"), "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document that is followed by its successor, for sorted rows of ``_with_next``."""

    def rows(waiting: list[tuple[int, bool, str]]) -> pa.RecordBatch:
        texts = [text for _, _, text in waiting]
        own = fingerprints(texts)
        at = [i for i, (_, ahead, _) in enumerate(waiting[:-1]) if not ahead]
        edited = []
        for i in at:
            changed = len(texts[i]) // 3
            edited.append(texts[i][: len(texts[i]) - changed] + texts[i + 1][:changed])
        marks = fingerprints(edited)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([waiting[i][0] for i in at], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([own[i] for i in at], pa.string()),
            "edited_fingerprint": pa.array(marks, pa.string()),
            "near_edited": pa.array([likeness(own[i], m) for i, m in zip(at, marks)], pa.float64()),
            "near_next": pa.array([likeness(own[i], own[i + 1]) for i in at], pa.float64()),
        })

    waiting: list[tuple[int, bool, str]] = []
    size = 0
    for batch in batches:
        for doc_id, ahead, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "ahead", "text"))):
            waiting.append((doc_id, ahead, text))
            size += len(text)
            if size > SLICE_CHARS and len(waiting) > 1:
                yield rows(waiting)
                waiting = waiting[-1:]
                size = len(text)
    if len(waiting) > 1:
        yield rows(waiting)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (``doc_id, text``) and of an edited form of it.

    In the edited text, the last third (rounded down) is replaced by as many characters, or all, from the
    beginning of the next document, by descending ``doc_id``; the first document follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, the last two being the
    ``likeness`` of the fingerprint to the edited text's and to the next document's.

    A NULL text is empty. Rows that repeat a ``doc_id`` are documents of their own, which follow each other
    by text; rows without one are left out. A single document follows itself. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return _with_next(texts).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def run_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_documents(read_input(spark, sf_dir, "documents"))
