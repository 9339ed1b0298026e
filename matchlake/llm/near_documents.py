"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

Every text becomes the set of its distinct word n-grams and a signature of ``SIGNATURE`` short MinHash
values, cut into chunks. Two signatures that differ in at most 15 of 32
values have, by the pigeonhole principle, a chunk of four values with at most one difference, so
looking every chunk up with each of its four values left out finds all such pairs, and most others.
A pair with a similarity of 0.8 has no such chunk with a chance of about 1 in 900,000, one with 0.85
with a chance of about 1 in 50 million. The smallest shingle hashes of each text thin out candidates; for texts of up to ``SAMPLE``
shingles these are the whole set. Links are confirmed on the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.graph import components
from matchlake.llm.groups import map_groups, meet
from matchlake.llm.staging import stage
from matchlake.llm.words import mix, per_text, slices, split_words

SIGNATURE = 32
SAMPLE = 256
COLUMNS = 4096
CHUNK = 4
BLOCK_ROWS = 1000
_U = np.uint64
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * _U(2) + _U(1)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams (with repeats) and each text's range of them.

    A text with fewer than ``words`` words has its whole word sequence as its only shingle; one
    without words has none.
    """
    split = split_words(texts)
    grams, at = split.ngrams(words)
    counts = np.diff(split.offsets)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            has = counts[short] > k
            at_k = split.offsets[:-1][short[has]] + k
            whole[has] = mix(whole[has] + split.hashes[at_k] + _U(k + 1))
        order = np.argsort(np.concatenate([at, split.offsets[:-1][short]]), kind="stable")
        grams, at = np.concatenate([grams, whole])[order], np.concatenate([at, split.offsets[:-1][short]])[order]
    return grams, np.searchsorted(at, split.offsets)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, offsets = shingles(part["text"], words)
                values = np.empty((part.num_rows, SIGNATURE), np.uint16)
                for k, factor in enumerate(_FACTORS):
                    values[:, k] = per_text(grams * factor, offsets, np.minimum, _U(0)) >> _U(24)
                sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "content": part["content"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "sum_a": pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    "sum_b": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    "signature": pa.array([row.tobytes() for row in values], pa.binary()),
                    "sample": pa.array([(s[:SAMPLE] >> _U(32)).astype(np.uint32).tobytes() for s in sets], pa.binary()),
                })

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per signature, chunk and value left out."""
    for batch in batches:
        values = _signatures(batch["signature"]).astype(np.uint64)
        keys = []
        for chunk in range(SIGNATURE // CHUNK):
            for out in range(CHUNK):
                key = np.full(len(values), chunk * CHUNK + out, np.uint64)
                for k in range(CHUNK):
                    if k != out:
                        key = mix(key + values[:, chunk * CHUNK + k])
                keys.append(key)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(np.concatenate(keys).view(np.int64)),
            "probe": pa.array(np.repeat(np.arange(SIGNATURE, dtype=np.int32), len(values))),
            "node": pa.array(np.tile(batch["node"].to_numpy(), SIGNATURE)),
        })


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def _sample_overlaps(samples: list[bytes]) -> np.ndarray:
    """For every pair of samples, how many hashes they share, or a few more but never fewer."""
    rows = np.repeat(np.arange(len(samples)), [len(s) // 4 for s in samples])
    _, places = np.unique(np.frombuffer(b"".join(samples), np.uint32), return_inverse=True)
    counts = np.zeros((len(samples), min(COLUMNS, int(places.max()) + 1)), np.float32)
    np.add.at(counts, (rows, places % COLUMNS), 1)
    return counts @ counts.T


def _close_pairs(percent: int):
    """Pairs of a group that lie in different components and may be similar enough.

    A pair is reported for the first probe that both share, however many they share.
    """
    share = percent / 100
    sampled = SAMPLE * share - 5 * (SAMPLE * share * (1 - share)) ** 0.5  # reached by all but 1 in a million

    def run(group: pa.Table) -> pa.Table | None:
        node, part, own, size = (group[n].to_numpy() for n in ("node", "part", "own", "n_shingles"))
        apart = part[:, None] != part[None, :]
        if group["lower"][0].as_py() != group["upper"][0].as_py():
            apart &= own[:, None] != own[None, :]
        if not apart.any():
            return None
        whole = (size <= SAMPLE)[:, None] & (size <= SAMPLE)[None, :]
        least = np.where(whole, share / (1 + share) * (size[:, None] + size[None, :]) - 0.01, sampled)
        i, j = np.nonzero(np.triu(apart & (_sample_overlaps(group["sample"].to_pylist()) >= least), 1))
        values = _signatures(group["signature"])
        chunk, out = divmod(group["probe"][0].as_py(), CHUNK)
        differs = (values[i] != values[j]).reshape(len(i), SIGNATURE // CHUNK, CHUNK)
        errors = differs.sum(2)
        first = ((errors <= 1).argmax(1) == chunk) & (np.where(errors[:, chunk] == 1, differs[:, chunk].argmax(1), 0) == out)
        a, b = node[i[first]], node[j[first]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return run


def _confirm(words: int, percent: int):
    """Pairs whose full shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                (ga, oa), (gb, ob) = shingles(part["text_a"], words), shingles(part["text_b"], words)
                linked = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    x, y = np.unique(ga[oa[i] : oa[i + 1]]), np.unique(gb[ob[i] : ob[i + 1]])
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return run


def link_near_duplicates(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked when their sets of word n-grams share at least ``percent`` of their union;
    a component is named by its smallest ``doc_id``, which is the one to keep.

    Texts with equal sets are compared once. Candidates are first confirmed against the smallest
    text of their bucket; only texts that are still apart after that are compared one by one, so
    a large group of copies costs about one comparison for each.

    NULL and empty texts have no shingles and link with nothing. Rows that repeat a ``doc_id`` with
    other texts are judged by their own text, and links of either text count for the id. A row
    without ``doc_id`` links with nothing and has no component.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    signed = stage(texts.mapInArrow(
        _sign(words), "doc_id long, content long, n_shingles long, sum_a long, sum_b long, signature binary, sample binary"))
    equal = ["n_shingles", "sum_a", "sum_b"]
    nodes = stage(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal)
        .agg(F.min(F.struct("doc_id", "content")).alias("first"), F.min("signature").alias("signature"), F.min("sample").alias("sample"))
        .select(*equal, F.col("first.doc_id").alias("node"), "first.content", "signature", "sample")
    )
    probes = nodes.select("node", "signature").mapInArrow(_index, "key long, probe int, node long")
    shared = probes.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    buckets = stage(probes.join(shared.select("key", "hub"), "key"))

    compared = nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    needed = stage(
        texts.join(compared.select(F.col("node").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi"))

    def confirm(pairs: DataFrame) -> DataFrame:
        with_b = pairs.join(needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        with_both = with_b.join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        return stage(with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, percent), "a long, b long"))

    to_hub = buckets.where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = confirm(to_hub)
    parts = components(links, "a", "b")

    placed = buckets.join(parts, "node", "left").select(
        "key", "probe", "node", F.coalesce("component_id", "node").alias("part"))
    apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_rows = placed.join(apart.select("key"), "key").join(nodes.select("node", "signature", "sample", "n_shingles"), "node")
    pairs = map_groups(
        meet(open_rows, "key", "node", BLOCK_ROWS), ["key", "lower", "upper"], _close_pairs(percent), "a long, b long")
    more = confirm(pairs.join(to_hub, ["a", "b"], "left_anti"))
    parts = components(links.unionByName(more), "a", "b")

    named = nodes.select(*equal, "node").join(parts, "node", "left").select(
        *equal, F.coalesce("component_id", "node").alias("of_set"))
    own = F.when(F.col("n_shingles") > 0, F.col("of_set")).otherwise(F.col("doc_id"))
    return (
        signed.drop("signature", "sample", "content").join(named, equal, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def run_near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return link_near_duplicates(read_input(spark, sf_dir, "documents"))
