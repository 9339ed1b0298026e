"""Near-duplicate embeddings through a pivot-permutation index.

A sample of the vectors serves as reference points (pivots). Every vector is described by its
``NEAREST`` closest pivots in their order, and entered in the inverted lists of the first ``LISTED``. Vectors that share
a list and at least ``SHARED`` pivots are candidates; their cosine is then computed in double precision.
Equal vectors are compared as one.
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

NEAREST = 12
LISTED = 8
SHARED = 2
MAX_PIVOTS = 4096
BLOCK_ROWS = 1000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as rows; all have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _describe(pivots: np.ndarray):
    """One row per vector and listed pivot, with all of the vector's close pivots, nearest first."""
    count = min(NEAREST, len(pivots))
    listed = min(LISTED, count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                closeness = _matrix(part["vector"]) @ pivots.T
                close = np.argpartition(-closeness, count - 1, axis=1)[:, :count]
                order = np.argsort(-np.take_along_axis(closeness, close, 1), axis=1)
                close = np.take_along_axis(close, order, 1).astype(np.int32)
                rows = pa.array(np.repeat(np.arange(part.num_rows), listed))
                yield pa.RecordBatch.from_pydict({
                    "pivot": pa.array(close[:, :listed].ravel()),
                    "vec_id": part["vec_id"].take(rows),
                    "copies": part["copies"].take(rows),
                    "close": pa.array([r.tobytes() for r in close], pa.binary()).take(rows),
                    "vector": part["vector"].take(rows),
                })

    return run


def _link(threshold: float):
    """Links within one pair of blocks: per vector their number, and an edge that keeps it connected.

    Two vectors are compared in the first list that they share, by its pivot's number, and nowhere else.
    """

    def run(group: pa.Table) -> pa.Table | None:
        ids, own, pivot = group["vec_id"].to_numpy(), group["own"].to_numpy(), group["pivot"][0].as_py()
        close = np.frombuffer(b"".join(group["close"].to_pylist()), np.int32).reshape(len(ids), -1)
        names, places = np.unique(close, return_inverse=True)
        has = np.zeros((len(ids), len(names)), np.float32)
        np.put_along_axis(has, places.reshape(close.shape), 1, axis=1)
        listed = np.zeros_like(has)
        np.put_along_axis(listed, places.reshape(close.shape)[:, :LISTED], 1, axis=1)
        earlier = listed[:, names < pivot]
        candidates = (has @ has.T >= min(SHARED, close.shape[1])) & (earlier @ earlier.T == 0)
        if group["lower"][0].as_py() != group["upper"][0].as_py():
            candidates &= own[:, None] != own[None, :]
        vectors = _matrix(group["vector"])
        links = candidates & (vectors @ vectors.T >= threshold)
        np.fill_diagonal(links, False)
        n = links @ group["copies"].to_numpy()
        linked = np.flatnonzero(n)
        if not len(linked):
            return None
        root = np.full(len(ids), -1)
        for i in linked[np.argsort(ids[linked], kind="stable")]:
            if root[i] >= 0:
                continue
            front = np.zeros(len(ids), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = links[front].any(0) & (root < 0)
        return pa.table({"vec_id": ids[linked], "n": n[linked].astype(np.int64), "root": ids[root[linked]]})

    return run


def link_embeddings(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``rows`` (``vec_id, embedding``).

    Vectors link when the cosine of their angle is at least ``threshold``. A component is named by
    its smallest ``vec_id``, which is the one to keep. Links are counted where they are found, so a
    group of copies never becomes a table of its pairs.

    Equal vectors link with each other and otherwise alike, so the smallest ``vec_id`` of them stands for all.

    The number of pivots follows the root of the number of vectors up to ``MAX_PIVOTS``; an inverted
    list that outgrows ``BLOCK_ROWS`` is compared block by block.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components link with nothing, and
    vectors link only with others of their length. Rows that repeat a ``vec_id`` count as one
    vector, the smallest of theirs; rows without ``vec_id`` are left out. Other columns are ignored.
    """
    vectors = stage(
        rows.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))
    distinct = stage(usable.groupBy("vector", "length").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sizes = {r["length"]: r["count"] for r in distinct.groupBy("length").count().collect()}
    found = None
    for length, count in sorted(sizes.items()):
        same = distinct.where(F.col("length") == length).select("vec_id", "copies", "vector")
        sample = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, 4 * int(count**0.5) + 16))
        pivots = _matrix(sample.select("vector").toArrow()["vector"])
        lists = same.mapInArrow(_describe(pivots), "pivot int, vec_id long, copies long, close binary, vector array<double>")
        links = map_groups(
            meet(lists, "pivot", "vec_id", BLOCK_ROWS), ["pivot", "lower", "upper"], _link(threshold),
            "vec_id long, n long, root long")
        found = links if found is None else found.unionByName(links)
    zero = F.lit(0).cast("long")
    if found is None:
        return vectors.select("vec_id", zero.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stage(found)
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    named = components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    # Vectors without copies stand for themselves.
    copied = distinct.where("copies > 1").select("vector", F.col("vec_id").alias("first_id"), "copies")
    stands = vectors.join(copied, "vector", "left").select(
        F.col("vec_id").alias("own_id"), F.coalesce("first_id", "vec_id").alias("vec_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    return stands.join(counts, "vec_id", "left").join(named, "vec_id", "left").select(
        F.col("own_id").alias("vec_id"), (F.coalesce("n_links", zero) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal vectors in the whole ``embeddings`` table."""
    return link_embeddings(read_input(spark, sf_dir, "embeddings"))
