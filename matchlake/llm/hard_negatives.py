"""Hard negatives for contrastive training, found with bounds along a spanning tree of the anchors.

Anchors are compared with all vectors in blocks of bounded size. The anchors of a block are joined by
a minimum spanning tree. When the score of a vector x at an anchor is known to lie in an interval, its score
at a neighbouring anchor lies in the same interval widened by |edge| * |x| on both sides. Only vectors whose
interval overlaps the window of scores that an anchor still looks for are scored again.

The first pass finds each anchor's positives, the second its negatives in the windows that these set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input
from matchlake.llm.staging import stage
from matchlake.operators.tables import write_table

BLOCK_ANCHORS = 2048
SLICE_ROWS = 2000
EXACT_IN_DOUBLE = 2.0**52  # largest product of norms whose integer scores doubles hold exactly
LARGEST_SCORE = 2.0**62
DENSE = 1 / 16  # from this share of open candidates on, scoring all of them at once is cheaper


@dataclass
class Anchors:
    """A block of anchors in the order of their spanning tree: each parent comes before its children."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray  # distance to the parent
    levels: list[np.ndarray]  # anchors by their depth in the tree


def span(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Join anchors by a minimum spanning tree, from the one nearest to the origin."""
    n = len(ids)
    norms = (vectors * vectors).sum(1)
    nearest, parents = np.full(n, np.inf), np.full(n, -1)
    order, depth = [], np.zeros(n, int)
    left = np.ones(n, bool)
    current = int(np.argmin(norms))
    for _ in range(n):
        left[current] = False
        order.append(current)
        distances = norms + norms[current] - 2 * (vectors @ vectors[current])
        closer = left & (distances < nearest)
        nearest[closer], parents[closer] = distances[closer], current
        depth[current] = depth[parents[current]] + 1 if parents[current] >= 0 else 0
        current = int(np.argmin(np.where(left, nearest, np.inf)))
    edges = np.sqrt(((vectors - vectors[parents]) ** 2).sum(1))
    return Anchors(ids, labels, vectors, parents, edges, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly unless the components are very large."""
    largest = np.sqrt((anchors**2).sum(1).max() * (vectors**2).sum(1).max())
    if largest < EXACT_IN_DOUBLE:
        return (anchors @ vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def _scan(anchors: Anchors, same_label: bool, low: np.ndarray, high: np.ndarray,
          keep: Callable[[int, np.ndarray, np.ndarray], None]) -> Callable[[pa.RecordBatch], None]:
    """Offer to each anchor the vectors of a batch whose scores may lie from ``low`` to ``high``.

    ``keep(anchor, vec_ids, scores)`` may narrow the window of its anchor as it finds better rows.
    """

    def offer(batch: pa.RecordBatch) -> None:
        ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])
        norms = np.sqrt((vectors**2).sum(1))
        least = np.empty((len(anchors.ids), len(ids)))
        most = np.empty_like(least)
        for depth, level in enumerate(anchors.levels):
            if depth:
                reach = anchors.edges[level][:, None] * norms * (1 + 1e-9) + 1e-6
                least[level] = least[anchors.parents[level]] - reach
                most[level] = most[anchors.parents[level]] + reach
                wanted = (most[level] >= low[level][:, None]) & (least[level] <= high[level][:, None])
            else:
                wanted = np.ones((1, len(ids)), bool)
            fits = (anchors.labels[level][:, None] == labels) == same_label
            rescore = wanted & fits
            if not depth or rescore.mean() > DENSE:
                exact = _scores(anchors.vectors[level], vectors)
                least[level] = most[level] = exact
            else:
                exact = np.zeros(rescore.shape, np.int64)
                for i in np.flatnonzero(rescore.any(1)):
                    at = np.flatnonzero(rescore[i])
                    exact[i, at] = _scores(anchors.vectors[level[i]][None], vectors[at])[0]
                    least[level[i], at] = most[level[i], at] = exact[i, at]
            found = rescore & (exact >= low[level][:, None]) & (exact <= high[level][:, None])
            for i in np.flatnonzero(found.any(1)):
                at = np.flatnonzero(found[i])
                keep(int(level[i]), ids[at], exact[i, at])

    return offer


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by ascending id."""
    if len(ids) > 4 * count:  # all of the highest scores, ties included
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return at[np.lexsort((ids[at], -scores[at]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(begin, SLICE_ROWS)


def _find_positives(anchors: Anchors, count: int):
    """Per task and anchor, the highest-scoring other vectors of its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(anchors.ids)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * n
        low = np.full(n, -np.inf)

        def keep(anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
            other = ids != anchors.ids[anchor]
            ids = np.concatenate([best[anchor][0], ids[other]])
            scores = np.concatenate([best[anchor][1], scores[other]])
            at = _first(ids, scores, count)
            best[anchor] = ids[at], scores[at]
            if len(at) == count:
                low[anchor] = scores[at[-1]]

        offer = _scan(anchors, True, low, np.full(n, np.inf), keep)
        for part in _slices(batches):
            offer(part)
        yield pa.RecordBatch.from_pydict({
            "anchor_id": np.repeat(anchors.ids, [len(b[0]) for b in best]),
            "positive_id": np.concatenate([b[0] for b in best]), "positive_score": np.concatenate([b[1] for b in best])})

    return run


def _find_negatives(anchors: Anchors, positives: list[list[tuple[int, int]]], count: int, percent: tuple[int, int]):
    """Per task, anchor and positive, the highest-scoring vectors of other labels in the positive's window.

    ``positives`` lists ``(positive_id, score)`` of each anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A negative score n fits a positive score p when percent[0] * p <= 100 * n <= percent[1] * p.
        windows = [[(-(-percent[0] * p // 100), percent[1] * p // 100) for _, p in row] for row in positives]
        best = [[(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in row] for row in positives]
        low = np.array([min((a for a, b in row if a <= b), default=np.inf) for row in windows], float)
        high = np.array([max((b for a, b in row if a <= b), default=-np.inf) for row in windows], float)

        def keep(anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
            needed = []
            for i, (a, b) in enumerate(windows[anchor]):
                if a > b:
                    continue
                old = best[anchor][i]
                if len(old[0]) == count:
                    a = int(old[1][-1])
                inside = (scores >= a) & (scores <= b)
                if inside.any():
                    merged = np.concatenate([old[0], ids[inside]]), np.concatenate([old[1], scores[inside]])
                    at = _first(*merged, count)
                    best[anchor][i] = merged[0][at], merged[1][at]
                    if len(at) == count:
                        a = int(best[anchor][i][1][-1])
                needed.append(a)
            low[anchor] = min(needed)

        offer = _scan(anchors, False, low, high, keep)
        for part in _slices(batches):
            offer(part)
        rows = [
            (anchors.ids[a], *positives[a][i], negative, score)
            for a, row in enumerate(best) for i, found in enumerate(row) for negative, score in zip(*found)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)

    return run


def _ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and positive in ``rows`` (``vec_id, label, vector``).

    ``vector`` holds whole numbers; a score is the inner product with the anchor, higher ones come first and ties
    go by ``vec_id``. Rows for which ``is_anchor`` holds are anchors. Their positives are the first
    ``positives`` other rows of their label. For each, the first ``negatives`` rows of other labels are returned whose
    score lies within ``percent`` of the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A positive without such rows gives none.

    Rows without id or label take no part, nor do vectors that are NULL, empty, hold NULL or non-finite
    components, or are so long that a score could leave 64 bits. Vectors meet only others of their length. Of rows
    that repeat a ``vec_id``, the one with the smallest label and vector counts. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = rows.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    usable = stage(
        known.where(finite & (F.size("vector") > 0)).where(norm < LARGEST_SCORE).groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("length")))
    counts = usable.where("is_anchor").groupBy("length").count().orderBy("length").collect()
    folder = new_workspace(spark, "hard_negatives")
    for row in counts:
        same = usable.where(F.col("length") == row["length"]).select("vec_id", "label", "vector", "is_anchor")
        blocks = -(-row["count"] // BLOCK_ANCHORS)
        for block in range(blocks):
            chosen = same.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).orderBy("vec_id").toArrow()
            if not chosen.num_rows:
                continue
            anchors = span(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), _matrix(chosen["vector"].combine_chunks()))
            found = same.drop("is_anchor").mapInArrow(
                _find_positives(anchors, positives), "anchor_id long, positive_id long, positive_score long")
            place = {a: i for i, a in enumerate(anchors.ids.tolist())}
            pairs: list[list[tuple[int, int]]] = [[] for _ in place]
            for r in _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).collect():
                pairs[place[r["anchor_id"]]].append((r["positive_id"], r["positive_score"]))
            hard = same.drop("is_anchor").mapInArrow(
                _find_negatives(anchors, pairs, negatives, percent),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            write_table(_ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives),
                        f"{folder}/length={row['length']}/block={block}")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not counts:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{folder}/length=*/block=*")


def quantised_embeddings(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: components as whole 256ths, and every seventh label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable).select("vec_id", label.alias("label"), vector.alias("vector"))


def run_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives in the whole ``embeddings`` table, for every fiftieth vector as anchor."""
    return mine_hard_negatives(quantised_embeddings(read_input(spark, sf_dir, "embeddings")), F.col("vec_id") % 50 == 0)
