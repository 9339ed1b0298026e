"""Compare the rows of a key with each other, however many rows one key has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal the rows of each key into blocks, and send every row to each pair of blocks.

    Adds ``lower``, ``upper`` (the pair) and ``own`` (the row's block). Two rows of a key meet in
    exactly one pair: where ``lower = upper`` if they share a block, else where their blocks pair
    up. No pair holds more than about ``2 * block_rows`` rows, so a hot key becomes many tasks.
    Keys with one row are dropped: there is nothing to compare.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    blocks = F.ceil(F.col("n_rows") / block_rows).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("lower", F.least("own", "other"))
        .withColumn("upper", F.greatest("own", "other"))
        .drop("n_rows", "other")
    )


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Call ``function`` with the rows of each combination of ``keys``, as one Arrow table.

    Groups arrive sorted in a stream, so a task holds one group and one batch at a time; much
    cheaper than one exchange with Python per group when most groups have a few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        last = None

        def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = function(pa.Table.from_batches(parts))
            if out is not None and out.num_rows:
                yield from out.combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            change = np.zeros(batch.num_rows - 1, bool)
            for k in keys:
                values = batch[k].to_numpy(zero_copy_only=False)
                change |= values[1:] != values[:-1]
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            first = tuple(batch[k][0].as_py() for k in keys)
            if rest and first != last:
                yield from done(rest)
                rest = []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if begin:
                    yield from done(rest)
                    rest = []
                rest.append(batch.slice(begin, end - begin))
            last = tuple(batch[k][batch.num_rows - 1].as_py() for k in keys)
        if rest:
            yield from done(rest)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
