"""Running totals over time per key, also for keys that hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 30 * 86400


def running(rows: DataFrame, keys: Sequence[str], time: str, sums: dict[str, Column] | None = None,
            maxima: dict[str, Column] | None = None, include_now: bool = False) -> DataFrame:
    """Add totals over the earlier rows of each key: ``sums`` (0 without any) and ``maxima`` (NULL without any).

    ``time`` holds epoch seconds. Rows of the same second count only with ``include_now``. Each key's rows are
    split into spans of ``SPAN_SECONDS``: a window covers one span, and what came before it is carried over from one
    row per span, so a busy key becomes many tasks.
    """
    keys, sums, maxima = list(keys), sums or {}, maxima or {}
    rows = rows.withColumn("_span", F.floor(F.col(time) / SPAN_SECONDS))
    earlier = Window.partitionBy(*keys, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if include_now else -1)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, "_span").agg(
        *[F.sum(c).alias(n) for n, c in sums.items()], *[F.max(c).alias(n) for n, c in maxima.items()])
    spans = spans.select(*keys, "_span", *[F.sum(n).over(before).alias(f"_{n}") for n in sums],
                         *[F.max(n).over(before).alias(f"_{n}") for n in maxima])
    inside = rows.select("*", *[F.sum(c).over(earlier).alias(n) for n, c in sums.items()],
                         *[F.max(c).over(earlier).alias(n) for n, c in maxima.items()])
    totals = {n: F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0)) for n in sums}
    totals |= {n: F.greatest(n, f"_{n}") for n in maxima}
    return inside.join(spans, [*keys, "_span"]).select(
        *[c for c in rows.columns if c != "_span"], *[c.alias(n) for n, c in totals.items()])
