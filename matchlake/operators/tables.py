"""Table maintenance on Parquet: upsert, surrogate keys, constraints, id registry.

Parquet has no MERGE, so every change produces the *next* version of a table as a
DataFrame; jobs write it to a new folder and read it back. Nothing rewrites a path
that the plan is still reading.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.schemas import REGISTRY_KEY, REGISTRY_SCHEMA

SURROGATE_BUCKETS = 256


def _guard_unique(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job when a non-null key repeats in ``batch``.

    Rows are counted where the merge needs them anyway, shuffled and sorted by key. So the check
    adds no shuffle, and no task holds a table of all the keys that it reads, which for a
    well-compressed batch can be tens of millions in one file.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.concat(F.lit("key repeated in batch: "), F.to_json(F.struct(*keys)))
    guard = F.when(F.col("_n") > 1, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True))
    return batch.withColumn("_n", n).where(guard).drop("_n")


def last_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the one that comes last in ascending ``order_by``.

    An aggregate (``max_by``) rather than a window, so partial results combine before
    the shuffle however many rows a key has.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    rest = [c for c in batch.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_last")
    return batch.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    order_by: Sequence[Column | str] | None = None,
    insert_defaults: dict[str, Column] | None = None,
    strategy: str = "shuffle",
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys`` and return the next table.

    * A key in both takes the batch's ``update_cols`` (NULLs overwrite) and keeps
      every other column of the target.
    * A batch key absent from the target is inserted with the batch values; columns
      the batch lacks take ``insert_defaults`` or NULL.
    * Target rows whose key is not in the batch are unchanged.
    * A NULL key never matches, as in SQL: such rows are inserted or kept as they are.
    * A key repeated in the batch fails the job unless ``order_by`` is given; then
      the row last in that order wins.

    Rows with a NULL key cannot match, so they bypass the join instead of piling into
    the one partition that NULL hashes to. ``strategy`` picks the plan:

    * ``"shuffle"`` -- one full outer join on the keys; both sides shuffle once.
    * ``"narrow"`` -- the target is only ever the streamed side of joins against the
      batch (updated rows, untouched rows, matched keys), so the target is scanned but
      never shuffled. Ask for it only when the batch is known to fit in a broadcast;
      with a larger one it costs several sort-merge joins.
    """
    keys = list(keys)
    columns = target.columns
    update = list(update_cols) if update_cols is not None else [c for c in batch.columns if c not in keys]
    defaults = insert_defaults or {}
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    target_null_keys, target = target.where(any_null), target.where(~any_null)
    batch_null_keys, batch = batch.where(any_null), batch.where(~any_null)
    if order_by is not None:
        batch = last_per_key(batch, keys, order_by)
    else:
        batch = _guard_unique(batch, keys)
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns]).withColumn("_in_b", F.lit(True))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in columns]).withColumn("_in_t", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"_t_{k}") == F.col(f"_b_{k}")
        cond = c if cond is None else cond & c
    dtypes = dict(target.dtypes)
    if strategy == "narrow":
        joined = t.join(b, cond, "inner")
        batch_keys = batch.select(*keys)
        untouched = target.join(batch_keys, keys, "left_anti").select(*columns)
        matched_keys = target.select(*keys).join(batch_keys, keys, "left_semi")
        fresh = batch.join(matched_keys, keys, "left_anti")
        fresh = fresh.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns]).withColumn("_in_b", F.lit(True))
        for c in columns:
            fresh = fresh.withColumn(f"_t_{c}", F.lit(None).cast(dtypes[c]))
        joined = joined.unionByName(fresh.withColumn("_in_t", F.lit(None).cast("boolean")))
    else:
        untouched = None
        joined = t.join(b, cond, "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in columns:
        if c in batch.columns:
            new_val = F.col(f"_b_{c}")
        else:
            new_val = defaults.get(c, F.lit(None))
        new_val = new_val.cast(dtypes[c])
        if c in keys:
            expr = F.when(in_t, F.col(f"_t_{c}")).otherwise(new_val)
        elif c in update and c in batch.columns:
            expr = F.when(in_b, new_val).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.when(in_t, F.col(f"_t_{c}")).otherwise(new_val)
        out.append(expr.alias(c))
    inserted = batch_null_keys.select(*[
        (F.col(c) if c in batch.columns else defaults.get(c, F.lit(None))).cast(dtypes[c]).alias(c) for c in columns])
    merged = joined.select(*out)
    if untouched is not None:
        merged = merged.unionByName(untouched)
    return merged.unionByName(target_null_keys.select(*columns)).unionByName(inserted)


def replace_groups(current: DataFrame, batch: DataFrame, group_keys: Sequence[str],
                   reloaded: DataFrame | None = None) -> DataFrame:
    """Replace whole groups: drop every current row of a reloaded group, then add the batch.

    ``reloaded`` lists the groups being reloaded (default: those in ``batch``); a group
    may be reloaded with no rows, which removes it.
    """
    groups = (reloaded if reloaded is not None else batch).select(*group_keys).distinct()
    kept = current.join(groups, list(group_keys), "left_anti")
    return kept.unionByName(batch.select(*current.columns))


def max_key(df: DataFrame, sk: str) -> int:
    """The largest key of a table (0 when it has none); one small aggregate."""
    value = df.agg(F.max(sk).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def assign_surrogate_keys(df: DataFrame, sk: str, order_by: Sequence[str],
                          buckets: int | None = None, base: int | None = None) -> DataFrame:
    """Give rows with a NULL ``sk`` fresh keys ``base+1 ..``; rows with a key keep it.

    ``base`` defaults to the largest key in ``df``. New rows are hashed into ``buckets``
    by ``order_by``, numbered within their bucket, and shifted by the sizes of the
    buckets before them. Only the bucket sizes, at most ``buckets`` rows, pass through
    a single task. The same input always gives the same numbering, and the numbers are
    dense: exactly base+1 .. base+n.
    """
    if buckets is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(SURROGATE_BUCKETS, parts)
    if base is None:
        base = max_key(df, sk)
    order_cols = [F.col(c) for c in order_by]
    new = df.where(F.col(sk).isNull()).withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    sizes = new.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    # The offsets table has one row per bucket, so broadcasting it is bounded.
    numbered = (
        new.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(sk, (F.lit(base) + F.col("_offset") + F.col("_r")).cast("bigint"))
        .select(*df.columns)
    )
    return df.where(F.col(sk).isNotNull()).unionByName(numbered)


def check_constraints(df: DataFrame, table_name: str, not_null: Sequence[str] = (),
                      unique: Sequence[Sequence[str]] = (),
                      max_len: dict[str, int] | None = None) -> DataFrame:
    """Count violations per rule: ``table_name, rule, columns, violations`` (zeros included).

    NULLs in required columns and over-long strings are counted in one aggregate pass;
    each unique rule counts the distinct key values held by more than one row.
    """
    spark = df.sparkSession
    max_len = max_len or {}
    parts: list[DataFrame] = []
    simple = [(f"not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    simple += [("max_len", c, F.count_if(F.char_length(F.col(c)) > n)) for c, n in max_len.items()]
    if simple:
        agg = df.agg(*[e.alias(f"_v{i}") for i, (_, _, e) in enumerate(simple)])
        rows = [
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("columns"),
                     F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("bigint").alias("violations"))
            for i, (rule, col, _) in enumerate(simple)
        ]
        parts.append(agg.select(F.inline(F.array(*rows))))
    for cols in unique:
        dup = (df.groupBy(*cols).count().where("count > 1")
               .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
               .select(F.lit("unique").alias("rule"), F.lit(",".join(cols)).alias("columns"), "violations"))
        parts.append(dup)
    if not parts:
        return spark.createDataFrame([], "table_name string, rule string, columns string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "rule", "columns", "violations")


def raise_on_violations(checks: DataFrame) -> None:
    """Fail when any rule has violations (the check table holds one row per rule)."""
    bad = [r for r in checks.collect() if r["violations"]]
    if bad:
        detail = "; ".join(f"{r['table_name']} {r['rule']}({r['columns']}): {r['violations']}" for r in bad)
        raise ValueError(f"constraint violations: {detail}")


def is_data_error(error: Exception) -> bool:
    """Whether a job failed because its data break a rule, and not for a lost cluster or a fault in the code.

    Checks raise ``ValueError``; values that do not convert raise Spark's user error, inside the job's own.
    """
    return isinstance(error, ValueError) or "USER_RAISED_EXCEPTION" in str(error)


def register_ids(registry: DataFrame, table: DataFrame, source: str, object_name: str,
                 id_col: str, run_ts: _dt.datetime, default_active: bool = False) -> DataFrame:
    """Add a table's distinct non-null ids to the registry; known ids only get ``modified``.

    Returns the next registry. ``is_active`` of known ids is untouched; new ids take
    ``default_active``.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    ids = (table.select(F.col(id_col).cast("bigint").alias("id_column_value"))
           .where(F.col("id_column_value").isNotNull()).distinct())
    batch = ids.select(
        F.lit(source).alias("source"), F.lit(object_name).alias("object"),
        F.lit(id_col).alias("id_column_name"), "id_column_value", ts.alias("modified"),
    )
    target = registry.select(*REGISTRY_SCHEMA.fieldNames())
    return upsert(target, batch, REGISTRY_KEY, update_cols=["modified"],
                  insert_defaults={"is_active": F.lit(default_active)})


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the table at ``path`` with no conflict handling; returns the table."""
    return write_table(df, path, mode="append")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
