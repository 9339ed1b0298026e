"""Choosing snapshots: parse names, keep active ids, pick the newest.

Bronze keeps every response ever landed. Loads use only the newest usable snapshot of each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.config import stage
from matchlake.functions.names import name_id, name_ts

OK_STATUS = 200


def successful(snapshots: DataFrame, entity: str | list[str] | None = None) -> DataFrame:
    """Rows with status 200, optionally of one entity or a list of entities."""
    cond = F.col("status") == OK_STATUS
    if isinstance(entity, str):
        cond = cond & (F.col("entity") == entity)
    elif entity is not None:
        cond = cond & F.col("entity").isin(list(entity))
    return snapshots.where(cond)


def with_name_ids(snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``entity_id`` taken from the file name, which tells whose response it is.

    The column of that name can be NULL where the name has an id.
    """
    return snapshots.withColumn("entity_id", name_id(F.col("path")).try_cast("bigint"))


def parse_snapshot_names(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``name_id`` (text) and ``name_ts`` (timestamp) read from the file name.

    A name whose stamp does not parse fails the job.
    """
    p = F.col(path_col)
    return files.withColumn("name_id", name_id(p)).withColumn("name_ts", name_ts(p))


def keep_active_snapshots(
    files: DataFrame, ids: DataFrame | None, id_col: str = "id", by: list[str] | None = None, number: str | None = None
) -> DataFrame:
    """Semi join of snapshots to active ids, comparing the file name's id as decimal text.

    ``ids=None`` keeps every snapshot; an empty id table keeps none. ``by`` names extra
    columns both sides share (such as ``entity``) when the id sets differ per entity. ``number`` names
    a column of ``files`` that has the name's id as a number; files partitioned by it are not shuffled again.
    """
    if ids is None:
        return files
    by = by or []
    if number is not None:
        active = ids.select(*by, F.col(id_col).cast("bigint").alias(number)).distinct()
        plain = files.where(name_id(F.col("path")) == F.col(number).cast("string"))
        return plain.join(active, by + [number], "left_semi").select(*files.columns)
    keyed = files.withColumn("_name_id", name_id(F.col("path")))
    active = ids.select(*by, F.col(id_col).cast("string").alias("_name_id")).distinct()
    return keyed.join(active, by + ["_name_id"], "left_semi").drop("_name_id")


def newest_first() -> list:
    """Order of preference between snapshots: latest stamp, then smallest path."""
    return [F.col("fetched_at").desc(), F.col("path").asc()]


def latest_per_entity(files: DataFrame, keys: tuple[str, ...] = ("entity", "entity_id")) -> DataFrame:
    """The newest snapshot of each key; equal stamps go to the smallest path.

    A ranking window filtered to the first row; Spark plans it with a partial
    group limit before the shuffle, so only each task's local winners move,
    however many snapshots one id has.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return files.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def newest_usable(files: DataFrame, usable: Column, keys: tuple[str, ...] = ("entity", "entity_id"),
                  ids: DataFrame | None = None) -> DataFrame:
    """The newest snapshot of each key among those whose body is ``usable``, staged; only of active ``ids``, if given.

    Bodies are tested where they are read and travel with the ranking, which drops every older
    one of a task before the shuffle. With ``entity_id`` as the only key, active ids are matched on
    the partitions of the ranking, so bodies are shuffled once, however many ids there are.
    """
    newest = latest_per_entity(files.where(usable), keys)
    return stage(keep_active_snapshots(newest, ids, number="entity_id"))


def latest_snapshot(files: DataFrame) -> DataFrame:
    """The single newest snapshot of a frame (a global top-1; at most one row)."""
    return files.orderBy(*newest_first()).limit(1)


def require_one(df: DataFrame, what: str):
    """The first row of ``df``; fails when there is none."""
    row = df.first()
    if row is None:
        raise ValueError(f"no {what}")
    return row
