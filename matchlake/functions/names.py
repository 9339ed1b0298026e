"""Snapshot file names: ``<entity>/<entity>[-<id>]-<yyyy_MM_dd_HH_mm_ss>.json``.

Entity names contain dashes, so names are always read from the right: the last
dash-separated token is the fetch stamp, the one before it the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the fetch stamp in snapshot file names.
STAMP_PATTERN = r"^(\d{4})_(\d\d)_(\d\d)_(\d\d)_(\d\d)_(\d\d)$"


def file_stem(path: Column) -> Column:
    """The file name after the last ``/`` without its ``.json`` ending."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.json$", "")


def name_id(path: Column) -> Column:
    """The id token of a snapshot name, as text (the entity name for whole-list files)."""
    return F.substring_index(F.substring_index(file_stem(path), "-", -2), "-", 1)


def name_ts(path: Column) -> Column:
    """The fetch stamp of a snapshot name as ``timestamp_ntz``; a bad stamp fails the job."""
    token = F.substring_index(file_stem(path), "-", -1)
    usual = F.when(token.rlike(STAMP_PATTERN), F.regexp_replace(token, STAMP_PATTERN, "$1-$2-$3 $4:$5:$6"))
    ts = usual.try_cast("timestamp_ntz")
    return F.when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("snapshot name without a valid stamp: "), path))
    ).cast("timestamp_ntz")


def snapshot_path(entity: Column, entity_id: Column, fetched_at: Column) -> Column:
    """The file-layout name of a response: entity folder, entity, optional id, stamp."""
    id_part = F.when(entity_id.isNotNull(), F.concat(F.lit("-"), entity_id.cast("string")))
    return F.concat(
        entity, F.lit("/"), entity, F.coalesce(id_part, F.lit("")), F.lit("-"),
        F.translate(F.substring(fetched_at.cast("string"), 1, 19), "- :", "___"), F.lit(".json"),
    )
