"""Bronze kept as one JSON file per response: ``<root>/<entity>/<entity>[-<id>]-<stamp>.json``.

Files are read whole (never line by line) as UTF-8 text, and no JSON is parsed here,
so a truncated response is still listed and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.names import name_id, name_ts

RELATIVE_PATH = r"([^/]+/[^/]+)$"


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``), ``name_id`` and ``name_ts`` of every snapshot file.

    Only file metadata is read: the scan selects no content column.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "true").load(root).select("path"))
    rel = F.regexp_extract(F.col("path"), RELATIVE_PATH, 1)
    return files.select(rel.alias("path")).select("path", name_id(F.col("path")).alias("name_id"),
                                                    name_ts(F.col("path")).alias("name_ts"))


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, name_id, name_ts, body``: each file under the entity folders as one document."""
    docs = (spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
            .text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")))
    rel = F.regexp_extract(F.col("file"), RELATIVE_PATH, 1)
    return docs.select(rel.alias("path"), "body").select(
        "path", name_id(F.col("path")).alias("name_id"), name_ts(F.col("path")).alias("name_ts"), "body")
