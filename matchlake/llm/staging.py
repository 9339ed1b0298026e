"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake import config

CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and scan it back.

    Shuffle files of the write are dropped as soon as it ends, so a chain of staged steps needs
    the disk of its largest step, not of all of them together.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_KEY, "false")
    conf.set(CLEANUP_KEY, "true")
    try:
        return config.stage(df)
    finally:
        conf.set(CLEANUP_KEY, before)
