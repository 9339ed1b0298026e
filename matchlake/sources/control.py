"""Control tables: API endpoints, the id registry and the league extraction flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def endpoint_rows(endpoints: DataFrame, config_id: int) -> DataFrame:
    """The endpoint rows with ``config_id``, columns unchanged (URL not trimmed)."""
    return endpoints.where(F.col("config_id") == config_id).select("config_id", "source_api", "is_active")


def active_endpoint(endpoints: DataFrame, config_id: int) -> Row:
    """The single endpoint row of ``config_id``; fails if it is missing or not active.

    The endpoint table is a small control table, so this looks the row up eagerly.
    """
    rows = endpoint_rows(endpoints, config_id).collect()
    if len(rows) != 1:
        raise ValueError(f"endpoint {config_id}: expected one row, found {len(rows)}")
    if rows[0]["is_active"] is not True:
        raise ValueError(f"endpoint {config_id} is not active")
    return rows[0]


def active_ids(registry: DataFrame, object_name: str, source: str | None = None) -> DataFrame:
    """``(object, id)``: distinct active ids of one object type, optionally of one source.

    Strings compare exactly; a NULL ``is_active`` counts as inactive.
    """
    cond = (F.col("object") == object_name) & (F.col("is_active") == F.lit(True))
    if source is not None:
        cond = cond & (F.col("source") == source)
    return (registry.where(cond)
            .select("object", F.col("id_column_value").alias("id")).distinct())


def flagged_leagues(leagues: DataFrame) -> DataFrame:
    """League ids whose ``is_etl_active`` flag is true; separate from registry activity."""
    return leagues.where(F.col("is_etl_active") == F.lit(True)).select("leagueid").distinct()
