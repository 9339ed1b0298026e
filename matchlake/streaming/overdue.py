"""Watch listings and match documents arrive, and report documents that are late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, stage
from matchlake.functions.json import root_kind
from matchlake.functions.names import name_id
from matchlake.plans.bronze import quarantine_reason
from matchlake.streaming.snapshots import bronze_files, commit_version, previous_version, read_bronze_stream, run_stream, table_exists, version_path

DAYS_ALLOWED = 7
REPORT = "match_id bigint, listed_at timestamp_ntz, due_at timestamp_ntz"


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming state per match: when its first listing (``listed_at``) and first document (``arrived_at``) landed.

    The row without ``match_id`` holds the latest landing of any response in ``clock``. All are minima and maxima, so
    batch boundaries and repeated rows do not matter.
    """
    usable = quarantine_reason().isNull()
    entity = F.col("entity")
    listed = F.transform(F.from_json("body", "array<struct<match_id: string>>"), lambda r: r["match_id"].try_cast("bigint"))
    document = F.array(name_id(F.col("path")).try_cast("bigint"))
    ids = (F.when(usable & (entity == "league-matches"), listed)
           .when(usable & (entity == "matches") & (root_kind(F.col("body")) == "{"), document))
    known = F.filter(F.coalesce(ids, F.array().cast("array<bigint>")), lambda i: i.isNotNull())
    events = stream.select("landed_at", "entity", F.explode(F.concat(known, F.array(F.lit(None).cast("bigint")))).alias("match_id"))
    return events.groupBy("match_id").agg(
        F.min(F.when(entity == "league-matches", F.col("landed_at"))).alias("listed_at"),
        F.min(F.when(entity == "matches", F.col("landed_at"))).alias("arrived_at"), F.max("landed_at").alias("clock"))


def stream_overdue_documents(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                             file_glob: str | None = None):
    """Start the watch; returns the ``StreamingQuery``.

    A listed match is reported once, when responses land after its due time and its document has not come by then. Each
    micro-batch adds its reports under ``out/reports`` and keeps the matches still waited for, those of the last
    ``DAYS_ALLOWED`` days, in a versioned table. A batch that is run again overwrites its own output.
    """
    due = F.col("listed_at") + F.make_interval(days=F.lit(DAYS_ALLOWED))

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = stage(batch)  # the stream's result is computed once
        waiting = previous_version(session, out, batch_id)
        clock = changed.where("match_id is null").first()["clock"]
        earlier = None
        if waiting is not None:
            earlier = waiting.where("match_id is null").first()["clock"]
            clock = max(clock, earlier)
            waiting = waiting.where("match_id is not null").join(changed, "match_id", "left_anti")
        known = changed.where("match_id is not null")
        known = known if waiting is None else known.unionByName(waiting)
        late = known.withColumn("due_at", due).where("listed_at is not null and (arrived_at is null or arrived_at > due_at)")
        now = late.where(F.col("due_at") < F.lit(clock))
        if earlier is not None and table_exists(session, f"{out}/reports"):
            reported = session.read.parquet(f"{out}/reports").where(F.col("batch") < batch_id)
            now = now.join(reported.select("match_id"), "match_id", "left_anti")
        now.select("match_id", "listed_at", "due_at").write.mode("overwrite").parquet(f"{out}/reports/batch={batch_id}")
        clock_row = session.range(1).select(
            F.lit(None).cast("bigint").alias("match_id"), F.lit(None).cast("timestamp_ntz").alias("listed_at"),
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(clock).cast("timestamp_ntz").alias("clock"))
        still = late.where(F.col("due_at") >= F.lit(clock)).select("match_id", "listed_at", "arrived_at", "clock")
        still.unionByName(clock_row).write.mode("overwrite").parquet(version_path(out, batch_id))
        commit_version(session, out, batch_id)

    arrivals = first_arrivals(read_bronze_stream(spark, source, max_files_per_trigger, file_glob))
    return (arrivals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(watch).trigger(availableNow=True).start())


def overdue_documents(spark: SparkSession, out: str) -> DataFrame:
    """All reports so far: ``match_id, listed_at, due_at``."""
    if not table_exists(spark, f"{out}/reports"):
        return spark.createDataFrame([], REPORT)
    return spark.read.parquet(f"{out}/reports").drop("batch")


def run_overdue_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``snapshots`` table and return the matches whose document was late."""
    place = new_workspace(spark, "overdue_documents")
    run_stream(stream_overdue_documents(spark, bronze_files(root), f"{place}/out", f"{place}/checkpoint"))
    return overdue_documents(spark, f"{place}/out")
