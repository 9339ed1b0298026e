"""Keep silver current while bronze arrives as a stream.

* ``stream_latest_snapshots`` keeps, per (entity, id), the newest successful snapshot
  as streaming aggregation state; every micro-batch appends the keys it changed to
  a change log, and the current table is the last change of each key.
* ``stream_match_details`` keeps ``match_details`` the same way: a micro-batch adds the
  rows it changed, and from time to time all rows are written together. A stored row is
  replaced only by a document with a later stamp, so late-landing old responses change nothing.

Both keep progress and state in a checkpoint folder, write each micro-batch to a
folder named by its batch id (a replayed batch overwrites its own output), and can
be stopped and restarted without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input, stage
from matchlake.operators.records import parses_as
from matchlake.operators.snapshots import latest_per_entity, with_name_ids
from matchlake.operators.tables import assign_surrogate_keys, max_key
from matchlake.plans.silver import match_detail_batch
from matchlake.schemas import MATCH_DETAIL_SCHEMA, PER_ID_ENTITIES, SNAPSHOT_SCHEMA


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_bronze_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Bronze Parquet files arriving in folder ``source`` as a stream.

    ``file_glob`` limits the stream to matching file names; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def latest_snapshot_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per (entity, id) the latest stamp, ties to the smallest path.

    The minimum of ``(-stamp, path)`` is the preferred snapshot, and a minimum is
    unaffected by arrival order, duplicates or batch boundaries.
    """
    ok = with_name_ids(stream.where((F.col("status") == 200) & F.col("entity").isin(PER_ID_ENTITIES)))
    key = F.struct(
        (-F.timestamp_diff("MICROSECOND", _epoch(), F.col("fetched_at"))).alias("neg_stamp"),
        F.col("path").alias("path"), F.col("fetched_at").alias("fetched_at"),
    )
    return ok.groupBy("entity", "entity_id").agg(F.min(key).alias("best"))


def current_latest(spark: SparkSession, out: str) -> DataFrame:
    """The current newest-snapshot table: the last logged change of each key."""
    cols = "entity string, entity_id bigint, path string, fetched_at timestamp_ntz, batch bigint"
    if not table_exists(spark, f"{out}/changes"):
        return spark.createDataFrame([], cols).drop("batch")
    log = spark.read.parquet(f"{out}/changes")
    w = Window.partitionBy("entity", "entity_id").orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("entity", "entity_id", "path", "fetched_at"))


def stream_latest_snapshots(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            file_glob: str | None = None):
    """Start the newest-snapshot stream; returns the ``StreamingQuery``."""
    state = latest_snapshot_state(read_bronze_stream(spark, source, max_files_per_trigger, file_glob))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("entity", "entity_id", F.col("best.path").alias("path"),
                            F.col("best.fetched_at").alias("fetched_at"), F.lit(batch_id).cast("bigint").alias("batch"))
        rows.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream(query) -> None:
    """Run a started stream until its available input is consumed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- match details --------------------------------------------------------------------

STAMP_COLUMNS = ["_fetched_at", "_path"]
# After this many micro-batches all rows are written together, so readers open few small files.
COMPACT_AFTER = 50


def version_path(out: str, batch_id: int) -> str:
    return f"{out}/v{batch_id:012d}"


def newest_version(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """The newest committed version written by a batch before ``batch_id``, if any.

    Versions are committed by a marker row written after the version itself, so a
    batch that died half-way is invisible until its replay completes.
    """
    if not table_exists(spark, f"{out}/_versions"):
        return None
    return spark.read.parquet(f"{out}/_versions").where(F.col("b") < batch_id).agg(F.max("b")).first()[0]


def previous_version(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The rows of the newest committed version before ``batch_id``, if any."""
    version = newest_version(spark, out, batch_id)
    return None if version is None else spark.read.parquet(version_path(out, version))


def commit_version(spark: SparkSession, out: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(batch_id).cast("bigint").alias("b")).write.mode("overwrite").parquet(
        f"{out}/_versions/batch={batch_id}")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per match: that of the latest document, ties to the smaller path."""
    order = Window.partitionBy("match_id").orderBy(F.col("_fetched_at").desc(), F.col("_path").asc())
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def written_rows(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id``: the newest version and all changes since.

    A match has a row for each change; ``newest_rows`` picks the valid one.
    """
    version = newest_version(spark, out, batch_id)
    if version is None:
        rows = spark.createDataFrame([], MATCH_DETAIL_SCHEMA).withColumns(
            {"_fetched_at": F.lit(None).cast("timestamp_ntz"), "_path": F.lit(None).cast("string")})
    else:
        rows = spark.read.parquet(version_path(out, version))
    if table_exists(spark, f"{out}/changes"):
        since = (F.col("batch") > F.lit(-1 if version is None else version)) & (F.col("batch") < F.lit(batch_id))
        rows = rows.unionByName(spark.read.parquet(f"{out}/changes").where(since).drop("batch"))
    return rows


def changed_documents(written: DataFrame, docs: DataFrame, run_ts) -> DataFrame:
    """Rows for documents that are new or later than the stored one of their match.

    Of the stored rows, only ids, keys and stamps are read. Known matches keep their key and
    ``created``; new ones get fresh keys.
    """
    batch = newest_rows(match_detail_batch(docs, run_ts, keep=("fetched_at", "path"))
                        .withColumnsRenamed({"fetched_at": "_fetched_at", "path": "_path"}))
    stored = newest_rows(written.select("match_id", "match_details_sk", "created", *STAMP_COLUMNS)).select(
        "match_id", "match_details_sk", F.col("created").alias("_created"),
        F.col("_fetched_at").alias("_stored_at"), F.col("_path").alias("_stored_path"))
    later = (F.col("_fetched_at") > F.col("_stored_at")) | (
        (F.col("_fetched_at") == F.col("_stored_at")) & (F.col("_path") < F.col("_stored_path")))
    changed = (batch.drop("match_details_sk").join(stored, "match_id", "left").where(F.col("_stored_at").isNull() | later)
               .withColumn("created", F.coalesce("_created", F.lit(run_ts).cast("timestamp_ntz"))))
    return assign_surrogate_keys(
        stage(changed.select(*MATCH_DETAIL_SCHEMA.fieldNames(), *STAMP_COLUMNS)), "match_details_sk", ["match_id"],
        base=max_key(written, "match_details_sk"))


def stream_match_details(spark: SparkSession, source: str, registry: DataFrame, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         source_name: str = "matchfeed", file_glob: str | None = None,
                         compact_after: int = COMPACT_AFTER):
    """Start the match-details stream; returns the ``StreamingQuery``.

    The registry is a static lookup of active match ids (a stream-static semi join). A micro-batch
    writes the rows it changes; every ``compact_after`` batches, one also writes the whole table.
    """
    active = (registry.where((F.col("object") == "match") & (F.col("source") == source_name)
                             & (F.col("is_active") == F.lit(True)))
              .select(F.col("id_column_value").alias("entity_id")).distinct())
    docs = (read_bronze_stream(spark, source, max_files_per_trigger, file_glob)
            .where((F.col("status") == 200) & (F.col("entity") == "matches"))
            .transform(with_name_ids).join(active, "entity_id", "left_semi"))
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        newest = latest_per_entity(batch.where(parses_as(F.col("body"), "{"))
                                   .select("entity", "entity_id", "path", "fetched_at", "landed_at", "body"))
        run_ts = batch.agg(F.max("landed_at")).first()[0]
        changed = changed_documents(written_rows(sess, out, batch_id), newest, run_ts)
        changed.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        if (batch_id + 1) % compact_after == 0:
            newest_rows(written_rows(sess, out, batch_id + 1)).write.mode("overwrite").parquet(version_path(out, batch_id))
            commit_version(sess, out, batch_id)

    writer = (docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_match_details(spark: SparkSession, out: str) -> DataFrame:
    """The streamed ``match_details`` table as it stands."""
    return newest_rows(written_rows(spark, out, 2**62)).select(*MATCH_DETAIL_SCHEMA.fieldNames())


def bronze_files(root: str) -> str:
    """The ``snapshots`` table as a stream source, be it one file or a folder of part files."""
    return f"{root}/snapshots.parquet*"


def run_streaming_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``snapshots`` table and return the newest-snapshot table it leaves."""
    ws = new_workspace(spark, "stream_latest")
    run_stream(stream_latest_snapshots(spark, bronze_files(root), f"{ws}/out", f"{ws}/checkpoint"))
    return current_latest(spark, f"{ws}/out")


def run_streaming_match_details(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``snapshots`` table into ``match_details`` and return the final table."""
    ws = new_workspace(spark, "stream_match_details")
    run_stream(stream_match_details(spark, bronze_files(root), read_input(spark, root, "registry"), f"{ws}/out",
                                    f"{ws}/checkpoint"))
    return current_match_details(spark, f"{ws}/out")
