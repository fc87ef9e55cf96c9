"""Incremental monthly roll-ups with Structured Streaming.

Rows are read with the file stream source in arrival (file) order.  Each job
keeps a stateful aggregation keyed by month (and source and campaign, or the
event content) and emits, per micro-batch, the groups whose totals changed
(``update`` mode).  ``foreachBatch`` appends those rows, tagged with the batch
id, to an append-only update log; the current result is the newest row of
every group.

Why this is exactly-once without deleting anything: a micro-batch's input is
fixed by the checkpoint's offset log before it runs, so a batch that is
replayed after a failure emits the same rows under the same batch id, and
"newest row per group" ignores such repeats.  A restart from the same
checkpoint resumes with the stored state, so late rows (no watermark: every
month stays open) are added to their own month and nothing is counted twice.

The update log is partitioned by batch id.  ``compact`` writes the current
state as a snapshot tagged with the newest batch id; reads then take that
snapshot plus only the later batches, so read cost stays bounded as the log
grows, and still nothing is deleted.

State size: the SLA and spend roll-ups keep one state row per month and key,
which grows with the calendar, not with the data.  Duplicate detection keeps
one state row per distinct event content, so it starts with the RocksDB state
store, which holds the state on disk and saves its changes to the checkpoint,
and it compacts its log by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmart.functions import count_where, exact_ratio, month_start
from staffmart.sources.schema import SCHEMAS, STAGE_EVENT_CONTENT
from staffmart.sources.store import store_root

ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its update log."""

    checkpoint: str
    updates: str
    snapshots: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str, root: str | None = None):
        """Paths under the store root, keyed by job and input location, so the
        same input always resumes the same checkpoint."""
        digest = hashlib.sha1(source.encode()).hexdigest()[:16]
        base = f"{(root or store_root(spark)).rstrip('/')}/streams/{job}/{digest}"
        return cls(checkpoint=f"{base}/_checkpoint", updates=f"{base}/updates",
                   snapshots=f"{base}/snapshots")


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_trigger: int = 100) -> DataFrame:
    """Stream the files of a source table in arrival order with its declared schema.

    Each micro-batch takes at most ``files_per_trigger`` new files, oldest
    first, which bounds the batch size when a large backlog has landed.

    ``path`` is a landing folder, optionally followed by ``::<glob>`` to pick
    the table's files from a shared folder (for example
    ``/landing::fact_stage_event*.parquet``).
    """
    folder, _, pattern = path.partition("::")
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("maxFilesPerTrigger", files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _append_updates(updates_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").partitionBy("batch_id").parquet(updates_path)
    return sink


def run_update_stream(aggregated: DataFrame, paths: StreamPaths, name: str,
                      keep: F.Column | None = None, on_disk: bool = False) -> None:
    """Run a stateful aggregation until all available input is consumed.

    ``keep`` filters the changed groups before they reach the log.  ``on_disk``
    keeps the state of a new stream in RocksDB; a stream that has started goes
    on with the kind of state that its checkpoint names.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(keep) if keep is not None else batch
        _append_updates(paths.updates)(rows, batch_id)

    conf = aggregated.sparkSession.conf
    before = conf.get(_PROVIDER)
    if on_disk:
        conf.set(_PROVIDER, ON_DISK)
    try:
        query = (aggregated.writeStream.outputMode("update").queryName(name)
                 .option("checkpointLocation", paths.checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(_PROVIDER, before)


def _read(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_state(spark: SparkSession, updates_path: str, keys: Sequence[str],
                  values: Sequence[str], schema: str,
                  snapshots_path: str | None = None) -> DataFrame:
    """Newest row per group (empty with ``schema`` when there is none).

    Reads the newest snapshot, if any, plus only the update batches written
    after it; the log is partitioned by batch id, so older batches are pruned
    rather than scanned.
    """
    log = _read(spark, updates_path)
    snapshots = _read(spark, snapshots_path)
    if snapshots is not None:
        upto = snapshots.agg(F.max("upto")).first()[0]
        snap = (snapshots.where(F.col("upto") == upto)
                .select(*keys, *values, F.col("upto").cast("bigint").alias("batch_id")))
        if log is not None:
            log = (log.where(F.col("batch_id") > upto)
                   .select(*keys, *values, F.col("batch_id").cast("bigint"))
                   .unionByName(snap))
        else:
            log = snap
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, paths: StreamPaths, keys: Sequence[str],
            values: Sequence[str], schema: str) -> None:
    """Write the current state as a snapshot tagged with the newest batch id.

    Nothing is deleted: later reads start from the newest snapshot and prune
    every batch it already covers.  Writing the same snapshot twice is
    harmless, as both copies hold identical rows.
    """
    log = _read(spark, paths.updates)
    if log is None:
        return
    upto = log.agg(F.max("batch_id")).first()[0]
    state = current_state(spark, paths.updates, keys, values, schema, paths.snapshots)
    (state.withColumn("upto", F.lit(upto).cast("bigint"))
     .write.mode("append").partitionBy("upto").parquet(paths.snapshots))


def compact_if_due(spark: SparkSession, paths: StreamPaths, keys: Sequence[str], values: Sequence[str],
                   schema: str, every: int) -> None:
    """Write a snapshot once ``every`` batches with changes have come after the last one.

    Both numbers come from folder names, without reading any row.
    """
    log, snapshots = _read(spark, paths.updates), _read(spark, paths.snapshots)
    if log is None:
        return
    if snapshots is not None:
        log = log.where(F.col("batch_id") > snapshots.agg(F.max("upto")).first()[0])
    if log.select("batch_id").distinct().count() >= every:
        compact(spark, paths, keys, values, schema)


def sla_compliance_stream(spark: SparkSession, events_path: str,
                          paths: StreamPaths) -> DataFrame:
    """Monthly SLA compliance maintained as stage events arrive."""
    events = read_stream(spark, events_path, "fact_stage_event")
    measurable = events.where(F.col("event_ts").isNotNull() & F.col("sla_days_target").isNotNull()
                              & F.col("days_in_previous_stage").isNotNull()
                              & F.col("sla_met_flag").isNotNull())
    agg = measurable.groupBy(month_start("event_ts").alias("month_start_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sla_events_in_month"),
        count_where(F.col("sla_met_flag")).alias("sla_met_in_month"))
    run_update_stream(agg, paths, "sla_compliance_stream")
    state = current_state(spark, paths.updates, ["month_start_date"],
                          ["sla_events_in_month", "sla_met_in_month"],
                          "month_start_date date, sla_events_in_month bigint, "
                          "sla_met_in_month bigint", paths.snapshots)
    return state.withColumn("sla_compliance_rate",
                            exact_ratio("sla_met_in_month", "sla_events_in_month", 4))


SPEND_TOTALS = ("total_impressions", "total_clicks", "total_apply_starts", "total_applications",
                "total_spend_usd")


def spend_monthly_stream(spark: SparkSession, daily_path: str, paths: StreamPaths) -> DataFrame:
    """Monthly job-board totals per source and campaign maintained as rows arrive."""
    daily = read_stream(spark, daily_path, "fact_job_board_daily")
    agg = daily.groupBy(month_start("activity_date").alias("month_start_date"),
                        "source_id", "campaign_id").agg(
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("apply_starts").cast("bigint").alias("total_apply_starts"),
        F.sum("applications_completed").cast("bigint").alias("total_applications"),
        F.sum("spend_usd").cast("decimal(18,2)").alias("total_spend_usd"))
    run_update_stream(agg, paths, "spend_monthly_stream")
    return current_state(spark, paths.updates, ["month_start_date", "source_id", "campaign_id"],
                         list(SPEND_TOTALS),
                         "month_start_date date, source_id string, campaign_id string, "
                         "total_impressions bigint, total_clicks bigint, "
                         "total_apply_starts bigint, total_applications bigint, "
                         "total_spend_usd decimal(18,2)", paths.snapshots)


DUPLICATES_SCHEMA = ("application_id string, event_ts timestamp_ntz, from_stage string, to_stage string, "
                     "event_type string, actor_type string, recruiter_id string, dup_count bigint")


def duplicate_events_stream(spark: SparkSession, events_path: str, paths: StreamPaths,
                            compact_every: int = 20) -> DataFrame:
    """Groups of stage events with the same business content, kept current as
    events arrive; a copy arriving long after its original still joins it.

    The state, one row per distinct event, lies on disk.  The log of updates is
    compacted after every ``compact_every`` batches.
    """
    events = read_stream(spark, events_path, "fact_stage_event")
    agg = events.groupBy(*STAGE_EVENT_CONTENT).agg(
        F.count(F.lit(1)).cast("bigint").alias("dup_count"))
    run_update_stream(agg, paths, "duplicate_events_stream", keep=F.col("dup_count") > 1, on_disk=True)
    groups = (list(STAGE_EVENT_CONTENT), ["dup_count"], DUPLICATES_SCHEMA)
    compact_if_due(spark, paths, *groups, every=compact_every)
    return current_state(spark, paths.updates, *groups, paths.snapshots)
