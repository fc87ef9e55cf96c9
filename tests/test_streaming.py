"""Streaming roll-ups resume from their checkpoint and end equal to the batch
result, late rows included (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile
from decimal import Decimal

from staffmart.plans import marts
from staffmart.sources.schema import SCHEMAS
from staffmart.streaming import (
    StreamPaths,
    duplicate_events_stream,
    sla_compliance_stream,
    spend_monthly_stream,
)
from tests.builders import d, model


def event(i, ts, met=True, app="a1"):
    return (f"e{i}", app, "r1", ts, "Applied", "Screen", "advanced", "recruiter", 5, 3, met)


def land(spark, folder, name, rows, table):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_sla_stream_resumes_and_counts_late_rows_in_their_month(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    first = [event(1, dt.datetime(2024, 1, 5)), event(2, dt.datetime(2024, 2, 5), met=False)]
    late = [event(3, dt.datetime(2024, 1, 20)), event(4, dt.datetime(2024, 2, 6)),
            event(4, dt.datetime(2024, 2, 6))]
    paths = StreamPaths.for_job(spark, "sla", landing, root=root)
    land(spark, landing, "batch1", first, "fact_stage_event")
    partial = {r.month_start_date: r.sla_events_in_month
               for r in sla_compliance_stream(spark, f"{landing}/*", paths).collect()}
    assert partial == {d("2024-01-01"): 1, d("2024-02-01"): 1}
    land(spark, landing, "batch2", late, "fact_stage_event")
    resumed = sla_compliance_stream(spark, f"{landing}/*", paths)
    batch = marts.sla_compliance_monthly(model(spark, fact_stage_event=first + late))
    def key(r):
        return r.month_start_date
    assert sorted(resumed.collect(), key=key) == sorted(batch.collect(), key=key)
    again = sla_compliance_stream(spark, f"{landing}/*", paths)
    assert sorted(again.collect(), key=key) == sorted(batch.collect(), key=key)


def test_duplicate_stream_joins_copies_arriving_later(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    paths = StreamPaths.for_job(spark, "dups", landing, root=root)
    ts = dt.datetime(2024, 1, 5, 10)
    land(spark, landing, "b1", [event(1, ts), event(2, dt.datetime(2024, 1, 6))], "fact_stage_event")
    assert duplicate_events_stream(spark, f"{landing}/*", paths).count() == 0
    copy = event(9, ts)
    nulls = (None, None, None, None, None, None, None, None, None, None, None)
    land(spark, landing, "b2", [copy, nulls, nulls], "fact_stage_event")
    got = {(r.application_id, r.event_ts): r.dup_count
           for r in duplicate_events_stream(spark, f"{landing}/*", paths).collect()}
    assert got == {("a1", ts): 2, (None, None): 2}


def test_spend_stream_equals_batch_totals(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    paths = StreamPaths.for_job(spark, "spend", landing, root=root)
    rows1 = [(d("2024-01-02"), "S", "C", 1, 1, 1, 1, Decimal("1.50")), (None, None, None, None, None, None, None, None)]
    rows2 = [(d("2024-01-03"), "S", "C", 2, 2, 2, 2, Decimal("2.25"))]
    land(spark, landing, "b1", rows1, "fact_job_board_daily")
    spend_monthly_stream(spark, f"{landing}/*", paths)
    land(spark, landing, "b2", rows2, "fact_job_board_daily")
    got = spend_monthly_stream(spark, f"{landing}/*", paths)
    want = marts.spend_monthly(model(spark, fact_job_board_daily=rows1 + rows2))
    def norm(df):
        return sorted((tuple(r) for r in df.collect()), key=str)
    assert norm(got) == norm(want)


def test_compaction_keeps_results_and_prunes_old_batches(spark):
    from staffmart.streaming import compact
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    paths = StreamPaths.for_job(spark, "sla-compact", landing, root=root)
    first = [event(1, dt.datetime(2024, 1, 5)), event(2, dt.datetime(2024, 2, 5), met=False)]
    late = [event(3, dt.datetime(2024, 1, 20)), event(4, dt.datetime(2024, 3, 6))]
    keys, values = ["month_start_date"], ["sla_events_in_month", "sla_met_in_month"]
    schema = "month_start_date date, sla_events_in_month bigint, sla_met_in_month bigint"
    land(spark, landing, "batch1", first, "fact_stage_event")
    sla_compliance_stream(spark, f"{landing}/*", paths)
    compact(spark, paths, keys, values, schema)
    land(spark, landing, "batch2", late, "fact_stage_event")
    resumed = sla_compliance_stream(spark, f"{landing}/*", paths)
    compact(spark, paths, keys, values, schema)
    again = sla_compliance_stream(spark, f"{landing}/*", paths)
    batch = marts.sla_compliance_monthly(model(spark, fact_stage_event=first + late))

    def rows(df):
        return sorted(df.collect(), key=lambda r: r.month_start_date)
    assert rows(resumed) == rows(batch) == rows(again)
    snapshots = spark.read.parquet(paths.snapshots)
    assert sorted({r.upto for r in snapshots.select("upto").collect()}) == [0, 1]


def test_streaming_jobs_read_a_file_and_a_folder_of_part_files(spark):
    from staffmart.plans import jobs
    rows = [event(i, dt.datetime(2024, 1 + i % 3, 5)) for i in range(9)]
    daily = [(d(f"2024-0{1 + i % 3}-02"), "S", "C", 1, 1, 1, 1, Decimal("1.50")) for i in range(9)]
    for parts in (1, 3):
        folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
        for name, content in (("fact_stage_event", rows), ("fact_job_board_daily", daily)):
            table = spark.createDataFrame(content, SCHEMAS[name]).repartition(parts)
            table.write.parquet(f"{folder}/{name}.parquet" if parts > 1 else f"{folder}/_{name}")
            if parts == 1:
                part, = glob.glob(f"{folder}/_{name}/*.parquet")
                shutil.copy(part, f"{folder}/{name}.parquet")
        sla = jobs.streaming_sla_compliance(spark, folder).collect()
        assert [r.sla_events_in_month for r in sla] == [3, 3, 3]
        spend = jobs.streaming_spend_monthly(spark, folder).collect()
        assert [r.total_spend_usd for r in spend] == [Decimal("4.50")] * 3
        assert jobs.streaming_duplicate_stage_events(spark, folder).count() == 3


def test_duplicates_resume_from_a_snapshot_with_state_on_disk(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    paths = StreamPaths.for_job(spark, "dups-compact", landing, root=root)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    first, other = event(1, dt.datetime(2024, 1, 5)), event(2, dt.datetime(2024, 1, 6))
    found = []
    for batch, rows in enumerate(([first, first, other], [other, first], [event(3, dt.datetime(2024, 1, 7))])):
        land(spark, landing, f"b{batch}", rows, "fact_stage_event")
        result = duplicate_events_stream(spark, f"{landing}/*", paths, compact_every=1)
        found.append(sorted(r.dup_count for r in result.collect()))
    assert found == [[2], [2, 3], [2, 3]]
    assert {r.upto for r in spark.read.parquet(paths.snapshots).select("upto").collect()} >= {0, 1}
    assert glob.glob(f"{paths.checkpoint}/state/**/*.zip", recursive=True)  # written by RocksDB only
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
