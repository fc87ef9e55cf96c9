"""Splitting source tables into clean and quarantined rows (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffmart.plans import curation, trends
from staffmart.sources.loader import load_model
from staffmart.sources.schema import SCHEMAS
from staffmart.sources.store import TableStore
from tests.builders import d, model


DAY, NOON = d("2024-01-01"), dt.datetime(2024, 1, 5, 12)


def event(key, **other):
    return dict(stage_event_id=key, application_id="a", event_ts=NOON, to_stage="Screen") | other


TABLES = {
    "dim_facility": [("f1", "West", True)] * 3 + [("f2", None, None)] * 2 + [
        ("f3", "East", None), ("f3", None, None), (None, "A"), (None, "B"), (None, "B"), (" ", "A"), ("", "A"),
        ("", "B")],
    "dim_source": [("s",)],
    "dim_campaign": [("c",)],
    "fact_job_board_daily": [(DAY, "s", "c", 1), (DAY, "s", "c", 2), (DAY, "s", None, 1), (None, "s", "c", 1),
                             (DAY, "", "c", 1), (DAY, "s", "UNKNOWN", 1)],
    "fact_application": [("a",), ("b",)],
    "fact_stage_event": [event("e10"), event("e9"), event("e9"), event(None), event("e1", to_stage="Offer"),
                         event("e8", sla_days_target=3), event("e7", application_id="b")],
    "dim_recruiter": [("r1",), ("r2", "x"), ("r2", "y")],
    "fact_candidate": [("c",)],
    "fact_requisition": [("q1", None, None, "r1", d("2024-02-01"), DAY),
                         ("q2", "f", None, " r1", d("2024-02-01"), DAY, None, "Closed"),
                         ("q3", None, None, "r2", d("2024-02-01"), None, None, "Closed"), ("q4", None, None, "r2")],
    "fact_outreach_event": [("o1", "c", "r1", "q4"), ("o2", "", "r9", "q1"), ("o3",)],
}


@pytest.fixture(scope="module")
def curated(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    counts = curation.curate_sources(store, model(spark, **TABLES)).collect()
    return store, {r.table_name: tuple(r)[1:] for r in counts}


def reasons(store, table, *columns):
    return {tuple(r[c] for c in columns): (r.reasons, r.details)
            for r in store.read_current(f"quarantine_{table}").collect()}


def test_keys_conflicts_and_copies(curated):
    store, counts = curated
    assert counts["dim_facility"] == (13, 4, 7, 2)
    assert reasons(store, "dim_facility", "facility_id", "region") == {
        ("f3", "East"): (["conflict"], []), ("f3", None): (["conflict"], []),
        (None, "A"): (["key"], ["facility_id"]), (None, "B"): (["key"], ["facility_id"]),
        (" ", "A"): (["key"], ["facility_id"]),
        ("", "A"): (["key", "conflict"], ["facility_id"]), ("", "B"): (["key", "conflict"], ["facility_id"])}
    clean = store.read_current("clean_dim_facility")
    assert {tuple(r)[:3] for r in clean.collect()} == {("f1", "West", True), ("f2", None, None)}


def test_missing_parts_and_repeats_of_a_combined_key(curated):
    store, counts = curated
    assert counts["fact_job_board_daily"] == (6, 0, 6, 0)
    assert reasons(store, "fact_job_board_daily", "activity_date", "source_id", "campaign_id", "impressions") == {
        (DAY, "s", "c", 1): (["conflict"], []), (DAY, "s", "c", 2): (["conflict"], []),
        (DAY, "s", None, 1): (["key"], ["campaign_id"]), (None, "s", "c", 1): (["key"], ["activity_date"]),
        (DAY, "", "c", 1): (["orphan"], ["source_id"]), (DAY, "s", "UNKNOWN", 1): (["orphan"], ["campaign_id"])}


def test_events_sent_again_keep_the_smallest_id(curated):
    store, counts = curated
    assert counts["fact_stage_event"] == (7, 1, 3, 3)
    assert reasons(store, "fact_stage_event", "stage_event_id") == {
        ("e8",): (["resent"], []), ("e9",): (["resent"], []), (None,): (["key"], ["stage_event_id"])}


def test_dangling_references_and_rules_in_one_row(curated):
    store, counts = curated
    assert reasons(store, "fact_requisition", "req_id") == {
        ("q1",): (["rule"], ["5A.1"]), ("q2",): (["orphan", "rule"], ["facility_id", "recruiter_id", "5A.1"]),
        ("q3",): (["rule"], ["5A.2"])}
    assert reasons(store, "fact_outreach_event", "outreach_id") == {
        ("o2",): (["orphan"], ["candidate_id", "recruiter_id"])}  # q1 is quarantined but there
    assert counts["fact_outreach_event"] == (3, 0, 1, 2)
    dangling = {(r.child, r.column, r.key): r.row_count for r in store.read_current("dangling_references").collect()}
    assert dangling == {
        ("fact_requisition", "facility_id", "f"): 1, ("fact_requisition", "recruiter_id", " r1"): 1,
        ("fact_outreach_event", "candidate_id", ""): 1, ("fact_outreach_event", "recruiter_id", "r9"): 1,
        ("fact_job_board_daily", "source_id", ""): 1, ("fact_job_board_daily", "campaign_id", "UNKNOWN"): 1}


def test_empty_tables_have_readable_parts(curated):
    store, counts = curated
    assert counts["fact_hire_hris"] == (0, 0, 0, 0)
    assert store.read_current("clean_fact_hire_hris").count() == 0
    assert "reasons" in store.read_current("quarantine_fact_hire_hris").columns


def test_every_row_is_accounted_for_and_a_rerun_replaces(spark, data_root, store_root):
    store = TableStore(spark, store_root)
    source = load_model(spark, os.path.join(data_root, "odd"), tables=SCHEMAS)
    first = sorted(map(tuple, curation.curate_sources(store, source).collect()))
    assert len(first) == 13
    for name, rows, repeated, quarantined, clean in first:
        assert rows == repeated + quarantined + clean == source[name].count()
        assert store.read_current(f"quarantine_{name}").count() == quarantined
        assert store.read_current(f"clean_{name}").count() == clean
        assert rows - repeated == source[name].distinct().count()
    before = store.current_path("clean_fact_offer")
    assert sorted(map(tuple, curation.curate_sources(store, source).collect())) == first
    assert store.current_path("clean_fact_offer") != before
    again = {r.table_name: r for r in curation.curate_sources(store, curation.curated_model(store)).collect()}
    assert all(r.repeated_rows == 0 for r in again.values())


def test_curated_figures_stand_beside_delivered_ones(spark, store_root):
    store = TableStore(spark, store_root)
    delivered = model(
        spark, dim_recruiter=[("r",)], dim_source=[("s",)], dim_campaign=[("c",)], fact_outreach_event=[],
        fact_requisition=[("q1", None, None, "r", DAY), ("q1", None, None, "r", DAY), ("q2", None, None, "gone", DAY),
                          ("q3", None, None, "r", d("2024-01-10"), d("2024-02-20"))],
        fact_job_board_daily=[(DAY, "s", "c", 1, 1, 1, 1, Decimal("2.50")), (None, "s", "c", 1, 1, 1, 1, Decimal("4.00"))])
    _, written = curation.curate(store, delivered)
    rows = {(r.month_start_date, r.measure): tuple(r)[2:]
            for r in trends.kpi_differences(delivered, curation.curated_model(store, written)).collect()}
    assert rows[DAY, "open_reqs_month_end"] == (4, 2, -2)
    assert rows[d("2024-02-01"), "avg_time_to_fill_days"] == (41, 41, 0)
    assert rows[DAY, "total_spend_usd"] == (Decimal("2.5"), Decimal("2.5"), 0)
    assert rows[None, "total_spend_usd"] == (4, None, None)
    assert (DAY, "offer_accept_rate") not in rows


def test_only_repeated_rows_are_shuffled_as_a_whole(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "c", 2), ("b", "c", 3), (None, None, None)]
    table = spark.createDataFrame(rows, "k string, v string, n int")
    repeated = spark.createDataFrame(curation.repeated_hashes(table).collect(), "_row bigint")
    assert repeated.count() == 1
    found = curation.different_rows(table, F.broadcast(repeated))
    assert {tuple(r) for r in found.collect()} == {(*r, rows.count(r)) for r in rows} and found.count() == 5
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange" not in plan[:plan.index("LeftAnti")]
    assert [tuple(r) for r in curation.conflicting_keys(table, ["k"]).collect()] == [("b", 2)]
