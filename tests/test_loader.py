"""Typed loading: declared schemas are enforced before any row is read
(all files here are made up for the test)."""

from __future__ import annotations

import os
import tempfile

import pytest

from staffmart.sources.loader import SchemaMismatch, ingest_report, load_model
from staffmart.sources.schema import SCHEMAS, SOURCE_TABLES


def write_tables(spark, folder, override=None):
    for name in SOURCE_TABLES:
        df = spark.createDataFrame([], SCHEMAS[name])
        if override and name in override:
            df = override[name](spark)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_ingest_reports_rows_and_declared_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    write_tables(spark, folder, {"dim_source": lambda s: s.createDataFrame(
        [("S1", "Agency", "External", None), ("S1", "Agency", "External", None)], SCHEMAS["dim_source"])})
    rows = {r.table_name: (r.row_count, r.column_count)
            for r in ingest_report(load_model(spark, folder)).collect()}
    assert len(rows) == 12 and rows["dim_source"] == (2, 4)
    assert rows["fact_stage_event"] == (0, 11)


def test_missing_column_fails_the_job(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    write_tables(spark, folder, {"dim_role": lambda s: s.createDataFrame(
        [("r1", "ICU")], "role_id string, specialty string")})
    with pytest.raises(SchemaMismatch, match="dim_role: missing column is_hard_to_fill"):
        ingest_report(load_model(spark, folder)).collect()


def test_unreadable_type_fails_the_job(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    write_tables(spark, folder, {"fact_offer": lambda s: s.createDataFrame(
        [("o1", "a1", None, None, "Accepted", None, "three")],
        "offer_id string, application_id string, offer_date date, proposed_start_date date, "
        "offer_status string, decline_reason string, time_to_accept_days string")})
    with pytest.raises(SchemaMismatch, match="time_to_accept_days is string"):
        ingest_report(load_model(spark, folder)).collect()


def test_widening_types_are_accepted(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    write_tables(spark, folder, {
        "fact_job_board_daily": lambda s: s.createDataFrame(
            [(None, "S1", "C1", 1, 1, 1, 1, 90)],
            "activity_date date, source_id string, campaign_id string, impressions int, "
            "clicks int, apply_starts int, applications_completed int, spend_usd int"),
        "fact_hire_hris": lambda s: s.createDataFrame(
            [("h1", "a1", None, None, True, 4)],
            "hire_id string, application_id string, start_date date, termination_date date, "
            "early_attrition_90d_flag boolean, performance_rating_6mo int")})
    model = load_model(spark, folder)
    board = model["fact_job_board_daily"]
    assert board.schema["spend_usd"].dataType.simpleString() == "decimal(18,2)"
    assert str(board.collect()[0].spend_usd) == "90.00"
    with pytest.raises(SchemaMismatch, match="performance_rating_6mo is int"):
        model["fact_hire_hris"]


def test_narrow_integers_are_read_as_declared(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    def narrow(s):
        df = s.createDataFrame([("R1", 7)], "recruiter_id string, capacity_target_open_reqs tinyint")
        rest = [f for f in SCHEMAS["dim_recruiter"] if f.name not in df.columns]
        return df.selectExpr("*", *(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in rest))
    write_tables(spark, folder, {"dim_recruiter": narrow})
    rows = load_model(spark, folder)["dim_recruiter"]
    assert rows.first()["capacity_target_open_reqs"] == 7
    assert dict(rows.dtypes)["capacity_target_open_reqs"] == "int"
