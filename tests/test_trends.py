"""Trends, findings, funnel and outreach on hand-built tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staffmart.plans import dimensions as dims
from staffmart.plans import funnel, marts, outreach, trends
from tests.builders import d, model


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_backlog_trend_shows_a_backlog_that_falls_to_zero(spark):
    m = model(spark, fact_requisition=[
        dict(req_id="a", open_date=d("2023-01-10"), close_date=d("2023-02-10")),
        dict(req_id="b", open_date=d("2024-02-10"))])
    risk = marts.staffing_risk(m, dims.dim_region(m), dims.dim_specialty(m))
    got = {r.month_start_date: tuple(r)[5:] for r in trends.backlog_trend(risk, marts.activity_bounds(m)).collect()}
    assert got == {d("2023-01-01"): (1, None, None, None, None),
                   d("2023-02-01"): (0, 1, -1, None, None),
                   d("2024-01-01"): (0, 0, 0, 1, -1),
                   d("2024-02-01"): (1, 0, 1, 0, 1)}


def test_workload_trend_keeps_members_with_the_same_id_apart(spark):
    m = model(spark, dim_recruiter=[dict(recruiter_id="r", recruiter_name=n) for n in "xy"],
              fact_requisition=[dict(req_id="a", recruiter_id="r", open_date=d("2024-01-10"), close_date=d("2024-02-10"))])
    capacity = marts.recruiter_capacity(m, dims.dim_recruiter(m))
    got = {(r.month_start_date.month, r.recruiter_key): tuple(r)[3:]
           for r in trends.recruiter_workload_trend(capacity).collect()}
    assert got == {(1, 1): (1, None, None), (2, 1): (0, 1, -1), (1, 2): (0, None, None), (2, 2): (0, 0, 0),
                   (1, 3): (0, None, None), (2, 3): (0, 0, 0)}


def test_campaign_costs_to_date_leave_out_undated_spend(spark):
    board = [(d("2024-01-10"), "S1", "C", 1, 1, 1, 2, Decimal("100.00")),
             (None, "S1", "C", 1, 1, 1, 1, Decimal("7.00"))]
    m = model(spark, fact_job_board_daily=board,
              fact_application=[dict(application_id="a", source_id="S2", campaign_id="C")],
              fact_hire_hris=[dict(hire_id=str(i), application_id="a", start_date=d("2024-03-05")) for i in range(3)])
    got = {r.month_start_date: tuple(r)[2:] for r in trends.campaign_performance(m).collect()}
    assert got == {None: (Decimal("7.00"), 1, 0, 0, Decimal("7.00"), None, None),
                   d("2024-01-01"): (Decimal("100.00"), 2, 0, 0, Decimal("50.00"), None, None),
                   d("2024-03-01"): (None, None, 0, 3, None, None, Decimal("33.33"))}


def test_insights_compare_with_the_year_before(spark):
    month, before = d("2024-03-01"), d("2023-03-01")
    health = spark.createDataFrame([(month, 8, None, None), (before, 10, None, None)],
                                   "month_start_date date, open_reqs_month_end bigint, "
                                   "offer_accept_rate decimal(10,4), sla_compliance_rate decimal(10,4)")
    medians = spark.createDataFrame([(month, Decimal("5.50"))], "month_start_date date, median_time_to_fill_days decimal(10,2)")
    spend = spark.createDataFrame([(before, Decimal("30.00"), 3)],
                                  "month_start_date date, total_spend_usd decimal(18,2), total_hires bigint")
    quality = spark.createDataFrame([(before, "Agency", True, 1), (before, "Referral", False, 1), (month, "Referral", False, 2)],
                                    "month_start_date date, source_type string, is_paid boolean, hires bigint")
    risk = spark.createDataFrame([(month, 1, "ICU", 4, 3), (month, 2, "ER", 4, 1), (before, 1, "ICU", 2, 1)],
                                 "month_start_date date, specialty_key bigint, specialty_name string, "
                                 "open_reqs bigint, reqs_over_threshold bigint")
    got = {r.finding: (r.specialty_name, r.current_value, r.earlier_value, r.direction)
           for r in trends.insights_summary(health, medians, spend, quality, risk, month).collect()}
    assert got == {
        "open_reqs": (None, 8, 10, "down"), "median_time_to_fill_days": (None, Decimal("5.5"), None, None),
        "cost_per_hire": (None, 10, 10, "flat"), "agency_reliance_rate": (None, Decimal("0.25"), Decimal("0.5"), "down"),
        "non_paid_hire_share": (None, Decimal("0.75"), Decimal("0.5"), "up"),
        "specialty_over_threshold_rate": ("ICU", Decimal("0.75"), Decimal("0.5"), "up")}


def test_funnel_counts_each_application_once(spark):
    apps = [dict(application_id=a, apply_date=d("2024-01-05")) for a in ("a", "a", "b", "c")]
    events = [dict(application_id=a, to_stage=s) for a, s in [("a", "Offer"), ("a", "Offer"), ("b", None), ("c", "Screen")]]
    got = {r.stage: (r.source_id, r.cohort_applications, r.applications_reached, r.reach_rate)
           for r in funnel.application_funnel(model(spark, fact_application=apps, fact_stage_event=events)).collect()}
    assert got == {s: ("UNKNOWN", 3, 1, Decimal("0.3333")) for s in ("Offer", "Screen")}


def test_sequence_breaks_accept_any_of_two_moves_at_the_same_time(spark):
    rows = [("2024-01-01", None, "A"), ("2024-01-02", "A", "B"), ("2024-01-02", "A", "C"), ("2024-01-03", "B", "B"),
            ("2024-01-04", "C", "D"), ("2024-01-05", "C", "E"), ("2024-01-06", None, "F")]
    events = [dict(application_id="a", event_ts=ts(t), from_stage=f, to_stage=s) for t, f, s in rows]
    got = {(r.from_stage, r.to_stage): r.out_of_sequence_events
           for r in funnel.stage_sequence_breaks(model(spark, fact_stage_event=events)).collect()}
    assert {k for k, n in got.items() if n} == {("C", "E"), (None, "F")} and len(got) == 7


def test_outreach_conversion_ignores_repeats_and_earlier_applications(spark):
    contacts = [("p", "r", "2024-01-31T10:00"), ("p", "r", "2024-02-02T10:00"), ("q", "r", "2024-01-05T10:00"), (" ", "r", "2024-01-05T10:00"),
                ("s", "r", "2024-01-05T10:00")]
    apps = [("p", "r", "2024-01-31"), ("p", "r", "2024-01-31"), ("q", "r", "2024-01-04"), ("q", "r", "2024-01-09")]
    m = model(spark, fact_outreach_event=[dict(candidate_id=c, req_id=r, outreach_ts=ts(t)) for c, r, t in contacts],
              fact_application=[dict(candidate_id=c, req_id=r, apply_date=d(t)) for c, r, t in apps])
    assert [tuple(r) for r in outreach.outreach_conversion_monthly(m).collect()] == [
        (d("2024-01-01"), 3, 1, 1, Decimal("0.5000"))]


def test_empty_outreach_has_an_empty_profile(spark):
    row = outreach.profile_outreach(model(spark, fact_outreach_event=[])).collect()[0]
    assert tuple(row) == (0, None, None) + (0,) * 8
