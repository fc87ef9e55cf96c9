"""Histories of applications, open requisitions and retention of hires (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staffmart.plans import dimensions as dims
from staffmart.plans import lifecycle
from tests.builders import d, model


def moved(app, day, source, target):
    return dict(application_id=app, event_ts=day and dt.datetime.fromisoformat(day), from_stage=source, to_stage=target)


@pytest.fixture(scope="module")
def recruiting(spark):
    m = model(
        spark, dim_recruiter=[("p", "Ann"), ("q", "Bo")], dim_facility=[("f", "West")], dim_role=[("r", "ICU")],
        fact_requisition=[
            ("R1", "f", "r", "q", d("2026-01-30"), None, d("2026-03-01"), "Closed"),
            ("R1", "f", "r", "q", d("2026-01-30"), None, d("2026-03-01"), "Closed"),
            ("R1", None, "r", "p", d("2026-01-29"), d("2026-04-01")), ("R2", "f", "r", "p", d("2026-03-31"), d("2026-03-31")),
            ("R3", "x", None, None, d("2026-03-31")), ("R4", "f", "r", "p", d("2026-04-01")), (None, "f", "r", "p", d("2026-01-01"))],
        fact_application=[
            ("a", "c", "R1", "s", None, d("2026-02-01")), ("a", "c", "R1", "s", None, d("2026-02-01")),
            ("a", "c", "R1", "t", None, d("2026-02-03")), ("b", None, "R1", None, None, None),
            ("late", None, "R1", None, None, d("2026-04-01")), ("gone", None, "R3"), (None, None, "R3"), ("n", None, None)],
        fact_stage_event=[
            moved("a", "2026-02-02T10:00", None, "Applied"), moved("a", "2026-03-01T10:00", "Screen", "Offer"),
            moved("a", "2026-03-01T10:00", "Applied", "Screen"), moved("a", "2026-03-05T10:00", "Screen", "Screen"),
            moved("a", None, "Screen", "Hired"), moved("a", "2026-04-01T00:00", "Screen", "Hired"),
            moved("gone", "2026-03-31T23:59:59", "Offer", "Rejected"), moved(None, "2026-03-02T10:00", None, "Offer")],
        fact_offer=[dict(application_id="a", offer_date=x and d(x), offer_status=s)
                    for x, s in [("2026-01-31", "accepted"), (None, "Accepted"), ("2026-02-20", "Declined")]],
        fact_hire_hris=[("h", "a", None, None, None), ("i", "b", d("2026-03-01"), None, True)])
    region = dims.dim_region(m)
    return m, region, dims.dim_specialty(m), dims.dim_recruiter(m, region)


def test_each_different_application_has_one_history(recruiting):
    rows = {(r.application_id, r.source_id): r for r in lifecycle.application_lifecycle(*recruiting).collect()}
    assert len(rows) == 6
    a = rows["a", "s"]
    assert (a.region_key, a.specialty_key, a.recruiter_key) == (1, 1, 1)  # the lowest of both rows of R1
    assert (a.current_stage, a.last_move_ts) == ("Hired", dt.datetime(2026, 4, 1))
    assert (a.offer_accepted, a.days_to_offer, a.is_hired, a.start_date, a.left_early) == (True, -1, True, None, False)
    assert rows["a", "t"].days_to_offer == -3
    b = rows["b", None]
    assert (b.current_stage, b.offer_accepted, b.is_hired, b.left_early, b.days_to_start) == (None, False, True, True, None)
    assert (rows["n", None].region_key, rows["n", None].recruiter_key) == (2, 3)


def test_worklist_has_open_requisitions_and_their_live_applications(recruiting):
    rows = {(r.req_id, r.open_date): r for r in lifecycle.requisition_worklist(*recruiting).collect()}
    assert set(rows) == {("R1", d("2026-01-30")), ("R1", d("2026-01-29")), ("R3", d("2026-03-31")), (None, d("2026-01-01"))}
    first, older = rows["R1", d("2026-01-30")], rows["R1", d("2026-01-29")]
    assert (first.age_days, first.is_over_threshold, first.days_to_target_start) == (60, False, -30)
    assert (older.age_days, older.is_over_threshold, older.days_to_target_start) == (61, True, None)
    assert (first.live_applications, first.last_activity_ts) == (2, dt.datetime(2026, 3, 5, 10))
    empty = rows["R3", d("2026-03-31")]
    assert (empty.live_applications, empty.last_activity_ts) == (0, dt.datetime(2026, 3, 31, 23, 59, 59))
    assert rows[None, d("2026-01-01")].live_applications == 0


def test_retention_observes_passed_checkpoints_only(spark):
    hires = [("1", "a", d("2025-11-30"), d("2026-02-28")), ("2", "a", d("2025-11-30"), d("2026-03-01")),
             ("3", "a", d("2025-11-01"), d("2025-10-01")), ("4", "b", d("2026-01-01")), ("5", "zz", d("2020-01-01"))]
    m = model(spark, fact_hire_hris=hires, fact_application=[("a",), ("a",), ("b", None, None, "s")])
    assert [tuple(r) for r in lifecycle.hire_retention(m).collect()] == [
        (d("2025-11-01"), "UNKNOWN", 3, 6, 2, Decimal("0.3333"))]
