"""Reports on single months equal the same months of the whole marts (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffmart.plans import dimensions as dims
from staffmart.plans import marts
from tests.builders import d, model

DATES = ["2023-11-30", "2023-12-01", "2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01",
         "2024-04-30", None]
MONTHS = [d("2024-01-01"), d("2024-02-01"), d("2024-04-01"), d("2031-01-01")]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_chosen_months_equal_the_whole_marts(spark):
    reqs = [dict(req_id=f"{a}{b}", facility_id=f, role_id=r, recruiter_id=who,
                 open_date=a and d(a), close_date=b and d(b))
            for i, a in enumerate(DATES) for j, b in enumerate(DATES)
            for f, r, who in [(("f1", "f2", None)[i % 3], ("r1", None)[j % 2], ("p", " p", "q", None, "")[(i + j) % 5])]]
    m = model(spark, fact_requisition=reqs, dim_facility=[("f1", "West", True), ("f2", "East", None)],
              dim_role=[("r1", "ICU", True)], dim_recruiter=[("p", "Ann", None, None, "West", None, 5), ("q",), ("idle",)],
              fact_offer=[dict(offer_date=d(x), offer_status=s) for x in DATES[:-1] for s in ("Accepted", "Declined", "x")],
              fact_stage_event=[dict(event_ts=x, sla_days_target=1, days_in_previous_stage=1, sla_met_flag=x.day > 9)
                                for x in (dt.datetime(2024, 1, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 1),
                                          dt.datetime(2024, 1, 1))])
    region, specialty = dims.dim_region(m), dims.dim_specialty(m)
    chosen = F.col("month_start_date").isin(MONTHS)

    risk = marts.staffing_risk_in(m, region, specialty, MONTHS)
    assert rows(risk) == rows(marts.staffing_risk(m, region, specialty).where(chosen)) != []
    recruiters = dims.dim_recruiter(m, region)
    loads = marts.in_calendar(m, marts.recruiter_capacity_in(m, recruiters, [F.lit(x) for x in MONTHS]))
    assert rows(loads) == rows(marts.recruiter_capacity(m, recruiters).where(chosen)) != []
    health = marts.health_in(m, MONTHS)
    assert rows(health) == rows(marts.enterprise_health(m).where(chosen), *health.columns) != []
