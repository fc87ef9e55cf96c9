"""Marts and measures on hand-built tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staffmart.plans import dimensions as dims
from staffmart.plans import marts, measures
from staffmart.plans.refresh import GrainViolation, publish
from staffmart.sources.store import TableStore
from tests.builders import d, model

BACKLOG = [("a", d("2024-01-31"), None), ("b", d("2024-01-10"), d("2024-01-31")),
           ("c", d("2024-01-10"), d("2024-02-01")), ("x", d("2024-03-05"), d("2024-01-20")),
           ("n", None, d("2024-02-02"))]


def reqs(rows):
    return [dict(req_id=r, open_date=o, close_date=c) for r, o, c in rows]


def by_month(df, col):
    return {r.month_start_date: r[col] for r in df.collect()}


def test_month_end_backlog_edges(spark):
    m = model(spark, fact_requisition=reqs(BACKLOG))
    got = by_month(marts.open_reqs_month_end(m), "open_reqs_month_end")
    assert got == {d("2024-01-01"): 2, d("2024-02-01"): 1, d("2024-03-01"): 1}


def test_time_to_fill_includes_negative_durations(spark):
    m = model(spark, fact_requisition=reqs(BACKLOG))
    health = {r.month_start_date: r for r in marts.enterprise_health(m).collect()}
    jan, feb, mar = (health[d(f"2024-0{i}-01")] for i in (1, 2, 3))
    assert (jan.reqs_closed_in_month, jan.avg_time_to_fill_days) == (2, Decimal("-12.00"))
    assert (feb.reqs_closed_in_month, feb.avg_time_to_fill_days) == (1, Decimal("22.00"))
    assert (mar.reqs_closed_in_month, mar.avg_time_to_fill_days) == (0, None)
    assert mar.offer_accept_rate is None and mar.offers_decided_in_month == 0


def test_offer_rates_use_different_denominators(spark):
    apps = [dict(application_id="a1", source_id="S1")]
    offers = [dict(offer_id=str(i), application_id="a1", offer_date=d("2024-01-03"), offer_status=s)
              for i, s in enumerate(["Accepted", "Accepted", "Declined", "Pending"])]
    m = model(spark, fact_application=apps, fact_offer=offers)
    acc = marts.offer_acceptance_monthly(m).collect()[0]
    assert acc.offer_accept_rate == Decimal("0.6667")
    dec = marts.offer_declines_monthly(m).collect()[0]
    assert dec.offer_decline_rate == Decimal("0.2500")


def test_rounding_is_half_up_and_exact(spark):
    offers = [dict(offer_id=str(i), offer_date=d("2024-01-03"),
                   offer_status="Accepted" if i == 0 else "Declined") for i in range(32)]
    acc = marts.offer_acceptance_monthly(model(spark, fact_offer=offers)).collect()[0]
    assert acc.offer_accept_rate == Decimal("0.0313")
    board = [(d("2024-01-01"), "S", "C", 0, 0, 0, 200, Decimal("201.00"))]
    spend = marts.spend_effectiveness(model(spark, fact_job_board_daily=board)).collect()[0]
    assert spend.cost_per_application == Decimal("1.01")


def test_month_edge_timestamp_belongs_to_its_month(spark):
    ev = [dict(event_ts=dt.datetime(2024, 2, 29, 23, 59, 59, 999999), sla_days_target=5,
               days_in_previous_stage=1, sla_met_flag=True)]
    got = marts.sla_compliance_monthly(model(spark, fact_stage_event=ev)).collect()
    assert [(r.month_start_date, r.sla_events_in_month) for r in got] == [(d("2024-02-01"), 1)]


def test_spend_mart_drops_unfunded_outcomes_and_renames_null_ids_after_matching(spark):
    board = [(d("2024-01-10"), "S1", "C1", 1, 1, 1, 1, Decimal("100.00")),
             (d("2024-03-10"), "S2", None, 1, 1, 1, 1, Decimal("50.00"))]
    apps = [dict(application_id="a1", source_id="S1", campaign_id="C1"),
            dict(application_id="a2", source_id="S2", campaign_id=None)]
    hires = [dict(hire_id="h1", application_id="a1", start_date=d("2024-02-02")),
             dict(hire_id="h2", application_id="a2", start_date=d("2024-03-02"))]
    m = model(spark, fact_job_board_daily=board, fact_application=apps, fact_hire_hris=hires)
    rows = {(r.month_start_date, r.source_id, r.campaign_id): r for r in marts.spend_effectiveness(m).collect()}
    jan = rows[(d("2024-01-01"), "S1", "C1")]
    assert jan.total_hires == 0 and jan.cost_per_hire is None
    mar = rows[(d("2024-03-01"), "S2", "UNKNOWN")]
    assert mar.total_hires == 0
    quality = marts.quality_stability(m).collect()
    assert sum(r.hires for r in quality) == 2


def test_total_applications_come_from_the_job_board(spark):
    board = [(d("2024-01-10"), "S", "C", 10, 5, 4, 3, Decimal("90.00"))]
    apps = [dict(application_id=f"a{i}", source_id="S", campaign_id="C", apply_date=d("2024-01-05"))
            for i in range(5)]
    r = marts.spend_effectiveness(model(spark, fact_job_board_daily=board, fact_application=apps)).collect()[0]
    assert (r.total_applications, r.cost_per_application) == (3, Decimal("30.00"))


def test_quality_key_spine_keeps_one_sided_sources(spark):
    apps = [dict(application_id="a1", source_id="S1"), dict(application_id="a2", source_id="S2")]
    m = model(spark, fact_application=apps,
              fact_hire_hris=[dict(hire_id="h", application_id="a1", start_date=d("2024-01-05"))],
              fact_offer=[dict(offer_id="o", application_id="a2", offer_date=d("2024-01-05"),
                               offer_status="Declined")])
    got = {r.source_id: r for r in marts.quality_stability(m).collect()}
    assert set(got) == {"S1", "S2"}
    assert got["S1"].offers == 0 and got["S1"].offer_decline_rate is None
    assert got["S2"].hires == 0 and got["S2"].early_attrition_rate_90d is None


def test_decline_reasons_are_trimmed_and_blank_is_unknown(spark):
    apps = [dict(application_id="a1", source_id=None)]
    offers = [dict(offer_id=str(i), application_id="a1", offer_date=d("2024-01-05"),
                   offer_status="Declined", decline_reason=r) for i, r in enumerate([None, " ", " Pay ", "Pay"])]
    got = {r.decline_reason: r.declined_offers
           for r in marts.offer_decline_reasons(model(spark, fact_application=apps, fact_offer=offers)).collect()}
    assert got == {"UNKNOWN": 2, "Pay": 2}


def test_large_groups_do_not_overflow(spark):
    hires = spark.range(100_000).selectExpr(
        "cast(id as string) as hire_id", "'a1' as application_id", "date'2024-01-10' as start_date",
        "cast(null as date) as termination_date", "id % 3 = 0 as early_attrition_90d_flag",
        "cast(4.5 as decimal(9,4)) as performance_rating_6mo")
    m = model(spark, fact_application=[dict(application_id="a1", source_id="S1")])
    frames = {k: m[k] for k in m}
    frames["fact_hire_hris"] = hires
    from staffmart.sources.loader import model_from_frames
    r = marts.early_attrition_monthly(model_from_frames(spark, frames)).collect()[0]
    assert r.hires == 100_000 and r.early_attrition_rate_90d == Decimal("0.3333")
    assert r.avg_performance_rating_6mo == Decimal("4.5000")


def test_empty_input_gives_empty_marts(spark):
    m = model(spark)
    assert marts.enterprise_health(m).count() == 0
    assert marts.spend_effectiveness(m).count() == 0
    assert marts.reporting_months(m).count() == 0


def test_staffing_ages_and_threshold(spark):
    m = model(spark, fact_requisition=[dict(req_id="a", open_date=d("2024-01-30")),
                                       dict(req_id="b", open_date=d("2024-01-31")),
                                       dict(req_id="c", open_date=d("2024-01-02"),
                                            close_date=d("2024-03-31"))])
    region, spec = dims.dim_region(m), dims.dim_specialty(m)
    risk = {r.month_start_date: r for r in marts.staffing_risk(m, region, spec).collect()}
    mar = risk[d("2024-03-01")]
    assert (mar.open_reqs, mar.max_age_days, mar.reqs_over_threshold) == (2, 61, 1)
    assert mar.avg_age_days == Decimal("60.50")
    assert mar.region_name == "Unknown" and mar.specialty_name == "Unknown"


def test_capacity_gap_and_flag(spark):
    recs = [dict(recruiter_id=f"r{i}", capacity_target_open_reqs=2) for i in range(3)]
    loads = {"r0": 3, "r1": 2, "r2": 0}
    rq = [dict(req_id=f"{rid}-{k}", recruiter_id=rid, open_date=d("2024-01-05"))
          for rid, n in loads.items() for k in range(n)]
    m = model(spark, dim_recruiter=recs, fact_requisition=rq)
    rec = dims.dim_recruiter(m, dims.dim_region(m))
    cap = {r.recruiter_id: r for r in marts.recruiter_capacity(m, rec).collect()}
    assert [(cap[r].capacity_gap, cap[r].is_over_capacity) for r in ("r0", "r1", "r2")] == [
        (1, True), (0, False), (-2, False)]
    assert cap["Unknown"].capacity_gap is None and cap["Unknown"].is_over_capacity is False


def test_period_change_needs_the_exact_earlier_month(spark):
    board = [(d("2024-01-10"), "S", "C", 1, 1, 1, 1, Decimal("10.00")),
             (d("2024-03-10"), "S", "C", 1, 1, 1, 1, Decimal("30.00"))]
    spend = marts.spend_effectiveness(model(spark, fact_job_board_daily=board))
    mar = [r for r in measures.spend_period_change(spend).collect() if r.month_start_date == d("2024-03-01")][0]
    assert mar.prior_month_spend is None and mar.mom_change is None
    roll = {r.month_start_date: r for r in measures.spend_rolling_average(spend).collect()}
    assert (roll[d("2024-03-01")].months_in_window, roll[d("2024-03-01")].rolling_3m_avg_spend) == (
        2, Decimal("20.00"))


def test_competition_rank_and_pareto(spark):
    reasons = spark.createDataFrame(
        [(d("2024-01-01"), "S", r, n) for r, n in [("a", 5), ("b", 5), ("c", 2), ("d", 1)]],
        "month_start_date date, source_id string, decline_reason string, declined_offers bigint")
    ranks = {r.decline_reason: r.reason_rank for r in measures.decline_reason_ranking(reasons).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_publish_refuses_a_bad_grain_and_keeps_the_previous_version(spark, store_root):
    store = TableStore(spark, store_root)
    good = spark.createDataFrame([(d("2024-01-01"), "S")], "month_start_date date, source_id string")
    publish(store, {"fact_quality_stability": good})
    bad = good.unionByName(good)
    with pytest.raises(GrainViolation, match="fact_quality_stability"):
        publish(store, {"fact_quality_stability": bad})
    assert store.read_current("fact_quality_stability").count() == 1
    again = publish(store, {"fact_quality_stability": good})
    assert again[0].row_count == 1 and store.history().count() == 2


def test_approximate_quantiles_stay_within_the_rank_bound(spark):
    import math
    rows = [dict(req_id=str(i), open_date=d("2024-01-01"),
                 close_date=d("2024-01-01") + dt.timedelta(days=(i * 37) % 101 - 10)) for i in range(250)]
    m = model(spark, fact_requisition=rows)
    got = measures.approx_time_to_fill_quantiles(m).collect()
    durations = {}
    for r in rows:
        key = r["close_date"].replace(day=1)
        durations.setdefault(key, []).append((r["close_date"] - r["open_date"]).days)
    assert {g.month_start_date for g in got} == set(durations)
    for g in got:
        values = sorted(durations[g.month_start_date])
        n = len(values)
        assert g.reqs_closed == n
        for q, v in ((0.5, g.p50_days), (0.9, g.p90_days)):
            r = math.ceil(q * n)
            allowed = max(1, math.floor(0.01 * n))
            ok = {values[i - 1] for i in range(max(1, r - allowed), min(n, r + allowed) + 1)}
            assert v in ok


def test_spend_mart_options_keep_unfunded_hires_and_match_missing_ids(spark):
    board = [(d("2024-01-10"), "S1", "C1", 1, 1, 1, 1, Decimal("100.00")),
             (d("2024-03-10"), "S2", None, 1, 1, 1, 1, Decimal("50.00"))]
    apps = [dict(application_id="a1", source_id="S1", campaign_id="C1"),
            dict(application_id="a2", source_id="S2", campaign_id=None)]
    hires = [dict(hire_id="h1", application_id="a1", start_date=d("2024-02-02")),
             dict(hire_id="h2", application_id="a2", start_date=d("2024-03-02"))]
    m = model(spark, fact_job_board_daily=board, fact_application=apps, fact_hire_hris=hires)

    def rows(df):
        return {(r.month_start_date, r.source_id, r.campaign_id): r for r in df.collect()}

    kept = rows(marts.spend_effectiveness(m, keep_unfunded=True))
    feb = kept[(d("2024-02-01"), "S1", "C1")]
    assert (feb.total_hires, feb.total_spend_usd, feb.cost_per_hire) == (1, None, None)
    assert sum(r.total_spend_usd or 0 for r in kept.values()) == Decimal("150.00")
    matched = rows(marts.spend_effectiveness(m, match_unknown=True))
    mar = matched[(d("2024-03-01"), "S2", "UNKNOWN")]
    assert (mar.total_hires, mar.cost_per_hire) == (1, Decimal("50.00"))


def test_channel_mix_by_paid_flag(spark):
    sources = spark.createDataFrame([("S1", "Job Board", "Online", True), ("S2", "Referral", "Internal", False)],
                                    "source_id string, source_type string, channel string, is_paid boolean")
    quality = spark.createDataFrame([(d("2024-01-01"), "S1", True, 3), (d("2024-01-01"), "S2", False, 1)],
                                    "month_start_date date, source_id string, is_paid boolean, hires bigint")
    spend = spark.createDataFrame([(d("2024-01-01"), "S1", Decimal("30.00"))],
                                  "month_start_date date, source_id string, total_spend_usd decimal(18,2)")
    got = {r.is_paid: r for r in measures.channel_mix(quality, spend, sources, by="is_paid").collect()}
    assert (got[True].hires, got[True].hire_share, got[True].cost_per_hire) == (3, Decimal("0.7500"), Decimal("10.00"))
    assert (got[False].total_spend_usd, got[False].cost_per_hire) == (None, None)


def test_staffing_risk_matches_a_brute_force_expansion(spark):
    import calendar
    import random
    rnd = random.Random(7)
    start = d("2023-01-01")
    facilities = [dict(facility_id=f"f{i}", region=rnd.choice(["West", "East", None]),
                       is_rural=rnd.choice([True, False, None])) for i in range(4)]
    roles = [dict(role_id=f"r{i}", specialty=rnd.choice(["ICU", "ER"]),
                  is_hard_to_fill=rnd.choice([True, None])) for i in range(3)]
    reqs = []
    for i in range(300):
        o = start + dt.timedelta(days=rnd.randrange(0, 500))
        c = rnd.choice([None, o + dt.timedelta(days=rnd.randrange(-40, 400))])
        reqs.append(dict(req_id=str(i), facility_id=rnd.choice(["f0", "f1", "f2", "f3", "zz", None]),
                         role_id=rnd.choice(["r0", "r1", "r2", None]),
                         open_date=rnd.choice([o, o, o, None]), close_date=c))
    m = model(spark, dim_facility=facilities, dim_role=roles, fact_requisition=reqs)
    region, spec = dims.dim_region(m), dims.dim_specialty(m)
    keyed = {r.req_id: r for r in dims.conformed_requisitions(m, region, spec).collect()}
    dates = [x for r in reqs for x in (r["open_date"], r["close_date"]) if x]
    last = max(dates).replace(day=1)
    want = {}
    for r in reqs:
        o, c = r["open_date"], r["close_date"]
        if o is None:
            continue
        k = keyed[r["req_id"]]
        month = o.replace(day=1)
        while month <= last:
            end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
            if c is not None and c <= end:
                break
            age = (end - o).days
            cell = want.setdefault((month, k.region_key, k.specialty_key), [0, 0, 0, 0, 0, 0])
            cell[0] += 1
            cell[1] += age
            cell[2] = max(cell[2], age)
            cell[3] += age > 60
            cell[4] += k.is_rural
            cell[5] += k.is_hard_to_fill
            month = (end + dt.timedelta(days=1))
    got = {(r.month_start_date, r.region_key, r.specialty_key):
           [r.open_reqs, r.avg_age_days, r.max_age_days, r.reqs_over_threshold, r.rural_open_reqs,
            r.hard_to_fill_open_reqs]
           for r in marts.staffing_risk(m, region, spec).collect()}
    assert set(got) == set(want)
    for key, (n, total, mx, over, rural, hard) in want.items():
        g = got[key]
        assert g[0] == n and g[2] == mx and g[3:] == [over, rural, hard]
        assert abs(g[1] - Decimal(total) / n) <= Decimal("0.005")


def test_explicit_reporting_period_keeps_earlier_backlog(spark):
    m = model(spark, fact_requisition=reqs(BACKLOG) + [
        dict(req_id="typo", open_date=d("2024-01-15"), close_date=d("2090-01-01"))])
    period = (d("2024-02-01"), d("2024-03-31"))
    health = by_month(marts.enterprise_health(m, period), "open_reqs_month_end")
    assert health == {d("2024-02-01"): 2, d("2024-03-01"): 2}
    region, spec = dims.dim_region(m), dims.dim_specialty(m)
    risk = {r.month_start_date: r.open_reqs for r in marts.staffing_risk(m, region, spec, period=period).collect()}
    assert risk == health
    rec = dims.dim_recruiter(m, region)
    cap = by_month(marts.recruiter_capacity(m, rec, period), "open_reqs_month_end")
    assert cap == health


def test_undated_spend_and_colliding_ids_are_held_back_from_the_spend_mart(spark, store_root):
    from staffmart.operators.quality import grain_violations
    board = [(d("2024-01-10"), "S1", None, 1, 1, 1, 1, Decimal("10.00")),
             (d("2024-01-12"), "S1", "UNKNOWN", 1, 1, 1, 1, Decimal("20.00")),
             (None, "S2", "C2", 1, 1, 1, 1, Decimal("5.00")),
             (d("2024-02-01"), "S3", "C3", 1, 1, 1, 1, Decimal("7.00"))]
    spend = marts.spend_effectiveness(model(spark, fact_job_board_daily=board))
    keys = ("month_start_date", "source_id", "campaign_id")
    bad = {(r.month_start_date, r.source_id, r.campaign_id): (r.row_count, r.is_duplicate, r.has_null_key)
           for r in grain_violations(spend, keys, ("month_start_date",)).collect()}
    assert bad == {(d("2024-01-01"), "S1", "UNKNOWN"): (2, True, False),
                   (None, "S2", "C2"): (1, False, True)}
    store = TableStore(spark, store_root)
    publish(store, {"fact_spend_effectiveness": spend})
    assert [r.source_id for r in store.read_current("fact_spend_effectiveness").collect()] == ["S3"]
    rejected = store.read_current("fact_spend_effectiveness_rejected").collect()
    assert sorted((r.source_id, r.total_spend_usd) for r in rejected) == [
        ("S1", Decimal("10.00")), ("S1", Decimal("20.00")), ("S2", Decimal("5.00"))]
