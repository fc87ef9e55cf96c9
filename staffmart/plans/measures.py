"""Dashboard measures computed from the marts, plus drill-downs that need
row-level data (exact and approximate medians, SLA by stage, activity).

Rates are always recomputed from summed counts, never averaged from monthly
rates.  Most inputs here are marts - one row per month and key - so their
size follows the calendar and the key vocabularies, not the fact tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.functions import count_where, exact_ratio, mean_of, month_start, pct, quarter_start
from staffmart.operators.periods import period_change, rolling_mean
from staffmart.operators.quality import union_all
from staffmart.operators.ranking import competition_rank, running_total
from staffmart.plans import marts

DEFAULT_AS_OF = _dt.date(2026, 3, 1)


def as_date(value: _dt.date | str) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def _date(value: _dt.date | str) -> Column:
    return F.lit(as_date(value))


def _durations(model: Mapping[str, DataFrame]) -> DataFrame:
    reqs = model["fact_requisition"]
    return (reqs.where(F.col("open_date").isNotNull() & F.col("close_date").isNotNull())
            .select(month_start("close_date").alias("month_start_date"),
                    F.datediff("close_date", "open_date").alias("duration")))


def median_time_to_fill(model: Mapping[str, DataFrame]) -> DataFrame:
    """Exact interpolated median of days to fill per close month.

    ``median`` keeps a value-to-frequency map per group and merges partial
    maps, so memory follows the number of distinct durations, not rows.
    """
    return _durations(model).groupBy("month_start_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("reqs_closed"),
        F.median("duration").cast("decimal(10,2)").alias("median_time_to_fill_days"))


def approx_time_to_fill_quantiles(model: Mapping[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days to fill per close month from a
    mergeable quantile sketch; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (_durations(model).groupBy("month_start_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reqs_closed"), q.alias("_q"))
            .select("month_start_date", "reqs_closed", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def _monthly_costs(spend: DataFrame) -> DataFrame:
    """Spend and hires of each month that has a cost per hire."""
    monthly = spend.groupBy("month_start_date").agg(
        F.sum("total_spend_usd").cast("decimal(18,2)").alias("total_spend_usd"),
        F.sum("total_hires").cast("bigint").alias("total_hires"))
    return (monthly.where((F.col("total_hires") > 0) & F.col("total_spend_usd").isNotNull())
            .withColumn("cost_per_hire", exact_ratio("total_spend_usd", "total_hires", 2, numerator_scale=2,
                                                     precision=18)))


def latest_cost_per_hire(spend: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Spend and hires of the latest month up to ``as_of`` that has a cost per hire."""
    return (_monthly_costs(spend).where(F.col("month_start_date") <= _date(as_of))
            .orderBy(F.col("month_start_date").desc()).limit(1))


def _is_agency() -> Column:
    return F.coalesce(F.col("source_type") == F.lit("Agency"), F.lit(False))


def agency_reliance(quality: DataFrame) -> DataFrame:
    return (quality.groupBy("month_start_date")
            .agg(F.sum("hires").cast("bigint").alias("hires"),
                 F.sum(F.when(_is_agency(), F.col("hires")).otherwise(0)).cast("bigint")
                 .alias("agency_hires"))
            .withColumn("agency_reliance_rate", exact_ratio("agency_hires", "hires", 4)))


def headline_figures(health: DataFrame, medians: DataFrame, spend: DataFrame, hires: DataFrame,
                     months: Sequence[_dt.date]) -> DataFrame:
    """Headline figures for each of a few reporting months, one row per month.

    Every input is reduced to one row per month (and kind of source) once; these
    few rows then count for each reporting month that they belong to.  The
    figures are stacked and reduced by one aggregation, so a figure that has no
    value stays NULL and no join is needed.
    """
    month = F.col("month_start_date")
    wanted = F.array(*[F.lit(m) for m in months])
    figures = {"open_reqs": "bigint", "median_time_to_fill_days": "decimal(10,2)",
               "offer_accept_rate": "decimal(10,4)", "sla_compliance_rate": "decimal(10,4)",
               "cost_per_hire": "decimal(18,2)", "agency_reliance_rate": "decimal(10,4)",
               "non_paid_hire_share": "decimal(10,4)"}

    def part(df: DataFrame, **cols: Column | str) -> DataFrame:
        return df.select("as_of_month", *[
            (F.lit(None) if name not in cols else F.col(cols[name]) if isinstance(cols[name], str) else cols[name])
            .cast(kind).alias(name) for name, kind in figures.items()])

    def up_to_each(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of_month", F.explode(F.filter(wanted, lambda m: m >= month)))

    def of_each(df: DataFrame) -> DataFrame:
        return df.where(month.isin(*months)).withColumnRenamed("month_start_date", "as_of_month")

    def hires_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    by_kind = hires.groupBy("month_start_date", "source_type", "is_paid").agg(F.sum("hires").alias("_n"))
    parts = [
        part(health.sparkSession.range(1).select(F.explode(wanted).alias("as_of_month"))),
        part(of_each(health), open_reqs="open_reqs_month_end", offer_accept_rate="offer_accept_rate",
             sla_compliance_rate="sla_compliance_rate"),
        part(of_each(medians), median_time_to_fill_days="median_time_to_fill_days"),
        part(up_to_each(_monthly_costs(spend)).groupBy("as_of_month")
             .agg(F.max_by("cost_per_hire", "month_start_date").alias("_cost")), cost_per_hire="_cost"),
        part(up_to_each(by_kind).groupBy("as_of_month")
             .agg(F.sum("_n").alias("_h"), hires_where(_is_agency()).alias("_a"), hires_where(~F.col("is_paid")).alias("_u")),
             agency_reliance_rate=exact_ratio("_a", "_h", 4), non_paid_hire_share=exact_ratio("_u", "_h", 4)),
    ]
    return union_all(parts).groupBy("as_of_month").agg(*[F.max(name).alias(name) for name in figures])


def executive_snapshot(health: DataFrame, medians: DataFrame, spend: DataFrame,
                       hires: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row of headline figures for the month ``as_of``."""
    return headline_figures(health, medians, spend, hires, [as_date(as_of)]).drop("non_paid_hire_share")


def channel_mix(quality: DataFrame, spend: DataFrame, sources: DataFrame,
                by: str = "source_type") -> DataFrame:
    """Hires, hire share, spend and cost per hire by a source attribute
    (``source_type``, ``channel``, ``is_paid`` or ``source_id``), unpaid
    sources included; a NULL attribute (unknown source) forms its own row."""
    hires = quality.select(by, F.col("hires").alias("_h"),
                           F.lit(None).cast("decimal(18,2)").alias("_s"))
    keyed = spend if by == "source_id" else spend.join(sources.select("source_id", by),
                                                      "source_id", "left")
    spent = keyed.select(by, F.lit(None).cast("bigint").alias("_h"),
                         F.col("total_spend_usd").alias("_s"))
    by_value = hires.unionByName(spent).groupBy(by).agg(
        F.coalesce(F.sum("_h"), F.lit(0)).cast("bigint").alias("hires"),
        F.sum("_s").cast("decimal(18,2)").alias("total_spend_usd"))
    total = quality.agg(F.sum("hires")).scalar()
    return by_value.select(
        by, "hires", exact_ratio("hires", total, 4).alias("hire_share"),
        "total_spend_usd",
        exact_ratio("total_spend_usd", "hires", 2, numerator_scale=2, precision=18)
        .alias("cost_per_hire"))


def stability_by_segment(quality: DataFrame, segment: str = "is_paid") -> DataFrame:
    """Hire volume, early-attrition rate and decline rate per segment value."""
    return (quality.groupBy(segment)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("hires", "early_attrition_hires_90d", "offers", "declined_offers")])
            .select(segment, "hires", "early_attrition_hires_90d",
                    exact_ratio("early_attrition_hires_90d", "hires", 4).alias("early_attrition_rate_90d"),
                    "offers", "declined_offers",
                    exact_ratio("declined_offers", "offers", 4).alias("offer_decline_rate")))


def decline_reason_ranking(reasons: DataFrame) -> DataFrame:
    by_reason = reasons.groupBy("decline_reason").agg(
        F.sum("declined_offers").cast("bigint").alias("declined_offers"))
    total = reasons.agg(F.sum("declined_offers")).scalar()
    ranked = competition_rank(by_reason, "declined_offers", "reason_rank")
    return ranked.select("decline_reason", "declined_offers",
                         exact_ratio("declined_offers", total, 4).alias("decline_share"),
                         "reason_rank")


def risk_heatmap(risk: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Specialty-by-region backlog cells of one month with specialty totals and ranks."""
    cells = risk.where(F.col("month_start_date") == _date(as_of)).select(
        "specialty_key", "specialty_name", "region_key", "region_name", "open_reqs",
        "reqs_over_threshold")
    totals = cells.groupBy("specialty_key").agg(
        F.sum("open_reqs").cast("bigint").alias("specialty_total"))
    ranked = competition_rank(totals, "specialty_total", "specialty_rank")
    return cells.join(ranked, "specialty_key", "left").select(
        "specialty_key", "specialty_name", "region_key", "region_name", "open_reqs",
        "reqs_over_threshold", "specialty_total", "specialty_rank")


def rural_comparison(risk: DataFrame) -> DataFrame:
    return (risk.groupBy("month_start_date")
            .agg(F.sum("rural_open_reqs").cast("bigint").alias("rural_open_reqs"),
                 F.sum("non_rural_open_reqs").cast("bigint").alias("non_rural_open_reqs"))
            .withColumn("rural_share",
                        exact_ratio("rural_open_reqs",
                                    F.col("rural_open_reqs") + F.col("non_rural_open_reqs"), 4)))


def over_capacity_summary(capacity: DataFrame) -> DataFrame:
    return (capacity.groupBy("month_start_date")
            .agg(count_where(F.col("capacity_target_open_reqs").isNotNull())
                 .alias("recruiters_with_target"),
                 count_where(F.col("is_over_capacity")).alias("over_capacity_recruiters"))
            .withColumn("pct_over_capacity",
                        pct("over_capacity_recruiters", "recruiters_with_target")))


def workload_pareto(capacity: DataFrame, recruiters: DataFrame,
                    as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recruiters of one month ranked by load with the cumulative share of
    open requisitions (Unknown excluded, idle recruiters included)."""
    known = recruiters.where(~F.col("is_unknown")).select("recruiter_key")
    rows = (capacity.where(F.col("month_start_date") == _date(as_of))
            .join(known, "recruiter_key", "left_semi")
            .select("recruiter_key", "recruiter_id", "open_reqs_month_end"))
    ranked = running_total(rows, [F.col("open_reqs_month_end").desc(), F.col("recruiter_key")],
                           "open_reqs_month_end", "load_rank", "cumulative_open_reqs", "_total")
    return ranked.select("recruiter_key", "recruiter_id", "open_reqs_month_end", "load_rank",
                         "cumulative_open_reqs",
                         exact_ratio("cumulative_open_reqs", "_total", 4).alias("cumulative_share"))


def spend_by_source(spend: DataFrame) -> DataFrame:
    """Monthly spend per source over all campaigns (NULL if all NULL)."""
    return spend.groupBy("month_start_date", "source_id").agg(
        F.sum("total_spend_usd").cast("decimal(18,2)").alias("total_spend_usd"))


def spend_period_change(spend: DataFrame) -> DataFrame:
    base = spend_by_source(spend)
    out = period_change(base, "total_spend_usd", by=["source_id"],
                        periods=((1, "prior_month_spend", "mom_change"),
                                 (12, "prior_year_spend", "yoy_change")))
    money = "decimal(18,2)"
    return out.select("month_start_date", "source_id", "total_spend_usd",
                      F.col("prior_month_spend").cast(money), F.col("mom_change").cast(money),
                      F.col("prior_year_spend").cast(money), F.col("yoy_change").cast(money))


def spend_rolling_average(spend: DataFrame, months: int = 3) -> DataFrame:
    base = spend_by_source(spend)
    return rolling_mean(base, "total_spend_usd", months, ["source_id"], 2, "months_in_window",
                        "rolling_3m_avg_spend", measure_scale=2).select(
        "month_start_date", "source_id", "total_spend_usd", "months_in_window",
        "rolling_3m_avg_spend")


def quarterly_rollup(health: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Quarter figures: flows summed, backlog at the quarter's latest month,
    mean time-to-fill from the quarter's closures, rates recomputed."""
    q = quarter_start("month_start_date").alias("quarter_start_date")
    flows = health.groupBy(q).agg(
        F.max_by("open_reqs_month_end", "month_start_date").cast("bigint").alias("open_reqs_quarter_end"),
        F.sum("reqs_closed_in_month").cast("bigint").alias("reqs_closed"),
        F.sum("offers_decided_in_month").cast("bigint").alias("offers_decided"),
        F.sum("offers_accepted_in_month").cast("bigint").alias("offers_accepted"),
        F.sum("sla_events_in_month").cast("bigint").alias("sla_events"),
        F.sum("sla_met_in_month").cast("bigint").alias("sla_met"))
    fill = (marts.time_to_fill_parts(model).groupBy(q)
            .agg(F.sum("closed").alias("_closed"), F.sum("total_days").alias("_days")))
    return (flows.join(fill, "quarter_start_date", "left")
            .select("quarter_start_date", "open_reqs_quarter_end", "reqs_closed",
                    mean_of("_days", "_closed", 2).alias("avg_time_to_fill_days"),
                    "offers_decided", "offers_accepted",
                    exact_ratio("offers_accepted", "offers_decided", 4).alias("offer_accept_rate"),
                    "sla_events", "sla_met",
                    exact_ratio("sla_met", "sla_events", 4).alias("sla_compliance_rate")))


def sla_compliance_by_stage(model: Mapping[str, DataFrame]) -> DataFrame:
    return marts.sla_parts(model, by=("to_stage",)).select(
        "month_start_date", "to_stage", F.col("events").alias("sla_events"),
        F.col("met").alias("sla_met"), exact_ratio("met", "events", 4).alias("sla_compliance_rate"))


def _closures_by_reference(model: Mapping[str, DataFrame]) -> DataFrame:
    """Closed requisitions collapsed per facility, role and close month, with
    their count and total days open - the input of the per-key time-to-fill
    drill-downs, so skewed references reach the lookups as single rows."""
    reqs = model["fact_requisition"]
    return (reqs.where(F.col("open_date").isNotNull() & F.col("close_date").isNotNull())
            .groupBy("facility_id", "role_id", month_start("close_date").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.datediff("close_date", "open_date")).alias("days")))


def _time_to_fill_by(model: Mapping[str, DataFrame], regions: DataFrame, specialties: DataFrame,
                     key: str, names: DataFrame) -> DataFrame:
    from staffmart.plans.dimensions import conformed_requisitions
    conformed = conformed_requisitions(model, regions, specialties,
                                       reqs=_closures_by_reference(model))
    name = [c for c in names.columns if c != key][0]
    return (conformed.groupBy("month_start_date", key)
            .agg(F.sum("n").cast("bigint").alias("reqs_closed"), F.sum("days").alias("_days"))
            .join(names, key, "left")
            .select("month_start_date", key, name, "reqs_closed",
                    mean_of("_days", "reqs_closed", 2).alias("avg_time_to_fill_days")))


def time_to_fill_by_specialty(model: Mapping[str, DataFrame], regions: DataFrame,
                              specialties: DataFrame) -> DataFrame:
    """Closures and mean days to fill per close month and conformed specialty."""
    return _time_to_fill_by(model, regions, specialties, "specialty_key",
                            specialties.select("specialty_key", "specialty_name"))


def stage_activity_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Events and distinct applications touched per month and event type.

    The distinct count is exact; Spark plans it as a second aggregation keyed
    by the application id, so a dominant event type is spread over many tasks.
    """
    return model["fact_stage_event"].groupBy(
        month_start("event_ts").alias("month_start_date"), "event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.count_distinct("application_id").cast("bigint").alias("distinct_applications"))


# --- spot checks and reconciliations ------------------------------------------------------------

def health_recent_months(health: DataFrame, top: int = 20) -> DataFrame:
    return health.orderBy(F.col("month_start_date").desc()).limit(top)


def spend_spot_check(spend: DataFrame, top: int = 25) -> DataFrame:
    rest = [F.col(c).asc_nulls_first() for c in marts.SPEND_COLUMNS[3:] if c != "total_spend_usd"]
    return spend.orderBy(F.col("month_start_date").desc_nulls_last(),
                         F.col("total_spend_usd").desc_nulls_last(),
                         F.col("source_id").asc_nulls_first(), F.col("campaign_id").asc_nulls_first(),
                         *rest).limit(top)


def quality_spot_check(quality: DataFrame, top: int = 25) -> DataFrame:
    return quality.orderBy(F.col("month_start_date").desc(), F.col("hires").desc(),
                           F.col("offers").desc(),
                           *[F.col(c).asc_nulls_first() for c in
                             ("source_id", "source_type", "channel", "is_paid")],
                           *[F.col(c).asc_nulls_first() for c in marts.QUALITY_COLUMNS[5:]]
                           ).limit(top)


def reasons_spot_check(reasons: DataFrame, top: int = 25) -> DataFrame:
    return reasons.orderBy(F.col("month_start_date").desc(), F.col("declined_offers").desc(),
                           "source_id", "decline_reason").limit(top)


def capacity_latest_top(capacity: DataFrame, top: int = 25) -> DataFrame:
    latest = capacity.agg(F.max("month_start_date")).scalar()
    return (capacity.where(F.col("month_start_date") == latest)
            .orderBy(F.col("open_reqs_month_end").desc(), F.col("recruiter_key")).limit(top))


def backlog_reconciliation(health: DataFrame, risk: DataFrame, capacity: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    r = risk.groupBy("month_start_date").agg(F.sum("open_reqs").alias("risk_open_reqs"))
    c = capacity.groupBy("month_start_date").agg(
        F.sum("open_reqs_month_end").alias("capacity_open_reqs"))
    return (health.select("month_start_date", F.col("open_reqs_month_end").alias("health_open_reqs"))
            .join(r, "month_start_date", "left").join(c, "month_start_date", "left")
            .select("month_start_date", "health_open_reqs",
                    F.coalesce("risk_open_reqs", zero).cast("bigint").alias("risk_open_reqs"),
                    F.coalesce("capacity_open_reqs", zero).cast("bigint").alias("capacity_open_reqs"))
            .withColumn("is_consistent",
                        (F.col("health_open_reqs") == F.col("risk_open_reqs"))
                        & (F.col("health_open_reqs") == F.col("capacity_open_reqs"))))


def decline_reconciliation(quality: DataFrame, reasons: DataFrame) -> DataFrame:
    keys = ["month_start_date", "source_id"]
    q = (quality.groupBy(*keys).agg(F.sum("declined_offers").alias("_q"))
         .where(F.col("_q") > 0))
    r = reasons.groupBy(*keys).agg(F.sum("declined_offers").alias("_r"))
    zero = F.lit(0).cast("bigint")
    q_all = quality.groupBy(*keys).agg(F.sum("declined_offers").alias("_qa"))
    keyset = union_all([q.select(*keys), r.select(*keys)]).distinct()
    return (keyset.join(q_all, keys, "left").join(r, keys, "left")
            .select(*keys, F.coalesce("_qa", zero).cast("bigint").alias("quality_declined"),
                    F.coalesce("_r", zero).cast("bigint").alias("reasons_declined"))
            .withColumn("is_consistent", F.col("quality_declined") == F.col("reasons_declined")))


def stage_dwell_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Pipeline bottlenecks: per event month and stage left, how many moves
    recorded their days in that stage, the mean days, and how many of the
    moves with a target exceeded it."""
    events = model["fact_stage_event"].where(F.col("days_in_previous_stage").isNotNull())
    days = F.col("days_in_previous_stage")
    targeted = F.col("sla_days_target").isNotNull()
    return (events.groupBy(month_start("event_ts").alias("month_start_date"), "from_stage")
            .agg(F.count(F.lit(1)).cast("bigint").alias("moves"),
                 F.sum(days).cast("bigint").alias("_days"),
                 F.max(days).cast("int").alias("max_days_in_stage"),
                 count_where(targeted).alias("moves_with_target"),
                 count_where(targeted & (days > F.col("sla_days_target"))).alias("moves_over_target"))
            .select("month_start_date", "from_stage", "moves",
                    mean_of("_days", "moves", 2).alias("avg_days_in_stage"), "max_days_in_stage",
                    "moves_with_target", "moves_over_target",
                    exact_ratio("moves_over_target", "moves_with_target", 4).alias("over_target_rate")))


def time_to_fill_by_region(model: Mapping[str, DataFrame], regions: DataFrame,
                           specialties: DataFrame) -> DataFrame:
    """Closures and mean days to fill per close month and conformed region."""
    return _time_to_fill_by(model, regions, specialties, "region_key",
                            regions.select("region_key", "region_name"))


def sla_compliance_by_recruiter(model: Mapping[str, DataFrame], recruiters: DataFrame) -> DataFrame:
    """Monthly SLA compliance per conformed recruiter (trusting the flag).

    Events are first reduced per (trimmed recruiter id, month) - the central
    desk's share of events becomes one row per month and task - and only those
    rows meet the recruiter members; unmatched or blank ids go to Unknown.
    """
    from staffmart.functions import trimmed
    from staffmart.operators.conform import unknown_key
    from staffmart.plans.dimensions import recruiter_member_by_id
    per_id = (marts.sla_events(model)
              .groupBy(trimmed("recruiter_id").alias("_rid"),
                       month_start("event_ts").alias("month_start_date"))
              .agg(F.count(F.lit(1)).alias("_events"), count_where(F.col("sla_met_flag")).alias("_met")))
    members = recruiter_member_by_id(recruiters).withColumnRenamed("recruiter_id", "_rid")
    keyed = per_id.join(members, "_rid", "left").withColumn(
        "recruiter_key", F.coalesce("recruiter_key", unknown_key(recruiters, "recruiter_key")))
    ids = recruiters.select("recruiter_key", "recruiter_id")
    return (keyed.groupBy("month_start_date", "recruiter_key")
            .agg(F.sum("_events").cast("bigint").alias("sla_events"),
                 F.sum("_met").cast("bigint").alias("sla_met"))
            .join(ids, "recruiter_key", "left")
            .select("month_start_date", "recruiter_key", "recruiter_id", "sla_events", "sla_met",
                    exact_ratio("sla_met", "sla_events", 4).alias("sla_compliance_rate")))
