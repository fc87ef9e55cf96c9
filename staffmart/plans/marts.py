"""Monthly KPI marts of the recruiting model and the measures they are built from.

Every measure reduces fact rows to month keys with a grouped aggregation
(map-side partial aggregation, then a shuffle of one row per key and task)
before it meets the calendar or another measure; no fact row is ever joined
to a range of months.

Attribution joins (offers and hires to their application's source and
campaign) count outcomes per ``application_id`` and month first.  Each pair of
matching rows still counts - repeated applications multiply outcomes - but an
application row meets at most one row per month, whatever the outcome's number.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmart.functions import clean, count_where, exact_ratio, mean_of, month_start, trimmed
from staffmart.operators.calendar import (
    date_bounds,
    dense_grid,
    duration_by_month,
    month_spine,
    months_between_bounds,
    open_at_month_end,
    open_at_month_end_by,
    open_in,
    open_months,
)
from staffmart.operators.conform import unknown_key
from staffmart.plans.dimensions import conformed_requisitions, recruiter_member_by_id

DECIDED = ("Accepted", "Declined")
UNKNOWN = "UNKNOWN"


# --- calendar -------------------------------------------------------------------------------

Period = tuple[_dt.date | None, _dt.date | None]


def activity_bounds(model: Mapping[str, DataFrame], period: Period | None = None) -> DataFrame:
    """Earliest and latest activity date: requisition open and close dates,
    offer dates and stage-event dates.

    ``period`` optionally fixes the first and/or last date of the reporting
    calendar instead (for example to stop a far-future typo from stretching
    every month-end series); month-end counts still include everything that
    opened before the first month.
    """
    reqs = model["fact_requisition"]
    bounds = date_bounds([(reqs, "open_date"), (reqs, "close_date"),
                          (model["fact_offer"], "offer_date"),
                          (model["fact_stage_event"], "event_ts")])
    if period is None:
        return bounds
    first, last = period
    return bounds.select(
        (F.lit(first) if first else F.col("min_date")).cast("date").alias("min_date"),
        (F.lit(last) if last else F.col("max_date")).cast("date").alias("max_date"))


def reporting_months(model: Mapping[str, DataFrame], period: Period | None = None) -> DataFrame:
    return month_spine(activity_bounds(model, period))


# --- enterprise health measures ---------------------------------------------------------------

def open_reqs_month_end(model: Mapping[str, DataFrame], period: Period | None = None) -> DataFrame:
    return open_at_month_end(model["fact_requisition"], "open_date", "close_date",
                             reporting_months(model, period))


def time_to_fill_parts(model: Mapping[str, DataFrame]) -> DataFrame:
    """Per close month: closed requisitions and their total days open."""
    return duration_by_month(model["fact_requisition"], "open_date", "close_date")


def time_to_fill_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return time_to_fill_parts(model).select(
        "month_start_date", F.col("closed").alias("reqs_closed_in_month"),
        mean_of("total_days", "closed", 2).alias("avg_time_to_fill_days"))


def offer_decision_parts(model: Mapping[str, DataFrame]) -> DataFrame:
    offers = model["fact_offer"].where(
        F.col("offer_date").isNotNull() & F.col("offer_status").isin(*DECIDED))
    return offers.groupBy(month_start("offer_date").alias("month_start_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("decided"),
        count_where(F.col("offer_status") == "Accepted").alias("accepted"))


def offer_acceptance_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return offer_decision_parts(model).select(
        "month_start_date", F.col("decided").alias("offers_decided_in_month"),
        F.col("accepted").alias("offers_accepted_in_month"),
        exact_ratio("accepted", "decided", 4).alias("offer_accept_rate"))


def sla_events(model: Mapping[str, DataFrame]) -> DataFrame:
    """Dated stage events that carry all three SLA fields (the flag is trusted)."""
    return model["fact_stage_event"].where(
        F.col("event_ts").isNotNull() & F.col("sla_days_target").isNotNull() & F.col("days_in_previous_stage").isNotNull()
        & F.col("sla_met_flag").isNotNull())


def sla_parts(model: Mapping[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    return sla_events(model).groupBy(month_start("event_ts").alias("month_start_date"), *by).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        count_where(F.col("sla_met_flag")).alias("met"))


def sla_compliance_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return sla_parts(model).select(
        "month_start_date", F.col("events").alias("sla_events_in_month"),
        F.col("met").alias("sla_met_in_month"),
        exact_ratio("met", "events", 4).alias("sla_compliance_rate"))


HEALTH_COLUMNS = ("month_start_date", "open_reqs_month_end", "reqs_closed_in_month",
                  "avg_time_to_fill_days", "offers_decided_in_month", "offers_accepted_in_month",
                  "offer_accept_rate", "sla_events_in_month", "sla_met_in_month",
                  "sla_compliance_rate")


def enterprise_health(model: Mapping[str, DataFrame], period: Period | None = None) -> DataFrame:
    """Month-end backlog, closures and time-to-fill, offer acceptance and SLA
    compliance on the dense reporting calendar; empty months give 0 counts
    and NULL averages and rates."""
    zero = F.lit(0).cast("bigint")
    return (open_reqs_month_end(model, period)
            .join(time_to_fill_parts(model), "month_start_date", "left")
            .join(offer_decision_parts(model), "month_start_date", "left")
            .join(sla_parts(model), "month_start_date", "left")
            .select("month_start_date", "open_reqs_month_end",
                    F.coalesce("closed", zero).alias("reqs_closed_in_month"),
                    mean_of("total_days", "closed", 2).alias("avg_time_to_fill_days"),
                    F.coalesce("decided", zero).alias("offers_decided_in_month"),
                    F.coalesce("accepted", zero).alias("offers_accepted_in_month"),
                    exact_ratio("accepted", "decided", 4).alias("offer_accept_rate"),
                    F.coalesce("events", zero).alias("sla_events_in_month"),
                    F.coalesce("met", zero).alias("sla_met_in_month"),
                    exact_ratio("met", "events", 4).alias("sla_compliance_rate")))


def in_calendar(model: Mapping[str, DataFrame], rows: DataFrame) -> DataFrame:
    """The rows whose month lies in the reporting calendar."""
    first, last = months_between_bounds(activity_bounds(model))
    return rows.where(F.col("month_start_date").between(first, last))


def health_in(model: Mapping[str, DataFrame], months: Sequence[_dt.date]) -> DataFrame:
    """Backlog, offer acceptance and SLA compliance of a few months, as in ``enterprise_health``.

    Offers and stage events of other months are skipped in the scan.
    """
    def in_months(column: str) -> Column:
        return reduce(lambda a, b: a | b, (
            (F.col(column) >= F.lit(m)) & (F.col(column) < F.lit(_next_month(m))) for m in months))

    zero = F.lit(0).cast("bigint")
    spine = in_calendar(model, model["fact_requisition"].sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month_start_date")))
    backlog = (open_in(model["fact_requisition"], "open_date", "close_date", [F.lit(m) for m in months])
               .groupBy("month_start_date").agg(F.count(F.lit(1)).alias("open_reqs_month_end")))
    some = {"fact_offer": model["fact_offer"].where(in_months("offer_date")),
            "fact_stage_event": model["fact_stage_event"].where(in_months("event_ts"))}
    return (spine.join(backlog, "month_start_date", "left")
            .join(offer_decision_parts(some), "month_start_date", "left")
            .join(sla_parts(some), "month_start_date", "left")
            .select("month_start_date", F.coalesce("open_reqs_month_end", zero).alias("open_reqs_month_end"),
                    exact_ratio("accepted", "decided", 4).alias("offer_accept_rate"),
                    exact_ratio("met", "events", 4).alias("sla_compliance_rate")))


def _next_month(month: _dt.date) -> _dt.date:
    return (month.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)


# --- attribution ----------------------------------------------------------------------------

def attribute(model: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Outcomes counted per application id, once for each application row of that id.

    Repeated applications repeat the counts.  Applications are read and
    shuffled once, as they are.
    """
    apps = (model["fact_application"].where(F.col("application_id").isNotNull())
            .select("application_id", "source_id", "campaign_id"))
    return outcomes.join(apps, "application_id")


def spend_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Job-board totals per month, source and campaign as stored (NULLs group together)."""
    return model["fact_job_board_daily"].groupBy(
        month_start("activity_date").alias("month_start_date"), "source_id", "campaign_id").agg(
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("apply_starts").cast("bigint").alias("total_apply_starts"),
        F.sum("applications_completed").cast("bigint").alias("total_applications"),
        F.sum("spend_usd").cast("decimal(18,2)").alias("total_spend_usd"))


def applications_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return model["fact_application"].groupBy(
        month_start("apply_date").alias("month_start_date"), "source_id", "campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("application_count"))


def _counted_outcomes(model: Mapping[str, DataFrame], table: str, date_col: str,
                      name: str) -> DataFrame:
    return (model[table].where(F.col(date_col).isNotNull())
            .groupBy("application_id", month_start(date_col).alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias(name)))


def _attributed_monthly(model: Mapping[str, DataFrame], outcomes: DataFrame,
                        *names: str) -> DataFrame:
    return attribute(model, outcomes).groupBy("month_start_date", "source_id", "campaign_id").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in names])


def _offer_counts(model: Mapping[str, DataFrame]) -> DataFrame:
    return _counted_outcomes(model, "fact_offer", "offer_date", "total_offers")


def _hire_counts(model: Mapping[str, DataFrame]) -> DataFrame:
    return _counted_outcomes(model, "fact_hire_hris", "start_date", "total_hires")


def attributed_offers_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return _attributed_monthly(model, _offer_counts(model), "total_offers")


def attributed_hires_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return _attributed_monthly(model, _hire_counts(model), "total_hires")


def attributed_outcomes_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Offers and hires together, so that both meet the applications in one join."""
    both = _offer_counts(model).unionByName(_hire_counts(model), allowMissingColumns=True)
    return _attributed_monthly(model, both, "total_offers", "total_hires")


SPEND_COLUMNS = ("month_start_date", "source_id", "campaign_id", "total_impressions",
                 "total_clicks", "total_apply_starts", "total_applications", "total_spend_usd",
                 "total_offers", "total_hires", "cost_per_application", "cost_per_hire")


def _ids_as_unknown(model: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The model with NULL source and campaign ids renamed ``UNKNOWN`` up front."""
    from staffmart.sources.loader import model_from_frames
    frames = {name: model[name] for name in model}
    for name in ("fact_job_board_daily", "fact_application"):
        frames[name] = frames[name].withColumns({
            "source_id": F.coalesce("source_id", F.lit(UNKNOWN)),
            "campaign_id": F.coalesce("campaign_id", F.lit(UNKNOWN))})
    return model_from_frames(frames[next(iter(frames))].sparkSession, frames)


def spend_effectiveness(model: Mapping[str, DataFrame], keep_unfunded: bool = False,
                        match_unknown: bool = False) -> DataFrame:
    """Spend rows with attributed offers and hires and unit costs.

    By default this starts from the spend groups: outcomes without spend in
    that month, source and campaign are not shown, NULL ids never match and
    are shown as ``UNKNOWN`` only after the join.  Two opt-in corrections:

    * ``match_unknown`` renames NULL ids to ``UNKNOWN`` before grouping and
      matching, so outcomes with a missing id meet the spend with a missing
      (or literal ``UNKNOWN``) id;
    * ``keep_unfunded`` keeps every (month, source, campaign) found in spend
      or in outcomes - hires from unpaid channels appear with NULL spend.
      Rows are then combined by grouping on the stored keys, so NULL ids
      group together.
    """
    if match_unknown:
        model = _ids_as_unknown(model)
    keys = ["month_start_date", "source_id", "campaign_id"]
    zero = F.lit(0).cast("bigint")
    spend = spend_monthly(model)
    outcomes = attributed_outcomes_monthly(model)
    if keep_unfunded:
        measures = [c for c in spend.columns if c not in keys]
        joined = (spend.unionByName(outcomes, allowMissingColumns=True)
                  .groupBy(*keys)
                  .agg(*[F.sum(c).cast(spend.schema[c].dataType).alias(c) for c in measures],
                       F.sum("total_offers").alias("total_offers"),
                       F.sum("total_hires").alias("total_hires")))
        base = {k: F.col(k) for k in keys}
    else:
        joined = spend.alias("s").join(outcomes.alias("o"),
                                       [F.col(f"s.{k}") == F.col(f"o.{k}") for k in keys], "left")
        base = {k: F.col(f"s.{k}") for k in keys}
    return joined.select(
        base["month_start_date"].alias("month_start_date"),
        F.coalesce(base["source_id"], F.lit(UNKNOWN)).alias("source_id"),
        F.coalesce(base["campaign_id"], F.lit(UNKNOWN)).alias("campaign_id"),
        "total_impressions", "total_clicks", "total_apply_starts", "total_applications",
        "total_spend_usd",
        F.coalesce("total_offers", zero).cast("bigint").alias("total_offers"),
        F.coalesce("total_hires", zero).cast("bigint").alias("total_hires"),
        exact_ratio("total_spend_usd", "total_applications", 2, numerator_scale=2, precision=18)
        .alias("cost_per_application"),
        exact_ratio("total_spend_usd", F.coalesce("total_hires", zero), 2, numerator_scale=2,
                    precision=18).alias("cost_per_hire"))


# --- quality and stability --------------------------------------------------------------------

def _source_or_unknown():
    return F.coalesce(F.col("source_id"), F.lit(UNKNOWN)).alias("source_id")


def sums_by_source(model: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Sums of all counts in ``outcomes`` per month and source of their applications."""
    counts = [c for c in outcomes.columns if c not in ("application_id", "month_start_date")]
    return attribute(model, outcomes).groupBy("month_start_date", _source_or_unknown()).agg(
        *[F.sum(c).alias(c) for c in counts])


def _hire_outcomes(model: Mapping[str, DataFrame]) -> DataFrame:
    return (model["fact_hire_hris"].where(F.col("start_date").isNotNull())
            .groupBy("application_id", month_start("start_date").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("hires"),
                 count_where(F.col("early_attrition_90d_flag")).alias("early_attrition_hires_90d"),
                 F.sum("performance_rating_6mo").alias("rating_sum"),
                 F.count("performance_rating_6mo").alias("rating_n")))


def _offer_outcomes(model: Mapping[str, DataFrame]) -> DataFrame:
    return (model["fact_offer"].where(F.col("offer_date").isNotNull())
            .groupBy("application_id", month_start("offer_date").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("offers"),
                 count_where(F.col("offer_status") == "Declined").alias("declined_offers")))


def early_attrition_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return sums_by_source(model, _hire_outcomes(model)).select(
        "month_start_date", "source_id", "hires", "early_attrition_hires_90d",
        exact_ratio("early_attrition_hires_90d", "hires", 4).alias("early_attrition_rate_90d"),
        mean_of("rating_sum", "rating_n", 4, total_scale=4, precision=9)
        .alias("avg_performance_rating_6mo"))


def hires_by_source(model: Mapping[str, DataFrame]) -> DataFrame:
    """Hires per month and source with the source's attributes, as in ``quality_stability``."""
    sources = model["dim_source"].select("source_id", "source_type", "channel", "is_paid")
    return sums_by_source(model, _hire_counts(model)).join(sources, "source_id", "left").select(
        "month_start_date", "source_id", "source_type", "channel", "is_paid", F.col("total_hires").alias("hires"))


def offer_declines_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    return sums_by_source(model, _offer_outcomes(model)).select(
        "month_start_date", "source_id", "offers", "declined_offers",
        exact_ratio("declined_offers", "offers", 4).alias("offer_decline_rate"))


def offer_acceptance_speed_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Days from offer to acceptance per offer month and application source.

    Offers with status exactly 'Accepted', an offer date and a non-negative
    ``time_to_accept_days`` (negative values are lifecycle-rule violations)
    are attributed like the other outcomes.  The exact median uses Spark's
    weighted ``percentile`` over (days, pairs) groups, so repeated
    applications weigh in without expanding rows.
    """
    days = F.col("time_to_accept_days")
    accepted = (model["fact_offer"]
                .where((F.col("offer_status") == "Accepted") & F.col("offer_date").isNotNull()
                       & (days >= 0))
                .groupBy("application_id", month_start("offer_date").alias("month_start_date"),
                         days.alias("days"))
                .agg(F.count(F.lit(1)).alias("n")))
    return attribute(model, accepted).groupBy("month_start_date", _source_or_unknown()).agg(
        F.sum("n").cast("bigint").alias("accepted_offers"),
        F.sum(F.col("n") * F.col("days")).alias("_days"),
        F.percentile(F.col("days"), F.lit(0.5), F.col("n")).alias("_median"),
        F.max("days").cast("int").alias("max_days_to_accept")) \
        .select("month_start_date", "source_id", "accepted_offers",
                mean_of("_days", "accepted_offers", 2).alias("avg_days_to_accept"),
                F.col("_median").cast("decimal(10,2)").alias("median_days_to_accept"),
                "max_days_to_accept")


QUALITY_COLUMNS = ("month_start_date", "source_id", "source_type", "channel", "is_paid", "hires",
                   "early_attrition_hires_90d", "early_attrition_rate_90d", "offers",
                   "declined_offers", "offer_decline_rate", "avg_performance_rating_6mo")


def quality_stability(model: Mapping[str, DataFrame]) -> DataFrame:
    """Hires, early attrition and rating with offers and declines per month and
    source, on every (month, source) found on either side, with the source's
    attributes (a repeated source id in ``dim_source`` repeats the row)."""
    zero = F.lit(0).cast("bigint")
    both = sums_by_source(model, _hire_outcomes(model).unionByName(_offer_outcomes(model), allowMissingColumns=True))
    sources = model["dim_source"].select("source_id", "source_type", "channel", "is_paid")
    return both.join(sources, "source_id", "left").select(
        "month_start_date", "source_id", "source_type", "channel", "is_paid",
        F.coalesce("hires", zero).alias("hires"),
        F.coalesce("early_attrition_hires_90d", zero).alias("early_attrition_hires_90d"),
        exact_ratio("early_attrition_hires_90d", "hires", 4).alias("early_attrition_rate_90d"),
        F.coalesce("offers", zero).alias("offers"),
        F.coalesce("declined_offers", zero).alias("declined_offers"),
        exact_ratio("declined_offers", "offers", 4).alias("offer_decline_rate"),
        mean_of("rating_sum", "rating_n", 4, total_scale=4, precision=9)
        .alias("avg_performance_rating_6mo"))


def offer_decline_reasons(model: Mapping[str, DataFrame]) -> DataFrame:
    """Declined offers per offer month, application source and cleaned reason.

    Reasons are trimmed of spaces, case kept and free text kept whole; a NULL
    or blank reason becomes ``UNKNOWN``.
    """
    reason = F.coalesce(clean("decline_reason"), F.lit(UNKNOWN))
    declined = (model["fact_offer"]
                .where((F.col("offer_status") == "Declined") & F.col("offer_date").isNotNull())
                .groupBy("application_id", month_start("offer_date").alias("month_start_date"),
                         reason.alias("decline_reason"))
                .agg(F.count(F.lit(1)).alias("n")))
    return attribute(model, declined).groupBy("month_start_date", _source_or_unknown(), "decline_reason").agg(
        F.sum("n").cast("bigint").alias("declined_offers"))


# --- staffing risk ----------------------------------------------------------------------------

RISK_COLUMNS = ("month_start_date", "region_key", "specialty_key", "region_name",
                "specialty_name", "open_reqs", "avg_age_days", "max_age_days",
                "reqs_over_threshold", "over_threshold_rate", "rural_open_reqs",
                "non_rural_open_reqs", "hard_to_fill_open_reqs", "hard_to_fill_rate")


def staffing_risk(model: Mapping[str, DataFrame], regions: DataFrame, specialties: DataFrame,
                  threshold_days: int = 60, period: Period | None = None) -> DataFrame:
    """Month-end backlog per region and specialty with its age profile.

    Only non-empty cells appear.  Nothing is expanded per requisition:

    * counts, age totals, threshold breaches and the rural and hard-to-fill
      splits are running totals of per-month deltas (+ where a requisition
      opens or crosses the age threshold, - where it closes), because the age
      at a month end is ``last_day - open_date`` and so sums as
      ``open * last_day - sum(open_date)``;
    * the maximum age needs the oldest open requisition, and among the
      requisitions of a cell that close in the same month only the one that
      opened first can be the oldest.  So one row per (cell, close month) is
      expanded into the months it is open - bounded by cells x close months,
      however many requisitions there are - and these rows also give the
      dense set of months in which the cell has open requisitions.
    """
    cell = ["region_key", "specialty_key"]
    open_m, close_m = month_start("open_date"), month_start("close_date")
    per_reference = (model["fact_requisition"]
                     .where(F.col("open_date").isNotNull()
                            & (F.col("close_date").isNull() | (close_m > open_m)))
                     .groupBy("facility_id", "role_id", "open_date", close_m.alias("close_month"))
                     .agg(F.count(F.lit(1)).alias("n")))
    valid = (conformed_requisitions(model, regions, specialties, reqs=per_reference)
             .groupBy(*cell, "is_rural", "is_hard_to_fill", "open_date", "close_month")
             .agg(F.sum("n").alias("n")))
    n = F.col("n")
    over_from = month_start(F.date_add("open_date", threshold_days + 1))
    breaches = F.col("close_month").isNull() | (over_from < F.col("close_month"))
    weights = {"d_open": n, "d_epoch": n * F.unix_date("open_date"),
               "d_rural": F.when(F.col("is_rural"), n).otherwise(0),
               "d_hard": F.when(F.col("is_hard_to_fill"), n).otherwise(0)}

    def event(month, sign, over):
        return F.struct(month.alias("month_start_date"),
                        *[(w * sign).alias(k) for k, w in weights.items()],
                        over.alias("d_over"))

    zero = F.lit(0).cast("bigint")
    events = valid.select(*cell, F.explode(F.array(
        event(open_m, 1, zero),
        event(over_from, 0, F.when(breaches, n).otherwise(0)),
        event(F.col("close_month"), -1, F.when(breaches, -n).otherwise(0)),
    )).alias("e")).select(*cell, "e.*").where(F.col("month_start_date").isNotNull())
    deltas = events.groupBy(*cell, "month_start_date").agg(
        *[F.sum(k).alias(k) for k in (*weights, "d_over")])

    first_month, last_month = months_between_bounds(activity_bounds(model, period))
    oldest = (valid.groupBy(*cell, "close_month").agg(F.min("open_date").alias("oldest_open")))
    open_cells = (open_months(oldest, "oldest_open", "close_month", last_month)
                  .groupBy(*cell, "month_start_date")
                  .agg(F.min("oldest_open").alias("oldest_open")))

    rows = (open_cells.select(*cell, "month_start_date", "oldest_open",
                              *[zero.alias(k) for k in (*weights, "d_over")])
            .unionByName(deltas.withColumn("oldest_open", F.lit(None).cast("date"))))
    w = Window.partitionBy(*cell).orderBy("month_start_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = rows.select(*cell, "month_start_date", "oldest_open",
                          *[F.sum(k).over(w).alias(k) for k in (*weights, "d_over")]) \
        .where(F.col("oldest_open").isNotNull() & (F.col("month_start_date") >= first_month))
    month_end = F.unix_date(F.last_day("month_start_date"))
    cells = running.select(
        "month_start_date", *cell,
        F.col("d_open").cast("bigint").alias("open_reqs"),
        (F.col("d_open") * month_end - F.col("d_epoch")).alias("_age_total"),
        F.datediff(F.last_day("month_start_date"), "oldest_open").cast("int").alias("max_age_days"),
        F.col("d_over").cast("bigint").alias("reqs_over_threshold"),
        F.col("d_rural").cast("bigint").alias("rural_open_reqs"),
        F.col("d_hard").cast("bigint").alias("hard_to_fill_open_reqs"))
    return _named_cells(cells, regions, specialties)


def staffing_risk_in(model: Mapping[str, DataFrame], regions: DataFrame, specialties: DataFrame,
                     months: Sequence[_dt.date], threshold_days: int = 60) -> DataFrame:
    """The rows of ``staffing_risk`` for a few months, from what is open at their ends."""
    cell = ["month_start_date", "region_key", "specialty_key"]
    per_reference = (open_in(model["fact_requisition"], "open_date", "close_date", [F.lit(m) for m in months])
                     .groupBy("facility_id", "role_id", "open_date", "month_start_date")
                     .agg(F.count(F.lit(1)).alias("n")))
    n, age = F.col("n"), F.datediff(F.last_day("month_start_date"), "open_date")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).cast("bigint")

    cells = conformed_requisitions(model, regions, specialties, reqs=per_reference).groupBy(*cell).agg(
        F.sum("n").cast("bigint").alias("open_reqs"), F.sum(n * age).alias("_age_total"),
        F.max(age).cast("int").alias("max_age_days"), total(age > threshold_days).alias("reqs_over_threshold"),
        total(F.col("is_rural")).alias("rural_open_reqs"),
        total(F.col("is_hard_to_fill")).alias("hard_to_fill_open_reqs"))
    return _named_cells(in_calendar(model, cells), regions, specialties)


def _named_cells(cells: DataFrame, regions: DataFrame, specialties: DataFrame) -> DataFrame:
    region_names = regions.select("region_key", "region_name")
    specialty_names = specialties.select("specialty_key", "specialty_name")
    return (cells.join(region_names, "region_key", "left")
            .join(specialty_names, "specialty_key", "left")
            .select("month_start_date", "region_key", "specialty_key", "region_name",
                    "specialty_name", "open_reqs",
                    mean_of("_age_total", "open_reqs", 2).alias("avg_age_days"),
                    "max_age_days", "reqs_over_threshold",
                    exact_ratio("reqs_over_threshold", "open_reqs", 4).alias("over_threshold_rate"),
                    "rural_open_reqs",
                    (F.col("open_reqs") - F.col("rural_open_reqs")).alias("non_rural_open_reqs"),
                    "hard_to_fill_open_reqs",
                    exact_ratio("hard_to_fill_open_reqs", "open_reqs", 4).alias("hard_to_fill_rate")))


# --- recruiter capacity -----------------------------------------------------------------------

CAPACITY_COLUMNS = ("month_start_date", "recruiter_key", "recruiter_id", "open_reqs_month_end",
                    "capacity_target_open_reqs", "capacity_gap", "is_over_capacity")


def recruiter_capacity(model: Mapping[str, DataFrame], recruiters: DataFrame,
                       period: Period | None = None) -> DataFrame:
    """Month-end open requisitions per conformed recruiter against the target.

    Every member (Unknown included) gets a row for every reporting month,
    idle months included.  A requisition goes to the member with its
    space-trimmed recruiter id (lowest key if several), else to Unknown.
    """
    members = recruiter_member_by_id(recruiters).withColumnRenamed("recruiter_id", "_rid")
    # One row per (recruiter id, open month, close month) before the member
    # lookup: a recruiter holding a large share of requisitions becomes a few
    # weighted rows instead of a skewed join key.
    collapsed = (model["fact_requisition"].where(F.col("open_date").isNotNull())
                 .groupBy(trimmed("recruiter_id").alias("_rid"),
                          month_start("open_date").alias("open_month"),
                          month_start("close_date").alias("close_month"))
                 .agg(F.count(F.lit(1)).alias("n")))
    reqs = (collapsed.join(members, "_rid", "left")
            .select("open_month", "close_month", "n",
                    F.coalesce("recruiter_key", unknown_key(recruiters, "recruiter_key"))
                    .alias("recruiter_key")))
    grid = dense_grid(recruiters.select("recruiter_key"), activity_bounds(model, period))
    loads = open_at_month_end_by(reqs, "open_month", "close_month", grid, "recruiter_key",
                                 weight="n")
    return _against_target(loads, recruiters)


def recruiter_capacity_in(model: Mapping[str, DataFrame], recruiters: DataFrame,
                          months: Sequence[Column]) -> DataFrame:
    """The rows of ``recruiter_capacity`` for a few months, from what is open at their ends.

    ``months`` are first days of months within the reporting calendar.
    """
    members = recruiter_member_by_id(recruiters).withColumnRenamed("recruiter_id", "_rid")
    loads = (open_in(model["fact_requisition"], "open_date", "close_date", months)
             .groupBy(trimmed("recruiter_id").alias("_rid"), "month_start_date").agg(F.count(F.lit(1)).alias("n"))
             .join(members, "_rid", "left")
             .select("month_start_date", "n", F.coalesce("recruiter_key", unknown_key(recruiters, "recruiter_key"))
                     .alias("recruiter_key")))
    idle = (recruiters.select("recruiter_key", F.explode(F.array(*months)).alias("month_start_date"),
                              F.lit(0).cast("bigint").alias("n")).where(F.col("month_start_date").isNotNull()))
    return _against_target(loads.unionByName(idle).groupBy("month_start_date", "recruiter_key").agg(
        F.sum("n").cast("bigint").alias("open_reqs_month_end")), recruiters)


def _against_target(loads: DataFrame, recruiters: DataFrame) -> DataFrame:
    attrs = recruiters.select("recruiter_key", "recruiter_id", "capacity_target_open_reqs")
    target = F.col("capacity_target_open_reqs")
    return (loads.join(attrs, "recruiter_key", "left")
            .select("month_start_date", "recruiter_key", "recruiter_id", "open_reqs_month_end",
                    target,
                    (F.col("open_reqs_month_end") - target).cast("bigint").alias("capacity_gap"),
                    F.coalesce(F.col("open_reqs_month_end") > target, F.lit(False))
                    .alias("is_over_capacity")))
