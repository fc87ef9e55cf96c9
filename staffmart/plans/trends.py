"""Changes over time: campaigns, backlog, recruiter workload and the findings for leadership."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmart.functions import exact_ratio
from staffmart.operators.calendar import months_between_bounds
from staffmart.operators.quality import union_all
from staffmart.plans import marts
from staffmart.plans.measures import DEFAULT_AS_OF, as_date, headline_figures


def _cost(spend: str, divisor: str) -> Column:
    return exact_ratio(spend, divisor, 2, numerator_scale=2, precision=18)


def campaign_performance(model: Mapping[str, DataFrame]) -> DataFrame:
    """Spend, applications, offers, hires and unit costs per month and campaign.

    Months with hires but no spend are kept.  Undated spend stands under a NULL
    month and takes no part in the cost per hire to date.
    """
    money = "decimal(18,2)"
    spend = marts.spend_monthly(model).select(
        "month_start_date", "campaign_id", "total_spend_usd", "total_applications")
    outcomes = marts.attributed_outcomes_monthly(model).drop("source_id")
    monthly = (spend.unionByName(outcomes, allowMissingColumns=True)
               .groupBy("month_start_date", F.coalesce("campaign_id", F.lit(marts.UNKNOWN)).alias("campaign_id"))
               .agg(F.sum("total_spend_usd").cast(money).alias("total_spend_usd"),
                    F.sum("total_applications").alias("total_applications"),
                    F.coalesce(F.sum("total_offers"), F.lit(0)).cast("bigint").alias("total_offers"),
                    F.coalesce(F.sum("total_hires"), F.lit(0)).cast("bigint").alias("total_hires")))
    dated = F.col("month_start_date").isNotNull()
    so_far = (Window.partitionBy("campaign_id").orderBy("month_start_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly
            .withColumn("_spend", F.sum(F.when(dated, F.col("total_spend_usd"))).over(so_far).cast(money))
            .withColumn("_hires", F.sum(F.when(dated, F.col("total_hires"))).over(so_far))
            .select(*monthly.columns, _cost("total_spend_usd", "total_applications").alias("cost_per_application"),
                    _cost("total_spend_usd", "total_hires").alias("cost_per_hire"),
                    F.when(dated, _cost("_spend", "_hires")).alias("cost_per_hire_to_date")))


def backlog_trend(risk: DataFrame, bounds: DataFrame) -> DataFrame:
    """Backlog of each region and specialty against the month and the year before.

    ``risk`` is the staffing-risk mart and ``bounds`` its calendar.  Each of its
    rows also counts as the earlier value of the next month and of the next
    year, so a backlog that falls to zero still shows and no join is needed.
    """
    first, last = months_between_bounds(bounds)
    later = {"open_reqs": 0, "prior_month_open_reqs": 1, "prior_year_open_reqs": 12}
    month, cell = F.col("month_start_date"), ["region_key", "specialty_key"]
    seen = F.array(*[
        F.struct(F.add_months(month, by).alias("month_start_date"),
                 *[(F.col("open_reqs") if c == name else F.lit(0).cast("bigint")).alias(c) for c in later])
        for name, by in later.items()])
    values = (risk.select(*cell, "region_name", "specialty_name", F.explode(seen).alias("_seen"))
              .select(*cell, "region_name", "specialty_name", "_seen.*").where(month <= last)
              .groupBy("month_start_date", *cell)
              .agg(F.max("region_name").alias("region_name"), F.max("specialty_name").alias("specialty_name"),
                   *[F.sum(c).alias(c) for c in later]))
    prior = {c: F.when(F.add_months(month, -by) >= first, F.col(c)) for c, by in later.items() if by}
    return values.withColumns(prior).select(
        "month_start_date", *cell, "region_name", "specialty_name", "open_reqs",
        "prior_month_open_reqs", (F.col("open_reqs") - F.col("prior_month_open_reqs")).alias("mom_change"),
        "prior_year_open_reqs", (F.col("open_reqs") - F.col("prior_year_open_reqs")).alias("yoy_change"))


def recruiter_workload_trend(capacity: DataFrame) -> DataFrame:
    """Month-end workload of each recruiter member against the month before.

    The capacity mart has every month of every member, so the row before is the
    month before.
    """
    before = Window.partitionBy("recruiter_key").orderBy("month_start_date")
    return (capacity.select("month_start_date", "recruiter_key", "recruiter_id", "open_reqs_month_end",
                            F.lag("open_reqs_month_end").over(before).alias("prior_month_open_reqs"))
            .withColumn("mom_change", F.col("open_reqs_month_end") - F.col("prior_month_open_reqs")))


HEADLINES = ("open_reqs", "median_time_to_fill_days", "cost_per_hire", "agency_reliance_rate", "non_paid_hire_share")
_VALUE = "decimal(18,4)"


def _elevated_specialties(risk: DataFrame, now: _dt.date, before: _dt.date) -> DataFrame:
    """Specialties with a larger share of old requisitions than all specialties together."""
    def total(month: _dt.date, column: str) -> Column:
        return F.sum(F.when(F.col("month_start_date") == F.lit(month), F.col(column))).cast("decimal(19,0)")

    specialties = (risk.where(F.col("month_start_date").isin(now, before)).groupBy("specialty_key")
                   .agg(F.max("specialty_name").alias("specialty_name"),
                        total(now, "reqs_over_threshold").alias("_over"), total(now, "open_reqs").alias("_open"),
                        total(before, "reqs_over_threshold").alias("_over_before"),
                        total(before, "open_reqs").alias("_open_before")))
    everything = Window.partitionBy(F.lit(0))  # one row for each specialty
    return (specialties.withColumn("_all_over", F.sum("_over").over(everything).cast("decimal(19,0)"))
            .withColumn("_all_open", F.sum("_open").over(everything).cast("decimal(19,0)"))
            .where(F.col("_over") * F.col("_all_open") > F.col("_all_over") * F.col("_open"))
            .select(F.lit("specialty_over_threshold_rate").alias("finding"), "specialty_key", "specialty_name",
                    exact_ratio("_over", "_open", 4).cast(_VALUE).alias("current_value"),
                    exact_ratio("_over_before", "_open_before", 4).cast(_VALUE).alias("earlier_value")))


def year_before(month: _dt.date) -> _dt.date:
    return month.replace(year=month.year - 1)


def insights_summary(health: DataFrame, medians: DataFrame, spend: DataFrame, hires: DataFrame,
                     risk: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Key findings for the month ``as_of`` with their values a year before and the direction."""
    now = as_date(as_of)
    before = year_before(now)
    figures = headline_figures(health, medians, spend, hires, [now, before])
    named = F.array(*[F.struct(F.lit(c).alias("finding"), F.col(c).cast(_VALUE).alias("value")) for c in HEADLINES])

    def value_of(month: _dt.date) -> Column:
        return F.max(F.when(F.col("as_of_month") == F.lit(month), F.col("value")))

    headlines = (figures.select("as_of_month", F.inline(named)).groupBy("finding")
                 .agg(value_of(now).alias("current_value"), value_of(before).alias("earlier_value")))
    change = F.col("change")
    return (_elevated_specialties(risk, now, before).unionByName(headlines, allowMissingColumns=True)
            .withColumn("change", (F.col("current_value") - F.col("earlier_value")).cast(_VALUE))
            .withColumn("direction", F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")))


_FIGURE = "decimal(20,4)"


def monthly_figures(model: Mapping[str, DataFrame]) -> DataFrame:
    """``month_start_date``, ``measure`` and ``value`` of the monthly KPIs, over all sources and campaigns."""
    health = marts.enterprise_health(model)
    spend = marts.spend_monthly(model).groupBy("month_start_date").agg(F.sum("total_spend_usd").alias("total_spend_usd"))
    hires = (marts.early_attrition_monthly(model).groupBy("month_start_date")
             .agg(F.sum("hires").alias("hires"), F.sum("early_attrition_hires_90d").alias("_early"))
             .select("month_start_date", "hires", exact_ratio("_early", "hires", 4).alias("early_attrition_rate_90d")))
    offers = (marts.offer_declines_monthly(model).groupBy("month_start_date")
              .agg(F.sum("offers").alias("_offers"), F.sum("declined_offers").alias("_declined"))
              .select("month_start_date", exact_ratio("_declined", "_offers", 4).alias("offer_decline_rate")))

    def stacked(df: DataFrame) -> DataFrame:
        return df.select("month_start_date", F.inline(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast(_FIGURE).alias("value"))
            for c in df.columns if c != "month_start_date"])))

    return union_all(map(stacked, (health, spend, hires, offers))).where(F.col("value").isNotNull())


def kpi_differences(delivered: Mapping[str, DataFrame], curated: Mapping[str, DataFrame]) -> DataFrame:
    """Each monthly KPI from the data as delivered, from the curated data, and how far they differ."""
    both = monthly_figures(delivered).withColumn("_curated", F.lit(False)).unionByName(
        monthly_figures(curated).withColumn("_curated", F.lit(True)))
    return (both.groupBy("month_start_date", "measure").agg(
        F.max(F.when(~F.col("_curated"), F.col("value"))).alias("as_delivered"),
        F.max(F.when(F.col("_curated"), F.col("value"))).alias("curated"))
        .withColumn("difference", (F.col("curated") - F.col("as_delivered")).cast(_FIGURE)))
