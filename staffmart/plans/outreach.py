"""Recruiters' outreach to candidates: profile of the extract, engagement and conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.functions import clean, count_where, exact_ratio, month_start, trimmed
from staffmart.operators.quality import orphan_count, surplus_rows

TABLE = "fact_outreach_event"
PARENTS = {"orphan_candidates": ("candidate_id", "fact_candidate"),
           "orphan_recruiters": ("recruiter_id", "dim_recruiter"),
           "orphan_requisitions": ("req_id", "fact_requisition"),
           "orphan_campaigns": ("campaign_id", "dim_campaign")}


def profile_outreach(model: Mapping[str, DataFrame]) -> DataFrame:
    """Volume, time range, key quality and dangling references in one row.

    References compare exactly.  ``unconformed_recruiter_rows`` compares
    trimmed ids, as the recruiter dimension does.
    """
    events, key = model[TABLE], F.col("outreach_id")
    orphans = {name: orphan_count(events, column, model[parent])
               for name, (column, parent) in PARENTS.items()}
    recruiter = clean("recruiter_id").alias("recruiter_id")
    orphans["unconformed_recruiter_rows"] = orphan_count(
        events.select(recruiter), "recruiter_id", model["dim_recruiter"].select(recruiter))
    return events.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("outreach_ts").alias("first_outreach_ts"), F.max("outreach_ts").alias("last_outreach_ts"),
        count_where(key.isNull()).alias("null_pk"),
        count_where(trimmed(key) == F.lit("")).alias("blank_pk"),
    ).select("*", surplus_rows(events.where(key.isNotNull()), key).alias("duplicate_pk"),
             *[count.scalar().alias(name) for name, count in orphans.items()])


def outreach_engagement_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Events and distinct candidates per month, recruiter and campaign.

    A missing month, recruiter or campaign forms its own group.
    """
    return model[TABLE].groupBy(
        month_start("outreach_ts").alias("month_start_date"),
        clean("recruiter_id").alias("recruiter_id"), clean("campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("outreach_events"),
        F.count_distinct(clean("candidate_id")).alias("distinct_candidates"))


def outreach_conversion_monthly(model: Mapping[str, DataFrame]) -> DataFrame:
    """Of the people first contacted for a requisition in a month, how many then applied to it.

    Whoever had applied before the first contact is left out of the rate.  Both
    sides are reduced to one row per person and requisition before they meet.
    """
    pair = ["candidate_id", "req_id"]
    contacts = (model[TABLE]
                .where(clean("candidate_id").isNotNull() & clean("req_id").isNotNull()
                       & F.col("outreach_ts").isNotNull())
                .groupBy(*pair).agg(F.min("outreach_ts").cast("date").alias("contacted")))
    applications = (model["fact_application"].where(F.col("apply_date").isNotNull())
                    .groupBy(*pair).agg(F.min("apply_date").alias("applied")))
    return (contacts.join(applications, pair, "left")
            .groupBy(month_start("contacted").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("contacts"),
                 count_where(F.col("applied") < F.col("contacted")).alias("already_applied"),
                 count_where(F.col("applied") >= F.col("contacted")).alias("applied_after"))
            .withColumn("conversion_rate",
                        exact_ratio("applied_after", F.col("contacts") - F.col("already_applied"), 4)))
