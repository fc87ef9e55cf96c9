"""Declared schemas of the raw recruiting tables and the facts about
them that the profiling pass checks: keys, relationships, lifecycle rules and
date columns.

This is the only module that fixes source column names.  Nothing here is
enforced by storage: keys can repeat, any column can be NULL and references
can dangle, which is exactly what the checks report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, B, I = StringType(), DateType(), BooleanType(), IntegerType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "dim_source": _schema(
        ("source_id", S), ("source_type", S), ("channel", S), ("is_paid", B)),
    "dim_role": _schema(("role_id", S), ("specialty", S), ("is_hard_to_fill", B)),
    "dim_facility": _schema(("facility_id", S), ("region", S), ("is_rural", B)),
    "dim_recruiter": _schema(
        ("recruiter_id", S), ("recruiter_name", S), ("level", S), ("team_specialty_focus", S),
        ("region", S), ("hire_date", D), ("capacity_target_open_reqs", I)),
    "dim_campaign": _schema(
        ("campaign_id", S), ("target_specialty", S), ("region", S), ("start_date", D),
        ("end_date", D)),
    "fact_candidate": _schema(
        ("candidate_id", S), ("primary_specialty", S), ("region", S), ("lead_create_date", D)),
    "fact_requisition": _schema(
        ("req_id", S), ("facility_id", S), ("role_id", S), ("recruiter_id", S),
        ("open_date", D), ("close_date", D), ("target_start_date", D), ("status", S)),
    "fact_application": _schema(
        ("application_id", S), ("candidate_id", S), ("req_id", S), ("source_id", S),
        ("campaign_id", S), ("apply_date", D)),
    "fact_offer": _schema(
        ("offer_id", S), ("application_id", S), ("offer_date", D), ("proposed_start_date", D),
        ("offer_status", S), ("decline_reason", S), ("time_to_accept_days", I)),
    "fact_hire_hris": _schema(
        ("hire_id", S), ("application_id", S), ("start_date", D), ("termination_date", D),
        ("early_attrition_90d_flag", B), ("performance_rating_6mo", DecimalType(9, 4))),
    "fact_stage_event": _schema(
        ("stage_event_id", S), ("application_id", S), ("recruiter_id", S),
        ("event_ts", TimestampNTZType()), ("from_stage", S), ("to_stage", S),
        ("event_type", S), ("actor_type", S), ("sla_days_target", I),
        ("days_in_previous_stage", I), ("sla_met_flag", B)),
    "fact_job_board_daily": _schema(
        ("activity_date", D), ("source_id", S), ("campaign_id", S), ("impressions", I),
        ("clicks", I), ("apply_starts", I), ("applications_completed", I),
        ("spend_usd", DecimalType(18, 2))),
    "fact_outreach_event": _schema(
        ("outreach_id", S), ("candidate_id", S), ("recruiter_id", S), ("req_id", S),
        ("campaign_id", S), ("outreach_ts", TimestampNTZType())),
}

# Outreach is an extract of its own, which the profiling pass and the marts don't need.
SOURCE_TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "fact_outreach_event")

# Every table of a delivery.  The one called date dimension holds no dates, so no report reads it.
DELIVERED_TABLES: tuple[str, ...] = (*SCHEMAS, "dim_date")

# Single-column natural key of each table that has one (its first column).
PRIMARY_KEYS: dict[str, str] = {
    "dim_source": "source_id",
    "dim_role": "role_id",
    "dim_facility": "facility_id",
    "dim_recruiter": "recruiter_id",
    "dim_campaign": "campaign_id",
    "fact_candidate": "candidate_id",
    "fact_requisition": "req_id",
    "fact_application": "application_id",
    "fact_offer": "offer_id",
    "fact_hire_hris": "hire_id",
    "fact_stage_event": "stage_event_id",
}

# The daily job-board table is keyed by a triple instead.
COMPOSITE_KEYS: dict[str, tuple[str, ...]] = {
    "fact_job_board_daily": ("activity_date", "source_id", "campaign_id"),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str | None = None

    @property
    def label(self) -> str:
        return f"{self.child} -> {self.parent} ({self.column})"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fact_requisition", "facility_id", "dim_facility"),
    ForeignKey("fact_requisition", "role_id", "dim_role"),
    ForeignKey("fact_requisition", "recruiter_id", "dim_recruiter"),
    ForeignKey("fact_offer", "application_id", "fact_application"),
    ForeignKey("fact_application", "candidate_id", "fact_candidate"),
    ForeignKey("fact_application", "req_id", "fact_requisition"),
    ForeignKey("fact_application", "source_id", "dim_source"),
    ForeignKey("fact_application", "campaign_id", "dim_campaign"),
    ForeignKey("fact_hire_hris", "application_id", "fact_application"),
    ForeignKey("fact_stage_event", "application_id", "fact_application"),
    ForeignKey("fact_stage_event", "recruiter_id", "dim_recruiter"),
    ForeignKey("fact_job_board_daily", "source_id", "dim_source"),
    ForeignKey("fact_job_board_daily", "campaign_id", "dim_campaign"),
)

OUTREACH_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fact_outreach_event", "candidate_id", "fact_candidate"),
    ForeignKey("fact_outreach_event", "recruiter_id", "dim_recruiter"),
    ForeignKey("fact_outreach_event", "req_id", "fact_requisition"),
    ForeignKey("fact_outreach_event", "campaign_id", "dim_campaign"),
)


@dataclass(frozen=True)
class Rule:
    """A lifecycle or time-order rule; ``predicate`` is Spark SQL over one table.

    A row violates the rule when the predicate is true; NULL is not a violation.
    """

    check_id: str
    table: str
    description: str
    predicate: str


# The six lifecycle rules; ids and descriptions are the report's labels.
LIFECYCLE_RULES: tuple[Rule, ...] = (
    Rule("5A.1", "fact_requisition", "Requisition close_date before open_date",
         "close_date < open_date"),
    Rule("5A.2", "fact_requisition", "status = Closed but close_date is NULL",
         "status = 'Closed' AND close_date IS NULL"),
    Rule("5A.3", "fact_offer", "time_to_accept_days is negative",
         "time_to_accept_days < 0"),
    Rule("5A.4", "fact_hire_hris", "termination_date before start_date",
         "termination_date < start_date"),
    Rule("5A.5", "fact_hire_hris", "early_attrition_90d_flag = 1 but termination_date is NULL",
         "early_attrition_90d_flag AND termination_date IS NULL"),
    Rule("5A.6", "dim_campaign", "end_date before start_date",
         "end_date < start_date"),
)

# Date columns per table, in report slot order (slot 1 is reported as a timestamp).
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_requisition": ("open_date", "close_date", "target_start_date"),
    "fact_offer": ("offer_date", "proposed_start_date"),
    "fact_hire_hris": ("start_date", "termination_date"),
    "fact_stage_event": ("event_ts",),
    "fact_job_board_daily": ("activity_date",),
    "fact_application": ("apply_date",),
    "fact_candidate": ("lead_create_date",),
    "dim_campaign": ("start_date", "end_date"),
    "dim_recruiter": ("hire_date",),
}

# Columns that carry the same business content of a stage event, whatever its id.
STAGE_EVENT_CONTENT: tuple[str, ...] = (
    "application_id", "event_ts", "from_stage", "to_stage", "event_type", "actor_type",
    "recruiter_id",
)
