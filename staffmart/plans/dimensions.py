"""Conformed dimensions of the recruiting model and their validation reports.

* ``dim_specialty`` - specialty labels of roles, candidates, campaigns and
  recruiters' focus;
* ``dim_region``    - region labels of facilities, recruiters, candidates and
  campaigns;
* ``dim_recruiter`` - one member per recruiter row with a usable id, carrying
  its region key.

Each ends with one explicit Unknown member (the largest key) that facts use
when a reference is missing or unmatched.  Dimensions are small (label
vocabularies and the recruiter roster) and are numbered with a distributed
sort, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.functions import clean, trimmed
from staffmart.operators.conform import (
    add_unknown_member,
    conform_labels,
    conformed_dimension,
    lookup_key,
    match_key,
    ordinary_members,
    resolve_reference,
    unknown_key,
)
from staffmart.operators.lookup import attach
from staffmart.operators.quality import union_all
from staffmart.operators.ranking import number_rows

SPECIALTY_SOURCES = (
    ("dim_role", "specialty"),
    ("fact_candidate", "primary_specialty"),
    ("dim_campaign", "target_specialty"),
    ("dim_recruiter", "team_specialty_focus"),
)
REGION_SOURCES = (
    ("dim_facility", "region"),
    ("dim_recruiter", "region"),
    ("fact_candidate", "region"),
    ("dim_campaign", "region"),
)


def dim_specialty(model: Mapping[str, DataFrame]) -> DataFrame:
    labels = conform_labels([(model[t], c, f"{t}.{c}") for t, c in SPECIALTY_SOURCES],
                            "specialty_name", "specialty_name_upper")
    return conformed_dimension(labels, "specialty_key", "specialty_name", "specialty_name_upper",
                               "System row for NULL/unmapped specialties")


def dim_region(model: Mapping[str, DataFrame]) -> DataFrame:
    labels = conform_labels([(model[t], c, f"{t}.{c}") for t, c in REGION_SOURCES],
                            "region_name", "region_name_upper")
    return conformed_dimension(labels, "region_key", "region_name", "region_name_upper",
                               "System row for NULL/unmapped regions")


RECRUITER_COLUMNS = ("recruiter_key", "recruiter_id", "recruiter_name", "recruiter_region_key",
                     "recruiter_level", "team_specialty_focus", "hire_date",
                     "capacity_target_open_reqs", "is_unknown", "source_notes")


def dim_recruiter(model: Mapping[str, DataFrame], regions: DataFrame | None = None) -> DataFrame:
    """Conformed recruiters: every row with a non-blank id, repeats kept.

    Keys follow id, name, level, focus, hire date, target and region key
    (NULLs first); the Unknown member carries the Unknown region's key.
    """
    regions = regions if regions is not None else dim_region(model)
    rows = (model["dim_recruiter"]
            .where(clean("recruiter_id").isNotNull())
            .select(clean("recruiter_id").alias("recruiter_id"),
                    clean("recruiter_name").alias("recruiter_name"),
                    clean("level").alias("recruiter_level"),
                    clean("team_specialty_focus").alias("team_specialty_focus"),
                    "hire_date", "capacity_target_open_reqs", "region"))
    rows = lookup_key(rows, F.col("region"), regions, "region_name_upper", "region_key",
                      "recruiter_region_key").drop("region")
    order = [F.col(c).asc_nulls_first() for c in (
        "recruiter_id", "recruiter_name", "recruiter_level", "team_specialty_focus", "hire_date",
        "capacity_target_open_reqs", "recruiter_region_key")]
    numbered = number_rows(rows, order, "recruiter_key").select(
        "recruiter_key", "recruiter_id", "recruiter_name",
        F.col("recruiter_region_key").cast("bigint"), "recruiter_level", "team_specialty_focus",
        "hire_date", "capacity_target_open_reqs", F.lit(False).alias("is_unknown"),
        F.lit("dim_recruiter").alias("source_notes"))
    return add_unknown_member(numbered, "recruiter_key", {
        "recruiter_id": "Unknown", "recruiter_name": "Unknown",
        "recruiter_region_key": unknown_key(regions, "region_key"),
        "source_notes": "System row for NULL/unmapped recruiters"})


def region_conformance(model: Mapping[str, DataFrame], regions: DataFrame) -> DataFrame:
    """Cleaned region values in facilities, recruiters and candidates that match
    no ordinary region member, ignoring case; empty on a consistent build."""
    members = ordinary_members(regions).select(F.col("region_name_upper").alias("_u"))
    parts = []
    for table in ("dim_facility", "dim_recruiter", "fact_candidate"):
        values = (model[table].select(clean("region").alias("region_value"))
                  .where(F.col("region_value").isNotNull())
                  .groupBy("region_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
        parts.append(values.join(members, F.upper("region_value") == F.col("_u"), "left_anti")
                     .select(F.lit(f"{table}.region").alias("source_field"), "region_value",
                             "row_count"))
    return union_all(parts).orderBy("source_field", F.col("row_count").desc(), "region_value")


def recruiter_conformance(model: Mapping[str, DataFrame], recruiters: DataFrame) -> DataFrame:
    """Trimmed, non-blank recruiter ids on requisitions and stage events that no
    ordinary recruiter member carries (case matters)."""
    members = ordinary_members(recruiters).select(F.col("recruiter_id").alias("_id")).distinct()
    parts = []
    for table in ("fact_requisition", "fact_stage_event"):
        ids = (model[table].select(clean("recruiter_id").alias("recruiter_id"))
               .where(F.col("recruiter_id").isNotNull())
               .groupBy("recruiter_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
        parts.append(ids.join(members, F.col("recruiter_id") == F.col("_id"), "left_anti")
                     .select(F.lit(f"{table}.recruiter_id").alias("source_field"), "recruiter_id",
                             "row_count"))
    return union_all(parts).orderBy("source_field", F.col("row_count").desc(), "recruiter_id")


def dimension_summary(specialties: DataFrame, regions: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Members, Unknown rows and (for recruiters) members lacking a region key."""
    def summary(name: str, dim: DataFrame, missing_region: bool) -> DataFrame:
        extra = (F.coalesce(F.count_if(F.col("recruiter_region_key").isNull() & ~F.col("is_unknown")),
                            F.lit(0)) if missing_region else F.lit(None))
        return dim.agg(
            F.count(F.lit(1)).cast("bigint").alias("member_count"),
            F.coalesce(F.count_if(F.col("is_unknown")), F.lit(0)).cast("bigint").alias("unknown_rows"),
            extra.cast("bigint").alias("recruiters_missing_region_key"),
        ).select(F.lit(name).alias("dimension"), "*")
    return union_all([summary("dim_specialty", specialties, False),
                      summary("dim_region", regions, False),
                      summary("dim_recruiter_conformed", recruiters, True)])


def specialty_listing(specialties: DataFrame, top: int = 50) -> DataFrame:
    return specialties.orderBy("specialty_key").limit(top)


def region_listing(regions: DataFrame) -> DataFrame:
    return (regions.select("region_key", "region_name", "is_unknown", "source_notes")
            .orderBy("is_unknown", "region_name", "region_key"))


def recruiter_listing(recruiters: DataFrame, top: int = 50) -> DataFrame:
    return (recruiters.select("recruiter_key", "recruiter_id", "recruiter_name", "recruiter_level",
                              "team_specialty_focus", "recruiter_region_key",
                              "capacity_target_open_reqs", "hire_date", "is_unknown",
                              "source_notes")
            .orderBy("is_unknown", F.col("recruiter_name").asc_nulls_first(), "recruiter_id",
                     "recruiter_key")
            .limit(top))


def recruiter_member_by_id(recruiters: DataFrame) -> DataFrame:
    """``recruiter_id -> recruiter_key`` over ordinary members; a repeated id
    resolves to its lowest key."""
    return (ordinary_members(recruiters).groupBy("recruiter_id")
            .agg(F.min("recruiter_key").alias("recruiter_key")))


def _join_collapsed(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    return rows.join(lookup, key, "left")


def conformed_requisitions(model: Mapping[str, DataFrame], regions: DataFrame,
                           specialties: DataFrame, recruiters: DataFrame | None = None,
                           reqs: DataFrame | None = None) -> DataFrame:
    """Every requisition row with its region and specialty keys (and recruiter
    key when ``recruiters`` is given) plus the facility's rural flag and the
    role's hard-to-fill flag.

    Facilities, roles and recruiters are first reduced to one row per id, so
    the joins keep the requisition rows exactly (none lost or multiplied).
    ``reqs`` may replace the requisition table with requisitions already
    collapsed per reference (with a count column): aggregating callers do so,
    so that a dominant or NULL facility or role id reaches the joins as a
    handful of rows rather than as a skewed key.  Without it, the rows of
    dominant, NULL and blank ids are spread over all tasks.
    """
    facilities = resolve_reference(model["dim_facility"], "facility_id", "region", regions,
                                   "region_name_upper", "region_key", "region_key", flag="is_rural")
    roles = resolve_reference(model["dim_role"], "role_id", "specialty", specialties,
                              "specialty_name_upper", "specialty_key", "specialty_key",
                              flag="is_hard_to_fill")
    join = attach if reqs is None else _join_collapsed
    reqs = reqs if reqs is not None else model["fact_requisition"]
    out = join(join(reqs, "facility_id", facilities), "role_id", roles)
    keys = [F.coalesce("region_key", unknown_key(regions, "region_key")).alias("region_key"),
            F.coalesce("specialty_key", unknown_key(specialties, "specialty_key"))
            .alias("specialty_key")]
    if recruiters is not None:
        members = recruiter_member_by_id(recruiters).withColumnRenamed("recruiter_id", "_rid")
        out = join(out.withColumn("_rid", trimmed("recruiter_id")), "_rid", members)
        keys.append(F.coalesce("recruiter_key", unknown_key(recruiters, "recruiter_key"))
                    .alias("recruiter_key"))
    return out.select(*reqs.columns, *keys,
                      F.coalesce("is_rural", F.lit(False)).alias("is_rural"),
                      F.coalesce("is_hard_to_fill", F.lit(False)).alias("is_hard_to_fill"))


def requisition_conformed_keys(model: Mapping[str, DataFrame], regions: DataFrame,
                               specialties: DataFrame, recruiters: DataFrame) -> DataFrame:
    return conformed_requisitions(model, regions, specialties, recruiters).select(
        "req_id", "open_date", "close_date", "status", "region_key", "specialty_key",
        "recruiter_key")


__all__ = [
    "conformed_requisitions",
    "dim_recruiter",
    "dim_region",
    "dim_specialty",
    "dimension_summary",
    "match_key",
    "recruiter_conformance",
    "recruiter_listing",
    "recruiter_member_by_id",
    "region_conformance",
    "region_listing",
    "requisition_conformed_keys",
    "specialty_listing",
]
