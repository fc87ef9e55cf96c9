"""Conformed dimensions on hand-built labels (all rows made up for the test)."""

from __future__ import annotations

from staffmart.plans import dimensions as dims
from staffmart.sources.loader import model_from_frames
from tests.builders import d, model


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(cols[0]).collect()]


def test_labels_merge_case_and_spaces_but_not_synonyms(spark):
    m = model(spark, dim_facility=[("f1", "West"), ("f2", " WEST "), ("f3", "West Region"),
                                   ("f4", ""), ("f5", None)])
    region = dims.dim_region(m)
    assert rows(region, "region_key", "region_name", "is_unknown") == [
        (1, "WEST", False), (2, "West Region", False), (3, "Unknown", True)]
    notes = {r.region_name: r.source_notes for r in region.collect()}
    assert notes["WEST"] == "dim_facility.region"


def test_tabs_and_no_break_spaces_keep_labels_apart(spark):
    m = model(spark, dim_role=[("r1", "Cardiology"), ("r2", "Cardiology\t"), ("r3", " Cardiology")])
    names = [r.specialty_name for r in dims.dim_specialty(m).collect() if not r.is_unknown]
    assert len(names) == 3


def test_real_unknown_label_stays_a_member_and_lookups_do_not_fan_out(spark):
    m = model(spark, dim_facility=[("f1", "Unknown"), ("f2", "East")],
              fact_requisition=[dict(req_id="q1", facility_id="f1"), dict(req_id="q2", facility_id="zz")])
    region = dims.dim_region(m)
    assert sorted(r.is_unknown for r in region.collect() if r.region_name == "Unknown") == [False, True]
    spec = dims.dim_specialty(m)
    rec = dims.dim_recruiter(m, region)
    keys = dims.requisition_conformed_keys(m, region, spec, rec).collect()
    assert len(keys) == 2
    unknown = [r.region_key for r in region.collect() if r.is_unknown][0]
    by_req = {r.req_id: r.region_key for r in keys}
    assert by_req["q2"] == unknown and by_req["q1"] != unknown


def test_empty_sources_give_only_the_unknown_member(spark):
    region = dims.dim_region(model(spark))
    assert rows(region, "region_key", "region_name", "is_unknown") == [(1, "Unknown", True)]


def test_recruiters_keep_null_region_key_and_get_unknown(spark):
    m = model(spark, dim_recruiter=[dict(recruiter_id=" r1 ", region=None),
                                    dict(recruiter_id="", region="West")])
    region = dims.dim_region(m)
    rec = dims.dim_recruiter(m, region)
    got = rows(rec, "recruiter_key", "recruiter_id", "recruiter_region_key", "is_unknown")
    unknown_region = [r.region_key for r in region.collect() if r.is_unknown][0]
    assert got == [(1, "r1", None, False), (2, "Unknown", unknown_region, True)]
    summary = {r.dimension: r for r in dims.dimension_summary(dims.dim_specialty(m), region, rec).collect()}
    assert summary["dim_recruiter_conformed"].recruiters_missing_region_key == 1
    assert summary["dim_region"].recruiters_missing_region_key is None


def test_keys_do_not_depend_on_partitioning(spark):
    labels = [(f"r{i}", f"Specialty {i % 37:02d} {'x' * (i % 3)}") for i in range(500)]
    m1 = model(spark, dim_role=labels)
    reversed_model = model(spark, dim_role=list(reversed(labels)))
    frames = {name: reversed_model[name] for name in reversed_model}
    frames["dim_role"] = frames["dim_role"].repartition(7)
    m2 = model_from_frames(spark, frames)
    a = rows(dims.dim_specialty(m1), "specialty_key", "specialty_name")
    b = rows(dims.dim_specialty(m2), "specialty_key", "specialty_name")
    assert a == b and [k for k, _ in a] == list(range(1, len(a) + 1))


def test_capacity_members_resolve_to_lowest_key(spark):
    m = model(spark, dim_recruiter=[dict(recruiter_id="r1", recruiter_name="B"),
                                    dict(recruiter_id="r1", recruiter_name="A")],
              fact_requisition=[dict(req_id="q", recruiter_id=" r1", open_date=d("2024-01-05"))])
    region = dims.dim_region(m)
    rec = dims.dim_recruiter(m, region)
    keys = dims.requisition_conformed_keys(m, region, dims.dim_specialty(m), rec).collect()
    assert keys[0].recruiter_key == 1
