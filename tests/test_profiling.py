"""Profiling checks on small hand-built tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staffmart.operators.quality import table_copies
from staffmart.plans import dimensions as dims
from staffmart.plans import profiling
from tests.builders import d, model


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_single_key_counts_nulls_blanks_and_surplus(spark):
    m = model(spark, dim_source=[("a",), ("a",), ("a",), (None,), (None,), ("",), ("",)])
    row = [r for r in profiling.primary_key_quality(m).collect() if r.table_name == "dim_source"][0]
    assert (row.total_rows, row.null_pk, row.blank_pk, row.duplicate_pk) == (7, 2, 2, 3)


def test_composite_key_treats_null_part_as_empty(spark):
    rows = [(d("2024-01-01"), "s", None), (d("2024-01-01"), "s", None), (d("2024-01-01"), None, "s"),
            (d("2024-01-01"), "s", "c")]
    r = one(profiling.composite_key_quality(model(spark, fact_job_board_daily=rows)))
    assert (r["total_rows"], r["null_in_composite_key"], r["duplicate_composite_key"]) == (4, 3, 1)


def test_composite_key_has_no_delimiter_collisions(spark):
    rows = [(d("2024-01-01"), "a|b", "c"), (d("2024-01-01"), "a", "b|c")]
    r = one(profiling.composite_key_quality(model(spark, fact_job_board_daily=rows)))
    assert r["duplicate_composite_key"] == 0


def test_orphans_compare_raw_keys_but_conformance_trims(spark):
    m = model(spark,
              dim_recruiter=[("r1", "Ann")],
              fact_requisition=[("q1", None, None, rid) for rid in ("r1", " r1", "", None, "r9")])
    orphans = {r.tablenames_and_foreign_key: r.orphan_count for r in profiling.orphan_counts(m).collect()}
    assert orphans["fact_requisition -> dim_recruiter (recruiter_id)"] == 3
    assert len(orphans) == 13
    recruiters = dims.dim_recruiter(m)
    conf = dims.recruiter_conformance(m, recruiters).collect()
    assert [(r.source_field, r.recruiter_id, r.row_count) for r in conf] == [
        ("fact_requisition.recruiter_id", "r9", 1)]


def test_sla_flag_checks(spark):
    rows = [dict(days_in_previous_stage=a, sla_days_target=t, sla_met_flag=f,
                 event_ts=dt.datetime(2024, 1, 5))
            for a, t, f in [(5, 5, True), (6, 5, True), (4, 5, False), (9, 5, None), (None, 5, True)]]
    m = model(spark, fact_stage_event=rows)
    assert one(profiling.sla_inconsistency(m))["inconsistent_sla_rows"] == 2
    assert one(profiling.sla_totals(m)) == {"total_rows": 4, "flagged_met": 2, "actually_late": 2}
    pcts = one(profiling.sla_percentages(m))
    assert pcts == {"percentage_flagged_met_sla": Decimal("50.00"),
                    "percentage_late_based_on_elapsed_time": Decimal("50.00")}
    kinds = {r.mismatch_type: r.row_count for r in profiling.sla_mismatch_breakdown(m).collect()}
    assert kinds == {"flag_false_but_should_be_true": 1, "flag_true_but_should_be_false": 1}


def test_empty_input_gives_zero_counts_and_null_percentages(spark):
    m = model(spark)
    assert one(profiling.sla_inconsistency(m))["inconsistent_sla_rows"] == 0
    assert one(profiling.sla_totals(m)) == {"total_rows": 0, "flagged_met": 0, "actually_late": 0}
    r = one(profiling.requisition_readiness(m))
    assert r["total_rows"] == 0 and r["percentage_null_open_date"] is None
    counts = {r.table_name: r.row_count for r in profiling.row_counts(m).collect()}
    assert len(counts) == 12 and set(counts.values()) == {0}


def test_rules_ignore_nulls_and_compare_status_exactly(spark):
    reqs = [dict(req_id="a", open_date=d("2024-02-01"), close_date=d("2024-01-01")),
            dict(req_id="b", open_date=None, close_date=d("2024-01-01")),
            dict(req_id="c", status="Closed"), dict(req_id="d", status="closed")]
    rules = {r.check_id: r.bad_row_count for r in profiling.rule_violations(model(spark, fact_requisition=reqs)).collect()}
    assert rules["5A.1"] == 1 and rules["5A.2"] == 1 and len(rules) == 6


def test_offer_readiness_counts_declines_without_reason(spark):
    offers = [dict(offer_id=str(i), offer_status=s, decline_reason=r)
              for i, (s, r) in enumerate([("Declined", None), ("Declined", "  "), ("Declined", "Pay"),
                                          (" Declined", None), ("Accepted", None)])]
    r = one(profiling.offer_readiness(model(spark, fact_offer=offers)))
    assert r["declined_missing_reason"] == 2
    assert r["percentage_declined_missing_reason"] == Decimal("66.67")


def test_profile_summary_combines_the_checks(spark):
    m = model(spark, dim_source=[("a",), ("a",)],
              fact_job_board_daily=[(d("2024-01-01"), "zz", None)] * 2)
    summary, results = profiling.profile_sources(m)
    rows = {r.table_name: r for r in summary.collect()}
    assert len(rows) == 12 and len(results) == 15
    assert rows["dim_source"].duplicate_pk == 1
    jb = rows["fact_job_board_daily"]
    assert (jb.null_pk, jb.blank_pk, jb.duplicate_pk, jb.orphan_rows) == (2, 0, 1, 2)


def test_compare_tables_detects_copies_and_differences(spark):
    left = spark.createDataFrame([("f1", "West", True), ("f1", "West", True)],
                                 "facility_id string, region string, is_rural boolean")
    same = profiling.compare_tables(left, left.select("*"), "a", "b").collect()[0]
    assert same.is_copy and same.left_only_rows == 0
    other = left.limit(1)
    diff = profiling.compare_tables(left, other, "a", "b").collect()[0]
    assert not diff.is_copy and diff.left_only_rows == 1 and diff.right_only_rows == 0


def test_single_scan_pass_equals_the_individual_checks(spark, data_root):
    import os

    from staffmart.plans.profile_pass import ProfilePass
    from staffmart.sources.loader import load_model
    for scale in ("sf0.01", "odd"):
        model = load_model(spark, os.path.join(data_root, scale))
        individual = profiling.profiling_result_sets(model)
        with ProfilePass(model) as run:
            combined = run.results()
            assert list(combined) == list(individual)
            for name, df in combined.items():
                want = individual[name]
                assert [(f.name, f.dataType) for f in df.schema] == \
                    [(f.name, f.dataType) for f in want.schema], name
                assert df.collect() == want.collect(), name
            assert run.summary(combined).collect() == profiling.profile_summary(individual).collect()


def test_copies_are_found_under_other_names(spark):
    schema = "a string, b string"
    rows = [("x", None), (None, "x"), ("y", "z"), ("y", "z")]
    tables = {"one": spark.createDataFrame(rows, schema), "two": spark.createDataFrame(rows[::-1], schema),
              "swapped": spark.createDataFrame([("x", None), ("x", None), ("y", "z"), ("y", "z")], schema),
              "fewer": spark.createDataFrame(rows[:3], schema), "renamed": spark.createDataFrame(rows, "a string, c string"),
              "empty": spark.createDataFrame([], schema)}
    found = {r.table_name: (r.row_count, r.copy_of) for r in table_copies(tables).collect()}
    assert found == {"one": (4, ["two"]), "two": (4, ["one"]), "swapped": (4, []), "fewer": (3, []),
                     "renamed": (4, []), "empty": (0, [])}
