"""Helpers that compare a Spark result with a DuckDB reference query over the
same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "staffmart" / "plans" / "sql"
TABLES = ("dim_source", "dim_role", "dim_facility", "dim_recruiter", "dim_campaign",
          "fact_candidate", "fact_requisition", "fact_application", "fact_offer",
          "fact_hire_hris", "fact_stage_event", "fact_job_board_daily", "fact_outreach_event")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(location: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else Decimal(repr(v))
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalise(rows, ordered: bool) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def compare(spark_df, location: str, name: str, ordered: bool = False) -> str | None:
    """None when the Spark result equals the reference query, else a message."""
    cols, ref = duckdb_rows(location, name)
    got_cols = spark_df.columns
    if got_cols != cols:
        return f"columns differ: spark {got_cols} vs reference {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], ordered)
    want = normalise(ref, ordered)
    if got == want:
        return None
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    return (f"{len(got)} rows vs {len(want)} reference rows; "
            f"missing e.g. {missing}; unexpected e.g. {extra}")
