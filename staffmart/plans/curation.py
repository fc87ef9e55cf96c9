"""Clean and quarantined rows: acting on what the profiling pass finds.

Every source table is split in two.  Of rows equal in every column one remains;
a remaining row is quarantined when any of these reasons holds, else clean:

* ``key``      - its key is NULL or blank, or lacks a part;
* ``conflict`` - another remaining row has the same key;
* ``resent``   - an event with the same content has a smaller id;
* ``orphan``   - one of its references points at no parent row;
* ``rule``     - it breaks a lifecycle rule.

Parents are the tables as delivered, so quarantining a parent never drags its
children along.

What is wrong is found first, in narrow passes over keys and references, and
written as small tables of findings that say what has to be repaired at the
source.  As their size is then known, the one wide pass over each table meets
them in broadcast joins, or in ordinary ones where there is a great deal to
repair.  That pass writes clean and quarantined rows together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staffmart.functions import trimmed
from staffmart.operators.references import dangling_references
from staffmart.plans.refresh import in_parallel
from staffmart.sources.loader import Model, model_from_frames
from staffmart.sources.schema import (
    COMPOSITE_KEYS,
    FOREIGN_KEYS,
    LIFECYCLE_RULES,
    OUTREACH_KEYS,
    PRIMARY_KEYS,
    SCHEMAS,
    STAGE_EVENT_CONTENT,
    Rule,
)
from staffmart.sources.store import TableStore, Written, new_run_id

REASONS = ("key", "conflict", "resent", "orphan", "rule")
KEYS: dict[str, tuple[str, ...]] = {
    **{table: (key,) for table, key in PRIMARY_KEYS.items()}, **COMPOSITE_KEYS,
    "fact_outreach_event": ("outreach_id",)}
CONTENT: dict[str, tuple[str, ...]] = {"fact_stage_event": STAGE_EVENT_CONTENT}


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def row_hash(df: DataFrame) -> Column:
    """A hash of all values; it also takes in which are NULL, as hashing a NULL changes nothing."""
    return F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Complete keys that rows with different values share, with the number of these rows.

    Rows are told apart by their hashes, so that only keys and hashes are shuffled.
    """
    present = df.where(~_any([F.col(k).isNull() for k in keys]))
    return (present.select(*keys, row_hash(df).alias("_row")).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("conflicting_rows"))
            .where(F.col("conflicting_rows") > 1))


def repeated_hashes(df: DataFrame) -> DataFrame:
    """The hashes, as ``_row``, that several rows have."""
    return (df.groupBy(row_hash(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("_row"))


def different_rows(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """One of each group of equal rows, with their number as ``copies``.

    Most rows occur once.  Only those whose hash is in ``repeated`` are grouped as a whole.
    """
    hashed = df.withColumn("_row", row_hash(df))
    once = hashed.join(repeated, "_row", "left_anti").select(*df.columns, F.lit(1).cast("bigint").alias("copies"))
    several = hashed.join(repeated, "_row", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return once.unionByName(several)


def resent_content(df: DataFrame, content: Sequence[str], key: str) -> DataFrame:
    """Content sent under several ids, with the smallest of them as ``first_id``."""
    return (df.groupBy(*content).agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"))
            .where(F.col("first_id") < F.col("last_id")).drop("last_id"))


@dataclass(frozen=True)
class Findings:
    """What is wrong with one table, apart from what each row shows by itself."""

    repeated: DataFrame
    conflicts: DataFrame
    dangling: Mapping[str, DataFrame]
    resent: DataFrame | None = None


def judged_rows(df: DataFrame, keys: Sequence[str], findings: Findings, rules: Sequence[Rule] = (),
                content: Sequence[str] = ()) -> DataFrame:
    """The different rows of a table, with ``copies``, ``reasons`` and ``details``.

    ``reasons`` holds every reason that applies and is empty for clean rows;
    ``details`` names the missing key parts, dangling references and broken
    rules behind them.
    """
    columns = df.columns
    rows = different_rows(df, findings.repeated)
    rows = rows.join(findings.conflicts.select(*keys, F.lit(True).alias("_conflict")), list(keys), "left")
    resent = F.lit(False)
    if findings.resent is not None:
        first = findings.resent.select(*(F.col(c).alias(f"_c_{c}") for c in content), "first_id")
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in content))
        rows = rows.join(first, same, "left")
        resent = F.col(keys[0]) > F.col("first_id")
    for column, values in findings.dangling.items():
        missing = values.select(F.col("key").alias(column), F.lit(True).alias(f"_orphan_{column}"))
        rows = rows.join(missing, column, "left")

    blank = {k: (F.col(k).isNull() | (trimmed(k) == "") if len(keys) == 1 else F.col(k).isNull()) for k in keys}
    orphan = {c: F.col(f"_orphan_{c}").isNotNull() for c in findings.dangling}
    broken = {r.check_id: F.coalesce(F.expr(r.predicate), F.lit(False)) for r in rules}
    holds = {"key": _any(list(blank.values())), "conflict": F.col("_conflict").isNotNull(),
             "resent": F.coalesce(resent, F.lit(False)), "orphan": _any(list(orphan.values())),
             "rule": _any(list(broken.values()))}

    def names(*flags: Mapping[str, Column]) -> Column:
        found = F.array(*(F.when(flag, F.lit(name)) for some in flags for name, flag in some.items()))
        return F.array_compact(found.cast("array<string>"))

    return rows.select(*columns, "copies", names(holds).alias("reasons"),
                       names(blank, orphan, broken).alias("details"))


def curate_sources(store: TableStore, model: Model, parallel_jobs: int = 8) -> DataFrame:
    """Write ``clean_<table>`` and ``quarantine_<table>`` for every source table and commit them together.

    Returns each table's number of rows, surplus copies, quarantined and clean
    rows.  The findings are committed too, as ``conflict_<table>``,
    ``resent_<table>`` and ``dangling_references``.  Clean tables hold the
    source's columns, with ``reasons`` and ``details`` always empty.
    """
    counts, _ = curate(store, model, parallel_jobs)
    return counts


def curate(store: TableStore, model: Model, parallel_jobs: int = 8) -> tuple[DataFrame, list[Written]]:
    """The work of ``curate_sources``; also returns what this run has written."""
    run_id = new_run_id()
    tables = {name: model[name] for name in SCHEMAS}
    found = {f"conflict_{name}": conflicting_keys(df, KEYS[name]) for name, df in tables.items()}
    found |= {f"resent_{name}": resent_content(tables[name], columns, KEYS[name][0])
              for name, columns in CONTENT.items()}
    found |= {f"repeated_{name}": repeated_hashes(df) for name, df in tables.items()}
    found["dangling_references"] = dangling_references(tables, FOREIGN_KEYS + OUTREACH_KEYS)

    def write_finding(name: str) -> Written:
        return store.write_version(name, found[name], run_id, partition_by=(
            ("child", "column") if name == "dangling_references" else ()))

    findings = dict(zip(found, in_parallel(write_finding, found, parallel_jobs), strict=True))

    def read(name: str) -> DataFrame:
        return store.spark.read.schema(found[name].schema).parquet(findings[name].path)

    def split(name: str) -> tuple[dict[str, int], list[Written]]:
        references = read("dangling_references").where(F.col("child") == name)
        judged = judged_rows(
            tables[name], KEYS[name], Findings(
                read(f"repeated_{name}"), read(f"conflict_{name}"),
                {fk.column: references.where(F.col("column") == fk.column)
                 for fk in FOREIGN_KEYS + OUTREACH_KEYS if fk.child == name},
                read(f"resent_{name}") if name in CONTENT else None),
            [r for r in LIFECYCLE_RULES if r.table == name], CONTENT.get(name, ()))
        return _write_split(store, name, judged, run_id)

    split_tables = dict(zip(tables, in_parallel(split, tables, parallel_jobs), strict=True))
    lasting = [w for name, w in findings.items() if not name.startswith("repeated_")]  # hashes tell a reader nothing
    written = [*lasting, *(w for _, parts in split_tables.values() for w in parts)]
    store.commit(run_id, written)
    return store.spark.createDataFrame(
        [(name, counts["row_count"], counts["row_count"] - counts["kept"], counts["quarantined"],
          counts["kept"] - counts["quarantined"]) for name, (counts, _) in split_tables.items()],
        "table_name string, row_count bigint, repeated_rows bigint, quarantined_rows bigint, clean_rows bigint"), written


def _write_split(store: TableStore, name: str, judged: DataFrame,
                 run_id: str) -> tuple[dict[str, int], list[Written]]:
    """Write clean and quarantined rows in one pass, counting them on the way."""
    seen = Observation(f"split {name}")
    quarantined = F.size("reasons") > 0
    rows = (judged.observe(seen, F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
                           F.count(F.lit(1)).alias("kept"),
                           F.count_if(quarantined).alias("quarantined"))
            .withColumn("table_name", F.lit(name))
            .withColumn("state", F.when(quarantined, "quarantined").otherwise("clean")).drop("copies"))
    whole = store.write_version(f"curated_{name}", rows, run_id, partition_by=("state",))
    counts = seen.get
    sizes = {"clean": counts["kept"] - counts["quarantined"], "quarantined": counts["quarantined"]}
    for state, size in sizes.items():
        if not size:  # no row made the folder of this state
            nothing = store.spark.createDataFrame([], rows.drop("state").schema)
            store.stamped(nothing).write.parquet(f"{whole.path}/state={state}")
    return counts, [Written(f"clean_{name}", f"{whole.path}/state=clean", sizes["clean"]),
                    Written(f"quarantine_{name}", f"{whole.path}/state=quarantined", sizes["quarantined"])]


def curated_model(store: TableStore, written: Sequence[Written] | None = None) -> Model:
    """The clean rows of a curation, by default the newest, as source tables for any job of this package."""
    paths = ({w.table_name: w.path for w in written} if written is not None
             else {f"clean_{name}": store.current_path(f"clean_{name}") for name in SCHEMAS})
    return model_from_frames(store.spark, {
        name: store.spark.read.parquet(paths[f"clean_{name}"]).select(*schema.names)
        for name, schema in SCHEMAS.items()})
