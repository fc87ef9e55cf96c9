"""Versioned, append-only table store for published marts and dimensions.

Parquet has no transactions, and an in-place overwrite is neither atomic nor
safe when the same plan reads the path.  The store therefore never rewrites or
deletes anything:

* every write goes to a fresh folder ``<root>/tables/<name>/run=<run_id>``;
* a run becomes visible only when its commit, one row per table, is written to
  a folder of its own in the log, ``<root>/_commits/run=<run_id>``, after all of
  the run's tables were written.  Runs never share a folder, so any number of
  them can commit at the same time;
* the current version of a table is the one named by the newest commit.

A run that fails or is stopped before its commit leaves only unreferenced
folders, so the previous versions stay current; running it again produces a
complete new version.  The root comes from ``spark.staffmart.store`` or, when
that is unset, from ``<spark.sql.warehouse.dir>/staffmart`` - both shared
locations on a cluster.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

STORE_CONF = "spark.staffmart.store"

_COMMIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("committed_at", TimestampType(), False),
    StructField("table_name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("row_count", LongType(), True),
])


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/staffmart"
    return root.rstrip("/")


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Written:
    table_name: str
    path: str
    row_count: int | None = None


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/tables/{name}/run={run_id}"

    @staticmethod
    def stamped(df: DataFrame) -> DataFrame:
        """The rows with their load time as ``created_ts``."""
        return df.withColumn("created_ts", F.localtimestamp())

    def write_version(self, name: str, df: DataFrame, run_id: str,
                      partition_by: Sequence[str] = ()) -> Written:
        """Write ``df`` (with a ``created_ts`` load time) as a new, uncommitted version."""
        path = self.version_path(name, run_id)
        self.stamped(df).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return Written(name, path)

    def commit(self, run_id: str, written: Iterable[Written]) -> None:
        """Make a run's versions current by adding its commit to the log."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, now, w.table_name, w.path, w.row_count) for w in written]
        if rows:
            (self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
             .coalesce(1).write.mode("append").parquet(f"{self.commit_log}/run={run_id}"))

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        try:
            log = self.history()
        except AnalysisException:
            return None
        latest = (log.where(F.col("table_name") == name)
                  .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
                  .select("path").limit(1).collect())
        return latest[0]["path"] if latest else None

    def read_current(self, name: str, with_stamp: bool = False) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"no committed version of {name} under {self.root}")
        df = self.spark.read.parquet(path)
        return df if with_stamp else df.drop("created_ts")

    def history(self) -> DataFrame:
        """One row per table of every committed run, also of runs that logged to ``_commits`` itself."""
        return (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True)
                .parquet(self.commit_log))
