"""Typed loading of the raw recruiting tables.

``load_model`` returns a lazy name-to-DataFrame mapping.  Each table is read
with its declared schema: the file's own schema is checked first (footer
metadata only, no data scan) and the job fails on a missing column or a type
that cannot be read as the declared one.  Values pass through unchanged - no
trimming, filtering or de-duplication - so that the profiling checks see the
defects as delivered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructType,
    ShortType,
    TimestampNTZType,
)

from staffmart.sources.schema import SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or holds an unreadable type."""


#: From the narrowest to the widest; each can be read as any after it.
_INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())


def _readable_as(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if found in _INTEGERS and declared in _INTEGERS:
        return _INTEGERS.index(found) < _INTEGERS.index(declared)
    if isinstance(declared, TimestampNTZType) and isinstance(found, DateType):
        return True
    if isinstance(declared, DecimalType) and isinstance(found, DecimalType):
        return (declared.scale >= found.scale
                and declared.precision - declared.scale >= found.precision - found.scale)
    if isinstance(declared, DecimalType) and found in _INTEGERS[:3]:
        return declared.precision - declared.scale >= 10
    return False


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is readable."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, failing fast on a mismatch."""
    declared = schema if schema is not None else SCHEMAS[name]
    raw = spark.read.parquet(path)
    check_schema(name, raw.schema, declared)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Model(Mapping[str, DataFrame]):
    """Lazy mapping from table name to its typed DataFrame.

    A table is opened (and its schema checked) the first time it is used, so a
    job that touches three tables never opens the other nine.
    """

    def __init__(self, spark: SparkSession, location: str,
                 path_template: str = "{location}/{name}.parquet",
                 tables: Iterable[str] = SOURCE_TABLES,
                 overrides: Mapping[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.path_template = path_template
        self._names = tuple(tables)
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return self.path_template.format(location=self.location, name=name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._names:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def open_all(self, names: Iterable[str] | None = None, workers: int = 8) -> None:
        """Open (and schema-check) several tables concurrently.

        Reading a footer is a short driver-side request per table; issuing
        them together hides the round trips to the file system.
        """
        todo = [n for n in (names if names is not None else self._names) if n not in self._frames]
        if not todo:
            return
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(todo)))) as pool:
            frames = list(pool.map(lambda n: read_table(self.spark, self.path(n), n), todo))
        self._frames.update(zip(todo, frames))


def load_model(spark: SparkSession, location: str, **kwargs) -> Model:
    """Open the recruiting tables stored under ``location`` (one parquet each)."""
    return Model(spark, location, **kwargs)


def model_from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Model:
    """A model over DataFrames that are already typed (for example from a catalog)."""
    return Model(spark, "", tables=tuple(frames), overrides=frames)


def ingest_report(model: Model, tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Open every table with its declared schema and report rows and columns.

    Opening checks each schema eagerly, so a missing column or unreadable type
    fails the job before any row is returned.
    """
    tables = list(tables)
    if isinstance(model, Model):
        model.open_all(tables)
    frames = [(name, model[name]) for name in tables]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count"))
        for name, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
