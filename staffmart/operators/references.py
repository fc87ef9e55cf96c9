"""References between tables: which values point at no parent row, and how often.

All relationships are checked in one aggregation.  Every table contributes the
keys that it offers as a parent together with the references that it makes as a
child, so it is read once however many relationships it takes part in.  Keys
are counted map-side, so a dominant value costs one row per task before the
shuffle, and no join is needed: a value dangles if no parent offered it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.operators.quality import union_all
from staffmart.sources.schema import ForeignKey


def _places(foreign_keys: Sequence[ForeignKey]) -> dict[ForeignKey, tuple[int, int]]:
    """The number of the parent key that each relationship points at, and its place among those that do."""
    parents: dict[tuple[str, str], list[ForeignKey]] = defaultdict(list)
    for fk in foreign_keys:
        parents[fk.parent, fk.parent_column or fk.column].append(fk)
    return {fk: (number, place) for number, fks in enumerate(parents.values())
            for place, fk in enumerate(fks)}


def _unmatched(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey],
               places: Mapping[ForeignKey, tuple[int, int]]) -> DataFrame:
    """``parent``, ``key`` and the rows ``n0``, ``n1``, ... that use it, for keys without a parent row."""
    uses: dict[str, dict[tuple[int, int], str]] = defaultdict(dict)
    for fk, (parent, place) in places.items():
        uses[fk.parent][parent, -1] = fk.parent_column or fk.column
        uses[fk.child][parent, place] = fk.column
    stacked = union_all(
        tables[name].select(F.explode(F.array(*(
            F.struct(F.lit(parent).alias("parent"), F.lit(place).alias("place"),
                     F.col(column).cast("string").alias("key"))
            for (parent, place), column in columns.items()))).alias("use")).select("use.*")
        for name, columns in uses.items())
    width = 1 + max(place for _, place in places.values())
    return (stacked.where(F.col("key").isNotNull()).groupBy("parent", "key")
            .agg(F.max(F.col("place") < 0).alias("found"),
                 *(F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(width)))
            .where(~F.col("found")).drop("found"))


def dangling_references(tables: Mapping[str, DataFrame],
                        foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """``child``, ``column``, ``key`` and ``row_count`` of every value that points at no parent row.

    Values compare exactly, so a padded or blank one dangles; NULL never does.
    """
    places = _places(foreign_keys)

    def use(fk: ForeignKey) -> Column:
        parent, place = places[fk]
        return F.when(F.col("parent") == parent, F.struct(
            F.lit(fk.child).alias("child"), F.lit(fk.column).alias("column"), "key",
            F.col(f"n{place}").alias("row_count")))

    return (_unmatched(tables, foreign_keys, places)
            .select(F.explode(F.array(*map(use, foreign_keys))).alias("use")).select("use.*")
            .where(F.col("row_count") > 0))


def orphan_counts(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """``tablenames_and_foreign_key, orphan_count`` per relationship, zeros kept."""
    places = _places(foreign_keys)
    totals = _unmatched(tables, foreign_keys, places).agg(*(
        F.coalesce(F.sum(F.when(F.col("parent") == parent, F.col(f"n{place}"))), F.lit(0)).alias(f"t{i}")
        for i, (parent, place) in enumerate(places[fk] for fk in foreign_keys)))
    return totals.select(F.explode(F.array(*(
        F.struct(F.lit(fk.label).alias("tablenames_and_foreign_key"), F.col(f"t{i}").alias("orphan_count"))
        for i, fk in enumerate(foreign_keys)))).alias("r")).select("r.*")
