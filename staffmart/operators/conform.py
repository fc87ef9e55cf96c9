"""Building blocks of conformed dimensions.

A conformed dimension collects hand-typed labels from several columns,
merges spellings that differ only in case and outer spaces, numbers the
members 1..N in name order and appends one explicit ``Unknown`` member that
facts point to when their reference is missing or unmatched.

Labels are matched on ``upper(clean(label))``; ``clean`` trims U+0020 spaces
only, so tabs and no-break spaces keep labels apart, and there is no synonym
map.  Lookups join only ordinary (not Unknown) members, so a real label
``Unknown`` can never make a lookup fan out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.functions import clean
from staffmart.operators.quality import union_all
from staffmart.operators.ranking import number_rows


def match_key(c: Column | str) -> Column:
    """The key labels are conformed on: upper case of the cleaned label."""
    return F.upper(clean(c))


def conform_labels(sources: Sequence[tuple[DataFrame, str, str]], name: str, upper: str) -> DataFrame:
    """Distinct conformed labels from several ``(frame, column, note)`` sources.

    One row per ``upper(clean(label))``: the smallest cleaned label in the
    group (binary order), the group key, and the alphabetically first
    ``note`` (``table.column``) holding the group.  Each source is reduced to
    its distinct labels before the union, so the shuffle carries labels, not rows.
    """
    parts = [
        df.select(clean(F.col(col)).alias("_label")).where(F.col("_label").isNotNull())
        .distinct().select("_label", F.lit(note).alias("_note"))
        for df, col, note in sources
    ]
    return (union_all(parts)
            .groupBy(F.upper("_label").alias(upper))
            .agg(F.min("_label").alias(name), F.min("_note").alias("source_notes"))
            .select(name, upper, "source_notes"))


def add_unknown_member(dim: DataFrame, key: str, values: Mapping[str, object]) -> DataFrame:
    """Append one ``is_unknown`` member with key N+1, unless a flagged member exists.

    The extra row is derived from an aggregate over the dimension itself, so
    an empty dimension still gets its Unknown member (key 1).
    """
    stats = dim.agg(
        F.coalesce(F.max(key), F.lit(0)).alias("_n"),
        F.coalesce(F.count_if(F.col("is_unknown")), F.lit(0)).alias("_flagged"))
    cols = []
    for f in dim.schema.fields:
        if f.name == key:
            cols.append((F.col("_n") + 1).cast(f.dataType).alias(key))
        elif f.name == "is_unknown":
            cols.append(F.lit(True).alias("is_unknown"))
        elif f.name in values:
            v = values[f.name]
            cols.append((v if isinstance(v, Column) else F.lit(v)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    unknown = stats.where(F.col("_flagged") == 0).select(*cols)
    return dim.unionByName(unknown)


def conformed_dimension(labels: DataFrame, key: str, name: str, upper: str,
                        unknown_note: str) -> DataFrame:
    """Keys 1..N by the upper-case name (binary order), then the Unknown member."""
    numbered = number_rows(labels, [F.col(upper).asc()], key)
    members = numbered.select(
        F.col(key), F.col(name), F.col(upper), F.lit(False).alias("is_unknown"),
        F.col("source_notes"))
    return add_unknown_member(members, key, {name: "Unknown", upper: "UNKNOWN",
                                             "source_notes": unknown_note})


def unknown_key(dim: DataFrame, key: str) -> Column:
    """The Unknown member's key as a scalar subquery column (computed once)."""
    return dim.where(F.col("is_unknown")).agg(F.min(key)).scalar()


def ordinary_members(dim: DataFrame) -> DataFrame:
    return dim.where(~F.col("is_unknown"))


def lookup_key(df: DataFrame, label: Column, dim: DataFrame, upper: str, key: str,
               out: str) -> DataFrame:
    """Add ``out`` = key of the ordinary member whose ``upper`` equals
    ``upper(clean(label))``, NULL when there is none."""
    members = ordinary_members(dim).select(F.col(upper).alias("_match"), F.col(key).alias(out))
    return (df.withColumn("_match", match_key(label))
            .join(members, on="_match", how="left")
            .drop("_match"))


def resolve_reference(refs: DataFrame, id_col: str, label: str, dim: DataFrame, upper: str,
                      key: str, out: str, flag: str | None = None) -> DataFrame:
    """Map each distinct id of a descriptive table to one conformed key.

    Each row of ``refs`` resolves its ``label`` to an ordinary member, or to
    the Unknown member when it has none; an id repeated in ``refs`` takes the
    lowest resulting key.  With ``flag``, the id is also flagged true when any
    of its rows says true (NULL counts as false).  The result has one row per
    distinct id, so joining it never multiplies fact rows.
    """
    resolved = lookup_key(refs.where(F.col(id_col).isNotNull()), F.col(label), dim, upper, key, "_k")
    resolved = resolved.withColumn("_k", F.coalesce(F.col("_k"), unknown_key(dim, key)))
    aggs = [F.min("_k").alias(out)]
    if flag is not None:
        aggs.append(F.coalesce(F.max(F.coalesce(F.col(flag), F.lit(False))), F.lit(False))
                    .alias(flag))
    return resolved.groupBy(id_col).agg(*aggs)
