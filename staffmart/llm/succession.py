"""Fingerprints of documents compared with an edited copy and with their successor.

Shows how far the fingerprints of ``digests`` tell an edit from another text:
every document is compared with a copy whose last quarter comes from the next
document by id, and with the next document itself.

The documents are dealt into ranges of ids.  The first document of a range is
also sent to the end of the range before it, so that each range can be read as
a stream that holds one document at a time besides the current batch.

Null texts count as empty and null ids come first.  Rows that share an id
follow one another in the order of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.digests import digests, likeness, to_hex
from staffmart.llm.textbytes import Texts, slices

_LOWEST = -(1 << 63)


def id_ranges(docs: DataFrame, n_ranges: int) -> DataFrame:
    """The columns ``_key``, ``_text``, ``_range`` and ``_ahead`` of all documents.

    ``_ahead`` marks the copies of documents that follow the last one of a
    range; the documents with the lowest id also follow the very last range.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LOWEST)).alias("_key"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("_text"))
    parts = [i / n_ranges for i in range(1, n_ranges)] or [0.5]
    found = rows.agg(F.percentile_approx("_key", parts, 100 * n_ranges).alias("cuts"),
                     F.min("_key").alias("least")).first()
    least = found["least"]
    cuts = sorted({c for c in found["cuts"] or [] if c > least}) if n_ranges > 1 else []
    starts = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    own = F.size(F.filter(starts, lambda start: start <= F.col("_key")))
    ahead = (F.when(F.col("_key") == F.lit(least), F.lit(len(cuts)))
             .when(F.array_contains(starts, F.col("_key")), own - 1))
    places = F.array(F.struct(own.alias("_range"), F.lit(False).alias("_ahead")),
                     F.struct(ahead.alias("_range"), F.lit(True).alias("_ahead")))
    return (rows.select("*", F.explode(F.filter(places, lambda p: p["_range"].isNotNull())).alias("_place"))
            .select("_key", "doc_id", "_text", "_place.*"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited copy, with their likeness."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (id_ranges(docs, n).repartitionById(n, F.col("_range"))
             .sortWithinPartitions("_range", "_ahead", "_key", "_text").select("doc_id", "_text", "_ahead"))
    schema = docs.select("doc_id").schema
    for name, kind in (("n_chars", "long"), ("edited_sha256", "string"), ("fingerprint", "string"),
                       ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")):
        schema = schema.add(name, kind)
    return dealt.mapInArrow(_compare, schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None  # the last document, whose successor is still to come
    for batch in batches:
        for part in slices(batch, "_text"):
            rows = pa.concat_batches([held, part]) if held is not None else part
            if rows.num_rows > 1:
                yield _pairs(rows)
            held = rows.slice(rows.num_rows - 1)


def _pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compare every document but the last with the one after it."""
    texts = rows.column("_text").to_pylist()
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:], strict=False)]
    plain = digests(Texts.of(rows.column("_text")))
    changed = digests(Texts.of(pa.array(edited, pa.large_string())))
    out = pa.RecordBatch.from_arrays(
        [rows.column("doc_id").slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(to_hex(plain[:-1])),
         pa.array(to_hex(changed)), pa.array(likeness(plain[:-1], changed)),
         pa.array(likeness(plain[:-1], plain[1:]))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    ahead = rows.column("_ahead").to_numpy(zero_copy_only=False)[:-1]
    return out.filter(pa.array(np.logical_not(ahead)))
