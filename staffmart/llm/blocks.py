"""Dealing documents into blocks of bounded size that take questions to an index.

Operators that look every part of every text up in the whole corpus work in
three steps.  A block reads its texts and sends what it wants to know, packed
by the part of the index that knows it.  Each part answers all blocks.  The
block then reads its texts again, beside the answers.  Equal questions of a
block are sent once, so even what stands in every document costs a part of the
index no more than one question for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.textbytes import Texts, slices

LOWEST = -(1 << 63)


def deal(docs: DataFrame, *columns: str, block_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """The documents as ``block``, ``doc_id``, ``_key``, ``_text`` and ``columns``, and the bytes of all texts.

    A block is picked by a hash of the document id, or of the text if the id is
    null.  ``_key`` orders documents, with null ids first; null texts are empty.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    text = F.coalesce(F.col("text"), F.lit(""))
    name = F.coalesce(F.xxhash64("doc_id"), F.lit(0)) + F.when(F.col("doc_id").isNull(), F.crc32(text)).otherwise(0)
    block = F.pmod(F.xxhash64(name), F.lit(1 + total // block_bytes)).cast("long")
    return docs.select(block.alias("block"), "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
                       .alias("_key"), text.alias("_text"), *columns), total


def parts(total_bytes: int, part_bytes: int = 24 << 20) -> int:
    """Parts of an index over texts of so many bytes, such that each can be searched in memory."""
    return 1 + total_bytes // part_bytes


def spans(table: pa.Table, find) -> Iterator[tuple[int, Texts, np.ndarray, np.ndarray]]:
    """Row number, texts, starts and ends of what ``find`` locates in ``_text``, some rows at a time."""
    at = 0
    for batch in table.select(["_text"]).combine_chunks().to_batches():
        for part in slices(batch, "_text"):
            texts = Texts.of(part.column("_text"))
            yield at, texts, *find(texts)
            at += part.num_rows


def packed(values: np.ndarray) -> bytes:
    """The values compressed, which makes repeated and small ones cost next to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    """``count`` values that were packed as ``kind``."""
    if not count:
        return np.empty(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()
