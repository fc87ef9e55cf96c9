"""Passages that repeat earlier documents, found by relative Lempel-Ziv parsing.

Every document is written as a sequence of factors: stretches that also stand,
word for word, in a document with a smaller id, and the words between them.
The corpus is the reference.  Its blocks are indexed by the places where each
run of ``window`` words occurs first, so a document is parsed against all of
them at once: a factor starts where the index knows the next ``window`` words,
and goes on as long as the reference goes on alike.  Runs across the border of
two factors have an entry of their own in the index and are looked up like all
others.  Every factor has at least ``window`` words, and together they cover
exactly the words that lie in a repeated run.

Words are what white space (U+0020, U+0009 to U+000D) separates.  Runs are
compared by 64-bit hashes.  Null texts have no words, null ids come before all
others, and rows that share an id are never copies of each other.  Texts with
fewer than ``window`` words stay as they are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staffmart.llm.blocks import deal, packed, parts, spans, unpacked
from staffmart.llm.textbytes import Texts, mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = "array<struct<start:int,words:int,source_id:bigint,source_start:int>>"


@dataclass
class _Runs:
    """All runs of words of a block in text order, its documents in the order of their ids."""

    rows: pa.Table
    n_words: np.ndarray  # of each document
    keys: np.ndarray  # hash of each run
    doc: np.ndarray  # row of its document
    start: np.ndarray  # its first word within the document
    first: np.ndarray  # the first run of the block with the same hash
    asked: np.ndarray  # runs that are the first of their kind, by part of the index
    cuts: np.ndarray  # where each part starts in them

    @classmethod
    def of(cls, table: pa.Table, window: int, n_parts: int) -> _Runs:
        rows = table.sort_by([("_key", "ascending"), ("_text", "ascending")])
        found = [(texts.hashes(a, b), at + texts.text_of(a)) for at, texts, a, b in spans(rows, Texts.words)]
        words, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        n_words = np.bincount(owner, minlength=rows.num_rows)
        n = max(0, len(words) - window + 1)
        keys = np.zeros(n, np.uint64)
        for i in range(window):
            keys = keys * _BASE + words[i:i + n]
        at = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
        keys, doc = mix(keys[at]), owner[at]
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        first = np.empty(len(order), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        asked = np.sort(order[new])
        part = keys[asked] % np.uint64(n_parts)
        return cls(rows, n_words, keys, doc, at - (np.cumsum(n_words) - n_words)[doc], first,
                   asked[np.argsort(part, kind="stable")],
                   np.concatenate([[0], np.cumsum(np.bincount(part.astype(np.int64), minlength=n_parts))]))


def _ask(table: pa.Table, window: int, n_parts: int) -> pa.Table:
    """One row for each part of the index, with the runs of the block that belong there."""
    runs = _Runs.of(table, window, n_parts)
    ids, out = runs.rows["_key"].to_numpy(), []
    for part, (a, b) in enumerate(itertools.pairwise(runs.cuts)):
        if b > a:
            at = runs.asked[a:b]
            out.append((part, table["block"][0].as_py(), runs.keys[at].tobytes(), packed(ids[runs.doc[at]]),
                        packed(np.diff(runs.start[at], prepend=0).astype(np.int32))))
    columns = list(zip(*out, strict=True)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["part", "block", "keys", "ids", "starts"])


def _answer(table: pa.Table) -> pa.Table:
    """For each row of questions, which runs stand in an earlier document, and where."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
    sizes = [len(k) for k in keys]
    ids = np.concatenate([unpacked(x.as_py(), n, np.int64) for x, n in zip(table["ids"], sizes, strict=True)])
    starts = np.concatenate([np.cumsum(unpacked(x.as_py(), n, np.int32), dtype=np.int32)
                             for x, n in zip(table["starts"], sizes, strict=True)])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    holder = np.flatnonzero(ids[order] == least[group])  # the runs in the first document of their kind
    source = np.empty(len(order), np.int64)
    chosen = np.empty(len(least), np.int64)
    chosen[group[holder]] = order[holder]
    source[order] = chosen[group]
    known = ids[source] < ids
    flags, ids_found, shifts = [], [], []
    for a, b in itertools.pairwise(np.cumsum([0, *sizes])):
        at = a + np.flatnonzero(known[a:b])
        flags.append(packed(np.packbits(known[a:b])))
        ids_found.append(packed(ids[source[at]]))
        shifts.append(packed(starts[source[at]] - starts[at]))
    return pa.table([table["block"], table["part"], pa.array(flags, pa.binary()), pa.array(ids_found, pa.binary()),
                     pa.array(shifts, pa.binary())], names=["block", "part", "known", "ids", "shifts"])


def _parse(table: pa.Table, answers: pa.Table, window: int, n_parts: int) -> pa.Table:
    """The factors of each document of a block, and its words outside them."""
    runs = _Runs.of(table, window, n_parts)
    ids = runs.rows["_key"].to_numpy()
    source_id, source_start = ids[runs.doc], runs.start.astype(np.int64)
    for answer in answers.to_pylist():
        at = runs.asked[runs.cuts[answer["part"]]:runs.cuts[answer["part"] + 1]]
        known = at[np.unpackbits(unpacked(answer["known"], (len(at) + 7) // 8, np.uint8), count=len(at)).astype(bool)]
        source_id[known] = unpacked(answer["ids"], len(known), np.int64)
        source_start[known] += unpacked(answer["shifts"], len(known), np.int32)
    source_id, source_start = source_id[runs.first], source_start[runs.first]

    again = np.flatnonzero(source_id < ids[runs.doc])
    doc, start, source_id, source_start = runs.doc[again], runs.start[again], source_id[again], source_start[again]
    offsets = np.concatenate([[0], np.cumsum(runs.n_words)])
    covered = np.zeros(offsets[-1] + 1, np.int64)
    at = offsets[doc] + start
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    kept = np.cumsum(covered)[:-1] == 0

    begins = np.ones(len(again), bool)  # where the reference doesn't go on like the document
    begins[1:] = ((np.diff(again) != 1) | (np.diff(doc) != 0) | (np.diff(source_id) != 0)
                  | (np.diff(source_start) != 1))
    heads = np.flatnonzero(begins)
    lengths = np.diff(np.append(heads, len(again))) + window - 1
    factors = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc[heads], np.arange(runs.rows.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start[heads], pa.int32()), pa.array(lengths, pa.int32()),
                                    pa.array(source_id[heads]), pa.array(source_start[heads], pa.int32())],
                                   names=["start", "words", "source_id", "source_start"]))
    texts = [b" ".join(itertools.compress(text.as_py().encode().split(), kept[a:b])).decode()
             for text, (a, b) in zip(runs.rows["_text"], itertools.pairwise(offsets), strict=True)]
    left = np.add.reduceat(np.append(kept, False), offsets[:-1]) * (runs.n_words > 0)
    return pa.table([runs.rows["doc_id"], pa.array(runs.n_words), pa.array(runs.n_words - left),
                     pa.array(texts, pa.string()), factors],
                    names=["doc_id", "n_words", "n_removed", "text", "factors"])


def drop_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Each document without the words that lie in runs of ``window`` words known from earlier documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by
    one space as ``text``, and ``factors``: first word, number of words and the
    place in an earlier document, where a null id shows as the least number.
    """
    dealt, total = deal(docs, block_bytes=block_bytes)
    n_parts = parts(total)
    asked = dealt.groupBy("block").applyInArrow(
        lambda table: _ask(table, window, n_parts),
        "part bigint, block bigint, keys binary, ids binary, starts binary")
    answers = asked.groupBy("part").applyInArrow(
        _answer, "block bigint, part bigint, known binary, ids binary, shifts binary")
    schema = docs.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("text", "string")

    def parse(rows: pa.Table, found: pa.Table) -> pa.Table:
        return _parse(rows, found, window, n_parts)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        parse, f"{schema.simpleString()[7:-1]},factors:{_FACTOR}")
