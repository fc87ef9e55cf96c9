"""Phrases that occur more often than their parts would suggest, per language.

Documents are dealt into blocks, and each block gets a bidirectional FM-index
over the numbers of its words.  Starting from single words, intervals of the
index are extended by one word at a time, alternately to the left and to the
right, which lists every phrase of up to ``max_words`` words with its count in
the block.  The counts are summed over all blocks by the phrase's hash; the text
of each phrase that is frequent enough then comes from the first block that has it.

Texts are lower-cased from A to Z and cut into pieces at punctuation and line
breaks; no phrase crosses from one piece to the next.  Words are separated by
spaces and tabs.  Null texts hold no words, and a null language is ``und``.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmart.llm.blocks import deal, packed, parts, spans, unpacked
from staffmart.llm.textbytes import Texts, mix
from staffmart.operators.ranking import ensure_checkpoint_dir

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True


@dataclass
class Intervals:
    """Where phrases stand in both directions of an index: first place in each, and number of places."""

    left: np.ndarray
    right: np.ndarray
    size: np.ndarray


class Direction:
    """One half of the index: places sorted by what follows, with the symbol before each of them.

    Sorting by three symbols is enough for phrases of four words.
    """

    def __init__(self, text: np.ndarray, n_symbols: int) -> None:
        symbols = np.uint64(n_symbols)
        ahead = np.concatenate([text, np.zeros(2, np.uint64)])
        _, pairs = np.unique(ahead[:-1] * symbols + ahead[1:], return_inverse=True)
        self.places = np.argsort(pairs[:len(text)].astype(np.uint64) * symbols + ahead[2:], kind="stable")
        self.before = np.concatenate([[np.uint64(0)], text[:-1]])[self.places]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text.astype(np.int64), minlength=n_symbols))])
        self.step = np.empty(len(text), np.int64)  # from each place to that of the symbol before it
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))

    def extend(self, at: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put each symbol found before a phrase in front of it.

        Returns the first place here and in the other direction, the size, and
        a place of this direction from which the new phrase is one step away.
        """
        owner = np.repeat(np.arange(len(at)), size)
        index = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(at, size)
        key = owner.astype(np.uint64) << np.uint64(32) | self.before[index]
        order = np.argsort(key, kind="stable")
        key, index = key[order], index[order]
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        counts = np.diff(np.append(heads, len(key)))
        owner = (key[heads] >> np.uint64(32)).astype(np.int64)
        smaller = heads - (np.cumsum(size) - size)[owner]
        real = (key[heads] & np.uint64(0xFFFFFFFF)) > 0  # not the border of a piece
        first = index[heads]
        return self.step[first][real], (other[owner] + smaller)[real], counts[real], first[real]


@dataclass
class Shard:
    """The words of a block in text order, with one empty place after each piece."""

    rows: pa.Table
    words: np.ndarray  # hash of each word and its language, 0 between pieces
    doc: np.ndarray
    begin: np.ndarray  # bytes of each word within its text
    end: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Shard:
        salts = rows["_salt"].to_numpy().astype(np.int64).view(np.uint64)
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for at, texts, begin, end in spans(rows, _words):
            doc = texts.text_of(begin)
            breaks = np.cumsum(_BREAK[texts.data])
            last = np.ones(len(begin), bool)
            last[:-1] = (doc[1:] != doc[:-1]) | (breaks[begin[1:]] != breaks[end[:-1] - 1])
            slot = np.arange(len(begin)) + np.cumsum(last) - last
            hashes = np.zeros(len(begin) + int(last.sum()), np.uint64)
            hashes[slot] = np.maximum(mix(texts.hashes(begin, end) ^ salts[at + doc]), np.uint64(1))
            columns[0].append(hashes)
            for column, values in zip(columns[1:], (at + doc, begin - texts.offsets[doc], end - texts.offsets[doc]),
                                      strict=True):
                spread = np.zeros(len(hashes), np.int64)
                spread[slot] = values
                column.append(spread)
        return cls(rows, *(np.concatenate(c) for c in columns))

    def phrases(self, length: int) -> np.ndarray:
        """Hash of the phrase of so many words at each place, whatever lies between."""
        ahead = np.concatenate([self.words, np.zeros(length, np.uint64)])
        out = np.full(len(self.words), length, np.uint64)
        for i in range(length):
            out = out * _BASE + ahead[i:i + len(out)]
        return mix(out)

    def counted(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes and counts of all phrases, by number of words."""
        distinct, text = np.unique(np.append(self.words, np.uint64(0)), return_inverse=True)
        text = text[:-1].astype(np.uint64)
        n = len(text)
        forward, backward = Direction(text, len(distinct)), Direction(text[::-1], len(distinct))
        size = np.diff(forward.starts)[1:]
        found = Intervals(forward.starts[1:-1], backward.starts[1:-1], size)
        begin = forward.places[found.left]
        for length in range(1, max_words + 1):
            yield self.phrases(length)[begin], found.size
            if length == max_words:
                return
            if length % 2:
                left, right, size, near = forward.extend(found.left, found.right, found.size)
                begin = forward.places[near] - 1
            else:
                right, left, size, near = backward.extend(found.right, found.left, found.size)
                begin = n - backward.places[near] - length
            found = Intervals(left, right, size)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    capital = (texts.data >= 0x41) & (texts.data <= 0x5A)
    texts.data = texts.data + capital.astype(np.uint8) * np.uint8(32)
    return texts.runs(~_BETWEEN[texts.data])


def _totals(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each language and its number of words."""
    salts = shard.rows["_salt"].to_numpy().astype(np.int64).view(np.uint64)
    keys, at = np.unique(mix(salts), return_inverse=True)
    return keys, np.bincount(at[shard.doc[shard.words > 0]], minlength=len(keys))


def _count(table: pa.Table, max_words: int, n_parts: int) -> pa.Table:
    """One row for each part of the phrases' hashes, with the counts of the block."""
    shard = Shard.of(table)
    keys, counts = (np.concatenate(x) for x in zip(_totals(shard), *shard.counted(max_words), strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    width = (1 << 64) // n_parts + 1
    cuts = np.searchsorted(keys, np.array([i * width for i in range(n_parts)], np.uint64))
    rows = [(part, table["block"][0].as_py(), b - a, packed(np.diff(keys[a:b], prepend=np.uint64(0))),
             packed(counts[a:b].astype(np.int64)))
            for part, (a, b) in enumerate(itertools.pairwise([*cuts.tolist(), len(keys)])) if b > a]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["part", "block", "size", "keys", "counts"])


def _sum(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases that are frequent in all blocks together, each sent to the first block that has it."""
    sizes = table["size"].to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(x.as_py(), n, np.uint64), dtype=np.uint64)
                           for x, n in zip(table["keys"], sizes, strict=True)])
    counts = np.concatenate([unpacked(x.as_py(), n, np.int64) for x, n in zip(table["counts"], sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
    total = np.add.reduceat(counts[order], heads)
    frequent = total >= min_count
    first, total = order[heads[frequent]], total[frequent]
    order = np.argsort(first)
    first, total = first[order], total[order]
    cuts = np.searchsorted(first, np.cumsum([0, *sizes]))
    return pa.table([table["block"], pa.array([keys[first[a:b]].tobytes() for a, b in itertools.pairwise(cuts)]),
                     pa.array([total[a:b].tobytes() for a, b in itertools.pairwise(cuts)])],
                    names=["block", "keys", "counts"])


def _spell(table: pa.Table, answers: pa.Table, max_words: int) -> pa.Table:
    """The text of the phrases that were sent to this block."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_py(), np.uint64) for k in answers["keys"])])
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(c.as_py(), np.int64) for c in answers["counts"])])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    out: list[tuple[str, str, int, int]] = []

    def wanted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First places of the wanted hashes, and the numbers of these."""
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == hashes)
        which, first = np.unique(at[hit], return_index=True)
        return hit[first], which

    if len(keys):
        shard = Shard.of(table)
        salts = table["_salt"].to_numpy().astype(np.int64).view(np.uint64)
        langs = table["_lang"].to_pylist()
        out += [(langs[place], "", 0, int(counts[i])) for place, i in zip(*wanted(mix(salts)), strict=True)]
        inside = shard.words > 0
        whole = np.ones(len(inside), bool)
        for length in range(1, max_words + 1):
            whole[:len(whole) - length + 1] &= inside[length - 1:]
            whole[len(whole) - length + 1:] = False
            at = np.flatnonzero(whole)
            places, which = wanted(shard.phrases(length)[at])
            found: dict[int, list[tuple[int, int]]] = {}
            for place, i in zip(at[places].tolist(), which.tolist(), strict=True):
                found.setdefault(int(shard.doc[place]), []).append((place, i))
            for doc, phrases in found.items():
                text = table["_text"][doc].as_py().encode().lower()
                out += [(langs[doc], b" ".join(text[shard.begin[place]:shard.end[place + length - 1]].split()).decode(),
                         length, int(counts[i])) for place, i in phrases]
    return pa.table([pa.array(c, k) for c, k in zip(
        zip(*out, strict=True) if out else [()] * 4, [pa.string(), pa.string(), pa.int32(), pa.int64()], strict=True)],
        names=["lang", "phrase", "words", "count"])


def frequent_phrases(docs: DataFrame, max_words: int = 4, min_count: int = 30,
                     block_bytes: int = 6 << 20) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and its ``count``, for phrases of up to ``max_words`` (4 at most).

    The empty phrase stands for all words of a language.
    """
    if not 1 <= max_words <= 4:
        raise ValueError("phrases have one to four words")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    dealt, total = deal(docs.select("doc_id", "text", lang.alias("_lang"), F.xxhash64(lang).alias("_salt")),
                        "_lang", "_salt", block_bytes=block_bytes)
    n_parts = parts(total, part_bytes=12 << 20)
    counted = dealt.groupBy("block").applyInArrow(
        lambda table: _count(table, max_words, n_parts),
        "part bigint, block bigint, size bigint, keys binary, counts binary")
    answers = counted.groupBy("part").applyInArrow(
        lambda table: _sum(table, min_count), "block bigint, keys binary, counts binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda rows, found: _spell(rows, found, max_words), "lang string, phrase string, words int, count bigint")


def collocations(phrases: DataFrame, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much they are more than their parts.

    A phrase with count ``a`` is cut in two where that makes its score, two
    million times ``a`` divided by the sum of the counts ``l`` and ``r`` of both
    parts, the lowest.  It is left out if it mostly occurs inside one longer
    phrase, in at least ``inside_percent`` of its places.
    """
    path = f"{ensure_checkpoint_dir(phrases.sparkSession)}/phrases-{uuid.uuid4()}"
    phrases.write.parquet(path)
    phrases = phrases.sparkSession.read.schema(phrases.schema).parquet(path)

    def part(first: int | F.Column, size: int | F.Column) -> F.Column:
        return F.array_join(F.slice("_w", first, size), " ")

    several = (phrases.where(F.col("words") > 1)
               .select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("_w")))
    cut = F.col("k")
    cuts = (several.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), cut).alias("_l"),
                    part(cut + 1, F.col("words") - cut).alias("_r")))
    for side in "lr":
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(f"_{side}"), F.col("count").alias(side)),
                         ["lang", f"_{side}"])
    wide = "cast({} as decimal(38,0))"
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(
        F.expr(f"{wide.format(2_000_000)} * a div ({wide.format('l')} + r)").alias("score"), "k", "l", "r"))
        .alias("cut"))
    size, start = F.col("size"), F.col("start")
    longer = (several.where(F.col("words") > 2)
              .select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - size + 1)).alias("start"))
              .groupBy("lang", part(start, size).alias("phrase")).agg(F.max("a").alias("around")))
    mostly_inside = F.expr(f"{wide.format(100)} * around >= {wide.format(inside_percent)} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (best.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = phrases.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")
