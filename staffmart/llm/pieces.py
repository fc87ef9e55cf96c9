"""Encoding texts into subword pieces, with the best alternatives, and decoding them.

The pieces of a text form a lattice.  A forward Viterbi pass gives the best
score of every prefix; used as the estimate of an A* search from the end, it is
exact, so the search reaches the segmentations in the order of their scores.

No piece crosses the start of a word, so a text is segmented word by word and
the alternatives of its words are combined to those of the text.

Decoding gives back exactly the text that was encoded.  A null text has null
pieces; an empty one has the piece of a single space, as every text is read with a
space before it.  Repeated rows are encoded alike; columns besides the text are
ignored.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.textbytes import Texts, slices

SPACE = "▁"  # stands for a space in the vocabulary
SCHEMA = ("ids array<int>, score double, "
          "alternatives array<struct<score: double, edits: array<struct<at: int, length: int, ids: array<int>>>>>")


@dataclass
class Vocabulary:
    """Pieces by their text, with their id and log probability, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    decoded: list[bytes]
    unknown_score: float
    splits: bool = field(init=False)  # whether no piece crosses the start of a word or a line break
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.splits = not any(re.search(r"[^ ] |.\n|\n.", p, re.DOTALL) for p in self.pieces)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Models of the unigram kind have log probabilities.  The scores of a merge
    model are ranks; a piece then gets the probability that Zipf's law gives
    its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    byte_ids, normal = [0] * 256, []
    decoded = [b""] * n
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            decoded[i] = bytes([int(piece[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace(SPACE, " ")
            normal.append((text, i, model.get_score(i)))
            decoded[i] = text.encode()
    if all(s == int(s) for *_, s in normal):
        total = math.log(sum(1 / (10 - s) for *_, s in normal))
        normal = [(t, i, -math.log(10 - s) - total) for t, i, s in normal]
    lowest = min((s for *_, s in normal), default=0.0)
    return Vocabulary({t: (i, s) for t, i, s in normal}, byte_ids, decoded, lowest - 10)


def best_segmentations(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best ways to write a word in pieces, best first, with their scores.

    A character that no piece covers is written in bytes.
    """
    pieces, size = vocabulary.pieces, len(word)
    forward = [0.0] + [-math.inf] * size
    ending: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]  # start, score, id or -1 for bytes
    for start in range(size):
        reached = forward[start]
        for end in range(start + 1, min(size, start + vocabulary.longest) + 1):
            piece = pieces.get(word[start:end])
            if piece is None:
                if end > start + 1:
                    continue
                piece = (-1, vocabulary.unknown_score * len(word[start].encode()))
            ending[end].append((start, piece[1], piece[0]))
            if reached + piece[1] > forward[end]:
                forward[end] = reached + piece[1]
    found: list[tuple[float, list[int]]] = []
    order = 0
    heap: list = [(-forward[size], size, 0, 0.0, None)]  # of equals, the one nearest to the start is followed
    while heap and len(found) < n:
        estimate, end, _, behind, path = heapq.heappop(heap)
        if not end:
            ids = []
            while path is not None:
                ident, start, path = path
                ids.extend([ident] if ident >= 0 else [vocabulary.byte_ids[b] for b in word[start].encode()])
            found.append((-estimate, ids))
            continue
        for start, score, ident in ending[end]:
            order += 1
            total = behind + score
            heapq.heappush(heap, (-round(forward[start] + total, 6), start, order, total, (ident, start, path)))
    return found


class Lattice:
    """The lattices of many words at once, as arrays over the bytes of the words.

    ``solve`` runs the Viterbi passes of all words together: one from the start
    and one from the end, whose sum says how far the best segmentation without
    a given piece is behind.
    """

    ROWS = 4096

    def __init__(self, vocabulary: Vocabulary):
        words = [(t.encode(), i, s) for t, (i, s) in vocabulary.pieces.items()]
        self.longest = max((len(w) for w, *_ in words), default=1)
        self.ids = np.array([i for _, i, _ in words] or [0], np.int32)
        self.scores = np.array([s for *_, s in words] or [-np.inf], np.float32)
        self.keys = np.array([self._key(w) for w, *_ in words] or [0], np.uint64)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.unknown = np.float32(vocabulary.unknown_score)
        self.tables, left = [], np.arange(len(words), dtype=np.int32)
        while len(left):  # pieces that meet another one in a table go to the next
            table = np.full(1 << 20, -1, np.int32)
            table[self._slot(self.keys[left], len(self.tables))] = left
            self.tables.append(table)
            left = left[table[self._slot(self.keys[left], len(self.tables) - 1)] != left]

    @staticmethod
    def _key(word: bytes) -> int:
        h = 0
        for byte in word:
            h = (h + byte + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
            h ^= h >> 29
        return h

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys * np.uint64(2 * table + 1)) >> np.uint64(44)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Index of the piece with each key, or -1."""
        found = np.full(keys.shape, -1, np.int32)
        open_ = None
        for i, table in enumerate(self.tables):
            asked = keys if open_ is None else keys[open_]
            at = table[self._slot(asked, i)]
            hit = (at >= 0) & (self.keys[at] == asked)
            if open_ is None:
                found[hit] = at[hit]
                open_ = np.nonzero((at >= 0) & ~hit)
            else:
                found[tuple(o[hit] for o in open_)] = at[hit]
                open_ = tuple(o[(at >= 0) & ~hit] for o in open_)
        return found

    def solve(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each word: its ids (joined), their number, the best score and the loss of the next best."""
        order = np.argsort(ends - starts, kind="stable")
        n = len(order)
        counts, best, loss = np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
        parts = []
        for i in range(0, n, self.ROWS):
            rows = order[i:i + self.ROWS]
            ids, counts[rows], best[rows], loss[rows] = self._solve(data, starts[rows], ends[rows])
            parts.append(ids)
        joined = np.concatenate([np.zeros(0, np.int32), *parts])
        placed = np.concatenate([[0], np.cumsum(counts[order])])[:-1]  # where each word lies in the order of lengths
        back = np.empty(n, np.int64)
        back[order] = placed
        return joined, back, counts, best, loss

    def _solve(self, data, starts, ends):
        sizes = ends - starts
        m, width = len(sizes), int(sizes.max())
        lengths = min(self.longest, width)
        at = starts[:, None] + np.arange(width)
        chars = data[np.minimum(at, len(data) - 1)]
        inside = np.arange(width) < sizes[:, None]
        first = inside & ((chars & 0xC0) != 0x80)
        score = np.full((lengths + 1, width, m), -np.inf, np.float32)
        piece = np.zeros((lengths + 1, width, m), np.int32)
        h = np.zeros((m, width), np.uint64)
        covered = np.zeros((m, width), bool)
        step = np.array([1, 2, 3, 4])[np.digitize(chars, [0xC0, 0xE0, 0xF0])]
        for length in range(1, lengths + 1):
            n = width - length + 1
            h = (h[:, :n] + chars[:, length - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            found = self._find(h)
            ok = (found >= 0) & first[:, :n] & inside[:, length - 1:]
            score[length, :n] = np.where(ok, self.scores[found], -np.inf).T
            piece[length, :n] = self.ids[found].T
            if length <= 4:
                covered[:, :n] |= ok & (step[:, :n] == length)
        head = np.maximum.accumulate(np.where(first, np.arange(width), 0), axis=1)
        raw = (inside & ~np.take_along_axis(covered, head, axis=1)).T  # bytes of characters without a piece
        score[1][raw] = self.unknown
        piece[1][raw] = self.byte_ids[chars.T[raw]]

        forward = np.full((width + 1, m), -np.inf, np.float32)
        forward[0] = 0
        came = np.zeros((width + 1, m), np.int8 if lengths < 128 else np.int32)
        for end in range(1, width + 1):
            for length in range(1, min(end, lengths) + 1):
                total = forward[end - length] + score[length, end - length]
                better = total > forward[end]
                forward[end][better] = total[better]
                came[end][better] = length
        backward = np.full((width + 1, m), -np.inf, np.float32)
        every = np.arange(m)
        backward[sizes, every] = 0
        for start in range(width - 1, -1, -1):
            for length in range(1, min(width - start, lengths) + 1):
                np.maximum(backward[start], score[length, start] + backward[start + length], out=backward[start])
        best = forward[sizes, every]

        ids = np.zeros((width, m), np.int32)
        counts = np.zeros(m, np.int64)
        place, rows = sizes.copy(), every
        while len(rows):
            length = came[place[rows], rows].astype(np.int64)
            place[rows] -= length
            ids[width - 1 - counts[rows], rows] = piece[length, place[rows], rows]
            score[length, place[rows], rows] = -np.inf
            counts[rows] += 1
            rows = rows[place[rows] > 0]
        other = np.full(m, -np.inf, np.float32)
        for length in range(1, lengths + 1):
            n = width - length + 1
            np.maximum(other, (forward[:n] + score[length, :n] + backward[length:]).max(axis=0), out=other)
        used = np.arange(width)[:, None] >= width - counts
        return ids.T[used.T], counts, best, best - other


class Encoder:
    """Encodes the texts of a column; each distinct word of a batch is segmented once."""

    LONG = 64  # bytes; longer words are segmented one by one

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self.vocabulary, self.n_best = vocabulary, n_best
        self.lattice = Lattice(vocabulary)

    def _words(self, t: Texts) -> np.ndarray:
        """Where words start: at texts, at spaces after something else, and on both sides of a line break."""
        data = t.data
        start = np.zeros(len(data) + 1, bool)
        start[t.offsets] = True
        if self.vocabulary.splits:
            after = np.concatenate([[0x0A], data[:-1]]) if len(data) else data
            start[:-1] |= (data == 0x0A) | (after == 0x0A) | ((data == 0x20) & (after != 0x20))
        return np.flatnonzero(start)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, float, list[dict]] | None]:
        """Per text the ids and score of the best segmentation and the edits that lead to the alternatives."""
        nothing = pa.scalar("", pa.large_string())
        t = Texts.of(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()),
                                                 pc.fill_null(texts.cast(pa.large_string()), ""), nothing))
        borders = self._words(t)
        starts, ends = borders[:-1], borders[1:]
        _, first, word = np.unique(t.hashes(starts, ends), return_index=True, return_inverse=True)
        long = ends[first] - starts[first] > self.LONG
        placed, counts = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        best, loss = np.zeros(len(first)), np.zeros(len(first))
        ids, placed[~long], counts[~long], best[~long], loss[~long] = self.lattice.solve(
            t.data, starts[first[~long]], ends[first[~long]])
        parts, size = [ids], len(ids)
        for i in np.flatnonzero(long):
            found = best_segmentations(t.data[starts[first[i]]:ends[first[i]]].tobytes().decode(), self.vocabulary, 2)
            placed[i], counts[i], best[i] = size, len(found[0][1]), found[0][0]
            loss[i] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
            parts.append(np.array(found[0][1], np.int32))
            size += counts[i]
        ids = np.concatenate(parts)

        lengths = counts[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.repeat(placed[word] - total[:-1], lengths) + np.arange(total[-1])]
        scores = np.concatenate([[0], np.cumsum(best[word])])
        of_text = np.searchsorted(borders, t.offsets)
        losses = loss[word]
        out: list[tuple[np.ndarray, float, list[dict]] | None] = []
        for i, (a, b) in enumerate(zip(of_text, of_text[1:], strict=False)):
            if not texts[i].is_valid:
                out.append(None)
                continue
            score = float(scores[b] - scores[a])
            near = a + self._nearest(losses[a:b])
            words = [(int(total[w] - total[a]), int(lengths[w]), t.data[starts[w]:ends[w]].tobytes().decode())
                     for w in near.tolist()]
            out.append((flat[total[a]:total[b]], score, self._combine(words, score)))
        return out

    def _nearest(self, losses: np.ndarray) -> np.ndarray:
        """The words with the closest alternatives, in their order in the text; of equals the first."""
        k = min(self.n_best - 1, len(losses))
        if k <= 0:
            return np.zeros(0, np.int64)
        edge = np.partition(losses, k - 1)[k - 1]
        if np.isinf(edge):
            return np.flatnonzero(np.isfinite(losses))
        closer = np.flatnonzero(losses < edge)
        return np.sort(np.concatenate([closer, np.flatnonzero(losses == edge)[:k - len(closer)]]))

    def _combine(self, words: Sequence[tuple[int, int, str]], score: float) -> list[dict]:
        """The best choices over the words that have the closest alternatives.

        An alternative of the text that changes any other word is behind those
        that change just one of these.
        """
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for at, length, word in words:
            own = best_segmentations(word, self.vocabulary, self.n_best)
            choices = heapq.nsmallest(self.n_best, (
                (loss + own[0][0] - s, edits + ((at, length, tuple(p)),) if i else edits)
                for loss, edits in choices for i, (s, p) in enumerate(own)))
        return [{"score": score - loss, "edits": [{"at": at, "length": length, "ids": list(new)}
                                                  for at, length, new in edits]} for loss, edits in choices[1:]]


def apply_edits(ids: Sequence[int], edits: Sequence) -> list[int]:
    """The pieces of an alternative, from those of the best segmentation."""
    out, done = [], 0
    for edit in edits:
        out += [*ids[done:edit["at"]], *edit["ids"]]
        done = edit["at"] + edit["length"]
    return out + list(ids[done:])


def decode_ids(ids: Sequence[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    return b"".join(map(vocabulary.decoded.__getitem__, ids)).decode(errors="replace")[1:]


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 3, keep: Sequence[str] = ("doc_id",),
           verify: bool = False) -> DataFrame:
    """The columns ``keep`` of every document with its ``ids``, their ``score`` and the ``alternatives``.

    An alternative is given as edits of the best segmentation; see ``apply_edits``.
    With ``verify``, ``round_trip`` says whether the decoded ids equal the text.
    """
    columns = list(dict.fromkeys(keep))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(*columns, F.col("text").alias("_text"))
    own = docs.sparkSession.createDataFrame([], SCHEMA).schema
    schema = docs.select(*columns).schema
    for column in own:
        schema = schema.add(column)
    schema = schema.add("round_trip", "boolean") if verify else schema
    edit = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, n_best)
        for batch in batches:
            for part in slices(batch, "_text"):
                found = encoder.encode(part.column("_text"))
                none = np.array([f is None for f in found])
                ends = np.cumsum([0, *(0 if f is None else len(f[0]) for f in found)]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *(f[0] for f in found if f is not None)])
                out = [*(part.column(c) for c in columns),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array(none)),
                       pa.array([None if f is None else f[1] for f in found], pa.float64()),
                       pa.array([None if f is None else f[2] for f in found], kind)]
                if verify:
                    out.append(pa.array([None if f is None else decode_ids(f[0].tolist(), shared.value) == t
                                         for f, t in zip(found, part.column("_text").to_pylist(), strict=True)]))
                yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with the ``text`` that its ``ids`` stand for."""
    columns = list(dict.fromkeys(keep))
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = encoded.select(*columns).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [None if i is None else decode_ids(i, shared.value) for i in part.column("_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(texts, pa.string())],
                                                 names=[*columns, "text"])

    return encoded.select(*columns, F.col("ids").alias("_ids")).mapInArrow(run, schema)
