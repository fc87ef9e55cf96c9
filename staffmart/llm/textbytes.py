"""Vectorised text features over Arrow string columns.

Operators that score whole texts inside ``mapInArrow`` work on the UTF-8 bytes
of a batch at once instead of looping over characters.  Words are the runs of
bytes other than ASCII white space, which equals ``[^\\x20\\x09-\\x0D]+`` on the
decoded text.  Hashes depend only on the bytes of a word, so they agree between
tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together.

    This bounds the temporary arrays whatever the batch size; a longer text
    forms a run of its own and is still processed whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


@dataclass
class Texts:
    """The bytes of several texts in a row; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Read an Arrow string column without copying its bytes; null counts as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def n_chars(self) -> np.ndarray:
        """Code points in each text."""
        return self.sums((self.data & 0xC0) != 0x80)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; none crosses a text's border."""
        first = np.zeros(len(inside) + 1, dtype=bool)
        first[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        return starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, in order."""
        return self.runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every non-empty line, in order."""
        return self.runs(self.data != 0x0A)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
        n = len(self.data)
        up, down = powers(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BATCH_BYTES + BATCH_BYTES // 8)
        found = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            found.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * BATCH_BYTES:  # of one very long text: not worth keeping
            return found[0], found[1]
        _powers["up"], _powers["down"] = found
    return _powers["up"], _powers["down"]


def shingles(hashes: np.ndarray, owner: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text that each belongs to.

    ``owner`` is the text of each word.  A text with fewer words has one shingle
    of all its words; one without words has none.
    """
    counts = np.bincount(owner, minlength=n_texts)
    n = len(hashes)
    out = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for i in range(width if len(out) else 0):
        out = out * _BASE + hashes[i:i + len(out)]
    whole = owner[:len(out)] == owner[width - 1:] if len(out) else np.zeros(0, dtype=bool)
    out, own = out[whole], owner[:len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        ends = np.cumsum(counts)
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(width - 1):
            has = counts[short] > i
            at = np.minimum(ends[short] - counts[short] + i, n - 1)
            extra = np.where(has, extra * _BASE + hashes[at], extra)
        out, own = np.concatenate([out, extra]), np.concatenate([own, short])
        order = np.argsort(own, kind="stable")
        out, own = out[order], own[order]
    return mix(out), own
