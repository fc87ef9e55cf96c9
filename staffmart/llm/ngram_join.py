"""Near copies of texts: pairs whose word n-grams have a high Jaccard similarity.

1. Texts with the same set of n-grams collapse to one.
2. MinHash bands find texts that may be similar.  A band's texts are linked to
   its smallest one, and the connected groups of these links hold every
   candidate pair; no pairs are written out.
3. Each group is compared in a task, or in several that take two blocks of it
   each if it is large.  MinHash values are compared step by step, and a pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance.  The others are verified on their n-grams.
4. The verified links give the final groups and the number of links.

Of pairs at a similarity of exactly 0.8, about 3 in a million share no band and
are missed, besides those that the tolerance of step 3 drops.

Null texts and texts without words are similar to nothing, not even to each
other.  A text with fewer words than an n-gram has one n-gram of all its words.
Rows that repeat a document id count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.components import connected_components
from staffmart.llm.textbytes import Texts, mix, shingles, slices
from staffmart.operators.ranking import ensure_checkpoint_dir

BANDS, ROWS = 42, 6
STEP = 36
BLOCK_BYTES = 4_000_000
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, and the border of each text among them."""
    t = Texts.of(texts)
    starts, ends = t.words()
    grams, owner = shingles(t.hashes(starts, ends), t.text_of(starts), len(t), width)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(t)))])


def minhashes(grams: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text; texts without n-grams must be left out."""
    out = np.empty((len(_FACTORS), len(borders) - 1), dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for i, factor in enumerate(_FACTORS):
        np.minimum.reduceat(short * factor, borders[:-1], out=out[i])
    return out.T


def bands(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each row; equal keys are equal bands."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys + parts[:, :, i])
    return keys


def _describe(width: int):
    """For each text: two sums that identify its set of n-grams, its size and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                grams, borders = ngram_sets(part.column("_text"), width)
                empty = np.diff(borders) == 0
                n = len(empty)
                sums = np.zeros((2, n), dtype=np.int64)
                keys = np.zeros((n, BANDS), dtype=np.int64)
                if not empty.all():
                    starts = borders[:-1][~empty]
                    keys[~empty] = bands(minhashes(grams, np.append(starts, len(grams)))).view(np.int64)
                    sums[:, ~empty] = identity(grams, starts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sums[0], mask=empty), pa.array(sums[1], mask=empty),
                     pc.fill_null(pc.binary_length(part.column("_text")), 0).cast(pa.int64()),
                     pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                              pa.array(keys.ravel()))],
                    names=["doc_id", "node", "check", "n_bytes", "bands"])
    return run


def identity(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two sums over each set of n-grams; texts with equal sums count as copies."""
    return np.stack([np.add.reduceat(x, starts).view(np.int64) for x in (grams, mix(grams))])


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Equal MinHash values that a pair needs after each step to stay a candidate.

    With a uniform prior, the similarity of a pair with ``m`` of ``n`` equal
    values has a Beta(m + 1, n - m + 1) distribution.
    """
    x = (np.arange(4000) + 0.5) / 4000
    needed = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(x) + (n - m) * np.log1p(-x)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        reach = density[:, x >= threshold].sum(axis=1) / density.sum(axis=1)
        needed.append(int(np.argmax(reach >= tolerance)))
    return np.array(needed)


def similar_pairs(grams: np.ndarray, borders: np.ndarray, threshold: float, tolerance: float,
                  side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of n-gram sets that reach the threshold.

    With ``side``, only pairs of texts from different sides are compared.
    """
    n = len(borders) - 1
    signatures = minhashes(grams, borders)
    keys = bands(signatures)
    needed = least_matches(threshold, tolerance)
    sets = [set(grams[a:b].tolist()) for a, b in zip(borders, borders[1:], strict=False)]
    found: list[tuple[int, int]] = []
    chunk = max(1, 1_000_000 // max(1, n))
    for start in range(0, n, chunk):
        rows = np.arange(start, min(start + chunk, n))
        shared = np.zeros((len(rows), n), dtype=bool)
        for band in range(BANDS):
            shared |= keys[rows, band, None] == keys[None, :, band]
        shared &= rows[:, None] < np.arange(n)
        if side is not None:
            shared &= side[rows, None] != side
        i, j = np.nonzero(shared)
        i += start
        equal = np.zeros(len(i), dtype=np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (signatures[i, part] == signatures[j, part]).sum(axis=1)
            likely = equal >= least
            i, j, equal = i[likely], j[likely], equal[likely]
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            both = len(sets[a] & sets[b])
            if both >= threshold * (len(sets[a]) + len(sets[b]) - both):
                found.append((a, b))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _compare(width: int, threshold: float, tolerance: float):
    def run(table: pa.Table) -> pa.Table:
        texts = table.column("_text").combine_chunks()
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        nodes = table.column("node").to_numpy()
        grams, borders = ngram_sets(texts, width)
        own = np.flatnonzero(np.diff(borders))  # an id can stand for several texts: keep the one that is meant, once
        own = own[identity(grams, borders[own])[0] == nodes[own]] if len(own) else own
        own = own[np.sort(np.unique(nodes[own], return_index=True)[1])]
        grams = np.concatenate([grams[:0], *(grams[borders[i]:borders[i + 1]] for i in own)])
        borders = np.concatenate([[0], np.cumsum(np.diff(borders)[own])])
        nodes, copies = nodes[own], table.column("copies").to_numpy()[own]
        across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        a, b = similar_pairs(grams, borders, threshold, tolerance,
                             table.column("side").to_numpy()[own] if across else None)
        links = np.bincount(a, weights=copies[b], minlength=len(nodes)) \
            + np.bincount(b, weights=copies[a], minlength=len(nodes))
        root = np.arange(len(nodes))  # follow each text to the first of its group
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            while root[x] != x:
                root[x] = x = root[root[x]]
            while root[y] != y:
                root[y] = y = root[root[y]]
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
        linked = links > 0
        return pa.table({"node": nodes[linked], "root": nodes[root[linked]], "links": links[linked].astype(np.int64)})
    return run


def near_copies(docs: DataFrame, width: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``class_id`` is the smallest id in the connected group of similar documents;
    ``n_links`` counts the other documents that reach the threshold, copies included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").alias("_text"))
    described = texts.mapInArrow(
        _describe(width), f"doc_id {id_type}, node bigint, check bigint, n_bytes bigint, bands array<bigint>"
    ).checkpoint()
    nodes = described.where(F.col("node").isNotNull()).groupBy("node", "check").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                   F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands"))
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    leads = keyed.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    maybe = connected_components(keyed.join(leads, "band"), "node", "lead")

    group = maybe.join(nodes.drop("bands", "check"), "node").checkpoint()
    size = group.groupBy("root").agg(F.sum("n_bytes").alias("size"))
    total = size.where(F.col("size") <= BLOCK_BYTES).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bins = 1 + total // BLOCK_BYTES
    blocks = F.ceil(F.col("size") / BLOCK_BYTES).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (group.join(size, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", "doc_id", "copies", F.col("own").alias("side"), F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"),
                     F.when(blocks > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins))).alias("bin"),
                     (blocks > 1).alias("large")))
    checked = (texts.join(dealt, "doc_id")
               .groupBy("large", "bin", "i", "j")
               .applyInArrow(_compare(width, threshold, tolerance), "node bigint, root bigint, links bigint").checkpoint())

    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(checked, "node", "root")
    ids = nodes.select("node", "doc_id", "copies")
    named = (ids.join(classes, "node", "left").join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = named.join(least, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                                             .alias("n_links"))
    members = described.where(F.col("node").isNotNull()).select("doc_id", "node").join(known, "node")
    silent = described.where(F.col("node").isNull())
    return members.select("doc_id", "class_id", "n_links").unionByName(
        silent.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")))


def keep_one(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, once."""
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id"])
