"""Near copies by SimHash fingerprints, found by walking a binary trie of fingerprints against itself.

A text's fingerprint is the bitwise majority of the hashes of its word shingles, so texts that share
most shingles differ in few bits. Fingerprints within ``max_bits`` bits are linked, and linked
documents form components.

Read bit by bit, the fingerprints are the leaves of a binary trie. The self-join starts with the pair
(root, root), replaces each pair of nodes by the pairs of their children, adds up the differing bits
and drops a pair once it has more than ``max_bits``. Two things make this a distributed join:

- With at most ``max_bits`` differing bits, two fingerprints agree in at least one of ``max_bits + 1``
  blocks of bits. Each block in turn is rotated to the front and followed without errors, which cuts
  the trie into many small subtries, joined in parallel.
- A subtrie with more than ``PAIR_LIMIT`` fingerprints, as around a text with very many near copies, is
  walked a few levels further by Spark: each of its node pairs becomes a unit of its own.

Every unit reports only as many links as connect its fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import LAST_ID, components, order_id, slices, written

BITS = 64
PAIR_LIMIT = 2048
LEVELS = 8
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is 1 if it is 1 in more than half of the shingles' hashes; without words it is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle - 1:] or ends[-1:], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fp"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number, for every row."""
    return docs.select("doc_id", "text").mapInArrow(lambda it: _fingerprints(it, shingle), "doc_id long, fp long")


def _pairs_within(values: np.ndarray, units: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk node pairs from the top bit down; values are sorted within each unit's node.

    units: (low, high, other low, other high) per row, a unit joined with itself having equal ranges.
    """
    a0, a1, b0, b1 = units.T
    differ = np.zeros(len(a0), np.int64)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        twins = a0 == b0
        children = [(a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1),
                    tuple(x[~twins] for x in (am, a1, b0, bm, differ + 1))]
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*children, strict=True))
        keep = (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        a0, a1, b0, b1, differ = (x[keep] for x in (a0, a1, b0, b1, differ))
    return a0, b0


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least position connected with each of ``n`` positions."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        part = low != high
        a, b = a[part], b[part]
        np.minimum.at(root, high[part], low[part])
        while (deeper := root[root]).tobytes() != root.tobytes():
            root = deeper
    return root


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each unit. Rows come sorted by unit, side and value; a unit may span batches."""

    def joined(unit, side, value, fp):
        starts = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
        ends = np.append(starts[1:], len(unit))
        middle = ends - np.add.reduceat(side, starts)
        alone = middle == ends
        units = np.stack([starts, middle, np.where(alone, starts, middle), ends], axis=1)
        a, b = _pairs_within(value, units[(ends - starts > 1) & (middle > starts)], max_bits)
        root = _spanning(a, b, len(unit))
        linked = np.flatnonzero(root != np.arange(len(unit)))
        return pa.RecordBatch.from_arrays([pa.array(fp[root[linked]]), pa.array(fp[linked])], names=["a", "b"])

    rest = None
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(4)]
        rows[2] = rows[2].view(np.uint64)
        rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)] if rest else rows
        unit = rows[0]
        starts = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
        sizes = np.diff(np.append(starts, len(unit))).astype(np.float64)
        work = np.cumsum(sizes ** 2 + 64 * sizes)
        cuts = starts[np.flatnonzero(np.diff(work // PAIR_LIMIT ** 2)) + 1]
        bounds = np.unique([0, *cuts, starts[-1]]) if len(starts) else [0]
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield joined(*(x[start:end] for x in rows))
        rest = [x[bounds[-1]:] for x in rows]
    if rest and len(rest[0]):
        yield joined(*rest)


def _rotated(value: Column, by: int) -> Column:
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct fingerprints ``fp`` within ``max_bits`` bits."""
    block = BITS // (max_bits + 1)
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), _rotated(F.col("fp"), i * block).alias("value")) for i in range(max_bits + 1)]))
    depth = block
    units = distinct.select("fp", turned.alias("t")).select(
        F.xxhash64("t.turn", F.shiftrightunsigned("t.value", BITS - depth)).alias("unit"),
        F.lit(0).alias("side"), "t.value", "fp", F.lit(max_bits).alias("left"))
    found = None
    while True:
        units = written(units, "units")
        large = written(units.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PAIR_LIMIT)
                        .select("unit"), "large-units")
        last = depth >= BITS or large.isEmpty()
        small = units if last else units.join(large, "unit", "left_anti")
        links = (small.select("unit", "side", "value", "fp").repartition("unit")
                 .sortWithinPartitions("unit", "side", F.col("value") < 0, "value")
                 .mapInArrow(lambda it: _links(it, max_bits), "a long, b long"))
        found = links if found is None else found.union(links)
        if last:
            return found
        levels = min(LEVELS, BITS - depth)
        node = F.shiftrightunsigned("value", BITS - depth - levels).bitwiseAND(F.lit((1 << levels) - 1))
        errors = [sum(1 << i for i in c) for k in range(max_bits + 1) for c in combinations(range(levels), k)]
        further = units.join(large, "unit").withColumn("node", node).withColumn(
            "error", F.explode(F.array(*[F.lit(e).cast("long") for e in errors])))
        # A pair of different nodes takes its first side from the node that is less; a pair that was
        # already of two sides keeps them.
        other = F.col("node").bitwiseXOR(F.col("error"))
        two = F.col("two") if "two" in units.columns else F.lit(False)
        first = F.when(two, F.when(F.col("side") == 0, F.col("node")).otherwise(other)).otherwise(F.least("node", other))
        units = (further.withColumn("left", F.col("left") - F.bit_count("error")).where("left >= 0")
                 .select(F.xxhash64("unit", first, "error").alias("unit"),
                         F.when(two, F.col("side")).otherwise((F.col("node") > other).cast("int")).alias("side"),
                         "value", "fp", "left", (two | (F.col("error") != 0)).alias("two")))
        depth += levels


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fp`` and ``component_id``, the least id its fingerprint is connected with.

    Null and blank texts have the fingerprint 0 and are linked like any other. A text with fewer words
    than a shingle is one shingle. Repeated rows share their component. A row without an id belongs to
    the component of its fingerprint; the component's id is null if no row of it has one.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = written(components(linked_fingerprints(distinct.select("fp"), max_bits)), "roots")
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(rooted.join(least, "root").select("fp", "component_id"), "components")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each component stays: the one with the least id, with all its columns.

    Rows that repeat that id are one document with it, so only one of them stays. Rows without an id
    stay, exact repeats of their text once.
    """
    chosen = near_copy_groups(docs, shingle, max_bits).select(
        F.when(F.col("doc_id").isNull(), LAST_ID).when(F.col("doc_id") == F.col("component_id"), F.col("doc_id"))
        .alias("id")).where("id is not null").distinct()
    rows = docs.select(order_id().alias("id"), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("version"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(chosen, "id", "left_semi").dropDuplicates(["id", "version"]).select("row.*")
