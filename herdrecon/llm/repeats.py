"""Remove long passages that an earlier document already holds, by compacting a De Bruijn graph of words.

The edges of the graph are all passages of ``length`` consecutive words. Far too many to shuffle one
by one, they are compacted first: neighbouring edges of a document that share their least short word
sequence (the anchor) form one path, and equal paths of different documents are the same path of the
graph. Per document word about a twentieth of a row is left.

- A path that occurs in several documents is kept in the first and removed from the others, whole.
- Where an anchor has several paths the graph branches: documents agree on some edges of the path and
  part on others, as at the ends of a shared passage. Only there single edges are compared.
- Source coordinates (document, first word, number of edges) travel with every path. They put the
  removed edges back together into spans, none of them shorter than ``length`` words.

Passages are compared by 128-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import order_id, slices, written
from herdrecon.llm.spans import SpanHashes, hash_words, sliding_least, split_words

ANCHOR_WORDS = 8


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _paths(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The compacted paths of each text: first edge, number of edges, anchor and hash."""
    anchor = min(ANCHOR_WORDS, length)
    for batch in slices(batches, "text"):
        words, offsets = split_words(batch.column("text"))
        if len(words) < length:
            continue
        spans = SpanHashes(hash_words(words))
        at = np.arange(len(words) - anchor + 1)
        least = sliding_least(spans.of(at, at + anchor, 0), length - anchor + 1)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        edge = np.flatnonzero(row[:len(least)] == row[length - 1:])
        if not len(edge):
            continue
        least, row = least[edge], row[edge]
        first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (row[1:] != row[:-1]))))
        edges = np.diff(np.append(first, len(edge)))
        start, row = edge[first], row[first]
        end = start + edges - 1 + length
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
            pa.array(start - offsets[row]), pa.array(edges), _signed(least[first]),
            _signed(spans.of(start, end, 0)), _signed(spans.of(start, end, 1)),
        ], names=["id", "version", "start", "edges", "anchor", "h1", "h2"])


def _covered(spans: pa.Array, n: int, extra: int) -> np.ndarray:
    """Which of ``n`` positions the (start, edges) spans cover, each reaching ``extra`` positions further."""
    steps = np.zeros(n + 1, np.int64)
    start = spans.field("start").to_numpy()
    np.add.at(steps, start, 1)
    np.add.at(steps, start + spans.field("edges").to_numpy() + extra, -1)
    return np.cumsum(steps)[:n] > 0


def _edges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Single edges of the listed paths of each text."""
    for batch in slices(batches, "text"):
        words, offsets = split_words(batch.column("text"))
        hashes = SpanHashes(hash_words(words))
        wanted = np.zeros(len(words), bool)
        for i in range(batch.num_rows):
            wanted[offsets[i]:offsets[i + 1]] = _covered(batch.column("spans")[i].values, offsets[i + 1] - offsets[i], 0)
        start = np.flatnonzero(wanted)
        row = np.searchsorted(offsets, start, side="right") - 1
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
            pa.array(start - offsets[row]), _signed(hashes.of(start, start + length, 0)),
            _signed(hashes.of(start, start + length, 1)),
        ], names=["id", "version", "start", "h1", "h2"])


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its listed spans."""
    for batch in slices(batches, "text"):
        texts, total, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.is_valid:
                gone = _covered(spans.values, len(words), length - 1)
                words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
            pa.array(removed, pa.int64()),
        ], names=["doc_id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also stand in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` before and ``n_removed``. Passages are judged on the input, not on what is left. A null
    or empty text has no words and gives an empty text. Repeats inside one document stay, also those
    between rows with the same ``doc_id``. Rows without an id count as after all others. Other columns
    are ignored.
    """
    texts = docs.select("doc_id", order_id().alias("id"), F.xxhash64("text").alias("version"), "text")
    path = "id long, version long, start long, edges long, anchor long, h1 long, h2 long"
    paths = written(texts.select("id", "version", "text").mapInArrow(lambda it: _paths(it, length), path), "paths")

    compact = paths.groupBy("h1", "h2").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min("anchor").alias("anchor"))
    branching = compact.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "anchor", F.lit(True).alias("branches"))
    joints = written(compact.join(branching, "anchor", "left").where("branches or last_id > first_id")
                     .select("h1", "h2", "first_id", F.coalesce("branches", F.lit(False)).alias("branches")), "joints")
    shared = written(paths.join(joints, ["h1", "h2"]).where("branches or id > first_id")
                     .select("id", "version", "start", "edges", (F.col("id") > F.col("first_id")).alias("repeats")),
                     "shared")

    def by_text(spans: DataFrame) -> DataFrame:
        return spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))

    edges = written(
        texts.select("id", "version", "text").join(by_text(shared.where("not repeats")), ["id", "version"])
        .mapInArrow(lambda it: _edges(it, length), "id long, version long, start long, h1 long, h2 long"), "edges")
    firsts = written(edges.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                     .where("last_id > first_id").drop("last_id"), "firsts")
    single = edges.join(firsts, ["h1", "h2"]).where("id > first_id").select(
        "id", "version", "start", F.lit(1).cast("long").alias("edges"))
    gone = by_text(shared.where("repeats").select("id", "version", "start", "edges").union(single))
    return (texts.join(gone, ["id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(lambda it: _kept(it, length), "doc_id long, text string, n_words long, n_removed long"))
