"""Ranked lexical search: the documents that best match each of a set of items.

A document's score for an item is the sum of its impacts over the item's terms, in 64-bit integers. First, all
documents are reduced to postings: which terms of the items each holds, and how often. The counts of the whole
corpus then turn postings into impacts, and each task searches the postings it reads, a segment at a time.

In a segment, every term has a posting list in order of documents, and a sparse table answers where the greatest
impact in any range of a list is. The search starts from the interval of all documents. The sum of the lists'
greatest impacts inside an interval bounds the score of every document in it. The intervals with the highest
bounds are opened first: an interval is split at the document with the greatest impact, which is scored, and a
short one is scored in full. Intervals whose bound can't reach the best documents found are never opened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.llm.common import LAST_ID, order_id, slices, written
from herdrecon.llm.spans import split_words

#: Items are searched in blocks of about so many characters, which bounds what a task has to know of them.
BLOCK_CHARS = 8 << 20
#: Postings searched at once by a task.
SEGMENT_POSTINGS = 2_000_000
#: Intervals of so few documents are scored in full.
SHORT = 64
#: What one byte of a text counts as: terms are made of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^ ]+", (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).decode())


def _all_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and the offsets of each text's terms."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(_TERM_BYTES))
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, data], offset=texts.offset))


_POSTINGS = ("ids array<long>, lengths array<long>, docs array<int>, terms array<int>, times array<int>, "
             "found array<int>, holders array<long>")


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """One row per slice of texts: its documents, its postings, and how many documents hold each term found."""
    row = lambda x: pa.array([x])
    for batch in slices(batches, "text"):
        terms, offsets = _all_terms(batch.column("text"))
        coded = terms.dictionary_encode()
        entry = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
        at = entry[coded.indices.to_numpy()] if len(terms) else np.zeros(0, np.int32)
        lengths = np.diff(offsets)
        doc = np.repeat(np.arange(len(lengths)), lengths)[at >= 0]
        codes, times = np.unique(doc * (len(vocabulary) + 1) + at[at >= 0], return_counts=True)
        docs, at = np.divmod(codes, len(vocabulary) + 1)
        found, holders = np.unique(at, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [row(batch.column("id").to_numpy()), row(lengths.astype(np.int64)), row(docs.astype(np.int32)),
             row(at.astype(np.int32)), row(times.astype(np.int32)), row(found.astype(np.int32)), row(holders.astype(np.int64))],
            names=["ids", "lengths", "docs", "terms", "times", "found", "holders"])


@dataclass
class Corpus:
    """``documents`` with a term, all their ``words``, and the ``weights`` of the items' terms."""

    documents: int
    words: int
    weights: np.ndarray

    def impacts(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        length = 25 + 75 * lengths * self.documents // max(self.words, 1)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


@dataclass
class Best:
    """The best documents of an item so far: highest score first, equal scores by id."""

    most: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))
        order = order[scores[order] > 0][:self.most]
        self.scores, self.ids = scores[order], ids[order]

    def reachable(self, bounds: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        """Whether documents scoring ``bounds`` at most, with ids from ``first_ids`` on, could still get in."""
        if len(self.ids) < self.most:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (first_ids < self.ids[-1]))


class Segment:
    """The posting lists of some documents, one after the other, and a sparse table over them."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        keys = terms.astype(np.int64) * len(ids) + place[docs]
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        self.starts = np.searchsorted(self.keys, np.arange(vocabulary + 1) * len(ids))
        self.greatest = [np.arange(len(keys), dtype=np.int32)]
        reach, longest = 1, int(np.diff(self.starts).max(initial=0))
        while 2 * reach <= longest:
            last = self.greatest[-1]
            self.greatest.append(self._greater(last[:-reach], last[reach:]))
            reach *= 2
        self.offsets = np.cumsum([0, *map(len, self.greatest)])
        self.greatest = np.concatenate(self.greatest)

    def _greater(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[b] > self.impacts[a], b, a)

    def top(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the greatest impact of each range of a list is, and the impact; 0 for empty ranges."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        filled = size > 0
        base = self.offsets[level]
        a = self.greatest[np.where(filled, base + start, 0)]
        b = self.greatest[np.where(filled, base + end - (1 << level), 0)]
        at = self._greater(a, b)
        return at, np.where(filled, self.impacts[at], 0)

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add this segment's best documents for an item, given its distinct terms and how often it has each."""
        start, end = self.starts[terms], self.starts[terms + 1]
        terms, times, start, end = (x[end > start] for x in (terms, times, start, end))
        if not len(terms):
            return
        size = len(self.ids)
        low, high = np.array([0]), np.array([size])
        start, end = start[None], end[None]
        at, top = self.top(start, end)
        opened = 8
        while len(low):
            bounds = top @ times
            keep = best.reachable(bounds, self.ids[np.minimum(low, size - 1)])
            low, high, start, end, at, top, bounds = (x[keep] for x in (low, high, start, end, at, top, bounds))
            if not len(low):
                return
            first = np.argpartition(-bounds, opened)[:opened] if len(bounds) > opened else np.arange(len(bounds))
            rest = np.ones(len(bounds), bool)
            rest[first] = False
            opened = min(2 * opened, 4096)
            short = first[high[first] - low[first] <= SHORT]
            self._score_all(low[short], start[short], end[short], times, best)
            split = first[high[first] - low[first] > SHORT]
            chosen = (top[split] * times).argmax(axis=1)[:, None]
            doc = self.keys[np.take_along_axis(at[split], chosen, 1)[:, 0]] % size
            middle = np.searchsorted(self.keys, terms * size + doc[:, None])
            middle = np.clip(middle, start[split], end[split])
            inside = np.minimum(middle, len(self.keys) - 1)
            holds = (middle < end[split]) & (self.keys[inside] == terms * size + doc[:, None])
            best.add(np.where(holds, self.impacts[inside], 0) @ times, self.ids[doc])
            new_start = np.concatenate((start[split], middle + holds))
            new_end = np.concatenate((middle, end[split]))
            new_at, new_top = self.top(new_start, new_end)
            low, high, start, end, at, top = (np.concatenate(x) for x in (
                (low[rest], low[split], doc + 1), (high[rest], doc, high[split]), (start[rest], new_start),
                (end[rest], new_end), (at[rest], new_at), (top[rest], new_top)))

    def _score_all(self, low: np.ndarray, start: np.ndarray, end: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Score all documents of short intervals."""
        sizes = (end - start).ravel()
        if not sizes.sum():
            return
        place = np.arange(sizes.sum()) + np.repeat(start.ravel() - (np.cumsum(sizes) - sizes), sizes)
        of = np.repeat(np.arange(len(sizes)), sizes)
        row = of // len(times)
        docs = row * SHORT + self.keys[place] % len(self.ids) - low[row]
        # Scores stay far below 2^53, so their sums are exact.
        totals = np.bincount(docs, self.impacts[place] * times[of % len(times)]).astype(np.int64)
        scored = np.flatnonzero(totals)
        best.add(totals[scored], self.ids[low[scored // SHORT] + scored % SHORT])


def _segments(batches: Iterator[pa.RecordBatch], corpus: Corpus, size: int) -> Iterator[Segment]:
    """Join slices of postings until they make a segment."""
    parts, docs, postings = [], 0, 0
    for batch in batches:
        for i in range(batch.num_rows):
            ids, lengths, at, terms, times = (batch.column(c)[i].values.to_numpy()
                                              for c in ("ids", "lengths", "docs", "terms", "times"))
            parts.append((ids, at + np.int64(docs), terms, corpus.impacts(terms, times, lengths[at])))
            docs, postings = docs + len(ids), postings + len(terms)
            if postings >= size:
                yield Segment(*map(np.concatenate, zip(*parts, strict=True)), len(corpus.weights))
                parts, docs, postings = [], 0, 0
    if postings:
        yield Segment(*map(np.concatenate, zip(*parts, strict=True)), len(corpus.weights))


def _searched(batches: Iterator[pa.RecordBatch], corpus: Corpus, items: list[tuple[np.ndarray, np.ndarray]],
              most: int, size: int) -> Iterator[pa.RecordBatch]:
    best = [Best(most) for _ in items]
    for segment in _segments(batches, corpus, size):
        for (terms, times), found in zip(items, best, strict=True):
            segment.search(terms, times, found)
    columns = (np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), *(
        np.concatenate([getattr(b, name) for b in best] or [np.zeros(0, np.int64)]) for name in ("ids", "scores")))
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=["item", "id", "score"])


def _search_block(docs: DataFrame, items: list[tuple[object, Counter]], most: int, segment: int, id_type: str) -> DataFrame:
    spark = docs.sparkSession
    entries = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    vocabulary = pa.array(entries, pa.large_string())
    postings = written(docs.select(order_id().alias("id"), "text").mapInArrow(
        lambda it: _postings(it, vocabulary), _POSTINGS), "postings")
    lengths = postings.select(F.explode("lengths").alias("n")).where("n > 0")
    size = lengths.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holders = (postings.select(F.explode(F.arrays_zip("found", "holders")).alias("t"))
               .groupBy("t.found").agg(F.sum("t.holders").alias("n")).collect())
    weights = np.zeros(len(entries), np.int64)
    for r in holders:
        weights[r.found] = int(np.floor(1000 * np.log((2 * size.documents + 2) / (2 * r.n + 1))))
    corpus = Corpus(size.documents, size.words, weights)
    wanted = [(np.array([entries[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for _, terms in items]
    found = postings.drop("found", "holders").mapInArrow(
        lambda it: _searched(it, corpus, wanted, most, segment), "item long, id long, score long")
    names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(items)], f"item long, item_id {id_type}")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "score"))


def ranked(docs: DataFrame, items: DataFrame, most: int = 10, segment: int = SEGMENT_POSTINGS) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Equal scores are ordered by ``doc_id``, a null one last. A document given twice is ranked twice. Rows of
    one ``item_id`` are one item with the terms of all its different texts. Null texts have no terms, and items
    without a match get no row. ``segment`` is about how many postings are searched at once.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = chars // BLOCK_CHARS + 1, None
    for block in range(blocks):
        terms: dict[object, Counter] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(r.item_id, Counter()).update(terms_of(r.text))
        part = _search_block(docs, sorted(terms.items(), key=lambda x: str(x[0])), most, segment, id_type)
        found = part if found is None else found.unionByName(part)
    return found
