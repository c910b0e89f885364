"""Score text quality with a factorisation machine.

A text's features are its words, hashed; statistics of its structure, such as the shares of capitals, symbols and
repeated words, each on a scale of 16 steps; and the length its metadata declares. Besides one weight per feature, the
machine has a few factors per feature, whose products weigh every pair of features: capitals may be fine in short
texts but not in long ones. The sum over all pairs is half the difference between the square of the sum and the sum
of the squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import slices
from herdrecon.llm.spans import hash_words, split_words

WORD_BUCKETS = 1 << 15
STEPS = 16
FACTORS = 8
#: Labelled documents the machine learns from at most.
MOST_LABELLED = 8000
_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_COMMON_MARKS = np.isin(_BYTES, list(b" \t\r\n.,;:'\"-()?"))
_KINDS = np.stack([_CAPITALS, _LETTERS, _DIGITS, ~(_LETTERS | _DIGITS | _COMMON_MARKS), _BYTES == 10])
#: Shares of capitals, digits, symbols, distinct words and words like the one before; word and line length, words, declared length.
STATISTICS = 9
FEATURES = WORD_BUCKETS + STATISTICS * STEPS


@dataclass
class Features:
    """The features of some texts: text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[chosen] - starts[:-1], sizes)
        return Features(starts, self.index[at], self.value[at])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def _byte_kinds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes of each kind each text has, and how many in all."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return np.stack([_sums(kind[data], offsets - offsets[0]) for kind in _KINDS]), np.diff(offsets)


def features(texts: pa.Array, declared: pa.Array) -> Features:
    """The features of texts, given their declared lengths."""
    words, offsets = split_words(pc.utf8_lower(texts))
    hashed = hash_words(words)
    n, row = np.diff(offsets), np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes, times = np.unique(row * WORD_BUCKETS + (hashed % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    row_of = codes // WORD_BUCKETS
    distinct = np.bincount(row_of, minlength=len(texts))
    same = np.append(hashed[1:] == hashed[:-1], False) & (np.append(row[1:], -1) == row)
    (capitals, letters, digits, symbols, lines), size = _byte_kinds(texts)
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1)) * (STEPS - 1)
    doublings = lambda x: np.log2(1 + np.maximum(x, 0))
    metadata = doublings(pc.fill_null(declared.cast(pa.float64()), 0).to_numpy(zero_copy_only=False))
    statistics = np.stack([
        share(capitals, letters), share(digits, size), share(symbols, size), share(distinct, n),
        share(np.bincount(row[same], minlength=len(texts)), n), 2 * doublings(size / np.maximum(n, 1)),
        doublings(n / (lines + 1)), doublings(n), metadata], axis=1)
    # A value between two steps counts for both in proportion, so that close values look alike.
    statistics = np.clip(statistics, 0, STEPS - 1)
    low = np.minimum(statistics.astype(np.int64), STEPS - 2)
    steps = np.stack((low, low + 1), axis=2) + np.arange(STATISTICS)[:, None] * STEPS + WORD_BUCKETS
    weight = np.stack((low + 1 - statistics, statistics - low), axis=2)
    # All words of a text together weigh as much as one statistic.
    value = np.concatenate((np.sqrt(times / n[row_of]), weight.ravel())).astype(np.float32)
    order = np.argsort(np.concatenate((row_of, np.repeat(np.arange(len(texts)), 2 * STATISTICS))), kind="stable")
    return Features(np.concatenate(([0], np.cumsum(distinct + 2 * STATISTICS))),
                    np.concatenate((codes % WORD_BUCKETS, steps.ravel()))[order].astype(np.int32), value[order])


@dataclass
class FactorisationMachine:
    """``bias``, one weight per feature, and ``FACTORS`` factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of label 1 for each text, and the sums of its factors."""
        own = self.factors[x.index] * x.value[:, None]
        sums = np.add.reduceat(own, x.starts[:-1])
        pairs = (sums ** 2 - np.add.reduceat(own ** 2, x.starts[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, x.starts[:-1]) + pairs, sums

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0], -30, 30))) if len(x.starts) > 1 else np.zeros(0)


def fit(x: Features, labels: np.ndarray, steps: int = 600, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Learn from texts labelled 0 or 1 by gradient steps that get smaller for features seen often.

    At least ``steps`` steps are made, and each text is used at least ten times.
    """
    draw = np.random.default_rng(0)
    found = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), draw.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    if not len(labels):
        return found
    found.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen = np.full((FEATURES, FACTORS + 1), 1e-6, np.float32)
    for _ in range(max(10, steps * 64 // len(labels))):
        order = draw.permutation(len(labels))
        for i in range(0, len(order), 64):
            part = order[i:i + 64]
            rows = x.rows(part)
            margin, sums = found.margins(rows)
            wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            of = np.repeat(np.arange(len(part)), np.diff(rows.starts))
            value = rows.value[:, None]
            factors = found.factors[rows.index]
            change = (wrong[of, None] * value * np.hstack((sums[of] - factors * value, np.ones_like(value)))).astype(np.float32)
            index, at = np.unique(rows.index, return_inverse=True)
            total = np.stack([np.bincount(at, s) for s in change.T], axis=1)
            total += decay * np.hstack((found.factors[index], found.weights[index, None]))
            seen[index] += total ** 2
            total *= rate / np.sqrt(seen[index])
            found.factors[index] -= total[:, :-1]
            found.weights[index] -= total[:, -1]
    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels aren't learnt from; a row without an id is in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        x = features(batch.column("text"), batch.column("n_chars"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("draw"), batch.column("label"), *(
                pa.array([part.tobytes() for part in np.split(column, x.starts[1:-1])], pa.binary()) for column in (x.index, x.value))],
            names=["draw", "label", "hashed", "value"])


def _declared(docs: DataFrame) -> DataFrame:
    return docs if "n_chars" in docs.columns else docs.withColumn("n_chars", F.lit(None).cast("long"))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorisationMachine:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents that aren't held out.

    At most ``most`` labelled documents are taken, chosen by a hash of their ids. A document labelled both ways
    is left out. Only hashed features reach the driver, never texts.
    """
    draw = F.xxhash64("doc_id")
    chosen = (labels.where(~held_out()).where("quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("_most")).where("label = _most")
              .select("doc_id", F.col("label").cast("int").alias("label"), draw.alias("draw")).orderBy("draw", "doc_id").limit(most))
    rows = (_declared(docs).select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars")).join(F.broadcast(chosen), "doc_id")
            .select("draw", "label", "text", "n_chars")
            .mapInArrow(_sampled, "draw long, label int, hashed binary, value binary")
            .orderBy("draw", "hashed", "value").limit(2 * most).collect())
    index = [np.frombuffer(r.hashed, np.int32) for r in rows] or [np.zeros(0, np.int32)]
    value = [np.frombuffer(r.value, np.float32) for r in rows] or [np.zeros(0, np.float32)]
    return fit(Features(np.concatenate(([0], np.cumsum([len(i) for i in index]))), np.concatenate(index), np.concatenate(value)),
               np.array([r.label for r in rows], float))


def _scored(batches: Iterator[pa.RecordBatch], machine: FactorisationMachine) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        scores = machine.scores(features(batch.column("text"), batch.column("n_chars")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])


def classified(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of every row.

    A null text is scored like an empty one, from its declared length alone. Documents may have ``n_chars``;
    other columns are ignored. A machine that has learnt nothing gives about 0.5 everywhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return (_declared(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("n_chars").cast("long").alias("n_chars"))
            .mapInArrow(lambda it: _scored(it, shared.value), "doc_id long, score double"))
