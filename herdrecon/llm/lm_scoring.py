"""Score documents by cross-entropy difference between a target and a background language model.

Both are word bigram models over the full vocabulary of the corpus. The target model counts the documents
picked as good examples, the background model all documents. A document's score is the mean over its words
of the target model's loss minus the background model's: the lower, the more the document reads like the
target.

Pairs of two of the ``FREQUENT`` most frequent words are counted first; their losses fit into one table
that every task can hold. Each other pair goes to a block of pairs, where all its occurrences meet: there it
is counted, and its loss goes back to the documents it came from. The number of blocks grows with the corpus,
not their size. All pairs that end in a rare word share a block, which also counts that word. Words that would
fill a block are counted first as well, and their pairs are dealt out one by one.

The start and the end of a text count as one more word, so each word comes before another as often as after one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import WORD, order_id, slices, written
from herdrecon.llm.spans import mixed, split_words

FREQUENT = 2046
#: Entries of the table of frequent words: the edge of a text, and all words that aren't frequent.
EDGE, OTHER = FREQUENT, FREQUENT + 1
ENTRIES = FREQUENT + 2
#: Entries of all words that are counted first.
MOST_ENTRIES = 1 << 16
#: Words of context that the single-word model counts for in the bigram model.
PRIOR = 50.0
BLOCK_PAIRS = 250_000
#: More examples than this are joined by a shuffle of the texts.
MOST_BROADCAST = 300_000
_EDGES = string.punctuation


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of all documents, without case and outer punctuation."""
    word = F.btrim("word", F.lit(_EDGES))
    return (docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"))).alias("word"))
            .groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")))


def sequences(texts: pa.Array, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in order, with an edge after each text: table entry, hash and text of each.

    The word before a text's first one is the edge before it, which belongs to the text before.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    coded = words.dictionary_encode()
    distinct = [w.strip(_EDGES) for w in coded.dictionary.to_pylist()]
    at = coded.indices.to_numpy()
    entries = np.fromiter((known.get(w, OTHER) for w in distinct), np.int64, len(distinct))[at]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[at]
    sizes = np.diff(offsets)
    ends = offsets[1:][sizes > 0]
    return (np.insert(entries, ends, EDGE), np.insert(hashes, ends, np.uint64(EDGE)),
            np.repeat(np.arange(len(sizes)), sizes + (sizes > 0)))


def _before(x: np.ndarray, edge: int) -> np.ndarray:
    return np.concatenate((np.array([edge], x.dtype), x[:-1]))[:len(x)]


def _counted(batches: Iterator[pa.RecordBatch], known: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of table entries of a task, in the target documents and in all; then words beyond the table."""
    total = np.zeros((2, ENTRIES * ENTRIES + max(len(known) - FREQUENT, 0)), np.int32)
    for batch in slices(batches, "text"):
        entries, _, row = sequences(batch.column("text"), known)
        beyond = entries >= ENTRIES
        listed = np.where(beyond, OTHER, entries)
        codes = np.concatenate((_before(listed, EDGE) * ENTRIES + listed, ENTRIES * ENTRIES - ENTRIES + entries[beyond]))
        target = batch.column("target").to_numpy(zero_copy_only=False)[np.concatenate((row, row[beyond]))]
        for counts, part in zip(total, (codes[target], codes), strict=True):
            found, n = np.unique(part, return_counts=True)
            counts[found] += n.astype(np.int32)
    found = np.flatnonzero(total[1])
    for i in range(0, len(found), 1 << 16):
        part = found[i:i + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c[part].astype(np.int64)) for c in total)],
                                         names=["pair", "target", "everything"])


@dataclass
class Models:
    """Both models' sizes, and what they say of frequent words.

    ``sizes``: words of the target and of all documents; ``words``: how often each entry occurs in them;
    ``differences``: target loss minus background loss for each pair of table entries.
    """

    vocabulary: int
    sizes: np.ndarray
    words: np.ndarray
    differences: np.ndarray | None = None

    def difference(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Target loss minus background loss of words, given the counts of the pairs they end and their own.

        The first axis is target and background. The background counts are scaled to the size of the target's,
        so that smoothing weighs the same in both. The part of a loss that depends on the word before is
        counted with that word itself, which leaves the sum over a text the same.
        """
        size, everything = self.sizes
        losses = []
        for pair, word, scale in zip(pairs, words, (1.0, size / max(everything, 1)), strict=True):
            single = (word * scale + 1) / (size + self.vocabulary)
            losses.append(np.log(word * scale + PRIOR) - np.log(pair * scale + PRIOR * single))
        return losses[0] - losses[1]


def models(counts: DataFrame, vocabulary: int, known: int) -> Models:
    table = np.zeros((2, ENTRIES * ENTRIES + max(known - FREQUENT, 0)), np.float32)
    for batch in (counts.groupBy("pair").agg(F.sum("target").cast("float").alias("target"),
                                             F.sum("everything").cast("float").alias("everything"))
                  .select(F.col("pair").cast("int"), "target", "everything").toArrow().to_batches()):
        pair = batch.column("pair").to_numpy()
        for row, name in zip(table, ("target", "everything"), strict=True):
            row[pair] = batch.column(name).to_numpy()
    beyond, table = table[:, ENTRIES * ENTRIES:], table[:, :ENTRIES * ENTRIES].reshape(2, ENTRIES, ENTRIES)
    words = table.sum(axis=1, dtype=np.float64)
    found = Models(vocabulary, words.sum(axis=1), np.hstack((words, beyond)))
    found.differences = np.concatenate([
        found.difference(table[:, i:i + 256], words[:, None]).astype(np.float32) for i in range(0, ENTRIES, 256)]).ravel()
    return found


_DEALT = "block int, row long, doc_id long, n_words long, total double, pairs binary, words binary, entries binary, rows binary, targets binary"


def _dealt(batches: Iterator[pa.RecordBatch], known: dict[str, int], differences: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """A row per document with the sum over its frequent pairs, and all other pairs by block, many in one row."""
    schema = pa.schema([("block", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("total", pa.float64()), *((c, pa.binary()) for c in ("pairs", "words", "entries", "rows", "targets"))])
    filled = lambda n, **columns: pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)
    for batch in slices(batches, "text"):
        entries, hashes, row = sequences(batch.column("text"), known)
        before = _before(entries, EDGE)
        frequent = (entries < OTHER) & (before < OTHER)
        ids = batch.column("row").to_numpy()
        n = batch.num_rows
        yield filled(n, block=pa.array(ids % blocks), row=batch.column("row"), doc_id=batch.column("doc_id"),
                     n_words=pa.array(np.bincount(row[entries != EDGE], minlength=n)),
                     total=pa.array(np.bincount(row[frequent], differences[(before * ENTRIES + entries)[frequent]], minlength=n)))
        rare = ~frequent
        pairs = mixed(_before(hashes, EDGE) * np.uint64(0x9E3779B97F4A7C15) + hashes)[rare]
        entries, hashes, row = entries[rare], hashes[rare], row[rare]
        # All pairs that end in a rare word meet in its block, so that it can be counted there.
        block = (np.where(entries == OTHER, mixed(hashes), pairs) % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
        order = np.argsort(block, kind="stable")
        found, starts = np.unique(block[order], return_index=True)
        target = batch.column("target").to_numpy(zero_copy_only=False)
        columns = {"pairs": pairs, "words": hashes, "entries": entries.astype(np.uint16), "rows": ids[row], "targets": target[row]}
        cut = lambda x: pa.array([part.tobytes() for part in np.split(x[order], starts[1:])][:len(found)], pa.binary())
        yield filled(len(found), block=pa.array(found), **{name: cut(x) for name, x in columns.items()})


def _block_totals(block: pa.Table, both: Models) -> pa.Table:
    """Count the pairs of a block and sum up their losses by document; the rows of documents stay as they are."""
    names = ["row", "doc_id", "n_words", "total"]
    documents, dealt = block.filter(pc.is_valid(block["row"])).select(names), block.filter(pc.is_valid(block["pairs"]))
    pairs, words, entries, rows, targets = (
        np.frombuffer(b"".join(dealt[name].to_pylist()), kind) for name, kind in (
            ("pairs", np.uint64), ("words", np.uint64), ("entries", np.uint16), ("rows", np.int64), ("targets", np.bool_)))

    def counts(x: np.ndarray) -> np.ndarray:
        _, at = np.unique(x, return_inverse=True)
        return np.stack([np.bincount(at, targets), np.bincount(at)])[:, at] if len(x) else np.zeros((2, 0))

    of_word = np.where(entries == OTHER, counts(words), both.words[:, entries])
    found, at = np.unique(rows, return_inverse=True)
    totals = np.bincount(at, both.difference(counts(pairs), of_word), minlength=len(found))
    none = pa.nulls(len(found), pa.int64())
    return pa.concat_tables([documents, pa.table([pa.array(found), none, none, pa.array(totals, pa.float64())], names=names)])


def scored(docs: DataFrame, examples: DataFrame, frequent: int = FREQUENT, largest: int = BLOCK_PAIRS // 4) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` of every document; ``examples`` holds the ``doc_id``s of the target.

    The score is null for texts of fewer than two words, and 0 everywhere if there are no examples. Repeated
    rows count and score like any other. Other columns are ignored. ``frequent`` is the number of words, at most
    ``FREQUENT``, whose pairs are counted first; words that occur more than ``largest`` times are counted first too.
    Neither changes the scores.
    """
    vocabulary = written(word_counts(docs), "vocabulary")
    listed = vocabulary.orderBy(F.desc("n"), "word").limit(MOST_ENTRIES - 2).collect()
    known = {r.word: i if i < FREQUENT else i + 2 for i, r in enumerate(listed) if i < frequent or r.n > largest}
    size = vocabulary.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    blocks = max(size.n // BLOCK_PAIRS, 16)
    picked = written(examples.select(order_id().alias("id"), F.lit(True).alias("target")).where("doc_id is not null").distinct(),
                     "examples")
    picked = F.broadcast(picked) if picked.count() <= MOST_BROADCAST else picked.hint("merge")
    marked = (docs.select("doc_id", order_id().alias("id"), "text").join(picked, "id", "left")
              .select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target")))
    counts = written(marked.select("text", "target").mapInArrow(
        lambda it: _counted(it, known), "pair long, target long, everything long"), "pairs")
    both = models(counts, size.words + 1, len(known))
    shared = docs.sparkSession.sparkContext.broadcast(both.differences)
    both.differences = None
    totals = (marked.withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(lambda it: _dealt(it, known, shared.value, blocks), _DEALT)
              .groupBy("block").applyInArrow(lambda block: _block_totals(block, both),
                                             "row long, doc_id long, n_words long, total double"))
    return totals.groupBy("row").agg(*[F.max(c).alias(c) for c in ("doc_id", "n_words")], F.sum("total").alias("total")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 1, F.col("total") / (F.col("n_words") + 1)).alias("score"))
