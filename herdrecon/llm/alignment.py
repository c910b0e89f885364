"""Align the tokens that two tokenizers cut the same texts into.

The byte-level BPE ("A") and the piece BPE ("B") both start a new token at a blank that follows another
character. So a text falls into words that both tokenizers handle on their own, and each different word of a
slice of texts is encoded and aligned only once. Byte offsets where tokens of both end cut the tokens into
groups; every A token and B token of a group are linked.

How many documents hold a pair of ids linked is counted over the whole corpus. Tasks count the pairs of their
own texts. A minimal perfect hash numbers the distinct pairs, so that counts are dense vectors, which are summed
up in a tree. A second pass aligns the documents again and looks their pairs up in the vector. Very many pairs
are split by A id into parts of ``PART_PAIRS``, one such pass each, which bounds what is broadcast.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import slices, written
from herdrecon.llm.spans import mixed

#: How the byte-level BPE cuts a text before it merges bytes.
_BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pairs whose counts are broadcast at once, 16 bytes each.
PART_PAIRS = 4_000_000
_SLICE_BYTES = 8 << 20
#: Pairs a task counts before it passes them on.
_TASK_PAIRS = 2_000_000
#: Entries of one piece of a count vector.
_PIECE = 1 << 16
#: Bytes after which a blank starts a word. Left out: ASCII blanks and control characters, and the last bytes
#: of blanks beyond ASCII.
_WORD_ENDS = np.array([0x21 <= b <= 0x7E or (b >= 0x80 and b not in (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF))
                       for b in range(256)])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges, exact in 64 bits."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets])


@dataclass
class Words:
    """Aligned words. ``groups``: the ids of each in the digest's form, with a closing semicolon; ``pairs``: all links."""

    sound: np.ndarray
    counts: np.ndarray
    groups: pa.Array
    pairs: np.ndarray
    ends: np.ndarray


class Aligner:
    """Both tokenizers, loaded in each task from their files."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.paths = byte_bpe, piece_bpe

    def __reduce__(self):
        return Aligner, self.paths

    @cached_property
    def a(self):
        """The file numbers its tokens in the order of its merges, so tiktoken, several times as fast, cuts texts alike."""
        from tiktoken import Encoding
        return Encoding("bytes", pat_str=_BYTE_BPE_PATTERN, special_tokens={},
                        mergeable_ranks={t: i for i, t in enumerate(self.a_bytes.to_pylist()) if t})

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_file=self.paths[1])

    @cached_property
    def a_bytes(self) -> pa.Array:
        """Each token's bytes. Printable Latin-1 characters stand for their byte, those from U+0100 on for the others in order."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(self.paths[0], encoding="utf-8") as file:
            found = json.load(file)
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in found["model"]["vocab"].items()}
        tokens |= {t["id"]: b"" for t in found["added_tokens"]}
        return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return pa.array([b"" if self.b.is_control(i) or self.b.is_unknown(i) else bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                         else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary())

    @cached_property
    def written_ids(self) -> pa.Array:
        """What the digest holds for each token: A inside and at the end of a group, then B."""
        return pa.array([f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                         for mark in marks for i in range(n)], pa.large_string())

    def _encoded(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of all words, and how many each word has, for A and B. B adds the first blank itself."""
        for found in ([self.a.encode_ordinary(w) for w in words],
                      self.b.encode([w[1:] for w in words], num_threads=1)):
            counts = np.fromiter(map(len, found), np.int64, len(found))
            yield np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts

    def align(self, words: pa.Array) -> Words:
        """Align words that each start with a blank. Only a word whose tokens join up to it, for A and for B, is sound."""
        texts = words.to_pylist()
        (a, n_a), (b, n_b) = self._encoded(texts)
        sound = np.ones(len(texts), bool)
        for ids, counts, table in ((a, n_a, self.a_bytes), (b, n_b, self.b_bytes)):
            joined, ends = _joined(table, ids, counts)
            if joined != "".join(texts).encode():
                cuts = zip(texts, ends, ends[1:], strict=False)
                sound &= [joined[start:end] == text.encode() for text, start, end in cuts]
        if not sound.all():
            a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
            n_a, n_b = n_a * sound, n_b * sound
        a_ends, b_ends = (np.cumsum(pc.binary_length(t).to_numpy()[i]) for t, i in ((self.a_bytes, a), (self.b_bytes, b)))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        in_a, in_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        # Each A token with each B token of its group.
        links = in_b[a_group]
        first = np.cumsum(links) - links
        partner = np.arange(links.sum()) - np.repeat(first - before_b[a_group], links)
        pairs = np.repeat(a, links) * len(self.b_bytes) + b[partner]
        tokens = np.empty(len(a) + len(b), np.int64)
        tokens[np.arange(len(a)) + before_b[a_group]] = a + len(self.a_bytes) * (cuts[a_group] == a_ends)
        tokens[np.arange(len(b)) + (before_a + in_a)[b_group]] = (
            b + 2 * len(self.a_bytes) + len(self.b_bytes) * (cuts[b_group] == b_ends))
        groups, ends = _joined(self.written_ids, tokens, n_a + n_b)
        a_words = np.concatenate(([0], np.cumsum(n_a)))
        n_links = _sums(links, a_words)
        return Words(sound, np.stack([n_a, n_b, _sums(cuts[a_group] == a_ends, a_words), n_links]),
                     pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(groups)]),
                     pairs, np.concatenate(([0], np.cumsum(n_links))))


def _joined(table: pa.Array, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The entries of ``ids`` joined, and where each run of ``counts`` entries starts and ends."""
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
    ends = offsets[np.concatenate(([0], np.cumsum(counts)))]
    return (data.to_pybytes()[:ends[-1]] if data else b""), ends


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, a blank put before each text, and the offsets of each text's words."""
    nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(nothing, pc.fill_null(texts.cast(pa.large_string()), ""), blank)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64, len(spaced) + 1)
    data = spaced.buffers()[2] or pa.py_buffer(b"")
    codes = np.frombuffer(data, np.uint8)[:offsets[-1]]
    starts = codes == 0x20
    starts[1:] &= _WORD_ENDS[codes[:-1]]
    starts[offsets[1:] - 1] = False  # A closing blank belongs to the last word.
    starts[offsets[:-1]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts, len(codes)).astype(np.int64)
    return (pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), data]),
            np.searchsorted(starts, offsets))


def _aligned_slices(batches: Iterator[pa.RecordBatch], aligner: Aligner
                    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, Words]]:
    """Per slice of texts: which are sound, the words of each in order, and the distinct words aligned."""
    for batch in slices(batches, "text", _SLICE_BYTES):
        words, offsets = split(batch.column("text"))
        coded = words.dictionary_encode()
        found = aligner.align(coded.dictionary)
        at = coded.indices.to_numpy()
        filled = pc.fill_null(pc.greater(pc.binary_length(batch.column("text")), 0), False).to_numpy(zero_copy_only=False)
        yield batch, filled & (_sums(~found.sound[at], offsets) == 0), offsets, at, found


def _expanded(at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges ``at``, and which range each comes from."""
    sizes = ends[at + 1] - ends[at]
    of = np.repeat(np.arange(len(at)), sizes)
    return np.arange(len(of)) + np.repeat(ends[at] - (np.cumsum(sizes) - sizes), sizes), of


def _added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Count in how many texts of the task each pair of ids is linked."""
    pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def passed_on() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pairs[0]), _PIECE):
            yield pa.RecordBatch.from_arrays([pa.array([x[0][i:i + _PIECE]]) for x in (pairs, counts)], names=["pairs", "docs"])

    for _, sound, offsets, at, found in _aligned_slices(batches, aligner):
        doc = np.repeat(np.arange(len(sound)), np.diff(offsets))
        doc, at = np.divmod(np.unique((doc * len(found.sound) + at)[sound[doc]]), len(found.sound))
        place, of = _expanded(at, found.ends)
        held = np.unique(found.pairs[place] * len(sound) + doc[of]) // max(len(sound), 1)
        distinct, n = np.unique(held, return_counts=True)
        pairs.append(distinct)
        counts.append(n)
        if sum(map(len, pairs)) > 2 * _TASK_PAIRS:
            pairs, counts = ([x] for x in _added_up(pairs, counts))
            if len(pairs[0]) > _TASK_PAIRS:
                yield from passed_on()
                pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    pairs, counts = ([x] for x in _added_up(pairs, counts))
    yield from passed_on()


class PerfectHash:
    """Numbers distinct keys from 0 without gaps.

    Each level is a bit array in which a key owns its bit if no other key of the level falls on it; the others go
    to the next level. A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, words, left = [], [], keys
        while len(left):
            self.sizes.append(2 * len(left) + 63 & ~63)
            bit = self._bits(left, len(self.sizes) - 1)
            shared = np.bincount(bit, minlength=self.sizes[-1])
            words.append(np.packbits(shared == 1, bitorder="little").view(np.uint64))
            left = left[shared[bit] > 1]
        self.words = np.concatenate(words or [np.zeros(0, np.uint64)])
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def _bits(self, keys: np.ndarray, level: int) -> np.ndarray:
        spread = mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (spread % np.uint64(self.sizes[level])).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that wasn't given gets -1 or the number of another."""
        numbers, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = self._bits(keys[open_], level) + start
            word, own = self.words[bit >> 6], np.uint64(1) << (bit & 63).astype(np.uint64)
            owned = (word & own) > 0
            numbers[open_[owned]] = (self.before[bit >> 6] + np.bitwise_count(word & (own - np.uint64(1))))[owned]
            open_, start = open_[~owned], start + size
        return numbers


@dataclass
class PairCounts:
    """The counts of a part of all pairs, by their hash, with the pairs to verify them."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray | None = None
    best: np.ndarray | None = None

    def at(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given pairs are, and which of them are in this part at all."""
        at = self.number(pairs)
        return at, (at >= 0) & (self.pairs[at] == pairs) if len(self.pairs) else np.zeros(len(pairs), bool)


def _vectors(batches: Iterator[pa.RecordBatch], part: PairCounts) -> Iterator[pa.RecordBatch]:
    """The dense count vector of a task, in pieces."""
    total = np.zeros(len(part.pairs), np.int64)
    for batch in batches:
        pairs, docs = (batch.column(c).flatten().to_numpy() for c in ("pairs", "docs"))
        at, known = part.at(pairs)
        np.add.at(total, at[known], docs[known])
    for i in range(0, len(total), _PIECE):
        if total[i:i + _PIECE].any():
            yield pa.RecordBatch.from_arrays([pa.array([i // _PIECE], pa.int32()), pa.array([total[i:i + _PIECE].tobytes()])],
                                             names=["piece", "counts"])


def _summed(piece: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.int64) for c in piece["counts"])
    return pa.table({"piece": piece["piece"][:1], "counts": [total.tobytes()]})


def _counts_of(part: DataFrame, partial: DataFrame, partners: int) -> PairCounts:
    """Number a part of the distinct pairs and sum up their counts."""
    pairs = part.toArrow()["pair"].to_numpy()
    number = PerfectHash(pairs)
    ordered = np.empty_like(pairs)
    ordered[number(pairs)] = pairs
    found = PairCounts(number, ordered)
    shared = part.sparkSession.sparkContext.broadcast(found)
    schema = "piece int, counts binary"
    vectors = partial.mapInArrow(lambda it: _vectors(it, shared.value), schema).withColumn("branch", F.spark_partition_id() % 64)
    pieces = (vectors.groupBy("piece", "branch").applyInArrow(_summed, schema)
              .groupBy("piece").applyInArrow(_summed, schema).orderBy("piece").toArrow()["counts"].to_pylist())
    found.counts = np.frombuffer(b"".join(pieces), np.int64)
    top = np.zeros(int(ordered.max(initial=0)) // partners + 1, np.int64)
    np.maximum.at(top, ordered // partners, found.counts)
    found.best = found.counts == top[ordered // partners]
    return found


_TOTALS = "n_best long, count_sum long"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _looked_up(batches: Iterator[pa.RecordBatch], aligner: Aligner, part: PairCounts, last: bool) -> Iterator[pa.RecordBatch]:
    """Add what this part of the pairs says of each text; with the last part, return all counts and the digest."""
    for batch, sound, offsets, at, found in _aligned_slices(batches, aligner):
        place, known = part.at(found.pairs)
        totals = []
        for name, values in (("n_best", part.best), ("count_sum", part.counts)):
            of_links = np.zeros(len(place), np.int64)
            of_links[known] = values[place[known]]
            totals.append(batch.column(name).to_numpy() + _sums(_sums(of_links, found.ends)[at], offsets) * sound)
        if not last:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, totals)], names=batch.schema.names)
            continue
        groups, ends = _joined(found.groups, at, np.diff(offsets))
        view = memoryview(groups)
        digests = [hashlib.sha256(view[start:end - 1]).hexdigest() if s else ""
                   for s, start, end in zip(sound, ends, ends[1:], strict=False)]
        counts = [_sums(n[at], offsets) * sound for n in found.counts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (*counts, *totals)), pa.array(digests, pa.string())],
                                         names=[f.split()[0] for f in _RESULT.split(", ")])


def aligned(docs: DataFrame, byte_bpe: str, piece_bpe: str, part_pairs: int = PART_PAIRS) -> DataFrame:
    """Align both tokenizers on every text and say how usual its links are.

    One row per row of ``docs``: ``doc_id``, the numbers of A and B tokens, groups and links (``n_a``, ``n_b``,
    ``n_groups``, ``n_links``), ``n_best`` (links whose pair is in as many documents as any of their A id),
    ``count_sum`` (those documents added up over all links) and ``groups_sha256`` of the ids by group. A null or
    empty text, or one that a tokenizer can't give back exactly, has no tokens: zeros and an empty digest. Rows
    given twice count twice; other columns are ignored. ``byte_bpe`` and ``piece_bpe`` are the tokenizers' files,
    which every executor must be able to read.
    """
    aligner = Aligner(byte_bpe, piece_bpe)
    partners = len(aligner.b_bytes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partial = written(docs.select("text").mapInArrow(lambda it: _counted(it, aligner), "pairs array<long>, docs array<long>"), "pairs")
    pairs = written(partial.select(F.explode("pairs").alias("pair")).distinct(), "distinct-pairs")
    parts = pairs.count() // part_pairs + 1
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for i in range(parts):
        part = pairs.where(F.pmod(F.xxhash64(F.floor(F.col("pair") / partners)), F.lit(parts)) == i)
        shared = docs.sparkSession.sparkContext.broadcast(_counts_of(part, partial, partners))
        last = i == parts - 1
        rows = rows.mapInArrow(lambda it, shared=shared, last=last: _looked_up(it, aligner, shared.value, last),
                               _RESULT if last else f"doc_id long, text string, {_TOTALS}")
        if not last:
            rows = written(rows, "aligned-part")
    return rows
