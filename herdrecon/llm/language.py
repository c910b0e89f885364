"""Language identification with string kernels.

Two texts are alike by the character n-grams they share: the blended-spectrum presence kernel counts the
distinct n-grams of 1 to ``SPECTRUM`` characters that occur in both, relative to how many each has.
A few sampled texts serve as landmarks; the Nyström method turns the kernel values with them into
coordinates, and one kernel ridge regression per language separates it from the rest.

The kernel is linear in the presence of n-grams, so landmarks and regressions multiply out into one
weight per n-gram and language. Any number of texts is then scored by a matrix product per batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import slices

SPECTRUM = 4
GRAMS = 1 << 16  # n-grams are told apart by a 16-bit hash
UNKNOWN = "und"
_ROWS = 64  # texts whose n-grams are unpacked at once, 16 MiB


def present_grams(texts: list[str]) -> np.ndarray:
    """One row per text: 1 for each hashed n-gram it holds. Letter case and runs of blanks don't count."""
    found = np.zeros((len(texts), GRAMS), np.uint8)
    for row, text in zip(found, texts, strict=True):
        codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(min(SPECTRUM, len(codes))):
            gram = gram[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1
    return found


def _unit(grams: np.ndarray) -> np.ndarray:
    rows = grams.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def packed_grams(texts: list[str]) -> list[bytes]:
    """The n-grams of each text as one bit each: ``GRAMS / 8`` bytes, however long the text is."""
    return [np.packbits(row).tobytes() for text in texts for row in present_grams([text])]


def _unpacked(packed: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(-1, GRAMS)


@dataclass
class LanguageModel:
    """``weights``: per n-gram and language; ``bias``: per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Per text and language about 1 for texts in the language and -1 for others."""
        return np.concatenate([_unit(present_grams(texts[i:i + _ROWS])) @ self.weights + self.bias
                               for i in range(0, len(texts), _ROWS)])


def fit(grams: list[bytes], langs: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit the one-versus-rest regressions to texts given by their ``packed_grams``.

    Landmarks are taken from all languages in turn, at least one of each.
    """
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros(0))
    seen: Counter[str] = Counter()
    turns = [seen.update([lang]) or seen[lang] for lang in langs]
    at = np.sort(np.argsort(turns, kind="stable")[:max(landmarks, len(languages))])
    marks = _unit(_unpacked([grams[i] for i in at]))
    kernel = np.concatenate([_unit(_unpacked(grams[i:i + _ROWS])) @ marks.T for i in range(0, len(grams), _ROWS)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    to_coordinates = vectors[:, sound] / np.sqrt(values[sound])
    x = kernel.astype(np.float64) @ to_coordinates
    y = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
    middle, mean = x.mean(axis=0), y.mean(axis=0)
    x = x - middle
    solved = np.linalg.solve(x.T @ x + ridge * len(x) * np.eye(x.shape[1]), x.T @ (y - mean))
    return LanguageModel(languages, marks.T @ (to_coordinates @ solved).astype(np.float32), mean - middle @ solved)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents no model learns from; a row without an id is in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        grams = pa.array(packed_grams(batch.column("text").to_pylist()), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("lang"), grams], names=["draw", "lang", "grams"])


def train(docs: DataFrame, per_language: int = 400, most_documents: int = 20_000) -> LanguageModel:
    """Learn from labelled documents outside the held-out quarter.

    About ``per_language`` documents of each language are taken, chosen by a hash of their ids; fewer of each if
    that makes more than ``most_documents``, but at least about ten, so that every language is learnt. Their
    texts stay in the tasks: what reaches the driver is one bit per n-gram, 8 KiB a document.
    """
    labelled = docs.where("lang is not null and text is not null").where(~held_out()).select("doc_id", "lang", "text")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return fit([], [])
    wanted = max(min(per_language, most_documents // len(counts)), 10)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], wanted / r["count"])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = (labelled.where(draw < F.try_element_at(share, "lang")).select(F.xxhash64("doc_id").alias("draw"), "lang", "text")
            .mapInArrow(_samples, "draw long, lang string, grams binary").orderBy("draw", "lang", "grams")
            .limit(2 * wanted * len(counts)).collect())
    return fit([bytes(r.grams) for r in rows], [r.lang for r in rows])


def _told(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language and the score of each text."""
    texts = [t or "" for t in texts.to_pylist()]
    readable = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(model.languages)
    langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if readable.any():
        found = model.scores([t for t, r in zip(texts, readable, strict=True) if r])
        langs[readable] = np.array(model.languages, object)[found.argmax(axis=1)]
        scores[readable] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
    return langs, scores


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        langs, scores = _told(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                         names=["doc_id", "lang_pred", "score"])


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A null text, or one without any letter, is ``und`` with score 0. So is every text if the model has
    learnt no language.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda it: _identified(it, model), "doc_id long, lang_pred string, score double")


def _known(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield batch.filter(pa.array(_told(batch.column("text"), model)[0] != UNKNOWN, pa.bool_()))


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the documents whose language the model can tell, with all their columns as they are.

    A model that has learnt no language can't tell any, so all texts with a letter are kept then.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.mapInArrow(lambda it: _known(it, model), docs.schema)
