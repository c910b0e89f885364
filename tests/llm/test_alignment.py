"""Token alignment against plain loops over whole encoded texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from herdrecon.llm import alignment

SCHEMA = "doc_id long, text string"
TEXTS = [
    "The cow eats green grass.", "The cow  eats\n\n green grass.  ", "  two blanks", "été à la ferme — œufs", "牛在吃草。 牛", "",
    None, "a\x00b\r\n\tc", "<|endoftext|> <s> </s> <unk> <0x41>", "a ▁ b", "can't won't it's 12345 1 2 3", " ", "\n",
    "no break　 wide   x", "🐄🐄 cow", "a" * 300, "=" * 100 + " " * 77 + "x", "The cow eats green grass.", "closing blank ",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    aligner = alignment.Aligner(*files)
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    a_bytes, b_bytes = aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()
    found = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = tokenizer.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            found.append(([], []))
            continue
        ends = [set(np.cumsum([len(t[i]) for i in ids]).tolist()) for t, ids in ((a_bytes, a), (b_bytes, b))]
        groups = []
        for ids, table in ((a, a_bytes), (b, b_bytes)):
            at, parts = 0, [[]]
            for i in ids:
                parts[-1].append(i)
                at += len(table[i])
                if at in ends[0] & ends[1]:
                    parts.append([])
            groups.append(parts[:-1])
        found.append(groups)
    documents = Counter()
    links = [[(x, y) for ga, gb in zip(*g, strict=True) for x in ga for y in gb] for g in found]
    for pairs in links:
        documents.update(set(pairs))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for groups, pairs in zip(found, links, strict=True):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in zip(*groups, strict=True))
        yield (*(sum(map(len, side)) for side in groups), len(groups[0]), len(pairs),
               sum(documents[p] == best[p[0]] for p in pairs), sum(documents[p] for p in pairs),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


@pytest.mark.parametrize("part_pairs", [40, alignment.PART_PAIRS])
def test_same_as_plain_loops(spark, files, part_pairs):
    rows = list(enumerate(TEXTS))
    got = alignment.aligned(spark.createDataFrame(rows, SCHEMA), *files, part_pairs=part_pairs)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == dict(enumerate(plain_alignment(TEXTS, files)))


def test_whole_documents(spark, files, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned(spark.createDataFrame(rows, SCHEMA), *files).collect()}
    assert got == {doc_id: want for (doc_id, _), want in zip(rows, plain_alignment([t for _, t in rows], files), strict=True)}


def test_repeated_and_clashing_rows(spark, files):
    """Repeated rows and null ids count like any other row; other columns don't matter."""
    docs = spark.createDataFrame([(1, "cow", 3), (1, "cow", 3), (None, "cow", None)], f"{SCHEMA}, n_best int")
    assert [(r.n_links, r.n_best, r.count_sum) for r in alignment.aligned(docs, *files).collect()] == [(1, 1, 3)] * 3
    assert alignment.aligned(docs.limit(0), *files).collect() == []


def test_very_long_text(spark, files):
    text = "The cow eats green grass, été. " * 200_000
    row = alignment.aligned(spark.createDataFrame([(1, text), (2, "x" * 1_000_000)], SCHEMA), *files).where("doc_id = 1").first()
    short = alignment.aligned(spark.createDataFrame([(1, text[:31 * 10])], SCHEMA), *files).first()
    assert row.n_a == short.n_a + 199_990 * (short.n_a - 1) // 10


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 100_000))
    number = alignment.PerfectHash(keys)
    assert sorted(number(keys)) == list(range(len(keys)))
    assert len(alignment.PerfectHash(keys[:0])(keys)) == len(keys)
