"""Fingerprints, the trie self-join and components against plain loops. All texts are made up for the test."""

from __future__ import annotations

import random

import xxhash

from herdrecon.llm import near_copies
from herdrecon.llm.near_copies import fingerprint, linked_fingerprints, near_copy_groups, without_near_copies


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def roots(values, max_bits=2):
    """Components by comparing all pairs."""
    values, root = list(values), {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


def signed(v):
    return v - (1 << 64) if v >> 63 else v


def test_fingerprint():
    for text in (None, "", "\n ", "One", "one TWO", "a b c d É e f", "x " * 9, "the cat\tsat on the mat\x0bAGAIN"):
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PAIR_LIMIT", 20)
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for centre, bits, n in ((rnd.getrandbits(64), 4, 150), (rnd.getrandbits(64), 2, 40), (5, 1, 9)):
        for _ in range(n):
            v = centre
            for _ in range(rnd.randint(0, bits)):
                v ^= 1 << rnd.randrange(64)
            values.add(v)
    df = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in linked_fingerprints(df, 2).collect()]
    want = roots(values)
    assert all(want[a] == want[b] for a, b in links)
    got = {v: v for v in values}
    for _ in values:
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
        if all(got[a] == got[b] for a, b in links):
            break
    part = lambda names: sorted(sorted(v for v in values if names[v] == n) for n in set(names.values()))
    assert part(got) == part(want)


def made_up_rows():
    rnd = random.Random(5)
    base = [rnd.choice("abcdefgh") * rnd.randint(1, 3) + str(rnd.randint(0, 99)) for _ in range(300)]
    rows = [(0, None, "en", "c"), (4, " ", "en", "c"), (None, "x y z", None, None), (9, "lonely", "en", "")]
    for i in range(10, 60):
        words = list(base)
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(300)] = "new"
        rows.append((i, " ".join(words), "en", "fp"))
    rows += [(i, " ".join(str(rnd.random()) for _ in range(30)), "de", "") for i in range(70, 90)]
    return rows + [rows[20], rows[20]]


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, fp string")
    root = roots({plain_fingerprint(t) for _, t, *_ in rows})
    least = {}
    for d, t, *_ in rows:
        if d is not None:
            k = root[plain_fingerprint(t)]
            least[k] = min(d, least.get(k, d))
    want = sorted(((d, signed(plain_fingerprint(t)), least.get(root[plain_fingerprint(t)])) for d, t, *_ in rows), key=str)
    assert sorted((tuple(r) for r in near_copy_groups(df).collect()), key=str) == want
    kept = without_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(least.values()))
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(df).collect() == [] and without_near_copies(df).collect() == []
