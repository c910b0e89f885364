"""Counts against plain loops, and the robust estimate against planted outliers. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from herdrecon.llm.quality import judged

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, scale string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def made_up_rows():
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefgéh") for _ in range(rnd.randint(2, 9)))
    rows = [(1, None), (2, ""), (3, "\n \n"), (4, "a b a b a b c"), (5, "x " * 60), (6, "a b"), (7, "one two three one two three"),
            (8, "same line\nsame line\n \n \nsame line\r\nother")]
    rows += [(i, "\n".join(" ".join(word() for _ in range(rnd.randint(5, 12))) for _ in range(12))) for i in range(10, 160)]
    junk = lambda: " ".join("".join(rnd.choice("#*|<>a") for _ in range(9)) for _ in range(80))
    rows += [(i, junk()) for i in range(200, 220)]
    rows = [(i, t, "en", None, "c", "c") for i, t in rows]
    return rows + [rows[20], rows[20], (None, rows[20][1], None, "few", "c", "c"), (300, junk(), None, "few", "c", "c")]


def test_counts_and_verdicts(spark):
    rows = made_up_rows()
    got = judged(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got), key=str)
    assert counts == sorted(((r[0], *plain_counts(r[1])) for r in rows), key=str)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and not 200 <= (r.doc_id or 0) < 220 and r.doc_id != 300), r
        assert (r.distance is None) == r.base_failed


def test_some_symbols(spark):
    """Junk with 5 to 20% symbols goes; clean documents stay, also with a symbol here and there."""
    rnd = random.Random(3)
    words = lambda: ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(200)]
    rows = [(i, " ".join(words()) + " &" * (i % 10 == 0)) for i in range(100)]
    for i, percent in enumerate([5.5, 8, 11, 15, 20]):
        text = words()
        n = round(sum(map(len, text)) * percent / (100 - percent))
        rows.append((200 + i, " ".join(w + "|" * (n // 200 + (j < n % 200)) for j, w in enumerate(text))))
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judged(docs).collect() if not r.kept} == set(range(200, 205))


def test_small_groups(spark):
    """Junk goes and clean documents stay in small sources and languages, also where words are much longer."""
    rnd = random.Random(5)
    text = lambda least, end: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(least, least + 7))) + end for _ in range(90))
    rows = [(i, text(2, "|" * (i % 10 == 0)), "en", f"s{i // 5}") for i in range(100)]
    rows += [(i, text(20, "||||" * (i % 10 == 0)), "xx", f"s{i // 5}") for i in range(100, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judged(docs).collect() if not r.kept} == set(range(0, 120, 10))


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], SCHEMA)).collect() == []
