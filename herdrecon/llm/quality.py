"""Quality rules: fixed minimums, and outliers among the documents of the same language and source.

Each document is described by four statistics: word length, and the shares of symbols, repeated lines
and repeated word windows. After a transformation that evens out their spread, every group of documents
with the same language and source gets a minimum-covariance-determinant estimate of centre and spread:
starting from medians, the half of the documents nearest to the centre is taken, mean and covariance are
computed from that half alone, and this is repeated until the half hardly changes. Junk therefore can't
hide by shifting the estimate, even if it is a large part of a group. Documents far from the centre in
Mahalanobis distance are rejected.

A group too small for an estimate of its own is judged by that of its language, and if the language is small
too, by that of all documents, without word length, which differs between languages.

Everything is built from DataFrame functions: each step is one aggregation per group, and the inverse of
the covariance is written out as a Cholesky factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.llm.common import BLANKS, written

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WINDOW = 3

STATISTICS = ("x0", "x1", "x2", "x3")
#: Spread that a statistic is granted in any group, in its own unit, so that a group where nearly every
#: document has no symbols doesn't reject the first one that has. There, more than 5% of symbols are too many.
LEAST_SPREAD = (0.05, 0.035, 0.08, 0.12)
STEPS = 5
LEAST_GROUP = 40
#: What an estimate is made for. ``level`` is 0 for a language and source, 1 for a language and 2 for all documents.
GROUP = ("level", "of_lang", "of_source")
#: Median and 1 - 1e-7 quantile of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN, CHI2_CUT = 3.3567, 38.99


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_words`` and ``n_repeat_words``, the words inside windows found twice or more.

    Windows are compared by a hash. Sorted by it, equal windows are neighbours; their positions, sorted
    again, tell how many words they cover together.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    texts = texts.withColumn("n_words", F.size("words").cast("long")).withColumn("hashes", hashes).drop("words")
    pairs = F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    texts = texts.withColumn("windows", F.slice(
        F.zip_with(pairs, F.slice("hashes", 3, F.size("hashes")), lambda a, b: F.xxhash64(a, b)),
        1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    texts = texts.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    same = lambda x, i: F.coalesce(F.get("sorted", i - 1)["w"] == x["w"], F.lit(False)) | F.coalesce(
        F.get("sorted", i + 1)["w"] == x["w"], F.lit(False))
    at = F.sort_array(F.transform(F.filter("sorted", same), lambda x: x["i"]))
    texts = texts.withColumn("at", at).drop("sorted")
    steps = F.zip_with("at", F.slice("at", 2, F.size("at")),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
    return texts.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0))).drop("at")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in windows of three found twice or more).
    """
    blank = " " * len(BLANKS)
    plain = F.translate("text", BLANKS, blank)
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "lang", "source",
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.filter(F.split(plain, " "), lambda w: w != "").alias("words"))
    texts = texts.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    return _repeated_words(texts.drop("lines"))


def _vector() -> list[Column]:
    """The statistics, transformed so that their spread doesn't depend on their size."""
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.col(part) / F.col(whole), F.lit(1.0))))
    return [F.log(F.col("word_chars") / F.col("n_words")), share("n_symbols", "word_chars"),
            share("n_dup_lines", "n_words"), share("n_repeat_words", "n_words")]


def _near(docs: DataFrame, groups: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Join each document with its group's row; a null language or source is a value like any other."""
    groups = groups.withColumnsRenamed({k: f"g_{k}" for k in keys})
    same = [docs[k].eqNullSafe(groups[f"g_{k}"]) for k in keys]
    return docs.join(groups, same, "left").drop(*[f"g_{k}" for k in keys])


def _of_level(docs: DataFrame) -> DataFrame:
    """Add the group that a document belongs to on its ``level``."""
    docs = docs.withColumn("of_lang", F.when(F.col("level") < 2, F.col("lang")))
    return docs.withColumn("of_source", F.when(F.col("level") < 1, F.col("source"))).withColumn(
        "x0", F.when(F.col("level") < 2, F.col("x0")).when(F.col("x0").isNotNull(), 0.0))


def _levels(vectors: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` the ``level`` of the estimate that judges it, and all ``levels`` it is counted in."""
    of_lang = Window.partitionBy("lang")
    level = F.when(F.col("n") >= LEAST_GROUP, 0).when(F.sum("n").over(of_lang) >= LEAST_GROUP, 1).otherwise(2)
    found = written(vectors.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")).withColumn("level", level), "levels")
    overall = not found.where("level = 2").isEmpty()
    levels = F.array(F.when(F.col("level") == 0, 0), F.when(F.max((F.col("level") == 1).cast("int")).over(of_lang) == 1, 1),
                     F.when(F.lit(overall), 2))
    return written(found.select("lang", "source", "level", F.array_compact(levels).alias("levels")), "levels")


def _factored(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor (``l<i><j>``) of each group's covariance (``c<i><j>``)."""
    n = len(STATISTICS)
    for j in range(n):
        inner = lambda a, b: sum((F.col(f"l{a}{k}") * F.col(f"l{b}{k}") for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"l{j}{j}", F.sqrt(F.greatest(
            F.col(f"c{j}{j}") - inner(j, j), F.lit(LEAST_SPREAD[j] ** 2))))
        for i in range(j + 1, n):
            groups = groups.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - inner(i, j)) / F.col(f"l{j}{j}"))
    return groups


def _distance(docs: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``d2`` from the group's centre ``m<i>``."""
    for i, x in enumerate(STATISTICS):
        done = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        docs = docs.withColumn(f"z{i}", (F.col(x) - F.col(f"m{i}") - done) / F.col(f"l{i}{i}"))
    return docs.withColumn("d2", sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(STATISTICS))))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates, one small row per ``GROUP``."""
    n = len(STATISTICS)
    group = GROUP
    middle = vectors.groupBy(*group).agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in STATISTICS])
    spread = lambda i: F.pow((F.col(f"x{i}")[2] - F.col(f"x{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2
    groups = middle.select(
        *group, *[F.col(f"x{i}")[1].alias(f"m{i}") for i in range(n)],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)])
    for step in range(STEPS + 1):
        groups = written(_factored(groups), "estimates")
        far = _distance(_near(vectors, groups)).where("d2 is not null")
        half = far.groupBy(*group).agg(F.percentile_approx("d2", 0.5, 10_000).alias("half"))
        if step == STEPS:
            # The half's covariance is too small by a factor that the median distance shows.
            scale = half.select(*group, F.greatest(F.col("half") / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
            return written(_near(groups, scale), "estimates")
        nearest = _near(far.select(*group, *STATISTICS, "d2"), written(half, "halves")).where("d2 <= half")
        groups = nearest.groupBy(*group).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)],
            *[(F.covar_pop(f"x{i}", f"x{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
              for i in range(n) for j in range(i + 1)])


def judged(docs: DataFrame) -> DataFrame:
    """The counts of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than half of the words in repeated windows.
    Of the others, those are kept whose distance from their group isn't extreme. ``distance`` is null for
    failed documents. Repeated rows are judged alike. Other columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = written(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    vector = [F.when(~F.col("base_failed"), x).alias(name) for name, x in zip(STATISTICS, _vector(), strict=True)]
    described = counts.select("*", *vector)
    vectors = described.where("not base_failed").select("lang", "source", *STATISTICS)
    levels = _levels(vectors)
    counted = _near(vectors, levels.drop("level"), ("lang", "source")).withColumn("level", F.explode("levels"))
    estimates = robust_estimates(written(_of_level(counted).select(*GROUP, *STATISTICS), "quality-vectors"))
    return (_distance(_near(_of_level(_near(described, levels.drop("levels"), ("lang", "source"))), estimates))
            .withColumn("distance", F.sqrt(F.col("d2") / F.col("scale")))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CHI2_CUT ** 0.5, F.lit(False)))
            .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "distance", "kept"))
