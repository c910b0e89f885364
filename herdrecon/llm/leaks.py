"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers become ``#``, a unit after a number ``%`` and capitalised words
inside a sentence ``@``. Every window of ``WINDOW`` template words of the documents is joined by hash with
the windows of the benchmark. A hit then has to be consistent: where the item uses one value in several
slots, the document has to do so too, whatever its own value is. A document leaks an item if consistent
hits cover ``least_share`` of the item's windows.

Templates say nothing about items of mostly slots or in scripts without blanks, and names are only known by their
capitals. So copies are also looked for literally, without case: by windows of words, where signs of arithmetic
and characters of scripts without blanks are words of their own. An item shorter than a window is one window.

Items that differ in their values only are one template. Only the benchmark's windows are broadcast, after
a count; more than ``MOST_BROADCAST`` of them are joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.llm.common import order_id, written

WINDOW = 5
LEAST_LITERALS = 3
MOST_BROADCAST = 1_000_000
#: Part of an item's literal windows that a copy holds; a copy with other values in some places holds fewer.
LITERAL_SHARE = 0.8
#: Items of fewer words are phrases that any text may use.
LEAST_WORDS = 3
_SIGNS = "+*/=<>×÷^-"
_SINGLE = rf"([\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}\p{{IsThai}}\p{{IsLao}}\p{{IsKhmer}}\p{{IsMyanmar}}{_SIGNS}])"
#: Words that count as a unit when they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years percent dollar dollars euro euros cent cents pound pounds degree degrees "
         "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches "
         "gram grams kilogram kilograms liter liters litre litres mph kmh kph w kw v kb mb gb").split()
SLOTS = ("@", "#", "%")


def _templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by two arrays of equal length: its ``words`` and their ``template``."""
    marked = F.regexp_replace(F.translate("text", "@_", "  "), r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", "@")
    numbers = F.regexp_replace(marked, r"(?<=\p{Nd})[.,:/](?=\p{Nd})", "_")
    plain = F.btrim(F.regexp_replace(numbers, r"[^\p{L}\p{M}\p{Nd}@_]+", " "))
    texts = texts.withColumn("text", plain)
    template = F.regexp_replace(F.regexp_replace("text", r"@\S+", "@"), r"(?<!\S)\p{Nd}\S*", "#")
    template = F.lower(F.regexp_replace(template, rf"(?<=# )(?i:{'|'.join(UNITS)})(?!\S)", "%"))
    return texts.select("*", F.split("text", " ").alias("words"), F.split(template, " ").alias("template")).drop("text")


def _windows(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """Add ``windows``, the hash of the window that starts at each word but the last few."""
    texts = texts.withColumn("windows", F.transform("template", lambda w: F.xxhash64(w)))
    hashes = F.col("windows")
    for i in range(1, size):
        hashes = F.zip_with(hashes, F.slice("windows", i + 1, F.size("windows")), lambda a, b: F.xxhash64(a, b))
    return texts.withColumn("windows", F.slice(hashes, 1, F.greatest(F.size("windows") - (size - 1), F.lit(0))))


def _is_slot(word: Column) -> Column:
    return word.isin(*SLOTS)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per template and window: ``hash``, ``items``, ``at``, ``n`` (windows of the template), ``slot``, ``slot_end``.

    A slot is named by the place where the item uses its value first; ``slot`` and ``slot_end`` belong to the
    window's first and last word and are null for other words. Windows of mostly slots say too little and
    are left out.
    """
    items = _windows(_templates(benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))))
    names = F.transform("template", lambda w, i: F.when(_is_slot(w), F.array_position("words", F.get("words", i))))
    classes = (items.withColumn("slots", names).groupBy("template", "windows", "slots")
               .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    windows = classes.select("template", "slots", "items", F.posexplode("windows").alias("at", "hash")).where(
        F.size(F.filter(F.slice("template", F.col("at") + 1, F.lit(WINDOW)), lambda w: ~_is_slot(w))) >= LEAST_LITERALS)
    return windows.select("hash", "items", "at", F.count(F.lit(1)).over(Window.partitionBy("template", "slots")).alias("n"),
                          F.get("slots", F.col("at")).alias("slot"),
                          F.get("slots", F.col("at") + WINDOW - 1).alias("slot_end"))


def _literal(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its words without case, as ``template``."""
    apart = F.regexp_replace(F.lower("text"), _SINGLE, " $1 ")
    plain = F.btrim(F.regexp_replace(apart, rf"[^\p{{L}}\p{{M}}\p{{N}}{_SIGNS}]+", " "))
    return texts.withColumn("template", F.split(plain, " ")).drop("text")


def literal_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row like those of ``leaks`` for each document and item it holds literally, but for case and punctuation."""
    items = _literal(benchmark.select("item_id", "text")).groupBy("template").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")).withColumn("size", F.least(F.size("template"), F.lit(WINDOW)))
    items = written(items.where(F.col("size") >= LEAST_WORDS), "literal-items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [WINDOW]
    wanted = None
    texts = _literal(docs.select("doc_id", order_id().alias("id"), F.xxhash64("text").alias("version"), "text"))
    for size in sizes:
        windows = _windows(items.where(F.col("size") == size), size).select(
            "items", F.size("windows").alias("n"), F.posexplode("windows").alias("at", "hash"))
        wanted = windows if wanted is None else wanted.union(windows)
        texts = _windows(texts, size).withColumnRenamed("windows", f"windows{size}")
    wanted = written(wanted, "literal-windows")
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    found = texts.select("doc_id", "id", "version", F.explode(F.concat(*[f"windows{size}" for size in sizes])).alias("hash"))
    return (found.join(wanted, "hash").groupBy("doc_id", "id", "version", "items")
            .agg((F.size(F.collect_set("at")) / F.first("n")).alias("share")).where(F.col("share") >= LITERAL_SHARE))


def leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """A row for each document and template or literal item it leaks: ``doc_id``, ``id``, ``version``, ``items``, ``share``.

    ``items`` are the ids of the benchmark items with that template, ``share`` the part of their windows
    found. ``id`` and ``version`` identify the row, also without a ``doc_id``; of repeated rows one is
    reported. Null texts and items, and items of fewer than ``LEAST_WORDS`` words, leak nothing. Other columns
    are ignored.
    """
    wanted = written(benchmark_windows(benchmark), "benchmark-windows")
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    texts = _windows(_templates(docs.select("doc_id", order_id().alias("id"), F.xxhash64("text").alias("version"), "text")))
    values = F.zip_with("words", "template", lambda w, t: F.when(_is_slot(t), F.xxhash64(F.lower(w))))
    found = (texts.withColumn("values", values)
             .select("doc_id", "id", "version", F.posexplode(F.arrays_zip(
                 F.col("windows").alias("hash"), F.col("values").alias("value"),
                 F.slice("values", WINDOW, F.size("values")).alias("value_end"))).alias("pos", "w"))
             .select("doc_id", "id", "version", "pos", "w.*").join(wanted, "hash"))
    # Hits of one occurrence keep their distance to the item's own windows.
    filled = lambda slot, value: F.when(F.col(slot).isNotNull(), F.struct(F.col(slot).alias("slot"), F.col(value).alias("value")))
    occurrences = found.groupBy("doc_id", "id", "version", "items", "n", (F.col("pos") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("at"), F.collect_set(filled("slot", "value")).alias("a"),
        F.collect_set(filled("slot_end", "value_end")).alias("b"))
    fills = F.array_union("a", "b")
    consistent = F.size(F.array_distinct(F.transform(fills, lambda x: x["slot"]))) == F.size(fills)
    share = F.size(F.array_distinct(F.flatten(F.collect_list("at")))) / F.first("n")
    return (occurrences.where(consistent).groupBy("doc_id", "id", "version", "items").agg(share.alias("share"))
            .where(F.col("share") >= least_share).unionByName(literal_leaks(docs, benchmark)))


def leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per leaking document: ``doc_id``, the ``item_ids`` it leaks and the largest ``share`` of one."""
    return leaks(docs, benchmark).groupBy("doc_id", "id", "version").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
        F.max("share").alias("share")).select("doc_id", "item_ids", "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns; repeated rows stay repeated."""
    found = written(leaks(docs, benchmark).select("id", "version").distinct(), "leaks")
    rows = docs.select(order_id().alias("id"), F.xxhash64("text").alias("version"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return rows.join(found, ["id", "version"], "left_anti").select("doc.*")
