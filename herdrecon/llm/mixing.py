"""Mix sources to target weights, dealt out over output shards.

Every source gets a number of words to contribute: its weight's share of all words, but at most
``most_repeats`` times what it has; the excess goes to the other sources by weight.

A source's documents fall into blocks at random. The blocks are permuted and taken until they come near the source's
number of words; if that asks for more than all of them, they are gone through again.
The exact numbers of blocks are dealt to the shards by a splitting tree. Its root holds the blocks of each source
and all shards; each node halves its shards and draws how many blocks of each source go left, as if they were
drawn blindly from an urn (a multivariate hypergeometric draw). Each leaf, one shard, then draws that many of the
permuted blocks of each source, which no other shard gets. So every shard is an honest random sample of the mix.
The documents of the blocks drawn make up the mix, always whole, and inside a shard they are shuffled.

All random choices are hashes of ids and ``seed``: reruns agree.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.llm.common import WORD, order_id, written

WEIGHTS = (5, 2, 1)
BLOCKS_PER_SHARD = 64
#: A source has at least so many blocks, or one for each document, so that its target can be met closely.
LEAST_BLOCKS = 64
_FITTING_ROUNDS = 4
#: Words of a shard, about 25 MB of text.
SHARD_WORDS = 4_000_000
LEAST_SHARDS = 16


def _dice(*parts: Column) -> Column:
    """A fixed number in [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """``source``, its number ``src`` in code point order (null last), ``docs``, ``source_size`` and ``target``.

    ``weights`` repeat over the ordered sources. The windows run over one row per source.
    """
    cap = F.col("source_size") * most_repeats
    ordered = (sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
               .withColumn("src", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("src") % len(weights)).cast("double")))
    # Sources reach their caps in the order of cap by weight. With those before it capped, a source would
    # set this level of words per unit of weight; the highest such level is the one at which all adds up.
    by_fill = Window.orderBy(cap / F.col("weight"), "src")
    before = F.coalesce(F.sum(cap).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (ordered.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "src", "docs", "source_size", "target"))


def _drawn(quotas: str, slots: str, seed: int) -> str:
    """SQL for the blocks of each source that fall into ``slots`` places drawn from all of a node's blocks.

    Blocks are gone through one by one; each is drawn with the chance of the places that are still free
    among the blocks that are still to come.
    """
    dice = f"shiftrightunsigned(xxhash64({seed}, low, high, d.pool), 11) / 9007199254740992D"
    one = (f"if({dice} * d.pool < d.slots, named_struct('slots', d.slots - 1, 'pool', d.pool - 1, 'got', d.got + 1), "
           "named_struct('slots', d.slots, 'pool', d.pool - 1, 'got', d.got))")
    source = (f"aggregate(if(q > 0, sequence(1L, q), array()), named_struct('slots', s.slots, 'pool', s.pool, 'got', 0L), "
              f"(d, i) -> {one}, d -> named_struct('slots', d.slots, 'pool', d.pool, 'all', concat(s.all, array(d.got))))")
    start = (f"named_struct('slots', {slots}, 'pool', aggregate({quotas}, 0L, (t, q) -> t + q), "
             "'all', cast(array() as array<bigint>))")
    return f"aggregate({quotas}, {start}, (s, q) -> {source}, s -> s.all)"


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the ``blocks`` of each source (``src``, ``blocks``) over the shards: ``shard``, ``src``, ``quota``."""
    root = blocks.agg(F.sort_array(F.collect_list(F.struct("src", "blocks"))).alias("all")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), F.transform("all", lambda x: x["src"]).alias("srcs"),
        F.transform("all", lambda x: x["blocks"].cast("long")).alias("quotas"))
    nodes = root
    for _ in range(ceil(log2(shards))):
        total = "aggregate(quotas, 0L, (t, q) -> t + q)"
        slots = f"cast(round({total} * (div(low + high, 2) - low) / (high - low)) as bigint)".replace(
            "div(low + high, 2)", "((low + high) div 2)")
        nodes = written(nodes.withColumn("left", F.expr(f"if(high - low > 1, {_drawn('quotas', slots, seed)}, quotas)"))
                        .selectExpr("srcs", """inline(if(high - low > 1,
                            array(named_struct('low', low, 'high', cast((low + high) div 2 as int), 'quotas', left),
                                  named_struct('low', cast((low + high) div 2 as int), 'high', high,
                                               'quotas', zip_with(quotas, left, (q, l) -> q - l))),
                            array(named_struct('low', low, 'high', high, 'quotas', quotas))))"""), "splits")
    return nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("srcs", "quotas")).alias("q")).select(
        "shard", F.col("q.srcs").alias("src"), F.col("q.quotas").alias("quota"))


def _dealt_blocks(taken: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the ``taken`` blocks (``src``, ``pass``, ``block``) to the shards: every leaf of the tree draws its quotas."""
    quotas = shard_quotas(taken.groupBy("src").agg(F.count(F.lit(1)).alias("blocks")), shards, seed).where("quota > 0")
    upto = F.sum("quota").over(Window.partitionBy("src").orderBy("shard"))
    places = (quotas.withColumn("before", upto - F.col("quota"))
              .select("src", "shard", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("quota"))).alias("place")))
    permuted = Window.partitionBy("src").orderBy(F.xxhash64(F.lit(seed), "src", "pass", "block"), "pass", "block")
    return (taken.withColumn("place", F.row_number().over(permuted).cast("long")).join(places, ["src", "place"])
            .groupBy("src", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))


def _taken_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """The blocks that bring each source near its target, a row for each ``pass`` that takes them: ``src``, ``pass``, ``block``.

    ``blocks`` has ``src``, ``block``, ``words``, ``source_size`` and ``target``. Passes that the target asks for in
    full take every block. For the rest, blocks are taken in permuted order as long as they fit, those of over a
    quarter of it first, as they might not fit later. Then the next ones that still fit follow, and last the one
    nearest to what is missing, if it brings the source closer.
    """
    source = Window.partitionBy("src")
    order = source.orderBy(F.col("words") <= F.col("rest") / 4, F.xxhash64(F.lit(seed), "src", "block"), "block")
    rows = (blocks.where("words > 0").withColumn("full", F.floor(F.col("target") / F.col("source_size") + 1e-9).cast("int"))
            .withColumn("rest", F.greatest(F.col("target") - F.col("full") * F.col("source_size"), F.lit(0)))
            .withColumns({"missing": F.col("rest"), "extra": F.lit(False)}))
    for _ in range(_FITTING_ROUNDS):
        fits = ~F.col("extra") & (F.col("words") <= F.col("missing") + 0.5)
        upto = F.sum(F.when(fits, F.col("words"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
        rows = (rows.withColumn("new", fits & (upto <= F.col("missing") + 0.5))
                .withColumn("missing", F.col("missing") - F.coalesce(F.sum(F.when(F.col("new"), F.col("words"))).over(source), F.lit(0)))
                .withColumn("extra", F.col("extra") | F.col("new")))
    rows = (rows.withColumn("off", F.when(~F.col("extra"), F.abs(F.col("words") - F.col("missing"))))
            .withColumn("nth", F.row_number().over(source.orderBy(F.asc_nulls_last("off"), "block")))
            .withColumn("extra", F.col("extra") | F.coalesce((F.col("nth") == 1) & (F.col("off") < F.col("missing")), F.lit(False))))
    passes = F.col("full") + F.col("extra").cast("int")
    return rows.where(passes > 0).select("src", F.explode(F.sequence(F.lit(1), passes)).alias("pass"), "block")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = 3, shards: int | None = None,
             seed: int = 0) -> tuple[DataFrame, int]:
    """What the mix takes of each document.

    Returns the rows of ``docs`` with ``_source_size``, ``_target`` and ``_shards``, the shards that drew them (a
    document taken twice has two, one never taken NULL), and the number of shards, which follows the input unless
    given. A null source is a source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    dice = _dice(F.lit(seed), order_id(), F.xxhash64("text", "source"))
    sized = written(docs.select("source", size.alias("size"), dice.alias("dice")), "sizes")
    targets = source_targets(sized, weights, most_repeats)
    if shards is None:
        total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        shards = max(LEAST_SHARDS, -(-total // SHARD_WORDS))
    everything = F.sum("source_size").over(Window.partitionBy())
    share = F.ceil(F.col("source_size") * shards * BLOCKS_PER_SHARD / F.greatest(everything, F.lit(1)))
    targets = written(targets.withColumn("blocks", F.greatest(share, F.least("docs", F.lit(LEAST_BLOCKS))))
                      .withColumnRenamed("source", "_of"), "targets")
    block = F.floor(F.col("dice") * F.col("blocks")).alias("block")
    blocks = (sized.join(targets, sized.source.eqNullSafe(F.col("_of"))).select("src", block, "size", "source_size", "target")
              .groupBy("src", "block").agg(F.sum("size").alias("words"), F.max("source_size").alias("source_size"), F.max("target").alias("target")))
    taken = written(_taken_blocks(blocks, seed), "taken-blocks")
    dealt = written(_dealt_blocks(taken, shards, seed), "dealt-blocks").select(
        F.col("src").alias("_drawn_src"), F.col("block").alias("_drawn_block"), F.col("shards").alias("_shards"))
    of_source = targets.select("_of", F.col("src").alias("_src"), F.col("source_size").alias("_source_size"),
                               F.col("target").alias("_target"), F.col("blocks").alias("_blocks"))
    placed = docs.withColumn("_dice", dice).join(of_source, docs.source.eqNullSafe(F.col("_of")))
    rows = placed.join(dealt, (F.col("_src") == F.col("_drawn_src")) & (F.floor(F.col("_dice") * F.col("_blocks")) == F.col("_drawn_block")), "left")
    return rows.select(*[docs[c] for c in docs.columns], "_source_size", "_target", "_shards"), shards


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, the words ``taken`` of every document, and the ``shards`` that drew it.

    A document is taken whole, as often as it has shards. Repeated rows are taken alike.
    """
    rows, _ = mix_plan(docs.select("doc_id", "text", "source"), **options)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    shards = F.when(size > 0, F.col("_shards"))
    return rows.select("doc_id", size.alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                       F.when(shards.isNull(), 0).otherwise(size * F.size(shards)).cast("long").alias("taken"), shards.alias("shards"))


def mixed(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed documents with all their columns as they are, a row for each time one is taken.

    Each shard is one partition, in random order. Documents without words are never taken.
    """
    rows, shards = mix_plan(docs, seed=seed, **options)
    order = F.xxhash64(F.lit(seed), order_id(), "text", "_pass")
    return (rows.where(F.regexp_count("text", F.lit(WORD)) > 0)
            .select(*docs.columns, F.posexplode("_shards").alias("_pass", "_shard"))
            .withColumn("_order", order).repartitionById(shards, "_shard").sortWithinPartitions("_order").select(*docs.columns))
