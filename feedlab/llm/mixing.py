"""Mixing sources to target weights, in exact block quotas for each output shard.

Targets: sources by name take weights 1, 2, 3, repeating. Together they get as
many words as all documents hold, but no source more than three times its own;
what a source cannot take is dealt to the others by weight until none is above.

Blocks: a hash of each document deals a source into blocks, and a second hash
puts the blocks in a fixed random order. A target of 2.3 times a source takes
every block twice and the first blocks of the order a third time, up to the
missing words; inside the block where they run out, documents are taken in
order of their hash up to a last one. So each row learns from its own hash and a
small plan where it goes, and texts move once, to their shards.

Shards: the blocks of all sources are dealt to output shards by a splitting
tree. At each node half of the shards draw their blocks from the node's stock
without replacement, a multivariate hypergeometric draw, so every shard gets an
unbiased mix and the quotas add up exactly. A shard's blocks are the next ones in
the source's order, and its rows are shuffled inside the shard.

Only totals for sources and blocks reach the driver, ``MOST_BLOCKS`` at most or one
for each source: where sources are many, each has fewer blocks. The number of
shards follows the words. Reruns give the same mix. Null and empty texts have size
0 and texts are counted whole, a null source is the last source, rows with equal
key and source are taken together, and an empty table gives an empty mix. Other
columns are carried along, whatever their names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.llm.quality import words_of
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCKS = 256
MOST_BLOCKS = 1 << 20
SHARDS = 32
SHARD_WORDS = 1 << 25  # words of a shard where 32 would be larger
MOST_SENT = 200_000  # rows of the plan that are sent to every worker; beyond, they are joined


def target_words(sizes: list[int], weights: list[int], most: int = MOST_REPEATS) -> list[float]:
    """Words for each source: shares by weight, none above ``most`` times its size."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def split_blocks(stock: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), drawn down a tree of halves."""
    if shards == 1:
        return stock[None, :]
    left = shards // 2
    share = rng.multivariate_hypergeometric(stock, int(stock.sum()) * left // shards, method="marginals")
    return np.vstack([split_blocks(share, left, rng), split_blocks(stock - share, shards - left, rng)])


def plan_mix(docs: DataFrame, keep: list[str], text: str = "text", source: str = "source", key: str = "doc_id",
             shards: int | None = None, seed: int = 17) -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``_row``, with ``size``, ``source_size``, ``target`` and the ``shards`` that take it.

    ``shards`` has one entry for each time that a document is taken.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(source))
    columns = {"_source": F.col(source), "_draw": draw, "_ticket": F.xxhash64(draw, F.lit("order")),
               "size": F.size(words_of(F.col(text))).cast("bigint")}
    path = fresh_subdir(spark, "mix")
    docs.select([c.alias(n) for n, c in columns.items()]).write.parquet(path)
    sized = spark.read.parquet(path)
    many = max(1, min(BLOCKS, MOST_BLOCKS // max(1, sized.select("_source").distinct().count())))
    block = F.pmod("_draw", F.lit(many)).cast("int")
    held: dict = {}
    for name, number, words in sized.groupBy("_source", block).agg(F.sum("size")).collect():
        held.setdefault(name, {})[number] = words
    names = sorted((n for n in held if n is not None), key=lambda n: n) + [None] * (None in held)
    sizes = [sum(held[n].values()) for n in names]
    shards = shards or max(SHARDS, sum(sizes) // SHARD_WORDS + 1)
    targets = target_words(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))])
    rng = np.random.default_rng(seed)
    takes, stock, parts = [], [], []
    for name, size, target in zip(names, sizes, targets):
        # (block, whether all of it is taken), in the order in which shards draw them
        whole = min(int(target // size), MOST_REPEATS) if size else 0
        drawn, left = [], target - whole * size
        for turn in range(whole + 1):
            for number in rng.permutation(sorted(held[name])).tolist():
                if turn < whole:
                    drawn.append((number, True))
                elif left > 0 and whole < MOST_REPEATS:
                    drawn.append((number, held[name][number] <= left))
                    if not drawn[-1][1]:
                        parts.append((name, number, float(left)))
                    left -= held[name][number]
        takes.append(drawn)
        stock.append(len(drawn))
    quotas = split_blocks(np.array(stock, np.int64), shards, rng) if names else np.zeros((shards, 0), np.int64)
    last = _last_tickets(sized.withColumn("_block", block), parts)
    rows = []
    for i, name in enumerate(names):
        by_block: dict = {b: ([], None) for b in held[name]}
        for (number, full), shard in zip(takes[i], np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            by_block[number] = (by_block[number][0] + [shard], by_block[number][1]) if full else (by_block[number][0], shard)
        rows += [(name, b, sizes[i], targets[i], full, some, None if some is None else last.get(name)) for b, (full, some) in by_block.items()]
    plan = spark.createDataFrame(rows, "_name string, _in int, source_size bigint, target double, _all array<int>, _some int, _last bigint")
    plan = F.broadcast(plan) if len(rows) <= MOST_SENT else plan
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), *[c.alias(n) for n, c in columns.items()]).withColumn("_block", block)
    joined = dealt.join(plan, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_block") == F.col("_in")))
    taken = F.when(F.col("_ticket") <= F.col("_last"), F.concat("_all", F.array("_some"))).otherwise(F.col("_all"))
    return joined.select("_row", "_ticket", "size", "source_size", "target", taken.alias("shards"))


def _last_tickets(sized: DataFrame, parts: list[tuple[str | None, int, float]]) -> dict:
    """For each source with a block that is taken in part: the ticket of the last document that brings the sum nearer to the words wanted."""
    if not parts:
        return {}
    wanted = sized.sparkSession.createDataFrame(parts, "_name string, _in int, _wanted double")
    # One block of each source, without texts.
    before = Window.partitionBy("_source").orderBy("_ticket").rowsBetween(Window.unboundedPreceding, -1)
    some = sized.join(wanted, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_block") == F.col("_in")))
    some = some.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return dict(some.filter(F.col("_before") + F.col("size") / 2 <= F.col("_wanted")).groupBy("_source").agg(F.max("_ticket")).collect())


def mix(docs: DataFrame, shards: int | None = None, **names) -> DataFrame:
    """The mixed rows: a document stands once for each time it is taken, shuffled within its shard."""
    plan = plan_mix(docs, docs.columns, shards=shards, **names).select("_row", "_ticket", F.posexplode("shards").alias("_n", "_shard"))
    dealt = plan.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_ticket", "_n"))
    return dealt.select([F.col("_row").getField(c).alias(c) for c in docs.columns])


def source_mix_query(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return plan_mix(load(spark, base, "documents"), ["doc_id"]).select(
        "_row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
