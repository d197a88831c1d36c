"""Near-duplicate documents: b-bit MinHash candidates, confirmed on whole shingle sets.

1. Every text becomes its set of five-word shingles (as 64-bit hashes), a digest
   of the set, 24 band keys of four minima each, and the two lowest bits of 128
   minima, packed into four numbers. Documents with one digest are copies and go
   on as a single node.
2. Nodes that share a band key are candidates. Each key names its smallest node
   as hub and pairs it with the others, so a key with n nodes gives n - 1 pairs,
   not n squared. The packed bits estimate the similarity of each pair, corrected
   for minima that agree by chance, and drop pairs far below the threshold. A node
   dropped so may still be close to others that share the key: the packed bits
   compare it with each of them, and every group found gets a hub of its own.
3. Hubs and their nodes meet in blocks of bounded size with their whole sets. A
   block computes every intersection exactly and returns links that span each
   group of similar sets, at most one per node.
4. Where a hub needs several blocks and its nodes are not all connected yet, the
   nodes outside its largest component meet all its other nodes, again in blocks.
5. Connected components give each document the smallest id it reaches.

Two sets at the threshold of 0.8 share no band with probability 3 in a million,
at 0.85 with 2 in a hundred million.

Null and wordless texts have no shingles and link with nothing; fewer than five
words are one shingle. Rows with equal texts are copies, also if they share an id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from feedlab.llm.components import components
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

WORDS = 5
MINIMA, BANDS, ROWS = 128, 24, 4
FAR = 0.5  # estimates below this are dropped; the estimate's standard error is under 0.05
BLOCK = 512
SKETCH = (StructType().add("node", BinaryType()).add("n", LongType()).add("bands", ArrayType(LongType()))
          .add("bits", ArrayType(LongType())))
_RANDOM = np.random.default_rng(20_011)
_PLACES, _FACTORS, _SHIFTS = (_RANDOM.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
                              for n in (WORDS, MINIMA, MINIMA))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found += hashed[i:len(words) - width + 1 + i] * _PLACES[i]
    found ^= found >> np.uint64(31)
    return np.unique(found * _MIX)


def sketch(items: np.ndarray) -> tuple[bytes, int, np.ndarray, np.ndarray]:
    """Digest, size, band keys and packed low bits of the minima of a set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), 4096):
        some = items[i:i + 4096]
        for k in range(0, MINIMA, 16):
            part = (some[None, :] ^ _SHIFTS[k:k + 16, None]) * _FACTORS[k:k + 16, None]
            np.minimum(least[k:k + 16], part.min(axis=1), out=least[k:k + 16])
    mixed = (least ^ (least >> np.uint64(29))) * _MIX
    keys = mixed[:BANDS * ROWS].reshape(BANDS, ROWS) * _FACTORS[:ROWS]
    bands = (keys.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)) * _MIX
    low = (mixed >> np.uint64(62)).reshape(4, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))
    digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
    return digest, len(items), bands.view(np.int64), np.bitwise_or.reduce(low, axis=1).view(np.int64)


@F.arrow_udf(SKETCH)
def _sketches(texts: pa.Array) -> pa.Array:
    rows = []
    for t in texts:
        items = shingles(t.as_py())
        digest, n, bands, bits = sketch(items) if len(items) else (None, 0, [], [])
        rows.append((digest, n, bands, bits))
    node, n, bands, bits = zip(*rows) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(node, pa.binary()), pa.array(n, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
         pa.array(bits, pa.list_(pa.int64()))], ["node", "n", "bands", "bits"])


@F.arrow_udf(StructType().add("node", BinaryType()).add("items", ArrayType(LongType())))
def _sets(texts: pa.Array) -> pa.Array:
    found = [shingles(t.as_py()) for t in texts]
    digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found]
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
        ["node", "items"])


def similarity_estimate(a, b):
    """Similarity from packed two-bit minima: agreement less the quarter that agrees by chance."""
    odd = 0x5555555555555555
    def differing(i):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(odd)))
    total = sum((differing(i) for i in range(1, 4)), differing(0))
    return 1 - total / MINIMA / 0.75


def groups_apart(bits: np.ndarray, apart: np.ndarray) -> list[tuple[int, int]]:
    """(first, other) for each group of packed minima (rows of ``bits``) that look similar.

    Only pairs with a row marked in ``apart`` count.
    """
    found, left = [], np.arange(len(bits))
    odd, most = np.uint64(0x5555555555555555), (1 - FAR) * 0.75 * MINIMA
    for first in np.flatnonzero(apart).tolist():
        if first not in left:
            continue
        left, queue = left[left != first], [first]
        while queue and len(left):
            i = queue.pop()
            x = bits[left] ^ bits[i]
            differing = np.bitwise_count((x | (x >> np.uint64(1))) & odd).sum(axis=1)
            near = (differing <= most) & (apart[left] | apart[i])
            found += [(first, j) for j in left[near].tolist()]
            queue += left[near].tolist()
            left = left[~near]
    return found


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect each group of them; every pair is compared exactly."""
    sizes = np.array([len(s) for s in sets])
    items, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    column, owner = (np.cumsum(seen > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    close = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, open_ = [], set(range(len(sets)))
    while open_:
        queue = [open_.pop()]
        while queue:
            i = queue.pop()
            near = [j for j in np.flatnonzero(close[i]).tolist() if j in open_]
            links += [(i, j) for j in near]
            open_.difference_update(near)
            queue += near
    return links


def _linked(members: DataFrame, sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) inside each group of ``members`` (keys, node)."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        items = [x.values.to_numpy(zero_copy_only=False) for x in table.column("items").combine_chunks()]
        links = spanning_links(items, percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()),
                         "b": pa.array([nodes[j] for _, j in links], pa.binary())})

    return members.join(sets, "node").groupBy(*keys).applyInArrow(run, "a binary, b binary")


def _meeting(members: DataFrame, keys: list[str], block: int) -> DataFrame:
    """``members`` (keys, node, outside, ...) dealt to blocks (i, j), where each node outside meets all others of its key."""
    counts = members.groupBy(*keys).agg(F.ceil(F.count_if("outside") / block).cast("int").alias("rows"),
                                        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("columns"))
    sized = members.join(counts.filter("rows > 0"), keys)

    def dealt(frame, count, own_name, other, other_name):
        return frame.withColumns({own_name: F.pmod(F.xxhash64("node", F.lit(1)), count).cast("int"),
                                  other_name: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
    return dealt(sized.filter("outside"), "rows", "i", "columns", "j").unionByName(
        dealt(sized, "columns", "j", "rows", "i")).drop("rows", "columns").distinct()


def _pairs_apart(members: DataFrame) -> DataFrame:
    """(hub, node) for groups of ``members`` (band, node, outside, bits) that their band's own hub does not bring together."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
        found = groups_apart(bits, table.column("outside").to_numpy())
        return pa.table({"hub": pa.array([nodes[i] for i, _ in found], pa.binary()),
                         "node": pa.array([nodes[j] for _, j in found], pa.binary())})

    # Packed bits are small, so a block takes more of them than of whole sets.
    return _meeting(members, ["band"], 8 * BLOCK).groupBy("band", "i", "j").applyInArrow(run, "hub binary, node binary")


def _grouped(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """(id, mark, n, component, root) of each row: a hash of its text, its shingles, smallest linked key and group."""
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = stored(own.select("id", F.xxhash64("text").alias("mark"), _sketches("text").alias("s")).select("id", "mark", "s.*"), "sketches")
    nodes = stored(sketched.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"),
        F.any_value("bits").alias("bits")), "nodes")
    keys = nodes.select("node", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("many")).filter("many > 1")
    pairs = keys.join(hubs, "band").filter(F.col("node") != F.col("hub")).groupBy("hub", "node").agg(
        F.collect_list(F.when(F.col("many") > 2, F.col("band"))).alias("bands"))
    bits = nodes.select("node", "bits")
    rated = (pairs.join(bits, "node").join(bits.select(F.col("node").alias("hub"), F.col("bits").alias("hub_bits")), "hub")
             .withColumn("outside", similarity_estimate(F.col("bits"), F.col("hub_bits")) < FAR)
             .filter(~F.col("outside") | (F.size("bands") > 0)).select("hub", "node", "outside", "bands"))
    rated = stored(rated, "rated")
    near = rated.filter("not outside").select("hub", "node")
    # Nodes unlike their hub meet the others that share the key with it.
    shared = rated.select("node", "outside", F.explode("bands").alias("band"))
    apart = shared.join(shared.filter("outside").select("band").distinct(), "band", "left_semi").join(bits, "node")
    near = stored(near.unionByName(_pairs_apart(apart)).distinct(), "pairs")
    # Whole sets, of candidates only: from the text of one copy each.
    wanted = near.select("node").unionByName(near.select(F.col("hub").alias("node"))).distinct()
    wanted = stored(wanted.join(nodes.select("node", "id"), "node").select("id", F.col("node").alias("wanted")), "candidates")
    # Merged at every size: a broadcast would change the plan once the candidates outgrow it.
    sets = stored(own.join(wanted.hint("merge"), "id").select("wanted", _sets("text").alias("s")).filter(F.col("s.node") == F.col("wanted"))
                  .select("s.*").dropDuplicates(["node"]), "sets")

    sized = near.groupBy("hub").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).cast("int").alias("blocks"))
    member = near.join(sized, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    heads = sized.select("hub", F.col("hub").alias("node"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    placed = stored(member.select("hub", "node", "blocks", "block").unionByName(heads), "blocks")
    links = stored(_linked(placed.select("hub", "block", "node"), sets, ["hub", "block"], percent), "links")
    joined = components(links)

    # Several blocks and several components: those outside the largest one meet all members.
    wide = placed.filter("blocks > 1").select("hub", "node", "blocks").distinct().join(joined, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    largest = wide.groupBy("hub", "root").count().groupBy("hub").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), (F.sum("count") - F.max("count")).alias("others"))
    mixed = stored(wide.join(largest.filter("others > 0"), "hub").select(
        "hub", "node", (F.col("root") != F.col("main")).alias("outside")), "mixed")
    if not mixed.isEmpty():
        meeting = _meeting(mixed, ["hub"], BLOCK).select("hub", "i", "j", "node").distinct()
        joined = components(links.unionByName(_linked(meeting, sets, ["hub", "i", "j"], percent)))

    named = nodes.select("node", "id", "copies").join(joined, "node", "left").withColumns({
        "linked": F.col("root").isNotNull(), "root": F.coalesce("root", "node")})
    smallest = named.filter(F.col("root").isNotNull()).groupBy("root").agg(F.min("id").alias("component"))
    found = named.join(smallest, "root").filter((F.col("copies") > 1) | F.col("linked")).select("node", "component", "root")
    return sketched.select("id", "mark", "n", "node").join(found, "node", "left").select(
        "id", "mark", "n", F.coalesce("component", "id").alias("component"), F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) of each row of ``docs``.

    Documents whose sets share at least ``percent`` % of their union are linked.
    ``component_id`` is the smallest key reachable; that document is kept.
    """
    return _grouped(docs, key, text, percent).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key.

    Repeated rows count as copies; different texts that share a key all stay. Rows without a key stay.
    """
    kept = _grouped(docs, key, text, percent).filter("id = component").groupBy("id", "root").agg(
        F.min("mark").alias("_mark")).select(F.col("id").alias(key), "_mark")
    marked = docs.withColumn("_mark", F.xxhash64(text)).join(kept, [key, "_mark"], "left_semi").dropDuplicates([key, "_mark"])
    return marked.select(docs.columns).unionByName(docs.filter(F.col(key).isNull()))


def near_duplicate_query(spark: SparkSession, base: str) -> DataFrame:
    """Group of near duplicates, at a similarity of 0.85 or more, of every document."""
    return near_duplicates(load(spark, base, "documents"), percent=85)
