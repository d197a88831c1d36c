"""Ranked search for words over a block index, with Block-Max MaxScore.

``build_index`` reads whole texts and writes posting blocks. The documents of a
task are cut into segments of about ``SEGMENT`` bytes of text, each named after
the number of its first row. In a segment each
term has blocks of up to ``BLOCK`` documents, with gaps and counts packed into as
few bytes as the block needs, beside them the block's highest count and its
shortest document. They bound a block's contribution under any later statistics, so
segments can be added without touching old ones.

``search`` brings together, for each segment and each block of queries, the
postings of the terms asked for. There a query first reads its lists in the order
of their bounds until the rest cannot lift a new document into the best ``k``.
From the remaining lists only candidates are looked up, and a block is unpacked
only if its bound leaves one of them a chance. The best of all segments are merged.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
in lower case. A term's score is its weight times a saturating function of its
count and the document's length, in whole numbers; equal scores rank by key.

Keys of documents are whole numbers; a null key comes back as null and ranks first
among equals. Texts without terms (null or empty ones too) are not documents of
the index. Repeated rows rank one by one. Rows of queries that share a key are one
query, and those with a null key or no terms find nothing. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from feedlab.llm.pieces import in_blocks
from feedlab.llm.words import SIGNS, Words, folding
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

TABLE = folding(SIGNS)
SEGMENT = 16 << 20
BLOCK = 128
QUERIES = 256  # a group of this many queries is answered in one pass over a segment
MOST_SENT = 200_000  # rows of asked terms that are sent to every worker; beyond, they are joined
NO_KEY = -(1 << 63)
#: For the empty term, ``docs`` holds the keys of all documents of the segment and ``counts`` their lengths.
ENTRY = "segment bigint, term string, first int, last int, n int, total bigint, most int, least int, docs binary, counts binary"


def _packed(values: np.ndarray, sizes: np.ndarray, width: int) -> pa.BinaryArray:
    """Blocks of numbers as binaries of ``width`` bytes a number."""
    bounds = np.concatenate([[0], np.cumsum(sizes * width)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(values.astype(f"<u{width}").tobytes())])


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}").astype(np.int64)


def posting_blocks(keys: np.ndarray, texts: pa.StringArray, segment: int) -> Iterator[pa.RecordBatch]:
    """The index of one segment."""
    words = Words.of(texts, TABLE)
    if not len(words):
        return
    lengths = np.bincount(words.rows, minlength=len(texts))
    full = np.flatnonzero(lengths)
    place = np.cumsum(lengths > 0) - 1
    lengths = lengths[full]
    yield _entries(segment, pa.array([""]), *(np.array([x]) for x in (0, len(full) - 1, len(full), lengths.sum(), lengths.max(), lengths.min())),
                   _packed(keys[full], np.array([len(full)]), 8), _packed(lengths, np.array([len(full)]), 4))
    # One posting for each term and document, by term.
    pairs, counts = np.unique((words.codes.astype(np.int64) << 32) | place[words.rows], return_counts=True)
    terms, docs = pairs >> 32, pairs & 0xFFFFFFFF
    start = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
    within = np.arange(len(pairs)) - np.repeat(start, np.diff(np.r_[start, len(pairs)]))
    start = np.flatnonzero(within % BLOCK == 0)
    sizes = np.diff(np.r_[start, len(pairs)])
    gaps = np.where(within % BLOCK == 0, 0, docs - np.r_[0, docs[:-1]])
    most = np.maximum.reduceat(counts, start)
    widest = np.maximum(most, np.maximum.reduceat(gaps, start))
    least, total = np.minimum.reduceat(lengths[docs], start), np.add.reduceat(counts, start)
    for width, low, high in ((1, 0, 1 << 8), (2, 1 << 8, 1 << 16), (4, 1 << 16, 1 << 32)):
        some = np.flatnonzero((widest >= low) & (widest < high))
        if len(some):
            inside = np.repeat((widest >= low) & (widest < high), sizes)
            at = start[some]
            yield _entries(segment, words.distinct.take(pa.array(terms[at])), docs[at], docs[at + sizes[some] - 1], sizes[some], total[some],
                           most[some], least[some], _packed(gaps[inside], sizes[some], width), _packed(counts[inside], sizes[some], width))


def _entries(segment: int, terms: pa.Array, first, last, n, total, most, least, docs, counts) -> pa.RecordBatch:
    small = [pa.array(x, pa.int32()) for x in (first, last, n)]
    return pa.record_batch([pa.array(np.full(len(terms), segment), pa.int64()), terms, *small, pa.array(total, pa.int64()),
                            pa.array(most, pa.int32()), pa.array(least, pa.int32()), docs, counts], ENTRY.replace(",", "").split()[::2])


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Posting blocks of all texts; written to a table, they serve any number of searches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, segment = [], 0, None
        for batch in batches:
            at = 0
            for block in in_blocks(batch.column(1), SEGMENT):
                segment = batch.column(2)[at].as_py() if segment is None else segment
                held.append((batch.column(0).slice(at, len(block)), block))
                at, size = at + len(block), size + block.nbytes
                if size >= SEGMENT:
                    yield from posting_blocks(*_together(held), segment)
                    held, size, segment = [], 0, None
        if held:
            yield from posting_blocks(*_together(held), segment)

    return docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)), text, F.monotonically_increasing_id()).mapInArrow(run, ENTRY)


def _together(held: list[tuple[pa.Array, pa.Array]]) -> tuple[np.ndarray, pa.StringArray]:
    return pa.concat_arrays([k for k, _ in held]).to_numpy(), pa.concat_arrays([t for _, t in held])


@F.arrow_udf(ArrayType(StringType()))
def terms_of(texts: pa.Array) -> pa.Array:
    """The different terms of each text."""
    words = Words.of(texts.cast(pa.string()), TABLE)
    pairs = np.unique((words.rows.astype(np.int64) << 32) | words.codes)
    bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.distinct.take(pa.array(pairs & 0xFFFFFFFF)))


def saturated(count: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with; grows with its count, falls with the document's length."""
    return 1_000_000_000 * count // (1000 * count + 20 * spread)


@dataclass
class PostingList:
    """One term in one segment: bounds of its blocks, and their postings once they were needed."""

    weight: int
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    packed: list[tuple[bytes, bytes, int]]
    spread: np.ndarray
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if i not in self.read:
            gaps, counts, n = self.packed[i]
            docs = self.first[i] + np.cumsum(_unpacked(gaps, n))
            self.read[i] = docs, self.weight * saturated(_unpacked(counts, n), self.spread[docs])
        return self.read[i]


def best_documents(lists: list[PostingList], size: int, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a segment's ``size`` documents, with their scores."""
    lists = sorted(lists, key=lambda x: -int(x.bounds.max()))
    rest = np.r_[np.cumsum([int(x.bounds.max()) for x in lists][::-1])[::-1], 0]
    scores, floor, at = np.zeros(size, np.int64), 1, 0
    while at < len(lists) and rest[at] >= floor:  # the essential lists
        for i in range(len(lists[at].packed)):
            docs, parts = lists[at].block(i)
            scores[docs] += parts
        at += 1
        if size > k:
            floor = max(floor, int(np.partition(scores, size - k)[size - k]))
    found = np.flatnonzero((scores > 0) & (scores + rest[at] >= floor))
    for j in range(at, len(lists)):
        x = lists[j]
        block = np.minimum(np.searchsorted(x.last, found), len(x.last) - 1)
        inside = (x.first[block] <= found) & (found <= x.last[block])
        chance = scores[found] + np.where(inside, x.bounds[block], 0) + rest[j + 1] >= floor
        found, block, inside = found[chance], block[chance], inside[chance]
        for i in np.unique(block[inside]):
            docs, parts = x.block(i)
            some = found[inside & (block == i)]
            where = np.minimum(np.searchsorted(docs, some), len(docs) - 1)
            scores[some] += np.where(docs[where] == some, parts[where], 0)
        if len(found) > k:
            floor = max(floor, int(np.partition(scores[found], len(found) - k)[len(found) - k]))
    found = found[scores[found] > 0]
    order = np.lexsort((keys[found], -scores[found]))[:k]
    return found[order], scores[found[order]]


def _answer(rows: pa.Table, documents: int, words: int, k: int) -> pa.Table:
    """Answers of one segment to one group of queries."""
    rows = rows.sort_by([("term", "ascending"), ("first", "ascending")]).combine_chunks()
    terms = rows["term"].to_pylist()
    out = {"query": [], "doc": [], "score": []}
    columns = {c: rows[c].to_numpy() for c in ("first", "last", "n", "most", "least", "weight")}
    keys = np.frombuffer(rows["docs"][0].as_py(), np.int64)
    spread = 50 + 50 * np.frombuffer(rows["counts"][0].as_py(), np.uint32).astype(np.int64) * documents // words
    bounds = columns["weight"] * saturated(columns["most"].astype(np.int64), 50 + 50 * columns["least"].astype(np.int64) * documents // words)
    asked: dict[str, list[PostingList]] = {}
    start = 1
    while start < len(terms):
        stop = start + 1
        while stop < len(terms) and terms[stop] == terms[start]:
            stop += 1
        packed = [(rows["docs"][i].as_py(), rows["counts"][i].as_py(), int(columns["n"][i])) for i in range(start, stop)]
        found = PostingList(int(columns["weight"][start]), columns["first"][start:stop], columns["last"][start:stop], bounds[start:stop], packed, spread)
        for query in rows["queries"][start].as_py():
            asked.setdefault(query, []).append(found)
        start = stop
    for query, lists in asked.items():
        docs, scores = best_documents(lists, len(keys), keys, k)
        out["query"] += [query] * len(docs)
        out["doc"] += keys[docs].tolist()
        out["score"] += scores.tolist()
    return pa.table(out, pa.schema([("query", pa.string()), ("doc", pa.int64()), ("score", pa.int64())]))


def search(index: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", key: str = "item_id") -> DataFrame:
    """The ``k`` best documents of ``index`` for every query: ``key``, ``rank``, ``doc_id`` and ``score``."""
    spark = queries.sparkSession
    documents, words = index.filter(F.col("term") == "").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    groups = queries.count() // QUERIES + 1
    terms = queries.filter(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("query"), F.explode(terms_of(F.col(text))).alias("term")).distinct()
    path = fresh_subdir(spark, "asked-terms")
    terms.groupBy(F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), "term").agg(
        F.collect_list("query").alias("queries")).write.parquet(path)
    asked = spark.read.parquet(path)
    few = asked.count() <= MOST_SENT
    sent = F.broadcast if few else (lambda df: df)
    held = index.join(sent(asked.select("term").distinct()), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("bigint")
    weighted = asked.join(held, "term").select("group", "term", "queries", weight.alias("weight"))
    everywhere = index.filter(F.col("term") == "").withColumns({
        "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), "queries": F.array().cast("array<string>"), "weight": F.lit(0).cast("bigint")})
    columns = ["segment", "group", "term", "queries", "weight", "first", "last", "n", "most", "least", "docs", "counts"]
    needed = index.join(sent(weighted), "term").select(columns).unionByName(everywhere.select(columns))

    def answer(rows: pa.Table) -> pa.Table:
        return _answer(rows, documents, words, k)

    best = needed.groupBy("segment", "group").applyInArrow(answer, "query string, doc bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("query").cast(queries.schema[key].dataType).alias(key), "rank", F.when(F.col("doc") != NO_KEY, F.col("doc")).alias("doc_id"), "score")


def benchmark_search_query(spark: SparkSession, base: str) -> DataFrame:
    """For each benchmark item the fifty documents that match its words best."""
    path = fresh_subdir(spark, "lexical-index")
    build_index(load(spark, base, "documents")).write.parquet(path)
    return search(spark.read.parquet(path), load(spark, base, "benchmark"))
