"""Ranked search against plain scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

from feedlab.llm import lexical_search
from tests.llm.conftest import SCHEMA

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_search(docs, queries, k):
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = {}
    for key, asked in queries.items():
        found = []
        for doc, counts in held:
            spread = 50 + 50 * sum(counts.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * spread))
                        for t in asked if counts[t])
            if score > 0:
                found.append((-score, doc))
        out[key] = [(i, d, -s) for i, (s, d) in enumerate(sorted(found)[:k], 1)]
    return out


def answers(index, queries, k):
    out = defaultdict(list)
    for r in lexical_search.search(index, queries, k).orderBy("rank").collect():
        out[r.item_id].append((r["rank"], r.doc_id, r.score))
    return out


def test_skewed_words_in_many_segments(spark, tmp_path, monkeypatch):
    """Frequent and rare words, ties, copies, more blocks than one a term, and more query groups than one."""
    rng = random.Random(8)
    vocabulary = [f"Wort{i}é" for i in range(300)]
    texts = [" ".join(vocabulary[min(int(rng.paretovariate(0.6)) - 1, 299)] + rng.choice([" ", "-", "\n"])
                      for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    docs = [(i, t) for i, t in enumerate(texts + texts[:500])]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)) + ["unknown"])) for i in range(60)]
    monkeypatch.setattr(lexical_search, "SEGMENT", 100_000)
    monkeypatch.setattr(lexical_search, "QUERIES", 25)
    path = str(tmp_path / "index")
    lexical_search.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)).write.parquet(path)
    index, asked = spark.read.parquet(path), spark.createDataFrame(queries, "item_id bigint, text string")
    assert index.select("segment").distinct().count() > 3 and index.filter("term = 'wort0é'").count() > 8
    want = plain_search(docs, {k: set(terms(t)) for k, t in queries}, 20)
    assert answers(index, asked, 20) == {k: v for k, v in want.items() if v}
    monkeypatch.setattr(lexical_search, "MOST_SENT", 0)  # terms are joined, not sent
    assert answers(index, asked, 20) == {k: v for k, v in want.items() if v}


def test_odd_documents_and_queries(spark, docs):
    index = lexical_search.build_index(docs.filter("doc_id is not null"))
    rows = [(1, "The word of a b"), (1, "is that"), (2, None), (3, " ,.- "), (None, "the"), (4, "WORD")]
    queries = spark.createDataFrame(rows, "item_id int, text string")
    plain = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    want = plain_search(plain, {1: set("the word of a b is that".split()), 4: {"word"}}, 50)
    assert answers(index, queries, 50) == want
    unnamed = lexical_search.build_index(spark.createDataFrame([(None, "word")], "doc_id bigint, text string"))
    assert answers(unnamed, queries, 50)[4] == [(1, None, plain_search([(0, "word")], {4: {"word"}}, 1)[4][0][2])]


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert answers(lexical_search.build_index(nothing), queries, 5) == {}
    assert answers(lexical_search.build_index(docs), queries.limit(0), 5) == {}
