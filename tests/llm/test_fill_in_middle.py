"""Fill-in-the-middle examples: outputs against a plain rearrangement, and the way back. Texts are made up."""

import re
from collections import Counter
from hashlib import sha256

from feedlab.llm import fill_in_middle as fim
from tests.llm.conftest import SCHEMA


def plain_output(key, text, seed=7, rate=100, spm=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return "plain", text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    return ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < spm else ("psm", f"<P>{p}<S>{s}<M>{m}")


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_outputs_and_restored_texts(spark, docs, monkeypatch):
    extra = [(100 + i, t, None, None, None, None) for i, t in enumerate(
        ["\n", "\n\n\nend", "a<P>b\nc", "no line end", "é" * 200_000, "x\n" * 100_000, "line\r\nother same\n"] * 5)]
    rows = docs.unionByName(spark.createDataFrame(extra, SCHEMA))
    texts = [("" if r.doc_id is None else r.doc_id, r.text or "") for r in rows.collect()]
    for settings in ({}, {"seed": 1, "rate": 60, "spm": 20}):
        pieces = fim.output_pieces(rows, **settings)
        want = [(str(k), *plain_output(k, t, **settings)) for k, t in texts]
        assert Counter(map(tuple, fim.examples(pieces).collect())) == Counter(want)
        found = fim.digests(fim.original_pieces(pieces)).collect()
        assert Counter((r.key, r.form, r.output_sha256, r.restored_sha256) for r in found) == Counter(
            (k, form, digest(out), digest(t)) for (k, form, out), (_, t) in zip(want, texts))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_pieces_hold_whole_lines_and_are_bounded():
    assert list(fim.pieces_of("ab\ncd\nefghij", 4)) == ["ab\n", "cd\n", "efgh", "ij"]
    assert list(fim.pieces_of("", 4)) == []


def test_empty_table(spark):
    pieces = fim.output_pieces(spark.createDataFrame([], SCHEMA))
    assert fim.examples(pieces).count() == 0 and fim.digests(fim.original_pieces(pieces)).count() == 0
