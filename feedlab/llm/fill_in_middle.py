"""Fill-in-the-middle training texts, put together from sorted pieces.

A text is cut at two line ends into prefix, middle and suffix, and written with
markers in one of two orders, so that a model learns to fill a gap:

    psm: <P> prefix <S> suffix <M> middle
    spm: <S> suffix <P> prefix <M> middle

A hash of the seed and the document's key decides cuts and order, so reruns
agree. Texts that are empty or hold a marker stay as they are ("plain").

Documents travel as pieces of whole lines, of at most ``PIECE`` characters (a
longer line is cut further), keyed by document and position in the output. One
shuffle brings a document's pieces together, sorted, and they are read as a
stream: digests never hold a whole text, only ``examples`` joins them. For the
way back the pieces are read in output order, told apart by the markers between
them, and sorted again in place.

Null texts are empty. Equal rows are treated one by one, and a null key is read
as an empty one. An empty table gives an empty result. Other columns are left out,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.sources.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE = 1 << 16
#: Order of the parts in the original text.
PLACE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
HEADER = pa.struct([("key", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output_sha256", pa.string())])
PIECES = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("at", pa.int64()), ("piece", pa.string()), ("header", HEADER)])
HEADER_SQL = "header struct<key:string, n:bigint, form:string, prefix_chars:bigint, middle_chars:bigint, output_sha256:string>"
PIECES_SQL = f"row bigint, part bigint, at bigint, piece string, {HEADER_SQL}"


def line_end(text: str, lines: int) -> int:
    """Where the first ``lines`` lines of a text end."""
    at = 0
    for _ in range(lines):
        at = text.find("\n", at) + 1 or len(text)
    return at


def arranged(text: str, key: str, seed: int = 7, rate: int = 100, spm: int = 50) -> tuple[dict, list[str]]:
    """The header of a text, and its output as a list of parts and markers.

    ``rate`` per cent of texts are rearranged, ``spm`` per cent of these with the suffix first.
    """
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = text.count("\n") + (text[-1:] not in ("", "\n"))
    header = {"key": key, "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output_sha256": None}
    if not text or any(m in text for m in PLACE) or h[2] % 100 >= rate:
        return header, [text]
    first, last = sorted(x % (n + 1) for x in h[:2])
    start = line_end(text, first)
    stop = start + line_end(text[start:], last - first)
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    header |= {"form": "spm" if h[3] % 100 < spm else "psm", "prefix_chars": len(prefix), "middle_chars": len(middle)}
    ahead = [SUFFIX, suffix, PREFIX, prefix] if header["form"] == "spm" else [PREFIX, prefix, SUFFIX, suffix]
    return header, [*ahead, MIDDLE, middle]


def pieces_of(part: str, most: int = PIECE) -> Iterator[str]:
    """Whole lines of at most ``most`` characters together; longer lines in several pieces."""
    at = 0
    while at < len(part):
        stop = at + most
        if stop < len(part):
            stop = part.rfind("\n", at, stop) + 1 or stop
        yield part[at:stop]
        at = stop


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > most:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[str]]]:
    """Each document's header, with its number as ``row``, and a stream of its pieces."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("row", "piece", "header"))))
    for number, group in groupby(rows, key=lambda row: row[0]):
        yield next(group)[2] | {"row": number}, (piece for _, piece, _ in group)


def output_pieces(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings) -> DataFrame:
    """Every document's header and the pieces of its output, together and in order within a partition.

    ``settings`` are those of ``arranged``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for number, name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    header, parts = arranged(value.as_py() or "", name or "", **settings)
                    yield number, 0, -1, None, header
                    pieces = (p for part in parts for p in pieces_of(part))
                    yield from ((number, 0, at, piece, None) for at, piece in enumerate(pieces))
        return _batches(rows(), PIECES)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return numbered.mapInArrow(cut, PIECES_SQL).repartition("row").sortWithinPartitions("row", "part", "at")


def original_pieces(output: DataFrame) -> DataFrame:
    """From pieces in output order to those of the original text; headers gain the output's digest."""
    def sort_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for header, pieces in _documents(batches):
                number, digest, part = header.pop("row"), sha256(), 0
                for at, piece in enumerate(pieces):
                    digest.update(piece.encode())
                    if header["form"] != "plain" and piece in PLACE:
                        part = PLACE[piece]
                    else:
                        yield number, part, at, piece, None
                yield number, -1, -1, None, header | {"output_sha256": digest.hexdigest()}
        return _batches(rows(), PIECES)

    return output.mapInArrow(sort_back, PIECES_SQL).sortWithinPartitions("row", "part", "at")


def examples(pieces: DataFrame) -> DataFrame:
    """One row for each document: ``key``, ``form`` and the whole ``text`` that its pieces make up."""
    schema = pa.schema([("key", pa.string()), ("form", pa.string()), ("text", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((h["key"], h["form"], "".join(pieces)) for h, pieces in _documents(batches)), schema)

    return pieces.mapInArrow(join, "key string, form string, text string")


def digests(original: DataFrame) -> DataFrame:
    """The header of each document, with the digest of its output and of the text restored from it."""
    schema = pa.schema([("header", HEADER), ("restored_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for header, pieces in _documents(batches):
                found = sha256()
                for piece in pieces:
                    found.update(piece.encode())
                yield header, found.hexdigest()
        return _batches(rows(), schema)

    return original.mapInArrow(digest, f"{HEADER_SQL}, restored_sha256 string").select("header.*", "restored_sha256")


def fill_in_middle_query(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged and restored, as digests."""
    docs = load(spark, base, "documents")
    found = digests(original_pieces(output_pieces(docs)))
    return found.select(F.col("key").cast("bigint").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
