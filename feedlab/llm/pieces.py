"""SentencePiece encoding with byte spans, and decoding.

A text is cut before every run of spaces. When no piece of the vocabulary has a
space marker after another character, no merge crosses such a cut, so each
segment can be encoded on its own and the ids of a text are those of its
segments in turn. Segments repeat, so each block of texts encodes its distinct
segments once and gathers the rest with array operations. A model without that
property is given whole texts.

Normalisation goes through the model's compiled character map: at each position
the longest source prefix in the map is replaced and its source offset recorded.
Each piece is projected through that record to the bytes of the original text it
stands for.

A null text is treated as empty: no pieces, or only the end id if one is asked for.
Repeated rows are coded one by one, and an empty table gives an empty result. Other
columns stay; one with the name of the output is replaced.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlab.sources.tables import load

MODEL_NAME = "piece_bpe_32k.model"
MARK = "▁"
SEGMENT = re.compile(r" +[^ ]*")
PIECES = "struct<ids:array<int>,ends:array<int>>"


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 sources, then their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.targets = blob[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``source[at:]``."""
        if not self.units:
            return None
        best, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node] if node < len(self.units) else 0
            if (unit & 0x800000FF) != source[i]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                best = i + 1 - at, self.targets[start:self.targets.index(b"\0", start)]
        return best

    def normalise(self, source: bytes) -> tuple[bytes, list[int]]:
        """The normalised bytes, and for each of them and the end the source offset it comes from.

        The space marker counts as a space, as it does to the encoder.
        """
        out, starts, at = bytearray(), [], 0
        while at < len(source):
            hit = self.longest(source, at)
            if hit is None:
                lead = source[at]
                hit = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4, b""
                hit = hit[0], source[at:at + hit[0]]
            target = hit[1].replace(MARK.encode(), b" ")
            out += target
            starts += [at] * len(target)
            at += hit[0]
        return bytes(out), [*starts, at]


def _fields(blob: bytes):
    """(number, value) of each field of a protocol-buffer message."""
    def varint(i):
        value = shift = 0
        while True:
            value |= (blob[i] & 127) << shift
            i, shift = i + 1, shift + 7
            if blob[i - 1] < 128:
                return value, i
    i = 0
    while i < len(blob):
        key, i = varint(i)
        kind = key & 7
        if kind == 0:
            value, i = varint(i)
        else:
            size, i = varint(i) if kind == 2 else ({1: 8, 5: 4}[kind], i)
            value, i = blob[i:i + size], i + size
        yield key >> 3, value


class Encoder:
    """One model in one task."""

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        with open(model, "rb") as f:
            settings = dict(_fields(next(v for n, v in _fields(f.read()) if n == 3)))
        self.map = CharacterMap(settings.get(2, b""))
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.width = np.array([1 if self.model.is_byte(i) else len(p.replace(MARK, " ").encode())
                               for i, p in enumerate(self.names)], np.int32)
        # Fields 3 and 4 add a leading space and collapse inner ones; both are on when absent.
        self.free = (not self.map.units and settings.get(3, 1) == 1 and settings.get(4, 1) == 0
                     and not any(MARK in p.lstrip(MARK) for p in self.names))

    def _projected(self, source: str, ids: list[int]) -> list[int]:
        """Byte of ``source`` at which each piece ends, through the normaliser's record."""
        raw = source.encode()
        normal, starts = self.map.normalise(raw)
        at, out = 0, []
        for i, piece in zip(ids, self.model.encode(source, return_type="proto").pieces):
            surface = bytes([int(self.names[i][3:5], 16)]) if self.model.is_byte(i) else (
                self.names[i].replace(MARK, " ").encode())
            if not normal.startswith(surface, at):  # a space of the encoder's own, or an unknown character
                surface = surface[1:] if surface[:1] == b" " else b""
            if surface and normal.startswith(surface, at):
                at += len(surface)
                out.append(starts[at])
            else:
                out.append(max(piece.end, out[-1] if out else 0))
                at = max(at, bisect_left(starts, out[-1]))
        return out

    def _coded(self, sources: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and ends of several texts one after the other, and the number of ids of each."""
        ids = self.model.encode(sources, num_threads=1)
        many = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, many.sum())
        last, total = np.cumsum(many), np.concatenate([[0], np.cumsum(self.width[flat], dtype=np.int64)])
        ends = total[1:] - np.repeat(total[last - many], many) - 1
        # Without a map and with every character in a piece, ends are sums of the pieces' widths.
        other = total[last] - total[last - many] - 1 != _lengths(pa.array(sources, pa.string()))
        for j in np.flatnonzero((many > 0) & (other | (not self.free))).tolist():
            ends[last[j] - many[j]:last[j]] = self._projected(sources[j], ids[j])
        return flat, ends.astype(np.int32), many

    def _segmented(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_coded``, for texts given as segments without their first space."""
        coded = parts.flatten().dictionary_encode()
        segments, at = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        ids, ends, many = self._coded(segments)
        if "" in segments:  # a lone space at the end of a text
            j = segments.index("")
            where = int(many[:j].sum())
            ids, ends = np.insert(ids, where, self.model.piece_to_id(MARK)), np.insert(ends, where, 0)
            many[j] = 1
        first = np.cumsum(many) - many
        size = (_lengths(coded.dictionary) + 1)[at]
        first, many = first[at], many[at]
        total = np.cumsum(many)
        take = np.repeat(first - (total - many), many) + np.arange(total[-1] if len(total) else 0)
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        start = np.concatenate([[0], np.cumsum(size)])
        begin = start[:-1] - np.repeat(start[bounds[:-1]], np.diff(bounds))
        edges = np.concatenate([[0], total])[bounds]
        return ids[take], (ends[take] + np.repeat(begin, many)).astype(np.int32), np.diff(edges)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and byte ends of each text of an array without nulls."""
        if not self.free:
            ids, ends, many = self._coded(texts.to_pylist())
            return _cut(ids, ends, many)
        kind = pc.if_else(pc.match_substring(texts, MARK), 2, pc.cast(
            pc.match_substring_regex(texts, "^ |  | $|^$"), pa.int64())).to_numpy(zero_copy_only=False)
        out = [None] * len(texts)
        for k in range(3):
            rows = np.flatnonzero(kind == k)
            if not len(rows):
                continue
            some = texts.take(pa.array(rows))
            if k == 2:  # a text with the marker itself is encoded whole
                found = self._coded(some.to_pylist())
            elif k == 1:
                found = self._segmented(pa.array([[s[1:] for s in SEGMENT.findall(" " + t)] if t else []
                                                  for t in some.to_pylist()], pa.list_(pa.string())))
            else:
                found = self._segmented(pc.split_pattern(some, " "))
            for row, pieces in zip(rows, _cut(*found)):
                out[row] = pieces
        return out


def _cut(ids: np.ndarray, ends: np.ndarray, many: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    at = np.cumsum(many)[:-1]
    return list(zip(np.split(ids, at), np.split(ends, at)))


def _lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text."""
    return pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


def in_blocks(texts: pa.Array, most: int = 8 << 20):
    """Slices of at most ``most`` bytes of text, or one text where that is longer; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    total = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    i = 0
    while i < len(texts):
        stop = max(i + 1, int(np.searchsorted(total, total[i] + most, "right")) - 1)
        yield texts.slice(i, stop - i)
        i = stop


def ship(spark: SparkSession, model: str) -> str:
    """Send a model file that only the driver may see to the executors."""
    spark.sparkContext.addFile(model)
    return model


def model_path(model: str) -> str:
    """Where a shipped model file lies in this process."""
    return model if os.path.exists(model) else SparkFiles.get(os.path.basename(model))


@lru_cache(maxsize=2)
def encoder(model: str) -> Encoder:
    """The worker's encoder for a model file."""
    return Encoder(model_path(model))


def encode(docs: DataFrame, model: str, text: str = "text", out: str = "pieces", end_id: bool = True) -> DataFrame:
    """``docs`` with ``out``: the ids of each whole text and the byte at which each piece ends.

    A piece starts where the one before it ends. ``end_id`` adds the model's
    end-of-text id, which covers no bytes.
    """
    model = ship(docs.sparkSession, model)

    @F.arrow_udf(PIECES)
    def run(texts: pa.Array) -> pa.Array:
        coder = encoder(model)
        ids, ends, sizes = [], [], [0]
        for block in in_blocks(texts):
            for length, (i, e) in zip(pc.binary_length(block).to_pylist(), coder.encode(block)):
                if end_id:
                    i, e = np.append(i, np.int32(coder.model.eos_id())), np.append(e, np.int32(length))
                ids.append(i)
                ends.append(e)
                sizes.append(len(i))
        at = pa.array(np.cumsum(sizes), pa.int32())
        flat = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int32), pa.int32()) for x in (ids, ends)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(at, x) for x in flat], ["ids", "ends"])

    return docs.withColumn(out, run(F.col(text)))


def decode(ids: Column | str, model: str) -> Column:
    """The text that the model's own decoder gives for an array of ids; null ids give an empty text."""
    @F.arrow_udf(StringType())
    def run(rows: pa.Array) -> pa.Array:
        coder, flat = encoder(model).model, rows.flatten().to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).tolist()
        return pa.array([coder.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    return run(ids)


def digests(text: Column | str, model: str, block: int = 1 << 20) -> Column:
    """Encode each whole text with an end id and decode it again, and return only counts and digests.

    ``ids_sha256`` covers the decimal ids joined by spaces, ``ends_sha256`` the bytes
    at which pieces end, as little-endian 32-bit numbers, and ``decoded_sha256`` the
    decoded text. Ids and texts never leave the worker, which holds ``block`` bytes of
    text at a time, or one text where that is longer.
    """
    names = ["n_tokens", "ids_sha256", "ends_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens:bigint, ids_sha256:string, ends_sha256:string, decoded_sha256:string>")
    def run(texts: pa.Array) -> pa.Array:
        coder, rows = encoder(model), []
        decimal = [str(i) for i in range(len(coder.names))]
        end = coder.model.eos_id()
        for part in in_blocks(texts, block):
            for length, (ids, ends) in zip(pc.binary_length(part).to_pylist(), coder.encode(part)):
                ids = [*ids.tolist(), end]
                rows.append((len(ids), sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest(),
                             sha256(np.append(ends, length).astype("<i4").tobytes()).hexdigest(),
                             sha256(coder.model.decode(ids).encode()).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])], names=names)

    return run(text)


def piece_encoding_query(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every document encoded with an end id and decoded again, as counts and digests."""
    model = ship(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME))
    coded = load(spark, base, "documents").select("doc_id", digests(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", "coded.ids_sha256", "coded.decoded_sha256", "coded.ends_sha256")
