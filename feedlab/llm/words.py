"""Words of many texts at once, as codes into their distinct words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
SPACES = b"\t\n\x0b\x0c\r "
#: Every ASCII character but digits and letters.
SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def folding(gaps: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns the characters ``gaps``, all ASCII, into spaces."""
    return bytes.maketrans(UPPER + gaps, LOWER + b" " * len(gaps))


@dataclass(frozen=True)
class Words:
    """``codes[i]`` is the place in ``distinct`` of the i-th word and ``rows[i]`` the text in which it stands."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray, table: bytes) -> Words:
        """Words between spaces, after every byte went through ``table``. A null text has none."""
        texts = pc.fill_null(texts, "")
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        plain = memoryview(data)[bounds[0]:bounds[-1]].tobytes().translate(table) if data else b""
        folded = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain))
        parts = pc.split_pattern(folded, " ")
        words = parts.flatten()
        rows = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
        full = pc.not_equal(words, "")
        coded = words.filter(full).dictionary_encode()
        return cls(rows[full.to_numpy(zero_copy_only=False)], coded.indices.to_numpy(), coded.dictionary)

    def __len__(self) -> int:
        return len(self.codes)
