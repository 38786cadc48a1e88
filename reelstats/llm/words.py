"""Words of an Arrow array of texts, found in its bytes by numpy.

All separators are ASCII, so no character of UTF-8 text is ever cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD, BLANK, BREAK = 0, 1, 2


def separators(blanks: bytes, breaks: bytes) -> np.ndarray:
    """The kind of each byte: ``BREAK`` ends a word and the section it is in, ``BLANK`` only the word."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)], kinds[list(breaks)] = BLANK, BREAK
    return kinds


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends. Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def strings_of(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into strings of ``sizes`` bytes."""
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])


class Words:
    """The words of all texts in a row.

    ``codes`` numbers equal words alike, as places in ``distinct``; ``row`` is
    a word's text and ``section`` counts the texts and breaks before it;
    ``begins`` and ``bounds`` say where words and texts begin in the bytes.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray, lower: bool = False):
        data, self.bounds = text_bytes(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)  # of bytes, this changes A-Z alone
        kind = kinds[data]
        inside = np.concatenate([[False], kind == WORD, [False]])
        fresh = np.zeros(len(data) + 1, bool)  # a text begins here, so a word can't go on
        fresh[self.bounds] = True
        self.begins = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        strings = strings_of(data[inside[1:-1]], ends - self.begins).dictionary_encode()
        self.distinct = strings.dictionary
        self.codes = strings.indices.to_numpy().astype(np.int64)
        self.first = np.searchsorted(self.begins, self.bounds)  # of each text, and the end
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.section = np.cumsum(kind == BREAK, dtype=np.int32)[self.begins] + self.row

    def __len__(self) -> int:
        return len(self.codes)


BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, the same in every process: polynomials over random values of their bytes."""
    data, bounds = text_bytes(strings)
    powers = np.cumprod(np.full(len(data), FACTOR, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers))
    shifts = np.append(np.uint64(1), np.cumprod(np.full(len(data), INVERSE, np.uint64)))
    return mixed((sums[bounds[1:]] - sums[bounds[:-1]]) * shifts[bounds[:-1]])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(FACTOR)
    return values ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values`` in order; sorting beats the hash table that ``np.unique`` uses for them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
