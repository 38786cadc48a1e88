"""Texts of an Arrow batch as numbers, looking each distinct chunk up once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChunkCodes(dict):
    """32-bit codes (as bytes) of texts without a space; subclasses say which in ``__missing__``.

    Entries stay between batches. ``limit`` bounds the memory: the table starts
    anew when it has so many.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit

    def learn(self, chunks: list[str]) -> None:
        if len(self) > self.limit:
            self.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts in a row, and where each text's begin and end in them."""
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        self.learn(chunks)
        codes = [self[c] for c in chunks]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        begins = np.cumsum(sizes) - sizes
        flat, which = np.frombuffer(b"".join(codes), "<u4"), coded.indices.to_numpy()
        sizes, begins = sizes[which], begins[which]
        stops = np.cumsum(sizes)
        source = np.repeat(begins - (stops - sizes), sizes)
        source += np.arange(len(source))
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
        return flat[source], np.concatenate([[0], stops])[bounds]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most`` bytes of text, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(at, end - at)
        at = end
