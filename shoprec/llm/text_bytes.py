"""Texts of an Arrow column as flat byte buffers of bounded size, for numpy code.

Long texts are cut into overlapping pieces and short ones are put together, so that the
memory of a task depends on neither the number nor the length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32


def byte_chunks(
    texts: pa.Array, chunk_bytes: int = 1 << 18, overlap: int = 512, whole: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, starts, data)``: pieces of texts, one space after each.

    ``rows`` holds the row each piece belongs to, ``starts`` where it begins in ``data``.
    A text longer than ``chunk_bytes`` gives several pieces that share ``overlap`` bytes.
    With ``whole`` no text is cut; one that is longer then has a chunk of its own.
    A null counts as an empty text; every row has one piece at least.
    """
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)

    rows, parts, size = [], [], 0
    for row in range(len(column)):
        begin, end = int(offsets[row]), int(offsets[row + 1])
        while True:
            piece = data[begin : end if whole else min(end, begin + chunk_bytes)]
            if rows and size + len(piece) > chunk_bytes:
                yield _joined(rows, parts)
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(piece)
            size += len(piece) + 1
            if whole or begin + chunk_bytes >= end:
                break
            begin += chunk_bytes - overlap
    if rows:
        yield _joined(rows, parts)


def _joined(rows: list[int], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    data = np.full(int(lengths.sum()), SPACE, np.uint8)
    for start, part in zip(starts, parts):
        data[start : start + len(part)] = part
    return np.array(rows), starts, data
