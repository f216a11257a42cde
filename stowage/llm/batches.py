"""Helpers for reading Arrow batches inside tasks without copying more than one text at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Long texts are processed in chunks of about this length to bound the size of temporary arrays.
CHUNK_LENGTH = 1 << 18

_WHITESPACE_RE = re.compile(r"[\x20\x09-\x0D]")


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Iterate over the texts in a column, converting nulls to empty strings."""
    return (value.as_py() or "" for value in column)


def chunk_at_whitespace(text: str, length: int = CHUNK_LENGTH) -> Iterator[str]:
    """Split text into consecutive chunks, breaking only at whitespace. An empty text yields one empty chunk."""
    start = 0
    while boundary := _WHITESPACE_RE.search(text, start + length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def chunk_with_overlap(
    text: bytes, overlap: int, length: int = CHUNK_LENGTH
) -> Iterator[bytes]:
    """Split text into overlapping chunks so that every span of ``overlap + 1`` bytes lies in exactly one chunk."""
    return (
        text[start : start + length + overlap]
        for start in range(0, max(len(text) - overlap, 1), length)
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
