"""Helpers for column functions that work on Arrow arrays of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """``texts`` cut into slices of about ``limit`` bytes, so that Python objects for few texts live at a time."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield texts.slice(start, stop - start)
    # Workers live on between jobs; without this they would keep the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Each text; null counts as empty."""
    return pc.fill_null(texts, "").to_pylist()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_, name__, ... that is no column of ``df`` in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
