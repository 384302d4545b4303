"""Helpers for Arrow tasks: bounded slices of text and per-task tables of distinct tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about `max_bytes` of text, or one longer text.

    Rows are only regrouped: every row comes out once, whole and in order.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(batches: Iterable[pa.RecordBatch], rows: int = 500_000) -> Iterator[pa.Table]:
    """Put batches together until they have about so many rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null reads as the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


class DistinctTokens:
    """Number the distinct tokens of a task, so that costly work runs once for each.

    `codes` maps tokens to numbers by position. `fresh` returns tokens that came
    since the last call. `full` tells when to start over with a new table, which
    bounds memory and changes no result.
    """

    class _Numbers(dict):
        def __missing__(self, token):
            number = self[token] = len(self)
            return number

    def __init__(self, limit: int = 400_000):
        self.limit = limit
        self._numbers = self._Numbers()
        self._seen = 0

    def codes(self, tokens: list) -> np.ndarray:
        return np.fromiter(map(self._numbers.__getitem__, tokens), np.int64, len(tokens))

    def fresh(self) -> list:
        new = list(islice(self._numbers, self._seen, None))
        self._seen = len(self._numbers)
        return new

    def full(self) -> bool:
        return len(self._numbers) > self.limit


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments; an empty segment sums to 0."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(owner, weights=values, minlength=len(lengths))


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs flat[start : start + length]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
