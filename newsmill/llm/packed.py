"""Whole texts as packed bytes, so that tasks can treat them with NumPy.

A block is a run of rows of an Arrow batch whose texts lie end to end in one
byte array.  Blocks hold about two megabytes (or one longer text), which keeps
the arrays derived from them in a bounded amount of memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 2 << 20

#: ASCII white space: space and the controls 9 to 13.
BLANKS = bytes([32, 9, 10, 11, 12, 13])


@dataclass
class Block:
    """``rows`` as Arrow, and their texts: text i is data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        raw = self.data.tobytes()
        at = self.bounds.tolist()
        return [raw[a:b] for a, b in zip(at, at[1:])]


def blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks; a null text counts as empty."""
    for batch in batches:
        column = batch.column(text)
        if column.null_count:
            column = pc.fill_null(column, "")
        if not len(column):
            continue
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
        bounds = bounds.astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(column))
            own = bounds[first:last + 1]
            yield Block(batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0])
            first = last


def annotate(docs: DataFrame, text: str, added: T.StructType, measure: Callable[[], Callable[[Block], list]],
             keep: list[str] | None = None, also: list[str] = ()) -> DataFrame:
    """Add columns measured from whole texts, one narrow pass over the rows.

    ``measure()`` is called once in each task and returns a function from a
    block to one array for each added field.  ``keep`` names the input columns
    to return (default: all), ``also`` further ones that ``measure`` reads.  An input column named like an added one gives
    way to it.
    """
    taken = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([docs.schema[c] for c in kept] + list(added))
    needed = list(dict.fromkeys([*kept, text, *also]))
    arrow = to_arrow_schema(schema)

    def run(batches):
        of = measure()
        for block in blocks(batches, text):
            new = of(block)
            columns = [block.rows.column(c) for c in kept] + [pa.array(x) for x in new]
            yield pa.RecordBatch.from_arrays(
                [c if c.type == f.type else c.cast(f.type) for c, f in zip(columns, arrow)], names=arrow.names)

    return docs.select(*needed).mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (splitmix64's last steps)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(members: bytes, inside: bool = True) -> np.ndarray:
    """Truth table over byte values: those in ``members``, or all others."""
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


def spans(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``member`` bytes; no run crosses a text's bounds."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = member[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    n = 1 << bits
    up, down = np.ones(n, np.uint64), np.ones(n, np.uint64)
    up[1:], down[1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hasher(data: np.ndarray, fold: bool = True) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving 64-bit hashes of data[start:end]; ``fold`` reads A-Z as a-z."""
    value = np.arange(256)
    if fold:
        value[65:91] += 32
    up, down = _powers(max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(value + 1)[data] * up[:len(data)], out=total[1:])

    def of(starts, ends):
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return of


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of each key, distinct keys, index where each first occurs)."""
    codes, unique = pd.factorize(keys)
    first = np.empty(len(unique), np.int64)
    first[codes[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return codes, unique, first


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs [start, start + length), end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    small = np.int32 if total + int(starts.max(initial=0)) < 1 << 31 else np.int64
    index = np.repeat((starts - (ends - lengths)).astype(small), lengths)
    index += np.arange(total, dtype=small)
    return index


class Places:
    """A hash table from 64-bit keys to the places 0, 1, 2, ... in which they were added; it grows with need."""

    def __init__(self, bits: int):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.key = np.zeros(1 << bits, np.uint64)
        self.place = np.full(1 << bits, -1, np.int32)
        self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = (keys >> self.shift).astype(np.int64)
        found = self.place[at]
        rest = np.flatnonzero((self.key[at] != keys) & (found >= 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & self.mask
            found[rest] = self.place[at[rest]]
            rest = rest[(self.key[at[rest]] != keys[rest]) & (found[rest] >= 0)]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Give new, distinct keys the next places, in order."""
        if self.used + len(keys) > 3 * len(self.key) // 4:
            taken = self.place >= 0
            held = np.empty(self.used, np.uint64)
            held[self.place[taken]] = self.key[taken]
            keys = np.concatenate([held, keys])
            self.__init__((4 * len(keys) // 3).bit_length())
        places = np.arange(self.used, self.used + len(keys), dtype=np.int32)
        at = (keys >> self.shift).astype(np.int64)
        rest = np.arange(len(keys))
        while len(rest):
            free = rest[self.place[at[rest]] < 0]
            self.place[at[free]] = places[free]
            self.key[at[free]] = keys[free]
            rest = rest[self.place[at[rest]] != places[rest]]
            at[rest] = (at[rest] + 1) & self.mask
        self.used += len(keys)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i; 0 for an empty run."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
