"""Columns computed from texts in Arrow batches, and vectorised words.

A batch of texts is one byte buffer with offsets. Words, their hashes and
word n-grams are found for the whole buffer at once with numpy, so the cost
per text does not depend on how many there are. Buffers are cut at text
boundaries into pieces of a few megabytes, which bounds the memory of a task
whatever the size of a batch; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def append_text_columns(frame: DataFrame, text: str, keep: list[str], schema: str,
                        compute: Callable[[pa.Array], list[pa.Array]], size: int = PIECE_BYTES) -> DataFrame:
    """The columns ``keep`` of ``frame`` with new columns computed from its texts.

    ``compute`` gets an array of non-null texts (null counts as empty) and
    returns one array for each column of the DDL ``schema``; it gets texts of
    about ``size`` bytes at a time. A kept column named like a new one, in any
    case, is replaced by it.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    keep = [name for name in keep if name.lower() not in taken]
    source = frame.select(*[frame[name].alias(f"kept_{i}") for i, name in enumerate(keep)], frame[text].alias("text"))
    fields = [frame.schema[name] for name in keep]
    out = StructType(fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, len(keep), size):
                new = compute(filled(piece.column(len(keep))))
                yield pa.RecordBatch.from_arrays([*piece.columns[:len(keep)], *new], names=out.names)

    return source.mapInArrow(run, out)


def filled(texts: pa.Array) -> pa.Array:
    """Texts as strings with 32-bit offsets, null as empty."""
    return pc.fill_null(texts.cast(pa.string()), "")


def pieces(batch: pa.RecordBatch, column: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts together take about ``size`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        limit = (ends[at - 1] if at else 0) + size
        to = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 offsets where they start and end."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = n + n // 8
        base = int(MULTIPLIER)
        for k, factor in enumerate((base, pow(base, -1, 2**64))):
            power = np.full(size, factor, np.uint64)
            power[0] = 1
            _powers[k:k + 1] = [np.multiply.accumulate(power)]
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * power[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text, and their n + 1 offsets.

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    first = np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    short = bool((counts < width).any())
    for k in range(width):
        word = padded[first + k]
        total = total * MULTIPLIER + (np.where(first + k < last, word, np.uint64(0)) if short else word)
    return mixed(total), at


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each text; ``offsets`` has n + 1 ends."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte ranges, and for each range the number of its distinct one."""
    hashes = range_hashes(data, start, end)
    order = np.argsort(hashes)
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(fresh) - 1
    first, raw = order[fresh], data.tobytes()
    return [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())], which


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, first all lowest bytes, then all next ones and so on, which takes less."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, width * size, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def to_ipc(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed binary value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def from_ipc(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()
