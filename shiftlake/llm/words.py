"""Words of many texts at once, as positions in one UTF-8 byte buffer.

Text operators run as Arrow maps. Going through words one Python string at a time would
dominate their cost, so this module finds the words of a whole slice of rows with array
operations: a word is a run of bytes of one class, given by its start and end offset, and its
64-bit hash comes from prefix sums over the buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Bytes of text handled together; a longer text is handled whole, by itself.
SLICE_BYTES = 2 << 20
#: Rows in one Arrow batch. Texts can be long, so batches are kept shorter than Spark's default.
ROWS_PER_BATCH = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(member: Callable[[int], bool]) -> np.ndarray:
    """A table over the 256 byte values: true where ``member`` holds."""
    return np.array([member(b) for b in range(256)])


#: Anything but ASCII white space (space and the control characters 9 to 13).
NON_SPACE = byte_class(lambda b: b != 32 and not 9 <= b <= 13)
#: ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_CHARACTERS = byte_class(lambda b: b >= 128 or chr(b).isalnum())


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The buffer with A-Z in lower case and all else unchanged."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


@dataclass
class Texts:
    """Texts of consecutive rows: row ``i`` holds bytes ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of an Arrow string column; null counts as empty."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(held[bounds[0] : bounds[-1]], bounds - bounds[0])

    def part(self, first: int, end: int) -> Texts:
        """The texts of rows ``first`` to ``end``."""
        bounds = self.bounds[first : end + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


@dataclass
class Words:
    """Words of some texts: word ``j`` holds bytes ``start[j]`` to ``end[j]`` of ``data``;
    row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, members: np.ndarray) -> Words:
        """Maximal runs of the byte class ``members``; no word crosses from one row to the next."""
        return cls.inside(texts, members[texts.data])

    @classmethod
    def inside(cls, texts: Texts, inside: np.ndarray) -> Words:
        """Maximal runs of the bytes marked in ``inside``; no word crosses from one row to the next."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[texts.bounds] = True
        begins = inside & edge[:-1]
        begins[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & edge[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        start = np.flatnonzero(begins)
        return cls(texts.data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def spaced(self) -> Words:
        """The same words in a buffer of their own, with one space before each and one at the end."""
        size = self.end - self.start + 1
        end = np.cumsum(size)
        data = np.full(int(end[-1]) + 1 if len(end) else 1, 32, np.uint8)
        held = np.ones(len(data), bool)
        held[end - size] = held[-1] = False
        data[held] = self.data[(np.repeat(self.start - end + size, size) + np.arange(len(data) - 1) - 1)[held[:-1]]]
        return Words(data, end - size + 1, end, self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        sums, inverses = prefix_sums(self.data)
        return mix((sums[self.end] - sums[self.start]) * inverses[self.start])

    def array(self, which: np.ndarray) -> pa.Array:
        """The words at indexes ``which`` as an Arrow string array."""
        size = self.end[which] - self.start[which]
        ends = np.cumsum(size)
        data = self.data[np.repeat(self.start[which] - ends + size, size) + np.arange(size.sum())]
        offsets = np.append(0, ends).astype(np.int32)
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(data))

    def strings(self, which: np.ndarray) -> list[str]:
        """The words at indexes ``which`` as strings."""
        held = self.data.tobytes()
        pairs = zip(self.start[which].tolist(), self.end[which].tolist())
        return [held[a:b].decode("utf-8", "replace") for a, b in pairs]


_held: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    # Powers of the hash base and of its inverse; kept for the next slice of the same task.
    global _held
    if len(_held[0]) < n:
        size = max(n, SLICE_BYTES)
        steps = []
        for base in (_BASE, _BASE_INVERSE):
            powers = np.full(size, base)
            powers[0] = 1
            steps.append(np.cumprod(powers))
        if n > SLICE_BYTES:
            return steps[0], steps[1]
        _held = (steps[0], steps[1])
    return _held[0][:n], _held[1][:n]


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors that give the bytes ``a`` to ``b`` the value ``(sums[b] - sums[a]) * factors[a]``,
    the same wherever in a buffer they stand."""
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    return sums, inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by the index of its first."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * _BASE + hashes[j : j + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``SLICE_BYTES`` of text, or of one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_joined(
    df: DataFrame,
    text_col: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to many short rows together: batches are joined up to ``SLICE_BYTES`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(text_col).nbytes
            if size >= SLICE_BYTES:
                yield work(pa.concat_batches(held))
                held, size = [], 0
        if held:
            yield work(pa.concat_batches(held))

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    text_col: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to slices of the rows, one output batch for each slice."""
    short_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield work(part)

    return df.mapInArrow(run, schema)


def short_batches(spark: SparkSession) -> None:
    """Keep Arrow batches short for the session, so that long texts fit a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
