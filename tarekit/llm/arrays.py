"""Text batches as flat NumPy arrays: words, hashes and windows without a Python object per word.

A batch of texts is one array of UTF-8 bytes plus offsets, exactly as Arrow
stores it. Every helper works on whole batches; `text_slices` keeps a batch
small enough that the intermediate arrays stay within a few dozen megabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
HASH_BYTES = 5
LONG_WORD = 128
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Rows `first` to `last` of a record batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Pieces of a batch by byte position, with the text that each lies in."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[Texts]:
    """Cut a string column into runs of about `limit` bytes and at most `rows` rows; a longer text is a run of its own. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + rows)
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit numbers that spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """Powers of the base; those for a slice are kept, those for a longer text made when needed."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if n <= SLICE_BYTES + 1:
        _powers[base] = powers
    return powers[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hash` gets the hash of any piece of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _power(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[begin:end]; equal bytes give equal hashes wherever they stand."""
    return scramble((sums[end] - sums[begin]) * _power(INVERSE, len(sums))[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words data[begin:end], given in order, with memory for a slice of a long text at a time.

    Sums of powers are equal for some long texts of a regular pattern, so words
    over LONG_WORD bytes get a digest of their bytes instead.
    """
    hashes = piece_hashes(data, begin, end)
    for i in np.flatnonzero(end - begin > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(data[begin[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def piece_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of pieces that are in order of their begin, with memory for a slice of `data` at a time."""
    out, first = np.zeros(len(begin), np.uint64), 0
    while first < len(begin):
        last = max(first + 1, int(np.searchsorted(begin, begin[first] + SLICE_BYTES)))
        base = begin[first]
        out[first:last] = span_hash(prefix_hash(data[base : end[first:last].max()]), begin[first:last] - base, end[first:last] - base)
        first = last
    return out


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python `rows` at a time unless the session asks for fewer, as ten thousand long ones take too much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


@cache
def _blank() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return table


@cache
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _lower()[data]


def words(texts: Texts, between: np.ndarray | None = None) -> Spans:
    """The words of each text: longest runs without ASCII white space, or without the bytes marked in `between`."""
    inside = ~(_blank() if between is None else between)[texts.data]
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Spans(begin, end, np.searchsorted(texts.offsets, begin, "right") - 1)


def windows(values: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` values within one text, and the index at which each run starts."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(BASE) + values[k : k + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return scramble(mixed[at]), at


def pack_hashes(values: np.ndarray) -> np.ndarray:
    """Numbers below 2 ** 40 as rows of HASH_BYTES bytes, for tables in which many hashes must take little room."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])


def unpack_hashes(raw: pa.Buffer) -> np.ndarray:
    packed = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :HASH_BYTES] = packed
    return wide.view("<u8").ravel()


def repeated(values: np.ndarray) -> np.ndarray:
    """Mark the values that occur more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    marks = np.zeros(len(values), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def add_text_columns(docs: DataFrame, text: str, fields: list[T.StructField], make: Callable[[], Callable[[Texts], list[pa.Array]]], rows: int = 1 << 16) -> DataFrame:
    """`docs` with new columns computed from one text column, row for row and without a shuffle.

    `make` runs once for each task and returns the function that turns a slice
    of texts into one Arrow array for each new field. A column of `docs` with
    the name of a new field gives way.
    """
    names = [field.name for field in fields]
    kept = docs.drop(*names) if text not in names else docs.drop(*(n for n in names if n != text))
    source = kept.withColumn("__text", F.col(text).cast("string"))
    if text in names:
        source = source.drop(text)
    columns = source.columns[:-1]
    use_small_batches(docs.sparkSession)

    def run(batches):
        work = make()
        for batch in batches:
            for texts in text_slices(batch.column(len(columns)), rows=rows):
                rest = [batch.column(i).slice(texts.first, texts.last - texts.first) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*rest, *work(texts)], [*columns, *names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *fields]))
