"""Reading documents, intermediate tables and word arrays for the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_run_folder
from larder.sources.tables import read_table

DOCUMENTS = "documents"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Text bytes worked on at once inside a task, whatever the batch size.
SLICE_BYTES = 8 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later steps, and recomputation after a lost
    executor, start from the files.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spare_name(columns: list[str], name: str) -> str:
    """``name``, or a longer form of it that no column has."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_mark(id_column: str, text_column: str) -> Column:
    """A hash of a row's id and text. With the id, it tells apart rows that share an id."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    )


def remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of the rows."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def by_bytes(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``most`` bytes of ``column`` (one row at least) and at most ``rows`` rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        end = min(end, start + rows) if rows else end
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or binary values, in one array, and the offset of each (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    data, offsets = text_bytes(strings)
    return byte_hashes(data, offsets)


def byte_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings between ``offsets``, eight bytes at a time."""
    length = np.diff(offsets)
    out = mixed(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    step, left = 0, np.flatnonzero(length > 0)
    while len(left):
        at = offsets[left] + step
        word = np.zeros(len(left), np.uint64)
        for k in range(8):
            byte = padded[at + k].astype(np.uint64)
            byte[step + k >= length[left]] = 0
            word |= byte << np.uint64(8 * k)
        out[left] = mixed(out[left] * np.uint64(0x9E3779B97F4A7C15) + mixed(word))
        step += 8
        left = left[length[left] > step]
    return out


@dataclass
class Words:
    """The words of several texts: ``codes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    codes: np.ndarray  # index into distinct, one for each word
    bounds: np.ndarray
    distinct: pa.Array  # the different words, as binary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word in order."""
        return string_hashes(self.distinct)[self.codes] if len(self.codes) else np.zeros(0, np.uint64)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at the bytes 0x20 and 0x09 to 0x0D; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = inside[starts]
    bounds = np.concatenate([[0], np.cumsum(first, dtype=np.int64)])[offsets]
    kept = np.ascontiguousarray(data[inside])
    ends = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(kept)]
    ).dictionary_encode()
    return Words(words.indices.to_numpy(), bounds, words.dictionary)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    factor = 0x9E3779B97F4A7C15
    out = np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        out *= np.uint64(factor)
        out += values[k : k + len(out)]
    return mixed(out)
