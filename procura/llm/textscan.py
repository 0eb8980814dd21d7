"""Whole batches of texts scanned as one numpy byte buffer.

An Arrow column of texts is already one byte buffer with offsets.  The
functions here find words and lines in it and hash any byte or word range in
constant time from prefix sums, so no Python code runs per word.

A word is a run of bytes other than space and \\x09-\\x0D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Texts are scanned in slices of about this many bytes, which bounds a task's
# memory; one longer text is one slice.
SLICE_BYTES = 1 << 20

# Odd multiplier of the rolling hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Two independent tables of byte codes, for hashes that check each other.
_BYTE_CODES = np.random.default_rng(20_240_607).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << log_size
    out = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class RangeHash:
    """64-bit hashes of ranges of a sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        self.up, self.down = _powers(max(16, int(len(codes)).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(raw + (end - start).astype(np.uint64))

    def joint(self, start: np.ndarray, end: np.ndarray, start2: np.ndarray, end2: np.ndarray) -> np.ndarray:
        """The hash that each range and a second one have when written one after the other."""
        size = end - start
        raw = ((self.sums[end] - self.sums[start]) * self.down[start]
               + (self.sums[end2] - self.sums[start2]) * self.down[start2] * self.up[size])
        return mix(raw + (size + end2 - start2).astype(np.uint64))


@dataclass
class Texts:
    """Consecutive texts of one batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value for each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def edges(self) -> np.ndarray:
        """Per byte, whether a text starts there (one entry more than bytes)."""
        out = np.zeros(len(self.data) + 1, bool)
        out[self.offsets] = True
        return out

    def text_of(self, position: np.ndarray) -> np.ndarray:
        """Which text each byte position lies in."""
        return np.searchsorted(self.offsets, position, side="right") - 1

    def spaces(self) -> np.ndarray:
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))


@dataclass
class Words:
    """All words of some texts, in order."""

    start: np.ndarray    # first byte
    end: np.ndarray      # byte after the last
    text: np.ndarray     # text the word belongs to
    offsets: np.ndarray  # text i has the words offsets[i] to offsets[i + 1] - 1


def find_words(texts: Texts, spaces: np.ndarray | None = None) -> Words:
    full = ~(texts.spaces() if spaces is None else spaces)
    edge = texts.edges()
    before = np.concatenate(([False], full[:-1])) & ~edge[:-1]
    after = np.concatenate((full[1:], [False])) & ~edge[1:]
    start = np.flatnonzero(full & ~before)
    end = np.flatnonzero(full & ~after) + 1
    return Words(start, end, texts.text_of(start), np.searchsorted(start, texts.offsets))


def byte_hash(texts: Texts, table: int = 0) -> RangeHash:
    """Hashes of ranges of bytes."""
    return RangeHash(_BYTE_CODES[table][texts.data])


def word_codes(texts: Texts, words: Words, table: int = 0) -> np.ndarray:
    """A 64-bit hash of each word."""
    return byte_hash(texts, table)(words.start, words.end)


def text_slices(column: pa.Array | pa.ChunkedArray, target: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow binary column in slices; a null counts as an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        wide = chunk.cast(pa.large_binary())
        buffers = wide.buffers()
        n = len(wide)
        if not n:
            continue
        offsets = np.frombuffer(buffers[1], np.int64)[wide.offset : wide.offset + n + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        lo = 0
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + target, side="right")) - 1)
            own = offsets[lo : hi + 1]
            yield Texts(first + lo, data[own[0] : own[-1]], own - own[0])
            lo = hi
        first += n


def row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart by id and text, where ids are missing or shared; missing ids sort last."""
    text = F.col(text_col).cast("string")
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes"))


def scan_texts(docs: DataFrame, keep: list[str], text: str, columns: dict[str, str],
               scan: Callable[[Texts], dict[str, np.ndarray]]) -> DataFrame:
    """``keep`` columns of each row with new columns that ``scan`` finds in its text.

    ``columns`` maps each new column to its Spark type; ``scan`` returns one
    value per text for each.  Other columns of ``docs`` are not read.
    """
    schema = StructType([docs.schema[c] for c in keep])
    for name, kind in columns.items():
        schema.add(name, DataType.fromDDL(kind))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(len(keep))):
                found = scan(texts)
                kept = [batch.column(i).slice(texts.first, len(texts)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(found[c]) for c in columns)],
                                                 names=[*keep, *columns])

    return docs.select(*keep, F.col(text).cast("string").cast("binary").alias("_text")).mapInArrow(run, schema)
