"""Texts as flat numpy arrays, and arrays as rows that Spark can shuffle.

Work on whole texts runs on Arrow batches: the bytes of all texts of a batch lie
in one array, with the offset at which each text starts. Long arrays are walked
in pieces, so memory does not grow with the length of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 19

U64 = np.uint64
MULTIPLIERS = [U64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]

# Words are runs of bytes other than the space and the controls 0x09 to 0x0D.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
IN_WORD = bytes(b not in SPACES for b in range(256))
LOWER = bytes(range(256)).lower()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = values ^ (values >> U64(30))
    values *= MULTIPLIERS[1]
    values ^= values >> U64(27)
    values *= MULTIPLIERS[2]
    values ^= values >> U64(31)
    return values


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Every byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts, with the end last.
    A null text counts as an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier, and of its inverse modulo 2**64."""
    out = []
    for base in (int(MULTIPLIERS[3]), pow(int(MULTIPLIERS[3]), -1, 1 << 64)):
        steps = np.full(size, base, U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, alike wherever they stand."""
    powers, inverse = _powers(1 << max(len(data), PIECE).bit_length())
    value = data.astype(U64)
    value += U64(1)
    value *= powers[:len(data)]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(value, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64) * MULTIPLIERS[0])


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: bytes = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and the number of words
    before each text (the total last). Words never run across texts. `in_word` marks
    the bytes that words consist of."""
    hashes, firsts, begin = [np.zeros(0, U64)], [np.zeros(0, np.int64)], 0
    bounds = np.unique(offsets)
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        while end < len(data):  # move on to the next end of a word
            gap = np.flatnonzero(translated(data[end:end + PIECE], in_word) == 0)
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + PIECE, len(data))
        piece = data[begin:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = translated(piece, in_word)
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = turns[::2], turns[1::2]
        cuts = bounds[np.searchsorted(bounds, begin, "right"):np.searchsorted(bounds, end)] - begin
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that meet without a space
        if len(cuts):
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        if len(starts):
            hashes.append(span_hashes(translated(piece, LOWER), starts, ends))
            firsts.append(starts + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def parted(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part that has entries, each column's values packed as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
    edges = np.append(starts, len(part))
    packed = [pa.array(part[starts].astype(np.int32) if len(part) else [], pa.int32())]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        width = values.dtype.itemsize
        ends = pa.py_buffer((edges * width).astype(np.int64))
        packed.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(values)]).cast(pa.binary()))
    return pa.RecordBatch.from_arrays(packed, ["part", *columns])


def unpacked(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The columns of all rows that `parted` made, joined end to end."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            data, _ = text_bytes(batch.column(batch.schema.get_field_index(name)))
            found[name].append(np.frombuffer(data.tobytes(), kind))
    return {name: np.concatenate(values) for name, values in found.items()}


def groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new group starts in arrays that are sorted by these keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def shuffle_parts(df: DataFrame) -> int:
    """The number of parts that the session shuffles into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def part_of_id(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds the rows of an id; `part_of_id_column` in numpy."""
    return (ids ^ (ids >> 16)) % parts


def part_of_id_column(ids: Column, parts: int) -> Column:
    return F.pmod(ids.bitwiseXOR(F.shiftright(ids, 16)), F.lit(parts)).cast("int")


def hash_limit(share: float) -> int:
    """The 64-bit hash up to which this share of all hashes lies."""
    return min(int((2 * share - 1) * (1 << 63)), (1 << 63) - 1)


def drawn(ids: str, share: float) -> Column:
    """Whether an id belongs to a sample of this share, however small: always the same ids."""
    return F.xxhash64(ids) <= F.lit(hash_limit(share))


def row_slices(offsets: np.ndarray, limit: int = 8 * PIECE) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about `limit` bytes, one text at least."""
    begin, rows = 0, len(offsets) - 1
    while begin < rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, end
        begin = end
