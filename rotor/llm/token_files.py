"""Files of token ids, in the order of the documents' ids.

Texts are dealt out by ranges of doc_id, encoded, and written as rows of some millions
of ids, whole documents each, in strips that the range coder packs. Spark's own writer
commits the files, so a lost executor leaves no halves behind, and any store will do.

A text is cut into chunks where the vocabulary's pattern never joins both sides: mostly
single words. The tokenizers library encodes each distinct chunk, and a worker remembers
the ids of up to `REMEMBERED` of them. Tokens that were added to the vocabulary, such as an
end mark, are chunks of their own wherever their text occurs, as the library has it.

Null texts count as empty ones and hold the end id alone. Rows without an id come first,
rows that share one are ordered by their texts. Empty tables give files without rows.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotor.llm.arrays import row_slices, shuffle_parts, text_bytes, translated
from rotor.llm.byte_pairs import SPLIT_PATTERN
from rotor.llm.id_coder import BLOCK, STRIP, packed, unpacked_ids

ROW_BYTES = 20 << 20
REMEMBERED = 1_000_000
# Words that the library merges in one call, and what stands between them: a byte that no text has.
TOGETHER, GAP = 32, b"\xff"
SCHEMA = "part int, place int, n_ids long, doc_ids array<long>, sizes array<long>, strips array<binary>"
# Kinds of bytes: 1 white space, 2 letters, 3 other characters. 0 may be part of any kind.
SPACE, LETTER, OTHER = 1, 2, 3
KIND = bytes(SPACE if b in b" \t\n\v\f\r" else 0 if b < 0x20 or b > 0x7E else LETTER if chr(b).isalpha() else OTHER for b in range(256))
# Outside ASCII, white space ends in one of these bytes, so no other byte is its end.
WIDE_SPACE_ENDS = {*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
NOT_SPACE = bytes(b > 0x20 and b != 0x7F and b not in WIDE_SPACE_ENDS for b in range(256))
# These bytes start characters of two bytes, none of which is white space.
SHORT_LETTER = bytes(0xC3 <= b <= 0xDF for b in range(256))


class _Encoder:
    """Gives the ids of chunks, 32 bits each."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = tokenizer.model.tokenize
        self.split = regex.compile(SPLIT_PATTERN).findall
        # byte-level vocabularies spell bytes that are no visible characters as those from 256 on
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        unseen = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}
        self.spelled = np.array([unseen.get(b, b) for b in range(256)], "<u2")
        # words are merged together if the gap between them is a token that joins no other
        with_gap = [i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if GAP.decode("latin-1") in token]
        self.together, self.gap = (TOGETHER, with_gap[0]) if len(with_gap) == 1 else (1, -1)
        self.added = {t["content"]: array("i", [t["id"]]).tobytes() for t in json.loads(vocabulary).get("added_tokens") or ()}
        longest_first = sorted((re.escape(t.encode()) for t in self.added), key=len, reverse=True)
        self.marks = re.compile(b"|".join(longest_first)) if longest_first else None
        self.known: dict[str, bytes] = dict(self.added)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        words, ends = [], []
        for chunk in chunks:
            if chunk[0] == " " and chunk[1:].isalpha():
                words.append(chunk.encode())
            else:
                words += map(str.encode, self.split(chunk))
            ends.append(len(words))
        ids = array("i")
        for at in range(0, len(words), self.together):
            text = np.frombuffer(GAP.join(words[at:at + self.together]), np.uint8)
            ids.extend([token.id for token in self.merge(self.spelled[text].tobytes().decode("utf-16-le"))])
            ids.append(self.gap)
        found = np.array(ids, np.int32)
        gaps = np.flatnonzero(found == self.gap)
        word_ends = np.append(0, gaps - np.arange(len(gaps)))
        edges = (4 * word_ends[[0, *ends]]).tolist()
        whole = found[found != self.gap].tobytes()
        return [whole[a:b] for a, b in zip(edges, edges[1:])]

    def all(self, chunks: list[str]) -> list[bytes]:
        found = list(map(self.known.get, chunks))
        if len(self.known) > REMEMBERED:
            self.known = dict(self.added)
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([chunks[i] for i in new])):
            found[i] = self.known[chunks[i]] = ids
        return found


_encoder = lru_cache(2)(_Encoder)


def tokenizer_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The definition of a byte-level BPE tokenizer: some megabytes, whatever the data."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def chunk_starts(data: np.ndarray, offsets: np.ndarray, marks: re.Pattern | None) -> np.ndarray:
    """Where texts start, where white space follows something else, and where a letter
    is followed by another character. (Not where white space ends: how it is split
    depends on what follows.) Also where added tokens start and end."""
    kind = translated(data, KIND)
    first = np.zeros(len(data), bool)
    first[1:] = (kind[1:] == SPACE) & translated(data[:-1], NOT_SPACE).astype(bool)
    first[2:] |= (kind[2:] == SPACE) & translated(data[:-2], SHORT_LETTER).astype(bool)
    first[1:] |= (kind[1:] == OTHER) & (kind[:-1] == LETTER)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    whole = data.tobytes() if marks else b""
    found = marks.search(whole) if marks else None
    while found:
        begin, end = found.span()
        within = np.searchsorted(offsets, begin, "right") == np.searchsorted(offsets, end)  # of one text
        if within:
            first[begin:end] = False
            first[[begin, *([end] if end < len(data) else [])]] = True
        found = marks.search(whole, end if within else begin + 1)
    return np.flatnonzero(first)


def encoded_texts(data: np.ndarray, offsets: np.ndarray, vocabulary: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with the end id behind it, and where each text's start."""
    starts = chunk_starts(data, offsets, _encoder(vocabulary).marks)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    chunks = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(data)).dictionary_encode()
    found = [*_encoder(vocabulary).all(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()), np.int32(end_id).tobytes()]
    pool = np.frombuffer(b"".join(found), np.int32)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    before = np.searchsorted(starts, offsets)
    chunk = np.insert(chunks.indices.to_numpy(zero_copy_only=False), before[1:], len(found) - 1)
    of_chunk = sizes[chunk]
    ends = np.append(0, np.cumsum(of_chunk))
    ids = pool[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[chunk] - ends[:-1], of_chunk)]
    return ids, ends[before + np.arange(len(before))]


def strips(ids: np.ndarray) -> list[bytes]:
    """All ids packed in strips of about equal size."""
    count = max(1, -(-len(ids) // STRIP))
    size = max(BLOCK, -(-len(ids) // (count * BLOCK)) * BLOCK)
    return [packed(ids[begin:begin + size]) for begin in range(0, max(1, len(ids)), size)]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode `text` of all rows and write the ids in ascending order of `doc_id`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches):
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for begin, end in row_slices(offsets, ROW_BYTES):
                mine = offsets[begin:end + 1]
                ids, starts = encoded_texts(data[mine[0]:mine[-1]], mine - mine[0], shared.value, end_id)
                columns = [part, place, len(ids), batch.column(0).slice(begin, end - begin).to_pylist(), np.diff(starts).tolist(), strips(ids)]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(columns, kinds)], ["part", "place", "n_ids", "doc_ids", "sizes", "strips"])
                place += 1

    order = [F.col("doc_id"), F.xxhash64("text")]
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(shuffle_parts(docs), *order).sortWithinPartitions(*order)
    # rows are large: look at the size of a row group after each
    placed.mapInArrow(rows, SCHEMA).write.option("parquet.block.size.row.check.min", 1).parquet(folder)


def _read(spark: SparkSession, folder: str, name: str, kind: str, value) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, and what
    `value` makes of the ids and the places where documents start in them."""
    files = spark.read.schema(SCHEMA).parquet(folder)

    def rows(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, place, _, doc_ids, sizes, coded = (batch.column(i)[row] for i in range(6))
                ids = np.concatenate([unpacked_ids(strip.as_py()) for strip in coded])
                sizes = sizes.values.to_numpy()
                starts = np.append(0, np.cumsum(sizes))
                same = [pa.array(np.full(len(sizes), x.as_py(), np.int32)) for x in (part, place)]
                yield pa.RecordBatch.from_arrays([*same, doc_ids.values, pa.array(starts[:-1]), pa.array(sizes), value(ids, starts)], ["part", "place", "doc_id", "within", "n_tokens", name])

    found = files.mapInArrow(rows, f"part int, place int, doc_id long, within long, n_tokens long, {name} {kind}")
    # one row for some millions of ids, then one for each part
    sizes = files.select("part", "place", "n_ids")
    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("of_parts"))
    rows_before = sizes.select("part", "place", earlier(Window.partitionBy("part").orderBy("place")).alias("of_rows"))
    starts = rows_before.join(parts, "part").select("part", "place", (F.col("of_parts") + F.col("of_rows")).alias("before"))
    return found.join(starts, ["part", "place"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", name)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of each document."""
    return _read(spark, folder, "ids", "array<int>", lambda ids, starts: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, and the CRC-32 of each document's ids as little-endian
    32-bit numbers."""

    def sums(ids, starts):
        ids, starts = ids.astype("<u4"), starts.tolist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())

    return _read(spark, folder, "ids_crc32", "long", sums)
