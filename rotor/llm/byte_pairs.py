"""Byte-level BPE encoding and decoding by a two-tier lookup.

A text is split into pre-tokens by the vocabulary's pattern. A pre-token that is
itself in the vocabulary is found whole through a minimal perfect hash: one probe
gives its id, and comparing the stored bytes rules out strangers. All others are
merged from bytes: neighbours form a linked list, and a heap yields the pair of
lowest rank until no neighbouring pair is in the vocabulary.

Null texts encode to no ids. Empty tables give empty results.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rotor.llm.arrays import MULTIPLIERS, PIECE, U64, mixed, row_slices, span_hashes, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


DIRECT = U64(1) << U64(63)
# Bytes of text whose words, and bytes of words whose ids, are Python objects at a time.
SPLIT_AT_ONCE, MERGED_AT_ONCE = PIECE // 2, PIECE // 8


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    found = [np.zeros(0, U64)]
    for begin, end in row_slices(offsets, PIECE):
        edges = offsets[begin:end + 1] - offsets[begin]
        found.append(span_hashes(data[offsets[begin]:offsets[end]], edges[:-1], edges[1:]))
    return np.concatenate(found)


class Vocabulary:
    """The tokens of a rank file, by id and through a minimal perfect hash."""

    def __init__(self, ranks: bytes):
        entries = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        keys, ids = list(self.ranks), np.array(list(self.ranks.values()), np.int64)
        column = pa.array(keys, pa.binary())
        hashes = _hashes(column)
        self._place(hashes)
        order = np.argsort(self._slots(hashes))
        self.keys, self.ids = column.take(pa.array(order)), ids[order]
        self.joined = {
            (self.ranks[key[:at]] << 32) + self.ranks[key[at:]]: rank
            for key, rank in self.ranks.items() for at in range(1, len(key)) if key[:at] in self.ranks and key[at:] in self.ranks
        }
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.of_pair = np.array([self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        by_id = np.full(ids.max() + 1, -1)
        by_id[ids] = np.arange(len(ids))
        self.bytes, self.starts = text_bytes(column.take(pa.array(np.maximum(by_id, 0))))

    def _place(self, hashes: np.ndarray) -> None:
        """Give every group of keys, largest first, a seed that sends its keys to
        free slots; a group of one key names its slot."""
        self.size = len(hashes)
        self.seeds = np.zeros(self.size // 3 + 1, U64)
        group = (hashes % U64(len(self.seeds))).astype(np.int64)
        counts = np.bincount(group, minlength=len(self.seeds))
        members = np.split(hashes[np.argsort(group, kind="stable")], np.cumsum(counts)[:-1])
        free = np.ones(self.size, bool)
        for g in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())].tolist():
            seed = 0
            while True:
                seeds = np.arange(seed, seed + 16, dtype=U64)[:, None]
                tried = (mixed(members[g] ^ (seeds * MULTIPLIERS[0])) % U64(self.size)).astype(np.int64)
                fit = next((i for i, row in enumerate(free[tried].all(1)) if row and len(set(tried[i].tolist())) == len(tried[i])), None)
                if fit is not None:
                    free[tried[fit]] = False
                    self.seeds[g] = seed + fit
                    break
                seed += 16
        self.seeds[counts == 1] = DIRECT + np.flatnonzero(free).astype(U64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[(hashes % U64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds >= DIRECT, seeds - DIRECT, mixed(hashes ^ (seeds * MULTIPLIERS[0])) % U64(self.size)).astype(np.int64)

    def whole(self, words: pa.Array) -> np.ndarray:
        """The id of each word that is a token, -1 for all others."""
        slots = self._slots(_hashes(words))
        same = pc.equal(self.keys.take(pa.array(slots)), words.cast(pa.binary()))
        return np.where(same.to_numpy(zero_copy_only=False), self.ids[slots], -1)

    def merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that are not tokens, and the offset at which each word starts."""
        data, offsets = text_bytes(words)
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for begin, end in row_slices(offsets, MERGED_AT_ONCE):
            edges = offsets[begin:end + 1]
            found = self._merged(data[edges[0]:edges[-1]], edges - edges[0])
            ids.append(np.array([i for word in found for i in word], np.int64))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def _merged(self, data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        places = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        pairs = np.append(self.of_pair[data[:-1].astype(np.int64) * 256 + data[1:]], -1)[:len(data)]
        pairs[offsets[1:] - 1] = -1
        queue = np.where(pairs >= 0, (pairs << 32) + places, -1)
        ids, pairs, queue, edges = self.of_byte[data].tolist(), pairs.tolist(), queue.tolist(), offsets.tolist()
        return [self._merge(ids[a:b], pairs[a:b], [x for x in queue[a:b] if x >= 0]) for a, b in zip(edges, edges[1:])]

    def _merge(self, ids: list[int], pairs: list[int], heap: list[int]) -> list[int]:
        """Merge the neighbouring pair of lowest rank, leftmost first, as long as
        there is one. `pairs` holds the rank of each id joined with the next."""
        size, joined = len(ids), self.joined.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heapify(heap)
        while heap:
            first = heappop(heap)
            rank, left = first >> 32, first & 0xFFFFFFFF
            if pairs[left] != rank:
                continue  # a neighbour has been merged since
            right = after[left]
            ids[left], pairs[right] = rank, -1
            ids[right] = -1
            after[left] = until = after[right]
            pairs[left] = -1
            if until < size:
                before[until] = left
                pairs[left] = new = joined((rank << 32) + ids[until], -1)
                if new >= 0:
                    heappush(heap, (new << 32) + left)
            at = before[left]
            if at >= 0:
                pairs[at] = new = joined((ids[at] << 32) + rank, -1)
                if new >= 0:
                    heappush(heap, (new << 32) + at)
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str], pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset at which each text starts."""
        words: list[str] = []
        columns, counts, held = [], [0], 0
        find = pattern.findall
        for text in texts:
            before = len(words)
            words += find(text)
            counts.append(counts[-1] + len(words) - before)
            held += len(text)
            if held >= SPLIT_AT_ONCE:
                columns.append(pa.array(words, pa.string()))
                words, held = [], 0
        coded = pa.concat_arrays([*columns, pa.array(words, pa.string())]).dictionary_encode()
        known = self.whole(coded.dictionary)
        missed = np.flatnonzero(known < 0)
        merged, ends = self.merged(coded.dictionary.take(pa.array(missed)))
        sizes, starts = np.ones(len(known), np.int64), np.arange(len(known))
        sizes[missed], starts[missed] = np.diff(ends), ends[:-1] + len(known)
        pool = np.append(known, merged).astype(np.int32)
        index = coded.indices.to_numpy(zero_copy_only=False)
        sizes, starts = sizes[index], starts[index]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(starts - ends[:-1], sizes)
        places += np.arange(ends[-1])
        return pool[places], ends[counts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the offset at which each id's bytes start."""
        sizes = (self.starts[1:] - self.starts[:-1])[ids]
        ends = np.append(0, np.cumsum(sizes))
        return self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], sizes)], ends


@lru_cache(2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The ranks of a vocabulary: under a megabyte, whatever the data."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _encoder(ranks, pattern: str, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """Yields slices of the batches with the ids of their texts."""

    def run(batches):
        words, split = vocabulary(ranks.value), regex.compile(pattern)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            _, offsets = text_bytes(column)
            for begin, end in row_slices(offsets):
                rows = batch.slice(begin, end - begin)
                texts = ["" if t is None else t for t in column.slice(begin, end - begin).to_pylist()]
                yield (rows, words, *words.encode(texts, split))

    return run


def encoded(docs: DataFrame, ranks: bytes, text: str = "text", result: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All columns of `docs` and an array of the ids of `text`. A column of the
    result's name is replaced."""
    docs = docs.drop(result)
    schema = T.StructType([*docs.schema, T.StructField(result, T.ArrayType(T.IntegerType(), False))])
    encode = _encoder(docs.sparkSession.sparkContext.broadcast(ranks), pattern, text)

    def rows(batches):
        for part, _, ids, starts in encode(batches):
            column = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, result])

    return docs.mapInArrow(rows, schema)


def decoded(coded: DataFrame, ranks: bytes, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """All columns of `coded` and the bytes that the ids stand for; null ids give null."""
    coded = coded.drop(result)
    schema = T.StructType([*coded.schema, T.StructField(result, T.BinaryType())])
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches):
        words = vocabulary(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            out = [None if x.as_py() is None else words.decode(x.values.to_numpy(zero_copy_only=False))[0].tobytes() for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, result])

    return coded.mapInArrow(rows, schema)


def round_trip_digests(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per document, the number of ids, and SHA-256 of the ids (little-endian,
    32 bits each) and of the bytes that they decode to."""
    encode = _encoder(docs.sparkSession.sparkContext.broadcast(ranks), pattern, "text")

    def rows(batches):
        for part, words, ids, starts in encode(batches):
            short = ids.astype("<u4")
            text, places = words.decode(ids)
            spans = list(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array([hashlib.sha256(short[a:b]).hexdigest() for a, b in spans], pa.string()),
                    pa.array([hashlib.sha256(text[places[a]:places[b]]).hexdigest() for a, b in spans], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
