"""Perplexity under an interpolated modified Kneser-Ney model of word pairs.

Spark counts all pairs of neighbouring words of the training texts. Each part of the
counts is stored in the shared work folder as arrays sorted by 64-bit hashes. Workers
map these files into memory, so they hold none of the model themselves and read what
they look up. Where the folder can't be mapped, a worker copies a part to an unlinked
file of its own.

Words are runs of bytes other than white space, A-Z in lower case, and every text ends
with an end token. Null and empty texts are that token alone.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rotor.llm.arrays import MULTIPLIERS, U64, groups, mixed, parted, row_slices, shuffle_parts, text_bytes, unpacked, word_hashes
from rotor.session import work_root

BEGIN, END = U64(1), U64(2)
PAIRS = {"before": U64, "word": U64, "n": np.uint32}
WORDS = {"word": U64, "kinds": np.uint32, "n": np.uint64}
MANY = 255  # counts from here on stand in a list of their own
STATS = ["pair_1", "pair_2", "pair_3", "pair_4", "word_1", "word_2", "word_3", "word_4", "more", "pairs", "words", "tokens"]


def token_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor and hash, text after text, and where each text starts."""
    hashes, places = word_hashes(data, offsets)
    starts = places + np.arange(len(places))
    words = np.full(starts[-1], END, U64)
    is_word = np.ones(starts[-1], bool)
    is_word[starts[1:] - 1] = False
    words[is_word] = hashes
    before = np.append(BEGIN, words[:-1]) if len(words) else words
    before[starts[:-1]] = BEGIN
    return before, words, starts


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * MULTIPLIERS[0] + word)


def _summed(keys: list[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the last one given counting first, and the sums of their values."""
    order = np.lexsort(keys)
    first = groups(*(k[order] for k in keys))
    sums = [np.add.reduceat(v[order].astype(np.uint64), first) if len(first) else v.astype(np.uint64) for v in values]
    return (*(k[order][first] for k in keys), *sums)


def _local(root: str) -> str | None:
    """The path of a folder on a mounted file system."""
    return re.sub("^file:/+", "/", root) if re.match("file:|/", root) else None


def _store(root: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all, so a repeated task does no harm."""
    files, folder = (fs.LocalFileSystem(), _local(root)) if _local(root) else fs.FileSystem.from_uri(root)
    files.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    files.move(draft, f"{folder}/{name}")


def _mapped(root: str, name: str, kind: type) -> np.ndarray:
    if _local(root):
        path = f"{_local(root)}/{name}"
        return np.asarray(np.memmap(path, kind, "r")) if os.path.getsize(path) else np.zeros(0, kind)
    files, folder = fs.FileSystem.from_uri(root)
    with files.open_input_stream(f"{folder}/{name}") as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.asarray(np.memmap(copy, kind, "r")) if copy.tell() else np.zeros(0, kind)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _counted(batches, parts: int):
    """Pairs of a batch with their counts, by the part of the first word."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        before, word, _ = token_pairs(data, offsets)
        word, before, n = _summed([word, before], np.ones(len(word), np.uint32))
        yield parted((before % U64(parts)).astype(np.int64), parts, {"before": before, "word": word, "n": n.astype(np.uint32)})


def _store_pairs(batches, root: str, parts: int):
    """Store a part's pairs and contexts; hand on its words and counts of counts."""
    got = unpacked(batches, PAIRS)
    if not len(got["n"]):
        return
    part = int(got["before"][0] % U64(parts))
    word, before, n = _summed([got["word"], got["before"]], got["n"])
    del got
    first = groups(before)
    total = np.add.reduceat(n, first)
    kinds = [np.add.reduceat((n == k if k < 3 else n >= k).astype(np.uint32), first) for k in (1, 2, 3)]
    keys = _pair_keys(before, word)
    order = np.argsort(keys)
    often = np.flatnonzero(n[order] >= MANY)
    arrays = {
        "pair": keys[order], "times": np.minimum(n[order], MANY).astype(np.uint8), "often": keys[order][often], "often_n": n[order][often],
        "context": before[first], "total": total, **{f"kinds_{k + 1}": kinds[k].astype(np.uint32) for k in range(3)},
    }
    for name, values in arrays.items():
        _store(root, f"{name}-{part}", values)
    stats = np.array([*_counts_of_counts(n), len(n)], np.int64)
    word, each, n = _summed([word], np.ones(len(word), np.uint32), n)
    rows = parted((word % U64(parts)).astype(np.int64), parts, {"word": word, "kinds": each.astype(np.uint32), "n": n})
    notes = pa.array([stats.tobytes()] + [b""] * (rows.num_rows - 1), pa.binary())
    yield pa.RecordBatch.from_arrays([*rows.columns, notes], [*rows.schema.names, "stats"])


def _store_words(batches, root: str, parts: int):
    rows = list(batches)
    got = unpacked(iter(rows), WORDS)
    stats = unpacked(iter(rows), {"stats": np.int64})["stats"].reshape(-1, 5).sum(0)
    if not len(got["n"]):
        return
    part = int(got["word"][0] % U64(parts))
    word, kinds, n = _summed([got["word"]], got["kinds"], got["n"])
    for name, values in {"word": word, "kinds": kinds.astype(np.uint32), "n": n}.items():
        _store(root, f"{name}-{part}", values)
    found = [*stats[:4].tolist(), *_counts_of_counts(kinds), int((kinds > 2).sum()), int(stats[4]), len(word), int(n.sum())]
    yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in [part, *found]], ["part", *STATS])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more."""
    if not (n1 and n2):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
    return np.array([0, *(min(max(d, 0.01), k - 0.01) for d, k in zip(found, (1, 2, 3)))])


@dataclass
class PairModel:
    """Where the arrays lie, which parts there are, and the sums over all of them."""

    root: str
    parts: int
    stored: dict[str, list[int]]
    stats: dict[str, int]

    def open(self) -> None:
        kinds = {"pair": U64, "times": np.uint8, "often": U64, "often_n": np.uint64, "context": U64, "total": np.uint64,
                 "kinds_1": np.uint32, "kinds_2": np.uint32, "kinds_3": np.uint32, "word": U64, "kinds": np.uint32, "n": np.uint64}
        self.arrays = {(name, part): _mapped(self.root, f"{name}-{part}", kind)
                       for name, kind in kinds.items() for part in self.stored["words" if name in WORDS else "pairs"]}
        self.pair_discounts = discounts(*(self.stats[f"pair_{k}"] for k in range(1, 5)))
        self.word_discounts = discounts(*(self.stats[f"word_{k}"] for k in range(1, 5)))
        self.parts_of = {name: set(parts) for name, parts in self.stored.items()}

    def _found(self, keys: np.ndarray, part: np.ndarray, index: str, values: list[str], of: str) -> list[np.ndarray]:
        """The values stored for each key, 0 where there is none."""
        out = [np.zeros(len(keys), np.float64) for _ in values]
        order = np.lexsort((keys, part))
        first = groups(part[order])
        for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
            rows, p = order[begin:end], int(part[order[begin]])
            if p not in self.parts_of[of] or not len(known := self.arrays[index, p]):
                continue
            at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
            hit = known[at] == keys[rows]
            for values_out, name in zip(out, values):
                values_out[rows[hit]] = self.arrays[name, p][at[hit]]
        return out

    def log_probabilities(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after its predecessor, and its training count."""
        parts, s = U64(self.parts), self.stats
        words, of_word = np.unique(word, return_inverse=True)
        kinds, count = self._found(words, (words % parts).astype(np.int64), "word", ["kinds", "n"], "words")
        d = self.word_discounts
        spare = d[1] * s["word_1"] + d[2] * s["word_2"] + d[3] * s["more"]
        all_pairs = max(s["pairs"], 1)
        alone = (np.maximum(kinds - d[np.minimum(kinds, 3).astype(int)], 0) + (spare if s["pairs"] else 1) / (s["words"] + 1)) / all_pairs
        contexts, of_context = np.unique(before, return_inverse=True)
        total, *k = self._found(contexts, (contexts % parts).astype(np.int64), "context", ["total", "kinds_1", "kinds_2", "kinds_3"], "pairs")
        d = self.pair_discounts
        seen = np.maximum(total, 1)
        back_off = np.where(total > 0, (d[1] * k[0] + d[2] * k[1] + d[3] * k[2]) / seen, 1.0)
        keys, first, of_pair = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
        part = (before[first] % parts).astype(np.int64)
        (times,) = self._found(keys, part, "pair", ["times"], "pairs")
        often = np.flatnonzero(times == MANY)
        (times[often],) = self._found(keys[often], part[often], "often", ["often_n"], "pairs")
        times = times[of_pair]
        p = np.maximum(times - d[np.minimum(times, 3).astype(int)], 0) / seen[of_context] + back_off[of_context] * alone[of_word]
        return np.log10(p), count[of_word]


def train(docs: DataFrame) -> PairModel:
    """Count the texts of `docs` and store the model in the shared work folder, where it stays."""
    root, parts = f"{work_root(docs.sparkSession)}/word-pairs-{uuid.uuid4().hex}", shuffle_parts(docs)
    columns = lambda kinds: "part int, " + ", ".join(f"{name} binary" for name in kinds)
    pairs = docs.select("text").mapInArrow(lambda x: _counted(x, parts), columns(PAIRS)).repartitionById(parts, "part")
    words = pairs.mapInArrow(lambda x: _store_pairs(x, root, parts), columns([*WORDS, "stats"])).repartitionById(parts, "part")
    rows = words.mapInArrow(lambda x: _store_words(x, root, parts), "part long, " + ", ".join(f"{s} long" for s in STATS)).collect()  # one row a part
    files, folder = (fs.LocalFileSystem(), _local(root)) if _local(root) else fs.FileSystem.from_uri(root)
    names = [f.base_name for f in files.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    stored = {of: [int(n.partition("-")[2]) for n in names if n.startswith(f"{index}-")] for of, index in (("pairs", "pair"), ("words", "word"))}
    return PairModel(root, parts, stored, {s: sum(r[s] for r in rows) for s in STATS})


def scored(docs: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """All columns of `docs`, and n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability by smoothed counts of single words) and
    score (by the model). Perplexity is 10 ** (-score / n_tokens)."""
    added = T.StructType().add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")
    docs = docs.drop(*added.names)

    def rows(batches):
        model.open()
        n, kinds = model.stats["tokens"], model.stats["words"]
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
            for begin, end in row_slices(offsets):
                before, word, starts = token_pairs(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
                score, count = model.log_probabilities(before, word)
                base = np.log10((count + 0.1) / (n + 0.1 * (kinds + 1)))
                part, tokens = batch.slice(begin, end - begin), np.diff(starts)
                known, base, score = (np.add.reduceat(x, starts[:-1]) for x in ((count > 0).astype(np.int64), base, score))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (tokens, known, np.full(len(tokens), n), base, score))], [*part.schema.names, *added.names])

    return docs.mapInArrow(rows, T.StructType([*docs.schema, *added]))
