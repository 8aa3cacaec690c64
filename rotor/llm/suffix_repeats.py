"""Removal of long passages that repeat across or within documents.

A byte goes when some `length` bytes around it also start earlier: in a document
of smaller id, or in the same document further left. What is equal is judged on
the input, not on what is left, and never runs across documents.

Sorting the suffix of every byte would write a hundred times the input, so a
sparse suffix array is sorted, in two steps that keep the result exact:

1. In every window of `length` bytes the piece of lowest hash is its anchor. Equal
   windows have the same anchor, so windows can only repeat where anchors do. One
   entry stands for the run of windows around an anchor; entries with equal anchors
   meet in one part, and runs that are equal as a whole are settled there.
2. The first of each distinct run whose anchor stands in other runs too (mostly at
   the edges of repeated passages) sends its text. Splitters sampled by Spark
   range-partition these suffixes by their leading bytes, so that a boundary never
   separates equal ones; each bucket sorts the windows by multikey quicksort, word
   by word, and marks all but the earliest of equal windows.

Null and empty texts, and texts shorter than `length`, come back unchanged. Rows
that share an id and a text count as one document: neither removes the other.
Rows without an id come before all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotor.llm.arrays import (
    MULTIPLIERS, PIECE, U64, groups, mixed, part_of_id, part_of_id_column, parted, shuffle_parts, text_bytes, unpacked,
)

NO_ID = -(1 << 63)
WHERE = {"doc": np.int64, "sign": np.uint32, "start": np.int64, "size": np.uint32}
ENTRY = {"anchor": U64, "run": U64, "doc": np.int64, "sign": np.uint32, "start": np.int64, "span": np.uint8, "lead": np.uint8}
SEEN = {f"seen_{name}": kind for name, kind in WHERE.items()}
ENTRY_SCHEMA = "part int, " + ", ".join(f"{name} binary" for name in [*ENTRY, *SEEN])
MARKS = [*WHERE, "edge_doc", "edge_sign", "edge_start", "edge_span", "edge_lead"]
MARKS_SCHEMA = "part int, " + ", ".join(f"{name} binary" for name in MARKS)
SUFFIX_SCHEMA = "leading long, doc long, sign long, start long, span int, bytes binary"


def _grams(length: int) -> tuple[int, int]:
    """Bytes of an anchor, and of the larger pieces that two by two cover a window."""
    large = 1 << (length.bit_length() - 1)
    return max(1, large // 2), large


def _documents(batch: pa.RecordBatch, id_name: str, text_name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, ids and a checksum of each text, which tells apart rows of one id."""
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text_name)))
    ids = batch.column(batch.schema.get_field_index(id_name)).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    signs = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.uint32)
    return data, offsets, ids, signs


def runs_of_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts that share an anchor: first start, number of further
    starts, place of the anchor behind the first start, and hashes of the anchor
    and of all the run's bytes."""
    small, large = _grams(length)
    width = length - small + 1
    long = np.diff(offsets) >= length
    turns = np.zeros(len(data) + 1, np.int8)
    np.add.at(turns, offsets[:-1][long], 1)
    np.add.at(turns, offsets[1:][long] - length + 1, -1)
    opens = np.cumsum(turns[:-1], dtype=np.int8).astype(bool)
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin:begin + PIECE + length - 1]
        value = (piece.astype(U64) + U64(1)) * MULTIPLIERS[0]
        size, anchor_hash = 1, value
        while size < large:
            joined = value[:-size] * MULTIPLIERS[size % 3]
            joined += value[size:]
            joined ^= joined >> U64(29)
            value, size = joined, size * 2
            if size == small:
                anchor_hash = value
        key = anchor_hash * MULTIPLIERS[1]
        key &= U64(0xFFFFFFFF00000000)
        key |= np.arange(len(key), dtype=U64)
        reach = 1
        while reach * 2 <= width:
            key = np.minimum(key[:-reach], key[reach:])
            reach *= 2
        if reach < width:
            key = np.minimum(key[:reach - width], key[width - reach:])
        starts = np.flatnonzero(opens[begin:begin + len(key)])
        if not len(starts):
            continue
        anchors = (key[starts] & U64(0xFFFFFFFF)).astype(np.int64)
        first = groups(anchors)
        last = np.append(first[1:], len(starts)) - 1
        low, high, anchor = starts[first], starts[last], anchors[first]
        run = (high - low).astype(U64)
        for at in (low, low + length - large, high, high + length - large):
            run = mixed(run * MULTIPLIERS[3] + value[at])
        yield low + begin, high - low, anchor - low, mixed(anchor_hash[anchor]), run


def _ranges(doc: np.ndarray, sign: np.ndarray, start: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
    """Overlapping and touching ranges of a document joined into one."""
    order = np.lexsort((start, sign, doc))
    doc, sign, start, end = doc[order], sign[order], start[order], (start + size)[order]
    if not len(doc):
        return {"doc": doc, "sign": sign, "start": start, "size": end.astype(np.uint32)}
    new = np.zeros(len(doc), bool)
    new[groups(doc, sign)] = True
    # ends rise with starts within a document as far as a later range reaches beyond an earlier one
    base = np.cumsum(new) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + base)
    new[1:] |= start[1:] + base[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return {"doc": doc[first], "sign": sign[first], "start": start[first], "size": (reach[last] - base[last] - start[first]).astype(np.uint32)}


def _entries(batches, id_name: str, text_name: str, length: int, parts: int):
    """The runs of a batch by the part of their anchor. Of equal runs only the first
    goes on; that the others repeat is known already."""
    for batch in batches:
        data, offsets, ids, signs = _documents(batch, id_name, text_name)
        found = [np.concatenate(x) for x in zip(*runs_of_windows(data, offsets, length))]
        if not found:
            continue
        low, further, lead, anchor, run = found
        at = np.searchsorted(offsets, low, "right") - 1
        doc, sign, start = ids[at], signs[at], low - offsets[at]
        order = np.lexsort((start, sign, doc, run, anchor))
        doc, sign, start, further, lead, anchor, run = (x[order] for x in (doc, sign, start, further, lead, anchor, run))
        first = np.zeros(len(order), bool)
        first[groups(anchor, run)] = True
        later = ~first & groups_differ(first, doc, start)
        seen = _ranges(doc[later], sign[later], start[later], further[later] + length)
        rows = {"anchor": anchor[first], "run": run[first], "doc": doc[first], "sign": sign[first], "start": start[first],
                "span": further[first].astype(np.uint8), "lead": lead[first].astype(np.uint8)}
        # both kinds of columns lie in the same rows: pad each with the other's empty arrays
        yield from _both(parted((rows["anchor"] % U64(parts)).astype(np.int64), parts, rows), [*ENTRY], [*SEEN])
        seen = {f"seen_{name}": values for name, values in seen.items()}
        yield from _both(parted(part_of_id(seen["seen_doc"], parts), parts, seen), [*SEEN], [*ENTRY])


def groups_differ(first: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an entry stands elsewhere than the first entry of its group."""
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(first) else np.zeros(0, np.int64)
    return (doc != doc[head]) | (start != start[head])


def _both(batch: pa.RecordBatch, given: list[str], missing: list[str]) -> Iterator[pa.RecordBatch]:
    if batch.num_rows:
        empty = pa.array([b""] * batch.num_rows, pa.binary())
        columns = {"part": batch.column(0), **{n: batch.column(n) for n in given}, **{n: empty for n in missing}}
        names = ["part", *(given + missing if given[0] in ENTRY else missing + given)]
        yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)


def _settle(batches, length: int, parts: int):
    """Within a part: which whole runs repeat, and which runs share no more than their anchor."""
    got = unpacked(batches, ENTRY | SEEN)
    order = np.lexsort((got["start"], got["sign"], got["doc"], got["run"], got["anchor"]))
    anchor, run, doc, sign, start, span, lead = (got[name][order] for name in ENTRY)
    first = np.zeros(len(order), bool)
    first[groups(anchor, run)] = True
    later = ~first & groups_differ(first, doc, start)
    repeated = _ranges(
        np.append(doc[later], got["seen_doc"]), np.append(sign[later], got["seen_sign"]),
        np.append(start[later], got["seen_start"]), np.append(span[later].astype(np.int64) + length, got["seen_size"]),
    )
    heads = np.flatnonzero(first)
    sizes = np.diff(np.append(groups(anchor[heads]), len(heads)))
    edge = heads[np.repeat(sizes > 1, sizes)]
    yield from marks(parts, repeated, {"edge_doc": doc[edge], "edge_sign": sign[edge], "edge_start": start[edge], "edge_span": span[edge], "edge_lead": lead[edge]})


def marks(parts: int, repeated: dict[str, np.ndarray], edges: dict[str, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """What is known of documents, as rows for the parts that hold them."""
    edges = edges or {"edge_doc": np.zeros(0, np.int64), "edge_sign": np.zeros(0, np.uint32), "edge_start": np.zeros(0, np.int64), "edge_span": np.zeros(0, np.uint8), "edge_lead": np.zeros(0, np.uint8)}
    for columns, key in ((repeated, "doc"), (edges, "edge_doc")):
        batch = parted(part_of_id(columns[key], parts), parts, columns)
        if batch.num_rows:
            empty = pa.array([b""] * batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(batch.column(n) if n in columns else empty for n in MARKS)], ["part", *MARKS])


class _Lookup:
    """Sorted ranges of a part's documents."""

    def __init__(self, doc, sign, start, *rest):
        order = np.lexsort((start, sign, doc))
        self.doc, self.sign, self.start, *self.rest = (x[order] for x in (doc, sign, start, *rest))

    def of(self, doc: int, sign: int) -> slice:
        low, high = np.searchsorted(self.doc, doc), np.searchsorted(self.doc, doc, "right")
        signs = self.sign[low:high]
        return slice(low + np.searchsorted(signs, sign), low + np.searchsorted(signs, sign, "right"))


def _with_marks(docs: DataFrame, marked: DataFrame, id_name: str, parts: int, rows, schema) -> DataFrame:
    """Run `rows` over each part's documents, which follow the part's marks."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.coalesce(F.col(f"`{id_name}`").cast("long"), F.lit(NO_ID))
    mine = docs.select(part_of_id_column(key, parts).alias("part"), whole.alias("document"))
    both = marked.unionByName(mine, allowMissingColumns=True)
    placed = both.repartitionById(parts, "part").sortWithinPartitions(F.col("document").isNotNull())
    return placed.mapInArrow(rows, schema)


def _split(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.StructArray]:
    documents = batch.column(batch.schema.get_field_index("document"))
    is_mark = documents.is_null()
    return batch.filter(is_mark), documents.filter(pc.invert(is_mark))


def _suffixes(batches, id_name: str, text_name: str, length: int):
    """The text of each run that the marks ask for."""
    waiting, known = [], None
    for batch in batches:
        asked, documents = _split(batch)
        waiting.append(asked)
        if not len(documents):
            continue
        if known is None:
            got = unpacked(iter(waiting), {"edge_doc": np.int64, "edge_sign": np.uint32, "edge_start": np.int64, "edge_span": np.uint8, "edge_lead": np.uint8})
            known = _Lookup(*got.values())
        data, offsets, ids, signs = _documents(pa.RecordBatch.from_struct_array(documents), id_name, text_name)
        out: list[tuple] = []
        for row in np.flatnonzero(np.isin(ids, known.doc)).tolist():
            mine = known.of(ids[row], signs[row])
            text = data[offsets[row]:offsets[row + 1]].tobytes()
            for start, span, lead in zip(known.start[mine].tolist(), known.rest[0][mine].tolist(), known.rest[1][mine].tolist()):
                leading = int.from_bytes(text[start + lead:start + lead + 8].ljust(8, b"\0"), "big", signed=True)
                out.append((leading, int(ids[row]), int(signs[row]), start, span, text[start:start + span + length]))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], ["leading", "doc", "sign", "start", "span", "bytes"])


def multikey_sorted(words_at, count: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings word by word; only strings that tie so far are compared on.
    Returns their order and, for each place, the first place of equal strings."""
    order, head = np.arange(count), np.zeros(count, np.int64)
    active = np.arange(count)
    for level in range(depth):
        word = words_at(order[active], level)
        ranked = np.lexsort((word, head[active]))
        order[active], word, heads = order[active][ranked], word[ranked], head[active]
        new = groups(heads, word)
        sizes = np.diff(np.append(new, len(active)))
        head[active] = np.repeat(active[new], sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            break
    return order, head


def _sort_bucket(doc, sign, start, span, data, offsets, length: int) -> dict[str, np.ndarray]:
    """The windows of a bucket that an earlier one equals."""
    row = np.repeat(np.arange(len(doc)), span + 1)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(span + 1) - span - 1, span + 1)
    at, where = offsets[row] + shift, start[row] + shift
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray((len(data) + 1,), ">u8", padded.tobytes(), strides=(1,))
    steps = [*range(0, length - 8, 8), max(0, length - 8)]
    mask = U64((1 << 64) - 1) if length >= 8 else U64(((1 << (8 * length)) - 1) << (64 - 8 * length))
    order, head = multikey_sorted(lambda rows, level: words[at[rows] + steps[level]].astype(U64) & mask, len(at), len(steps))
    # within equal windows, by document and start
    ranked = np.lexsort((where[order], sign[row[order]], doc[row[order]], head))
    order = order[ranked]
    first = np.zeros(len(order), bool)
    first[groups(head)] = True
    later = order[~first & groups_differ(first, doc[row[order]], where[order])]
    return _ranges(doc[row[later]], sign[row[later]], where[later], np.full(len(later), length))


def _buckets(batches, length: int, parts: int):
    """Sort the suffixes of a range a few leading words at a time."""

    def finish(rows: pa.Table):
        if not rows.num_rows:
            return
        data, offsets = text_bytes(rows["bytes"])
        doc, sign, start, span = (rows[n].to_numpy() for n in ("doc", "sign", "start", "span"))
        yield from marks(parts, _sort_bucket(doc, sign.astype(np.uint32), start, span.astype(np.int64), data, offsets, length))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.num_rows for b in held) > 20_000:
            rows = pa.Table.from_batches(held)
            leading = rows["leading"].to_numpy()
            whole = int(np.searchsorted(leading, leading[-1]))
            yield from finish(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        held.append(batch)
    if held:
        yield from finish(pa.Table.from_batches(held))


def without_repeats(docs: DataFrame, length: int = 100, id_name: str = "doc_id", text_name: str = "text") -> DataFrame:
    """All columns of `docs`, and `kept_bytes` (what is left of the text, in UTF-8
    unless a cut falls inside a character), `n_bytes`, `n_removed` and `n_spans`
    (removed runs). Columns of these names are replaced."""
    if length < 4 or length > 200:
        raise ValueError("length must be from 4 to 200 bytes")
    parts = shuffle_parts(docs)
    added = T.StructType().add("kept_bytes", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    docs = docs.drop(*added.names)
    slim = docs.select(F.col(f"`{id_name}`").cast("long").alias(id_name), F.col(f"`{text_name}`"))

    entries = slim.mapInArrow(lambda x: _entries(x, id_name, text_name, length, parts), ENTRY_SCHEMA)
    settled = entries.repartitionById(parts, "part").mapInArrow(lambda x: _settle(x, length, parts), MARKS_SCHEMA)
    settled = settled.checkpoint()
    suffixes = _with_marks(slim, settled.where(F.length("edge_doc") > 0), id_name, parts, lambda x: _suffixes(x, id_name, text_name, length), SUFFIX_SCHEMA)
    ranged = suffixes.repartitionByRange(parts, "leading").sortWithinPartitions("leading")
    compared = ranged.mapInArrow(lambda x: _buckets(x, length, parts), MARKS_SCHEMA)
    repeated = settled.where(F.length("doc") > 0).unionByName(compared).select("part", *WHERE)

    def rows(batches):
        waiting, known = [], None
        for batch in batches:
            ranges, documents = _split(batch)
            waiting.append(ranges)
            if not len(documents):
                continue
            if known is None:
                got = unpacked(iter(waiting), WHERE)
                known = _Lookup(*_ranges(*(got[n] for n in ("doc", "sign", "start")), got["size"].astype(np.int64)).values())
            plain = pa.RecordBatch.from_struct_array(documents)
            column = plain.column(plain.schema.get_field_index(id_name)).cast(pa.int64())
            data, offsets, ids, signs = _documents(
                pa.RecordBatch.from_arrays([column, plain.column(plain.schema.get_field_index(text_name))], [id_name, text_name]), id_name, text_name)
            keep, spans = np.ones(len(data), bool), np.zeros(len(ids), np.int64)
            for row in np.flatnonzero(np.isin(ids, known.doc)).tolist():
                mine = known.of(ids[row], signs[row])
                spans[row] = mine.stop - mine.start
                for start, size in zip(known.start[mine].tolist(), known.rest[0][mine].tolist()):
                    keep[offsets[row] + start:offsets[row] + start + size] = False
            left = np.append(0, np.cumsum(keep))[offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[keep])])
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [*plain.columns, kept.cast(pa.binary()), pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(spans)],
                [*plain.schema.names, *added.names])

    return _with_marks(docs, repeated, id_name, parts, rows, T.StructType([*docs.schema, *added]))
