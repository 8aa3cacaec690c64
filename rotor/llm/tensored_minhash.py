"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct runs of `words` words. Two small collections of
band hashes are computed per document, and every pair of a left and a right one is
a table key: `bands` squared tables for the price of 2 * `bands` bands. With the
defaults (10 bands of 3 rows a side) two documents of similarity 0.8 meet in some
table with probability 0.998.

Equal sets are one class from the start, so copies cost one document. Documents
that meet are linked to the smallest and to the next of their bucket; copies inside
one task are linked there and only the smallest travels on, so a bucket receives one
row per task at most. Every link is confirmed on the full sets. Each class first
checks the partner it met most often.

That leaves buckets whose members stand in different groups. Edits of one original can
each be near it and not near each other, so members are first checked against the hub of
their bucket, the one that meets the most others. Buckets that still hold several groups
are put together by hub, so documents that meet in many buckets are compared once. A
hub's largest group is connected already: its members are compared with the others only.
Both sides are split into blocks, each pair of blocks is one matrix product, and a
product returns a row per document, not per pair.

Null texts and texts without words have an empty set and link with nothing, like
rows without an id. Rows that share an id are one node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rotor.llm.arrays import MULTIPLIERS, U64, groups, mixed, parted, row_slices, shuffle_parts, text_bytes, unpacked, word_hashes
from rotor.llm.components import components
from rotor.llm.vectors import key_groups

BLOCK = 512
BLOCK_SHINGLES = 1 << 21
MEMBER = {"key": U64, "doc": np.int64}
PAIR = {"a": np.int64, "b": np.int64, "n": np.int64}


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text's runs of `words` words, and where
    each text's set starts. Shorter texts have one run of all their words."""
    hashes, places = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(hashes) - words + 1), U64)
    for i in range(words):
        runs = mixed(runs * MULTIPLIERS[3] + hashes[i:i + len(runs)])
    sets, ends = [np.zeros(0, U64)], [0]
    for begin, end in zip(places[:-1].tolist(), places[1:].tolist()):
        if end - begin >= words:
            found = np.sort(runs[begin:end - words + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > begin:
            short = np.full(1, end - begin, U64)
            for i in range(begin, end):
                short = mixed(short * MULTIPLIERS[3] + hashes[i:i + 1])
            sets.append(short)
        else:
            sets.append(sets[0][:0])
        ends.append(ends[-1] + len(sets[-1]))
    return np.concatenate(sets), np.array(ends)


def _bands(values: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Two collections of band hashes for each non-empty set, side by side."""
    out = np.zeros((len(starts), 2 * bands), U64)
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=U64) * MULTIPLIERS[0])
    for at, seed in enumerate(seeds):
        least = np.minimum.reduceat(values * (seed | U64(1)) + mixed(seeds[at:at + 1])[0], starts)
        out[:, at // rows] = mixed(out[:, at // rows] * MULTIPLIERS[3] + least)
    return out


def _sketches(batches, words: int, bands: int, rows: int):
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for begin, end in row_slices(offsets):
            values, starts = shingle_sets(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin], words)
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            sketch = np.zeros((end - begin, 2 * bands), U64)
            marks = np.zeros((end - begin, 2), U64)
            if len(full):
                sketch[full] = _bands(values, starts[full], bands, rows)
                marks[full, 0] = np.add.reduceat(mixed(values + MULTIPLIERS[0]), starts[full])
                marks[full, 1] = np.bitwise_xor.reduceat(values * MULTIPLIERS[1], starts[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(begin, end - begin),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks.view(np.int64)[:, 0]),
                    pa.array(marks.view(np.int64)[:, 1]),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "bands"],
            )


def _meetings(keys: np.ndarray, docs: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Pairs of documents that share a key, with the number of keys: each with the
    smallest of its bucket and with the next in an order that differs by key. Also
    the places of the smallest of each bucket."""
    order = np.lexsort((docs, keys))
    heads = groups(keys[order])
    sizes = np.diff(np.append(heads, len(order)))
    many = np.repeat(sizes > 1, sizes)
    members, head = order[many], np.repeat(docs[order[heads]], sizes)[many]
    key, doc = keys[members], docs[members]
    turned = np.lexsort((mixed(doc.astype(U64) ^ key), key))
    next_key, next_doc = key[turned], doc[turned]
    same = next_key[1:] == next_key[:-1]
    a, b = np.append(doc, next_doc[1:][same]), np.append(head, next_doc[:-1][same])
    a, b = np.maximum(a, b), np.minimum(a, b)
    a, b = a[a > b], b[a > b]
    ranked = np.lexsort((b, a))
    a, b = a[ranked], b[ranked]
    first = groups(a, b)
    return {"a": a[first], "b": b[first], "n": np.diff(np.append(first, len(a)))}, order[heads]


def _pair_rows(pairs: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[n], pa.int64()) for n in PAIR], [*PAIR])


def _table_keys(column: pa.Array, bands: int) -> np.ndarray:
    """The keys of each document in all tables, document after document."""
    data, _ = text_bytes(column)
    sketch = np.frombuffer(data.tobytes(), U64).reshape(-1, 2 * bands)
    table = np.arange(bands * bands, dtype=U64).reshape(bands, bands)
    return mixed(sketch[:, :bands, None] * MULTIPLIERS[0] + sketch[:, None, bands:] * MULTIPLIERS[3] + table).ravel()


def _keys(batches, bands: int, parts: int):
    """Table keys by part; pairs that already meet here travel in the same rows."""
    for batch in batches:
        keys = _table_keys(batch.column(1), bands)
        docs = np.repeat(batch.column(0).to_numpy(), bands * bands)
        pairs, heads = _meetings(keys, docs)
        for columns, given in (({"key": keys[heads], "doc": docs[heads]}, MEMBER), (pairs, PAIR)):
            part = (columns["key"] if given is MEMBER else mixed(pairs["a"].astype(U64))) % U64(parts)
            rows = parted(part.astype(np.int64), parts, columns)
            empty = pa.array([b""] * rows.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), *(rows.column(n) if n in given else empty for n in (MEMBER | PAIR))], ["part", *MEMBER, *PAIR])


def _buckets(batches):
    got = unpacked(batches, MEMBER | PAIR)
    pairs, _ = _meetings(got["key"], got["doc"])
    yield _pair_rows({n: np.append(pairs[n], got[n]) for n in PAIR})


def _sets(batches, words: int):
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for begin, end in row_slices(offsets):
            values, starts = shingle_sets(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin], words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))],
                ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least `percent` per cent of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _leaving(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """The groups from which a pair leads to another group. Of a group's pairs with one
    document, one row is looked up."""
    of = lambda end: label.select(F.col("id").alias(end), F.col("component_id").alias(f"of_{end}"))
    named = pairs.groupBy("a").agg(F.collect_list("b").alias("b")).join(of("a"), "a", "left")
    named = named.select(F.coalesce("of_a", "a").alias("of_a"), F.explode("b").alias("b")).distinct()
    named = named.join(of("b"), "b", "left").select("of_a", F.coalesce("of_b", "b").alias("of_b")).where("of_a != of_b")
    return named.select(F.explode(F.array("of_a", "of_b")).alias("label")).distinct()


def _entries(batches, bands: int):
    for batch in batches:
        keys = _table_keys(batch.column(1), bands)
        row = pa.array(np.repeat(np.arange(batch.num_rows), bands * bands))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(batch[n].take(row) for n in ("doc_id", "size", "label"))], ["key", "doc_id", "size", "label"])


def _crowded(firsts: DataFrame, pairs: DataFrame, label: DataFrame, bands: int) -> DataFrame:
    """Members of the buckets that hold several groups: key, doc_id, size, the number of
    members n, and the bucket's hub. Of buckets with equal members one is given.

    The pairs of a bucket connect all its members, so each group in such a bucket
    has a pair that leads out of it, and other groups need no look."""
    named = firsts.join(label.select(F.col("id").alias("doc_id"), F.col("component_id").alias("label")), "doc_id", "left")
    named = named.select("doc_id", "bands", "size", F.coalesce("label", "doc_id").alias("label")).join(_leaving(pairs, label), "label", "left_semi")
    entries = named.select("doc_id", "bands", "size", "label").mapInArrow(lambda x: _entries(x, bands), "key long, doc_id long, size long, label long")
    marks = [F.sum(F.shiftright(F.xxhash64("doc_id", F.lit(i)), 32)).alias(f"mark_{i}") for i in (0, 1)]
    buckets = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), *marks, (F.min("label") != F.max("label")).alias("several"))
    buckets = buckets.where("n >= 2 and several").groupBy("n", "least", "mark_0", "mark_1").agg(F.min("key").alias("key"))
    members = entries.join(buckets.select("key", "n"), "key").select("key", "doc_id", "size", "n")
    # a document has an entry in each table at most
    members = members.withColumn("met", F.sum("n").over(Window.partitionBy("doc_id")))
    hubs = members.groupBy("key").agg(F.max(F.struct("met", "doc_id")).alias("most"))
    return members.join(hubs.select("key", F.col("most.doc_id").alias("hub")), "key").drop("met")


def _still_crowded(members: DataFrame, label: DataFrame) -> DataFrame:
    """By hub, the members of buckets that hold several groups though all were compared with
    the hub: hub, doc_id, size and label."""
    named = members.where("n > 2").join(label.select(F.col("id").alias("doc_id"), F.col("component_id").alias("label")), "doc_id", "left")
    named = named.withColumn("label", F.coalesce("label", "doc_id"))
    several = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    return named.join(several, "key", "left_semi").groupBy("hub", "doc_id").agg(F.min("size").alias("size"), F.min("label").alias("label"))


def _linked(batches, percent: int):
    """For each document of a pair of blocks, the smallest id it reaches over links there."""
    for group in key_groups(batches, ["hub", "low", "high"]):
        ids, lists = group["id"].to_numpy(), group["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        _, column, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = holders > 1  # others are in no intersection
        row, column = np.repeat(np.arange(len(ids)), sizes)[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)))
        for begin in range(0, int(common.sum()), 4096):
            at = slice(*np.searchsorted(column, [begin, begin + 4096]))
            held = np.zeros((len(ids), min(4096, int(common.sum()) - begin)), np.float32)
            held[row[at], column[at] - begin] = 1
            shared += held @ held.T
        a, b = np.nonzero(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        root = ids.copy()
        while True:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            if (least == root).all():
                break
            root = least
        some = root != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(root[some])], ["a", "b"])


def _in_blocks(members: DataFrame) -> DataFrame:
    """Each member once for each pair of blocks in which it is compared: hub, low, high, id.

    Blocks of a hub's largest group meet those of the others only. With few others, a
    document therefore stands in few rows, however large the group."""
    groups_of = members.groupBy("hub", "label").agg(F.struct(F.count("*").alias("n"), F.sum("size").alias("size"), "label").alias("of"))
    hubs = groups_of.groupBy("hub").agg(F.max("of").alias("main"), F.sum("of.n").alias("n"), F.sum("of.size").alias("size"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES)).cast("int")
    hubs = hubs.where("n > main.n").select(
        "hub", F.col("main.label").alias("main"), blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others"),
        blocks(F.col("main.n"), F.col("main.size")).alias("mains"))
    in_main, place = F.col("label") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(in_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).cast("int")
    partners = F.col("others") + F.when(in_main, 0).otherwise(F.col("mains"))
    placed = members.join(hubs, "hub").select("hub", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    return placed.select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("doc_id").alias("id"))


def _compared(members: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links that stand for all pairs of members of each hub that are near."""
    keys = ["hub", "low", "high"]
    placed = _in_blocks(members).join(sets, "id").repartition(parts, *keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(lambda x: _linked(x, percent), "a long, b long")


def _stored(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows, written to the checkpoint folder, and how many there are."""
    seen = Observation()
    return rows.observe(seen, F.count("*").alias("n")).checkpoint(), seen.get["n"]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 10, rows: int = 3) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id (the smallest id reachable
    over links, itself included) and kept, whether that is its own id."""
    parts = shuffle_parts(docs)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketches = slim.mapInArrow(
        lambda x: _sketches(x, words, bands, rows), "doc_id long, n_shingles long, mark_a long, mark_b long, bands binary").checkpoint()
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    marks = ["n_shingles", "mark_a", "mark_b"]
    classes = full.groupBy(*marks).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")).checkpoint()
    firsts = classes.select("first.doc_id", "first.bands", F.col("n_shingles").alias("size"))
    keyed = firsts.mapInArrow(lambda x: _keys(x, bands, parts), "part int, key binary, doc binary, a binary, b binary, n binary")
    met = keyed.repartitionById(parts, "part").mapInArrow(_buckets, "a long, b long, n long")
    pairs = met.groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = slim.join(wanted, "doc_id", "left_semi").mapInArrow(lambda x: _sets(x, words), "id long, shingles array<long>").checkpoint()
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    label = components(_confirmed(best, sets, percent))
    members, count = _stored(_crowded(firsts, pairs, label, bands))
    if count:
        known = lambda: label.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        to_hubs = members.where("doc_id != hub").groupBy(F.col("doc_id").alias("a")).agg(F.collect_set("hub").alias("b"))
        label = components(known().unionByName(_confirmed(to_hubs.select("a", F.explode("b").alias("b")), sets, percent)))
        members, count = _stored(_still_crowded(members, label))
        if count:
            label = components(known().unionByName(_compared(members, sets, percent, parts)))

    copies = classes.select(*marks, F.col("first.doc_id").alias("id")).join(label, "id", "left")
    copies = copies.select(*marks, F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.drop("bands").join(copies, marks, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
