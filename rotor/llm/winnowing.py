"""Passages of benchmark items in training texts, found by winnowing.

Of every `SPAN` consecutive words, a text keeps one fingerprint: the smallest hash among
the span's runs of `RUN` words. Two texts that share a span of that length therefore
always share a fingerprint, and neighbouring spans mostly keep the same one. Fingerprints
of documents are joined with those of the items, and each hit is extended from the run to
the whole spans around it, which must agree word by word (as 64-bit hashes).

An item of fewer words is one span by itself, and documents are read once more for each
such length. Only documents' fingerprints that a bitmap of fixed size may know travel to
the join. Work after the scan is done once for each distinct set of spans that documents
hold, so a passage that many documents and many items share is not multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotor.llm.arrays import MULTIPLIERS, U64, mixed, row_slices, text_bytes, word_hashes

SPAN = 10
RUN = 5
KNOWN_BITS = 1 << 26  # 8 MB, whatever the number of items
BUCKET = 1 << 15  # bits of one bitmap that Spark builds

# Words are runs of digits, letters and bytes above ASCII.
IN_WORD = bytes(b > 0x7F or chr(b).isalnum() for b in range(256))


def _joined(words: np.ndarray, count: int, length: int) -> np.ndarray:
    """A hash of each run of `length` words, for the first `count` starts."""
    value = np.full(count, length, U64)
    for at in range(length):
        value *= MULTIPLIERS[3]
        value += words[at:at + count]
    return mixed(value)


def fingerprints(words: np.ndarray, firsts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where spans of whole texts start, and the fingerprint of each."""
    count = len(words) - span + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    run = min(RUN, span)
    runs = _joined(words, len(words) - run + 1, run)
    least = runs[:count].copy()
    for at in range(1, span - run + 1):
        np.minimum(least, runs[at:at + count], out=least)
    whole = np.ones(len(words), bool)
    for back in range(1, span):  # spans that would run into the next text
        ends = firsts[1:] - back
        whole[ends[ends >= 0]] = False
    starts = np.flatnonzero(whole[:count])
    return starts, least[starts] + U64(span)


def _span_hashes(words: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    value = np.full(len(starts), span, U64)
    for at in range(span):
        value = mixed(value * MULTIPLIERS[0] + words[starts + at])
    return value


def item_spans(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """item_id (as text), span, print and words of every span of the items, each once."""

    def rows(batches):
        for batch in batches:
            words, firsts = word_hashes(*text_bytes(batch.column(1)), IN_WORD)
            sizes = np.diff(firsts)
            for span in np.unique(np.minimum(sizes, SPAN))[::-1].tolist():
                if not span:
                    continue
                starts, prints = fingerprints(words, firsts, span)
                item = np.searchsorted(firsts, starts, "right") - 1
                mine = np.minimum(sizes[item], SPAN) == span
                starts, prints, item = starts[mine], prints[mine], item[mine]
                columns = [batch.column(0).take(pa.array(item)), pa.array(np.full(len(item), span, np.int32))]
                columns += [pa.array(x.view(np.int64)) for x in (prints, _span_hashes(words, starts, span))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "span", "print", "words"])

    chosen = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(rows, "item_id string, span int, print long, words long").distinct()


def known_prints(spans: DataFrame) -> bytes:
    """A bitmap in which the bit of every fingerprint is set."""
    bit = F.pmod("print", F.lit(KNOWN_BITS))
    buckets = spans.groupBy(F.floor(bit / BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(bit % BUCKET).alias("bits"))
    known = bytearray(KNOWN_BITS // 8)
    for bucket, bits in buckets.toLocalIterator():
        known[bucket * BUCKET // 8:(bucket + 1) * BUCKET // 8] = bits
    return bytes(known)


def _scanned(docs: DataFrame, spans: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: doc_id, n_words and the spans whose fingerprints the items may hold."""
    lengths = sorted(r.span for r in spans.select("span").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(known_prints(spans))
    kind = pa.struct([("at", pa.int64()), ("span", pa.int32()), ("print", pa.int64()), ("words", pa.int64())])

    def rows(batches):
        known = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for begin, end in row_slices(offsets):
                mine = offsets[begin:end + 1]
                words, firsts = word_hashes(data[mine[0]:mine[-1]], mine - mine[0], IN_WORD)
                found = []
                for span in lengths:
                    starts, prints = fingerprints(words, firsts, span)
                    bit = (prints % U64(KNOWN_BITS)).astype(np.int64)
                    seen = (known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    starts, prints = starts[seen], prints[seen]
                    found.append((starts, np.full(len(starts), span, np.int32), prints.view(np.int64), _span_hashes(words, starts, span).view(np.int64)))
                at, *rest = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, k) for k in (np.int64, np.int32, np.int64, np.int64))
                order = np.argsort(at, kind="stable")
                at, rest = at[order], [x[order] for x in rest]
                before = np.searchsorted(at, firsts)
                at = at - np.repeat(firsts[:-1], np.diff(before))
                hits = pa.StructArray.from_arrays([pa.array(at), *map(pa.array, rest)], fields=list(kind))
                hits = pa.ListArray.from_arrays(pa.array(before, pa.int32()), hits)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(np.diff(firsts)), hits], ["doc_id", "n_words", "hits"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_words long, hits array<struct<at long, span int, print long, words long>>"
    return chosen.mapInArrow(rows, schema)


def shared_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The passages of documents that stand in items, and the items they stand in.

    The first table has a row per document: doc_id, n_words, passages (array of the first
    word's position and the one behind the last word, longest possible, in order; null if
    none) and item_set. The second has item_set and items, the sorted ids as text.

    Null and empty texts have no words. Rows that share an id, or have none, are judged one
    by one. Items without an id count for passages but are not listed. Other columns are
    left aside."""
    spans = item_spans(items, item_id, item_text).checkpoint()
    rows = _scanned(docs, spans, doc_id, text).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # rows of one fingerprint that agree on the whole span
    hits = rows.where(F.size("hits") > 0).select("row", F.inline("hits"))
    hits = hits.join(spans.select("print", "span", "words").distinct(), ["print", "span", "words"], "left_semi")

    order = Window.partitionBy("row").orderBy("at", "span")
    reached = F.max(F.col("at") + F.col("span")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = hits.withColumn("new", F.when(F.col("at") <= reached, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    runs = runs.groupBy("row", "run").agg(
        F.min("at").alias("first"), F.max(F.col("at") + F.col("span")).alias("end"), F.collect_set("words").alias("words"))
    held = runs.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("passages"), F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    held = held.withColumn("words", F.sort_array("words")).withColumn("item_set", F.md5(F.array_join("words", ","))).checkpoint()

    sets = held.groupBy("item_set").agg(F.first("words").alias("words")).select("item_set", F.explode("words").alias("words"))
    sets = sets.join(spans.select("words", "item_id"), "words").groupBy("item_set").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return rows.drop("hits").join(held.drop("words"), "row", "left").drop("row"), sets
