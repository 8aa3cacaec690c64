"""Near-duplicate vectors through balanced binary codes.

Iterative quantisation learns, on a sample of at most about `sample` vectors, the
rotation of their principal axes at which signs lose least. Substrings of the codes
are the keys of multi-index Hamming tables: vectors at the limit differ in few bits,
so they agree on some whole substring. Longer keys keep buckets small as tables grow,
and their number follows so that `recall` of the pairs at the very limit still meet.
Original vectors then decide, by cosine in double precision.

Equal vectors are one class from the start. Buckets are split into blocks, each pair
of blocks is one matrix product, and a product returns a row per vector, not per pair:
how many others it is linked to and the smallest one it reaches there. A pair counts
in the first table where it meets.

Vectors that are null, zero or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotor.llm.arrays import drawn
from rotor.llm.components import components
from rotor.llm.vectors import key_groups, matrix, usable_vectors

BLOCK = 1024


def learned_rotation(rows: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """Columns that send unit vectors to `bits` numbers whose signs are the code."""
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = axes[:, ::-1][:, :bits]
    flat = rows @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def table_keys(rows: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """One key per table: substrings of `bits` signs, code after code."""
    signs = np.hstack([rows @ r >= 0 for r in rotations]).astype(np.int64)
    per_code = rotations[0].shape[1] // bits
    weights = 1 << np.arange(bits, dtype=np.int64)
    starts = [code * rotations[0].shape[1] + at * bits for code in range(len(rotations)) for at in range(per_code)][:tables]
    return np.stack([signs[:, s:s + bits] @ weights for s in starts], 1)


def _linked(batches, size: int, limit: float):
    """For each vector of a pair of blocks, the copies it links to and its smallest reachable id."""
    for group in key_groups(batches, ["table", "key", "low", "high"]):
        if group.num_rows < 2:
            continue
        rows = matrix(group["embedding"], size)
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        ids, copies, block = (group[n].to_numpy() for n in ("vec_id", "copies", "block"))
        table, low, high = (group[n][0].as_py() for n in ("table", "low", "high"))
        near = rows @ rows.T >= limit
        np.fill_diagonal(near, False)
        if low != high:  # pairs within a block belong to the product of that block alone
            near &= block[:, None] != block[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        keys = matrix(group["keys"], len(group["keys"][0]))
        counted = (keys[a, :table] != keys[b, :table]).all(1)
        links = np.bincount(a[counted], weights=copies[b[counted]], minlength=len(ids)).astype(np.int64)
        root = ids.copy()
        while True:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            if (least == root).all():
                break
            root = least
        some = near.any(1)
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, root)], ["vec_id", "links", "root"])


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.97, sample: int = 20_000) -> DataFrame:
    """Per row: vec_id, n_links (other vectors of at least this cosine), component_id
    (the smallest id reachable over links, itself included) and kept, whether that is
    its own id."""
    rows, size = usable_vectors(vectors)
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    count = classes.count()
    chosen = classes.where(drawn("vec_id", sample / max(sample, count))).select("embedding").toArrow()["embedding"]
    chosen = matrix(chosen, size) if len(chosen) else np.ones((1, size))
    chosen = chosen / np.linalg.norm(chosen, axis=1, keepdims=True)

    same_bit = 1 - math.acos(cosine) / math.pi
    bits = min(size, max(1, count.bit_length() - 3), 60)
    tables = math.ceil(math.log(1 - recall) / math.log(1 - same_bit**bits))
    rotations = [learned_rotation(chosen, size, seed) for seed in range(math.ceil(tables / (size // bits)))]

    def coded(batches):
        for batch in batches:
            keys = table_keys(matrix(batch["embedding"], size), rotations, bits, tables)
            offsets = pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["vec_id", "keys"])

    codes = classes.select("vec_id", "embedding").mapInArrow(coded, "vec_id long, keys array<long>").checkpoint()
    entries = codes.select("vec_id", F.posexplode("keys").alias("table", "key"))
    shared = entries.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = entries.join(shared, ["table", "key"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    keys = ["table", "key", "low", "high"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = members.join(classes.join(codes, "vec_id"), "vec_id").repartition(parts, *keys).sortWithinPartitions(*keys)
    found = placed.mapInArrow(lambda x: _linked(x, size, cosine), "vec_id long, links long, root long").checkpoint()

    label = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_class = classes.join(links, "vec_id", "left").join(label, F.col("vec_id") == F.col("id"), "left")
    of_class = of_class.select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    linked = rows.join(of_class, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return alone.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
