"""Nearest neighbours by inner product through cross-polytope hashing.

Signs and fast Hadamard transforms turn all vectors at random; a vector's hash is the
signed axis that it then lies closest to. Each table has a turn of its own. A query
looks into the buckets of the axes nearest to it, `probes` in each table, and what it
finds there is ranked exactly, in double precision.

Among vectors of about equal length the largest inner products are the smallest angles.
So candidates are split into bands of length, each with tables of its own, and a query
searches all bands. Bands that fit into one block are pooled and compared with every
query, and so are all candidates with a query that finds fewer than k. Equal vectors are searched
once; their ids, of which no more than k + 1 can matter, are put back afterwards.
Buckets are split into blocks of bounded size, each a matrix product.

Defaults find over 90 of 100 neighbours even among 64-dimensional vectors without any
clusters, of which each query then looks at a large share. Vectors that are null, zero or hold null or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotor.llm.vectors import key_groups, matrix, usable_vectors

BLOCK = 4096
BAND = 1.1  # the longest vector of a band over the shortest


def turned(rows: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, alike for all vectors."""
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    out = np.zeros((len(rows), width))
    out[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out *= sign
        step = 1
        while step < width:
            pairs = out.reshape(len(rows), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The nearest `count` signed axes of each row, 2 * axis + (0 or 1)."""
    both = np.stack([rows, -rows], 2).reshape(len(rows), -1)
    count = min(count, both.shape[1])
    return np.argpartition(-both, count - 1, axis=1)[:, :count]


def _bands(rows: np.ndarray, longest: float) -> np.ndarray:
    """The band of length of each row, from 0 for the longest."""
    return np.floor(np.log(longest / np.linalg.norm(rows, axis=1)) / np.log(BAND) + 1e-3).astype(np.int64)


def _places(rows: np.ndarray, bands: np.ndarray, large: list[int], tables: int, probes: int, probing: bool):
    """Rows with the tables and axes where they lie or look; table -1 is the pool."""
    every = np.arange(len(rows))
    pooled = every if probing else np.flatnonzero(~np.isin(bands, large))
    yield pooled, np.full(len(pooled), -1), np.zeros(len(pooled), np.int64)
    hashed = every if probing else np.flatnonzero(np.isin(bands, large))
    if not large or not len(hashed):
        return
    plain = rows[hashed] / np.linalg.norm(rows[hashed], axis=1, keepdims=True)
    for table in range(tables):
        axes = nearest_axes(turned(plain, table), probes if probing else 1)
        row = np.repeat(hashed, axes.shape[1])
        for band in large if probing else [bands[row]]:
            yield row, np.zeros(len(row), np.int64) + band * tables + table, axes.ravel()


def _hashed(batches, size: int, longest: float, large: list[int], tables: int, probes: int, blocks: dict | None, probing: bool):
    """A row for each table and bucket of a vector; for queries, of each block of it."""
    for batch in batches:
        rows = matrix(batch["embedding"], size)
        for row, table, axis in _places(rows, _bands(rows, longest), large, tables, probes, probing):
            block = np.zeros(len(row), np.int64)
            if blocks is not None:
                count = np.array([blocks.get(place, 0) for place in zip(table.tolist(), axis.tolist())], np.int64)
                if probing:
                    row, table, axis = np.repeat(row, count), np.repeat(table, count), np.repeat(axis, count)
                    block = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                else:
                    block = batch["vec_id"].to_numpy()[row] // 7 % count
            yield pa.RecordBatch.from_arrays(
                [pa.array(table, pa.int32()), pa.array(axis, pa.int32()), pa.array(block, pa.int32()),
                 pa.array(np.full(len(row), probing)), batch["vec_id"].take(pa.array(row)), batch["embedding"].take(pa.array(row))],
                ["table", "axis", "block", "probing", "vec_id", "embedding"])


def _ranked(batches, size: int, k: int):
    """The best k of each block for each query that looks into it."""
    for group in key_groups(batches, ["table", "axis", "block", "probing"]):
        ids, rows = group["vec_id"].to_numpy(), matrix(group["embedding"], size)
        place = tuple(group[n][0].as_py() for n in ("table", "axis", "block"))
        if not group["probing"][0].as_py():  # members come before the queries of their block
            members, of, where = rows, ids, place
            continue
        if place != where:
            continue
        for begin in range(0, len(ids), 512):
            scores = rows[begin:begin + 512] @ members.T
            best = np.argpartition(-scores, min(k, len(of)) - 1, axis=1)[:, :k] if len(of) > k else np.tile(np.arange(len(of)), (len(scores), 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[begin:begin + 512], best.shape[1])), pa.array(of[best].ravel()), pa.array(np.take_along_axis(scores, best, 1).ravel())],
                ["query", "near", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 7, probes: int = 16) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the k largest inner products that each
    query finds among all other rows; ties go to the smaller id. `is_query` is an
    expression over vec_id."""
    rows, size = usable_vectors(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    classes = firsts.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min("vec_id").alias("vec_id")).checkpoint()
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = asked.join(classes.select("embedding", F.col("vec_id").alias("query")), "embedding")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = classes.agg(F.max(length)).first()[0] or 1.0
    schema = "table int, axis int, block int, probing boolean, vec_id long, embedding array<double>"
    keys = ["table", "axis", "block"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "near")

    def searched(queries, large):
        def hashed(df, blocks, probing):
            return df.select("vec_id", "embedding").mapInArrow(lambda x: _hashed(x, size, longest, large, tables, probes, blocks, probing), schema)

        # at most tables * axes counts a band, whatever the number of rows
        counts = hashed(classes, None, False).groupBy("table", "axis").count().collect()
        blocks = {(r.table, r.axis): -(-r["count"] // BLOCK) for r in counts}
        placed = hashed(classes, blocks, False).unionByName(hashed(queries, blocks, True)).repartition(parts, *keys).sortWithinPartitions(*keys, "probing")
        found = placed.mapInArrow(lambda x: _ranked(x, size, k + 1), "query long, near long, score double")
        return found.groupBy("query", "near").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(best_first)).where(F.col("n") <= k + 1)

    def banded(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_bands(matrix(batch["embedding"], size), longest))], ["band"])

    sizes = classes.select("embedding").mapInArrow(banded, "band long").groupBy("band").count()
    large = sorted(r.band for r in sizes.where(F.col("count") > BLOCK).collect())
    queries = classes.join(asked.select("query").distinct(), F.col("vec_id") == F.col("query"), "left_semi")
    found = searched(queries, large)
    if large:
        found = found.checkpoint()
        enough = found.join(classes.select(F.col("vec_id").alias("near"), F.size("ids").alias("copies")), "near").groupBy("query").agg(F.sum("copies").alias("n")).where(F.col("n") > k)
        short = queries.join(enough, F.col("vec_id") == F.col("query"), "left_anti").checkpoint()
        if not short.isEmpty():
            found = found.unionByName(searched(short, [])).groupBy("query", "near").agg(F.max("score").alias("score"))
            found = found.withColumn("n", F.row_number().over(best_first)).where(F.col("n") <= k + 1)
    found = found.join(classes.select(F.col("vec_id").alias("near"), "ids"), "near")
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "ids"))).alias("found"))
    each = asked.select("query_id", "query").join(lists, "query").select("query_id", F.explode("found").alias("f")).select("query_id", (-F.col("f.minus")).alias("score"), F.explode("f.ids").alias("vec_id"))
    each = each.where("vec_id != query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return each.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
