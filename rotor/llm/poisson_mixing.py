"""Mixing of sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the output's bytes over
what it holds. Each document draws its number of copies from the Poisson distribution
of that mean, by inverting it at a number hashed from the seed and the document's id,
so a rerun gives the same mixture. Copies are then dealt out and ordered by another
hash, which spreads every source evenly over all output.

A null source is a source of its own. Rows that share an id get equal counts. Sources
of weight zero, and with none given a weight, all rows, give no output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A mean above this is split into equal parts, whose draws are summed.
LARGEST_MEAN = 32.0
BROADCAST_SOURCES = 10_000


def _uniform(*parts: Column) -> Column:
    """A number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as far as doubles tell them from 1."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("all"))

    def step(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["total"] + p).alias("total"), F.concat(state["all"], F.array(state["total"] + p)).alias("all"))

    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["all"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """source and rate: copies of each document, on average. Target shares are
    `weights` (source, weight), or else each source's share of all bytes to the power
    `temperature`. `size` is the output's size over the input's."""
    held = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("held"))
    if weights is None:
        held = held.withColumn("weight", F.pow(F.col("held").cast("double"), F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        held = held.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    held = held.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)).cast("double"), F.lit(0.0)))
    sums = held.agg(F.sum("held").alias("all_held"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_held") * size, F.col("all_weight") * F.col("held"))
    return held.join(F.broadcast(sums)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mixed_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, size: float = 1.0, seed: int = 7) -> DataFrame:
    """The documents as often as drawn, in a global order at random, and `copy`, the
    number of the copy from 1. A column of that name is replaced."""
    columns = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, temperature, size).where("rate > 0")
    draws = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    rates = rates.select(F.col("source").alias("_source"), draws.alias("_draws"), _cumulative(F.col("rate") / draws).alias("_cumulative")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    def drawn(k):
        return F.size(F.filter("_cumulative", lambda p: p <= _uniform(F.lit(seed), F.col("doc_id"), k)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda total, k: total + drawn(k))
    counted = docs.select(*columns).join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies)
    dealt = counted.where("_copies > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, place).sortWithinPartitions(place)
