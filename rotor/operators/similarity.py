"""Co-movement of funds: aligned series, Pearson correlations.

The series of a fund is its daily true range. Pairwise statistics over shared
days are computed per pair of symbol blocks: two dense (day x symbol) matrices give
every pair's n_obs and correlation by matrix products. That replaces a self-join that
would emit one row per pair and shared day, and keeps the memory of a task bounded by
two blocks.

Sheets are many and small: each series row is sent to the block pairs of its sheet that
contain its symbol. The whole universe is one large group, whose rows would travel once
per block: its blocks are packed and stored once, and every pair of them is read from there.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from rotor.operators.indicators import with_ranges

# The per-group functions below run in Python workers; ship them by value so
# workers need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Symbols per block: at least MIN_BLOCK so small universes run in one task,
# at most MAX_BLOCK so a task's two (day x symbol) matrices stay in memory, and
# otherwise about TARGET_BLOCKS blocks per group, so each series row is copied
# to at most that many block pairs.
MIN_BLOCK = 64
MAX_BLOCK = 2048
TARGET_BLOCKS = 32
# Symbols per stored block of the universe, and blocks that one side of a task reads.
UNIVERSE_BLOCK = 1024
BLOCKS_READ = 4
LEAST_SIDES = 24
# Where less than this share of a sum of squares is left as spread, rounding could tell
# in a correlation from products, and it is computed from deviations.
SURE_SPREAD = 1e-4
# Reported pairs of the approximate search: enough shared days and a high
# correlation.
MIN_SHARED_DAYS = 60
MIN_CORRELATION = 0.8

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def range_series(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date, value): non-null daily true ranges."""
    return (
        with_ranges(bars)
        .select("symbol", "trade_date", F.col("true_range").alias("value"))
        .where(F.col("value").isNotNull())
    )


def sheet_symbols(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("symbol").isNotNull()).select("sheet_id", "symbol").distinct()


def align_series(series: DataFrame, members: DataFrame) -> DataFrame:
    """Per sheet, pair symbol_a < symbol_b and shared day: both values.

    The output is, by definition, one row per pair and shared day."""
    s = members.join(series, "symbol")
    a = s.select("sheet_id", "trade_date", F.col("symbol").alias("symbol_a"), F.col("value").alias("value_a"))
    b = s.select("sheet_id", "trade_date", F.col("symbol").alias("symbol_b"), F.col("value").alias("value_b"))
    return (
        a.join(b, ["sheet_id", "trade_date"])
        .where(F.col("symbol_a") < F.col("symbol_b"))
        .select("sheet_id", "symbol_a", "symbol_b", "trade_date", "value_a", "value_b")
    )


def _matrices(pdf: pd.DataFrame):
    """The two blocks of a block pair, each as its symbols in order, a value for each day
    and symbol, and whether there is one."""
    block_a, block_b = int(pdf["block_a"].iloc[0]), int(pdf["block_b"].iloc[0])
    days = np.sort(pdf["day_no"].unique())
    day_index = {d: i for i, d in enumerate(days)}

    def matrix(block):
        part = pdf[pdf["block"] == block]
        names = np.sort(part["symbol"].unique())
        col = {s: i for i, s in enumerate(names)}
        values = np.zeros((len(days), len(names)))
        mask = np.zeros((len(days), len(names)), dtype=bool)
        rows = part["day_no"].map(day_index).to_numpy()
        cols = part["symbol"].map(col).to_numpy()
        values[rows, cols] = part["value"].to_numpy(dtype=float)
        mask[rows, cols] = True
        return names, values, mask

    of_a = matrix(block_a)
    return of_a, of_a if block_b == block_a else matrix(block_b)


def _from_deviations(x: np.ndarray, of_x: np.ndarray, y: np.ndarray, of_y: np.ndarray) -> np.ndarray:
    """Correlations of one series with each column of y; NaN where one is not defined.

    Deviations are taken from each pair's own shared-day means (two passes), so
    a series constant on the shared days gives exactly zero spread; it is also
    caught by comparing its min and max there.
    """
    x, shared = x[:, None], of_x[:, None] & of_y  # days x symbols of y
    n = shared.sum(axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        dx = np.where(shared, x - np.where(shared, x, 0.0).sum(axis=0) / n, 0.0)
        dy = np.where(shared, y - np.where(shared, y, 0.0).sum(axis=0) / n, 0.0)
        sxx, syy = (dx * dx).sum(axis=0), (dy * dy).sum(axis=0)
        corr = (dx * dy).sum(axis=0) / np.sqrt(sxx * syy)
        spans = [np.where(shared, v, -np.inf).max(axis=0) - np.where(shared, v, np.inf).min(axis=0) for v in (x, y)]
    defined = (n >= 2) & (spans[0] > 0) & (spans[1] > 0) & (sxx > 0) & (syy > 0)
    return np.where(defined, np.clip(corr, -1.0, 1.0), np.nan)


def _correlations(xa, ma, xb, mb, min_shared_days: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """n_obs and correlation of every column of xa with every column of xb.

    Counts and sums over the shared days of all pairs are six matrix products. Where they
    leave too few digits, the correlation is computed from deviations. It is NaN where it is
    not defined or fewer than `min_shared_days` are shared."""
    sides = []
    for x, m in ((xa, ma), (xb, mb)):
        with np.errstate(invalid="ignore", over="ignore"):
            count = np.maximum(m.sum(axis=0), 1)
            x = np.where(m, x - np.where(m, x, 0.0).sum(axis=0) / count, 0.0)
            sides.append((x / np.maximum(np.sqrt((x * x).sum(axis=0) / count), 1e-300), m.astype(float)))
    (x, of_x), (y, of_y) = sides
    n = of_x.T @ of_y
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        squares_x, squares_y = (x * x).T @ of_y, of_x.T @ (y * y)
        sum_x, sum_y = x.T @ of_y, of_x.T @ y
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        corr = np.clip((x.T @ y - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -1.0, 1.0)
        sure = (spread_x > SURE_SPREAD * squares_x) & (spread_y > SURE_SPREAD * squares_y) & (np.minimum(squares_x, squares_y) > 1e-9) & np.isfinite(corr)
    enough = n >= max(min_shared_days, 2)
    corr[~enough] = np.nan
    unsure = enough & ~sure
    for i in np.flatnonzero(unsure.any(axis=1)):
        columns = np.flatnonzero(unsure[i])
        corr[i, columns] = _from_deviations(xa[:, i], ma[:, i], xb[:, columns], mb[:, columns])
    return n.astype(np.int64), corr


def _pair_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """All pairs of one block pair that share a day: n_obs and Pearson correlation."""
    (names_a, xa, ma), (names_b, xb, mb) = _matrices(pdf)
    n, corr = _correlations(xa, ma, xb, mb)
    # the same sorted names: pairs with symbol_b < symbol_a come from the other order
    a, b = np.nonzero(np.triu(n) if names_a is names_b else n)
    return pd.DataFrame(
        {
            "group_id": np.full(len(a), int(pdf["group_id"].iloc[0]), dtype=np.int64),
            "symbol_a": np.minimum(names_a[a], names_b[b]),
            "symbol_b": np.maximum(names_a[a], names_b[b]),
            "n_obs": n[a, b],
            "corr": corr[a, b],
        }
    )


def _packed_blocks(batches, size: int):
    """Blocks of up to `size` series: their symbols, days, and a value for each day and
    symbol with whether there is one."""
    for batch in batches:
        for begin in range(0, batch.num_rows, size):
            part = batch.slice(begin, size)
            lengths = part["days"].value_lengths().to_numpy()
            days, row = np.unique(part["days"].flatten().to_numpy(), return_inverse=True)
            values, known = np.zeros((len(days), len(lengths))), np.zeros((len(days), len(lengths)), dtype=bool)
            at = row, np.repeat(np.arange(len(lengths)), lengths)
            values[at], known[at] = part["values"].flatten().to_numpy(), True
            columns = [pa.array([part["symbol"].to_pylist()]), pa.array([days], pa.list_(pa.int32())), pa.array([values.tobytes()]), pa.array([known.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["symbols", "days", "series", "known"])


def _block_at(batch: pa.RecordBatch, row: int, end: str):
    names, days = batch[f"symbols_{end}"][row].values, batch[f"days_{end}"][row].values.to_numpy()
    shape = len(days), len(names)
    series, known = (np.frombuffer(batch[f"{n}_{end}"][row].as_buffer(), kind).reshape(shape) for n, kind in (("series", float), ("known", bool)))
    return names.to_pylist(), days, series, known


def _pairs_of_blocks(batches, min_shared_days: int, min_corr: float | None):
    """The pairs of each row's two blocks; with `min_corr`, those that reach it only."""
    for batch in batches:
        for row in range(batch.num_rows):
            (names_a, days_a, xa, ma), (names_b, days_b, xb, mb) = (_block_at(batch, row, end) for end in "ab")
            if len(days_a) != len(days_b) or (days_a != days_b).any():
                _, of_a, of_b = np.intersect1d(days_a, days_b, assume_unique=True, return_indices=True)
                xa, ma, xb, mb = xa[of_a], ma[of_a], xb[of_b], mb[of_b]
            n, corr = _correlations(xa, ma, xb, mb, min_shared_days)
            wanted = n >= min_shared_days if min_corr is None else corr >= min_corr
            a, b = np.nonzero(np.triu(wanted, 1) if batch["block_a"][row] == batch["block_b"][row] else wanted)
            names = np.array(names_a + names_b, dtype=object)
            order = np.argsort(names)
            place = np.argsort(order)
            ends, names = (place[a], place[len(names_a) + b]), pa.array(names[order], pa.string())
            found = corr[a, b]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(np.minimum(*ends))), names.take(pa.array(np.maximum(*ends))), pa.array(n[a, b]), pa.array(found, mask=np.isnan(found))],
                ["symbol_a", "symbol_b", "n_obs", "corr"])


def block_size_for(largest: int) -> int:
    """Block size for a largest group of ``largest`` symbols. It only sets how
    the pairs are split into tasks, never which pairs or values come out."""
    return int(min(MAX_BLOCK, max(MIN_BLOCK, -(-largest // TARGET_BLOCKS))))


def choose_block_size(members: DataFrame) -> int:
    """Block size for the largest group (one scalar aggregate)."""
    largest = members.groupBy("group_id").agg(F.count_distinct("symbol").alias("n")).agg(F.max("n")).first()[0] or 0
    return block_size_for(largest)


def _block_pairs(series: DataFrame, members: DataFrame, block_size: int | None = None) -> GroupedData:
    """The series of each group's symbols, grouped by the pairs of blocks they are compared in."""
    if block_size is None:
        block_size = choose_block_size(members)
    members = members.select("group_id", "symbol").distinct()
    n_blocks = members.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("symbol"), F.col("n_blocks")).cast("int")
    placed = members.join(n_blocks, "group_id").withColumn("block", block)
    days = series.select("trade_date").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("trade_date"))
    )
    rows = (
        series.join(F.broadcast(days), "trade_date")
        .join(placed, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .select("group_id", "block_a", "block_b", "block", "symbol", "day_no", "value")
    )
    return rows.groupBy("group_id", "block_a", "block_b")


def pair_correlations(series: DataFrame, members: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per group (``members``: group_id, symbol) and pair symbol_a <= symbol_b
    with at least one shared day: n_obs and Pearson correlation (null when
    n_obs < 2 or either series is constant on the shared days)."""
    return _block_pairs(series, members, block_size).applyInPandas(_pair_block, _PAIR_SCHEMA)


def correlation_matrix(series: DataFrame, members: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per sheet, every ordered pair of its symbols (a = b included): n_obs and
    correlation; pairs with no shared day have n_obs 0 and a null corr."""
    groups = members.select(F.col("sheet_id").alias("group_id"), "symbol")
    upper = pair_correlations(series, groups, block_size)
    mirrored = upper.unionByName(
        upper.where(F.col("symbol_a") != F.col("symbol_b")).select(
            "group_id",
            F.col("symbol_b").alias("symbol_a"),
            F.col("symbol_a").alias("symbol_b"),
            "n_obs",
            "corr",
        )
    )
    a = members.select("sheet_id", F.col("symbol").alias("symbol_a"))
    b = members.select("sheet_id", F.col("symbol").alias("symbol_b"))
    grid = a.join(b, "sheet_id")
    return grid.join(
        mirrored.withColumnRenamed("group_id", "sheet_id"), ["sheet_id", "symbol_a", "symbol_b"], "left"
    ).select(
        "sheet_id",
        "symbol_a",
        "symbol_b",
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint").alias("n_obs"),
        "corr",
    )


def universe_correlation(
    series: DataFrame, block_size: int | None = None, min_shared_days: int = 1, min_corr: float | None = None
) -> DataFrame:
    """Every pair symbol_a < symbol_b of the whole table sharing a day, or sharing
    ``min_shared_days`` and reaching ``min_corr``.

    The series are packed into blocks and stored in the checkpoint folder. Each task reads some
    blocks of either side from there, so no series is shuffled per pair of blocks, and pairs
    that are not asked for never leave the task."""
    size = block_size or UNIVERSE_BLOCK
    bars = F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "value"))
    packed = series.where("symbol is not null").groupBy("symbol").agg(bars.alias("bars")).select("symbol", F.col("bars.day").alias("days"), F.col("bars.value").alias("values"))
    blocks = packed.mapInArrow(lambda x: _packed_blocks(x, size), "symbols array<string>, days array<int>, series binary, known binary")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    n_blocks = blocks.count()
    blocks = blocks.coalesce(max(min(n_blocks, LEAST_SIDES), -(-n_blocks // BLOCKS_READ), 1))
    a, b = (blocks.select(*[F.col(c).alias(f"{c}_{end}") for c in blocks.columns]) for end in "ab")
    pairs = a.hint("shuffle_replicate_nl").join(b, F.col("block_a") <= F.col("block_b"))
    return pairs.mapInArrow(
        lambda x: _pairs_of_blocks(x, min_shared_days, min_corr), "symbol_a string, symbol_b string, n_obs bigint, corr double")


def approx_correlated_pairs(
    series: DataFrame,
    min_shared_days: int = MIN_SHARED_DAYS,
    min_corr: float = MIN_CORRELATION,
    block_size: int | None = None,
) -> DataFrame:
    """Pairs that move almost together: n_obs >= min_shared_days and
    correlation >= min_corr. The other pairs are ruled out within the task that
    holds their series, so rows are made for reported pairs only. corr_est is their exact
    correlation, and every qualifying pair is reported."""
    return universe_correlation(series, block_size, min_shared_days, min_corr).withColumnRenamed("corr", "corr_est")
