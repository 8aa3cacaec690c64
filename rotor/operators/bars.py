"""Landed bar deliveries: cleaning, merging, validation and audits.

``price_bars`` holds one row per bar per delivery. The same delivery can land
twice, a bar can be re-delivered later with revised prices, and rows can be
invalid. Everything downstream works on one row per ``(symbol, trade_date)``.

Scale: the first step is always an aggregate keyed by ``(symbol, trade_date)``
with a map-side partial aggregate, so a symbol that holds a large share of the
deliveries (one fetched on every run) is spread over many tasks and collapsed
before the shuffle. After it, a symbol holds at most one row per trading day,
which the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotor.functions.columns import is_nan, nan_to_null

BAR_VALUES = ("open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")


def newest_as_of(price_bars: DataFrame) -> dt.date:
    """The default ``as_of``: the newest trade_date of the landed bars."""
    value = price_bars.agg(F.max("trade_date")).first()[0]
    if value is None:
        raise ValueError("price_bars is empty; pass as_of explicitly")
    return value


def _newest_per_key(rows: DataFrame, order: str | Column, keep: tuple[str, ...]) -> DataFrame:
    """One row per (symbol, trade_date): the values of the row with the greatest ``order``.

    One ``max_by`` per column keeps fixed-width buffers, so this stays a hash
    aggregate with a partial (map-side) step.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    return rows.groupBy("symbol", "trade_date").agg(
        *[F.max_by(c, order_col).alias(c) for c in keep]
    )


def clean_bars(price_bars: DataFrame, as_of: dt.date | str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bars the indicators read: per ``(symbol, trade_date <= as_of)`` the
    values of the newest delivery, with NaN prices turned into nulls.

    No validity filter is applied here: a null or zero close stays, so that a
    missing close voids the scores that depend on it. ``keep`` names further columns.
    """
    rows = price_bars.select("symbol", "trade_date", *BAR_VALUES, *keep, "fetched_at")
    if as_of is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    newest = _newest_per_key(rows, "fetched_at", (*BAR_VALUES, *keep))
    return newest.select(
        "symbol",
        "trade_date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        *keep,
    )


def bar_validity(high: str = "high", low: str = "low", close: str = "close") -> dict[str, Column]:
    """Named reasons that make a delivered bar unusable."""
    h, lo, c = F.col(high), F.col(low), F.col(close)
    return {
        "null_close": c.isNull(),
        "nan_close": is_nan(c),
        "nonpositive_close": c.isNotNull() & ~is_nan(c) & (c <= 0),
        "high_below_low": h.isNotNull() & lo.isNotNull() & ~is_nan(h) & ~is_nan(lo) & (h < lo),
    }


def is_valid_bar() -> Column:
    reasons = bar_validity()
    bad = F.lit(False)
    for cond in reasons.values():
        bad = bad | cond
    return ~bad


def invalid_reason() -> Column:
    """The first reason a bar is invalid, or null when it is valid."""
    expr = None
    for name, cond in bar_validity().items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def merge_price_bars(price_bars: DataFrame) -> DataFrame:
    """The clean bars table: per (symbol, trade_date) with a valid delivery, the
    valid delivery with the newest fetched_at, values copied unchanged.

    The result depends only on the set of deliveries, so merging them in any
    batches, in any order, or twice gives the same table (see ``upsert_bars``).
    """
    valid = price_bars.where(is_valid_bar())
    return _newest_per_key(valid, "fetched_at", BAR_VALUES + ("fetched_at",)).select(
        "symbol", "trade_date", *BAR_VALUES, "fetched_at"
    )


def bar_quarantine(price_bars: DataFrame) -> DataFrame:
    """Invalid deliveries with the reason they were set aside (copies once)."""
    return (
        price_bars.select("symbol", "trade_date", *BAR_VALUES, "fetched_at")
        .withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["symbol", "trade_date", "fetched_at"])
    )


def bars_as_of(price_bars: DataFrame, cutoff) -> DataFrame:
    """The clean bars table as it was known at ``cutoff`` (deliveries after it ignored)."""
    if cutoff is None:
        raise ValueError("cutoff is required")
    known = price_bars.where(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp"))
    return merge_price_bars(known)


def bar_quality_issues(price_bars: DataFrame) -> DataFrame:
    """Every distinct delivered bar with at least one problem, and its copy count."""
    checks = bar_validity()
    checks.update(
        {
            "null_open": F.col("open").isNull(),
            "null_high": F.col("high").isNull(),
            "null_low": F.col("low").isNull(),
            "null_volume": F.col("volume").isNull(),
        }
    )
    issues = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])))
    per_row = (
        price_bars.groupBy("symbol", "trade_date", "fetched_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in BAR_VALUES],
        )
    )
    return (
        per_row.withColumn("issues", issues)
        .where(F.size("issues") > 0)
        .select("symbol", "trade_date", "fetched_at", "issues", "copies")
    )


def revised_bars(price_bars: DataFrame) -> DataFrame:
    """Bars delivered in more than one version of (open, high, low, close, volume).

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    versions = price_bars.groupBy("symbol", "trade_date", *BAR_VALUES).agg(
        F.min("fetched_at").alias("v_first"), F.max("fetched_at").alias("v_last")
    )
    return (
        versions.groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("v_first").alias("first_fetched_at"),
            F.min_by("close", "v_first").alias("first_close"),
            F.max("v_last").alias("last_fetched_at"),
            F.max_by("close", "v_last").alias("last_close"),
        )
        .where(F.col("n_versions") > 1)
    )


def market_days(price_bars: DataFrame) -> DataFrame:
    """Distinct trading days of any symbol, numbered from 1 in date order.

    The table is bounded by the calendar (about 250 rows a year), so numbering
    it in one partition is cheap at any data size.
    """
    days = price_bars.select("trade_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))


def stale_symbols(price_bars: DataFrame, as_of=None, k: int = 5) -> DataFrame:
    """Symbols whose newest bar at or before as_of lags it by at least k market days."""
    as_of = newest_as_of(price_bars) if as_of is None else as_of
    days = market_days(price_bars)
    last = (
        price_bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
        .groupBy("symbol")
        .agg(F.max("trade_date").alias("last_date"))
    )
    # market days after last_date up to and including as_of; one number
    as_of_no = days.where(F.col("trade_date") <= F.lit(as_of).cast("date")).count()
    return (
        last.join(F.broadcast(days.withColumnRenamed("trade_date", "last_date")), "last_date")
        .select("symbol", "last_date", (F.lit(as_of_no) - F.col("day_no")).cast("bigint").alias("lag"))
        .where(F.col("lag") >= k)
    )


def missing_bar_days(price_bars: DataFrame) -> DataFrame:
    """Per symbol, market days between its first and last bar on which it has none."""
    days = market_days(price_bars)
    per_symbol = price_bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("n_bars"),
    )
    first = days.select(F.col("trade_date").alias("first_date"), F.col("day_no").alias("first_no"))
    last = days.select(F.col("trade_date").alias("last_date"), F.col("day_no").alias("last_no"))
    return (
        per_symbol.join(F.broadcast(first), "first_date")
        .join(F.broadcast(last), "last_date")
        .select(
            "symbol",
            "first_date",
            "last_date",
            "n_bars",
            (F.col("last_no") - F.col("first_no") + 1 - F.col("n_bars")).cast("bigint").alias("n_missing"),
        )
    )


def refetch_plan(price_bars: DataFrame, quote_rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Per symbol, each unbroken run of market days for which no source brought a valid bar.

    A symbol's days start with its first landed bar and end with the newest market day if
    it is ``listed``, else with its last landed bar. ``n_invalid`` counts the days of a run
    on which only invalid bars landed. Deliveries are reduced to one row per symbol and day
    before the windows, so the calendar bounds what a symbol holds there.
    """
    days = F.broadcast(market_days(price_bars).select("trade_date", "day_no"))  # a row per day of the calendar
    landed = price_bars.select("symbol", "trade_date", is_valid_bar().alias("valid"), F.lit(True).alias("landed"))
    replied = quote_rows.where(is_valid_bar()).select("symbol", "trade_date", F.lit(True).alias("valid"), F.lit(False).alias("landed"))
    known = landed.unionByName(replied).groupBy("symbol", "trade_date").agg(F.max("valid").alias("valid"), F.max("landed").alias("landed"))
    known = known.join(days, "trade_date")

    spans = known.where("landed").groupBy("symbol").agg(F.min("day_no").alias("first_no"), F.max("day_no").alias("last_no"))
    spans = spans.join(listed.select("symbol", F.lit(True).alias("listed")).distinct(), "symbol", "left")
    newest = days.agg(F.max("day_no")).scalar()
    spans = spans.select("symbol", "first_no", F.when(F.col("listed"), newest).otherwise(F.col("last_no")).alias("last_no"))
    inside = known.join(spans, "symbol").where(F.col("day_no").between(F.col("first_no"), F.col("last_no"))).select("symbol", "day_no", "valid")
    # a run at either end of the span lies between a bar and the day next to the span
    around = spans.select("symbol", F.explode(F.array(F.col("first_no") - 1, F.col("last_no") + 1)).alias("day_no"), F.lit(True).alias("valid"))

    in_order = Window.partitionBy("symbol").orderBy("day_no")
    invalid = F.count(F.when(~F.col("valid"), 1)).over(in_order)
    edges = inside.unionByName(around).withColumn("invalid", invalid).where("valid")
    runs = edges.select(
        "symbol",
        (F.lag("day_no").over(in_order) + 1).alias("start_no"),
        (F.col("day_no") - 1).alias("end_no"),
        (F.col("invalid") - F.lag("invalid").over(in_order)).alias("n_invalid"),
    ).where("start_no <= end_no")
    day = lambda end: days.select(F.col("day_no").alias(f"{end}_no"), F.col("trade_date").alias(f"{end}_date"))
    return runs.join(F.broadcast(day("start")), "start_no").join(F.broadcast(day("end")), "end_no").select(
        "symbol", "start_date", "end_date", (F.col("end_no") - F.col("start_no") + 1).cast("bigint").alias("n_days"), "n_invalid"
    )


def quote_bar_mismatches(quote_rows: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Reply day rows whose high, low or close differs from the clean bar of that day."""
    bars = clean_bars(price_bars).select(
        "symbol", "trade_date", F.col("high").alias("b_high"), F.col("low").alias("b_low"), F.col("close").alias("b_close")
    )
    joined = quote_rows.join(bars, ["symbol", "trade_date"])
    differs = {
        "close": ~F.col("close").eqNullSafe(F.col("b_close")),
        "high": ~F.col("high").eqNullSafe(F.col("b_high")),
        "low": ~F.col("low").eqNullSafe(F.col("b_low")),
    }
    fields = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in differs.items()]))
    return (
        joined.withColumn("fields", fields)
        .where(F.size("fields") > 0)
        .select(
            "symbol",
            "fetched_at",
            "trade_date",
            "fields",
            F.col("close").alias("quote_close"),
            F.col("b_close").alias("bar_close"),
        )
    )
