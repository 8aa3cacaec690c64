"""Per-symbol indicators over clean bars: ranges, returns, momentum, volatility.

All frames count a symbol's bars (trading days) in date order, never calendar
time. Every window here shares one specification, partitioned by ``symbol`` and
ordered by ``trade_date``, so a plan needs one exchange and one sort for all of
them. A symbol holds at most one clean bar per trading day, so a window
partition is bounded by the calendar however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frame lengths, in bars, of the returns averaged into the momentum score.
MOMENTUM_PERIODS = (2, 3, 5, 8, 13, 21, 34, 55)
# Short frames of the tail momentum indicator.
TAIL_PERIODS = (2, 3, 5, 8, 13)
# Trading days per year; the momentum score is scaled by it.
ANNUAL_FACTOR = 252
# Centre of mass of the weighted mean that measures volatility.
VOLATILITY_PERIOD = 55
# Per kind of volatility, the range that is averaged and what the mean is divided by.
RANGES = {"upside": ("upside_range", "base"), "true": ("true_range", "true_base")}
# Bars after which running weights start anew.
STRETCH = 4096


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _whole_symbol() -> Window:
    return Window.partitionBy("symbol")


def with_ranges(bars: DataFrame) -> DataFrame:
    """Add prev_close, true_range, true_base, base and upside_range to each bar.

    ``greatest``/``least`` skip nulls, so the first bar of a symbol (no previous
    close) gives high - low, with base = low. upside_range is the live
    volatility input: it measures from the larger of low and previous close, so
    a day wholly below the previous close gives 0.
    """
    with_prev = bars.withColumn("prev_close", F.lag("close").over(by_symbol()))
    base, true_base = F.greatest("low", "prev_close"), F.least("low", "prev_close")
    return with_prev.withColumns(
        {
            "true_range": F.greatest("high", "prev_close") - true_base,
            "true_base": true_base,
            "base": base,
            "upside_range": F.greatest("high", "prev_close") - base,
        }
    )


def with_positions(bars: DataFrame) -> DataFrame:
    """Add bar_no (1 for the oldest bar), n_bars and age (0 for the newest bar)."""
    bar_no = F.row_number().over(by_symbol())
    n_bars = F.count(F.lit(1)).over(_whole_symbol())
    return bars.withColumns({"bar_no": bar_no, "n_bars": n_bars, "age": (n_bars - bar_no).cast("int")})


def with_returns(bars: DataFrame, periods=MOMENTUM_PERIODS) -> DataFrame:
    """Add r{p} for each period: close over the close p - 1 bars earlier, minus 1.

    r{p} is null unless the p-bar frame ending at this bar is full and holds no
    null close, and null when the earliest close is 0. Null closes are counted
    with one running sum, so each period costs two lags instead of a sliding
    frame.
    """
    w = by_symbol()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bars.withColumns(
        {
            "_bar_no": F.row_number().over(w),
            "_nulls": F.sum(F.when(F.col("close").isNull(), 1).otherwise(0)).over(running),
        }
    )
    returns = {}
    for p in periods:
        nulls_in_frame = F.col("_nulls") - F.lag("_nulls", p, 0).over(w)
        ret = F.try_divide(F.col("close"), F.lag("close", p - 1).over(w)) - F.lit(1.0)
        returns[f"r{p}"] = F.when((F.col("_bar_no") >= p) & (nulls_in_frame == 0), ret)
    return out.withColumns(returns).drop("_bar_no", "_nulls")


def momentum_expr(periods=MOMENTUM_PERIODS, per_period: bool = False) -> Column:
    """Mean of the period returns scaled by 252; any null term makes it null.

    ``per_period`` first divides each return by its period length.
    """
    total = None
    for p in periods:
        term = F.col(f"r{p}") / F.lit(float(p)) if per_period else F.col(f"r{p}")
        total = term if total is None else total + term
    return total / F.lit(float(len(periods))) * F.lit(float(ANNUAL_FACTOR))


def until(bars: DataFrame, as_of) -> DataFrame:
    """The bars at or before as_of; all of them when it is None."""
    return bars if as_of is None else bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))


def true_range(bars: DataFrame) -> DataFrame:
    return with_ranges(bars).select("symbol", "trade_date", "true_range")


def upside_range(bars: DataFrame) -> DataFrame:
    return with_ranges(bars).select("symbol", "trade_date", "upside_range", "base")


def rolling_returns(bars: DataFrame, periods=MOMENTUM_PERIODS) -> DataFrame:
    return with_returns(bars, periods).select("symbol", "trade_date", *[f"r{p}" for p in periods])


def weighted_mean_at_end(x: str, period: int, earlier: Column | None = None) -> Column:
    """Aggregate: the centre-of-mass weighted mean of ``x`` at the newest bar.

    With r = period / (period + 1), sum(x * r^age) / sum(r^age over non-null x).
    A null x keeps its age but adds no weight. Needs the ``age`` column.

    A series may lack its front. Then ``earlier`` has both sums as of its first bar
    (num, den), and ``bar_no`` is needed too. It is null for whole series.
    """
    r = period / (period + 1.0)
    weight = F.pow(F.lit(r), F.col("age"))
    value, count = F.col(x), F.when(F.col(x).isNotNull(), 1.0)
    if earlier is not None:
        resumed = (F.col("bar_no") == 1) & earlier.isNotNull()
        value, count = F.when(resumed, earlier["num"]).otherwise(value), F.when(resumed, earlier["den"]).otherwise(count)
    return F.try_divide(F.sum(value * weight), F.sum(count * weight))


def average_true_range(bars: DataFrame, as_of, period: int = VOLATILITY_PERIOD) -> DataFrame:
    """Per symbol, the weighted mean of true range at as_of."""
    rows = with_positions(with_ranges(until(bars, as_of)))
    return rows.groupBy("symbol").agg(weighted_mean_at_end("true_range", period).alias("atr"))


def _volatility(period: int, kind: str = "upside", earlier: Column | None = None) -> Column:
    averaged, base = RANGES[kind]
    return F.try_divide(weighted_mean_at_end(averaged, period, earlier), F.max_by(base, "trade_date"))


def relative_volatility(bars: DataFrame, as_of, period: int = VOLATILITY_PERIOD, range: str = "upside") -> DataFrame:
    """Per symbol, weighted mean of upside range divided by the newest bar's base.
    ``range="true"`` measures both from the smaller of low and previous close."""
    rows = with_positions(with_ranges(until(bars, as_of)))
    return rows.groupBy("symbol").agg(_volatility(period, range).alias("volatility"))


def both_volatilities(bars: DataFrame, as_of, period: int = VOLATILITY_PERIOD) -> DataFrame:
    """Per symbol, the relative volatility by upside range and by true range."""
    rows = with_positions(with_ranges(until(bars, as_of)))
    return rows.groupBy("symbol").agg(
        _volatility(period).alias("volatility"), _volatility(period, "true").alias("true_volatility")
    )


def momentum_score(bars: DataFrame, as_of, periods=MOMENTUM_PERIODS, per_period: bool = False) -> DataFrame:
    """Per symbol, the momentum score of its newest bar at or before as_of."""
    rows = with_returns(until(bars, as_of), periods).withColumn("score", momentum_expr(periods, per_period))
    return rows.groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"), F.max_by("score", "trade_date").alias("score")
    )


def symbol_signals(
    bars: DataFrame, as_of, periods=MOMENTUM_PERIODS, period: int = VOLATILITY_PERIOD, earlier: Column | None = None
) -> DataFrame:
    """One row per symbol with a bar at or before as_of: newest date and close,
    momentum score and relative volatility, from a single pass over the bars.
    ``earlier`` stands for the front of series that lack it (``weighted_mean_at_end``)."""
    rows = with_positions(with_returns(with_ranges(until(bars, as_of)), periods)).withColumn(
        "score", momentum_expr(periods)
    )
    return rows.groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("close", "trade_date").alias("close"),
        F.max_by("score", "trade_date").alias("score"),
        _volatility(period, earlier=earlier).alias("volatility"),
    )


def tail_momentum(bars: DataFrame, as_of, periods=TAIL_PERIODS) -> DataFrame:
    """Per symbol and period p: (last close / first close - 1) / p over its last
    min(p, n) bars, dividing by p even when fewer than p bars exist."""
    longest = max(periods)
    rows = with_positions(until(bars, as_of)).where(F.col("age") < longest)
    aggs = [F.max(F.when(F.col("age") == 0, F.col("close"))).alias("last_close")]
    for p in periods:
        first_age = F.least(F.lit(p), F.col("n_bars")) - 1
        aggs.append(F.max(F.when(F.col("age") == first_age, F.col("close"))).alias(f"first_{p}"))
    per_symbol = rows.groupBy("symbol").agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(p).alias("period"),
                ((F.try_divide(F.col("last_close"), F.col(f"first_{p}")) - F.lit(1.0)) / F.lit(float(p))).alias(
                    "momentum"
                ),
            )
            for p in periods
        ]
    )
    return per_symbol.select("symbol", F.inline(items))


def latest_bar(bars: DataFrame, as_of) -> DataFrame:
    """Each symbol's bar with the greatest trade_date at or before as_of, values
    copied (a null close stays null)."""
    cols = ("open", "high", "low", "close", "volume")
    return until(bars, as_of).groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"), *[F.max_by(c, "trade_date").alias(c) for c in cols]
    )


def last_n_bars(bars: DataFrame, as_of, n: int = max(MOMENTUM_PERIODS)) -> DataFrame:
    """Each symbol's n newest bars at or before as_of, age 0 for the newest."""
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    return (
        until(bars, as_of)
        .withColumn("_no", F.row_number().over(w))
        .where(F.col("_no") <= n)  # on the number itself, so that Spark cuts each symbol before sorting all of it
        .withColumn("age", (F.col("_no") - 1).cast("int"))
        .select("symbol", "trade_date", "age", "high", "low", "close")
    )


def trailing_year_bars(bars: DataFrame, as_of) -> DataFrame:
    """Bars from one calendar year before as_of (29 Feb maps to 28 Feb) through as_of."""
    end = F.lit(as_of).cast("date")
    return bars.where(F.col("trade_date").between(F.add_months(end, -12), end)).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume"
    )


def momentum_score_history(bars: DataFrame, periods=MOMENTUM_PERIODS) -> DataFrame:
    """The momentum score of every symbol as of each of its bars."""
    return (
        with_returns(bars, periods)
        .withColumn("score", momentum_expr(periods))
        .select("symbol", "trade_date", "score")
    )


def with_volatility_history(
    bars: DataFrame, volatilities: dict[str, str] = {"volatility": "upside"}, period: int = VOLATILITY_PERIOD
) -> DataFrame:
    """Add to each bar the relative volatility as of it, by the kinds of range that
    ``volatilities`` names for its columns. For each, ``<name>_sums`` has the two sums
    of its weighted mean (num, den).

    The weighted mean as of bar t is sum_i x_i r^(t-i) / sum_i r^(t-i). Within a
    stretch of ``STRETCH`` bars both sums are running sums with weights (1/r)^i, one
    ordered pass instead of a pass per bar. Such weights would leave the double
    range in a long history, so each stretch starts anew and adds what the stretches
    before it come to.
    """
    r = period / (period + 1.0)
    w = by_symbol()
    rows = with_ranges(bars).withColumn("_no", F.row_number().over(w) - 1)
    rows = rows.withColumns({"_stretch": F.floor(F.col("_no") / STRETCH), "_at": F.col("_no") % STRETCH})
    running = Window.partitionBy("symbol", "_stretch").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.pow(F.lit(1 / r), F.col("_at").cast("double"))
    sums = {}
    for name, kind in volatilities.items():
        x = F.col(RANGES[kind][0])
        sums[f"_{name}_num"] = F.sum(F.when(x.isNotNull(), x * weight).otherwise(0.0)).over(running)
        sums[f"_{name}_den"] = F.sum(F.when(x.isNotNull(), weight).otherwise(0.0)).over(running)
    rows = rows.withColumns(sums)
    ends = F.when(F.col("_at") == STRETCH - 1, F.struct(*sums))
    rows = rows.withColumn("_earlier", F.collect_list(ends).over(w.rowsBetween(Window.unboundedPreceding, -1)))

    def whole(name: str) -> Column:
        carried = F.aggregate("_earlier", F.lit(0.0), lambda total, end: total * r**STRETCH + end[name] * r ** (STRETCH - 1))
        return F.col(name) + r * carried

    found = {
        name: F.try_divide(F.try_divide(whole(f"_{name}_num"), whole(f"_{name}_den")), F.col(RANGES[kind][1]))
        for name, kind in volatilities.items()
    }
    scale = F.pow(F.lit(r), F.col("_at").cast("double"))
    for name in volatilities:
        found[f"{name}_sums"] = F.struct(*[(whole(f"_{name}_{part}") * scale).alias(part) for part in ("num", "den")])
    return rows.withColumns(found).drop("_no", "_stretch", "_at", "_earlier", *sums)


def relative_volatility_history(bars: DataFrame, period: int = VOLATILITY_PERIOD) -> DataFrame:
    """Relative volatility of every symbol as of each of its bars."""
    return with_volatility_history(bars, period=period).select("symbol", "trade_date", "volatility")
