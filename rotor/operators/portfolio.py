"""Candidate scoring and target selection per watchlist sheet.

Per sheet: every candidate row gets its fund's relative volatility and momentum
score; the sheet's volatility lower quartile and category count (taken over all
rows, before any filter) turn volatility into a penalty and a weight; the best
rising fund of each category is kept.

Scale: bars shrink to one signal row per symbol first (one shuffle by
``(symbol, trade_date)`` and one by ``symbol``). Everything after works on
candidate-sized data; the per-sheet statistics are window aggregates over a
sheet's rows, so the signal plan under them runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotor.operators.bars import clean_bars
from rotor.operators.indicators import symbol_signals

# The quantile of volatility that sets the penalty floor.
VOLATILITY_QUANTILE = 0.25
PRICE = ("price", "price_date")


def candidate_signals(candidates: DataFrame, price_bars: DataFrame, as_of) -> DataFrame:
    """Signals (volatility, score) of the candidates' symbols only, and what a share
    costs: the close and day of the newest bar, if it lies in the trailing year.

    The bars are first cut to the candidate symbols with a semi-join, broadcast
    when the symbol list is small enough.
    """
    symbols = candidates.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    bars = clean_bars(price_bars.join(symbols, "symbol", "left_semi"), as_of)
    recent = F.col("trade_date") >= F.add_months(F.lit(as_of).cast("date"), -12)
    prices = [F.when(recent, F.col(c)).alias(name) for c, name in zip(("close", "trade_date"), PRICE)]
    return symbol_signals(bars, as_of).select("symbol", "volatility", "score", *prices)


def penalty_expr(volatility: Column, q: Column) -> Column:
    """volatility / q floored at 1; infinite when q = 0 < volatility; null when
    volatility is null or both are 0."""
    ratio = volatility / q
    return (
        F.when(volatility.isNull(), F.lit(None).cast("double"))
        .when(q == 0, F.when(volatility > 0, F.lit(float("inf"))).when(volatility < 0, F.lit(1.0)))
        .when(ratio <= 1, F.lit(1.0))
        .otherwise(ratio)
    )


def sheet_statistics_of(scored_rows: DataFrame, keys=("sheet_id",)) -> DataFrame:
    """Per sheet: n_rows, n_scored, q25 (exact, linear interpolation, nulls
    skipped) and the count of distinct non-null categories."""
    return scored_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scored"),
        F.percentile(F.col("volatility"), F.lit(VOLATILITY_QUANTILE)).alias("q25"),
        F.count_distinct("category").alias("n_categories"),
    )


def with_sheet_statistics(rows: DataFrame, keys=("sheet_id",)) -> DataFrame:
    """Attach q25 and n_categories to every row as window aggregates over its
    sheet. Unlike an aggregate joined back, this reads the rows once, so the
    signal computation under them is not planned twice. A sheet is a hand-kept
    list, so a window partition stays small."""
    w = Window.partitionBy(*keys)
    return rows.withColumn(
        "q25", F.percentile(F.col("volatility"), F.lit(VOLATILITY_QUANTILE)).over(w)
    ).withColumn("n_categories", F.size(F.collect_set("category").over(w)).cast("bigint"))


def weigh(rows: DataFrame) -> DataFrame:
    """Attach penalty, weight and adjusted_score to rows carrying q25 and
    n_categories. weight = 1 / n / penalty, so an infinite penalty weighs 0."""
    penalty = penalty_expr(F.col("volatility"), F.col("q25"))
    weight = F.try_divide(F.try_divide(F.lit(1.0), F.col("n_categories").cast("double")), F.col("penalty"))
    adjusted = F.when(F.col("penalty") == float("inf"), F.when(F.col("score").isNotNull(), F.lit(0.0))).otherwise(
        F.try_divide(F.col("score"), F.col("penalty"))
    )
    return rows.withColumn("penalty", penalty).withColumn("weight", weight).withColumn("adjusted_score", adjusted)


def scored_watchlist(candidates: DataFrame, signals: DataFrame, require_bars: bool = False, keep=()) -> DataFrame:
    """Every candidate row with volatility, score, q25, n_categories, penalty,
    weight and adjusted_score, before any selection, and the columns of the signals
    that ``keep`` names.

    With ``require_bars`` the job fails when a candidate's symbol is null or has
    no bars: silently scoring it null would sell a held fund. The check sits in
    ``volatility``, which the sheet quartile reads for every row, so it cannot
    be pruned away.
    """
    rows = candidates.join(signals.withColumn("_has_bars", F.lit(True)), "symbol", "left")
    if require_bars:
        missing = F.col("_has_bars").isNull()
        message = F.concat(
            F.lit("candidate without bars: sheet "),
            F.col("sheet_id").cast("string"),
            F.lit(" row "),
            F.col("row_no").cast("string"),
            F.lit(" symbol "),
            F.coalesce(F.col("symbol"), F.lit("<null>")),
        )
        rows = rows.withColumn(
            "volatility", F.when(missing, F.raise_error(message).cast("double")).otherwise(F.col("volatility"))
        )
    rows = rows.drop("_has_bars")
    return weigh(with_sheet_statistics(rows)).select(
        "sheet_id",
        "row_no",
        "symbol",
        "name",
        "category",
        "volatility",
        "score",
        "q25",
        "n_categories",
        "penalty",
        "weight",
        "adjusted_score",
        *keep,
    )


def true_range_weights(candidates: DataFrame, volatilities: DataFrame) -> DataFrame:
    """Every candidate row's volatility and weight, and what both would be with the
    true range in place of the upside range. ``volatilities`` has one row per symbol."""
    rows = candidates.join(volatilities, "symbol", "left").withColumn("score", F.lit(None).cast("double"))
    live = weigh(with_sheet_statistics(rows)).select(
        "sheet_id",
        "row_no",
        "symbol",
        "category",
        F.col("volatility").alias("live_volatility"),
        F.col("weight").alias("live_weight"),
        F.col("true_volatility").alias("volatility"),
        "score",
    )
    return weigh(with_sheet_statistics(live)).select(
        "sheet_id",
        "row_no",
        "symbol",
        F.col("live_volatility").alias("volatility"),
        F.col("volatility").alias("true_volatility"),
        F.col("live_weight").alias("weight"),
        F.col("weight").alias("true_weight"),
    )


def rank_rising(scored: DataFrame, admit: str = "score", keys=("sheet_id",)) -> DataFrame:
    """Rows admitted by ``admit > 0`` with a non-null category, ranked within
    each category by score descending, ties to the lowest row_no."""
    w = Window.partitionBy(*keys, "category").orderBy(F.col("score").desc(), F.col("row_no").asc())
    return (
        scored.where((F.col(admit) > 0) & F.col("category").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def select_targets(scored: DataFrame, admit: str = "score", keys=("sheet_id",), keep=()) -> DataFrame:
    """One row per (sheet, category): the best admitted row, with the columns that
    ``keep`` names besides. Weights are not rescaled."""
    return rank_rising(scored, admit, keys).where(F.col("rank") == 1).select(
        *keys, "category", "row_no", "symbol", "name", "score", "weight", *keep
    )


def target_portfolio(candidates: DataFrame, price_bars: DataFrame, as_of, admit: str = "score", keep=()) -> DataFrame:
    """Per sheet and category, the best rising fund and its weight; with ``keep=PRICE``
    also what a share costs.

    Fails when a candidate's symbol is null or has no bars at or before as_of.
    ``admit="adjusted_score"`` admits by score / penalty instead.
    """
    signals = candidate_signals(candidates, price_bars, as_of)
    return select_targets(scored_watchlist(candidates, signals, require_bars=True, keep=keep), admit, keep=keep)


def rank_candidates(scored: DataFrame) -> DataFrame:
    return rank_rising(scored).select("sheet_id", "category", "rank", "row_no", "symbol", "score", "weight")


def sheet_statistics(scored: DataFrame) -> DataFrame:
    return sheet_statistics_of(scored).select("sheet_id", "n_rows", "n_scored", "q25", "n_categories")


def target_weight_totals(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Per sheet with a watchlist row: winners, weight used and weight unspent."""
    sheets = candidates.select("sheet_id").distinct()
    per_sheet = targets.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_winners"), F.sum("weight").alias("weight_sum")
    )
    return (
        sheets.join(per_sheet, "sheet_id", "left")
        .select(
            "sheet_id",
            F.coalesce(F.col("n_winners"), F.lit(0)).cast("bigint").alias("n_winners"),
            F.coalesce(F.col("weight_sum"), F.lit(0.0)).alias("weight_sum"),
        )
        .withColumn("unspent", F.lit(1.0) - F.col("weight_sum"))
    )


def double_winners(targets: DataFrame) -> DataFrame:
    """Funds winning more than one category of a sheet (bought more than once)."""
    return (
        targets.groupBy("sheet_id", "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_categories"),
            F.array_sort(F.collect_list("category")).alias("categories"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
        )
        .where(F.col("n_categories") > 1)
    )


def unpriced_candidates(candidates: DataFrame, price_bars: DataFrame, as_of) -> DataFrame:
    """Candidate rows that would stop a target run: null symbol or no bars."""
    priced = (
        price_bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
        .select("symbol")
        .join(candidates.select("symbol").distinct(), "symbol", "left_semi")
        .distinct()
        .withColumn("_priced", F.lit(True))
    )
    return (
        candidates.join(priced, "symbol", "left")
        .withColumn(
            "reason",
            F.when(F.col("symbol").isNull(), F.lit("null_symbol")).when(F.col("_priced").isNull(), F.lit("no_bars")),
        )
        .where(F.col("reason").isNotNull())
        .select("sheet_id", "row_no", "symbol", "reason")
    )
