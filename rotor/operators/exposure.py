"""What the accounts hold together, and why a run sells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotor.operators.indicators import latest_bar
from rotor.operators.research import mean_volumes

# Listings state market values in hundred million won.
MARKET_VALUE_UNIT = 100_000_000


def held_funds(positions: DataFrame) -> DataFrame:
    """Per fund, the shares that all accounts hold and the number of accounts."""
    # by account first: the few funds that everyone holds are summed before they meet
    return (
        positions.groupBy("symbol", "account_id")
        .agg(F.sum("qty").alias("qty"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("qty").alias("qty"))
    )


def fund_exposure(held: DataFrame, bars: DataFrame, items: DataFrame, as_of, n: int = 21) -> DataFrame:
    """Per held fund, its part of all money held, the part of the fund's market value
    that the accounts own, and the days of usual trading that selling all would take.

    ``held`` is the result of ``held_funds``, ``items`` one listing snapshot, of which the
    last item of a fund counts. Funds without bars or listing stay, with nulls."""
    caps = items.groupBy("symbol").agg(F.max_by("market_cap", "item_pos").alias("market_cap"))
    valued = (
        held.join(latest_bar(bars, as_of).select("symbol", "close"), "symbol", "left")
        .join(mean_volumes(bars, n), "symbol", "left")
        .join(caps, "symbol", "left")
        .withColumn("value", F.col("qty").cast("double") * F.col("close"))
    )
    book = valued.agg(F.sum("value")).scalar()
    return valued.select(
        "symbol",
        "n_accounts",
        "qty",
        "value",
        F.try_divide("value", book).alias("book_share"),
        F.try_divide("value", F.col("market_cap").cast("double") * MARKET_VALUE_UNIT).alias("market_share"),
        F.try_divide(F.col("qty").cast("double"), F.col("mean_volume")).alias("days_to_sell"),
    )


def explain_sells(sells: DataFrame, candidates: DataFrame, targets: DataFrame, scores: DataFrame) -> DataFrame:
    """The reason for each sell, and for an overtaken fund those that took its place.

    What a sheet says of a fund is worked out once per sheet, whatever the number of
    accounts that follow it. ``scores`` has the score of every sold fund with bars."""
    winners = targets.select("sheet_id", "category", F.col("symbol").alias("winner"), "weight")
    on_sheet = (
        candidates.select("sheet_id", "symbol", "category")
        .join(winners, ["sheet_id", "category"], "left")
        .groupBy("sheet_id", "symbol")
        .agg(
            F.count("category").alias("n_categories"),
            F.max(F.coalesce((F.col("winner") == F.col("symbol")) & F.col("weight").isNull(), F.lit(False))).alias("unweighted"),
            F.array_sort(F.collect_set("winner")).alias("winners"),
        )
    )
    reason = (
        F.when(F.col("n_categories").isNull(), "off_sheet")
        .when(F.col("score").isNull(), "no_score")
        .when(F.col("score") <= 0, "falling")
        .when(F.col("n_categories") == 0, "no_category")
        .when(F.col("unweighted"), "no_weight")
        .otherwise("overtaken")
    )
    found = sells.join(on_sheet, ["sheet_id", "symbol"], "left").join(scores.select("symbol", "score"), "symbol", "left")
    replaced_by = F.when(F.col("reason") == "overtaken", F.col("winners")).otherwise(F.array().cast("array<string>"))
    return found.withColumn("reason", reason).select("account_id", "symbol", "qty", "score", "reason", replaced_by.alias("replaced_by"))
