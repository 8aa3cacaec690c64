"""From targets, balances and holdings to numbered sell and buy orders.

Only membership is traded: a held target is never resized, a held fund that
is no target (with a non-null weight) is sold in full, and a target fund not
held is bought with ``trunc(weight * budget)`` won, in whole shares.

Scale: an account's newest reply already lists all its positions, and a sheet has
one target per category, so both are lists of one row. The sheets' lists join the
accounts on ``sheet_id``, broadcast when small enough, and each account is then
settled within its row: replies are decoded once, and neither positions nor prices
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotor.operators.indicators import latest_bar
from rotor.operators.portfolio import PRICE


def account_summary(totals: DataFrame) -> DataFrame:
    return totals.select("account_id", "fetched_at", "total", "cash", "repo")


def tradable_budget(totals: DataFrame) -> DataFrame:
    return totals.select("account_id", "fetched_at", "budget")


def open_positions(positions: DataFrame) -> DataFrame:
    """Positions with a quantity above zero."""
    return positions.where(F.col("qty") > 0).select("account_id", "symbol", "name", "qty", "pnl_pct")


def account_books(accounts: DataFrame, holdings: DataFrame, targets: DataFrame, totals: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Per account with a readable holdings reply: `held`, its positions with a quantity
    above zero, and `wanted`, the target rows of its sheet; with ``totals`` also `budget`."""
    fields = [c for c in ("category", "symbol", "name", "weight", *PRICE) if c in targets.columns]
    sheets = targets.groupBy("sheet_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    books = accounts.select("account_id", "sheet_id").join(holdings, "account_id")
    if totals is not None:
        books = books.join(totals.select("account_id", "budget"), "account_id", how)
    none = F.array().cast(sheets.schema["wanted"].dataType)
    held = F.filter("positions", lambda p: p["qty"] > 0)
    return books.join(sheets, "sheet_id", "left").withColumn("wanted", F.coalesce("wanted", none)).withColumn("held", held)


def _exits() -> Column:
    """Held positions whose fund is no target with a non-null weight."""
    is_target = lambda p: F.exists("wanted", lambda t: (t["symbol"] == p["symbol"]) & t["weight"].isNotNull())
    return F.filter("held", lambda p: ~is_target(p))


def _entries() -> Column:
    """Targets whose fund is not held; one that wins two categories stands there twice."""
    return F.filter("wanted", lambda t: ~F.exists("held", lambda p: p["symbol"] == t["symbol"]))


def exit_positions(books: DataFrame) -> DataFrame:
    """Held positions (qty > 0) whose fund is no target with a non-null weight."""
    return books.select("account_id", F.inline(_exits())).select("account_id", "symbol", "name", "qty")


def sells_by_sheet(books: DataFrame) -> DataFrame:
    """The exits, with the sheet that each account follows."""
    return books.select("account_id", "sheet_id", F.inline(_exits())).select("account_id", "sheet_id", "symbol", "qty")


def enter_positions(books: DataFrame) -> DataFrame:
    """Target rows of each account's sheet whose fund it does not hold (qty 0
    counts as not held). A fund winning two categories gives two rows."""
    return books.select("account_id", F.inline(_entries())).select("account_id", "category", "symbol", "name", "weight")


def price_entries(books: DataFrame) -> DataFrame:
    return books.select("account_id", F.inline(_entries())).select("account_id", "category", "symbol", "weight", *PRICE)


def _sized(weight: Column, budget: Column, price: Column) -> tuple[Column, Column, Column]:
    """amount = trunc(weight * budget) in doubles (0.29 * 100 gives 28);
    qty = floor(amount / price); status unsized, zero_qty or ready."""
    amount = (weight * budget.cast("double")).cast("bigint")
    qty = F.floor(F.try_divide(amount.cast("double"), price)).cast("bigint")
    status = F.when(qty.isNull(), F.lit("unsized")).when(qty == 0, F.lit("zero_qty")).otherwise(F.lit("ready"))
    return amount.alias("amount"), qty.alias("qty"), status.alias("status")


def size_buys(books: DataFrame) -> DataFrame:
    """Each entry in whole shares of its price."""
    amount, qty, status = _sized(F.col("weight"), F.col("budget"), F.col("price"))
    entries = books.select("account_id", "budget", F.inline(_entries()))
    return entries.select("account_id", "category", "symbol", "budget", amount, "price", qty, status)


def rebalance_orders(books: DataFrame) -> DataFrame:
    """Sells then buys, numbered per account from 1: sells by symbol, buys by category."""

    def order(side_no, place, symbol, side, category, qty, amount, price, status):
        values = {"side_no": side_no, "place": place, "symbol": symbol, "side": side, "category": category}
        values |= {"qty": qty, "amount": amount, "price": price, "status": status}
        return F.struct(*[v.alias(k) for k, v in values.items()])

    def sell(p):
        none = [F.lit(None).cast(kind) for kind in ("string", "bigint", "double")]
        return order(F.lit(0), p["symbol"], p["symbol"], F.lit("SELL"), none[0], p["qty"], *none[1:], F.lit("ready"))

    def buy(t):
        amount, qty, status = _sized(t["weight"], F.col("budget"), t["price"])
        return order(F.lit(1), t["category"], t["symbol"], F.lit("BUY"), t["category"], qty, amount, t["price"], status)

    orders = F.sort_array(F.concat(F.transform(_exits(), sell), F.transform(_entries(), buy)))
    return books.select("account_id", F.posexplode(orders).alias("at", "order")).select(
        "account_id", (F.col("at") + 1).alias("seq"), *[f"order.{c}" for c in ("side", "symbol", "category", "qty", "amount", "price", "status")]
    )


def buy_cash_shortfall(orders: DataFrame, totals: DataFrame, closes: DataFrame) -> DataFrame:
    """Accounts whose ready buys cost more than their cash plus what the run's
    sells bring in at the funds' newest closes.

    The budget that sizes buys counts every asset class but bonds, so it can
    exceed the cash the account can actually spend; such runs would see some
    buys rejected. A sell whose fund has no close brings in nothing here and is
    counted in ``n_unpriced_sells``; a missing cash figure counts as 0.
    ``closes`` is one ``(symbol, close)`` row per fund.
    """
    is_sell = F.col("side") == "SELL"
    is_buy = (F.col("side") == "BUY") & (F.col("status") == "ready")
    per_account = (
        orders.join(closes, "symbol", "left")
        .groupBy("account_id")
        .agg(
            F.count(F.when(is_sell, 1)).alias("n_sells"),
            F.count(F.when(is_sell & F.col("close").isNull(), 1)).alias("n_unpriced_sells"),
            F.coalesce(F.sum(F.when(is_sell, F.col("qty") * F.col("close"))), F.lit(0.0)).alias("sell_proceeds"),
            F.count(F.when(is_buy, 1)).alias("n_buys"),
            F.coalesce(F.sum(F.when(is_buy, F.col("qty") * F.col("price"))), F.lit(0.0)).alias("buy_cost"),
        )
    )
    shortfall = F.col("buy_cost") - F.coalesce(F.col("cash"), F.lit(0)) - F.col("sell_proceeds")
    return (
        per_account.join(totals.select("account_id", "cash"), "account_id")
        .withColumn("shortfall", shortfall)
        .where(F.col("shortfall") > 0)
        .select(
            "account_id", "cash", "n_sells", "n_unpriced_sells", "sell_proceeds", "n_buys", "buy_cost", "shortfall"
        )
    )


def holdings_drift(books: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Per account and held-or-targeted fund: current share of the budget
    against the target weight (a fund winning two categories adds up)."""
    row = lambda symbol, qty, weight: F.struct(symbol.alias("symbol"), qty.cast("bigint").alias("qty"), weight.cast("double").alias("target_weight"))
    held = F.transform("held", lambda p: row(p["symbol"], p["qty"], F.lit(None)))
    wanted = F.transform("wanted", lambda t: row(t["symbol"], F.lit(None), t["weight"]))
    both = books.select("account_id", "budget", F.inline(F.concat(held, wanted))).groupBy("account_id", "budget", "symbol").agg(
        F.sum("qty").alias("qty"), F.sum("target_weight").alias("target_weight"))
    closes = latest_bar(bars, as_of).select("symbol", "close")
    return (
        both.join(closes, "symbol", "left")
        .select(
            "account_id",
            "symbol",
            F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("qty"),
            "close",
            "budget",
            F.coalesce(F.col("target_weight"), F.lit(0.0)).alias("target_weight"),
        )
        .withColumn("held_value", F.col("qty").cast("double") * F.col("close"))
        .withColumn("held_weight", F.try_divide(F.col("held_value"), F.col("budget").cast("double")))
        .withColumn("drift", F.col("held_weight") - F.col("target_weight"))
        .select(
            "account_id",
            "symbol",
            "qty",
            "close",
            "held_value",
            "budget",
            "held_weight",
            "target_weight",
            "drift",
        )
    )


def account_valuation_history(totals: DataFrame) -> DataFrame:
    """Per well-formed balance reply: total, cash, budget and the change of
    total since the account's previous well-formed reply."""
    w = Window.partitionBy("account_id").orderBy("fetched_at")
    return totals.select(
        "account_id",
        "fetched_at",
        "total",
        "cash",
        "budget",
        (F.col("total") - F.lag("total").over(w)).alias("total_change"),
    )


def order_ack_summary(acks: DataFrame) -> DataFrame:
    """Per account: orders accepted, rejected and unreadable, last send time and
    the distinct codes of rejected orders."""
    rejected = ~F.col("accepted") & F.col("readable")
    return acks.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
        F.count(F.when(rejected, 1)).alias("n_rejected"),
        F.count(F.when(~F.col("readable"), 1)).alias("n_unreadable"),
        F.max("sent_at").alias("last_sent_at"),
        F.array_sort(F.collect_set(F.when(rejected, F.col("code")))).alias("codes"),
    )
