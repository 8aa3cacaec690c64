"""Jobs over a data folder: one function per query, each ``(spark, data_dir)``.

Each job reads the landed tables it needs from ``data_dir`` and returns a lazy
DataFrame; nothing is collected except single scalars (the default ``as_of``).
Parameters keep the defaults of the live rotation and can be overridden.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotor.operators import bars as B
from rotor.operators import exposure
from rotor.operators import history as H
from rotor.operators import indicators as I
from rotor.operators import portfolio as P
from rotor.operators import rebalance as R
from rotor.operators import research, sheets
from rotor.operators import similarity as S
from rotor.operators import universe as U
from rotor.session import work_root
from rotor.sources import broker, listing, quotes
from rotor.sources.bar_tables import BarTables
from rotor.sources.tables import read_table
from rotor.sources.watchlist import read_watchlist


# Landed bars per part where deliveries are merged and where windows sort whole symbols.
BARS_PER_PART = 500_000


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _as_of(spark, data_dir, as_of):
    return B.newest_as_of(_t(spark, data_dir, "price_bars")) if as_of is None else as_of


def _bars(spark, data_dir, as_of=None, symbols: DataFrame | None = None) -> DataFrame:
    """Clean bars, cut first to ``symbols`` (a one-column table) when given."""
    price_bars = _t(spark, data_dir, "price_bars")
    if symbols is not None:
        price_bars = price_bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return B.clean_bars(_dealt(spark, data_dir, price_bars, "symbol", "trade_date"), as_of)


def _dealt(spark, data_dir, bars: DataFrame, *keys: str) -> DataFrame:
    """Bars dealt by ``keys`` (the symbol, if none) into parts of bounded size. It takes the place
    of the shuffle that windows over whole symbols, or merging the deliveries of a day, need.
    The rows are counted in the files' footers.

    Deliveries are dealt by symbol and day before they are merged: merging them where they are
    read would take memory by the size of the files, and one symbol can hold a large share."""
    return bars.repartition(_parts(spark, data_dir), *(keys or ["symbol"]))


def _parts(spark, data_dir) -> int:
    parts = -(-_t(spark, data_dir, "price_bars").count() // BARS_PER_PART)
    return max(parts, spark.sparkContext.defaultParallelism)


# ---------------------------------------------------------------- bars


def bar_tables(spark, data_dir, name: str = "bars", sources: bool = False) -> BarTables:
    """The stored bar tables that the deliveries of a data folder are merged into."""
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return BarTables(spark, f"{work_root(spark)}/tables/{name}-{tag}", sources)


def merge_price_bars(spark, data_dir):
    """Upsert the landed deliveries into the stored bars; invalid ones go to the quarantine."""
    stored = bar_tables(spark, data_dir)
    stored.upsert(_t(spark, data_dir, "price_bars"))
    return stored.read()


def bar_quarantine(spark, data_dir):
    return B.bar_quarantine(_t(spark, data_dir, "price_bars"))


def bars_as_of(spark, data_dir, cutoff=None):
    """Without a cutoff, the newest delivery time of the table is used."""
    pb = _t(spark, data_dir, "price_bars")
    if cutoff is None:
        cutoff = pb.agg(F.max("fetched_at")).first()[0]
    return B.bars_as_of(pb, cutoff)


def merge_quote_bars(spark, data_dir):
    """Upsert landed bars and the days of quote replies into one stored table; invalid rows
    and unreadable replies are kept aside."""
    stored, replies = bar_tables(spark, data_dir, "bars-and-quotes", sources=True), _t(spark, data_dir, "quote_replies")
    stored.rejected.upsert(quotes.rejected_quote_replies(replies))
    bars = _t(spark, data_dir, "price_bars").withColumn("source", F.lit("bars"))
    days = quotes.parse_quote_replies(replies).checkpoint()  # the quarantine and the bars both read them
    stored.upsert(bars.unionByName(days.withColumn("source", F.lit("quote"))))
    return stored.read()


def bar_quality_issues(spark, data_dir):
    return B.bar_quality_issues(_t(spark, data_dir, "price_bars"))


def revised_bars(spark, data_dir):
    return B.revised_bars(_t(spark, data_dir, "price_bars"))


def stale_symbols(spark, data_dir, as_of=None, k: int = 5):
    return B.stale_symbols(_t(spark, data_dir, "price_bars"), _as_of(spark, data_dir, as_of), k)


def missing_bar_days(spark, data_dir):
    return B.missing_bar_days(_t(spark, data_dir, "price_bars"))


def refetch_plan(spark, data_dir):
    """The stretches of market days for which prices should be requested again."""
    listed = listing.parse_listing(U.newest_snapshot(_t(spark, data_dir, "listing_snapshots")))
    rows = quotes.parse_quote_replies(_t(spark, data_dir, "quote_replies"))
    return B.refetch_plan(_t(spark, data_dir, "price_bars"), rows, listed)


def quote_bar_mismatches(spark, data_dir):
    rows = quotes.parse_quote_replies(_t(spark, data_dir, "quote_replies"))
    return B.quote_bar_mismatches(rows, _t(spark, data_dir, "price_bars"))


# ---------------------------------------------------------------- indicators


def true_range(spark, data_dir):
    return I.true_range(_bars(spark, data_dir))


def upside_range(spark, data_dir):
    return I.upside_range(_bars(spark, data_dir))


def average_true_range(spark, data_dir, as_of=None, period: int = I.VOLATILITY_PERIOD):
    as_of = _as_of(spark, data_dir, as_of)
    return I.average_true_range(_bars(spark, data_dir, as_of), as_of, period)


def relative_volatility(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.relative_volatility(_bars(spark, data_dir, as_of), as_of)


def rolling_returns(spark, data_dir):
    return I.rolling_returns(_bars(spark, data_dir))


def momentum_score(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.momentum_score(_bars(spark, data_dir, as_of), as_of)


def per_period_momentum(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.momentum_score(_bars(spark, data_dir, as_of), as_of, per_period=True)


def tail_momentum(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.tail_momentum(_bars(spark, data_dir, as_of), as_of)


def latest_bar(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.latest_bar(_bars(spark, data_dir, as_of), as_of)


def last_n_bars(spark, data_dir, as_of=None, n: int = 55):
    as_of = _as_of(spark, data_dir, as_of)
    return I.last_n_bars(_bars(spark, data_dir, as_of), as_of, n)


def trailing_year_bars(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.trailing_year_bars(_bars(spark, data_dir, as_of), as_of)


def symbol_signals(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return I.symbol_signals(_bars(spark, data_dir, as_of), as_of).select(
        "symbol", "trade_date", "close", "score", "volatility"
    )


def momentum_score_history(spark, data_dir):
    return I.momentum_score_history(_bars(spark, data_dir))


def relative_volatility_history(spark, data_dir):
    return I.relative_volatility_history(_dealt(spark, data_dir, _bars(spark, data_dir)))


# ---------------------------------------------------------------- targets


def _candidates(spark, data_dir):
    return read_watchlist(_t(spark, data_dir, "watchlist"))


def read_watchlist_job(spark, data_dir):
    return _candidates(spark, data_dir)


def _scored(spark, data_dir, as_of, require_bars=False):
    candidates = _candidates(spark, data_dir)
    signals = P.candidate_signals(candidates, _t(spark, data_dir, "price_bars"), as_of)
    return P.scored_watchlist(candidates, signals, require_bars=require_bars)


def target_portfolio(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return P.target_portfolio(_candidates(spark, data_dir), _t(spark, data_dir, "price_bars"), as_of)


def risk_adjusted_target(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return P.target_portfolio(
        _candidates(spark, data_dir), _t(spark, data_dir, "price_bars"), as_of, admit="adjusted_score"
    )


def scored_watchlist(spark, data_dir, as_of=None):
    return _scored(spark, data_dir, _as_of(spark, data_dir, as_of))


def rank_candidates(spark, data_dir, as_of=None):
    return P.rank_candidates(_scored(spark, data_dir, _as_of(spark, data_dir, as_of)))


def sheet_statistics(spark, data_dir, as_of=None):
    candidates = _candidates(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    signals = P.candidate_signals(candidates, _t(spark, data_dir, "price_bars"), as_of)
    rows = candidates.join(signals, "symbol", "left")
    return P.sheet_statistics(rows)


def true_range_weights(spark, data_dir, as_of=None):
    """Every candidate's volatility and weight, live and by the true range."""
    candidates = _candidates(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    return P.true_range_weights(candidates, I.both_volatilities(_bars(spark, data_dir, as_of, candidates), as_of))


def target_weight_totals(spark, data_dir, as_of=None):
    return P.target_weight_totals(_candidates(spark, data_dir), target_portfolio(spark, data_dir, as_of))


def double_winners(spark, data_dir, as_of=None):
    return P.double_winners(target_portfolio(spark, data_dir, as_of))


def unpriced_candidates(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return P.unpriced_candidates(_candidates(spark, data_dir), _t(spark, data_dir, "price_bars"), as_of)


def check_sheets(spark, data_dir, as_of=None):
    """Rows of the sheets to mend before a run."""
    as_of, candidates = _as_of(spark, data_dir, as_of), _candidates(spark, data_dir)
    scores = I.momentum_score(_bars(spark, data_dir, as_of, candidates), as_of)
    return sheets.check_sheets(candidates, scores, stale_symbols(spark, data_dir, as_of))


# ---------------------------------------------------------------- history


def _monthly(spark, data_dir, symbols: DataFrame | None = None, volatilities=H.LIVE_VOLATILITY):
    """The month ends of all bars, and the signals at them of the given symbols."""
    ends = H.month_ends(_t(spark, data_dir, "price_bars"))
    return ends, H.monthly_signals(_dealt(spark, data_dir, _bars(spark, data_dir, symbols=symbols)), ends, volatilities)


def target_history(spark, data_dir):
    candidates = _candidates(spark, data_dir)
    _, signals = _monthly(spark, data_dir, candidates)
    return H.target_history(candidates, signals, parts=_parts(spark, data_dir)).select(
        "as_of", "sheet_id", "category", "row_no", "symbol", "score", "weight"
    )


def target_turnover(spark, data_dir):
    candidates = _candidates(spark, data_dir)
    ends, signals = _monthly(spark, data_dir, candidates)
    return H.target_turnover(candidates, H.target_history(candidates, signals, parts=_parts(spark, data_dir)), ends)


def target_forward_returns(spark, data_dir):
    candidates = _candidates(spark, data_dir)
    _, signals = _monthly(spark, data_dir, candidates)
    return H.target_forward_returns(H.target_history(candidates, signals, keep=H.FORWARD, parts=_parts(spark, data_dir)))


def sheet_rotation_returns(spark, data_dir):
    """Per sheet, the month-by-month and compounded return of its rotation."""
    return H.sheet_rotation_returns(target_forward_returns(spark, data_dir))


# ---------------------------------------------------------------- research


def compare_rules(spark, data_dir):
    candidates = _candidates(spark, data_dir)
    ends, signals = _monthly(spark, data_dir, candidates, {"volatility": "upside", "true_volatility": "true"})
    return research.compare_rules(candidates, signals, max(ends.count() - 1, 0), _parts(spark, data_dir))


def signal_strength(spark, data_dir):
    ends, signals = _monthly(spark, data_dir)
    return research.signal_strength(signals, ends)


def target_as_known(spark, data_dir):
    candidates = _candidates(spark, data_dir)
    ends, signals = _monthly(spark, data_dir, candidates)
    signals = signals.checkpoint()
    deliveries = _t(spark, data_dir, "price_bars").join(candidates.select("symbol").distinct(), "symbol", "left_semi")
    known = research.signals_as_known(deliveries, signals, ends)
    return research.target_as_known(H.target_history(candidates, known), H.target_history(candidates, signals))


def rotation_backtest(spark, data_dir, capital: float = research.CAPITAL):
    candidates = _candidates(spark, data_dir)
    ends, signals = _monthly(spark, data_dir, candidates)
    deliveries = _t(spark, data_dir, "price_bars").join(candidates.select("symbol").distinct(), "symbol", "left_semi")
    closes = B.merge_price_bars(_dealt(spark, data_dir, deliveries, "symbol", "trade_date")).select("symbol", "trade_date", "close")
    prices = H.at_month_ends(_dealt(spark, data_dir, closes), ends)
    dates = [row.as_of for row in ends.orderBy("as_of").collect()]  # twelve a year
    return research.rotation_backtest(candidates, H.target_history(candidates, signals), prices, dates, capital)


def propose_candidates(spark, data_dir, as_of=None, t: float = 0.5):
    as_of = _as_of(spark, data_dir, as_of)
    bars = _bars(spark, data_dir, as_of)
    funds = research.rising_funds(I.momentum_score(bars, as_of), as_of).checkpoint()
    series = S.range_series(bars.join(funds.select("symbol"), "symbol", "left_semi"))
    return research.propose_candidates(funds, S.universe_correlation(series, min_corr=t), t)


# ---------------------------------------------------------------- accounts


def _newest_holdings(spark, data_dir):
    return broker.newest_holdings(_t(spark, data_dir, "position_replies"))


def _totals(spark, data_dir):
    return broker.newest_balance_totals(_t(spark, data_dir, "balance_replies"))


def parse_account_assets(spark, data_dir):
    return broker.parse_account_assets(_t(spark, data_dir, "balance_replies"))


def parse_holdings(spark, data_dir):
    return broker.parse_holdings(_t(spark, data_dir, "position_replies"))


def parse_order_acks(spark, data_dir):
    return broker.parse_order_acks(_t(spark, data_dir, "order_replies"))


def account_summary(spark, data_dir):
    return R.account_summary(_totals(spark, data_dir))


def tradable_budget(spark, data_dir):
    return R.tradable_budget(_totals(spark, data_dir))


def open_positions(spark, data_dir):
    return R.open_positions(_newest_holdings(spark, data_dir).select("account_id", F.inline("positions")))


def account_valuation_history(spark, data_dir):
    assets = broker.parse_account_assets(_t(spark, data_dir, "balance_replies"))
    return R.account_valuation_history(broker.balance_totals(assets))


def order_ack_summary(spark, data_dir):
    return R.order_ack_summary(broker.decode_order_acks(_t(spark, data_dir, "order_replies")))


def account_books(spark, data_dir, targets: DataFrame, how: str | None = None) -> DataFrame:
    """Each account's positions and targets; its budget too if ``how`` says how to join it."""
    totals = None if how is None else _totals(spark, data_dir)
    return R.account_books(_t(spark, data_dir, "accounts"), _newest_holdings(spark, data_dir), targets, totals, how or "inner")


def priced_targets(spark, data_dir, as_of) -> DataFrame:
    return P.target_portfolio(_candidates(spark, data_dir), _t(spark, data_dir, "price_bars"), as_of, keep=P.PRICE)


def exit_positions(spark, data_dir, as_of=None):
    return R.exit_positions(account_books(spark, data_dir, target_portfolio(spark, data_dir, as_of)))


def enter_positions(spark, data_dir, as_of=None):
    return R.enter_positions(account_books(spark, data_dir, target_portfolio(spark, data_dir, as_of)))


def price_entries(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return R.price_entries(account_books(spark, data_dir, priced_targets(spark, data_dir, as_of)))


def size_buys(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    return R.size_buys(account_books(spark, data_dir, priced_targets(spark, data_dir, as_of), "inner"))


def rebalance_orders(spark, data_dir, as_of=None):
    """Orders of the accounts whose newest balance and holdings replies are both readable."""
    as_of = _as_of(spark, data_dir, as_of)
    return R.rebalance_orders(account_books(spark, data_dir, priced_targets(spark, data_dir, as_of), "inner"))


def order_flow(spark, data_dir, as_of=None, n: int = 21):
    as_of = _as_of(spark, data_dir, as_of)
    return research.order_flow(rebalance_orders(spark, data_dir, as_of), _bars(spark, data_dir, as_of), n)


def explain_sells(spark, data_dir, as_of=None):
    """Why the run at as_of sells each fund, and which funds took its place."""
    as_of = _as_of(spark, data_dir, as_of)
    targets = target_portfolio(spark, data_dir, as_of).checkpoint()
    sells = R.sells_by_sheet(account_books(spark, data_dir, targets, "inner")).checkpoint()
    scores = I.momentum_score(_dealt(spark, data_dir, _bars(spark, data_dir, as_of, sells)), as_of)
    return exposure.explain_sells(sells, _candidates(spark, data_dir), targets, scores)


def fund_exposure(spark, data_dir, as_of=None, n: int = 21):
    """Funds of which all accounts together hold much."""
    as_of = _as_of(spark, data_dir, as_of)
    held = exposure.held_funds(open_positions(spark, data_dir)).checkpoint()
    items = listing.parse_listing(U.newest_snapshot(_t(spark, data_dir, "listing_snapshots")))
    return exposure.fund_exposure(held, _bars(spark, data_dir, as_of, held), items, as_of, n)


def buy_cash_shortfall(spark, data_dir, as_of=None):
    """Accounts whose run would buy for more than its cash plus sell proceeds."""
    as_of = _as_of(spark, data_dir, as_of)
    orders = rebalance_orders(spark, data_dir, as_of).checkpoint()
    sold = orders.where(F.col("side") == "SELL").select("symbol")
    closes = I.latest_bar(_bars(spark, data_dir, as_of, sold), as_of).select("symbol", "close")
    return R.buy_cash_shortfall(orders, _totals(spark, data_dir), closes)


def holdings_drift(spark, data_dir, as_of=None):
    as_of = _as_of(spark, data_dir, as_of)
    books = account_books(spark, data_dir, target_portfolio(spark, data_dir, as_of), "left")
    return R.holdings_drift(books, _bars(spark, data_dir, as_of), as_of)


# ---------------------------------------------------------------- listing


def _items(spark, data_dir):
    return listing.parse_listing(_t(spark, data_dir, "listing_snapshots"))


def _complete(spark, data_dir):
    return U.drop_incomplete_listing(_items(spark, data_dir))


def parse_listing(spark, data_dir):
    return _items(spark, data_dir)


def drop_incomplete_listing(spark, data_dir):
    return _complete(spark, data_dir)


def screen_names(spark, data_dir):
    return U.screen_names(_items(spark, data_dir))


def screen_liquidity(spark, data_dir):
    return U.screen_liquidity(_complete(spark, data_dir))


def allow_listed(spark, data_dir, codes=U.ALLOWED_CODES):
    return U.allow_listed(_complete(spark, data_dir), codes)


def listing_tab_stats(spark, data_dir):
    return U.listing_tab_stats(_complete(spark, data_dir))


def approx_listing_tab_stats(spark, data_dir):
    return U.approx_listing_tab_stats(_complete(spark, data_dir))


def select_universe(spark, data_dir):
    return U.select_universe(_complete(spark, data_dir))


def explain_screen(spark, data_dir):
    return U.explain_screen(_items(spark, data_dir))


def universe_changes(spark, data_dir):
    snapshots = _t(spark, data_dir, "listing_snapshots")
    return U.universe_changes(U.select_universe(_complete(spark, data_dir)), snapshots)


def watchlist_screen_gaps(spark, data_dir):
    newest = U.newest_snapshot(_t(spark, data_dir, "listing_snapshots"))
    items = listing.parse_listing(newest)
    universe = U.select_universe(U.drop_incomplete_listing(items))
    return U.watchlist_screen_gaps(_candidates(spark, data_dir), items, universe)


# ---------------------------------------------------------------- replies


def parse_quote_replies(spark, data_dir):
    return quotes.parse_quote_replies(_t(spark, data_dir, "quote_replies"))


def reply_quarantine(spark, data_dir):
    """Every rejected raw reply with its source table and reason."""
    q = quotes.rejected_quote_replies(_t(spark, data_dir, "quote_replies")).select(
        F.lit("quote_replies").alias("source"),
        F.lit(None).cast("string").alias("account_id"),
        "symbol",
        F.col("fetched_at").alias("reply_at"),
        F.lit(None).cast("bigint").alias("order_id"),
        "reason",
    )

    def account_side(df, source):
        return df.select(
            F.lit(source).alias("source"),
            "account_id",
            F.lit(None).cast("string").alias("symbol"),
            F.col("fetched_at").alias("reply_at"),
            F.lit(None).cast("bigint").alias("order_id"),
            "reason",
        )

    b = account_side(broker.rejected_balances(_t(spark, data_dir, "balance_replies")), "balance_replies")
    p = account_side(broker.rejected_holdings(_t(spark, data_dir, "position_replies")), "position_replies")
    acks = broker.decode_order_acks(_t(spark, data_dir, "order_replies"))
    o = acks.where(~F.col("readable")).select(
        F.lit("order_replies").alias("source"),
        "account_id",
        F.lit(None).cast("string").alias("symbol"),
        F.col("sent_at").alias("reply_at"),
        "order_id",
        F.lit("not_json").alias("reason"),
    )
    return q.unionByName(b).unionByName(p).unionByName(o)


# ---------------------------------------------------------------- similarity


def _sheet_members(spark, data_dir):
    return S.sheet_symbols(_candidates(spark, data_dir))


def align_series(spark, data_dir):
    members = _sheet_members(spark, data_dir)
    return S.align_series(S.range_series(_bars(spark, data_dir, symbols=members)), members)


def correlation_matrix(spark, data_dir):
    members = _sheet_members(spark, data_dir)
    return S.correlation_matrix(S.range_series(_bars(spark, data_dir, symbols=members)), members)


def universe_correlation(spark, data_dir):
    return S.universe_correlation(S.range_series(_bars(spark, data_dir)))


def approx_correlated_pairs(spark, data_dir):
    return S.approx_correlated_pairs(S.range_series(_bars(spark, data_dir)))
