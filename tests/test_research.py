"""Studies of the rotation against plain recomputations and small hand-worked cases."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rotor.operators import portfolio as P
from rotor.plans import jobs

D = [dt.date(2024, m, 28) for m in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_signal_strength_matches_pandas_ranks(spark, data_dir):
    ends, signals = jobs._monthly(spark, data_dir)
    rows = signals.where("trade_date = as_of and next_as_of is not null").toPandas()
    rows["outcome"] = (rows.close_next / rows.close.where(rows.close != 0)) - 1
    got = {(r.as_of, r.signal): r for r in jobs.signal_strength(spark, data_dir).collect()}
    assert len(got) == 9 * (ends.count() - 1)
    for (as_of, signal), row in got.items():
        both = rows[rows.as_of == as_of][[signal, "outcome"]].astype(float).dropna()
        assert row.n_funds == len(both)
        expected = both.rank().corr().iloc[0, 1] if len(both) > 1 else float("nan")
        assert row.rank_corr is None if pd.isna(expected) else row.rank_corr == pytest.approx(expected, abs=1e-6)


def test_targets_as_known_match_a_run_on_the_deliveries_of_that_day(spark, data_dir):
    got = jobs.target_as_known(spark, data_dir).toPandas()
    differing = sorted(set(got[~got.same_pick].as_of))
    candidates, deliveries = jobs.read_watchlist_job(spark, data_dir), spark.read.parquet(f"{data_dir}/price_bars.parquet")
    for as_of in {*differing[:2], sorted(set(got.as_of))[-1]}:
        evening = dt.datetime.combine(as_of, dt.time(15), dt.timezone.utc)
        signals = P.candidate_signals(candidates, deliveries.where(F.col("fetched_at") < F.lit(evening)), as_of)
        expected = {(r.sheet_id, r.category): (r.symbol, r.weight) for r in P.select_targets(P.scored_watchlist(candidates, signals)).collect()}
        known = got[(got.as_of == as_of) & got.known_symbol.notna()]
        assert {(r.sheet_id, r.category): r.known_symbol for r in known.itertuples()} == {k: v[0] for k, v in expected.items()}
        for r in known.itertuples():
            assert r.known_weight == pytest.approx(expected[r.sheet_id, r.category][1])


def _picks(spark, rows):
    return spark.createDataFrame(rows, "as_of date, sheet_id bigint, category string, symbol string, weight double")


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.1])
def test_proposals_match_a_walk_down_the_ranking(spark, data_root, threshold):
    data_dir = f"{data_root}/sf0.01"
    got = sorted(jobs.propose_candidates(spark, data_dir, t=threshold).collect())
    together = {frozenset((r.symbol_a, r.symbol_b)) for r in jobs.universe_correlation(spark, data_dir).collect() if r.corr is not None and r.corr >= threshold}
    chosen = []
    for place, row in enumerate(got, 1):
        cover = next((c for c in chosen if frozenset((c, row.symbol)) in together), None)
        assert (row.rank, row.chosen, row.covered_by) == (place, cover is None, cover)
        if cover is None:
            chosen.append(row.symbol)


def test_order_flow_adds_up(spark, data_dir):
    orders = jobs.rebalance_orders(spark, data_dir).where("status = 'ready'").toPandas()
    flow = jobs.order_flow(spark, data_dir).toPandas().set_index("symbol")
    assert flow.buy_qty.sum() + flow.sell_qty.sum() == orders.qty.sum()
    assert flow.n_accounts.to_dict() == orders.groupby("symbol").account_id.nunique().to_dict()
    newest = jobs.last_n_bars(spark, data_dir, n=21).join(jobs.trailing_year_bars(spark, data_dir).select("symbol", "trade_date", "volume"), ["symbol", "trade_date"])
    means = newest.groupBy("symbol").agg(F.avg("volume").alias("v"), F.count("*").alias("n")).where("n = 21").toPandas()
    for symbol, mean, _ in means.itertuples(index=False):
        if symbol in flow.index:
            assert flow.mean_volume[symbol] == pytest.approx(mean)


def test_true_range_weights(spark, data_dir):
    live = {(r.sheet_id, r.row_no): r for r in jobs.scored_watchlist(spark, data_dir).collect()}
    bars, as_of = jobs._bars(spark, data_dir), jobs._as_of(spark, data_dir, None)
    true = {r.symbol: r.volatility for r in jobs.I.relative_volatility(bars, as_of, range="true").collect()}
    rows = jobs.true_range_weights(spark, data_dir).collect()
    assert len(rows) == len(live)
    for row in rows:
        same = live[row.sheet_id, row.row_no]
        assert (row.volatility, row.weight) == pytest.approx((same.volatility, same.weight))
        assert row.true_volatility == pytest.approx(true.get(row.symbol))
