"""Candidate weighting, selection and the rebalancing orders of a small account."""

import datetime as dt
import json

import pytest

from rotor.operators import portfolio as P
from rotor.operators import rebalance as R
from rotor.sources import broker

CANDIDATES = [
    (1, 0, "A", "fund a", "bond"),
    (1, 1, "B", "fund b", "bond"),
    (1, 2, "C", "fund c", "equity"),
    (1, 3, "D", "fund d", "equity"),
    (1, 4, "E", "fund e", "gold"),
    (1, 5, "F", "fund f", None),
]
SIGNALS = [("A", 0.01, 5.0), ("B", 0.02, 5.0), ("C", 0.04, 9.0), ("D", 0.08, None), ("E", 0.16, 0.0), ("F", 0.32, 7.0)]


@pytest.fixture()
def candidates(spark):
    return spark.createDataFrame(CANDIDATES, "sheet_id bigint, row_no bigint, symbol string, name string, category string")


@pytest.fixture()
def signals(spark):
    return spark.createDataFrame(SIGNALS, "symbol string, volatility double, score double")


@pytest.fixture()
def targets(candidates, signals):
    return P.select_targets(P.scored_watchlist(candidates, signals))


def test_selection(candidates, signals, targets):
    scored = {r["symbol"]: r for r in P.scored_watchlist(candidates, signals).collect()}
    assert scored["A"]["q25"] == pytest.approx(0.025)
    assert scored["A"]["n_categories"] == 3
    assert scored["C"]["penalty"] == pytest.approx(1.6)
    got = {r["category"]: (r["symbol"], r["weight"]) for r in targets.collect()}
    assert set(got) == {"bond", "equity"}
    assert got["bond"][0] == "A" and got["bond"][1] == pytest.approx(1 / 3)
    assert got["equity"][0] == "C" and got["equity"][1] == pytest.approx(5 / 24)
    assert sum(w for _, w in got.values()) == pytest.approx(13 / 24)


def test_zero_quartile(spark):
    cands = spark.createDataFrame(
        [(1, i, s, s, "k") for i, s in enumerate("PQRS")], "sheet_id bigint, row_no bigint, symbol string, name string, category string"
    )
    sig = spark.createDataFrame([("P", 0.0, 1.0), ("Q", 0.0, 1.0), ("R", 0.0, 1.0), ("S", 0.5, 2.0)], "symbol string, volatility double, score double")
    rows = {r["symbol"]: r for r in P.scored_watchlist(cands, sig).collect()}
    assert rows["S"]["penalty"] == float("inf") and rows["S"]["weight"] == 0.0
    assert rows["P"]["penalty"] is None and rows["P"]["weight"] is None


def test_candidate_without_bars_fails(spark, candidates):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 2))],
        "symbol string, trade_date date, open double, high double, low double, close double, volume bigint, fetched_at timestamp",
    )
    with pytest.raises(Exception, match="candidate without bars"):
        P.target_portfolio(candidates, bars, dt.date(2024, 1, 2)).collect()


def _balance_body(values):
    # made-up balance reply: 18 asset classes and a total, six text fields each
    objects = [{"a": "0", "b": str(v), "c": "0", "d": "0", "e": str(v), "f": "0.00"} for v in values]
    objects.append({"a": "0", "b": str(sum(values)), "c": "0", "d": "0", "e": "0", "f": "100.00"})
    return json.dumps({"output1": objects})


def test_rebalance_orders(spark, targets):
    values = [0] * 18
    values[0], values[2], values[6], values[8], values[16] = 400_000, 300_000, 100_000, 50_000, 450_000
    ts = dt.datetime(2024, 1, 5, 0, 0)
    balances = spark.createDataFrame([("acct", ts, _balance_body(values))], "account_id string, fetched_at timestamp, body string")
    # made-up holdings reply
    holdings_body = json.dumps(
        {
            "output1": [
                {"pdno": "A", "prdt_name": "fund a", "hldg_qty": "10", "evlu_pfls_rt": "1.5"},
                {"pdno": "C", "prdt_name": "fund c", "hldg_qty": "0", "evlu_pfls_rt": "0.0"},
                {"pdno": "E", "prdt_name": "fund e", "hldg_qty": "7", "evlu_pfls_rt": "-2.0"},
            ]
        }
    )
    positions = spark.createDataFrame([("acct", ts, holdings_body)], "account_id string, fetched_at timestamp, body string")
    accounts = spark.createDataFrame([("acct", 1)], "account_id string, sheet_id bigint")
    totals = broker.newest_balance_totals(balances)
    t = totals.first()
    assert (t["total"], t["budget"], t["cash"], t["repo"]) == (1_300_000, 1_000_000, 450_000, 100_000)
    prices = spark.createDataFrame([("C", 9000.0, dt.date(2024, 1, 4))], "symbol string, price double, price_date date")
    books = R.account_books(accounts, broker.newest_holdings(positions), targets.join(prices, "symbol", "left"), totals)
    orders = [r.asDict() for r in R.rebalance_orders(books).orderBy("seq").collect()]
    assert [(o["seq"], o["side"], o["symbol"], o["amount"], o["qty"], o["status"]) for o in orders] == [
        (1, "SELL", "E", None, 7, "ready"),
        (2, "BUY", "C", 208_333, 23, "ready"),
    ]


def test_sizing_truncates_twice(spark):
    priced = spark.createDataFrame(
        [(1, "k1", "S", "s", 0.29, 10.0, None), (1, "k2", "T", "t", 0.5, 80.0, None), (1, "k3", "U", "u", None, 1.0, None)],
        "sheet_id bigint, category string, symbol string, name string, weight double, price double, price_date date",
    )
    budgets = spark.createDataFrame([("a", 100)], "account_id string, budget bigint")
    accounts = spark.createDataFrame([("a", 1)], "account_id string, sheet_id bigint")
    holdings = spark.createDataFrame([("a", [])], "account_id string, positions array<struct<symbol string, name string, qty bigint>>")
    got = {r["symbol"]: r for r in R.size_buys(R.account_books(accounts, holdings, priced, budgets)).collect()}
    assert got["S"]["amount"] == 28 and got["S"]["qty"] == 2 and got["S"]["status"] == "ready"
    assert got["T"]["amount"] == 50 and got["T"]["qty"] == 0 and got["T"]["status"] == "zero_qty"
    assert got["U"]["amount"] is None and got["U"]["status"] == "unsized"
