"""Streams against their batch definitions, restarts, month-end history and runs."""

import tempfile

import pytest
from rotor.operators import indicators as I
from rotor.plans import jobs


def test_orders_laws(spark, data_root):
    orders = jobs.rebalance_orders(spark, f"{data_root}/sf0.01").toPandas()
    buys = orders[(orders["side"] == "BUY") & (orders["status"] == "ready")]
    assert ((buys["qty"] * buys["price"]) <= buys["amount"]).all()
    sells = orders[orders["side"] == "SELL"]
    both = set(zip(sells["account_id"], sells["symbol"])) & set(
        zip(orders[orders["side"] == "BUY"]["account_id"], orders[orders["side"] == "BUY"]["symbol"])
    )
    assert not both
    for _, g in orders.groupby("account_id"):
        assert sorted(g["seq"]) == list(range(1, len(g) + 1))
        last_sell = g[g["side"] == "SELL"]["seq"].max()
        first_buy = g[g["side"] == "BUY"]["seq"].min()
        if last_sell == last_sell and first_buy == first_buy:
            assert last_sell < first_buy
