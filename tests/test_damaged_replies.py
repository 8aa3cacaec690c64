"""Replies made up for the test: damaged ones never count, and say why."""

import datetime as dt
import json

import pytest

from rotor.operators import indicators
from rotor.sources import broker, listing

AT = dt.datetime(2026, 1, 5, 9)
BALANCE = json.dumps({"output1": [{k: "1" for k in "fedcba"}] * 19})
HOLDINGS = json.dumps({"output1": [{"pdno": "007000", "prdt_name": "x", "hldg_qty": "3", "evlu_pfls_rt": "0.5"}]})
ACK = json.dumps({"rt_cd": "0", "msg_cd": "APBK0013", "msg1": "ok"})
LISTING = json.dumps({"result": {"etfItemList": [{"itemcode": "007000"}]}})


def damaged(body):
    return [body + " <html>", body + body, body[:-1], "", None]


def replies(spark, bodies, names="account_id string, fetched_at timestamp"):
    return spark.createDataFrame([(str(i), AT, b) for i, b in enumerate(bodies)], names + ", body string")


def test_balances_and_holdings(spark):
    numbers = BALANCE.replace('"1"', "1")
    df = replies(spark, [BALANCE, *damaged(BALANCE), numbers])
    assert {r.account_id for r in broker.parse_account_assets(df).collect()} == {"0"}
    assert broker.rejected_balances(df).count() == 6
    numbers = [HOLDINGS.replace(text, value) for text, value in (('"007000"', "7000"), ('"x"', "1"), ('"3"', "3"), ('"0.5"', "0.5"))]
    df = replies(spark, [HOLDINGS, *damaged(HOLDINGS), *numbers])
    assert {r.account_id for r in broker.parse_holdings(df).collect()} == {"0"}
    assert broker.rejected_holdings(df).count() == 9


@pytest.mark.parametrize("decode, key", [
     (broker.parse_account_assets, "account_id"),
    (broker.rejected_balances, "account_id"), (broker.newest_balance_totals, "account_id"), (broker.parse_holdings, "account_id"),
    (broker.rejected_holdings, "account_id"), (broker.newest_holdings, "account_id"), (broker.parse_order_acks, None), (listing.parse_listing, None),
])
def test_replies_are_decoded_once(spark, decode, key):
    keys = f"{key} string, fetched_at timestamp" if key else "order_id long, account_id string, seq int, sent_at timestamp, snapshot_id long, taken_at timestamp"
    df = decode(spark.createDataFrame([], f"{keys}, body string"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_order_acks(spark):
    rows = [(i, "1", i, AT, b) for i, b in enumerate([ACK, *damaged(ACK)])]
    df = spark.createDataFrame(rows, "order_id long, account_id string, seq int, sent_at timestamp, body string")
    got = {r.order_id: (r.code, r.message, r.accepted) for r in broker.parse_order_acks(df).collect()}
    assert got == {0: ("APBK0013", "ok", True), **{i: (None, None, False) for i in range(1, 6)}}


def test_listing(spark):
    read = lambda body: listing.parse_listing(spark.createDataFrame([(1, AT, body)], "snapshot_id long, taken_at timestamp, body string")).collect()
    assert len(read(LISTING)) == 1
    for body in damaged(LISTING)[:3]:
        with pytest.raises(Exception, match="unreadable listing"):
            read(body)


def test_volatility_of_a_very_long_history(spark):
    """40,000 bars, with a long gap in their prices."""
    rows, volatility = [], None
    for i in range(40_000):
        close = None if 9_000 < i < 18_000 else 100.0 + i % 7
        rows.append(("A", dt.date(1900, 1, 1) + dt.timedelta(i), close, close and close + i % 5, close and close - i % 3, close, 1))
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    got = {r.trade_date: r.volatility for r in indicators.relative_volatility_history(bars).collect()}
    assert len(got) == 40_000
    for at in (50, 5_000, 18_010, 39_999):
        as_of = rows[at][1]
        volatility = indicators.relative_volatility(bars, as_of).first().volatility
        assert got[as_of] == pytest.approx(volatility, rel=1e-9)
