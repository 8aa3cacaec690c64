"""Indicators on a hand-built four-day history and on short or gappy ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rotor.operators import indicators as I

D = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
# first bar, gap up, gap down, previous close inside the range
FOUR_DAYS = [("X", D[0], 11.0, 9.0, 10.0), ("X", D[1], 13.0, 12.0, 12.0), ("X", D[2], 9.0, 8.0, 9.0), ("X", D[3], 12.0, 8.0, 11.0)]


@pytest.fixture()
def bars(spark):
    return spark.createDataFrame(
        [(s, d, None, h, lo, c, 100) for s, d, h, lo, c in FOUR_DAYS],
        "symbol string, trade_date date, open double, high double, low double, close double, volume bigint",
    )


def by_date(df, col):
    return [r[col] for r in df.orderBy("trade_date").collect()]


def test_ranges(bars):
    assert by_date(I.true_range(bars), "true_range") == [2, 3, 4, 4]
    up = I.upside_range(bars)
    assert by_date(up, "upside_range") == [2, 1, 0, 3]
    assert by_date(up, "base") == [9, 12, 12, 9]


def test_weighted_means(bars):
    atr = I.average_true_range(bars, D[3], period=1).first()["atr"]
    assert atr == pytest.approx(56 / 15)
    vol = I.relative_volatility(bars, D[3], period=1).first()["volatility"]
    assert vol == pytest.approx(28 / 135)


def test_returns_and_scores(bars):
    last = I.rolling_returns(bars, (2, 3, 5)).orderBy(F.col("trade_date").desc()).first()
    assert last["r2"] == pytest.approx(2 / 9)
    assert last["r3"] == pytest.approx(-1 / 12)
    assert last["r5"] is None
    assert I.momentum_score(bars, D[3], (2, 3)).first()["score"] == pytest.approx(17.5)
    assert I.momentum_score(bars, D[3], (2, 3), per_period=True).first()["score"] == pytest.approx(10.5)
    assert I.momentum_score(bars, D[3]).first()["score"] is None


def test_tail_momentum_accepts_short_history(bars):
    got = {r["period"]: r["momentum"] for r in I.tail_momentum(bars, D[3], (3, 5)).collect()}
    assert got[3] == pytest.approx(-1 / 36)
    assert got[5] == pytest.approx(0.02)


def _series(spark, closes, symbol="S"):
    start = dt.date(2020, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), c, c, c, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double")


def test_score_needs_55_full_bars(spark):
    closes = [100.0 + i for i in range(55)]
    short = _series(spark, closes[1:])
    full = _series(spark, closes)
    end = dt.date(2021, 1, 1)
    assert I.momentum_score(short, end).first()["score"] is None
    assert I.momentum_score(full, end).first()["score"] is not None
    holed = _series(spark, closes[:30] + [None] + closes[31:])
    assert I.momentum_score(holed, end).first()["score"] is None


def test_zero_start_close_gives_null_return(spark):
    df = _series(spark, [0.0, 5.0])
    assert I.rolling_returns(df, (2,)).orderBy("trade_date").collect()[1]["r2"] is None


def test_volatility_history_matches_direct_form(spark):
    import random

    rng = random.Random(7)
    closes = [100 + rng.uniform(-5, 5) for _ in range(80)]
    rows = []
    start = dt.date(2020, 1, 1)
    for i, c in enumerate(closes):
        high = None if i == 10 else c + rng.uniform(0, 3)  # a missing high
        rows.append(("S", start + dt.timedelta(days=i), c, high, c - rng.uniform(0, 3), c))
    df = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double")
    hist = {r["trade_date"]: r["volatility"] for r in I.relative_volatility_history(df).collect()}
    for k in (0, 9, 10, 40, 79):
        day = start + dt.timedelta(days=k)
        direct = I.relative_volatility(df, day).first()["volatility"]
        if direct is None:
            assert hist[day] is None
        else:
            assert hist[day] == pytest.approx(direct, rel=1e-12)


def test_last_n_bars_and_latest(bars):
    got = I.last_n_bars(bars, D[2], 2).orderBy("age").collect()
    assert [(r["trade_date"], r["age"]) for r in got] == [(D[2], 0), (D[1], 1)]
    assert I.latest_bar(bars, D[1]).first()["close"] == 12.0
