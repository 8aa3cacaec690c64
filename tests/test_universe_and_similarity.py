"""The fund screen, correlations against a brute-force version, clustering."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotor.operators import similarity as S
from rotor.operators import universe as U
from rotor.plans import jobs
from rotor.sources import listing

from .compare import assert_same

TS = dt.datetime(2024, 1, 5)


def test_screen(spark):
    def item(code, tab, name, cap, vol):
        return {"itemcode": code, "etfTabCode": tab, "itemname": name, "amonut": 1, "quant": vol, "marketSum": cap}

    # made-up listing snapshot
    items = [
        item("100001", 2, "KODEX 반도체", 400, 400),
        item("100002", 2, "TIGER 배당성장", 500, 500),
        item("100003", 2, "OTHER 반도체", 300, 300),
        item("100004", 2, "TIGER 자동차", 200, 200),
        item("100005", 2, "KODEX 철강", 100, 100),
        item("100006", 4, "TIGER 미국테크", 50, 50),
        item("114800", 3, "OTHER 선물", 1, 1),
        item("069500", 1, "KODEX 200", 900, None),
    ]
    df = spark.createDataFrame(
        [(1, TS, json.dumps({"result": {"etfItemList": items}}))], "snapshot_id bigint, taken_at timestamp, body string"
    )
    complete = U.drop_incomplete_listing(listing.parse_listing(df))
    picked = sorted(r["symbol"] for r in U.select_universe(complete).collect())
    assert picked == ["100001", "100006", "114800"]
    stats = {r["tab_code"]: (r["median_cap"], r["mean_volume"]) for r in U.listing_tab_stats(complete).collect()}
    assert stats[2] == (300.0, 300.0)


def _series_rows(values):
    start = dt.date(2024, 1, 1)
    return [(sym, start + dt.timedelta(days=i), float(v)) for sym, vs in values.items() for i, v in enumerate(vs) if v is not None]


def test_correlation_small_cases(spark):
    series = spark.createDataFrame(
        _series_rows({"X": [1.0, 2.0, 3.0, 4.0], "Y": [1.0, 3.0, 2.0, None], "Z": [5.0, 5.0, 5.0, 5.0]}),
        "symbol string, trade_date date, value double",
    )
    members = spark.createDataFrame([(1, s) for s in "XYZ"], "sheet_id bigint, symbol string")
    got = {(r["symbol_a"], r["symbol_b"]): (r["n_obs"], r["corr"]) for r in S.correlation_matrix(series, members).collect()}
    assert len(got) == 9
    assert got[("X", "Y")][0] == 3 and got[("X", "Y")][1] == pytest.approx(0.5)
    assert got[("Y", "X")] == got[("X", "Y")]
    assert got[("X", "X")][1] == pytest.approx(1.0)
    assert all(got[p][1] is None for p in got if "Z" in p)


def test_universe_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    names = [f"S{i:02d}" for i in range(9)]
    values = {}
    for i, n in enumerate(names):
        base = rng.normal(size=40)
        v = list(base + (rng.normal(size=40) if i % 2 else 0))
        for k in rng.choice(40, size=8, replace=False):
            v[int(k)] = None  # gaps
        values[n] = v
    values["S08"] = [2.0] * 40  # constant
    series = spark.createDataFrame(_series_rows(values), "symbol string, trade_date date, value double")
    got = {(r["symbol_a"], r["symbol_b"]): (r["n_obs"], r["corr"]) for r in S.universe_correlation(series, block_size=4).collect()}
    for a in names:
        for b in names:
            if not a < b:
                continue
            xs = [(x, y) for x, y in zip(values[a], values[b]) if x is not None and y is not None]
            n_obs, corr = got[(a, b)]
            assert n_obs == len(xs)
            x, y = np.array(xs).T
            if np.ptp(x) == 0 or np.ptp(y) == 0:
                assert corr is None
            else:
                assert corr == pytest.approx(float(np.corrcoef(x, y)[0, 1]), rel=1e-9, abs=1e-12)


def test_blocks_do_not_change_the_pairs(spark, data_root):
    series = S.range_series(jobs._bars(spark, f"{data_root}/sf0.01")).where("trade_date >= '2024-01-01'").cache()
    whole, cut = (sorted((r.symbol_a, r.symbol_b, r.n_obs, r.corr) for r in S.universe_correlation(series, size).collect()) for size in (1000, 4))
    series.unpersist()
    assert len(whole) > 100 and all(a < b for a, b, *_ in cut)
    assert [r[:3] for r in cut] == [r[:3] for r in whole]
    assert all(x[3] == pytest.approx(y[3]) for x, y in zip(cut, whole))


def test_series_are_not_shuffled_per_pair_of_blocks(spark):
    """Made-up series: the blocks are stored once and read for each pair; a nearly constant
    stretch on a high level keeps its digits."""
    draw, days = np.random.default_rng(8), [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(80)]
    values = {name: draw.normal(size=80) for name in "ABCD"}
    values["B"][40:] = 1e6 + 1e-3 * draw.normal(size=40)
    values["C"][:40] = np.nan
    rows = [(name, d, float(v)) for name in values for d, v in zip(days, values[name]) if v == v]
    found = S.universe_correlation(spark.createDataFrame(rows, "symbol string, trade_date date, value double"), 2)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.symbol_a, r.symbol_b): r for r in found.collect()}
    assert len(got) == 6 and got["B", "C"].n_obs == 40
    assert got["B", "C"].corr == pytest.approx(np.corrcoef(values["B"][40:], values["C"][40:])[0, 1], rel=1e-6)


def test_near_pairs_are_not_shuffled_per_pair_of_blocks(spark):
    """Made-up series of one shape: all pairs are near, and none needs a shuffle."""
    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(i), float(i % 7 * scale)) for scale, name in enumerate("ABC", 1) for i in range(70)]
    found = S.approx_correlated_pairs(spark.createDataFrame(rows, "symbol string, trade_date date, value double"), block_size=1)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.symbol_a, r.symbol_b, r.n_obs) for r in found.collect()) == [("A", "B", 70), ("A", "C", 70), ("B", "C", 70)]


def test_pairs_below_a_correlation_stay_out(spark):
    """Made-up series: with a least correlation, only the pairs that reach it are returned."""
    draw = np.random.default_rng(9).normal(size=(50, 6)).cumsum(axis=0)
    rows = [(f"S{j}", dt.date(2024, 1, 1) + dt.timedelta(i), float(draw[i, j])) for i in range(50) for j in range(6)]
    series = spark.createDataFrame(rows, "symbol string, trade_date date, value double")
    expected = S.universe_correlation(series, 4).where("corr >= 0.2").toPandas()
    assert 0 < len(expected) < 15
    assert_same(S.universe_correlation(series, 4, min_corr=0.2).toPandas(), expected)


def test_funds_that_move_together(spark):
    """Invented series around a few common ones, with histories of different lengths and gaps."""
    draw = np.random.default_rng(4)
    days, common = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(260)], draw.gamma(2, size=(260, 6)) * 1000
    rows = []
    for fund in range(90):
        values = common[:, fund % 6] * draw.uniform(0.1, 50) + draw.normal(size=260) * draw.choice([1, 300, 900, 5000])
        begin = draw.integers(0, 200)
        rows += [(f"{fund:03}", d, float(v)) for d, v in list(zip(days, values))[begin:begin + draw.integers(50, 260)] if draw.random() < 0.95]
    rows += [(name, d, 7.0) for name in ("flat", "also flat") for d in days]
    series = spark.createDataFrame(rows, "symbol string, trade_date date, value double")
    expected = S.universe_correlation(series).where("n_obs >= 60 and corr >= 0.8").withColumnRenamed("corr", "corr_est").toPandas()
    assert len(expected) > 100
    for size in (None, 20):
        assert_same(S.approx_correlated_pairs(series, block_size=size).toPandas(), expected)


def test_approximate_medians_lie_near_the_middle(spark):
    items = spark.range(20_001).select(F.lit(1).alias("snapshot_id"), (F.col("id") % 2).cast("int").alias("tab_code"), F.col("id").alias("volume"), (F.col("id") * 7919 % 20_011).alias("market_cap"))
    caps = items.toPandas().groupby("tab_code").market_cap
    for row in U.approx_listing_tab_stats(items).collect():
        own = np.sort(caps.get_group(row.tab_code))
        assert row.n_items == len(own) and abs(np.searchsorted(own, row.median_cap) + 1 - np.ceil(len(own) / 2)) <= np.ceil(len(own) / 100)
        assert row.mean_volume == 10_000
