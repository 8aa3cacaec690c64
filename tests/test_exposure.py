"""What accounts hold together, why funds are sold, and which prices are missing, recomputed plainly."""

import datetime as dt

import pandas as pd
import pytest

from rotor.operators import bars as B
from rotor.operators import exposure
from rotor.plans import jobs
from rotor.sources import listing

from .compare import assert_same


def newest_items(spark, data_dir):
    snapshots = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    newest = max((r.taken_at, r.snapshot_id) for r in snapshots.select("taken_at", "snapshot_id").collect())[1]
    return listing.parse_listing(snapshots.where(f"snapshot_id = {newest}").dropDuplicates(["snapshot_id"])).orderBy("item_pos").toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_prices_match_a_walk_over_the_calendar(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    bars = spark.read.parquet(f"{data_dir}/price_bars.parquet").select("symbol", "trade_date").distinct().toPandas().dropna()
    merged = {(r.symbol, r.trade_date) for r in jobs.merge_quote_bars(spark, data_dir).select("symbol", "trade_date").collect()}
    listed = set(newest_items(spark, data_dir).symbol)
    days, expected = sorted(set(bars.trade_date)), []
    for symbol, own in bars.groupby("symbol").trade_date:
        landed, run = set(own), []
        last = days[-1] if symbol in listed else max(landed)
        for day in [*(d for d in days if min(landed) <= d <= last), None]:
            if day is not None and (symbol, day) not in merged:
                run.append(day)
            elif run:
                expected.append((symbol, run[0], run[-1], len(run), len(landed.intersection(run))))
                run = []
    got = jobs.refetch_plan(spark, data_dir).toPandas()
    assert expected
    assert_same(got, pd.DataFrame(expected, columns=["symbol", "start_date", "end_date", "n_days", "n_invalid"]))


def test_missing_prices_at_the_ends_of_a_span(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("A", 1, None), ("A", 2, 5.0), ("A", 4, 5.0), *[("B", n, 5.0) for n in (1, 2, 3, 4, 5)], ("C", 2, 5.0), ("C", 3, None), ("D", 5, None)]  # invented bars
    kind = "symbol string, trade_date date, close double, high double, low double"
    bars = spark.createDataFrame([(s, day(n), c, c, c) for s, n, c in rows], kind)
    replies = spark.createDataFrame([("A", day(3), 5.0, 5.0, 5.0), ("D", day(4), 5.0, 5.0, 5.0), ("A", day(9), 5.0, 5.0, 5.0)], kind)
    got = {tuple(r) for r in B.refetch_plan(bars, replies, spark.createDataFrame([("A",), ("A",)], "symbol string")).collect()}
    assert got == {("A", day(1), day(1), 1, 1), ("A", day(5), day(5), 1, 0), ("C", day(3), day(3), 1, 1), ("D", day(5), day(5), 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exposure_matches_pandas(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    held = jobs.open_positions(spark, data_dir).toPandas().groupby("symbol").agg(n_accounts=("account_id", "nunique"), qty=("qty", "sum"))
    close = jobs.latest_bar(spark, data_dir).toPandas().set_index("symbol").close
    bars = B.clean_bars(spark.read.parquet(f"{data_dir}/price_bars.parquet")).select("symbol", "trade_date", "volume").toPandas()
    volume = bars.astype({"volume": float}).sort_values("trade_date").groupby("symbol").tail(21).groupby("symbol").volume.mean()
    cap = newest_items(spark, data_dir).drop_duplicates("symbol", keep="last").set_index("symbol").market_cap.astype(float)
    held["value"] = held.qty * close.reindex(held.index)
    held["book_share"] = held.value / held.value.sum()
    held["market_share"] = held.value / (cap.reindex(held.index).where(lambda x: x != 0) * 1e8)
    held["days_to_sell"] = held.qty / volume.reindex(held.index).where(lambda x: x != 0)
    got = jobs.fund_exposure(spark, data_dir).toPandas()
    assert_same(got, held.reset_index())
    assert got.book_share.sum() == pytest.approx(1)


def test_every_sell_is_explained(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = jobs.explain_sells(spark, data_dir).toPandas()
    orders = jobs.rebalance_orders(spark, data_dir).where("side = 'SELL'").toPandas()
    assert_same(got, orders, ["account_id", "symbol", "qty"])
    scores = jobs.momentum_score(spark, data_dir).toPandas().set_index("symbol").score
    overtaken = got[got.reason == "overtaken"]
    assert len(overtaken)
    for row in overtaken.itertuples():
        assert len(row.replaced_by) and all(scores[s] >= row.score for s in row.replaced_by)
    assert all(len(r) == 0 for r in got[got.reason != "overtaken"].replaced_by)


def test_reasons_for_sells(spark):
    candidates = spark.createDataFrame(
        [(1, "A", "x"), (1, "A", "y"), (1, "B", "x"), (1, "C", None), (1, "D", "y"), (1, "E", "z"), (1, "F", "x"), (2, "G", "x")],
        "sheet_id long, symbol string, category string")  # an invented sheet
    targets = spark.createDataFrame([(1, "x", "W", 0.5), (1, "y", "V", 0.5), (1, "z", "E", None)], "sheet_id long, category string, symbol string, weight double")
    scores = spark.createDataFrame([("A", 1.0), ("B", 0.0), ("C", 1.0), ("D", None), ("E", 2.0), ("G", 3.0)], "symbol string, score double")
    sells = spark.createDataFrame([("1", 1, s, 7) for s in "ABCDEFG"], "account_id string, sheet_id long, symbol string, qty long")
    got = {r.symbol: (r.reason, r.replaced_by) for r in exposure.explain_sells(sells, candidates, targets, scores).collect()}
    assert got == {
        "A": ("overtaken", ["V", "W"]), "B": ("falling", []), "C": ("no_category", []), "D": ("no_score", []),
        "E": ("no_weight", []), "F": ("no_score", []), "G": ("off_sheet", []),
    }
