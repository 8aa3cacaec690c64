"""Upserts into stored tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rotor.operators import bars as B
from rotor.operators import indicators as I
from rotor.sources.bar_tables import BarTables

from .compare import assert_same


def tables(spark):
    return BarTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=2)


def counted(spark):
    """Dates passed through unchanged, and the count of those that were computed."""
    count = spark.sparkContext.accumulator(0)

    def same(day):
        count.add(1)
        return day

    return F.udf(same, "date").asNondeterministic(), count


def test_any_order_and_repeats_leave_the_same_tables(spark, data_root):
    landed = spark.read.parquet(f"{data_root}/odd/price_bars.parquet")
    parts = landed.randomSplit([0.4, 0.6], seed=3)
    for order in ((0, 1), (1, 0, 1)):
        stored = tables(spark)
        for i in order:
            stored.upsert(parts[i])
        assert_same(stored.bars.read().toPandas(), B.merge_price_bars(landed).toPandas())
        assert_same(stored.quarantine.read().toPandas(), B.bar_quarantine(landed).toPandas())


def test_only_touched_periods_are_written(spark):
    day = lambda y, m: (dt.date(y, m, 3), dt.datetime(2026, 1, 1))
    kind = "symbol string, trade_date date, fetched_at timestamp, open double, high double, low double, close double, volume bigint"
    rows = [(s, *day(y, m), 1.0, 2.0, 1.0, 1.5, 10) for s in "ABC" for y in (2023, 2024, 2025) for m in (1, 2)]
    stored = tables(spark)
    assert stored.bars.read() is None
    assert stored.upsert(spark.createDataFrame(rows, kind)) == [2023, 2024, 2025]
    before = stored.bars.periods()
    assert stored.upsert(spark.createDataFrame(rows, kind)) == []
    late = ("B", dt.date(2024, 2, 3), dt.datetime(2026, 2, 1), 1.0, 3.0, 1.0, 2.5, 11)
    older = ("A", dt.date(2023, 1, 3), dt.datetime(2025, 1, 1), 1.0, 9.0, 1.0, 9.0, 1)
    invalid = ("C", dt.date(2025, 1, 3), dt.datetime(2026, 3, 1), 1.0, 1.0, 2.0, 1.5, 10)
    assert stored.upsert(spark.createDataFrame([late, older, invalid], kind)) == [2024]
    after = stored.bars.periods()
    assert {p for p in after if after[p] != before[p]} == {2024}
    closes = {(r.symbol, r.trade_date): r.close for r in stored.bars.read().collect()}
    assert len(closes) == 18 and closes["B", late[1]] == 2.5 and closes["A", older[1]] == 1.5
    assert [r.reason for r in stored.quarantine.read().collect()] == ["high_below_low"]


def test_a_first_upsert_computes_its_rows_once(spark):
    kind = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint, fetched_at timestamp"
    bar = lambda symbol, year, close, month=1: (symbol, dt.date(year, 1, 3), None, 2.0, 1.0, close, None, dt.datetime(2026, month, 1))
    # repeated, revised, without a symbol, without a price
    rows = [bar("A", 2024, 1.5), bar("A", 2024, 1.5), bar("A", 2024, 1.7, 2), bar(None, 2025, 1.2), bar("B", 2023, None), bar("B", 2023, float("nan"))]
    landed, (day, count) = spark.createDataFrame(rows, kind), counted(spark)
    stored = tables(spark)
    assert stored.bars.upsert(landed.withColumn("trade_date", day("trade_date")).where("close < 9")) == [2024, 2025]
    assert count.value == len(rows)
    assert_same(stored.bars.read().toPandas(), B.merge_price_bars(landed).toPandas())


def test_a_table_that_got_no_rows_is_empty(spark):
    stored = tables(spark)
    assert stored.bars.read() is None
    nothing = spark.createDataFrame([], "symbol string, trade_date date, open double, high double, low double, close double, volume bigint, fetched_at timestamp")
    assert stored.upsert(nothing) == [] == stored.upsert(nothing)
    assert stored.bars.read().collect() == [] == stored.quarantine.read().collect()
