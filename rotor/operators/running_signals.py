"""Momentum score and relative volatility carried on from bar to bar.

What both signals need of a fund's history fits in one row: its last 55 closes, the two
sums of the weighted mean and the newest bar's base. New bars fold into that row, so a
day's bars cost a day's work. Folding a whole history from nothing gives the same row,
which is how a late or revised bar is taken up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotor.functions.columns import computed_once, nan_to_null
from rotor.operators.indicators import ANNUAL_FACTOR, MOMENTUM_PERIODS, VOLATILITY_PERIOD

STATE = "struct<closes:array<double>,num:double,den:double,base:double>"


def _extended(state: Column, bar: Column) -> Column:
    """The state one bar later."""
    r, longest = VOLATILITY_PERIOD / (VOLATILITY_PERIOD + 1.0), max(MOMENTUM_PERIODS)
    last = F.try_element_at(state["closes"], F.lit(-1))
    base = F.greatest(bar["low"], last)
    x = F.greatest(bar["high"], last) - base
    closes = F.concat(state["closes"], F.array(bar["close"]))
    values = {
        "closes": F.slice(closes, F.greatest(F.size(closes) - longest + 1, F.lit(1)), longest),
        "num": state["num"] * r + F.coalesce(x, F.lit(0.0)),
        "den": state["den"] * r + F.when(x.isNotNull(), 1.0).otherwise(0.0),
        "base": base,
    }
    return F.struct(*[v.alias(k) for k, v in values.items()]).cast(STATE)


def folded(bars: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Per symbol of the bars: trade_date of its newest one, and `state`, carried on from
    `states` (one row per symbol), or from nothing. The bars are one per symbol and day, and
    all later than the state. A symbol's list of bars is bounded by the calendar."""
    bar = F.struct("trade_date", *[nan_to_null(c).alias(c) for c in ("high", "low", "close")])
    lists = bars.groupBy("symbol").agg(F.max("trade_date").alias("trade_date"), F.sort_array(F.collect_list(bar)).alias("bars"))
    nothing = F.expr("named_struct('closes', array(), 'num', 0d, 'den', 0d, 'base', null)").cast(STATE)
    start = nothing
    if states is not None:
        lists = lists.join(states.select("symbol", F.col("state").alias("before")), "symbol", "left")
        start = F.coalesce("before", nothing)
    return computed_once(lists, state=F.aggregate("bars", start, _extended)).select("symbol", "trade_date", "state")


def signals(states: DataFrame) -> DataFrame:
    """symbol, trade_date, score and volatility of each state."""
    closes, total = F.col("state.closes"), F.lit(0.0)
    for p in MOMENTUM_PERIODS:
        frame = F.slice(closes, -p, p)
        whole = (F.size(closes) >= p) & ~F.exists(frame, lambda c: c.isNull())
        total += F.when(whole, F.try_divide(F.element_at(closes, -1), F.try_element_at(closes, F.lit(-p))) - 1)
    mean = F.try_divide("state.num", "state.den")
    score = total / len(MOMENTUM_PERIODS) * ANNUAL_FACTOR
    return states.select("symbol", "trade_date", score.alias("score"), F.try_divide(mean, F.col("state.base")).alias("volatility"))
