"""Windows over whole symbols, and merging deliveries, get parts whose number grows with the landed bars."""

import re

import pytest

from rotor.plans import jobs


@pytest.mark.parametrize("job", [
    "relative_volatility_history",
    "explain_sells",
    "rotation_backtest",
    "target_history",
    "target_turnover",
    "sheet_rotation_returns",
    "target_forward_returns",
    "compare_rules",
])
def test_more_bars_get_more_parts(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(jobs, "BARS_PER_PART", 50)
    plan = getattr(jobs, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    parts = {int(n) for n in re.findall(r"hashpartitioning\(symbol#\d+, (\d+)\), REPARTITION_BY_NUM", plan)}
    assert parts == {-(-spark.read.parquet(f"{folder}/price_bars.parquet").count() // 50)}


@pytest.mark.parametrize("job", [
    "target_history",
    "target_turnover",
    "sheet_rotation_returns",
    "target_forward_returns",
    "compare_rules",
])
def test_deliveries_are_dealt_before_they_are_merged(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(jobs, "BARS_PER_PART", 50)
    plan = getattr(jobs, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    parts = {int(n) for n in re.findall(r"hashpartitioning\(symbol#\d+, trade_date#\d+, (\d+)\), (?:REPARTITION_BY_NUM|ENSURE)", plan)}
    assert parts == {-(-spark.read.parquet(f"{folder}/price_bars.parquet").count() // 50)}


@pytest.mark.parametrize("job", ["target_history", "target_turnover", "sheet_rotation_returns", "target_forward_returns", "compare_rules"])
def test_targets_are_selected_in_more_parts(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(jobs, "BARS_PER_PART", 50)
    plan = getattr(jobs, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    parts = {int(n) for n in re.findall(r"hashpartitioning\((?:rule#\d+, )?as_of#\d+, sheet_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)}
    assert parts == {-(-spark.read.parquet(f"{folder}/price_bars.parquet").count() // 50)}
