"""Why funds are not picked, and which sheet rows need mending."""

import pytest
from pyspark.sql import functions as F

from rotor.operators import sheets
from rotor.operators import universe as U
from rotor.plans import jobs

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selected_items_are_the_universe(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = jobs.explain_screen(spark, data_dir)
    assert found.count() == jobs.parse_listing(spark, data_dir).count()
    chosen = found.where("selected").select("snapshot_id", "symbol", "name")
    assert_same(chosen.toPandas(), jobs.select_universe(spark, data_dir).toPandas())


def test_reasons(spark):
    brand, word, code = U.BRANDS[0], U.EXCLUDED_WORDS[0], U.ALLOWED_CODES[0]
    rows = [
        (1, 0, "A", 2, f"{brand} x", 10, 100, True), (1, 1, "B", 2, f"{brand} {word}{word}", 5, 10, True),
        (1, 2, code, 1, "other", 1, 1, True), (1, 3, "C", None, None, None, None, True), (1, 4, "D", 2, word, 9, 9, False),
    ]  # invented items
    df = spark.createDataFrame(rows, "snapshot_id long, item_pos int, symbol string, tab_code int, name string, volume long, market_cap long, complete boolean")
    got = {r.item_pos: (r.selected, r.reasons) for r in U.explain_screen(df).collect()}
    assert got == {
        0: (True, []), 1: (False, ["market_cap", "volume", "word"]), 2: (True, ["brand", "tab"]),
        3: (False, ["brand", "market_cap", "tab", "volume", "word"]), 4: (False, ["incomplete"]),
    }
    words = {r.item_pos: r.words for r in U.explain_screen(df).collect()}
    assert word in words[1] and words[1] == sorted(set(words[1])) and words[4] == [] and words[3] == []


def test_sheet_rows_to_mend(spark):
    rows = [
        (1, 0, "A", "bond"), (1, 1, "B", "Bo nd\u3000"), (1, 2, "B", "gold"), (1, 3, None, None), (1, 4, "C", "café"),
        (1, 5, "D", "CAFÉ"), (2, 0, "A", "BOND"), (2, 1, "E", "gold"), (2, 2, "F", "gold"),
    ]  # an invented sheet
    candidates = spark.createDataFrame(rows, "sheet_id long, row_no long, symbol string, category string").withColumn("name", F.lit("x"))
    scores = spark.createDataFrame([(s, 1.0 if s != "E" else None) for s in "ABCDE"], "symbol string, score double")
    got = {(r.sheet_id, r.row_no): r.issues for r in sheets.check_sheets(candidates, scores, spark.createDataFrame([("D",)], "symbol string")).collect()}
    assert got == {
        (1, 0): ["split_category"], (1, 1): ["repeated_fund", "split_category"], (1, 2): ["repeated_fund"], (1, 3): ["no_category", "no_symbol"],
        (1, 4): ["split_category"], (1, 5): ["split_category", "stale"], (2, 1): ["no_score"], (2, 2): ["no_bars"],
    }


def test_check_sheets_job(spark, data_root):
    found = jobs.check_sheets(spark, f"{data_root}/odd")
    assert found.columns == ["sheet_id", "row_no", "symbol", "category", "issues"]
    missing = jobs.unpriced_candidates(spark, f"{data_root}/odd")
    listed = found.where(F.arrays_overlap("issues", F.array(F.lit("no_symbol"), F.lit("no_bars"))))
    assert_same(listed.select("sheet_id", "row_no").toPandas(), missing.select("sheet_id", "row_no").toPandas())
