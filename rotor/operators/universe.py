"""Fund screen over listing snapshots.

Per snapshot: drop incomplete items, take per-tab liquidity statistics over the
rest, and keep an item when (its name passes the brand and exclusion screen,
its tab is 2 or 4, and its market cap and volume reach the tab's median and
mean) or its code contains an allow-listed code.

Scale: the tab statistics are one aggregate keyed by (snapshot, tab), joined
back as a broadcast (one row per snapshot and tab). The exact median keeps a
group's distinct values in memory; ``approx_listing_tab_stats`` is the bounded
alternative for very large listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Screen parameters, matched as case-sensitive substrings of the fund name:
# accepted brands, then excluded theme (dividend, bank, REIT, materials),
# market (global, China, India, Japan, Nasdaq-100, S&P 500) and form
# (active, synthetic, futures, hedged, leveraged, 2X) words.
BRANDS = ("KODEX", "TIGER")
EXCLUDED_WORDS = (
    "배당", "은행", "리츠", "소재",
    "글로벌", "차이나", "인도", "일본", "닥100", "P500",
    "액티브", "(합성)", "선물", "(H)", "레버리지", "2X",
)
# Listing tabs whose funds may pass the liquidity screen.
SCREENED_TABS = (2, 4)
# Codes admitted whatever the screen says (substring of the item code).
ALLOWED_CODES = (
    "465350", "304660", "385560", "411060", "114800",
    "251340", "069500", "229200", "379800", "379810",
)
# Rank error of the approximate median, as a fraction of the group size.
APPROX_RANK_ERROR = 0.01


def _contains_any(col: Column, words) -> Column:
    out = F.lit(False)
    for word in words:
        out = out | col.contains(word)
    return out


def name_passes(name: Column, brands=BRANDS, excluded=EXCLUDED_WORDS) -> Column:
    return F.coalesce(_contains_any(name, brands) & ~_contains_any(name, excluded), F.lit(False))


def code_allowed(symbol: Column, codes=ALLOWED_CODES) -> Column:
    return F.coalesce(_contains_any(symbol, codes), F.lit(False))


def drop_incomplete_listing(items: DataFrame) -> DataFrame:
    return items.where(F.col("complete")).select(
        "snapshot_id", "item_pos", "symbol", "tab_code", "name", "volume", "market_cap"
    )


def screen_names(items: DataFrame, brands=BRANDS, excluded=EXCLUDED_WORDS) -> DataFrame:
    return items.where(name_passes(F.col("name"), brands, excluded)).select("snapshot_id", "item_pos", "symbol", "name")


def allow_listed(complete: DataFrame, codes=ALLOWED_CODES) -> DataFrame:
    return complete.where(code_allowed(F.col("symbol"), codes)).select("snapshot_id", "item_pos", "symbol", "name")


def listing_tab_stats(complete: DataFrame) -> DataFrame:
    """Per (snapshot, tab): n_items, exact median market cap, mean volume.
    An item listed twice counts twice."""
    return complete.groupBy("snapshot_id", "tab_code").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile(F.col("market_cap").cast("double"), F.lit(0.5)).alias("median_cap"),
        F.avg(F.col("volume").cast("double")).alias("mean_volume"),
    )


def approx_listing_tab_stats(complete: DataFrame, rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """As ``listing_tab_stats`` with a sketch-based median whose rank lies
    within rank_error * n of the middle; n_items and mean_volume stay exact.
    The sketch merges map-side, so no group is gathered in one task."""
    # percentile_approx's rank error is n / accuracy; stay 100 times inside the bound.
    accuracy = int(round(100.0 / rank_error))
    return complete.groupBy("snapshot_id", "tab_code").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile_approx(F.col("market_cap"), 0.5, accuracy).cast("double").alias("median_cap"),
        F.avg(F.col("volume").cast("double")).alias("mean_volume"),
    )


def screen_liquidity(complete: DataFrame, tabs=SCREENED_TABS) -> DataFrame:
    """Complete items of the screened tabs reaching their tab's median cap and
    mean volume (equality passes)."""
    stats = listing_tab_stats(complete).select("snapshot_id", "tab_code", "median_cap", "mean_volume")
    return (
        complete.where(F.col("tab_code").isin(*tabs))
        .join(stats, ["snapshot_id", "tab_code"])
        .where((F.col("market_cap") >= F.col("median_cap")) & (F.col("volume") >= F.col("mean_volume")))
        .select("snapshot_id", "item_pos", "symbol", "tab_code", "market_cap", "volume", "median_cap", "mean_volume")
    )


def select_universe(
    complete: DataFrame,
    brands=BRANDS,
    excluded=EXCLUDED_WORDS,
    tabs=SCREENED_TABS,
    codes=ALLOWED_CODES,
) -> DataFrame:
    """The screened universe: (name screen AND liquidity screen) OR allow list."""
    stats = listing_tab_stats(complete).select("snapshot_id", "tab_code", "median_cap", "mean_volume")
    joined = complete.join(stats, ["snapshot_id", "tab_code"], "left")
    liquid = (
        F.col("tab_code").isin(*tabs)
        & (F.col("market_cap") >= F.col("median_cap"))
        & (F.col("volume") >= F.col("mean_volume"))
    )
    keep = (name_passes(F.col("name"), brands, excluded) & F.coalesce(liquid, F.lit(False))) | code_allowed(
        F.col("symbol"), codes
    )
    return joined.where(keep).select("snapshot_id", "symbol", "name")


def explain_screen(items: DataFrame, brands=BRANDS, excluded=EXCLUDED_WORDS, tabs=SCREENED_TABS, codes=ALLOWED_CODES) -> DataFrame:
    """Every listed item with the rules of ``select_universe`` that it fails and the excluded
    words in its name. A missing value fails each rule that needs it. An incomplete item gets
    no other reason; an allow-listed one keeps its reasons, though it is selected."""
    stats = listing_tab_stats(drop_incomplete_listing(items)).select("snapshot_id", "tab_code", "median_cap", "mean_volume")
    name = F.col("name")
    rules = {
        "brand": _contains_any(name, brands),
        "word": ~_contains_any(name, excluded),
        "tab": F.col("tab_code").isin(*tabs),
        "market_cap": F.col("market_cap") >= F.col("median_cap"),
        "volume": F.col("volume") >= F.col("mean_volume"),
    }
    failed = F.sort_array(F.array_compact(F.array(*[F.when(~F.coalesce(passed, F.lit(False)), F.lit(rule)) for rule, passed in rules.items()])))
    found = F.sort_array(F.array_distinct(F.filter(F.array(*map(F.lit, excluded)), lambda word: F.contains(name, word))))
    return (
        items.join(stats, ["snapshot_id", "tab_code"], "left")
        .withColumn("reasons", F.when(F.col("complete"), failed).otherwise(F.array(F.lit("incomplete"))))
        .withColumn("words", F.when(F.col("complete"), found).otherwise(F.array().cast("array<string>")))
        .withColumn("selected", F.col("complete") & ((F.size("reasons") == 0) | code_allowed(F.col("symbol"), codes)))
        .select("snapshot_id", "item_pos", "symbol", "name", "selected", "reasons", "words")
    )


def universe_changes(universe: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Funds entering and leaving the universe between consecutive snapshots.

    The snapshot order is taken over snapshot metadata only (one row per
    snapshot), so numbering it in one partition stays cheap.
    """
    order = Window.orderBy("taken_at", "snapshot_id")
    seq = snapshots.select("snapshot_id", "taken_at").withColumn("_n", F.row_number().over(order))
    prev = seq.select(F.col("snapshot_id").alias("prev_snapshot_id"), (F.col("_n") + 1).alias("_n"))
    pairs = seq.join(prev, "_n").select("snapshot_id", "prev_snapshot_id")
    members = universe.select("snapshot_id", "symbol").distinct()
    # One row per snapshot, but the snapshot count is not bounded: no hint,
    # adaptive execution turns the join into a broadcast from runtime sizes.
    now = members.join(pairs, "snapshot_id").withColumn("_now", F.lit(True))
    before = (
        members.withColumnRenamed("snapshot_id", "prev_snapshot_id")
        .join(pairs, "prev_snapshot_id")
        .withColumn("_before", F.lit(True))
    )
    both = now.join(before, ["snapshot_id", "prev_snapshot_id", "symbol"], "full")
    change = F.when(F.col("_before").isNull(), F.lit("added")).when(F.col("_now").isNull(), F.lit("removed"))
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("snapshot_id", "prev_snapshot_id", "symbol", "change")
    )


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot: greatest taken_at, ties to the greatest id."""
    newest = snapshots.agg(F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id")).alias("snapshot_id"))
    return snapshots.join(newest, "snapshot_id", "left_semi")


def watchlist_screen_gaps(candidates: DataFrame, items: DataFrame, universe: DataFrame) -> DataFrame:
    """Candidate rows whose fund the newest screen would not pick; ``items``
    and ``universe`` belong to the newest snapshot only."""
    picked = universe.select("symbol").distinct()
    listed = items.select("symbol").where(F.col("symbol").isNotNull()).distinct().withColumn("listed", F.lit(True))
    return (
        candidates.where(F.col("symbol").isNotNull())
        .join(picked, "symbol", "left_anti")
        .join(listed, "symbol", "left")
        .select("sheet_id", "row_no", "symbol", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))
    )
