"""Landed tables, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "price_bars",
    "quote_replies",
    "watchlist",
    "listing_snapshots",
    "accounts",
    "balance_replies",
    "position_replies",
    "order_replies",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
