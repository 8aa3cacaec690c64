"""The stored bars: what deliveries come to, kept current by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotor.operators.bars import BAR_VALUES, invalid_reason
from rotor.sources.keyed_table import KeyedTable

BAR = ["symbol", "trade_date"]


class BarTables:
    """The tables of one folder: `bars` has the newest valid delivery of each symbol and day,
    `quarantine` every invalid one with the reason, and `rejected` the replies that could not
    be read. All lie in buckets by symbol and in one part for each year.

    With ``sources``, rows name the `source` they come from, and of two that were fetched at
    the same time the one from `bars` counts."""

    def __init__(self, spark: SparkSession, folder: str, sources: bool = False, buckets: int | None = None):
        self.columns = [*BAR, *BAR_VALUES, "fetched_at", *(["source"] if sources else [])]
        preferred = F.when(F.col("source") == "bars", 1).otherwise(0) if sources else F.lit(0)
        newest, each = F.unix_micros("fetched_at") * 2 + preferred, [*BAR, "fetched_at", *self.columns[8:]]
        self.bars = KeyedTable(spark, f"{folder}/bars", BAR, newest, F.year("trade_date"), buckets)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", each, F.lit(0), F.year("trade_date"), buckets)
        self.rejected = KeyedTable(spark, f"{folder}/rejected", ["symbol", "fetched_at"], F.lit(0), F.year("fetched_at"), buckets)

    def upsert(self, deliveries: DataFrame) -> list[int]:
        """Merge deliveries; returns the years of valid bars that were written anew."""
        judged = deliveries.select(*self.columns, invalid_reason().alias("reason"))
        self.quarantine.upsert(judged.where(F.col("reason").isNotNull()))
        return self.bars.upsert(judged.where(F.col("reason").isNull()).drop("reason"))

    def read(self) -> DataFrame:
        """The valid bars."""
        stored = self.bars.read()
        if stored is None:
            kind = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint, fetched_at timestamp, source string"
            stored = self.bars.spark.createDataFrame([], kind)
        return stored.select(*self.columns)
