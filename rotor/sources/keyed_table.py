"""Stored tables with one row per key, kept current by upserts.

Files are never changed. Rows lie in periods (a bar's year, say), and an upsert writes new
files for the periods in which a delivery brings something new, then adds one row for each
to a log. The log's newest row for a period names the files that count. So an upsert that
stops midway changes nothing, the same deliveries a second time write nothing, and readers
see whole upserts only. One upsert runs on a table at a time.

Within a period, rows lie in buckets by the table's first key column. Spark therefore reads
them already partitioned by it: groups, windows and joins on that column need no shuffle.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_per_key(rows: DataFrame, keys: list[str], newest: Column) -> DataFrame:
    """Of the rows of each key, the one for which ``newest`` is greatest. One ``max_by``
    per column keeps fixed-width buffers, so numbers stay in a hash aggregate."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.max_by(c, newest).alias(c) for c in others])


class KeyedTable:
    """The table in ``folder``. ``newest`` orders the rows of a key, and ``period`` tells
    the whole number of the period that a row belongs to. It must follow from the key. The
    number of buckets is that of the first upsert."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], newest: Column, period: Column, buckets: int | None = None):
        self.spark, self.folder, self.keys, self.newest, self.period = spark, folder.rstrip("/"), keys, newest, period
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def periods(self) -> dict[int, str]:
        """The folder that holds each period now."""
        log = self._stored("log")
        if log is None:
            return {}
        newest = log.groupBy("period").agg(F.max_by(F.struct("files", "buckets"), "written").alias("now")).collect()
        self.buckets = newest[0].now.buckets
        return {r.period: f"{self.folder}/{r.now.files}/period={r.period}" for r in newest}

    def read(self) -> DataFrame | None:
        """All rows; None before the first upsert."""
        places = self.periods()
        return self._read(places) if places else self._stored("columns")

    def _read(self, places: dict[int, str]) -> DataFrame:
        name = f"keyed_{hashlib.sha256(repr(sorted(places.items())).encode()).hexdigest()[:32]}"
        if not self.spark.catalog.tableExists(name):
            fields = self.spark.read.parquet(next(iter(places.values()))).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, period INT) USING parquet PARTITIONED BY (period) "
                f"CLUSTERED BY ({self.keys[0]}) SORTED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}'")
            parts = " ".join(f"PARTITION (period = {p}) LOCATION '{path}'" for p, path in places.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {parts}")
        return self.spark.table(name).drop("period")

    def upsert(self, rows: DataFrame) -> list[int]:
        """Merge deliveries into the table; returns the periods that were written anew."""
        places = self.periods()
        fresh = newest_per_key(rows, self.keys, self.newest)
        if places:
            known = self._read(places).select(*[F.col(k).alias(f"_{k}") for k in self.keys], self.newest.alias("_newest"))
            same = F.col("_newest") >= F.col("_order")
            for key in self.keys:
                same &= F.col(key) == F.col(f"_{key}")
            fresh = fresh.withColumn("_order", self.newest).join(known, same, "left_anti").drop("_order").checkpoint()
            touched = [r.period for r in fresh.select(self.period.cast("int").alias("period")).distinct().collect()]
            if not touched:
                return []
            if old := {p: places[p] for p in touched if p in places}:
                fresh = newest_per_key(fresh.unionByName(self._read(old)), self.keys, self.newest)
        written = self._write(fresh)
        if not places and not written:  # nothing has come yet: readers get a table without rows
            fresh.limit(0).write.mode("ignore").parquet(f"{self.folder}/columns")
        return written

    def _write(self, rows: DataFrame) -> list[int]:
        """Write rows as the newest files of their periods; returns these periods."""
        files = f"files-{uuid.uuid4().hex}"
        name = files.replace("-", "_")
        placed = rows.withColumn("period", self.period.cast("int")).repartition(self.buckets, self.keys[0])
        writer = placed.write.partitionBy("period").bucketBy(self.buckets, self.keys[0]).sortBy(*self.keys)
        writer.option("path", f"{self.folder}/{files}").saveAsTable(name, format="parquet")
        # the catalogue lists what was written, so the rows need no pass of their own to find their periods
        found = self.spark.sql(f"SHOW PARTITIONS {name}").select(F.split("partition", "=")[1].try_cast("int").alias("period"))
        periods = sorted(r.period for r in found.collect())
        self.spark.sql(f"DROP TABLE {name}")  # its entry in the catalogue; the files stay
        if periods:
            log = self.spark.createDataFrame([(time.time_ns(), p, files, self.buckets) for p in periods], "written long, period int, files string, buckets int")
            log.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return periods
