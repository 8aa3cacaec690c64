"""Hand-kept candidate sheets."""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotor.functions.columns import missing_to_null

# Sheets are read in Python workers; ship the functions by value so that workers need
# not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header labels of a sheet's columns: fund code, fund name, category.
SHEET_LABELS = {"symbol": "종목코드", "name": "종목명", "category": "분류"}


def read_watchlist(watchlist: DataFrame) -> DataFrame:
    """Typed candidate rows: missing-cell tokens become nulls, every other text
    is kept byte for byte (no trimming, case folding or zero padding), so codes
    such as ``069500`` keep their leading zero. The free-text note is dropped."""
    return watchlist.select(
        F.col("sheet_id").cast("bigint").alias("sheet_id"),
        F.col("row_no").cast("bigint").alias("row_no"),
        missing_to_null("symbol").alias("symbol"),
        missing_to_null("name").alias("name"),
        missing_to_null("category").alias("category"),
    )


def sheet_cells(text: str) -> dict[str, list[str]]:
    """The cells of a CSV sheet, record after record, by the names used here. Columns are
    found by label; empty lines are no records, and cells missing at a record's end are empty."""
    csv.field_size_limit(sys.maxsize)
    records = [r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r]
    header = records[0] if records else []
    if lacking := [label for label in SHEET_LABELS.values() if label not in header]:
        raise ValueError(f"sheet without column {', '.join(lacking)}")
    places = {name: header.index(label) for name, label in SHEET_LABELS.items()}
    return {name: [r[at] if at < len(r) else "" for r in records[1:]] for name, at in places.items()}


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows from CSV exports in UTF-8: one file per sheet, in subfolders named
    ``sheet_id=<id>``. ``row_no`` counts a file's records from 0, also where a quoted cell
    spans lines. Cells become what ``read_watchlist`` makes of them; a file that lacks a
    column fails the job, since an empty sheet would sell what it holds."""

    def rows(batches):
        for batch in batches:
            for sheet, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = sheet_cells(text)
                count = len(cells["symbol"])
                columns = [pa.array([sheet] * count, pa.int64()), pa.array(range(count), pa.int64()), *(pa.array(c, pa.string()) for c in cells.values())]
                yield pa.RecordBatch.from_arrays(columns, ["sheet_id", "row_no", *cells])

    files = spark.read.text(folder, wholetext=True).select(F.col("sheet_id").cast("bigint"), "value")
    return read_watchlist(files.mapInArrow(rows, "sheet_id bigint, row_no bigint, symbol string, name string, category string"))
