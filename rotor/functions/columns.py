"""Null handling, safe arithmetic and strict JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that a spreadsheet export means as "missing" (the default
# missing-value tokens of pandas' CSV reader), matched exactly.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def missing_to_null(col: str | Column) -> Column:
    """Null for a null cell or one that is exactly a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(col: str | Column) -> Column:
    """Turn NaN into null; Spark orders NaN above every number otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_nan(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.isnan(c), F.lit(False))


def whole_json(text: str | Column, schema: str) -> Column:
    """The one JSON value that a text holds, null when there is text around it, a
    second value, or an end missing. `from_json` alone reads the first value only."""
    text = F.col(text) if isinstance(text, str) else text
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>")
    only = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))  # names the parsed text once
    return F.get(only, F.lit(0))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row. Spark copies the expression of a plain
    column into every filter and function that uses it, so a decoded reply would be decoded
    again for each; it doesn't copy what comes out of a generator."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
