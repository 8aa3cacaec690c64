"""Checks of the hand-kept candidate sheets before a run."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The function below runs in Python workers; ship it by value so that workers need not
# have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def plain_spelling(texts: pd.Series) -> pd.Series:
    """A text in composed characters, without white space and regardless of case."""
    compose = lambda text: unicodedata.normalize("NFC", text)
    return texts.map(lambda text: compose("".join(compose(text).split()).casefold()), na_action="ignore")


def check_sheets(candidates: DataFrame, scores: DataFrame, stale: DataFrame) -> DataFrame:
    """The candidate rows that a person should mend, with all their issues.

    ``scores`` has a row for each symbol with bars, ``stale`` the symbols whose newest bar is
    old. A category typed in two spellings counts as two and shrinks every weight of its sheet."""
    spellings = candidates.select("category").distinct().withColumn("plain", plain_spelling("category"))
    rows = candidates.join(spellings, "category", "left")
    rows = rows.join(scores.select("symbol", "score", F.lit(True).alias("priced")), "symbol", "left")
    rows = rows.join(stale.select("symbol", F.lit(True).alias("old")), "symbol", "left")
    typed, alike = F.col("symbol").isNotNull(), Window.partitionBy("sheet_id", "plain")
    issues = {
        "no_symbol": ~typed,
        "no_bars": typed & F.col("priced").isNull(),
        "no_score": F.col("priced") & F.col("score").isNull(),
        "stale": F.col("old"),
        "no_category": F.col("category").isNull(),
        "repeated_fund": typed & (F.count("*").over(Window.partitionBy("sheet_id", "symbol")) > 1),
        "split_category": F.min("category").over(alike) != F.max("category").over(alike),
    }
    found = F.sort_array(F.array_compact(F.array(*[F.when(applies, F.lit(issue)) for issue, applies in issues.items()])))
    return rows.withColumn("issues", found).where(F.size("issues") > 0).select("sheet_id", "row_no", "symbol", "category", "issues")
