"""Raw fund-listing snapshots: ``{"result": {"etfItemList": [item, ...]}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotor.functions.columns import computed_once, whole_json

# Listing item keys and the names they are given here.
ITEM_FIELDS = (
    ("itemcode", "symbol", "string"),
    ("etfTabCode", "tab_code", "int"),
    ("itemname", "name", "string"),
    ("amonut", "traded_value", "bigint"),
    ("quant", "volume", "bigint"),
    ("marketSum", "market_cap", "bigint"),
)

_SCHEMA = "struct<result:struct<etfItemList:array<map<string,string>>>>"


def listing_items(listing_snapshots: DataFrame) -> DataFrame:
    """One row per listed item (item_pos 0-based), its raw key/value map kept, and
    n_keys, the number of distinct keys among all items of its snapshot.

    A body that is not JSON of the expected shape fails the job: a silently
    empty listing would empty the screened universe.
    """
    items = whole_json("body", _SCHEMA)["result"]["etfItemList"]
    read = computed_once(listing_snapshots.select("snapshot_id", "taken_at", "body"), _items=items)
    checked = F.when(
        F.col("_items").isNull(), F.raise_error(F.concat(F.lit("unreadable listing snapshot "), F.col("snapshot_id").cast("string")))
    ).otherwise(F.col("_items"))
    keys = F.aggregate("_items", F.array().cast("array<string>"), lambda known, item: F.array_union(known, F.map_keys(item)))
    counted = computed_once(read, n_keys=F.size(keys))
    return counted.select("snapshot_id", "taken_at", "n_keys", F.posexplode(checked).alias("item_pos", "item"))


def parse_listing(listing_snapshots: DataFrame) -> DataFrame:
    """Typed listing items with a ``complete`` flag.

    An item is complete when it carries every key that any item of its snapshot
    carries and none of its values is null, counting keys that are not kept.
    """
    has_null = F.exists(F.map_values("item"), lambda v: v.isNull())
    return listing_items(listing_snapshots).select(
        "snapshot_id",
        "item_pos",
        *[F.col("item")[key].try_cast(kind).alias(name) for key, name, kind in ITEM_FIELDS],
        ((F.size("item") == F.col("n_keys")) & ~has_null).alias("complete"),
    )
