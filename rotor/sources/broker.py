"""Broker replies: asset balances, holdings and order acknowledgements.

A malformed reply never becomes rows: a lost holding read as "sold" would be
bought again, and shifted balance labels would mis-size every buy. Malformed
replies are kept aside with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotor.functions.columns import computed_once, whole_json

# Positions of the reply objects that the rotation reads: bonds, repo, cash.
BONDS_POS = 2
REPO_POS = 6
CASH_POS = 16
# 18 asset classes followed by a total.
BALANCE_OBJECTS = 19
ASSET_CLASSES = 18
# Fields of each balance object, in payload order.
BALANCE_FIELDS = ("cost", "valuation", "pnl", "loan", "net_assets", "share_pct")
# Message code of an accepted order.
ACCEPTED_CODE = "APBK0013"

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

# Variants keep the JSON type of a value: a number is not integer text.
_BALANCE_SCHEMA = "struct<output1:array<map<string,variant>>>"
POSITION_FIELDS = ("pdno", "prdt_name", "hldg_qty", "evlu_pfls_rt")
_HOLDINGS_SCHEMA = f"struct<output1:array<struct<{','.join(f'{name}:variant' for name in POSITION_FIELDS)}>>>"


def _text(value: Column) -> Column:
    """The text that a JSON value is, null for a value of another type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _once(replies: DataFrame, keys: list[str]) -> DataFrame:
    """Landed repeats (equal in ``keys``) are identical; keep one."""
    return replies.dropDuplicates(keys)


# ---------------------------------------------------------------- balances


def _balance_shape(objects: Column) -> Column:
    """Null when well-formed, else the reason."""

    def object_ok(vals: Column) -> Column:
        first_five = F.forall(F.slice(vals, 1, 5), lambda v: F.coalesce(v.rlike(INTEGER_TEXT), F.lit(False)))
        sixth = F.coalesce(F.try_element_at(vals, F.lit(6)).rlike(DECIMAL_TEXT), F.lit(False))
        return (F.size(vals) == 6) & first_five & sixth

    return (
        F.when(objects.isNull(), F.lit("unreadable"))
        .when(F.size(objects) != BALANCE_OBJECTS, F.concat(F.lit("objects="), F.size(objects).cast("string")))
        .when(~F.forall(objects, object_ok), F.lit("bad_fields"))
    )


def decode_balances(balance_replies: DataFrame) -> DataFrame:
    """Per reply: each object's texts in order, null for a value that is no text, and
    ``reason`` (null when well-formed)."""
    objects = F.transform(whole_json("body", _BALANCE_SCHEMA)["output1"], lambda m: F.transform(F.map_values(m), _text))
    read = computed_once(balance_replies.select("account_id", "fetched_at", "body"), _objects=objects)
    return computed_once(read.drop("body"), reason=_balance_shape(F.col("_objects")))


def _asset_rows(decoded: DataFrame) -> DataFrame:
    exploded = decoded.where(F.col("reason").isNull()).select(
        "account_id",
        "fetched_at",
        F.posexplode(F.slice("_objects", 1, ASSET_CLASSES)).alias("class_pos", "_obj"),
    )
    vals = F.col("_obj")
    return exploded.select(
        "account_id",
        "fetched_at",
        F.col("class_pos").cast("int").alias("class_pos"),
        *[vals[i].cast("bigint").alias(name) for i, name in enumerate(BALANCE_FIELDS[:5])],
        vals[5].cast("double").alias("share_pct"),
    )


def parse_account_assets(balance_replies: DataFrame) -> DataFrame:
    """One row per asset class of each well-formed balance reply, labelled by
    position; field names are ignored, field order is not."""
    return _asset_rows(decode_balances(_once(balance_replies, ["account_id", "fetched_at"])))


def rejected_balances(balance_replies: DataFrame) -> DataFrame:
    return (
        decode_balances(_once(balance_replies, ["account_id", "fetched_at"]))
        .where(F.col("reason").isNotNull())
        .select("account_id", "fetched_at", "reason")
    )


def newest_replies(replies: DataFrame) -> DataFrame:
    """Per account, its newest reply (greatest fetched_at)."""
    return replies.groupBy("account_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body")
    )


def balance_totals(assets: DataFrame) -> DataFrame:
    """Per (account, reply): total, cash, repo and the tradable budget (all but bonds)."""
    v = F.col("valuation")
    return assets.groupBy("account_id", "fetched_at").agg(
        F.sum(v).cast("bigint").alias("total"),
        F.sum(F.when(F.col("class_pos") == CASH_POS, v)).cast("bigint").alias("cash"),
        F.sum(F.when(F.col("class_pos") == REPO_POS, v)).cast("bigint").alias("repo"),
        F.sum(F.when(F.col("class_pos") != BONDS_POS, v)).cast("bigint").alias("budget"),
        F.sum(F.when(F.col("class_pos") == BONDS_POS, v)).cast("bigint").alias("bonds"),
    )


def newest_balance_totals(balance_replies: DataFrame) -> DataFrame:
    """Totals of each account's newest balance reply; none when it is malformed."""
    return balance_totals(_asset_rows(decode_balances(newest_replies(balance_replies))))


# ---------------------------------------------------------------- holdings


def decode_holdings(position_replies: DataFrame) -> DataFrame:
    """Per reply: its positions, every field as the text it is in the reply, and
    ``reason`` (null when well-formed)."""
    fields = lambda p: F.struct(*[_text(p[name]).alias(name) for name in POSITION_FIELDS])
    positions = F.transform(whole_json("body", _HOLDINGS_SCHEMA)["output1"], lambda p: F.when(p.isNotNull(), fields(p)))

    def position_ok(p: Column) -> Column:
        return F.coalesce(
            p["pdno"].isNotNull()
            & p["prdt_name"].isNotNull()
            & p["hldg_qty"].rlike(INTEGER_TEXT)
            & p["evlu_pfls_rt"].rlike(DECIMAL_TEXT),
            F.lit(False),
        )

    parsed = F.col("_positions")
    reason = F.when(parsed.isNull(), F.lit("unreadable")).when(
        ~F.forall(parsed, position_ok), F.lit("bad_position")
    )
    read = computed_once(position_replies.select("account_id", "fetched_at", "body"), _positions=positions)
    return computed_once(read.drop("body"), reason=reason)


def _readable(decoded: DataFrame) -> DataFrame:
    """account_id, fetched_at and the typed positions of each well-formed reply."""

    def typed(p: Column) -> Column:
        return F.struct(
            p["pdno"].alias("symbol"),
            p["prdt_name"].alias("name"),
            p["hldg_qty"].try_cast("bigint").alias("qty"),
            p["evlu_pfls_rt"].try_cast("double").alias("pnl_pct"),
        )

    return decoded.where(F.col("reason").isNull()).select("account_id", "fetched_at", F.transform("_positions", typed).alias("positions"))


def parse_holdings(position_replies: DataFrame) -> DataFrame:
    """One row per position of each well-formed holdings reply (qty 0 kept)."""
    decoded = decode_holdings(_once(position_replies, ["account_id", "fetched_at"]))
    return _readable(decoded).select("account_id", "fetched_at", F.inline("positions"))


def rejected_holdings(position_replies: DataFrame) -> DataFrame:
    return (
        decode_holdings(_once(position_replies, ["account_id", "fetched_at"]))
        .where(F.col("reason").isNotNull())
        .select("account_id", "fetched_at", "reason")
    )


def newest_holdings(position_replies: DataFrame) -> DataFrame:
    """Per account whose newest holdings reply is well-formed: the list of its positions."""
    return _readable(decode_holdings(newest_replies(position_replies)))


# ---------------------------------------------------------------- orders


def decode_order_acks(order_replies: DataFrame) -> DataFrame:
    """One row per order: code, message, accepted and whether the body read."""
    once = computed_once(_once(order_replies, ["order_id"]), _reply=whole_json("body", "variant"))
    return once.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "account_id",
        F.col("seq").cast("int").alias("seq"),
        "sent_at",
        F.try_variant_get("_reply", "$.msg_cd", "string").alias("code"),
        F.try_variant_get("_reply", "$.msg1", "string").alias("message"),
        F.col("_reply").isNotNull().alias("readable"),
    ).withColumn("accepted", F.coalesce(F.col("code") == F.lit(ACCEPTED_CODE), F.lit(False)))


def parse_order_acks(order_replies: DataFrame) -> DataFrame:
    """Code, message and accepted flag per order; a missing code is a rejection
    and a body that is not JSON gives null code and message."""
    return decode_order_acks(order_replies).select(
        "order_id", "account_id", "seq", "sent_at", "code", "message", "accepted"
    )
