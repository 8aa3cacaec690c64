"""Decoders on made-up replies, including malformed ones."""

import datetime as dt
import json

import pytest

from rotor.sources import broker, listing
from rotor.sources.watchlist import read_sheet_files, read_watchlist, sheet_cells

TS = dt.datetime(2024, 1, 5, 0, 0)
HEADER = "[['날짜', '시가', '고가', '저가', '종가', '거래량'],\n\t\t\n"


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "symbol string, fetched_at timestamp, body string")


def _balance(values, n_objects=19):
    objects = [{"p": "0", "q": str(v), "r": "0", "s": "0", "t": str(v), "u": "1.25"} for v in values][: n_objects]
    while len(objects) < n_objects:
        objects.append({"p": "0", "q": "0", "r": "0", "s": "0", "t": "0", "u": "0.00"})
    return json.dumps({"output1": objects})


def test_balance_shapes(spark):
    # made-up balance replies: one well-formed, one short by an object, one cut off
    df = spark.createDataFrame(
        [
            ("ok", TS, _balance(list(range(1, 19)) + [0])),
            ("short", TS, _balance([1] * 18, 18)),
            ("cut", TS, _balance([1] * 19)[:50]),
        ],
        "account_id string, fetched_at timestamp, body string",
    )
    assets = broker.parse_account_assets(df).orderBy("class_pos").collect()
    assert len(assets) == 18 and {r["account_id"] for r in assets} == {"ok"}
    assert [r["valuation"] for r in assets][:3] == [1, 2, 3] and assets[0]["share_pct"] == 1.25
    reasons = {r["account_id"]: r["reason"] for r in broker.rejected_balances(df).collect()}
    assert reasons == {"short": "objects=18", "cut": "unreadable"}


def test_newest_balance_wins_and_malformed_newest_gives_nothing(spark):
    older = TS - dt.timedelta(days=1)
    df = spark.createDataFrame(
        [("a", older, _balance([5] * 19)), ("a", TS, _balance([1] * 18, 18)), ("b", older, _balance([1] * 19)), ("b", TS, _balance([2] * 19))],
        "account_id string, fetched_at timestamp, body string",
    )
    totals = {r["account_id"]: r["total"] for r in broker.newest_balance_totals(df).collect()}
    assert totals == {"b": 36}


def test_holdings(spark):
    # made-up holdings replies
    good = json.dumps({"output1": [{"pdno": "069500", "prdt_name": "x", "hldg_qty": "3", "evlu_pfls_rt": "-1.5"}]})
    empty = json.dumps({"output1": []})
    bad = json.dumps({"output1": [{"pdno": "1", "prdt_name": "y", "hldg_qty": "three", "evlu_pfls_rt": "0"}]})
    df = spark.createDataFrame(
        [("g", TS, good), ("e", TS, empty), ("b", TS, bad), ("c", TS, good[:20])], "account_id string, fetched_at timestamp, body string"
    )
    rows = [(r["account_id"], r["symbol"], r["qty"], r["pnl_pct"]) for r in broker.parse_holdings(df).collect()]
    assert rows == [("g", "069500", 3, -1.5)]
    assert {r["account_id"] for r in broker.rejected_holdings(df).collect()} == {"b", "c"}
    assert {r["account_id"]: len(r["positions"]) for r in broker.newest_holdings(df).collect()} == {"g": 1, "e": 0}


def test_order_acks(spark):
    # made-up broker replies
    df = spark.createDataFrame(
        [
            (1, "a", 1, TS, json.dumps({"rt_cd": "0", "msg_cd": "APBK0013", "msg1": "ok"})),
            (1, "a", 1, TS, json.dumps({"rt_cd": "0", "msg_cd": "APBK0013", "msg1": "ok"})),
            (2, "a", 2, TS, json.dumps({"rt_cd": "1", "msg1": "error"})),
            (3, "a", 3, TS, "<html><body>502 Bad Gateway</body></html>"),
        ],
        "order_id bigint, account_id string, seq int, sent_at timestamp, body string",
    )
    got = {r["order_id"]: (r["code"], r["message"], r["accepted"]) for r in broker.parse_order_acks(df).collect()}
    assert got == {1: ("APBK0013", "ok", True), 2: (None, "error", False), 3: (None, None, False)}


def test_listing_completeness(spark):
    # made-up listing snapshot: the second item lacks a key, the third has a null
    items = [
        {"itemcode": "100001", "etfTabCode": 2, "itemname": "KODEX a", "amonut": 4, "quant": 400, "marketSum": 400},
        {"itemcode": "100002", "etfTabCode": 2, "itemname": "KODEX b", "quant": 400, "marketSum": 400},
        {"itemcode": "100003", "etfTabCode": 2, "itemname": "KODEX c", "amonut": None, "quant": 400, "marketSum": 400},
    ]
    df = spark.createDataFrame(
        [(1, TS, json.dumps({"resultCode": "success", "result": {"etfItemList": items}}))],
        "snapshot_id bigint, taken_at timestamp, body string",
    )
    got = {r["symbol"]: r["complete"] for r in listing.parse_listing(df).collect()}
    assert got == {"100001": True, "100002": False, "100003": False}


def test_watchlist_tokens(spark):
    df = spark.createDataFrame(
        [(1, 0, "069500", "NA", "채권 ", None), (1, 1, "#N/A", "x", "", None), (1, 2, "n/a", "None", "Bond", None)],
        "sheet_id bigint, row_no bigint, symbol string, name string, category string, note string",
    )
    got = [(r["symbol"], r["name"], r["category"]) for r in read_watchlist(df).orderBy("row_no").collect()]
    assert got == [("069500", None, "채권 "), (None, "x", None), (None, None, "Bond")]


def test_sheet_files(spark, tmp_path):
    # made-up sheets: other column order, quoted cells over lines, missing-value tokens, empty lines
    sheets = {
        3: '\ufeff분류,note,종목코드,종목명\r\n"a ""b"",\r\nc",x,069500, KODEX \r\n\r\nNA,"","n/a","null"\r\nbond',
        4: "종목코드,종목명,분류,note\n007000,é,채권,\"two\n\nlines\"\n,,,\n",
        5: "종목코드,종목명,분류\n",
    }
    for sheet, text in sheets.items():
        (tmp_path / f"sheet_id={sheet}").mkdir()
        (tmp_path / f"sheet_id={sheet}" / "export.csv").write_bytes(text.encode())
    got = [tuple(r) for r in read_sheet_files(spark, str(tmp_path)).orderBy("sheet_id", "row_no").collect()]
    assert got == [
        (3, 0, "069500", " KODEX ", 'a "b",\r\nc'), (3, 1, None, None, None), (3, 2, None, None, "bond"),
        (4, 0, "007000", "é", "채권"), (4, 1, None, None, None),
    ]
    with pytest.raises(ValueError, match="종목명"):
        sheet_cells("종목코드,분류\n1,2\n")
