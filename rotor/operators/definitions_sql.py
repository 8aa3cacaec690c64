"""Plain-SQL statements of what several jobs return, for cross-checking.

Each statement runs in DuckDB over the landed tables registered as views under
their own names, and states a result directly from its definition (window
counts instead of running sums, explicit CASE chains), so it shares as little
as possible with the Spark implementation it checks.
"""

from __future__ import annotations

# Newest delivery per (symbol, trade_date), NaN prices as nulls.
CLEAN_BARS = """
clean AS (
  SELECT symbol, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) AS rn
        FROM price_bars) WHERE rn = 1
)"""

AS_OF = "(SELECT max(trade_date) FROM price_bars)"

# Ranges, returns and ages per bar at or before the default as_of.
BAR_FEATURES = f"""
feat AS (
  SELECT *,
    greatest(high, prev) - least(low, prev) AS true_range,
    greatest(low, prev) AS base,
    greatest(high, prev) - greatest(low, prev) AS upside_range
  FROM (
    SELECT *,
      lag(close) OVER w AS prev,
      count(*) OVER (PARTITION BY symbol) - row_number() OVER w AS age,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2
           THEN close / nullif(lag(close, 1) OVER w, 0) - 1 END AS r2,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
           THEN close / nullif(lag(close, 2) OVER w, 0) - 1 END AS r3,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
           THEN close / nullif(lag(close, 4) OVER w, 0) - 1 END AS r5,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) = 8
           THEN close / nullif(lag(close, 7) OVER w, 0) - 1 END AS r8,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) = 13
           THEN close / nullif(lag(close, 12) OVER w, 0) - 1 END AS r13,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21
           THEN close / nullif(lag(close, 20) OVER w, 0) - 1 END AS r21,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 33 PRECEDING AND CURRENT ROW) = 34
           THEN close / nullif(lag(close, 33) OVER w, 0) - 1 END AS r34,
      CASE WHEN count(close) OVER (w ROWS BETWEEN 54 PRECEDING AND CURRENT ROW) = 55
           THEN close / nullif(lag(close, 54) OVER w, 0) - 1 END AS r55
    FROM clean WHERE trade_date <= {AS_OF}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
  )
)"""

SCORE = "(r2 + r3 + r5 + r8 + r13 + r21 + r34 + r55) / 8.0 * 252.0"
PER_PERIOD_SCORE = (
    "(r2 / 2.0 + r3 / 3.0 + r5 / 5.0 + r8 / 8.0 + r13 / 13.0 + r21 / 21.0 + r34 / 34.0 + r55 / 55.0) / 8.0 * 252.0"
)


def _weighted(x: str, period: int = 55) -> str:
    r = f"({period}.0 / {period + 1}.0)"
    return f"sum({x} * pow({r}, age)) / sum(CASE WHEN {x} IS NOT NULL THEN pow({r}, age) END)"


TRUE_RANGE_SQL = f"""
WITH {CLEAN_BARS},
f AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM clean)
SELECT symbol, trade_date, greatest(high, prev) - least(low, prev) AS true_range FROM f
"""

UPSIDE_RANGE_SQL = f"""
WITH {CLEAN_BARS},
f AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM clean)
SELECT symbol, trade_date, greatest(high, prev) - greatest(low, prev) AS upside_range,
       greatest(low, prev) AS base FROM f
"""

ROLLING_RETURNS_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES.replace(f"WHERE trade_date <= {AS_OF}", "")}
SELECT symbol, trade_date, r2, r3, r5, r8, r13, r21, r34, r55 FROM feat
"""

MOMENTUM_SCORE_HISTORY_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES.replace(f"WHERE trade_date <= {AS_OF}", "")}
SELECT symbol, trade_date, {SCORE} AS score FROM feat
"""

MOMENTUM_SCORE_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, trade_date, {SCORE} AS score FROM feat WHERE age = 0
"""

PER_PERIOD_MOMENTUM_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, trade_date, {PER_PERIOD_SCORE} AS score FROM feat WHERE age = 0
"""

RELATIVE_VOLATILITY_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol,
       ({_weighted("upside_range")}) / nullif(max(CASE WHEN age = 0 THEN base END), 0) AS volatility
FROM feat GROUP BY symbol
"""

AVERAGE_TRUE_RANGE_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, {_weighted("true_range")} AS atr FROM feat GROUP BY symbol
"""

SYMBOL_SIGNALS_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol,
       max(CASE WHEN age = 0 THEN trade_date END) AS trade_date,
       max(CASE WHEN age = 0 THEN close END) AS close,
       max(CASE WHEN age = 0 THEN {SCORE} END) AS score,
       ({_weighted("upside_range")}) / nullif(max(CASE WHEN age = 0 THEN base END), 0) AS volatility
FROM feat GROUP BY symbol
"""

LATEST_BAR_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, trade_date, open, high, low, close, volume FROM feat WHERE age = 0
"""

LAST_N_BARS_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, trade_date, CAST(age AS INTEGER) AS age, high, low, close FROM feat WHERE age < 55
"""

TRAILING_YEAR_BARS_SQL = f"""
WITH {CLEAN_BARS}
SELECT symbol, trade_date, open, high, low, close, volume FROM clean
WHERE trade_date <= {AS_OF} AND trade_date >= CAST({AS_OF} - INTERVAL 1 YEAR AS DATE)
"""

TAIL_MOMENTUM_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES},
periods AS (SELECT unnest([2, 3, 5, 8, 13]) AS period),
n AS (SELECT symbol, count(*) AS n_bars FROM feat GROUP BY symbol)
SELECT f.symbol, CAST(p.period AS INTEGER) AS period,
       (max(CASE WHEN f.age = 0 THEN f.close END)
        / nullif(max(CASE WHEN f.age = least(p.period, n.n_bars) - 1 THEN f.close END), 0) - 1) / p.period AS momentum
FROM feat f JOIN n USING (symbol), periods p
GROUP BY f.symbol, p.period
"""

MERGE_PRICE_BARS_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) AS rn
  FROM price_bars
  WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
    AND NOT (high IS NOT NULL AND low IS NOT NULL AND high < low)
) WHERE rn = 1
"""

BAR_QUALITY_ISSUES_SQL = """
SELECT symbol, trade_date, fetched_at, issues, copies FROM (
  SELECT symbol, trade_date, fetched_at, count(*) AS copies,
    list_sort(list_filter([
      CASE WHEN any_value(close) IS NULL THEN 'null_close' END,
      CASE WHEN isnan(any_value(close)) THEN 'nan_close' END,
      CASE WHEN NOT isnan(any_value(close)) AND any_value(close) <= 0 THEN 'nonpositive_close' END,
      CASE WHEN any_value(high) < any_value(low) THEN 'high_below_low' END,
      CASE WHEN any_value(open) IS NULL THEN 'null_open' END,
      CASE WHEN any_value(high) IS NULL THEN 'null_high' END,
      CASE WHEN any_value(low) IS NULL THEN 'null_low' END,
      CASE WHEN any_value(volume) IS NULL THEN 'null_volume' END
    ], lambda x: x IS NOT NULL)) AS issues
  FROM price_bars GROUP BY symbol, trade_date, fetched_at
) WHERE len(issues) > 0
"""

MISSING_BAR_DAYS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM price_bars),
s AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
             count(DISTINCT trade_date) AS n_bars FROM price_bars GROUP BY symbol)
SELECT symbol, first_date, last_date, n_bars,
       (SELECT count(*) FROM days d WHERE d.trade_date BETWEEN s.first_date AND s.last_date) - n_bars AS n_missing
FROM s
"""

STALE_SYMBOLS_SQL = f"""
WITH days AS (SELECT DISTINCT trade_date FROM price_bars),
s AS (SELECT symbol, max(trade_date) AS last_date FROM price_bars WHERE trade_date <= {AS_OF} GROUP BY symbol)
SELECT symbol, last_date, lag FROM (
  SELECT symbol, last_date,
         (SELECT count(*) FROM days d WHERE d.trade_date > s.last_date AND d.trade_date <= {AS_OF}) AS lag
  FROM s) WHERE lag >= 5
"""

READ_WATCHLIST_SQL = """
SELECT sheet_id, row_no,
  CASE WHEN symbol IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                       '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE symbol END AS symbol,
  CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                     '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
  CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                         '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category
FROM watchlist
"""

# Every watchlist row with its signals, quartile, category count, penalty and weight.
SCORED_ROWS = f"""
{CLEAN_BARS}, {BAR_FEATURES},
sig AS (
  SELECT symbol, max(CASE WHEN age = 0 THEN {SCORE} END) AS score,
         ({_weighted("upside_range")}) / nullif(max(CASE WHEN age = 0 THEN base END), 0) AS volatility
  FROM feat GROUP BY symbol),
cand AS ({READ_WATCHLIST_SQL}),
r AS (SELECT c.*, s.volatility, s.score FROM cand c LEFT JOIN sig s USING (symbol)),
st AS (SELECT sheet_id, count(*) AS n_rows, count(score) AS n_scored,
              quantile_cont(volatility, 0.25) AS q25, count(DISTINCT category) AS n_categories
       FROM r GROUP BY sheet_id),
pen AS (
  SELECT r.*, st.q25, st.n_categories,
    CASE WHEN r.volatility IS NULL THEN NULL
         WHEN st.q25 = 0 THEN CASE WHEN r.volatility > 0 THEN 'infinity'::DOUBLE
                                   WHEN r.volatility < 0 THEN 1.0::DOUBLE END
         WHEN r.volatility / st.q25 <= 1 THEN 1.0::DOUBLE
         ELSE r.volatility / st.q25 END AS penalty
  FROM r JOIN st USING (sheet_id)),
scored AS (
  SELECT *,
    CASE WHEN penalty = 'infinity'::DOUBLE THEN 0.0::DOUBLE ELSE 1.0 / n_categories / penalty END AS weight,
    CASE WHEN penalty = 'infinity'::DOUBLE THEN CASE WHEN score IS NOT NULL THEN 0.0::DOUBLE END
         ELSE score / penalty END AS adjusted_score
  FROM pen)"""

SCORED_WATCHLIST_SQL = f"""
WITH {SCORED_ROWS}
SELECT sheet_id, row_no, symbol, name, category, volatility, score, q25, n_categories, penalty, weight,
       adjusted_score FROM scored
"""

TARGET_PORTFOLIO_SQL = f"""
WITH {SCORED_ROWS}
SELECT sheet_id, category, row_no, symbol, name, score, weight FROM scored
WHERE score > 0 AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet_id, category ORDER BY score DESC, row_no) = 1
"""

RISK_ADJUSTED_TARGET_SQL = f"""
WITH {SCORED_ROWS}
SELECT sheet_id, category, row_no, symbol, name, score, weight FROM scored
WHERE adjusted_score > 0 AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet_id, category ORDER BY score DESC, row_no) = 1
"""

RANK_CANDIDATES_SQL = f"""
WITH {SCORED_ROWS}
SELECT sheet_id, category,
       CAST(row_number() OVER (PARTITION BY sheet_id, category ORDER BY score DESC, row_no) AS INTEGER) AS rank,
       row_no, symbol, score, weight
FROM scored WHERE score > 0 AND category IS NOT NULL
"""

SHEET_STATISTICS_SQL = f"""
WITH {SCORED_ROWS}
SELECT sheet_id, n_rows, n_scored, q25, n_categories FROM st
"""

TARGET_WEIGHT_TOTALS_SQL = f"""
WITH t AS ({TARGET_PORTFOLIO_SQL}),
agg AS (SELECT sheet_id, count(*) AS n_winners, coalesce(sum(weight), 0.0) AS weight_sum FROM t GROUP BY sheet_id)
SELECT s.sheet_id, coalesce(a.n_winners, 0) AS n_winners, coalesce(a.weight_sum, 0.0) AS weight_sum,
       1.0 - coalesce(a.weight_sum, 0.0) AS unspent
FROM (SELECT DISTINCT sheet_id FROM watchlist) s LEFT JOIN agg a USING (sheet_id)
"""

DOUBLE_WINNERS_SQL = f"""
WITH t AS ({TARGET_PORTFOLIO_SQL})
SELECT sheet_id, symbol, count(*) AS n_categories, list_sort(list(category)) AS categories,
       coalesce(sum(weight), 0.0) AS weight_sum
FROM t GROUP BY sheet_id, symbol HAVING count(*) > 1
"""

UNPRICED_CANDIDATES_SQL = f"""
WITH cand AS ({READ_WATCHLIST_SQL})
SELECT sheet_id, row_no, symbol,
       CASE WHEN symbol IS NULL THEN 'null_symbol' ELSE 'no_bars' END AS reason
FROM cand
WHERE symbol IS NULL
   OR symbol NOT IN (SELECT symbol FROM price_bars WHERE trade_date <= {AS_OF})
"""

PARSE_ORDER_ACKS_SQL = """
SELECT order_id, account_id, seq, sent_at,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.msg_cd') AS code,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.msg1') AS message,
       coalesce(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.msg_cd') = 'APBK0013', false)
         AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sent_at) AS rn FROM order_replies) WHERE rn = 1
"""

ORDER_ACK_SUMMARY_SQL = f"""
WITH a AS ({PARSE_ORDER_ACKS_SQL.replace("AS accepted", "AS accepted, json_valid(body) AS readable")})
SELECT account_id, count(*) AS n_orders,
       count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE readable AND NOT accepted) AS n_rejected,
       count(*) FILTER (WHERE NOT readable) AS n_unreadable,
       max(sent_at) AS last_sent_at,
       list_sort(coalesce(list(DISTINCT code) FILTER (WHERE readable AND NOT accepted AND code IS NOT NULL), [])) AS codes
FROM a GROUP BY account_id
"""


REVISED_BARS_SQL = """
WITH v AS (
  SELECT symbol, trade_date, open, high, low, close, volume, min(fetched_at) AS v_first, max(fetched_at) AS v_last
  FROM price_bars GROUP BY ALL)
SELECT symbol, trade_date, count(*) AS n_versions,
       min(v_first) AS first_fetched_at, arg_min_null(close, v_first) AS first_close,
       max(v_last) AS last_fetched_at, arg_max_null(close, v_last) AS last_close
FROM v GROUP BY symbol, trade_date HAVING count(*) > 1
"""

# Balance replies once per (account, fetch): each object's values in payload
# order, and whether the reply is well-formed (19 objects of six fields, five
# integer texts and one decimal text).
BALANCE_OBJECTS = r"""
b_once AS (SELECT account_id, fetched_at, any_value(body) AS body FROM balance_replies GROUP BY ALL),
b_parsed AS (
  SELECT account_id, fetched_at,
         from_json(json_extract(CASE WHEN json_valid(body) THEN body END, '$.output1'), '["JSON"]') AS objs
  FROM b_once),
b_objects AS (
  SELECT account_id, fetched_at, len(objs) AS n_objs,
         unnest(generate_series(0, len(objs) - 1)) AS class_pos, unnest(objs) AS obj
  FROM b_parsed WHERE objs IS NOT NULL AND len(objs) > 0),
b_vals AS (
  SELECT *, [json_extract_string(obj, '$."' || k || '"') FOR k IN json_keys(obj)] AS v FROM b_objects),
b_checked AS (
  SELECT *, coalesce(len(v) = 6
            AND regexp_full_match(v[1], '-?[0-9]+') AND regexp_full_match(v[2], '-?[0-9]+')
            AND regexp_full_match(v[3], '-?[0-9]+') AND regexp_full_match(v[4], '-?[0-9]+')
            AND regexp_full_match(v[5], '-?[0-9]+') AND regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?'), false) AS ok
  FROM b_vals),
b_good AS (
  SELECT account_id, fetched_at FROM b_checked GROUP BY ALL
  HAVING bool_and(ok) AND any_value(n_objs) = 19),
assets AS (
  SELECT c.account_id, c.fetched_at, CAST(c.class_pos AS INTEGER) AS class_pos,
         CAST(v[1] AS BIGINT) AS cost, CAST(v[2] AS BIGINT) AS valuation, CAST(v[3] AS BIGINT) AS pnl,
         CAST(v[4] AS BIGINT) AS loan, CAST(v[5] AS BIGINT) AS net_assets, CAST(v[6] AS DOUBLE) AS share_pct
  FROM b_checked c JOIN b_good USING (account_id, fetched_at) WHERE c.class_pos < 18),
totals AS (
  SELECT account_id, fetched_at, CAST(sum(valuation) AS BIGINT) AS total,
         CAST(sum(valuation) FILTER (WHERE class_pos = 16) AS BIGINT) AS cash,
         CAST(sum(valuation) FILTER (WHERE class_pos = 6) AS BIGINT) AS repo,
         CAST(sum(valuation) FILTER (WHERE class_pos <> 2) AS BIGINT) AS budget
  FROM assets GROUP BY ALL),
b_newest AS (SELECT account_id, max(fetched_at) AS fetched_at FROM balance_replies GROUP BY ALL),
newest_totals AS (SELECT t.* FROM totals t JOIN b_newest USING (account_id, fetched_at))"""

PARSE_ACCOUNT_ASSETS_SQL = f"""
WITH {BALANCE_OBJECTS}
SELECT * FROM assets
"""

ACCOUNT_SUMMARY_SQL = f"""
WITH {BALANCE_OBJECTS}
SELECT account_id, fetched_at, total, cash, repo FROM newest_totals
"""

TRADABLE_BUDGET_SQL = f"""
WITH {BALANCE_OBJECTS}
SELECT account_id, fetched_at, budget FROM newest_totals
"""

ACCOUNT_VALUATION_HISTORY_SQL = f"""
WITH {BALANCE_OBJECTS}
SELECT account_id, fetched_at, total, cash, budget,
       total - lag(total) OVER (PARTITION BY account_id ORDER BY fetched_at) AS total_change
FROM totals
"""

# Holdings replies once per (account, fetch), with well-formedness.
HOLDINGS = r"""
h_once AS (SELECT account_id, fetched_at, any_value(body) AS body FROM position_replies GROUP BY ALL),
h_parsed AS (
  SELECT account_id, fetched_at,
         from_json(json_extract(CASE WHEN json_valid(body) THEN body END, '$.output1'), '["JSON"]') AS items
  FROM h_once),
h_flat AS (
  SELECT account_id, fetched_at, unnest(items) AS item FROM h_parsed WHERE items IS NOT NULL),
h_fields AS (
  SELECT account_id, fetched_at,
         json_extract_string(item, '$.pdno') AS symbol, json_extract_string(item, '$.prdt_name') AS name,
         json_extract_string(item, '$.hldg_qty') AS q, json_extract_string(item, '$.evlu_pfls_rt') AS p
  FROM h_flat),
h_bad AS (
  SELECT DISTINCT account_id, fetched_at FROM h_fields
  WHERE NOT coalesce(symbol IS NOT NULL AND name IS NOT NULL AND regexp_full_match(q, '-?[0-9]+')
                     AND regexp_full_match(p, '-?[0-9]+(\.[0-9]+)?'), false)),
h_readable AS (
  SELECT account_id, fetched_at FROM h_parsed WHERE items IS NOT NULL
  EXCEPT SELECT account_id, fetched_at FROM h_bad),
positions AS (
  SELECT f.account_id, f.fetched_at, f.symbol, f.name, CAST(f.q AS BIGINT) AS qty, CAST(f.p AS DOUBLE) AS pnl_pct
  FROM h_fields f JOIN h_readable USING (account_id, fetched_at)),
h_newest AS (SELECT account_id, max(fetched_at) AS fetched_at FROM position_replies GROUP BY ALL)"""

PARSE_HOLDINGS_SQL = f"""
WITH {HOLDINGS}
SELECT * FROM positions
"""

OPEN_POSITIONS_SQL = f"""
WITH {HOLDINGS}
SELECT p.account_id, p.symbol, p.name, p.qty, p.pnl_pct
FROM positions p JOIN h_newest USING (account_id, fetched_at) WHERE p.qty > 0
"""

# Listing items with their completeness flag.
LISTING_ITEMS = """
snaps AS (
  SELECT snapshot_id, taken_at,
         from_json(json_extract(body, '$.result.etfItemList'), '["JSON"]') AS items FROM listing_snapshots),
flat AS (
  SELECT snapshot_id, taken_at, unnest(generate_series(0, len(items) - 1)) AS item_pos, unnest(items) AS item
  FROM snaps WHERE len(items) > 0),
keyed AS (SELECT snapshot_id, count(DISTINCT k) AS n_keys FROM (SELECT snapshot_id, unnest(json_keys(item)) AS k FROM flat) GROUP BY ALL),
items AS (
  SELECT f.snapshot_id, CAST(f.item_pos AS INTEGER) AS item_pos,
         json_extract_string(item, '$.itemcode') AS symbol,
         TRY_CAST(json_extract_string(item, '$.etfTabCode') AS INTEGER) AS tab_code,
         json_extract_string(item, '$.itemname') AS name,
         TRY_CAST(json_extract_string(item, '$.amonut') AS BIGINT) AS traded_value,
         TRY_CAST(json_extract_string(item, '$.quant') AS BIGINT) AS volume,
         TRY_CAST(json_extract_string(item, '$.marketSum') AS BIGINT) AS market_cap,
         len(json_keys(item)) = k.n_keys
           AND NOT list_bool_or([json_type(item, '$."' || x || '"') = 'NULL' FOR x IN json_keys(item)]) AS complete
  FROM flat f JOIN keyed k USING (snapshot_id)),
complete AS (SELECT snapshot_id, item_pos, symbol, tab_code, name, volume, market_cap FROM items WHERE complete),
tab_stats AS (
  SELECT snapshot_id, tab_code, count(*) AS n_items, quantile_cont(market_cap, 0.5) AS median_cap,
         avg(volume) AS mean_volume FROM complete GROUP BY ALL)"""

NAME_OK = """(coalesce((name LIKE '%KODEX%' OR name LIKE '%TIGER%')
  AND NOT (contains(name, '배당') OR contains(name, '은행') OR contains(name, '리츠') OR contains(name, '소재')
        OR contains(name, '글로벌') OR contains(name, '차이나') OR contains(name, '인도') OR contains(name, '일본')
        OR contains(name, '닥100') OR contains(name, 'P500') OR contains(name, '액티브') OR contains(name, '(합성)')
        OR contains(name, '선물') OR contains(name, '(H)') OR contains(name, '레버리지') OR contains(name, '2X')), false))"""

CODE_OK = """(coalesce(contains(symbol, '465350') OR contains(symbol, '304660') OR contains(symbol, '385560')
  OR contains(symbol, '411060') OR contains(symbol, '114800') OR contains(symbol, '251340')
  OR contains(symbol, '069500') OR contains(symbol, '229200') OR contains(symbol, '379800')
  OR contains(symbol, '379810'), false))"""

PARSE_LISTING_SQL = f"""
WITH {LISTING_ITEMS}
SELECT * FROM items
"""

DROP_INCOMPLETE_LISTING_SQL = f"""
WITH {LISTING_ITEMS}
SELECT * FROM complete
"""

SCREEN_NAMES_SQL = f"""
WITH {LISTING_ITEMS}
SELECT snapshot_id, item_pos, symbol, name FROM items WHERE {NAME_OK}
"""

ALLOW_LISTED_SQL = f"""
WITH {LISTING_ITEMS}
SELECT snapshot_id, item_pos, symbol, name FROM complete WHERE {CODE_OK}
"""

LISTING_TAB_STATS_SQL = f"""
WITH {LISTING_ITEMS}
SELECT * FROM tab_stats
"""

SCREEN_LIQUIDITY_SQL = f"""
WITH {LISTING_ITEMS}
SELECT c.snapshot_id, c.item_pos, c.symbol, c.tab_code, c.market_cap, c.volume, t.median_cap, t.mean_volume
FROM complete c JOIN tab_stats t USING (snapshot_id, tab_code)
WHERE c.tab_code IN (2, 4) AND c.market_cap >= t.median_cap AND c.volume >= t.mean_volume
"""

SELECT_UNIVERSE_SQL = f"""
WITH {LISTING_ITEMS}
SELECT c.snapshot_id, c.symbol, c.name
FROM complete c JOIN tab_stats t USING (snapshot_id, tab_code)
WHERE ({NAME_OK.replace("name", "c.name")} AND c.tab_code IN (2, 4)
       AND c.market_cap >= t.median_cap AND c.volume >= t.mean_volume)
   OR {CODE_OK.replace("symbol", "c.symbol")}
"""

# Daily true range of every clean bar, nulls dropped.
RANGE_SERIES = f"""
{CLEAN_BARS},
tr AS (
  SELECT symbol, trade_date, greatest(high, prev) - least(low, prev) AS value
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM clean)),
series AS (SELECT * FROM tr WHERE value IS NOT NULL)"""

PAIR_CORR = """CASE WHEN count(*) < 2 OR max(a.value) = min(a.value) OR max(b.value) = min(b.value) THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(a.value, b.value))) END"""

UNIVERSE_CORRELATION_SQL = f"""
WITH {RANGE_SERIES}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_obs, {PAIR_CORR} AS corr
FROM series a JOIN series b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
"""

CORRELATION_MATRIX_SQL = f"""
WITH {RANGE_SERIES},
cand AS ({READ_WATCHLIST_SQL}),
members AS (SELECT DISTINCT sheet_id, symbol FROM cand WHERE symbol IS NOT NULL),
grid AS (SELECT a.sheet_id, a.symbol AS symbol_a, b.symbol AS symbol_b
         FROM members a JOIN members b USING (sheet_id)),
stats AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_obs, {PAIR_CORR} AS corr
  FROM series a JOIN series b ON a.trade_date = b.trade_date
  WHERE a.symbol IN (SELECT symbol FROM members) AND b.symbol IN (SELECT symbol FROM members)
  GROUP BY a.symbol, b.symbol)
SELECT g.sheet_id, g.symbol_a, g.symbol_b, coalesce(s.n_obs, 0) AS n_obs, s.corr
FROM grid g LEFT JOIN stats s USING (symbol_a, symbol_b)
"""


TARGET_ROWS = f"""
{SCORED_ROWS},
target AS (
  SELECT sheet_id, category, row_no, symbol, name, score, weight FROM scored
  WHERE score > 0 AND category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sheet_id, category ORDER BY score DESC, row_no) = 1)"""

# Accounts with a readable newest holdings reply, their held positions, and
# the accounts that also have a well-formed newest balance reply.
ACCOUNT_SIDE = f"""
{BALANCE_OBJECTS},
{HOLDINGS},
h_ok AS (SELECT account_id FROM h_newest JOIN h_readable USING (account_id, fetched_at)),
held AS (SELECT p.account_id, p.symbol, p.name, p.qty FROM positions p JOIN h_newest USING (account_id, fetched_at)
         WHERE p.qty > 0),
acc_h AS (SELECT a.account_id, a.sheet_id FROM accounts a JOIN h_ok USING (account_id)),
acc AS (SELECT a.account_id, a.sheet_id, t.budget FROM acc_h a JOIN newest_totals t USING (account_id)),
px AS (
  SELECT symbol, arg_max_null(close, trade_date) AS price, max(trade_date) AS price_date FROM clean
  WHERE trade_date <= {AS_OF} AND trade_date >= CAST({AS_OF} - INTERVAL 1 YEAR AS DATE) GROUP BY symbol)"""

EXIT_POSITIONS_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}
SELECT h.account_id, h.symbol, h.name, h.qty FROM held h JOIN acc_h a USING (account_id)
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.sheet_id = a.sheet_id AND t.symbol = h.symbol AND t.weight IS NOT NULL)
"""

ENTRIES = """
entries AS (
  SELECT a.account_id, t.category, t.symbol, t.name, t.weight FROM acc_h a JOIN target t USING (sheet_id)
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.account_id = a.account_id AND h.symbol = t.symbol)),
priced AS (SELECT e.*, px.price, px.price_date FROM entries e LEFT JOIN px USING (symbol)),
sized AS (
  SELECT p.account_id, p.category, p.symbol, b.budget,
         CAST(trunc(p.weight * b.budget) AS BIGINT) AS amount, p.price,
         CAST(floor(CAST(trunc(p.weight * b.budget) AS BIGINT) / nullif(p.price, 0)) AS BIGINT) AS qty
  FROM priced p JOIN newest_totals b USING (account_id)),
sized_status AS (
  SELECT *, CASE WHEN qty IS NULL THEN 'unsized' WHEN qty = 0 THEN 'zero_qty' ELSE 'ready' END AS status FROM sized)"""

ENTER_POSITIONS_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}
SELECT account_id, category, symbol, name, weight FROM entries
"""

PRICE_ENTRIES_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}
SELECT account_id, category, symbol, weight, price, price_date FROM priced
"""

SIZE_BUYS_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}
SELECT account_id, category, symbol, budget, amount, price, qty, status FROM sized_status
"""

ORDERS = """
orders AS (
  SELECT account_id,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY side_no, ord, symbol) AS INTEGER) AS seq,
         side, symbol, category, qty, amount, price, status
  FROM (
    SELECT h.account_id, 'SELL' AS side, h.symbol, CAST(NULL AS VARCHAR) AS category, h.qty,
           CAST(NULL AS BIGINT) AS amount, CAST(NULL AS DOUBLE) AS price, 'ready' AS status, 0 AS side_no, h.symbol AS ord
    FROM held h JOIN acc a USING (account_id)
    WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.sheet_id = a.sheet_id AND t.symbol = h.symbol AND t.weight IS NOT NULL)
    UNION ALL
    SELECT s.account_id, 'BUY', s.symbol, s.category, s.qty, s.amount, s.price, s.status, 1, s.category
    FROM sized_status s JOIN acc a USING (account_id)))"""

REBALANCE_ORDERS_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}, {ORDERS}
SELECT * FROM orders
"""

# Accounts whose ready buys cost more than cash plus sells at the newest closes.
BUY_CASH_SHORTFALL_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}, {ORDERS},
last_close AS (SELECT symbol, arg_max_null(close, trade_date) AS close FROM clean
               WHERE trade_date <= {AS_OF} GROUP BY symbol),
per_account AS (
  SELECT o.account_id,
         count(*) FILTER (WHERE o.side = 'SELL') AS n_sells,
         count(*) FILTER (WHERE o.side = 'SELL' AND c.close IS NULL) AS n_unpriced_sells,
         coalesce(sum(o.qty * c.close) FILTER (WHERE o.side = 'SELL'), 0.0) AS sell_proceeds,
         count(*) FILTER (WHERE o.side = 'BUY' AND o.status = 'ready') AS n_buys,
         coalesce(sum(o.qty * o.price) FILTER (WHERE o.side = 'BUY' AND o.status = 'ready'), 0.0) AS buy_cost
  FROM orders o LEFT JOIN last_close c USING (symbol) GROUP BY o.account_id)
SELECT p.account_id, t.cash, p.n_sells, p.n_unpriced_sells, p.sell_proceeds, p.n_buys, p.buy_cost,
       p.buy_cost - coalesce(t.cash, 0) - p.sell_proceeds AS shortfall
FROM per_account p JOIN newest_totals t USING (account_id)
WHERE p.buy_cost - coalesce(t.cash, 0) - p.sell_proceeds > 0
"""

ORDER_RECORDS_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE}, {ENTRIES}, {ORDERS}
SELECT account_id, seq, CASE WHEN side = 'SELL' THEN 'TTTC0801U' ELSE 'TTTC0802U' END AS tr_id,
       '{{"CANO":"' || account_id || '","PDNO":"' || symbol || '","ACNT_PRDT_CD":"01","ORD_DVSN":"01","ORD_QTY":"'
         || CAST(qty AS VARCHAR) || '","ORD_UNPR":"0"}}' AS record
FROM orders WHERE status = 'ready'
"""


# Quote replies once per (symbol, fetch), decoded as lists of texts.
QUOTE_ROWS = r"""
q_once AS (SELECT symbol, fetched_at, any_value(body) AS body FROM quote_replies GROUP BY ALL),
q_text AS (
  SELECT symbol, fetched_at,
         replace(regexp_replace(regexp_replace(body, '[\t\n]', '', 'g'), ',(\]\s*)$', '\1'), chr(39), '"') AS j
  FROM q_once),
q_lists AS (
  SELECT symbol, fetched_at, CASE WHEN json_valid(j) THEN from_json(j, '[["VARCHAR"]]') END AS rows FROM q_text),
q_checked AS (
  SELECT symbol, fetched_at, rows, rows[1] AS header,
         CASE WHEN rows IS NULL OR rows[1] IS NULL THEN 'unreadable'
              WHEN list_position(rows[1], '날짜') IS NULL OR list_position(rows[1], '고가') IS NULL
                OR list_position(rows[1], '저가') IS NULL OR list_position(rows[1], '종가') IS NULL THEN 'missing_label'
              WHEN len(rows) < 2 THEN 'no_day_rows' END AS reason
  FROM q_lists),
q_days AS (
  SELECT symbol, fetched_at, header, unnest(rows[2:]) AS day, unnest(generate_series(2, len(rows))) AS pos
  FROM q_checked WHERE reason IS NULL),
q_typed AS (
  SELECT symbol, fetched_at, pos,
         CAST(try_strptime(day[list_position(header, '날짜')], '%Y%m%d') AS DATE) AS trade_date,
         TRY_CAST(day[list_position(header, '시가')] AS DOUBLE) AS open,
         TRY_CAST(day[list_position(header, '고가')] AS DOUBLE) AS high,
         TRY_CAST(day[list_position(header, '저가')] AS DOUBLE) AS low,
         TRY_CAST(day[list_position(header, '종가')] AS DOUBLE) AS close,
         CAST(TRY_CAST(day[list_position(header, '거래량')] AS DOUBLE) AS BIGINT) AS volume
  FROM q_days),
quote_rows AS (
  SELECT symbol, fetched_at, trade_date, open, high, low, close, volume FROM q_typed WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at, trade_date ORDER BY pos DESC) = 1)"""

PARSE_QUOTE_REPLIES_SQL = f"""
WITH {QUOTE_ROWS}
SELECT * FROM quote_rows
"""

QUOTE_BAR_MISMATCHES_SQL = f"""
WITH {QUOTE_ROWS}, {CLEAN_BARS}
SELECT q.symbol, q.fetched_at, q.trade_date,
       list_filter(['close', 'high', 'low'], lambda f: (f = 'close' AND q.close IS DISTINCT FROM c.close)
                                                  OR (f = 'high' AND q.high IS DISTINCT FROM c.high)
                                                  OR (f = 'low' AND q.low IS DISTINCT FROM c.low)) AS fields,
       q.close AS quote_close, c.close AS bar_close
FROM quote_rows q JOIN clean c USING (symbol, trade_date)
WHERE q.close IS DISTINCT FROM c.close OR q.high IS DISTINCT FROM c.high OR q.low IS DISTINCT FROM c.low
"""

MERGE_QUOTE_BARS_SQL = f"""
WITH {QUOTE_ROWS},
both_sources AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, 'bars' AS source, 1 AS rank FROM price_bars
  UNION ALL
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, 'quote', 0 FROM quote_rows)
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, source FROM both_sources
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND NOT (high IS NOT NULL AND low IS NOT NULL AND high < low)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, rank DESC) = 1
"""

REPLY_QUARANTINE_SQL = f"""
WITH {QUOTE_ROWS}, {BALANCE_OBJECTS}, {HOLDINGS},
b_reason AS (
  SELECT p.account_id, p.fetched_at,
         CASE WHEN p.objs IS NULL THEN 'unreadable'
              WHEN len(p.objs) <> 19 THEN 'objects=' || CAST(len(p.objs) AS VARCHAR)
              WHEN EXISTS (SELECT 1 FROM b_good g WHERE g.account_id = p.account_id AND g.fetched_at = p.fetched_at)
              THEN NULL
              ELSE 'bad_fields' END AS reason
  FROM b_parsed p),
h_reason AS (
  SELECT p.account_id, p.fetched_at,
         CASE WHEN p.items IS NULL THEN 'unreadable'
              WHEN EXISTS (SELECT 1 FROM h_bad b WHERE b.account_id = p.account_id AND b.fetched_at = p.fetched_at)
              THEN 'bad_position' END AS reason
  FROM h_parsed p),
o_once AS (SELECT order_id, any_value(account_id) AS account_id, any_value(sent_at) AS sent_at, any_value(body) AS body
           FROM order_replies GROUP BY order_id)
SELECT 'quote_replies' AS source, CAST(NULL AS VARCHAR) AS account_id, symbol, fetched_at AS reply_at,
       CAST(NULL AS BIGINT) AS order_id, reason
FROM q_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'balance_replies', account_id, NULL, fetched_at, NULL, reason FROM b_reason WHERE reason IS NOT NULL
UNION ALL
SELECT 'position_replies', account_id, NULL, fetched_at, NULL, reason FROM h_reason WHERE reason IS NOT NULL
UNION ALL
SELECT 'order_replies', account_id, NULL, sent_at, order_id, 'not_json' FROM o_once WHERE NOT json_valid(body)
"""

HOLDINGS_DRIFT_SQL = f"""
WITH {TARGET_ROWS}, {ACCOUNT_SIDE},
tw AS (SELECT a.account_id, t.symbol, coalesce(sum(t.weight), 0.0) AS target_weight
       FROM acc_h a JOIN target t USING (sheet_id) GROUP BY ALL),
hq AS (SELECT h.account_id, h.symbol, sum(h.qty) AS qty FROM held h JOIN acc_h USING (account_id) GROUP BY ALL),
latest AS (SELECT symbol, arg_max_null(close, trade_date) AS close FROM clean WHERE trade_date <= {AS_OF} GROUP BY symbol),
drift AS (
  SELECT coalesce(hq.account_id, tw.account_id) AS account_id, coalesce(hq.symbol, tw.symbol) AS symbol,
         CAST(coalesce(hq.qty, 0) AS BIGINT) AS qty, coalesce(tw.target_weight, 0.0) AS target_weight
  FROM hq FULL JOIN tw USING (account_id, symbol))
SELECT d.account_id, d.symbol, d.qty, l.close, d.qty * l.close AS held_value, b.budget,
       d.qty * l.close / nullif(CAST(b.budget AS DOUBLE), 0) AS held_weight, d.target_weight,
       d.qty * l.close / nullif(CAST(b.budget AS DOUBLE), 0) - d.target_weight AS drift
FROM drift d LEFT JOIN latest l USING (symbol) LEFT JOIN newest_totals b USING (account_id)
"""


BAR_QUARANTINE_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at,
       CASE WHEN close IS NULL THEN 'null_close' WHEN isnan(close) THEN 'nan_close'
            WHEN close <= 0 THEN 'nonpositive_close' ELSE 'high_below_low' END AS reason
FROM price_bars
WHERE close IS NULL OR isnan(close) OR close <= 0 OR (high IS NOT NULL AND low IS NOT NULL AND high < low)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, fetched_at ORDER BY fetched_at) = 1
"""

UNIVERSE = f"""
{LISTING_ITEMS},
universe AS ({SELECT_UNIVERSE_SQL})"""

UNIVERSE_CHANGES_SQL = f"""
WITH {UNIVERSE},
seq AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY taken_at, snapshot_id) AS prev_snapshot_id
        FROM listing_snapshots),
members AS (SELECT DISTINCT snapshot_id, symbol FROM universe),
now AS (SELECT s.snapshot_id, s.prev_snapshot_id, m.symbol FROM seq s JOIN members m USING (snapshot_id)
        WHERE s.prev_snapshot_id IS NOT NULL),
before AS (SELECT s.snapshot_id, s.prev_snapshot_id, m.symbol FROM seq s JOIN members m ON m.snapshot_id = s.prev_snapshot_id)
SELECT snapshot_id, prev_snapshot_id, symbol, 'added' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
UNION ALL
SELECT snapshot_id, prev_snapshot_id, symbol, 'removed' FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
"""

WATCHLIST_SCREEN_GAPS_SQL = f"""
WITH {UNIVERSE},
newest AS (SELECT snapshot_id FROM listing_snapshots ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1),
cand AS ({READ_WATCHLIST_SQL})
SELECT c.sheet_id, c.row_no, c.symbol,
       c.symbol IN (SELECT symbol FROM items WHERE snapshot_id = (SELECT snapshot_id FROM newest) AND symbol IS NOT NULL)
         AS listed
FROM cand c
WHERE c.symbol IS NOT NULL
  AND c.symbol NOT IN (SELECT symbol FROM universe WHERE snapshot_id = (SELECT snapshot_id FROM newest))
"""

ALIGN_SERIES_SQL = f"""
WITH {RANGE_SERIES},
cand AS ({READ_WATCHLIST_SQL}),
members AS (SELECT DISTINCT sheet_id, symbol FROM cand WHERE symbol IS NOT NULL),
s AS (SELECT m.sheet_id, x.* FROM members m JOIN series x USING (symbol))
SELECT a.sheet_id, a.symbol AS symbol_a, b.symbol AS symbol_b, a.trade_date, a.value AS value_a, b.value AS value_b
FROM s a JOIN s b ON a.sheet_id = b.sheet_id AND a.trade_date = b.trade_date AND a.symbol < b.symbol
"""

SKIPPED_ACCOUNTS_SQL = f"""
WITH {BALANCE_OBJECTS}, {HOLDINGS},
b_new AS (
  SELECT p.account_id,
         CASE WHEN p.objs IS NULL THEN 'balance reply unreadable'
              WHEN len(p.objs) <> 19 THEN 'balance reply objects=' || CAST(len(p.objs) AS VARCHAR)
              WHEN EXISTS (SELECT 1 FROM b_good g WHERE g.account_id = p.account_id AND g.fetched_at = p.fetched_at)
              THEN NULL ELSE 'balance reply bad_fields' END AS reason
  FROM b_parsed p JOIN b_newest USING (account_id, fetched_at)),
h_new AS (
  SELECT p.account_id,
         CASE WHEN p.items IS NULL THEN 'holdings reply unreadable'
              WHEN EXISTS (SELECT 1 FROM h_bad b WHERE b.account_id = p.account_id AND b.fetched_at = p.fetched_at)
              THEN 'holdings reply bad_position' END AS reason
  FROM h_parsed p JOIN h_newest USING (account_id, fetched_at))
SELECT account_id, reason FROM (
  SELECT a.account_id,
         concat_ws('; ', CASE WHEN b.account_id IS NULL THEN 'no balance reply' END, b.reason,
                         CASE WHEN h.account_id IS NULL THEN 'no holdings reply' END, h.reason) AS reason
  FROM accounts a LEFT JOIN b_new b USING (account_id) LEFT JOIN h_new h USING (account_id))
WHERE reason <> ''
"""

# Month ends and every symbol's signals as of each, recounting ages per date.
MONTHLY = f"""
{CLEAN_BARS}, {BAR_FEATURES.replace(f"WHERE trade_date <= {AS_OF}", "")},
ends AS (SELECT max(trade_date) AS as_of FROM price_bars GROUP BY date_trunc('month', trade_date)),
dates AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS date_no FROM ends),
x AS (
  SELECT e.as_of, f.symbol, f.close, f.upside_range, f.base, {SCORE} AS score,
         row_number() OVER (PARTITION BY e.as_of, f.symbol ORDER BY f.trade_date DESC) - 1 AS age2
  FROM ends e JOIN feat f ON f.trade_date <= e.as_of),
msig AS (
  SELECT as_of, symbol, max(CASE WHEN age2 = 0 THEN score END) AS score,
         max(CASE WHEN age2 = 0 THEN close END) AS close,
         (sum(upside_range * pow(55.0 / 56.0, age2))
            / sum(CASE WHEN upside_range IS NOT NULL THEN pow(55.0 / 56.0, age2) END))
           / nullif(max(CASE WHEN age2 = 0 THEN base END), 0) AS volatility
  FROM x GROUP BY as_of, symbol),
cand AS ({READ_WATCHLIST_SQL}),
ncat AS (SELECT sheet_id, count(DISTINCT category) AS n_categories FROM cand GROUP BY sheet_id),
hr AS (SELECT m.as_of, c.*, m.score, m.volatility FROM cand c JOIN msig m USING (symbol)),
hq AS (SELECT as_of, sheet_id, quantile_cont(volatility, 0.25) AS q25 FROM hr GROUP BY ALL),
hpen AS (
  SELECT hr.*, hq.q25, n.n_categories,
    CASE WHEN hr.volatility IS NULL THEN NULL
         WHEN hq.q25 = 0 THEN CASE WHEN hr.volatility > 0 THEN 'infinity'::DOUBLE
                                   WHEN hr.volatility < 0 THEN 1.0::DOUBLE END
         WHEN hr.volatility / hq.q25 <= 1 THEN 1.0::DOUBLE
         ELSE hr.volatility / hq.q25 END AS penalty
  FROM hr JOIN hq USING (as_of, sheet_id) JOIN ncat n USING (sheet_id)),
th AS (
  SELECT as_of, sheet_id, category, row_no, symbol, score,
         CASE WHEN penalty = 'infinity'::DOUBLE THEN 0.0::DOUBLE ELSE 1.0 / n_categories / penalty END AS weight
  FROM hpen WHERE score > 0 AND category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, sheet_id, category ORDER BY score DESC, row_no) = 1)"""

TARGET_HISTORY_SQL = f"""
WITH {MONTHLY}
SELECT * FROM th
"""

TARGET_TURNOVER_SQL = f"""
WITH {MONTHLY},
w AS (SELECT th.sheet_id, d.date_no, th.symbol, coalesce(sum(th.weight), 0.0) AS w
      FROM th JOIN dates d USING (as_of) GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.sheet_id, b.sheet_id) AS sheet_id, coalesce(a.date_no, b.date_no + 1) AS date_no,
         coalesce(a.w, 0.0) AS w_now, coalesce(b.w, 0.0) AS w_before
  FROM w a FULL JOIN w b ON a.sheet_id = b.sheet_id AND a.symbol = b.symbol AND a.date_no = b.date_no + 1),
grid AS (
  SELECT s.sheet_id, d.date_no, d.as_of, p.as_of AS prev_as_of
  FROM (SELECT DISTINCT sheet_id FROM watchlist) s CROSS JOIN dates d JOIN dates p ON p.date_no = d.date_no - 1)
SELECT g.sheet_id, g.as_of, g.prev_as_of,
       CAST(count(p.sheet_id) FILTER (WHERE p.w_now > 0 AND NOT p.w_before > 0) AS INTEGER) AS added,
       CAST(count(p.sheet_id) FILTER (WHERE NOT p.w_now > 0 AND p.w_before > 0) AS INTEGER) AS dropped,
       CAST(count(p.sheet_id) FILTER (WHERE p.w_now > 0 AND p.w_before > 0) AS INTEGER) AS kept,
       coalesce(sum(abs(p.w_now - p.w_before)), 0.0) / 2.0 AS turnover
FROM grid g LEFT JOIN pairs p USING (sheet_id, date_no)
GROUP BY g.sheet_id, g.as_of, g.prev_as_of
"""

TARGET_FORWARD_RETURNS_SQL = f"""
WITH {MONTHLY},
nxt AS (SELECT d.as_of, n.as_of AS next_as_of FROM dates d JOIN dates n ON n.date_no = d.date_no + 1)
SELECT th.as_of, th.sheet_id, th.category, th.symbol, th.weight, nxt.next_as_of,
       c1.close AS close_then, c2.close AS close_next,
       c2.close / nullif(c1.close, 0) - 1 AS fwd_return,
       th.weight * (c2.close / nullif(c1.close, 0) - 1) AS weighted
FROM th JOIN nxt USING (as_of)
LEFT JOIN msig c1 ON c1.as_of = th.as_of AND c1.symbol = th.symbol
LEFT JOIN msig c2 ON c2.as_of = nxt.next_as_of AND c2.symbol = th.symbol
"""

# Per sheet and month end: summed weighted forward return of the picks, and its running product.
SHEET_ROTATION_RETURNS_SQL = f"""
WITH fwd AS ({TARGET_FORWARD_RETURNS_SQL}),
per_date AS (
  SELECT sheet_id, as_of, next_as_of, count(*) AS n_picks,
         count(*) FILTER (WHERE fwd_return IS NULL) AS n_unpriced,
         coalesce(sum(weight), 0.0) AS weight_used, coalesce(sum(weighted), 0.0) AS period_return
  FROM fwd GROUP BY sheet_id, as_of, next_as_of)
SELECT sheet_id, as_of, next_as_of, n_picks, n_unpriced, weight_used, period_return,
       product(1.0 + period_return) OVER (PARTITION BY sheet_id ORDER BY as_of
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
FROM per_date
"""

STREAM_MOMENTUM_SCORES_SQL = f"""
WITH {CLEAN_BARS}, {BAR_FEATURES}
SELECT symbol, max(CASE WHEN age = 0 THEN trade_date END) AS trade_date,
       max(CASE WHEN age = 0 THEN {SCORE} END) AS score,
       ({_weighted("upside_range")}) / nullif(max(CASE WHEN age = 0 THEN base END), 0) AS volatility
FROM feat GROUP BY symbol
"""

SQL_DEFINITIONS = {
    "true_range": TRUE_RANGE_SQL,
    "upside_range": UPSIDE_RANGE_SQL,
    "rolling_returns": ROLLING_RETURNS_SQL,
    "momentum_score_history": MOMENTUM_SCORE_HISTORY_SQL,
    "momentum_score": MOMENTUM_SCORE_SQL,
    "per_period_momentum": PER_PERIOD_MOMENTUM_SQL,
    "relative_volatility": RELATIVE_VOLATILITY_SQL,
    "average_true_range": AVERAGE_TRUE_RANGE_SQL,
    "symbol_signals": SYMBOL_SIGNALS_SQL,
    "latest_bar": LATEST_BAR_SQL,
    "last_n_bars": LAST_N_BARS_SQL,
    "trailing_year_bars": TRAILING_YEAR_BARS_SQL,
    "tail_momentum": TAIL_MOMENTUM_SQL,
    "merge_price_bars": MERGE_PRICE_BARS_SQL,
    "bar_quality_issues": BAR_QUALITY_ISSUES_SQL,
    "missing_bar_days": MISSING_BAR_DAYS_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "read_watchlist": READ_WATCHLIST_SQL,
    "scored_watchlist": SCORED_WATCHLIST_SQL,
    "target_portfolio": TARGET_PORTFOLIO_SQL,
    "risk_adjusted_target": RISK_ADJUSTED_TARGET_SQL,
    "rank_candidates": RANK_CANDIDATES_SQL,
    "sheet_statistics": SHEET_STATISTICS_SQL,
    "target_weight_totals": TARGET_WEIGHT_TOTALS_SQL,
    "double_winners": DOUBLE_WINNERS_SQL,
    "unpriced_candidates": UNPRICED_CANDIDATES_SQL,
    "parse_order_acks": PARSE_ORDER_ACKS_SQL,
    "order_ack_summary": ORDER_ACK_SUMMARY_SQL,
    "revised_bars": REVISED_BARS_SQL,
    "parse_account_assets": PARSE_ACCOUNT_ASSETS_SQL,
    "account_summary": ACCOUNT_SUMMARY_SQL,
    "tradable_budget": TRADABLE_BUDGET_SQL,
    "account_valuation_history": ACCOUNT_VALUATION_HISTORY_SQL,
    "parse_holdings": PARSE_HOLDINGS_SQL,
    "open_positions": OPEN_POSITIONS_SQL,
    "parse_listing": PARSE_LISTING_SQL,
    "drop_incomplete_listing": DROP_INCOMPLETE_LISTING_SQL,
    "screen_names": SCREEN_NAMES_SQL,
    "allow_listed": ALLOW_LISTED_SQL,
    "listing_tab_stats": LISTING_TAB_STATS_SQL,
    "screen_liquidity": SCREEN_LIQUIDITY_SQL,
    "select_universe": SELECT_UNIVERSE_SQL,
    "universe_correlation": UNIVERSE_CORRELATION_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "exit_positions": EXIT_POSITIONS_SQL,
    "enter_positions": ENTER_POSITIONS_SQL,
    "price_entries": PRICE_ENTRIES_SQL,
    "size_buys": SIZE_BUYS_SQL,
    "rebalance_orders": REBALANCE_ORDERS_SQL,
    "buy_cash_shortfall": BUY_CASH_SHORTFALL_SQL,
    "parse_quote_replies": PARSE_QUOTE_REPLIES_SQL,
    "quote_bar_mismatches": QUOTE_BAR_MISMATCHES_SQL,
    "merge_quote_bars": MERGE_QUOTE_BARS_SQL,
    "reply_quarantine": REPLY_QUARANTINE_SQL,
    "holdings_drift": HOLDINGS_DRIFT_SQL,
    "bar_quarantine": BAR_QUARANTINE_SQL,
    "bars_as_of": MERGE_PRICE_BARS_SQL,
    "universe_changes": UNIVERSE_CHANGES_SQL,
    "watchlist_screen_gaps": WATCHLIST_SCREEN_GAPS_SQL,
    "align_series": ALIGN_SERIES_SQL,
    "target_history": TARGET_HISTORY_SQL,
    "target_turnover": TARGET_TURNOVER_SQL,
    "target_forward_returns": TARGET_FORWARD_RETURNS_SQL,
    "sheet_rotation_returns": SHEET_ROTATION_RETURNS_SQL,
}
