"""Reference SQL (DuckDB dialect) stating what each job returns, over the
input tables registered as views under their names. Tests compare the Spark
jobs with these statements; the jobs themselves never use them.

Shared definitions, spelled out once:

* a price or amount counts when its text, white space ignored, is a decimal
  number (sign, fraction, exponent allowed), read as DECIMAL(38,8);
* a trade time is date text of exactly the form yyyy-MM-dd HH:mm:ss;
* Bitfinex dates are epoch seconds written yyyy-MM-dd HH:mm:ss in UTC.
"""

from __future__ import annotations


def _num(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?\\s*') THEN TRY_CAST({col} AS DECIMAL(38, 8)) END)")


def _ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def _epoch(col: str) -> str:
    return (f"(CASE WHEN {col} BETWEEN -62135596800 AND 253402300799 THEN "
            f"strftime(make_timestamp({col} * 1000000), '%Y-%m-%d %H:%M:%S') END)")


def _hour(ts: str) -> str:
    return f"strftime(date_trunc('hour', {ts}), '%Y-%m-%d %H:%M:%S')"


def _mean(v: str) -> str:
    return f"CAST(sum({v}) AS DOUBLE) / nullif(count({v}), 0)"


_MEASURES = (f"{_mean(_num('price'))} AS avg_price, {_mean(_num('amount'))} AS avg_amount, "
             f"CAST(sum({_num('amount')}) AS DOUBLE) AS sum_amount")

_B_MAP = f"exchange, {_epoch('timestamp')} AS date, type, amount, price"
_P_MAP = "CASE WHEN date IS NOT NULL THEN 'poloniex' END AS exchange, date, type, amount, rate AS price"

_CONVERTED = f"""trades AS (
  SELECT * FROM (SELECT DISTINCT {_B_MAP} FROM bitfinex_trades)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT {_P_MAP} FROM poloniex_trades))"""

_TAGGED = f"""tagged AS (
  SELECT 'bitfinex' AS feed, * FROM (SELECT DISTINCT {_B_MAP} FROM bitfinex_trades)
  UNION ALL
  SELECT 'poloniex' AS feed, * FROM (SELECT DISTINCT {_P_MAP} FROM poloniex_trades))"""

_RUN_HOUR = "'2024-01-01 12:00:00'"

_ARCHIVE_DISTINCT = "dtrades AS (SELECT DISTINCT exchange, date, type, amount, price FROM trade_snapshots)"


def _hourly(source: str) -> str:
    return f"""SELECT exchange, {_hour(_ts('date'))} AS date, type, {_MEASURES}
FROM {source} WHERE {_ts('date')} IS NOT NULL
GROUP BY exchange, {_hour(_ts('date'))}, type"""


# Watermark replay of the per-object streaming deduplication.
_STREAM_ROWS = f"""mapped AS (
  SELECT 'bitfinex' AS feed, {_B_MAP}, object_name, landed_at FROM bitfinex_trades
  UNION ALL
  SELECT 'poloniex' AS feed, {_P_MAP}, object_name, landed_at FROM poloniex_trades),
rows AS (SELECT *, {_ts('date')} AS event_time FROM mapped WHERE {_ts('date')} IS NOT NULL),
objects AS (
  SELECT feed, object_name, min(landed_at) AS batch_at, max(event_time) AS max_et
  FROM rows GROUP BY feed, object_name),
marks AS (
  SELECT feed, object_name,
         max(max_et) OVER (PARTITION BY feed ORDER BY batch_at, object_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM objects),
classified AS (
  SELECT r.*, coalesce(r.event_time < m.watermark, false) AS late
  FROM rows r JOIN marks m USING (feed, object_name))"""


REFERENCE_SQL: dict[str, str] = {
    "normalize_bitfinex": f"SELECT DISTINCT {_B_MAP} FROM bitfinex_trades",
    "normalize_poloniex": f"SELECT DISTINCT {_P_MAP} FROM poloniex_trades",
    "tag_exchange": "SELECT globalTradeID, date, CASE WHEN date IS NOT NULL THEN 'poloniex' END AS exchange "
                    "FROM poloniex_trades",
    "union_feeds": f"WITH {_CONVERTED} SELECT * FROM trades",
    "hourly_conversion": f"WITH {_CONVERTED} SELECT * FROM trades",
    "distinct_trades": "SELECT DISTINCT exchange, date, type, amount, price FROM trade_snapshots",
    "epoch_to_date": f"SELECT timestamp, {_epoch('timestamp')} AS date FROM bitfinex_trades",
    "coerce_numeric": f"SELECT price, amount, {_num('price')} AS price_num, {_num('amount')} AS amount_num "
                      "FROM trade_snapshots",
    "typed_ledger": f"""SELECT exchange, CAST({_ts('date')} AS TIMESTAMPTZ) AS transaction_date,
       type AS transaction_type, {_num('amount')} AS amount, {_num('price')} AS price FROM trade_snapshots""",
    "ledger_load": f"""WITH {_CONVERTED}
SELECT exchange, CAST({_ts('date')} AS TIMESTAMPTZ) AS transaction_date, type AS transaction_type,
       {_num('amount')} AS amount, {_num('price')} AS price FROM trades""",
    "trade_statistics": f"""SELECT exchange, {_RUN_HOUR} AS date, type, {_MEASURES}
FROM trade_snapshots GROUP BY exchange, type""",
    "convert_and_publish": f"""WITH {_CONVERTED}
SELECT exchange, {_RUN_HOUR} AS date, type, {_MEASURES} FROM trades GROUP BY exchange, type""",
    "jdbc_statistics": f"""WITH {_CONVERTED}
SELECT exchange, {_RUN_HOUR} AS date, type, {_MEASURES} FROM trades GROUP BY exchange, type""",
    "hourly_statistics": f"WITH {_CONVERTED} {_hourly('trades')}",
    "archive_hourly_statistics": f"WITH {_ARCHIVE_DISTINCT} {_hourly('dtrades')}",
    "daily_statistics": f"""WITH {_ARCHIVE_DISTINCT}
SELECT exchange, strftime(date_trunc('day', {_ts('date')}), '%Y-%m-%d %H:%M:%S') AS date, type, {_MEASURES}
FROM dtrades WHERE {_ts('date')} IS NOT NULL
GROUP BY exchange, date_trunc('day', {_ts('date')}), type""",
    "period_statistics": f"""WITH {_ARCHIVE_DISTINCT}
SELECT exchange, '2023-12-01 00:00:00' AS date, type, {_MEASURES}
FROM dtrades WHERE {_ts('date')} >= TIMESTAMP '2023-12-01 00:00:00'
  AND {_ts('date')} < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY exchange, type""",
    "restate_run_statistics": f"""SELECT run_id, exchange,
       substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2) || ' '
       || substr(run_id, 10, 2) || ':00:00' AS date, type, {_MEASURES}
FROM trade_snapshots GROUP BY run_id, exchange, type""",
    "exchange_spread_hourly": f"""WITH {_CONVERTED},
h AS (
  SELECT {_hour(_ts('date'))} AS hour,
         {_mean(f"CASE WHEN exchange = 'bitfinex' THEN {_num('price')} END")} AS bitfinex_avg,
         {_mean(f"CASE WHEN exchange = 'poloniex' THEN {_num('price')} END")} AS poloniex_avg,
         CAST(sum(CASE WHEN exchange = 'bitfinex' THEN {_num('price')} END) AS DECIMAL(27,8)) AS bs,
         CAST(count(CASE WHEN exchange = 'bitfinex' THEN {_num('price')} END) AS DECIMAL(10,0)) AS bn,
         CAST(sum(CASE WHEN exchange = 'poloniex' THEN {_num('price')} END) AS DECIMAL(27,8)) AS ps,
         CAST(count(CASE WHEN exchange = 'poloniex' THEN {_num('price')} END) AS DECIMAL(10,0)) AS pn
  FROM trades WHERE {_ts('date')} IS NOT NULL GROUP BY 1)
SELECT hour, bitfinex_avg, poloniex_avg, CAST(bs * pn - ps * bn AS DOUBLE) / CAST(bn * pn AS DOUBLE) AS spread
FROM h WHERE bitfinex_avg IS NOT NULL AND poloniex_avg IS NOT NULL""",
    "hourly_price_range": f"""WITH {_CONVERTED}
SELECT {_hour(_ts('date'))} AS date, exchange, type, min({_num('price')}) AS min_price,
       max({_num('price')}) AS max_price, count(*) AS trades
FROM trades WHERE {_ts('date')} IS NOT NULL GROUP BY 1, exchange, type""",
    "payload_conversion": None,
    "run_inventory": f"""SELECT run_id, count(*) AS rows,
       count(DISTINCT (exchange, date, type, amount, price)) AS distinct_rows,
       min(CASE WHEN {_ts('date')} IS NOT NULL THEN date END) AS min_date,
       max(CASE WHEN {_ts('date')} IS NOT NULL THEN date END) AS max_date,
       list_sort(list_distinct(list(exchange))) AS exchanges
FROM trade_snapshots GROUP BY run_id""",
    "cross_run_duplicates": """SELECT exchange, date, type, amount, price, count(DISTINCT run_id) AS runs,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM trade_snapshots GROUP BY exchange, date, type, amount, price HAVING count(DISTINCT run_id) >= 2""",
    "rerun_detection": """SELECT substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2)
       || ' ' || substr(run_id, 10, 2) || ':00:00' AS hour, count(DISTINCT run_id) AS runs,
       list_sort(list_distinct(list(run_id))) AS run_ids
FROM trade_snapshots GROUP BY 1 HAVING count(DISTINCT run_id) >= 2""",
    "archive_compaction": f"""WITH d AS (
  SELECT substr(CASE WHEN {_ts('date')} IS NOT NULL THEN date END, 1, 10) AS day, *
  FROM trade_snapshots)
SELECT day, count(*) AS rows_before, count(DISTINCT (exchange, date, type, amount, price)) AS rows_after
FROM d GROUP BY day""",
    "duplicate_object_report": """SELECT 'bitfinex' AS feed, object_name, count(*) AS rows,
       count(DISTINCT (timestamp, tid, price, amount, exchange, type, object_name, landed_at)) AS distinct_rows
FROM bitfinex_trades GROUP BY object_name
HAVING count(*) > count(DISTINCT (timestamp, tid, price, amount, exchange, type, object_name, landed_at))
UNION ALL
SELECT 'poloniex', object_name, count(*),
       count(DISTINCT (globalTradeID, tradeID, date, type, rate, amount, total, orderNumber, object_name, landed_at))
FROM poloniex_trades GROUP BY object_name
HAVING count(*) > count(DISTINCT (globalTradeID, tradeID, date, type, rate, amount, total, orderNumber,
                                  object_name, landed_at))""",
    "replay_overlap_by_hour": f"""WITH m AS (
  SELECT 'bitfinex' AS feed, landed_at, {_B_MAP} FROM bitfinex_trades
  UNION ALL SELECT 'poloniex', landed_at, {_P_MAP} FROM poloniex_trades)
SELECT feed, {_hour('landed_at')} AS hour, count(*) AS records,
       count(DISTINCT (exchange, date, type, amount, price)) AS distinct_rows,
       count(*) - count(DISTINCT (exchange, date, type, amount, price)) AS replayed
FROM m GROUP BY feed, 2""",
    "trade_id_distinct": f"""WITH k AS (
  SELECT 'bitfinex' AS feed, CAST(tid AS VARCHAR) AS trade_id, landed_at, object_name, {_B_MAP}
  FROM bitfinex_trades
  UNION ALL
  SELECT 'poloniex', globalTradeID, landed_at, object_name, {_P_MAP} FROM poloniex_trades),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feed, trade_id ORDER BY landed_at, object_name,
         price NULLS LAST, exchange NULLS FIRST, date NULLS FIRST, type NULLS FIRST, amount NULLS FIRST) AS rn
  FROM k WHERE trade_id IS NOT NULL)
SELECT feed, trade_id, exchange, date, type, amount, price FROM r WHERE rn = 1""",
    "numeric_quarantine": f"""WITH {_TAGGED}
SELECT *, CASE WHEN {_num('price')} IS NULL AND {_num('amount')} IS NULL THEN 'price,amount'
               WHEN {_num('price')} IS NULL THEN 'price'
               WHEN {_num('amount')} IS NULL THEN 'amount' END AS reason
FROM tagged""",
    "purge_consumed_objects": """SELECT 'bitfinex' AS feed, object_name, count(*) AS rows FROM bitfinex_trades
WHERE landed_at <= TIMESTAMPTZ '2024-01-01 12:34:56+00' GROUP BY object_name
UNION ALL
SELECT 'poloniex', object_name, count(*) FROM poloniex_trades
WHERE landed_at <= TIMESTAMPTZ '2024-01-01 12:34:56+00' GROUP BY object_name""",
    "late_arrival_report": f"""WITH e AS (
  SELECT 'bitfinex' AS feed, landed_at,
         CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(timestamp * 1000000) END AS event_time FROM bitfinex_trades
  UNION ALL
  SELECT 'poloniex', landed_at, {_ts('date')} FROM poloniex_trades),
l AS (
  SELECT feed, {_hour('event_time')} AS hour,
         (epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM e WHERE event_time IS NOT NULL)
SELECT feed, hour, count(*) AS rows, count(*) FILTER (WHERE lag > 600) AS late_rows, max(lag) AS max_lag_seconds
FROM l GROUP BY feed, hour""",
    "poll_gap_report": """WITH p AS (
  SELECT DISTINCT 'bitfinex' AS feed,
         try_strptime(regexp_replace(object_name, '\\.json$', ''), '%Y-%m-%dT%H:%M:%S.%f') AS t
  FROM bitfinex_trades
  UNION
  SELECT DISTINCT 'poloniex',
         try_strptime(regexp_replace(object_name, '\\.json$', ''), '%Y-%m-%dT%H:%M:%S.%f')
  FROM poloniex_trades),
g AS (
  SELECT feed, lag(t) OVER (PARTITION BY feed ORDER BY t) AS gap_start, t AS gap_end
  FROM p WHERE t IS NOT NULL)
SELECT feed, CAST(gap_start AS TIMESTAMPTZ) AS gap_start, CAST(gap_end AS TIMESTAMPTZ) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 120""",
    "id_collapse_report": f"""WITH k AS (
  SELECT 'bitfinex' AS feed, CAST(tid AS VARCHAR) AS trade_id, landed_at, object_name, {_B_MAP}
  FROM bitfinex_trades
  UNION ALL
  SELECT 'poloniex', globalTradeID, landed_at, object_name, {_P_MAP} FROM poloniex_trades),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feed, trade_id ORDER BY landed_at, object_name,
         price NULLS LAST, exchange NULLS FIRST, date NULLS FIRST, type NULLS FIRST, amount NULLS FIRST) AS rn
  FROM k WHERE trade_id IS NOT NULL),
ids AS (SELECT feed, count(*) AS ids, sum({_num('amount')}) AS volume_by_id FROM r WHERE rn = 1 GROUP BY feed),
{_TAGGED},
rws AS (SELECT feed, count(*) AS rows, sum({_num('amount')}) AS volume_by_row FROM tagged GROUP BY feed)
SELECT feed, coalesce(ids, 0) AS ids, coalesce(rows, 0) AS rows, volume_by_id, volume_by_row
FROM ids FULL JOIN rws USING (feed)""",
    "stream_distinct_trades": f"""WITH {_STREAM_ROWS}
SELECT DISTINCT feed, exchange, date, type, amount, price, CAST(event_time AS TIMESTAMPTZ) AS event_time
FROM classified WHERE NOT late""",
    "stream_late_rows": f"""WITH {_STREAM_ROWS}
SELECT feed, {_hour('event_time')} AS hour, count(*) AS late_rows FROM classified WHERE late GROUP BY 1, 2""",
    "ingest_once": f"""SELECT DISTINCT 'bitfinex' AS feed, {_B_MAP} FROM bitfinex_trades
UNION
SELECT DISTINCT 'poloniex', {_P_MAP} FROM poloniex_trades""",
    "hourly_runs_backfill": f"""WITH r AS (
  SELECT DISTINCT strftime(date_trunc('hour', CAST(landed_at AS TIMESTAMP)) + INTERVAL 1 HOUR, '%Y%m%dT%H%M%S')
         AS run_id, {_B_MAP} FROM bitfinex_trades
  UNION ALL
  SELECT * FROM (SELECT DISTINCT strftime(date_trunc('hour', CAST(landed_at AS TIMESTAMP)) + INTERVAL 1 HOUR,
         '%Y%m%dT%H%M%S') AS run_id, {_P_MAP} FROM poloniex_trades))
SELECT * FROM r""",
    "parquet_snapshot": f"""WITH {_CONVERTED}
SELECT run_id, exchange, date, type, amount, price FROM trade_snapshots WHERE run_id <> '20240101T123456'
UNION ALL SELECT '20240101T123456', * FROM trades""",
    "hourly_stats_merge": f"""WITH all_rows AS (
  SELECT DISTINCT * FROM (
    SELECT exchange, date, type, amount, price FROM trade_snapshots
    UNION ALL SELECT {_B_MAP} FROM bitfinex_trades
    UNION ALL SELECT {_P_MAP} FROM poloniex_trades))
{_hourly('all_rows')}""",
    "minute_candles": f"""WITH t AS (
  SELECT DISTINCT * FROM (
    SELECT 'bitfinex' AS feed, tid AS id, {_ts(_epoch('timestamp'))} AS time, {_num('price')} AS price,
           {_num('amount')} AS amount FROM bitfinex_trades
    UNION ALL
    SELECT 'poloniex', CASE WHEN regexp_full_match(globalTradeID, '[0-9]+') THEN TRY_CAST(globalTradeID AS BIGINT) END,
           {_ts('date')}, {_num('rate')}, {_num('amount')} FROM poloniex_trades)
  WHERE time IS NOT NULL AND price IS NOT NULL)
SELECT feed, strftime(date_trunc('minute', time), '%Y-%m-%d %H:%M:%S') AS minute,
       first(price ORDER BY time, id NULLS LAST, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, id NULLS LAST, price) AS close, sum(amount) AS volume, count(*) AS trades
FROM t GROUP BY feed, date_trunc('minute', time)""",
    "hourly_vwap": f"""WITH {_CONVERTED},
v AS (
  SELECT {_hour(_ts('date'))} AS hour, exchange, {_num('price')} AS p,
         TRY_CAST({_num('price')} AS DECIMAL(18, 8)) AS p18, TRY_CAST({_num('amount')} AS DECIMAL(18, 8)) AS a18
  FROM trades WHERE {_ts('date')} IS NOT NULL)
SELECT hour, exchange,
       CAST(sum(CASE WHEN p18 IS NOT NULL AND a18 IS NOT NULL
                     THEN CAST(p18 AS DECIMAL(20, 8)) * CAST(a18 AS DECIMAL(20, 8)) END) AS DOUBLE)
         / nullif(CAST(sum(CASE WHEN p18 IS NOT NULL THEN a18 END) AS DOUBLE), 0) AS vwap,
       {_mean('p')} AS avg_price,
       CAST(sum(CASE WHEN p18 IS NOT NULL THEN a18 END) AS DOUBLE) AS volume,
       count(CASE WHEN p18 IS NOT NULL THEN a18 END) AS trades
FROM v GROUP BY hour, exchange""",
    "side_volume_hourly": f"""WITH {_CONVERTED},
v AS (
  SELECT {_hour(_ts('date'))} AS hour, exchange,
         coalesce(sum(CASE WHEN type = 'buy' THEN {_num('amount')} END), 0) AS buy_volume,
         coalesce(sum(CASE WHEN type = 'sell' THEN {_num('amount')} END), 0) AS sell_volume
  FROM trades WHERE {_ts('date')} IS NOT NULL GROUP BY 1, exchange)
SELECT hour, exchange, buy_volume, sell_volume,
       CASE WHEN buy_volume + sell_volume <> 0
            THEN CAST(buy_volume - sell_volume AS DOUBLE) / CAST(buy_volume + sell_volume AS DOUBLE) END
         AS imbalance
FROM v""",
    "batch_pipeline": f"""WITH {_CONVERTED}
SELECT exchange, {_RUN_HOUR} AS date, type, {_MEASURES} FROM trades GROUP BY exchange, type""",
    "run_hour_stamp": """SELECT DISTINCT run_id,
       substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2) || ' '
       || substr(run_id, 10, 2) || ':00:00' AS date
FROM trade_snapshots""",
    "feed_freshness": """WITH p AS (
  SELECT feed, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS ok
  FROM raw_payloads),
h AS (
  SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls,
         count(*) FILTER (WHERE ok) AS usable, max(CASE WHEN ok THEN fetched_at END) AS last_usable
  FROM p GROUP BY 1, 2)
SELECT feed, strftime(hour_start, '%Y-%m-%d %H:%M:%S') AS hour, polls, usable,
       (epoch_us(hour_start + INTERVAL 1 HOUR)
        - epoch_us(max(last_usable) OVER (PARTITION BY feed ORDER BY hour_start
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) / 60000000.0
         AS minutes_since_usable
FROM h""",
    "land_payloads": "SELECT feed, regexp_replace(body, '[\\r\\n]', ' ', 'g') AS body FROM raw_payloads "
                     "WHERE body IS NOT NULL",
}

REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v is not None}
