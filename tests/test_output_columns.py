"""Every job's output columns and types."""

from __future__ import annotations

import os

import pytest

from tradeflow import jobs
from tradeflow.schemas import LEDGER, STATS, TRADES

TRADE = TRADES.simpleString()[len("struct<"):-1]
STAT = STATS.simpleString()[len("struct<"):-1]
LEDGER_ROW = LEDGER.simpleString()[len("struct<"):-1]

EXPECTED = {
    "scan_bitfinex": "payload_id:bigint,timestamp:bigint,tid:bigint,price:string,amount:string,"
                     "exchange:string,type:string",
    "scan_bitfinex_strict": "payload_id:bigint,timestamp:bigint,tid:bigint,price:string,amount:string,"
                            "exchange:string,type:string",
    "scan_poloniex": "payload_id:bigint,globalTradeID:string,tradeID:string,date:string,type:string,"
                     "rate:string,amount:string,total:string,orderNumber:string",
    "compact_payloads": "payload_id:bigint,feed:string,url:string,status:int,body:string,error:string,n_records:int",
    "land_payloads": "feed:string,body:string",
    "normalize_bitfinex": TRADE,
    "normalize_poloniex": TRADE,
    "tag_exchange": "globalTradeID:string,date:string,exchange:string",
    "union_feeds": TRADE,
    "distinct_trades": TRADE,
    "hourly_conversion": TRADE,
    "payload_conversion": TRADE,
    "convert_and_publish": STAT,
    "jdbc_statistics": STAT,
    "trade_statistics": STAT,
    "payload_statistics": STAT,
    "hourly_statistics": STAT,
    "archive_hourly_statistics": STAT,
    "daily_statistics": STAT,
    "period_statistics": STAT,
    "hourly_stats_merge": STAT,
    "stream_hourly_statistics": STAT,
    "restate_run_statistics": "run_id:string," + STAT,
    "ledger_load": LEDGER_ROW,
    "typed_ledger": LEDGER_ROW,
    "stream_ledger_append": LEDGER_ROW,
    "ingest_once": "feed:string," + TRADE,
    "hourly_runs_backfill": "run_id:string," + TRADE,
    "purge_consumed_objects": "feed:string,object_name:string,rows:bigint",
    "exchange_spread_hourly": "hour:string,bitfinex_avg:double,poloniex_avg:double,spread:double",
    "hourly_price_range": "date:string,exchange:string,type:string,min_price:decimal(38,8),"
                          "max_price:decimal(38,8),trades:bigint",
    "run_inventory": "run_id:string,rows:bigint,distinct_rows:bigint,min_date:string,max_date:string,"
                     "exchanges:array<string>",
    "duplicate_object_report": "feed:string,object_name:string,rows:bigint,distinct_rows:bigint",
    "replay_overlap_by_hour": "feed:string,hour:string,records:bigint,distinct_rows:bigint,replayed:bigint",
    "trade_id_distinct": "feed:string,trade_id:string," + TRADE,
    "id_collapse_report": "feed:string,ids:bigint,rows:bigint,volume_by_id:decimal(38,8),"
                          "volume_by_row:decimal(38,8)",
    "numeric_quarantine": "feed:string," + TRADE + ",reason:string",
    "archive_compaction": "day:string,rows_before:bigint,rows_after:bigint",
    "cross_run_duplicates": TRADE + ",runs:bigint,first_run_id:string,last_run_id:string",
    "rerun_detection": "hour:string,runs:bigint,run_ids:array<string>",
    "scan_malformed_quarantine": "payload_id:bigint,feed:string,status:int,body:string",
    "epoch_to_date": "timestamp:bigint,date:string",
    "coerce_numeric": "price:string,amount:string,price_num:decimal(38,8),amount_num:decimal(38,8)",
    "stream_distinct_trades": "feed:string," + TRADE + ",event_time:timestamp",
    "stream_late_rows": "feed:string,hour:string,late_rows:bigint",
    "approx_distinct_trades_hourly": "exchange:string,hour:string,distinct_trades:double",
    "payload_validation": "payload_id:bigint,feed:string,status:int,kind:string,multi_line:boolean,n_records:int",
    "schema_conformance": "feed:string,records:bigint,missing:bigint,extra:bigint,bad_integer:bigint",
    "feed_health_hourly": "feed:string,hour:string,polls:bigint,ok:bigint,failed:bigint,bad_body:bigint,"
                          "records:bigint",
    "poll_gap_report": "feed:string,gap_start:timestamp,gap_end:timestamp,gap_seconds:double",
    "late_arrival_report": "feed:string,hour:string,rows:bigint,late_rows:bigint,max_lag_seconds:double",
    "batch_pipeline": STAT,
    "run_hour_stamp": "run_id:string,date:string",
    "feed_freshness": "feed:string,hour:string,polls:bigint,usable:bigint,minutes_since_usable:double",
    "hourly_vwap": "hour:string,exchange:string,vwap:double,avg_price:double,volume:double,trades:bigint",
    "side_volume_hourly": "hour:string,exchange:string,buy_volume:decimal(38,8),sell_volume:decimal(38,8),"
                          "imbalance:double",
    "landed_json_runs": STAT,
    "minute_candles": "feed:string,minute:string,open:decimal(38,8),high:decimal(38,8),low:decimal(38,8),"
                      "close:decimal(38,8),volume:decimal(38,8),trades:bigint",
    "missed_trades_report": "feed:string,payload_before:bigint,payload_after:bigint,last_trade_before:string,"
                            "first_trade_after:string",
    "fetch_payloads": "feed:string,url:string,status:int,body:string,error:string",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert df.schema.simpleString() == f"struct<{EXPECTED[name]}>"
