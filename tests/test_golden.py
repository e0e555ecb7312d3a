"""Hand-worked cases: two Bitfinex polls with a replay and an id twin, and
one pretty-printed Poloniex reply with two spellings of a price, a malformed
price and a missing date. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import spark_rows
from tradeflow.operators import normalize, stats

RUN_TS = datetime(2024, 1, 1, 12, 34, 56)

BITFINEX_POLLS = [
    '[{"timestamp":1704103200,"tid":1,"price":"100.0","amount":"1.0","exchange":"bitfinex","type":"buy"},'
    '{"timestamp":1704103260,"tid":2,"price":"200.0","amount":"3.0","exchange":"bitfinex","type":"buy"}]',
    '[{"timestamp":1704103260,"tid":2,"price":"200.0","amount":"3.0","exchange":"bitfinex","type":"buy"},'
    '{"timestamp":1704103260,"tid":3,"price":"200.0","amount":"3.0","exchange":"bitfinex","type":"buy"},'
    '{"timestamp":1704106800,"tid":4,"price":"300.0","amount":"0.5","exchange":"bitfinex","type":"sell"}]',
]

POLONIEX_REPLY = """[
 {"globalTradeID":11,"tradeID":1,"date":"2024-01-01 10:00:30","type":"buy","rate":"110.0","amount":"2.0","total":"220.0","orderNumber":91},
 {"globalTradeID":12,"tradeID":2,"date":"2024-01-01 10:00:30","type":"buy","rate":"110.00","amount":"2.0","total":"220.0","orderNumber":92},
 {"globalTradeID":13,"tradeID":3,"date":"2024-01-01 10:59:59","type":"sell","rate":"n/a","amount":"4.0","total":null,"orderNumber":93},
 {"globalTradeID":14,"tradeID":4,"date":null,"type":"sell","rate":"90.0","amount":"1.0","total":"90.0","orderNumber":94}
]"""

EXPECTED_TRADES = [
    ("bitfinex", "2024-01-01 10:00:00", "buy", "1.0", "100.0"),
    ("bitfinex", "2024-01-01 10:01:00", "buy", "3.0", "200.0"),
    ("bitfinex", "2024-01-01 11:00:00", "sell", "0.5", "300.0"),
    ("poloniex", "2024-01-01 10:00:30", "buy", "2.0", "110.0"),
    ("poloniex", "2024-01-01 10:00:30", "buy", "2.0", "110.00"),
    ("poloniex", "2024-01-01 10:59:59", "sell", "4.0", "n/a"),
    (None, None, "sell", "1.0", "90.0"),
]


def test_no_input_gives_no_statistics(spark):
    empty = spark.createDataFrame([], "exchange string, date string, type string, amount string, price string")
    assert stats.trade_statistics(empty, RUN_TS).count() == 0


def test_tag_keeps_empty_and_odd_dates(spark):
    rows = spark.createDataFrame(
        [("1", ""), ("2", "2024-01-05T10:00:30Z"), ("3", None)], "globalTradeID string, date string"
    )
    got = {r.globalTradeID: r.exchange for r in normalize.tag_exchange(rows).collect()}
    assert got == {"1": "poloniex", "2": "poloniex", "3": None}


def test_row_in_both_feeds_survives_twice(spark):
    # An all-NULL record (an error reply) in each feed: distinct per feed, then UNION ALL.
    b = spark.createDataFrame([(None, None, None, None, None, None)] * 2,
                              "timestamp bigint, tid bigint, price string, amount string, exchange string, type string")
    p = spark.createDataFrame([(None,) * 8] * 3, ", ".join(
        f"{c} string" for c in ("globalTradeID", "tradeID", "date", "type", "rate", "amount", "total", "orderNumber")))
    assert spark_rows(normalize.convert_feeds(b, p)) == [(None,) * 5, (None,) * 5]


def test_epochs_after_2038_keep_their_date(spark):
    b = spark.createDataFrame([(2147483648, 1, "1", "1", "bitfinex", "buy")],
                              "timestamp bigint, tid bigint, price string, amount string, exchange string, type string")
    assert normalize.bitfinex_trades(b).first().date == "2038-01-19 03:14:08"
