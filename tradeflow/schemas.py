"""Record schemas of the two exchange feeds and of the derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Epoch seconds and trade ids are 64-bit: a 32-bit epoch overflows in 2038.
BITFINEX_RECORD = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("tid", LongType()),
        StructField("price", StringType()),
        StructField("amount", StringType()),
        StructField("exchange", StringType()),
        StructField("type", StringType()),
    ]
)

# Poloniex sends every field as text; dates are never parsed on ingest.
POLONIEX_RECORD = StructType(
    [
        StructField("globalTradeID", StringType()),
        StructField("tradeID", StringType()),
        StructField("date", StringType()),
        StructField("type", StringType()),
        StructField("rate", StringType()),
        StructField("amount", StringType()),
        StructField("total", StringType()),
        StructField("orderNumber", StringType()),
    ]
)

FEED_RECORDS = {"bitfinex": BITFINEX_RECORD, "poloniex": POLONIEX_RECORD}

# Integer-typed fields per feed: a value there must be a JSON integer.
INTEGER_FIELDS = {"bitfinex": ("timestamp", "tid"), "poloniex": ()}

# The unified trade table: five text columns, no key, no order.
TRADE_COLUMNS = ["exchange", "date", "type", "amount", "price"]
TRADES = StructType([StructField(c, StringType()) for c in TRADE_COLUMNS])

STATS_COLUMNS = ["exchange", "date", "type", "avg_price", "avg_amount", "sum_amount"]
STATS = StructType(
    [
        StructField("exchange", StringType()),
        StructField("date", StringType()),
        StructField("type", StringType()),
        StructField("avg_price", DoubleType()),
        StructField("avg_amount", DoubleType()),
        StructField("sum_amount", DoubleType()),
    ]
)

MONEY = DecimalType(38, 8)

LEDGER_COLUMNS = ["exchange", "transaction_date", "transaction_type", "amount", "price"]
LEDGER = StructType(
    [
        StructField("exchange", StringType()),
        StructField("transaction_date", TimestampType()),
        StructField("transaction_type", StringType()),
        StructField("amount", MONEY),
        StructField("price", MONEY),
    ]
)

FEEDS = StructType(
    [
        StructField("feed", StringType()),
        StructField("url", StringType()),
        StructField("pair", StringType()),
        StructField("landing_path", StringType()),
        StructField("schema_name", StringType()),
        StructField("trade_limit", IntegerType()),
        StructField("active", BooleanType()),
    ]
)
