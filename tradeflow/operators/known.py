"""Telling new trades from those a long archive holds.

For each trade day, a bitmap has the bits set that the day's rows hash to. A row
whose bit isn't set can't be archived yet. Only the others, mostly true repeats,
are compared with the archive itself, and only with rows of their own days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.schemas import TRADE_COLUMNS

FILTERS = "day string, bitmap_no int, bits binary"
_BITMAP_BITS = 8 * 4096  # the size of Spark's bitmaps


def _day() -> Column:
    return F.coalesce(F.substring("date", 1, 10), F.lit(""))


def _place(bitmaps: int) -> tuple[Column, Column]:
    """The bitmap a row belongs to, and its bit there."""
    bit = F.pmod(F.xxhash64(*TRADE_COLUMNS), F.lit(bitmaps * _BITMAP_BITS))
    return F.floor(bit / _BITMAP_BITS).cast("int"), F.pmod(bit, F.lit(_BITMAP_BITS)).cast("int")


def day_filters(trades: DataFrame, bitmaps: int = 64) -> DataFrame:
    """``day, bitmap_no, bits`` of the trades' days. A day has up to ``bitmaps``
    bitmaps of 4 KB: enough for about 200,000 trades if one new row in ten may be
    compared in vain."""
    number, bit = _place(bitmaps)
    rows = trades.select(_day().alias("day"), number.alias("bitmap_no"), bit.cast("long").alias("bit"))
    return rows.groupBy("day", "bitmap_no").agg(F.bitmap_construct_agg("bit").alias("bits"))


def maybe_known(trades: DataFrame, filters: DataFrame, bitmaps: int = 64) -> DataFrame:
    """``trades`` with ``known``: false if no row of ``filters`` has its bit."""
    number, bit = _place(bitmaps)
    merged = filters.groupBy("day", "bitmap_no").agg(F.bitmap_or_agg("bits").alias("bits"))
    rows = trades.withColumns({"day": _day(), "bitmap_no": number, "bit": bit})
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, F.col("bit") % 8) == 1, F.lit(False))
    return rows.join(merged, ["day", "bitmap_no"], "left").select(*trades.columns, known.alias("known"))


def without_known(trades: DataFrame, archive: DataFrame, filters: DataFrame, bitmaps: int = 64) -> DataFrame:
    """Those of the distinct ``trades`` that ``archive`` doesn't hold, comparing
    all five columns with NULLs equal. ``filters`` must cover the archive."""
    judged = maybe_known(trades, filters, bitmaps).checkpoint()
    certain, unsure = judged.where(~F.col("known")).drop("known"), judged.where("known").drop("known")
    first, last = unsure.agg(F.min("date"), F.max("date")).first()
    near = F.col("date").isNull() | F.col("date").between(first, last)  # reaches the scan of the archive
    archived = archive.where(near).select(*TRADE_COLUMNS)
    same = [unsure[c].eqNullSafe(archived[c]) for c in TRADE_COLUMNS]
    return certain.unionByName(unsure.join(archived, same, "left_anti"))
