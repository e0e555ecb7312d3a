"""Trade-time conversions. All trade times are UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range
# a 'yyyy-MM-dd HH:mm:ss' text can express.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

def utc_clock(ts: datetime) -> datetime:
    """A clock reading as UTC with a zone; one without a zone is UTC already."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def utc_literal(ts: datetime) -> Column:
    """A TIMESTAMP literal that doesn't depend on the machine's own zone."""
    return F.lit(utc_clock(ts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC.

    The value is always read as seconds. The result does not depend on the
    session time zone. NULL for NULL and for times outside years 1 to 9999.
    """
    s = _col(seconds)
    in_range = s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    wall = F.timestamp_add("SECOND", s, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.when(in_range, F.date_format(wall, TRADE_TIME_FORMAT))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP, NULL outside years 1 to 9999."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def trade_time(date_text: Column | str) -> Column:
    """A trade's ``yyyy-MM-dd HH:mm:ss`` text read as a UTC TIMESTAMP.

    Any other form (ISO ``T``/``Z`` spellings, fractions, impossible dates)
    gives NULL. Needs a UTC session, see ``tradeflow.session.use_utc``.
    """
    return F.try_to_timestamp(_col(date_text), F.lit(TRADE_TIME_FORMAT))


def hour_label(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.date_trunc("hour", _col(ts)), TRADE_TIME_FORMAT)


def run_hour_stamp(run_ts: datetime) -> Column:
    """The label every row of a run's statistics carries: the run's clock
    cut to the hour, ``yyyy-MM-dd HH:00:00``. It is not the trades' time."""
    return F.lit(utc_clock(run_ts).strftime("%Y-%m-%d %H:00:00"))


def run_id_for(run_ts: datetime) -> str:
    """Snapshot name of a run: ``yyyyMMddTHHmmss`` of its start."""
    return utc_clock(run_ts).strftime("%Y%m%dT%H%M%S")


def run_id_hour(run_id: Column | str) -> Column:
    """The hour a ``yyyyMMddTHHmmss`` run id belongs to, as
    ``yyyy-MM-dd HH:00:00``."""
    r = _col(run_id)
    return F.concat(
        F.substring(r, 1, 4), F.lit("-"), F.substring(r, 5, 2), F.lit("-"),
        F.substring(r, 7, 2), F.lit(" "), F.substring(r, 10, 2), F.lit(":00:00"),
    )
