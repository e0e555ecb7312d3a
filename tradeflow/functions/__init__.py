"""Column expressions shared by batch and streaming jobs."""

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.functions.time import (
    epoch_to_date,
    epoch_to_timestamp,
    hour_label,
    run_hour_stamp,
    run_id_for,
    trade_time,
)

__all__ = [
    "coerce_numeric",
    "epoch_to_date",
    "epoch_to_timestamp",
    "hour_label",
    "run_hour_stamp",
    "run_id_for",
    "trade_time",
]
