"""Date and time expressions.

Order times are wall-clock ``timestamp_ntz`` values, so their date needs no
time zone. Bar times are instants; hour truncation is done on epoch seconds so
it is UTC whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time, with no zone shift."""
    return F.to_date(_col(ts).cast("timestamp_ntz"))


def date_parts(date: Column | str) -> tuple[Column, Column]:
    """Day of month and year of a date, as the dashboard derives them."""
    d = _col(date)
    return F.dayofmonth(d), F.year(d)


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC interval holding an instant (intervals start at the epoch)."""
    epoch = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return interval_start(ts, 3600)


# Snapshot names carry the run minute in this form, e.g. 2024-12-26_09:30.
RUN_STAMP_FORMAT = "%Y-%m-%d_%H:%M"


def run_stamp(table: str, run_time: datetime) -> str:
    """Label of a snapshot: the table and the run minute."""
    return f"{table}_{run_time.strftime(RUN_STAMP_FORMAT)}"
