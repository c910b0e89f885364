"""Arithmetic on timestamps without time zone, whatever the session's time zone is."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND


def epoch_micros(ts: Column) -> Column:
    """Microseconds from the start of 1970 to ``ts``."""
    days = F.date_diff(F.to_date(ts), F.lit(_dt.date(1970, 1, 1))).cast("long")
    in_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    return days * (24 * HOUR) + in_day * F.lit(SECOND).cast("long") + (F.extract(F.lit("SECOND"), ts) * SECOND).cast("long")

