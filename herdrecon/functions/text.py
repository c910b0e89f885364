"""Text cleaning for pipe-delimited extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that would break a pipe-delimited line; each becomes one space.
LINE_BREAKERS = "|\r\n"


def null_if_empty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def wall_clock(at: _dt.datetime) -> Column:
    """A fixed time without zone; it keeps its value whatever zones the process and the session use."""
    return F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def one_line(c: Column) -> Column:
    """Replace every pipe, carriage return and line feed by a space."""
    return F.translate(c, LINE_BREAKERS, " " * len(LINE_BREAKERS))


def sanitize_text(c: Column, max_len: int) -> Column:
    """Safe for one field of a line, cut to ``max_len`` characters; ``''`` is NULL."""
    return null_if_empty(F.substring(one_line(c), 1, max_len))


def strip_location_prefix(c: Column) -> Column:
    """Contact location codes carry a three-character prefix and slashes."""
    return null_if_empty(F.replace(F.substr(c, F.lit(4)), F.lit("/"), F.lit("")))


def initial_and_rest(name: Column) -> Column:
    """First character, then everything from the first space on.

    A name without a space is followed by itself whole, so ``Smith`` gives
    ``SSmith`` and ``Ann Mary Lee`` gives ``A Mary Lee``.
    """
    pos = F.instr(name, " ")
    rest = F.when(pos > 0, F.substr(name, pos)).otherwise(name)
    return F.concat(F.substring(name, 1, 1), rest)


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing spaces; an all-blank value becomes NULL."""
    return null_if_empty(F.rtrim(c))


def format_date(ts: Column, pattern: str = "dd-MMM-yyyy") -> Column:
    """Upper-case date text such as ``05-MAR-2019``."""
    return F.upper(F.date_format(ts, pattern))
