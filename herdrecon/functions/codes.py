"""Code lists and lookups of the inspection returns, as column expressions.

Every lookup is a chain of exact, case-sensitive comparisons evaluated in one
pass, so a code is translated once and never re-translated by a later rule.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locally used finding codes, removed before reporting.
LOCAL_CODES = (
    "SM-FM", "SM-IM", "LB", "LD", "LM", "SM-LM", "LR", "SM-LR", "SM-NF",
    "RES", "ORNR", "ORD", "NORD", "APP", "NAPP",
)

# Local finding code -> reporting code, applied as one simultaneous lookup.
CODE_RENAMES = {
    "FB": "FM", "FD": "DD", "IB": "DB", "ID": "MV", "IDAM": "ID", "IM": "MV", "ISB": "OP",
}

# Codes that never appear on an animal line.
UNREPORTABLE_CODES = ("DEL", "OE", "BP", "SP")

# Numbered variants folded into their base code on animal lines.
CODE_FOLDS = {"FM1": "FM", "FM2": "FM", "DD1": "DD"}

OVERRIDE_CODE = "OR"
OBVIOUS_ERROR_CODE = "OE"
DELETED_CODE = "DEL"

# Codes that do not stop an animal from being listed as clean.
NON_BLOCKING_CODES = ("OR", "OE", "BP", "SP")

# Codes showing that the inspector retained the animal's documents.
RETENTION_CODES = ("DB", "ID", "LZ", "OP", "NF", "TG1", "TG2", "TG3", "DD", "DD1", "CD", "NA")

# Codes with a flag column of their own on the animal record, in field order
# (the tag flag, for TG1 and TG2, sits between NP and DD).
FLAG_CODES_BEFORE_TAG = ("DB", "ID", "LZ", "OP", "FM", "MV", "NF", "NA", "NP")
FLAG_CODES_AFTER_TAG = ("DD", "CD")
TAG_FLAG_CODES = ("TG1", "TG2")

# Area office number 1..16 -> reporting office code; anything else is 0.
OFFICE_CODES = (18, 22, 19, 25, 15, 26, 28, 14, 20, 27, 9, 21, 24, 10, 17, 16)

# Recorded sex codes folded into F and M; other values are kept as they are.
FEMALE_SEX_CODES = ("c", "C", "h", "H", "f")
MALE_SEX_CODES = ("B", "b", "ST", "st", "m")

# Location types.
MAIN_LOCATION = "Main Location Code"
MAIN_FARM = "Main Farm Code"

# Questionnaire: whether ear tags are stored securely.
TAG_SECURITY_QUESTION = 70000330
# Questionnaire: a breach question and the question recording breaches.
BREACH_QUESTION = 70000700
BREACH_RECORD_QUESTION = 173957
BREACH_ERROR_NO = 30016


def lookup(c: Column, mapping: Mapping[str, object], default: Column | None = None) -> Column:
    """Exact lookup of ``c`` in ``mapping``; unmatched values give ``default`` (``c`` itself if None)."""
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(c if default is None else default)


def rename_code(c: Column) -> Column:
    return lookup(c, CODE_RENAMES)


def fold_code(c: Column) -> Column:
    return lookup(c, CODE_FOLDS)


def office_code(office: Column) -> Column:
    return lookup(office, {i + 1: code for i, code in enumerate(OFFICE_CODES)}, F.lit(0)).cast("int")


def normalize_sex(c: Column) -> Column:
    return F.when(c.isin(*FEMALE_SEX_CODES), F.lit("F")).when(c.isin(*MALE_SEX_CODES), F.lit("M")).otherwise(c)


def not_in(c: Column, values: Sequence[str]) -> Column:
    """SQL ``c NOT IN (...)``: NULL for a NULL ``c``, so a NULL code never passes."""
    return ~c.isin(*values)


def loc_match(row_loc: Column, other_loc: Column) -> Column:
    """A location on ``other`` applies to ``row`` when it is NULL or equal.

    Asymmetric on purpose: a NULL on the other side matches any location,
    while a NULL on the row's side matches only a NULL.
    """
    return other_loc.isNull() | (row_loc == other_loc)


def scheme_year(ts: Column) -> Column:
    """The scheme year starts on 2 August: the year itself from then on, else the year before."""
    d = F.to_date(ts)
    return (F.year(d) - (d < F.make_date(F.year(d), F.lit(8), F.lit(2))).cast("int")).cast("int")


def scheme_year_of(ts: _dt.datetime) -> int:
    """Scheme year of a Python timestamp, for literals such as the run date."""
    return ts.year if (ts.month, ts.day) >= (8, 2) else ts.year - 1


def is_yes(c: Column) -> Column:
    """A flag is set only by exactly ``'Y'``; NULL and anything else are unset."""
    return F.coalesce(c == F.lit("Y"), F.lit(False))


def yes_no(c: Column) -> Column:
    return F.when(is_yes(c), F.lit("Yes")).otherwise(F.lit("No"))


def is_present(moved_off: Column, death: Column) -> Column:
    """An animal is present unless it has a moved-off or a death date."""
    return moved_off.isNull() & death.isNull()
