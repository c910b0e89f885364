"""Pipe-delimited extract lines, the text sink and the file manifest.

Lines have no quoting and no header; NULL is an empty field. Every pipe,
carriage return and line feed inside a field becomes a space, so each record
stays on one line with a fixed number of fields. Each line ends with CRLF,
the last one included.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.functions.text import format_date, one_line
from herdrecon.operators.numbering import number_lines

FILE_KINDS = {"I": "ins", "H": "hol", "A": "ani"}
LINE_END = "\r\n"


def file_stem(prefix: str, run_ts: _dt.datetime, file_ref: str, file_type: str) -> str:
    """Prefix, run year, three-digit day of year, ``S``, batch, then ``ins``/``hol``/``ani``."""
    return f"{prefix}{run_ts:%Y}{run_ts.timetuple().tm_yday:03d}S{file_ref}{FILE_KINDS[file_type]}"


def file_stems(prefix: str, run_ts: _dt.datetime, file_ref: Column, file_type: str | Column) -> Column:
    """``file_stem`` for a column of batch numbers."""
    kind = F.lit(FILE_KINDS[file_type]) if isinstance(file_type, str) else F.element_at(
        F.create_map(*[F.lit(x) for pair in FILE_KINDS.items() for x in pair]), file_type)
    return F.concat(F.lit(f"{prefix}{run_ts:%Y}{run_ts.timetuple().tm_yday:03d}S"), file_ref, kind)


def file_name(prefix: str, run_ts: _dt.datetime, file_ref: str, file_type: str) -> str:
    return file_stem(prefix, run_ts, file_ref, file_type) + ".txt"


def field_text(c: Column, dtype: T.DataType, date_pattern: str = "dd-MMM-yyyy") -> Column:
    """One field as text: dates in upper-case ``dd-MMM-yyyy``, line breakers made spaces."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        text = format_date(c, date_pattern)
    else:
        text = c.cast("string")
    return one_line(text)


def delimited_lines(df: DataFrame, fields: Sequence[str], file_type: str, line_col: str = "line_no",
                    date_pattern: str = "dd-MMM-yyyy") -> DataFrame:
    """``file_type``, ``line_no`` and the fields joined with ``|`` (NULL as an empty field).

    ``array_join`` with an empty NULL replacement keeps empty fields in place,
    unlike ``concat_ws``, which would drop them and shift later fields.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = [field_text(F.col(name), types[name], date_pattern) for name in fields]
    return df.select(F.lit(file_type).alias("file_type"), F.col(line_col).cast("long").alias("line_no"),
                     F.array_join(F.array(*parts), "|", "").alias("line"))


def numbered_lines(rows: DataFrame, order: Sequence[str], fields: Sequence[str], file_type: str,
                   date_pattern: str = "dd-MMM-yyyy", per: Sequence[str] = ()) -> DataFrame:
    """Number ``rows`` in ``order`` and join their fields with ``|``, as ``delimited_lines`` does after numbering.

    The texts before and after the field ``line_no`` are joined first, so the global sort moves one text and
    the order columns instead of every column of the rows. With ``per``, each value of those columns has its own lines.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    at = list(fields).index("line_no")
    before, after = (F.array_join(F.array(*[field_text(F.col(c), types[c], date_pattern) for c in part]), "|", "")
                     for part in (fields[:at], fields[at + 1:]))
    numbered = number_lines(rows.select(*per, *order, before.alias("_before"), after.alias("_after")), order, per=per)
    return numbered.select(*per, F.lit(file_type).alias("file_type"), "line_no",
                           F.concat_ws("|", "_before", "line_no", "_after").alias("line"))


@dataclass(frozen=True)
class WrittenExtract:
    """Where an extract was written, with its line count and length in characters (CRLF included)."""

    path: str
    line_count: int
    char_length: int


def write_extract(lines: DataFrame, path: str, in_line_order: bool = False) -> WrittenExtract:
    """Write lines in line order as CRLF-terminated text, counting lines and characters on the way.

    The output is a folder of part files in line order, each part a
    contiguous run of lines; part names follow partition order. Lines
    straight from ``number_lines`` are already laid out that way
    (``in_line_order``), so they are written without another shuffle;
    any other input is range-partitioned and sorted on the line number
    first. The counts are observed metrics of the write itself, not a
    second pass over the lines.
    """
    ordered = lines if in_line_order else lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    obs = Observation(f"extract_{uuid.uuid4().hex}")
    (ordered.observe(obs, F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(F.length("line") + F.lit(len(LINE_END))), F.lit(0)).alias("chars"))
     .select("line").write.mode("errorifexists").option("lineSep", LINE_END).text(path))
    metrics = obs.get
    return WrittenExtract(path, int(metrics["lines"]), int(metrics["chars"]))


def write_extracts(lines: DataFrame, path: str) -> DataFrame:
    """Write the lines of many files at once, below ``path`` in a folder ``file_name=NAME`` each.

    ``lines`` come from ``numbered_lines`` with ``per`` = ``file_name``, so a file's lines lie together, in order.
    Returns each written file's name, lines and characters (CRLF included).
    """
    # The sort inside a partition is what the writer needs to keep one file open at a time; it moves no rows.
    (lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "line_no", "line")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.mode("errorifexists").option("lineSep", LINE_END).partitionBy("file_name").text(path))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"),
                                          F.sum(F.length("line") + F.lit(len(LINE_END))).alias("char_length"))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_END).text(path)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("file_type", T.StringType(), False),
    T.StructField("file_ref", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_count", T.LongType(), False),
    T.StructField("char_length", T.LongType(), False),
])


def file_summary(spark: SparkSession, written: dict[str, WrittenExtract], prefix: str, run_ts: _dt.datetime,
                 file_ref: str) -> DataFrame:
    """One row per file type (always three): name, line count and length with CRLF.

    A file type that was not written, or was written empty, still gets its
    row with zero lines.
    """
    rows = []
    for t in FILE_KINDS:
        w = written.get(t)
        rows.append((t, str(file_ref), file_name(prefix, run_ts, file_ref, t),
                     w.line_count if w else 0, w.char_length if w else 0))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
