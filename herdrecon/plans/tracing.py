"""Jobs that follow links step by step: lines of mothers, and what a disease could have reached.

Each round joins what the last one found with the whole table and writes its result, so a lost executor costs
one round at most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.functions.text import rtrim_spaces, wall_clock
from herdrecon.operators.movements import stays
from herdrecon.plans.state import persist_table


def dam_lineage(register: DataFrame) -> DataFrame:
    """Each registered tag with its line of mothers: its length, its founder, and whether it runs in a circle.

    An animal registered twice counts with its latest record. In every round each line jumps to where its end's
    line has come, so it doubles its length, and the rounds grow with the logarithm of the longest line. A round
    that completes no line shows that the open ones never end: they run into a circle.
    """
    dam = rtrim_spaces(F.col("reg_dam_ear_tag"))
    animals = persist_table(register.filter("reg_eartag_no IS NOT NULL").groupBy(F.col("reg_eartag_no").alias("tag"))
                            .agg(F.max(F.struct("reg_id", dam.alias("dam"))).alias("r")).select("tag", "r.dam"), "register")
    mothers = animals.select(F.col("tag").alias("dam"), F.lit(True).alias("known"))
    known = F.coalesce("known", F.lit(False))
    lines = persist_table(animals.join(mothers, "dam", "left").select(
        "tag", F.when(known, F.col("dam")).otherwise(F.col("tag")).alias("end"), known.cast("long").alias("length"),
        (~known).alias("complete")), "lines")
    left = lines.filter("NOT complete").count()
    while left:
        onward = lines.select(F.col("tag").alias("end"), F.col("end").alias("_end"), F.col("length").alias("_length"),
                              F.col("complete").alias("_complete"))
        longer = (lines.filter("NOT complete").join(onward, "end")
                  .select("tag", F.col("_end").alias("end"), (F.col("length") + F.col("_length")).alias("length"),
                          F.col("_complete").alias("complete")))
        lines = persist_table(lines.filter("complete").unionByName(longer), "lines")
        before, left = left, lines.filter("NOT complete").count()
        if left == before:
            break
    founders = animals.select(F.col("tag").alias("end"), F.col("dam").alias("unregistered_dam"))
    if_complete = lambda c: F.when(F.col("complete"), F.col(c)).alias(c)
    return (lines.join(founders, "end").withColumn("founder", F.col("end"))
            .select("tag", *[if_complete(c) for c in ("length", "founder", "unregistered_dam")], (~F.col("complete")).alias("circular")))


def _reached(frontier: DataFrame, visits: DataFrame, kind: str, source: str, target: str) -> DataFrame:
    """What the newly exposed locations or animals expose through their stays, and from when."""
    exposed = frontier.filter(F.col("kind") != kind).select(F.col("id").alias(source), "exposed_from")
    since = F.greatest("started", "exposed_from")
    return (visits.join(exposed, source).filter(F.col("ended").isNull() | (F.col("ended") > since))
            .groupBy(F.lit(kind).alias("kind"), F.col(target).alias("id")).agg(F.min(since).alias("exposed_from")))


def trace_exposure(movements: DataFrame, source: str, since: _dt.datetime | Column) -> DataFrame:
    """Every location and animal that ``source`` could have exposed from ``since`` on, each with its earliest time.

    A stay passes exposure both ways, from its start or from when the other side is exposed, as long as it lasts.
    Each round follows only the locations and animals that were newly reached, or reached earlier than known.
    """
    since = wall_clock(since) if isinstance(since, _dt.datetime) else since
    visits = persist_table(stays(movements).select("tag", "location", "started", "ended").distinct(), "stays")
    start = movements.sparkSession.range(1).select(F.lit("location").alias("kind"), F.lit(source).alias("id"), since.alias("exposed_from"))
    exposed = frontier = persist_table(start, "exposed")
    while not frontier.isEmpty():
        found = _reached(frontier, visits, "animal", "location", "tag").unionByName(
            _reached(frontier, visits, "location", "tag", "location"))
        # What is known is grouped with what was found, not joined to it: a join could send all of it to the driver each round.
        known = exposed.select("kind", "id", F.col("exposed_from").alias("known_from"))
        merged = persist_table(known.unionByName(found, allowMissingColumns=True).groupBy("kind", "id")
                               .agg(F.min("known_from").alias("known_from"), F.min("exposed_from").alias("exposed_from")), "exposed")
        frontier = persist_table(merged.filter("exposed_from < known_from OR known_from IS NULL").drop("known_from"), "frontier")
        exposed = merged.select("kind", "id", F.least("known_from", "exposed_from").alias("exposed_from"))
    return exposed


# Reference query over the raw tables (DuckDB): step by step, at most as many steps as there are animals.

DAM_LINEAGE_SQL = """
WITH RECURSIVE a AS (SELECT reg_eartag_no AS tag, NULLIF(rtrim(arg_max(COALESCE(reg_dam_ear_tag, ''), reg_id), ' '), '') AS dam
           FROM cattle_register WHERE reg_eartag_no <> '' GROUP BY 1),
l AS (SELECT tag, tag AS founder, dam, 0 AS length, [tag] AS line, FALSE AS circular FROM a
      UNION ALL
      SELECT l.tag, a.tag, a.dam, l.length + 1, list_append(l.line, a.tag), list_contains(l.line, a.tag)
      FROM l JOIN a ON a.tag = l.dam WHERE NOT l.circular),
e AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY length DESC) AS n FROM l)
SELECT tag, CASE WHEN NOT circular THEN length END AS length, CASE WHEN NOT circular THEN founder END AS founder,
       CASE WHEN NOT circular THEN dam END AS unregistered_dam, circular
FROM e WHERE n = 1
"""
