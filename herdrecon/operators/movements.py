"""Stays of cattle at holdings: where they overlap, and where an animal was last recorded.

A few animals have very many stays. Their rows are cut into periods, so that no task gets all rows of an ear tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.functions.times import HOUR, epoch_micros
from herdrecon.operators.animals import observed

#: Stays of one ear tag that are compared in one period, on average.
PERIOD_STAYS = 500


def stays(movements: DataFrame) -> DataFrame:
    """Movements with a tag and a location that end after they begin, if they end at all."""
    return (movements.filter("mov_eartag_no IS NOT NULL AND mov_location_code IS NOT NULL")
            .filter("mov_off_date IS NULL OR mov_off_date > mov_on_date")
            .select("mov_id", F.col("mov_eartag_no").alias("tag"), F.col("mov_location_code").alias("location"),
                    F.col("mov_on_date").alias("started"), F.col("mov_off_date").alias("ended")))


def overlapping_stays(movements: DataFrame, period_stays: int = PERIOD_STAYS) -> DataFrame:
    """Every pair of stays of an ear tag at different locations that share some time.

    Two stays overlap if the later one begins during the earlier one. So an earlier stay is put into each
    period it covers, a later one only into the period it begins in, and pairs are found within periods.
    A tag with few stays has one period; others have more in proportion to their stays, so the copies of a
    long stay are far fewer than the stays that begin during it.
    """
    rows = stays(movements).withColumn("at", epoch_micros(F.col("started")))
    periods = (rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("low"), F.max("at").alias("high"))
               .filter(F.col("n") > period_stays)
               .select("tag", "low", "high", F.expr(f"(high - low) div (n div {period_stays}) + 1").alias("width")))
    rows = (rows.join(periods, "tag", "left")
            .withColumn("period", F.coalesce(F.expr("(at - low) div width"), F.lit(0)))
            .withColumn("last", F.least(epoch_micros(F.col("ended")) - 1, F.col("high")))
            .withColumn("last", F.coalesce(F.expr("(last - low) div width"), F.lit(0))))
    names = ["mov_id", "location", "started", "ended"]
    first = rows.select("tag", F.explode(F.sequence("period", "last")).alias("period"), *[F.col(c).alias(f"first_{c}") for c in names])
    second = rows.select("tag", "period", *[F.col(c).alias(f"second_{c}") for c in names])
    return (first.join(second, ["tag", "period"])
            .filter("first_location <> second_location")
            .filter("first_started < second_started OR (first_started = second_started AND first_mov_id < second_mov_id)")
            .filter("first_ended IS NULL OR first_ended > second_started")
            .select(F.col("first_mov_id").alias("first_id"), F.col("second_mov_id").alias("second_id"), "tag",
                    "first_location", "second_location", F.col("second_started").alias("overlap_from"),
                    F.least("first_ended", "second_ended").alias("overlap_to")))


def registered_as_of(animals: DataFrame, movements: DataFrame) -> DataFrame:
    """For each observed animal, the latest movement of its ear tag up to that moment, and whether it agrees.

    Movements and observations of a tag are put in one order of time, and the latest movement is carried
    forward: first within each hour, then from hour to hour. An animal without such a movement has NULLs.
    """
    seen = observed(animals).select("iad_id", F.col("iad_eartag_no").alias("tag"), F.col("created_date").alias("at"),
                                    F.col("iad_location_code").alias("observed_location"))
    record = F.struct(F.col("mov_on_date").alias("since"), "mov_id", "mov_location_code", "mov_off_date")
    moves = movements.select(F.col("mov_eartag_no").alias("tag"), F.col("mov_on_date").alias("at"), record.alias("record"))
    events = (moves.unionByName(seen, allowMissingColumns=True).filter("tag IS NOT NULL")
              .withColumn("hour", F.floor(epoch_micros(F.col("at")) / HOUR)))
    so_far = Window.partitionBy("tag", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours_before = Window.partitionBy("tag").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("tag", "hour").agg(F.max("record").alias("last"))
               .select("tag", "hour", F.max("last").over(hours_before).alias("before")))
    found = (events.withColumn("record", F.max("record").over(so_far)).filter("iad_id IS NOT NULL")
             .join(carried, ["tag", "hour"]).withColumn("record", F.coalesce("record", "before")))
    untagged = seen.filter("tag IS NULL")
    departed = F.coalesce(F.col("record.mov_off_date") <= F.col("at"), F.lit(False))
    same = F.coalesce(F.col("record.mov_location_code") == F.col("observed_location"), F.lit(False))
    return (found.select("iad_id", "at", "observed_location", "record")
            .unionByName(untagged.drop("tag"), allowMissingColumns=True)
            .select("iad_id", "record.mov_id", F.col("record.mov_location_code").alias("registered_location"), "record.since",
                    F.when(F.col("record").isNotNull(), departed).alias("departed"),
                    F.when(F.col("record").isNotNull(), ~departed & same).alias("agrees")))


# Reference queries over the raw tables (DuckDB): all pairs of stays, and a look back from each animal.

OVERLAPPING_STAYS_SQL = """
WITH s AS (SELECT * FROM movements WHERE mov_eartag_no <> '' AND mov_location_code <> ''
             AND (mov_off_date IS NULL OR mov_off_date > mov_on_date))
SELECT a.mov_id AS first_id, b.mov_id AS second_id, a.mov_eartag_no AS tag, a.mov_location_code AS first_location,
       b.mov_location_code AS second_location, greatest(a.mov_on_date, b.mov_on_date) AS overlap_from,
       least(a.mov_off_date, b.mov_off_date) AS overlap_to
FROM s a JOIN s b ON a.mov_eartag_no = b.mov_eartag_no AND a.mov_location_code <> b.mov_location_code
  AND (a.mov_on_date < b.mov_on_date OR (a.mov_on_date = b.mov_on_date AND a.mov_id < b.mov_id))
  AND (a.mov_off_date IS NULL OR b.mov_on_date < a.mov_off_date)
"""

REGISTERED_AS_OF_SQL = """
WITH f AS (SELECT iad_id, created_date, NULLIF(iad_eartag_no, '') AS tag, NULLIF(iad_location_code, '') AS loc
           FROM animals WHERE iad_direction = 'FROM'),
r AS (SELECT f.*, m.mov_id, NULLIF(m.mov_location_code, '') AS registered_location, m.mov_on_date AS since, m.mov_off_date,
             row_number() OVER (PARTITION BY iad_id ORDER BY m.mov_on_date DESC NULLS LAST, m.mov_id DESC) AS n
      FROM f LEFT JOIN movements m ON m.mov_eartag_no = f.tag AND m.mov_on_date <= f.created_date)
SELECT iad_id, mov_id, registered_location, since,
       CASE WHEN mov_id IS NOT NULL THEN COALESCE(mov_off_date <= created_date, FALSE) END AS departed,
       CASE WHEN mov_id IS NOT NULL THEN NOT COALESCE(mov_off_date <= created_date, FALSE)
            AND COALESCE(registered_location = loc, FALSE) END AS agrees
FROM r WHERE n = 1
"""
