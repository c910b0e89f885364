"""What inspectors observed: misread ear tags, time spent, and distinct animals seen by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.functions.codes import is_yes
from herdrecon.functions.times import HOUR, SECOND, epoch_micros
from herdrecon.operators.animals import observed
from herdrecon.operators.inspections import area_office_codes, effort_hours

#: Log2 of a sketch's registers. Its standard error is then 0.8%.
SKETCH_SIZE = 14


def _halves(tag: Column) -> list[Column]:
    """A tag's first, third, fifth ... characters, and those between them."""
    return [F.regexp_replace(tag, "(?s)(.).?", "$1"), F.regexp_replace(tag, "(?s).(.?)", "$1")]


def _misread_halves() -> Column:
    """Halves that ``observed_tag`` shares with tags of ``length`` characters that are one character away; else NULL.

    A character that was replaced leaves the half without it as it is. Where one is missing, any character is put in
    its place and the half without it is taken. Where there is one too many, both halves are right once it is gone.
    """
    tag, size = F.col("observed_tag"), F.length("observed_tag")
    cut = lambda i, filler, skipped: F.concat(F.substring(tag, F.lit(1), i), F.lit(filler), F.substring(tag, i + 1 + skipped, size))
    added = F.transform(F.sequence(F.lit(0), size), lambda i: F.when(i % 2 == 0, _halves(cut(i, "?", 0))[1]).otherwise(_halves(cut(i, "?", 0))[0]))
    removed = F.transform(F.sequence(F.lit(0), size - 1), lambda i: _halves(cut(i, "", 1))[0])
    return (F.when(F.col("length") == size, F.array(*_halves(tag))).when(F.col("length") == size + 1, added)
            .when(F.col("length") == size - 1, removed))


def near_ear_tags(animals: DataFrame) -> DataFrame:
    """Observed tags that the inspection's registered list lacks, with registered tags one character away.

    Two such tags have every second character in common, counted from the first or the second, once a missing or
    surplus character is made up for. So tags meet in a join on these halves, however large the inspection is, and
    candidates are then compared exactly. A registered tag has one row for each half. An unknown tag is only
    looked up among lengths that the inspection's registered tags have.
    ``taken`` says that the registered tag was observed as well.
    """
    tags = animals.filter("iad_eartag_no IS NOT NULL AND iad_direction IN ('FROM', 'TO')")
    # 1: observed, 2: registered, 3: both. As one column, it is shuffled once for unknown and registered tags.
    lists = (tags.groupBy("iad_i_id", F.col("iad_eartag_no").alias("tag"))
             .agg(F.bit_or(F.when(F.col("iad_direction") == "FROM", 1).otherwise(2)).alias("lists")))
    unknown = lists.filter("lists = 1").select("iad_i_id", F.col("tag").alias("observed_tag"))
    listed = lists.filter("lists > 1").select("iad_i_id", F.col("tag").alias("registered_tag"), (F.col("lists") == 3).alias("taken"))
    lengths = listed.select("iad_i_id", F.length("registered_tag").alias("length")).distinct()
    sought = (unknown.join(lengths, "iad_i_id")
              .select("iad_i_id", "observed_tag", F.explode(F.array_distinct(_misread_halves())).alias("half")))
    near = (sought.join(listed.withColumn("half", F.explode(F.array(*_halves(F.col("registered_tag"))))), ["iad_i_id", "half"])
            .filter(F.levenshtein("observed_tag", "registered_tag") == 1)
            .select("iad_i_id", "observed_tag", "registered_tag", "taken").distinct())
    seen = observed(animals).select("iad_id", "iad_i_id", F.col("iad_eartag_no").alias("observed_tag"))
    return near.join(seen, ["iad_i_id", "observed_tag"]).select("iad_id", "iad_i_id", "observed_tag", "registered_tag", "taken")


def observation_sessions(animals: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per inspection: its observations, the sessions they form, and the time spent in them.

    A session ends when nothing is observed for more than ``gap_seconds``. Gaps are summed up within each hour
    of an inspection first and then between its hours, so that no task gets all rows of a very large inspection.
    """
    gap = F.lit(gap_seconds * SECOND)
    times = (observed(animals).groupBy("iad_i_id", "created_date").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("at", epoch_micros(F.col("created_date"))).withColumn("hour", F.floor(F.col("at") / HOUR)))
    step = F.col("at") - F.lag("at").over(Window.partitionBy("iad_i_id", "hour").orderBy("at"))
    hours = (times.withColumn("step", step).groupBy("iad_i_id", "hour")
             .agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
                  F.min("created_date").alias("started"), F.max("created_date").alias("ended"),
                  F.coalesce(F.sum(F.when(F.col("step") <= gap, F.col("step"))), F.lit(0)).alias("spent"),
                  F.count_if(F.col("step") > gap).alias("breaks")))
    step = F.col("first") - F.lag("last").over(Window.partitionBy("iad_i_id").orderBy("hour"))
    found = (hours.withColumn("step", step).groupBy("iad_i_id")
             .agg(F.sum("n").alias("observations"),
                  (F.sum("breaks") + F.count_if(F.col("step") > gap) + 1).alias("sessions"),
                  F.min("started").alias("started"), F.max("ended").alias("ended"),
                  ((F.sum("spent") + F.coalesce(F.sum(F.when(F.col("step") <= gap, F.col("step"))), F.lit(0))) / SECOND)
                  .alias("spent_seconds")))
    reported = effort_hours(found.select(F.col("iad_i_id").alias("i_id")), animals)
    return found.join(reported, found["iad_i_id"] == reported["i_id"]).drop("i_id")


def daily_sketches(animals: DataFrame, packs: DataFrame) -> DataFrame:
    """Per day and area office, a sketch of the distinct ear tags seen. Sketches of any days and offices can be merged."""
    offices = area_office_codes(packs).select(F.col("ipbd_i_id").alias("iad_i_id"), "office").distinct()
    return (observed(animals).filter(is_yes(F.col("iad_animal_seen")) & F.col("iad_eartag_no").isNotNull())
            .join(offices, "iad_i_id").groupBy(F.to_date("created_date").alias("day"), "office")
            .agg(F.hll_sketch_agg("iad_eartag_no", F.lit(SKETCH_SIZE)).alias("sketch")))


def animals_seen_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct animals seen per day and month, by office and for all (-1), estimated from daily sketches alone.

    An estimate is off by 0.8% on average, and very rarely by more than 3%.
    """
    day = F.struct(F.lit("day").alias("period"), F.col("day").alias("start"))
    month = F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("start"))
    return (sketches.withColumn("p", F.explode(F.array(day, month)))
            .withColumn("office", F.explode(F.array("office", F.lit(-1))))
            .groupBy("p.period", "p.start", "office")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("tags")))


# Reference queries over the raw tables (DuckDB).

NEAR_EAR_TAGS_SQL = """
WITH f AS (SELECT iad_id, iad_i_id, iad_eartag_no AS t FROM animals WHERE iad_direction = 'FROM' AND iad_eartag_no <> ''),
r AS (SELECT DISTINCT iad_i_id, iad_eartag_no AS t FROM animals WHERE iad_direction = 'TO' AND iad_eartag_no <> ''),
u AS (SELECT * FROM f WHERE (iad_i_id, t) NOT IN (SELECT iad_i_id, t FROM r))
SELECT u.iad_id, u.iad_i_id, u.t AS observed_tag, r.t AS registered_tag, (r.iad_i_id, r.t) IN (SELECT iad_i_id, t FROM f) AS taken
FROM u JOIN r ON r.iad_i_id = u.iad_i_id AND levenshtein(u.t, r.t) = 1
"""

OBSERVATION_SESSIONS_SQL = """
WITH f AS (SELECT iad_i_id, created_date AS made, iad_animal_seen, NULLIF(iad_eartag_no, '') AS tag,
                  created_date - lag(created_date) OVER (PARTITION BY iad_i_id ORDER BY created_date) AS step
           FROM animals WHERE iad_direction = 'FROM')
SELECT iad_i_id, COUNT(*) AS observations, 1 + COUNT(*) FILTER (WHERE step > INTERVAL 30 MINUTE) AS sessions,
       MIN(made) AS started, MAX(made) AS ended,
       COALESCE(SUM(epoch_us(step)) FILTER (WHERE step <= INTERVAL 30 MINUTE), 0) / 1000000.0 AS spent_seconds,
       CASE WHEN COUNT(*) FILTER (WHERE iad_animal_seen = 'Y') > 0
            THEN CAST(ceil(COUNT(DISTINCT tag) FILTER (WHERE iad_animal_seen = 'Y') / 6.0) AS INTEGER) END AS hours
FROM f GROUP BY iad_i_id
"""

#: Exact numbers for all offices together, to measure the estimates against.
ANIMALS_SEEN_BY_PERIOD_SQL = """
WITH s AS (SELECT CAST(created_date AS DATE) AS day, iad_eartag_no AS tag FROM animals
      WHERE iad_i_id IN (SELECT ipbd_i_id FROM packs) AND iad_direction = 'FROM' AND iad_animal_seen = 'Y' AND iad_eartag_no <> '')
SELECT 'day' AS period, day AS start, COUNT(DISTINCT tag) AS tags FROM s GROUP BY day
UNION ALL SELECT 'month', date_trunc('month', day), COUNT(DISTINCT tag) FROM s GROUP BY ALL
"""
