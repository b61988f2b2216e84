"""How far free listeners get on the way to a paid subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import millis_to_timestamp
from starforge.plans.plays import EVENT_ORDER, PLAY_PAGE
from starforge.sources.tables import read_table

WEEK_MILLIS = 7 * 24 * 3600 * 1000


def _next_step(reached: DataFrame, events: DataFrame) -> DataFrame:
    """Listeners with one of ``events`` after their last step, within a week of their entry.

    Such an event lies in the week of entry or in the next one, so it meets at
    most two entries, however active a listener is.
    """
    awaited = reached.withColumn("week", F.explode(F.array("week_start", F.date_add("week_start", 7))))
    found = events.select("userId", "week", "at").join(awaited, ["userId", "week"]).where(
        (F.col("at") > F.col("last")) & (F.col("at.ts") < F.col("entry") + WEEK_MILLIS))
    return found.groupBy("userId", "week_start", "entry").agg(F.min("at").alias("last"))


def funnel_by_week(log: DataFrame) -> DataFrame:
    """Per week, free listeners who see the upgrade page, then submit an upgrade, then play a song as paying ones.

    Both later steps count within seven days of a listener's first visit to the
    page in a week. Repeated rows change nothing.
    """
    week = F.to_date(F.date_trunc("week", millis_to_timestamp("ts")))
    events = log.where("userId != ''").select("userId", week.alias("week"), F.struct(*EVENT_ORDER).alias("at"), "page", "level")
    entered = (events.where("page = 'Upgrade' AND level = 'free'").groupBy("userId", F.col("week").alias("week_start"))
               .agg(F.min("at").alias("last")).withColumn("entry", F.col("last.ts")))
    submitted = _next_step(entered, events.where("page = 'Submit Upgrade'"))
    converted = _next_step(submitted, events.where((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid")))
    steps = {"entered": entered, "submitted": submitted, "converted": converted}
    counts = None
    for name, listeners in steps.items():
        part = listeners.select("week_start", F.lit(name).alias("step"))
        counts = part if counts is None else counts.unionAll(part)
    weekly = counts.groupBy("week_start").agg(*(F.count_if(F.col("step") == name).alias(name) for name in steps))
    return weekly.withColumn("conversion", F.col("converted") / F.col("entered"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do listeners drop out between the upgrade page and a paid play?"""
    return funnel_by_week(read_table(spark, data_dir, "listen_events"))


UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT userId, ts, (ts, sessionId, itemInSession) AS place, page, level,
                  CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start FROM listen_events WHERE userId <> ''),
a AS (SELECT userId, week_start, min(ts) AS ts, min(place) AS place FROM e WHERE page = 'Upgrade' AND level = 'free' GROUP BY 1, 2),
s AS (SELECT a.userId, a.week_start, a.ts, min(e.place) AS place FROM a JOIN e ON e.userId = a.userId
      WHERE e.page = 'Submit Upgrade' AND e.place > a.place AND e.ts < a.ts + 604800000 GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT s.userId, s.week_start FROM s JOIN e ON e.userId = s.userId
      WHERE e.page = 'NextSong' AND e.level = 'paid' AND e.place > s.place AND e.ts < s.ts + 604800000)
SELECT a.week_start, count(*) AS entered, count(s.userId) AS submitted, count(c.userId) AS converted,
       count(c.userId) / count(*) AS conversion
FROM a LEFT JOIN s USING (userId, week_start) LEFT JOIN c USING (userId, week_start) GROUP BY 1
"""
