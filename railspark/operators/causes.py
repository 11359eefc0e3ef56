"""Cause analysis: how often each delay-cause category is recorded, and with what delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.stops import DEDUPE_KEYS, DEDUPE_STOPS_SQL
from railspark.plans.sizing import lookup


def cause_breakdown(deduped: DataFrame, categories: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per cause category on observed stops: causes, stops carrying it, their mean delay, detail codes.

    Every element of a stop's causes counts once in ``causes``; a stop
    counts once per category in ``stops`` and in the mean delay.  All steps
    are aggregates that combine map-side; the category names come from the
    fixed cause list.  ``by`` adds stop columns to group on, such as the
    station code.
    """
    group = [*by, "categoryCode"]
    elements = (
        deduped.where(F.col("actualTime").isNotNull())
        .select(*DEDUPE_KEYS, "differenceInMinutes", F.explode("causes").alias("c"))
        .select(
            *DEDUPE_KEYS,
            F.col("differenceInMinutes").alias("delay"),
            F.col("c.categoryCode").alias("categoryCode"),
            F.col("c.detailedCategoryCode").alias("detail"),
        )
    )
    per_stop = elements.groupBy(*group, *[k for k in DEDUPE_KEYS if k not in by]).agg(
        F.count(F.lit(1)).alias("n"), F.first("delay").alias("delay")
    )
    per_category = per_stop.groupBy(*group).agg(
        F.sum("n").cast("long").alias("causes"),
        F.count(F.lit(1)).alias("stops"),
        F.round(F.avg("delay"), 1).alias("avg_delay"),
    )
    details = elements.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.count_distinct("detail").alias("detail_codes")
    )
    same = [per_category[c].eqNullSafe(details[f"_{c}"]) for c in group]
    names = lookup(categories.select(F.col("categoryCode").alias("_code"), F.col("categoryName").alias("category_name")))
    return (
        per_category.join(details, same)
        .join(names, F.col("categoryCode") == F.col("_code"), "left")
        .select(*by, "categoryCode", "category_name", "causes", "stops", "avg_delay", "detail_codes")
    )


# Reference SQL (DuckDB): cause categories on observed deduplicated stops.
CAUSE_BREAKDOWN_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUPE_STOPS_SQL}) WHERE actualTime IS NOT NULL),
e AS (
    SELECT trainNumber, departureDate, stationShortCode, type, differenceInMinutes AS delay,
           c.categoryCode AS cat, c.detailedCategoryCode AS det
    FROM (SELECT *, unnest(causes) AS c FROM d)
),
s AS (
    SELECT cat, trainNumber, departureDate, stationShortCode, type, count(*) AS n, any_value(delay) AS delay
    FROM e GROUP BY ALL
),
a AS (SELECT cat, CAST(sum(n) AS BIGINT) AS causes, count(*) AS stops, round(avg(delay), 1) AS avg_delay FROM s GROUP BY cat),
k AS (SELECT cat, count(DISTINCT det) AS detail_codes FROM e GROUP BY cat)
SELECT a.cat AS categoryCode, cc.categoryName AS category_name, a.causes, a.stops, a.avg_delay, k.detail_codes
FROM a JOIN k ON a.cat IS NOT DISTINCT FROM k.cat
LEFT JOIN cause_categories cc ON cc.categoryCode = a.cat
"""

# Cause categories per station on observed deduplicated stops.
CAUSE_STATION_BREAKDOWN_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUPE_STOPS_SQL}) WHERE actualTime IS NOT NULL),
e AS (
    SELECT trainNumber, departureDate, stationShortCode, type, differenceInMinutes AS delay,
           c.categoryCode AS cat, c.detailedCategoryCode AS det
    FROM (SELECT *, unnest(causes) AS c FROM d)
),
s AS (
    SELECT stationShortCode, cat, trainNumber, departureDate, type, count(*) AS n, any_value(delay) AS delay
    FROM e GROUP BY ALL
),
a AS (
    SELECT stationShortCode, cat, CAST(sum(n) AS BIGINT) AS causes, count(*) AS stops, round(avg(delay), 1) AS avg_delay
    FROM s GROUP BY stationShortCode, cat
),
k AS (SELECT stationShortCode, cat, count(DISTINCT det) AS detail_codes FROM e GROUP BY stationShortCode, cat)
SELECT a.stationShortCode, a.cat AS categoryCode, cc.categoryName AS category_name, a.causes, a.stops, a.avg_delay,
       k.detail_codes
FROM a JOIN k ON a.stationShortCode IS NOT DISTINCT FROM k.stationShortCode AND a.cat IS NOT DISTINCT FROM k.cat
LEFT JOIN cause_categories cc ON cc.categoryCode = a.cat
"""
