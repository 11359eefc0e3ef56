"""Punctuality tables: by station, by day, and the breakdowns built on them.

All of them aggregate the measured arrivals of the fact; they aggregate
first and join the (small, fixed) station list afterwards, which is
equivalent because station codes are unique in the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import (
    count_where,
    english_day_name,
    local_time,
    mean_positive,
    pct,
    punctuality_measures,
)
from railspark.functions.labels import train_key
from railspark.functions.times import iso_weekday
from railspark.operators.model import (
    DIM_STATIONS_SQL,
    FACT_STOPS_SQL,
    MEASURED_ARRIVALS_SQL,
    MEASURED_UNCANCELLED_ARRIVALS_SQL,
    measured_arrivals,
)
from railspark.operators.stops import DEDUPE_STOPS_SQL
from railspark.plans.sizing import lookup

DEFAULT_MIN_STOPS = 10


def station_punctuality(fact: DataFrame, dim_stations: DataFrame, min_stops: int = DEFAULT_MIN_STOPS) -> DataFrame:
    """Per station over uncancelled measured arrivals, for stations with enough stops.

    Counts, punctuality percent, mean positive delay, max and exact
    interpolated median delay.  The median's buffer holds one counter per
    distinct whole minute, so it stays small and combines map-side.
    """
    arrivals = measured_arrivals(fact, exclude_cancelled=True)
    delay = F.col("difference_minutes")
    stops = F.count(F.lit(1))
    on_time = count_where(F.col("is_late") == F.lit(False))
    per_station = (
        arrivals.groupBy("station_code")
        .agg(
            stops.alias("stop_count"),
            on_time.alias("on_time_count"),
            count_where(F.col("is_late")).alias("late_count"),
            pct(on_time, stops).alias("punctuality_pct"),
            mean_positive(delay).alias("avg_delay_minutes"),
            F.max(delay).alias("max_delay_minutes"),
            F.median(delay).cast("double").alias("median_delay_minutes"),
        )
        .where(F.col("stop_count") >= min_stops)
    )
    names = lookup(dim_stations.select("station_code", "station_name", "latitude", "longitude"))
    return per_station.join(names, "station_code", "left").select(
        "station_code",
        "station_name",
        "latitude",
        "longitude",
        "stop_count",
        "on_time_count",
        "late_count",
        "punctuality_pct",
        "avg_delay_minutes",
        "max_delay_minutes",
        "median_delay_minutes",
    )


def daily_punctuality(fact: DataFrame) -> DataFrame:
    """Per service day over all measured arrivals, cancelled stops included.

    Day name and weekend flag are calendar functions of the day itself, the
    same values the date dimension holds, so no join is needed.
    """
    arrivals = measured_arrivals(fact, exclude_cancelled=False)
    stops = F.count(F.lit(1))
    on_time = count_where(F.col("is_late") == F.lit(False))
    day = F.col("departure_date")
    return arrivals.groupBy("departure_date").agg(
        F.count_distinct("train_key").alias("total_trains"),
        stops.alias("total_stops"),
        on_time.alias("on_time_stops"),
        count_where(F.col("is_late")).alias("late_stops"),
        count_where(F.col("cancelled")).alias("cancelled_stops"),
        pct(on_time, stops).alias("punctuality_pct"),
        mean_positive(F.col("difference_minutes")).alias("avg_delay_minutes"),
    ).select(
        "departure_date",
        english_day_name(day).alias("day_name"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
        "total_trains",
        "total_stops",
        "on_time_stops",
        "late_stops",
        "cancelled_stops",
        "punctuality_pct",
        "avg_delay_minutes",
    )


def station_daily(fact: DataFrame, station: str | None = None) -> DataFrame:
    """Punctuality of one station (or all) by service day, no minimum count."""
    arrivals = measured_arrivals(fact, exclude_cancelled=False)
    if station is not None:
        arrivals = arrivals.where(F.col("station_code") == F.lit(station))
    stops = F.count(F.lit(1))
    return arrivals.groupBy("station_code", "departure_date").agg(
        pct(count_where(F.col("is_late") == F.lit(False)), stops).alias("punctuality_pct"),
        stops.alias("stops"),
        mean_positive(F.col("difference_minutes")).alias("avg_delay"),
    )


def overview(fact: DataFrame) -> DataFrame:
    """One-row summary of all observed stops, arrivals and departures."""
    observed = fact.where(F.col("actual_time").isNotNull())
    return observed.agg(
        F.count_distinct("departure_date").alias("days"),
        F.count_distinct("train_key").alias("runs"),
        F.count(F.lit(1)).alias("stops"),
        F.min("departure_date").alias("first_day"),
        F.max("departure_date").alias("last_day"),
        mean_positive(F.col("difference_minutes")).alias("avg_delay_minutes"),
    )


def _grouped_punctuality(arrivals: DataFrame, keys: list[str]) -> DataFrame:
    m = punctuality_measures(F.col("is_late"), F.col("difference_minutes"))
    return arrivals.groupBy(*keys).agg(F.count_distinct("train_key").alias("trains"), *m)


def category_punctuality(attributed: DataFrame) -> DataFrame:
    """Daily punctuality split by train category (commuter, long-distance).

    ``attributed`` is the fact carrying ``train_category`` of the stop each
    row came from (``raw_fact_stops(..., carry=...)``).
    """
    arrivals = measured_arrivals(attributed, exclude_cancelled=False)
    return _grouped_punctuality(arrivals, ["departure_date", "train_category"]).select(
        "departure_date",
        "train_category",
        "trains",
        "stops",
        "on_time",
        "late",
        "punctuality_pct",
        "avg_delay_minutes",
    )


def operator_punctuality(attributed: DataFrame) -> DataFrame:
    """Punctuality per operator and train type over the whole period.

    ``attributed`` is the fact carrying ``operator`` and ``train_type``.
    """
    arrivals = measured_arrivals(attributed, exclude_cancelled=False)
    return _grouped_punctuality(arrivals, ["operator", "train_type"]).select(
        "operator",
        "train_type",
        "trains",
        "stops",
        "on_time",
        "late",
        "punctuality_pct",
        "avg_delay_minutes",
    )


def route_punctuality(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Punctuality of measured arrivals grouped by each run's origin and destination.

    The route is a per-run attribute; the fact is joined to the run summary
    on the run key (a shuffle join, both sides growing with the data).
    """
    arrivals = measured_arrivals(fact, exclude_cancelled=False)
    runs = summary.select(
        train_key(F.col("trainNumber"), F.to_date("departureDate")).alias("train_key"), "origin", "destination"
    )
    m = punctuality_measures(F.col("is_late"), F.col("difference_minutes"))
    return (
        arrivals.join(runs, "train_key", "inner")
        .groupBy("origin", "destination")
        .agg(F.count_distinct("train_key").alias("runs"), *m)
        .select(
            "origin",
            "destination",
            "runs",
            "stops",
            F.col("on_time"),
            F.col("late"),
            "punctuality_pct",
            "avg_delay_minutes",
        )
    )


def station_hourly_profile(fact: DataFrame) -> DataFrame:
    """Commercial stops by station and Helsinki hour of the scheduled time."""
    calls = fact.where((F.col("commercial_stop") == F.lit(True)) & F.col("scheduled_time").isNotNull())
    observed = F.col("actual_time").isNotNull()
    observed_delay = F.when(observed, F.col("difference_minutes"))
    late = count_where(F.col("is_late"))
    n_observed = count_where(observed)
    return calls.groupBy("station_code", F.hour(local_time(F.col("scheduled_time"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("departure_date").alias("days"),
        n_observed.alias("observed"),
        F.median(observed_delay).cast("double").alias("median_delay"),
        pct(late, n_observed).alias("late_pct"),
    )


def commuter_line_punctuality(attributed: DataFrame) -> DataFrame:
    """Daily punctuality per commuter line letter (commuter runs only).

    ``attributed`` is the fact carrying ``commuter_line`` and
    ``train_category`` of the stop each row came from.
    """
    arrivals = measured_arrivals(attributed, exclude_cancelled=False).where(
        (F.col("train_category") == F.lit("Commuter")) & F.col("commuter_line").isNotNull()
    )
    return _grouped_punctuality(arrivals, ["departure_date", "commuter_line"]).select(
        "departure_date",
        "commuter_line",
        "trains",
        "stops",
        "on_time",
        "late",
        "punctuality_pct",
        "avg_delay_minutes",
    )


# Reference SQL (DuckDB).

PUNCTUALITY_MEASURES_SQL = """
count(*) FILTER (WHERE is_late = false) AS on_time,
count(*) FILTER (WHERE is_late) AS late,
round(100.0::DOUBLE * count(*) FILTER (WHERE is_late = false) / count(*), 1) AS punctuality_pct,
round(avg(CASE WHEN difference_minutes > 0 THEN difference_minutes END), 1) AS avg_delay_minutes
"""

# Gold station punctuality with the default floor of 10 stops.
STATION_PUNCTUALITY_SQL = f"""
WITH a AS ({MEASURED_UNCANCELLED_ARRIVALS_SQL}),
s AS (
    SELECT station_code, count(*) AS stop_count,
           count(*) FILTER (WHERE is_late = false) AS on_time_count,
           count(*) FILTER (WHERE is_late) AS late_count,
           round(100.0::DOUBLE * count(*) FILTER (WHERE is_late = false) / count(*), 1) AS punctuality_pct,
           round(avg(CASE WHEN difference_minutes > 0 THEN difference_minutes END), 1) AS avg_delay_minutes,
           max(difference_minutes) AS max_delay_minutes,
           CAST(quantile_cont(difference_minutes, 0.5) AS DOUBLE) AS median_delay_minutes
    FROM a GROUP BY station_code HAVING count(*) >= 10
)
SELECT s.station_code, d.station_name, d.latitude, d.longitude, s.stop_count, s.on_time_count, s.late_count,
       s.punctuality_pct, s.avg_delay_minutes, s.max_delay_minutes, s.median_delay_minutes
FROM s LEFT JOIN ({DIM_STATIONS_SQL}) d USING (station_code)
"""

# Gold daily punctuality.
DAILY_PUNCTUALITY_SQL = f"""
SELECT departure_date, dayname(departure_date) AS day_name, isodow(departure_date) >= 6 AS is_weekend,
       count(DISTINCT train_key) AS total_trains, count(*) AS total_stops,
       count(*) FILTER (WHERE is_late = false) AS on_time_stops,
       count(*) FILTER (WHERE is_late) AS late_stops,
       count(*) FILTER (WHERE cancelled) AS cancelled_stops,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_late = false) / count(*), 1) AS punctuality_pct,
       round(avg(CASE WHEN difference_minutes > 0 THEN difference_minutes END), 1) AS avg_delay_minutes
FROM ({MEASURED_ARRIVALS_SQL})
GROUP BY departure_date
"""

# Every station's punctuality by day.
STATION_DAILY_SQL = f"""
SELECT station_code, departure_date,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_late = false) / count(*), 1) AS punctuality_pct,
       count(*) AS stops,
       round(avg(CASE WHEN difference_minutes > 0 THEN difference_minutes END), 1) AS avg_delay
FROM ({MEASURED_ARRIVALS_SQL})
GROUP BY station_code, departure_date
"""

# One-row summary of all observed stops.
OVERVIEW_SQL = f"""
SELECT count(DISTINCT departure_date) AS days, count(DISTINCT train_key) AS runs, count(*) AS stops,
       min(departure_date) AS first_day, max(departure_date) AS last_day,
       round(avg(CASE WHEN difference_minutes > 0 THEN difference_minutes END), 1) AS avg_delay_minutes
FROM ({FACT_STOPS_SQL}) WHERE actual_time IS NOT NULL
"""

_FACT_WITH_RUN = f"""
SELECT f.*, d.trainCategory AS train_category, d.operatorShortCode AS operator, d.trainType AS train_type,
       d.commuterLineID AS commuter_line
FROM ({DEDUPE_STOPS_SQL}) d,
     LATERAL (SELECT CAST(d.trainNumber AS VARCHAR) || '_' || strftime(d.departureDate, '%Y-%m-%d') AS train_key) k,
     LATERAL (
        SELECT k.train_key || '_' || d.stationShortCode || '_' || d.type AS stop_id, k.train_key,
               d.stationShortCode AS station_code, d.departureDate AS departure_date, d.type AS stop_type,
               d.actualTime AS actual_time, d.differenceInMinutes AS difference_minutes, d.cancelled,
               d.commercialStop AS commercial_stop,
               CASE WHEN d.actualTime IS NOT NULL AND d.differenceInMinutes IS NOT NULL
                    THEN d.differenceInMinutes > 3 END AS is_late) f
WHERE f.actual_time IS NOT NULL AND f.commercial_stop AND f.stop_type = 'ARRIVAL'
"""

# Daily punctuality by train category.
CATEGORY_PUNCTUALITY_SQL = f"""
SELECT departure_date, train_category, count(DISTINCT train_key) AS trains, count(*) AS stops, {PUNCTUALITY_MEASURES_SQL}
FROM ({_FACT_WITH_RUN}) GROUP BY departure_date, train_category
"""

# Punctuality by operator and train type.
OPERATOR_PUNCTUALITY_SQL = f"""
SELECT operator, train_type, count(DISTINCT train_key) AS trains, count(*) AS stops, {PUNCTUALITY_MEASURES_SQL}
FROM ({_FACT_WITH_RUN}) GROUP BY operator, train_type
"""

# Commercial stops by station and Helsinki hour.
STATION_HOURLY_PROFILE_SQL = f"""
SELECT station_code, CAST(hour(timezone('Europe/Helsinki', scheduled_time)) AS INTEGER) AS hour,
       count(*) AS stops, count(DISTINCT departure_date) AS days,
       count(*) FILTER (WHERE actual_time IS NOT NULL) AS observed,
       CAST(quantile_cont(difference_minutes, 0.5) FILTER (WHERE actual_time IS NOT NULL) AS DOUBLE) AS median_delay,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_late)
             / nullif(count(*) FILTER (WHERE actual_time IS NOT NULL), 0), 1) AS late_pct
FROM ({FACT_STOPS_SQL})
WHERE commercial_stop AND scheduled_time IS NOT NULL
GROUP BY ALL
"""

# Gold station table with first and last measured day.
STATION_DATE_RANGE_SQL = f"""
SELECT g.*, r.first_date, r.last_date
FROM ({STATION_PUNCTUALITY_SQL}) g
LEFT JOIN (SELECT station_code, min(departure_date) AS first_date, max(departure_date) AS last_date
           FROM ({MEASURED_UNCANCELLED_ARRIVALS_SQL}) GROUP BY station_code) r USING (station_code)
"""

# Daily punctuality per commuter line.
COMMUTER_LINE_PUNCTUALITY_SQL = f"""
SELECT departure_date, commuter_line, count(DISTINCT train_key) AS trains, count(*) AS stops, {PUNCTUALITY_MEASURES_SQL}
FROM ({_FACT_WITH_RUN}) WHERE train_category = 'Commuter' AND commuter_line IS NOT NULL
GROUP BY departure_date, commuter_line
"""
