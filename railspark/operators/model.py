"""The star schema: station, train-run and date dimensions and the stop fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import english_day_name, iso_weekday, stop_id, train_key
from railspark.operators.stops import DEDUPE_STOPS_SQL, VALID_STOPS_SQL

DEFAULT_COUNTRY = "FI"
DEFAULT_THRESHOLD = 3


def dim_stations(stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Stations of one country, renamed; names and coordinates unchanged."""
    return stations.where(F.col("countryCode") == F.lit(country)).select(
        F.col("stationShortCode").alias("station_code"),
        F.col("stationName").alias("station_name"),
        "latitude",
        "longitude",
        F.col("passengerTraffic").alias("passenger_traffic"),
        F.col("countryCode").alias("country_code"),
    )


def dim_trains(valid: DataFrame) -> DataFrame:
    """Distinct run attributes per run key, NULLs counting as values.

    Conflicting attributes for one run give several rows on purpose: the
    unique-key check reports them rather than a dedup hiding them.
    """
    return valid.select(
        train_key(F.col("trainNumber"), F.col("departureDate")).alias("train_key"),
        F.col("trainNumber").alias("train_number"),
        F.col("departureDate").alias("departure_date"),
        F.col("trainType").alias("train_type"),
        F.col("trainCategory").alias("train_category"),
        F.col("commuterLineID").alias("commuter_line_id"),
        F.col("operatorShortCode").alias("operator"),
        F.col("trainCancelled").alias("cancelled"),
        F.col("timetableType").alias("timetable_type"),
    ).distinct()


def calendar(days: DataFrame, day: str = "date_day") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(day)
    weekday = iso_weekday(d)
    return days.select(
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday.alias("day_of_week"),
        english_day_name(d).alias("day_name"),
        F.weekofyear(d).alias("week_number"),
        (weekday >= 6).alias("is_weekend"),
    )


def dim_date(valid: DataFrame) -> DataFrame:
    """One row per service day present in the stops."""
    return calendar(valid.select(F.col("departureDate").alias("date_day")).distinct())


def raw_fact_stops(deduped: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """The raw fact: deduplicated stops with run and stop keys.

    ``carry`` maps extra stop columns to names appended after the fact's
    own, for breakdowns by run attributes without a join back.
    """
    extra = [F.col(src).alias(dst) for src, dst in (carry or {}).items()]
    key = train_key(F.col("trainNumber"), F.col("departureDate"))
    return deduped.select(
        stop_id(key, F.col("stationShortCode"), F.col("type")).alias("stop_id"),
        key.alias("train_key"),
        F.col("stationShortCode").alias("station_code"),
        F.col("departureDate").alias("departure_date"),
        F.col("type").alias("stop_type"),
        F.col("scheduledTime").alias("scheduled_time"),
        F.col("actualTime").alias("actual_time"),
        F.col("differenceInMinutes").alias("difference_minutes"),
        "cancelled",
        F.col("commercialStop").alias("commercial_stop"),
        F.col("commercialTrack").alias("track"),
        *extra,
    )


def late_flag(actual: F.Column, delay: F.Column, threshold: int = DEFAULT_THRESHOLD) -> F.Column:
    """NULL when unmeasured, else delay strictly over ``threshold`` minutes."""
    return F.when(actual.isNotNull() & delay.isNotNull(), delay > F.lit(threshold))


def fact_stops(raw_fact: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The silver fact: the raw fact plus ``is_late``."""
    return raw_fact.withColumn(
        "is_late", late_flag(F.col("actual_time"), F.col("difference_minutes"), threshold)
    )


def measured_arrivals(fact: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Observed commercial arrivals; NULL flags fail their test."""
    cond = (
        F.col("actual_time").isNotNull()
        & (F.col("commercial_stop") == F.lit(True))
        & (F.col("stop_type") == F.lit("ARRIVAL"))
    )
    if exclude_cancelled:
        cond = cond & (F.col("cancelled") == F.lit(False))
    return fact.where(F.coalesce(cond, F.lit(False)))


# Reference SQL (DuckDB).

_KEY = "CAST(trainNumber AS VARCHAR) || '_' || strftime(departureDate, '%Y-%m-%d')"

# Raw fact of deduplicated stops with run and stop keys.
RAW_FACT_STOPS_SQL = f"""
SELECT {_KEY} || '_' || stationShortCode || '_' || type AS stop_id,
       {_KEY} AS train_key,
       stationShortCode AS station_code,
       departureDate AS departure_date,
       type AS stop_type,
       scheduledTime AS scheduled_time,
       actualTime AS actual_time,
       differenceInMinutes AS difference_minutes,
       cancelled,
       commercialStop AS commercial_stop,
       commercialTrack AS track
FROM ({DEDUPE_STOPS_SQL})
"""

# The fact with is_late at the default threshold of 3 minutes.
FACT_STOPS_SQL = f"""
SELECT *, CASE WHEN actual_time IS NOT NULL AND difference_minutes IS NOT NULL
               THEN difference_minutes > 3 END AS is_late
FROM ({RAW_FACT_STOPS_SQL})
"""

# Observed commercial arrivals, cancelled stops included.
MEASURED_ARRIVALS_SQL = f"""
SELECT * FROM ({FACT_STOPS_SQL})
WHERE actual_time IS NOT NULL AND commercial_stop AND stop_type = 'ARRIVAL'
"""

# Observed commercial uncancelled arrivals.
MEASURED_UNCANCELLED_ARRIVALS_SQL = f"""
SELECT * FROM ({MEASURED_ARRIVALS_SQL}) WHERE cancelled = false
"""

# Finnish stations, renamed.
DIM_STATIONS_SQL = """
SELECT stationShortCode AS station_code, stationName AS station_name, latitude, longitude,
       passengerTraffic AS passenger_traffic, countryCode AS country_code
FROM stations WHERE countryCode = 'FI'
"""

# Distinct run attributes per run key.
DIM_TRAINS_SQL = f"""
SELECT DISTINCT {_KEY} AS train_key, trainNumber AS train_number, departureDate AS departure_date,
       trainType AS train_type, trainCategory AS train_category, commuterLineID AS commuter_line_id,
       operatorShortCode AS operator, trainCancelled AS cancelled, timetableType AS timetable_type
FROM ({VALID_STOPS_SQL})
"""

# Calendar of the service days present.
DIM_DATE_SQL = f"""
SELECT d AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, CAST(week(d) AS INTEGER) AS week_number, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT departureDate AS d FROM ({VALID_STOPS_SQL}))
"""
