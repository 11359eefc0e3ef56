"""Reports over the gold tables: KPIs, weekday profile, rankings, drill-downs.

Rankings work on the station table, whose size is bounded by the rail
network, and use ``orderBy().limit(n)`` (a top-k, not a full sort) before
any numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import div_round_half_away, mean_of_tenths, tenths
from railspark.functions.times import iso_weekday
from railspark.operators.model import FACT_STOPS_SQL, MEASURED_UNCANCELLED_ARRIVALS_SQL, measured_arrivals
from railspark.operators.punctuality import DAILY_PUNCTUALITY_SQL, STATION_PUNCTUALITY_SQL

DEFAULT_TARGET = 90.0
REPORT_MIN_STOPS = 50
DEFAULT_N = 10

# Finnish weekday names, Monday first.
FINNISH_DAY_LABELS = ["Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai"]

GOLD_STATION_COLUMNS = [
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
]


def network_kpis(daily: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Unweighted means of the daily figures, gap to target, trains and days.

    The daily figures have one decimal; their means are taken exactly as
    sums of whole tenths, so the result does not depend on summation order.
    """
    t = F.sum(tenths(F.col("punctuality_pct")))
    n = F.count("punctuality_pct")
    target_tenths = int(round(target * 10))
    return daily.agg(
        mean_of_tenths(F.col("punctuality_pct"), 1).alias("avg_punctuality_pct"),
        (div_round_half_away(t - F.lit(target_tenths) * n, n).cast("double") / 10.0).alias("gap_to_target"),
        mean_of_tenths(F.col("avg_delay_minutes"), 1).alias("avg_delay_minutes"),
        F.sum("total_trains").cast("long").alias("total_trains"),
        F.count(F.lit(1)).alias("days"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean daily punctuality and delay by weekday, Monday first, Finnish labels."""
    labels = F.array(*[F.lit(x) for x in FINNISH_DAY_LABELS])
    return (
        daily.groupBy("day_name")
        .agg(
            F.min(iso_weekday(F.col("departure_date"))).alias("day_of_week"),
            F.first("is_weekend", ignorenulls=True).alias("is_weekend"),
            F.sum("total_trains").cast("long").alias("total_trains"),
            mean_of_tenths(F.col("punctuality_pct"), 1).alias("avg_punctuality"),
            mean_of_tenths(F.col("avg_delay_minutes"), 2).alias("avg_delay"),
        )
        .select(
            "day_name",
            "day_of_week",
            F.get(labels, F.col("day_of_week") - 1).alias("day_label"),
            "is_weekend",
            "total_trains",
            "avg_punctuality",
            "avg_delay",
        )
        .orderBy("day_of_week")
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Six daily columns in date order."""
    return daily.select(
        "departure_date", "punctuality_pct", "avg_delay_minutes", "total_trains", "day_name", "is_weekend"
    ).orderBy("departure_date")


def station_report(gold: DataFrame, min_stops: int = REPORT_MIN_STOPS, require_coords: bool = True) -> DataFrame:
    """Stations with at least ``min_stops`` stops, best punctuality first."""
    kept = gold.where(F.col("stop_count") >= min_stops)
    if require_coords:
        kept = kept.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return kept.select(*GOLD_STATION_COLUMNS).orderBy(F.desc("punctuality_pct"), F.asc("station_code"))


def _ranked(report: DataFrame, order: list, n: int) -> DataFrame:
    top = report.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


def best_stations(report: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n most punctual stations, rank 1 the best."""
    return _ranked(report, [F.desc("punctuality_pct"), F.asc("station_code")], n)


def worst_stations(report: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n least punctual stations, rank 1 the worst."""
    return _ranked(report, [F.asc("punctuality_pct"), F.desc("station_code")], n)


def station_labels(gold: DataFrame, min_stops: int = REPORT_MIN_STOPS) -> DataFrame:
    """'Name (CODE)' labels for stations with enough stops, ordered by name."""
    return (
        gold.where(F.col("stop_count") >= min_stops)
        .select(
            F.concat(F.col("station_name"), F.lit(" ("), F.col("station_code"), F.lit(")")).alias("label"),
            "station_code",
            "station_name",
        )
        .orderBy(F.asc_nulls_last("station_name"), "station_code")
        .select("label", "station_code")
    )


def station_names(gold: DataFrame) -> DataFrame:
    """Code-to-name pairs known from the gold station table."""
    return gold.select("station_code", "station_name").distinct()


def station_detail(fact: DataFrame, gold: DataFrame, station: str, n: int = DEFAULT_N) -> DataFrame:
    """One station's first n observed arrivals by stop id, their total and its gold row."""
    arrivals = fact.where(
        (F.col("station_code") == F.lit(station))
        & (F.col("stop_type") == F.lit("ARRIVAL"))
        & F.col("actual_time").isNotNull()
    )
    first = arrivals.orderBy("stop_id").limit(n).select(
        "station_code", "stop_id", "scheduled_time", "actual_time", "difference_minutes", "is_late"
    )
    total = arrivals.groupBy("station_code").agg(F.count(F.lit(1)).alias("arrivals_total"))
    figures = gold.where(F.col("station_code") == F.lit(station)).select(
        "station_code", "stop_count", "punctuality_pct"
    )
    return (
        first.join(total, "station_code", "left")
        .join(figures, "station_code", "left")
        .select(
            "stop_id",
            "scheduled_time",
            "actual_time",
            "difference_minutes",
            "is_late",
            "arrivals_total",
            "stop_count",
            "punctuality_pct",
        )
        .orderBy("stop_id")
    )


def station_date_range(gold: DataFrame, fact: DataFrame) -> DataFrame:
    """The gold station table with each station's first and last measured day."""
    span = (
        measured_arrivals(fact, exclude_cancelled=True)
        .groupBy("station_code")
        .agg(F.min("departure_date").alias("first_date"), F.max("departure_date").alias("last_date"))
    )
    return gold.join(span, "station_code", "left").select(*GOLD_STATION_COLUMNS, "first_date", "last_date")


# Reference SQL (DuckDB).

_TENTH_MEAN_1 = (
    "CAST(sign(sum(round({c} * 10))) * floor((abs(sum(round({c} * 10))) * 2 + count({c})) / (2 * count({c}))) "
    "AS DOUBLE) / 10"
)
_TENTH_MEAN_2 = (
    "CAST(sign(sum(round({c} * 10))) * floor((abs(10 * sum(round({c} * 10))) * 2 + count({c})) / (2 * count({c}))) "
    "AS DOUBLE) / 100"
)

# Headline figures over days with the default target of 90 %.
NETWORK_KPIS_SQL = f"""
SELECT {_TENTH_MEAN_1.format(c="punctuality_pct")} AS avg_punctuality_pct,
       CAST(sign(sum(round(punctuality_pct * 10)) - 900 * count(punctuality_pct))
            * floor((abs(sum(round(punctuality_pct * 10)) - 900 * count(punctuality_pct)) * 2 + count(punctuality_pct))
                    / (2 * count(punctuality_pct))) AS DOUBLE) / 10 AS gap_to_target,
       {_TENTH_MEAN_1.format(c="avg_delay_minutes")} AS avg_delay_minutes,
       CAST(sum(total_trains) AS BIGINT) AS total_trains,
       count(*) AS days
FROM ({DAILY_PUNCTUALITY_SQL})
"""

# Weekday profile of the daily table.
WEEKDAY_PROFILE_SQL = f"""
SELECT day_name, CAST(min(isodow(departure_date)) AS INTEGER) AS day_of_week,
       ['Maanantai', 'Tiistai', 'Keskiviikko', 'Torstai', 'Perjantai', 'Lauantai', 'Sunnuntai'][min(isodow(departure_date))]
           AS day_label,
       bool_or(is_weekend) AS is_weekend,
       CAST(sum(total_trains) AS BIGINT) AS total_trains,
       {_TENTH_MEAN_1.format(c="punctuality_pct")} AS avg_punctuality,
       {_TENTH_MEAN_2.format(c="avg_delay_minutes")} AS avg_delay
FROM ({DAILY_PUNCTUALITY_SQL})
GROUP BY day_name
"""

# Daily trend columns.
DAILY_TREND_SQL = f"""
SELECT departure_date, punctuality_pct, avg_delay_minutes, total_trains, day_name, is_weekend
FROM ({DAILY_PUNCTUALITY_SQL})
"""

# Stations with at least 50 stops and coordinates.
STATION_REPORT_SQL = f"""
SELECT * FROM ({STATION_PUNCTUALITY_SQL})
WHERE stop_count >= 50 AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

# Ten most punctual report stations.
BEST_STATIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY punctuality_pct DESC, station_code ASC) AS INTEGER) AS rank
FROM ({STATION_REPORT_SQL})
QUALIFY rank <= 10
"""

# Ten least punctual report stations.
WORST_STATIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY punctuality_pct ASC, station_code DESC) AS INTEGER) AS rank
FROM ({STATION_REPORT_SQL})
QUALIFY rank <= 10
"""

# Labels of stations with at least 50 stops.
STATION_LABELS_SQL = f"""
SELECT station_name || ' (' || station_code || ')' AS label, station_code
FROM ({STATION_PUNCTUALITY_SQL}) WHERE stop_count >= 50
"""

# Code-to-name pairs of the gold station table.
STATION_NAMES_SQL = f"""
SELECT DISTINCT station_code, station_name FROM ({STATION_PUNCTUALITY_SQL})
"""

# Drill-down of the busiest station (most uncancelled measured arrivals, ties to the smaller code).
STATION_DETAIL_SQL = f"""
WITH f AS ({FACT_STOPS_SQL}),
busiest AS (
    SELECT station_code FROM ({MEASURED_UNCANCELLED_ARRIVALS_SQL})
    GROUP BY station_code ORDER BY count(*) DESC, station_code LIMIT 1
),
a AS (
    SELECT * FROM f
    WHERE station_code = (SELECT station_code FROM busiest) AND stop_type = 'ARRIVAL' AND actual_time IS NOT NULL
),
g AS (SELECT * FROM ({STATION_PUNCTUALITY_SQL}) WHERE station_code = (SELECT station_code FROM busiest))
SELECT a.stop_id, a.scheduled_time, a.actual_time, a.difference_minutes, a.is_late,
       (SELECT count(*) FROM a) AS arrivals_total,
       (SELECT stop_count FROM g) AS stop_count, (SELECT punctuality_pct FROM g) AS punctuality_pct
FROM a ORDER BY a.stop_id LIMIT 10
"""
