"""From nested run records to one typed row per stop.

flatten_stops -> parse_times -> (bronze split) -> valid_stops -> dedupe_stops
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import iso_instant, strict_day
from railspark.schemas import FLAT_COLUMNS, FLAT_RUN_COLUMNS, STOP_FIELDS
from railspark.sources.landing import READ_RUNS_SQL

DEDUPE_KEYS = ["trainNumber", "departureDate", "stationShortCode", "type"]


def flatten_stops(runs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of timeTableRows, repeating the run attributes.

    A run with no stops keeps one row with NULL stop fields and stop_seq,
    so nothing silently disappears here.  ``stop_seq`` is the 0-based route
    position.  ``keep`` carries extra run columns (such as the file day).
    """
    exploded = runs.select(
        *keep,
        *[c for c in FLAT_RUN_COLUMNS if c != "trainCancelled"],
        F.col("cancelled").alias("trainCancelled"),
        F.posexplode_outer("timeTableRows").alias("stop_seq", "stop"),
    )
    return exploded.select(
        *keep,
        *FLAT_RUN_COLUMNS,
        *[F.col(f"stop.{f}").alias(f) for f in STOP_FIELDS],
        F.col("stop_seq").cast("int").alias("stop_seq"),
    )


def parse_times(stops: DataFrame) -> DataFrame:
    """Type the service day strictly and the stop times leniently.

    A non-NULL departureDate that is not a yyyy-MM-dd date fails the job;
    time text that is not an ISO 8601 instant becomes NULL.
    """
    return stops.withColumns(
        {
            "departureDate": strict_day(F.col("departureDate")),
            "scheduledTime": iso_instant(F.col("scheduledTime")),
            "actualTime": iso_instant(F.col("actualTime")),
        }
    )


def split_stray_days(stops: DataFrame, file_day: str = "file_day"):
    """Split typed stops into (bronze rows, quarantined rows).

    A row belongs to bronze when its run's departureDate equals the day of
    the file it landed in; NULL or other days go to quarantine, so one stray
    row can never overwrite another day's partition.
    """
    belongs = F.col("departureDate").isNotNull() & (F.col("departureDate") == F.col(file_day))
    return stops.where(belongs), stops.where(~belongs | belongs.isNull())


def bronze_stops(runs_of_days: DataFrame) -> DataFrame:
    """The bronze rows of newest-file run records: flattened, typed, in-day only."""
    typed = parse_times(flatten_stops(runs_of_days, keep=["file_day"]))
    kept, _ = split_stray_days(typed)
    return kept.select(*FLAT_COLUMNS)


def valid_stops(bronze: DataFrame) -> DataFrame:
    """Bronze rows with both a service day and a station code."""
    return bronze.where(F.col("departureDate").isNotNull() & F.col("stationShortCode").isNotNull())


def dedupe_stops(stops: DataFrame) -> DataFrame:
    """One stop per (train number, day, station, stop type).

    Observed rows first, then the highest version, then the latest route
    position.  ``row_number() == 1`` is planned as a window group limit that
    also runs before the shuffle, so a hot key (one train republished many
    times) is cut down map-side instead of landing whole in one task.
    """
    order = Window.partitionBy(*DEDUPE_KEYS).orderBy(
        F.col("actualTime").isNotNull().desc(),
        F.col("version").desc_nulls_last(),
        F.col("stop_seq").desc_nulls_last(),
    )
    return stops.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


# Reference SQL (DuckDB).

# ISO 8601 instant text to TIMESTAMPTZ, NULL for anything else.
_ISO = (
    "CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
    "THEN try_cast({c} AS TIMESTAMPTZ) END"
)

_FLAT_SELECT = """
SELECT {keep} trainNumber, departureDate, operatorShortCode, trainType, trainCategory, commuterLineID,
       timetableType, cancelled AS trainCancelled, version,
       s.stationShortCode, s.stationUICCode, s.countryCode, s.type, s.trainStopping, s.commercialStop,
       s.commercialTrack, s.cancelled, s.scheduledTime, s.actualTime, s.differenceInMinutes, s.causes,
       s.trainReady, stop_seq
FROM (
    SELECT *, timeTableRows[i + 1] AS s, CASE WHEN len(timeTableRows) > 0 THEN CAST(i AS INTEGER) END AS stop_seq
    FROM (SELECT *, unnest(range(greatest(len(timeTableRows), 1))) AS i FROM ({src}))
)
"""

# One row per stop of the newest-file run records, text unchanged.
FLATTEN_STOPS_SQL = _FLAT_SELECT.format(keep="", src=READ_RUNS_SQL)

_PARSED = """
SELECT * REPLACE (CAST(departureDate AS DATE) AS departureDate,
                  {sched} AS scheduledTime,
                  {act} AS actualTime)
FROM ({src})
"""

# Flattened stops with the service day and instants typed.
PARSE_TIMES_SQL = _PARSED.format(
    sched=_ISO.format(c="scheduledTime"), act=_ISO.format(c="actualTime"), src=FLATTEN_STOPS_SQL
)

# Bronze: typed stops whose departureDate is the day of the file they landed in.
BRONZE_STOPS_SQL = f"""
SELECT * EXCLUDE (file_day)
FROM ({_PARSED.format(sched=_ISO.format(c="scheduledTime"), act=_ISO.format(c="actualTime"),
                      src=_FLAT_SELECT.format(keep="file_day,", src=READ_RUNS_SQL))})
WHERE departureDate = file_day
"""

# Bronze rows with a service day and a station code.
VALID_STOPS_SQL = f"""
SELECT * FROM ({BRONZE_STOPS_SQL})
WHERE departureDate IS NOT NULL AND stationShortCode IS NOT NULL
"""

# One row per (trainNumber, departureDate, station, type): observed, newest, latest position.
DEDUPE_STOPS_SQL = f"""
SELECT * FROM ({VALID_STOPS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY trainNumber, departureDate, stationShortCode, type
    ORDER BY (actualTime IS NOT NULL) DESC, version DESC NULLS LAST, stop_seq DESC NULLS LAST) = 1
"""
