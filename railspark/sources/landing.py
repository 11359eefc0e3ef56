"""The landing folder: which run file holds each service day, and file ages.

Run records arrive as one file per landing folder and service day
(``trains_<day>.json``); a corrected re-landing of a day arrives later as
``trains_<day>.v2.json``.  Only the newest file of a day counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions import file_name, landing_folder, run_file_day

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _instant(as_of: dt.datetime) -> Column:
    """A point in time as a literal; one without a zone is taken as UTC, wherever the program runs."""
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def newest_run_files(runs: DataFrame) -> DataFrame:
    """One row per (folder, file_day): the landed_file holding that day.

    The newest landing wins (latest landed_at, ties to the greater path).
    Works on one row per file, so it stays tiny however many runs a file holds.
    """
    files = (
        runs.groupBy("landed_file")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("folder", landing_folder(F.col("landed_file")))
        .withColumn("file_day", run_file_day(F.col("landed_file")))
        .where(F.col("file_day").isNotNull())
    )
    return files.groupBy("folder", "file_day").agg(
        F.max_by("landed_file", F.struct("landed_at", "landed_file")).alias("landed_file")
    )


def read_runs(runs: DataFrame) -> DataFrame:
    """Run records of each service day from its newest landed file.

    Every column unchanged (repeats kept), plus ``file_day``.  The winning
    files are found first: one row per folder and day, however many runs they
    hold.  That list is broadcast, so the run records are not shuffled.  Spark
    would estimate its size from the runs it is drawn from and, on large
    tables, sort and shuffle every record to join it.
    """
    winners = newest_run_files(runs).select("landed_file")
    chosen = runs.join(F.broadcast(winners), "landed_file", "left_semi")
    chosen = chosen.withColumn("file_day", run_file_day(F.col("landed_file")))
    return chosen.select(
        "landed_file", "landed_at", "file_day", *[c for c in runs.columns if c not in ("landed_file", "landed_at")]
    )


def with_stop_count(runs: DataFrame) -> DataFrame:
    """The flat view of run records: timeTableRows replaced by its length."""
    cols = [c for c in runs.columns if c != "timeTableRows"]
    return runs.select(
        *cols,
        F.when(F.col("timeTableRows").isNotNull(), F.size("timeTableRows")).cast("int").alias("stop_count"),
    )


def run_files(listing: DataFrame) -> DataFrame:
    """Landed run day files with their folder and day; other names skipped."""
    return (
        listing.withColumn("folder", landing_folder(F.col("path")))
        .withColumn("file_day", run_file_day(F.col("path")))
        .where(F.col("file_day").isNotNull())
    )


def select_days(listing: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per landing folder and service day, the run file to process.

    The newest valid day file (latest modification time, ties to the greater
    path) and the number of run files for that day, optionally for one day.
    """
    files = run_files(listing)
    if day is not None:
        files = files.where(F.col("file_day") == F.lit(day).cast("date"))
    order = F.struct("modification_time", "path")
    return files.groupBy("folder", "file_day").agg(
        F.max_by("path", order).alias("path"),
        F.max_by("modification_time", order).alias("modification_time"),
        F.count(F.lit(1)).alias("files"),
    )


def load_plan(
    listing: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days_back: int = 7,
    ttl_days: int = 14,
    day: dt.date | str | None = None,
) -> DataFrame:
    """Mark each wanted day of each run folder missing, stale or fresh.

    Wanted days are the given day, or the ``days_back`` days ending the day
    before ``as_of``.  A day's newest run file is stale when its age in whole
    days reaches ``ttl_days``.
    """
    as_of_ts = _instant(as_of)
    if day is not None:
        wanted = F.array(F.lit(day).cast("date"))
    else:
        end = F.date_sub(F.to_date(as_of_ts), 1)
        wanted = F.sequence(F.date_sub(end, days_back - 1), end)
    newest = select_days(listing)
    # Each run folder expands into its wanted days; no join is needed for the grid.
    grid = newest.select("folder").distinct().select("folder", F.explode(wanted).alias("day"))
    age = F.floor(
        (F.unix_micros(as_of_ts) - F.unix_micros(F.col("modification_time"))) / F.lit(86_400_000_000)
    ).cast("int")
    joined = grid.join(
        newest.withColumnRenamed("file_day", "day"), ["folder", "day"], "left"
    )
    return joined.select(
        "folder",
        "day",
        F.when(F.col("path").isNull(), "missing")
        .when(age >= ttl_days, "stale")
        .otherwise("fresh")
        .alias("status"),
        "path",
        F.when(F.col("path").isNotNull(), age).alias("age_days"),
    )


def expired_inputs(
    listing: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    ttl_days: int = 14,
    station_ttl_days: int = 30,
) -> DataFrame:
    """Landed JSON files older than their dataset's lifetime; nothing is deleted."""
    ttl = F.when(file_name(F.col("path")) == "stations.json", station_ttl_days).otherwise(ttl_days)
    cutoff = _instant(as_of) - F.make_interval(days=ttl)
    return (
        listing.where(F.col("path").endswith(".json"))
        .where(F.col("modification_time") < cutoff)
        .select("path", "modification_time", "size_bytes", ttl.cast("int").alias("ttl_days"))
    )


# Reference SQL (DuckDB, tables registered as views under their names).

# Run records of the newest landed file of each folder and day, plus file_day.
READ_RUNS_SQL = """
WITH run_file AS (
    SELECT landed_file,
           max(landed_at) AS landed_at,
           regexp_extract(landed_file, '^(.*)/[^/]*$', 1) AS folder,
           CASE WHEN regexp_full_match(regexp_extract(landed_file, '([^/]*)$', 1),
                                       'trains_[0-9]{4}-[0-9]{2}-[0-9]{2}([.]v2)?[.]json')
                THEN try_strptime(regexp_extract(landed_file, 'trains_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                  '%Y-%m-%d')::DATE
           END AS file_day
    FROM train_runs
    GROUP BY landed_file
),
newest AS (
    SELECT landed_file, file_day
    FROM run_file
    WHERE file_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, file_day ORDER BY landed_at DESC, landed_file DESC) = 1
)
SELECT r.landed_file, r.landed_at, n.file_day, r.trainNumber, r.departureDate, r.operatorShortCode,
       r.trainType, r.trainCategory, r.commuterLineID, r.runningCurrently, r.cancelled, r.version,
       r.timetableType, r.timetableAcceptanceDate, r.timeTableRows
FROM train_runs r JOIN newest n USING (landed_file)
"""

# The flat view of newest-file run records.
READ_RUNS_VIEW_SQL = f"""
SELECT * EXCLUDE (timeTableRows), CAST(len(timeTableRows) AS INTEGER) AS stop_count
FROM ({READ_RUNS_SQL})
"""

# Run day files of the landing listing with folder and day.
_RUN_FILES_SQL = """
SELECT path, modification_time, size_bytes,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^trains_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                    '%Y-%m-%d')::DATE AS file_day
FROM landed_files
WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'trains_[0-9]{4}-[0-9]{2}-[0-9]{2}([.]v2)?[.]json')
"""

# Newest run file per folder and day, and the number of run files of that day.
SELECT_DAYS_SQL = f"""
SELECT folder, file_day,
       arg_max(path, (modification_time, path)) AS path,
       max(modification_time) AS modification_time,
       count(*) AS files
FROM ({_RUN_FILES_SQL})
WHERE file_day IS NOT NULL
GROUP BY folder, file_day
"""

# Status of the seven days before 2024-04-01 for each run folder.
LOAD_PLAN_SQL = f"""
WITH newest AS ({SELECT_DAYS_SQL}),
grid AS (
    SELECT f.folder, d::DATE AS day
    FROM (SELECT DISTINCT folder FROM newest) f,
         generate_series(DATE '2024-03-25', DATE '2024-03-31', INTERVAL 1 DAY) g(d)
)
SELECT g.folder, g.day,
       CASE WHEN n.path IS NULL THEN 'missing'
            WHEN floor(epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00' - n.modification_time) / 86400000000) >= 14
            THEN 'stale' ELSE 'fresh' END AS status,
       n.path,
       CAST(CASE WHEN n.path IS NOT NULL
                 THEN floor(epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00' - n.modification_time) / 86400000000)
            END AS INTEGER) AS age_days
FROM grid g LEFT JOIN newest n ON n.folder = g.folder AND n.file_day = g.day
"""

# Landed JSON files past their lifetime at 2024-04-01 (stations 30 days, others 14).
EXPIRED_INPUTS_SQL = """
SELECT path, modification_time, size_bytes,
       CASE WHEN regexp_extract(path, '([^/]*)$', 1) = 'stations.json' THEN 30 ELSE 14 END AS ttl_days
FROM landed_files
WHERE path LIKE '%.json'
  AND modification_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
      - to_days(CASE WHEN regexp_extract(path, '([^/]*)$', 1) = 'stations.json' THEN 30 ELSE 14 END)
"""


def list_landing(spark, root: str) -> DataFrame:
    """The listing of a landing folder (path, modification_time, size_bytes), recursively.

    Uses Spark's binaryFile source with only metadata columns selected, so
    file contents are never read.  Paths are given from the landing folder's
    own name on, as in ``landing/<folder>/<file>``.
    """
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0] + "/" if "/" in base else ""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "modificationTime", "length")
    )
    after_parent = F.regexp_extract(F.col("path"), "\\Q" + parent + "\\E(.*)$", 1)
    relative = F.when(F.lit(parent != "") & (after_parent != ""), after_parent).otherwise(F.col("path"))
    return files.select(
        relative.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").cast("long").alias("size_bytes"),
    )
