"""The bronze layer: flattened, typed stops as zstd Parquet partitioned by service day.

Writes use dynamic partition overwrite, so a run replaces exactly the days
it holds and never touches other days.  Rows whose run's service day is
NULL or differs from the day of the file they landed in go to a
quarantine table with their file path instead.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark import schemas
from railspark.functions.times import strict_day
from railspark.operators.stops import BRONZE_STOPS_SQL, flatten_stops, parse_times

log = logging.getLogger(__name__)

QUARANTINE = schemas.StructType(
    [schemas.StructField("landed_file", schemas.StringType()), schemas.StructField("file_day", schemas.DateType())]
    + list(schemas.BRONZE.fields)
)


# Upper bound of stop rows per written file, so files stay a manageable size
# however many rows one task writes for a day.
MAX_ROWS_PER_FILE = 5_000_000


def _write_days(df: DataFrame, path: str, partition: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(partition)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, partition: str, days: list[dt.date], filled: DataFrame | None = None) -> None:
    """Write the rows of the given days in place of what is stored for them.

    Dynamic overwrite leaves a day as it is when it has no rows any more, so
    such a day is written as an empty partition.  ``filled`` holds the days
    that have rows, for callers that know them without working out ``df``.
    """
    spark = df.sparkSession
    _write_days(df, path, partition)
    filled = {r[0] for r in (df.select(partition) if filled is None else filled).distinct().collect()}
    for day in sorted(set(days) - filled):
        spark.createDataFrame([], df.drop(partition).schema).write.mode("overwrite").parquet(f"{path}/{partition}={day}")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All bronze day partitions as one table; empty when nothing is stored yet."""
    try:
        return spark.read.schema(schemas.BRONZE).parquet(path).select(*schemas.BRONZE_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schemas.BRONZE)
        raise


def day_counts(bronze: DataFrame) -> DataFrame:
    """Stop rows per bronze day partition."""
    return bronze.groupBy("departureDate").agg(F.count(F.lit(1)).alias("rows"))


def ingest_runs_bronze(
    runs_of_days: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    day: dt.date | str | None = None,
) -> DataFrame:
    """Land newest-file run records into bronze and return bronze read back.

    ``runs_of_days`` are the records of the newest landed file per folder and
    day (``landing.read_runs``).  A non-NULL service day that is not a date
    fails the job before anything is replaced.  With no input nothing is
    written.
    """
    spark = runs_of_days.sparkSession
    if day is not None:
        runs_of_days = runs_of_days.where(F.col("file_day") == F.lit(day).cast("date"))
    if runs_of_days.limit(1).count() == 0:
        log.info("bronze: no input, storage unchanged")
        return read_bronze(spark, bronze_path)
    # Whether a row is stray depends on its run alone, so the runs are split before their stops are unfolded.
    belongs = F.coalesce(strict_day(F.col("departureDate")) == F.col("file_day"), F.lit(False))
    days = [r[0] for r in runs_of_days.select("file_day").distinct().collect()]
    for runs, columns, path, partition in (
        (runs_of_days.where(belongs), schemas.BRONZE_COLUMNS, bronze_path, "departureDate"),
        (runs_of_days.where(~belongs), QUARANTINE.fieldNames(), quarantine_path, "file_day"),
    ):
        typed = parse_times(flatten_stops(runs, keep=["landed_file", "file_day"]))
        replace_days(typed.select(*columns), path, partition, days, filled=runs.select("file_day"))
    written = read_bronze(spark, bronze_path)
    for row in day_counts(written.where(F.col("departureDate").isin(days))).collect():
        log.info("bronze day %s: %d stop rows", row["departureDate"], row["rows"])
    return written


def rerun_bronze_day(runs_of_days: DataFrame, bronze_path: str, quarantine_path: str, day: dt.date | str) -> DataFrame:
    """Rebuild one service day's partition; other days keep their files.

    Returns the rows per day partition after the run.  A day with no landed
    file keeps its old partition.
    """
    ingest_runs_bronze(runs_of_days, bronze_path, quarantine_path, day=day)
    return day_counts(read_bronze(runs_of_days.sparkSession, bronze_path))


def ingest_stations(stations: DataFrame, path: str) -> DataFrame:
    """Store the station list unchanged as one zstd Parquet file, replacing any copy.

    A missing (empty) input keeps the earlier copy and returns no rows.
    """
    spark = stations.sparkSession
    if stations.limit(1).count() == 0:
        return spark.createDataFrame([], schemas.STATION)
    # The station list is a fixed-size reference list; one file is enough.
    stations.coalesce(1).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(schemas.STATION).parquet(path)


def read_stations_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The stored station file; empty when absent."""
    try:
        return spark.read.schema(schemas.STATION).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schemas.STATION)
        raise


# Reference SQL (DuckDB).

# Bronze read back: in-day typed stops of the newest file of each day.
INGEST_RUNS_BRONZE_SQL = BRONZE_STOPS_SQL

# Stop rows per bronze day after rebuilding the newest day alone.
RERUN_BRONZE_DAY_SQL = f"""
SELECT departureDate, count(*) AS rows FROM ({BRONZE_STOPS_SQL}) GROUP BY departureDate
"""

# The stored station file read back.
INGEST_STATIONS_SQL = """
SELECT stationShortCode, stationName, stationUICCode, type, countryCode, passengerTraffic, latitude, longitude
FROM stations
"""
