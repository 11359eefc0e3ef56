"""Staging: nested run records stored as JSON text, one folder per service day.

Records are written as gzipped JSON Lines (one record per line) under
``file_day=<day>/``; writing a day replaces only that day's folder.  Read
them back with the fixed schema: reading JSON Lines as multi-line JSON
would silently keep only the first record of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from railspark import schemas
from railspark.sources.landing import READ_RUNS_VIEW_SQL

# Staged instants keep their microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Runs in one file at most: a gzipped file is read whole by one task.
MAX_RUNS_PER_FILE = 50_000

STAGED = StructType(list(schemas.LANDED_RUN.fields) + [StructField("file_day", DateType())])


def write_staging(runs_of_days: DataFrame, path: str) -> None:
    """Write each record unchanged as one UTF-8 JSON line, one folder per file_day.

    Field names are repeated at every stop, so the files take a small part of the text's size when compressed.
    """
    (
        runs_of_days.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", MAX_RUNS_PER_FILE)
        .partitionBy("file_day")
        .json(path)
    )


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Staged records with the fixed schema, failing on malformed lines."""
    df = spark.read.schema(STAGED).option("mode", "FAILFAST").option("timestampFormat", TIME_FORMAT).json(path)
    cols = ["landed_file", "landed_at", "file_day"] + [
        c for c in schemas.LANDED_RUN.fieldNames() if c not in ("landed_file", "landed_at")
    ]
    return df.select(*cols)


def read_json(spark: SparkSession, path: str, schema, multi_line: bool = True, glob: str | None = None) -> DataFrame:
    """Feed files with a fixed schema: one JSON array per file by default.

    FAILFAST makes a truncated or malformed file fail the read instead of
    turning into an all-NULL row.  ``glob`` picks files by name in a folder
    (a folder without a match reads as empty rather than failing).
    """
    reader = spark.read.schema(schema).option("multiLine", multi_line).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(path)


def read_landed_json(spark: SparkSession, path: str, multi_line: bool = True, glob: str | None = "trains_*.json") -> DataFrame:
    """Run records from landed feed files, with the landing path and time.

    The landing file and time come from each file's metadata.
    """
    df = read_json(spark, path, schemas.RUN, multi_line, glob)
    return df.select(
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *schemas.RUN.fieldNames(),
    )


# Reference SQL (DuckDB): staged records read back equal the newest-file run records.
WRITE_STAGING_SQL = READ_RUNS_VIEW_SQL


def read_stations_json(spark: SparkSession, path: str) -> DataFrame:
    """The station list as landed (one JSON array), unchanged."""
    return read_json(spark, path, schemas.STATION)


def read_cause_json(spark: SparkSession, categories_path: str, details_path: str):
    """Both cause-code lists as landed (JSON arrays)."""
    return (
        read_json(spark, categories_path, schemas.CAUSE_CATEGORY),
        read_json(spark, details_path, schemas.CAUSE_DETAIL),
    )


def read_positions_json(spark: SparkSession, path: str, glob: str | None = "positions_*.json") -> DataFrame:
    """Position snapshot files; the snapshot file and time come from the file's metadata."""
    position = schemas.StructType([f for f in schemas.POSITION.fields if f.name not in ("snapshot_file", "snapshot_time")])
    df = read_json(spark, path, position, True, glob)
    return df.select(
        F.col("_metadata.file_path").alias("snapshot_file"),
        F.col("_metadata.file_modification_time").alias("snapshot_time"),
        *position.fieldNames(),
    )
