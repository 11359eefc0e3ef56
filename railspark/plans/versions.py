"""A keyed run table where a higher feed version replaces a lower one.

Landings are applied as batches in landing order.  The table is stored as
Parquet partitioned by service day; a batch reads only the days it
touches (partition pruning), merges them with its own records keeping the
highest version per (train number, day) (ties: later landing), and
replaces just those day partitions.  The merge is a max, so replaying a
batch changes nothing.  The merged days are checkpointed to the shared
checkpoint folder before their partitions are replaced, which cuts the
lineage to the files being overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from railspark import schemas
from railspark.functions import run_file_day
from railspark.session import shared_dir

KEY = ["trainNumber", "departureDate"]
STORED = StructType(list(schemas.LANDED_RUN.fields) + [StructField("file_day", DateType())])
COLUMNS = ["landed_file", "landed_at", "file_day"] + [
    c for c in schemas.LANDED_RUN.fieldNames() if c not in ("landed_file", "landed_at")
]


def latest_per_run(records: DataFrame) -> DataFrame:
    """Highest version per run key, then latest landing; a group limit before the shuffle."""
    order = Window.partitionBy(*KEY).orderBy(F.col("version").desc_nulls_last(), F.col("landed_at").desc_nulls_last())
    return records.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path).select(*COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], STORED).select(*COLUMNS)
        raise


def merge_batch(store_path: str, batch: DataFrame) -> list[str]:
    """Upsert one batch of landed run records; returns the days it touched."""
    spark = batch.sparkSession
    shared_dir(spark)
    records = batch.where(F.col("departureDate").isNotNull())
    if "file_day" not in records.columns:
        records = records.withColumn("file_day", run_file_day(F.col("landed_file")))
    records = records.select(*COLUMNS)
    days = [r[0] for r in records.select("departureDate").distinct().collect()]
    if not days:
        return []
    existing = read_store(spark, store_path).where(F.col("departureDate").isin(days))
    merged = latest_per_run(existing.unionByName(records)).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("departureDate")
        .parquet(store_path)
    )
    return days


def merge_run_versions(runs: DataFrame, store_path: str) -> DataFrame:
    """Apply every landing of ``runs`` as one batch; return the final table.

    The order of landings is part of how a run's latest record is chosen, so
    one pass gives what merging them one by one would.
    """
    merge_batch(store_path, runs)
    return read_store(runs.sparkSession, store_path)


# Reference SQL (DuckDB): the highest version per run over every landing.
MERGE_RUN_VERSIONS_SQL = """
SELECT landed_file, landed_at,
       CASE WHEN regexp_full_match(regexp_extract(landed_file, '([^/]*)$', 1),
                                   'trains_[0-9]{4}-[0-9]{2}-[0-9]{2}([.]v2)?[.]json')
            THEN try_strptime(regexp_extract(landed_file, 'trains_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE
       END AS file_day,
       trainNumber, departureDate, operatorShortCode, trainType, trainCategory, commuterLineID, runningCurrently,
       cancelled, version, timetableType, timetableAcceptanceDate,
       CAST(len(timeTableRows) AS INTEGER) AS stop_count
FROM train_runs
WHERE departureDate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trainNumber, departureDate
                           ORDER BY version DESC NULLS LAST, landed_at DESC NULLS LAST) = 1
"""
