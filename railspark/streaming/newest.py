"""Keep only the newest landed file of each folder and service day.

Records of the newest file per (folder, day) are kept in a nested run
store, Parquet partitioned by folder and day: a newer file replaces just
its own partition.  A small manifest (folder, file_day, landing time,
landed_file) records which file each partition holds; a batch applies a
day only when its file is newer (landing time, then path), so an older
file arriving late never replaces a newer one and a replayed batch
changes nothing.  The store then equals the newest-file records of
everything received, the input every batch job reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from railspark import schemas
from railspark.functions import landing_folder, run_file_day

MANIFEST_SCHEMA = "folder string, file_day date, landed_micros long, landed_file string"
STORE = StructType(
    list(schemas.LANDED_RUN.fields) + [StructField("folder", StringType()), StructField("file_day", DateType())]
)
RUN_COLUMNS = ["landed_file", "landed_at", "file_day"] + [
    c for c in schemas.LANDED_RUN.fieldNames() if c not in ("landed_file", "landed_at")
]


class NewestFileStore:
    """The run store and its manifest under ``root``; ``on_days`` runs after each change."""

    def __init__(self, spark: SparkSession, root: str, on_days: Callable[[list], None] | None = None):
        self.spark = spark
        self.store_path = f"{root}/runs"
        self.manifest_path = f"{root}/_manifest"
        self.on_days = on_days

    def runs(self) -> DataFrame:
        """Newest-file run records received so far (the ``read_runs`` rows)."""
        try:
            df = self.spark.read.schema(STORE).parquet(self.store_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                df = self.spark.createDataFrame([], STORE)
            else:
                raise
        return df.select(*RUN_COLUMNS)

    def manifest(self) -> dict:
        try:
            df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return {}
            raise
        latest = df.groupBy("folder", "file_day").agg(F.max(F.struct("landed_micros", "landed_file")).alias("m"))
        return {(r.folder, r.file_day): (r.m.landed_micros, r.m.landed_file) for r in latest.collect()}

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        tagged = (
            batch.withColumn("file_day", run_file_day(F.col("landed_file")))
            .withColumn("folder", landing_folder(F.col("landed_file")))
            .where(F.col("file_day").isNotNull())
        )
        files = tagged.groupBy("landed_file", "folder", "file_day").agg(
            F.unix_micros(F.max("landed_at")).alias("landed_micros")
        ).collect()
        applied = self.manifest()
        winners: dict = {}
        for f in files:
            key, cand = (f.folder, f.file_day), (f.landed_micros, f.landed_file)
            if key in applied and cand <= applied[key]:
                continue
            if key not in winners or cand > winners[key]:
                winners[key] = cand
        if not winners:
            return
        rows = tagged.where(F.col("landed_file").isin([v[1] for v in winners.values()]))
        (
            rows.select(*STORE.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("folder", "file_day")
            .parquet(self.store_path)
        )
        if self.on_days is not None:
            self.on_days(sorted({k[1] for k in winners}))
        # Last, so that a batch that fails on the way is applied in full when it is repeated.
        self.spark.createDataFrame(
            [(k[0], k[1], v[0], v[1]) for k, v in winners.items()], MANIFEST_SCHEMA
        ).coalesce(1).write.mode("append").parquet(self.manifest_path)


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str = "10 minutes"):
    """Start ``stream`` into ``foreachBatch(handler)`` with its checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
