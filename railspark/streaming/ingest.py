"""Incremental bronze loads as run files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.stops import BRONZE_STOPS_SQL
from railspark.sources import bronze
from railspark.streaming.newest import NewestFileStore, start
from railspark.streaming.sources import run_to_end


class BronzeIngest:
    """Rebuild the bronze days touched by newly landed run files.

    A touched day is rebuilt from the stored newest file of every folder for
    that day, so a new file in one folder never drops another folder's rows.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.bronze_path = f"{root}/bronze/trains"
        self.quarantine_path = f"{root}/bronze/quarantine"
        self.store = NewestFileStore(spark, f"{root}/staging", self.rebuild)

    def rebuild(self, days: list) -> None:
        rows = self.store.runs().where(F.col("file_day").isin(days))
        bronze.ingest_runs_bronze(rows, self.bronze_path, self.quarantine_path)

    def bronze(self) -> DataFrame:
        return bronze.read_bronze(self.spark, self.bronze_path)


def start_ingest(runs_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start landing each newly seen run file into bronze under ``root``."""
    job = BronzeIngest(runs_stream.sparkSession, root)
    return start(runs_stream, job.store, checkpoint, available_now), job


def stream_ingest_runs(runs_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream over what is available now; bronze read back."""
    query, job = start_ingest(runs_stream, root, checkpoint)
    run_to_end(query)
    return job.bronze()


# Reference SQL (DuckDB): after all files, bronze equals the batch load.
STREAM_INGEST_RUNS_SQL = BRONZE_STOPS_SQL
