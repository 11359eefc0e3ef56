"""Refresh the disruption board of the newest service day as run files land.

Each batch updates the newest-file run store, then recomputes the board
and status of the latest service day from all records received so far and
replaces the stored board.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators import live
from railspark.streaming.newest import NewestFileStore, start
from railspark.streaming.sources import run_to_end

BOARD_SCHEMA = (
    "departureDate string, trainNumber int, label string, delay_minutes int, cause string, worst_station string, "
    "origin string, destination string, status string"
)


def latest_board(current: DataFrame, codes: DataFrame, names: DataFrame) -> DataFrame:
    """Board rows of the latest service day, each with the day's status.

    A day without disruptions gives one row with NULL run columns and 'ok'.
    """
    latest = current.agg(F.max("departureDate")).first()[0]
    day = current.where(F.col("departureDate") == F.lit(latest))
    board = live.disruptions(day, codes, names)
    status = live.disruption_status(board, day).select("departureDate", "status")
    return status.join(board, "departureDate", "left").select(*[c.split()[0] for c in BOARD_SCHEMA.split(", ")])


class DisruptionBoard:
    def __init__(self, spark, root: str, codes: DataFrame, names: DataFrame):
        self.spark = spark
        self.path = f"{root}/disruptions"
        self.codes = codes
        self.names = names
        self.store = NewestFileStore(spark, f"{root}/staging", self.refresh)

    def refresh(self, days: list) -> None:
        current = live.current_runs(self.store.runs())
        latest_board(current, self.codes, self.names).write.mode("overwrite").parquet(self.path)

    def board(self) -> DataFrame:
        try:
            return self.spark.read.schema(BOARD_SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return self.spark.createDataFrame([], BOARD_SCHEMA)
            raise


def stream_disruptions(runs_stream: DataFrame, codes: DataFrame, names: DataFrame, root: str, checkpoint: str) -> DataFrame:
    job = DisruptionBoard(runs_stream.sparkSession, root, codes, names)
    run_to_end(start(runs_stream, job.store, checkpoint))
    return job.board()


# Reference SQL (DuckDB): the board of the latest service day with its status.
STREAM_DISRUPTIONS_SQL = f"""
WITH latest AS (SELECT max(departureDate) AS d FROM ({live.CURRENT_RUNS_NESTED_SQL})),
s AS (SELECT departureDate, status FROM ({live.DISRUPTION_STATUS_SQL}) WHERE departureDate = (SELECT d FROM latest)),
b AS (SELECT * FROM ({live.DISRUPTIONS_SQL}) WHERE departureDate = (SELECT d FROM latest))
SELECT s.departureDate, b.trainNumber, b.label, b.delay_minutes, b.cause, b.worst_station, b.origin, b.destination,
       s.status
FROM s LEFT JOIN b USING (departureDate)
"""
