"""A live table of located trains, replaced by each newer position snapshot.

Each batch finds its newest snapshot time; if that is newer than the
stored one the table is replaced by that snapshot's labelled positions,
if equal the batch's snapshot files are merged in (another folder's file
of the same snapshot), and if older nothing changes.  Rows carry their
snapshot file, so replaying a batch replaces rather than duplicates them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators import live
from railspark.streaming.newest import start
from railspark.streaming.sources import run_to_end

LIVE_COLUMNS = [
    "snapshot_time",
    "trainNumber",
    "label",
    "speed",
    "origin",
    "destination",
    "arrival",
    "latitude",
    "longitude",
]
STORED_SCHEMA = (
    "snapshot_file string, snapshot_time timestamp, trainNumber int, label string, speed int, origin string, "
    "destination string, arrival string, latitude double, longitude double"
)


class LiveTable:
    def __init__(self, spark, root: str, summary: DataFrame, names: DataFrame):
        self.spark = spark
        self.path = f"{root}/live_trains"
        self.newest_path = f"{root}/live_snapshot"
        self.summary = summary
        self.names = names

    def stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return self.spark.createDataFrame([], STORED_SCHEMA)
            raise

    def held(self) -> int | None:
        """Time of the stored snapshot in microseconds, kept apart since a snapshot may locate no train."""
        try:
            return self.spark.read.schema("micros long").parquet(self.newest_path).agg(F.max("micros")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return None
            raise

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        newest = batch.agg(F.unix_micros(F.max("snapshot_time"))).first()[0]
        if newest is None:
            return
        current = self.stored()
        held = self.held()
        if held is not None and newest < held:
            return
        snap = batch.where(F.unix_micros("snapshot_time") == newest)
        rows = live.live_trains(live.read_positions(snap), self.summary, self.names, keep=("snapshot_file",))
        if held is not None and newest == held:
            files = [r[0] for r in snap.select("snapshot_file").distinct().collect()]
            rows = current.where(~F.col("snapshot_file").isin(files)).unionByName(rows)
        # Materialise before replacing the table the rows may have been read from.
        rows.checkpoint().write.mode("overwrite").parquet(self.path)
        self.spark.createDataFrame([(newest,)], "micros long").coalesce(1).write.mode("overwrite").parquet(self.newest_path)

    def table(self) -> DataFrame:
        return self.stored().select(*LIVE_COLUMNS)


def stream_live_trains(positions_stream: DataFrame, summary: DataFrame, names: DataFrame, root: str, checkpoint: str) -> DataFrame:
    job = LiveTable(positions_stream.sparkSession, root, summary, names)
    run_to_end(start(positions_stream, job, checkpoint))
    return job.table()


# Reference SQL (DuckDB): the labelled positions of the newest snapshot.
STREAM_LIVE_TRAINS_SQL = f"""
SELECT * FROM ({live.LIVE_TRAINS_SQL})
WHERE snapshot_time = (SELECT max(snapshot_time) FROM train_positions)
"""
