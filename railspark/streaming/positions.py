"""A live table kept current from single position updates, in any order: one row per train, silent trains gone.

After each batch the table holds every train at its latest position, unless that is too much older than the newest
update of any train. The newest update is always in the table itself, so the table is all that has to be remembered,
and merging an update again, or one that is older than what is held, changes nothing. Each batch writes a new table of
one file beside the one before; readers see the newest whole table, also when a batch is stopped halfway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import live
from railspark.streaming.live import LIVE_COLUMNS
from railspark.streaming.newest import start
from railspark.streaming.sources import run_to_end

SILENCE = dt.timedelta(minutes=120)
POSITION_COLUMNS = ["trainNumber", "snapshot_time", "speed", "latitude", "longitude"]
STORED_SCHEMA = (
    "snapshot_time timestamp, trainNumber int, label string, speed int, origin string, destination string, "
    "arrival string, latitude double, longitude double, edition int"
)


class TrainPositions:
    """The live table under ``root``; a call merges one batch of updates."""

    def __init__(self, spark: SparkSession, root: str, summary: DataFrame, names: DataFrame, silence: dt.timedelta = SILENCE):
        self.spark = spark
        self.path = f"{root}/train_positions"
        self.summary = summary
        self.names = names
        self.silence = silence

    def _stored(self) -> tuple[int, DataFrame]:
        """The number of the newest table, 0 before the first, and its rows."""
        try:
            editions = self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return 0, self.spark.createDataFrame([], STORED_SCHEMA)
            raise
        newest = editions.agg(F.max("edition")).first()[0] or 0
        return newest, editions.where(F.col("edition") == newest)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        edition, held = self._stored()
        updates = held.select(*POSITION_COLUMNS).unionByName(live.read_positions(batch).select(*POSITION_COLUMNS))
        newest = updates.agg(F.unix_micros(F.max("snapshot_time"))).first()[0]
        if newest is None:
            return
        heard = updates.where(F.unix_micros("snapshot_time") >= newest - self.silence // dt.timedelta(microseconds=1))
        latest = heard.groupBy("trainNumber").agg(F.max_by(F.struct(*POSITION_COLUMNS[1:]), "snapshot_time").alias("p"))
        labelled = live.live_trains(latest.select("trainNumber", "p.*"), self.summary, self.names)
        # One row per running train, so that a single file is enough and appears all at once.
        labelled.coalesce(1).write.parquet(f"{self.path}/edition={edition + 1}")

    def table(self) -> DataFrame:
        return self._stored()[1].select(*LIVE_COLUMNS)


def stream_train_positions(
    positions_stream: DataFrame, summary: DataFrame, names: DataFrame, root: str, checkpoint: str, silence: dt.timedelta = SILENCE
) -> DataFrame:
    job = TrainPositions(positions_stream.sparkSession, root, summary, names, silence)
    run_to_end(start(positions_stream, job, checkpoint))
    return job.table()
