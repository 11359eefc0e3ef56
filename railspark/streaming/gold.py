"""Keep the gold tables current as run files land.

Each batch lands its newest day files into bronze, then recomputes the
daily rows of just the days it touched (every deduplication key holds the
day, so days are independent) and rebuilds the station table, whose
figures span all days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators import model, punctuality, stops
from railspark.sources.bronze import replace_days
from railspark.streaming.ingest import BronzeIngest
from railspark.streaming.newest import start
from railspark.streaming.sources import run_to_end

DAILY_SCHEMA = (
    "departure_date date, day_name string, is_weekend boolean, total_trains bigint, total_stops bigint, "
    "on_time_stops bigint, late_stops bigint, cancelled_stops bigint, punctuality_pct double, avg_delay_minutes double"
)


def fact_of(bronze_rows: DataFrame) -> DataFrame:
    return model.fact_stops(model.raw_fact_stops(stops.dedupe_stops(stops.valid_stops(bronze_rows))))


class GoldRefresh(BronzeIngest):
    def __init__(self, spark, root: str, stations: DataFrame):
        super().__init__(spark, root)
        self.daily_path = f"{root}/gold/gold_daily_punctuality"
        self.station_path = f"{root}/gold/gold_station_punctuality"
        self.dim = model.dim_stations(stations)

    def rebuild(self, days: list) -> None:
        super().rebuild(days)
        stored = self.bronze()
        touched = stored.where(F.col("departureDate").isin(days))
        daily = punctuality.daily_punctuality(fact_of(touched)).checkpoint()
        replace_days(daily, self.daily_path, "departure_date", days)
        # The station table reads the whole bronze; checkpoint before replacing it.
        station = punctuality.station_punctuality(fact_of(stored), self.dim).checkpoint()
        station.write.mode("overwrite").parquet(self.station_path)

    def daily(self) -> DataFrame:
        try:
            df = self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return self.spark.createDataFrame([], DAILY_SCHEMA)
            raise
        return df.select(*[c.split()[0] for c in DAILY_SCHEMA.split(", ")])

    def stations(self) -> DataFrame:
        return self.spark.read.parquet(self.station_path)


def start_gold_refresh(runs_stream: DataFrame, stations: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    job = GoldRefresh(runs_stream.sparkSession, root, stations)
    return start(runs_stream, job.store, checkpoint, available_now), job


def stream_gold_refresh(runs_stream: DataFrame, stations: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the refresh over what is available now; the daily gold table read back."""
    query, job = start_gold_refresh(runs_stream, stations, root, checkpoint)
    run_to_end(query)
    return job.daily()


# Reference SQL (DuckDB): after all files, the daily table equals the batch gold table.
STREAM_GOLD_REFRESH_SQL = punctuality.DAILY_PUNCTUALITY_SQL
