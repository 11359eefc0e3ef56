"""Load the landed tables by name from a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railspark import schemas
from railspark.session import at_most

TABLE_SCHEMAS: dict[str, StructType] = {
    "train_runs": schemas.LANDED_RUN,
    "train_positions": schemas.POSITION,
    "stations": schemas.STATION,
    "cause_categories": schemas.CAUSE_CATEGORY,
    "cause_details": schemas.CAUSE_DETAIL,
    "landed_files": schemas.LANDED_FILE,
    "weather_stations": schemas.WEATHER_STATION,
    "weather_observations": schemas.WEATHER_OBSERVATION,
    "official_figures": schemas.OFFICIAL_FIGURE,
}


# A run record unfolds into dozens of stops, each wider than its share of the compressed file.
RUN_SPLIT_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one landed table with its fixed schema.

    With ``missing_ok`` an absent table reads as an empty one instead of
    failing, for inputs whose absence is an expected state (a lookup not yet
    landed).
    """
    schema = TABLE_SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schema)
        raise


def train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed run records, read in parts small enough for a task to sort their unfolded stops in memory."""
    at_most(spark, "spark.sql.files.maxPartitionBytes", RUN_SPLIT_BYTES)
    return read_table(spark, data_dir, "train_runs")


def train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_positions")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations", missing_ok=True)


def cause_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cause_categories", missing_ok=True)


def cause_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cause_details", missing_ok=True)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_observations")


def official_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "official_figures")
