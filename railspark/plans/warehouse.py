"""The warehouse: bronze -> raw star schema -> silver -> gold -> checks.

Every stored table gets an explicit storage path: each refresh writes a
new version folder, checks it, and only then points the catalog table at
it.  A failed check therefore leaves the previous tables in place, and a
rerun never collides with files of an earlier run.  Tables are registered
again in each session (``register``), since the catalog does not outlive
the session.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from railspark import schemas
from railspark.operators import model, punctuality, quality, stops
from railspark.sources import bronze as bronze_io
from railspark.sources import landing

log = logging.getLogger(__name__)

RAW_TABLES = ["dim_stations", "dim_trains", "dim_date", "fact_train_stops"]
LAYERS = ("bronze", "raw", "silver", "gold", "checks")

COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
    ]
)


@dataclass
class Warehouse:
    """Storage locations of one warehouse under ``root``."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/trains"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/bronze/quarantine"

    @property
    def stations(self) -> str:
        return f"{self.root}/bronze/stations"

    def version_path(self, layer: str, table: str) -> str:
        """A new version folder for one refresh of ``layer.table``."""
        return f"{self.root}/{layer}/{table}/{uuid.uuid4().hex[:12]}"

    def database(self, layer: str) -> None:
        """Create the layer's database if absent, located under this warehouse."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def register(self, layer: str, table: str, path: str) -> None:
        """Point ``layer.table`` at ``path`` (the commit point of a refresh)."""
        self.database(layer)
        drop(self.spark, f"{layer}.{table}")
        self.spark.sql(f"CREATE TABLE {layer}.{table} USING parquet LOCATION '{path}'")

    def view(self, layer: str, name: str, query: str) -> None:
        """Create or replace ``layer.name`` as a view over ``query``."""
        self.database(layer)
        if _exists(self.spark, f"{layer}.{name}") and not _is_view(self.spark, f"{layer}.{name}"):
            drop(self.spark, f"{layer}.{name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(f"{layer}.{table}")

    def holds(self, name: str) -> bool:
        """Whether ``layer.table`` is stored and belongs to this warehouse rather than another one of the session."""
        if not _exists(self.spark, name):
            return False
        if _is_view(self.spark, name):
            return self.holds(f"raw.{name.partition('.')[2]}")
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        plain = lambda path: re.sub("^file:/*", "/", path)
        return found is not None and plain(found["data_type"]).startswith(plain(self.root) + "/")

    def write(self, df: DataFrame, layer: str, table: str) -> str:
        path = self.version_path(layer, table)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _counts(spark: SparkSession, pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    rows = [(name, df.count()) for name, df in pairs]
    return spark.createDataFrame(rows, COUNTS)


def _key_failures(df: DataFrame, key: str) -> DataFrame:
    nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n"))
    dups = quality.repeated_keys(df, key).agg(F.count(F.lit(1)).alias("n"))
    return nulls.unionByName(dups).agg(F.sum("n").alias("n"))


def ingest(wh: Warehouse, runs: DataFrame, stations: DataFrame, day=None) -> DataFrame:
    """Landing tables to bronze: stations and the newest run file of each day."""
    bronze_io.ingest_stations(stations, wh.stations)
    return bronze_io.ingest_runs_bronze(landing.read_runs(runs), wh.bronze, wh.quarantine, day)


def refresh_raw(wh: Warehouse, country: str = model.DEFAULT_COUNTRY) -> DataFrame:
    """Rebuild the raw star schema from bronze, checking keys before replacing.

    With no bronze input the old tables stay.  A NULL or repeated key in any
    new table raises ``QualityCheckFailed`` and leaves the old tables.
    """
    spark = wh.spark
    bronze = bronze_io.read_bronze(spark, wh.bronze)
    if bronze.limit(1).count() == 0:
        log.info("raw: no bronze input, tables unchanged")
        return _counts(spark, [(t, wh.table("raw", t)) for t in RAW_TABLES if _exists(spark, f"raw.{t}")])
    valid = stops.valid_stops(bronze)
    # Stops of a run are stored side by side: alike in keys and times, they compress well, and counts by run stay small.
    deduped = stops.dedupe_stops(valid.repartition("trainNumber", "departureDate"))
    built = {
        "dim_stations": (_typed(model.dim_stations(bronze_io.read_stations_bronze(spark, wh.stations), country), schemas.DIM_STATIONS), "station_code"),
        "dim_trains": (_typed(model.dim_trains(valid), schemas.DIM_TRAINS), "train_key"),
        "dim_date": (_typed(model.dim_date(valid), schemas.DIM_DATE), "date_day"),
        "fact_train_stops": (_typed(model.raw_fact_stops(deduped), schemas.RAW_FACT), "stop_id"),
    }
    paths = {t: wh.write(df, "raw", t) for t, (df, _) in built.items()}
    failures = []
    for t, (_, key) in built.items():
        stored = spark.read.parquet(paths[t])
        n = _key_failures(stored, key).first()["n"] or 0
        if n:
            failures.append(f"raw.{t}.{key}: {n}")
    if failures:
        raise quality.QualityCheckFailed("raw keys failed, old tables kept: " + ", ".join(failures))
    for t in RAW_TABLES:
        wh.register("raw", t, paths[t])
    counts = _counts(spark, [(t, wh.table("raw", t)) for t in RAW_TABLES])
    for row in counts.collect():
        log.info("raw.%s: %d rows", row.table_name, row.row_count)
    return counts


def publish_silver(wh: Warehouse, threshold: int = model.DEFAULT_THRESHOLD) -> DataFrame:
    """Silver fact with is_late at an explicit path, and the three dimension views."""
    fact = model.fact_stops(wh.table("raw", "fact_train_stops"), threshold)
    wh.register("silver", "fact_train_stops", wh.write(fact, "silver", "fact_train_stops"))
    for t in ("dim_stations", "dim_trains", "dim_date"):
        wh.view("silver", t, f"SELECT * FROM raw.{t}")
    return wh.table("silver", "fact_train_stops")


def publish_gold(wh: Warehouse, min_stops: int = punctuality.DEFAULT_MIN_STOPS) -> DataFrame:
    """Both gold tables from silver, each fully replaced at an explicit path."""
    fact = wh.table("silver", "fact_train_stops")
    gold = {
        "gold_station_punctuality": punctuality.station_punctuality(fact, wh.table("silver", "dim_stations"), min_stops),
        "gold_daily_punctuality": punctuality.daily_punctuality(fact),
    }
    for t, df in gold.items():
        wh.register("gold", t, wh.write(df, "gold", t))
    return _counts(wh.spark, [(t, wh.table("gold", t)) for t in gold])


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables with declared checks that this warehouse holds."""
    return {name: wh.spark.table(name) for name, _ in quality.TABLE_KEYS if wh.holds(name)}


def run_checks(wh: Warehouse, fail: bool = True) -> DataFrame:
    """The declared checks of the tables that are stored, 27 on a whole warehouse; stored and returned.

    The report is written first, so it can be inspected when the job then
    fails on a check.
    """
    report = quality.quality_report(stored_tables(wh))
    path = wh.version_path("checks", "quality_report")
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    stored = wh.spark.read.schema(REPORT).parquet(path)
    if fail:
        quality.enforce(stored)
    return stored


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")


def drop(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or view of that name, whichever it is (data stays)."""
    if not _exists(spark, name):
        return
    kind = "VIEW" if _is_view(spark, name) else "TABLE"
    spark.sql(f"DROP {kind} {name}")


def _exists(spark: SparkSession, name: str) -> bool:
    try:
        spark.table(name).schema
        return True
    except AnalysisException:
        return False


def build_warehouse(
    wh: Warehouse,
    runs: DataFrame | None,
    stations: DataFrame | None,
    only: str | None = None,
    fail: bool = True,
) -> DataFrame:
    """Run the whole batch, or one layer from the stored layer before it.

    Order: stations and runs to bronze, raw star schema, silver, gold, then
    the checks; any failure stops the job.  Returns the check report of the
    tables that the warehouse then holds (empty when it has only bronze).
    """
    if only is not None and only not in LAYERS:
        raise ValueError(f"only must be one of {LAYERS}")
    steps = LAYERS if only is None else (only,)
    if "bronze" in steps:
        ingest(wh, runs, stations)
    if "raw" in steps:
        refresh_raw(wh)
    if "silver" in steps:
        publish_silver(wh)
    if "gold" in steps:
        publish_gold(wh)
    if stored_tables(wh):
        return run_checks(wh, fail=fail)
    return wh.spark.createDataFrame([], REPORT)


def layer_counts(wh: Warehouse, listing: DataFrame) -> DataFrame:
    """Rows per warehouse layer plus the number of landed run files.

    A table that this warehouse lacks, or that cannot be read, counts as NULL, not an error.
    """
    spark = wh.spark
    rows = [("staging_files", landing.run_files(listing).count())]
    for name in (
        "raw.fact_train_stops",
        "raw.dim_trains",
        "silver.fact_train_stops",
        "gold.gold_station_punctuality",
        "gold.gold_daily_punctuality",
    ):
        try:
            rows.append((name, spark.table(name).count() if wh.holds(name) else None))
        except Exception as err:  # a missing or unreadable table is reported as NULL
            log.info("layer %s unreadable: %s", name, err)
            rows.append((name, None))
    return spark.createDataFrame(
        rows, StructType([StructField("layer_name", StringType()), StructField("row_count", LongType())])
    )


def preview_layer(layer_df: DataFrame, layer: str, n: int = 8, columns: list[str] | None = None) -> DataFrame:
    """First n rows of chosen columns; bronze shows its newest day only.

    The newest day is found first, so on stored bronze the filter prunes to
    one partition.
    """
    df = layer_df
    if layer == "bronze":
        newest = df.agg(F.max("departureDate")).first()[0]
        if newest is None:
            return df.limit(0)
        df = df.where(F.col("departureDate") == F.lit(newest))
        key = ["trainNumber", "stationShortCode", "type", "stop_seq"]
    else:
        key = ["stop_id"]
    if columns:
        df = df.select(*dict.fromkeys([*key, *columns]))
    return df.orderBy(*[F.asc_nulls_last(k) for k in key]).limit(n)



# Reference SQL (DuckDB).

# Stored row counts of the raw star schema.
REFRESH_RAW_WAREHOUSE_SQL = f"""
SELECT 'dim_stations' AS table_name, count(*) AS row_count FROM ({model.DIM_STATIONS_SQL})
UNION ALL SELECT 'dim_trains', count(*) FROM ({model.DIM_TRAINS_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM ({model.DIM_DATE_SQL})
UNION ALL SELECT 'fact_train_stops', count(*) FROM ({model.RAW_FACT_STOPS_SQL})
"""

# The published silver fact.
PUBLISH_SILVER_SQL = model.FACT_STOPS_SQL

# Stored row counts of both gold tables.
PUBLISH_GOLD_SQL = f"""
SELECT 'gold_station_punctuality' AS table_name, count(*) AS row_count FROM ({punctuality.STATION_PUNCTUALITY_SQL})
UNION ALL SELECT 'gold_daily_punctuality', count(*) FROM ({punctuality.DAILY_PUNCTUALITY_SQL})
"""

_STORED_SQL = {
    "raw.fact_train_stops": model.RAW_FACT_STOPS_SQL,
    "raw.dim_trains": model.DIM_TRAINS_SQL,
    "raw.dim_stations": model.DIM_STATIONS_SQL,
    "raw.dim_date": model.DIM_DATE_SQL,
    "silver.fact_train_stops": model.FACT_STOPS_SQL,
    "silver.dim_trains": model.DIM_TRAINS_SQL,
    "silver.dim_stations": model.DIM_STATIONS_SQL,
    "silver.dim_date": model.DIM_DATE_SQL,
    "gold.gold_station_punctuality": punctuality.STATION_PUNCTUALITY_SQL,
    "gold.gold_daily_punctuality": punctuality.DAILY_PUNCTUALITY_SQL,
}


def _check_sql(table: str, column: str, check: str) -> str:
    src = _STORED_SQL[table]
    head = f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
    if check == "not_null":
        return head + f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM ({src})"
    if check == "unique":
        return head + (
            f"(SELECT count(*) FROM (SELECT {column} FROM ({src}) WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
        )
    if check == "accepted_values":
        return head + (
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ('ARRIVAL', 'DEPARTURE')) "
            f"AS failures FROM ({src})"
        )
    return head + (
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT train_key FROM ({_STORED_SQL['silver.dim_trains']}) WHERE train_key IS NOT NULL)) "
        f"AS failures FROM ({src})"
    )


# The 27 declared checks over freshly built tables.
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_check_sql(t, c, "not_null") for t, c in quality.TABLE_KEYS + quality.EXTRA_NOT_NULL]
    + [_check_sql(t, c, "unique") for t, c in quality.TABLE_KEYS]
    + [_check_sql(t, c, "accepted_values") for t, c in quality.ACCEPTED_VALUES]
    + [_check_sql("silver.fact_train_stops", "train_key", "relationships")]
)

# The whole batch returns the check report of the tables it built.
BUILD_WAREHOUSE_SQL = QUALITY_REPORT_SQL

# Rows per layer and landed run files.
LAYER_COUNTS_SQL = f"""
SELECT 'staging_files' AS layer_name, count(*) AS row_count FROM landed_files
WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'trains_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([.]v2)?[.]json')
  AND try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^trains_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1),
                   '%Y-%m-%d') IS NOT NULL
UNION ALL SELECT 'raw.fact_train_stops', count(*) FROM ({model.RAW_FACT_STOPS_SQL})
UNION ALL SELECT 'raw.dim_trains', count(*) FROM ({model.DIM_TRAINS_SQL})
UNION ALL SELECT 'silver.fact_train_stops', count(*) FROM ({model.FACT_STOPS_SQL})
UNION ALL SELECT 'gold.gold_station_punctuality', count(*) FROM ({punctuality.STATION_PUNCTUALITY_SQL})
UNION ALL SELECT 'gold.gold_daily_punctuality', count(*) FROM ({punctuality.DAILY_PUNCTUALITY_SQL})
"""
