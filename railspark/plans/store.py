"""A stored warehouse: numbered versions that any session can open, brought up to date day by day.

A version is a list of files. For each table, and for tables kept by service day for each day, it names the folder
that holds the rows; it also remembers which landed files the rows came from. Publishing a version writes that list as
a single file, so readers see all tables of one version or all of another, and a run that fails publishes nothing. The
next version names the folders of untouched days again, so those days' files stay as they are.

    <root>/versions/version=3/...     the list of version 3
    <root>/tables/<table>/<id>/...    rows; by service day where the table is kept by day
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType, TimestampType

from railspark import schemas
from railspark.functions import count_where, run_file_day
from railspark.operators import model, punctuality, quality, stops
from railspark.session import ensure_utc
from railspark.sources import landing

log = logging.getLogger(__name__)

LANDED = StructType([StructField("landed_file", StringType()), StructField("landed_at", TimestampType())])
SILVER_FACT = StructType([*schemas.RAW_FACT.fields, StructField("is_late", BooleanType())])

# Tables kept by service day: their schema, the column of the day, and the key that no two rows may share.
DAY_TABLES = {
    "bronze.trains": (schemas.BRONZE, "departureDate", None),
    "raw.fact_train_stops": (schemas.RAW_FACT, "departure_date", "stop_id"),
    "raw.dim_trains": (schemas.DIM_TRAINS, "departure_date", "train_key"),
    "silver.fact_train_stops": (SILVER_FACT, "departure_date", None),
}
# Silver tables that are the raw ones under another name.
SHARED_TABLES = {f"silver.{t}": f"raw.{t}" for t in ("dim_stations", "dim_trains", "dim_date")}
GOLD_TABLES = ("gold.gold_station_punctuality", "gold.gold_daily_punctuality")
WAREHOUSE_TABLES = [name for name, _ in quality.TABLE_KEYS]

PART = StructType(
    [
        StructField("as_of", TimestampType()),
        StructField("table_name", StringType()),
        StructField("day", DateType()),
        StructField("path", StringType()),
    ]
)


@dataclass(frozen=True)
class Version:
    """One published version: its number, the instant it stands for, and where each table's parts lie."""

    spark: SparkSession
    number: int
    as_of: dt.datetime
    parts: tuple[tuple[str, dt.date | None, str], ...]

    def table(self, name: str) -> DataFrame:
        """A table of this version, such as ``silver.fact_train_stops``."""
        name = SHARED_TABLES.get(name, name)
        paths = [path for table, _, path in self.parts if table == name]
        if name in DAY_TABLES:
            schema = DAY_TABLES[name][0]
            return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if not paths:
            raise KeyError(f"version {self.number} has no table {name}")
        return self.spark.read.parquet(*paths)


@dataclass
class Store:
    """The versions under ``root``. Opening one needs nothing but a session and that location."""

    spark: SparkSession
    root: str
    _made: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def versions(self) -> list[Version]:
        """All published versions, oldest first."""
        schema = StructType([*PART.fields, StructField("version", IntegerType())])
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/versions").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return []
            raise
        found: dict[int, list] = {}
        for row in rows:
            found.setdefault(row["version"], []).append(row)
        return [
            Version(self.spark, n, parts[0]["as_of"], tuple((p["table_name"], p["day"], p["path"]) for p in parts))
            for n, parts in sorted(found.items())
        ]

    def latest(self) -> Version | None:
        """The current version; None before the first one."""
        return max(self.versions(), key=lambda v: v.number, default=None)

    def _write(self, df: DataFrame, table: str) -> list[tuple[str, dt.date | None, str]]:
        """Store new rows of a table in a new folder, by day where the table is kept by day; the parts written."""
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        if table not in DAY_TABLES:
            df.write.option("compression", "zstd").parquet(path)
            return [(table, None, path)]
        schema, day, _ = DAY_TABLES[table]
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], F.col(day).alias("day"))
        typed.write.partitionBy("day").option("compression", "zstd").parquet(path)
        written = self.spark.read.schema(StructType([StructField("day", DateType())])).parquet(path).distinct().collect()
        return [(table, row["day"], f"{path}/day={row['day']}") for row in written]

    def _publish(self, number: int, as_of: dt.datetime, parts: list[tuple[str, dt.date | None, str]]) -> Version:
        """Make a version current by writing its list as one file; a number that is taken fails."""
        path = f"{self.root}/versions/version={number}"
        rows = self.spark.createDataFrame([(as_of, *part) for part in parts], PART)
        rows.coalesce(1).write.mode("errorifexists").parquet(path)
        self._made.add(path)
        log.info("published version %d", number)
        return Version(self.spark, number, as_of, tuple(parts))

    def _gold(self, version: Version) -> list[tuple[str, dt.date | None, str]]:
        fact = version.table("silver.fact_train_stops")
        station = punctuality.station_punctuality(fact, version.table("silver.dim_stations"))
        return self._write(station, GOLD_TABLES[0]) + self._write(punctuality.daily_punctuality(fact), GOLD_TABLES[1])

    def rebuild_gold(self) -> Version:
        """Publish a version with new gold tables, computed from the current version's silver tables alone."""
        now = self.latest()
        if now is None:
            raise ValueError(f"no version is stored under {self.root}")
        rest = [part for part in now.parts if part[0] not in GOLD_TABLES]
        return self._publish(now.number + 1, now.as_of, rest + self._gold(now))

    def update(self, runs: DataFrame, stations: DataFrame, as_of: dt.datetime | None = None) -> tuple[Version | None, list[dt.date]]:
        """Take in the landed files that the current version has not seen; the version then current, and the days rewritten.

        A day is rewritten when a new file carries it in its name, from the newest file of each landing folder.
        ``as_of`` leaves out files landed later and stands as the version's instant; without it that is the latest
        landing. Without new files, and with the same instant, nothing is written. A NULL or repeated key in a
        rewritten day raises ``QualityCheckFailed`` before anything is published.
        """
        if as_of is not None:
            as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
            runs = runs.where(F.col("landed_at") <= F.lit(as_of))
        now = self.latest()
        files = runs.groupBy("landed_file").agg(F.max("landed_at").alias("landed_at"))
        files = files.withColumn("day", run_file_day(F.col("landed_file"))).where("day is not null")
        new = files.join(now.table("landing.files"), ["landed_file", "landed_at"], "left_anti") if now else files
        days = sorted(row["day"] for row in new.select("day").distinct().collect())
        if not days and (now is None or as_of is None or now.as_of.astimezone(dt.timezone.utc) == as_of):
            return now, []
        kept = [p for p in now.parts if p[0] in DAY_TABLES and p[1] not in days] if now else []
        parts = kept + self._day_parts(runs, files, days) if days else kept
        parts += self._write(files.select("landed_file", "landed_at"), "landing.files")
        parts += self._write(stations, "bronze.stations") + self._write(model.dim_stations(stations), "raw.dim_stations")
        number = now.number + 1 if now else 1
        as_of = as_of or files.agg(F.max("landed_at")).first()[0]
        draft = Version(self.spark, number, as_of, tuple(parts))
        dates = draft.table("raw.dim_trains").select(F.col("departure_date").alias("date_day")).distinct()
        parts += self._write(model.calendar(dates), "raw.dim_date")
        parts += self._gold(draft)
        _check_keys(draft, {"raw.dim_stations": "station_code"})
        return self._publish(number, as_of, parts), days

    def _day_parts(self, runs: DataFrame, files: DataFrame, days: list[dt.date]) -> list[tuple[str, dt.date | None, str]]:
        """Bronze rows, run dimension and both facts of the given days, each computed from the stored table before it."""
        names = [row["landed_file"] for row in files.where(F.col("day").isin(days)).select("landed_file").collect()]
        of_days = landing.read_runs(runs.where(F.col("landed_file").isin(names)))
        parts = self._write(stops.bronze_stops(of_days), "bronze.trains")
        draft = lambda: Version(self.spark, 0, dt.datetime.now(dt.timezone.utc), tuple(parts))
        valid = stops.valid_stops(draft().table("bronze.trains"))
        parts += self._write(model.dim_trains(valid), "raw.dim_trains")
        parts += self._write(model.raw_fact_stops(stops.dedupe_stops(valid)), "raw.fact_train_stops")
        _check_keys(draft(), {name: key for name, (_, _, key) in DAY_TABLES.items() if key})
        return parts + self._write(model.fact_stops(draft().table("raw.fact_train_stops")), "silver.fact_train_stops")

    def keep_newest(self, keep: int) -> list[str]:
        """Retire all versions but the newest ``keep``; the folders that this session did not make and so left in place.

        A version's list goes first, so that nobody opens a version whose rows are being deleted. Folders that a kept
        version names stay.
        """
        if keep < 1:
            raise ValueError("the current version is always kept")
        versions = self.versions()
        kept = {path for v in versions[-keep:] for _, _, path in v.parts}
        left = []
        for old in versions[:-keep]:
            for path in [f"{self.root}/versions/version={old.number}", *(p for _, _, p in old.parts if p not in kept)]:
                if path in self._made or path.rpartition("/day=")[0] in self._made:
                    self._delete(path)
                else:
                    left.append(path)
        return sorted(set(left))

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def _check_keys(version: Version, keys: dict[str, str]) -> None:
    failures = []
    for name, key in keys.items():
        table = version.table(name)
        counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = counts.agg(count_where(F.col(key).isNull() | (F.col("n") > 1))).first()[0]
        if bad:
            failures.append(f"{name}.{key}: {bad}")
    if failures:
        raise quality.QualityCheckFailed("keys failed, the current version stays: " + ", ".join(failures))


def day_summary(version: Version, days: list[dt.date]) -> DataFrame:
    """Per service day of the silver fact: stops, late stops, and whether the day is one of ``days``."""
    fact = version.table("silver.fact_train_stops")
    counts = fact.groupBy("departure_date").agg(F.count(F.lit(1)).alias("stops"), count_where(F.col("is_late")).alias("late"))
    return counts.withColumn("touched", F.col("departure_date").isin(days) if days else F.lit(False))


def version_counts(store: Store) -> DataFrame:
    """Rows of every warehouse table in every stored version: version, as_of, table_name, row_count and is_current."""
    versions = store.versions()
    rows = [(v.number, v.as_of, name, v.table(name).count(), v is versions[-1]) for v in versions for name in WAREHOUSE_TABLES]
    return store.spark.createDataFrame(rows, "version int, as_of timestamp, table_name string, row_count long, is_current boolean")


# Reference SQL (DuckDB).

# Stops and late stops per service day, with the days whose file landed after 15 March.
UPDATE_WAREHOUSE_DAYS_SQL = f"""
SELECT departure_date, count(*) AS stops, count(*) FILTER (WHERE is_late) AS late,
  departure_date IN (SELECT CAST(regexp_extract(landed_file, 'trains_([0-9-]+)', 1) AS DATE) FROM train_runs
                     WHERE landed_at > TIMESTAMP '2024-03-15 00:00:00') AS touched
FROM ({model.FACT_STOPS_SQL}) GROUP BY departure_date
"""
