"""Data checks: the declared key checks on the warehouse tables and landing audits.

Each check returns the offending rows (or counts), never a bare boolean,
so a failure can be inspected.  ``quality_report`` runs all 27 declared
checks over the stored tables in one aggregate per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import count_where, iso_instant, lenient_day, run_file_day, stop_id, train_key
from railspark.operators.model import DIM_STATIONS_SQL, DIM_TRAINS_SQL, FACT_STOPS_SQL
from railspark.operators.punctuality import DAILY_PUNCTUALITY_SQL
from railspark.operators.stops import VALID_STOPS_SQL
from railspark.plans.sizing import lookup

STOP_TYPES = ["ARRIVAL", "DEPARTURE"]

DOUBT_SLOTS = 1 << 16


class QualityCheckFailed(RuntimeError):
    """Raised when any declared data check finds failures."""


def check_not_null(fact: DataFrame) -> DataFrame:
    """One row per (fact row, key column) where the column is NULL."""
    checked = ["stop_id", "stop_type", "train_key", "station_code"]
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]), lambda x: x.isNotNull()
    )
    return fact.select(F.explode(failed).alias("failed_column"), "train_key", "station_code", "stop_type", "stop_id")


def check_unique(valid: DataFrame) -> DataFrame:
    """Stop ids occurring more than once among valid stops before deduplication."""
    sid = stop_id(
        train_key(F.col("trainNumber"), F.col("departureDate")), F.col("stationShortCode"), F.col("type")
    )
    return (
        valid.select(sid.alias("stop_id"))
        .where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys that several rows of a stored table share, and how many rows.

    A run whose stop ids have as many different hashes as there are rows repeats none, so one short row per run settles
    nearly all of them (the run is the first two parts of the id; other keys stand for themselves). Only the keys of
    runs left in doubt are shuffled. These runs are told apart by ``DOUBT_SLOTS`` numbers, however many they are.
    """
    run = F.substring_index(F.col(key).cast("string"), "_", 2)
    keys = df.where(F.col(key).isNotNull()).select(key, run.alias("_run"))
    slot = F.pmod(F.hash("_run"), F.lit(DOUBT_SLOTS)).alias("_slot")
    per_run = keys.groupBy("_run").agg(F.count(F.lit(1)).alias("_rows"), F.collect_set(F.hash(key)).alias("_hashes"))
    doubtful = per_run.where(F.col("_rows") > F.size("_hashes")).select(slot).distinct()
    found = keys.select(key, slot).join(F.broadcast(doubtful), "_slot", "left_semi")
    return found.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def check_accepted_values(fact: DataFrame, values=STOP_TYPES) -> DataFrame:
    """Rows whose stop type is not NULL and not one of ``values`` (exact)."""
    return fact.where(F.col("stop_type").isNotNull() & ~F.col("stop_type").isin(list(values))).select(
        "stop_id", "train_key", "station_code", "stop_type"
    )


def check_relationships(fact: DataFrame, trains: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL run key is missing from the train dimension."""
    keys = trains.select("train_key").distinct()
    return (
        fact.where(F.col("train_key").isNotNull())
        .join(keys, "train_key", "left_anti")
        .select("stop_id", "train_key", "station_code")
    )


def station_coverage(fact: DataFrame, dim: DataFrame, stations: DataFrame) -> DataFrame:
    """Fact station codes missing from the station dimension: foreign or unknown."""
    used = (
        fact.where(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    missing = used.join(lookup(dim.select("station_code")), "station_code", "left_anti")
    listed = lookup(stations.select(F.col("stationShortCode").alias("station_code")).distinct())
    listed = listed.withColumn("_listed", F.lit(True))
    return missing.join(listed, "station_code", "left").select(
        "station_code",
        "stops",
        F.when(F.col("_listed"), "foreign").otherwise("unknown").alias("kind"),
    )


def _bad_time(text: Column) -> Column:
    return text.isNotNull() & iso_instant(text).isNull()


def validate_run_files(runs: DataFrame) -> DataFrame:
    """Per landed run file: records, exact repeats, day problems, empty runs, bad times.

    Exact repeats are counted by grouping on every column, which combines
    map-side; all other figures are one aggregate per file.
    """
    cols = runs.columns
    distinct_per_file = (
        runs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).groupBy("landed_file").agg(
            F.count(F.lit(1)).alias("_distinct")
        )
    )
    day = run_file_day(F.col("landed_file"))
    dep = lenient_day(F.col("departureDate"))
    bad_times = F.aggregate(
        F.coalesce(F.col("timeTableRows"), F.array()),
        F.lit(0),
        lambda acc, s: acc + F.when(_bad_time(s["scheduledTime"]) | _bad_time(s["actualTime"]), 1).otherwise(0),
    )
    per_file = runs.groupBy("landed_file").agg(
        F.first(day).alias("file_day"),
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("departureDate").isNull()).alias("null_dates"),
        count_where(F.col("departureDate").isNotNull() & ~F.coalesce(dep == day, F.lit(False))).alias("stray_dates"),
        count_where(F.size("timeTableRows") == 0).alias("empty_runs"),
        F.sum(bad_times).cast("long").alias("bad_times"),
    )
    return per_file.join(distinct_per_file, "landed_file").select(
        "landed_file",
        "file_day",
        "records",
        (F.col("records") - F.col("_distinct")).alias("repeated"),
        "null_dates",
        "stray_dates",
        "empty_runs",
        "bad_times",
    )


def late_landings(runs: DataFrame) -> DataFrame:
    """Run records landed in a file of a later day than their service day."""
    day = run_file_day(F.col("landed_file"))
    dep = lenient_day(F.col("departureDate"))
    return runs.where(dep < day).select(
        "landed_file",
        "landed_at",
        "trainNumber",
        dep.alias("departureDate"),
        "version",
        F.datediff(day, dep).cast("int").alias("days_late"),
    )


def range_volume_checks(
    daily: DataFrame, fact: DataFrame, min_ratio: float = 0.5, lo: int = -60, hi: int = 720
) -> DataFrame:
    """Days with unusually few runs, and delays outside a plausible range per day.

    The median over days is a window over the daily table, one row per
    service day.
    """
    d = F.col("difference_minutes")
    out = (
        fact.where(d.isNotNull() & ~d.between(lo, hi))
        .groupBy("departure_date")
        .agg(F.count(F.lit(1)).alias("out_of_range"))
    )
    all_days = Window.partitionBy()
    median = F.percentile(F.col("total_trains"), 0.5).over(all_days)
    return (
        daily.select("departure_date", "total_trains", "total_stops", median.alias("_median"))
        .join(out, "departure_date", "left")
        .select(
            "departure_date",
            "total_trains",
            "total_stops",
            (F.col("total_trains") < F.lit(min_ratio) * F.col("_median")).alias("low_volume"),
            F.coalesce("out_of_range", F.lit(0)).cast("long").alias("out_of_range"),
        )
    )


# ---------------------------------------------------------------- the 27 declared checks

# (table, key columns) of the ten stored tables; each key is checked not NULL and unique.
TABLE_KEYS = [
    ("raw.fact_train_stops", "stop_id"),
    ("raw.dim_trains", "train_key"),
    ("raw.dim_stations", "station_code"),
    ("raw.dim_date", "date_day"),
    ("silver.fact_train_stops", "stop_id"),
    ("silver.dim_trains", "train_key"),
    ("silver.dim_stations", "station_code"),
    ("silver.dim_date", "date_day"),
    ("gold.gold_station_punctuality", "station_code"),
    ("gold.gold_daily_punctuality", "departure_date"),
]

# Extra not-NULL checks beyond the keys.
EXTRA_NOT_NULL = [
    ("raw.fact_train_stops", "stop_type"),
    ("silver.fact_train_stops", "stop_type"),
    ("silver.fact_train_stops", "train_key"),
    ("silver.fact_train_stops", "station_code"),
]

ACCEPTED_VALUES = [
    ("raw.fact_train_stops", "stop_type"),
    ("silver.fact_train_stops", "stop_type"),
]


def _row(table: str, column: str, check: str, failures: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 27 declared checks over the stored tables: one row per check.

    Per table, the not-NULL and accepted-values counts are one aggregate;
    uniqueness counts keys seen twice after a grouped count; the one
    relationship is an anti-join count.
    """
    parts = []
    for table, df in tables.items():
        cols = []
        for t, c in TABLE_KEYS + EXTRA_NOT_NULL:
            if t == table:
                cols.append(_row(table, c, "not_null", count_where(F.col(c).isNull())))
        for t, c in ACCEPTED_VALUES:
            if t == table:
                bad = F.col(c).isNotNull() & ~F.col(c).isin(STOP_TYPES)
                cols.append(_row(table, c, "accepted_values", count_where(bad)))
        if cols:
            parts.append(df.agg(F.array(*cols).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
        for t, key in TABLE_KEYS:
            if t == table:
                dup = repeated_keys(df, key).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(
                    dup.select(
                        F.lit(table).alias("table_name"),
                        F.lit(key).alias("column_name"),
                        F.lit("unique").alias("check_name"),
                        F.col("failures").cast("long"),
                    )
                )
    orphans = check_relationships(tables["silver.fact_train_stops"], tables["silver.dim_trains"]).agg(
        F.count(F.lit(1)).alias("failures")
    )
    parts.append(
        orphans.select(
            F.lit("silver.fact_train_stops").alias("table_name"),
            F.lit("train_key").alias("column_name"),
            F.lit("relationships").alias("check_name"),
            F.col("failures").cast("long"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def enforce(report: DataFrame) -> list:
    """Collect the (27-row) report and raise when any check failed."""
    rows = report.collect()
    failed = [r for r in rows if r["failures"] > 0]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}={r['failures']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data checks failed: {detail}")
    return rows


# Reference SQL (DuckDB).

# Fact rows with a NULL key column, one row per failing column.
CHECK_NOT_NULL_SQL = f"""
SELECT failed_column, train_key, station_code, stop_type, stop_id FROM (
    SELECT 'stop_id' AS failed_column, * FROM ({FACT_STOPS_SQL}) WHERE stop_id IS NULL
    UNION ALL SELECT 'stop_type', * FROM ({FACT_STOPS_SQL}) WHERE stop_type IS NULL
    UNION ALL SELECT 'train_key', * FROM ({FACT_STOPS_SQL}) WHERE train_key IS NULL
    UNION ALL SELECT 'station_code', * FROM ({FACT_STOPS_SQL}) WHERE station_code IS NULL
)
"""

# Stop ids repeated among valid stops.
CHECK_UNIQUE_SQL = f"""
SELECT stop_id, count(*) AS occurrences FROM (
    SELECT CAST(trainNumber AS VARCHAR) || '_' || strftime(departureDate, '%Y-%m-%d') || '_'
           || stationShortCode || '_' || type AS stop_id
    FROM ({VALID_STOPS_SQL})
) WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1
"""

# Stops with a stop type outside ARRIVAL and DEPARTURE.
CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT stop_id, train_key, station_code, stop_type FROM ({FACT_STOPS_SQL})
WHERE stop_type IS NOT NULL AND stop_type NOT IN ('ARRIVAL', 'DEPARTURE')
"""

# Fact rows whose run key is missing from the train dimension.
CHECK_RELATIONSHIPS_SQL = f"""
SELECT stop_id, train_key, station_code FROM ({FACT_STOPS_SQL}) f
WHERE train_key IS NOT NULL AND train_key NOT IN (SELECT train_key FROM ({DIM_TRAINS_SQL}))
"""

# Fact station codes missing from the Finnish station dimension.
STATION_COVERAGE_SQL = f"""
SELECT f.station_code, count(*) AS stops,
       CASE WHEN f.station_code IN (SELECT stationShortCode FROM stations) THEN 'foreign' ELSE 'unknown' END AS kind
FROM ({FACT_STOPS_SQL}) f
WHERE f.station_code IS NOT NULL AND f.station_code NOT IN (SELECT station_code FROM ({DIM_STATIONS_SQL}))
GROUP BY f.station_code
"""

_FILE_DAY = (
    "CASE WHEN regexp_full_match(regexp_extract(landed_file, '([^/]*)$', 1), "
    "'trains_[0-9]{4}-[0-9]{2}-[0-9]{2}([.]v2)?[.]json') "
    "THEN try_strptime(regexp_extract(landed_file, 'trains_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE END"
)
_BAD = (
    "({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:"
    "[0-9]{{2}}([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') AND try_cast({c} AS TIMESTAMPTZ) IS NOT NULL, false))"
)

# Audit of every landed run file.
VALIDATE_RUN_FILES_SQL = f"""
WITH d AS (SELECT landed_file, count(*) AS n FROM (SELECT DISTINCT * FROM train_runs) GROUP BY landed_file)
SELECT r.landed_file, {_FILE_DAY.replace("landed_file", "r.landed_file")} AS file_day,
       count(*) AS records, count(*) - any_value(d.n) AS repeated,
       count(*) FILTER (WHERE departureDate IS NULL) AS null_dates,
       count(*) FILTER (WHERE departureDate IS NOT NULL AND
                        coalesce(try_strptime(departureDate, '%Y-%m-%d')::DATE
                                 <> {_FILE_DAY.replace("landed_file", "r.landed_file")}, true)) AS stray_dates,
       count(*) FILTER (WHERE len(timeTableRows) = 0) AS empty_runs,
       CAST(coalesce(sum(len(list_filter(timeTableRows, lambda s: {_BAD.format(c="s.scheduledTime")} OR
                                                          {_BAD.format(c="s.actualTime")}))), 0) AS BIGINT) AS bad_times
FROM train_runs r JOIN d USING (landed_file)
GROUP BY r.landed_file
"""

# Run records landed in a later day's file.
LATE_LANDINGS_SQL = f"""
SELECT landed_file, landed_at, trainNumber, try_strptime(departureDate, '%Y-%m-%d')::DATE AS departureDate, version,
       CAST(datediff('day', try_strptime(departureDate, '%Y-%m-%d')::DATE, {_FILE_DAY}) AS INTEGER) AS days_late
FROM train_runs
WHERE try_strptime(departureDate, '%Y-%m-%d')::DATE < {_FILE_DAY}
"""

# Low-volume days and delays outside -60..720 per day.
RANGE_VOLUME_CHECKS_SQL = f"""
WITH d AS ({DAILY_PUNCTUALITY_SQL}),
o AS (
    SELECT departure_date, count(*) AS n FROM ({FACT_STOPS_SQL})
    WHERE difference_minutes IS NOT NULL AND NOT difference_minutes BETWEEN -60 AND 720 GROUP BY ALL
)
SELECT d.departure_date, d.total_trains, d.total_stops,
       d.total_trains < 0.5 * (SELECT quantile_cont(total_trains, 0.5) FROM d) AS low_volume,
       coalesce(o.n, 0) AS out_of_range
FROM d LEFT JOIN o USING (departure_date)
"""
