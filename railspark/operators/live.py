"""The live view: current runs, run summaries, running trains, disruptions, positions.

Per-run figures walk the run's own ``timeTableRows`` array with Spark's
higher-order functions, so they need no shuffle and no Python; only the
final lookups of names join small reference tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import count_where, is_observed, iso_instant, local_day, local_hhmm, train_label
from railspark.operators.model import MEASURED_ARRIVALS_SQL
from railspark.operators.punctuality import PUNCTUALITY_MEASURES_SQL
from railspark.operators.reports import STATION_NAMES_SQL
from railspark.plans.sizing import lookup
from railspark.sources.landing import READ_RUNS_SQL

DEFAULT_MIN_DELAY = 10
DEFAULT_SEVERE_DELAY = 30
DEFAULT_ALERT_COUNT = 3

RUN_KEY = ["departureDate", "trainNumber"]

# What the disruption board needs of a stop.
BOARD_FIELDS = ("stationShortCode", "scheduledTime", "actualTime", "differenceInMinutes", "causes")


def current_runs(runs_of_days: DataFrame) -> DataFrame:
    """The latest version of each run: one record per train number and day.

    Highest version, then latest landing.  ``row_number() == 1`` becomes a
    window group limit applied before and after the shuffle, so a train
    republished thousands of times is reduced map-side.
    """
    order = Window.partitionBy("trainNumber", "departureDate").orderBy(
        F.col("version").desc_nulls_last(), F.col("landed_at").desc_nulls_last()
    )
    return (
        runs_of_days.where(F.col("departureDate").isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .where("_rank = 1")
        .drop("_rank")
    )


def with_stop_fields(runs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Run records whose stops hold only these fields, so that later steps read and shuffle no others."""
    return runs.withColumn("timeTableRows", F.arrays_zip(*[F.col(f"timeTableRows.{f}") for f in fields]))


def _last(rows: Column) -> Column:
    return F.try_element_at(rows, F.lit(-1))


def summary_columns() -> list[Column]:
    """label, origin, destination and Helsinki arrival of a nested run."""
    rows = F.col("timeTableRows")
    first, last = F.get(rows, 0), _last(rows)
    return [
        train_label(F.col("trainType"), F.col("trainNumber")).alias("label"),
        F.coalesce(first["stationShortCode"], F.lit("")).alias("origin"),
        F.coalesce(last["stationShortCode"], F.lit("")).alias("destination"),
        F.coalesce(local_hhmm(iso_instant(last["scheduledTime"])), F.lit("")).alias("arrival"),
    ]


def run_summary(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per run: label, origin, destination and scheduled arrival in Helsinki time."""
    return current.select("departureDate", "trainNumber", "trainType", *keep, *summary_columns())


def current_summary(runs_of_days: DataFrame) -> DataFrame:
    """``run_summary`` of the latest version of each run.

    Every record is summed up where it is read, so that choosing the latest one shuffles no stops.
    """
    chosen_by = ("version", "landed_at")
    return current_runs(run_summary(runs_of_days, keep=chosen_by)).drop(*chosen_by)


def _observed(stop: Column) -> Column:
    return is_observed(stop["actualTime"])


def running_condition() -> Column:
    """Some stop observed and the last stop not observed."""
    rows = F.col("timeTableRows")
    return F.coalesce(F.exists(rows, _observed) & ~_observed(_last(rows)), F.lit(False))


def running_trains(current: DataFrame) -> DataFrame:
    """Runs under way, whatever the feed's runningCurrently flag says."""
    rows = F.col("timeTableRows")
    return current.where(running_condition()).select(
        "departureDate",
        "trainNumber",
        train_label(F.col("trainType"), F.col("trainNumber")).alias("label"),
        F.size(F.filter(rows, _observed)).cast("int").alias("observed_stops"),
        F.size(rows).cast("int").alias("stops"),
    )


def worst_delay_column() -> Column:
    """Walk the observed stops in route order keeping the worst delay so far.

    A strictly larger delay (NULL as 0) moves the worst station; its first
    cause replaces the cause codes only when it has one, so the cause may
    come from an earlier, smaller peak.
    """
    rows = F.col("timeTableRows")
    init = F.struct(
        F.lit(0).alias("max_delay"),
        F.lit("").alias("worst_station"),
        F.lit("").alias("cause_category"),
        F.lit("").alias("cause_detail"),
    )

    def step(acc: Column, stop: Column) -> Column:
        delay = F.coalesce(stop["differenceInMinutes"], F.lit(0))
        has_cause = F.coalesce(F.size(stop["causes"]) > 0, F.lit(False))
        cause = F.get(stop["causes"], 0)
        worse = delay > acc["max_delay"]
        return F.when(
            worse,
            F.struct(
                delay.alias("max_delay"),
                stop["stationShortCode"].alias("worst_station"),
                F.when(has_cause, F.coalesce(cause["categoryCode"], F.lit("")))
                .otherwise(acc["cause_category"])
                .alias("cause_category"),
                F.when(has_cause, F.coalesce(cause["detailedCategoryCode"], F.lit("")))
                .otherwise(acc["cause_detail"])
                .alias("cause_detail"),
            ),
        ).otherwise(acc)

    return F.aggregate(F.filter(rows, _observed), init, step)


def worst_delay(current: DataFrame) -> DataFrame:
    """Per run: worst observed delay, where first reached, and its cause codes."""
    return current.select("departureDate", "trainNumber", worst_delay_column().alias("w")).select(
        "departureDate", "trainNumber", "w.max_delay", "w.worst_station", "w.cause_category", "w.cause_detail"
    )


def cause_codes(categories: DataFrame, details: DataFrame) -> DataFrame:
    """Both cause lookups as one (level, code, name) table."""
    return categories.select(
        F.lit("category").alias("level"),
        F.col("categoryCode").alias("code"),
        F.col("categoryName").alias("name"),
    ).unionByName(
        details.select(
            F.lit("detail").alias("level"),
            F.col("detailedCategoryCode").alias("code"),
            F.col("detailedCategoryName").alias("name"),
        )
    )


def name_causes(pairs: DataFrame, codes: DataFrame, category: str = "categoryCode", detail: str = "detailedCategoryCode") -> DataFrame:
    """Add cause_name: detail name if non-empty, else category name, else ''."""
    cats = lookup(codes.where(F.col("level") == "category").select(F.col("code").alias("_c"), F.col("name").alias("_cn")))
    dets = lookup(codes.where(F.col("level") == "detail").select(F.col("code").alias("_d"), F.col("name").alias("_dn")))
    named = pairs.join(cats, pairs[category] == cats["_c"], "left").join(dets, pairs[detail] == dets["_d"], "left")
    detail_name = F.when(F.col("_dn") != F.lit(""), F.col("_dn"))
    found_category = F.when(F.col("_c").isNotNull(), F.coalesce(F.col("_cn"), F.lit("")))
    return named.withColumn(
        "cause_name", F.coalesce(detail_name, found_category, F.lit(""))
    ).drop("_c", "_cn", "_d", "_dn")


def resolve_causes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Name every cause code pair occurring on the stops of current runs."""
    pairs = (
        current.select(F.explode("timeTableRows").alias("s"))
        .select(F.explode("s.causes").alias("c"))
        .select("c.categoryCode", "c.detailedCategoryCode")
        .distinct()
    )
    return name_causes(pairs, codes)


def display_names(codes: DataFrame, names: DataFrame, code: str) -> DataFrame:
    """Replace a code column by its display name: known name, else the code."""
    # Known names come from the station table: one row per station at most,
    # bounded by the size of the network rather than by traffic.
    known = lookup(
        names.where(F.col("station_name").isNotNull()).select(
            F.col("station_code").alias("_code"), F.col("station_name").alias("_name")
        )
    )
    return (
        codes.join(known, codes[code] == known["_code"], "left")
        .withColumn(code, F.coalesce(F.col("_name"), F.col(code)))
        .drop("_code", "_name")
    )


def resolve_station_names(current: DataFrame, names: DataFrame) -> DataFrame:
    """Display name for every station code used by current runs."""
    codes = (
        current.select(F.explode("timeTableRows.stationShortCode").alias("station_code"))
        .where(F.col("station_code").isNotNull())
        .distinct()
        .withColumn("display_name", F.col("station_code"))
    )
    return display_names(codes, names, "display_name")


def disruptions(current: DataFrame, codes: DataFrame, names: DataFrame, min_delay: int = DEFAULT_MIN_DELAY) -> DataFrame:
    """The disruption board: running trains whose worst delay reaches ``min_delay``.

    Running state, worst delay and summary are all computed on the run's own
    record in one projection; only cause and station names are looked up.
    """
    board = (
        current.where(running_condition())
        .select("departureDate", "trainNumber", worst_delay_column().alias("w"), *summary_columns())
        .where(F.col("w.max_delay") >= min_delay)
        .select(
            "departureDate",
            "trainNumber",
            "label",
            F.col("w.max_delay").alias("delay_minutes"),
            F.col("w.cause_category").alias("categoryCode"),
            F.col("w.cause_detail").alias("detailedCategoryCode"),
            F.col("w.worst_station").alias("worst_station"),
            "origin",
            "destination",
        )
    )
    named = name_causes(board, codes).withColumnRenamed("cause_name", "cause")
    named = display_names(display_names(named, names, "origin"), names, "destination")
    return named.select(
        "departureDate",
        "trainNumber",
        "label",
        "delay_minutes",
        "cause",
        "worst_station",
        "origin",
        "destination",
    ).orderBy("departureDate", F.desc("delay_minutes"), "label")


def disruption_status(
    board: DataFrame,
    current: DataFrame,
    severe_delay: int = DEFAULT_SEVERE_DELAY,
    alert_count: int = DEFAULT_ALERT_COUNT,
) -> DataFrame:
    """Per day: severe and mild disruptions and the status ok, warning or alert."""
    days = current.select("departureDate").distinct()
    counts = board.groupBy("departureDate").agg(
        count_where(F.col("delay_minutes") >= severe_delay).alias("severe"),
        count_where(F.col("delay_minutes") < severe_delay).alias("mild"),
    )
    joined = days.join(counts, "departureDate", "left").select(
        "departureDate",
        F.coalesce("severe", F.lit(0)).cast("long").alias("severe"),
        F.coalesce("mild", F.lit(0)).cast("long").alias("mild"),
    )
    return joined.withColumn(
        "status",
        F.when(F.col("severe") + F.col("mild") == 0, "ok")
        .when(F.col("severe") >= alert_count, "alert")
        .otherwise("warning"),
    )


# ---------------------------------------------------------------- positions


def read_positions(positions: DataFrame) -> DataFrame:
    """Positions with both coordinates, unpacked from [longitude, latitude]."""
    coords = F.col("location.coordinates")
    lon, lat = F.try_element_at(coords, F.lit(1)), F.try_element_at(coords, F.lit(2))
    return positions.where(lon.isNotNull() & lat.isNotNull()).select(
        "snapshot_file", "snapshot_time", "trainNumber", "speed", lat.alias("latitude"), lon.alias("longitude")
    )


def speed_band(located: DataFrame) -> DataFrame:
    """slow (NULL or under 60 km/h), medium (under 140) or fast."""
    s = F.col("speed")
    band = F.when(s.isNull() | (s < 60), "slow").when(s < 140, "medium").otherwise("fast")
    return located.select("snapshot_time", "trainNumber", "speed", band.alias("band"))


def live_trains(located: DataFrame, summary: DataFrame, names: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each located position with the run of its Helsinki day.

    An equi-join on (train number, day); both sides grow with the data, so
    it is a shuffle join that adaptive execution may split for a hot train.
    """
    runs = display_names(
        display_names(
            summary.select(
                F.col("trainNumber").alias("_tn"),
                F.to_date("departureDate").alias("_day"),
                "label",
                "origin",
                "destination",
                "arrival",
            ),
            names,
            "origin",
        ),
        names,
        "destination",
    )
    pos = located.withColumn("_pday", local_day(F.col("snapshot_time")))
    joined = pos.join(
        runs, (pos["trainNumber"] == runs["_tn"]) & (pos["_pday"] == runs["_day"]), "left"
    )
    return joined.select(
        *keep,
        "snapshot_time",
        "trainNumber",
        F.coalesce(F.col("label"), F.col("trainNumber").cast("string")).alias("label"),
        "speed",
        F.coalesce(F.col("origin"), F.lit("")).alias("origin"),
        F.coalesce(F.col("destination"), F.lit("")).alias("destination"),
        F.coalesce(F.col("arrival"), F.lit("")).alias("arrival"),
        "latitude",
        "longitude",
    )


def filter_live(live: DataFrame) -> DataFrame:
    """Per snapshot: trains located, trains moving, distinct labels."""
    return live.groupBy("snapshot_time").agg(
        F.count(F.lit(1)).alias("located"),
        count_where(F.col("speed") > 0).alias("moving"),
        F.count_distinct("label").alias("labels"),
    )


def orphan_positions(positions: DataFrame, current: DataFrame) -> DataFrame:
    """Positions whose train has no run on the snapshot's Helsinki day."""
    runs = current.select(F.col("trainNumber").alias("_tn"), F.to_date("departureDate").alias("_day")).distinct()
    pos = positions.withColumn("day", local_day(F.col("snapshot_time")))
    orphans = pos.join(runs, (pos["trainNumber"] == runs["_tn"]) & (pos["day"] == runs["_day"]), "left_anti")
    return orphans.groupBy("trainNumber", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
    )


def train_number_history(current: DataFrame, threshold: int = 3) -> DataFrame:
    """Per train number: runs, cancellations and punctuality at the final stop."""
    last = _last(F.col("timeTableRows"))
    final_delay = F.when(is_observed(last["actualTime"]), last["differenceInMinutes"])
    return (
        current.select("trainNumber", "cancelled", final_delay.alias("_final"))
        .groupBy("trainNumber")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_where(F.col("cancelled")).alias("cancelled_runs"),
            F.count("_final").alias("final_observed"),
            count_where(F.col("_final") <= threshold).alias("_on_time"),
            F.avg("_final").alias("_avg"),
        )
        .select(
            "trainNumber",
            "runs",
            "cancelled_runs",
            "final_observed",
            F.round(
                F.when(F.col("final_observed") > 0, F.lit(100.0) * F.col("_on_time") / F.col("final_observed")), 1
            ).alias("final_on_time_pct"),
            F.round("_avg", 2).alias("avg_final_delay"),
        )
    )


# Reference SQL (DuckDB).

OBSERVED_SQL = (
    "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?"
    "(Z|[+-][0-9]{{2}}:[0-9]{{2}})') AND try_cast({c} AS TIMESTAMPTZ) IS NOT NULL"
)
ISO_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?"
    "(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN try_cast({c} AS TIMESTAMPTZ) END"
)
HHMM_SQL = "strftime(timezone('Europe/Helsinki', {ts}), '%H:%M')"

# Latest version of each run, nested.
CURRENT_RUNS_NESTED_SQL = f"""
SELECT * FROM ({READ_RUNS_SQL})
WHERE departureDate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trainNumber, departureDate
                           ORDER BY version DESC NULLS LAST, landed_at DESC NULLS LAST) = 1
"""

# Latest version of each run, flat view.
CURRENT_RUNS_SQL = f"""
SELECT * EXCLUDE (timeTableRows), CAST(len(timeTableRows) AS INTEGER) AS stop_count
FROM ({CURRENT_RUNS_NESTED_SQL})
"""

# Label, origin, destination and Helsinki arrival per run.
RUN_SUMMARY_SQL = f"""
SELECT departureDate, trainNumber, trainType,
       coalesce(trainType, '') || CAST(trainNumber AS VARCHAR) AS label,
       coalesce(timeTableRows[1].stationShortCode, '') AS origin,
       coalesce(timeTableRows[-1].stationShortCode, '') AS destination,
       coalesce({HHMM_SQL.format(ts=ISO_TS_SQL.format(c="timeTableRows[-1].scheduledTime"))}, '') AS arrival
FROM ({CURRENT_RUNS_NESTED_SQL})
"""

# Runs with an observed stop whose last stop is not observed.
RUNNING_TRAINS_SQL = f"""
SELECT departureDate, trainNumber, coalesce(trainType, '') || CAST(trainNumber AS VARCHAR) AS label,
       CAST(len(list_filter(timeTableRows, lambda s: {OBSERVED_SQL.format(c="s.actualTime")})) AS INTEGER) AS observed_stops,
       CAST(len(timeTableRows) AS INTEGER) AS stops
FROM ({CURRENT_RUNS_NESTED_SQL})
WHERE len(list_filter(timeTableRows, lambda s: {OBSERVED_SQL.format(c="s.actualTime")})) > 0
  AND NOT coalesce({OBSERVED_SQL.format(c="timeTableRows[-1].actualTime")}, false)
"""

# Worst delay per run: keep the stops above every earlier observed delay (and 0),
# the last of them gives the station; the last of them with a cause gives the cause.
WORST_DELAY_SQL = f"""
WITH runs AS ({CURRENT_RUNS_NESTED_SQL}),
stops AS (
    SELECT departureDate, trainNumber, s, i
    FROM (SELECT departureDate, trainNumber, unnest(timeTableRows) AS s,
                 unnest(range(len(timeTableRows))) AS i FROM runs)
    WHERE {OBSERVED_SQL.format(c="s.actualTime")}
),
marked AS (
    SELECT *, coalesce(s.differenceInMinutes, 0) AS d,
           greatest(0, coalesce(max(coalesce(s.differenceInMinutes, 0)) OVER (
               PARTITION BY departureDate, trainNumber ORDER BY i
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS before
    FROM stops
),
peaks AS (SELECT * FROM marked WHERE d > before),
agg AS (
    SELECT departureDate, trainNumber, max(d) AS max_delay,
           arg_max(s.stationShortCode, i) AS worst_station,
           arg_max(coalesce(s.causes[1].categoryCode, ''), i) FILTER (WHERE len(s.causes) > 0) AS cause_category,
           arg_max(coalesce(s.causes[1].detailedCategoryCode, ''), i) FILTER (WHERE len(s.causes) > 0) AS cause_detail
    FROM peaks GROUP BY ALL
)
SELECT r.departureDate, r.trainNumber, CAST(coalesce(a.max_delay, 0) AS INTEGER) AS max_delay,
       CASE WHEN a.max_delay IS NULL THEN '' ELSE a.worst_station END AS worst_station,
       coalesce(a.cause_category, '') AS cause_category, coalesce(a.cause_detail, '') AS cause_detail
FROM runs r LEFT JOIN agg a USING (departureDate, trainNumber)
"""

# Both cause lookups as one table.
READ_CAUSE_CODES_SQL = """
SELECT 'category' AS level, categoryCode AS code, categoryName AS name FROM cause_categories
UNION ALL
SELECT 'detail' AS level, detailedCategoryCode AS code, detailedCategoryName AS name FROM cause_details
"""

_CAUSE_NAME = """
coalesce(CASE WHEN d.detailedCategoryName <> '' THEN d.detailedCategoryName END,
         CASE WHEN c.categoryCode IS NOT NULL THEN coalesce(c.categoryName, '') END, '')
"""

# Names of every cause code pair found on stops of current runs.
RESOLVE_CAUSES_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT c.categoryCode, c.detailedCategoryCode
    FROM (SELECT unnest(s.causes) AS c
          FROM (SELECT unnest(timeTableRows) AS s FROM ({CURRENT_RUNS_NESTED_SQL})))
)
SELECT p.categoryCode, p.detailedCategoryCode, {_CAUSE_NAME} AS cause_name
FROM pairs p
LEFT JOIN cause_categories c ON c.categoryCode = p.categoryCode
LEFT JOIN cause_details d ON d.detailedCategoryCode = p.detailedCategoryCode
"""

# Display names of the station codes used by current runs.
RESOLVE_STATION_NAMES_SQL = f"""
WITH codes AS (
    SELECT DISTINCT s.stationShortCode AS station_code
    FROM (SELECT unnest(timeTableRows) AS s FROM ({CURRENT_RUNS_NESTED_SQL}))
    WHERE s.stationShortCode IS NOT NULL
),
names AS (SELECT * FROM ({STATION_NAMES_SQL}) WHERE station_name IS NOT NULL)
SELECT c.station_code, coalesce(n.station_name, c.station_code) AS display_name
FROM codes c LEFT JOIN names n USING (station_code)
"""

# The disruption board: running runs with a worst delay of at least 10 minutes.
DISRUPTIONS_SQL = f"""
WITH names AS (SELECT * FROM ({STATION_NAMES_SQL}) WHERE station_name IS NOT NULL),
b AS (
    SELECT r.departureDate, r.trainNumber, s.label, w.max_delay AS delay_minutes,
           w.cause_category, w.cause_detail, w.worst_station, s.origin, s.destination
    FROM ({RUNNING_TRAINS_SQL}) r
    JOIN ({WORST_DELAY_SQL}) w USING (departureDate, trainNumber)
    JOIN ({RUN_SUMMARY_SQL}) s USING (departureDate, trainNumber)
    WHERE w.max_delay >= 10
)
SELECT b.departureDate, b.trainNumber, b.label, b.delay_minutes, {_CAUSE_NAME} AS cause, b.worst_station,
       coalesce(o.station_name, b.origin) AS origin, coalesce(t.station_name, b.destination) AS destination
FROM b
LEFT JOIN cause_categories c ON c.categoryCode = b.cause_category
LEFT JOIN cause_details d ON d.detailedCategoryCode = b.cause_detail
LEFT JOIN names o ON o.station_code = b.origin
LEFT JOIN names t ON t.station_code = b.destination
"""

# Severe and mild disruptions and status per day of current runs.
DISRUPTION_STATUS_SQL = f"""
WITH days AS (SELECT DISTINCT departureDate FROM ({CURRENT_RUNS_NESTED_SQL})),
c AS (
    SELECT departureDate, count(*) FILTER (WHERE delay_minutes >= 30) AS severe,
           count(*) FILTER (WHERE delay_minutes < 30) AS mild
    FROM ({DISRUPTIONS_SQL}) GROUP BY departureDate
)
SELECT d.departureDate, coalesce(c.severe, 0) AS severe, coalesce(c.mild, 0) AS mild,
       CASE WHEN coalesce(c.severe, 0) + coalesce(c.mild, 0) = 0 THEN 'ok'
            WHEN c.severe >= 3 THEN 'alert' ELSE 'warning' END AS status
FROM days d LEFT JOIN c USING (departureDate)
"""

# Positions with both coordinates.
READ_POSITIONS_SQL = """
SELECT snapshot_file, snapshot_time, trainNumber, speed,
       location.coordinates[2] AS latitude, location.coordinates[1] AS longitude
FROM train_positions
WHERE location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
"""

# Speed band of each located position.
SPEED_BAND_SQL = f"""
SELECT snapshot_time, trainNumber, speed,
       CASE WHEN speed IS NULL OR speed < 60 THEN 'slow' WHEN speed < 140 THEN 'medium' ELSE 'fast' END AS band
FROM ({READ_POSITIONS_SQL})
"""

# Located positions labelled with the run of their Helsinki day.
LIVE_TRAINS_SQL = f"""
WITH names AS (SELECT * FROM ({STATION_NAMES_SQL}) WHERE station_name IS NOT NULL),
runs AS (
    SELECT s.trainNumber, CAST(s.departureDate AS DATE) AS day, s.label,
           coalesce(o.station_name, s.origin) AS origin, coalesce(t.station_name, s.destination) AS destination,
           s.arrival
    FROM ({RUN_SUMMARY_SQL}) s
    LEFT JOIN names o ON o.station_code = s.origin
    LEFT JOIN names t ON t.station_code = s.destination
)
SELECT p.snapshot_time, p.trainNumber, coalesce(r.label, CAST(p.trainNumber AS VARCHAR)) AS label, p.speed,
       coalesce(r.origin, '') AS origin, coalesce(r.destination, '') AS destination,
       coalesce(r.arrival, '') AS arrival, p.latitude, p.longitude
FROM ({READ_POSITIONS_SQL}) p
LEFT JOIN runs r ON r.trainNumber = p.trainNumber
                AND r.day = CAST(timezone('Europe/Helsinki', p.snapshot_time) AS DATE)
"""

# Located and moving trains per snapshot.
FILTER_LIVE_SQL = f"""
SELECT snapshot_time, count(*) AS located, count(*) FILTER (WHERE speed > 0) AS moving,
       count(DISTINCT label) AS labels
FROM ({LIVE_TRAINS_SQL}) GROUP BY snapshot_time
"""

# Positions whose train has no current run on the snapshot's Helsinki day.
ORPHAN_POSITIONS_SQL = f"""
WITH p AS (SELECT *, CAST(timezone('Europe/Helsinki', snapshot_time) AS DATE) AS day FROM train_positions),
r AS (SELECT DISTINCT trainNumber, CAST(departureDate AS DATE) AS day FROM ({CURRENT_RUNS_NESTED_SQL}))
SELECT p.trainNumber, p.day, count(*) AS positions, min(p.snapshot_time) AS first_seen,
       max(p.snapshot_time) AS last_seen
FROM p ANTI JOIN r ON r.trainNumber = p.trainNumber AND r.day = p.day
GROUP BY p.trainNumber, p.day
"""

# Runs, cancellations and final-stop punctuality per train number.
TRAIN_NUMBER_HISTORY_SQL = f"""
WITH f AS (
    SELECT trainNumber, cancelled,
           CASE WHEN {OBSERVED_SQL.format(c="timeTableRows[-1].actualTime")}
                THEN timeTableRows[-1].differenceInMinutes END AS final_delay
    FROM ({CURRENT_RUNS_NESTED_SQL})
)
SELECT trainNumber, count(*) AS runs, count(*) FILTER (WHERE cancelled) AS cancelled_runs,
       count(final_delay) AS final_observed,
       round(100.0::DOUBLE * count(*) FILTER (WHERE final_delay <= 3) / nullif(count(final_delay), 0), 1)
           AS final_on_time_pct,
       round(avg(final_delay), 2) AS avg_final_delay
FROM f GROUP BY trainNumber
"""

# Punctuality by the origin and destination of each run.
ROUTE_PUNCTUALITY_SQL = f"""
SELECT s.origin, s.destination, count(DISTINCT a.train_key) AS runs, count(*) AS stops, {PUNCTUALITY_MEASURES_SQL}
FROM ({MEASURED_ARRIVALS_SQL}) a
JOIN ({RUN_SUMMARY_SQL}) s
  ON a.train_key = CAST(s.trainNumber AS VARCHAR) || '_' || s.departureDate
GROUP BY s.origin, s.destination
"""



def run_preview(runs_of_days: DataFrame, n: int = 3) -> DataFrame:
    """The newest service day's n lowest-numbered runs with their first two stops.

    The newest day is found first (one value), then only that day is read;
    the n runs are a top-k, and the day's run count joins on the day.
    """
    newest = runs_of_days.agg(F.max("file_day")).first()[0]
    day = runs_of_days.where(F.col("file_day") == F.lit(newest))
    order = Window.partitionBy("trainNumber").orderBy(F.col("version").desc_nulls_last())
    best = day.withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
    first = best.orderBy("trainNumber").limit(n).select(
        "file_day",
        "trainNumber",
        "trainType",
        "version",
        F.transform(
            F.slice("timeTableRows", 1, 2),
            lambda s: F.struct(
                s["stationShortCode"].alias("stationShortCode"),
                s["type"].alias("type"),
                s["scheduledTime"].alias("scheduledTime"),
            ),
        ).alias("first_stops"),
        F.size("timeTableRows").cast("int").alias("stop_count"),
    )
    runs = day.groupBy("file_day").agg(F.count(F.lit(1)).alias("day_runs"))
    return first.join(runs, "file_day").orderBy("trainNumber")


# The newest day's three lowest-numbered runs.
RUN_PREVIEW_SQL = f"""
WITH r AS ({READ_RUNS_SQL}),
d AS (SELECT * FROM r WHERE file_day = (SELECT max(file_day) FROM r)),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY trainNumber ORDER BY version DESC NULLS LAST) = 1)
SELECT file_day, trainNumber, trainType, version,
       list_transform(timeTableRows[1:2], lambda s: {{'stationShortCode': s.stationShortCode, 'type': s.type,
                                                      'scheduledTime': s.scheduledTime}}) AS first_stops,
       CAST(len(timeTableRows) AS INTEGER) AS stop_count,
       (SELECT count(*) FROM d) AS day_runs
FROM b ORDER BY trainNumber LIMIT 3
"""
