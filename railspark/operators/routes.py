"""Routes: first calls per station, located stops, map paths, line segments.

Everything here is per run and works inside each run's record or on the
rows of one run, whose length is bounded by the route, never by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import count_where, is_observed, iso_instant, local_day, local_hhmm, signed_minutes, train_label
from railspark.operators.live import HHMM_SQL, ISO_TS_SQL, OBSERVED_SQL, CURRENT_RUNS_NESTED_SQL, display_names
from railspark.operators.reports import STATION_NAMES_SQL
from railspark.plans.sizing import lookup

# Passenger train types drawn on the route map.
PASSENGER_TYPES = ["IC", "S", "P", "MUS", "AE"]

# What the route queries need of a stop.
CALL_FIELDS = ("stationShortCode", "type", "commercialStop", "scheduledTime", "actualTime", "differenceInMinutes")


def station_coords(stations: DataFrame) -> DataFrame:
    """Codes of all countries with usable coordinates (not NULL, not zero)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return stations.where(lat.isNotNull() & lon.isNotNull() & (lat != 0.0) & (lon != 0.0)).select(
        F.col("stationShortCode").alias("station_code"), "latitude", "longitude"
    )


def first_calls(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per run and station, the first commercial call in route order.

    A grouped ``min`` over a struct led by the route position keeps the
    first call; it combines map-side, so repeated stations cost nothing.
    """
    calls = current.select(
        "departureDate",
        "trainNumber",
        "trainType",
        *keep,
        F.posexplode("timeTableRows").alias("stop_seq", "s"),
    ).where((F.col("s.commercialStop") == F.lit(True)) & F.col("s.stationShortCode").isNotNull())
    first = calls.groupBy("departureDate", "trainNumber", F.col("s.stationShortCode").alias("stationShortCode")).agg(
        F.min(
            F.struct(
                F.col("stop_seq").cast("int").alias("stop_seq"),
                "trainType",
                *keep,
                "s.type",
                "s.scheduledTime",
                "s.actualTime",
                "s.differenceInMinutes",
            )
        ).alias("f")
    )
    return first.select(
        "departureDate",
        "trainNumber",
        "f.trainType",
        "stationShortCode",
        "f.stop_seq",
        "f.type",
        "f.scheduledTime",
        "f.actualTime",
        "f.differenceInMinutes",
        *[f"f.{k}" for k in keep],
    )


def locate_stops(calls: DataFrame, coords: DataFrame) -> DataFrame:
    """First calls with coordinates; calls at stations without them disappear."""
    located = lookup(coords.withColumnRenamed("station_code", "stationShortCode"))
    return calls.join(located, "stationShortCode", "inner")


def route_stops(current: DataFrame, coords: DataFrame, names: DataFrame, train_types=PASSENGER_TYPES) -> DataFrame:
    """Ordered, located stops of passenger runs with names, Helsinki times and bands."""
    runs = current.where(F.col("trainType").isin(list(train_types))).withColumn(
        "label", train_label(F.col("trainType"), F.col("trainNumber"))
    )
    located = locate_stops(first_calls(runs, keep=("label",)), coords)
    order = Window.partitionBy("departureDate", "trainNumber").orderBy("stop_seq")
    actual = local_hhmm(iso_instant(F.col("actualTime")))
    diff = F.coalesce(F.col("differenceInMinutes"), F.lit(0))
    rows = located.select(
        "departureDate",
        "trainNumber",
        "label",
        F.row_number().over(order).cast("int").alias("seq"),
        F.col("stationShortCode").alias("station_code"),
        F.col("stationShortCode").alias("station_name"),
        "latitude",
        "longitude",
        local_hhmm(iso_instant(F.col("scheduledTime"))).alias("scheduled"),
        actual.alias("actual"),
        diff.cast("int").alias("diff"),
        actual.isNotNull().alias("is_past"),
    )
    rows = display_names(rows, names, "station_name")
    band = (
        F.when(~F.col("is_past"), "pending")
        .when(F.col("diff") <= 0, "on_time")
        .when(F.col("diff") < 10, "minor")
        .otherwise("major")
    )
    return rows.withColumn("band", band).select(
        "departureDate",
        "trainNumber",
        "label",
        "seq",
        "station_code",
        "station_name",
        "latitude",
        "longitude",
        "scheduled",
        "actual",
        "diff",
        "is_past",
        "band",
    )


def find_live_train(live: DataFrame, route: DataFrame, label: str | None = None) -> DataFrame:
    """Live positions of the train with a label (default: all trains), each with the stops of that day's run.

    ``stops`` lists station name and time text in route order: the actual time with the signed delay, or the scheduled
    time of a stop not reached yet. It is empty for a train without located stops that day.
    """
    if label is not None:
        live = live.where(F.col("label") == F.lit(label))
    past = F.concat("actual", F.lit(" ("), signed_minutes(F.col("diff")), F.lit(")"))
    text = F.when(F.col("is_past"), past).otherwise(F.coalesce("scheduled", F.lit("")))
    runs = route.groupBy(F.col("trainNumber").alias("_number"), F.to_date("departureDate").alias("_day")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "station_name", text.alias("time_text")))).alias("_stops")
    )
    same_run = (F.col("trainNumber") == F.col("_number")) & (local_day(F.col("snapshot_time")) == F.col("_day"))
    stops = F.transform(F.coalesce("_stops", F.array()), lambda s: F.struct(s["station_name"].alias("station_name"), s["time_text"].alias("time_text")))
    return live.join(runs, same_run, "left").select(*live.columns, stops.alias("stops"))


def route_delay_profile(current: DataFrame, threshold: int = 3) -> DataFrame:
    """Per route and station: delays there, and how many runs became late or had their peak there.

    A run becomes late at its first measured stop over ``threshold`` minutes and peaks at the first stop with its
    largest delay, if that is over the threshold. Both are found inside the run's own array of stops.
    """
    rows = F.col("timeTableRows")
    placed = F.transform(rows, lambda s, i: F.struct(i.alias("seq"), s["stationShortCode"].alias("code"), s["differenceInMinutes"].alias("delay"), is_observed(s["actualTime"]).alias("seen")))
    measured = F.filter(placed, lambda s: s["seen"] & s["code"].isNotNull() & s["delay"].isNotNull())
    late = F.filter("calls", lambda s: s["delay"] > threshold)
    peak = F.array_max(F.transform(late, lambda s: F.struct(s["delay"].alias("delay"), (-s["seq"]).alias("back"))))
    runs = current.select(
        F.col("trainType").alias("train_type"),
        F.coalesce(F.get(rows, 0)["stationShortCode"], F.lit("")).alias("origin"),
        F.coalesce(F.try_element_at(rows, F.lit(-1))["stationShortCode"], F.lit("")).alias("destination"),
        measured.alias("calls"),
    )
    runs = runs.select("*", F.get(late, 0)["seq"].alias("late_at"), (-peak["back"]).alias("peak_at"), F.col("calls.code").alias("codes"))
    stops = runs.select("*", F.posexplode("calls").alias("nth", "call")).withColumn("again", F.array_position("codes", F.col("call.code")) <= F.col("nth"))
    return stops.groupBy("train_type", "origin", "destination", F.col("call.code").alias("station_code")).agg(
        F.min("call.seq").alias("first_seq"),
        count_where(~F.col("again")).alias("runs"),
        F.median("call.delay").cast("double").alias("median_delay"),
        count_where(F.col("call.seq") == F.col("late_at")).alias("became_late"),
        count_where(F.col("call.seq") == F.col("peak_at")).alias("peaked"),
    )


def delay_band(route: DataFrame) -> DataFrame:
    """Route stops per day and delay band."""
    return route.groupBy("departureDate", "band").agg(F.count(F.lit(1)).alias("stops"))


def route_path(route: DataFrame) -> DataFrame:
    """Each run's ordered [latitude, longitude] path, for runs with two points or more."""
    points = F.array_sort(F.collect_list(F.struct("seq", F.array("latitude", "longitude").alias("p"))))
    return (
        route.groupBy("departureDate", "trainNumber", "label")
        .agg(points.alias("_pts"))
        .select(
            "departureDate",
            "trainNumber",
            "label",
            F.transform("_pts", lambda x: x["p"]).alias("points"),
            F.size("_pts").cast("int").alias("n_points"),
        )
        .where(F.col("n_points") >= 2)
    )


def delay_buildup(current: DataFrame, gained: int = 3) -> DataFrame:
    """Delay gained from a departure to the next arrival, per station pair.

    Consecutive stops are paired inside each run's array, so the only
    shuffle is the final aggregate per station pair.
    """
    rows = F.col("timeTableRows")
    n = F.size(rows)
    pairs = F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.struct(F.get(rows, i).alias("a"), F.get(rows, i + 1).alias("b"))),
    )
    seg = current.select(F.explode(pairs).alias("p")).select("p.a", "p.b")
    valid = (
        (F.col("a.type") == "DEPARTURE")
        & (F.col("b.type") == "ARRIVAL")
        & is_observed(F.col("a.actualTime"))
        & is_observed(F.col("b.actualTime"))
        & F.col("a.differenceInMinutes").isNotNull()
        & F.col("b.differenceInMinutes").isNotNull()
    )
    gain = (F.col("b.differenceInMinutes") - F.col("a.differenceInMinutes")).alias("gain")
    return (
        seg.where(valid)
        .select(
            F.col("a.stationShortCode").alias("from_station"),
            F.col("b.stationShortCode").alias("to_station"),
            gain,
        )
        .groupBy("from_station", "to_station")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.avg("gain").alias("avg_gain"),
            F.max("gain").cast("int").alias("max_gain"),
            count_where(F.col("gain") >= gained).alias("gained_3"),
        )
    )


# Reference SQL (DuckDB).

# Station codes with usable coordinates.
STATION_COORDS_SQL = """
SELECT stationShortCode AS station_code, latitude, longitude FROM stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
"""

_CALLS = f"""
SELECT departureDate, trainNumber, trainType, s.stationShortCode, CAST(i AS INTEGER) AS stop_seq, s.type,
       s.scheduledTime, s.actualTime, s.differenceInMinutes
FROM (SELECT departureDate, trainNumber, trainType, unnest(timeTableRows) AS s,
             unnest(range(len(timeTableRows))) AS i
      FROM ({CURRENT_RUNS_NESTED_SQL}))
WHERE s.commercialStop AND s.stationShortCode IS NOT NULL
"""

# First commercial call per run and station.
FIRST_CALLS_SQL = f"""
SELECT * FROM ({_CALLS})
QUALIFY row_number() OVER (PARTITION BY departureDate, trainNumber, stationShortCode ORDER BY stop_seq) = 1
"""

# First calls at stations with usable coordinates.
LOCATE_STOPS_SQL = f"""
SELECT f.departureDate, f.trainNumber, f.stationShortCode, f.stop_seq, f.type, f.scheduledTime, f.actualTime,
       f.differenceInMinutes, c.latitude, c.longitude
FROM ({FIRST_CALLS_SQL}) f JOIN ({STATION_COORDS_SQL}) c ON c.station_code = f.stationShortCode
"""

# Ordered located stops of passenger runs.
ROUTE_STOPS_SQL = f"""
WITH names AS (SELECT * FROM ({STATION_NAMES_SQL}) WHERE station_name IS NOT NULL),
l AS (
    SELECT f.*, c.latitude, c.longitude
    FROM ({FIRST_CALLS_SQL}) f JOIN ({STATION_COORDS_SQL}) c ON c.station_code = f.stationShortCode
    WHERE f.trainType IN ('IC', 'S', 'P', 'MUS', 'AE')
),
r AS (
    SELECT l.departureDate, l.trainNumber, coalesce(l.trainType, '') || CAST(l.trainNumber AS VARCHAR) AS label,
           CAST(row_number() OVER (PARTITION BY l.departureDate, l.trainNumber ORDER BY l.stop_seq) AS INTEGER) AS seq,
           l.stationShortCode AS station_code, coalesce(n.station_name, l.stationShortCode) AS station_name,
           l.latitude, l.longitude,
           {HHMM_SQL.format(ts=ISO_TS_SQL.format(c="l.scheduledTime"))} AS scheduled,
           {HHMM_SQL.format(ts=ISO_TS_SQL.format(c="l.actualTime"))} AS actual,
           CAST(coalesce(l.differenceInMinutes, 0) AS INTEGER) AS diff
    FROM l LEFT JOIN names n ON n.station_code = l.stationShortCode
)
SELECT *, actual IS NOT NULL AS is_past,
       CASE WHEN actual IS NULL THEN 'pending' WHEN diff <= 0 THEN 'on_time' WHEN diff < 10 THEN 'minor'
            ELSE 'major' END AS band
FROM r
"""

# Route stops per day and band.
DELAY_BAND_SQL = f"""
SELECT departureDate, band, count(*) AS stops FROM ({ROUTE_STOPS_SQL}) GROUP BY ALL
"""

# Ordered paths of runs with at least two located stops.
ROUTE_PATH_SQL = f"""
SELECT departureDate, trainNumber, label, list([latitude, longitude] ORDER BY seq) AS points,
       CAST(count(*) AS INTEGER) AS n_points
FROM ({ROUTE_STOPS_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

# Delay gained from a departure to the next arrival, per station pair.
DELAY_BUILDUP_SQL = f"""
WITH p AS (
    SELECT timeTableRows[i] AS a, timeTableRows[i + 1] AS b
    FROM (SELECT timeTableRows, unnest(range(1, len(timeTableRows))) AS i FROM ({CURRENT_RUNS_NESTED_SQL}))
),
g AS (
    SELECT a.stationShortCode AS from_station, b.stationShortCode AS to_station,
           b.differenceInMinutes - a.differenceInMinutes AS gain
    FROM p
    WHERE a.type = 'DEPARTURE' AND b.type = 'ARRIVAL'
      AND {OBSERVED_SQL.format(c="a.actualTime")} AND {OBSERVED_SQL.format(c="b.actualTime")}
      AND a.differenceInMinutes IS NOT NULL AND b.differenceInMinutes IS NOT NULL
)
SELECT from_station, to_station, count(*) AS segments, avg(gain) AS avg_gain, CAST(max(gain) AS INTEGER) AS max_gain,
       count(*) FILTER (WHERE gain >= 3) AS gained_3
FROM g GROUP BY ALL
"""
