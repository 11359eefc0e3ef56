"""How frost, snow and rain go with punctuality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions import count_where, pct
from railspark.operators.model import measured_arrivals
from railspark.plans.sizing import lookup

HOUR = 3600
# Each factor with the measurement it is read from; which values count as present is in ``_present``.
FACTORS = {"frost": "temperature", "snow": "snowDepth", "rain": "precipitation"}


def _present(factor: str) -> Column:
    """Whether any of the observations ``seen`` has the factor; NULL when none has a value."""
    value = lambda o: o[FACTORS[factor]]
    return F.array_max(F.transform("seen", lambda o: value(o) < 0 if factor == "frost" else value(o) > 0))


def nearest_weather_station(coords: DataFrame, weather_stations: DataFrame) -> DataFrame:
    """station_code and the id of the weather station nearest by great-circle distance, ties to the smaller id.

    The weather stations, a fixed list, reach each row as one array, so the lists are never multiplied out.
    """
    usable = weather_stations.where("not isnan(latitude) and not isnan(longitude) and latitude is not null and longitude is not null")
    places = usable.select(F.collect_list(F.struct("weatherStationId", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))))
    lat, lon = F.radians("latitude"), F.radians("longitude")

    def distance(place: Column) -> Column:
        # The haversine of the angle between both places grows with their distance.
        across = F.cos(lat) * F.cos(place["lat"]) * F.pow(F.sin((place["lon"] - lon) / 2), 2)
        return F.struct((F.pow(F.sin((place["lat"] - lat) / 2), 2) + across).alias("distance"), place["weatherStationId"].alias("id"))

    nearest = F.array_min(F.transform("places", distance))["id"].alias("weather_station_id")
    return coords.withColumn("places", places.scalar()).select("station_code", nearest).where("weather_station_id is not null").distinct()


def _by_hour(observations: DataFrame) -> DataFrame:
    """For each weather station and clock hour all observations of that hour and the one before."""
    known = lambda name: F.when(~F.isnan(F.col(name).cast("double")), F.col(name)).alias(name)
    hour = F.floor(F.unix_seconds("observedAt") / HOUR)
    rows = observations.select("weatherStationId", F.struct("observedAt", *map(known, FACTORS.values())).alias("seen"), F.explode(F.array(hour, hour + 1)).alias("hour"))
    return rows.groupBy(F.col("weatherStationId").alias("weather_station_id"), "hour").agg(F.collect_set("seen").alias("seen"))


def weather_punctuality(fact: DataFrame, coords: DataFrame, weather_stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Per station and factor: arrivals with and without it, and the share on time of each.

    An arrival's weather is what the nearest weather station observed in the hour up to the actual time. A factor is
    present when any of these observations has it, and absent when none has but some has a value; arrivals with
    neither are left out. Each arrival meets its observations in one array, looked up by station and clock hour.
    """
    near = lookup(nearest_weather_station(coords, weather_stations))
    arrivals = measured_arrivals(fact, exclude_cancelled=True).join(near, "station_code")
    arrivals = arrivals.withColumn("hour", F.floor(F.unix_seconds("actual_time") / HOUR)).join(_by_hour(observations), ["weather_station_id", "hour"])
    past_hour = F.filter("seen", lambda o: (o["observedAt"] <= F.col("actual_time")) & (o["observedAt"] > F.col("actual_time") - F.expr("interval 1 hour")))
    arrivals = arrivals.select("station_code", "weather_station_id", (F.col("is_late") == F.lit(False)).alias("on_time"), past_hour.alias("seen"))
    arrivals = arrivals.select("station_code", "weather_station_id", "on_time", *[_present(f).alias(f) for f in FACTORS])
    counts = [
        F.struct(
            F.lit(f).alias("factor"),
            count_where(F.col(f)).alias("arrivals_with"),
            count_where(F.col(f) & F.col("on_time")).alias("on_time_with"),
            count_where(~F.col(f)).alias("arrivals_without"),
            count_where(~F.col(f) & F.col("on_time")).alias("on_time_without"),
        )
        for f in FACTORS
    ]
    per_station = arrivals.groupBy("station_code", "weather_station_id").agg(F.array(*counts).alias("factors"))
    rows = per_station.select("station_code", "weather_station_id", F.inline("factors")).where("arrivals_with + arrivals_without > 0")
    shares = rows.select(
        "station_code",
        "factor",
        "weather_station_id",
        "arrivals_with",
        pct(F.col("on_time_with"), F.col("arrivals_with")).alias("pct_with"),
        "arrivals_without",
        pct(F.col("on_time_without"), F.col("arrivals_without")).alias("pct_without"),
    )
    return shares.withColumn("effect", F.round(F.col("pct_with") - F.col("pct_without"), 1))
