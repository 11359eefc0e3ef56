"""When trains are usually at a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions import iso_weekday, local_time

MINUTE = 60_000_000


def _typical(instant: Column) -> Column:
    """HH:mm of the median clock time since midnight of the service day; NULL when no row has the time.

    Counting on past midnight keeps a train that runs at 23:50 one day and at 00:20 the next in one place, and clock
    times, unlike hours passed, stay put when the clocks change.
    """
    since_midnight = F.unix_micros(local_time(instant)) - F.unix_micros(F.col("departure_date").cast("timestamp"))
    minutes = F.pmod(F.floor(F.median(since_midnight) / MINUTE), F.lit(24 * 60))
    return F.when(minutes.isNotNull(), F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60))


def station_typical_times(fact: DataFrame) -> DataFrame:
    """Usual scheduled and actual clock time of each train's commercial calls, per station and weekday.

    ``fact`` is the stop fact carrying ``train_number``. Cancelled calls count too; a NULL stop type is a group.
    """
    calls = fact.where(F.col("commercial_stop"))
    groups = calls.groupBy("station_code", iso_weekday(F.col("departure_date")).cast("int").alias("weekday"), "train_number", "stop_type")
    return groups.agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("actual_time").alias("observed"),
        _typical(F.col("scheduled_time")).alias("typical_scheduled"),
        _typical(F.col("actual_time")).alias("typical_actual"),
    )
