"""Forecast a running train's delay at its final stop.

The model is historical delay change: from every completed run of an
earlier day (its last stop observed with a delay), each observed stop
gives one example, gain = final delay - delay at that stop.  A running
train's forecast is its current delay (at its last observed stop) plus the
mean gain of earlier days' examples that match it, tried from the most to
the least specific key:

  1. same train number and same current station,
  2. same current station and same destination,
  3. same train type,
  4. the whole network,
  5. none: the current delay persists.

Each level's mean is shrunk toward the broader level's estimate by a fixed
weight of examples, so a key seen a few times moves the forecast only a
little.  ``basis`` names the most specific level with enough examples.

"Earlier days only" is an as-of lookup.  It is done without a range join:
the running runs add zero-weight rows for their own (key, day), and a
cumulative window per key, ordered by day and ending on the day before,
gives the history sums on exactly those rows.  A key's window spans the
service days, whose number does not grow with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import is_observed, train_label
from railspark.operators.live import running_condition

MIN_EXAMPLES = 2

# Weight, in examples, of the broader estimate each level is pulled toward.
SHRINK = 20.0

# A gain of this many minutes weighs half in the means, a larger one less: rare
# jumps (a breakdown) can't be predicted, yet every gain counts as it is.
HALF_WEIGHT = 5.0

LEVELS = [
    ("train_station", ["trainNumber", "station"], MIN_EXAMPLES),
    ("station_destination", ["station", "destination"], MIN_EXAMPLES),
    ("train_type", ["trainType"], MIN_EXAMPLES),
    ("network", ["network"], 1),
]


def observed_runs(runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Run records with what the forecast needs: where they end, and ``calls``, their observed stops with a delay.

    One record stays one row, a fraction of its size. Every function here that takes runs also takes these.
    """
    rows = F.col("timeTableRows")
    last = F.try_element_at(rows, F.lit(-1))
    placed = F.transform(
        rows,
        lambda s, i: F.struct(
            i.alias("seq"),
            s["stationShortCode"].alias("stationShortCode"),
            F.when(is_observed(s["actualTime"]), s["differenceInMinutes"]).alias("differenceInMinutes"),
        ),
    )
    return runs.select(
        "departureDate",
        "trainNumber",
        "trainType",
        *keep,
        last["stationShortCode"].alias("destination"),
        F.when(is_observed(last["actualTime"]), last["differenceInMinutes"]).alias("final_delay"),
        running_condition().alias("running"),
        F.size(rows).alias("n_stops"),
        F.filter(placed, lambda s: s["differenceInMinutes"].isNotNull()).alias("calls"),
    )


def _observed_stops(current: DataFrame) -> DataFrame:
    runs = current if "calls" in current.columns else observed_runs(current)
    return runs.select(
        F.to_date("departureDate").alias("day"),
        "departureDate",
        "trainNumber",
        "trainType",
        "destination",
        "final_delay",
        "running",
        "n_stops",
        F.explode("calls").alias("s"),
    ).withColumn("seq", F.col("s.seq"))


def training_examples(current: DataFrame) -> DataFrame:
    """One example per observed stop of each completed run."""
    stops = _observed_stops(current).where(F.col("final_delay").isNotNull())
    return stops.select(
        "day",
        "trainNumber",
        "trainType",
        F.lit("all").alias("network"),
        F.col("s.stationShortCode").alias("station"),
        "destination",
        (F.col("final_delay") - F.col("s.differenceInMinutes")).alias("gain"),
    )


def running_positions(current: DataFrame) -> DataFrame:
    """Each running run at its last observed stop with a delay."""
    stops = _observed_stops(current).where(F.col("running"))
    latest = stops.groupBy("departureDate", "trainNumber").agg(
        F.max(F.struct("seq", "s", "day", "trainType", "destination", "n_stops")).alias("m")
    )
    return latest.select(
        "departureDate",
        "trainNumber",
        F.col("m.day").alias("day"),
        F.col("m.trainType").alias("trainType"),
        F.col("m.destination").alias("destination"),
        F.col("m.s.stationShortCode").alias("station"),
        F.col("m.s.differenceInMinutes").alias("current_delay"),
        (F.col("m.n_stops") - F.col("m.seq") - 1).cast("int").alias("remaining_stops"),
    )


def _history(examples: DataFrame, running: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Weighted sum, weight and count of earlier days' gains for each running run's key and day."""
    weight = F.lit(1.0) / (F.lit(1.0) + F.pow(F.col("gain") / HALF_WEIGHT, F.lit(2)))
    daily = examples.groupBy(*keys, "day").agg(
        F.sum(F.col("gain") * weight).alias("g"), F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n")
    )
    nothing = [F.lit(0.0).alias("g"), F.lit(0.0).alias("w"), F.lit(0).cast("long").alias("n")]
    asked = running.select(*keys, "day").distinct().select(*keys, "day", *nothing)
    merged = daily.unionByName(asked).groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in "gwn"])
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return merged.select(
        *keys,
        "day",
        F.sum("g").over(before).alias(f"{name}_g"),
        F.sum("w").over(before).alias(f"{name}_w"),
        F.sum("n").over(before).alias(f"{name}_n"),
    )


def final_delay_forecast(current: DataFrame) -> DataFrame:
    """Forecast final-stop delay per running run, with the basis used."""
    return predict(running_positions(current), training_examples(current))


def predict(positions: DataFrame, examples: DataFrame) -> DataFrame:
    """Forecast for runs at a known position, from examples of earlier days only."""
    running = positions.withColumn("network", F.lit("all"))
    out = running
    for name, keys, _ in LEVELS:
        out = out.join(_history(examples, running, keys, name), [*keys, "day"], "left")
    # Shrink each level's mean toward the next broader level's estimate,
    # and the broadest toward zero gain (the delay persists).
    gain: Column = F.lit(0.0)
    for name, _, _ in reversed(LEVELS):
        g = F.coalesce(F.col(f"{name}_g"), F.lit(0)).cast("double")
        w = F.coalesce(F.col(f"{name}_w"), F.lit(0.0))
        gain = (g + F.lit(SHRINK) * gain) / (w + F.lit(SHRINK))
    basis: Column = F.lit(None)
    count: Column = F.lit(None)
    for name, _, least in reversed(LEVELS):
        ok = F.coalesce(F.col(f"{name}_n"), F.lit(0)) >= least
        basis = F.when(ok, F.lit(name)).otherwise(basis)
        count = F.when(ok, F.col(f"{name}_n")).otherwise(count)
    return out.select(
        "departureDate",
        "trainNumber",
        train_label(F.col("trainType"), F.col("trainNumber")).alias("label"),
        F.col("station").alias("current_station"),
        F.col("destination"),
        F.col("current_delay").cast("int").alias("current_delay"),
        "remaining_stops",
        F.round(F.col("current_delay") + F.coalesce(gain, F.lit(0.0)), 1).alias("predicted_final_delay"),
        F.coalesce(basis, F.lit("persistence")).alias("basis"),
        F.coalesce(count, F.lit(0)).cast("long").alias("history_examples"),
    )
