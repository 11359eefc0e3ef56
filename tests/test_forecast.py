"""Final-delay forecast: exact against a brute-force version, and held-out accuracy."""


from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from railspark import jobs
from railspark.operators import forecast, live


def brute_force(examples, positions):
    """The forecast computed row by row in Python from the same examples."""
    out = {}
    for p in positions:
        gain = 0.0
        basis, count = "persistence", 0
        for name, keys, least in reversed(forecast.LEVELS):
            hist = [e.gain for e in examples if e.day < p.day and all(getattr(e, k) == getattr(p, k) for k in keys)]
            weights = [1 / (1 + (g / forecast.HALF_WEIGHT) ** 2) for g in hist]
            total = sum(g * w for g, w in zip(hist, weights))
            gain = (total + forecast.SHRINK * gain) / (sum(weights) + forecast.SHRINK)
            if len(hist) >= least:
                basis, count = name, len(hist)
        out[(p.departureDate, p.trainNumber)] = (round(p.current_delay + gain, 1), basis, count)
    return out


def test_forecast_equals_brute_force(spark):
    current = jobs.current(spark, data_dir("sf0.001"))
    examples = forecast.training_examples(current).collect()
    positions = forecast.running_positions(current).withColumn("network", F.lit("all")).collect()
    want = brute_force(examples, positions)
    got = {
        (r.departureDate, r.trainNumber): (r.predicted_final_delay, r.basis, r.history_examples)
        for r in forecast.final_delay_forecast(current).collect()
    }
    assert got.keys() == want.keys() and len(got) > 0
    for k in want:
        assert got[k][1:] == want[k][1:], k
        assert abs(got[k][0] - want[k][0]) <= 0.05 + 1e-9, k


def test_forecast_holds_up_on_held_out_days(spark):
    current = jobs.current(spark, data_dir("sf0.01"))
    examples = forecast.training_examples(current)
    done = forecast._observed_stops(current).where(F.col("final_delay").isNotNull())
    days = sorted(r[0] for r in done.select("day").distinct().collect())
    held_out = days[len(days) // 2:]
    run = Window.partitionBy("departureDate", "trainNumber")
    # Each completed run of a held-out day, taken at its middle observed stop.
    mids = (
        done.where(F.col("day").isin(held_out))
        .withColumn("k", F.row_number().over(run.orderBy("seq")))
        .withColumn("m", F.max("k").over(run))
        .where((F.col("k") == F.ceil(F.col("m") / 2)) & (F.col("k") < F.col("m")))
    )
    positions = mids.select(
        "departureDate",
        "trainNumber",
        "day",
        "trainType",
        "destination",
        F.col("s.stationShortCode").alias("station"),
        F.col("s.differenceInMinutes").alias("current_delay"),
        (F.col("n_stops") - F.col("seq") - 1).cast("int").alias("remaining_stops"),
    )
    truth = mids.select("departureDate", "trainNumber", "final_delay")
    got = forecast.predict(positions, examples).join(truth, ["departureDate", "trainNumber"])
    err = F.col("predicted_final_delay") - F.col("final_delay")
    base = F.col("current_delay") - F.col("final_delay")
    s = got.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(base)).alias("mae_persist"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("rmse_persist"),
        F.count("*").alias("n"),
    ).first()
    assert s.n > 500
    # On these tables history adds little beyond the current delay; the
    # forecast must stay close to letting the delay persist.
    assert s.rmse <= 1.02 * s.rmse_persist
    assert s.mae <= 1.10 * s.mae_persist


def test_forecast_uses_only_earlier_days(spark):
    current = jobs.current(spark, data_dir("sf0.01"))
    first_day = current.agg(F.min("departureDate")).first()[0]
    early = jobs.final_delay_forecast(spark, data_dir("sf0.01")).where(F.col("departureDate") == first_day).collect()
    assert all(r.basis == "persistence" and r.history_examples == 0 for r in early)


def test_stored_runs_of_the_forecast_hold_no_nested_stop_records(spark):
    """The forecast works on a short form of each run, made before the latest version is chosen."""
    runs = jobs.current_day_runs(spark, data_dir("sf0.001"))
    short = live.current_runs(forecast.observed_runs(runs, keep=("version", "landed_at")))
    assert "timeTableRows" not in short.columns
    whole = forecast.final_delay_forecast(jobs.current(spark, data_dir("sf0.001"))).collect()
    assert whole and sorted(whole) == sorted(forecast.final_delay_forecast(short).collect())
