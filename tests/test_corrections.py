"""Corrected files, failures on the way and odd times. All runs and positions are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import LANDED, run, runs_df, stop
from railspark import schemas
from railspark.functions.times import iso_instant
from railspark.operators import network
from railspark.sources import bronze, landing, staging
from railspark.streaming import ingest
from railspark.streaming import live as live_mod
from railspark.streaming.gold import GoldRefresh
from railspark.streaming.ingest import BronzeIngest
from railspark.streaming.sources import table_stream

UTC = dt.timezone.utc


def corrected(stops, day="2024-03-15"):
    return run(1, stops, day=day, landed_file="landing/c00/trains_2024-03-15.v2.json", landed_at=LANDED + dt.timedelta(days=1), version=2)


def test_a_correction_empties_what_it_has_no_rows_for(spark, out_dir):
    clean, stray = corrected([stop("AAA")]), corrected([stop("AAA")], day="2024-03-16")
    for n, (first, second) in enumerate([(clean, stray), (stray, clean)]):
        paths = f"{out_dir}/b{n}", f"{out_dir}/q{n}"
        for record in (first, second):
            kept = bronze.ingest_runs_bronze(landing.read_runs(runs_df(spark, [record])), *paths).count()
            assert (kept, spark.read.parquet(paths[1]).count()) == ((1, 0) if record is clean else (0, 1))


def test_a_correction_without_arrivals_empties_the_gold_day(spark, out_dir):
    stations = spark.createDataFrame([], schemas.STATION)
    job = GoldRefresh(spark, out_dir, stations)
    job.store(runs_df(spark, [run(1, [stop("AAA")])]), 0)
    assert job.daily().count() == 1
    job.store(runs_df(spark, [corrected([stop("AAA", "DEPARTURE")])]), 1)
    assert job.daily().count() == 0


def test_a_batch_that_failed_is_applied_when_repeated(spark, out_dir, monkeypatch):
    job, batch = BronzeIngest(spark, out_dir), runs_df(spark, [run(1, [stop("AAA")])])

    def fail(*_):
        raise OSError("storage away")

    with monkeypatch.context() as patched:
        patched.setattr(ingest.bronze, "ingest_runs_bronze", fail)
        with pytest.raises(OSError):
            job.store(batch, 0)
    job.store(batch, 0)
    assert job.bronze().count() == 1


def test_streams_read_tables_stored_as_folders(spark, out_dir):
    runs_df(spark, [run(n, [stop("AAA")]) for n in range(6)]).repartition(3).write.parquet(f"{out_dir}/train_runs.parquet")
    assert len([f for f in os.listdir(f"{out_dir}/train_runs.parquet") if f.endswith(".parquet")]) == 3
    assert ingest.stream_ingest_runs(table_stream(spark, out_dir, "train_runs"), f"{out_dir}/o", f"{out_dir}/c").count() == 6


def test_an_older_snapshot_never_replaces_one_without_trains(spark, out_dir):
    summary = spark.createDataFrame([], "departureDate string, trainNumber int, label string, origin string, destination string, arrival string")
    names = spark.createDataFrame([], "station_code string, station_name string")
    job = live_mod.LiveTable(spark, out_dir, summary, names)

    def snapshot(hour, located):
        place = {"coordinates": [25.0, 60.0]} if located else None
        at = dt.datetime(2024, 3, 15, hour, tzinfo=UTC)
        return spark.createDataFrame([(f"landing/p/{hour}.json", at, 7, 80, place)], schemas.POSITION)

    job(snapshot(11, False), 0)
    job(snapshot(9, True), 1)
    assert job.table().count() == 0 and job.held() == int(dt.datetime(2024, 3, 15, 11, tzinfo=UTC).timestamp() * 1e6)


def test_times_keep_microseconds(spark, out_dir):
    text = spark.createDataFrame([("2024-03-15T08:00:00.123456789Z",), ("2024-03-15T08:00:00.5Z",)], "t string")
    assert [r[0] % 1_000_000 for r in text.select(F.unix_micros(iso_instant(F.col("t")))).collect()] == [123456, 500000]
    record = run(1, [stop("AAA")], landed_at=dt.datetime(2024, 3, 16, 3, 0, 0, 123456))
    rows = landing.read_runs(runs_df(spark, [record]))
    staging.write_staging(rows, f"{out_dir}/s")
    micros = F.unix_micros("landed_at")
    assert staging.read_staging(spark, f"{out_dir}/s").select(micros).first() == rows.select(micros).first()


def test_a_time_without_zone_is_utc(spark):
    aware = dt.datetime(2024, 4, 1, tzinfo=UTC)
    got = spark.range(1).select(*[F.unix_micros(landing._instant(t)) for t in (aware, aware.replace(tzinfo=None))]).first()
    assert got[0] == got[1] == int(aware.timestamp() * 1e6)


def test_one_long_line_is_one_component(spark):
    codes = [f"S{n:03d}" for n in range(300)]
    runs = runs_df(spark, [run(n, [stop(a), stop(b)]) for n, (a, b) in enumerate(zip(codes, codes[1:]))])
    found = network.network_components(runs).select("component", "size").distinct().collect()
    assert [tuple(r) for r in found] == [("S000", 300)]
