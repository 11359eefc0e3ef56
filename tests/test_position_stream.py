"""The live table kept from single position updates."""

import datetime as dt
import itertools
import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from railspark import jobs, schemas
from railspark.streaming.newest import start
from railspark.streaming.positions import TrainPositions
from railspark.streaming.sources import folder_stream, run_to_end

# Made-up updates: train 1 moves on, 2 repeats itself, 3 falls silent, 4 is never located.
UPDATES = [(1, 600, 10), (1, 620, 20), (2, 610, 30), (2, 610, 30), (3, 499, 40), (4, 630, None)]


def update(train, minute, speed):
    at = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return ("f", at, train, speed, {"coordinates": [25.0, 60.0] if speed else [25.0]})


@pytest.fixture
def job(spark, out_dir):
    summary = spark.createDataFrame([("2024-03-15", 1, "IC", "IC1", "A", "B", "12:00")], "departureDate string, trainNumber int, trainType string, label string, origin string, destination string, arrival string")
    return TrainPositions(spark, out_dir, summary, spark.createDataFrame([], "station_code string, station_name string"))


@pytest.mark.parametrize("order", [UPDATES, UPDATES[::-1], UPDATES[3:] + UPDATES[:3]])
def test_order_and_repeats_change_nothing(spark, job, order):
    batch = lambda rows: spark.createDataFrame([update(*r) for r in rows], schemas.POSITION)
    for epoch, rows in enumerate([*itertools.batched(order, 2), order[:2]]):
        job(batch(rows), epoch)
    assert sorted((r["trainNumber"], r["label"], r["speed"]) for r in job.table().collect()) == [(1, "IC1", 20), (2, "2", 30)]


def test_stream_resumes_after_a_stop(spark, job, out_dir):
    folder = f"{out_dir}/landing"
    os.makedirs(folder)
    for leg, rows in enumerate([UPDATES[:1], UPDATES[1:]]):
        spark.createDataFrame([update(*r) for r in rows], schemas.POSITION).coalesce(1).write.parquet(f"{folder}/{leg}")
        run_to_end(start(folder_stream(spark, folder, "train_positions"), job, f"{out_dir}/ckpt"))
    assert sorted((r["trainNumber"], r["speed"]) for r in job.table().collect()) == [(1, 20), (2, 30)]


def test_equals_the_latest_positions_of_the_whole_table(spark):
    live = jobs.live_trains(spark, data_dir("sf0.001"))
    newest = live.agg(F.max("snapshot_time")).first()[0]
    latest = live.groupBy("trainNumber").agg(F.max("snapshot_time").alias("t")).where(F.col("t") >= F.lit(newest) - F.expr("interval 120 minutes"))
    found = jobs.stream_train_positions(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, found.select("trainNumber", "snapshot_time").collect())) == sorted(map(tuple, latest.collect()))
    assert found.exceptAll(live.distinct()).count() == 0
