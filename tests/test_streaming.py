"""Streams: incremental arrival, restart from the checkpoint, late older files."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same, duck, rows_of_spark
from railspark import jobs
from railspark.operators import stops
from railspark.operators.punctuality import DAILY_PUNCTUALITY_SQL
from railspark.sources import bronze, tables
from railspark.streaming import disruptions as board_mod
from railspark.streaming import live as live_mod
from railspark.streaming.gold import start_gold_refresh
from railspark.streaming.ingest import start_ingest
from railspark.streaming.newest import start
from railspark.streaming.sources import folder_stream, run_to_end


def land(spark, runs, folder, files):
    """Copy the records of the given landed files into ``folder`` as one Parquet file each."""
    for name in files:
        target = os.path.join(folder, name.replace("/", "_") + ".parquet")
        runs.where(F.col("landed_file") == name).coalesce(1).write.parquet(target)


def test_ingest_stream_equals_batch_across_restart(spark, out_dir):
    folder = data_dir("sf0.001")
    runs = tables.train_runs(spark, folder)
    files = [r[0] for r in runs.select("landed_file", "landed_at").distinct().orderBy("landed_at").collect()]
    landing_dir = f"{out_dir}/landing"
    os.makedirs(landing_dir)
    # The corrected files arrive first here and the originals later: older files must not win.
    corrected = [f for f in files if ".v2." in f]
    first = corrected + files[:10]
    land(spark, runs, landing_dir, first)
    root, ckpt = f"{out_dir}/out", f"{out_dir}/ckpt"
    query, job = start_ingest(folder_stream(spark, landing_dir, "train_runs", max_files=3), root, ckpt)
    run_to_end(query)
    land(spark, runs, landing_dir, [f for f in files if f not in first])
    query, job = start_ingest(folder_stream(spark, landing_dir, "train_runs", max_files=4), root, ckpt)
    run_to_end(query)
    assert_same(job.bronze(), duck(folder), stops.BRONZE_STOPS_SQL, "stream ingest")


def test_gold_stream_equals_batch(spark, out_dir):
    folder = data_dir("sf0.001")
    runs = tables.train_runs(spark, folder)
    files = [r[0] for r in runs.select("landed_file").distinct().collect()]
    landing_dir = f"{out_dir}/landing"
    os.makedirs(landing_dir)
    land(spark, runs, landing_dir, files)
    query, job = start_gold_refresh(
        folder_stream(spark, landing_dir, "train_runs", max_files=8), tables.stations(spark, folder), f"{out_dir}/o", f"{out_dir}/c"
    )
    run_to_end(query)
    assert_same(job.daily(), duck(folder), DAILY_PUNCTUALITY_SQL, "stream gold")
    assert rows_of_spark(job.stations()) == rows_of_spark(jobs.station_punctuality(spark, folder))


def test_live_and_board_streams_match_reference(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    assert_same(jobs.stream_live_trains(spark, folder), con, live_mod.STREAM_LIVE_TRAINS_SQL, "live")
    assert_same(jobs.stream_disruptions(spark, folder), con, board_mod.STREAM_DISRUPTIONS_SQL, "board")
    assert bronze.read_bronze(spark, f"{folder}/none").count() == 0


def test_live_table_ignores_older_snapshots(spark, out_dir):
    import datetime as dt

    from railspark import schemas

    # Made-up position snapshots for the test.
    def snap(name, hour, trains):
        rows = [(name, dt.datetime(2024, 3, 15, hour, 0), n, 50, {"coordinates": [25.0, 60.0]}) for n in trains]
        return spark.createDataFrame(rows, schemas.POSITION)

    landing_dir = f"{out_dir}/positions"
    os.makedirs(landing_dir)
    names = spark.createDataFrame([], "station_code string, station_name string")
    summary = spark.createDataFrame([], "departureDate string, trainNumber int, trainType string, label string, origin string, destination string, arrival string")
    job = live_mod.LiveTable(spark, f"{out_dir}/o", summary, names)

    def feed(df, leg):
        df.coalesce(1).write.parquet(f"{landing_dir}/{leg}")
        run_to_end(
            start(folder_stream(spark, landing_dir, "train_positions"), job, f"{out_dir}/ckpt")
        )

    feed(snap("s10", 10, [1, 2]), "a")
    assert sorted(r.trainNumber for r in job.table().collect()) == [1, 2]
    feed(snap("s09", 9, [3]), "b")
    assert sorted(r.trainNumber for r in job.table().collect()) == [1, 2]
    feed(snap("s10b", 10, [4]), "c")
    assert sorted(r.trainNumber for r in job.table().collect()) == [1, 2, 4]
    feed(snap("s11", 11, [5]), "d")
    assert [(r.trainNumber, r.label) for r in job.table().collect()] == [(5, "5")]
