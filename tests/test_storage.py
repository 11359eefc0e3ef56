"""Storage behaviour: partition replacement, round trips, merges and guarded refreshes."""

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from builders import LANDED, run, runs_df, stations_df, stop
from conftest import data_dir
from railspark import jobs
from railspark.operators import quality
from railspark.plans import versions, warehouse
from railspark.sources import bronze, landing, staging, tables


def snapshot(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(root, f)
                out[os.path.relpath(full, path)] = hashlib.sha256(open(full, "rb").read()).hexdigest()
    return out


def test_rerun_day_leaves_other_days_untouched(spark, out_dir):
    runs = landing.read_runs(tables.train_runs(spark, data_dir("sf0.001")))
    b, q = f"{out_dir}/b", f"{out_dir}/q"
    bronze.ingest_runs_bronze(runs, b, q)
    before = snapshot(b)
    counts = {r.departureDate: r.rows for r in bronze.rerun_bronze_day(runs, b, q, "2024-03-12").collect()}
    after = snapshot(b)
    day = "departureDate=2024-03-12"
    assert {k: v for k, v in before.items() if not k.startswith(day)} == {
        k: v for k, v in after.items() if not k.startswith(day)
    }
    full = bronze.day_counts(bronze.read_bronze(spark, b)).collect()
    assert counts == {r.departureDate: r.rows for r in full}
    # A day with no landed file keeps the old partition.
    bronze.rerun_bronze_day(runs, b, q, "2023-01-01")
    assert snapshot(b) == after


def test_bronze_quarantines_stray_days_and_skips_empty_input(spark, out_dir):
    rows = [
        run(1, [stop("AAA")]),
        run(2, [stop("BBB")], day="2024-03-14", version=3, landed_file="landing/c00/trains_2024-03-15.json"),
        run(3, [stop("CCC")], day=None, landed_file="landing/c00/trains_2024-03-15.json"),
    ]
    runs = landing.read_runs(runs_df(spark, rows))
    b, q = f"{out_dir}/b", f"{out_dir}/q"
    got = bronze.ingest_runs_bronze(runs, b, q)
    assert [r.trainNumber for r in got.collect()] == [1]
    assert sorted(r.trainNumber for r in spark.read.parquet(q).collect()) == [2, 3]
    before = snapshot(b)
    bronze.ingest_runs_bronze(runs.limit(0), b, q)
    assert snapshot(b) == before


def test_bad_service_day_fails_before_replacing(spark, out_dir):
    good = landing.read_runs(runs_df(spark, [run(1, [stop("AAA")])]))
    b, q = f"{out_dir}/b", f"{out_dir}/q"
    bronze.ingest_runs_bronze(good, b, q)
    before = snapshot(b)
    bad = landing.read_runs(
        runs_df(spark, [run(1, [stop("AAA")], day="2024-13-45", landed_file="landing/c00/trains_2024-03-15.json")])
    )
    with pytest.raises(Exception):
        bronze.ingest_runs_bronze(bad, b, q)
    assert snapshot(b) == before


def test_staging_round_trip_keeps_everything(spark, out_dir):
    rows = [
        run(1, [stop("ÄÖÅ"), stop("B", causes=[{"categoryCode": "X", "detailedCategoryCode": None}])]),
        run(1, [stop("ÄÖÅ"), stop("B", causes=[{"categoryCode": "X", "detailedCategoryCode": None}])]),
        run(2, []),
    ]
    runs = landing.read_runs(runs_df(spark, rows))
    staging.write_staging(runs, out_dir)
    back = staging.read_staging(spark, out_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, runs.collect()))


def test_staged_text_is_compressed(spark, out_dir):
    staging.write_staging(landing.read_runs(runs_df(spark, [run(1, [stop("A")] * 200)])), out_dir)
    files = glob.glob(f"{out_dir}/file_day=*/part-*")
    assert files and all(os.path.getsize(f) < 4000 for f in files)  # over 50,000 as plain text


def test_merge_keeps_highest_version_and_is_idempotent(spark, out_dir):
    later = LANDED.replace(day=20)
    rows = [
        run(1, [stop("A")], version=5),
        run(1, [stop("B")], version=3, landed_at=later, landed_file="landing/c00/trains_2024-03-15.v2.json"),
        run(2, [stop("C")], version=1),
        run(2, [stop("D")], version=2, landed_at=later, landed_file="landing/c00/trains_2024-03-15.v2.json"),
        run(9, [stop("E")], day=None),
    ]
    runs = runs_df(spark, rows)
    path = f"{out_dir}/runs"
    versions.merge_run_versions(runs, path)
    first = {r.trainNumber: (r.version, r.timeTableRows[0].stationShortCode) for r in versions.read_store(spark, path).collect()}
    assert first == {1: (5, "A"), 2: (2, "D")}
    versions.merge_batch(path, runs.where(F.col("landed_at") == F.lit(LANDED)))
    again = {r.trainNumber: (r.version, r.timeTableRows[0].stationShortCode) for r in versions.read_store(spark, path).collect()}
    assert again == first


def test_refresh_raw_keeps_old_tables_on_key_failure(spark, out_dir):
    wh = warehouse.Warehouse(spark, out_dir)
    stations = stations_df(spark, [("AAA", "Aaa", 1, "STATION", "FI", True, 60.0, 25.0)])
    warehouse.ingest(wh, runs_df(spark, [run(1, [stop("AAA")])]), stations)
    warehouse.refresh_raw(wh)
    old = spark.catalog.getTable("raw.fact_train_stops")
    conflicting = [run(1, [stop("AAA")], train_type="IC"), run(1, [stop("AAA")], train_type="S")]
    wh2 = warehouse.Warehouse(spark, f"{out_dir}/second")
    warehouse.ingest(wh2, runs_df(spark, conflicting), stations)
    with pytest.raises(quality.QualityCheckFailed):
        warehouse.refresh_raw(wh2)
    assert spark.catalog.getTable("raw.fact_train_stops").description == old.description
    assert spark.table("raw.dim_trains").count() == 1


def test_stops_of_a_run_are_stored_side_by_side(spark, out_dir):
    wh = warehouse.Warehouse(spark, f"{out_dir}/wh")
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    warehouse.ingest(wh, runs_df(spark, [run(n, [stop(c) for c in codes]) for n in range(1, 9)]), stations_df(spark, []))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        warehouse.refresh_raw(wh)
    finally:
        spark.conf.set(setting, before)
    fact = wh.table("raw", "fact_train_stops")
    assert fact.count() == 48
    assert fact.select("train_key", F.input_file_name()).distinct().count() == 8


def test_build_warehouse_checks_pass_and_layers_rebuild(spark, out_dir):
    report = jobs.build_warehouse(spark, data_dir("sf0.001"), location=out_dir).collect()
    assert len(report) == 27 and all(r.failures == 0 for r in report)
    only_gold = jobs.build_warehouse(spark, data_dir("sf0.001"), only="gold", location=out_dir).collect()
    assert len(only_gold) == 27
    # Another warehouse of the session neither checks nor counts these tables.
    assert jobs.build_warehouse(spark, data_dir("sf0.001"), only="bronze").collect() == []
    other = warehouse.Warehouse(spark, f"{out_dir}-other")
    counts = {r.layer_name: r.row_count for r in warehouse.layer_counts(other, tables.landed_files(spark, data_dir("sf0.001"))).collect()}
    assert counts.pop("staging_files") > 0 and set(counts.values()) == {None}
    counts = {r.layer_name: r.row_count for r in jobs.layer_counts(spark, data_dir("sf0.001")).collect()}
    assert counts["silver.fact_train_stops"] == counts["raw.fact_train_stops"] > 0


def test_landed_json_arrays_read_with_fixed_schema(spark, out_dir):
    import json

    # Made-up feed files for the test: two runs in one day file, one station.
    runs = [
        {"trainNumber": 1, "departureDate": "2024-03-15", "trainType": "IC", "version": 7, "cancelled": False,
         "timeTableRows": [{"stationShortCode": "ÄÄ", "type": "DEPARTURE", "scheduledTime": "2024-03-15T06:24:00.000Z",
                            "causes": [{"categoryCode": "X"}], "unknownField": 1}]},
        {"trainNumber": 2, "departureDate": "2024-03-15", "timeTableRows": []},
    ]
    os.makedirs(f"{out_dir}/c00")
    with open(f"{out_dir}/c00/trains_2024-03-15.json", "w", encoding="utf-8") as fh:
        json.dump(runs, fh, indent=2, ensure_ascii=False)
    with open(f"{out_dir}/c00/notes.txt", "w") as fh:
        fh.write("not a feed file")
    with open(f"{out_dir}/stations.json", "w", encoding="utf-8") as fh:
        json.dump([{"stationShortCode": "HKI", "stationName": "Helsinki", "latitude": 60.17, "longitude": 24.94}], fh)
    got = staging.read_landed_json(spark, f"{out_dir}/c00").orderBy("trainNumber").collect()
    assert [r.trainNumber for r in got] == [1, 2]
    assert got[0].timeTableRows[0].stationShortCode == "ÄÄ" and got[0].version == 7
    assert got[0].landed_file.endswith("trains_2024-03-15.json") and got[1].timeTableRows == []
    st = staging.read_stations_json(spark, f"{out_dir}/stations.json").collect()
    assert [(r.stationShortCode, r.stationUICCode) for r in st] == [("HKI", None)]
    with open(f"{out_dir}/c00/trains_2024-03-16.json", "w") as fh:
        fh.write('[{"trainNumber": 3, "timeTableRows": [')
    with pytest.raises(Exception):
        staging.read_landed_json(spark, f"{out_dir}/c00").collect()


def test_landing_listing_feeds_select_days(spark, out_dir):
    root = f"{out_dir}/landing"
    os.makedirs(f"{root}/c00")
    # Made-up landing files for the test, including names that are not day files.
    for name in ["trains_2024-03-12.json", "trains_2024-03-12.v2.json", "trains_latest.json", "trains_2024-02-30.json",
                 "trains_2024-03-13.json.tmp"]:
        with open(f"{root}/c00/{name}", "w") as fh:
            fh.write("[]")
    listing = landing.list_landing(spark, root)
    paths = sorted(r.path for r in listing.collect())
    assert "landing/c00/trains_2024-03-12.json" in paths and len(paths) == 5
    days = landing.select_days(listing).collect()
    assert [(r.folder, str(r.file_day), r.files) for r in days] == [("landing/c00", "2024-03-12", 2)]
