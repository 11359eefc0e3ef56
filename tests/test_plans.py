"""Physical plans: lookups broadcast, day filters prune, hot keys cut map-side, no Python."""

import pytest

from railspark import jobs
from railspark.operators import live, quality
from railspark.sources import bronze, landing, tables

from conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_query_plan(spark):
    folder = data_dir("sf0.001")
    for name in ["station_punctuality", "daily_punctuality", "disruptions", "route_stops", "live_trains", "delay_histogram"]:
        text = plan(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_station_lookup_is_broadcast(spark):
    text = plan(jobs.station_punctuality(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_dedupe_limits_groups_before_the_shuffle(spark):
    df = jobs.dedupe_stops(spark, data_dir("sf0.001"))
    df.count()
    assert "WindowGroupLimit" in plan(df)


def test_day_filter_prunes_bronze_partitions(spark, out_dir):
    runs = landing.read_runs(tables.train_runs(spark, data_dir("sf0.001")))
    bronze.ingest_runs_bronze(runs, f"{out_dir}/b", f"{out_dir}/q")
    df = bronze.read_bronze(spark, f"{out_dir}/b").where("departureDate = DATE'2024-03-12'")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departureDate" in text
    assert df.count() > 0


def test_newest_file_choice_does_not_shuffle_runs(spark):
    text = plan(jobs.read_runs(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_runs_are_not_shuffled_however_large_their_table(spark):
    """With no table small enough to broadcast by its estimated size, as on large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.read_runs(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_runs_are_read_in_parts_that_fit_memory(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for asked, used in (("128m", str(tables.RUN_SPLIT_BYTES)), ("1m", "1m")):
            spark.conf.set(setting, asked)
            tables.train_runs(spark, data_dir("sf0.001"))
            assert spark.conf.get(setting) == used
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize(
    "query",
    [
        jobs.station_detail,
        jobs.check_relationships,
        jobs.dim_trains,
        jobs.route_punctuality,
        jobs.route_stops,
        jobs.disruptions,
        jobs.filter_live,
        jobs.live_trains,
        jobs.sampled_delay_histogram,
        jobs.check_accepted_values,
        jobs.dim_date,
        jobs.route_path,
        jobs.disruption_status,
        jobs.delay_band,
    ],
)
def test_queries_join_no_runs_by_shuffling_them(spark, query):
    """With no table small enough to broadcast by its estimated size, as on large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(query(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [landed_file" not in text


def test_live_trains_shuffle_no_stops_of_runs(spark):
    runs = jobs.current_day_runs(spark, data_dir("sf0.001"))
    summary = live.current_summary(runs)
    assert "timeTableRows" not in plan(summary).split("Exchange hashpartitioning")[0]
    assert sorted(summary.collect()) == sorted(live.run_summary(live.current_runs(runs)).collect())


def test_bronze_is_written_without_keeping_the_unfolded_stops(spark, out_dir, monkeypatch):
    """A run record takes far less room than its stops, so it is read again rather than the stops being kept."""
    plans, write = [], bronze._write_days
    monkeypatch.setattr(bronze, "_write_days", lambda df, *rest: (plans.append(plan(df)), write(df, *rest)))
    runs = landing.read_runs(tables.train_runs(spark, data_dir("sf0.001")))
    bronze.ingest_runs_bronze(runs, f"{out_dir}/b", f"{out_dir}/q")
    assert len(plans) == 2 and not any("InMemoryTableScan" in text for text in plans)


@pytest.mark.parametrize("query", [jobs.disruptions, jobs.disruption_status])
def test_disruptions_read_only_the_stop_fields_they_need(spark, query):
    assert "commercialTrack" not in plan(query(spark, data_dir("sf0.001")))


def test_repeated_keys_shuffle_one_row_per_run_unless_in_doubt(spark):
    stops = spark.range(0, 4000, 1, 4).selectExpr("concat(id div 100, '_2024-03-12_S', id % 100, '_ARRIVAL') AS stop_id")
    unique = quality.repeated_keys(stops, "stop_id")
    assert unique.collect() == []
    assert "Exchange hashpartitioning(stop_id" not in plan(unique).split("Initial Plan")[0]
    again = stops.where("stop_id = '7_2024-03-12_S5_ARRIVAL'")
    nulls = spark.sql("SELECT CAST(NULL AS STRING) AS stop_id FROM range(2)")
    found = quality.repeated_keys(stops.unionByName(again).unionByName(again).unionByName(nulls), "stop_id")
    assert [tuple(r) for r in found.collect()] == [("7_2024-03-12_S5_ARRIVAL", 3)]
