"""Invariants over the test tables: consistent counts, bounded figures, partition independence."""

from collections import Counter

from conftest import data_dir
from oracle import rows_of_spark
from railspark import jobs


def test_counts_and_percentages_are_consistent(spark):
    folder = data_dir("sf0.01")
    for r in jobs.station_punctuality(spark, folder).collect():
        assert r.on_time_count + r.late_count <= r.stop_count >= 10
        assert 0.0 <= r.punctuality_pct <= 100.0
    daily = jobs.daily_punctuality(spark, folder).collect()
    for r in daily:
        assert r.on_time_stops + r.late_stops <= r.total_stops and r.cancelled_stops <= r.total_stops
        assert r.total_trains <= r.total_stops
    by_day = Counter()
    for r in jobs.category_punctuality(spark, folder).collect():
        by_day[r.departure_date] += r.stops
    assert by_day == {r.departure_date: r.total_stops for r in daily}


def test_distribution_totals(spark):
    folder = data_dir("sf0.01")
    n = jobs.delay_sample(spark, folder).count()
    assert sum(r["count"] for r in jobs.delay_histogram(spark, folder).collect()) == n
    cdf = sorted(jobs.delay_cdf(spark, folder).collect(), key=lambda r: r.delay)
    assert sum(r["count"] for r in cdf) == n and abs(cdf[-1].cumulative_pct - 100.0) < 1e-9
    assert jobs.delay_stats(spark, folder).first().n == n


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    names = ["station_punctuality", "daily_punctuality", "disruptions", "route_stops", "weekday_profile", "check_unique"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = {n: rows_of_spark(getattr(jobs, n)(spark, folder)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = {n: rows_of_spark(getattr(jobs, n)(spark, folder)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_rerunning_a_job_changes_nothing(spark):
    folder = data_dir("sf0.001")
    assert rows_of_spark(jobs.build_warehouse(spark, folder)) == rows_of_spark(jobs.build_warehouse(spark, folder))
