"""The stored warehouse: updates by day, failed runs, reopening and retiring versions."""

import datetime as dt
import os

import pytest
from builders import run, runs_df, stations_df, stop
from conftest import data_dir

from railspark import jobs
from railspark.operators import quality
from railspark.plans.store import WAREHOUSE_TABLES, Store, day_summary, version_counts

EARLY, LATE = dt.datetime(2024, 3, 16, 3), dt.datetime(2024, 3, 20, 3)
STATIONS = [("AAA", "Aaa", 1, "STATION", "FI", True, 60.0, 25.0)]


def landed(day, number, diff=0, at=EARLY, version="", **more):
    stops = [stop(s, "ARRIVAL", f"{day}T08:00:00.000Z", f"{day}T08:05:00.000Z", diff) for s in ("AAA", "BBB")]
    return run(number, stops, day=day, landed_file=f"landing/c00/trains_{day}{version}.json", landed_at=at, **more)


FIRST = [landed("2024-03-14", 1), landed("2024-03-14", 2, 9), landed("2024-03-15", 3)]
# Train 2 is gone from the corrected file of the 14th; the 16th is new.
LATER = [landed("2024-03-14", 1, 7, LATE, ".v2"), landed("2024-03-16", 4, 5, LATE)]


def rows(version, name):
    return sorted(map(repr, version.table(name).collect()))


def paths(version, day):
    return {p for table, d, p in version.parts if d == day}


def test_updated_tables_equal_a_full_rebuild(spark, out_dir):
    stations = stations_df(spark, STATIONS)
    store = Store(spark, f"{out_dir}/a")
    before, days = store.update(runs_df(spark, FIRST), stations)
    assert days == [dt.date(2024, 3, 14), dt.date(2024, 3, 15)]
    after, days = store.update(runs_df(spark, FIRST + LATER), stations)
    assert days == [dt.date(2024, 3, 14), dt.date(2024, 3, 16)]
    assert sorted(map(tuple, day_summary(after, days).collect())) == [
        (dt.date(2024, 3, 14), 2, 2, True), (dt.date(2024, 3, 15), 2, 0, False), (dt.date(2024, 3, 16), 2, 2, True),
    ]
    whole, _ = Store(spark, f"{out_dir}/b").update(runs_df(spark, FIRST + LATER), stations)
    for name in WAREHOUSE_TABLES:
        assert rows(after, name) == rows(whole, name), name
    assert paths(after, dt.date(2024, 3, 15)) == paths(before, dt.date(2024, 3, 15))
    assert paths(after, dt.date(2024, 3, 14)).isdisjoint(paths(before, dt.date(2024, 3, 14)))
    again, days = store.update(runs_df(spark, FIRST + LATER), stations)
    assert (again.number, days) == (after.number, [])


def test_failed_update_changes_nothing(spark, out_dir):
    stations = stations_df(spark, STATIONS)
    store = Store(spark, out_dir)
    store.update(runs_df(spark, FIRST), stations)
    conflict = [landed("2024-03-16", 5, at=LATE), landed("2024-03-16", 5, at=LATE, train_type="S")]
    with pytest.raises(quality.QualityCheckFailed):
        store.update(runs_df(spark, FIRST + conflict), stations)
    assert [v.number for v in store.versions()] == [1]
    assert store.latest().table("silver.fact_train_stops").count() == 6
    _, days = store.update(runs_df(spark, FIRST + LATER), stations)
    assert days == [dt.date(2024, 3, 14), dt.date(2024, 3, 16)]


def test_versions_reopen_and_retire(spark, out_dir):
    stations = stations_df(spark, STATIONS)
    store = Store(spark, out_dir)
    assert store.latest() is None and store.versions() == []
    for as_of in (EARLY, LATE):
        store.update(runs_df(spark, FIRST + LATER), stations, as_of=as_of)
    reopened = Store(spark.newSession(), out_dir)
    gold = reopened.rebuild_gold()
    assert gold.number == 3
    for name in WAREHOUSE_TABLES:
        assert rows(gold, name) == rows(store.versions()[1], name), name
    first = store.versions()[0]
    # A session deletes only what it made itself.
    assert reopened.keep_newest(1) and [v.number for v in store.versions()] == [1, 2, 3]
    assert store.keep_newest(1) == [] and [v.number for v in store.versions()] == [3]
    assert not any(os.path.exists(p) for p in paths(first, dt.date(2024, 3, 14)))
    assert os.path.exists(next(iter(paths(first, dt.date(2024, 3, 15)))))
    assert {r["row_count"] for r in version_counts(reopened).where("table_name = 'silver.fact_train_stops'").collect()} == {6}


def test_nothing_landed_yet(spark, out_dir):
    assert Store(spark, out_dir).update(runs_df(spark, []), stations_df(spark, STATIONS)) == (None, [])


def test_kept_versions_of_the_landed_tables(spark):
    found = jobs.warehouse_versions(spark, data_dir("sf0.001")).collect()
    assert {(r["version"], r["is_current"]) for r in found} == {(2, False), (3, True)} and len(found) == 20
    facts = {r["version"]: r["row_count"] for r in found if r["table_name"] == "silver.fact_train_stops"}
    assert facts[3] == jobs.fact_stops(spark, data_dir("sf0.001")).count() > facts[2] > 0
