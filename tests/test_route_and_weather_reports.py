"""Typical times, route delay profiles, train lookup, weather and published figures, on cases worked out by hand."""

import datetime as dt

from builders import run, runs_df, stop
from conftest import data_dir

from railspark import jobs, schemas
from railspark.operators import official, routes, typical, weather

UTC = dt.timezone.utc


def at(day, clock):
    return dt.datetime.fromisoformat(f"2024-03-{day:02d}T{clock}").replace(tzinfo=UTC)


def calls(spark, rows):
    schema = "station_code string, departure_date date, train_number int, stop_type string, commercial_stop boolean, scheduled_time timestamp, actual_time timestamp"
    return spark.createDataFrame([(s, dt.date(2024, 3, d), 1, kind, commercial, planned, seen) for s, d, kind, commercial, planned, seen in rows], schema)


def test_typical_times_run_past_midnight_and_across_clock_changes(spark):
    rows = [
        # Helsinki is two hours ahead: 23:50 on the day itself and 00:20 on the day after.
        ("LATE", 4, "ARRIVAL", True, at(4, "21:50"), at(4, "21:51:59")),
        ("LATE", 11, "ARRIVAL", True, at(11, "22:20"), None),
        ("LATE", 18, "ARRIVAL", None, at(18, "10:00"), None),
        # Clocks go forward on 31 March: 06:30 is 04:30 UTC a week earlier and 03:30 UTC on the day.
        ("SUN", 24, None, True, at(24, "04:30"), None),
        ("SUN", 31, None, True, at(31, "03:30"), None),
    ]
    found = typical.station_typical_times(calls(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [
        ("LATE", 1, 1, "ARRIVAL", 2, 1, "00:05", "23:51"),
        ("SUN", 7, 1, None, 2, 0, "06:30", None),
    ]


def test_route_delay_profile_counts_each_run_once(spark):
    quiet = [stop("A", "DEPARTURE", diff=0), stop("B", diff=3), stop("C", diff=-1)]
    late = [stop("A", "DEPARTURE", diff=2), stop("B", diff=5), stop("B", "DEPARTURE", diff=9), stop("C", diff=9)]
    unseen = [stop("A", "DEPARTURE", diff=7, actual="junk"), stop("B", diff=None), stop("C", diff=4), stop(None, diff=50)]
    current = runs_df(spark, [run(1, quiet), run(2, late), run(3, unseen[:3]), run(4, [])])
    found = {r["station_code"]: tuple(r)[4:] for r in routes.route_delay_profile(current).collect()}
    assert found == {"A": (0, 2, 1.0, 0, 0), "B": (1, 2, 5.0, 1, 1), "C": (2, 3, 4.0, 1, 1)}
    unnamed = routes.route_delay_profile(runs_df(spark, [run(5, unseen, train_type=None)])).collect()
    assert [tuple(r) for r in unnamed] == [(None, "A", "", "C", 2, 1, 4.0, 1, 1)]


def test_runs_that_become_late_also_peak(spark):
    profile = jobs.route_delay_profile(spark, data_dir("sf0.001"))
    sums = profile.groupBy("train_type", "origin", "destination").sum("became_late", "peaked").collect()
    assert sums and all(r[3] == r[4] for r in sums)


def test_live_train_is_found_at_any_speed_with_its_stops(spark):
    live = spark.createDataFrame(
        # The first snapshot is taken after midnight in Helsinki, on the day of the second run.
        [(at(14, "22:30"), 29, "IC29", 0), (at(14, "12:00"), 29, "IC29", None), (at(14, "12:00"), 7, "7", 80), (at(14, "12:00"), 29, "IC29", None)],
        "snapshot_time timestamp, trainNumber int, label string, speed int",
    )
    stops = [
        ("2024-03-14", 29, 2, "Tampere", "10:30", "10:30", 0, True), ("2024-03-14", 29, 1, "Helsinki", "08:31", "08:35", 4, True),
        ("2024-03-14", 29, 10, "Oulu", "14:00", None, 0, False), ("2024-03-14", 29, 3, "Seinäjoki", "12:02", "12:00", -2, True),
        ("2024-03-15", 29, 1, "Helsinki", None, None, 0, False),
    ]
    route = spark.createDataFrame(stops, "departureDate string, trainNumber int, seq int, station_name string, scheduled string, actual string, diff int, is_past boolean")
    found = [[tuple(s) for s in r["stops"]] for r in routes.find_live_train(live, route, "IC29").orderBy("snapshot_time").collect()]
    day = [("Helsinki", "08:35 (+4 min)"), ("Tampere", "10:30 (0 min)"), ("Seinäjoki", "12:00 (-2 min)"), ("Oulu", "14:00")]
    assert found == [day, day, [("Helsinki", "")]]
    assert routes.find_live_train(live, route, "ic29").collect() == []
    assert [r["stops"] for r in routes.find_live_train(live, route).where("label = '7'").collect()] == [[]]


def arrivals(spark, rows):
    schema = "station_code string, departure_date date, actual_time timestamp, stop_type string, commercial_stop boolean, cancelled boolean, is_late boolean, difference_minutes int, train_category string"
    return spark.createDataFrame([(s, seen.date(), seen, "ARRIVAL", True, False, late, delay, category) for s, seen, late, delay, category in rows], schema)


def test_weather_is_that_of_the_nearest_station_in_the_past_hour(spark):
    coords = spark.createDataFrame([("X", 60.0, 25.0), ("Y", 66.0, 25.0)], "station_code string, latitude double, longitude double")
    # Stations 3 and 5 share a place; 9 has no longitude. At this latitude 26 east is nearer than 61 north.
    places = [(5, "a", 60.0, 26.0), (3, "b", 60.0, 26.0), (4, "c", 61.0, 25.0), (9, "d", 60.0, None)]
    nan = float("nan")
    seen = [
        (3, at(5, "07:00"), 9.0, 0.0, 5), (3, at(5, "08:00"), -1.0, nan, None), (3, at(5, "08:00"), -1.0, nan, None), (3, at(5, "09:00"), 1.0, 0.0, None),
        (5, at(5, "08:00"), 9.0, 9.0, 9),
    ]
    fact = arrivals(spark, [
        ("X", at(5, "08:00"), False, 0, "c"),  # sees 08:00, no longer 07:00
        ("X", at(5, "08:59"), True, 9, "c"),  # sees 08:00
        ("X", at(5, "09:30"), False, 0, "c"),  # sees 09:00
        ("X", at(5, "12:00"), False, 0, "c"),  # nothing observed
        ("Z", at(5, "08:00"), False, 0, "c"),  # unknown place
    ])
    found = weather.weather_punctuality(
        fact, coords, spark.createDataFrame(places, schemas.WEATHER_STATION), spark.createDataFrame(seen, schemas.WEATHER_OBSERVATION)
    )
    assert sorted(map(tuple, found.collect())) == [("X", "frost", 3, 2, 50.0, 1, 100.0, -50.0), ("X", "rain", 3, 0, None, 1, 100.0, None)]


def test_weather_needs_no_cross_join(spark):
    plan = jobs.weather_punctuality(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_published_figures_are_compared_at_their_own_limit(spark):
    fact = arrivals(spark, [
        ("X", at(5, "08:00"), False, 2, "Commuter"), ("X", at(5, "09:00"), True, 5, "Commuter"), ("X", at(6, "08:00"), True, 6, "Commuter"),
        ("X", at(6, "09:00"), None, None, "Commuter"), ("X", at(7, "08:00"), False, 0, None),
    ])
    figures = [
        (1, "2024-03", "Commuter", 3, 90.0, at(1, "00:00")), (2, "2024-03", "Commuter", 5, 80.5, at(9, "00:00")), (4, "2024-03", "Cargo", 15, 70.0, at(1, "00:00")),
        (5, "2024-03", "Cargo", 15, None, at(1, "00:00")),
    ]
    found = official.official_comparison(fact, spark.createDataFrame(figures, schemas.OFFICIAL_FIGURE)).collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("2024-03", "Cargo", None, 15, 0, None, None, None),
        ("2024-03", "Commuter", 80.5, 5, 4, 25.0, 50.0, -30.5),
        ("2024-03", None, None, None, 1, 100.0, None, None),
    ]
