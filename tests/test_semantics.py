"""Edge cases of the punctuality model on small hand-built runs (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import run, runs_df, stations_df, stop, two_runs
from railspark.operators import distribution, live, model, punctuality, quality, routes, stops
from railspark.sources import landing


def chain(runs):
    bronze = stops.bronze_stops(landing.read_runs(runs))
    valid = stops.valid_stops(bronze)
    deduped = stops.dedupe_stops(valid)
    return bronze, valid, model.fact_stops(model.raw_fact_stops(deduped))


def test_two_runs_through_the_model(spark):
    runs = two_runs(spark)
    bronze, valid, fact = chain(runs)
    assert bronze.count() == 3
    assert bronze.where("trainNumber = 2").select("stop_seq", "stationShortCode").first() == (None, None)
    assert fact.count() == 2
    assert [r[0] for r in model.dim_trains(valid).select("train_key").collect()] == ["1_2024-03-15"]
    d = model.dim_date(valid).first()
    assert (d.day_name, d.day_of_week, d.week_number, d.is_weekend) == ("Friday", 5, 11, False)
    late = {r.stop_id: r.is_late for r in fact.collect()}
    assert late == {"1_2024-03-15_TPE_ARRIVAL": True, "1_2024-03-15_HKI_DEPARTURE": False}
    daily = punctuality.daily_punctuality(fact).first()
    assert (daily.total_trains, daily.total_stops, daily.punctuality_pct, daily.avg_delay_minutes) == (1, 1, 0.0, 4.0)
    dim = model.dim_stations(stations_df(spark, [("HKI", "Helsinki", None, "STATION", "FI", True, 60.17, 24.94)]))
    assert punctuality.station_punctuality(fact, dim).count() == 0


def fourteen_runs(spark):
    """Ten measured arrivals at AAA plus a cancelled, a departure, a non-commercial and an unobserved stop."""
    delays = [-2, 0, 0, 1, 3, 3, 4, 10, 30, None]
    rows = [run(i + 1, [stop("AAA", diff=d)]) for i, d in enumerate(delays)]
    rows.append(run(11, [stop("AAA", diff=20, cancelled=True)]))
    rows.append(run(12, [stop("AAA", "DEPARTURE", diff=50)]))
    rows.append(run(13, [stop("AAA", diff=7, commercial=False)]))
    rows.append(run(14, [stop("AAA", actual=None, diff=9)]))
    return runs_df(spark, rows)


def test_station_and_daily_punctuality_edge_cases(spark):
    _, _, fact = chain(fourteen_runs(spark))
    dim = model.dim_stations(stations_df(spark, [("AAA", "Aaa", 1, "STATION", "FI", True, 60.0, 25.0)]))
    s = punctuality.station_punctuality(fact, dim).first()
    assert (s.stop_count, s.on_time_count, s.late_count, s.punctuality_pct) == (10, 6, 3, 60.0)
    assert (s.avg_delay_minutes, s.max_delay_minutes, s.median_delay_minutes) == (8.5, 30, 3.0)
    d = punctuality.daily_punctuality(fact).first()
    assert (d.total_trains, d.total_stops, d.on_time_stops, d.late_stops, d.cancelled_stops) == (11, 11, 6, 4, 1)
    assert (d.punctuality_pct, d.avg_delay_minutes) == (54.5, 10.1)
    o = punctuality.overview(fact).first()
    assert (o.days, o.runs, o.stops, o.avg_delay_minutes) == (1, 13, 13, 14.2)
    st = distribution.delay_stats(distribution.delay_sample(fact)).first()
    assert (st.n, st.median, round(st.p95, 6), st.pct_over_threshold) == (11, 3.0, 25.0, 45.5)


def test_station_floor(spark):
    rows = [run(i + 1, [stop("AAA", diff=d)]) for i, d in enumerate([-2, 0, 0, 1, 3, 3, 4, 10, 30])]
    _, _, fact = chain(runs_df(spark, rows))
    dim = model.dim_stations(stations_df(spark, [("AAA", "Aaa", 1, "STATION", "FI", True, 60.0, 25.0)]))
    assert punctuality.station_punctuality(fact, dim).count() == 0


def test_bad_time_text_is_null_and_bad_day_fails(spark):
    runs = runs_df(spark, [run(1, [stop("AAA", actual="junk")])])
    _, _, fact = chain(runs)
    assert fact.first().actual_time is None
    bad = runs_df(spark, [run(1, [stop("AAA")], day="2024-13-45", landed_file="landing/c00/trains_2024-03-15.json")])
    with pytest.raises(Exception):
        stops.parse_times(stops.flatten_stops(bad)).collect()


def test_dedupe_prefers_observed_then_later(spark):
    observed_first = [stop("AAA", diff=1), stop("AAA", actual=None, diff=2)]
    both_unobserved = [stop("BBB", actual=None, diff=1), stop("BBB", actual=None, diff=2)]
    runs = runs_df(spark, [run(1, observed_first), run(2, both_unobserved)])
    got = {r.trainNumber: (r.differenceInMinutes, r.stop_seq) for r in chain(runs)[1].transform(stops.dedupe_stops).collect()}
    assert got == {1: (1, 0), 2: (2, 1)}


def test_calendar_edges(spark):
    days = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 3, 17),)], "date_day date")
    got = {r.date_day: r for r in model.calendar(days).collect()}
    assert (got[dt.date(2024, 12, 30)].year, got[dt.date(2024, 12, 30)].week_number) == (2024, 1)
    sun = got[dt.date(2024, 3, 17)]
    assert (sun.day_name, sun.day_of_week, sun.is_weekend) == ("Sunday", 7, True)


def test_helsinki_arrival_across_daylight_saving(spark):
    rows = [
        run(1, [stop("AAA", "DEPARTURE"), stop("BBB", scheduled="2024-03-31T00:59:00.000Z")], day="2024-03-30"),
        run(2, [stop("AAA", "DEPARTURE"), stop("BBB", scheduled="2024-03-31T01:00:00.000Z")], day="2024-03-30"),
        run(3, [], day="2024-03-30"),
    ]
    got = {r.trainNumber: r for r in live.run_summary(live.current_runs(landing.read_runs(runs_df(spark, rows)))).collect()}
    assert got[1].arrival == "02:59" and got[2].arrival == "04:00"
    assert (got[3].origin, got[3].destination, got[3].arrival, got[1].label) == ("", "", "", "IC1")


def test_running_and_worst_delay(spark):
    x = [{"categoryCode": "X", "detailedCategoryCode": "X1"}]
    y = [{"categoryCode": "Y", "detailedCategoryCode": "Y1"}]
    rows = [
        run(1, []),
        run(2, [stop("AAA", actual=None), stop("BBB", actual=None)]),
        run(3, [stop("AAA"), stop("BBB")]),
        run(4, [stop("A", diff=5, causes=x), stop("B", diff=12), stop("C", diff=12, causes=y), stop("D", actual=None, diff=40)]),
    ]
    current = live.current_runs(landing.read_runs(runs_df(spark, rows)))
    assert [r.trainNumber for r in live.running_trains(current).collect()] == [4]
    w = {r.trainNumber: r for r in live.worst_delay(current).collect()}
    assert (w[4].max_delay, w[4].worst_station, w[4].cause_category, w[4].cause_detail) == (12, "B", "X", "X1")
    assert (w[1].max_delay, w[1].worst_station, w[1].cause_category) == (0, "", "")


def test_disruption_status_thresholds(spark):
    def running(n, day, delay):
        return run(n, [stop("A", diff=delay), stop("B", actual=None)], day=day)

    rows = [running(1, "2024-03-10", 9)]
    rows += [running(10 + i, "2024-03-11", d) for i, d in enumerate([10, 30, 30])]
    rows += [running(20 + i, "2024-03-12", d) for i, d in enumerate([30, 30, 30])]
    current = live.current_runs(landing.read_runs(runs_df(spark, rows)))
    codes = spark.createDataFrame([], "level string, code string, name string")
    names = spark.createDataFrame([], "station_code string, station_name string")
    board = live.disruptions(current, codes, names)
    status = {r.departureDate: r.status for r in live.disruption_status(board, current).collect()}
    assert status == {"2024-03-10": "ok", "2024-03-11": "warning", "2024-03-12": "alert"}


def test_route_stops_first_call_and_coordinates(spark):
    rows = [
        run(
            5,
            [
                stop("AAA", "DEPARTURE", actual=None),
                stop("BBB", "ARRIVAL", diff=1),
                stop("BBB", "DEPARTURE", diff=2),
                stop("NOC", "ARRIVAL", diff=3),
                stop("CCC", "ARRIVAL", diff=10),
            ],
        )
    ]
    current = live.current_runs(landing.read_runs(runs_df(spark, rows)))
    stations = stations_df(
        spark,
        [
            ("AAA", "Aaa", 1, "STATION", "FI", True, 60.0, 25.0),
            ("BBB", "Bbb", 2, "STATION", "FI", True, 61.0, 25.0),
            ("CCC", "Ccc", 3, "STATION", "FI", True, 62.0, 25.0),
            ("NOC", "Noc", 4, "STATION", "FI", True, 0.0, 0.0),
        ],
    )
    names = spark.createDataFrame([("BBB", "Bee")], "station_code string, station_name string")
    got = routes.route_stops(current, routes.station_coords(stations), names).orderBy("seq").collect()
    assert [(r.seq, r.station_code, r.station_name, r.band) for r in got] == [
        (1, "AAA", "AAA", "pending"),
        (2, "BBB", "Bee", "minor"),
        (3, "CCC", "CCC", "major"),
    ]
    path = routes.route_path(routes.route_stops(current, routes.station_coords(stations), names)).first()
    assert path.points == [[60.0, 25.0], [61.0, 25.0], [62.0, 25.0]] and path.n_points == 3


def test_live_positions_and_bands(spark):
    positions = spark.createDataFrame(
        [
            ("s", dt.datetime(2024, 3, 15, 8, 0), 7, None, {"coordinates": [25.0, 60.0]}),
            ("s", dt.datetime(2024, 3, 15, 8, 0), 8, 59, None),
            ("s", dt.datetime(2024, 3, 15, 8, 0), 1, 60, {"coordinates": [25.0, 60.0]}),
            ("s", dt.datetime(2024, 3, 15, 8, 0), 1, 139, {"coordinates": [25.0]}),
            ("s", dt.datetime(2024, 3, 15, 8, 0), 1, 140, {"coordinates": [25.0, 60.5]}),
        ],
        "snapshot_file string, snapshot_time timestamp, trainNumber int, speed int, location struct<coordinates:array<double>>",
    )
    located = live.read_positions(positions)
    assert located.count() == 3
    assert sorted((r.speed is None, r.band) for r in live.speed_band(located).collect()) == [
        (False, "fast"),
        (False, "medium"),
        (True, "slow"),
    ]
    current = live.current_runs(landing.read_runs(two_runs(spark)))
    names = spark.createDataFrame([], "station_code string, station_name string")
    got = {r.trainNumber: r.label for r in live.live_trains(located, live.run_summary(current), names).collect()}
    assert got == {7: "7", 1: "IC1"}
    bands = spark.createDataFrame([(None,), (59,), (60,), (139,), (140,)], "speed int").withColumn("snapshot_time", F.current_timestamp()).withColumn("trainNumber", F.lit(1))
    assert [r.band for r in live.speed_band(bands).collect()] == ["slow", "slow", "medium", "medium", "fast"]


def test_data_checks_find_planted_faults(spark):
    fact = spark.createDataFrame(
        [
            ("k1_A_ARRIVAL", "k1", "A", "ARRIVAL"),
            ("k1_A_ARRIVAL", "k1", "A", "ARRIVAL"),
            (None, "k1", "B", None),
            ("k1_C_PASS", "k1", "C", "PASS"),
            ("k9_D_ARRIVAL", "k9", "D", "ARRIVAL"),
        ],
        "stop_id string, train_key string, station_code string, stop_type string",
    )
    trains = spark.createDataFrame([("k1",)], "train_key string")
    nulls = sorted(r.failed_column for r in quality.check_not_null(fact).collect())
    assert nulls == ["stop_id", "stop_type"]
    assert [r.stop_type for r in quality.check_accepted_values(fact).collect()] == ["PASS"]
    assert [r.train_key for r in quality.check_relationships(fact, trains).collect()] == ["k9"]
    tables = {name: None for name, _ in quality.TABLE_KEYS}
    assert len(tables) == 10


def test_histogram_and_cdf_shapes(spark):
    sample = spark.createDataFrame([(f"s{i}", "A", None, d) for i, d in enumerate([-10, 0, 0, 5, 60])],
                                   "stop_id string, station_code string, departure_date date, difference_minutes int")
    hist = distribution.delay_histogram(sample).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r["count"] for r in hist) == 5
    assert hist[-1]["count"] == 1 and hist[0].lower == -10.0 and hist[-1].upper == 60.0
    same = sample.where("difference_minutes = 0")
    one = distribution.delay_histogram(same).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in one] == [(0, 0.0, 0.0, 2)]
    assert distribution.delay_histogram(sample.limit(0)).count() == 0
    cdf = distribution.delay_cdf(sample).orderBy("delay").collect()
    assert cdf[-1].cumulative_pct == 100.0
    assert all(a.cumulative_pct < b.cumulative_pct for a, b in zip(cdf, cdf[1:]))
