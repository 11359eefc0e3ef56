"""Queries without exact SQL, checked against brute force on the test tables."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import data_dir
from railspark import jobs


def test_sampled_histogram_within_bound_and_repeatable(spark):
    folder = data_dir("sf0.01")
    exact = Counter(r.difference_minutes for r in jobs.delay_sample(spark, folder).collect())
    f = 0.05
    est = {r.delay: r.est_count for r in jobs.sampled_delay_histogram(spark, folder, fraction=f, seed=7).collect()}
    assert sorted(est) == list(range(-15, 91))
    for delay, value in est.items():
        n = exact.get(delay, 0)
        assert abs(value - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f, delay
    again = {r.delay: r.est_count for r in jobs.sampled_delay_histogram(spark, folder, fraction=f, seed=7).collect()}
    assert again == est


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    values = defaultdict(list)
    for r in jobs.measured_arrivals(spark, folder, exclude_cancelled=True).where("difference_minutes IS NOT NULL").collect():
        values[r.station_code].append(r.difference_minutes)
    got = jobs.approx_station_delay_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r.station_code])
        assert r.n == len(xs)
        tol = max(1, math.ceil(0.01 * len(xs)))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * len(xs)))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r.station_code, q)


def test_approx_distinct_runs_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {
        r.departure_date: (r.stops, r.n)
        for r in jobs.measured_arrivals(spark, folder)
        .groupBy("departure_date")
        .agg(F.count("*").alias("stops"), F.count_distinct("train_key").alias("n"))
        .collect()
    }
    for r in jobs.approx_daily_distinct_runs(spark, folder).collect():
        stops, n = exact[r.departure_date]
        assert r.stops == stops
        assert abs(r.approx_trains - n) <= 0.05 * n


def test_network_components_against_union_find(spark):
    folder = data_dir("sf0.001")
    current = jobs.current(spark, folder).select("timeTableRows.stationShortCode").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (codes,) in current:
        for c in codes:
            if c is not None:
                parent.setdefault(c, c)
        for a, b in zip(codes, codes[1:]):
            if a is not None and b is not None and a != b:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.station_code: (r.component, r.size) for r in jobs.network_components(spark, folder).collect()}
    assert got == want
