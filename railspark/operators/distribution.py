"""The arrival-delay distribution: sample, statistics, histogram, CDF, sketches.

Delays are whole minutes inside a trimmed range, so every distribution
is first reduced to one count per distinct minute (at most hi - lo + 1
rows, a bound set by the parameters, not by the data); the shaping
steps then work on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import count_where, pct
from railspark.operators.model import FACT_STOPS_SQL, MEASURED_ARRIVALS_SQL, MEASURED_UNCANCELLED_ARRIVALS_SQL

DEFAULT_LO = -15
DEFAULT_HI = 90
DEFAULT_BINS = 50
DEFAULT_FRACTION = 0.01
DEFAULT_SEED = 42


def delay_sample(fact: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Observed arrival delays within [lo, hi]; no commercial or cancelled filter."""
    d = F.col("difference_minutes")
    return fact.where(
        (F.col("stop_type") == F.lit("ARRIVAL"))
        & F.col("actual_time").isNotNull()
        & d.isNotNull()
        & d.between(lo, hi)
    ).select("stop_id", "station_code", "departure_date", "difference_minutes")


def delay_stats(sample: DataFrame, threshold: int = 3) -> DataFrame:
    """n, interpolated median and 95th percentile, and percent over the threshold."""
    d = F.col("difference_minutes")
    n = F.count(d)
    q = F.percentile(d, F.array(F.lit(0.5), F.lit(0.95)))
    return sample.agg(
        n.alias("n"),
        q.alias("_q"),
        pct(count_where(d > threshold), n).alias("pct_over_threshold"),
    ).select(
        "n",
        F.get("_q", 0).cast("double").alias("median"),
        F.get("_q", 1).cast("double").alias("p95"),
        "pct_over_threshold",
    )


def delay_counts(sample: DataFrame) -> DataFrame:
    """One row per distinct delay with its count (combined map-side)."""
    return sample.groupBy(F.col("difference_minutes").alias("delay")).agg(F.count(F.lit(1)).alias("count"))


def delay_histogram(sample: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Equal-width bins over the observed range, empty bins included.

    Bin of d is floor((d - lo) * bins / (hi - lo)) in exact integer
    arithmetic, the maximum going to the last bin.  Built from the per-minute
    counts gathered into one small row, so no join and no global sort.
    """
    counts = delay_counts(sample)
    summary = counts.agg(
        F.min("delay").alias("lo"),
        F.max("delay").alias("hi"),
        F.collect_list(F.struct("delay", "count")).alias("values"),
    ).where(F.col("lo").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo).cast("long")
    n_bins = F.when(width == 0, F.lit(1)).otherwise(F.lit(bins))
    rows = summary.select(lo, hi, width.alias("width"), "values", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin"))

    def bin_of(v):
        return F.least(
            F.floor((v["delay"] - F.col("lo")).cast("long") * bins / F.col("width")), F.lit(bins - 1)
        )

    in_bin = F.filter(
        "values", lambda v: F.when(F.col("width") == 0, F.lit(True)).otherwise(bin_of(v) == F.col("bin"))
    )
    count = F.aggregate(in_bin, F.lit(0).cast("long"), lambda acc, v: acc + v["count"])
    lower = F.col("lo") + F.col("bin") * F.col("width") / F.lit(float(bins))
    upper = F.col("lo") + (F.col("bin") + 1) * F.col("width") / F.lit(float(bins))
    single = F.col("width") == 0
    return rows.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(single, F.col("lo").cast("double")).otherwise(lower).alias("lower"),
        F.when(single, F.col("lo").cast("double")).otherwise(upper).alias("upper"),
        count.alias("count"),
    )


def delay_cdf(sample: DataFrame) -> DataFrame:
    """Cumulative percent of delays at or below each distinct delay.

    The running sum is a window over the per-minute counts, whose size is
    bounded by the trimmed range.
    """
    counts = delay_counts(sample)
    running = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counts.select(
        F.col("delay").cast("int").alias("delay"),
        "count",
        (F.lit(100.0) * F.sum("count").over(running) / F.sum("count").over(everything)).alias("cumulative_pct"),
    )


def sampled_delay_histogram(
    sample: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    lo: int = DEFAULT_LO,
    hi: int = DEFAULT_HI,
) -> DataFrame:
    """Estimated per-minute counts from a Bernoulli sample of ``fraction``.

    Each row is kept when a seeded hash of its stop id falls under the
    fraction, so the sample is independent per row and the same for the
    same seed and input, however the data is partitioned.
    """
    u = (F.xxhash64(F.col("stop_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    kept = delay_counts(sample.where(u < F.lit(fraction)))
    grid = sample.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("delay"))
    return grid.join(F.broadcast(kept), "delay", "left").select(
        "delay", (F.coalesce(F.col("count"), F.lit(0)).cast("double") / F.lit(fraction)).alias("est_count")
    )


def approx_station_delay_quantiles(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of measured delays per station.

    ``percentile_approx`` keeps a mergeable sketch per station with rank
    error at most n / accuracy, well inside one percent.
    """
    d = F.col("difference_minutes")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        arrivals.where(d.isNotNull())
        .groupBy("station_code")
        .agg(F.count(d).alias("n"), q.alias("_q"))
        .select(
            "station_code",
            "n",
            F.get("_q", 0).cast("int").alias("p50"),
            F.get("_q", 1).cast("int").alias("p90"),
            F.get("_q", 2).cast("int").alias("p99"),
        )
    )


def approx_daily_distinct_runs(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact stops and an HyperLogLog++ estimate of distinct runs per day."""
    return arrivals.groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("stops"),
        F.approx_count_distinct("train_key", rsd).alias("approx_trains"),
    )


# Reference SQL (DuckDB).

# Observed arrival delays in -15..90.
DELAY_SAMPLE_SQL = f"""
SELECT stop_id, station_code, departure_date, difference_minutes
FROM ({FACT_STOPS_SQL})
WHERE stop_type = 'ARRIVAL' AND actual_time IS NOT NULL AND difference_minutes BETWEEN -15 AND 90
"""

# Median, p95 and percent over 3 minutes of the trimmed delays.
DELAY_STATS_SQL = f"""
SELECT count(difference_minutes) AS n,
       CAST(quantile_cont(difference_minutes, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(difference_minutes, 0.95) AS DOUBLE) AS p95,
       round(100.0::DOUBLE * count(*) FILTER (WHERE difference_minutes > 3) / count(difference_minutes), 1)
           AS pct_over_threshold
FROM ({DELAY_SAMPLE_SQL})
"""

# 50 equal-width bins over the observed range of the trimmed delays.
DELAY_HISTOGRAM_SQL = f"""
WITH s AS ({DELAY_SAMPLE_SQL}),
r AS (SELECT min(difference_minutes) AS lo, max(difference_minutes) AS hi FROM s),
b AS (
    SELECT CAST(g.bin AS INTEGER) AS bin, r.lo, r.hi
    FROM r, generate_series(0, CASE WHEN r.hi = r.lo THEN 0 ELSE 49 END) g(bin)
    WHERE r.lo IS NOT NULL
),
c AS (
    SELECT CASE WHEN r.hi = r.lo THEN 0
                ELSE least(floor(CAST(s.difference_minutes - r.lo AS BIGINT) * 50 // (r.hi - r.lo)), 49) END AS bin,
           count(*) AS n
    FROM s, r GROUP BY 1
)
SELECT b.bin,
       CASE WHEN b.hi = b.lo THEN CAST(b.lo AS DOUBLE) ELSE b.lo + b.bin * (b.hi - b.lo) / 50.0 END AS lower,
       CASE WHEN b.hi = b.lo THEN CAST(b.lo AS DOUBLE) ELSE b.lo + (b.bin + 1) * (b.hi - b.lo) / 50.0 END AS upper,
       coalesce(c.n, 0) AS count
FROM b LEFT JOIN c USING (bin)
"""

# Cumulative distribution of the trimmed delays.
DELAY_CDF_SQL = f"""
WITH c AS (SELECT difference_minutes AS delay, count(*) AS count FROM ({DELAY_SAMPLE_SQL}) GROUP BY 1)
SELECT CAST(delay AS INTEGER) AS delay, count,
       100.0::DOUBLE * sum(count) OVER (ORDER BY delay) / sum(count) OVER () AS cumulative_pct
FROM c
"""

# Exact count and distinct runs per day of measured arrivals (the estimate's target).
EXACT_DAILY_DISTINCT_RUNS_SQL = f"""
SELECT departure_date, count(*) AS stops, count(DISTINCT train_key) AS approx_trains
FROM ({MEASURED_ARRIVALS_SQL}) GROUP BY departure_date
"""

# Exact per-station delay counts of uncancelled measured arrivals (the sketch's target).
EXACT_STATION_DELAY_COUNTS_SQL = f"""
SELECT station_code, count(difference_minutes) AS n
FROM ({MEASURED_UNCANCELLED_ARRIVALS_SQL}) WHERE difference_minutes IS NOT NULL GROUP BY station_code
"""
