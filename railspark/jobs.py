"""Named jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed Parquet
tables (``train_runs``, ``train_positions``, ``stations``,
``cause_categories``, ``cause_details``, ``landed_files``) and returns a
lazy DataFrame; keyword arguments carry the parameters with their
defaults.  Jobs that store data write under a new folder inside the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from railspark.operators import causes, distribution, forecast, live, model, network, official, punctuality
from railspark.operators import quality, reports, routes, stops, typical, weather
from railspark.plans import store, versions, warehouse
from railspark.streaming import disruptions as stream_board
from railspark.streaming import gold as stream_gold
from railspark.streaming import ingest as stream_ingest
from railspark.streaming import live as stream_live
from railspark.streaming import positions as stream_positions
from railspark.streaming.sources import table_stream
from railspark.session import ensure_utc, new_output_dir
from railspark.sources import bronze as bronze_io
from railspark.sources import landing, staging, tables

# ---------------------------------------------------------------- shared inputs


def current_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records from the newest landed file of each folder and day (nested)."""
    ensure_utc(spark)
    return landing.read_runs(tables.train_runs(spark, data_dir))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.bronze_stops(current_day_runs(spark, data_dir))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.valid_stops(bronze_rows(spark, data_dir))


def deduped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.dedupe_stops(valid_rows(spark, data_dir))


def fact(spark: SparkSession, data_dir: str, threshold: int = model.DEFAULT_THRESHOLD, carry=None) -> DataFrame:
    return model.fact_stops(model.raw_fact_stops(deduped_rows(spark, data_dir), carry), threshold)


def station_dimension(spark: SparkSession, data_dir: str, country: str = model.DEFAULT_COUNTRY) -> DataFrame:
    return model.dim_stations(tables.stations(spark, data_dir), country)


# ---------------------------------------------------------------- landing and stops


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-file run records per day, with stop_count in place of the stops."""
    return landing.with_stop_count(current_day_runs(spark, data_dir))


def flatten_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop of the newest-file run records, text unchanged."""
    return stops.flatten_stops(current_day_runs(spark, data_dir))


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened stops with typed service day and UTC instants."""
    return stops.parse_times(flatten_stops(spark, data_dir))


def valid_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze stop rows with a service day and a station code."""
    return valid_rows(spark, data_dir)


def dedupe_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stop per train number, day, station and stop type."""
    return deduped_rows(spark, data_dir)


# ---------------------------------------------------------------- star schema


def raw_fact_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stop fact with run and stop keys."""
    return model.raw_fact_stops(deduped_rows(spark, data_dir))


def fact_stops(spark: SparkSession, data_dir: str, threshold: int = model.DEFAULT_THRESHOLD) -> DataFrame:
    """The stop fact with the lateness flag."""
    return fact(spark, data_dir, threshold)


def measured_arrivals(spark: SparkSession, data_dir: str, exclude_cancelled: bool = False) -> DataFrame:
    """Observed commercial arrivals of the fact."""
    return model.measured_arrivals(fact(spark, data_dir), exclude_cancelled)


def dim_stations(spark: SparkSession, data_dir: str, country: str = model.DEFAULT_COUNTRY) -> DataFrame:
    """The station dimension of one country."""
    return station_dimension(spark, data_dir, country)


def dim_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-run dimension."""
    return model.dim_trains(valid_rows(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension of the service days present."""
    return model.dim_date(valid_rows(spark, data_dir))


# ---------------------------------------------------------------- punctuality


def station_punctuality(spark: SparkSession, data_dir: str, min_stops: int = punctuality.DEFAULT_MIN_STOPS) -> DataFrame:
    """Gold station punctuality."""
    return punctuality.station_punctuality(fact(spark, data_dir), station_dimension(spark, data_dir), min_stops)


def daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily punctuality."""
    return punctuality.daily_punctuality(fact(spark, data_dir))


def station_daily(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Punctuality of one station, or all, by service day."""
    return punctuality.station_daily(fact(spark, data_dir), station)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of all observed stops."""
    return punctuality.overview(fact(spark, data_dir))


def category_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality by train category."""
    return punctuality.category_punctuality(fact(spark, data_dir, carry={"trainCategory": "train_category"}))


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality by operator and train type."""
    return punctuality.operator_punctuality(
        fact(spark, data_dir, carry={"operatorShortCode": "operator", "trainType": "train_type"})
    )


def commuter_line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality per commuter line."""
    return punctuality.commuter_line_punctuality(
        fact(spark, data_dir, carry={"commuterLineID": "commuter_line", "trainCategory": "train_category"})
    )


def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause categories on observed stops."""
    return causes.cause_breakdown(deduped_rows(spark, data_dir), tables.cause_categories(spark, data_dir))


def cause_station_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause categories per station on observed stops."""
    return causes.cause_breakdown(
        deduped_rows(spark, data_dir), tables.cause_categories(spark, data_dir), by=("stationShortCode",)
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality by each run's origin and destination."""
    return punctuality.route_punctuality(fact(spark, data_dir), live.current_summary(current_day_runs(spark, data_dir)))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial stops by station and Helsinki hour of the scheduled time."""
    return punctuality.station_hourly_profile(fact(spark, data_dir))


def station_typical_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual scheduled and actual time of each train's call, per station and weekday."""
    return typical.station_typical_times(fact(spark, data_dir, carry={"trainNumber": "train_number"}))


def weather_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals on time with and without frost, snow and rain, per station."""
    return weather.weather_punctuality(
        fact(spark, data_dir),
        station_coords(spark, data_dir),
        tables.weather_stations(spark, data_dir),
        tables.weather_observations(spark, data_dir),
    )


def official_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality beside the published figures."""
    attributed = fact(spark, data_dir, carry={"trainCategory": "train_category"})
    return official.official_comparison(attributed, tables.official_figures(spark, data_dir))


def station_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold station table with first and last measured day."""
    f = fact(spark, data_dir)
    gold = punctuality.station_punctuality(f, station_dimension(spark, data_dir))
    return reports.station_date_range(gold, f)


# ---------------------------------------------------------------- reports


def gold_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.station_punctuality(fact(spark, data_dir), station_dimension(spark, data_dir))


def network_kpis(spark: SparkSession, data_dir: str, target: float = reports.DEFAULT_TARGET) -> DataFrame:
    """Headline figures over the daily table."""
    return reports.network_kpis(daily_punctuality(spark, data_dir), target)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday profile of the daily table."""
    return reports.weekday_profile(daily_punctuality(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend columns in date order."""
    return reports.daily_trend(daily_punctuality(spark, data_dir))


def station_report(
    spark: SparkSession, data_dir: str, min_stops: int = reports.REPORT_MIN_STOPS, require_coords: bool = True
) -> DataFrame:
    """Stations with at least the report floor of stops, best first."""
    return reports.station_report(gold_stations(spark, data_dir), min_stops, require_coords)


def best_stations(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_N) -> DataFrame:
    """The n most punctual report stations."""
    return reports.best_stations(station_report(spark, data_dir), n)


def worst_stations(
    spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_N, min_stops: int = reports.REPORT_MIN_STOPS
) -> DataFrame:
    """The n least punctual report stations."""
    return reports.worst_stations(station_report(spark, data_dir, min_stops), n)


def station_labels(spark: SparkSession, data_dir: str, min_stops: int = reports.REPORT_MIN_STOPS) -> DataFrame:
    """'Name (CODE)' labels of stations with enough stops."""
    return reports.station_labels(gold_stations(spark, data_dir), min_stops)


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-to-name pairs of the gold station table."""
    return reports.station_names(gold_stations(spark, data_dir))


def busiest_station(spark: SparkSession, data_dir: str) -> str | None:
    """The station with the most uncancelled measured arrivals (ties to the smaller code)."""
    row = (
        model.measured_arrivals(fact(spark, data_dir), exclude_cancelled=True)
        .groupBy("station_code")
        .count()
        .orderBy(F.desc("count"), "station_code")
        .first()
    )
    return row["station_code"] if row else None


def station_detail(spark: SparkSession, data_dir: str, station: str | None = None, n: int = reports.DEFAULT_N) -> DataFrame:
    """Drill-down for one station (default: the busiest one)."""
    station = station if station is not None else busiest_station(spark, data_dir)
    f = fact(spark, data_dir)
    return reports.station_detail(f, punctuality.station_punctuality(f, station_dimension(spark, data_dir)), station, n)


# ---------------------------------------------------------------- distribution


def delay_sample(spark: SparkSession, data_dir: str, lo: int = distribution.DEFAULT_LO, hi: int = distribution.DEFAULT_HI) -> DataFrame:
    """Observed arrival delays in the trimmed range."""
    return distribution.delay_sample(fact(spark, data_dir), lo, hi)


def delay_stats(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Median, p95 and share over the threshold of the trimmed delays."""
    return distribution.delay_stats(delay_sample(spark, data_dir), threshold)


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = distribution.DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of the trimmed delays."""
    return distribution.delay_histogram(delay_sample(spark, data_dir), bins)


def delay_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distribution of the trimmed delays."""
    return distribution.delay_cdf(delay_sample(spark, data_dir))


def sampled_delay_histogram(
    spark: SparkSession, data_dir: str, fraction: float = distribution.DEFAULT_FRACTION, seed: int = distribution.DEFAULT_SEED
) -> DataFrame:
    """Per-minute delay counts estimated from a seeded sample."""
    return distribution.sampled_delay_histogram(delay_sample(spark, data_dir), fraction, seed)


def approx_station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per station."""
    return distribution.approx_station_delay_quantiles(measured_arrivals(spark, data_dir, exclude_cancelled=True))


def approx_daily_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct runs per day."""
    return distribution.approx_daily_distinct_runs(measured_arrivals(spark, data_dir))


# ---------------------------------------------------------------- live view


def current(spark: SparkSession, data_dir: str, stop_fields: tuple[str, ...] | None = None) -> DataFrame:
    """The latest version of each run, with all fields of its stops or only those named."""
    runs = current_day_runs(spark, data_dir)
    return live.current_runs(live.with_stop_fields(runs, stop_fields) if stop_fields else runs)


def current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each run, flat view."""
    return landing.with_stop_count(current(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, origin, destination and Helsinki arrival per run."""
    return live.current_summary(current_day_runs(spark, data_dir)).select(
        "departureDate", "trainNumber", "trainType", "label", "origin", "destination", "arrival"
    )


def running_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs under way."""
    return live.running_trains(current(spark, data_dir))


def worst_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst observed delay, its station and cause per run."""
    return live.worst_delay(current(spark, data_dir))


def cause_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.cause_codes(tables.cause_categories(spark, data_dir), tables.cause_details(spark, data_dir))


def read_cause_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cause lookups as one code-to-name table."""
    return cause_codes(spark, data_dir)


def resolve_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the cause code pairs found on stops."""
    return live.resolve_causes(current(spark, data_dir), cause_codes(spark, data_dir))


def resolve_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of station codes used by runs."""
    return live.resolve_station_names(current(spark, data_dir), station_names(spark, data_dir))


def disruptions(spark: SparkSession, data_dir: str, min_delay: int = live.DEFAULT_MIN_DELAY) -> DataFrame:
    """The disruption board per day."""
    return live.disruptions(current(spark, data_dir, live.BOARD_FIELDS), cause_codes(spark, data_dir), station_names(spark, data_dir), min_delay)


def disruption_status(
    spark: SparkSession,
    data_dir: str,
    severe_delay: int = live.DEFAULT_SEVERE_DELAY,
    alert_count: int = live.DEFAULT_ALERT_COUNT,
) -> DataFrame:
    """Severe and mild disruptions and status per day."""
    return live.disruption_status(disruptions(spark, data_dir), current(spark, data_dir), severe_delay, alert_count)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station metadata unchanged."""
    return tables.stations(spark, data_dir)


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located positions with latitude and longitude."""
    ensure_utc(spark)
    return live.read_positions(tables.train_positions(spark, data_dir))


def speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed band of each located position."""
    return live.speed_band(read_positions(spark, data_dir))


def live_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located position labelled with its run."""
    return _live_trains(spark, data_dir, station_names(spark, data_dir))


def _live_trains(spark: SparkSession, data_dir: str, names: DataFrame) -> DataFrame:
    return live.live_trains(read_positions(spark, data_dir), live.current_summary(current_day_runs(spark, data_dir)), names)


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains located and moving per snapshot."""
    return live.filter_live(live_trains(spark, data_dir))


def find_live_train(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """A live train by its label (default: every train), moving or not, with the stops of its run."""
    # Names come from the whole stop fact; both sides use them, so they are worked out once.
    names, path = station_names(spark, data_dir), f"{new_output_dir(spark, 'names')}/stations"
    names.write.parquet(path)
    names = spark.read.schema(names.schema).parquet(path)
    return routes.find_live_train(_live_trains(spark, data_dir, names), _route_stops(spark, data_dir, names), label)


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions without a run on their Helsinki day."""
    ensure_utc(spark)
    return live.orphan_positions(tables.train_positions(spark, data_dir), current(spark, data_dir))


def final_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast final-stop delay of running trains from earlier days' completed runs."""
    latest = live.current_runs(forecast.observed_runs(current_day_runs(spark, data_dir), keep=("version", "landed_at")))
    out = new_output_dir(spark, "forecast")
    latest.write.parquet(f"{out}/runs")
    return forecast.final_delay_forecast(spark.read.schema(latest.schema).parquet(f"{out}/runs"))


def train_number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, cancellations and final-stop punctuality per train number."""
    return live.train_number_history(current(spark, data_dir))


# ---------------------------------------------------------------- routes


def station_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes with usable coordinates."""
    return routes.station_coords(tables.stations(spark, data_dir))


def first_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """First commercial call per run and station."""
    return routes.first_calls(current(spark, data_dir))


def locate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """First calls with coordinates."""
    return routes.locate_stops(first_calls(spark, data_dir), station_coords(spark, data_dir)).select(
        "departureDate",
        "trainNumber",
        "stationShortCode",
        "stop_seq",
        "type",
        "scheduledTime",
        "actualTime",
        "differenceInMinutes",
        "latitude",
        "longitude",
    )


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered located stops of passenger runs."""
    return _route_stops(spark, data_dir, station_names(spark, data_dir))


def _route_stops(spark: SparkSession, data_dir: str, names: DataFrame) -> DataFrame:
    return routes.route_stops(current(spark, data_dir, routes.CALL_FIELDS), station_coords(spark, data_dir), names)


def delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stops per day and delay band."""
    return routes.delay_band(route_stops(spark, data_dir))


def route_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered map path per passenger run."""
    return routes.route_path(route_stops(spark, data_dir))


def delay_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay gained per line segment."""
    return routes.delay_buildup(current(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where along each route runs become late and where their delay peaks."""
    return routes.route_delay_profile(current(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of the network seen in routes."""
    return network.network_components(current(spark, data_dir))


# ---------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows failing a not-null key check."""
    return quality.check_not_null(fact(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ids repeated among valid stops before deduplication."""
    return quality.check_unique(valid_rows(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops with an unknown stop type."""
    return quality.check_accepted_values(fact(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose run key is missing from the train dimension."""
    return quality.check_relationships(fact(spark, data_dir), dim_trains(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact station codes missing from the station dimension."""
    return quality.station_coverage(fact(spark, data_dir), station_dimension(spark, data_dir), tables.stations(spark, data_dir))


def validate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every landed run file."""
    ensure_utc(spark)
    return quality.validate_run_files(tables.train_runs(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records landed in a later day's file."""
    ensure_utc(spark)
    return quality.late_landings(tables.train_runs(spark, data_dir))


def range_volume_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-volume days and implausible delays per day."""
    return quality.range_volume_checks(daily_punctuality(spark, data_dir), fact(spark, data_dir))


# ---------------------------------------------------------------- landing listing


def select_days(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """The run file to process per folder and day."""
    ensure_utc(spark)
    return landing.select_days(tables.landed_files(spark, data_dir), day)


def load_plan(spark: SparkSession, data_dir: str, as_of: dt.datetime = landing.DEFAULT_AS_OF, days_back: int = 7, ttl_days: int = 14, day=None) -> DataFrame:
    """Missing, stale or fresh status of each wanted day."""
    ensure_utc(spark)
    return landing.load_plan(tables.landed_files(spark, data_dir), as_of, days_back, ttl_days, day)


def expired_inputs(spark: SparkSession, data_dir: str, as_of: dt.datetime = landing.DEFAULT_AS_OF, ttl_days: int = 14, station_ttl_days: int = 30) -> DataFrame:
    """Landed JSON files past their lifetime."""
    ensure_utc(spark)
    return landing.expired_inputs(tables.landed_files(spark, data_dir), as_of, ttl_days, station_ttl_days)


# ---------------------------------------------------------------- storage
#
# These jobs store data.  Each writes under a new folder inside the
# session's shared checkpoint folder and returns what it reads back.


def _warehouse(spark: SparkSession, name: str) -> warehouse.Warehouse:
    ensure_utc(spark)
    return warehouse.Warehouse(spark, new_output_dir(spark, name))


def ingest_runs_bronze(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Land the newest run file of each day into day-partitioned bronze."""
    wh = _warehouse(spark, "bronze")
    return bronze_io.ingest_runs_bronze(current_day_runs(spark, data_dir), wh.bronze, wh.quarantine, day)


def rerun_bronze_day(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Build bronze, then rebuild one day (default: the newest) alone; rows per day after."""
    wh = _warehouse(spark, "bronze-rerun")
    runs = current_day_runs(spark, data_dir)
    bronze_io.ingest_runs_bronze(runs, wh.bronze, wh.quarantine)
    if day is None:
        day = runs.agg(F.max("file_day")).first()[0]
    return bronze_io.rerun_bronze_day(runs, wh.bronze, wh.quarantine, day)


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station list as one bronze Parquet file."""
    wh = _warehouse(spark, "stations")
    return bronze_io.ingest_stations(tables.stations(spark, data_dir), wh.stations)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze (runs and stations), then scan it back as typed stop rows."""
    wh = _warehouse(spark, "bronze-read")
    warehouse.ingest(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir))
    bronze_io.read_stations_bronze(spark, wh.stations)
    return bronze_io.read_bronze(spark, wh.bronze)


def refresh_raw_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze and rebuild the raw star schema; stored row counts."""
    wh = _warehouse(spark, "raw")
    warehouse.ingest(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir))
    return warehouse.refresh_raw(wh)


def publish_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build through silver; the published silver fact read back."""
    wh = _warehouse(spark, "silver")
    warehouse.ingest(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir))
    warehouse.refresh_raw(wh)
    return warehouse.publish_silver(wh)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build through gold; stored row counts of both gold tables."""
    wh = _warehouse(spark, "gold")
    warehouse.ingest(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir))
    warehouse.refresh_raw(wh)
    warehouse.publish_silver(wh)
    return warehouse.publish_gold(wh)


def build_warehouse(spark: SparkSession, data_dir: str, only: str | None = None, location: str | None = None) -> DataFrame:
    """The whole batch from landed tables to checked gold; the check report.

    ``only`` rebuilds one layer of the warehouse that this session has built at ``location``.
    """
    wh = warehouse.Warehouse(ensure_utc(spark), location) if location else _warehouse(spark, "warehouse")
    return warehouse.build_warehouse(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir), only=only)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 declared checks on a freshly built warehouse; fails on any failure."""
    wh = _warehouse(spark, "checks")
    warehouse.ingest(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir))
    warehouse.refresh_raw(wh)
    warehouse.publish_silver(wh)
    warehouse.publish_gold(wh)
    return warehouse.run_checks(wh, fail=True)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then count rows per layer and landed run files."""
    wh = _warehouse(spark, "layers")
    try:
        warehouse.build_warehouse(wh, tables.train_runs(spark, data_dir), tables.stations(spark, data_dir), fail=False)
    except quality.QualityCheckFailed as err:
        # The layers that could not be rebuilt are counted as they stand (or NULL).
        warehouse.log.warning("warehouse build stopped: %s", err)
    return warehouse.layer_counts(wh, tables.landed_files(spark, data_dir))


def update_warehouse_days(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2024, 3, 15)) -> DataFrame:
    """Store a warehouse of the files landed by ``since``, then take in the later ones; one row per service day."""
    runs, stations = tables.train_runs(spark, data_dir), tables.stations(spark, data_dir)
    wh = store.Store(spark, new_output_dir(spark, "store"))
    wh.update(runs, stations, as_of=since)
    return store.day_summary(*wh.update(runs, stations))


def warehouse_versions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[dt.datetime, ...] = (dt.datetime(2024, 3, 15), dt.datetime(2024, 3, 25), dt.datetime(2024, 4, 1)),
    keep: int = 2,
) -> DataFrame:
    """Publish one warehouse version per cutoff, keep the newest, and count their tables as a new session reads them."""
    runs, stations = tables.train_runs(spark, data_dir), tables.stations(spark, data_dir)
    wh = store.Store(spark, new_output_dir(spark, "store"))
    for cutoff in cutoffs:
        wh.update(runs, stations, as_of=cutoff)
    wh.keep_newest(keep)
    counts = store.version_counts(store.Store(spark.newSession(), wh.root))
    return spark.createDataFrame(counts.collect(), counts.schema)


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store newest-file run records as JSON per day and read them back."""
    out = new_output_dir(spark, "staging")
    staging.write_staging(current_day_runs(spark, data_dir), out)
    return landing.with_stop_count(staging.read_staging(spark, out))


def merge_run_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landing into a keyed run table; the final table."""
    ensure_utc(spark)
    out = new_output_dir(spark, "runs")
    return landing.with_stop_count(versions.merge_run_versions(tables.train_runs(spark, data_dir), out))


def preview_layer(spark: SparkSession, data_dir: str, layer: str = "silver", n: int = 8, columns=None) -> DataFrame:
    """First rows of bronze (newest day), the raw fact or the silver fact."""
    frames = {
        "bronze": lambda: bronze_rows(spark, data_dir),
        "raw": lambda: raw_fact_stops(spark, data_dir),
        "silver": lambda: fact(spark, data_dir),
    }
    return warehouse.preview_layer(frames[layer](), layer, n, columns)


def run_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The newest day's lowest-numbered runs with their first stops."""
    return live.run_preview(current_day_runs(spark, data_dir), n)


# ---------------------------------------------------------------- streams
#
# Each stream reads a landed table's files as they appear, processes what is
# available now, and returns the table it maintains.  In production the same
# functions in the streaming package run with a processing-time trigger.


def stream_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental bronze loads from the landed run files."""
    ensure_utc(spark)
    out = new_output_dir(spark, "stream-bronze")
    return stream_ingest.stream_ingest_runs(table_stream(spark, data_dir, "train_runs"), out, f"{out}/_checkpoint")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily table kept current as run files land."""
    ensure_utc(spark)
    out = new_output_dir(spark, "stream-gold")
    return stream_gold.stream_gold_refresh(
        table_stream(spark, data_dir, "train_runs"), tables.stations(spark, data_dir), out, f"{out}/_checkpoint"
    )


def stream_live_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live table of the newest position snapshot."""
    ensure_utc(spark)
    out = new_output_dir(spark, "stream-live")
    summary = live.current_summary(current_day_runs(spark, data_dir))
    return stream_live.stream_live_trains(
        table_stream(spark, data_dir, "train_positions"), summary, station_names(spark, data_dir), out, f"{out}/_checkpoint"
    )


def stream_train_positions(spark: SparkSession, data_dir: str, silence: dt.timedelta = stream_positions.SILENCE) -> DataFrame:
    """Live table of each train's latest position, from single updates; trains silent for too long are gone."""
    ensure_utc(spark)
    out = new_output_dir(spark, "stream-positions")
    summary = live.current_summary(current_day_runs(spark, data_dir))
    return stream_positions.stream_train_positions(
        table_stream(spark, data_dir, "train_positions"), summary, station_names(spark, data_dir), out, f"{out}/_checkpoint", silence
    )


def stream_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruption board and status of the newest service day."""
    ensure_utc(spark)
    out = new_output_dir(spark, "stream-board")
    return stream_board.stream_disruptions(
        table_stream(spark, data_dir, "train_runs"),
        cause_codes(spark, data_dir),
        station_names(spark, data_dir),
        out,
        f"{out}/_checkpoint",
    )
