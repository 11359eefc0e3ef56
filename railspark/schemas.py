"""Fixed schemas of the landed feeds and of the bronze layer.

Readers always pass these schemas: inference is slow at scale and would
drift between days.  Callers may extend them with new stop fields.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CAUSE = _struct(("categoryCode", StringType()), ("detailedCategoryCode", StringType()))

TRAIN_READY = _struct(("source", StringType()), ("accepted", BooleanType()), ("timestamp", StringType()))

# One element of timeTableRows, in the feed's order.
STOP = _struct(
    ("stationShortCode", StringType()),
    ("stationUICCode", IntegerType()),
    ("countryCode", StringType()),
    ("type", StringType()),
    ("trainStopping", BooleanType()),
    ("commercialStop", BooleanType()),
    ("commercialTrack", StringType()),
    ("cancelled", BooleanType()),
    ("scheduledTime", StringType()),
    ("actualTime", StringType()),
    ("differenceInMinutes", IntegerType()),
    ("causes", ArrayType(CAUSE, True)),
    ("trainReady", TRAIN_READY),
)

STOP_FIELDS = [f.name for f in STOP.fields]

# Run attributes of one feed record, without its stops.
RUN_ATTRIBUTES = [
    ("trainNumber", IntegerType()),
    ("departureDate", StringType()),
    ("operatorShortCode", StringType()),
    ("trainType", StringType()),
    ("trainCategory", StringType()),
    ("commuterLineID", StringType()),
    ("runningCurrently", BooleanType()),
    ("cancelled", BooleanType()),
    ("version", LongType()),
    ("timetableType", StringType()),
    ("timetableAcceptanceDate", StringType()),
]

# One run record as the feed publishes it.
RUN = _struct(*RUN_ATTRIBUTES, ("timeTableRows", ArrayType(STOP, True)))

# One run record as landed: the feed record plus the file it came in.
LANDED_RUN = _struct(
    ("landed_file", StringType()),
    ("landed_at", TimestampType()),
    *RUN_ATTRIBUTES,
    ("timeTableRows", ArrayType(STOP, True)),
)

# Run columns repeated on every flattened stop row.
FLAT_RUN_COLUMNS = [
    "trainNumber",
    "departureDate",
    "operatorShortCode",
    "trainType",
    "trainCategory",
    "commuterLineID",
    "timetableType",
    "trainCancelled",
    "version",
]

FLAT_COLUMNS = FLAT_RUN_COLUMNS + STOP_FIELDS + ["stop_seq"]

# The bronze stop table: flattened stops with typed day and instants.
BRONZE = _struct(
    ("trainNumber", IntegerType()),
    ("departureDate", DateType()),
    ("operatorShortCode", StringType()),
    ("trainType", StringType()),
    ("trainCategory", StringType()),
    ("commuterLineID", StringType()),
    ("timetableType", StringType()),
    ("trainCancelled", BooleanType()),
    ("version", LongType()),
    ("stationShortCode", StringType()),
    ("stationUICCode", IntegerType()),
    ("countryCode", StringType()),
    ("type", StringType()),
    ("trainStopping", BooleanType()),
    ("commercialStop", BooleanType()),
    ("commercialTrack", StringType()),
    ("cancelled", BooleanType()),
    ("scheduledTime", TimestampType()),
    ("actualTime", TimestampType()),
    ("differenceInMinutes", IntegerType()),
    ("causes", ArrayType(CAUSE, True)),
    ("trainReady", TRAIN_READY),
    ("stop_seq", IntegerType()),
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

STATION = _struct(
    ("stationShortCode", StringType()),
    ("stationName", StringType()),
    ("stationUICCode", IntegerType()),
    ("type", StringType()),
    ("countryCode", StringType()),
    ("passengerTraffic", BooleanType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

POSITION = _struct(
    ("snapshot_file", StringType()),
    ("snapshot_time", TimestampType()),
    ("trainNumber", IntegerType()),
    ("speed", IntegerType()),
    ("location", _struct(("coordinates", ArrayType(DoubleType(), True)))),
)

CAUSE_CATEGORY = _struct(("categoryCode", StringType()), ("categoryName", StringType()))

CAUSE_DETAIL = _struct(("detailedCategoryCode", StringType()), ("detailedCategoryName", StringType()))

LANDED_FILE = _struct(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("size_bytes", LongType()),
)

WEATHER_STATION = _struct(
    ("weatherStationId", LongType()),
    ("weatherStationName", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

WEATHER_OBSERVATION = _struct(
    ("weatherStationId", LongType()),
    ("observedAt", TimestampType()),
    ("temperature", DoubleType()),
    ("precipitation", DoubleType()),
    ("snowDepth", IntegerType()),
)

OFFICIAL_FIGURE = _struct(
    ("figureId", LongType()),
    ("month", StringType()),
    ("trainCategory", StringType()),
    ("thresholdMinutes", IntegerType()),
    ("punctualityPct", DoubleType()),
    ("publishedAt", TimestampType()),
)

# Declared types of the raw star schema.
DIM_STATIONS = _struct(
    ("station_code", StringType()),
    ("station_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("passenger_traffic", BooleanType()),
    ("country_code", StringType()),
)

DIM_TRAINS = _struct(
    ("train_key", StringType()),
    ("train_number", IntegerType()),
    ("departure_date", DateType()),
    ("train_type", StringType()),
    ("train_category", StringType()),
    ("commuter_line_id", StringType()),
    ("operator", StringType()),
    ("cancelled", BooleanType()),
    ("timetable_type", StringType()),
)

DIM_DATE = _struct(
    ("date_day", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("day_name", StringType()),
    ("week_number", IntegerType()),
    ("is_weekend", BooleanType()),
)

RAW_FACT = _struct(
    ("stop_id", StringType()),
    ("train_key", StringType()),
    ("station_code", StringType()),
    ("departure_date", DateType()),
    ("stop_type", StringType()),
    ("scheduled_time", TimestampType()),
    ("actual_time", TimestampType()),
    ("difference_minutes", IntegerType()),
    ("cancelled", BooleanType()),
    ("commercial_stop", BooleanType()),
    ("track", StringType()),
)
