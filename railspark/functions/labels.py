"""Text expressions: keys, labels and landing-path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railspark.functions.times import DAY_PATTERN, lenient_day

# A run day file is trains_<yyyy-MM-dd>.json, or .v2.json for a corrected re-landing.
RUN_FILE_REGEX = r"^trains_([0-9]{4}-[0-9]{2}-[0-9]{2})(\.v2)?\.json$"


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def landing_folder(path: Column) -> Column:
    """The path before the last '/', '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def run_file_day(path: Column) -> Column:
    """The service day named by a run day file; NULL for any other file."""
    name = file_name(path)
    return F.when(
        name.rlike(RUN_FILE_REGEX),
        lenient_day(F.regexp_extract(name, RUN_FILE_REGEX, 1)),
    )


def train_key(number: Column, day: Column) -> Column:
    """Run key '<number>_<yyyy-MM-dd>'; NULL when either part is NULL."""
    return F.concat(number.cast("string"), F.lit("_"), F.date_format(day, DAY_PATTERN))


def stop_id(key: Column, station: Column, stop_type: Column) -> Column:
    """Stop key '<train_key>_<station>_<type>'; NULL when any part is NULL."""
    return F.concat(key, F.lit("_"), station, F.lit("_"), stop_type)


def train_label(train_type: Column, number: Column) -> Column:
    """Display label: the train type ('' when NULL) then the number, e.g. IC29."""
    return F.concat(F.coalesce(train_type, F.lit("")), number.cast("string"))


def signed_minutes(delay: Column) -> Column:
    """A delay as text with its sign: ``+4 min``, ``0 min``, ``-2 min``."""
    return F.concat(F.when(delay > 0, "+").otherwise(""), delay.cast("string"), F.lit(" min"))
