"""Column expressions shared by the operators."""

from railspark.functions.labels import (
    file_name,
    landing_folder,
    run_file_day,
    signed_minutes,
    stop_id,
    train_key,
    train_label,
)
from railspark.functions.measures import (
    count_where,
    div_round_half_away,
    mean_of_tenths,
    mean_positive,
    pct,
    punctuality_measures,
    tenths,
)
from railspark.functions.times import (
    english_day_name,
    is_observed,
    iso_instant,
    iso_weekday,
    lenient_day,
    local_day,
    local_hhmm,
    local_time,
    strict_day,
)

__all__ = [
    "count_where",
    "div_round_half_away",
    "english_day_name",
    "file_name",
    "is_observed",
    "iso_instant",
    "iso_weekday",
    "landing_folder",
    "lenient_day",
    "local_day",
    "local_hhmm",
    "local_time",
    "mean_of_tenths",
    "mean_positive",
    "pct",
    "punctuality_measures",
    "run_file_day",
    "signed_minutes",
    "stop_id",
    "strict_day",
    "tenths",
    "train_key",
    "train_label",
]
