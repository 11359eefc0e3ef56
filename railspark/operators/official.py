"""Own punctuality beside the published monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import count_where, pct
from railspark.operators.model import measured_arrivals

KEY = ["month", "train_category"]


def latest_figures(figures: DataFrame) -> DataFrame:
    """The figure published last for each month and category, ties to the greater id, even if its value is NULL."""
    latest = F.max(F.struct("publishedAt", "figureId", "punctualityPct", "thresholdMinutes")).alias("f")
    return figures.groupBy("month", F.col("trainCategory").alias("train_category")).agg(latest).select(
        *KEY, F.col("f.punctualityPct").alias("official_pct"), F.col("f.thresholdMinutes").alias("limit_minutes")
    )


def official_comparison(attributed: DataFrame, figures: DataFrame) -> DataFrame:
    """Published and own punctuality per month and train category, with the own one also at the published limit.

    ``attributed`` is the fact carrying ``train_category``. Arrivals shrink to one row per month, category and delay
    before they meet the limit of their figure. Rows present on one side only are kept.
    """
    arrivals = measured_arrivals(attributed, exclude_cancelled=False)
    month = F.date_format("departure_date", "yyyy-MM").alias("month")
    delays = arrivals.groupBy(month, "train_category", F.col("difference_minutes").alias("delay")).agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("is_late") == F.lit(False)).alias("on_time")
    )
    joined = delays.join(latest_figures(figures), KEY, "full_outer")
    within = F.sum(F.when(F.col("delay") <= F.col("limit_minutes"), F.col("n")).otherwise(0))
    compared = joined.groupBy(*KEY, "official_pct", "limit_minutes").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("arrivals"), F.sum("on_time").alias("on_time"), within.alias("within")
    )
    at_limit = F.when(F.col("limit_minutes").isNotNull(), pct(F.col("within"), F.col("arrivals")))
    return compared.select(
        *KEY,
        "official_pct",
        "limit_minutes",
        "arrivals",
        pct(F.col("on_time"), F.col("arrivals")).alias("own_pct"),
        at_limit.alias("own_pct_at_limit"),
        F.round(at_limit - F.col("official_pct"), 1).alias("gap"),
    )
