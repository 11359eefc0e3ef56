"""Broadcast hints for lists whose size is fixed by the rail network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame) -> DataFrame:
    """Broadcast a fixed reference list (stations, cause codes).

    These lists describe the rail network, not traffic, and stay at a few
    hundred rows whatever the volume of runs.
    """
    return F.broadcast(df)
