"""Small hand-built landed run records for unit tests.

All train numbers, stations and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railspark import schemas

LANDED = dt.datetime(2024, 3, 16, 3, 0, 0)


def stop(
    station,
    type_="ARRIVAL",
    scheduled="2024-03-15T08:31:00.000Z",
    actual="2024-03-15T08:35:00.000Z",
    diff=0,
    commercial=True,
    cancelled=False,
    track="1",
    causes=None,
    country="FI",
):
    return {
        "stationShortCode": station,
        "stationUICCode": None,
        "countryCode": country,
        "type": type_,
        "trainStopping": True,
        "commercialStop": commercial,
        "commercialTrack": track,
        "cancelled": cancelled,
        "scheduledTime": scheduled,
        "actualTime": actual,
        "differenceInMinutes": diff,
        "causes": causes or [],
        "trainReady": None,
    }


def run(
    number,
    stops,
    day="2024-03-15",
    train_type="IC",
    category="Long-distance",
    cancelled=False,
    version=1,
    landed_file=None,
    landed_at=LANDED,
    operator="vr",
):
    return {
        "landed_file": landed_file or f"landing/c00/trains_{day}.json",
        "landed_at": landed_at,
        "trainNumber": number,
        "departureDate": day,
        "operatorShortCode": operator,
        "trainType": train_type,
        "trainCategory": category,
        "commuterLineID": None,
        "runningCurrently": False,
        "cancelled": cancelled,
        "version": version,
        "timetableType": "REGULAR",
        "timetableAcceptanceDate": "2024-01-01T00:00:00.000Z",
        "timeTableRows": stops,
    }


def runs_df(spark: SparkSession, runs: list[dict]) -> DataFrame:
    return spark.createDataFrame(runs, schemas.LANDED_RUN)


def stations_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STATION)


def two_runs(spark: SparkSession) -> DataFrame:
    """Train 1 (IC, HKI departure on time, TPE arrival 4 min late) and cancelled train 2 with no stops."""
    return runs_df(
        spark,
        [
            run(
                1,
                [
                    stop("HKI", "DEPARTURE", "2024-03-15T06:24:00.000Z", "2024-03-15T06:24:30.000Z", 0, track="10"),
                    stop("TPE", "ARRIVAL", "2024-03-15T08:31:00.000Z", "2024-03-15T08:35:00.000Z", 4),
                ],
            ),
            run(2, [], train_type="S", cancelled=True),
        ],
    )
