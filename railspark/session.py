"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The time zone the service day, clock times and "today" are expressed in.
LOCAL_TZ = "Europe/Helsinki"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Instants are stored in UTC; local clock times are derived explicitly
    with ``from_utc_timestamp``, which is only right when the session zone
    is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def at_most(spark: SparkSession, setting: str, value: int) -> None:
    """Lower a numeric session setting to ``value``; a smaller one stays."""
    size = spark.conf.get(setting).lower().rstrip("b")
    unit = {"k": 10, "m": 20, "g": 30, "t": 40}.get(size[-1], 0)
    now = int(size.rstrip("kmgt")) << unit
    if not 0 < now <= value:
        spark.conf.set(setting, str(value))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when the session names none, as in local tests, a
    fresh folder is made and registered.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    local = tempfile.mkdtemp(prefix="railspark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job's output."""
    root = shared_dir(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def local_session(
    app: str = "railspark", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for tests and command-line runs."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
