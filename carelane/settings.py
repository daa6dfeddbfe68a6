"""Business constants and session helpers shared by all operators."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Time zone in which a visit's day, hour and weekday are read.
BUSINESS_TZ = "Europe/Berlin"

# The four allowed appointment statuses, matched exactly (case and spaces matter).
STATUSES = ("booked", "completed", "canceled", "no_show")

# Statuses that count as a positive outcome for the risk model.
POSITIVE_STATUSES = ("no_show", "canceled")

# Heuristic risk weights: 100*rate + 15*new + 10*off_hours + 5*monday, clamped to [0, 100].
HEURISTIC_WEIGHTS = {"rate": 100.0, "new": 15.0, "off_hours": 10.0, "monday": 5.0}

# Callback priority weights: 100*new + 80*risk + 40*missing_phone + 30*missing_consent + 10*off_hours.
PRIORITY_WEIGHTS = {
    "new": 100.0,
    "risk": 80.0,
    "missing_phone": 40.0,
    "missing_consent": 30.0,
    "off_hours": 10.0,
}

# Risk buckets: high at or above 0.7, medium at or above 0.4, else low.
HIGH_RISK = 0.7
MEDIUM_RISK = 0.4

# Imported bucket names mapped to a score when no numeric score is usable.
BUCKET_SCORES = {"low": 0.2, "medium": 0.5, "high": 0.8}
UNKNOWN_BUCKET_SCORE = 0.5

# Office hours: a start before 10:00 or at/after 17:00 local is "off hours".
OFFICE_OPENS_HOUR = 10
OFFICE_CLOSES_HOUR = 17

# Minimum trimmed phone length that counts as usable.
MIN_PHONE_LENGTH = 6

# Default trailing window for the no-show rate, in days.
NOSHOW_WINDOW_DAYS = 90

# The seven model features, in report order.
FEATURES = (
    "days_since_booking",
    "hour",
    "weekday",
    "is_new_patient",
    "noshow_rate_prior",
    "price_estimate",
    "is_rainy",
)
NUMERIC_FEATURES = ("days_since_booking", "hour", "price_estimate", "noshow_rate_prior", "is_rainy")
CATEGORICAL_FEATURES = ("weekday", "is_new_patient")

# Domain of placeholder e-mail addresses.
EMAIL_DOMAIN = "example.local"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session without it
    falls back to ``<spark.sql.warehouse.dir>/_carelane`` and registers that as the
    checkpoint folder, so ``DataFrame.checkpoint()`` works too. A cluster has no folder
    that is sure to be shared, so there the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carelane"
    spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one job run's stored tables."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder: materialise once and cut the lineage.

    Makes sure the session's checkpoint folder is registered first (see ``shared_dir``).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df, *columns):
    """``df`` with rows of equal ``columns`` in the same partition, in as many partitions as the session's shuffles.

    Spark does not merge these, so a task that removes repeated rows holds a small share of a large table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def stored(df, job: str):
    """``df`` written to a fresh run folder and read back.

    Like ``checkpointed``, but as compressed columns, which for tables of numbers take a fraction of the space.
    The order and the partitions of the rows are not kept.
    """
    path = new_run_dir(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
