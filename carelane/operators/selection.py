"""Selections on the appointments and payments tables.

A visit's day is the local date of ``appt_start``. Filters on one day or a range of
days are written as a range on ``appt_start`` with literal UTC bounds, so they reach
the Parquet scan as pushed filters (row groups outside the day are skipped) and,
on stored tables partitioned by ``appt_date``, also prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.timecols import day_bounds, local_date, range_bounds
from carelane.settings import BUSINESS_TZ, checkpointed

#: Patients, at most, whose ids are sent to every task to pick their visits.
FEW_PATIENTS = 1_000_000


def with_dates(appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Add ``appt_date``, the local date of ``appt_start``."""
    return appointments.withColumn("appt_date", local_date("appt_start", tz))


def with_paid_date(payments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Add ``paid_date``, the local date of ``paid_at`` (NULL when unknown)."""
    return payments.withColumn("paid_date", local_date("paid_at", tz))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows once."""
    return df.distinct()


def appointments_on_day(appointments: DataFrame, day: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Every appointment row whose local day is ``day``, repeats kept, any status."""
    lo, hi = day_bounds(day, tz)
    out = appointments.where((F.col("appt_start") >= F.lit(lo)) & (F.col("appt_start") < F.lit(hi)))
    if "appt_date" in appointments.columns:
        out = out.where(F.col("appt_date") == F.lit(day))
    return out


def appointments_between(appointments: DataFrame, first: dt.date, last: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Appointments whose local day lies in ``[first, last]``."""
    lo, hi = range_bounds(first, last, tz)
    out = appointments.where((F.col("appt_start") >= F.lit(lo)) & (F.col("appt_start") < F.lit(hi)))
    if "appt_date" in appointments.columns:
        out = out.where(F.col("appt_date").between(F.lit(first), F.lit(last)))
    return out


def visits_of(appointments: DataFrame, rows: DataFrame) -> DataFrame:
    """The appointments of the patients in ``rows`` if these are few, else those of all patients.

    For history that is looked up by patient, where other patients' visits do no harm. Picking the visits
    of many patients would move the whole table, which costs more than it saves.
    """
    patients = checkpointed(rows.select("patient_id").distinct())
    known = appointments.where(F.col("patient_id").isNotNull())
    if patients.count() > FEW_PATIENTS:
        return known
    return known.join(F.broadcast(patients), "patient_id", "left_semi")


def appointments_from(appointments: DataFrame, first: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Appointments on or after local day ``first``, with no upper bound."""
    lo, _ = day_bounds(first, tz)
    out = appointments.where(F.col("appt_start") >= F.lit(lo))
    if "appt_date" in appointments.columns:
        out = out.where(F.col("appt_date") >= F.lit(first))
    return out


def history_before(
    appointments: DataFrame, day: dt.date, window_days: int | None = None, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Appointments strictly before local day ``day``; with ``window_days``, only from ``day - window_days``."""
    lo_day, _ = day_bounds(day, tz)
    cond = F.col("appt_start") < F.lit(lo_day)
    if window_days is not None:
        first, _ = day_bounds(day - dt.timedelta(days=window_days), tz)
        cond = cond & (F.col("appt_start") >= F.lit(first))
    return appointments.where(cond)


def with_status(appointments: DataFrame, statuses: tuple[str, ...] | list[str], keep: bool = True) -> DataFrame:
    """Rows whose status is (or, with ``keep=False``, is not) one of ``statuses``, matched exactly."""
    cond = F.col("status").isin(*statuses)
    return appointments.where(cond if keep else ~cond)


def day_span(appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row ``(first_day, last_day)``: the local days of the earliest and latest start."""
    return appointments.agg(
        local_date(F.min("appt_start"), tz).alias("first_day"),
        local_date(F.max("appt_start"), tz).alias("last_day"),
    )


def calendar(first: DataFrame | None, first_day: dt.date | None, last_day: dt.date | None, spark=None) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``; with ``first`` (a span row), its range."""
    if first is not None:
        return first.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))


APPOINTMENTS_ON_DAY_SQL = """
SELECT appointment_id, patient_id, physio_id, appt_start, status FROM appointments
WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}'
"""

HISTORY_BEFORE_SQL = """
SELECT appointment_id, patient_id, appt_start, status FROM appointments
WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) < DATE '{day}'
  AND CAST(timezone('Europe/Berlin', appt_start) AS DATE) >= DATE '{day}' - INTERVAL {window_days} DAY
"""


class MissingColumns(KeyError):
    """A frame lacks columns that its consumer needs."""


def select_contract(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Select exactly ``columns`` in that order, or raise ``MissingColumns`` naming the absent ones."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(missing)
    return df.select(*columns)
