"""Patient history: first visit day, trailing no-show rate, and both for every visit day at once.

Two meanings of history live side by side in the clinic's rules (see ``features`` for the
other): here history is counted **by day**: a patient is new on a day without any
appointment on an earlier day, and the no-show rate counts no-shows among all
appointments of the ``window_days`` days before the day (canceled and booked visits
only enlarge the denominator).

The all-days variant first reduces appointments to one row per (patient, day) with its
counts, then runs a range window over days per patient. A patient's window partition
therefore holds at most one row per calendar day, however many visits they have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.operators.selection import history_before, with_dates
from carelane.settings import BUSINESS_TZ, NOSHOW_WINDOW_DAYS, spread


def first_seen(appointments: DataFrame, day: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Each patient's earliest visit day strictly before ``day``, any status."""
    hist = with_dates(history_before(appointments.select("patient_id", "appt_start"), day, None, tz), tz)
    return hist.groupBy("patient_id").agg(F.min("appt_date").alias("first_day"))


def noshow_rate_90d(
    appointments: DataFrame, day: dt.date, window_days: int = NOSHOW_WINDOW_DAYS, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Share of no-shows among each patient's distinct appointments in ``[day - window_days, day)``."""
    hist = history_before(
        appointments.select("appointment_id", "patient_id", "appt_start", "status"), day, window_days, tz
    ).distinct()
    return hist.groupBy("patient_id").agg(
        (F.count_if(F.col("status") == "no_show") / F.count(F.lit(1))).cast("double").alias("noshow_rate_90d")
    )


def history_for_day(
    appointments: DataFrame, day: dt.date, window_days: int = NOSHOW_WINDOW_DAYS, tz: str = BUSINESS_TZ
) -> DataFrame:
    """``first_seen`` and ``noshow_rate_90d`` of one day in a single pass over the history before it.

    One row per patient with any earlier visit: ``first_day`` and the trailing rate (NULL when
    the window holds no visit). Repeated rows are removed once, before the aggregate.
    """
    window_start = day - dt.timedelta(days=window_days)
    hist = with_dates(
        history_before(appointments.select("appointment_id", "patient_id", "appt_start", "status"), day, None, tz), tz
    ).distinct()
    in_window = F.col("appt_date") >= F.lit(window_start)
    return hist.groupBy("patient_id").agg(
        F.min("appt_date").alias("first_day"),
        F.try_divide(
            F.count_if(in_window & (F.col("status") == "no_show")).cast("double"), F.count_if(in_window).cast("double")
        ).alias("noshow_rate_90d"),
    )


def patient_days(appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per (patient_id, day) with the day's distinct visit and no-show counts."""
    appts = with_dates(appointments.select("appointment_id", "patient_id", "appt_start", "status"), tz)
    return spread(appts, "patient_id", "appt_date").distinct().groupBy("patient_id", F.col("appt_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("status") == "no_show").alias("no_shows")
    )


def rolling_noshow_rate(
    appointments: DataFrame, window_days: int = NOSHOW_WINDOW_DAYS, tz: str = BUSINESS_TZ
) -> DataFrame:
    """New-patient flag and trailing no-show rate for every (patient, visit day); 0.0 on an empty window."""
    days = spread(patient_days(appointments, tz).withColumn("_d", F.unix_date("day")), "patient_id")
    trailing = Window.partitionBy("patient_id").orderBy("_d").rangeBetween(-window_days, -1)
    whole = Window.partitionBy("patient_id")
    visits = F.sum("visits").over(trailing)
    no_shows = F.sum("no_shows").over(trailing)
    return days.select(
        "patient_id",
        "day",
        (F.col("day") == F.min("day").over(whole)).alias("is_new_patient"),
        F.coalesce(F.try_divide(no_shows, visits).cast("double"), F.lit(0.0)).alias("noshow_rate_90d"),
    )


FIRST_SEEN_SQL = """
SELECT patient_id, min(CAST(timezone('Europe/Berlin', appt_start) AS DATE)) AS first_day
FROM appointments
WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) < DATE '{day}'
GROUP BY patient_id
"""

NOSHOW_RATE_90D_SQL = """
SELECT patient_id, CAST(count(*) FILTER (WHERE status = 'no_show') AS DOUBLE) / count(*) AS noshow_rate_90d
FROM (SELECT DISTINCT appointment_id, patient_id, appt_start, status,
             CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d FROM appointments)
WHERE d < DATE '{day}' AND d >= DATE '{day}' - INTERVAL {window_days} DAY
GROUP BY patient_id
"""

ROLLING_NOSHOW_RATE_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, patient_id, status,
                  CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d FROM appointments),
pd AS (SELECT DISTINCT patient_id, d FROM a)
SELECT pd.patient_id, pd.d AS day,
       NOT EXISTS (SELECT 1 FROM a WHERE a.patient_id = pd.patient_id AND a.d < pd.d) AS is_new_patient,
       coalesce((SELECT CAST(count(*) FILTER (WHERE status = 'no_show') AS DOUBLE) / nullif(count(*), 0)
                 FROM a WHERE a.patient_id = pd.patient_id AND a.d < pd.d
                   AND a.d >= pd.d - INTERVAL {window_days} DAY), 0.0) AS noshow_rate_90d
FROM pd
"""
