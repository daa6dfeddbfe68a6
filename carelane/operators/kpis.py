"""Daily headline figures, provider hours, the status trend and the run-log freshness.

Every figure is a partial/final aggregate: rows are reduced map-side before any
shuffle, so a hot day or a hot provider only costs one partial row per task.
Payments are joined to the *distinct appointment ids with their day* (not to the
appointment rows), so repeated appointment rows cannot fan payments out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.selection import (
    appointments_between,
    appointments_from,
    appointments_on_day,
    calendar,
    day_span,
    with_dates,
)
from carelane.settings import BUSINESS_TZ


def _count_status(status: str) -> F.Column:
    return F.count_if(F.col("status") == status)


def _hours(start: str = "appt_start", end: str = "appt_end") -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(3_600_000_000.0)


def _paid_by_day(payments: DataFrame, appt_days: DataFrame) -> DataFrame:
    """Sum of payment amounts per appointment day; ``appt_days`` holds distinct ``(appointment_id, appt_date)``."""
    return (
        payments.select("appointment_id", "amount")
        .join(appt_days, "appointment_id", "inner")
        .groupBy("appt_date")
        .agg(F.sum("amount").alias("revenue_paid"))
    )


def _kpis_over(appts: DataFrame, payments: DataFrame, days: DataFrame) -> DataFrame:
    """KPI rows for every day in ``days`` (a one-column ``day`` frame); ``appts`` carries ``appt_date``."""
    cols = appts.select("appointment_id", "appt_date", "status", "price_estimate").distinct()
    per_day = cols.groupBy("appt_date").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_status("canceled").alias("cancellations"),
        _count_status("completed").alias("completed"),
        _count_status("no_show").alias("no_show"),
        F.sum("price_estimate").alias("revenue_estimate"),
    )
    paid = _paid_by_day(payments, cols.select("appointment_id", "appt_date").distinct())
    return (
        days.join(per_day, days["day"] == per_day["appt_date"], "left")
        .drop("appt_date")
        .join(paid, days["day"] == paid["appt_date"], "left")
        .select(
            "day",
            F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
            F.coalesce("cancellations", F.lit(0)).cast("bigint").alias("cancellations"),
            F.coalesce(
                F.try_divide(F.col("completed"), F.col("completed") + F.col("no_show")).cast("double"), F.lit(0.0)
            ).alias("show_rate"),
            F.coalesce("revenue_estimate", F.lit(0.0)).cast("double").alias("revenue_estimate"),
            F.coalesce("revenue_paid", F.lit(0.0)).cast("double").alias("revenue_paid"),
        )
    )


def daily_kpis(appointments: DataFrame, payments: DataFrame, day: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Bookings, cancellations, show rate, estimated and paid revenue of one local day; exactly one row."""
    appts = with_dates(appointments_on_day(appointments, day, tz), tz)
    days = appointments.sparkSession.range(1).select(F.lit(day).alias("day"))
    return _kpis_over(appts, payments, days)


def daily_kpis_range(
    appointments: DataFrame,
    payments: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """One KPI row per day of ``[first, last]`` (default: the span of appointments), zeros on empty days."""
    spark = appointments.sparkSession
    if first is None or last is None:
        span = day_span(appointments, tz)
        if first is not None:
            span = span.withColumn("first_day", F.lit(first))
        if last is not None:
            span = span.withColumn("last_day", F.lit(last))
        days = calendar(span, None, None)
        appts = with_dates(appointments, tz)
        if first is not None:
            appts = appointments_from(appts, first, tz)
    else:
        days = calendar(None, first, last, spark)
        appts = with_dates(appointments_between(appointments, first, last, tz), tz)
    return _kpis_over(appts, payments, days)


def kpi_tiles(kpi_rows: DataFrame) -> DataFrame:
    """Dashboard text of KPI rows: show rate in percent (1 place), revenues in euros (2 places)."""
    from carelane.functions.rules import format_euros, format_percent

    return kpi_rows.select(
        "day",
        F.col("bookings").cast("string").alias("bookings"),
        F.col("cancellations").cast("string").alias("cancellations"),
        format_percent("show_rate").alias("show_rate"),
        format_euros("revenue_estimate").alias("revenue_estimate"),
        format_euros("revenue_paid").alias("revenue_paid"),
    )


def provider_utilization(
    appointments: DataFrame, physios: DataFrame, day: dt.date, tz: str = BUSINESS_TZ, by_id: bool = False
) -> DataFrame:
    """Scheduled hours per provider name on one day, all statuses; providers sharing a name are merged.

    With ``by_id`` the hours are kept per provider id (with its name) instead.
    """
    appts = appointments_on_day(appointments, day, tz).select(
        "appointment_id", "physio_id", "appt_start", "appt_end"
    ).distinct()
    keys = ["physio_id", "full_name"] if by_id else ["full_name"]
    return (
        appts.join(physios.select("physio_id", "full_name").distinct(), "physio_id", "inner")
        .groupBy(*keys)
        .agg(F.sum(_hours()).cast("double").alias("hours_scheduled"))
    )


def provider_hours_by_day(appointments: DataFrame, physios: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Visits and scheduled hours per (day, provider id) over the whole history."""
    appts = with_dates(appointments, tz).select(
        "appointment_id", "physio_id", "appt_start", "appt_end", "appt_date"
    ).distinct()
    per = appts.groupBy("appt_date", "physio_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(_hours()).cast("double").alias("hours_scheduled")
    )
    return per.join(physios.select("physio_id", "full_name").distinct(), "physio_id", "inner").select(
        F.col("appt_date").alias("day"), "physio_id", "full_name", "visits", "hours_scheduled"
    )


def status_trend(appointments: DataFrame, as_of: dt.date, lookback_days: int = 14, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per-day bookings and outcome counts from ``as_of - lookback_days`` on, with no upper bound."""
    appts = with_dates(appointments_from(appointments, as_of - dt.timedelta(days=lookback_days), tz), tz)
    return (
        appts.select("appointment_id", "appt_date", "status")
        .distinct()
        .groupBy("appt_date")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            _count_status("canceled").alias("cancellations"),
            _count_status("completed").alias("completed"),
            _count_status("no_show").alias("no_show"),
        )
        .withColumnRenamed("appt_date", "d")
    )


def day_summary(appointments: DataFrame, payments: DataFrame, day: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """The report's figures of one day; on an empty day bookings and paid are 0 and the rest NULL."""
    appts = appointments_on_day(appointments, day, tz).select(
        "appointment_id", "status", "price_estimate"
    ).distinct()

    def flag(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    figures = appts.agg(
        F.count(F.lit(1)).alias("bookings"),
        flag("completed").alias("completed"),
        flag("canceled").alias("canceled"),
        flag("no_show").alias("no_show"),
        F.sum("price_estimate").cast("double").alias("est_rev"),
    )
    paid = (
        payments.select("appointment_id", "amount")
        .join(appts.select("appointment_id").distinct(), "appointment_id", "left_semi")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("paid_rev"))
    )
    return figures.crossJoin(paid).select(
        F.lit(day).alias("day"), "bookings", "completed", "canceled", "no_show", "est_rev", "paid_rev"
    )


def contact_gap_counts(appointments: DataFrame, patients: DataFrame, day: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Appointments of a day whose patient lacks a usable phone or consent; NULL counts on an empty day."""
    from carelane.functions.rules import contact_flags

    appts = appointments_on_day(appointments, day, tz).select("appointment_id", "patient_id").distinct()
    pats = patients.select("patient_id", "phone", "consent_form_received").distinct()
    missing_phone, missing_consent = contact_flags()
    return (
        appts.join(pats, "patient_id", "inner")
        .agg(
            F.sum(missing_phone.cast("bigint")).alias("missing_phone"),
            F.sum(missing_consent.cast("bigint")).alias("missing_consent"),
        )
        .select(F.lit(day).alias("day"), "missing_phone", "missing_consent")
    )


def last_refresh(etl_runs: DataFrame, job: str = "refresh_daily") -> DataFrame:
    """Latest run time of the greatest target date of ``job``; at most one row."""
    latest = etl_runs.where(F.col("job") == job).agg(F.max(F.struct("target_date", "ran_at")).alias("m"))
    return latest.where(F.col("m").isNotNull()).select("m.target_date", "m.ran_at")


def payments_with_appointment(payments: DataFrame, appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Each payment with its appointment's day and status; orphan payments drop out."""
    appts = with_dates(appointments, tz).select("appointment_id", "appt_date", "status").distinct()
    return payments.join(appts, "appointment_id", "inner").select(
        "payment_id", "appointment_id", "amount", "paid_at", "method", "appt_date", "status"
    )


# Reference SQL (DuckDB) for the queries above; parameters are filled with str.format.
DAILY_KPIS_RANGE_SQL = """
WITH a AS (
  SELECT DISTINCT appointment_id, CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d, status, price_estimate
  FROM appointments
), days AS (
  SELECT CAST(unnest(generate_series({first}, {last}, INTERVAL 1 DAY)) AS DATE) AS day
), k AS (
  SELECT d, count(*) AS bookings,
         count(*) FILTER (WHERE status = 'canceled') AS cancellations,
         count(*) FILTER (WHERE status = 'completed') AS completed,
         count(*) FILTER (WHERE status = 'no_show') AS no_show,
         sum(price_estimate) AS revenue_estimate
  FROM a GROUP BY d
), p AS (
  SELECT i.d, sum(p.amount) AS revenue_paid
  FROM payments p JOIN (SELECT DISTINCT appointment_id, d FROM a) i USING (appointment_id)
  GROUP BY i.d
)
SELECT days.day,
       CAST(coalesce(k.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(k.cancellations, 0) AS BIGINT) AS cancellations,
       CAST(coalesce(CASE WHEN k.completed + k.no_show > 0
                          THEN k.completed / (k.completed + k.no_show) END, 0.0) AS DOUBLE) AS show_rate,
       CAST(coalesce(k.revenue_estimate, 0.0) AS DOUBLE) AS revenue_estimate,
       CAST(coalesce(p.revenue_paid, 0.0) AS DOUBLE) AS revenue_paid
FROM days LEFT JOIN k ON k.d = days.day LEFT JOIN p ON p.d = days.day
"""

DAILY_KPIS_SQL = DAILY_KPIS_RANGE_SQL.replace("{last}", "DATE '{day}'").replace("{first}", "DATE '{day}'")

# The span of appointment days, as SQL date expressions for the range query's defaults.
FIRST_DAY_SQL = "(SELECT min(CAST(timezone('Europe/Berlin', appt_start) AS DATE)) FROM appointments)"
LAST_DAY_SQL = "(SELECT max(CAST(timezone('Europe/Berlin', appt_start) AS DATE)) FROM appointments)"

PROVIDER_UTILIZATION_SQL = """
SELECT f.full_name, CAST(sum(epoch(a.appt_end) - epoch(a.appt_start)) / 3600.0 AS DOUBLE) AS hours_scheduled
FROM (SELECT DISTINCT appointment_id, physio_id, appt_start, appt_end FROM appointments
      WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}') a
JOIN (SELECT DISTINCT physio_id, full_name FROM physios) f USING (physio_id)
GROUP BY f.full_name
"""

PROVIDER_HOURS_BY_DAY_SQL = """
SELECT a.d AS day, a.physio_id, f.full_name, count(*) AS visits,
       CAST(sum(epoch(a.appt_end) - epoch(a.appt_start)) / 3600.0 AS DOUBLE) AS hours_scheduled
FROM (SELECT DISTINCT appointment_id, physio_id, appt_start, appt_end,
             CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d FROM appointments) a
JOIN (SELECT DISTINCT physio_id, full_name FROM physios) f USING (physio_id)
GROUP BY a.d, a.physio_id, f.full_name
"""

STATUS_TREND_SQL = """
SELECT d, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'canceled') AS cancellations,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'no_show') AS no_show
FROM (SELECT DISTINCT appointment_id, status, CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d FROM appointments)
WHERE d >= DATE '{as_of}' - INTERVAL 14 DAY
GROUP BY d
"""

DAY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, status, price_estimate FROM appointments
           WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}')
SELECT DATE '{day}' AS day,
       (SELECT count(*) FROM a) AS bookings,
       (SELECT CAST(sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS BIGINT) FROM a) AS completed,
       (SELECT CAST(sum(CASE WHEN status = 'canceled' THEN 1 ELSE 0 END) AS BIGINT) FROM a) AS canceled,
       (SELECT CAST(sum(CASE WHEN status = 'no_show' THEN 1 ELSE 0 END) AS BIGINT) FROM a) AS no_show,
       (SELECT CAST(sum(price_estimate) AS DOUBLE) FROM a) AS est_rev,
       (SELECT CAST(coalesce(sum(amount), 0.0) AS DOUBLE) FROM payments
         WHERE appointment_id IN (SELECT appointment_id FROM a)) AS paid_rev
"""

CONTACT_GAP_COUNTS_SQL = """
SELECT DATE '{day}' AS day,
       CAST(sum(CASE WHEN coalesce(length(trim(p.phone, ' ')), 0) < 6 THEN 1 ELSE 0 END) AS BIGINT) AS missing_phone,
       CAST(sum(CASE WHEN coalesce(p.consent_form_received, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missing_consent
FROM (SELECT DISTINCT appointment_id, patient_id FROM appointments
      WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}') a
JOIN (SELECT DISTINCT patient_id, phone, consent_form_received FROM patients) p USING (patient_id)
"""

LAST_REFRESH_SQL = """
SELECT target_date, max(ran_at) AS ran_at FROM etl_runs
WHERE job = 'refresh_daily'
  AND target_date = (SELECT max(target_date) FROM etl_runs WHERE job = 'refresh_daily')
GROUP BY target_date
"""

PAYMENTS_WITH_APPOINTMENT_SQL = """
SELECT p.payment_id, p.appointment_id, p.amount, p.paid_at, p.method, a.appt_date, a.status
FROM payments p
JOIN (SELECT DISTINCT appointment_id, CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS appt_date, status
      FROM appointments) a USING (appointment_id)
"""
