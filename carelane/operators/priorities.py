"""The reception's callback list: a day's appointments ranked by who should be called first.

One lazy plan per call: the day's schedule (appointments joined with patients and
providers), history by day (new patient, trailing no-show rate), contact flags, the
imported model score or the heuristic risk, the priority score and its explanation,
and a rank per day. Ranking uses ``rank_within``, so one very busy day is spread over
several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane import settings as S
from carelane.functions.rules import (
    contact_flags,
    full_name,
    heuristic_risk,
    is_off_hours,
    priority_reason,
    priority_score,
    risk_bucket,
)
from carelane.functions.timecols import local_date, local_hour, local_weekday
from carelane.operators.history import history_for_day, rolling_noshow_rate
from carelane.operators.scores import load_scores
from carelane.operators.selection import appointments_between, appointments_on_day, visits_of, with_dates
from carelane.operators.sequence import rank_within
from carelane.schemas import FEED_COLUMNS, PRIORITY_COLUMNS


def schedule(appointments: DataFrame, patients: DataFrame, physios: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Distinct appointments inner-joined with their patient and provider; orphans drop out.

    ``more`` names further columns of the appointments to keep.
    """
    appts = appointments.select(
        "appointment_id", "patient_id", "physio_id", "appt_start", "appt_end", "booked_at", "status", *more
    ).distinct()
    pats = patients.select("patient_id", "first_name", "last_name", "phone", "consent_form_received").distinct()
    docs = physios.select("physio_id", F.col("full_name").alias("physio_name")).distinct()
    return appts.join(pats, "patient_id", "inner").join(docs, "physio_id", "inner")


def day_schedule(
    appointments: DataFrame, patients: DataFrame, physios: DataFrame, day: dt.date, tz: str = S.BUSINESS_TZ
) -> DataFrame:
    """One day's appointments of every status with patient contact data and provider name."""
    out = schedule(appointments_on_day(appointments, day, tz), patients, physios)
    return out.select(
        "appointment_id",
        "patient_id",
        "first_name",
        "last_name",
        "phone",
        "consent_form_received",
        "physio_id",
        "physio_name",
        "appt_start",
        "appt_end",
        "booked_at",
        "status",
    )


def heuristic_risk_all(appointments: DataFrame, window_days: int = S.NOSHOW_WINDOW_DAYS, tz: str = S.BUSINESS_TZ) -> DataFrame:
    """Rule-based risk of every distinct appointment, with history by day."""
    appts = with_dates(appointments.select("appointment_id", "patient_id", "appt_start"), tz)
    appts = S.spread(appts, "patient_id", "appt_date").distinct()
    hist = rolling_noshow_rate(appointments, window_days, tz)
    joined = appts.join(
        hist.withColumnRenamed("day", "appt_date"), ["patient_id", "appt_date"], "left"
    )
    hour = local_hour("appt_start", tz)
    off = is_off_hours(hour)
    monday = local_weekday("appt_start", tz) == 0
    new = F.coalesce(F.col("is_new_patient"), F.lit(True))
    rate = F.coalesce(F.col("noshow_rate_90d"), F.lit(0.0))
    return joined.select(
        "appointment_id",
        F.col("appt_date").alias("day"),
        new.alias("is_new_patient"),
        rate.alias("noshow_rate_90d"),
        off.alias("off_hours"),
        heuristic_risk(rate, new, off, monday).alias("risk_score"),
    )


def _explain_and_rank(rows: DataFrame, scores: DataFrame, tz: str) -> DataFrame:
    """Flags, resolved risk, priority score, reason and per-day rank of schedule rows with history."""
    missing_phone, missing_consent = contact_flags()
    off = is_off_hours(local_hour("appt_start", tz))
    monday = local_weekday("appt_start", tz) == 0
    new = F.col("is_new_patient")
    rate = F.col("noshow_rate_90d")
    # Every further step moves all rows, so they only keep what the list shows.
    rows = rows.withColumn("patient_name", full_name())
    rows = rows.select(*[c for c in PRIORITY_COLUMNS if c in rows.columns])
    with_scores = rows.join(
        scores.select("day", "appointment_id", F.col("risk_score").alias("model_score")),
        ["day", "appointment_id"],
        "left",
    )
    risk = F.coalesce(F.col("model_score"), heuristic_risk(rate, new, off, monday))
    scored = with_scores.select(*rows.columns, risk.alias("risk_score")).withColumn(
        "_below", -priority_score(new, F.col("risk_score"), missing_phone, missing_consent, off)
    )
    below = F.col("_below")
    # Many patients share a score, so the rows of one score are divided by the hour of their visit.
    steps = [F.floor(below), below, F.floor(F.unix_seconds("appt_start") / 3600)]
    # Ranks need the rows twice: to count those of each step, and to number them.
    ranked = rank_within(S.stored(scored, "call-list"), ["day"], ["_below", "appt_start", "appointment_id"], steps)
    explained = ranked.withColumns({
        "rank": F.col("rank").cast("int"),
        "risk_bucket": risk_bucket("risk_score"),
        "missing_phone": missing_phone,
        "missing_consent": missing_consent,
        "priority_score": -below,
    })
    reason = priority_reason(new, F.col("missing_phone"), F.col("missing_consent"), F.col("risk_bucket"))
    return explained.withColumn("priority_reason", reason).select(*PRIORITY_COLUMNS)


def callback_priorities(
    appointments: DataFrame,
    patients: DataFrame,
    physios: DataFrame,
    risk_imports: DataFrame,
    day: dt.date,
    window_days: int = S.NOSHOW_WINDOW_DAYS,
    tz: str = S.BUSINESS_TZ,
    statuses: tuple[str, ...] | None = None,
) -> DataFrame:
    """The ranked, explained call list of one day; every status is listed unless ``statuses`` narrows it.

    History always uses every appointment, whatever ``statuses`` keeps on the list.
    """
    day_appts = appointments_on_day(appointments, day, tz)
    if statuses is not None:
        day_appts = day_appts.where(F.col("status").isin(*statuses))
    rows = schedule(day_appts, patients, physios).withColumn("day", F.lit(day))
    rows = (
        rows.join(history_for_day(visits_of(appointments, day_appts), day, window_days, tz), "patient_id", "left")
        .withColumn("is_new_patient", F.col("first_day").isNull())
        .withColumn("noshow_rate_90d", F.coalesce("noshow_rate_90d", F.lit(0.0)))
    )
    return _explain_and_rank(rows, load_scores(risk_imports, day=day), tz)


def callback_priorities_range(
    appointments: DataFrame,
    patients: DataFrame,
    physios: DataFrame,
    risk_imports: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    window_days: int = S.NOSHOW_WINDOW_DAYS,
    tz: str = S.BUSINESS_TZ,
) -> DataFrame:
    """Call lists of every day in ``[first, last]`` (default: all days) in one plan; history uses all rows."""
    appts = appointments
    if first is not None and last is not None:
        appts = appointments_between(appointments, first, last, tz)
    # History comes first, since this join moves all rows, which are short until they hold names.
    history = rolling_noshow_rate(appointments, window_days, tz)
    dated = appts.withColumn("day", local_date("appt_start", tz)).join(history, ["patient_id", "day"], "left")
    rows = schedule(dated, patients, physios, more=["day", "is_new_patient", "noshow_rate_90d"])
    scores = load_scores(risk_imports, first=first, last=last)
    return _explain_and_rank(rows, scores, tz)


def top_priorities(priorities: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries of each day's list."""
    return priorities.where(F.col("rank") <= n).select(
        "rank", "appointment_id", "patient_name", "physio_name", "appt_start", "risk_bucket", "priority_score",
        "priority_reason",
    )


def priority_glance(priorities: DataFrame, day: dt.date) -> DataFrame:
    """Totals of one day's list; all zero on an empty day."""
    rows = priorities.where(F.col("day") == F.lit(day))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("risk_bucket") == "high").alias("high_risk"),
        F.count_if(F.col("missing_phone")).alias("missing_phone"),
        F.count_if(F.col("missing_consent")).alias("missing_consent"),
    ).select(F.lit(day).alias("day"), "rows", "high_risk", "missing_phone", "missing_consent")


def risk_breakdown(priorities: DataFrame) -> DataFrame:
    """Rows per risk bucket present in the list."""
    return priorities.groupBy("risk_bucket").agg(F.count(F.lit(1)).alias("rows"))


def reminder_eligible(priorities: DataFrame) -> DataFrame:
    """List rows whose patient has a usable phone and consent on file; every status is kept."""
    return priorities.where(~F.col("missing_phone") & ~F.col("missing_consent")).select(
        "appointment_id", "patient_id", "patient_name", "physio_name", "appt_start", "rank"
    )


def priorities_feed(plist: DataFrame) -> DataFrame:
    """The reception feed: one record per list row with the 16 feed fields and its day's row count.

    The count comes from a per-day aggregate joined back, so no day's list is ever
    gathered into a single record. Rows come by day, then ``rank``.
    """
    from carelane.operators.selection import select_contract

    items = select_contract(plist, FEED_COLUMNS)
    counts = items.groupBy("day").agg(F.count(F.lit(1)).alias("count"))
    return items.join(F.broadcast(counts), "day", "inner").select("day", "count", *[c for c in FEED_COLUMNS if c != "day"]).orderBy("day", "rank")


def patient_contact_flags(patients: DataFrame) -> DataFrame:
    """Per patient: no usable phone, no consent form."""
    missing_phone, missing_consent = contact_flags()
    return patients.select("patient_id", "phone", "consent_form_received").distinct().select(
        "patient_id", missing_phone.alias("missing_phone"), missing_consent.alias("missing_consent")
    )


PATIENT_CONTACT_FLAGS_SQL = """
SELECT patient_id,
       coalesce(length(trim(phone, ' ')), 0) < 6 AS missing_phone,
       coalesce(consent_form_received, 0) = 0 AS missing_consent
FROM (SELECT DISTINCT patient_id, phone, consent_form_received FROM patients)
"""

DAY_SCHEDULE_SQL = """
SELECT a.appointment_id, a.patient_id, p.first_name, p.last_name, p.phone, p.consent_form_received,
       a.physio_id, f.full_name AS physio_name, a.appt_start, a.appt_end, a.booked_at, a.status
FROM (SELECT DISTINCT appointment_id, patient_id, physio_id, appt_start, appt_end, booked_at, status
      FROM appointments WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}') a
JOIN (SELECT DISTINCT patient_id, first_name, last_name, phone, consent_form_received FROM patients) p USING (patient_id)
JOIN (SELECT DISTINCT physio_id, full_name FROM physios) f USING (physio_id)
"""

_HISTORY_CTE = """
a AS (SELECT DISTINCT appointment_id, patient_id, physio_id, appt_start, appt_end, booked_at, status,
             CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d,
             hour(timezone('Europe/Berlin', appt_start)) AS h,
             isodow(timezone('Europe/Berlin', appt_start)) - 1 AS wd
      FROM appointments),
hist AS (SELECT x.appointment_id,
                NOT EXISTS (SELECT 1 FROM a y WHERE y.patient_id = x.patient_id AND y.d < x.d) AS is_new_patient,
                coalesce((SELECT CAST(count(*) FILTER (WHERE y.status = 'no_show') AS DOUBLE) / nullif(count(*), 0)
                          FROM a y WHERE y.patient_id = x.patient_id AND y.d < x.d
                            AND y.d >= x.d - INTERVAL {window_days} DAY), 0.0) AS noshow_rate_90d,
                (x.h < 10 OR x.h >= 17) AS off_hours, x.wd = 0 AS monday
         FROM a x {where})
"""

HEURISTIC_RISK_SQL = (
    "WITH "
    + _HISTORY_CTE.replace("{where}", "")
    + """
SELECT a.appointment_id, a.d AS day, h.is_new_patient, h.noshow_rate_90d, h.off_hours,
       least(greatest(100 * h.noshow_rate_90d + 15 * CAST(h.is_new_patient AS INT) + 10 * CAST(h.off_hours AS INT)
                      + 5 * CAST(h.monday AS INT), 0), 100) / 100.0 AS risk_score
FROM a JOIN hist h USING (appointment_id)
"""
)

CALLBACK_PRIORITIES_SQL = (
    "WITH "
    + _HISTORY_CTE.replace("{where}", "WHERE x.d = DATE '{day}'")
    + """,
s AS (
  SELECT appointment_id, s AS risk_score FROM (
    SELECT appointment_id, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS s,
           row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC,
             (CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) DESC NULLS LAST,
             risk_bucket DESC NULLS LAST) AS rn
    FROM risk_imports WHERE day = DATE '{day}') WHERE rn = 1
),
rows AS (
  SELECT a.d AS day, a.appointment_id, a.patient_id,
         coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS patient_name,
         p.phone, p.consent_form_received, f.full_name AS physio_name,
         a.appt_start, a.appt_end, a.booked_at, h.is_new_patient, h.noshow_rate_90d,
         coalesce(length(trim(p.phone, ' ')), 0) < 6 AS missing_phone,
         coalesce(p.consent_form_received, 0) = 0 AS missing_consent,
         h.off_hours,
         coalesce(s.risk_score,
                  least(greatest(100 * h.noshow_rate_90d + 15 * CAST(h.is_new_patient AS INT)
                                 + 10 * CAST(h.off_hours AS INT) + 5 * CAST(h.monday AS INT), 0), 100) / 100.0)
           AS risk_score
  FROM a JOIN hist h USING (appointment_id)
  JOIN (SELECT DISTINCT patient_id, first_name, last_name, phone, consent_form_received FROM patients) p
    USING (patient_id)
  JOIN (SELECT DISTINCT physio_id, full_name FROM physios) f USING (physio_id)
  LEFT JOIN s USING (appointment_id)
  WHERE a.d = DATE '{day}'
),
b AS (
  SELECT *, CASE WHEN risk_score >= 0.7 THEN 'high' WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_bucket
  FROM rows
),
ps AS (
  SELECT *, 100.0 * CAST(is_new_patient AS INT) + 80.0 * risk_score + 40.0 * CAST(missing_phone AS INT)
            + 30.0 * CAST(missing_consent AS INT) + 10.0 * CAST(off_hours AS INT) AS priority_score,
         concat_ws(', ', CASE WHEN is_new_patient THEN 'new patient' END,
                   CASE WHEN missing_phone THEN 'missing phone' END,
                   CASE WHEN missing_consent THEN 'missing consent' END,
                   'risk ' || risk_bucket) AS priority_reason
  FROM b
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY priority_score DESC, appt_start, appointment_id) AS INT)
         AS rank,
       appointment_id, patient_id, patient_name, phone, consent_form_received, physio_name, appt_start, appt_end,
       booked_at, is_new_patient, noshow_rate_90d, risk_score, risk_bucket, missing_phone, missing_consent,
       priority_score, priority_reason
FROM ps
"""
)


def _on_list(select: str) -> str:
    return "WITH cp AS (" + CALLBACK_PRIORITIES_SQL + ")\n" + select


TOP_PRIORITIES_SQL = _on_list(
    "SELECT rank, appointment_id, patient_name, physio_name, appt_start, risk_bucket, priority_score, priority_reason "
    "FROM cp WHERE rank <= {n}"
)
PRIORITY_GLANCE_SQL = _on_list(
    "SELECT DATE '{day}' AS day, count(*) AS rows, count(*) FILTER (WHERE risk_bucket = 'high') AS high_risk, "
    "count(*) FILTER (WHERE missing_phone) AS missing_phone, "
    "count(*) FILTER (WHERE missing_consent) AS missing_consent FROM cp"
)
RISK_BREAKDOWN_SQL = _on_list("SELECT risk_bucket, count(*) AS rows FROM cp GROUP BY risk_bucket")
REMINDER_ELIGIBLE_SQL = _on_list(
    "SELECT appointment_id, patient_id, patient_name, physio_name, appt_start, rank FROM cp "
    "WHERE NOT missing_phone AND NOT missing_consent"
)
