"""Feature rows of the cancellation-risk model, the labelled frame and the time split.

History here is counted **by row** (the other meaning lives in ``history``): per patient,
rows are ordered by ``appt_start`` then ``appointment_id`` and every earlier row counts,
whatever its day, and with its final status even if that was unknown at the time.
Cancellations count as positives next to no-shows. The per-patient running counts come
from ``earlier_rows`` by day, so a patient with a huge history is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import outcome_label
from carelane.functions.timecols import lead_days, local_date, local_hour, local_weekday
from carelane.operators.selection import visits_of
from carelane.operators.sequence import earlier_rows
from carelane.schemas import FEATURE_COLUMNS
from carelane.settings import BUSINESS_TZ, spread


def weather_lookup(weather_slots: DataFrame) -> DataFrame:
    """One row per (weekday, hour) of the week; at most 7 * 24 rows, so safe to broadcast."""
    return (
        weather_slots.where(F.col("weekday").between(0, 6) & F.col("hour").between(0, 23))
        .groupBy("weekday", "hour")
        .agg(F.max("is_rainy").cast("int").alias("is_rainy"))
    )


def risk_features(appointments: DataFrame, weather_slots: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One feature row per distinct appointment, all statuses, plus its local ``day``."""
    appts = appointments.select(
        "appointment_id", "patient_id", "physio_id", "appt_start", "booked_at", "status", "price_estimate",
        F.trunc(local_date("appt_start", tz), "quarter").alias("_quarter"),
    )
    # Rows move once: repeated ones are found, and earlier ones counted, where a patient's quarter lies.
    base = spread(appts, "patient_id", "_quarter").distinct().select(
        "*",
        outcome_label().alias("label"),
        lead_days("appt_start", "booked_at").alias("days_since_booking"),
        local_hour("appt_start", tz).alias("hour"),
        local_weekday("appt_start", tz).alias("weekday"),
        local_date("appt_start", tz).alias("day"),
        F.when(F.col("status").isin("no_show", "canceled"), 1).otherwise(0).alias("_pos"),
    )
    prior = earlier_rows(
        base,
        ["patient_id"],
        ["appt_start", "appointment_id"],
        [("_prior_rows", "count", None), ("_prior_pos", "sum", "_pos")],
        steps=[F.col("_quarter")],
        together=True,
    )
    feats = prior.select(
        "*",
        (F.col("_prior_rows") == 0).cast("int").alias("is_new_patient"),
        F.coalesce(
            F.try_divide(F.col("_prior_pos").cast("double"), F.col("_prior_rows").cast("double")), F.lit(0.0)
        ).alias("noshow_rate_prior"),
    )
    lookup = F.broadcast(weather_lookup(weather_slots))
    out = feats.join(lookup, ["weekday", "hour"], "left").withColumn(
        "is_rainy", F.coalesce(F.col("is_rainy"), F.lit(0)).cast("int")
    )
    return out.select(*FEATURE_COLUMNS, "day")


def scoring_features(
    appointments: DataFrame,
    weather_slots: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Feature rows of the days ``first``..``last`` without computing features for all history.

    A row's features depend only on its own patient's earlier rows, so the input is cut to
    starts before the end of the last day and, if they are few, to the patients who have a
    visit in those days; the result equals ``risk_features`` filtered to those days.
    """
    from carelane.functions.timecols import range_bounds

    last = last or first
    lo, hi = range_bounds(first, last, tz)
    window = appointments.where((F.col("appt_start") >= F.lit(lo)) & (F.col("appt_start") < F.lit(hi)))
    history = visits_of(appointments.where(F.col("appt_start") < F.lit(hi)), window)
    feats = risk_features(history, weather_slots, tz)
    return feats.where(F.col("day").between(F.lit(first), F.lit(last)))


def training_frame(features: DataFrame) -> DataFrame:
    """Labelled feature rows; features were computed on all rows first."""
    return features.where(F.col("label").isNotNull())


def scoring_frame(features: DataFrame, day: dt.date | None = None, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Feature rows of one day (or a range of days), any status."""
    if day is not None:
        return features.where(F.col("day") == F.lit(day))
    return features.where(F.col("day").between(F.lit(first), F.lit(last)))


def time_split(training: DataFrame, valid_days: int = 7, days: DataFrame | None = None) -> DataFrame:
    """Training rows tagged 'train' before the cutoff and 'valid' from it on.

    ``last_day`` is the greatest labelled day; ``cutoff = last_day - (valid_days - 1)``.
    The two dates come from a one-row aggregate joined back (a broadcast of one row). ``days`` may hold
    the same days as ``training`` where that is a costly plan, which would run again for them.
    """
    bounds = (training if days is None else days).agg(F.max("day").alias("last_day")).select(
        "last_day", F.date_sub("last_day", valid_days - 1).alias("cutoff_date")
    )
    return training.crossJoin(F.broadcast(bounds)).withColumn(
        "split", F.when(F.col("day") < F.col("cutoff_date"), "train").otherwise("valid")
    )


def split_stats(split: DataFrame) -> DataFrame:
    """Sizes and balance of the two sets; exactly one row."""
    return split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "valid").alias("n_valid"),
        F.avg(F.when(F.col("split") == "valid", F.col("label"))).cast("double").alias("pos_rate_valid"),
        F.max("last_day").alias("last_day"),
        F.max("cutoff_date").alias("cutoff_date"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("label"))).alias("n_classes"),
    )


_FEATURES_CTE = """
a AS (SELECT DISTINCT appointment_id, patient_id, physio_id, appt_start, booked_at, status, price_estimate
      FROM appointments),
f AS (
  SELECT appointment_id, patient_id, physio_id, appt_start, status,
         CAST(CASE WHEN status IN ('no_show', 'canceled') THEN 1 WHEN status = 'completed' THEN 0 END AS INT) AS label,
         CAST(coalesce(greatest(floor((epoch(appt_start) - epoch(booked_at)) / 86400), 0), 0) AS INT)
           AS days_since_booking,
         CAST(hour(timezone('Europe/Berlin', appt_start)) AS INT) AS hour,
         CAST(isodow(timezone('Europe/Berlin', appt_start)) - 1 AS INT) AS weekday,
         CAST(CASE WHEN count(*) OVER w = 0 THEN 1 ELSE 0 END AS INT) AS is_new_patient,
         coalesce(CAST(sum(CASE WHEN status IN ('no_show', 'canceled') THEN 1 ELSE 0 END) OVER w AS DOUBLE)
                  / nullif(count(*) OVER w, 0), 0.0) AS noshow_rate_prior,
         price_estimate,
         CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS day
  FROM a
  WINDOW w AS (PARTITION BY patient_id ORDER BY appt_start, appointment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ws AS (SELECT weekday, hour, max(is_rainy) AS is_rainy FROM weather_slots
       WHERE weekday BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 GROUP BY weekday, hour),
feat AS (
  SELECT f.appointment_id, f.patient_id, f.physio_id, f.appt_start, f.status, f.label, f.days_since_booking,
         f.hour, f.weekday, f.is_new_patient, f.noshow_rate_prior, f.price_estimate,
         CAST(coalesce(ws.is_rainy, 0) AS INT) AS is_rainy, f.day
  FROM f LEFT JOIN ws USING (weekday, hour)
)"""

_COLS = ", ".join(FEATURE_COLUMNS)
RISK_FEATURES_SQL = f"WITH {_FEATURES_CTE}\nSELECT {_COLS} FROM feat"
TRAINING_FRAME_SQL = f"WITH {_FEATURES_CTE}\nSELECT {_COLS} FROM feat WHERE label IS NOT NULL"
SCORING_FRAME_SQL = f"WITH {_FEATURES_CTE}\nSELECT {_COLS} FROM feat WHERE day = DATE '{{day}}'"
SPLIT_CTE = (
    _FEATURES_CTE
    + """,
tr AS (SELECT * FROM feat WHERE label IS NOT NULL),
b AS (SELECT max(day) AS last_day, CAST(max(day) - INTERVAL ({valid_days} - 1) DAY AS DATE) AS cutoff_date FROM tr),
sp AS (SELECT tr.appointment_id, tr.day, tr.label, CASE WHEN tr.day < b.cutoff_date THEN 'train' ELSE 'valid' END
              AS split, b.last_day, b.cutoff_date FROM tr, b)"""
)
TIME_SPLIT_SQL = f"WITH {SPLIT_CTE}\nSELECT appointment_id, day, label, split FROM sp"
SPLIT_STATS_SQL = f"""WITH {SPLIT_CTE}
SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'valid') AS n_valid,
       CAST(avg(CASE WHEN split = 'valid' THEN label END) AS DOUBLE) AS pos_rate_valid,
       max(last_day) AS last_day, max(cutoff_date) AS cutoff_date,
       count(DISTINCT CASE WHEN split = 'train' THEN label END) AS n_classes
FROM sp"""
