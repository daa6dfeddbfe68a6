"""Declared Spark schemas of the base tables, the delivered drops and the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("consent_form_received", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PHYSIOS = T.StructType(
    [
        T.StructField("physio_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
    ]
)

APPOINTMENTS = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("physio_id", T.LongType()),
        T.StructField("appt_start", T.TimestampType()),
        T.StructField("appt_end", T.TimestampType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("price_estimate", T.DoubleType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
    ]
)

ETL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("ran_at", T.TimestampType()),
    ]
)

DAILY_DROPS = T.StructType(
    [
        T.StructField("drop_day", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("has_payments", T.BooleanType()),
    ]
)

DROP_APPOINTMENTS = T.StructType(
    [
        T.StructField("drop_day", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("physio_id", T.LongType()),
        T.StructField("appt_start", T.StringType()),
        T.StructField("appt_end", T.StringType()),
        T.StructField("booked_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("price_estimate", T.DoubleType()),
    ]
)

DROP_PAYMENTS = T.StructType(
    [
        T.StructField("drop_day", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("paid_at", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

RISK_IMPORTS = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_bucket", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

WEATHER_SLOTS = T.StructType(
    [
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("is_rainy", T.IntegerType()),
    ]
)

BASE_TABLES = {
    "patients": PATIENTS,
    "physios": PHYSIOS,
    "appointments": APPOINTMENTS,
    "payments": PAYMENTS,
}

TABLES = {
    **BASE_TABLES,
    "etl_runs": ETL_RUNS,
    "daily_drops": DAILY_DROPS,
    "drop_appointments": DROP_APPOINTMENTS,
    "drop_payments": DROP_PAYMENTS,
    "risk_imports": RISK_IMPORTS,
    "weather_slots": WEATHER_SLOTS,
}

# Primary key of each base table.
PRIMARY_KEYS = {
    "patients": "patient_id",
    "physios": "physio_id",
    "appointments": "appointment_id",
    "payments": "payment_id",
}

# Every base-table column must be filled except the patient's phone.
OPTIONAL_COLUMNS = {("patients", "phone")}

STORED_APPOINTMENTS = T.StructType(APPOINTMENTS.fields + [T.StructField("appt_date", T.DateType())])
STORED_PAYMENTS = T.StructType(PAYMENTS.fields + [T.StructField("paid_date", T.DateType())])

SCORES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_bucket", T.StringType()),
    ]
)

FEATURE_COLUMNS = [
    "appointment_id",
    "patient_id",
    "physio_id",
    "appt_start",
    "status",
    "label",
    "days_since_booking",
    "hour",
    "weekday",
    "is_new_patient",
    "noshow_rate_prior",
    "price_estimate",
    "is_rainy",
]

PRIORITY_COLUMNS = [
    "day",
    "rank",
    "appointment_id",
    "patient_id",
    "patient_name",
    "phone",
    "consent_form_received",
    "physio_name",
    "appt_start",
    "appt_end",
    "booked_at",
    "is_new_patient",
    "noshow_rate_90d",
    "risk_score",
    "risk_bucket",
    "missing_phone",
    "missing_consent",
    "priority_score",
    "priority_reason",
]

# Feed items drop the end, booking time and trailing rate of a priorities row.
FEED_COLUMNS = [c for c in PRIORITY_COLUMNS if c not in ("appt_end", "booked_at", "noshow_rate_90d")]
