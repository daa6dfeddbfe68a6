"""Data-quality rules of the four base tables and the validation report.

Each rule returns its violating rows; a predicate that evaluates to NULL is not a
violation, as in SQL. ``rule_counts`` fuses the row-level rules of one table into a
single aggregate, so the validator scans each table once instead of once per rule.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane import schemas
from carelane import settings as S
from carelane.functions.timecols import whole_seconds
from carelane.operators.selection import with_dates
from carelane.operators.sequence import earlier_rows

# --- predicates (NULL means "not a violation") ------------------------------------------------


def _null_name() -> F.Column:
    return F.col("first_name").isNull() | F.col("last_name").isNull()


def _bad_consent() -> F.Column:
    return ~F.col("consent_form_received").isin(0, 1)


def _invalid_status() -> F.Column:
    return ~F.col("status").isin(*S.STATUSES)


def _end_before_start() -> F.Column:
    return whole_seconds("appt_end") <= whole_seconds("appt_start")


def _booked_after_start() -> F.Column:
    return whole_seconds("booked_at") > whole_seconds("appt_start")


#: Rules that a single appointment row can break.
APPOINTMENT_RULES = {
    "invalid_status_values": _invalid_status,
    "end_before_start": _end_before_start,
    "booked_after_start": _booked_after_start,
}


def _violations(df: DataFrame, cond: F.Column) -> DataFrame:
    return df.where(F.coalesce(cond, F.lit(False)))


def null_patient_names(patients: DataFrame) -> DataFrame:
    """Patient rows with a NULL first or last name (blank names are not NULL)."""
    return _violations(patients, _null_name()).select("patient_id", "first_name", "last_name")


def bad_consent_values(patients: DataFrame) -> DataFrame:
    """Patient rows whose consent flag is neither 0 nor 1."""
    return _violations(patients, _bad_consent()).select("patient_id", "consent_form_received")


def invalid_status_values(appointments: DataFrame) -> DataFrame:
    """Appointment rows whose status is not exactly one of the four allowed values."""
    return _violations(appointments, _invalid_status()).select("appointment_id", "status")


def end_before_start(appointments: DataFrame) -> DataFrame:
    """Appointment rows ending at or before their start, in whole seconds."""
    return _violations(appointments, _end_before_start()).select("appointment_id", "appt_start", "appt_end")


def booked_after_start(appointments: DataFrame) -> DataFrame:
    """Appointment rows booked after their start, in whole seconds."""
    return _violations(appointments, _booked_after_start()).select("appointment_id", "appt_start", "booked_at")


def orphan_appointment_patients(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Appointment rows whose patient does not exist."""
    return appointments.join(patients.select("patient_id"), "patient_id", "left_anti").select(
        "appointment_id", "patient_id"
    )


def orphan_appointment_physios(appointments: DataFrame, physios: DataFrame) -> DataFrame:
    """Appointment rows whose provider does not exist."""
    return appointments.join(physios.select("physio_id"), "physio_id", "left_anti").select(
        "appointment_id", "physio_id"
    )


def orphan_payments(payments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Payment rows whose appointment does not exist."""
    return payments.join(appointments.select("appointment_id"), "appointment_id", "left_anti").select(
        "payment_id", "appointment_id"
    )


def payment_for_non_completed(payments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Payments whose appointment's status is not exactly 'completed' (NULL status passes)."""
    appts = appointments.select("appointment_id", "status").distinct()
    return _violations(payments.join(appts, "appointment_id", "inner"), F.col("status") != "completed").select(
        "payment_id", "appointment_id", "status"
    )


def completed_without_payment(appointments: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct completed appointments that ended at least 24 hours before ``as_of`` and have no payment."""
    cutoff = as_of - dt.timedelta(hours=24)
    done = appointments.where((F.col("status") == "completed") & (F.col("appt_end") <= F.lit(cutoff)))
    return (
        done.select("appointment_id", "appt_end")
        .distinct()
        .join(payments.select("appointment_id"), "appointment_id", "left_anti")
    )


def overlapping_appointments(appointments: DataFrame, tz: str = S.BUSINESS_TZ) -> DataFrame:
    """Rows starting before the latest end of the same provider's earlier rows that local day.

    Rows, not pairs: a running maximum of ``appt_end`` over earlier rows (ordered by start,
    then id) per (provider, day). Touching is allowed; NULL ends contribute nothing. The
    running maximum goes by the hour, so a shared room with a tenth of all visits stays balanced.
    """
    appts = with_dates(appointments.select("appointment_id", "physio_id", "appt_start", "appt_end"), tz).distinct()
    prior = earlier_rows(
        appts, ["physio_id", "appt_date"], ["appt_start", "appointment_id"], [("_prior_end", "max", "appt_end")],
        steps=[F.floor(F.unix_seconds("appt_start") / 3600)],
    )
    return prior.where(F.col("appt_start") < F.col("_prior_end")).select("appointment_id", "physio_id", "appt_start")


def tomorrow_flags(appointments: DataFrame, patients: DataFrame, as_of: dt.date, tz: str = S.BUSINESS_TZ) -> DataFrame:
    """Contact gaps of the day after ``as_of`` with NULL as 0, and whether to warn."""
    from carelane.operators.kpis import contact_gap_counts

    gaps = contact_gap_counts(appointments, patients, as_of + dt.timedelta(days=1), tz)
    mp = F.coalesce("missing_phone", F.lit(0)).cast("bigint")
    mc = F.coalesce("missing_consent", F.lit(0)).cast("bigint")
    return gaps.select("day", mp.alias("missing_phone"), mc.alias("missing_consent"), ((mp > 0) | (mc > 0)).alias("warn"))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring in more than one row of a table whose key must be unique."""
    parts = []
    for name, key in schemas.PRIMARY_KEYS.items():
        parts.append(
            tables[name]
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "rows")
        )
    return _union(parts)


def required_columns(tables: dict[str, DataFrame], allow_null_consent: bool = False) -> DataFrame:
    """NULL count of every required column, one aggregate (one scan) per table, zeros included."""
    parts = []
    for name, schema in schemas.BASE_TABLES.items():
        cols = [
            f.name
            for f in schema.fields
            if (name, f.name) not in schemas.OPTIONAL_COLUMNS
            and not (allow_null_consent and name == "patients" and f.name == "consent_form_received")
        ]
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
            )
        )
    return _union(parts)


def negative_money(appointments: DataFrame, payments: DataFrame) -> DataFrame:
    """Appointment rows with a negative price and payment rows with a negative amount."""
    a = appointments.where(F.col("price_estimate") < 0).select(
        F.lit("appointments").alias("table_name"),
        F.col("appointment_id").alias("row_id"),
        F.col("price_estimate").alias("value"),
    )
    p = payments.where(F.col("amount") < 0).select(
        F.lit("payments").alias("table_name"), F.col("payment_id").alias("row_id"), F.col("amount").alias("value")
    )
    return a.unionByName(p)


def multiple_payments(payments: DataFrame) -> DataFrame:
    """Appointment ids carrying more than one payment row (orphans too)."""
    return (
        payments.groupBy("appointment_id")
        .agg(F.count(F.lit(1)).alias("payments"))
        .where(F.col("payments") > 1)
    )


def guard_payments(drop_payments: DataFrame, drop_appointments: DataFrame) -> DataFrame:
    """Delivered payments whose appointment in the same delivery is not exactly 'completed'."""
    appts = drop_appointments.select("drop_day", "delivery", "appointment_id", "status").distinct()
    pays = drop_payments.select("drop_day", "delivery", "payment_id", "appointment_id").distinct()
    return _violations(
        pays.join(appts, ["drop_day", "delivery", "appointment_id"], "inner"), F.col("status") != "completed"
    ).select("drop_day", "delivery", "payment_id", "appointment_id", "status").distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def _table_rule_counts(
    patients: DataFrame, appointments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Row-level rule counts of patients and appointments, one fused aggregate per table."""
    p = patients.agg(
        F.count_if(F.coalesce(_null_name(), F.lit(False))).alias("null_patient_names"),
        F.count_if(F.coalesce(_bad_consent(), F.lit(False))).alias("bad_consent_values"),
    )
    a = appointments.agg(
        F.count_if(F.coalesce(_invalid_status(), F.lit(False))).alias("invalid_status_values"),
        F.count_if(F.coalesce(_end_before_start(), F.lit(False))).alias("end_before_start"),
        F.count_if(F.coalesce(_booked_after_start(), F.lit(False))).alias("booked_after_start"),
    )
    return p, a


def patient_counts(patients: DataFrame) -> DataFrame:
    """``(rule, violations)`` of the patients' own rules."""
    counts = patients.agg(
        F.count_if(F.coalesce(_null_name(), F.lit(False))).alias("null_patient_names"),
        F.count_if(F.coalesce(_bad_consent(), F.lit(False))).alias("bad_consent_values"),
    )
    return _long(counts, ["null_patient_names", "bad_consent_values"])


def _long(df: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


def enforce_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count per write rule: domains, time order, keys, references, money, single payment.

    NULL consent is allowed here (it becomes 0 in the strict schema).
    """
    pats, appts, docs, pays = (tables[n] for n in ("patients", "appointments", "physios", "payments"))
    p, a = _table_rule_counts(pats, appts)
    p = p.drop("null_patient_names")
    parts = [
        _long(p, ["bad_consent_values"]),
        _long(a, ["invalid_status_values", "end_before_start", "booked_after_start"]),
        _count(orphan_appointment_patients(appts, pats)).select(F.lit("orphan_appointment_patients").alias("rule"), "violations"),
        _count(orphan_appointment_physios(appts, docs)).select(F.lit("orphan_appointment_physios").alias("rule"), "violations"),
        _count(orphan_payments(pays, appts)).select(F.lit("orphan_payments").alias("rule"), "violations"),
        _count(duplicate_keys(tables)).select(F.lit("duplicate_keys").alias("rule"), "violations"),
        required_columns(tables, allow_null_consent=True)
        .agg(F.sum("nulls").cast("bigint").alias("violations"))
        .select(F.lit("required_columns").alias("rule"), F.coalesce("violations", F.lit(0)).alias("violations")),
        _count(negative_money(appts, pays)).select(F.lit("negative_money").alias("rule"), "violations"),
        _count(multiple_payments(pays)).select(F.lit("multiple_payments").alias("rule"), "violations"),
    ]
    return _union(parts)


FAIL_CHECKS = (
    "null_patient_names",
    "bad_consent_values",
    "invalid_status_values",
    "end_before_start",
    "booked_after_start",
    "orphan_appointment_patients",
    "orphan_appointment_physios",
    "orphan_payments",
    "payment_for_non_completed",
)
WARN_CHECKS = ("tomorrow_flags", "overlapping_appointments", "completed_without_payment")


def validation_findings(
    patients: DataFrame,
    physios: DataFrame,
    appointments: DataFrame,
    payments: DataFrame,
    as_of: dt.datetime,
    tz: str = S.BUSINESS_TZ,
) -> DataFrame:
    """``(check, severity, violations)`` for every validator check with at least one violation."""
    p, a = _table_rule_counts(patients, appointments)
    local_today = as_of.astimezone(ZoneInfo(tz)).date()
    flags = tomorrow_flags(appointments, patients, local_today, tz).select(
        F.lit("tomorrow_flags").alias("rule"), (F.col("missing_phone") + F.col("missing_consent")).alias("violations")
    )

    def named(df: DataFrame, name: str) -> DataFrame:
        return _count(df).select(F.lit(name).alias("rule"), "violations")

    parts = [
        _long(p, ["null_patient_names", "bad_consent_values"]),
        _long(a, ["invalid_status_values", "end_before_start", "booked_after_start"]),
        named(orphan_appointment_patients(appointments, patients), "orphan_appointment_patients"),
        named(orphan_appointment_physios(appointments, physios), "orphan_appointment_physios"),
        named(orphan_payments(payments, appointments), "orphan_payments"),
        named(payment_for_non_completed(payments, appointments), "payment_for_non_completed"),
        flags,
        named(overlapping_appointments(appointments, tz), "overlapping_appointments"),
        named(completed_without_payment(appointments, payments, as_of), "completed_without_payment"),
    ]
    return as_findings(parts)


def as_findings(parts: list[DataFrame]) -> DataFrame:
    """``(check, severity, violations)`` of the non-zero ``(rule, violations)`` counts."""
    severity = F.when(F.col("rule").isin(*FAIL_CHECKS), "fail").otherwise("warn")
    return (
        _union(parts)
        .where(F.col("violations") > 0)
        .select(F.col("rule").alias("check"), severity.alias("severity"), F.col("violations").cast("bigint"))
    )


# Entries of the written report in their order: check, name in the report and text of the detail.
REPORT_ENTRIES = (
    ("null_patient_names", "null_patient_names", "count=%d"),
    ("bad_consent_values", "bad_consent_values", "count=%d"),
    ("invalid_status_values", "invalid_status_values", "count=%d"),
    ("end_before_start", "end_before_start", "count=%d"),
    ("booked_after_start", "booked_after_start", "count=%d"),
    ("orphan_appointment_patients", "orphans_in_appointments_patients", "count=%d"),
    ("orphan_appointment_physios", "orphans_in_appointments_physios", "count=%d"),
    ("orphan_payments", "orphans_in_payments", "count=%d"),
    ("payment_for_non_completed", "payment_for_non_completed", "%d rows"),
    ("tomorrow_flags", "tomorrow_flags", "missing_phone=%d, missing_consent=%d for %s"),
    ("overlapping_appointments", "appt_overlaps", "detected %d overlaps (investigate schedule rules)"),
    ("completed_without_payment", "completed_without_payment", "%d rows older than 1 day"),
)
REPORT_SCHEMA = (
    "timestamp string, failures array<struct<check:string,detail:string>>, warnings array<struct<check:string,detail:string>>"
)


def report_document(findings: DataFrame, flags: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row ``(timestamp, failures, warnings)`` with a text per finding, for other programs to read.

    ``flags`` is the row of ``tomorrow_flags`` that belongs to the findings; ``timestamp`` is in UTC.
    """
    entries = []
    for place, (check, name, text) in enumerate(REPORT_ENTRIES):
        values = ["missing_phone", "missing_consent", F.col("day").cast("string")] if check == "tomorrow_flags" else ["violations"]
        entry = F.struct(F.lit(place).alias("place"), F.lit(name).alias("check"), F.format_string(text, *values).alias("detail"))
        entries.append(F.when(F.col("check") == check, entry))
    listed = findings.join(F.broadcast(flags), how="cross").select("severity", F.coalesce(*entries).alias("entry"))

    def of(severity: str) -> F.Column:
        found = F.array_sort(F.collect_list(F.when(F.col("severity") == severity, F.col("entry"))))
        return F.transform(found, lambda e: F.struct(e["check"].alias("check"), e["detail"].alias("detail")))

    stamp = as_of.astimezone(dt.UTC).replace(tzinfo=None).isoformat()
    return listed.agg(of("fail").alias("failures"), of("warn").alias("warnings")).select(
        F.lit(stamp).alias("timestamp"), "failures", "warnings"
    )


def is_blocking(findings: DataFrame) -> bool:
    """True when any finding is a failure (one small aggregate reaches the driver)."""
    return findings.where(F.col("severity") == "fail").limit(1).count() > 0


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

NULL_PATIENT_NAMES_SQL = "SELECT patient_id, first_name, last_name FROM patients WHERE first_name IS NULL OR last_name IS NULL"
BAD_CONSENT_VALUES_SQL = (
    "SELECT patient_id, consent_form_received FROM patients WHERE consent_form_received NOT IN (0, 1)"
)
INVALID_STATUS_VALUES_SQL = (
    "SELECT appointment_id, status FROM appointments "
    "WHERE status NOT IN ('booked', 'completed', 'canceled', 'no_show')"
)
END_BEFORE_START_SQL = (
    "SELECT appointment_id, appt_start, appt_end FROM appointments "
    "WHERE CAST(floor(epoch(appt_end)) AS BIGINT) <= CAST(floor(epoch(appt_start)) AS BIGINT)"
)
BOOKED_AFTER_START_SQL = (
    "SELECT appointment_id, appt_start, booked_at FROM appointments "
    "WHERE CAST(floor(epoch(booked_at)) AS BIGINT) > CAST(floor(epoch(appt_start)) AS BIGINT)"
)
ORPHAN_APPOINTMENT_PATIENTS_SQL = (
    "SELECT appointment_id, patient_id FROM appointments a "
    "WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id)"
)
ORPHAN_APPOINTMENT_PHYSIOS_SQL = (
    "SELECT appointment_id, physio_id FROM appointments a "
    "WHERE NOT EXISTS (SELECT 1 FROM physios p WHERE p.physio_id = a.physio_id)"
)
ORPHAN_PAYMENTS_SQL = (
    "SELECT payment_id, appointment_id FROM payments p "
    "WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = p.appointment_id)"
)
PAYMENT_FOR_NON_COMPLETED_SQL = """
SELECT p.payment_id, p.appointment_id, a.status
FROM payments p JOIN (SELECT DISTINCT appointment_id, status FROM appointments) a USING (appointment_id)
WHERE a.status <> 'completed'
"""
COMPLETED_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT appointment_id, appt_end FROM appointments a
WHERE status = 'completed' AND appt_end <= TIMESTAMPTZ '{as_of}' - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.appointment_id = a.appointment_id)
"""
OVERLAPPING_APPOINTMENTS_SQL = """
SELECT appointment_id, physio_id, appt_start FROM (
  SELECT *, max(appt_end) OVER (PARTITION BY physio_id, d ORDER BY appt_start, appointment_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM (SELECT DISTINCT appointment_id, physio_id, appt_start, appt_end,
               CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d FROM appointments)
) WHERE appt_start < prior_end
"""
TOMORROW_FLAGS_SQL = """
WITH g AS (
  SELECT CAST(sum(CASE WHEN coalesce(length(trim(p.phone, ' ')), 0) < 6 THEN 1 ELSE 0 END) AS BIGINT) AS mp,
         CAST(sum(CASE WHEN coalesce(p.consent_form_received, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS mc
  FROM (SELECT DISTINCT appointment_id, patient_id FROM appointments
        WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{as_of}' + INTERVAL 1 DAY) a
  JOIN (SELECT DISTINCT patient_id, phone, consent_form_received FROM patients) p USING (patient_id)
)
SELECT CAST(DATE '{as_of}' + INTERVAL 1 DAY AS DATE) AS day, coalesce(mp, 0) AS missing_phone,
       coalesce(mc, 0) AS missing_consent, coalesce(mp, 0) > 0 OR coalesce(mc, 0) > 0 AS warn
FROM g
"""
DUPLICATE_KEYS_SQL = """
SELECT 'patients' AS table_name, patient_id AS key_value, count(*) AS rows FROM patients GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'physios', physio_id, count(*) FROM physios GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'appointments', appointment_id, count(*) FROM appointments GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payments', payment_id, count(*) FROM payments GROUP BY 2 HAVING count(*) > 1
"""


def _required_sql() -> str:
    parts = []
    for name, schema in schemas.BASE_TABLES.items():
        for f in schema.fields:
            if (name, f.name) in schemas.OPTIONAL_COLUMNS:
                continue
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {name}"
            )
    return "\nUNION ALL ".join(parts)


REQUIRED_COLUMNS_SQL = _required_sql()
NEGATIVE_MONEY_SQL = """
SELECT 'appointments' AS table_name, appointment_id AS row_id, price_estimate AS value FROM appointments
WHERE price_estimate < 0
UNION ALL SELECT 'payments', payment_id, amount FROM payments WHERE amount < 0
"""
MULTIPLE_PAYMENTS_SQL = (
    "SELECT appointment_id, count(*) AS payments FROM payments GROUP BY appointment_id HAVING count(*) > 1"
)
GUARD_PAYMENTS_SQL = """
SELECT DISTINCT p.drop_day, p.delivery, p.payment_id, p.appointment_id, a.status
FROM drop_payments p
JOIN (SELECT DISTINCT drop_day, delivery, appointment_id, status FROM drop_appointments) a
  USING (drop_day, delivery, appointment_id)
WHERE a.status <> 'completed'
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS rule, CAST(count(*) AS BIGINT) AS violations FROM ({sql})"


ENFORCE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("bad_consent_values", BAD_CONSENT_VALUES_SQL),
        _count_sql("invalid_status_values", INVALID_STATUS_VALUES_SQL),
        _count_sql("end_before_start", END_BEFORE_START_SQL),
        _count_sql("booked_after_start", BOOKED_AFTER_START_SQL),
        _count_sql("orphan_appointment_patients", ORPHAN_APPOINTMENT_PATIENTS_SQL),
        _count_sql("orphan_appointment_physios", ORPHAN_APPOINTMENT_PHYSIOS_SQL),
        _count_sql("orphan_payments", ORPHAN_PAYMENTS_SQL),
        _count_sql("duplicate_keys", DUPLICATE_KEYS_SQL),
        "SELECT 'required_columns' AS rule, CAST(coalesce(sum(nulls), 0) AS BIGINT) AS violations FROM ("
        + REQUIRED_COLUMNS_SQL
        + ") WHERE NOT (table_name = 'patients' AND column_name = 'consent_form_received')",
        _count_sql("negative_money", NEGATIVE_MONEY_SQL),
        _count_sql("multiple_payments", MULTIPLE_PAYMENTS_SQL),
    ]
)


def validation_report_sql() -> str:
    """Reference SQL of the validator findings; parameters ``as_of`` (instant) and ``local_today`` (date)."""
    fails = [
        ("null_patient_names", NULL_PATIENT_NAMES_SQL),
        ("bad_consent_values", BAD_CONSENT_VALUES_SQL),
        ("invalid_status_values", INVALID_STATUS_VALUES_SQL),
        ("end_before_start", END_BEFORE_START_SQL),
        ("booked_after_start", BOOKED_AFTER_START_SQL),
        ("orphan_appointment_patients", ORPHAN_APPOINTMENT_PATIENTS_SQL),
        ("orphan_appointment_physios", ORPHAN_APPOINTMENT_PHYSIOS_SQL),
        ("orphan_payments", ORPHAN_PAYMENTS_SQL),
        ("payment_for_non_completed", PAYMENT_FOR_NON_COMPLETED_SQL),
    ]
    warns = [
        ("overlapping_appointments", OVERLAPPING_APPOINTMENTS_SQL),
        ("completed_without_payment", COMPLETED_WITHOUT_PAYMENT_SQL),
    ]
    parts = [f"SELECT '{n}' AS \"check\", 'fail' AS severity, count(*) AS violations FROM ({q})" for n, q in fails]
    parts += [f"SELECT '{n}', 'warn', count(*) FROM ({q})" for n, q in warns]
    parts.append(
        "SELECT 'tomorrow_flags', 'warn', missing_phone + missing_consent FROM ("
        + TOMORROW_FLAGS_SQL.replace("{as_of}", "{local_today}")
        + ")"
    )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


VALIDATION_REPORT_SQL = validation_report_sql()
