"""Bring a dirty store into the strict schema, setting aside the rows that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane import schemas
from carelane.functions.timecols import whole_seconds
from carelane.plans.ingest import migrate_strict
from carelane.settings import BUSINESS_TZ, STATUSES, stored
from carelane.sources.store import ClinicStore
from carelane.sources.tables import conform


def reason_of(rules: dict[str, Column]) -> Column:
    """The name of the first broken rule, or NULL; a rule that gives NULL is not broken."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def _missing(names: list[str]) -> dict[str, Column]:
    return {f"{name} is missing": F.col(name).isNull() for name in names}


def appointment_rules() -> dict[str, Column]:
    """What keeps an appointment out; ``_patient`` and ``_physio`` are NULL where theirs was not kept."""
    return _missing(schemas.APPOINTMENTS.fieldNames()) | {
        "status is unknown": ~F.col("status").isin(*STATUSES),
        "price is negative": F.col("price_estimate") < 0,
        "ends before it starts": whole_seconds("appt_end") <= whole_seconds("appt_start"),
        "booked after it starts": whole_seconds("booked_at") > whole_seconds("appt_start"),
        "patient is not kept": F.col("_patient").isNull(),
        "provider is not kept": F.col("_physio").isNull(),
    }


def payment_rules() -> dict[str, Column]:
    """What keeps a payment out by itself; ``_status`` is that of its appointment, NULL where that was not kept."""
    return _missing(schemas.PAYMENTS.fieldNames()) | {
        "amount is negative": F.col("amount") < 0,
        "appointment is not kept": F.col("_status").isNull(),
        "appointment is not completed": F.col("_status") != "completed",
    }


def judged_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each base table's distinct rows with ``reason``, the rule that keeps a row out of the strict schema.

    A refused patient or provider takes their appointments along, and a refused appointment its
    payments. Of several acceptable payments of one appointment, the one with the smallest id stays.
    """
    rows = {name: conform(tables[name], schema).distinct() for name, schema in schemas.BASE_TABLES.items() if name != "payments"}
    patients = stored(rows["patients"].withColumn("reason", reason_of(
        _missing(["first_name", "last_name", "created_at"]) | {"consent is neither 0 nor 1": ~F.col("consent_form_received").isin(0, 1)}
    )), "migration")
    physios = stored(rows["physios"].withColumn("reason", reason_of(_missing(["full_name"]))), "migration")

    known_patients = patients.where("reason is null").select("patient_id", F.lit(True).alias("_patient"))
    known_physios = physios.where("reason is null").select("physio_id", F.lit(True).alias("_physio"))
    appointments = rows["appointments"].join(known_patients, "patient_id", "left").join(known_physios, "physio_id", "left")
    appointments = appointments.withColumn("reason", reason_of(appointment_rules())).select(*schemas.APPOINTMENTS.fieldNames(), "reason")
    appointments = stored(appointments, "migration")

    visits = appointments.where("reason is null").select("appointment_id", F.col("status").alias("_status"))
    # Divided by appointment first, so that payments move once for the distinct, the join and the first of each.
    payments = conform(tables["payments"], schemas.PAYMENTS).repartition("appointment_id").distinct()
    payments = payments.join(visits, "appointment_id", "left").withColumn("reason", reason_of(payment_rules()))
    first = F.min(F.when(F.col("reason").isNull(), F.col("payment_id"))).over(Window.partitionBy("appointment_id"))
    another = F.when(F.col("payment_id") > first, F.lit("appointment has an earlier payment"))
    payments = payments.withColumn("reason", F.coalesce("reason", another))
    payments = stored(payments.select(*schemas.PAYMENTS.fieldNames(), "reason"), "migration")
    return {"patients": patients, "physios": physios, "appointments": appointments, "payments": payments}


def migrate_with_quarantine(store: ClinicStore, tz: str = BUSINESS_TZ) -> DataFrame:
    """Replace the store's tables by strict ones; returns ``(table_name, row_id, kept, reason)`` per key.

    Refused rows go to ``refused/<table>`` with their reason before anything is replaced.
    """
    judged = judged_rows(store.base_tables())
    for name, rows in judged.items():
        rows.where("reason is not null").write.mode("overwrite").parquet(store.path(f"refused/{name}"))
    migrate_strict(store, {name: rows.where("reason is null").drop("reason") for name, rows in judged.items()}, tz)
    verdicts = [
        rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), F.isnull("reason").alias("kept"), "reason")
        for name, rows in judged.items()
    ]
    return verdicts[0].unionByName(verdicts[1]).unionByName(verdicts[2]).unionByName(verdicts[3])


MIGRATE_WITH_QUARANTINE_SQL = """
WITH p AS (SELECT DISTINCT patient_id, coalesce(first_name IS NOT NULL AND last_name IS NOT NULL AND created_at IS NOT NULL
             AND coalesce(consent_form_received, 0) IN (0, 1), false) AS kept FROM patients),
d AS (SELECT DISTINCT physio_id, full_name IS NOT NULL AS kept FROM physios),
a AS (SELECT DISTINCT appointment_id, status, coalesce(
        status IN ('booked', 'completed', 'canceled', 'no_show') AND price_estimate >= 0
        AND date_trunc('second', appt_end) > date_trunc('second', appt_start)
        AND date_trunc('second', booked_at) <= date_trunc('second', appt_start)
        AND patient_id IN (SELECT patient_id FROM p WHERE kept) AND physio_id IN (SELECT physio_id FROM d WHERE kept), false) AS kept
      FROM appointments),
m AS (SELECT payment_id, appointment_id, coalesce(amount >= 0 AND paid_at IS NOT NULL AND method IS NOT NULL
             AND appointment_id IN (SELECT appointment_id FROM a WHERE kept AND status = 'completed'), false) AS fits
      FROM payments)
SELECT 'patients' AS table_name, patient_id AS row_id, kept FROM p
UNION ALL SELECT 'physios', physio_id, kept FROM d
UNION ALL SELECT 'appointments', appointment_id, kept FROM a
UNION ALL SELECT 'payments', payment_id, fits AND payment_id = min(payment_id) FILTER (WHERE fits) OVER (PARTITION BY appointment_id) FROM m
"""
