"""Refresh a store in the strict schema by deliveries, letting in only rows that keep its rules.

Deliveries come from another system and break rules that the store promises to its readers. A refresh
therefore judges every delivered row first, keeps the refused ones with their reason, and replaces only the
delivered days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators.selection import with_dates, with_paid_date
from carelane.plans import ingest
from carelane.plans.migration import appointment_rules, payment_rules, reason_of
from carelane.settings import BUSINESS_TZ, checkpointed
from carelane.sources import drops as drop_io
from carelane.sources.store import ClinicStore

DELIVERY = ["drop_day", "delivery"]


def judged_appointments(store: ClinicStore, latest: DataFrame, drop_appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The distinct delivered appointments with ``reason``, the rule that keeps a row out, or NULL.

    Stored visits of the delivered days make room first. An id that several days deliver enters with the first of
    them that keeps the rules; of different acceptable rows of one delivery, the least one enters.
    """
    days = F.broadcast(latest.select(F.to_date("drop_day").alias("appt_date")))
    rows = drop_io.parse_drop_appointments(drop_appointments.join(F.broadcast(latest), DELIVERY, "left_semi"), tz).distinct()
    rows = (
        rows.withColumnRenamed("reason", "_unread")
        .join(store.patients().select("patient_id", F.lit(True).alias("_patient")), "patient_id", "left")
        .join(store.physios().select("physio_id", F.lit(True).alias("_physio")), "physio_id", "left")
        .join(store.appointments().join(days, "appt_date", "left_anti").select("appointment_id", F.lit(True).alias("_stored")), "appointment_id", "left")
    )
    rules = {
        "a time cannot be read": F.col("_unread") == "unparsable",
        "starts on another day": F.col("_unread") == "other_date",
        **appointment_rules(),
        "id is stored on another day": F.col("_stored"),
    }
    names = schemas.APPOINTMENTS.fieldNames()
    rows = checkpointed(rows.select(*DELIVERY, *names, reason_of(rules).alias("reason")))
    row = F.struct("drop_day", *names)
    first = rows.where("reason is null").groupBy("appointment_id").agg(F.min(row).alias("_first"))
    later = F.when(row != F.col("_first"), F.lit("id entered with another row"))
    return checkpointed(rows.join(first, "appointment_id", "left").select(*DELIVERY, *names, F.coalesce("reason", later).alias("reason")))


def one_payment_each(offers: DataFrame) -> DataFrame:
    """Of acceptable payments, those that enter if days come in order and a visit takes its smallest free id.

    ``offers`` has ``drop_day`` and the columns of payments. Every visit asks for its smallest payment id, and an
    id that several visits ask for goes to the earliest day. Visits that lose ask for their next id, until none
    loses; that takes one pass unless days share payment ids.
    """
    names = schemas.PAYMENTS.fieldNames()
    while True:
        asked = offers.groupBy("appointment_id").agg(F.min(F.struct("payment_id", "drop_day", *names[2:])).alias("row"))
        asked = checkpointed(asked.select("row.*", "appointment_id").select("drop_day", *names))
        given = asked.groupBy("payment_id").agg(F.min(F.struct("drop_day", "appointment_id")).alias("to"))
        given = given.select("payment_id", "to.appointment_id")
        lost = checkpointed(asked.join(given, ["payment_id", "appointment_id"], "left_anti").select("payment_id", "appointment_id"))
        if lost.isEmpty():
            return asked
        offers = checkpointed(offers.join(lost, ["payment_id", "appointment_id"], "left_anti"))


def judged_payments(store: ClinicStore, latest: DataFrame, appointments: DataFrame, drop_payments: DataFrame) -> DataFrame:
    """The distinct delivered payments with ``reason``; ``appointments`` are the judged ones of the same deliveries."""
    days = F.broadcast(latest.select(F.to_date("drop_day").alias("appt_date")))
    visits = appointments.where("reason is null").select(*DELIVERY, "appointment_id", F.col("status").alias("_status"))
    stored = store.payments().join(days, "appt_date", "left_anti").select("payment_id", F.lit(True).alias("_stored"))
    rows = drop_io.parse_drop_payments(drop_payments).join(F.broadcast(latest), DELIVERY).distinct()
    rows = rows.join(visits, [*DELIVERY, "appointment_id"], "left").join(stored, "payment_id", "left")
    rules = {"delivery has no payments": ~F.col("has_payments"), **payment_rules(), "id is stored on another day": F.col("_stored")}
    names = schemas.PAYMENTS.fieldNames()
    rows = checkpointed(rows.select(*DELIVERY, *names, reason_of(rules).alias("reason")))
    entered = one_payment_each(rows.where("reason is null").select("drop_day", *names)).withColumn("_entered", F.lit(True))
    other = F.when(F.col("_entered").isNull(), F.lit("another payment took its place"))
    rows = rows.join(entered, ["drop_day", *names], "left")
    return checkpointed(rows.select(*DELIVERY, *names, F.coalesce("reason", other).alias("reason")))


def _keep_refused(store: ClinicStore, name: str, delivered: DataFrame, judged: DataFrame, ran_at: dt.datetime) -> None:
    """Add refused rows to ``refused_deliveries/<name>`` as they were delivered, with their reason and the time of the run."""
    keys = [*DELIVERY, schemas.PRIMARY_KEYS[name]]
    refused = judged.where("reason is not null").select(*keys, "reason", F.lit(ran_at).alias("ran_at")).distinct()
    delivered.distinct().join(refused, keys).write.mode("append").parquet(store.path(f"refused_deliveries/{name}"))


def strict_refresh(
    store: ClinicStore,
    daily_drops: DataFrame,
    drop_appointments: DataFrame,
    drop_payments: DataFrame,
    tz: str = BUSINESS_TZ,
    ran_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace every delivered day of a strict store by its latest delivery, as far as rows keep the store's rules.

    Returns ``(table_name, drop_day, row_id, entered, reason)`` for each distinct delivered row. Running it again
    gives the same rows and the same store. Refused rows are kept, and the run log gains a row for each delivery.
    """
    ran_at = ran_at or dt.datetime.now(dt.UTC)
    latest = checkpointed(ingest.latest_deliveries(daily_drops))
    days = [dt.date.fromisoformat(row.drop_day) for row in latest.select("drop_day").collect()]
    appointments = judged_appointments(store, latest, drop_appointments, tz)
    payments = judged_payments(store, latest, appointments, drop_payments)
    if days:
        _keep_refused(store, "appointments", drop_appointments, appointments, ran_at)
        _keep_refused(store, "payments", drop_payments, payments, ran_at)
        entering = [rows.where("reason is null").drop(*DELIVERY, "reason") for rows in (appointments, payments)]
        dated = with_paid_date(entering[1], tz).withColumn("appt_date", F.lit(None).cast("date"))
        ingest.replace_days(store, with_dates(entering[0], tz), dated, days, tz, ran_at)
        runs = latest.select(F.expr("uuid()").alias("run_id"), F.lit("strict_refresh").alias("job"), F.to_date("drop_day").alias("target_date"), F.lit(ran_at).alias("ran_at"))
        runs.coalesce(1).write.mode("append").parquet(store.path("etl_runs"))
    verdicts = [
        rows.select(F.lit(name).alias("table_name"), "drop_day", F.col(schemas.PRIMARY_KEYS[name]).alias("row_id"), F.isnull("reason").alias("entered"), "reason")
        for name, rows in (("appointments", appointments), ("payments", payments))
    ]
    return verdicts[0].unionByName(verdicts[1])
