"""What delivered drops change: late corrections of appointments, and guarded payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane import schemas
from carelane.functions.timecols import ISO_WITH_OFFSET
from carelane.operators import quality
from carelane.operators.selection import with_dates
from carelane.settings import BUSINESS_TZ
from carelane.sources.drops import parse_drop_appointments, parse_drop_payments
from carelane.sources.tables import conform


def delivery_changes(
    appointments: DataFrame, daily_drops: DataFrame, drop_appointments: DataFrame, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Appointments that each delivery added to its day, removed from it or changed.

    The first delivery of a day is compared with the day's appointments in the base table, every
    later one with the delivery before it. Each version of a day enters twice, as what one
    delivery brought and as what the next one found, so a single grouping compares them all.
    """
    fields = [f.name for f in schemas.APPOINTMENTS.fields]
    by_day = Window.partitionBy("drop_day")
    numbered = daily_drops.select("drop_day", "delivery", "delivered_at").distinct().select(
        "drop_day", "delivery",
        F.row_number().over(by_day.orderBy("delivered_at", "delivery")).alias("_version"),
        F.count(F.lit(1)).over(by_day).alias("_versions"),
    )
    delivered = parse_drop_appointments(drop_appointments, tz).where("accepted").select("drop_day", "delivery", *fields)
    days = numbered.where("_version = 1").select("drop_day", F.lit(0).alias("_version"), "_versions")
    base = with_dates(conform(appointments, schemas.APPOINTMENTS), tz).withColumn("drop_day", F.date_format("appt_date", "yyyy-MM-dd"))
    versions = (
        delivered.join(numbered, ["drop_day", "delivery"]).select("drop_day", "_version", "_versions", *fields)
        .unionByName(base.join(days, "drop_day").select("drop_day", "_version", "_versions", *fields))
    )
    row = F.struct(*[name for name in fields if name != "appointment_id"])
    roles = F.explode(F.array(
        F.struct(F.col("_version").alias("version"), row.alias("after"), F.lit(None).cast(_row_type(fields)).alias("before")),
        F.struct((F.col("_version") + 1).alias("version"), F.lit(None).cast(_row_type(fields)).alias("after"), row.alias("before")),
    ))
    compared = (
        versions.select("drop_day", "_versions", "appointment_id", roles.alias("_role"))
        .where("_role.version between 1 and _versions")
        .groupBy("drop_day", F.col("_role.version").alias("_version"), "appointment_id")
        .agg(F.max("_role.before").alias("before"), F.max("_role.after").alias("after"))
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return compared.join(numbered, ["drop_day", "_version"]).select(
        "drop_day", "delivery", "appointment_id", change.alias("change"),
        F.col("before.status").alias("old_status"), F.col("after.status").alias("new_status"),
    )


def _row_type(fields: list[str]) -> str:
    """The type of an appointment's values without its id."""
    types = {f.name: f.dataType.simpleString() for f in schemas.APPOINTMENTS.fields}
    return "struct<" + ",".join(f"{name}:{types[name]}" for name in fields if name != "appointment_id") + ">"


def refresh_guarded_payments(
    payments: DataFrame,
    appointments: DataFrame,
    daily_drops: DataFrame,
    drop_appointments: DataFrame,
    drop_payments: DataFrame,
    tz: str = BUSINESS_TZ,
) -> tuple[DataFrame, DataFrame]:
    """``(payments, refused)`` after each day's latest delivery, with the payment guard on.

    Payments of the refreshed days' appointments give way to the delivered ones. Delivered payments
    for visits that the same delivery does not call completed are refused. A payment id is stored
    once: a row that stayed wins, then the one of the earliest drop day.
    """
    latest = daily_drops.groupBy("drop_day").agg(F.max_by(F.struct("delivery", "has_payments"), F.struct("delivered_at", "delivery")).alias("_last"))
    latest = latest.select("drop_day", "_last.delivery", "_last.has_payments")
    replaced = with_dates(appointments.select("appointment_id", "appt_start"), tz).join(
        latest.select(F.to_date("drop_day").alias("appt_date")), "appt_date", "left_semi"
    )
    kept = conform(payments, schemas.PAYMENTS).join(replaced, "appointment_id", "left_anti")
    delivered = drop_payments.join(latest.where("has_payments"), ["drop_day", "delivery"], "left_semi")
    refused = quality.guard_payments(delivered, drop_appointments)
    passed = parse_drop_payments(delivered.join(refused, ["drop_day", "delivery", "payment_id", "appointment_id"], "left_anti"))
    fields = [f.name for f in schemas.PAYMENTS.fields]
    first = passed.groupBy("payment_id").agg(F.min(F.struct("drop_day", *fields)).alias("_first")).select("_first.*")
    new = first.join(kept.select("payment_id"), "payment_id", "left_anti")
    return kept.select(fields).unionByName(new.select(fields)), refused


DELIVERY_CHANGES_SQL = """
WITH n AS (SELECT drop_day, delivery, row_number() OVER (PARTITION BY drop_day ORDER BY delivered_at, delivery) AS v
           FROM (SELECT DISTINCT drop_day, delivery, delivered_at FROM daily_drops)),
t AS (SELECT DISTINCT drop_day, delivery, appointment_id, patient_id, physio_id, status, price_estimate,
        CASE WHEN regexp_matches(trim(appt_start, ' '), '{iso}') THEN TRY_CAST(trim(appt_start, ' ') AS TIMESTAMPTZ) END AS s,
        CASE WHEN regexp_matches(trim(appt_end, ' '), '{iso}') THEN TRY_CAST(trim(appt_end, ' ') AS TIMESTAMPTZ) END AS e,
        CASE WHEN regexp_matches(trim(booked_at, ' '), '{iso}') THEN TRY_CAST(trim(booked_at, ' ') AS TIMESTAMPTZ) END AS b
      FROM drop_appointments),
d AS (SELECT drop_day, v, appointment_id, patient_id, physio_id, status, price_estimate, s, e, b
      FROM t JOIN n USING (drop_day, delivery)
      WHERE e IS NOT NULL AND b IS NOT NULL AND strftime(timezone('Europe/Berlin', s), '%Y-%m-%d') = drop_day
      UNION ALL
      SELECT DISTINCT strftime(timezone('Europe/Berlin', appt_start), '%Y-%m-%d'), 0, appointment_id, patient_id, physio_id,
             status, price_estimate, appt_start, appt_end, booked_at FROM appointments),
old AS (SELECT n.drop_day, n.delivery, d.* EXCLUDE (drop_day, v) FROM n JOIN d ON d.drop_day = n.drop_day AND d.v = n.v - 1),
new AS (SELECT n.drop_day, n.delivery, d.* EXCLUDE (drop_day, v) FROM n JOIN d ON d.drop_day = n.drop_day AND d.v = n.v)
SELECT drop_day, delivery, appointment_id,
       CASE WHEN old.patient_id IS NULL THEN 'added' WHEN new.patient_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.status AS old_status, new.status AS new_status
FROM old FULL JOIN new USING (drop_day, delivery, appointment_id)
WHERE (old.patient_id, old.physio_id, old.status, old.price_estimate, old.s, old.e, old.b)
      IS DISTINCT FROM (new.patient_id, new.physio_id, new.status, new.price_estimate, new.s, new.e, new.b)
""".replace("{iso}", ISO_WITH_OFFSET)

REFRESH_GUARDED_PAYMENTS_SQL = """
WITH l AS (SELECT drop_day, arg_max(delivery, (delivered_at, delivery)) AS delivery,
                  arg_max(has_payments, (delivered_at, delivery)) AS has_payments FROM daily_drops GROUP BY drop_day),
k AS (SELECT * FROM payments WHERE appointment_id NOT IN (
        SELECT appointment_id FROM appointments
        WHERE strftime(timezone('Europe/Berlin', appt_start), '%Y-%m-%d') IN (SELECT drop_day FROM l))),
n AS (SELECT p.*, row_number() OVER (PARTITION BY payment_id ORDER BY p.drop_day) AS place
      FROM drop_payments p JOIN l ON l.drop_day = p.drop_day AND l.delivery = p.delivery AND l.has_payments
      WHERE NOT EXISTS (SELECT 1 FROM drop_appointments a WHERE a.drop_day = p.drop_day AND a.delivery = p.delivery
                        AND a.appointment_id = p.appointment_id AND a.status <> 'completed'))
SELECT payment_id, appointment_id, amount, paid_at, method FROM k
UNION ALL
SELECT payment_id, appointment_id, amount,
       CASE WHEN regexp_matches(trim(paid_at, ' '), '{iso}') THEN TRY_CAST(trim(paid_at, ' ') AS TIMESTAMPTZ) END, method
FROM n WHERE place = 1 AND payment_id NOT IN (SELECT payment_id FROM k)
""".replace("{iso}", ISO_WITH_OFFSET)
