"""What visits owe against what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.selection import with_dates
from carelane.settings import BUSINESS_TZ


def reconcile_payments(appointments: DataFrame, payments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per appointment id of either table: the amount due, the amount paid and the balance.

    Only completed visits owe their price; a completed visit without a price has no known balance.
    Refunds lower what was paid. Payments are totalled per appointment before the join.
    """
    visits = with_dates(appointments.select("appointment_id", "appt_start", "status", "price_estimate"), tz).distinct()
    paid = payments.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")
    )
    completed = F.coalesce(F.col("status") == "completed", F.lit(False))
    due = F.when(completed, F.col("price_estimate")).otherwise(F.lit(0.0))
    return visits.join(paid, "appointment_id", "full").select(
        "appointment_id",
        F.col("appt_date").alias("day"),
        "status",
        due.alias("due"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
    ).withColumn("balance", F.col("due") - F.col("paid"))


RECONCILE_PAYMENTS_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS day, status, price_estimate
           FROM appointments),
p AS (SELECT appointment_id, count(*) AS payments, coalesce(sum(amount), 0.0) AS paid FROM payments GROUP BY appointment_id),
r AS (SELECT appointment_id, day, status, CASE WHEN status = 'completed' THEN price_estimate ELSE 0.0 END AS due,
             coalesce(payments, 0) AS payments, coalesce(paid, 0.0) AS paid
      FROM a FULL JOIN p USING (appointment_id))
SELECT *, due - paid AS balance FROM r
"""
