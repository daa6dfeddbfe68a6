"""Time that canceled visits left open in their provider's calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.sequence import earlier_rows

_MICROS_PER_HOUR = 3_600_000_000


def _calendar_steps(at: str) -> list[F.Column]:
    """Days, then hours: the steps by which a provider's calendar is run through."""
    return [F.floor(F.col(at) / (24 * _MICROS_PER_HOUR)), F.floor(F.col(at) / _MICROS_PER_HOUR)]


def freed_slots(appointments: DataFrame) -> DataFrame:
    """Each canceled visit with the hours of its slot that no other visit of the provider covers.

    Every status but 'canceled' occupies its slot. Time covered by several visits counts once,
    and visits without a positive length neither occupy nor appear.

    The covered time before an instant is what all visits begun by then add to their
    predecessors, less what the last of them still has to run. Two such readings, at a slot's
    start and end, give its covered part, so visits are never paired with each other.
    """
    visits = (
        appointments.select("appointment_id", "physio_id", "appt_start", "appt_end", "status").distinct()
        .where("appt_end > appt_start")
        .withColumn("_at", F.unix_micros("appt_start"))
        .withColumn("_end", F.unix_micros("appt_end"))
    )
    canceled = F.coalesce(F.col("status") == "canceled", F.lit(False))
    busy = earlier_rows(
        visits.where(~canceled).select("physio_id", "appointment_id", "_at", "_end"),
        ["physio_id"], ["_at", "appointment_id"], [("_busy_until", "max", "_end")], _calendar_steps("_at"),
    )
    added = F.greatest(F.col("_end") - F.greatest("_at", "_busy_until"), F.lit(0))
    busy = busy.select("physio_id", "_at", "_end", added.alias("_added"), F.lit(0).alias("_sign"))
    sides = F.explode(F.array(F.struct(F.col("_at").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("_end").alias("at"), F.lit(1).alias("sign"))))
    edges = visits.where(canceled).withColumn("_side", sides).select(
        "physio_id", "appointment_id", "appt_start", "appt_end", F.col("_side.at").alias("_at"), F.col("_side.sign").alias("_sign")
    )
    readings = earlier_rows(
        busy.unionByName(edges, allowMissingColumns=True), ["physio_id"], ["_at", "_sign", "appointment_id"],
        [("_total", "sum", "_added"), ("_until", "max", "_end")], _calendar_steps("_at"),
    ).where("_sign <> 0")
    covered = F.coalesce("_total", F.lit(0)) - F.greatest(F.coalesce("_until", "_at") - F.col("_at"), F.lit(0))
    return readings.groupBy("appointment_id", "physio_id", "appt_start", "appt_end").agg(
        (F.sum(F.col("_sign") * (F.col("_at") - covered)) / _MICROS_PER_HOUR).alias("free_hours")
    )


FREED_SLOTS_SQL = """
WITH v AS (SELECT DISTINCT appointment_id, physio_id, appt_start, appt_end, status FROM appointments WHERE appt_end > appt_start),
o AS (SELECT c.appointment_id, greatest(b.appt_start, c.appt_start) AS s, least(b.appt_end, c.appt_end) AS e
      FROM v c JOIN v b ON b.physio_id = c.physio_id AND b.status IS DISTINCT FROM 'canceled'
                       AND b.appt_start < c.appt_end AND b.appt_end > c.appt_start
      WHERE c.status = 'canceled'),
m AS (SELECT appointment_id, s, e, max(e) OVER (PARTITION BY appointment_id ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM o),
t AS (SELECT appointment_id, sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(until), epoch_us(s))), 0)) AS taken
      FROM m GROUP BY appointment_id)
SELECT v.appointment_id, physio_id, appt_start, appt_end,
       CAST(epoch_us(appt_end) - epoch_us(appt_start) - coalesce(taken, 0) AS DOUBLE) / 3600000000 AS free_hours
FROM v LEFT JOIN t USING (appointment_id) WHERE status = 'canceled'
"""
