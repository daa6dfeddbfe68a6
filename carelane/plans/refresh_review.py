"""Show what deliveries do to data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.day_findings import compared_findings
from carelane.plans import day_findings, ingest
from carelane.settings import BUSINESS_TZ, checkpointed
from carelane.sources.store import ClinicStore


def refresh_findings(
    store: ClinicStore, daily_drops: DataFrame, drop_appointments: DataFrame, drop_payments: DataFrame,
    as_of: dt.datetime | None = None, tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Apply every day's latest delivery and compare the findings per day: ``(day, check, severity, before, after)``.

    ``as_of`` defaults to the last delivery. The counts before are stored first, so the refresh counts only the days it
    changes, and it writes the validation report of the refreshed tables.
    """
    if as_of is None:
        micros = daily_drops.agg(F.unix_micros(F.max("delivered_at"))).first()[0]
        as_of = dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(microseconds=micros or 0)
    before = day_findings.updated(store, [], store.appointments(), store.payments(), as_of, tz)
    day_findings.write(store, before)
    latest = [tuple(row) for row in ingest.latest_deliveries(daily_drops).collect()]
    ingest.apply_deliveries(store, latest, drop_appointments, drop_payments, tz, as_of)
    after = checkpointed(store.table("day_findings", day_findings.SCHEMA))
    return compared_findings(day_findings.by_check(before), day_findings.by_check(after))
