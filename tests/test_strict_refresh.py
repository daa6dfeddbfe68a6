"""Refreshes of a store in the strict schema, against rows that enter one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from carelane import schemas
from carelane.operators.quality import enforce_constraints
from carelane.plans import ingest
from carelane.plans.strict_refresh import one_payment_each, strict_refresh
from carelane.settings import STATUSES
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables


def test_days_that_share_payment_ids(spark):
    # made up for the test: visit 1 of the first day takes id 10, so visit 2 moves on to 11 and visit 3 to 12
    paid_at = dt.datetime(2025, 3, 12, tzinfo=dt.UTC)
    offers = [("2025-03-10", 10, 1), ("2025-03-11", 10, 2), ("2025-03-11", 11, 2), ("2025-03-12", 11, 3), ("2025-03-12", 12, 3), ("2025-03-12", 10, 4)]
    rows = [(day, payment, visit, 1.0, paid_at, "cash") for day, payment, visit in offers]
    table = spark.createDataFrame(rows, "drop_day string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAYMENTS.fields))
    assert sorted(tuple(r) for r in one_payment_each(table).select("appointment_id", "payment_id").collect()) == [(1, 10), (2, 11), (3, 12)]


def test_without_deliveries(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, t.patients.limit(0), t.physios.limit(0), t.appointments.limit(0), t.payments.limit(0))
    assert strict_refresh(store, t.daily_drops.limit(0), t.drop_appointments, t.drop_payments).isEmpty()
