"""Corrections by deliveries, guarded payments, open amounts, freed slots and the move to the strict schema."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, rows_of_spark, rows_of_sql

from carelane import schemas
from carelane.operators import deliveries, ledger, slots
from carelane.operators.quality import enforce_constraints
from carelane.plans import ingest, migration, standard
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (standard.delivery_changes, deliveries.DELIVERY_CHANGES_SQL),
        (standard.refresh_guarded_payments, deliveries.REFRESH_GUARDED_PAYMENTS_SQL),
        (standard.reconcile_payments, ledger.RECONCILE_PAYMENTS_SQL),
        (standard.freed_slots, slots.FREED_SLOTS_SQL),
    ],
    ids=["delivery_changes", "refresh_guarded_payments", "reconcile_payments", "freed_slots"],
)
def test_matches_sql(spark, odd, run, sql):
    assert_same(run(spark, odd), odd, sql)


def test_slot_covered_by_overlapping_visits(spark):
    def at(hour, minute=0):
        return dt.datetime(2025, 3, 10, hour, minute, tzinfo=dt.UTC)

    visits = [
        (1, 1, at(9), at(10), "canceled"), (2, 1, at(8, 30), at(9, 15), "booked"), (3, 1, at(9, 10), at(9, 20), None),
        (4, 1, at(10), at(11), "completed"), (5, 1, at(10), at(11), "canceled"), (6, 2, at(9), at(10), "canceled"),
        (7, 2, at(9), at(10), "canceled"), (8, 2, at(9), None, "booked"),
    ]
    rows = spark.createDataFrame(visits, "appointment_id long, physio_id long, appt_start timestamp, appt_end timestamp, status string")
    free = {r.appointment_id: round(r.free_hours, 6) for r in slots.freed_slots(rows).collect()}
    assert free == {1: 0.666667, 5: 0.0, 6: 1.0, 7: 1.0}


def test_migration_keeps_exactly_the_rows_that_fit(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments)
    verdicts = migration.migrate_with_quarantine(store)
    assert rows_of_spark(verdicts.select("table_name", "row_id", "kept")) == rows_of_sql(odd, migration.MIGRATE_WITH_QUARANTINE_SQL)
    assert verdicts.where("kept = (reason is not null)").isEmpty()
    assert enforce_constraints(store.base_tables()).where("violations > 0").isEmpty()
    assert sum(table.count() for table in store.base_tables().values()) == verdicts.where("kept").count()
    assert migration.migrate_with_quarantine(store).where("not kept").isEmpty()


def test_a_migration_keeps_its_judged_rows_as_columns(spark):
    """Rows between the steps lie in Parquet files, which take a fraction of the space of plain rows."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.BASE_TABLES.items()}
    judged = migration.judged_rows(tables | {"physios": spark.createDataFrame([(2, "Doc"), (3, None)], schemas.PHYSIOS)})
    assert all(rows.inputFiles() for rows in judged.values())
    assert {r.physio_id: r.reason for r in judged["physios"].collect()} == {2: None, 3: "full_name is missing"}
