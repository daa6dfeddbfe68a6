"""Findings kept per visit day, and table sets that are replaced at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelane.operators import quality
from carelane.plans import ingest
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables


def _loaded(spark, folder, scratch):
    t = Tables(spark, folder)
    store = ClinicStore(spark, scratch)
    ingest.full_reload(store, t.patients.distinct(), t.physios.distinct(), t.appointments.distinct(), t.payments.distinct())
    return t, store


def test_a_stopped_migration_leaves_the_old_tables(spark, sf001, scratch_dir, monkeypatch):
    """The job stops after any of its writes; readers find all old tables until all new ones are in place."""
    t = Tables(spark, sf001)
    clean = {name: t.table(f"clean_{name}") for name in ("patients", "physios", "appointments", "payments")}
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, *[df.limit(5) for df in clean.values()])
    sizes = lambda: [df.count() for df in store.base_tables().values()]
    old, earlier = sizes(), store.physios()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ClinicStore, "switch_to", stop)
        with pytest.raises(RuntimeError):
            ingest.migrate_strict(store, clean)
    assert sizes() == old
    ingest.migrate_strict(store, clean)
    assert sizes() == [df.count() for df in clean.values()] != old
    assert earlier.count() == old[1]  # what was read before the switch keeps its files
    with pytest.raises(Exception, match="exist"):
        store.switch_to(store.version())


def test_migration_refuses_payments_of_open_visits(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    clean = {name: t.table(f"clean_{name}") for name in ("patients", "physios", "appointments", "payments")}
    paid = clean["payments"].select("appointment_id").limit(1).first()[0]
    status = F.when(F.col("appointment_id") == paid, "no_show").otherwise(F.col("status"))
    with pytest.raises(ingest.ConstraintViolation, match="payment_for_non_completed=1"):
        ingest.migrate_strict(ClinicStore(spark, scratch_dir), clean | {"appointments": clean["appointments"].withColumn("status", status)})
