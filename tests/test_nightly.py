"""The evening run lists the next day like a call list on the refreshed tables, scored by the new model."""

from __future__ import annotations

import datetime as dt

from oracle import rows_of_spark
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from carelane.operators import priorities
from carelane.plans import ingest, nightly, standard
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables


def test_nightly_run_and_rerun(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments, seed_runs=t.etl_runs)
    runs = store.etl_runs().count()

    forest = RandomForestClassifier(numTrees=5, seed=1, labelCol="label", weightCol="weight")

    def run():
        plist = nightly.nightly_run(
            store, f"{sf001}/daily_drops.parquet", t.daily_drops, t.drop_appointments, t.drop_payments, t.weather_slots,
            as_of=standard.AS_OF, classifier=forest,
        )
        return rows_of_spark(plist), plist

    first, plist = run()
    day = dt.date.fromisoformat(t.daily_drops.agg(F.max("drop_day")).first()[0]) + dt.timedelta(days=1)
    refreshed = ingest.refreshed_appointments(t.appointments, t.daily_drops, t.drop_appointments)
    want = priorities.callback_priorities(refreshed, t.patients, t.physios, t.risk_imports.limit(0), day)
    facts = ["day", "appointment_id", "patient_name", "physio_name", "is_new_patient", "noshow_rate_90d", "missing_phone", "missing_consent"]
    assert first and rows_of_spark(plist.select(facts)) == rows_of_spark(want.select(facts))
    scores = store.table("scores").select("appointment_id", "risk_score")
    assert rows_of_spark(plist.select("appointment_id", "risk_score")) == rows_of_spark(
        scores.join(plist.select("appointment_id"), "appointment_id", "left_semi")
    )
    eligible = priorities.reminder_eligible(plist).count()
    assert (spark.read.json(store.path("messages")).count() if eligible else 0) == eligible
    logged = store.etl_runs().count()
    assert logged > runs

    assert run()[0] == first
    assert store.etl_runs().count() == logged
