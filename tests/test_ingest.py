"""Reload, drops, idempotent refresh, strict migration, deletes and the score table."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import rows_of_spark
from pyspark.sql import functions as F

from carelane import schemas
from carelane.plans import ingest, standard
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables
from carelane.operators import quality
from carelane.operators.selection import with_paid_date


def test_full_reload_keeps_every_row_and_log(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    store = ClinicStore(spark, scratch_dir)
    first = rows_of_spark(
        ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments, seed_runs=t.etl_runs)
    )
    assert len(first) == t.appointments.count()
    again = ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments, seed_runs=t.etl_runs)
    assert rows_of_spark(again) == first
    assert store.payments().count() == t.payments.count()
    runs = store.etl_runs()
    assert runs.count() == t.etl_runs.count() + 2
    assert runs.where(F.col("job") == "full_reload").count() >= 2


def _refresh_all(store, t, deliveries):
    for d, n in deliveries:
        ingest.refresh_day(store, t.daily_drops, t.drop_appointments, t.drop_payments, d, n)


def test_empty_and_paymentless_drops(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    drops = t.daily_drops.collect()
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments, seed_runs=t.etl_runs)
    counts = {
        (r.drop_day, r.delivery): r.n
        for r in t.drop_appointments.groupBy("drop_day", "delivery").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    empty = [r for r in drops if (r.drop_day, r.delivery) not in counts]
    assert empty, "the tables promise an empty delivery"
    e = empty[0]
    out = ingest.refresh_day(store, t.daily_drops, t.drop_appointments, t.drop_payments, e.drop_day, e.delivery)
    assert out.count() == 0
    no_pay = [r for r in drops if not r.has_payments]
    assert no_pay
    r = no_pay[0]
    ingest.refresh_day(store, t.daily_drops, t.drop_appointments, t.drop_payments, r.drop_day, r.delivery)
    day = dt.date.fromisoformat(r.drop_day)
    ids = store.appointments().where(F.col("appt_date") == day).select("appointment_id")
    assert store.payments().where(F.col("appt_date") == day).join(ids, "appointment_id", "left_semi").count() == 0


def test_migrate_refuses_dirty_tables(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    store = ClinicStore(spark, scratch_dir)
    with pytest.raises(ingest.ConstraintViolation) as err:
        ingest.migrate_strict(store, standard._base(t))
    assert err.value.counts["invalid_status_values"] > 0
    assert not store.exists("strict")


def test_migrate_clean_tables(spark, scratch_dir):
    ts = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    tables = {
        "patients": spark.createDataFrame([(1, "A", "B", None, None, ts)], schemas.PATIENTS),
        "physios": spark.createDataFrame([(2, "Doc")], schemas.PHYSIOS),
        "appointments": spark.createDataFrame(
            [(3, 1, 2, ts, ts + dt.timedelta(minutes=30), ts - dt.timedelta(days=1), "completed", 45.0)],
            schemas.APPOINTMENTS,
        ),
        "payments": spark.createDataFrame([(4, 3, 45.0, ts, "card")], schemas.PAYMENTS),
    }
    store = ClinicStore(spark, scratch_dir)
    out = ingest.migrate_strict(store, tables).collect()
    assert out[0].consent_form_received == 0
    assert store.appointments().first().appt_date == dt.date(2025, 1, 6)
    broken = tables | {"payments": tables["payments"].withColumn("amount", F.lit(-1.0))}
    with pytest.raises(ingest.ConstraintViolation):
        ingest.migrate_strict(store, broken)
    assert store.payments().first().amount == 45.0
    ingest.migrate_strict(store, tables | {"physios": spark.createDataFrame([(2, "New")], schemas.PHYSIOS)})
    assert [r.full_name for r in store.physios().collect()] == ["New"]


def _visit(number, day):
    start = dt.datetime(2025, 1, day, 9, 0, tzinfo=dt.timezone.utc)
    return (number, 1, 2, start, start + dt.timedelta(minutes=30), start - dt.timedelta(days=1), "completed", 45.0)


def test_payments_follow_their_appointment(spark, scratch_dir):
    """Payments of a neighbouring day's visit, and payments that came before their visit, go with the visit."""
    ts = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(
        store,
        spark.createDataFrame([(1, "A", "B", None, 1, ts)], schemas.PATIENTS),
        spark.createDataFrame([(2, "Doc")], schemas.PHYSIOS),
        spark.createDataFrame([_visit(10, 6), _visit(20, 7)], schemas.APPOINTMENTS),
        spark.createDataFrame([(1, 10, 45.0, ts, "card"), (2, 30, 45.0, ts, "card")], schemas.PAYMENTS),
    )

    def refresh(day, visits, payments):
        date = dt.date(2025, 1, day)
        appts = spark.createDataFrame(visits, schemas.APPOINTMENTS).withColumn("appt_date", F.lit(date))
        pays = with_paid_date(spark.createDataFrame(payments, schemas.PAYMENTS)).withColumn("appt_date", F.lit(date))
        found = ingest.replace_days(store, appts, pays, [date], "Europe/Berlin", standard.AS_OF)
        tables = {name: df.drop("appt_date", "paid_date") for name, df in store.base_tables().items()}
        assert rows_of_spark(found) == rows_of_spark(quality.validation_findings(**tables, as_of=standard.AS_OF))
        return sorted((r.payment_id, r.appt_date and r.appt_date.day) for r in store.payments().collect())

    # The delivery of the 7th also pays for the visit on the 6th, and brings the visit that payment 2 waited for.
    assert refresh(7, [_visit(20, 7), _visit(30, 7)], [(3, 10, 5.0, ts, "cash")]) == [(1, 6), (2, 7), (3, 6)]
    assert refresh(6, [], []) == [(2, 7)]
    ingest.cascade_delete_stored(store, store.patients().select("patient_id"), store.physios().select("physio_id").limit(0))
    assert store.payments().isEmpty() and store.appointments().isEmpty()


def test_deletes_find_their_visits_once(spark, scratch_dir):
    """The given ids are read a few times only, and others' visits without a start stay."""
    ts = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    store = ClinicStore(spark, scratch_dir)
    unplanned = [(n, n, 2, None, None, ts, "booked", 45.0) for n in (1, 3)]
    ingest.full_reload(
        store,
        spark.createDataFrame([(n, "A", "B", None, 1, ts) for n in (1, 3)], schemas.PATIENTS),
        spark.createDataFrame([(2, "Doc")], schemas.PHYSIOS),
        spark.createDataFrame(unplanned, schemas.APPOINTMENTS),
        spark.createDataFrame([(n, n, 45.0, ts, "card") for n in (1, 3)], schemas.PAYMENTS),
    )
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    gone = spark.createDataFrame([(1,)], "patient_id long").mapInArrow(counted, "patient_id long")
    kept = ingest.cascade_delete_stored(store, gone, store.physios().select("physio_id").limit(0))
    assert [r.appointment_id for r in kept["appointments"].collect()] == [3]
    assert [r.payment_id for r in kept["payments"].collect()] == [3]
    assert read.value <= 2


def test_cascade_delete_and_without_day(spark, odd):
    t = Tables(spark, odd)
    base = standard._base(t)
    pids = t.patients.select("patient_id").distinct().orderBy("patient_id").limit(3)
    docs = t.physios.select("physio_id").distinct().orderBy("physio_id").limit(1)
    kept = ingest.cascade_delete(base, pids, docs)
    gone = t.appointments.join(pids, "patient_id", "left_semi").unionByName(t.appointments.join(docs, "physio_id", "left_semi"))
    assert kept["appointments"].join(gone.select("appointment_id"), "appointment_id", "left_semi").count() == 0
    orphans = t.payments.join(t.appointments.select("appointment_id"), "appointment_id", "left_anti").count()
    assert kept["payments"].join(t.appointments.select("appointment_id"), "appointment_id", "left_anti").count() == orphans
    stored = standard.cascade_delete(spark, odd)
    assert rows_of_spark(stored) == rows_of_spark(kept["payments"])
    rest = standard.without_day(spark, odd)
    day_ids = standard.payments_of(spark, odd)
    assert rest.count() + day_ids.count() == t.payments.count()


def test_daily_snapshot_round_trip(spark, sf001):
    got = standard.daily_snapshot(spark, sf001)
    t = Tables(spark, sf001)
    from carelane.operators.selection import with_dates

    days = with_dates(t.appointments).select("appointment_id", F.col("appt_date").alias("day")).distinct()
    expect = t.payments.join(days, "appointment_id").select("day", "payment_id", "appointment_id", "amount", "paid_at", "method")
    assert rows_of_spark(got) == rows_of_spark(expect)


def test_score_files_first_existing_and_bucket_fallback(spark, scratch_dir):
    from carelane.sources.store import write_text
    from carelane.sources.tables import read_score_file

    write_text(spark, f"{scratch_dir}/daily.csv", "Day,Appointment_ID,Risk_Bucket\n2025-03-11,1,HIGH\n2025-03-11,2,x\n")
    write_text(spark, f"{scratch_dir}/combined.csv", "day,appointment_id,risk_score,risk_bucket\n2025-03-12,3,0.25,low\n")
    only_daily = read_score_file(spark, [f"{scratch_dir}/missing.csv", f"{scratch_dir}/daily.csv"])
    assert sorted((r.appointment_id, r.risk_score) for r in only_daily.collect()) == [(1, 0.8), (2, 0.5)]
    combined = read_score_file(spark, [f"{scratch_dir}/combined.csv", f"{scratch_dir}/daily.csv"], dt.date(2025, 3, 12))
    assert [(r.appointment_id, r.risk_score) for r in combined.collect()] == [(3, 0.25)]
    assert read_score_file(spark, [f"{scratch_dir}/none.csv"]).count() == 0
