"""Reminder messages, the operations summary, the run log and day-range scoring."""

from __future__ import annotations

import datetime as dt

from oracle import rows_of_spark
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators import kpis, priorities, quality
from carelane.plans import ingest, reports, standard
from carelane.plans import model as risk_model
from carelane.sources.tables import Tables

# the clinic's reminder for a made-up patient, as a complete expected text
EXPECTED_BODY = """Hi Pat58 Smith58,

This is a friendly reminder of your physiotherapy appointment with Marta K
on 2025-09-04 at 16:00.

If you need to reschedule, please reply or call us so we can offer the slot to another patient in need.

Thank you,
Clinic Reception
"""


def test_reminder_text(spark, scratch_dir):
    eligible = spark.createDataFrame(
        [(536, 58, "Pat58 Smith58", "Marta K", dt.datetime(2025, 9, 4, 14, 0, tzinfo=dt.timezone.utc), 1)],
        "appointment_id long, patient_id long, patient_name string, physio_name string, appt_start timestamp, rank int",
    )
    messages, counts = reports.store_reminders(eligible, f"{scratch_dir}/messages")
    m = messages.first()
    assert m.file_name == "2025-09-04_536_reminder.txt"
    assert m.recipient == "Pat58 Smith58 <pat58_smith58.58@example.local>"
    assert m.subject == "Appointment reminder for 2025-09-04 at 16:00"
    assert m.body == EXPECTED_BODY
    assert counts == {"prepared": 1, "written": 1}
    assert spark.read.json(f"{scratch_dir}/messages").count() == 1
    _, dry = reports.store_reminders(eligible, f"{scratch_dir}/dry", dry_run=True)
    assert dry == {"prepared": 1, "written": 0}


def test_reminders_cover_eligible_rows(spark, odd):
    msgs = standard.reminder_messages(spark, odd)
    eligible = standard.reminder_eligible(spark, odd)
    assert msgs.count() == eligible.count() > 0
    emails = {r.patient_id: r.email for r in standard.placeholder_email(spark, odd).collect()}
    row = eligible.first()
    got = msgs.where(F.col("file_name").contains(f"_{row.appointment_id}_")).first()
    assert got.recipient == f"{row.patient_name} <{emails[row.patient_id]}>"


def test_ops_summary_parts(spark, odd):
    t = Tables(spark, odd)
    out = reports.ops_summary(
        spark, t.appointments, t.payments, t.patients, t.physios, t.risk_imports, standard.TODAY
    ).first()
    today = kpis.day_summary(t.appointments, t.payments, standard.TODAY).first()
    assert out.today.asDict() == today.asDict()
    gaps = kpis.contact_gap_counts(t.appointments, t.patients, standard.TOMORROW).first()
    assert out.tomorrow_flags.asDict() == gaps.asDict()
    plist = priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW)
    mix = {r.risk_bucket: r.rows for r in priorities.risk_breakdown(plist).collect()}
    assert dict(out.tomorrow_risk) == mix
    assert out.model is None


def test_log_run_appends_one_new_id(spark, odd):
    t = Tables(spark, odd)
    logged = ingest.log_run(t.etl_runs, "refresh_daily", dt.date(2025, 3, 10), standard.AS_OF)
    assert logged.count() == t.etl_runs.count() + 1
    ids = [r.run_id for r in logged.collect()]
    assert len(set(ids)) == len(ids)
    new = logged.join(ingest.conform(t.etl_runs, schemas.ETL_RUNS), "run_id", "left_anti").first()
    assert (new.job, new.target_date) == ("refresh_daily", dt.date(2025, 3, 10))
    stored = standard.log_run(spark, odd)
    assert stored.count() == t.etl_runs.count() + 1


def test_score_range_equals_single_days(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    model_path, metrics_path = f"{scratch_dir}/model", f"{scratch_dir}/metrics"
    risk_model.train_risk_model(spark, t.appointments, t.weather_slots, model_path, metrics_path)
    first, last = standard.TOMORROW, standard.TOMORROW + dt.timedelta(days=2)
    ranged = risk_model.score_days(
        spark, t.appointments, t.weather_slots, model_path, metrics_path, f"{scratch_dir}/range", first, last
    )
    ranged_rows = rows_of_spark(ranged)
    singles = []
    for i in range(3):
        day = first + dt.timedelta(days=i)
        singles += rows_of_spark(
            risk_model.score_days(
                spark, t.appointments, t.weather_slots, model_path, metrics_path, f"{scratch_dir}/one", day
            )
        )
    assert sorted(ranged_rows) == sorted(singles)
    stored = spark.read.parquet(f"{scratch_dir}/one")
    assert stored.select("day").distinct().count() == 3
    split = risk_model.labelled_split(t.appointments, t.weather_slots)
    from pyspark.ml import PipelineModel

    preds = risk_model.predict_risk(PipelineModel.load(model_path), split)
    assert preds.count() == split.where("split = 'valid'").count()
    assert preds.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0


def test_validation_report_json_and_blocking(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    tables = {"patients": t.patients, "physios": t.physios, "appointments": t.appointments, "payments": t.payments}
    findings, blocking = reports.validation_report(spark, tables, standard.AS_OF, f"{scratch_dir}/report")
    assert blocking
    doc = spark.read.json(f"{scratch_dir}/report").first()
    by_check = {r.check: r.violations for r in findings.collect()}
    assert len(doc.failures) + len(doc.warnings) == len(by_check)
    fails = {f.check: f.detail for f in doc.failures}
    assert fails["null_patient_names"] == f"count={by_check['null_patient_names']}"
    assert fails["orphans_in_payments"] == f"count={by_check['orphan_payments']}"
    assert doc.failures[-1].detail == f"{by_check['payment_for_non_completed']} rows"
    flags = quality.tomorrow_flags(t.appointments, t.patients, standard.TODAY).first()
    assert doc.warnings[0].detail == f"missing_phone={flags.missing_phone}, missing_consent={flags.missing_consent} for 2025-03-11"
    assert doc.warnings[1].detail == f"detected {by_check['overlapping_appointments']} overlaps (investigate schedule rules)"
    assert doc.timestamp == "2025-03-10T18:00:00"


def test_a_clean_report_has_empty_lists(spark, odd):
    t = Tables(spark, odd)
    flags = quality.tomorrow_flags(t.appointments, t.patients, standard.TODAY)
    none = spark.createDataFrame([], "check string, severity string, violations long")
    doc = quality.report_document(none, flags, standard.AS_OF).first()
    assert (doc.failures, doc.warnings) == ([], [])


def test_reminder_run_counts(spark, odd, scratch_dir):
    eligible = standard.reminder_eligible(spark, odd)
    n = eligible.count()
    for dry_run, written in ((True, 0), (False, n), (False, n)):
        row = reports.reminder_run(eligible, f"{scratch_dir}/messages", standard.TOMORROW, dry_run).first()
        assert tuple(row) == (standard.TOMORROW, dry_run, n, written)
    assert spark.read.json(f"{scratch_dir}/messages").count() == n


def test_an_emptied_day_loses_its_stored_list(spark, scratch_dir):
    day, other = dt.date(2025, 3, 11), dt.date(2025, 3, 12)
    plist = spark.createDataFrame([(1, 1, day), (2, 2, day), (3, 1, other)], "appointment_id long, rank int, day date")
    path = f"{scratch_dir}/priorities"
    reports.write_priorities(plist, path)
    reports.write_priorities(plist.limit(0), path, day)
    stored = spark.read.schema(plist.schema).parquet(path)
    assert stored.columns == plist.columns
    assert [tuple(r) for r in stored.collect()] == [(3, 1, other)]


def test_written_lists_follow_one_another(spark, sf001, scratch_dir, monkeypatch):
    """The files of a folder, read by name, hold all rows in order, however many there are."""
    import glob

    import pyarrow.parquet as pq

    from carelane.plans import reports

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plist = standard.callback_priorities_range(spark, sf001)
        reports.write_priorities(plist, f"{scratch_dir}/lists")
        reports.in_order(plist, "day", "rank").write.parquet(f"{scratch_dir}/feed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def read(folder, *columns):
        files = sorted(glob.glob(f"{folder}/*.parquet"))
        return [row for f in files for row in zip(*[pq.ParquetFile(f).read([c])[c].to_pylist() for c in columns], strict=True)], len(files)

    rows, files = read(f"{scratch_dir}/feed", "day", "rank")
    assert files > 1 and len(rows) == plist.count() and rows == sorted(rows)
    for day in glob.glob(f"{scratch_dir}/lists/day=*"):
        ranks, _ = read(day, "rank")
        assert ranks == [(n,) for n in range(1, len(ranks) + 1)]
    feed = [(r.day, r.rank) for r in standard.priorities_feed(spark, sf001).collect()]
    assert feed == sorted(feed)
