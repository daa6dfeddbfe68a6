"""Standard runs: every query of the library over a folder of tables, with its default parameters.

Each function takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per
table, reads what it needs, calls the operator or job, and returns a DataFrame.
Jobs that write (reloads, refreshes, scores, reports) write into a fresh run folder
under the session's shared folder (``spark.checkpoint.dir``), so a standard run never
changes its input tables.

The default reporting calendar is the one of the clinic's base export: it was cut on
``TODAY`` (a Monday); ``TOMORROW`` is the first open day and the first day with
imported risk scores; ``AS_OF`` is the evening of the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators import (
    deliveries, features, history, kpis, ledger, outreach, priorities, quality, ranking, scores, selection, slots,
)
from carelane.plans import ingest
from carelane.plans import model as risk_model
from carelane.schemas import FEATURE_COLUMNS
from carelane.settings import checkpointed, new_run_dir, shared_dir
from carelane.sources import drops as drop_io
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables

TODAY = dt.date(2025, 3, 10)
TOMORROW = dt.date(2025, 3, 11)
AS_OF = dt.datetime(2025, 3, 10, 18, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- KPIs -------------------------------------------------------------------------------------


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of ``TODAY``."""
    t = _t(spark, root)
    return kpis.daily_kpis(t.appointments, t.payments, TODAY)


def daily_kpis_range(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every day of the appointments' span."""
    t = _t(spark, root)
    return kpis.daily_kpis_range(t.appointments, t.payments)


def provider_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Hours scheduled per provider name on ``TODAY``."""
    t = _t(spark, root)
    return kpis.provider_utilization(t.appointments, t.physios, TODAY)


def provider_hours_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Visits and hours per provider and day over the whole history."""
    t = _t(spark, root)
    return kpis.provider_hours_by_day(t.appointments, t.physios)


def status_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend rows from 14 days before ``TODAY`` onward."""
    t = _t(spark, root)
    return kpis.status_trend(t.appointments, TODAY)


def day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report figures of ``TODAY``."""
    t = _t(spark, root)
    return kpis.day_summary(t.appointments, t.payments, TODAY)


def contact_gap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contact gaps among ``TOMORROW``'s appointments."""
    t = _t(spark, root)
    return kpis.contact_gap_counts(t.appointments, t.patients, TOMORROW)


def last_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Latest load of the newest refreshed target date."""
    return kpis.last_refresh(_t(spark, root).etl_runs)


def payments_with_appointment(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with its appointment's day and status."""
    t = _t(spark, root)
    return kpis.payments_with_appointment(t.payments, t.appointments)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Amounts due, paid and open per appointment id."""
    t = _t(spark, root)
    return ledger.reconcile_payments(t.appointments, t.payments)


def freed_slots(spark: SparkSession, root: str) -> DataFrame:
    """Hours of every canceled visit's slot that stayed free."""
    return slots.freed_slots(_t(spark, root).appointments)


# --- history, priorities, outreach ------------------------------------------------------------



def appointments_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Appointments starting on ``TODAY`` (local)."""
    appts = selection.appointments_on_day(_t(spark, root).appointments, TODAY)
    return appts.select("appointment_id", "patient_id", "physio_id", "appt_start", "status")


def history_before(spark: SparkSession, root: str) -> DataFrame:
    """Appointments in the 90 days before ``TOMORROW``."""
    appts = selection.history_before(_t(spark, root).appointments, TOMORROW, 90)
    return appts.select("appointment_id", "patient_id", "appt_start", "status")


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First visit day of each patient seen before ``TOMORROW``."""
    return history.first_seen(_t(spark, root).appointments, TOMORROW)


def noshow_rate_90d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 90-day no-show rate before ``TOMORROW``."""
    return history.noshow_rate_90d(_t(spark, root).appointments, TOMORROW, 90)


def rolling_noshow_rate(spark: SparkSession, root: str) -> DataFrame:
    """New-patient flag and 90-day rate for every patient and visit day."""
    return history.rolling_noshow_rate(_t(spark, root).appointments, 90)


def patient_contact_flags(spark: SparkSession, root: str) -> DataFrame:
    """Contact flags of every patient."""
    return priorities.patient_contact_flags(_t(spark, root).patients)


def placeholder_email(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in e-mail address of every patient."""
    return outreach.patient_emails(_t(spark, root).patients)


def heuristic_risk(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based risk of every appointment."""
    return priorities.heuristic_risk_all(_t(spark, root).appointments)


def load_scores(spark: SparkSession, root: str) -> DataFrame:
    """Imported scores for ``TOMORROW``."""
    return scores.load_scores(_t(spark, root).risk_imports, day=TOMORROW)


def day_schedule(spark: SparkSession, root: str) -> DataFrame:
    """``TOMORROW``'s schedule with contact data."""
    t = _t(spark, root)
    return priorities.day_schedule(t.appointments, t.patients, t.physios, TOMORROW)


def _priorities_for(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    t = _t(spark, root)
    return priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, day)


def callback_priorities(spark: SparkSession, root: str) -> DataFrame:
    """The ranked call list for ``TOMORROW``, stored in a fresh run folder and read back."""
    from carelane.plans import reports

    table = new_run_dir(spark, "priorities") + "/priorities"
    plist = _priorities_for(spark, root, TOMORROW)
    reports.write_priorities(plist, table, TOMORROW)
    return spark.read.schema(plist.schema).parquet(table).select(*schemas.PRIORITY_COLUMNS)


def callback_priorities_range(spark: SparkSession, root: str) -> DataFrame:
    """Call lists of every day with appointments, one stored partition per day."""
    from carelane.plans import reports

    t = _t(spark, root)
    table = new_run_dir(spark, "priorities") + "/priorities"
    plist = priorities.callback_priorities_range(t.appointments, t.patients, t.physios, t.risk_imports)
    reports.write_priorities(plist, table)
    return spark.read.schema(plist.schema).parquet(table).select(*schemas.PRIORITY_COLUMNS)


def priorities_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records of every day's call list, each with its day's count."""
    t = _t(spark, root)
    plist = priorities.callback_priorities_range(t.appointments, t.patients, t.physios, t.risk_imports)
    return priorities.priorities_feed(plist)


def kpi_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard text of ``TODAY``'s headline figures."""
    t = _t(spark, root)
    return kpis.kpi_tiles(kpis.daily_kpis(t.appointments, t.payments, TODAY))


def top_priorities(spark: SparkSession, root: str) -> DataFrame:
    """First 10 rows of ``TOMORROW``'s list."""
    return priorities.top_priorities(_priorities_for(spark, root, TOMORROW), 10)


def priority_glance(spark: SparkSession, root: str) -> DataFrame:
    """Totals of ``TOMORROW``'s list."""
    return priorities.priority_glance(_priorities_for(spark, root, TOMORROW), TOMORROW)


def risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Risk buckets of ``TOMORROW``'s list."""
    return priorities.risk_breakdown(_priorities_for(spark, root, TOMORROW))


def reminder_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Reachable rows of ``TOMORROW``'s list."""
    return priorities.reminder_eligible(_priorities_for(spark, root, TOMORROW))


# --- data quality -------------------------------------------------------------------------------



def _base(t: Tables) -> dict[str, DataFrame]:
    return {"patients": t.patients, "physios": t.physios, "appointments": t.appointments, "payments": t.payments}


def null_patient_names(spark: SparkSession, root: str) -> DataFrame:
    """Patients lacking a first or last name."""
    return quality.null_patient_names(_t(spark, root).patients)


def bad_consent_values(spark: SparkSession, root: str) -> DataFrame:
    """Patients with a consent flag other than 0 or 1."""
    return quality.bad_consent_values(_t(spark, root).patients)


def invalid_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Appointments with a status outside the four allowed values."""
    return quality.invalid_status_values(_t(spark, root).appointments)


def end_before_start(spark: SparkSession, root: str) -> DataFrame:
    """Appointments ending at or before their start."""
    return quality.end_before_start(_t(spark, root).appointments)


def booked_after_start(spark: SparkSession, root: str) -> DataFrame:
    """Appointments booked after their start."""
    return quality.booked_after_start(_t(spark, root).appointments)


def orphan_appointment_patients(spark: SparkSession, root: str) -> DataFrame:
    """Appointments of unknown patients."""
    t = _t(spark, root)
    return quality.orphan_appointment_patients(t.appointments, t.patients)


def orphan_appointment_physios(spark: SparkSession, root: str) -> DataFrame:
    """Appointments of unknown providers."""
    t = _t(spark, root)
    return quality.orphan_appointment_physios(t.appointments, t.physios)


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments of unknown appointments."""
    t = _t(spark, root)
    return quality.orphan_payments(t.payments, t.appointments)


def payment_for_non_completed(spark: SparkSession, root: str) -> DataFrame:
    """Payments of appointments that are not completed."""
    t = _t(spark, root)
    return quality.payment_for_non_completed(t.payments, t.appointments)


def completed_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Completed, unpaid appointments that ended a day before ``AS_OF``."""
    t = _t(spark, root)
    return quality.completed_without_payment(t.appointments, t.payments, AS_OF)


def overlapping_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments overlapping an earlier one of the same provider and day."""
    return quality.overlapping_appointments(_t(spark, root).appointments)


def tomorrow_flags(spark: SparkSession, root: str) -> DataFrame:
    """Contact-gap warning for the day after ``TODAY``."""
    t = _t(spark, root)
    return quality.tomorrow_flags(t.appointments, t.patients, TODAY)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary-key values of the base tables."""
    return quality.duplicate_keys(_base(_t(spark, root)))


def required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column."""
    return quality.required_columns(_base(_t(spark, root)))


def negative_money(spark: SparkSession, root: str) -> DataFrame:
    """Negative prices and payment amounts."""
    t = _t(spark, root)
    return quality.negative_money(t.appointments, t.payments)


def multiple_payments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments with more than one payment."""
    return quality.multiple_payments(_t(spark, root).payments)


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the write rules over the base tables."""
    return quality.enforce_constraints(_base(_t(spark, root)))


def guard_payments(spark: SparkSession, root: str) -> DataFrame:
    """Delivered payments refused because their appointment is not completed; the others are stored."""
    t = _t(spark, root)
    accepted = ingest.guarded_payments(t.drop_payments, t.drop_appointments)
    accepted.write.parquet(new_run_dir(spark, "guarded-payments") + "/payments")
    return quality.guard_payments(t.drop_payments, t.drop_appointments)


# --- features, metrics, model -------------------------------------------------------------------



def _features(t: Tables) -> DataFrame:
    return features.risk_features(t.appointments, t.weather_slots)


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature row of every appointment."""
    return _features(_t(spark, root)).select(*FEATURE_COLUMNS)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows."""
    return features.training_frame(_features(_t(spark, root))).select(*FEATURE_COLUMNS)


def scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of ``TOMORROW``."""
    t = _t(spark, root)
    return features.scoring_features(t.appointments, t.weather_slots, TOMORROW).select(*FEATURE_COLUMNS)


def _split(t: Tables) -> DataFrame:
    return risk_model.labelled_split(t.appointments, t.weather_slots, 7)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/valid tag of every labelled row (7 validation days)."""
    return _split(_t(spark, root)).select("appointment_id", "day", "label", "split")


def split_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and balance of the split."""
    return features.split_stats(_split(_t(spark, root)))


def _heuristic_eval(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checkpointed(risk_model.heuristic_eval_set(t.appointments, t.weather_slots, 7))


def cumulative_positives(spark: SparkSession, root: str) -> DataFrame:
    """Running rows and positives from the top heuristic score down, on the validation window."""
    return ranking.cumulative_positives(_heuristic_eval(spark, root)).select(
        "score", "rows_at_or_above", "positives_at_or_above"
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the heuristic risk on the validation window."""
    return ranking.curve_metrics(_heuristic_eval(spark, root)).select("roc_auc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the heuristic risk on the validation window."""
    return ranking.curve_metrics(_heuristic_eval(spark, root)).select("avg_precision")


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Precision at 10 and at 20 % of the heuristic risk on the validation window."""
    return ranking.precision_at_k(_heuristic_eval(spark, root))


def coverage_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Highest heuristic-score cut catching half of the validation positives."""
    return ranking.curve_metrics(_heuristic_eval(spark, root), 0.5).select("threshold")


def heuristic_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """All ranking metrics of the heuristic risk in one row."""
    return ranking.evaluation(_heuristic_eval(spark, root))


_TRAINED: dict[tuple[str, str], str] = {}


def _trained_store(spark: SparkSession, root: str) -> str:
    """Run folder holding a model trained on ``root`` in this session (trained on first use)."""
    key = (shared_dir(spark), root)
    if key not in _TRAINED:
        store = new_run_dir(spark, "risk-model")
        t = _t(spark, root)
        risk_model.train_risk_model(spark, t.appointments, t.weather_slots, f"{store}/model", f"{store}/metrics")
        _TRAINED[key] = store
    return _TRAINED[key]


def train_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, evaluate and store the default forest; returns the metrics report."""
    store = new_run_dir(spark, "risk-model")
    t = _t(spark, root)
    report = risk_model.train_risk_model(spark, t.appointments, t.weather_slots, f"{store}/model", f"{store}/metrics")
    _TRAINED[(shared_dir(spark), root)] = store
    return report


def risk_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Ranking quality of three risk models over the last four weeks, and which one to use."""
    from carelane.plans import backtest

    t = _t(spark, root)
    return backtest.risk_model_backtest(t.appointments, t.weather_slots)


def predict_risk(spark: SparkSession, root: str) -> DataFrame:
    """Model probabilities of the validation rows."""
    from pyspark.ml import PipelineModel

    store = _trained_store(spark, root)
    return risk_model.predict_risk(PipelineModel.load(f"{store}/model"), _split(_t(spark, root)))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each source feature in the stored model."""
    store = _trained_store(spark, root)
    return risk_model.feature_importances_frame(spark, risk_model.read_metrics(spark, f"{store}/metrics"))


def score_day(spark: SparkSession, root: str) -> DataFrame:
    """Score ``TOMORROW`` with the stored model into a fresh score table."""
    store = _trained_store(spark, root)
    t = _t(spark, root)
    out = new_run_dir(spark, "scores")
    return risk_model.score_days(
        spark, t.appointments, t.weather_slots, f"{store}/model", f"{store}/metrics", f"{out}/scores", TOMORROW
    )


def score_range(spark: SparkSession, root: str) -> DataFrame:
    """Score every open day from ``TOMORROW`` to the last appointment day."""
    from carelane.operators.selection import day_span

    store = _trained_store(spark, root)
    t = _t(spark, root)
    last = day_span(t.appointments).first()["last_day"] or TOMORROW
    out = new_run_dir(spark, "scores")
    return risk_model.score_days(
        spark, t.appointments, t.weather_slots, f"{store}/model", f"{store}/metrics", f"{out}/scores", TOMORROW, last
    )


def score_table_history(spark: SparkSession, root: str) -> DataFrame:
    """The score table after every logged scoring run, all with one stored model."""
    store = _trained_store(spark, root)
    t = _t(spark, root)
    runs = t.etl_runs.where("job = 'score_day'").select(F.col("target_date").alias("day"))
    out = new_run_dir(spark, "scores")
    return risk_model.score_runs(
        spark, t.appointments, t.weather_slots, f"{store}/model", f"{store}/metrics", f"{out}/scores", runs
    )


# --- ingest -------------------------------------------------------------------------------------



def _loaded_store(spark: SparkSession, root: str, job: str) -> ClinicStore:
    """A fresh store fully loaded from ``root``."""
    t = _t(spark, root)
    store = ClinicStore(spark, new_run_dir(spark, job))
    ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments, seed_runs=t.etl_runs, ran_at=AS_OF)
    return store


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the base tables into a fresh store; returns the stored appointments."""
    return _loaded_store(spark, root, "full-reload").appointments()


def daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Cut every day into drop folders of a fresh run folder; returns the payment rows per day."""
    t = _t(spark, root)
    out = new_run_dir(spark, "snapshot")
    ingest.daily_snapshot(spark, t.appointments, t.payments, out)
    return drop_io.read_snapshot_payments(spark, out)


def parse_drop_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered appointment row, typed, with its acceptance."""
    parsed = drop_io.parse_drop_appointments(_t(spark, root).drop_appointments)
    return parsed.select(
        "drop_day", "delivery", "appointment_id", "appt_start", "appt_end", "booked_at", "status", "accepted", "reason"
    )


def latest_drop(spark: SparkSession, root: str) -> DataFrame:
    """The delivery a refresh without a named day applies."""
    return drop_io.latest_drop(_t(spark, root).daily_drops)


def read_drop(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the latest delivery of the greatest drop day."""
    t = _t(spark, root)
    chosen = drop_io.latest_drop(t.daily_drops).first()
    _, pays = drop_io.read_drop(t.daily_drops, t.drop_appointments, t.drop_payments, chosen["drop_day"], chosen["delivery"])
    return pays.select("payment_id", "appointment_id", "amount", "paid_at", "method")


def refresh_day(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the greatest drop day in a freshly loaded store; returns that day's appointments."""
    t = _t(spark, root)
    store = _loaded_store(spark, root, "refresh")
    return ingest.refresh_day(store, t.daily_drops, t.drop_appointments, t.drop_payments, as_of=AS_OF)


def log_run(spark: SparkSession, root: str) -> DataFrame:
    """The run log with one more ``refresh_daily`` record for ``TODAY``, appended in a fresh store."""
    t = _t(spark, root)
    store = ClinicStore(spark, new_run_dir(spark, "log"))
    ingest.conform(t.etl_runs, schemas.ETL_RUNS).write.parquet(store.path("etl_runs"))
    ingest.append_run(store, "refresh_daily", TODAY, AS_OF)
    return store.etl_runs()


def migrate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict copy of a cleaned practice's tables into a fresh store; raises when any rule is broken."""
    store = ClinicStore(spark, new_run_dir(spark, "strict"))
    return ingest.migrate_strict(store, {name: _t(spark, root).table(f"clean_{name}") for name in schemas.BASE_TABLES})


def refresh_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings per day before and after every day's latest delivery is applied to a fresh store."""
    from carelane.plans.refresh_review import refresh_findings as review

    t = _t(spark, root)
    store = ClinicStore(spark, new_run_dir(spark, "findings"))
    ingest.full_reload(store, t.patients.distinct(), t.physios.distinct(), t.appointments.distinct(), t.payments.distinct(), seed_runs=t.etl_runs, ran_at=AS_OF)
    return review(store, t.daily_drops, t.drop_appointments, t.drop_payments)


def migrate_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load a fresh store and move it to the strict schema; says for every key whether it was kept."""
    from carelane.plans import migration

    return migration.migrate_with_quarantine(_loaded_store(spark, root, "strict"))


def strict_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Move a fresh store to the strict schema and refresh it; says for every delivered row whether it entered."""
    from carelane.plans import migration
    from carelane.plans.strict_refresh import strict_refresh as refresh

    t = _t(spark, root)
    store = _loaded_store(spark, root, "strict-refresh")
    migration.migrate_with_quarantine(store)
    return refresh(store, t.daily_drops, t.drop_appointments, t.drop_payments)


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every delivery changed in its day's appointments."""
    t = _t(spark, root)
    return deliveries.delivery_changes(t.appointments, t.daily_drops, t.drop_appointments)


def refresh_guarded_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments after each day's latest delivery without refused ones; both are stored in a fresh run folder."""
    t = _t(spark, root)
    out = new_run_dir(spark, "guarded-payments")
    payments, refused = deliveries.refresh_guarded_payments(
        t.payments, t.appointments, t.daily_drops, t.drop_appointments, t.drop_payments
    )
    payments.write.parquet(f"{out}/payments")
    refused.write.parquet(f"{out}/refused")
    return spark.read.schema(schemas.PAYMENTS).parquet(f"{out}/payments")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Base appointments plus every accepted delivered row."""
    t = _t(spark, root)
    accepted = drop_io.parse_drop_appointments(t.drop_appointments).where(F.col("accepted"))
    return ingest.append_rows(t.appointments, accepted)


def without_day(spark: SparkSession, root: str) -> DataFrame:
    """Payments left after deleting ``TODAY`` and its payments."""
    t = _t(spark, root)
    return ingest.without_day(t.appointments, t.payments, TODAY)[1]


def payments_of(spark: SparkSession, root: str) -> DataFrame:
    """Payments of ``TODAY``'s appointments."""
    t = _t(spark, root)
    ids = selection.appointments_on_day(t.appointments, TODAY)
    return ingest.payments_of(t.payments, ids)


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove the three lowest patient ids and the lowest provider id from a fresh store."""
    t = _t(spark, root)
    store = _loaded_store(spark, root, "cascade")
    patient_ids = t.patients.select("patient_id").distinct().orderBy("patient_id").limit(3)
    physio_ids = t.physios.select("physio_id").distinct().orderBy("physio_id").limit(1)
    remaining = ingest.cascade_delete_stored(store, patient_ids, physio_ids)
    return remaining["payments"].select("payment_id", "appointment_id", "amount", "paid_at", "method")


def upsert_day_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fold every imported export into a fresh combined score table."""
    table = new_run_dir(spark, "score-table") + "/scores"
    return ingest.upsert_day_scores(spark, table, _t(spark, root).risk_imports)


# --- streaming ------------------------------------------------------------------------------------


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream every delivery of ``daily_drops`` into a freshly loaded store."""
    from carelane.streaming import refresh_stream

    t = _t(spark, root)
    store = _loaded_store(spark, root, "stream-refresh")
    return refresh_stream.incremental_refresh(
        store, f"{root.rstrip('/')}/daily_drops.parquet", t.daily_drops, t.drop_appointments, t.drop_payments,
        store.path("_stream_checkpoint"), as_of=AS_OF,
    )


def live_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stream every delivery into a freshly loaded store while keeping its KPI table current."""
    from carelane.streaming import refresh_stream

    t = _t(spark, root)
    store = _loaded_store(spark, root, "stream-kpis")
    return refresh_stream.live_daily_kpis(
        store, f"{root.rstrip('/')}/daily_drops.parquet", t.drop_appointments, t.drop_payments,
        store.path("_stream_checkpoint"), as_of=AS_OF,
    )


def nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole evening run on a freshly loaded store; returns the next day's call list."""
    from carelane.plans import nightly

    t = _t(spark, root)
    store = _loaded_store(spark, root, "nightly")
    return nightly.nightly_run(
        store, f"{root.rstrip('/')}/daily_drops.parquet", t.daily_drops, t.drop_appointments, t.drop_payments,
        t.weather_slots, as_of=AS_OF,
    )


# --- reports and written outputs -------------------------------------------------------------------


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Validator findings at ``AS_OF``; the JSON report goes to a fresh run folder."""
    from carelane.plans import reports

    out = new_run_dir(spark, "validation")
    findings, _ = reports.validation_report(spark, _base(_t(spark, root)), AS_OF, f"{out}/report")
    return findings


def validation_report_json(spark: SparkSession, root: str) -> DataFrame:
    """The written validation report at ``AS_OF``, read back."""
    from carelane.plans import reports

    out = new_run_dir(spark, "validation")
    reports.validation_report(spark, _base(_t(spark, root)), AS_OF, f"{out}/report")
    return spark.read.schema(quality.REPORT_SCHEMA).json(f"{out}/report")


def ops_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operations report for ``TODAY``; model metrics come from this session's training on ``root`` if any."""
    from carelane.plans import reports

    t = _t(spark, root)
    store = _TRAINED.get((shared_dir(spark), root))
    out = new_run_dir(spark, "ops-summary")
    return reports.ops_summary(
        spark, t.appointments, t.payments, t.patients, t.physios, t.risk_imports, TODAY, TOMORROW,
        metrics_path=f"{store}/metrics" if store else f"{out}/no-model", report_path=f"{out}/summary",
    )


def reminder_messages(spark: SparkSession, root: str) -> DataFrame:
    """Reminders for ``TOMORROW``'s reachable list rows, written to a fresh run folder."""
    from carelane.plans import reports

    out = new_run_dir(spark, "reminders")
    eligible = priorities.reminder_eligible(_priorities_for(spark, root, TOMORROW))
    messages, _ = reports.store_reminders(eligible, f"{out}/messages")
    return messages


def reminder_run(spark: SparkSession, root: str) -> DataFrame:
    """Store ``TOMORROW``'s reminders in a fresh run folder; returns how many were prepared and written."""
    from carelane.plans import reports

    eligible = priorities.reminder_eligible(_priorities_for(spark, root, TOMORROW))
    return reports.reminder_run(eligible, new_run_dir(spark, "reminders") + "/messages", TOMORROW)


def imported_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per-day ranking quality of the imported scores against the outcomes of the refreshed days."""
    t = _t(spark, root)
    return risk_model.imported_score_backtest(t.appointments, t.daily_drops, t.drop_appointments, t.risk_imports)
