"""Loading and refreshing the stored tables: full reload, day refresh, strict migration, deletes.

Replacing a visit day touches one partition of ``appointments`` and few of ``payments``.
Parquet has no multi-table transaction, so a refresh (1) computes and validates the new
day, (2) stages the new payments partition (it is derived from the old one), (3)
overwrites payments, then appointments, and (4) appends the run-log row last. Each step
is idempotent, so a crash is repaired by running the refresh again; readers may see a
half-replaced day in between.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators import quality
from carelane.operators.selection import with_dates, with_paid_date
from carelane.plans import day_findings
from carelane.settings import BUSINESS_TZ, checkpointed, stored
from carelane.sources import drops as drop_io
from carelane.sources.store import ClinicStore, STORED_PAYMENTS_WITH_DAY, list_dirs, remove_own, rename, write_text
from carelane.sources.tables import conform


class ConstraintViolation(ValueError):
    """A write was refused because a table rule is broken; ``counts`` maps rule to violations."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()) if v)
        super().__init__(f"constraint violations: {broken}")


# --- run log ------------------------------------------------------------------------------------


def run_record(spark: SparkSession, job: str, target_date: dt.date, ran_at: dt.datetime | None = None,
               run_id: str | None = None) -> DataFrame:
    """One run-log row with a fresh id (a UUID, never reused)."""
    ran_at = ran_at or dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(run_id or str(uuid.uuid4()), job, target_date, ran_at)], schemas.ETL_RUNS)


def log_run(etl_runs: DataFrame, job: str, target_date: dt.date, ran_at: dt.datetime) -> DataFrame:
    """The log with one more row; existing rows are unchanged."""
    return conform(etl_runs, schemas.ETL_RUNS).unionByName(run_record(etl_runs.sparkSession, job, target_date, ran_at))


def append_run(store: ClinicStore, job: str, target_date: dt.date, ran_at: dt.datetime | None = None,
               run_id: str | None = None) -> None:
    """Append one row to the stored run log (append-only write)."""
    run_record(store.spark, job, target_date, ran_at, run_id).coalesce(1).write.mode("append").parquet(
        store.path("etl_runs")
    )


# --- full reload ----------------------------------------------------------------------------------


def stored_payments(payments: DataFrame, appointments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Payments with ``paid_date`` and their appointment's day as partition (NULL for orphans)."""
    days = with_dates(appointments.select("appointment_id", "appt_start"), tz).select("appointment_id", "appt_date")
    # Divided by appointment first, so that the rows move once for both the distinct and the join.
    days = days.repartition("appointment_id").distinct()
    return with_paid_date(conform(payments, schemas.PAYMENTS), tz).join(days, "appointment_id", "left").select(
        *[f.name for f in STORED_PAYMENTS_WITH_DAY.fields]
    )


def full_reload(
    store: ClinicStore,
    patients: DataFrame,
    physios: DataFrame,
    appointments: DataFrame,
    payments: DataFrame,
    seed_runs: DataFrame | None = None,
    tz: str = BUSINESS_TZ,
    ran_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace the four base tables with exactly the given rows; the run log survives and gains a row.

    ``seed_runs`` starts the log when the store has none yet. Returns the stored appointments.
    """
    if not store.exists("etl_runs") and seed_runs is not None:
        conform(seed_runs, schemas.ETL_RUNS).write.mode("append").parquet(store.path("etl_runs"))
    day_findings.forget(store)
    conform(patients, schemas.PATIENTS).write.mode("overwrite").parquet(store.path("patients"))
    conform(physios, schemas.PHYSIOS).write.mode("overwrite").parquet(store.path("physios"))
    appts = with_dates(conform(appointments, schemas.APPOINTMENTS), tz)
    appts.hint("rebalance", F.col("appt_date")).write.mode("overwrite").partitionBy("appt_date").parquet(store.path("appointments"))
    # The stored visits are read for their days, since the given ones may take long to compute again.
    pays = stored_payments(payments, store.appointments(), tz)
    pays.hint("rebalance", F.col("appt_date")).write.mode("overwrite").partitionBy("appt_date").parquet(store.path("payments"))
    append_run(store, "full_reload", (ran_at or dt.datetime.now(dt.timezone.utc)).date(), ran_at)
    return store.appointments()


# --- day refresh ------------------------------------------------------------------------------------


def _partition(table: str, day: dt.date | None) -> str:
    return f"{table}/appt_date={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"


def refresh_day(
    store: ClinicStore,
    daily_drops: DataFrame,
    drop_appointments: DataFrame,
    drop_payments: DataFrame,
    day: str | dt.date | None = None,
    delivery: int | None = None,
    tz: str = BUSINESS_TZ,
    ran_at: dt.datetime | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Replace one day's appointments and payments by a delivery, validate, and log the run.

    Default delivery: ``latest_drop`` of the day (or of the greatest drop day). Appointments
    of the day become the delivery's accepted rows, each distinct row once; rejected rows go
    to ``quarantine``. Payments of the day keep every row whose appointment was not removed
    and that the delivery does not re-deliver, plus the delivery's payments. An empty
    delivery clears the day. Returns the day's resulting appointments.
    """
    if delivery is None:
        chosen = drop_io.latest_drop(daily_drops, day).first()
        drop_day, delivery = chosen["drop_day"], chosen["delivery"]
    else:
        drop_day = str(day)
    the_day = dt.date.fromisoformat(drop_day)
    appts_raw, pays_raw = drop_io.read_drop(daily_drops, drop_appointments, drop_payments, drop_day, delivery, tz)
    write_quarantine(store, appts_raw.where(~F.col("accepted")), drop_day, delivery)
    new_appts = (
        appts_raw.where(F.col("accepted"))
        .select(*[f.name for f in schemas.APPOINTMENTS.fields])
        .distinct()
        .withColumn("appt_date", F.lit(the_day))
    )
    new_pays = with_paid_date(conform(pays_raw, schemas.PAYMENTS), tz).withColumn("appt_date", F.lit(the_day))
    replace_days(store, new_appts, new_pays, [the_day], tz, as_of)
    append_run(store, "refresh_daily", the_day, ran_at)
    return store.appointments().where(F.col("appt_date") == F.lit(the_day))


def apply_deliveries(
    store: ClinicStore,
    deliveries: list[tuple[str, int, bool]],
    drop_appointments: DataFrame,
    drop_payments: DataFrame,
    tz: str = BUSINESS_TZ,
    as_of: dt.datetime | None = None,
) -> list[dt.date]:
    """Apply one delivery per day, all days in one set of writes; returns the days replaced.

    ``deliveries`` holds ``(drop_day, delivery, has_payments)`` with at most one entry per day.
    The result equals calling ``refresh_day`` for each of them; the run log is left to the caller.
    """
    if not deliveries:
        return []
    spark = store.spark
    keys = spark.createDataFrame([(d, n, p) for d, n, p in deliveries], "drop_day string, delivery int, has_payments boolean")
    appts_raw = drop_io.parse_drop_appointments(
        drop_appointments.join(F.broadcast(keys.select("drop_day", "delivery")), ["drop_day", "delivery"], "left_semi"), tz
    )
    rejected = appts_raw.where(~F.col("accepted"))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "drop_day", "delivery"
    ).parquet(store.path("quarantine"))
    new_appts = (
        appts_raw.where(F.col("accepted"))
        .select(*[f.name for f in schemas.APPOINTMENTS.fields], F.to_date("drop_day").alias("appt_date"))
        .distinct()
    )
    paid = F.broadcast(keys.where("has_payments").select("drop_day", "delivery"))
    pays_raw = drop_io.parse_drop_payments(drop_payments.join(paid, ["drop_day", "delivery"], "left_semi"))
    new_pays = with_paid_date(
        pays_raw.select(*[f.name for f in schemas.PAYMENTS.fields], "drop_day"), tz
    ).withColumn("appt_date", F.to_date("drop_day")).drop("drop_day")
    days = sorted(dt.date.fromisoformat(d) for d, _, _ in deliveries)
    replace_days(store, new_appts, new_pays, days, tz, as_of)
    return days


def write_quarantine(store: ClinicStore, rejected: DataFrame, drop_day: str, delivery: int) -> None:
    """Keep rejected drop rows with their reason, one partition per (drop_day, delivery)."""
    path = store.path(f"quarantine/drop_day={drop_day}/delivery={delivery}")
    rejected.drop("drop_day", "delivery").write.mode("overwrite").parquet(path)


def replace_days(
    store: ClinicStore,
    new_appts: DataFrame,
    new_pays: DataFrame,
    days: list[dt.date],
    tz: str,
    as_of: dt.datetime | None,
) -> DataFrame:
    """Overwrite the appointments of ``days`` and their payments; returns the findings on the new tables.

    Every payment lies in the partition of its appointment's day, so a removed appointment's payments are
    found there. A delivered payment may belong to another day's visit, and payments that came before their
    appointment move to its day; those partitions are then replaced too.
    """
    spark = store.spark
    stored, old_pays = store.appointments(), store.payments()
    removed = stored.where(day_findings.in_days(days)).select("appointment_id").distinct()
    redelivered = new_pays.select("payment_id").distinct()

    stage = store.scratch("refresh")
    new_appts.write.partitionBy("appt_date").parquet(f"{stage}/appointments")
    staged_appts = spark.read.schema(schemas.STORED_APPOINTMENTS).parquet(f"{stage}/appointments")
    arrived = staged_appts.groupBy("appointment_id").agg(F.min("appt_date").alias("appt_date"))
    delivered = new_pays.drop("appt_date").join(arrived, "appointment_id", "left")
    foreign = delivered.where("appt_date is null").select("appointment_id")
    visits = stored.where(~day_findings.in_days(days)).join(foreign, "appointment_id", "left_semi")
    visits = visits.groupBy("appointment_id").agg(F.min("appt_date").alias("_other_day"))
    delivered = checkpointed(
        delivered.join(visits, "appointment_id", "left").withColumn("appt_date", F.coalesce("appt_date", "_other_day")).drop("_other_day")
    )
    pay_days = {*days, *(r["appt_date"] for r in delivered.select("appt_date").distinct().collect())}
    waiting = old_pays.where("appt_date is null")
    if not waiting.join(arrived, "appointment_id", "left_semi").isEmpty() or not waiting.join(redelivered, "payment_id", "left_semi").isEmpty():
        pay_days.add(None)

    kept = old_pays.where(day_findings.in_days(pay_days)).join(removed, "appointment_id", "left_anti").join(redelivered, "payment_id", "left_anti")
    kept = kept.join(arrived.withColumnRenamed("appt_date", "_arrived"), "appointment_id", "left")
    kept = kept.withColumn("appt_date", F.coalesce("appt_date", "_arrived")).select(old_pays.columns)
    kept.unionByName(delivered).write.partitionBy("appt_date").parquet(f"{stage}/payments")
    staged_pays = spark.read.schema(STORED_PAYMENTS_WITH_DAY).parquet(f"{stage}/payments")

    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    appts = stored.where(~day_findings.in_days(days)).unionByName(staged_appts)
    pays = old_pays.where(~day_findings.in_days(pay_days)).unionByName(staged_pays)
    by_day = day_findings.updated(store, {*days, *(pay_days - {None})}, appts, pays, as_of, tz)
    findings, flags = day_findings.validation_findings(store, by_day, appts, pays, as_of, tz)
    report = quality.report_document(findings, flags, as_of)
    report_path = store.path(f"reports/refresh_{days[0].isoformat()}_{uuid.uuid4().hex[:8]}")
    report.coalesce(1).write.option("ignoreNullFields", False).json(report_path)

    # payments first: a crash between the two overwrites is then repaired by a rerun
    _overwrite_days(store, "payments", staged_pays, pay_days)
    _overwrite_days(store, "appointments", staged_appts, days)
    day_findings.write(store, by_day)
    remove_own(spark, stage)
    return findings


def _overwrite_days(store: ClinicStore, table: str, staged: DataFrame, days: Collection[dt.date | None]) -> None:
    """Make the partitions ``days`` of ``table`` hold exactly the staged rows of those days.

    Days with rows are replaced in one dynamic-partition overwrite; days whose new content
    is empty are overwritten with an empty partition (a dynamic overwrite would leave them).
    """
    present = {r["appt_date"] for r in staged.select("appt_date").distinct().collect()}
    if present:
        (
            staged.hint("rebalance", F.col("appt_date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("appt_date")
            .parquet(store.path(table))
        )
    empty = staged.drop("appt_date").where(F.lit(False))
    for d in set(days) - present:
        empty.write.mode("overwrite").parquet(_partition(store.path(table), d))


# --- strict migration --------------------------------------------------------------------------------


def constraint_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Violations per write rule; one row per rule reaches the driver."""
    return {r["rule"]: int(r["violations"]) for r in quality.enforce_constraints(tables).collect()}


def strict_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Violations of the strict schema: the write rules, and that only completed visits are paid for."""
    unpaid = quality.payment_for_non_completed(tables["payments"], tables["appointments"]).count()
    return constraint_counts(tables) | {"payment_for_non_completed": unpaid}


def migrate_strict(store: ClinicStore, tables: dict[str, DataFrame], tz: str = BUSINESS_TZ) -> DataFrame:
    """Replace the store's tables by strict copies, or raise ``ConstraintViolation`` and write nothing.

    Every rule is checked before the first write. The strict tables become the store's all at once, after
    all writes succeeded; a job that stops before leaves the old ones in use. Returns the strict patients.
    """
    counts = strict_counts(tables)
    if any(v > 0 for v in counts.values()):
        raise ConstraintViolation(counts)
    patients = conform(tables["patients"], schemas.PATIENTS).withColumn(
        "consent_form_received", F.coalesce("consent_form_received", F.lit(0)).cast("int")
    )
    store.switch_to(store.new_version({
        "patients": patients,
        "physios": conform(tables["physios"], schemas.PHYSIOS),
        "appointments": with_dates(conform(tables["appointments"], schemas.APPOINTMENTS), tz),
        "payments": stored_payments(tables["payments"], tables["appointments"], tz),
    }))
    return store.patients()


def guarded_payments(new_payments: DataFrame, drop_appointments: DataFrame) -> DataFrame:
    """Delivered payments that pass the guard (violations from ``quality.guard_payments`` removed)."""
    bad = quality.guard_payments(new_payments, drop_appointments).select("drop_day", "delivery", "payment_id", "appointment_id")
    return new_payments.join(bad, bad.columns, "left_anti").select(*new_payments.columns)


# --- deletes and appends --------------------------------------------------------------------------------


def without_day(appointments: DataFrame, payments: DataFrame, day: dt.date, tz: str = BUSINESS_TZ):
    """``(remaining_appointments, remaining_payments)`` after deleting a day and its payments."""
    from carelane.operators.selection import appointments_on_day

    on_day = appointments_on_day(appointments, day, tz).select("appointment_id").distinct()
    dated = with_dates(appointments, tz)
    remaining = payments.join(on_day, "appointment_id", "left_anti").select(*payments.columns)
    return dated.where(F.col("appt_date") != F.lit(day)).drop("appt_date"), remaining


def payments_of(payments: DataFrame, appointment_ids: DataFrame) -> DataFrame:
    """Payments whose appointment is in a set of ids (each payment once)."""
    ids = appointment_ids.select("appointment_id").distinct()
    return payments.join(ids, "appointment_id", "left_semi").select(*payments.columns)


def removed_visits(appointments: DataFrame, patient_ids: DataFrame, physio_ids: DataFrame) -> DataFrame:
    """Ids of the appointments of given patients or providers."""
    of_patients = appointments.join(patient_ids.select("patient_id"), "patient_id", "left_semi").select("appointment_id")
    of_physios = appointments.join(physio_ids.select("physio_id"), "physio_id", "left_semi").select("appointment_id")
    return of_patients.unionByName(of_physios).distinct()


def _without(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return table.join(ids.select(key), key, "left_anti").select(*table.columns)


def cascade_delete(tables: dict[str, DataFrame], patient_ids: DataFrame, physio_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove patients and providers with their appointments and those appointments' payments."""
    gone = removed_visits(tables["appointments"], patient_ids, physio_ids)
    return {
        "patients": _without(tables["patients"], patient_ids, "patient_id"),
        "physios": _without(tables["physios"], physio_ids, "physio_id"),
        "appointments": _without(tables["appointments"], gone, "appointment_id"),
        "payments": _without(tables["payments"], gone, "appointment_id"),
    }


def cascade_delete_stored(store: ClinicStore, patient_ids: DataFrame, physio_ids: DataFrame) -> dict[str, DataFrame]:
    """Apply ``cascade_delete`` to a store, rewriting only the affected day partitions.

    Dimensions are rewritten whole; appointments and payments only in the partitions that
    held a removed row. The ids to remove are found once. New contents are staged first,
    since they derive from the old.
    """
    spark = store.spark
    current = store.base_tables()
    gone = stored(removed_visits(current["appointments"], patient_ids, physio_ids), "cascade")
    gone_days = current["appointments"].join(gone, "appointment_id", "left_semi").select("appt_date").distinct()
    days = [r["appt_date"] for r in gone_days.collect()]
    stage = store.scratch("cascade")
    _without(current["patients"], patient_ids, "patient_id").write.parquet(f"{stage}/patients")
    _without(current["physios"], physio_ids, "physio_id").write.parquet(f"{stage}/physios")
    for name in ("appointments", "payments"):
        affected = current[name].where(day_findings.in_days(days))
        _without(affected, gone, "appointment_id").write.parquet(f"{stage}/{name}")
    day_findings.forget(store)
    spark.read.schema(schemas.PATIENTS).parquet(f"{stage}/patients").write.mode("overwrite").parquet(store.path("patients"))
    spark.read.schema(schemas.PHYSIOS).parquet(f"{stage}/physios").write.mode("overwrite").parquet(store.path("physios"))
    staged_appts = spark.read.schema(schemas.STORED_APPOINTMENTS).parquet(f"{stage}/appointments")
    staged_pays = spark.read.schema(STORED_PAYMENTS_WITH_DAY).parquet(f"{stage}/payments")
    _overwrite_days(store, "payments", staged_pays, days)
    _overwrite_days(store, "appointments", staged_appts, days)
    remove_own(spark, stage)
    return store.base_tables()


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by column name; columns of ``rows`` that ``table`` lacks are left out."""
    return table.unionByName(rows.select(*table.columns))


# --- per-day snapshots as drop folders ----------------------------------------------------------------


def daily_snapshot(
    spark: SparkSession,
    appointments: DataFrame,
    payments: DataFrame,
    out_root: str,
    days: list[dt.date] | None = None,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Cut each day's appointments and their payments into ``<out_root>/<YYYY-MM-DD>/`` drop folders.

    One partitioned CSV write per table covers all days; the partition folders are then
    renamed to the drop layout (``appointments.csv`` and ``payments.csv`` folders). A day
    without payments gets a header-only payments file, and visits without a start have no day
    and so no folder. Returns the payment rows per day.
    """
    appts = with_dates(appointments, tz).withColumnRenamed("appt_date", "day").where("day is not null")
    if days is not None:
        appts = appts.where(F.col("day").isin(*[F.lit(d) for d in days]))
    day_ids = appts.select("appointment_id", "day").distinct()
    pays = payments.join(day_ids, "appointment_id", "inner").select(
        *[f.name for f in schemas.PAYMENTS.fields], "day"
    )
    appts = appts.select(*[f.name for f in schemas.APPOINTMENTS.fields], "day")
    stage = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    fmt = {
        "header": True,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": tz,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    appts.hint("rebalance", F.col("day")).write.options(**fmt).partitionBy("day").csv(f"{stage}/appointments")
    pays.hint("rebalance", F.col("day")).write.options(**fmt).partitionBy("day").csv(f"{stage}/payments")
    paid_days = set(list_dirs(spark, f"{stage}/payments"))
    header = ",".join(f.name for f in schemas.PAYMENTS.fields) + "\n"
    for name in list_dirs(spark, f"{stage}/appointments"):
        folder = f"{out_root.rstrip('/')}/{name.removeprefix('day=')}"
        rename(spark, f"{stage}/appointments/{name}", f"{folder}/appointments.csv")
        if name in paid_days:
            rename(spark, f"{stage}/payments/{name}", f"{folder}/payments.csv")
        else:
            write_text(spark, f"{folder}/payments.csv/part-00000-empty.csv", header)
    remove_own(spark, stage)
    return pays.select("day", *[f.name for f in schemas.PAYMENTS.fields])


# --- combined score table -----------------------------------------------------------------------------

SCORE_TABLE_SCHEMA = schemas.T.StructType(
    [
        schemas.T.StructField("appointment_id", schemas.T.LongType()),
        schemas.T.StructField("risk_score", schemas.T.DoubleType()),
        schemas.T.StructField("risk_bucket", schemas.T.StringType()),
        schemas.T.StructField("exported_at", schemas.T.TimestampType()),
        schemas.T.StructField("day", schemas.T.DateType()),
    ]
)


def upsert_day_scores(spark: SparkSession, table_path: str, exports: DataFrame) -> DataFrame:
    """Fold exports into the combined score table: each day holds the rows of its newest export.

    Equivalent to applying the exports one by one in ``exported_at`` order, but done as one
    dynamic-partition overwrite of exactly the days whose newest export is newer than what
    is stored (or not stored yet). Other days are never touched. NaN scores are stored as NULL.
    """
    from carelane.operators.scores import latest_export_per_day
    from carelane.sources.store import path_exists

    incoming = latest_export_per_day(exports)
    if path_exists(spark, table_path):
        stored = checkpointed(
            spark.read.schema(SCORE_TABLE_SCHEMA).parquet(table_path)
            .groupBy("day").agg(F.max("exported_at").alias("_stored"))
        )
        incoming = incoming.join(F.broadcast(stored), "day", "left").where(
            F.col("_stored").isNull() | (F.col("exported_at") >= F.col("_stored"))
        ).drop("_stored")
    incoming = checkpointed(incoming)
    if incoming.limit(1).count() > 0:
        (
            incoming.hint("rebalance", F.col("day"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(table_path)
        )
    return spark.read.schema(SCORE_TABLE_SCHEMA).parquet(table_path).select(
        "day", "appointment_id", "risk_score", "risk_bucket", "exported_at"
    )


# --- reference SQL (DuckDB) -----------------------------------------------------------------------------

FULL_RELOAD_SQL = """
SELECT appointment_id, patient_id, physio_id, appt_start, appt_end, booked_at, status, price_estimate,
       CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS appt_date
FROM appointments
"""

PAYMENTS_OF_SQL = """
SELECT * FROM payments WHERE appointment_id IN (
  SELECT appointment_id FROM appointments WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}')
"""

WITHOUT_DAY_SQL = """
SELECT * FROM payments WHERE appointment_id NOT IN (
  SELECT appointment_id FROM appointments WHERE CAST(timezone('Europe/Berlin', appt_start) AS DATE) = DATE '{day}')
"""

DAILY_SNAPSHOT_SQL = """
SELECT d.day, p.payment_id, p.appointment_id, p.amount, p.paid_at, p.method
FROM payments p
JOIN (SELECT DISTINCT appointment_id, CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS day FROM appointments) d
  USING (appointment_id)
"""


def latest_deliveries(daily_drops: DataFrame) -> DataFrame:
    """``(drop_day, delivery, has_payments)`` of each day's latest delivery (by delivered_at, then delivery)."""
    return (
        daily_drops.groupBy("drop_day")
        .agg(F.max(F.struct("delivered_at", "delivery", "has_payments")).alias("m"))
        .select("drop_day", F.col("m.delivery").alias("delivery"), F.col("m.has_payments").alias("has_payments"))
    )


def refreshed_appointments(
    appointments: DataFrame, daily_drops: DataFrame, drop_appointments: DataFrame, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Appointments as they are after applying every day's latest delivery, computed without writing.

    The same rows that ``refresh_day`` (or the refresh stream) would leave in the store.
    """
    latest = latest_deliveries(daily_drops)
    rows = drop_appointments.join(latest.select("drop_day", "delivery"), ["drop_day", "delivery"], "left_semi")
    accepted = (
        drop_io.parse_drop_appointments(rows, tz)
        .where(F.col("accepted"))
        .select(*[f.name for f in schemas.APPOINTMENTS.fields])
        .distinct()
    )
    days = latest.select(F.to_date("drop_day").alias("appt_date"))
    kept = with_dates(conform(appointments, schemas.APPOINTMENTS), tz).join(days, "appt_date", "left_anti")
    return kept.select(*[f.name for f in schemas.APPOINTMENTS.fields]).unionByName(accepted)
