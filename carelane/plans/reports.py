"""Reports and written outputs: validation report, operations summary, call lists, reminders."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelane.operators import kpis, priorities, quality
from carelane.operators.outreach import REMINDER_TEMPLATE, reminder_messages
from carelane.plans.model import read_metrics
from carelane.settings import BUSINESS_TZ, checkpointed


def validation_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    as_of: dt.datetime,
    report_path: str,
    tz: str = BUSINESS_TZ,
) -> tuple[DataFrame, bool]:
    """Run the validator, write ``{timestamp, failures, warnings}`` as JSON, return (findings, blocking)."""
    findings = checkpointed(
        quality.validation_findings(
            tables["patients"], tables["physios"], tables["appointments"], tables["payments"], as_of, tz
        )
    )
    today = as_of.astimezone(ZoneInfo(tz)).date()
    flags = quality.tomorrow_flags(tables["appointments"], tables["patients"], today, tz)
    report = quality.report_document(findings, flags, as_of)
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(report_path)
    return findings, quality.is_blocking(findings)


MODEL_SUMMARY = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("avg_precision", T.DoubleType()),
        T.StructField("high_risk_threshold", T.DoubleType()),
    ]
)


def ops_summary(
    spark: SparkSession,
    appointments: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    physios: DataFrame,
    risk_imports: DataFrame,
    today: dt.date,
    tomorrow: dt.date | None = None,
    metrics_path: str | None = None,
    report_path: str | None = None,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """One row of structs: today's figures, tomorrow's contact gaps and risk mix, the model's metrics."""
    tomorrow = tomorrow or today + dt.timedelta(days=1)
    today_row = kpis.day_summary(appointments, payments, today, tz).select(F.struct("*").alias("today"))
    gaps = kpis.contact_gap_counts(appointments, patients, tomorrow, tz).select(F.struct("*").alias("tomorrow_flags"))
    plist = priorities.callback_priorities(appointments, patients, physios, risk_imports, tomorrow, tz=tz)
    mix = priorities.risk_breakdown(plist).agg(
        F.map_from_entries(F.collect_list(F.struct("risk_bucket", "rows"))).alias("tomorrow_risk")
    )
    metrics = read_metrics(spark, metrics_path) if metrics_path else None
    if metrics is not None:
        model = metrics.select(F.struct(*[F.col(f.name) for f in MODEL_SUMMARY.fields]).alias("model")).limit(1)
        model = spark.range(1).join(model, how="left").select("model")
    else:
        model = spark.range(1).select(F.lit(None).cast(MODEL_SUMMARY).alias("model"))
    out = today_row.crossJoin(gaps).crossJoin(mix).crossJoin(model)
    if report_path:
        out = checkpointed(out)
        out.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(report_path)
    return out


def in_order(table: DataFrame, *order: str) -> DataFrame:
    """The rows dealt to tasks by ranges of ``order`` and sorted in each, so files written from it follow on one another.

    Read one after another by name, the files of one folder hold all rows in order.
    """
    return table.repartitionByRange(*order).sortWithinPartitions(*order)


def write_priorities(plist: DataFrame, table_path: str, day: dt.date | None = None) -> None:
    """Store call lists partitioned by day, each in the order of its ranks; only the days present are replaced.

    With ``day``, that day's list is replaced even if it is now empty.
    """
    if day is not None:
        own = plist.where(F.col("day") == F.lit(day)).drop("day")
        in_order(own, "rank").write.mode("overwrite").parquet(f"{table_path}/day={day.isoformat()}")
        return
    (
        in_order(plist, "day", "rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def store_reminders(
    eligible: DataFrame, table_path: str, dry_run: bool = False, template: str = REMINDER_TEMPLATE,
    tz: str = BUSINESS_TZ, day: dt.date | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Render reminders; unless ``dry_run``, write them as JSON partitioned by day. Returns (messages, counts).

    With ``day``, that day's stored reminders are replaced even if there are none now.
    """
    messages = checkpointed(reminder_messages(eligible, template, tz))
    prepared = messages.count()
    written = 0
    if not dry_run and day is not None:
        own = messages.where(F.col("day") == F.lit(day))
        own.drop("day").write.mode("overwrite").json(f"{table_path}/day={day.isoformat()}")
        written = own.count()
    elif not dry_run and prepared:
        messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").json(table_path)
        written = prepared
    return messages.drop("day"), {"prepared": prepared, "written": written}


def reminder_run(eligible: DataFrame, table_path: str, day: dt.date, dry_run: bool = False, tz: str = BUSINESS_TZ) -> DataFrame:
    """Store a day's reminders unless ``dry_run``; one row with the counts of prepared and written messages."""
    _, counts = store_reminders(eligible, table_path, dry_run, tz=tz, day=day)
    return eligible.sparkSession.createDataFrame(
        [(day, dry_run, counts["prepared"], counts["written"])], "day date, dry_run boolean, prepared long, written long"
    )
