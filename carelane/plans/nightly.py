"""The evening run: refresh the tables, retrain the risk model and prepare the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators import kpis, priorities
from carelane.plans import model as risk_model
from carelane.plans import reports
from carelane.schemas import PRIORITY_COLUMNS
from carelane.settings import BUSINESS_TZ
from carelane.sources.store import ClinicStore
from carelane.streaming import refresh_stream


def nightly_run(
    store: ClinicStore,
    drops_path: str,
    daily_drops: DataFrame,
    drop_appointments: DataFrame,
    drop_payments: DataFrame,
    weather_slots: DataFrame,
    day: dt.date | None = None,
    as_of: dt.datetime | None = None,
    tz: str = BUSINESS_TZ,
    classifier=None,
) -> DataFrame:
    """Apply new deliveries, train, score ``day`` and store its call list and reminders; returns the list.

    ``day`` defaults to the day after the greatest drop day. Validation findings are stored with each
    refresh and do not stop the run. Running again without new deliveries gives the same list.
    """
    spark = store.spark
    refresh_stream.incremental_refresh(
        store, drops_path, daily_drops, drop_appointments, drop_payments, store.path("_stream_checkpoint"), tz, as_of
    )
    if day is None:
        last = daily_drops.agg(F.max(F.to_date("drop_day"))).first()[0]
        day = last + dt.timedelta(days=1)
    appointments = store.appointments()
    model_path, metrics_path = store.path("model"), store.path("metrics")
    risk_model.train_risk_model(
        spark, appointments.drop("appt_date"), weather_slots, model_path, metrics_path, classifier=classifier
    )
    scores = risk_model.score_days(
        spark, appointments.drop("appt_date"), weather_slots, model_path, metrics_path, store.path("scores"), day
    )
    plist = priorities.callback_priorities(
        appointments, store.patients(), store.physios(), scores.withColumn("exported_at", F.current_timestamp()), day, tz=tz
    )
    reports.write_priorities(plist, store.path("priorities"), day)
    reports.in_order(kpis.status_trend(appointments, day, tz=tz), "d").write.mode("overwrite").parquet(store.path("trend"))
    stored = spark.read.schema(plist.schema).parquet(store.path("priorities")).where(F.col("day") == F.lit(day))
    reports.store_reminders(priorities.reminder_eligible(stored), store.path("messages"), tz=tz, day=day)
    return stored.select(*PRIORITY_COLUMNS)
