"""Physical plans: filters reach the scan, partitions are pruned, no Python UDF, no single-task windows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from carelane.operators import features, history, kpis, priorities, quality
from carelane.plans import ingest, model, standard
from carelane.sources.store import ClinicStore
from carelane.sources.tables import Tables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_is_pushed_to_the_scan(spark, sf01, capsys):
    t = Tables(spark, sf01)
    plan = _plan(kpis.daily_kpis(t.appointments, t.payments, standard.TODAY), capsys)
    assert "GreaterThanOrEqual(appt_start" in plan and "LessThan(appt_start" in plan
    assert "ReadSchema: struct<appointment_id:bigint,appt_start:timestamp,status:string,price_estimate:double>" in plan


def test_stored_day_is_partition_pruned(spark, odd, scratch_dir, capsys):
    t = Tables(spark, odd)
    store = ClinicStore(spark, scratch_dir)
    ingest.full_reload(store, t.patients, t.physios, t.appointments, t.payments)
    plan = _plan(kpis.daily_kpis(store.appointments(), store.payments(), standard.TODAY), capsys)
    assert "PartitionFilters: [isnotnull(appt_date" in plan
    assert f"(appt_date#" in plan and str(standard.TODAY) in plan


def test_no_python_udf_in_headline_plans(spark, odd, capsys):
    t = Tables(spark, odd)
    frames = [
        priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW),
        features.risk_features(t.appointments, t.weather_slots),
        quality.validation_findings(t.patients, t.physios, t.appointments, t.payments, standard.AS_OF),
        kpis.daily_kpis_range(t.appointments, t.payments),
    ]
    for df in frames:
        plan = _plan(df, capsys)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """Input lines of every exchange into a single partition."""
    out = []
    for block in plan.split("\n\n"):
        if "Arguments: SinglePartition" in block:
            out += [line for line in block.splitlines() if line.startswith("Input")]
    return out


def _gathers_no_rows(plan: str) -> bool:
    # totals of steps and of whole tables may be gathered; visits and single scores may not
    return not any("appointment_id#" in line or "_neg#" in line for line in _single_partition_inputs(plan))


def test_running_aggregates_never_gather_rows(spark, sf01, capsys):
    t = Tables(spark, sf01)
    plist = priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW)
    frames = [
        features.risk_features(t.appointments, t.weather_slots),
        quality.overlapping_appointments(t.appointments),
        plist.where(F.col("day") == dt.date(2025, 3, 11)),
        standard.heuristic_evaluation(spark, sf01),
    ]
    for df in frames:
        plan = _plan(df, capsys)
        assert "_step_0" in plan and _gathers_no_rows(plan)


def test_running_aggregates_have_one_plan_for_every_size(spark, sf001, sf01, capsys):
    shapes = []
    for folder in (sf001, sf01):
        t = Tables(spark, folder)
        for df in (features.risk_features(t.appointments, t.weather_slots), quality.overlapping_appointments(t.appointments)):
            shapes.append(re.findall(r"^\(\d+\) (\w+)", _plan(df, capsys), re.M))
    assert shapes[:2] == shapes[2:] and all(shapes)


def test_repeated_visits_are_removed_after_they_are_spread(spark, sf01, capsys):
    t = Tables(spark, sf01)
    frames = [
        history.rolling_noshow_rate(t.appointments),
        priorities.heuristic_risk_all(t.appointments),
    ]
    for df in frames:
        capsys.readouterr()
        df.explain()
        lines = capsys.readouterr().out.splitlines()
        scans = [n for n, line in enumerate(lines) if "FileScan" in line and "appt_start" in line]
        # between a scan and the shuffle above it, no task may gather the rows it has read
        for n in scans:
            shuffle = max(i for i in range(n) if "Exchange" in lines[i])
            assert "hashpartitioning(patient_id" in lines[shuffle]
            assert not any("Aggregate" in line for line in lines[shuffle:n])


def test_rows_of_the_training_set_move_once(spark, sf01, capsys):
    t = Tables(spark, sf01)
    capsys.readouterr()
    model.labelled_split(t.appointments, t.weather_slots).explain()
    lines = capsys.readouterr().out.splitlines()
    # one shuffle of visits, read by two branches; the last day needs none
    visits = [line for line in lines if "FileScan" in line and "booked_at" in line]
    windows = [n for n, line in enumerate(lines) if "- Window" in line and "appointment_id" in line]
    assert len(visits) == 2 and len(windows) == 1
    assert "Sort" in lines[windows[0] + 1] and "Union" in lines[windows[0] + 2]
