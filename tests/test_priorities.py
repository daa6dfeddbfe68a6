"""History, scores, callback list and outreach against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, rows_of_spark
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators import history, outreach, priorities
from carelane.plans import standard
from carelane.sources.tables import Tables

TOMORROW = standard.TOMORROW.isoformat()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    "name,sql,params",
    [
        ("first_seen", history.FIRST_SEEN_SQL, {"day": TOMORROW}),
        ("noshow_rate_90d", history.NOSHOW_RATE_90D_SQL, {"day": TOMORROW, "window_days": 90}),
        ("rolling_noshow_rate", history.ROLLING_NOSHOW_RATE_SQL, {"window_days": 90}),
        ("patient_contact_flags", priorities.PATIENT_CONTACT_FLAGS_SQL, {}),
        ("placeholder_email", outreach.PLACEHOLDER_EMAIL_SQL, {}),
        ("day_schedule", priorities.DAY_SCHEDULE_SQL, {"day": TOMORROW}),
        ("heuristic_risk", priorities.HEURISTIC_RISK_SQL, {"window_days": 90}),
        ("callback_priorities", priorities.CALLBACK_PRIORITIES_SQL, {"day": TOMORROW, "window_days": 90}),
    ],
)
def test_matches_sql(spark, request, folder, name, sql, params):
    root = request.getfixturevalue(folder)
    assert_same(getattr(standard, name)(spark, root), root, sql.format(**params))


def test_range_equals_single_days(spark, odd):
    t_days = [standard.TOMORROW, dt.date(2025, 3, 30)]
    t = Tables(spark, odd)
    ranged = priorities.callback_priorities_range(t.appointments, t.patients, t.physios, t.risk_imports)
    for d in t_days:
        single = priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, d)
        assert rows_of_spark(ranged.where(F.col("day") == d)) == rows_of_spark(single)


def test_rank_equals_plain_rank(spark, sf01):
    t = Tables(spark, sf01)
    rows = priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW).collect()
    ordered = sorted(rows, key=lambda r: (-r.priority_score, r.appt_start, r.appointment_id))
    assert [r.rank for r in ordered] == list(range(1, len(rows) + 1)) and rows


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_golden_rules(spark):
    # made-up patients for the test: no score, rate 0.5, returning, Monday 09:00
    pats = spark.createDataFrame(
        [
            (1, "Pat58", "Smith58", "+49 30 1234", 1, _ts("2024-01-01T00:00:00+00:00")),
            (2, None, "Solo", "12345", None, _ts("2024-01-01T00:00:00+00:00")),
            (3, "A", "B", "      ", 2, _ts("2024-01-01T00:00:00+00:00")),
        ],
        schemas.PATIENTS,
    )
    docs = spark.createDataFrame([(7, "Marta K")], schemas.PHYSIOS)
    appts = spark.createDataFrame(
        [
            (10, 1, 7, _ts("2025-01-01T09:00:00+01:00"), None, None, "no_show", 60.0),
            (11, 1, 7, _ts("2025-01-02T09:00:00+01:00"), None, None, "completed", 60.0),
            (12, 1, 7, _ts("2025-01-06T09:00:00+01:00"), _ts("2025-01-06T09:30:00+01:00"), None, "booked", 60.0),
            (13, 2, 7, _ts("2025-01-06T12:00:00+01:00"), None, None, "booked", 60.0),
            (14, 3, 7, _ts("2025-01-06T12:00:00+01:00"), None, None, "booked", 60.0),
        ],
        schemas.APPOINTMENTS,
    )
    imports = spark.createDataFrame([], schemas.RISK_IMPORTS)
    out = {
        r.appointment_id: r
        for r in priorities.callback_priorities(appts, pats, docs, imports, dt.date(2025, 1, 6)).collect()
    }
    r = out[12]
    assert r.risk_score == pytest.approx(0.65) and r.risk_bucket == "medium"
    assert r.priority_score == pytest.approx(62.0)
    assert r.priority_reason == "risk medium" and not r.is_new_patient
    r2 = out[13]
    assert r2.patient_name == " Solo" and r2.missing_phone is True and r2.missing_consent is True
    assert r2.priority_reason == "new patient, missing phone, missing consent, risk low"
    assert out[14].missing_phone is True and out[14].missing_consent is False
    ranks = sorted((r.rank, r.appointment_id) for r in out.values())
    assert [a for _, a in ranks] == [13, 14, 12]


def test_buckets_and_email(spark):
    df = spark.createDataFrame([(0.4,), (0.7,), (0.399999,)], "s double")
    from carelane.functions.rules import bucket_score, placeholder_email, risk_bucket

    assert [r[0] for r in df.select(risk_bucket("s")).collect()] == ["medium", "high", "low"]
    b = spark.createDataFrame([("HIGH",), ("x",), (" low ",), (None,)], "b string")
    assert [r[0] for r in b.select(bucket_score("b")).collect()] == [0.8, 0.5, 0.2, 0.5]
    e = spark.createDataFrame([("Pat58 Smith58", 58)], "n string, id long")
    assert e.select(placeholder_email(F.col("n"), F.col("id"))).first()[0] == "pat58_smith58.58@example.local"


def test_noshow_window_bounds(spark):
    day = dt.date(2025, 4, 10)
    rows = [
        (1, 1, 1, _ts("2025-01-10T10:00:00+01:00"), None, None, "no_show", 1.0),  # 90 days back: counts
        (2, 1, 1, _ts("2025-01-09T10:00:00+01:00"), None, None, "no_show", 1.0),  # 91 days back: outside
        (3, 1, 1, _ts("2025-04-10T10:00:00+02:00"), None, None, "no_show", 1.0),  # on the day: outside
        (4, 1, 1, _ts("2025-03-01T10:00:00+01:00"), None, None, "canceled", 1.0),
    ]
    appts = spark.createDataFrame(rows, schemas.APPOINTMENTS)
    r = history.noshow_rate_90d(appts, day, 90).first()
    assert r.noshow_rate_90d == pytest.approx(0.5)
    roll = {(x.day): x for x in history.rolling_noshow_rate(appts, 90).collect()}
    assert roll[day].noshow_rate_90d == pytest.approx(0.5)
    assert roll[dt.date(2025, 1, 9)].is_new_patient is True


def test_feed_counts_and_contract_check(spark, odd):
    from carelane.operators.selection import MissingColumns, select_contract

    feed = standard.priorities_feed(spark, odd)
    per_day = {r.day: r.n for r in feed.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(r["count"] == per_day[r.day] for r in feed.select("day", "count").distinct().collect())
    assert "appt_end" not in feed.columns and "noshow_rate_90d" not in feed.columns
    with pytest.raises(MissingColumns):
        select_contract(feed, ["day", "appt_end"])


def test_fused_history_equals_separate_queries(spark, odd):
    appts = Tables(spark, odd).appointments
    fused = {r.patient_id: r for r in history.history_for_day(appts, standard.TOMORROW, 90).collect()}
    seen = {r.patient_id: r.first_day for r in history.first_seen(appts, standard.TOMORROW).collect()}
    rates = {r.patient_id: r.noshow_rate_90d for r in history.noshow_rate_90d(appts, standard.TOMORROW, 90).collect()}
    assert {k: v.first_day for k, v in fused.items()} == seen
    assert {k: v.noshow_rate_90d for k, v in fused.items() if v.noshow_rate_90d is not None} == pytest.approx(rates)


def test_status_filter_keeps_history_and_ranks(spark, odd):
    t = Tables(spark, odd)
    full = priorities.callback_priorities(t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW)
    booked = priorities.callback_priorities(
        t.appointments, t.patients, t.physios, t.risk_imports, standard.TOMORROW, statuses=("booked",)
    )
    ids = {r.appointment_id for r in booked.collect()}
    status = {r.appointment_id: r.status for r in t.appointments.collect()}
    assert ids and all(status[i] == "booked" for i in ids)
    scores_full = {r.appointment_id: (r.priority_score, r.noshow_rate_90d) for r in full.collect()}
    assert all(scores_full[r.appointment_id] == (r.priority_score, r.noshow_rate_90d) for r in booked.collect())
    assert sorted(r.rank for r in booked.collect()) == list(range(1, len(ids) + 1))


def test_call_lists_move_no_columns_that_they_do_not_show(spark, odd, monkeypatch):
    t, kept = Tables(spark, odd), []
    monkeypatch.setattr(priorities.S, "stored", lambda df, job: kept.append(df.columns) or df)
    plist = priorities.callback_priorities_range(t.appointments, t.patients, t.physios, t.risk_imports)
    assert plist.columns == schemas.PRIORITY_COLUMNS
    assert set(kept[0]) - {"_below"} < set(schemas.PRIORITY_COLUMNS)


def test_a_days_history_is_picked_without_moving_all_visits(spark, monkeypatch, capsys):
    """The patients of the day are found first, so that only their visits are shuffled."""
    start = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    # made-up visits for the test: three patients in turn, the first of whom comes on the listed day
    times = [start + dt.timedelta(days=i) for i in range(7)]
    visits = spark.createDataFrame([(i, i % 3, 1, at, at, at, "no_show", 45.0) for i, at in enumerate(times)], schemas.APPOINTMENTS)
    columns = "patient_id long, first_name string, last_name string, phone string, consent_form_received int"
    patients = spark.createDataFrame([(i, "A", "B", "0301234567", 1) for i in range(3)], columns)
    physios = spark.createDataFrame([(1, "C D")], "physio_id long, full_name string")
    imports = spark.createDataFrame([], schemas.RISK_IMPORTS)
    seen = []
    history = priorities.history_for_day
    monkeypatch.setattr(priorities, "history_for_day", lambda rows, *args: seen.append(rows) or history(rows, *args))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = priorities.callback_priorities(visits, patients, physios, imports, times[6].date()).collect()
        capsys.readouterr()
        seen[0].explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "Join" in plan and "hashpartitioning" not in plan
    assert [(r.appointment_id, r.is_new_patient, r.noshow_rate_90d) for r in found] == [(6, False, 1.0)]
