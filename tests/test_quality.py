"""Quality rules against DuckDB, on the odd-rows tables, and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from carelane import schemas
from carelane.operators import quality
from carelane.plans import standard

AS_OF = standard.AS_OF.strftime("%Y-%m-%d %H:%M:%S+00")
CASES = [
    ("null_patient_names", quality.NULL_PATIENT_NAMES_SQL, {}),
    ("bad_consent_values", quality.BAD_CONSENT_VALUES_SQL, {}),
    ("invalid_status_values", quality.INVALID_STATUS_VALUES_SQL, {}),
    ("end_before_start", quality.END_BEFORE_START_SQL, {}),
    ("booked_after_start", quality.BOOKED_AFTER_START_SQL, {}),
    ("orphan_appointment_patients", quality.ORPHAN_APPOINTMENT_PATIENTS_SQL, {}),
    ("orphan_appointment_physios", quality.ORPHAN_APPOINTMENT_PHYSIOS_SQL, {}),
    ("orphan_payments", quality.ORPHAN_PAYMENTS_SQL, {}),
    ("payment_for_non_completed", quality.PAYMENT_FOR_NON_COMPLETED_SQL, {}),
    ("completed_without_payment", quality.COMPLETED_WITHOUT_PAYMENT_SQL, {"as_of": AS_OF}),
    ("overlapping_appointments", quality.OVERLAPPING_APPOINTMENTS_SQL, {}),
    ("tomorrow_flags", quality.TOMORROW_FLAGS_SQL, {"as_of": standard.TODAY.isoformat()}),
    ("duplicate_keys", quality.DUPLICATE_KEYS_SQL, {}),
    ("required_columns", quality.REQUIRED_COLUMNS_SQL, {}),
    ("negative_money", quality.NEGATIVE_MONEY_SQL, {}),
    ("multiple_payments", quality.MULTIPLE_PAYMENTS_SQL, {}),
    ("guard_payments", quality.GUARD_PAYMENTS_SQL, {}),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql,params", CASES)
def test_matches_sql(spark, request, folder, name, sql, params):
    root = request.getfixturevalue(folder)
    assert_same(getattr(standard, name)(spark, root), root, sql.format(**params))


def test_every_rule_fires_on_odd_rows(spark, odd):
    counts = {r.rule: r.violations for r in standard.enforce_constraints(spark, odd).collect()}
    assert set(counts) == {
        "bad_consent_values", "invalid_status_values", "end_before_start", "booked_after_start",
        "orphan_appointment_patients", "orphan_appointment_physios", "orphan_payments", "duplicate_keys",
        "required_columns", "negative_money", "multiple_payments",
    }
    assert all(v > 0 for v in counts.values()), counts


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_overlap_counts_rows_not_pairs(spark):
    rows = [
        (1, 1, 5, _ts("2025-01-06T09:00:00+01:00"), _ts("2025-01-06T12:00:00+01:00"), None, "booked", 1.0),
        (2, 1, 5, _ts("2025-01-06T09:30:00+01:00"), _ts("2025-01-06T10:00:00+01:00"), None, "booked", 1.0),
        (3, 1, 5, _ts("2025-01-06T11:00:00+01:00"), _ts("2025-01-06T11:30:00+01:00"), None, "booked", 1.0),
        (4, 1, 5, _ts("2025-01-06T12:00:00+01:00"), _ts("2025-01-06T12:30:00+01:00"), None, "booked", 1.0),
        (4, 1, 5, _ts("2025-01-06T12:00:00+01:00"), _ts("2025-01-06T12:30:00+01:00"), None, "booked", 1.0),
        (5, 1, 5, _ts("2025-01-06T12:10:00+01:00"), None, None, "booked", 1.0),
    ]
    appts = spark.createDataFrame(rows, schemas.APPOINTMENTS)
    got = sorted(r.appointment_id for r in quality.overlapping_appointments(appts).collect())
    assert got == [2, 3, 5]


def test_overlaps_of_a_shared_room(spark, sf01):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from carelane.operators.selection import with_dates
    from carelane.sources.tables import Tables

    # made up for the test: all visits take place with one provider
    appts = Tables(spark, sf01).appointments.withColumn("physio_id", F.lit(1).cast("long"))
    earlier = Window.partitionBy("appt_date").orderBy("appt_start", "appointment_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = with_dates(appts.select("appointment_id", "physio_id", "appt_start", "appt_end")).distinct()
    want = rows.withColumn("busy_until", F.max("appt_end").over(earlier)).where("appt_start < busy_until")
    got = sorted(quality.overlapping_appointments(appts).collect())
    assert got == sorted(want.select("appointment_id", "physio_id", "appt_start").collect()) and len(got) > 0


def test_validation_findings_split_fail_and_warn(spark, odd):
    from carelane.sources.tables import Tables

    t = Tables(spark, odd)
    f = quality.validation_findings(t.patients, t.physios, t.appointments, t.payments, standard.AS_OF)
    rows = {r.check: (r.severity, r.violations) for r in f.collect()}
    assert rows["invalid_status_values"][0] == "fail"
    assert rows["overlapping_appointments"][0] == "warn"
    assert all(v > 0 for _, v in rows.values())
    assert quality.is_blocking(f)
