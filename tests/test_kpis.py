"""KPI operators against DuckDB and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from carelane.operators import kpis
from carelane.plans import standard
from carelane import schemas

TODAY = standard.TODAY.isoformat()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_kpis_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(standard.daily_kpis(spark, root), root, kpis.DAILY_KPIS_SQL.format(day=TODAY))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_kpis_range_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = standard.daily_kpis_range(spark, root)
    sql = kpis.DAILY_KPIS_RANGE_SQL.format(first=kpis.FIRST_DAY_SQL, last=kpis.LAST_DAY_SQL)
    assert_same(df, root, sql)


@pytest.mark.parametrize(
    "name,sql,params",
    [
        ("provider_utilization", kpis.PROVIDER_UTILIZATION_SQL, {"day": TODAY}),
        ("provider_hours_by_day", kpis.PROVIDER_HOURS_BY_DAY_SQL, {}),
        ("status_trend", kpis.STATUS_TREND_SQL, {"as_of": TODAY}),
        ("day_summary", kpis.DAY_SUMMARY_SQL, {"day": TODAY}),
        ("contact_gap_counts", kpis.CONTACT_GAP_COUNTS_SQL, {"day": standard.TOMORROW.isoformat()}),
        ("last_refresh", kpis.LAST_REFRESH_SQL, {}),
        ("payments_with_appointment", kpis.PAYMENTS_WITH_APPOINTMENT_SQL, {}),
    ],
)
def test_kpi_queries_match_sql(spark, odd, name, sql, params):
    assert_same(getattr(standard, name)(spark, odd), odd, sql.format(**params))


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_empty_day_gives_zero_row_and_null_summary(spark):
    appts = spark.createDataFrame([], schemas.APPOINTMENTS)
    pays = spark.createDataFrame([], schemas.PAYMENTS)
    day = dt.date(2025, 1, 6)
    row = kpis.daily_kpis(appts, pays, day).first()
    assert (row.bookings, row.cancellations, row.show_rate, row.revenue_estimate, row.revenue_paid) == (0, 0, 0.0, 0.0, 0.0)
    s = kpis.day_summary(appts, pays, day).first()
    assert (s.bookings, s.completed, s.canceled, s.no_show, s.est_rev, s.paid_rev) == (0, None, None, None, None, 0.0)


def test_only_cancellations_and_two_instalments(spark):
    appts = spark.createDataFrame(
        [
            (1, 1, 1, _ts("2025-01-06T09:00:00+01:00"), _ts("2025-01-06T09:30:00+01:00"), None, "canceled", 60.0),
            (1, 1, 1, _ts("2025-01-06T09:00:00+01:00"), _ts("2025-01-06T09:30:00+01:00"), None, "canceled", 60.0),
            (2, 1, 1, _ts("2025-01-06T00:30:00+01:00"), None, None, "Completed", 45.0),
        ],
        schemas.APPOINTMENTS,
    )
    pays = spark.createDataFrame(
        [(10, 1, 20.0, None, "card"), (11, 1, 5.0, None, "cash"), (12, 99, 7.0, None, None)], schemas.PAYMENTS
    )
    row = kpis.daily_kpis(appts, pays, dt.date(2025, 1, 6)).first()
    assert row.bookings == 2 and row.cancellations == 1
    assert row.show_rate == 0.0
    assert row.revenue_estimate == 105.0
    assert row.revenue_paid == 25.0


def test_kpi_tiles_format_without_separators(spark):
    rows = spark.createDataFrame(
        [(dt.date(2025, 9, 4), 30, 5, 0.92, 2070.0, 12345.5)],
        "day date, bookings bigint, cancellations bigint, show_rate double, revenue_estimate double, revenue_paid double",
    )
    r = kpis.kpi_tiles(rows).first()
    assert (r.show_rate, r.revenue_estimate, r.revenue_paid) == ("92.0%", "€2070.00", "€12345.50")


def test_provider_hours_by_id_split_shared_names(spark, odd):
    from carelane.sources.tables import Tables

    t = Tables(spark, odd)
    by_name = {r.full_name: r.hours_scheduled for r in kpis.provider_utilization(t.appointments, t.physios, standard.TODAY).collect()}
    by_id = kpis.provider_utilization(t.appointments, t.physios, standard.TODAY, by_id=True).collect()
    totals = {}
    for r in by_id:
        if r.hours_scheduled is not None:
            totals[r.full_name] = totals.get(r.full_name, 0.0) + r.hours_scheduled
    assert totals == pytest.approx({k: v for k, v in by_name.items() if v is not None})
