"""Features, split, ranking metrics and the fitted model."""

from __future__ import annotations

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from oracle import assert_same, rows_of_spark
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from carelane import schemas
from carelane.operators import features, selection
from carelane.plans import model as risk_model
from carelane.plans import standard
from carelane.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    "name,sql,params",
    [
        ("risk_features", features.RISK_FEATURES_SQL, {}),
        ("training_frame", features.TRAINING_FRAME_SQL, {}),
        ("scoring_frame", features.SCORING_FRAME_SQL, {"day": standard.TOMORROW.isoformat()}),
        ("time_split", features.TIME_SPLIT_SQL, {"valid_days": 7}),
        ("split_stats", features.SPLIT_STATS_SQL, {"valid_days": 7}),
    ],
)
def test_features_match_sql(spark, request, folder, name, sql, params):
    root = request.getfixturevalue(folder)
    assert_same(getattr(standard, name)(spark, root), root, sql.format(**params))


def test_history_of_a_patient_with_most_visits(spark, sf01):
    t = Tables(spark, sf01)
    # made up for the test: all visits belong to one patient
    appts = t.appointments.withColumn("patient_id", F.lit(1).cast("long")).dropDuplicates(["appointment_id"])
    got = features.risk_features(appts, t.weather_slots).select("appointment_id", "is_new_patient", "noshow_rate_prior").collect()
    order = appts.orderBy("appt_start", "appointment_id").select("appointment_id", "status").collect()
    want, bad = {}, 0
    for n, row in enumerate(order):
        want[row.appointment_id] = (int(n == 0), bad / n if n else 0.0)
        bad += row.status in ("no_show", "canceled")
    assert len(got) == len(want)
    assert all((r.is_new_patient, r.noshow_rate_prior) == pytest.approx(want[r.appointment_id]) for r in got)


def _eval(spark, scores, labels):
    rows = [(i, int(l), float(s)) for i, (s, l) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(rows, "appointment_id long, label int, score double")


def test_rows_of_a_forest_are_bounded(spark):
    # made-up visits for the test: no two have the same price
    rows = spark.range(6000).select(
        F.col("id").alias("appointment_id"), (F.col("id") % 2).cast("int").alias("label"), F.lit(0.5).alias("weight"),
        (F.col("id") % 40).cast("int").alias("days_since_booking"), F.lit(9).alias("hour"), F.lit(1).alias("weekday"),
        F.lit(0).alias("is_new_patient"), F.lit(0.25).alias("noshow_rate_prior"),
        F.when(F.col("id") > 10, F.col("id") + 0.5).alias("price_estimate"), (F.col("id") % 3 % 2).cast("int").alias("is_rainy"),
    )
    limits = risk_model.range_limits(rows, ["days_since_booking", "hour", "price_estimate", "is_rainy"], ranges=8)
    assert limits["is_rainy"] == [float("-inf"), 1.0, float("inf")] and limits["hour"] == [float("-inf"), 9.0, float("inf")]
    assert len(limits["price_estimate"]) == len(limits["days_since_booking"]) == 9
    limits["noshow_rate_prior"] = limits["hour"]
    *prepare, forest = risk_model.build_pipeline(num_trees=2, limits=limits).getStages()
    found = risk_model.joined_rows(risk_model.Pipeline(stages=prepare).fit(rows).transform(rows))
    n, weight = found.agg(F.count("*"), F.sum("weight")).first()
    assert n <= 8 * 8 * 2 * 2 and weight == pytest.approx(3000)
    assert found.groupBy("label").agg(F.sum("weight")).toPandas().iloc[:, 1].tolist() == pytest.approx([1500, 1500])


def test_a_forest_prepares_joined_rows_only(spark):
    # made-up visits for the test: all but one are alike in their features
    rows = spark.range(100).select(
        F.col("id").alias("appointment_id"), (F.col("id") % 2).cast("int").alias("label"), F.lit(0.5).alias("weight"),
        F.lit(3).alias("days_since_booking"), F.when(F.col("id") == 99, 15).otherwise(9).alias("hour"), F.lit(1).alias("weekday"),
        F.lit(0).alias("is_new_patient"), F.lit(0.25).alias("noshow_rate_prior"), F.lit(45.0).alias("price_estimate"), F.lit(0).alias("is_rainy"),
    )
    stages = risk_model.fit_forest(rows, num_trees=2).stages
    scale = next(stage for stage in stages if type(stage).__name__ == "StandardScalerModel")
    # three joined rows: early visits of either outcome, and the late one
    assert scale.mean[risk_model.S.NUMERIC_FEATURES.index("hour")] == pytest.approx(1 / 3)


def test_planted_signal_is_recovered(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    # made-up outcomes for the test: long lead times no-show, short ones complete
    lead = (F.unix_seconds("appt_start") - F.unix_seconds("booked_at")) / 86400
    planted = t.appointments.withColumn(
        "status", F.when(lead > 14, F.lit("no_show")).otherwise(F.lit("completed"))
    )
    report = risk_model.train_risk_model(
        spark, planted, t.weather_slots, f"{scratch_dir}/model", f"{scratch_dir}/metrics",
        classifier=None,
    ).first()
    assert report.roc_auc > 0.9
    assert sum(report.feature_importances.values()) == pytest.approx(1.0)
    assert set(report.feature_importances) == set(risk_model.S.FEATURES)
    assert report.features == list(risk_model.S.FEATURES) and report.model == "RandomForestClassifier"
    scores = risk_model.score_days(
        spark, planted, t.weather_slots, f"{scratch_dir}/model", f"{scratch_dir}/metrics",
        f"{scratch_dir}/scores", standard.TOMORROW,
    )
    rows = scores.collect()
    assert rows and all(0.0 <= r.risk_score <= 1.0 for r in rows)
    thr = report.high_risk_threshold
    for r in rows:
        want = "high" if r.risk_score >= thr else ("medium" if r.risk_score >= 0.4 else "low")
        assert r.risk_bucket == want
    stored = spark.read.parquet(f"{scratch_dir}/scores")
    assert stored.count() == len(rows)
    with open(_json_file(f"{scratch_dir}/metrics")) as fh:
        assert "feature_importances" in json.loads(fh.readline())


def _json_file(folder):
    import glob
    import os

    return [p for p in glob.glob(os.path.join(folder.replace("file:", ""), "part-*"))][0]


def test_scoring_features_equal_all_history_features(spark, odd):
    t = Tables(spark, odd)
    full = features.scoring_frame(features.risk_features(t.appointments, t.weather_slots), day=standard.TOMORROW)
    cut = features.scoring_features(t.appointments, t.weather_slots, standard.TOMORROW)
    assert rows_of_spark(full) == rows_of_spark(cut) and len(rows_of_spark(cut)) > 0


def _visits(spark, n=40):
    """Made-up visits for the test: five patients, one visit a day, every third one missed."""
    start = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        at = start + dt.timedelta(days=i)
        rows.append((i, i % 5, 1, at, at + dt.timedelta(hours=1), at - dt.timedelta(days=i % 7), "completed" if i % 3 else "no_show", 45.0))
    return spark.createDataFrame(rows, schemas.APPOINTMENTS), spark.createDataFrame([(0, 9, 1)], "weekday int, hour int, is_rainy int")


def test_scoring_moves_only_the_visits_of_its_patients(spark, monkeypatch, capsys):
    """However large the tables are, the history of a day is picked without a shuffle of all visits."""
    visits, weather = _visits(spark)
    day = dt.date(2025, 2, 10)
    want = rows_of_spark(features.scoring_frame(features.risk_features(visits, weather), day=day))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = features.scoring_features(visits, weather, day)
        capsys.readouterr()
        few.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert rows_of_spark(few) == want and len(want) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    monkeypatch.setattr(selection, "FEW_PATIENTS", 0)
    assert rows_of_spark(features.scoring_features(visits, weather, day)) == want


def test_training_leaves_only_the_model_and_its_report(spark, scratch_dir, monkeypatch):
    visits, weather = _visits(spark)
    monkeypatch.setattr(risk_model, "new_run_dir", lambda spark, job: f"{scratch_dir}/{job}")
    report = risk_model.train_risk_model(
        spark, visits, weather, f"{scratch_dir}/model", f"{scratch_dir}/metrics", classifier=RandomForestClassifier(weightCol="weight", numTrees=2)
    )
    assert report.first().n_train == 33
    assert sorted(os.listdir(scratch_dir.replace("file:", ""))) == ["metrics", "model"]


def test_scores_are_kept_as_columns(spark, scratch_dir, monkeypatch):
    """New scores lie in Parquet files, which take a fraction of the space of plain rows."""
    chance = array_to_vector(F.array(F.lit(0.25), F.lit(0.75)))
    model = SimpleNamespace(transform=lambda rows: rows.withColumn("probability", chance))
    monkeypatch.setattr(risk_model.PipelineModel, "load", lambda path: model)
    start = dt.datetime(2025, 1, 6, 9, 0, tzinfo=dt.timezone.utc)
    visits = spark.createDataFrame([(1, 1, 1, start, start, start, "booked", 45.0)], schemas.APPOINTMENTS)
    weather = spark.createDataFrame([], "weekday int, hour int, is_rainy int")
    paths = [f"{scratch_dir}/{name}" for name in ("model", "metrics", "scores")]
    scores = risk_model.score_days(spark, visits, weather, *paths, start.date())
    assert scores.inputFiles()
    assert [tuple(r) for r in scores.collect()] == [(start.date(), 1, 0.75, "high")]
