"""Cancellation-risk model: evaluation sets, training, metrics report, prediction and daily scores.

The learner is an MLlib ``Pipeline``: numeric features are assembled and z-scored,
``weekday`` and ``is_new_patient`` are indexed and one-hot encoded (unseen values
become an all-zero vector), and a random forest is fitted with class weights
``n / (2 * n_class)`` that balance the two outcomes. The fitted pipeline is saved
with MLlib's own writer and loaded back for scoring; the metrics report is a
one-row JSON table next to it.

A forest keeps two numbers per training row and tree, a hundred times the row itself.
It tells values apart only by ranges, at most 32 per feature, so numeric features are
put into those ranges first and rows that are then equal become one row with their total
weight. Every row counts, but the forest's table stops growing once most combinations
of ranges have occurred.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelane import settings as S
from carelane.functions.rules import outcome_label, risk_bucket
from carelane.functions.timecols import local_date
from carelane.operators import ranking
from carelane.operators.features import (
    SPLIT_CTE,
    risk_features,
    scoring_features,
    split_stats,
    time_split,
    training_frame,
)
from carelane.operators.priorities import heuristic_risk_all
from carelane.settings import checkpointed, new_run_dir, stored
from carelane.sources.store import path_exists, remove_own

#: Partitions of the training rows, the same on every cluster.
TRAINING_PARTITIONS = 32

#: Ranges into which a forest divides each numeric feature (MLlib's own default).
FEATURE_RANGES = 32

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("pos_rate_valid", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("avg_precision", T.DoubleType()),
        T.StructField("p_at_10", T.DoubleType()),
        T.StructField("p_at_20pct", T.DoubleType()),
        T.StructField("cutoff_date", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("model", T.StringType()),
        T.StructField("high_risk_threshold", T.DoubleType()),
        T.StructField("feature_importances", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def labelled_split(appointments: DataFrame, weather_slots: DataFrame, valid_days: int = 7) -> DataFrame:
    """Feature rows with labels, tagged train/valid by time."""
    days = appointments.where(outcome_label().isNotNull()).select(local_date("appt_start", S.BUSINESS_TZ).alias("day"))
    return time_split(training_frame(risk_features(appointments, weather_slots)), valid_days, days)


def heuristic_eval_set(appointments: DataFrame, weather_slots: DataFrame, valid_days: int = 7) -> DataFrame:
    """Validation rows with their label and, as score, the heuristic risk of the appointment."""
    split = labelled_split(appointments, weather_slots, valid_days).where(F.col("split") == "valid")
    risk = heuristic_risk_all(appointments).select("appointment_id", F.col("risk_score").alias("score"))
    return split.select("appointment_id", "label").join(risk, "appointment_id", "inner")


def range_limits(rows: DataFrame, columns: Sequence[str], ranges: int = FEATURE_RANGES) -> dict[str, list[float]]:
    """Limits that divide each column into at most ``ranges`` ranges with about equally many rows.

    A column with no more values than that gets a range for each value. Limits start and end at infinity.
    """
    values = ranking.running_levels(reduce(DataFrame.unionByName, [
        ranking.levels(rows.select(F.col(c).cast("double").alias("score"), F.lit(0).alias("label"))).withColumn("column", F.lit(c))
        for c in columns
    ]), ["column"])
    sizes = values.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"), F.max("rows_at_or_above").alias("n"))
    part = F.floor(ranges * (F.col("rows_at_or_above") - F.col("rows_at")) / F.col("n")).cast("double")
    part = F.when(F.col("n_values") <= ranges, F.col("score")).otherwise(part)
    starts = values.join(F.broadcast(sizes), "column").groupBy("column", part.alias("part")).agg(F.min("score").alias("start"))
    found = {c: [] for c in columns}
    for row in starts.orderBy("start").collect():
        found[row["column"]].append(row["start"])
    return {c: [float("-inf"), *(low[1:] or low or [0.0]), float("inf")] for c, low in found.items()}


def build_pipeline(
    classifier=None, *, num_trees: int = 200, max_depth: int = 8, seed: int = 42, limits: dict[str, list[float]] | None = None
) -> Pipeline:
    """Preprocessing and classifier; any MLlib probabilistic classifier may replace the forest.

    Missing numeric values (such as an unknown price) are imputed with the training median. With ``limits``
    (of ``range_limits``), a numeric feature is the number of the range that its value lies in.
    """
    imputed = numbers = [f"_{c}_imp" for c in S.NUMERIC_FEATURES]
    stages = [Imputer(inputCols=list(S.NUMERIC_FEATURES), outputCols=imputed, strategy="median")]
    if limits:
        numbers = [f"_{c}_range" for c in S.NUMERIC_FEATURES]
        splits = [limits[c] for c in S.NUMERIC_FEATURES]
        stages.append(Bucketizer(splitsArray=splits, inputCols=imputed, outputCols=numbers, handleInvalid="keep"))
    stages += [
        VectorAssembler(inputCols=numbers, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True),
    ]
    cat_out = []
    for c in S.CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc"))
        cat_out.append(f"_{c}_ohe")
    stages.append(
        OneHotEncoder(
            inputCols=[f"_{c}_idx" for c in S.CATEGORICAL_FEATURES], outputCols=cat_out, dropLast=True,
            handleInvalid="keep",
        )
    )
    stages.append(VectorAssembler(inputCols=["_num_scaled", *cat_out], outputCol="features"))
    if classifier is None:
        # Node ids are cached (and checkpointed every 10 levels) so each level reads the
        # bagged rows once; 1 GB of split statistics per pass keeps the number of passes low.
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt", weightCol="weight",
            labelCol="label", featuresCol="features", maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
        )
    stages.append(classifier)
    return Pipeline(stages=stages)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add ``weight = n / (2 * n_class)``; two class counts reach the driver."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = F.lit(1.0)
    for label, c in counts.items():
        expr = F.when(F.col("label") == label, F.lit(n / (2.0 * c))).otherwise(expr)
    return train.withColumn("weight", expr.cast("double"))


def joined_rows(prepared: DataFrame, columns: Sequence[str] = ("features",)) -> DataFrame:
    """One row for all with equal ``columns``, ``label`` and ``weight``, with their total weight and smallest id."""
    joined = prepared.groupBy(*columns, "label", "weight").agg(
        F.count(F.lit(1)).alias("n"), F.min("appointment_id").alias("first_id")
    )
    return joined.select(*columns, "label", (F.col("weight") * F.col("n")).alias("weight"), "first_id")


def fit_forest(train: DataFrame, num_trees: int = 200) -> PipelineModel:
    """The default forest, fitted on weighted rows of which those with equal features and label are one.

    Rows are joined once their numbers are ranges, so the later stages read few rows. The scale they learn
    from these has no effect on a forest. The forest draws its samples from the joined rows, by partition and
    place. Both are fixed, so any cluster trains the same model.
    """
    stages = build_pipeline(num_trees=num_trees, limits=range_limits(train, S.NUMERIC_FEATURES)).getStages()
    ranges = Pipeline(stages=stages[:2]).fit(train)
    joined = joined_rows(ranges.transform(train), [*stages[1].getOutputCols(), *S.CATEGORICAL_FEATURES])
    joined = checkpointed(joined.repartition(TRAINING_PARTITIONS, "first_id").sortWithinPartitions("first_id"))
    return PipelineModel(stages=[*ranges.stages, *Pipeline(stages=stages[2:]).fit(joined).stages])


def probability_of_positive(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Model output with ``risk_score``, the probability of label 1."""
    return model.transform(frame).withColumn("risk_score", vector_to_array("probability")[1].cast("double"))


def source_importances(model: PipelineModel, sample: DataFrame) -> dict[str, float]:
    """Impurity importance per source feature: the encoded slots of each feature summed."""
    classifier = model.stages[-1]
    imp = classifier.featureImportances.toArray()
    transformed = PipelineModel(model.stages[:-1]).transform(sample.limit(1))
    sizes = [len(S.NUMERIC_FEATURES)]
    for c in S.CATEGORICAL_FEATURES:
        meta = transformed.schema[f"_{c}_ohe"].metadata.get("ml_attr", {})
        sizes.append(int(meta.get("num_attrs", 0)))
    out = {f: 0.0 for f in S.FEATURES}
    pos = 0
    for i, f in enumerate(S.NUMERIC_FEATURES):
        out[f] += float(imp[pos + i]) if pos + i < len(imp) else 0.0
    pos += sizes[0]
    for c, size in zip(S.CATEGORICAL_FEATURES, sizes[1:]):
        out[c] += float(sum(imp[pos : pos + size]))
        pos += size
    return out


def train_risk_model(
    spark: SparkSession,
    appointments: DataFrame,
    weather_slots: DataFrame,
    model_path: str,
    metrics_path: str,
    valid_days: int = 7,
    classifier=None,
    coverage: float = 0.5,
) -> DataFrame:
    """Fit on the training split, evaluate on validation, save the model and the metrics report.

    The labelled rows are stored first, since several passes read them, and removed at the end. There is no
    refit on all data.
    """
    rows = training_frame(risk_features(appointments, weather_slots)).select("appointment_id", "day", "label", *S.FEATURES)
    rows_path = new_run_dir(spark, "training")
    rows.write.parquet(rows_path)
    split = time_split(spark.read.schema(rows.schema).parquet(rows_path), valid_days)
    train = with_class_weights(split.where(F.col("split") == "train"))
    valid = split.where(F.col("split") == "valid")
    model = fit_forest(train) if classifier is None else build_pipeline(classifier).fit(train)
    model.write().overwrite().save(model_path)

    preds = checkpointed(
        probability_of_positive(model, valid).select("appointment_id", "label", F.col("risk_score").alias("score"))
    )
    ev = ranking.evaluation(preds, coverage).first()
    stats = split_stats(split).first()
    importances = source_importances(model, train)
    row = (
        stats["n_train"],
        stats["n_valid"],
        stats["pos_rate_valid"],
        ev["roc_auc"],
        ev["avg_precision"],
        ev["p_at_10"],
        ev["p_at_20pct"],
        stats["cutoff_date"],
        stats["last_day"],
        list(S.FEATURES),
        "RandomForestClassifier" if classifier is None else type(classifier).__name__,
        ev["high_risk_threshold"],
        importances,
    )
    report = spark.createDataFrame([row], METRICS_SCHEMA)
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(metrics_path)
    remove_own(spark, rows_path)
    return spark.read.schema(METRICS_SCHEMA).json(metrics_path)


SCORE_SCHEMA = "day date, appointment_id long, risk_score double, risk_bucket string"


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame | None:
    """The stored metrics report, or None when no training run has written one."""
    if not path_exists(spark, metrics_path):
        return None
    return spark.read.schema(METRICS_SCHEMA).json(metrics_path)


def stored_threshold(spark: SparkSession, metrics_path: str, default: float = S.HIGH_RISK) -> float:
    """The learned high-risk threshold of the stored report, else ``default``."""
    report = read_metrics(spark, metrics_path)
    row = report.select("high_risk_threshold").first() if report is not None else None
    return float(row[0]) if row is not None and row[0] is not None else default


def predict_risk(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Probability of cancellation or no-show for each validation row."""
    valid = split.where(F.col("split") == "valid")
    return probability_of_positive(model, valid).select("appointment_id", "label", "risk_score")


def score_frame(model: PipelineModel, frame: DataFrame, threshold: float) -> DataFrame:
    """``(day, appointment_id, risk_score, risk_bucket)`` with the bucket rule at ``threshold``."""
    scored = probability_of_positive(model, frame)
    return scored.select(
        "day", "appointment_id", "risk_score", risk_bucket("risk_score", high=threshold).alias("risk_bucket")
    )


def write_day_scores(scores: DataFrame, table_path: str) -> None:
    """Replace only the partitions of the days present in ``scores``; an empty frame writes nothing."""
    (
        scores.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def score_days(
    spark: SparkSession,
    appointments: DataFrame,
    weather_slots: DataFrame,
    model_path: str,
    metrics_path: str,
    table_path: str,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """Score the days ``first``..``last`` with the stored model and store them; returns the new rows."""
    last = last or first
    model = PipelineModel.load(model_path)
    threshold = stored_threshold(spark, metrics_path)
    feats = scoring_features(appointments, weather_slots, first, last)
    scores = stored(score_frame(model, feats, threshold), "day-scores")
    if scores.limit(1).count() > 0:
        write_day_scores(scores, table_path)
    return scores


def score_runs(
    spark: SparkSession,
    appointments: DataFrame,
    weather_slots: DataFrame,
    model_path: str,
    metrics_path: str,
    table_path: str,
    runs: DataFrame,
) -> DataFrame:
    """The score table after scoring each ``day`` of ``runs`` with one stored model.

    A run replaces its own day only, so neither the order of the runs nor a rerun matters, and all
    days are scored and stored together.
    """
    days = checkpointed(runs.select("day").where("day is not null").distinct())
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    feats = scoring_features(appointments, weather_slots, first, last).join(days, "day", "left_semi")
    scores = stored(score_frame(PipelineModel.load(model_path), feats, stored_threshold(spark, metrics_path)), "day-scores")
    if scores.isEmpty():
        return scores
    write_day_scores(scores, table_path)
    return spark.read.schema(scores.schema).parquet(table_path).select(scores.columns)


def feature_importances_frame(spark: SparkSession, metrics: DataFrame) -> DataFrame:
    """One row per source feature with its importance, from a metrics report."""
    return metrics.select(F.explode("feature_importances").alias("feature", "importance"))


# --- reference SQL (DuckDB) of the heuristic evaluation set ------------------------------------


HEURISTIC_EVAL_CTE = (
    "WITH "
    + SPLIT_CTE
    + """,
hx AS (SELECT DISTINCT appointment_id, patient_id, status,
              CAST(timezone('Europe/Berlin', appt_start) AS DATE) AS d,
              hour(timezone('Europe/Berlin', appt_start)) AS h,
              isodow(timezone('Europe/Berlin', appt_start)) - 1 AS wd
       FROM appointments),
hr AS (SELECT x.appointment_id,
              least(greatest(
                100 * coalesce((SELECT CAST(count(*) FILTER (WHERE y.status = 'no_show') AS DOUBLE) / nullif(count(*), 0)
                                FROM hx y WHERE y.patient_id = x.patient_id AND y.d < x.d
                                  AND y.d >= x.d - INTERVAL 90 DAY), 0.0)
                + 15 * CAST(NOT EXISTS (SELECT 1 FROM hx y WHERE y.patient_id = x.patient_id AND y.d < x.d) AS INT)
                + 10 * CAST((x.h < 10 OR x.h >= 17) AS INT) + 5 * CAST(x.wd = 0 AS INT), 0), 100) / 100.0 AS score
       FROM hx x),
ev AS (SELECT sp.appointment_id, sp.label, hr.score FROM sp JOIN hr USING (appointment_id) WHERE sp.split = 'valid')"""
)


def imported_score_backtest(
    appointments: DataFrame,
    daily_drops: DataFrame,
    drop_appointments: DataFrame,
    risk_imports: DataFrame,
    tz: str = S.BUSINESS_TZ,
) -> DataFrame:
    """Per visit day: how well the imported scores ranked the outcomes the drops later resolved."""
    from carelane.operators.scores import load_scores
    from carelane.plans.ingest import refreshed_appointments

    appts = refreshed_appointments(appointments, daily_drops, drop_appointments, tz)
    labelled = (
        appts.select("appointment_id", local_date("appt_start", tz).alias("day"), outcome_label().alias("label"))
        .distinct()
        .where(F.col("label").isNotNull())
    )
    imported = load_scores(risk_imports).where(F.col("risk_score").isNotNull())
    pairs = labelled.join(imported.select("day", "appointment_id", F.col("risk_score").alias("score")),
                          ["day", "appointment_id"], "inner")
    return ranking.curve_metrics(pairs, by=["day"]).select("day", "n", "positives", "roc_auc", "avg_precision")


def _backtest_sql() -> str:
    from carelane.sources.drops import _LATEST_CTE

    return (
        "WITH "
        + _LATEST_CTE
        + """,
lab AS (SELECT DISTINCT appointment_id, appt_date AS day,
               CASE WHEN status IN ('no_show', 'canceled') THEN 1 WHEN status = 'completed' THEN 0 END AS label
        FROM ra),
sc AS (SELECT day, appointment_id, s FROM (
         SELECT day, appointment_id, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS s,
                row_number() OVER (PARTITION BY day, appointment_id ORDER BY exported_at DESC,
                  (CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) DESC NULLS LAST,
                  risk_bucket DESC NULLS LAST) AS rn
         FROM risk_imports) WHERE rn = 1 AND s IS NOT NULL),
ev AS (SELECT lab.day, lab.label, sc.s AS score FROM lab JOIN sc USING (day, appointment_id)
       WHERE lab.label IS NOT NULL),
lv AS (SELECT day, score, count(*) AS rows_at, sum(label) AS positives_at FROM ev GROUP BY day, score),
cu AS (SELECT *, sum(rows_at) OVER (PARTITION BY day ORDER BY score DESC) AS rows_at_or_above,
              sum(positives_at) OVER (PARTITION BY day ORDER BY score DESC) AS positives_at_or_above FROM lv),
tot AS (SELECT day, sum(rows_at) AS n, sum(positives_at) AS p, sum(rows_at) - sum(positives_at) AS neg
        FROM lv GROUP BY day)
SELECT day, CAST(n AS BIGINT) AS n, CAST(p AS BIGINT) AS positives,
       CAST(CASE WHEN p > 0 AND neg > 0 THEN
         sum(positives_at * (neg - ((rows_at_or_above - positives_at_or_above) - (rows_at - positives_at))
             - (rows_at - positives_at) + 0.5 * (rows_at - positives_at))) / (p * neg) END AS DOUBLE) AS roc_auc,
       CAST(CASE WHEN p > 0 THEN sum((positives_at / p) * (positives_at_or_above / rows_at_or_above)) END AS DOUBLE)
         AS avg_precision
FROM cu JOIN tot USING (day)
GROUP BY day, n, p, neg"""
    )


IMPORTED_SCORE_BACKTEST_SQL = _backtest_sql()
