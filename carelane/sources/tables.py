"""Scans of the clinic's tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelane import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema."""
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (a file or a folder) and conform it to its schema.

    ``etl_runs`` keeps its log id as text, so that ids appended by ``log_run`` (UUIDs)
    and integer ids of older rows share one column.
    """
    schema = schema or schemas.TABLES.get(name)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV, binding columns by header name, and cast each to its declared type.

    Every column is read as text first: a schema given to the CSV reader binds by
    position, which silently mixes columns up when a file orders them differently.
    Values that do not cast become NULL.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    lowered = raw.toDF(*[c.strip().lower() for c in raw.columns])
    present = set(lowered.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            from carelane.functions.timecols import parse_local_instant

            cols.append(parse_local_instant(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.expr(f"try_cast(`{field.name}` as {field.dataType.simpleString()})").alias(field.name))
    return lowered.select(cols)


@dataclass(frozen=True)
class Tables:
    """Lazy access to the clinic's tables stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def read_score_file(spark: SparkSession, paths: list[str], day=None) -> DataFrame:
    """Model scores from the first existing headed CSV of ``paths`` (e.g. a combined file, then a daily one).

    Header names are matched case-insensitively. When the file has no ``risk_score``
    column the score comes from ``risk_bucket`` (low 0.2, medium 0.5, high 0.8, else 0.5).
    With ``day`` only that day's rows are kept. No existing file gives an empty frame.
    """
    from carelane.functions.rules import bucket_score
    from carelane.sources.store import path_exists

    out_schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("appointment_id", T.LongType()),
            T.StructField("risk_score", T.DoubleType()),
            T.StructField("risk_bucket", T.StringType()),
        ]
    )
    for path in paths:
        if not path_exists(spark, path):
            continue
        raw = spark.read.option("header", True).csv(path)
        raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
        score = (
            F.expr("try_cast(risk_score as double)")
            if "risk_score" in raw.columns
            else bucket_score(F.col("risk_bucket") if "risk_bucket" in raw.columns else F.lit(None))
        )
        bucket = F.col("risk_bucket") if "risk_bucket" in raw.columns else F.lit(None).cast("string")
        out = raw.select(
            F.expr("try_cast(day as date)").alias("day"),
            F.expr("try_cast(appointment_id as bigint)").alias("appointment_id"),
            F.nanvl(score, F.lit(None).cast("double")).alias("risk_score"),
            bucket.alias("risk_bucket"),
        )
        return out.where(F.col("day") == F.lit(day)) if day is not None else out
    return empty_frame(spark, out_schema)
