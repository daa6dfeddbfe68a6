"""The clinic's stored tables: a folder of Parquet tables partitioned by visit day.

Layout under ``root``::

    appointments/appt_date=YYYY-MM-DD/   base appointments + appt_date
    payments/appt_date=YYYY-MM-DD/       payments, partitioned by their appointment's day
    patients/ physios/                   dimensions
    day_findings/                        rule violations counted per visit day
    etl_runs/                            append-only run log
    scores/day=YYYY-MM-DD/               model scores
    priorities/day=YYYY-MM-DD/           callback lists
    messages/day=YYYY-MM-DD/             reminder messages
    quarantine/                          rejected drop rows
    reports/                             JSON reports

These five tables can be replaced all at once. A job writes a complete new set under
``versions/<number>/`` and then creates the empty file ``_versions/<number>``; from then on
the set with the greatest such number is the current one. Creating a file either happens or
does not, so readers find the complete old set or the complete new one, and frames that
were read before keep their files.

Payments carry their appointment's day as partition, because a refresh replaces one
visit day together with that day's payments: both tables then change in exactly one
partition. File-system calls (rename, delete, small text files) go through the Hadoop
``FileSystem`` of the session, so the same code works on HDFS, object stores and local
disks. Deletion is only used on folders the calling job created itself.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelane import schemas

STORED_PAYMENTS_WITH_DAY = T.StructType(schemas.STORED_PAYMENTS.fields + [T.StructField("appt_date", T.DateType())])


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path of ``path`` for the session's configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder the caller has just written to its final name."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder created earlier by the same job run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists, so of two jobs that want it only one succeeds."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a header line, a marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


#: Tables that are replaced together: the base tables and what is derived from them.
VERSIONED = (*schemas.BASE_TABLES, "day_findings")


@dataclass(frozen=True)
class ClinicStore:
    """Paths and typed readers of one store of tables."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Where a table (or another folder of the store) is now."""
        version = self.version() if name in VERSIONED else 0
        return self._version_path(version, name) if version else f"{self.root.rstrip('/')}/{name}"

    def _version_path(self, version: int, name: str) -> str:
        return self.path(f"versions/{version:08d}/{name}")

    def version(self) -> int:
        """The number of the current set of tables; 0 for the one the store began with."""
        return max((int(name) for name in list_files(self.spark, self.path("_versions")) if name.isdigit()), default=0)

    def new_version(self, tables: dict[str, DataFrame]) -> int:
        """Write a complete set of tables beside the current one; ``switch_to`` puts it in its place."""
        version = self.version() + 1
        for name, table in tables.items():
            writer = table.hint("rebalance", F.col("appt_date")).write.partitionBy("appt_date") if "appt_date" in table.columns else table.write
            writer.mode("overwrite").parquet(self._version_path(version, name))
        return version

    def switch_to(self, version: int) -> None:
        """Make a completely written set the current one, for all its tables at once."""
        create_marker(self.spark, self.path(f"_versions/{version:08d}"))

    def scratch(self, name: str) -> str:
        return self.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def appointments(self) -> DataFrame:
        return self.spark.read.schema(schemas.STORED_APPOINTMENTS).parquet(self.path("appointments"))

    def payments(self) -> DataFrame:
        return self.spark.read.schema(STORED_PAYMENTS_WITH_DAY).parquet(self.path("payments"))

    def patients(self) -> DataFrame:
        return self.spark.read.schema(schemas.PATIENTS).parquet(self.path("patients"))

    def physios(self) -> DataFrame:
        return self.spark.read.schema(schemas.PHYSIOS).parquet(self.path("physios"))

    def etl_runs(self) -> DataFrame:
        return self.spark.read.schema(schemas.ETL_RUNS).parquet(self.path("etl_runs"))

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def base_tables(self) -> dict[str, DataFrame]:
        return {
            "patients": self.patients(),
            "physios": self.physios(),
            "appointments": self.appointments(),
            "payments": self.payments(),
        }
