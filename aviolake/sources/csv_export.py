"""CSV interchange: silver and gold exported with a header, one folder per run date.

A rerun for a date replaces that date's folder only (dynamic partition
overwrite). Nulls are written as empty unquoted fields and empty text as a
quoted empty string, so words such as ``NA`` or ``None`` stay text, and the
read-back, always with an explicit schema, returns exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from aviolake import schemas
from aviolake.functions import epoch_to_timestamp

_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Empty text is written as a quoted "" so that it differs from a null, which
# is written as nothing. On reading, the parser reports an unquoted empty
# field as ``nullValue`` and a quoted one as empty text; a NUL character, which
# never occurs in the data, keeps the two apart.
_WRITE_OPTIONS = {**_OPTIONS, "emptyValue": '""'}
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def with_run_date(frame: DataFrame) -> DataFrame:
    return frame.withColumn("run_date", F.to_date(epoch_to_timestamp("snapshot_time")))


def export_csv(frame: DataFrame, path: str) -> None:
    """Write ``frame`` (which has ``run_date``) as CSV, replacing the run dates it holds.

    The ``rebalance`` hint gives a small date one file and splits a large one, instead of one file per task and date.
    """
    (
        frame.hint("rebalance", "run_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS)
        .partitionBy("run_date")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with ``schema`` plus the ``run_date`` of its folder."""
    full = StructType([*schema.fields, StructField("run_date", DateType())])
    return spark.read.schema(full).options(**_READ_OPTIONS).option("multiLine", "true").csv(path)


def silver_csv_export(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Export silver and return it read back from the files."""
    export_csv(with_run_date(silver.select(*schemas.SILVER_COLUMNS)), path)
    return read_csv(spark, path, schemas.SILVER)


def gold_csv_export(spark: SparkSession, gold: DataFrame, path: str) -> DataFrame:
    """Export gold window aggregates and return them read back from the files."""
    export_csv(with_run_date(gold.select(*schemas.GOLD.fieldNames())), path)
    return read_csv(spark, path, schemas.GOLD)


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported silver, typed by the silver schema plus ``run_date``."""
    return read_csv(spark, path, schemas.SILVER)
