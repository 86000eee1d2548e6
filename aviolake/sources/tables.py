"""Readers for the engine's input tables, always with an explicit schema.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Column pruning
and filter pushdown reach the Parquet scan because every reader is a plain
``spark.read`` with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import schemas

ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_state_vectors(spark: SparkSession, folder: str, with_row_identity: bool = False) -> DataFrame:
    """The decoded archive of landed polls, one row per stored state vector.

    With ``with_row_identity`` every row also carries the Parquet file it was
    read from and its index there. Stored copies of a row are otherwise
    identical, so this identity is what tells them apart, without a window
    or a sort over a group of copies.
    """
    df = spark.read.schema(schemas.STATE_VECTORS).parquet(table_path(folder, "state_vectors"))
    if with_row_identity:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def read_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw poll files as landed: id, name, landing time and the body text."""
    return spark.read.schema(schemas.POLL_FILES).parquet(table_path(folder, "poll_files"))


def read_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table of five-minute window metrics per country."""
    return spark.read.schema(schemas.WINDOW_METRICS).parquet(table_path(folder, "window_metrics"))


def read_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Text typed into the dashboard's country search box."""
    return spark.read.schema(schemas.SEARCH_TERMS).parquet(table_path(folder, "search_terms"))
