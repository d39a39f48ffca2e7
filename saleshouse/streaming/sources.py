"""Streaming readers of the event folders and of the warehouse's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleshouse.schemas import REQUEST_SCHEMA, UPDATE_SCHEMA

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 max_files_per_trigger: int | None) -> DataFrame:
    """The Parquet files whose names match ``pattern``, and those in subfolders with such names."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces even a plain name is a pattern, which may stand for a file as well as for a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def request_stream(spark: SparkSession, folder: str, pattern: str = "order_requests*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Order requests arriving as Parquet files, or as tables of several files, in ``folder``, in file order."""
    return _file_stream(spark, folder, pattern, REQUEST_SCHEMA, max_files_per_trigger)


def update_stream(spark: SparkSession, folder: str, pattern: str = "status_updates*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Status changes arriving as Parquet files, or as tables of several files, in ``folder``, in file order."""
    return _file_stream(spark, folder, pattern, UPDATE_SCHEMA, max_files_per_trigger)


def change_stream(spark: SparkSession, change_log: str) -> DataFrame:
    """The warehouse's change log: one row per micro-batch that wrote base tables."""
    return spark.readStream.schema(CHANGE_SCHEMA).parquet(change_log)
