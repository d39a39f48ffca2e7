"""Readers of the raw exports.

Exports are read with a fixed all-text schema: nothing is inferred, and every
field keeps its exact text (quotes, sentinels, ISO times) for the loaders to
clean.  Parquet exports keep column pruning and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.schemas import EXPORT_COLUMNS, REQUEST_SCHEMA, UPDATE_SCHEMA, all_text_schema


def export_path(export_dir: str, export: str) -> str:
    return f"{export_dir.rstrip('/')}/{export}.parquet"


def read_export(spark: SparkSession, export_dir: str, export: str) -> DataFrame:
    """One raw export (``shop_*``) stored as Parquet, all fields as text."""
    return spark.read.schema(all_text_schema(export)).parquet(export_path(export_dir, export))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of comma-separated text files, with their number of fields.

    Each file's first line is its header, whatever it says, and is left out.
    Only a line feed ends a line, every comma separates two fields, and quotes,
    backslashes and carriage returns are data, so no line can swallow the next.
    """
    numbered = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("starts_at"),
        F.monotonically_increasing_id().alias("number"),
    )
    headers = numbered.where("starts_at = 0").groupBy("file").agg(F.min("number").alias("header"))
    lines = numbered.join(F.broadcast(headers), "file").where("number <> header")
    commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
    return lines.select("line", (commas + 1).alias("fields"))


def split_lines(lines: DataFrame, export: str) -> DataFrame:
    """Raw fields, all text, of the lines that have the export's number of fields."""
    columns = EXPORT_COLUMNS[export]
    fields = lines.where(F.col("fields") == len(columns)).select(F.split("line", ",", -1).alias("field"))
    return fields.select(*[F.col("field")[i].alias(c) for i, c in enumerate(columns)])


def read_requests(spark: SparkSession, export_dir: str) -> DataFrame:
    """The order-request events as a batch table."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(export_path(export_dir, "order_requests"))


def read_updates(spark: SparkSession, export_dir: str) -> DataFrame:
    """The order status-change events as a batch table."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(export_path(export_dir, "status_updates"))
