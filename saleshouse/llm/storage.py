"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from saleshouse.session import work_root


class Scratch:
    """Tables of one run, each written once under the session's ``spark.checkpoint.dir``.

    A stored table cuts the lineage: after the loss of an executor only the
    steps since the last table run again.  ``drop`` removes a table that this
    object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        rows.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self.written:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
