"""The warehouse store: typed tables under one shared root, named in the session catalog.

Every write goes to a folder of its own that nothing reads yet.  A small list,
``_current/<number>``, then names the folders that make up the table, and the
rename that puts a new list in place is the one step that changes what readers
see.  A job that dies before it leaves the old table, one that dies after it
leaves the new one, and a rerun needs no repair.

* :meth:`Warehouse.replace` stores a new full copy of a table.
* :meth:`Warehouse.replace_partitions` stores new content for some partitions
  and keeps the files of all others.
* :meth:`Warehouse.append` adds rows.
* :meth:`Warehouse.publish` names a lazy DataFrame (a mart) for SQL users.

One job at a time writes to a table.  Folders that no list names any more stay
for readers that still use them; :meth:`Warehouse.remove_superseded` deletes
those that the same object wrote.

The root must be visible to every executor, which is why jobs take it from
the cluster's ``spark.checkpoint.dir`` (see :func:`saleshouse.session.work_root`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleshouse.schemas import TABLE_SCHEMAS
from saleshouse.session import work_root

MART_NAMES = ("top_sellers", "top_products", "top_customers", "worst_reviews")

# Tables stored in partitions: the partition column, its type and the SQL that
# derives it from a row.  Orders and sales are split by purchase month, so a
# change rewrites only the months of the orders it touches; the state of
# status updates by a hash of the order; quarantined rows by their table.
MONTH = ("purchase_month", T.IntegerType(), "year(purchase_time) * 100 + month(purchase_time)")
PARTS_MONTH = (MONTH[0], MONTH[1], "year(month) * 100 + month(month)")
PARTITIONED = {
    "orders": MONTH,
    "sales": MONTH,
    "seller_parts": PARTS_MONTH,
    "customer_parts": PARTS_MONTH,
    "price_summaries": PARTS_MONTH,
    "months_read": ("read_by", T.StringType(), "reader"),
    "order_update_state": ("order_bucket", T.IntegerType(), "CAST(pmod(xxhash64(order_id), 64) AS INT)"),
    "rejected_rows": ("source_table", T.StringType(), "table_name"),
    "malformed_lines": ("source_table", T.StringType(), "table_name"),
}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Ids are random digits, which this codec packs into half the space that the default one takes.
CODEC = "zstd"

# So many appended folders of like size are merged into one of the next size.
MERGED_AT_ONCE = 8


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work root and read it back.

    Used when a result is read by several branches of one plan: every branch
    then scans Parquet with column pruning instead of recomputing the joins and
    shuffles behind ``df``, and the lineage is cut, so a lost executor never
    recomputes it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/_materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def in_partitions(column: str, parts: list) -> Column:
    """Whether a partition column has one of the values ``parts``, NULL included."""
    return F.col(column).isin([p for p in parts if p is not None]) | (F.col(column).isNull() & F.lit(None in parts))


class Warehouse:
    """Stored tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "saleshouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: dict[str, set[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "saleshouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared work root."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{work_root(spark)}/{prefix}-{tag}", database=f"{prefix}_{tag}")

    # Files ----------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        """The path and its file system, whatever store the root is in."""
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def has_file(self, path: str) -> bool:
        target, files = self._hadoop(path)
        return files.exists(target)

    def _listed(self, path: str) -> list[str]:
        target, files = self._hadoop(path)
        return sorted(s.getPath().getName() for s in files.listStatus(target)) if files.exists(target) else []

    def _lists(self, name: str) -> list[str]:
        return [n for n in self._listed(f"{self.path(name)}/_current") if n.isdigit()]

    def folders(self, name: str) -> list[str] | None:
        """The folders that make up ``name`` now, below its own; None if it was never stored."""
        lists = self._lists(name)
        if not lists:
            return None
        target, files = self._hadoop(f"{self.path(name)}/_current/{lists[-1]}")
        stream = files.open(target)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def _switch(self, name: str, folders: list[str]) -> None:
        """Make ``folders`` the table, in one step."""
        lists = self._lists(name)
        number = int(lists[-1]) + 1 if lists else 1
        waiting, files = self._hadoop(f"{self.path(name)}/_current/_{uuid.uuid4().hex}")
        stream = files.create(waiting)
        try:
            stream.write("\n".join(folders).encode())
        finally:
            stream.close()
        final, _ = self._hadoop(f"{self.path(name)}/_current/{number:010d}")
        if files.exists(final) or not files.rename(waiting, final):
            raise RuntimeError(f"another job changed {name} at the same time")
        self._register(name)

    def _write(self, name: str, df: DataFrame, merges: int | None = None) -> list[str]:
        """Store rows in a new folder and return it, or one folder for each of its partitions.

        The folder's name says how often appended rows were merged on their way there.
        """
        folder = f"version={'' if merges is None else f'{merges}-'}{uuid.uuid4().hex}"
        rows = df.select(*self.schema(name).fieldNames())
        self._written.setdefault(name, set()).add(folder)
        if name not in PARTITIONED:
            rows.write.parquet(f"{self.path(name)}/{folder}", compression=CODEC)
            return [folder]
        column, _, sql = PARTITIONED[name]
        rows.withColumn(column, F.expr(sql)).write.partitionBy(column).parquet(f"{self.path(name)}/{folder}", compression=CODEC)
        return [f"{folder}/{part}" for part in self._listed(f"{self.path(name)}/{folder}") if "=" in part]

    def _unused(self, name: str, versions: list[str]) -> list[str]:
        """Folders of ``name`` in ``versions`` that are not part of the table, whole ones or single partitions."""
        used, found = set(self.folders(name) or []), []
        for version in versions:
            if version not in {folder.split("/")[0] for folder in used}:
                found.append(version)
            elif name in PARTITIONED:
                parts = [f"{version}/{part}" for part in self._listed(f"{self.path(name)}/{version}") if "=" in part]
                found += [part for part in parts if part not in used]
        return found

    def superseded(self, name: str) -> list[str]:
        """Folders below that of ``name`` that are no longer part of the table, whoever wrote them."""
        return self._unused(name, [folder for folder in self._listed(self.path(name)) if folder.startswith("version=")])

    def remove_superseded(self, name: str) -> None:
        """Delete folders of ``name`` that this object wrote and that are not part of the table any more.

        Only for tables that no unfinished query reads.
        """
        for folder in self._unused(name, sorted(self._written.get(name, ()))):
            target, files = self._hadoop(f"{self.path(name)}/{folder}")
            files.delete(target, True)
            self._written[name].discard(folder)

    # Setup ----------------------------------------------------------------

    def schema(self, name: str) -> T.StructType:
        return TABLE_SCHEMAS[name]

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether ``name`` has been stored."""
        return bool(self._lists(name))

    def ensure(self) -> "Warehouse":
        """Create the namespace, the empty refresh log and the catalog entries of all stored tables; idempotent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        if not self.exists("messages"):
            self._switch("messages", [])
        for name in TABLE_SCHEMAS:
            if self.exists(name):
                self._register(name)
        return self

    def _register(self, name: str) -> None:
        """Point the catalog's view of ``name`` at its present folders."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        folders, fields = self.folders(name), self.schema(name).fields
        if folders:
            columns = ", ".join(f"`{f.name}`" for f in fields)
            source = f"SELECT {columns} FROM parquet.`{self.path(name)}/{{{','.join(folders)}}}`"
        else:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            source = f"SELECT {columns} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {source}")

    # Reads ----------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """The stored table as it is now; later writes don't change what this reads."""
        return self.stored(name).select(*self.schema(name).fieldNames())

    def stored(self, name: str) -> DataFrame:
        """The stored table with its partition column, for partition-pruned reads.

        A table that was never stored is empty.
        """
        return self._read(name, self.folders(name) or [])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        """The rows in some folders of a table, with its partition column."""
        schema = list(self.schema(name).fields)
        if name in PARTITIONED:
            column, kind, _ = PARTITIONED[name]
            schema.append(T.StructField(column, kind))
        if not folders:
            return self.spark.createDataFrame([], T.StructType(schema))
        reader = self.spark.read.schema(T.StructType([*schema, T.StructField("version", T.StringType())]))
        paths = [f"{self.path(name)}/{folder}" for folder in folders]
        return reader.option("basePath", self.path(name)).parquet(*paths).drop("version")

    def tables(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    # Writes ---------------------------------------------------------------

    def replace(self, name: str, df: DataFrame) -> None:
        """Store ``df``, which may read ``name`` itself, as the new full copy of ``name``."""
        self._switch(name, self._write(name, df))

    def replace_partitions(self, name: str, df: DataFrame, parts: list) -> None:
        """Let ``df`` be the complete content of the partitions ``parts`` (None: the NULL one).

        The files of all other partitions stay as they are.
        """
        column = PARTITIONED[name][0]
        replaced = {f"{column}={NULL_PARTITION if p is None else p}" for p in parts}
        kept = [f for f in self.folders(name) or [] if f.split("/")[1] not in replaced]
        self._switch(name, kept + self._write(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows to ``name``.

        Now and then this also merges small folders, so that a table's list grows
        with the logarithm of the number of appends and each row is copied as rarely.
        """
        self._switch(name, self._merged(name, (self.folders(name) or []) + self._write(name, df, merges=0)))

    def _merged(self, name: str, folders: list[str]) -> list[str]:
        """The same rows in fewer folders, where many appended ones of one partition have like size."""
        alike: dict[tuple[int, str], list[str]] = {}
        for folder in folders:
            version, _, part = folder.removeprefix("version=").partition("/")
            merges, dash, _ = version.partition("-")
            if dash:
                alike.setdefault((int(merges), part), []).append(folder)
        full = [merges for (merges, _), group in alike.items() if len(group) >= MERGED_AT_ONCE]
        if not full:
            return folders
        small = [f for (merges, _), group in alike.items() if merges == min(full) and len(group) >= MERGED_AT_ONCE for f in group]
        rows = self._read(name, small).select(*self.schema(name).fieldNames())
        merged = self._write(name, rows.coalesce(1 + len(small) // MERGED_AT_ONCE), merges=min(full) + 1)
        return self._merged(name, [f for f in folders if f not in small] + merged)

    def publish(self, name: str, df: DataFrame) -> None:
        """Name a lazy result (a mart) so SQL users can query it."""
        df.createOrReplaceTempView(name)
