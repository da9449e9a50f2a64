"""Stored tables with insert-if-absent writes.

Each stored table (prices, signals, zone_stats) is a Parquet folder under a
store root, partitioned by the UTC date of its timestamp so that reads of a
recent window and key checks touch only the dates involved.  A table can
start from read-only seed files (for example an existing price history);
reads see the seed rows plus everything appended.

Writes never change a stored row: a batch is reduced to keys absent from the
table, materialised with a reliable checkpoint, appended, and returned.  A
retried write after a failure re-checks keys, so it stores nothing twice.
One writer per table is assumed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wattspread.schemas import KEYS, STORED_TABLES
from wattspread.session import checkpoint_dir, new_work_dir
from wattspread.sources.tables import table_path

log = logging.getLogger(__name__)

PARTITION = "date"
DATABASE_TABLES = ("prices", "signals", "zone_stats")
# Rows up to which an append deals its dates to every core.  Spark would give so few to one task,
# which then writes the file of each date after the other.
FEW_ROWS = 1_000_000


def _with_partition(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PARTITION, DateType(), True)])


@dataclass
class TableStore:
    """Parquet tables under ``root``; ``seeds`` maps a table to read-only Parquet paths."""

    spark: SparkSession
    root: str
    seeds: Mapping[str, Iterable[str]] = field(default_factory=dict)
    _created: set[str] = field(default_factory=set, init=False, repr=False)
    _views: set[str] = field(default_factory=set, init=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def create_if_absent(self, name: str) -> None:
        """Create the table folder; appending an empty frame leaves existing rows as they are."""
        if name in self._created:
            return
        schema = _with_partition(STORED_TABLES[name])
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy(PARTITION).parquet(self.path(name))
        self._created.add(name)

    def read(self, name: str, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
        """All rows of ``name`` (seed and appended), optionally limited to [since, until)."""
        self.create_if_absent(name)
        schema = STORED_TABLES[name]
        own = self.spark.read.schema(_with_partition(schema)).parquet(self.path(name))
        if since is not None:
            own = own.where(F.col(PARTITION) >= F.to_date(F.lit(since)))
        if until is not None:
            own = own.where(F.col(PARTITION) <= F.to_date(F.lit(until)))
        rows = own.drop(PARTITION)
        for path in self.seeds.get(name, ()):
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(path))
        if since is not None:
            rows = rows.where(F.col("timestamp") >= F.lit(since))
        if until is not None:
            rows = rows.where(F.col("timestamp") < F.lit(until))
        return rows

    def pending(
        self, name: str, rows: DataFrame, since: datetime | None = None, until: datetime | None = None, also: Iterable[str] = ()
    ) -> DataFrame:
        """The rows whose key is not stored yet, materialised with a reliable checkpoint.

        ``rows`` must hold one row per key.  ``since`` / ``until`` bound the
        timestamps of ``rows`` when known, so only those dates are read for
        the key check.  ``also`` names columns of ``rows`` to keep beside the
        table's own.
        """
        self.create_if_absent(name)
        keys = list(KEYS[name])
        columns = [*(f.name for f in STORED_TABLES[name].fields), *also]
        existing = self.read(name, since, until).select(*keys)
        checkpoint_dir(self.spark)
        return rows.select(*columns).join(existing, keys, "left_anti").checkpoint(eager=True)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows (already checked by ``pending``) and return how many were written.

        Each date is brought together first, so that it gets one file; Spark
        splits only dates that are large.
        """
        n = rows.count()
        if n:
            dated = rows.withColumn(PARTITION, F.to_date("timestamp"))
            cores = self.spark.sparkContext.defaultParallelism
            dated = dated.repartition(cores, PARTITION) if n <= FEW_ROWS else dated.hint("rebalance", PARTITION)
            dated.write.mode("append").partitionBy(PARTITION).parquet(self.path(name))
            if name in self._views:
                self.read(name).createOrReplaceTempView(name)
        return n

    def insert_new(
        self, name: str, rows: DataFrame, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Append the rows whose key is not stored yet and return exactly those rows."""
        new = self.pending(name, rows, since, until)
        self.append(name, new)
        return new

    def register(self) -> None:
        """Create the stored tables if absent and expose them to ``spark.sql`` as views
        named prices, signals and zone_stats, which also show what this store appends later."""
        for name in DATABASE_TABLES:
            self.read(name).createOrReplaceTempView(name)
            self._views.add(name)

    def create_database(self, database: str) -> None:
        """Create ``database`` with prices, signals and zone_stats if absent, over this store's files.

        Every session that shares the catalog can query them by name.  Each
        query lists the files anew, so it shows all that was inserted before.
        The files of an insert appear together when all are written; one that
        fails leaves nothing.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name in DATABASE_TABLES:
            if not self.spark.catalog.tableExists(f"`{database}`.{name}"):
                schema = STORED_TABLES[name]
                # A file without rows tells the columns while the table is empty.
                self.spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{self.path(name)}/{PARTITION}=1970-01-01")
                self.spark.sql(f"CREATE VIEW `{database}`.{name} AS SELECT {', '.join(f'`{c}`' for c in schema.fieldNames())} "
                               f"FROM parquet.`{self.path(name)}`")

    def record(self, job: str, rows: DataFrame) -> None:
        """Add the report of one run of ``job`` to its log in the store, with the time."""
        rows.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(self.path(f"reports/{job}"))

    def reports(self, job: str, columns: str) -> DataFrame:
        """Everything that ``record`` added for ``job``: its ``columns`` (name and type each) and ``reported_at``."""
        schema = StructType.fromDDL(f"{columns}, reported_at timestamp")
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(f"reports/{job}"))
        return self.spark.read.schema(schema).parquet(self.path(f"reports/{job}"))

    def appended(self, name: str) -> DataFrame:
        """Rows appended to ``name`` by jobs (seed rows excluded)."""
        self.create_if_absent(name)
        schema = STORED_TABLES[name]
        return self.spark.read.schema(_with_partition(schema)).parquet(self.path(name)).drop(PARTITION)


def inserted_per(rows: DataFrame, column: str) -> dict[str, int]:
    """Rows per value of ``column`` (a small report, e.g. per zone)."""
    return {r[0]: r[1] for r in rows.groupBy(column).count().collect()}


def report(job: str, **counts: object) -> dict[str, object]:
    """Log a job's counts and return them."""
    log.info("%s: %s", job, counts)
    return dict(counts)


def seeded_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A new store under the shared checkpoint folder whose prices start as the folder's."""
    return TableStore(spark, new_work_dir(spark, "store"), {"prices": [table_path(tables_dir, "prices")]})
