"""Partitioned Parquet tables registered in the session catalog.

Each table supports one writer at a time. Jobs identify the partitions affected by their rows, and
read and rewrite only those.
"""

import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from pricewright.schemas import column_names
from pricewright.session import Scratch
from pricewright.sources.paths import SharedPath


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme.

    Attributes:
        column: The name of the bigint partition column.
        expression: The SQL expression for a row's partition value. Never evaluates to null.
        one_per_write: Whether all rows in a write belong to a single partition.
        stride: The modulus that extracts the bucket from a partition value.
    """

    column: str
    expression: str
    one_per_write: bool = False
    stride: int = 1

    @classmethod
    def by_date(cls, date_expr: str) -> "Partitioning":
        """Partition by date, e.g. ``day=20240731``. Null dates go to ``day=0``."""
        return cls(
            "day",
            f"coalesce(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr}), 0)",
        )

    @classmethod
    def by_days_of_time(cls, timestamp_expr: str, days: int) -> "Partitioning":
        """Partition into intervals of ``days`` UTC days, keyed by their first epoch day."""
        return cls(
            "first_day",
            f"floor(unix_seconds({timestamp_expr}) / {days * 86400}) * {days}",
        )

    @classmethod
    def by_month_of_date(cls, date_expr: str) -> "Partitioning":
        """Partition by month, e.g. ``month=202407``. Null dates go to ``month=0``."""
        return cls(
            "month", f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"
        )

    @classmethod
    def by_month_of_time(cls, timestamp_expr: str) -> "Partitioning":
        utc_date = (
            f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
        )
        return cls.by_month_of_date(utc_date)

    def in_buckets(self, key: str, num_buckets: int) -> "Partitioning":
        """Split each partition into hash buckets on ``key``, e.g. ``month_bucket=2024073``."""
        stride = 10 ** len(str(num_buckets - 1))
        expression = (
            f"({self.expression}) * {stride}L + pmod(xxhash64({key}), {num_buckets})"
        )
        return Partitioning(f"{self.column}_bucket", expression, stride=stride)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. A row's partition value must never change."""

    name: str
    schema: str
    partitioning: Partitioning = Partitioning("part", "0", one_per_write=True)

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def partitions(self) -> str:
        """The SQL aggregate that collects the distinct partition values in ascending order."""
        return f"sort_array(collect_set({self.partitioning.expression}))"


class Store:
    """A catalog schema whose tables are stored under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        """Create the schema if it does not exist. Its default name uses a hash of the root path."""
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self.schema = (
            schema or f"store_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.schema):
            raise ValueError(f"{self.schema!r} is not a schema name.")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION :root",
            {"root": self.root},
        )
        if schema and self._registered_root() != self.root:
            raise ValueError(
                f"The schema {schema} already lies in {self._registered_root()}."
            )
        self._tables: dict[str, Table] = {}

    def path(self, name: str) -> str:
        """Return the path of a file or directory under the store's root."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> "Table":
        """Open a table for writing, creating it if needed and finishing any interrupted rewrite."""
        table = self._open(spec)
        table.publish_pending()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a whole table. Unlike `table`, this does not publish a writer's pending rewrite."""
        return self._open(spec).read()

    def refresh(self) -> None:
        """Discover partitions added by other processes since the tables were opened."""
        for table in list(self._tables.values()):
            self.spark.catalog.recoverPartitions(table.name)

    @cached_property
    def footer_session(self) -> SparkSession:
        """A session with aggregate pushdown, so ``max`` reads Parquet footers instead of rows."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def _open(self, spec: TableSpec) -> "Table":
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self, spec)
        return self._tables[spec.name]

    def _registered_root(self) -> str:
        location = self.spark.catalog.getDatabase(self.schema).locationUri
        return SharedPath(self.spark, unquote(location)).qualified()


class Table:
    """A table in a `Store`.

    Overwriting multiple Parquet partitions is not atomic, so `rewrite` first writes their full new
    contents to a journal directory and marks it as pending. That marker is the commit point:
    readers load those partitions from the journal, and publishing can be retried until it
    succeeds. An interruption at any point therefore leaves either the old table or the new one.

    Publishing only renames directories, so rows are written once. Replaced partitions are
    retained unchanged under ``previous`` in the store.
    """

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        self.name = f"{store.schema}.{spec.name}"
        self._store = store
        self._spark = store.spark
        self._partition = spec.partitioning.column
        self._layout = f"{spec.schema}, {self._partition} bigint"
        self._folder = SharedPath(store.spark, store.path(spec.name))
        self._journal = SharedPath(store.spark, store.path(f"journal/{spec.name}"))
        self._pending = self._journal / "_PENDING"
        self._create()

    def is_empty(self) -> bool:
        return not self._pending.exists() and not self._folder.holds(
            f"{self._partition}=*"
        )

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the declared columns from the given partitions, or all partitions by default."""
        if partitions is None:
            return self._read_where("true")
        values_sql = ", ".join(map(str, partitions)) or "NULL"
        return self._read_where(f"{self._partition} IN ({values_sql})")

    def partitions(self) -> list[int]:
        """Return the published partition values in ascending order."""
        return self._partitions_in(self._folder)

    def split_at(
        self, affected: Sequence[int], lookback: int = 0
    ) -> tuple[list[int], list[int]]:
        """Split the stored partitions of the affected buckets into earlier and later lists.

        In each bucket, the later list starts ``lookback`` partitions before the first affected one.
        """
        stride = self.spec.partitioning.stride
        stored = self.partitions()
        first_by_bucket = {
            partition % stride: partition
            for partition in sorted(affected, reverse=True)
        }
        earlier, later = [], []
        for bucket, first_affected in first_by_bucket.items():
            bucket_partitions = [
                partition for partition in stored if partition % stride == bucket
            ]
            split_idx = max(
                bisect_left(bucket_partitions, first_affected) - lookback, 0
            )
            earlier += bucket_partitions[:split_idx]
            later += bucket_partitions[split_idx:]
        return earlier, later

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return rows.selectExpr(self.spec.partitions).collect()[0][0]

    def stage(self, rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, list[int]]:
        """Materialize ``rows`` in ``scratch`` and return them with their partition values."""
        rows, metrics = scratch.keep_and_measure(rows, partitions=self.spec.partitions)
        return rows, metrics["partitions"]

    def greatest(self, column: str) -> int:
        """Return the maximum value of an integer column, or 0 if there is none."""
        if self._pending.exists():
            rows = self.read()
        else:
            rows = self._store.footer_session.read.schema(self._layout).parquet(
                str(self._folder)
            )
        return rows.selectExpr(f"max({column})").collect()[0][0] or 0

    def append(self, rows: DataFrame) -> None:
        self._arranged(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return its row count. Not atomic: use it for staging."""
        observation = Observation()
        observed_df = self._arranged(rows).observe(
            observation, count("*").alias("rows")
        )
        writer = observed_df.write.partitionBy(self._partition).options(
            partitionOverwriteMode="static"
        )
        writer.parquet(str(self._folder), mode="overwrite")
        self._spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        return observation.get["rows"]

    def rewrite(self, rows: DataFrame) -> None:
        """Atomically overwrite all partitions that ``rows`` belong to."""
        writer = self._arranged(rows).write.options(partitionOverwriteMode="static")
        writer.parquet(
            str(self._journal), mode="overwrite", partitionBy=self._partition
        )
        self._pending.touch()
        self.publish_pending()

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing stored rows with matching keys. Input keys must be unique."""
        if self.is_empty():
            self.append(rows)
            return
        with Scratch(self._spark) as scratch:
            rows, partitions = self.stage(rows.select(*self.spec.columns), scratch)
            if partitions:
                unchanged_df = self.read(partitions).join(
                    rows, list(key_columns), "left_anti"
                )
                self.rewrite(unchanged_df.unionByName(rows))

    def insert_absent(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Append rows whose keys are not yet in the table. Input keys must be unique.

        Pass the ``partitions`` that the rows belong to in order to avoid a full table scan.
        """
        if not self.is_empty():
            rows = rows.join(self.read(partitions), list(key_columns), "left_anti")
        self.append(rows)

    def publish_pending(self) -> None:
        """Move the partitions of a pending journal into the table."""
        if not self._pending.exists():
            return
        stored = set(self.partitions())
        pending = self._partitions_in(self._journal)
        version = f"previous/{self.spec.name}/{uuid.uuid4().hex}"
        backup_dir = SharedPath(self._spark, self._store.path(version))
        if stored.intersection(pending):
            backup_dir.make_folder()
        for partition in pending:
            name = f"{self._partition}={partition}"
            target = self._folder / name
            if partition in stored:
                target.rename(backup_dir / name)
            (self._journal / name).rename(target)
        self._spark.catalog.recoverPartitions(self.name)
        self._pending.rename(self._journal / "_PUBLISHED")

    def _create(self) -> None:
        existed = self._folder.exists()
        if (
            existed
            and self._folder.holds("*=*")
            and not self._folder.holds(f"{self._partition}=*")
        ):
            raise ValueError(f"{self._folder} is not partitioned by {self._partition}.")
        self._folder.make_folder()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._layout}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self._partition}) "
            "LOCATION :folder",
            {"folder": str(self._folder)},
        )
        if existed:
            self._spark.catalog.recoverPartitions(self.name)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cast to the table schema and cluster by partition so no task writes many partitions."""
        fields = (column.split(" ", 1) for column in self.spec.schema.split(", "))
        typed_df = rows.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields),
            f"CAST({self.spec.partitioning.expression} AS bigint) AS {self._partition}",
        )
        if self.spec.partitioning.one_per_write:
            return typed_df
        # Unlike repartitioning, rebalancing splits a large partition over several tasks.
        return typed_df.hint("rebalance", self._partition)

    def _read_where(self, condition: str) -> DataFrame:
        if not self._pending.exists():
            self._spark.catalog.refreshTable(self.name)
            return self._spark.table(self.name).filter(condition).drop(self._partition)
        # Read by path, since partitions already moved are not yet registered in the catalog.
        stored_df, journal_df = (
            self._spark.read.schema(self._layout).parquet(str(folder))
            for folder in (self._folder, self._journal)
        )
        is_replaced = col(self._partition).isin(self._partitions_in(self._journal))
        return (
            stored_df.filter(~is_replaced)
            .unionByName(journal_df)
            .filter(condition)
            .drop(self._partition)
        )

    def _partitions_in(self, folder: SharedPath) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in folder.names(f"{self._partition}=*")
        )
