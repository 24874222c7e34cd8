"""Read collections of Parquet tables by name, using their declared schemas."""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Iterator, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimworks import schema
from claimworks.functions.parsing import literal_sql
from claimworks.schema import Table
from claimworks.session import shuffle_partitions
from claimworks.sources import storage
from claimworks.sources.storage import exists, join_path
from claimworks.sources.views import switch_views

# Input type for operators that use the whole star schema. A plain dict of DataFrames works.
Tables = Mapping[str, DataFrame]

# Stored claims are sorted by these columns, so filters on them can skip Parquet row groups.
CLAIM_FILTERS = ("payer_key", "provider_key", "claim_status")

_BATCH_BYTES_PER_PARTITION = 128 << 20

LOAD_SUMMARY = "load_summary"

_LOADS = "loads"
_LAYOUT = "layout.json"
_PUBLISHED = "_PUBLISHED"
_WITHDRAWN = "_WITHDRAWN"
_CURRENT_LOAD = "current_load"
_PARTITION_COLUMNS = {
    "claims": ["service_month"],
    "acknowledgments": ["transaction_type"],
}

# Spark's IF NOT EXISTS is not thread-safe.
_CATALOG_LOCK = threading.Lock()


class TableFolder(Mapping[str, DataFrame]):
    """A folder that stores each table as `<name>.parquet`, either a single file or a directory.

    Schemas are declared, never inferred, so opening a table triggers no Spark job. A declared
    column missing from the files reads as null. A table's files are listed on first access, so
    all queries on one instance see the same snapshot; reopen the folder to see newer data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(schema.TABLES[name].ddl)
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in schema.TABLES and exists(self.spark, self.path(name))

    def __iter__(self) -> Iterator[str]:
        return (name for name in schema.TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files that are added later.

        Micro-batches are capped by `files_per_batch`, or by size if it is unset, so that a long
        backfill checkpoints its progress incrementally.
        """
        if name not in self:
            raise FileNotFoundError(self.path(name))
        reader = self.spark.readStream.schema(schema.TABLES[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            batch_bytes = shuffle_partitions(self.spark) * _BATCH_BYTES_PER_PARTITION
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # By default, Spark skips files more than a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(self._stream_path(name)).selectExpr(
            *schema.TABLES[name].columns
        )

    def _stream_path(self, name: str) -> str:
        """Return the path as a glob, since a file stream cannot take a single file's path."""
        parent, _, basename = self.path(name).rpartition("/")
        return f"{parent}/{{{basename}}}"


class Warehouse(TableFolder):
    """A single warehouse load, by default the latest that is published and not withdrawn.

    Each load has its own folder under `loads`, with tables at `dim/<name>` and `fact/<name>`.
    A marker file publishes all tables atomically, after which they are immutable. Assumes a
    single writer. This class never deletes data: `superseded` lists the folders that a retention
    policy may remove.

    Fact tables share the same bucketing on `claim_key`. Claims are partitioned by service month,
    and acknowledgments by transaction type. Spark reads bucketing metadata only from its catalog,
    so the layout is stored with the load and registered in each session that opens it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load: str | None = None
    ) -> None:
        self._root = storage.qualify_path(spark, folder)
        self._loads = join_path(self._root, _LOADS)
        self._load = load or next(_iter_published_loads(spark, self._loads), None)
        if self._load is None:
            raise FileNotFoundError(f"no load has been published in {self._loads}")
        super().__init__(spark, join_path(self._loads, self._load))

    @classmethod
    def begin_load(cls, spark: SparkSession, folder: str, buckets: int) -> Warehouse:
        """Create an empty load that is not visible to readers until it is published."""
        existing_loads = storage.list_names(spark, join_path(folder, _LOADS))
        load_number = (
            max(
                (int(name[:8]) for name in existing_loads if name[:8].isdigit()),
                default=0,
            )
            + 1
        )
        load = cls(spark, folder, f"{load_number:08}-{uuid.uuid4().hex[:8]}")
        storage.write_text(
            spark, join_path(load.folder, _LAYOUT), json.dumps({"buckets": buckets})
        )
        return load

    @cached_property
    def buckets(self) -> int:
        return json.loads(
            storage.read_text(self.spark, join_path(self.folder, _LAYOUT))
        )["buckets"]

    def path(self, name: str) -> str:
        return join_path(self.folder, schema.TABLES[name].namespace, name)

    def __getitem__(self, name: str) -> DataFrame:
        table = schema.TABLES[name]
        if name not in self._opened and table in schema.FACT_TABLES:
            self._opened[name] = self._laid_out(table).selectExpr(*table.columns)
        return super().__getitem__(name)

    def claims_served(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return claims with a service date in the inclusive range. `None` means unbounded.

        Partitions for months outside the range are pruned.
        """
        claims = self._laid_out(schema.CLAIMS)
        for bound, comparison in ((start_date, ">="), (end_date, "<=")):
            if bound is not None:
                claims = claims.filter(f"service_month {comparison} {bound:%Y%m}")
                claims = claims.filter(f"service_date_key {comparison} {bound:%Y%m%d}")
        return claims.drop("service_month")

    def quarantine(self) -> DataFrame:
        """Return this load's quarantined rows: `table_name`, `row_key`, `reasons`, `row_json`."""
        return self.spark.read.parquet(join_path(self.folder, storage.QUARANTINE))

    def summary(self) -> DataFrame:
        """Return this load's input, duplicate, quarantined and stored row counts per table."""
        return self.spark.read.parquet(join_path(self.folder, LOAD_SUMMARY))

    def previous(self) -> Warehouse | None:
        """Return the previous published load that has not been withdrawn, if any."""
        previous_load = next(
            _iter_published_loads(self.spark, self._loads, before=self._load), None
        )
        return (
            None
            if previous_load is None
            else Warehouse(self.spark, self._root, previous_load)
        )

    def write(self, table: Table, df: DataFrame) -> None:
        """Write a table to an unpublished load. Repartition fact tables by bucket beforehand."""
        if table not in schema.FACT_TABLES:
            df.write.parquet(self.path(table.name))
            return
        if table is schema.CLAIMS:
            df = df.selectExpr("*", "int(service_date_key div 100) AS service_month")
        df.write.bucketBy(self.buckets, "claim_key").sortBy(
            *_sort_columns(table)
        ).saveAsTable(
            f"{self._own_database}.{table.name}",
            format="parquet",
            partitionBy=_PARTITION_COLUMNS.get(table.name),
            path=self.path(table.name),
        )

    def publish(self) -> None:
        """Make this load the one that readers open."""
        storage.touch(self.spark, join_path(self.folder, _PUBLISHED))

    def withdraw(self, catalog_prefix: str = "") -> Warehouse:
        """Atomically roll back this load and return the load that is now current.

        Its files are retained so that running queries can finish. The call is idempotent, and a
        retry completes an interrupted withdrawal. The only published load cannot be withdrawn.
        """
        if not exists(self.spark, join_path(self.folder, _PUBLISHED)):
            raise FileNotFoundError(
                f"no load {self._load} has been published in {self._loads}"
            )
        if all(
            name == self._load
            for name in _iter_published_loads(self.spark, self._loads)
        ):
            raise ValueError(
                f"{self._load} is the only published load in {self._loads}"
            )
        storage.touch(self.spark, join_path(self.folder, _WITHDRAWN))
        current_load = Warehouse(self.spark, self._root)
        current_load.register(catalog_prefix)
        return current_load

    def register(self, catalog_prefix: str = "") -> None:
        """Atomically point the catalog's `dim` and `fact` views at this load for SQL access."""
        views = {}
        switch_view = f"`{catalog_prefix}{schema.CLAIMS.namespace}`.{_CURRENT_LOAD}"
        with _CATALOG_LOCK:
            for table in (schema.CALENDAR, *schema.WAREHOUSE_TABLES):
                database = catalog_prefix + table.namespace
                storage.create_database(
                    self.spark, database, join_path(self._root, database)
                )
                self._declare(table)
                views[f"`{database}`.{table.name}"] = table.name
            switch_views(self.spark, switch_view, views, self._own_database)

    def superseded(self) -> list[str]:
        """List the folders of earlier loads, complete or not, which new readers no longer need."""
        names = sorted(storage.list_names(self.spark, self._loads))
        return [join_path(self._loads, name) for name in names if name < self._load]

    def _stream_path(self, name: str) -> str:
        """Return the plain path, since Spark would not discover partition columns under a glob."""
        return self.path(name)

    @cached_property
    def _own_database(self) -> str:
        """The database dedicated to this load, so that later loads cannot repoint its tables."""
        name = f"warehouse_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        storage.create_database(self.spark, name, self.folder)
        return name

    def _laid_out(self, table: Table) -> DataFrame:
        with _CATALOG_LOCK:
            self._declare(table)
        return self.spark.table(f"{self._own_database}.{table.name}")

    def _declare(self, table: Table) -> None:
        name = f"{self._own_database}.{table.name}"
        columns_ddl = table.ddl
        layout_clauses = []
        if table is schema.CLAIMS:
            columns_ddl += ", service_month int"
        if partition_columns := _PARTITION_COLUMNS.get(table.name):
            layout_clauses.append(f"PARTITIONED BY ({', '.join(partition_columns)})")
        if table in schema.FACT_TABLES:
            layout_clauses.append(
                f"CLUSTERED BY (claim_key) SORTED BY ({', '.join(_sort_columns(table))})"
            )
            layout_clauses.append(f"INTO {self.buckets} BUCKETS")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {' '.join(layout_clauses)} "
            f"LOCATION {literal_sql(self.path(table.name))}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)


def list_published_loads(spark: SparkSession, folder: str) -> dict[str, Warehouse]:
    """Return the published loads that have not been withdrawn, keyed by name, newest first."""
    names = _iter_published_loads(spark, join_path(folder, _LOADS))
    return {name: Warehouse(spark, folder, name) for name in names}


def _iter_published_loads(
    spark: SparkSession, loads_path: str, before: str | None = None
) -> Iterator[str]:
    for name in sorted(storage.list_names(spark, loads_path), reverse=True):
        if before is None or name < before:
            entries = storage.list_names(spark, join_path(loads_path, name))
            if _PUBLISHED in entries and _WITHDRAWN not in entries:
                yield name


def _sort_columns(table: Table) -> tuple[str, ...]:
    return (*CLAIM_FILTERS, "claim_key") if table is schema.CLAIMS else ("claim_key",)


class DeduplicatedTables(dict[str, DataFrame]):
    """Tables keyed by name, where the fact tables are known to be deduplicated."""


def open_tables(spark: SparkSession, folder: str) -> TableFolder:
    """Open the tables in `folder`, whether it is a loaded warehouse or a plain folder of tables."""
    is_warehouse = exists(spark, join_path(folder, _LOADS))
    return Warehouse(spark, folder) if is_warehouse else TableFolder(spark, folder)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `folder`, in the requested order."""
    tables = open_tables(spark, folder)
    return [tables[name] for name in names]
