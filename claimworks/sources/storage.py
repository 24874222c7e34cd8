"""Shared storage helpers for paths, marker files and intermediate results.

Reused data is materialized under `spark.checkpoint.dir` rather than on executors, so losing an
executor only requires retrying the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimworks.functions.parsing import literal_sql
from claimworks.session import is_single_process

# Name of the table where a job writes rejected input records.
QUARANTINE = "quarantine"


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path. The catalog and readers resolve relative paths differently."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_file_system(spark, path)
    file_system.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    file_system, hadoop_path = _get_file_system(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_file_system(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database in the catalog if it does not exist."""
    location = literal_sql(qualify_path(spark, folder))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claimworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`."""
    return join_path(_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder, yield its path, and delete it on exit."""
    path = scratch_folder(spark, label)
    file_system, hadoop_path = _get_file_system(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `rows` to the Parquet table `name` in `folder` in overwrite mode and read it back."""
    path = join_path(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame with schema `ddl`, as a placeholder for a table not yet written."""
    return (
        spark.range(0).selectExpr(f"CAST(NULL AS STRUCT<{ddl}>) AS row").select("row.*")
    )
