"""The Parquet sales store: loading, writing and ad-hoc SQL over it."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import STORE_SCHEMAS, StoreTables

_VERSION = "_version-"
_PUBLISHED = "_PUBLISHED"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of all versions in ``folder``, published or not, oldest first."""
    files, path = _file_system(spark, folder)
    if not files.exists(path(folder)):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    return sorted(name for name in names if name.startswith(_VERSION))


def current_folder(spark: SparkSession, folder: str) -> str:
    """Where the tables of a store are: in its last published version, or in ``folder`` itself if it has none."""
    folder = folder.rstrip("/")
    files, path = _file_system(spark, folder)
    for name in reversed(_versions(spark, folder)):
        if files.exists(path(f"{folder}/{name}/{_PUBLISHED}")):
            return f"{folder}/{name}"
    return folder


def new_version(spark: SparkSession, folder: str) -> str:
    """A folder for the store's next version, which readers skip until it is published. One writer at a time."""
    last = max((int(name.split("-")[1]) for name in _versions(spark, folder)), default=0)
    return f"{folder.rstrip('/')}/{_VERSION}{last + 1:09d}-{uuid.uuid4().hex[:12]}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a version the current one, with all that its folder holds, by creating one empty file.

    Earlier versions stay, for readers that still use them, until the store's owner removes them.
    """
    files, path = _file_system(spark, version)
    files.create(path(f"{version}/{_PUBLISHED}"), False).close()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One store table, read with its fixed schema from the store's current version."""
    return spark.read.schema(STORE_SCHEMAS[name]).parquet(table_path(current_folder(spark, folder), name))


def load_store(spark: SparkSession, folder: str) -> StoreTables:
    """The six store tables of a folder holding ``<table>.parquet`` files."""
    current = current_folder(spark, folder)  # once, so that all tables are of one version
    return StoreTables.from_dict({name: read_table(spark, current, name) for name in STORE_SCHEMAS})


def write_store(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as Parquet, replacing any earlier copy (never appending).

    Refuses a folder with published versions, whose readers would not see the new tables.
    """
    for name, df in tables.items():
        if current_folder(df.sparkSession, folder) != folder.rstrip("/"):
            raise ValueError(f"{folder} has versions; write a new one and publish it")
        df.write.mode("overwrite").parquet(table_path(folder, name))


def register_views(tables: StoreTables | dict[str, DataFrame]) -> None:
    """Register the tables as temporary views under their store names."""
    items = tables.as_dict() if isinstance(tables, StoreTables) else tables
    for name, df in items.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    tables: StoreTables | dict[str, DataFrame],
    sql: str,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run caller-supplied Spark SQL over the store tables, registered under their names.

    ``args`` binds named parameters (``:name`` in the text) as literals, so
    values never need to be pasted into the SQL.
    """
    register_views(tables)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
