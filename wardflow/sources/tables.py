"""Readers for the hospital tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.warehouse import SchemaMismatch


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The declared schema is handed to the reader, so a file whose column types do
    not fit fails the read instead of being silently reinterpreted, and only the
    columns a job uses are read from storage (column pruning reaches the scan).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and bind its columns by position to ``schema``'s names.

    Fails when the column count differs or a column's stored type does not fit
    the declared type at that position.
    """
    raw = spark.read.parquet(path)
    stored = raw.schema.fields
    if len(stored) != len(schema.fields):
        raise SchemaMismatch(f"{path}: {len(stored)} columns, {len(schema.fields)} declared")
    bad = [f"{d.name}: {s.dataType.simpleString()} does not fit {d.dataType.simpleString()}"
           for s, d in zip(stored, schema.fields) if s.dataType != d.dataType]
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))
    return raw.toDF(*schema.fieldNames())


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table's files with its declared schema.

    A table stored as a folder streams every file that lands in it; a table stored
    as a single file inside the tables folder streams just that file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, dir).labtest``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
