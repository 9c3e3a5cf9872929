"""Readers for input tables.

In a plain folder, a table is stored at `<folder>/<name>.parquet`, either a single file or a directory of files. An
output folder can also be used as input: tables resolve to its latest release and fall back to that release's input.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SchemaMismatchError, TallyhouseError
from tallyhouse.schema import Table
from tallyhouse.sources import files
from tallyhouse.sources.output import OutputFolder, Release


def get_table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def locate_table(
    spark: SparkSession, source: str | Release, table: Table
) -> str | Release:
    """Return the release or plain folder containing a table. Pass a release to read tables from the same snapshot."""
    release = (
        source if isinstance(source, Release) else OutputFolder(spark, source).current()
    )
    if table.name in release:
        return release
    return (
        locate_table(spark, release.base, table)
        if release.base
        else release.folder.path
    )


def read_table(spark: SparkSession, source: str | Release, table: Table) -> DataFrame:
    """Read a table's declared columns. Published tables keep their stored types, which a job may have widened."""
    if isinstance(location := locate_table(spark, source, table), Release):
        return location.read(table.name).selectExpr(*table.columns)
    return (
        spark.read.schema(table.schema)
        .parquet(get_table_path(location, table))
        .selectExpr(*table.columns)
    )


def read_raw_table(
    spark: SparkSession, source: str | Release, table: Table
) -> DataFrame:
    """Read all columns in a table's files, including those not in its declared schema."""
    location = locate_table(spark, source, table)
    return (
        location.read(table.name)
        if isinstance(location, Release)
        else spark.read.parquet(get_table_path(location, table))
    )


def list_file_patterns(df: DataFrame) -> list[str]:
    """Return the DataFrame's current input files, each as a glob pattern that matches only that file."""
    return sorted(files.as_pattern(unquote(uri)) for uri in df.inputFiles())


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    if isinstance(folder := locate_table(spark, folder, table), Release):
        raise TallyhouseError(
            f"{table.name} is a published table; a stream needs a folder in which files arrive"
        )
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_table_path(folder, table)
    # The file source requires a directory or a glob, so pass a single file as a glob with one alternative.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{folder}/{{{table.name}}}.parquet"
    )


def check_stored_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise if a declared column has the wrong type or is missing from the files (it would be read as null)."""
    if isinstance(folder := locate_table(spark, folder, table), Release):
        return
    stored_types = {
        field.name: field.dataType
        for field in spark.read.parquet(get_table_path(folder, table)).schema
    }
    mismatches = [
        (
            f"{field.name} is {stored_types[field.name].simpleString()}, not {field.stored_type.simpleString()}"
            if field.name in stored_types
            else f"{field.name} is missing"
        )
        for field in table.fields
        if stored_types.get(field.name) != field.stored_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
