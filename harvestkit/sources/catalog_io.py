"""Catalog storage: versioned Parquet tables and report export.

A catalog folder holds one sub-folder per load and a small ``_versions`` log.
Publishing a load appends one row to the log, so readers switch to the new
tables in one step and a failed load never leaves a half-written catalog
behind.  Nothing is deleted: earlier loads stay readable by version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.schemas import CATALOG

VERSION_LOG = "_versions"


def new_version() -> str:
    """Sortable version name: milliseconds since the epoch plus a random tag."""
    return f"v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def write_tables(
    tables: dict[str, DataFrame], root: str, version: str | None = None, split_by: dict[str, str] | None = None
) -> str:
    """Write each table to ``root/<version>/<name>`` and publish the version.

    ``split_by`` names a column per table; readers that filter on it read only
    its folders.  Returns the version folder.  The write of each table is a normal
    distributed Parquet write; publication is one appended log row.
    """
    version = version or new_version()
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if split_by and name in split_by:
            writer = writer.partitionBy(split_by[name])
        writer.parquet(f"{root}/{version}/{name}")
    spark.createDataFrame(
        [(version, ",".join(sorted(tables)))], "version string, tables string"
    ).write.mode("append").parquet(f"{root}/{VERSION_LOG}")
    return f"{root}/{version}"


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the most recently published version under ``root``."""
    row = spark.read.parquet(f"{root}/{VERSION_LOG}").agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no published version under {root}")
    return f"{root}/{row[0]}"


def write_catalog(tables: dict[str, DataFrame], root: str) -> str:
    """Publish the five catalog tables as a new version of the catalog at ``root``."""
    missing = set(CATALOG) - set(tables)
    if missing:
        raise ValueError(f"catalog tables missing: {sorted(missing)}")
    chosen = {name: tables[name].select(*CATALOG[name].fieldNames()) for name in CATALOG}
    return write_tables(chosen, root, split_by={"projects": "repository_id"})


def read_published(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of a version folder, its columns in the schema's order."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}").select(*schema.fieldNames())


def read_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five catalog tables of one version folder, with their fixed schemas."""
    return {name: read_published(spark, folder, name, schema) for name, schema in CATALOG.items()}


# Token written for SQL NULL in delimited exports, so that an empty string
# ("") and a null read back differently.
NULL_TOKEN = "\\N"


def _strings(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def export_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a report as delimited text with a header row and no index column.

    Rows keep the DataFrame's order: a sorted frame is range-partitioned, so
    the part files in name order hold the rows in order.  Empty strings are
    written as "" and nulls as \\N; a text that starts with a backslash gets a
    second one.  Use :func:`read_delimited` to read back.
    """
    marked = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _strings(df.schema)}
    (
        df.withColumns(marked).write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report as delimited text with a header (``csv``) or as Parquet."""
    if fmt == "csv":
        export_delimited(df, path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a report written by :func:`export_delimited`, its rows in the order written.

    Rows follow each other by part file and place in it; a file is never split,
    as values may hold line breaks.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    plain = {c: F.when(F.startswith(c, F.lit("\\")), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in _strings(schema)}
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = rows.select("*", part.alias("_part"), F.monotonically_increasing_id().alias("_place"))
    return placed.orderBy("_part", "_place").withColumns(plain).select(*schema.fieldNames())
