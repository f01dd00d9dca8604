"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from harvestkit.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{path}: column {field.name!r} is missing")
        got = have[field.name]
        if got.simpleString() != field.dataType.simpleString():
            raise SchemaMismatch(
                f"{path}: column {field.name!r} is {got.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema.

    The footer schema is checked first (no data is read for that), so a missing
    or wrongly typed column fails loudly instead of turning into nulls.
    """
    _check(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, with its schema."""
    return read_parquet(spark, table_path(base, name), TABLES[name])
