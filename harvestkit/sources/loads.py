"""Tables that grow by loads: each run adds its rows and commits them at once.

A load's rows lie in ``<root>/<table>/load=<name>``.  It counts once its name is
in the log, so a run that stops half-way leaves only rows that readers skip.
All loads of a table are read in one scan, however many there are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.sources.catalog_io import VERSION_LOG, new_version


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{VERSION_LOG}").select(F.col("version").alias("load")).distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_load(tables: dict[str, DataFrame], root: str) -> None:
    """Add one load with the given tables and commit it."""
    load = new_version()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}/load={load}")
    spark = next(iter(tables.values())).sparkSession
    row = spark.createDataFrame([(load, ",".join(sorted(tables)))], "version string, tables string")
    row.write.mode("append").parquet(f"{root}/{VERSION_LOG}")


def read_loads(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of table ``name`` from all committed loads; no row before the first."""
    log = _log(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    return spark.read.schema(stored).parquet(f"{root}/{name}").join(log, "load", "left_semi").select(*schema.fieldNames())


def newest_load(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as the latest committed load holds it; no row before the first."""
    log = _log(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/load={log.agg(F.max('load')).first()[0]}")
