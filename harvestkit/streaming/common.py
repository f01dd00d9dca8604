"""Stream sources, idempotent batch sinks and run helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.sources.tables import table_path


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``folder``: each new file matching
    ``name_glob`` arrives as input, at most ``max_files`` per micro-batch if set."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of the folder ``base`` as a stream, stored as one file or as a
    folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return read_stream(spark, table_path(base, name), schema)
    return read_stream(spark, base, schema, name_glob=path.getName())


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``.

    A replayed batch (after a restart) overwrites only its own partition, so
    the sink holds each batch exactly once.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch via :func:`write_batch`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return sink


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over all input available now, then stop.

    ``checkpoint`` keeps offsets and state, so running again continues from
    the last committed batch without losing or repeating input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """From an update-mode log, each key's row of the greatest batch_id."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct("batch_id", *values)).alias("l")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"l.{c}").alias(c) for c in values])
