"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job in this library expects.  They are applied only when
# a caller builds a session through :func:`configure`; a session handed in from
# a cluster keeps its own values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Bodies with a repeated JSON key keep the last value, like Python's json.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session without the setting: its own scratch folder.
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: resolve :func:`shared_dir` once."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def ensure_variant_settings(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions passed to ``mapInPandas``/``applyInPandas`` are otherwise pickled
    by reference, which needs the package installed on every executor.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
