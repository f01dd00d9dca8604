"""How each dataset's metadata changed over repeated harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.operators.runs import with_run_numbers
from harvestkit.plans.catalog import HIT_KEY, distinct_hits
from harvestkit.schemas import RECORDS
from harvestkit.sources.loads import newest_load, read_loads, store_load

DATASET = ["repository_name", "project_url"]
SHOWN = ["title", "doi", "license", "file_names"]
ORDER = ["fetched_at", *HIT_KEY]

OBSERVED = T.StructType([RECORDS[c] for c in [*DATASET, *ORDER, *SHOWN]])
HISTORY = T.StructType(
    [
        *[RECORDS[c] for c in DATASET],
        T.StructField("version_no", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        *[RECORDS[c] for c in SHOWN],
        T.StructField("n_hits", T.LongType()),
    ]
)


def periods(observed: DataFrame) -> DataFrame:
    """One row per longest run of successive hits that show the same metadata."""
    hour = F.substring(F.col("fetched_at").cast("string"), 1, 13)
    hits = observed.select(*DATASET, *ORDER, F.struct(*SHOWN).alias("state"), hour.alias("hour"))
    runs = (
        with_run_numbers(hits, DATASET, "hour", ORDER, "state", "version_no")
        .groupBy(*DATASET, "version_no")
        .agg(F.min("fetched_at").alias("valid_from"), F.any_value("state").alias("state"), F.count(F.lit(1)).alias("n_hits"))
    )
    following = runs.select(*DATASET, (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, [*DATASET, "version_no"], "left").select(
        *DATASET, "version_no", "valid_from", "valid_to", "state.*", "n_hits"
    )


def merge_history(spark: SparkSession, hits: DataFrame, root: str) -> DataFrame:
    """Merge a batch of hits into the history stored under ``root``; return the history.

    Late hits may split or extend earlier periods, so the periods of the batch's
    datasets are derived anew from all their hits; other datasets keep theirs.
    Hits merged before are skipped.
    """
    seen = read_loads(spark, root, "observed", OBSERVED)
    batch = distinct_hits(hits.select(*OBSERVED.fieldNames())).filter(F.col("project_url") != "")
    batch = batch.join(seen, HIT_KEY, "left_anti").select(*OBSERVED.fieldNames()).checkpoint(eager=True)
    current = newest_load(spark, root, "history", HISTORY)
    if batch.isEmpty():
        return current
    touched = batch.select(*DATASET).distinct()
    anew = periods(seen.join(touched, DATASET, "left_semi").unionByName(batch))
    kept = current.join(touched, DATASET, "left_anti")
    store_load({"observed": batch, "history": kept.unionByName(anew)}, root)
    return newest_load(spark, root, "history", HISTORY)
