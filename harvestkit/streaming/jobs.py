"""Streaming jobs.

Each job reads its input as a file stream, keeps its state in the streaming
checkpoint, writes every micro-batch to an idempotent sink, and exposes the
final table as a DataFrame over that sink.  Re-running a job with the same
checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.functions.text import clean_keywords
from harvestkit.plans.catalog import build_catalog_from_fired, with_fired_codes
from harvestkit.schemas import RECORDS
from harvestkit.sources.adapters import (
    attach_listed_files,
    base_records,
    hits_per_response,
    latest_listed_files,
    listing_rows,
)
from harvestkit.plans.incremental import append_hits
from harvestkit.sources.catalog_io import write_catalog
from harvestkit.sources.responses import triage_responses
from harvestkit.streaming.common import batch_sink, latest_per_key, run_available, write_batch
from harvestkit.taxonomy import TOPIC_RULES


# -- harvest counters --------------------------------------------------------


def harvest_counts_stream(responses: DataFrame, out: str, checkpoint: str) -> None:
    """Keep per (repository, search term) record counters up to date.

    Responses may arrive in any order; none is dropped for being late, and the
    state is one counter per term.  Changed counters of each micro-batch are
    appended to ``out``.
    """
    search = triage_responses(responses).filter(F.col("kind") == "search")
    counts = search.groupBy("repository_name", "query_string").agg(
        F.sum(hits_per_response()).cast("long").alias("records")
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_sink(out)), checkpoint)


def harvest_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """The three counter levels from the latest value of every term counter."""
    terms = latest_per_key(spark.read.parquet(out), ["repository_name", "query_string"])
    rolled = terms.rollup("repository_name", "query_string").agg(
        F.sum("records").cast("long").alias("records"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "term").when(F.col("g") == 1, "repository").otherwise("all")
    return rolled.select(level.alias("level"), "repository_name", "query_string", "records")


# -- daily hit counts ----------------------------------------------------------


def daily_hit_counts_stream(hits: DataFrame, out: str, checkpoint: str, lateness: str = "30 days 1 second") -> None:
    """Distinct hits per repository and fetch day.

    Repeated deliveries of a hit are dropped while they are within the
    lateness bound; per-day counters are dropped from state once the event
    time watermark passes the end of the day plus that bound.
    """
    # Watermarks need a TIMESTAMP column.  The event time used is the start of
    # the fetch day, taken from the wall-clock date, so days do not depend on
    # the session time zone.  The watermark also drops rows equal to it, hence
    # the extra second: a row of a day 30 days before the newest still counts.
    counts = (
        hits.select(
            "response_seq",
            "hit_pos",
            "repository_name",
            F.to_date("fetched_at").cast("timestamp").alias("day_start"),
        )
        .withWatermark("day_start", lateness)
        .dropDuplicates(["response_seq", "hit_pos", "repository_name", "day_start"])
        .groupBy("repository_name", "day_start")
        .agg(F.count(F.lit(1)).alias("n_hits"))
        .select("repository_name", F.to_date("day_start").alias("day"), "n_hits")
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_sink(out)), checkpoint)


def daily_hit_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out), ["repository_name", "day"])


# -- blocked-source alerts -----------------------------------------------------


def blocked_source_stream(responses: DataFrame, out: str, checkpoint: str) -> None:
    """Failed or bot-check responses and all responses per repository and day."""
    triaged = triage_responses(responses)
    blocked = F.col("outcome").isin("http_error", "bot_challenge")
    counts = (
        triaged.groupBy("repository_name", F.window("fetched_at", "1 day"))
        .agg(F.count_if(blocked).alias("n_blocked"), F.count(F.lit(1)).alias("n_total"))
        .select(
            "repository_name",
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            "n_blocked",
            "n_total",
        )
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_sink(out)), checkpoint)


def blocked_source_result(spark: SparkSession, out: str, min_blocked: int = 2) -> DataFrame:
    return latest_per_key(spark.read.parquet(out), ["repository_name", "window_start"]).filter(
        F.col("n_blocked") >= min_blocked
    )


# -- first sightings -----------------------------------------------------------


def first_sightings_stream(hits: DataFrame, alerts: str, checkpoint: str) -> None:
    """Alert once per dataset on its first sighting, and again only when a
    late, older sighting replaces it.

    A streaming aggregation keeps, per dataset, the earliest sighting
    (fetched_at, then response_seq, hit_pos) together with the processing
    time of the micro-batch it arrived in, and the first and last batch times
    the dataset was seen (``current_timestamp`` is fixed per micro-batch).
    The earliest sighting came in with the current batch exactly when its
    batch time equals the last-seen time; it is a first alert when the
    dataset was never seen before, else a correction.  All of it is partial
    aggregation, so a dataset found by every search costs one state row and
    one row per task, not one call per row.
    """
    rows = hits.filter(F.col("project_url").isNotNull() & (F.col("project_url") != "")).select(
        "repository_name",
        "project_url",
        F.struct(
            "fetched_at", "response_seq", "hit_pos", "title", F.current_timestamp().alias("batch_time")
        ).alias("sighting"),
        F.current_timestamp().alias("batch_time"),
    )
    state = rows.groupBy("repository_name", "project_url").agg(
        F.min("sighting").alias("best"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.filter(F.col("best.batch_time") == F.col("last_seen")).select(
            "repository_name",
            "project_url",
            F.col("best.response_seq").alias("response_seq"),
            F.col("best.hit_pos").alias("hit_pos"),
            F.col("best.fetched_at").alias("fetched_at"),
            F.col("best.title").alias("title"),
            F.when(F.col("first_seen") == F.col("last_seen"), "first").otherwise("correction").alias("kind"),
        )
        write_batch(changed, batch_id, alerts)

    run_available(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def first_sightings_result(spark: SparkSession, alerts: str) -> DataFrame:
    """Each dataset's earliest sighting among the emitted alerts."""
    log = spark.read.parquet(alerts)
    best = F.min(F.struct("fetched_at", "response_seq", "hit_pos", "title")).alias("b")
    return log.groupBy("repository_name", "project_url").agg(best).select(
        "repository_name",
        "project_url",
        F.col("b.response_seq").alias("response_seq"),
        F.col("b.hit_pos").alias("hit_pos"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.title").alias("title"),
    )


# -- the stored catalog, kept current -------------------------------------------


def catalog_refresh_stream(
    hits: DataFrame, stored: dict[str, DataFrame], divisions: DataFrame, root: str, checkpoint: str
) -> None:
    """Append each new hit of the feed once to the catalog, under a lasting id.

    ``root`` keeps the appended rows and which hits they came from.  A batch that
    is replayed after a stop finds its hits there and adds nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_hits(batch.sparkSession, stored, batch, divisions, root)

    run_available(hits.writeStream.foreachBatch(sink), checkpoint)


# -- the harvest as a stream ---------------------------------------------------


def classified_base_records(triaged: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """Search hits of all three dialects before file attachment, with
    ``listing_key``, ``fallback_files``, cleaned ``keywords`` and ``fired``
    (the text-only rule results)."""
    return with_fired_codes(base_records(triaged).withColumn("keywords", clean_keywords("keywords_raw")), rules)


def harvest_stream(
    responses: DataFrame,
    store: str,
    checkpoint: str,
    divisions: DataFrame | None = None,
    catalog_root: str | None = None,
    refresh_every: int = 0,
) -> None:
    """Ingest responses as they arrive.

    Each micro-batch is parsed and triaged once.  All its responses go to the
    response store, the non-ok ones also to the quarantine, its search hits
    (flattened, with their rule results) to the hit store and its usable
    listings (parsed to file names) to the listing store; every write is
    idempotent per batch.  With ``catalog_root`` and ``refresh_every`` = n, a
    refreshed catalog version is published after every n-th batch.
    """
    triaged = triage_responses(responses)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.drop("doc"), batch_id, f"{store}/responses")
        write_batch(batch.filter(F.col("outcome") != "ok").drop("doc"), batch_id, f"{store}/quarantine")
        write_batch(classified_base_records(batch), batch_id, f"{store}/hits")
        write_batch(listing_rows(batch), batch_id, f"{store}/listings")
        batch.unpersist()
        if catalog_root and refresh_every and (batch_id + 1) % refresh_every == 0:
            write_catalog(harvest_stream_catalog(batch.sparkSession, store, divisions), catalog_root)

    run_available(triaged.writeStream.foreachBatch(sink), checkpoint)


def _hit_store_schema() -> T.StructType:
    fields = [f for f in RECORDS.fields if f.name != "file_names"]
    fields += [
        T.StructField("listing_key", T.StringType()),
        T.StructField("fallback_files", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("fired", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
    return T.StructType(fields)


LISTING_STORE = T.StructType(
    [
        T.StructField("repository_name", T.StringType()),
        T.StructField("listing_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("response_seq", T.LongType()),
        T.StructField("listed", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)


def harvest_stream_catalog(spark: SparkSession, store: str, divisions: DataFrame) -> dict[str, DataFrame]:
    """The catalog over every response that has arrived so far.

    Hits were flattened and their rules evaluated on arrival.  A refresh
    picks the latest usable listing per (site, key), attaches file names,
    derives type and codes from the stored rule results and numbers the ids
    (dense over everything that arrived, so a late response can shift later
    ids).  A newer listing changes its hits' files, type and classes here.
    """
    hits = spark.read.schema(_hit_store_schema()).parquet(f"{store}/hits").drop("batch_id")
    listed = latest_listed_files(spark.read.schema(LISTING_STORE).parquet(f"{store}/listings"))
    records = attach_listed_files(hits, listed, keep=["keywords", "fired"])
    return build_catalog_from_fired(records, divisions)


def stream_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Non-ok responses that arrived, with their outcome."""
    from pyspark.errors import AnalysisException

    try:
        q = spark.read.parquet(f"{store}/quarantine")
    except AnalysisException:
        # No batch has had a non-ok response yet, so no file was written.
        q = spark.read.parquet(f"{store}/responses").filter(F.col("outcome") != "ok")
    return q.drop("batch_id").dropDuplicates(["response_seq"])
